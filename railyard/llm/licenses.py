"""Finds licence notices and identifier tags in texts, and evaluates licence expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.tables import table

#: Notice phrases whose places are counted, with their labels.
NOTICES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Further phrases that only add a label.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "all rights reserved": "reserved",
}
#: The tag that introduces a licence expression, as its words.
TAG = "spdx license identifier"
#: Beginnings of licence identifiers that allow reuse under notice terms alone.
PERMISSIVE = ("mit", "apache-", "bsd-", "isc", "cc0-", "cc-by-1", "cc-by-2", "cc-by-3", "cc-by-4", "unlicense", "zlib")

_TAGGED = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.I)
_SIGNS = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_BINDING = {"or": 1, "and": 2, "with": 3}
_WORD_BYTES = bytes(c if 48 <= c < 58 or 97 <= c < 123 or c >= 128 else c + 32 if 65 <= c < 91 else 32 for c in range(256))


def parse_expression(text: str) -> list[str]:
    """A licence expression in postfix order, by the shunting-yard method; ``with`` binds tightest, then ``and``.

    Reading stops at the first sign that can't continue the expression, so
    that a comment's end or other text after it does no harm.  An expression
    that breaks off is empty.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for sign in _SIGNS.findall(text):
        word = sign.lower()
        if operand_next:
            if word == "(":
                waiting.append(word)
            elif word in _BINDING or word == ")":
                return []
            else:
                out.append(word)
                operand_next = False
        elif word in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif word == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                out.append(top)
        else:
            break
    if operand_next or "(" in waiting:
        return []
    return out + waiting[::-1]


def is_permissive(postfix: list[str]) -> bool | None:
    """Whether an expression can be met by permissive licences alone; an exception leaves its licence's kind unchanged."""
    values: list[bool] = []
    for sign in postfix:
        if sign in _BINDING:
            right, left = values.pop(), values.pop()
            values.append({"or": left or right, "and": left and right, "with": left}[sign])
        else:
            values.append(sign.startswith(PERMISSIVE))
    return values[0] if values else None


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*NOTICES, *MORE_PHRASES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> dict:
    """The columns of ``scan_licenses`` for one text."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    plain = b" ".join([b"", *words, b""]).decode("latin-1")
    places: list[tuple[int, str]] = []
    base, more, tagged = set(), set(), False
    for end, phrase in automaton.iter(plain):
        if phrase in NOTICES:
            places.append((end - len(phrase) - 1, phrase))
            base.add(NOTICES[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            more.add(MORE_PHRASES[phrase])
    expressions, permissive = [], None
    if tagged:
        for written in _TAGGED.findall(text):
            if postfix := parse_expression(written):
                expressions.append(written.strip())
                permissive = is_permissive(postfix) and permissive is not False
                more.update(sign for sign in postfix if sign not in _BINDING)
    starts = [plain.count(" ", 0, at) for at in (min(places)[0], max(places)[0])] if places else [None, None]
    # Each kind of evidence leaves half of the remaining doubt.
    evidence = 2 * bool(expressions) + len(base) + len(more - base)
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": starts[0],
        "last_word": starts[1],
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | more)),
        "score": 1 - 0.5**evidence,
        "expressions": expressions,
        "permissive": permissive,
    }


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence findings for every row's ``text``, by ``doc_id``.

    ``n_base`` counts the places of ``NOTICES`` phrases; ``first_word`` and
    ``last_word`` are the least and greatest words at which one starts.
    ``base_labels`` are these phrases' labels, ``labels`` also those of other
    phrases and tagged identifiers.  ``permissive`` says whether all tagged
    expressions can be met by permissive licences; null without a tag.  A null
    text counts as empty; repeated rows are scanned each.
    """
    columns = {
        "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long", "base_labels": "string",
        "labels": "string", "score": "double", "expressions": "array<string>", "permissive": "boolean",
    }
    types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "array<string>": pa.list_(pa.string()), "boolean": pa.bool_()}

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            rows = [scan_text(t.as_py(), automaton) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[c] for r in rows], types[t]) for c, t in columns.items())], ["doc_id", *columns])

    schema = "doc_id long, " + ", ".join(f"{c} {t}" for c, t in columns.items())
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scanned, schema)


def document_licenses(spark, sf_dir: str) -> DataFrame:
    """Licence findings of every document."""
    return scan_licenses(table(spark, sf_dir, "documents"))
