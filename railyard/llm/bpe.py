"""Byte-pair encoding and decoding with a tokenizer's vocabulary file.

The encoder needs no merge loop over a word.  An Aho-Corasick automaton lists
the tokens that match at each place, and the longest that may follow the
previous token is taken; a dead end is left by stepping back.  Two tokens may
stand side by side only if merging their joined text gives just these two,
which a table remembers.  A chain of such tokens is the word's exact encoding.
Decoding cuts each id's text out of one string by an offset table.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.tables import table

#: Encoded words that a task remembers.
WORDS_HELD = 150_000
#: Token pairs that a task remembers.
PAIRS_HELD = 200_000
_NO_MERGE = 1 << 60
_IDS_AT_ONCE = 1 << 16
_ROWS_AT_ONCE = 256
_WHITE = "\t-\r \x85\xa0  -     　"
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
_WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_WHITE}\p{{L}}\p{{N}}]+")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordBpe:
    """Encoder and decoder for lower-casing byte-level BPE vocabularies with a word-end mark."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (self.ids | self.special).items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.letters = _byte_letters()
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            # The word end is one sign, so that a match's length is its number of letters and ends.
            text = token.removesuffix(self.end) + "\n" if token.endswith(self.end) else token
            self.automaton.add_word(text, (i, len(text) - 1))
        self.automaton.make_automaton()
        self.compatible: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        pieces = [self.names.get(i, "") + " " for i in range(max(self.names) + 1)]
        encoded = [p.encode() for p in pieces]
        self.text = np.frombuffer(b"".join(encoded), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in encoded])])

    def _letters_of(self, token: str) -> list[str]:
        """Letters of a token, the end mark kept with its last one."""
        if token.endswith(self.end) and len(token) > len(self.end):
            letters = list(token[: -len(self.end)])
            return [*letters[:-1], letters[-1] + self.end]
        return list(token)

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two tokens gives these two; with -1 as the left one, whether the token stands."""
        tokens = [self.names[i] for i in (left, right) if i >= 0]
        parts = [x for t in tokens for x in self._letters_of(t)]
        while len(parts) > 1:
            ranks = [self.ranks.get(pair, _NO_MERGE) for pair in zip(parts, parts[1:])]
            rank = min(ranks)
            if rank == _NO_MERGE:
                break
            at = ranks.index(rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(self.compatible) >= PAIRS_HELD:
            self.compatible.clear()
        fits = self.compatible[left << 32 | right] = parts == tokens
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, given in the vocabulary's letters."""
        text = word + "\n"
        options: list[list[tuple[int, int]]] = [[] for _ in text]
        for end, match in self.automaton.iter(text):
            options[end - match[1]].append(match)
        known = self.compatible
        at, last, found, dead = 0, -1, [], set()
        while at < len(text):
            for match in reversed(options[at]):
                i, reach = match
                if at + reach + 1 not in dead:
                    fits = known.get(last << 32 | i)
                    if fits or fits is None and self._fits(last, i):
                        found.append(match)
                        at, last = at + reach + 1, i
                        break
            else:
                if not found:
                    raise ValueError(f"the vocabulary can't encode {word!r}")
                dead.add(at)
                at -= found.pop()[1] + 1
                last = found[-1][0] if found else -1
        return [i for i, _ in found]

    def _word_ids(self, word: str) -> bytes:
        if len(self.words) >= WORDS_HELD:
            self.words.clear()
        ids = self.words[word] = array("I", self.encode_word(word.encode().decode("latin-1").translate(self.letters))).tobytes()
        return ids

    def encode(self, text: str) -> np.ndarray:
        """All token ids of a text; special tokens are read where their names stand."""
        out: list[bytes] = []
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
            elif part.isascii():
                out.extend([self.words.get(w) or self._word_ids(w) for w in _ASCII_WORDS.findall(part.lower())])
            else:
                # Each letter is lower-cased by itself, a sigma at a word's end too.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out.extend([self.words.get(w) or self._word_ids(w) for w in _WORDS.findall(part)])
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> Iterator[bytes]:
        """UTF-8 text of the ids, in parts: the tokens as the vocabulary writes them, with single spaces between."""
        for a in range(0, len(ids), _IDS_AT_ONCE):
            part = ids[a : a + _IDS_AT_ONCE].astype(np.int64)
            starts, sizes = self.offsets[part], self.offsets[part + 1] - self.offsets[part]
            ends = np.cumsum(sizes)
            text = self.text[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])]
            yield text[: -1 if a + _IDS_AT_ONCE >= len(ids) else None].tobytes()


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordBpe:
    """One encoder for each Python worker, so that later tasks find the words of earlier ones."""
    return WordBpe(vocabulary)


def encode_documents(docs: DataFrame, vocabulary_path: str, with_tokens: bool = True) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, if wanted, ``tokens`` for every row of ``docs``.

    ``ids_sha256`` digests the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the text decoded from them.  A null text counts as
    empty and has no tokens; repeated rows and ids are kept.  The vocabulary
    file is read on the driver and sent to the tasks.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    columns = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if with_tokens:
        columns["tokens"] = pa.list_(pa.int32())
        schema += ", tokens array<int>"

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(vocabulary.value)
        for batch in (b.slice(a, _ROWS_AT_ONCE) for b in batches for a in range(0, max(1, b.num_rows), _ROWS_AT_ONCE)):
            out = {name: [] for name in columns}
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = bpe.encode(text.as_py() or "")
                decoded = hashlib.sha256()
                for part in bpe.decode(ids):
                    decoded.update(part)
                out["doc_id"].append(doc.as_py())
                out["n_tokens"].append(len(ids))
                out["ids_sha256"].append(hashlib.sha256(ids.tobytes()).hexdigest())
                out["decoded_sha256"].append(decoded.hexdigest())
                if with_tokens:
                    out["tokens"].append(ids.view(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(out[n], t) for n, t in columns.items()], list(columns))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, schema)


def default_vocabulary() -> str:
    """``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark, sf_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    return encode_documents(table(spark, sf_dir, "documents"), default_vocabulary(), with_tokens=False)
