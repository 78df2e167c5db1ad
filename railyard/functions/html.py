"""HTML to one line of visible text, as Spark column expressions.

The reduction runs in the JVM: one left-to-right pass drops comments and the
contents of ``script``/``style`` elements, a second turns every tag into a
separator, then character references are decoded and white space collapsed.
The common named references are decoded natively; only text that still holds
another reference (rare named ones, numeric ones) is sent through Python's
``html.unescape`` in an Arrow batch, and every other row passes a null.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column, functions as F, types as T
from pyspark.sql.functions import pandas_udf

from railyard.functions.text import col_, collapse_ws

# Comments (an unclosed one runs to the end) and raw-text elements, matched in
# one pass so whichever starts first wins, as an HTML tokenizer would.
HIDDEN = r"(?is)<!--.*?(?:-->|$)|<(script|style)\b[^>]*+>.*?(?:(</\1\s*>)|$)"
# Start and end tags (quoted attribute values may hold '>'), declarations and
# processing instructions.
TAG = r"""</?[A-Za-z](?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+>|<![^>]*>|<\?[^>]*>"""

# Named references decoded without Python, '&amp;' last so '&amp;lt;' stays '&lt;'.
NATIVE_REFS = [
    ("&nbsp;", "\u00a0"),
    ("&middot;", "\u00b7"),
    ("&copy;", "\u00a9"),
    ("&ndash;", "\u2013"),
    ("&mdash;", "\u2014"),
    ("&quot;", '"'),
    ("&apos;", "'"),
    ("&#39;", "'"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&amp;", "&"),
]
_NATIVE_ALT = "|".join(ref.replace("#", "\\#") for ref, _ in NATIVE_REFS)
# A reference the native table does not cover.
OTHER_REF = rf"&(?!(?:{'|'.join(r[1:] for r, _ in NATIVE_REFS)}))[#A-Za-z]"


@pandas_udf(T.StringType())
def _unescape(s: pd.Series) -> pd.Series:
    return s.map(lambda x: None if x is None else _html.unescape(x))


def strip_markup(c) -> Column:
    """Drop hidden content and replace every tag by a space.

    A comment leaves nothing, so it doesn't split a word; a script or style
    leaves its end tag, which then separates like any tag.
    """
    no_hidden = F.regexp_replace(col_(c), HIDDEN, "$2")
    return F.regexp_replace(no_hidden, TAG, " ")


def decode_refs_native(c) -> Column:
    out = col_(c)
    for ref, ch in NATIVE_REFS:
        out = F.replace(out, F.lit(ref), F.lit(ch))
    return out


def needs_full_unescape(c) -> Column:
    return col_(c).rlike(OTHER_REF)


def decode_refs(c) -> Column:
    """Decode character references as HTML5 does.

    Text with only the common named references is decoded in the JVM; the
    Python decoder sees only texts that hold some other reference.
    """
    c = col_(c)
    full = _unescape(F.when(needs_full_unescape(c), c))
    return F.when(needs_full_unescape(c), full).otherwise(decode_refs_native(c))


def html_to_text(c) -> Column:
    """Visible text of an HTML document on one line ('' for a page without text)."""
    return collapse_ws(decode_refs(strip_markup(c)))
