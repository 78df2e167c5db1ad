"""Response bytes to text: UTF-8 where valid, windows-1252 otherwise."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from railyard.functions.text import col_


def _cp1252_high_table() -> tuple[str, str]:
    """The bytes 0x80-0x9F that windows-1252 defines, and the characters they stand for.

    Derived from Python's own codec; the five bytes it leaves undefined keep
    the code point of the same value (the Latin-1 reading).
    """
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


_CP1252_SRC, _CP1252_DST = _cp1252_high_table()


def is_utf8(body) -> Column:
    return F.is_valid_utf8(col_(body).cast("string"))


def decode_body(body) -> Column:
    """Decoded text of a body; one leading byte-order mark is dropped from UTF-8."""
    b = col_(body)
    utf8 = F.regexp_replace(b.cast("string"), r"^\x{FEFF}", "")
    cp1252 = F.translate(F.decode(b, "ISO-8859-1"), _CP1252_SRC, _CP1252_DST)
    return F.when(is_utf8(b), utf8).otherwise(cp1252)


def body_charset(body) -> Column:
    return F.when(is_utf8(body), F.lit("utf-8")).otherwise(F.lit("windows-1252"))
