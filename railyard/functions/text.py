"""Text normalisation and small typed readers, as Spark column expressions.

All of these stay inside the JVM (whole-stage codegen); none calls Python.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, functions as F

# White space as Python's str.split() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F.  Written out so Java and RE2 agree.
WS_CLASS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WS_RUN = WS_CLASS + "+"

# A valid time of day: HH:MM:SS, hours 00-23, minutes and seconds 00-59.
VALID_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_ws(c) -> Column:
    """Every run of white space becomes one space; both ends are trimmed."""
    return F.trim(F.regexp_replace(col_(c), WS_RUN, " "))


def normalize_text(c) -> Column:
    """``collapse_ws`` with null read as the empty string."""
    return collapse_ws(F.coalesce(col_(c), F.lit("")))


@cache
def _foldings() -> tuple[dict[str, str], dict[str, str]]:
    """Characters that Unicode case folding changes: to one character, and to several."""
    folded = {c: c.casefold() for c in map(chr, range(0x20000)) if c.casefold() != c}
    return {c: f for c, f in folded.items() if len(f) == 1}, {c: f for c, f in folded.items() if len(f) > 1}


def fold_case(c) -> Column:
    """Text under full Unicode case folding, so that ``Straße`` and ``STRASSE`` compare equal."""
    to_one, to_many = _foldings()
    one = F.translate(col_(c), "".join(to_one), "".join(to_one.values()))
    many = one
    for letter, folded in to_many.items():
        many = F.replace(many, F.lit(letter), F.lit(folded))
    return F.when(one.rlike(f"[{''.join(to_many)}]"), many).otherwise(one)


def trim_ws(c) -> Column:
    """Trim Unicode white space at both ends, keeping inner white space."""
    return F.regexp_replace(col_(c), f"^{WS_RUN}|{WS_RUN}$", "")


def train_key(c) -> Column:
    """Train number compared without leading zeros; all zeros become '0'."""
    return F.regexp_replace(col_(c), r"^0+(?=.)", "")


def is_valid_time(c) -> Column:
    return F.coalesce(col_(c).rlike(VALID_TIME), F.lit(False))


def minute_of_day(c) -> Column:
    """HH*60+MM of a valid HH:MM:SS text, else null (seconds ignored)."""
    c = col_(c)
    return F.when(
        is_valid_time(c),
        F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int"),
    )


def digits_to_long(c) -> Column:
    """A plain decimal integer text to long; anything else gives null."""
    c = col_(c)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("long"))


def parse_journal_time(c) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` text read as a UTC timestamp; other text gives null.

    The zone is appended explicitly so the result does not depend on the
    session time zone.
    """
    c = col_(c)
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def format_journal_time(c) -> Column:
    """A timestamp as ``YYYY-MM-DDTHH:MM:SS`` text in UTC."""
    return F.date_format(F.to_utc_timestamp(col_(c), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss")
