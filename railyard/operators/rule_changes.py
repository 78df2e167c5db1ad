"""Route rows as the first published tables read them, beside today's reading.

The earlier rules looked at fixed windows around each train marker, whatever
other trains stood in them, and at the whole page for fares.  Both readings are
taken from one pass over each page, so that published tables can be compared
with new ones column by column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from railyard.functions.text import collapse_ws
from railyard.operators import extract as X
from railyard.schemas import ROUTE_COLUMNS

#: Station names of the earlier rules: two characters or more, no digits.
EARLIER_NAME = r"([A-Za-z][A-Za-z \-()'/&.]+?)"
#: Numbers of the earlier rules: no thousands separators.
EARLIER_NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def windows(text: Column, marker: str, head_chars: int, tail_chars: int) -> tuple[Column, Column]:
    """The ``head_chars`` before and ``tail_chars`` after each marker of ``text``, other markers included.

    A marker's place follows from the lengths of the pieces between markers
    and of the markers themselves, so the text is never searched again nor
    copied for each marker.
    """
    marks = F.transform(F.regexp_extract_all(text, F.lit(marker), F.lit(0)), F.length)
    pieces = F.transform(F.split(text, marker, -1), F.length)
    lengths = F.arrays_zip(F.slice(pieces, 1, F.size(marks)), marks).cast("array<struct<piece:int,mark:int>>")

    def place(found: Column, length: Column) -> Column:
        start = F.coalesce(F.try_element_at(found, F.lit(-1))["end"], F.lit(0)) + length["piece"]
        return F.concat(found, F.array(F.struct(start.alias("start"), (start + length["mark"]).alias("end"))))

    places = F.aggregate(lengths, F.array().cast("array<struct<start:int,end:int>>"), place)
    heads = F.transform(places, lambda p: F.substring(text, F.greatest(p["start"] - head_chars, F.lit(0)) + 1, F.least(p["start"], F.lit(head_chars))))
    tails = F.transform(places, lambda p: F.substring(text, p["end"] + 1, F.lit(tail_chars)))
    return heads, tails


def earlier_fares(text: Column) -> list[Column]:
    """Fares and distance of a page: the first number after each class anywhere in the text."""
    shown = text.contains(X.PRICE_HEADING)

    def number(pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).try_cast("double")

    fares = [F.when(shown, number(rf"(?i){k} Class\s+({EARLIER_NUMBER})")).alias(f"old_{name}") for k, name in X.FARE_CLASSES]
    return [*fares, number(rf"(?i)Total Distance:\s*({EARLIER_NUMBER})\s*km").alias("old_total_distance_km")]


def extraction_rule_changes(responses: DataFrame, stations: DataFrame, marker: str = X.MARKER_TEXT,
                            phrases: list[str] = X.FREQUENCY_PHRASES, head_chars: int = X.HEAD_CHARS,
                            tail_chars: int = X.TAIL_CHARS) -> DataFrame:
    """Every train of every ok page by the earlier rules, and ``changed_columns``: those that are read differently now.

    ``marker`` is the text before a train's number.  ``phrases``,
    ``head_chars`` and ``tail_chars`` are the running-frequency phrases and
    the widths of the windows of the earlier rules.
    """
    pattern = X.marker_pattern(marker)
    text = F.col("text")
    pages = X.ok_pages(responses, "start_id", "end_id")
    pages = pages.select("*", *X.fare_columns(text), *earlier_fares(text))
    fares = [name for _, name in X.FARE_CLASSES] + ["total_distance_km"]
    heads, tails = windows(text, pattern, head_chars, tail_chars)
    m = X.explode_mentions(pages, "start_id", "end_id", *fares, *[f"old_{f}" for f in fares], marker=pattern,
                           beside={"old_head": heads, "old_tail": tails})
    m = X.mention_fields(m, stations).drop("head", "tail")
    now = m.select("response_id", "train_pos", F.struct(*X.route_columns(m)).alias("now"), "old_head", "old_tail", *[f"old_{f}" for f in fares])

    # The same readers on the earlier windows; a missing start name leaves the boarding station as read.
    old = now.withColumn("_row", X.packed_row(F.col("old_head"), EARLIER_NAME))
    old = old.select("*", *X.tail_fields(F.col("old_tail")), *X.row_fields(F.col("old_head"), F.lit(None).cast("string"))).drop("_row")
    old = old.select("*", *X.type_fields(F.col("rest")))
    old = old.withColumn("_rest", collapse_ws("rest_wo_type"))
    old = old.select("*", *X.frequency_fields(F.col("_rest"), phrases))
    same = ["start_station_id", "end_station_id", "start_station_name", "end_station_name", "train_no"]
    read = {c: F.col(f"now.{c}") if c in same else F.col(f"old_{c}") if c in fares else F.col(c) for c in ROUTE_COLUMNS}
    changed = F.array_compact(F.array(*[F.when(~read[c].eqNullSafe(F.col(f"now.{c}")), F.lit(c)) for c in sorted(ROUTE_COLUMNS)]))
    return old.select("response_id", "train_pos", *[c.alias(name) for name, c in read.items()], changed.alias("changed_columns"))
