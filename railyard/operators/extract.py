"""Route extraction from stored result pages.

A result page is reduced once to one line of text (``page_text``); every
field is then read from that text with regular expressions evaluated in the
JVM.  Markers are located with ``split``/``regexp_extract_all`` so each train
gets only its own bounded head (text before its marker) and tail (text after
it); the page text itself is never copied per train.  The whole chain is one
narrow stage: no shuffle, no Python except for rare character references.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from railyard.functions.charset import body_charset, decode_body
from railyard.functions.html import decode_refs, strip_markup
from railyard.functions.text import collapse_ws, train_key
from railyard.operators.outcomes import with_outcome
from railyard.schemas import ROUTE_COLUMNS

# What stands before a train's number, in any case; then optional white space and digits.
MARKER_TEXT = "Train No:"


def marker_pattern(text: str = MARKER_TEXT) -> str:
    """Pattern of a train marker; its group is the number."""
    return rf"(?i){text}\s*([0-9]+)"


MARKER = marker_pattern()
HEAD_CHARS = 1200
TAIL_CHARS = 600

CLASSES_RX = r"(?is)Available Classes:\s*(.+?)\s+Train ends at"
ENDS_AT_RX = r"(?is)Train ends at\s+([A-Z \-()/&.]+?)\s+at\s+([0-9]{2}:[0-9]{2}:[0-9]{2})"

# Timetable row: NAME TIME TIME NAME TIME NAME TIME REST.  A name starts with
# a letter and holds letters, spaces, digit words and - ( ) ' / & . ; it
# cannot hold ':' so a time never becomes part of it.
NAME = r"([A-Za-z][A-Za-z0-9 \-()'/&.]*?)"
_TIME = r"([0-9]{2}:[0-9]{2}:[0-9]{2})"


def _row_body(name: str) -> str:
    return rf"{name}\s+{_TIME}\s+{_TIME}\s+{name}\s+{_TIME}\s+{name}\s+{_TIME}\s+(.+)$"


# The same leftmost match, found in one pass: a match never starts right after
# a letter (starting one character earlier would match too), so only word
# starts are tried; the whole head is rewritten into the eight groups joined by
# NUL, a character visible page text does not hold.
_ROW_PACKED_TO = "\u0000" + "\u0000".join(f"${i}" for i in range(1, 9))

# Train types, matched in any case without word boundaries.
TRAIN_TYPES = ["EXPRESS TRAIN", "LOCAL TRAINS", "INTERCITY", "MIXED", "COMMUTER", "SPECIAL"]
TYPE_RX = "(?i)(" + "|".join(TRAIN_TYPES) + ")"

# Running-frequency phrases in priority order; the first that starts the text wins.
FREQUENCY_PHRASES = [
    "Monday to Friday", "Saturday and Sunday", "Monday to Saturday",
    "Monday to Sunday", "Public Holidays", "Weekends", "Weekdays",
    "Saturday", "Sunday", "Daily", "Mon-Fri",
]

# A number: digits, optional comma thousands separators, optional decimals.
NUMBER = r"[0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?"
PRICE_HEADING = "Ticket Prices"
FARE_CLASSES = [("1st", "price_1st_rs"), ("2nd", "price_2nd_rs"), ("3rd", "price_3rd_rs")]
DISTANCE_RX = rf"(?i)Total Distance:\s*({NUMBER})\s*km"


def _extract(c: Column, rx: str, idx: int) -> Column:
    """Group ``idx`` of the first match, null when there is none."""
    return F.nullif(F.regexp_extract(c, rx, idx), F.lit(""))


def _number(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit("")).try_cast("double")


# ---------------------------------------------------------------- pages


def decode_bodies(responses: DataFrame) -> DataFrame:
    """Response bytes to text, with the charset that was used."""
    return responses.filter(F.col("body").isNotNull()).select(
        "response_id",
        body_charset("body").alias("charset"),
        decode_body("body").alias("text"),
    )


def with_page_text(df: DataFrame, body: str = "body", out: str = "text") -> DataFrame:
    """Add the page's visible text; the body column is dropped.

    The markup is stripped in its own projection so the (costly) stripped text
    is computed once and shared by the native and the Python decoding paths.
    """
    df = df.withColumn("_stripped", strip_markup(decode_body(body))).drop(body)
    return df.withColumn(out, collapse_ws(decode_refs(F.col("_stripped")))).drop("_stripped")


def page_text(responses: DataFrame) -> DataFrame:
    """Each stored page as one line of visible text."""
    return with_page_text(responses.filter(F.col("body").isNotNull()).select("response_id", "body"))


def ok_pages(responses: DataFrame, *keep: str, with_empty: bool = False) -> DataFrame:
    """Text of every response classified ok, with the given columns kept.

    ``with_empty`` keeps ok responses stored without a body (their text is null).
    """
    ok = F.col("parse") if with_empty else F.col("parse") & F.col("body").isNotNull()
    r = with_outcome(responses).filter(ok)
    return with_page_text(r.select("response_id", *keep, "body"))


def usable_result_flag(text: Column) -> Column:
    return F.lower(text).contains("direct trains")


def usable_results(pages: DataFrame) -> DataFrame:
    """The ``pages`` whose ``text`` shows direct trains.

    The flag comes from a generator, because Spark moves a plain filter below
    the projections that make the text, and then runs them once for each time
    that the text's definition names them.
    """
    flagged = pages.select("*", F.explode_outer(F.array(usable_result_flag(F.col("text")))).alias("_usable"))
    return flagged.where("_usable").drop("_usable")


# ---------------------------------------------------------------- fares


def fare_columns(text: Column) -> list[Column]:
    """Three fares (searched after the first 'Ticket Prices') and the distance."""
    has_heading = text.contains(PRICE_HEADING)
    after = F.substring(text, F.instr(text, PRICE_HEADING) + len(PRICE_HEADING), 1 << 30)
    cols = []
    for k, name in FARE_CLASSES:
        rx = rf"(?i){k} Class\s+({NUMBER})"
        cols.append(F.when(has_heading, _number(_extract(after, rx, 1))).alias(name))
    cols.append(_number(_extract(text, DISTANCE_RX, 1)).alias("total_distance_km"))
    return cols


def page_fares(pages: DataFrame) -> DataFrame:
    """``pages``: response_id, text (ok pages)."""
    return pages.select("response_id", *fare_columns(F.col("text")))


# ---------------------------------------------------------------- markers


def explode_mentions(pages: DataFrame, *keep: str, marker: str = MARKER, beside: dict[str, Column] | None = None) -> DataFrame:
    """One row per train marker: train_pos, train_no, its head and its tail.

    The head is the text since the previous marker (at most 1,200 characters,
    kept from the end); the tail runs to the next marker (at most 600).
    ``beside`` names further arrays of text with one element for each marker.
    """
    beside = beside or {}
    split_up = pages.select(
        "response_id", *keep,
        F.regexp_extract_all(F.col("text"), F.lit(marker), 1).alias("_nos"),
        F.split(F.col("text"), marker, -1).alias("_pieces"),
        *[c.alias(name) for name, c in beside.items()],
    )
    n = F.size("_nos")
    keys = F.transform("_nos", train_key)
    # True where this train's key (number without leading zeros) first occurs on the page.
    first = F.transform(keys, lambda k, i: F.array_position(keys, k) == i + 1)
    zipped = F.arrays_zip(
        F.col("_nos"), F.slice("_pieces", 1, n), F.slice("_pieces", 2, n), first, *beside
    ).cast(f"array<struct<train_no:string,head:string,tail:string,first_of_key:boolean{''.join(f',{b}:string' for b in beside)}>>")
    return split_up.select("response_id", *keep, F.posexplode(zipped).alias("train_pos", "m")).select(
        "response_id", *keep, "train_pos",
        F.col("m.train_no").alias("train_no"),
        F.col("m.first_of_key").alias("first_of_key"),
        F.right(F.col("m.head"), F.lit(HEAD_CHARS)).alias("head"),
        F.left(F.col("m.tail"), F.lit(TAIL_CHARS)).alias("tail"),
        *[F.col(f"m.{name}") for name in beside],
    )


def tail_fields(tail: Column) -> list[Column]:
    classes = _extract(tail, CLASSES_RX, 1)
    ends = F.regexp_substr(tail, F.lit(ENDS_AT_RX))
    return [
        F.replace(collapse_ws(classes), F.lit(" ,"), F.lit(",")).alias("available_classes"),
        collapse_ws(_extract(ends, ENDS_AT_RX, 1)).alias("train_ends_at"),
        _extract(ends, ENDS_AT_RX, 2).alias("train_ends_time"),
    ]


def train_mentions(pages: DataFrame) -> DataFrame:
    m = explode_mentions(pages)
    return m.select("response_id", F.col("train_pos").cast("int").alias("train_pos"), "train_no", *tail_fields(F.col("tail")))


# ---------------------------------------------------------------- timetable row


def _same_name_suffix(n1: Column, start_name: Column) -> Column:
    a = F.lower(collapse_ws(n1))
    b = F.lower(collapse_ws(start_name))
    return start_name.isNotNull() & (F.length(b) > 0) & F.endswith(a, b)


def packed_row(head: Column, name: str = NAME) -> Column:
    """Groups of the leftmost timetable row of ``head`` as an array, null when none matches.

    ``name`` is the pattern of a station name.  A head holding NUL itself
    takes the plain per-group route.
    """
    packed = F.split(F.regexp_replace(head, rf"(?is)^.*?(?<![A-Za-z]){_row_body(name)}", _ROW_PACKED_TO), "\u0000", -1)
    row_rx = f"(?is){_row_body(name)}"
    plain = F.array(*[F.regexp_extract(head, row_rx, i) for i in range(1, 9)])
    # A lambda's argument is computed once, however often the lambda names it.
    fast = F.get(F.transform(F.array(packed), lambda p: F.when(F.size(p) == 9, F.slice(p, 2, 8))), 0)
    slow = F.when(head.rlike(row_rx), F.array(F.lit(""), *[plain[i] for i in range(8)]))
    return F.when(head.contains("\u0000"), F.slice(slow, 2, 8)).otherwise(fast)


def row_fields(head: Column, start_name: Column) -> list[Column]:
    """Fields of the leftmost timetable row in ``head``; all null when none matches.

    ``head`` must be a column reference (the packed groups are projected once).
    """
    row = F.col("_row")
    matched = row.isNotNull()
    g = {i: F.get(row, i - 1) for i in range(1, 9)}
    n1 = g[1]
    your = F.when(_same_name_suffix(n1, start_name), start_name).otherwise(n1)
    return [
        F.when(matched, your).alias("your_station"),
        F.when(matched, g[2]).alias("start_arrival_time"),
        F.when(matched, g[3]).alias("start_departure_time"),
        F.when(matched, g[4]).alias("dest_station"),
        F.when(matched, g[5]).alias("dest_time"),
        F.when(matched, g[6]).alias("end_station_name_row"),
        F.when(matched, g[7]).alias("end_arrival_time"),
        F.when(matched, F.nullif(F.trim(g[8]), F.lit(""))).alias("rest"),
    ]


def type_fields(rest: Column) -> list[Column]:
    return [
        _extract(rest, TYPE_RX, 1).alias("train_type"),
        F.trim(F.regexp_replace(rest, TYPE_RX, "")).alias("rest_wo_type"),
    ]


def frequency_fields(s: Column, phrases: list[str] = FREQUENCY_PHRASES) -> list[Column]:
    """Running frequency and train name; ``s`` is the collapsed ``rest_wo_type``, as a column reference."""
    low = F.lower(s)
    freq = F.lit(None).cast("string")
    after = s
    for phrase in reversed(phrases):
        hit = low.startswith(phrase.lower())
        freq = F.when(hit, F.lit(phrase)).otherwise(freq)
        after = F.when(hit, F.substring(s, len(phrase) + 1, 1 << 30)).otherwise(after)
    name = F.rtrim(F.trim(after), F.lit(" -"))
    return [freq.alias("frequency"), F.nullif(name, F.lit("")).alias("train_name")]


# ---------------------------------------------------------------- assembly


def station_names(stations: DataFrame) -> DataFrame:
    """One name per id: that of its row with the largest station_pos."""
    return stations.groupBy("station_id").agg(
        F.max_by("station_name", "station_pos").alias("station_name")
    )


def with_pair_names(df: DataFrame, stations: DataFrame, start="start_id", end="end_id",
                    start_out="start_station_name", end_out="end_station_name") -> DataFrame:
    """Attach start and end station names (null for an unknown id).

    The name table is one row per station id: Spark broadcasts it when its
    measured size is under the broadcast threshold, else it shuffle-joins.
    """
    names = station_names(stations)
    s = names.select(F.col("station_id").alias("_sid"), F.col("station_name").alias(start_out))
    e = names.select(F.col("station_id").alias("_eid"), F.col("station_name").alias(end_out))
    return (
        df.join(s, df[start] == s["_sid"], "left").drop("_sid")
        .join(e, df[end] == e["_eid"], "left").drop("_eid")
    )


def route_mentions(responses: DataFrame, stations: DataFrame, *keep: str) -> DataFrame:
    """Every train marker of every ok page with all of its extracted fields.

    Output columns: keep..., response_id, start_id, end_id, train_pos, names,
    page fares, tail fields, row fields, type and frequency fields.
    """
    pages = ok_pages(responses, "start_id", "end_id", *keep)
    pages = pages.select("*", *fare_columns(F.col("text")))
    fare_names = [n for _, n in FARE_CLASSES] + ["total_distance_km"]
    m = explode_mentions(pages, "start_id", "end_id", *keep, *fare_names)
    return mention_fields(m, stations).drop("head", "tail")


def mention_fields(mentions: DataFrame, stations: DataFrame) -> DataFrame:
    """``explode_mentions`` rows with names and all fields read from their heads and tails."""
    m = with_pair_names(mentions, stations)
    m = m.withColumn("_row", packed_row(F.col("head")))
    m = m.select("*", *tail_fields(F.col("tail")), *row_fields(F.col("head"), F.col("start_station_name"))).drop("_row")
    m = m.select("*", *type_fields(F.col("rest")))
    m = m.withColumn("_rest", collapse_ws("rest_wo_type"))
    m = m.select("*", *frequency_fields(F.col("_rest"))).drop("_rest")
    return m.withColumn("train_pos", F.col("train_pos").cast("int"))


def timetable_fields(mentions: DataFrame) -> DataFrame:
    return mentions.select(
        "response_id", "train_pos", "your_station", "start_arrival_time", "start_departure_time",
        "dest_station", "dest_time", "end_station_name_row", "end_arrival_time", "rest",
    )


def train_type(mentions: DataFrame) -> DataFrame:
    return mentions.filter(F.col("rest").isNotNull()).select(
        "response_id", "train_pos", "train_type", "rest_wo_type"
    )


def frequency_and_name(mentions: DataFrame) -> DataFrame:
    return mentions.filter(F.col("rest").isNotNull()).select(
        "response_id", "train_pos", "frequency", "train_name"
    )


def route_columns(mentions: DataFrame) -> list[Column]:
    """The 21 route columns from a ``route_mentions`` frame."""
    src = dict(start_station_id="start_id", end_station_id="end_id")
    return [F.col(src.get(c, c)).alias(c) for c in ROUTE_COLUMNS]


def project_routes(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """The 21 route columns for every train marker of every ok page, before dedup."""
    m = route_mentions(responses, stations)
    return m.select(*route_columns(m), "response_id", "train_pos")
