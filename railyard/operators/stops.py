"""Train stop lists from result pages and captured detail pages.

Result pages give train cards and the link each card opens; detail pages give
the stop table.  The nested parse runs once per page in an Arrow-batched UDF
(``pageudfs``); everything after it — link resolution, the card-to-page join,
row filtering, ordering and the latest-capture choice — is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from railyard.functions.pageudfs import cards_udf, table_udf
from railyard.functions.text import collapse_ws, fold_case
from railyard.operators.extract import decode_body, usable_result_flag, usable_results, with_page_text
from railyard.operators.outcomes import as_timestamp, with_outcome
from railyard.schemas import STOP_LIST

STOP_FIELDS = ["stop_seq", "arrival", "departure", "station"]


def query_param(url, name: str) -> Column:
    """Value of a query parameter of a URL, null if absent."""
    u = F.col(url) if isinstance(url, str) else url
    rx = rf"[?&]{name}=([^&#]*)"
    return F.when(u.rlike(rx), F.regexp_extract(u, rx, 1))


# ------------------------------------------------------------ detail pages


def distinct_pages(details: DataFrame) -> DataFrame:
    """Detail captures with identical repeated rows counted once."""
    return details.dropDuplicates(["page_id"])


def parsed_details(details: DataFrame) -> DataFrame:
    """One row per distinct capture with its first table's rows and usability.

    Repeated captures are identical rows, so they are dropped after the parse:
    the shuffle by page_id then moves the extracted rows, not the raw HTML.
    """
    d = details
    parsed = d.select("page_id", "url", "fetched_at", table_udf("html").alias("t")).select(
        "page_id", "url", "fetched_at", F.col("t.usable").alias("usable"), F.col("t.rows").alias("rows")
    )
    return distinct_pages(parsed)


def table_rows(parsed: DataFrame) -> DataFrame:
    return parsed.select("page_id", F.posexplode("rows").alias("row_pos", "cells")).select(
        "page_id", F.col("row_pos").cast("int").alias("row_pos"), "cells"
    )


def _is_stop_row(cells: Column) -> Column:
    return (
        (F.size(cells) >= 3)
        & ~F.lower(F.get(cells, 0)).startswith("arrival")
        & (F.lower(F.get(cells, 2)) != "station")
    )


def stop_arrays(parsed: DataFrame) -> DataFrame:
    """Each capture's ordered stop list (empty for unusable pages or pages without stops)."""
    kept = F.filter(F.col("rows"), _is_stop_row)
    stops = F.transform(
        kept,
        lambda c, i: F.struct(
            i.cast("int").alias("stop_seq"), F.get(c, 0).alias("arrival"),
            F.get(c, 1).alias("departure"), F.get(c, 2).alias("station"),
        ),
    )
    stops = F.when(F.col("usable"), stops).otherwise(F.array().cast(STOP_LIST))
    return parsed.select(
        "page_id", "url", "fetched_at", query_param("url", "trainNo").alias("train_no"),
        F.coalesce(stops, F.array().cast(STOP_LIST)).alias("stops"),
    )


def nest_stops(parsed: DataFrame) -> DataFrame:
    s = stop_arrays(parsed)
    return s.select("page_id", "url", "fetched_at", "train_no", F.size("stops").cast("int").alias("n_stops"), "stops")


def filter_stop_rows(parsed: DataFrame) -> DataFrame:
    s = stop_arrays(parsed)
    return s.select("page_id", "train_no", F.inline("stops")).select(
        "page_id", "stop_seq", "train_no", "arrival", "departure", "station"
    )


def all_stops(parsed: DataFrame, as_of=None) -> DataFrame:
    s = stop_arrays(parsed)
    if as_of is not None:
        s = s.filter(F.col("fetched_at") <= as_timestamp(as_of))
    return s.select("page_id", "fetched_at", "train_no", F.inline("stops")).select(
        "page_id", "fetched_at", "train_no", "stop_seq", "arrival", "departure", "station"
    )


def latest_stop_list(nested: DataFrame, as_of=None) -> DataFrame:
    """Per train, the whole non-empty list of its latest capture (ties: larger page_id).

    An aggregation with map-side combine: a train captured many times is
    reduced before the shuffle, never gathered whole.
    """
    s = nested.filter(F.col("n_stops") > 0)
    if as_of is not None:
        s = s.filter(F.col("fetched_at") <= as_timestamp(as_of))
    best = F.max_by(F.struct("page_id", "fetched_at", "stops"), F.struct("fetched_at", "page_id"))
    return s.groupBy("train_no").agg(best.alias("b")).select(
        "train_no", "b.page_id", "b.fetched_at", "b.stops"
    )


# ------------------------------------------------------------ result pages


def usable_pages(responses: DataFrame, parsed_detail: DataFrame) -> DataFrame:
    results = with_page_text(responses.filter(F.col("body").isNotNull()).select("response_id", "body"))
    r = results.select(F.lit("result").alias("kind"), F.col("response_id").alias("id"),
                       usable_result_flag(F.col("text")).alias("usable"))
    d = parsed_detail.select(F.lit("detail").alias("kind"), F.col("page_id").alias("id"), "usable")
    return r.unionByName(d)


def card_pages(responses: DataFrame, check_usable: bool = True) -> DataFrame:
    """Ok, usable result pages with their decoded HTML (input of the card parse).

    ``check_usable=False`` is for pages already chosen as usable.
    """
    r = with_outcome(responses).filter(F.col("parse") & F.col("body").isNotNull())
    r = r.select("response_id", "url", "start_id", "end_id", "fetched_at", "body")
    if not check_usable:
        return r.select("*", decode_body("body").alias("html")).drop("body")
    r = with_page_text(r.withColumn("_b", F.col("body")), body="_b")
    return usable_results(r).select(
        "response_id", "url", "start_id", "end_id", "fetched_at", decode_body("body").alias("html")
    )


def train_cards(pages: DataFrame) -> DataFrame:
    """One row per train card with its number and raw link (``pages`` from ``card_pages``)."""
    keep = [c for c in pages.columns if c != "html"]
    return pages.select(*keep, F.posexplode(cards_udf("html")).alias("card_pos", "c")).select(
        *keep, F.col("card_pos").cast("int").alias("card_pos"),
        F.col("c.train_no").alias("train_no"), F.col("c.href").alias("href"),
    )


def resolve_url(base: Column, ref: Column) -> Column:
    """RFC 3986 resolution of a reference against an absolute http(s) base URL.

    Covers the URI reference forms found in pages: absolute (with a scheme),
    network-path (//host), absolute-path (/x), query-only (?q), fragment-only
    (#f), and relative paths with ``.``/``..`` segments.
    """
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    authority = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/?#]*)", 1)
    bpath = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.\-]*:(?://[^/?#]*)?([^?#]*)", 1)
    bquery = F.regexp_extract(base, r"^[^?#]*(\?[^#]*)?", 1)
    rpath = F.regexp_extract(ref, r"^([^?#]*)", 1)
    rrest = F.regexp_extract(ref, r"^[^?#]*(.*)$", 1)
    rquery_frag = rrest
    # merge: base path up to its last '/', then the reference path
    merged = F.when(
        (authority != "") & (bpath == ""), F.concat(F.lit("/"), rpath)
    ).otherwise(F.concat(F.regexp_extract(bpath, r"^(.*/)?", 1), rpath))
    target_path = F.when(rpath.startswith("/"), rpath).otherwise(merged)
    target_path = _remove_dot_segments(target_path)
    prefix = F.concat(scheme, F.lit(":"), authority)
    resolved = (
        F.when(ref.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), _normalize_absolute(ref))
        .when(ref.startswith("//"), F.concat(scheme, F.lit(":"), _normalize_absolute(ref)))
        .when(rpath == "", F.concat(
            prefix, bpath,
            F.when(rrest.startswith("?"), rrest).otherwise(F.concat(bquery, rrest)),
        ))
        .otherwise(F.concat(prefix, target_path, rquery_frag))
    )
    return F.when(ref.isNotNull(), resolved)


def _normalize_absolute(ref: Column) -> Column:
    """Dot segments removed from the path of an absolute or network-path reference."""
    head = F.regexp_extract(ref, r"^((?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?)", 1)
    path = F.regexp_extract(ref, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)", 1)
    rest = F.regexp_extract(ref, r"^[^?#]*(.*)$", 1)
    return F.concat(head, _remove_dot_segments(path), rest)


def _remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4, over the path's segments with an array fold."""
    segs = F.split(path, "/", -1)
    absolute = path.startswith("/")
    trailing = F.element_at(segs, -1).isin(".", "..")

    def step(acc, s):
        return F.when(s == ".", acc).when(
            s == "..",
            F.when(F.size(acc) > 0, F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))).otherwise(acc),
        ).otherwise(F.concat(acc, F.array(s)))

    body = F.when(absolute, F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))).otherwise(segs)
    kept = F.aggregate(body, F.array().cast("array<string>"), step)
    kept = F.when(trailing, F.concat(kept, F.array(F.lit("")))).otherwise(kept)
    out = F.array_join(kept, "/")
    return F.when(path == "", path).otherwise(F.when(absolute, F.concat(F.lit("/"), out)).otherwise(out))


def capture_by_url(parsed_detail: DataFrame, as_of, usable_only: bool = False) -> DataFrame:
    """Per URL, the capture with the latest fetched_at <= as_of (ties: larger page_id)."""
    d = parsed_detail.filter(F.col("fetched_at") <= as_timestamp(as_of))
    if usable_only:
        d = d.filter(F.col("usable"))
    return d.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))


def link_detail_pages(cards: DataFrame, parsed_detail: DataFrame, as_of, usable_only: bool = False) -> DataFrame:
    """Each card's link resolved against its page URL and joined to the latest capture."""
    c = cards.withColumn("url_resolved", resolve_url(F.col("url"), F.col("href")))
    caps = capture_by_url(parsed_detail, as_of, usable_only).withColumnRenamed("url", "url_resolved")
    return c.join(caps, "url_resolved", "left").select(
        "response_id", "card_pos", "train_no", F.col("url_resolved").alias("url"), "page_id"
    )


# ------------------------------------------------------------ stations on detail pages


def fold_name(c) -> Column:
    """Name key: white space collapsed, trimmed, case folded."""
    return fold_case(collapse_ws(c))


def _name_matches(stations: DataFrame) -> DataFrame:
    """Per folded station name: how many ids it stands for, and the least."""
    return stations.groupBy(fold_name("station_name").alias("_k")).agg(
        F.count_distinct("station_id").alias("n_matches"), F.min("station_id").alias("_sid")
    )


def station_by_name(stops: DataFrame, stations: DataFrame) -> DataFrame:
    """``stops`` with the id of the one station that bears each stop's name, and how many do."""
    named = stops.withColumn("_k", fold_name("station")).join(_name_matches(stations), "_k", "left")
    n = F.coalesce("n_matches", F.lit(0))
    return named.select(*stops.columns, F.when(n == 1, F.col("_sid")).alias("station_id"), n.cast("int").alias("n_matches"))


def stop_times_board(latest: DataFrame, stations: DataFrame) -> DataFrame:
    """Every call of every train, from the trains' latest stop lists, with the station's id where its name has one.

    A train that calls at a station twice has two rows; stops whose name
    matches no station or several stay, with a null id.
    """
    calls = latest.filter(F.col("train_no").isNotNull()).select("train_no", F.inline("stops"))
    return station_by_name(calls, stations).select("station_id", "station", "train_no", "stop_seq", "arrival", "departure")


def resolve_stop_stations(stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Each distinct station text of the stop table mapped to a station id when unique."""
    texts = stops.groupBy("station").agg(F.count(F.lit(1)).alias("n_stops"))
    n = F.col("n_matches")
    return station_by_name(texts, stations).select(
        "station",
        "station_id",
        "n_matches",
        F.when(n == 1, "unique").when(n == 0, "none").otherwise("ambiguous").alias("status"),
        "n_stops",
    )


def check_route_times(merged: DataFrame, latest: DataFrame, stations: DataFrame) -> DataFrame:
    """Every merged route row beside its train's own stop list: whether the list shows the ride, and at the same times.

    A ride is a stop at the start station with a later one at the end station;
    a train that calls somewhere twice can have several.  ``listed_departure``
    and ``listed_arrival`` come from the ride that agrees with the row, else
    from the first one.
    """
    calls = station_by_name(latest.where(F.col("train_no").isNotNull()).select("train_no", F.inline_outer("stops")), stations)
    lists = calls.groupBy("train_no").agg(F.sort_array(F.collect_list(F.struct("stop_seq", "station_id", "arrival", "departure"))).alias("_list"))
    rows = merged.select("start_station_id", "end_station_id", "train_no", "start_departure_time", "dest_time").join(lists, "train_no", "left")

    ends = F.filter("_list", lambda s: s["station_id"] == F.col("end_station_id"))
    rows = rows.withColumn("_ends", ends).withColumn("_last", F.array_max(F.transform("_ends", lambda s: s["stop_seq"])))
    starts = F.filter("_list", lambda s: (s["station_id"] == F.col("start_station_id")) & (s["stop_seq"] < F.col("_last")))
    rows = rows.withColumn("_starts", starts).withColumn("_from", F.get("_starts", F.lit(0)))
    rows = rows.withColumn("_to", F.get(F.filter("_ends", lambda s: s["stop_seq"] > F.col("_from.stop_seq")), F.lit(0)))
    left = F.array_min(F.transform(F.filter("_starts", lambda s: s["departure"] == F.col("start_departure_time")), lambda s: s["stop_seq"]))
    reached = F.array_max(F.transform(F.filter("_ends", lambda s: s["arrival"] == F.col("dest_time")), lambda s: s["stop_seq"]))
    status = (
        F.when(F.col("_list").isNull(), "no_list").when(F.col("_from").isNull(), "no_ride")
        .when(F.col("start_departure_time").isNull() | F.col("dest_time").isNull(), "no_time")
        .when(left < reached, "agrees").otherwise("differs")
    )
    agrees = F.col("status") == "agrees"
    return rows.withColumn("status", status).select(
        "start_station_id", "end_station_id", "train_no", "status",
        F.when(agrees, F.col("start_departure_time")).otherwise(F.col("_from.departure")).alias("listed_departure"),
        F.when(agrees, F.col("dest_time")).otherwise(F.col("_to.arrival")).alias("listed_arrival"),
    )


def train_segments(latest: DataFrame, resolved: DataFrame) -> DataFrame:
    """Consecutive hops of each train's latest stop list with running minutes."""
    from railyard.functions.text import minute_of_day

    n = F.size("stops")
    hops = F.arrays_zip(F.slice("stops", 1, n - 1), F.slice("stops", 2, n - 1)).cast(
        "array<struct<a:struct<stop_seq:int,arrival:string,departure:string,station:string>,"
        "b:struct<stop_seq:int,arrival:string,departure:string,station:string>>>"
    )
    h = latest.filter(n >= 2).select("train_no", F.explode(hops).alias("h")).select(
        "train_no", F.col("h.a.stop_seq").alias("seq"),
        F.col("h.a.station").alias("from_station"), F.col("h.b.station").alias("to_station"),
        F.col("h.a.departure").alias("dep"), F.col("h.b.arrival").alias("arr"),
    )
    ids = resolved.select("station", "station_id")
    f = ids.select(F.col("station").alias("from_station"), F.col("station_id").alias("from_id"))
    t = ids.select(F.col("station").alias("to_station"), F.col("station_id").alias("to_id"))
    mins = F.pmod(minute_of_day("arr") - minute_of_day("dep"), F.lit(1440)).cast("int")
    return h.join(f, "from_station", "left").join(t, "to_station", "left").select(
        "train_no", "seq", "from_station", "to_station", "from_id", "to_id", "dep", "arr", mins.alias("minutes")
    )
