"""Station list from captured search forms, its cleaning, ordering and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from railyard.functions.pageudfs import options_udf
from railyard.functions.text import normalize_text as _norm, trim_ws

PLACEHOLDER_LABEL = "--- Select ---"
INT_MAX = 2147483647


def select_options(forms: DataFrame) -> DataFrame:
    """Raw options of the station drop-down of every captured form, in page order."""
    opts = forms.select("page_id", options_udf("html").alias("opts"))
    return opts.select("page_id", F.posexplode("opts").alias("option_pos", "o")).select(
        "page_id", F.col("option_pos").cast("int").alias("option_pos"),
        F.col("o.value").alias("value"), F.col("o.label").alias("label"),
    )


def clean_station_options(options: DataFrame) -> DataFrame:
    """Trimmed options with a plain integer id and a real label."""
    v = trim_ws("value")
    lab = trim_ws("label")
    ok_value = v.rlike(r"^[0-9]+$") & (F.length(F.regexp_replace(v, "^0+(?=.)", "")) <= 10)
    sid = F.when(ok_value, v.try_cast("long"))
    df = options.select("page_id", "option_pos", sid.alias("_sid"), lab.alias("station_name"))
    return df.filter(
        F.col("_sid").isNotNull() & (F.col("_sid") <= INT_MAX)
        & (F.col("station_name") != "") & (F.col("station_name") != PLACEHOLDER_LABEL)
    ).select("page_id", "option_pos", F.col("_sid").cast("int").alias("station_id"), "station_name")


def latest_form(forms: DataFrame) -> DataFrame:
    """The capture with the latest fetched_at (ties: larger page_id)."""
    best = forms.agg(F.max(F.struct("fetched_at", "page_id")).alias("b")).select("b.page_id")
    return forms.join(best, "page_id", "left_semi")


def order_stations(stations: DataFrame) -> DataFrame:
    """Assign station_pos: code-point order of the name, ties by id.

    The station table is a small dimension (one row per station), so a single
    ordered window over it is bounded.
    """
    w = Window.orderBy("station_name", "station_id")
    return stations.select("station_id", "station_name", (F.row_number().over(w) - 1).cast("long").alias("station_pos"))


def build_stations(forms: DataFrame) -> DataFrame:
    """Station table from the latest form: cleaned, distinct, ordered by name."""
    cleaned = clean_station_options(select_options(latest_form(forms)))
    return order_stations(cleaned.select("station_id", "station_name").distinct())


def normalize_station_names(stations: DataFrame) -> DataFrame:
    return stations.select("station_id", "station_pos", "station_name", _norm("station_name").alias("name_norm"))


def station_renames(forms: DataFrame, stations: DataFrame) -> DataFrame:
    """Per form version after the first: station ids added, removed or renamed.

    Versions are ordered by (fetched_at, page_id); the first is compared with
    the station list.  Each version's id -> name set is aggregated once, then
    versions are paired with their predecessor by a join on version number.
    """
    cleaned = clean_station_options(select_options(forms))
    w = Window.orderBy("fetched_at", "page_id")
    versions = forms.select("page_id", "fetched_at", F.row_number().over(w).alias("v"))
    per_version = cleaned.join(versions, "page_id").groupBy("v", "page_id", "fetched_at", "station_id").agg(
        F.array_sort(F.collect_set("station_name")).alias("names")
    )
    base = stations.groupBy("station_id").agg(F.array_sort(F.collect_set("station_name")).alias("names")).select(
        F.lit(0).alias("v"), F.lit(None).cast("long").alias("page_id"),
        F.lit(None).cast("timestamp").alias("fetched_at"), "station_id", "names",
    )
    allv = per_version.unionByName(base)
    # Version 1 is compared with the station list (version 0).
    cur = allv.filter(F.col("v") >= 1).alias("c")
    prev = allv.select((F.col("v") + 1).alias("v"), "station_id", F.col("names").alias("old_names"))
    vinfo = versions.select("v", "page_id", "fetched_at")
    keys = (
        cur.select("v", "station_id")
        .unionByName(prev.join(vinfo.select("v"), "v").select("v", "station_id"))
        .distinct()
    )
    j = (
        keys.join(cur.select("v", "station_id", "names"), ["v", "station_id"], "left")
        .join(prev, ["v", "station_id"], "left")
        .join(vinfo, "v")
    )
    change = (
        F.when(F.col("old_names").isNull(), "added")
        .when(F.col("names").isNull(), "removed")
        .when(F.col("names") != F.col("old_names"), "renamed")
    )
    return j.select(
        "page_id", "fetched_at", "station_id", change.alias("change"),
        F.get(F.col("old_names"), 0).alias("old_name"), F.get(F.col("names"), 0).alias("new_name"),
    ).filter(F.col("change").isNotNull())


# ---------------------------------------------------------------- reference SQL (DuckDB)

NORMALIZE_TEXT_SQL = r"""
SELECT station_id, station_pos, station_name,
       trim(regexp_replace(coalesce(station_name, ''),
            '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
            ' ', 'g')) AS name_norm
FROM station_list
"""
