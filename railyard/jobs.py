"""Runnable jobs: every query of the library as ``job(spark, base_dir, **params)``.

``base_dir`` is a folder holding the input tables as ``<name>.parquet``.
Each job reads what it needs with declared schemas and returns a DataFrame;
nothing is collected.  Jobs that iterate (graph searches) cut their lineage
into ``spark.checkpoint.dir``; streaming jobs keep their checkpoints and
outputs under that folder too.

Defaults: ``as_of`` is 2026-07-01T00:00:00Z, just after the captured period,
so the whole archive takes part; shard counts follow the crawl layout (16).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from railyard import schemas
from railyard.operators import archive as A
from railyard.operators import connections as C
from railyard.operators import dedup as D
from railyard.operators import extract as X
from railyard.operators import feed as FD
from railyard.operators import graph as G
from railyard.operators import health as HE
from railyard.operators import history as H
from railyard.operators import journal as J
from railyard.operators import outages as OU
from railyard.operators import outcomes as O
from railyard.operators import planning as P
from railyard.operators import reshard as RS
from railyard.operators import rides as RI
from railyard.operators import rule_changes as RC
from railyard.operators import stations as ST
from railyard.operators import stops as S
from railyard.operators import timetable as TT
from railyard.operators import trains as TR
from railyard.plans import routes as R
from railyard.plans import stops as PS
from railyard.session import cut_lineage, scratch_dir, work_dir
from railyard.sources import shard_folders as SF
from railyard.sources.tables import Tables, table_path
from railyard.streaming import jobs as SJ
from railyard.streaming.common import run_to_completion, stream_source

AS_OF = "2026-07-01T00:00:00"
SHARDS = 16


def _t(spark, base_dir) -> Tables:
    return Tables(spark, base_dir)


# ------------------------------------------------------------ outcomes and pages

def classify_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.classify_outcomes(_t(spark, base_dir).route_responses)


def fresh_or_stale(spark, base_dir, as_of=AS_OF, lifetime_days=14, offline=False):
    return O.fresh_or_stale(_t(spark, base_dir).route_responses, as_of, lifetime_days, offline)


def resolve_responses(spark, base_dir, as_of=AS_OF, lifetime_days=14, offline=False):
    return O.resolve_responses(_t(spark, base_dir).route_responses, as_of, lifetime_days, offline)


def site_outages(spark, base_dir, k=3):
    return OU.site_outages(_t(spark, base_dir).route_responses, k)


def extraction_health(spark, base_dir, max_drop=0.1):
    t = _t(spark, base_dir)
    return HE.extraction_health(t.route_responses, t.station_list, max_drop)


def reshard_crawl(spark, base_dir, shards=SHARDS, path=None):
    """Write the crawl's files for ``shards`` shards under ``path`` (default: a folder for this application), and list where each line went."""
    t = _t(spark, base_dir)
    return RS.reshard_crawl(t.shard_rows, t.crawl_journal, t.station_list, path or scratch_dir(spark, "reshard_crawl"), shards)


def decode_bodies(spark, base_dir):
    return X.decode_bodies(_t(spark, base_dir).route_responses)


def page_text(spark, base_dir):
    return X.page_text(_t(spark, base_dir).route_responses)


def _ok_pages(spark, base_dir):
    return X.ok_pages(_t(spark, base_dir).route_responses)


def train_mentions(spark, base_dir):
    return X.train_mentions(_ok_pages(spark, base_dir))


def _mentions(spark, base_dir):
    t = _t(spark, base_dir)
    return X.route_mentions(t.route_responses, t.station_list)


def timetable_fields(spark, base_dir):
    return X.timetable_fields(_mentions(spark, base_dir))


def train_type(spark, base_dir):
    return X.train_type(_mentions(spark, base_dir))


def frequency_and_name(spark, base_dir):
    return X.frequency_and_name(_mentions(spark, base_dir))


def page_fares(spark, base_dir):
    return X.page_fares(X.ok_pages(_t(spark, base_dir).route_responses, with_empty=True))


def project_routes(spark, base_dir):
    t = _t(spark, base_dir)
    return X.project_routes(t.route_responses, t.station_list)


def scan_page_archive(spark, base_dir, shards=None, since=None, until=None, path=None):
    """Archive the earlier run's pages under ``path`` (default: a folder for this application) and read back the chosen ones."""
    path = path or scratch_dir(spark, "page_archive")
    SF.write_page_archive(_t(spark, base_dir).route_responses, path)
    return SF.scan_page_archive(spark, path, shards, since, until)


def extraction_rule_changes(spark, base_dir):
    t = _t(spark, base_dir)
    return RC.extraction_rule_changes(t.route_responses, t.station_list)


def usable_pages(spark, base_dir):
    t = _t(spark, base_dir)
    return S.usable_pages(t.route_responses, S.parsed_details(t.detail_pages))


def unchanged_captures(spark, base_dir):
    return A.unchanged_captures(_t(spark, base_dir).route_responses)


def timetable_changes(spark, base_dir):
    t = _t(spark, base_dir)
    return A.timetable_changes(t.route_responses, t.station_list)


def recrawl_priority(spark, base_dir, as_of=AS_OF):
    return A.recrawl_priority(_t(spark, base_dir).route_responses, as_of)


def fare_changes(spark, base_dir):
    return A.fare_changes(_t(spark, base_dir).route_responses)


def approx_busy_pairs(spark, base_dir, phi=0.01):
    return A.approx_busy_pairs(_t(spark, base_dir).route_responses, phi)


def crawl_coverage(spark, base_dir):
    t = _t(spark, base_dir)
    return A.crawl_coverage(t.route_responses, t.station_list)


# ------------------------------------------------------------ route run

def _run(spark, base_dir, shards=1, shard_index=0, as_of=AS_OF):
    t = _t(spark, base_dir)
    return R.route_run(t.route_responses, t.station_list, J.scan_journal(t.crawl_journal),
                       shards=shards, shard_index=shard_index, as_of=as_of)


def build_routes(spark, base_dir, shards=1, shard_index=0, as_of=AS_OF):
    return R.build_routes(_run(spark, base_dir, shards, shard_index, as_of))


def rows_per_pair(spark, base_dir, shards=1, shard_index=0, as_of=AS_OF):
    return R.rows_per_pair(_run(spark, base_dir, shards, shard_index, as_of))


def journal_entries(spark, base_dir, shards=1, shard_index=0, as_of=AS_OF):
    return R.journal_entries(_run(spark, base_dir, shards, shard_index, as_of), as_of).select(
        "logged_at", "start_id", "end_id", "rows_written", "source"
    )


def run_summary(spark, base_dir, shards=SHARDS, as_of=AS_OF):
    run = _run(spark, base_dir, shards, None, as_of)
    return R.run_summary(run, R.journal_entries(run, as_of))


# ------------------------------------------------------------ journal

def _scanned(spark, base_dir):
    return J.scan_journal(_t(spark, base_dir).crawl_journal)


def scan_journal(spark, base_dir):
    return _scanned(spark, base_dir)


def last_attempt(spark, base_dir):
    return J.last_attempt(_scanned(spark, base_dir))


def compact_journal(spark, base_dir):
    return J.compact_journal(_scanned(spark, base_dir))


def running_progress(spark, base_dir):
    return J.running_progress(_t(spark, base_dir).crawl_journal)


def crawl_throughput(spark, base_dir):
    return J.crawl_throughput(_scanned(spark, base_dir))


def retry_candidates(spark, base_dir, k=3):
    return J.retry_candidates(_scanned(spark, base_dir), k)


def unjournaled_pairs(spark, base_dir):
    t = _t(spark, base_dir)
    return TT.unjournaled_pairs(t.shard_rows, t.crawl_journal)


# ------------------------------------------------------------ stations and planning

def select_options(spark, base_dir):
    return ST.select_options(_t(spark, base_dir).form_captures)


def clean_station_options(spark, base_dir):
    return ST.clean_station_options(ST.select_options(_t(spark, base_dir).form_captures))


def build_stations(spark, base_dir):
    return ST.build_stations(_t(spark, base_dir).form_captures)


def station_renames(spark, base_dir):
    t = _t(spark, base_dir)
    return ST.station_renames(t.form_captures, t.station_list)


def normalize_text(spark, base_dir):
    return ST.normalize_station_names(_t(spark, base_dir).station_list)


def station_pairs(spark, base_dir):
    return P.station_pairs(_t(spark, base_dir).station_list)


def number_pairs(spark, base_dir, shards=SHARDS):
    return P.number_pairs(_t(spark, base_dir).station_list, shards)


def assign_shards(spark, base_dir, shards=SHARDS, shard_index=None):
    return P.assign_shards(_t(spark, base_dir).station_list, shards, shard_index)


def plan_requests(spark, base_dir, shards=1, shard_index=0, as_of=AS_OF):
    t = _t(spark, base_dir)
    return P.plan_requests(t.station_list, J.scan_journal(t.crawl_journal), shards, shard_index, as_of)


def plan_followup(spark, base_dir, as_of=AS_OF, shards=SHARDS, done_sources=O.OK_SOURCES):
    t = _t(spark, base_dir)
    return P.plan_followup(t.station_list, J.scan_journal(t.crawl_journal), as_of, shards, done_sources)


# ------------------------------------------------------------ merge and route analytics

def union_shards(spark, base_dir):
    return D.union_shards(_t(spark, base_dir).shard_rows)


def merge_routes(spark, base_dir, pattern=None):
    return D.merge_routes(_t(spark, base_dir).shard_rows, pattern)


def merge_summary(spark, base_dir, pattern=None):
    return D.merge_summary(_t(spark, base_dir).shard_rows, pattern)


def route_history(spark, base_dir, runs=H.RUNS, pattern=None):
    return H.route_history(_t(spark, base_dir).shard_rows, runs, pattern)


def refresh_routes(spark, base_dir, since="2026-05-01T00:00:00", as_of=AS_OF):
    t = _t(spark, base_dir)
    base = D.merge_routes(t.shard_rows)
    m = X.route_mentions(t.route_responses.filter(
        (F.col("fetched_at") > O.as_timestamp(since)) & (F.col("fetched_at") <= O.as_timestamp(as_of))
    ), t.station_list, "fetched_at")
    return D.refresh_routes(base, m.select(*X.route_columns(m), "response_id", "train_pos", "fetched_at"))


def validate_routes(spark, base_dir):
    return TT.validate_routes(_t(spark, base_dir).shard_rows)


def _merged(spark, base_dir):
    return D.merged_view(_t(spark, base_dir).shard_rows)


def journey_times(spark, base_dir):
    return TT.journey_times(_merged(spark, base_dir))


def one_change_journeys(spark, base_dir):
    return C.one_change_journeys(_merged(spark, base_dir))


def check_route_times(spark, base_dir, as_of=AS_OF):
    return S.check_route_times(_merged(spark, base_dir), latest_stop_list(spark, base_dir, as_of), _t(spark, base_dir).station_list)


def fastest_train(spark, base_dir):
    return TT.fastest_train(_merged(spark, base_dir))


def first_last_train(spark, base_dir):
    return TT.first_last_train(_merged(spark, base_dir))


def station_board(spark, base_dir):
    return TT.station_board(_merged(spark, base_dir), _t(spark, base_dir).station_list)


def services_per_weekday(spark, base_dir):
    return TT.services_per_weekday(_merged(spark, base_dir))


def class_availability(spark, base_dir):
    return TT.class_availability(_merged(spark, base_dir))


def fare_per_km(spark, base_dir):
    return TT.fare_per_km(_merged(spark, base_dir))


def direction_mismatch(spark, base_dir):
    return TT.direction_mismatch(_merged(spark, base_dir))


def approx_distinct_trains(spark, base_dir):
    return TT.approx_distinct_trains(_t(spark, base_dir).shard_rows)


def departure_quantiles(spark, base_dir):
    return TT.departure_quantiles(_merged(spark, base_dir))


def train_directory(spark, base_dir, path=None):
    """Write the directory as CSV under ``path`` (default: a folder for this application), and return it."""
    directory = cut_lineage(TR.train_directory(_merged(spark, base_dir)))
    TR.publish_directory(directory, path or f"{scratch_dir(spark, 'train_directory')}/trains")
    return directory


def stops_from_routes(spark, base_dir):
    return TR.stops_from_routes(_merged(spark, base_dir))


def fare_from_distance(spark, base_dir):
    return TT.fare_from_distance(_merged(spark, base_dir))


# ------------------------------------------------------------ network

def _edges(spark, base_dir):
    return G.direct_edges(_t(spark, base_dir).shard_rows)


def fewest_changes(spark, base_dir):
    return G.fewest_changes(_edges(spark, base_dir))


def station_reachability(spark, base_dir):
    e = _edges(spark, base_dir)
    return G.station_reachability(_t(spark, base_dir).station_list, e, G.fewest_changes(e))


def network_components(spark, base_dir):
    return G.network_components(_t(spark, base_dir).station_list, _edges(spark, base_dir))


def station_hub_rank(spark, base_dir):
    from railyard.functions.text import train_key

    merged = _merged(spark, base_dir)
    w = merged.filter(F.col("start_station_id") != F.col("end_station_id")).groupBy(
        F.col("start_station_id").alias("s"), F.col("end_station_id").alias("e")
    ).agg(F.count_distinct(train_key("train_no")).cast("double").alias("w"))
    return G.station_hub_rank(_t(spark, base_dir).station_list, w)


# ------------------------------------------------------------ stops

def _parsed_details(spark, base_dir):
    return S.parsed_details(_t(spark, base_dir).detail_pages)


def table_rows(spark, base_dir):
    return S.table_rows(_parsed_details(spark, base_dir))


def filter_stop_rows(spark, base_dir):
    return S.filter_stop_rows(_parsed_details(spark, base_dir))


def nest_stops(spark, base_dir):
    return S.nest_stops(_parsed_details(spark, base_dir))


def latest_stop_list(spark, base_dir, as_of=AS_OF):
    return S.latest_stop_list(S.nest_stops(_parsed_details(spark, base_dir)), as_of)


def stop_times_board(spark, base_dir, as_of=AS_OF):
    return S.stop_times_board(latest_stop_list(spark, base_dir, as_of), _t(spark, base_dir).station_list)


def timetable_feed(spark, base_dir, as_of=AS_OF, path=None):
    """Write the whole feed under ``path`` (default: a folder for this application) and read back its stop times."""
    t = _t(spark, base_dir)
    feed = FD.timetable_feed(latest_stop_list(spark, base_dir, as_of), t.station_list, D.merged_view(t.shard_rows), as_of)
    return FD.read_stop_times(spark, FD.publish_feed(feed, path or scratch_dir(spark, "timetable_feed")))


def all_stops(spark, base_dir, as_of=AS_OF):
    return S.all_stops(_parsed_details(spark, base_dir), as_of)


def resolve_stop_stations(spark, base_dir):
    t = _t(spark, base_dir)
    return S.resolve_stop_stations(S.all_stops(S.parsed_details(t.detail_pages)), t.station_list)


def _segments(latest, stations):
    texts = latest.select(F.inline("stops")).select("station").distinct()
    return S.train_segments(latest, S.station_by_name(texts, stations))


def train_segments(spark, base_dir, as_of=AS_OF):
    return _segments(cut_lineage(latest_stop_list(spark, base_dir, as_of)), _t(spark, base_dir).station_list)


def line_map(spark, base_dir, as_of=AS_OF):
    t = _t(spark, base_dir)
    latest = cut_lineage(latest_stop_list(spark, base_dir, as_of))
    return RI.line_map(RI.calls_in_order(latest, t.station_list), _segments(latest, t.station_list), D.merged_view(t.shard_rows))


def missing_routes(spark, base_dir, as_of=AS_OF):
    t = _t(spark, base_dir)
    lists = cut_lineage(RI.calls_in_order(latest_stop_list(spark, base_dir, as_of), t.station_list))
    return RI.missing_routes(lists, t.shard_rows, t.route_responses, as_of)


def earliest_arrival(spark, base_dir, source=None, start_minute=360, as_of=AS_OF):
    """Journeys from ``source`` (default: the station with most departures) at ``start_minute``."""
    seg = cut_lineage(train_segments(spark, base_dir, as_of))
    if source is None:
        row = (
            seg.filter(F.col("from_id").isNotNull()).groupBy("from_id").count()
            .orderBy(F.col("count").desc(), "from_id").select("from_id").first()
        )
        source = row["from_id"] if row else 0
    return G.earliest_arrival(seg, int(source), int(start_minute))


def train_cards(spark, base_dir):
    pages = S.card_pages(_t(spark, base_dir).route_responses)
    return S.train_cards(pages.select("response_id", "html")).select("response_id", "card_pos", "train_no")


def detail_links(spark, base_dir):
    pages = S.card_pages(_t(spark, base_dir).route_responses)
    return S.train_cards(pages.select("response_id", "html")).select("response_id", "card_pos", "train_no", "href")


def link_detail_pages(spark, base_dir, as_of=AS_OF):
    t = _t(spark, base_dir)
    cards = S.train_cards(S.card_pages(t.route_responses).select("response_id", "url", "html"))
    return S.link_detail_pages(cards, S.parsed_details(t.detail_pages), as_of)


def build_stops(spark, base_dir, as_of=AS_OF):
    t = _t(spark, base_dir)
    return PS.build_stops(t.stop_routes, t.route_responses, t.detail_pages, as_of)


# ------------------------------------------------------------ streams

def _stream_dirs(spark, name):
    root = work_dir(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def stream_routes(spark, base_dir, max_files_per_trigger=None, source=None):
    out, ck = _stream_dirs(spark, "stream_routes")
    src = stream_source(spark, source or table_path(base_dir, "route_responses"), schemas.ROUTE_RESPONSES, max_files_per_trigger)
    run_to_completion(SJ.start_stream_routes(src, _t(spark, base_dir).station_list, out, ck))
    return SJ.read_stream_routes(spark, out)


def stream_dedup(spark, base_dir, max_files_per_trigger=None, source=None):
    out, ck = _stream_dirs(spark, "stream_dedup")
    src = stream_source(spark, source or table_path(base_dir, "shard_rows"), schemas.SHARD_ROWS, max_files_per_trigger)
    run_to_completion(SJ.start_stream_dedup(src, out, ck))
    return SJ.read_stream_dedup(spark, out)


def stream_resume_gate(spark, base_dir, max_files_per_trigger=None, source=None):
    out, ck = _stream_dirs(spark, "stream_resume_gate")
    src = stream_source(spark, source or table_path(base_dir, "crawl_journal"), schemas.CRAWL_JOURNAL, max_files_per_trigger)
    run_to_completion(SJ.start_stream_resume_gate(src, out, ck))
    return SJ.read_stream_resume_gate(spark, out)


def stream_progress(spark, base_dir, max_files_per_trigger=None, source=None):
    out, ck = _stream_dirs(spark, "stream_progress")
    src = stream_source(spark, source or table_path(base_dir, "crawl_journal"), schemas.CRAWL_JOURNAL, max_files_per_trigger)
    run_to_completion(SJ.start_stream_progress(src, out, ck))
    return SJ.read_stream_progress(spark, out)


def stream_latest_stops(spark, base_dir, max_files_per_trigger=None, source=None):
    out, ck = _stream_dirs(spark, "stream_latest_stops")
    src = stream_source(spark, source or table_path(base_dir, "detail_pages"), schemas.DETAIL_PAGES, max_files_per_trigger)
    run_to_completion(SJ.start_stream_latest_stops(src, out, ck))
    return SJ.read_stream_latest_stops(spark, out)
