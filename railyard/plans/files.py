"""Jobs that read and write files: station publishing, shard runs, the merge, stop files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from railyard.operators import dedup as D
from railyard.operators import stations as ST
from railyard.operators import stops as S
from railyard.plans import routes as R
from railyard.plans import stops as PS
from railyard.sources import csv_io
from railyard.schemas import ROUTE_COLUMNS


def run_build_stations(forms: DataFrame, out_csv: str) -> DataFrame:
    """Publish the station table from the latest form capture; returns it."""
    table = ST.build_stations(forms)
    csv_io.publish_csv(table.orderBy("station_pos"), out_csv)
    return table


def run_route_shard(responses: DataFrame, stations: DataFrame, scanned_journal: DataFrame, out_dir: str, *,
                    shards: int, shard_index: int, as_of) -> DataFrame:
    """One shard's route run with its files; returns the run counters of the shard.

    Layout under ``out_dir/shard_<i>_of_<N>/``: ``routes.partial`` (route rows,
    appended), ``journal`` (one line per pair, appended after the rows) and
    ``routes`` (the final deduplicated table, replaced).
    """
    tag = f"shard_{shard_index}_of_{shards}"
    base = os.path.join(out_dir, tag)
    run = R.route_run(responses, stations, scanned_journal, shards=shards, shard_index=shard_index, as_of=as_of)
    rows = R.build_routes(run).orderBy("pair_idx", "train_pos").select(*ROUTE_COLUMNS)
    csv_io.append_rows(rows, os.path.join(base, "routes.partial"))
    entries = R.journal_entries(run, as_of)
    csv_io.append_rows(entries.orderBy("pair_idx").select("logged_at", "start_id", "end_id", "rows_written", "source"),
                       os.path.join(base, "journal"))
    partial = csv_io.scan_route_csv(responses.sparkSession, os.path.join(base, "routes.partial", "*", "*.csv"))
    final = D.merge_routes(partial, check=False).select(*ROUTE_COLUMNS)
    csv_io.publish_csv(final, os.path.join(base, "routes"))
    return R.run_summary(run, entries).filter(F.col("shard").isNotNull())


def run_merge(spark: SparkSession, pattern: str, out_csv: str, keep: str = "first") -> dict:
    """Merge shard route files into one table; returns files read and rows written.

    ``keep='last'`` lets a later crawl's rows replace earlier ones.
    """
    rows = csv_io.scan_route_csv(spark, pattern)
    merged = D.merge_routes(rows, check=False, keep=keep)
    csv_io.publish_csv(merged.select(*ROUTE_COLUMNS), out_csv)
    summary = D.merge_summary(rows).first()
    if summary is None or summary["n_files"] == 0:
        raise FileNotFoundError(f"no shard file matches {pattern!r}")
    return summary.asDict()


def run_build_stops(routes: DataFrame, responses: DataFrame, details: DataFrame, as_of,
                    per_train_dir: str, all_stops_csv: str) -> DataFrame:
    """Per-train stop files (replacing only the trains captured now) and the combined stop table."""
    trains = PS.build_stops(routes, responses, details, as_of)
    per_train = trains.select("train_no", F.inline("stops")).select("train_no", "stop_seq", "arrival", "departure", "station")
    csv_io.write_stops_by_train(per_train, per_train_dir)
    combined = S.all_stops(S.parsed_details(details), as_of)
    csv_io.publish_csv(combined, all_stops_csv)
    return trains


def run_refresh_routes(base: DataFrame, updates: DataFrame, table_path: str) -> str:
    """Upsert ``updates`` into ``base`` and publish the result as a new version readers switch to at once."""
    return csv_io.publish_versioned(D.refresh_routes(base, updates), table_path)


def run_compact_journal(scanned_journal: DataFrame, table_path: str) -> str:
    """Publish a fresh compaction of the journal, replacing the previous one for readers."""
    from railyard.operators.journal import compact_journal

    return csv_io.publish_versioned(compact_journal(scanned_journal), table_path)


def run_validate_routes(shard_rows: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Split shard rows into a clean table and a quarantine carrying the reasons."""
    from railyard.operators.timetable import validate_routes

    checked = shard_rows.join(validate_routes(shard_rows), ["file_path", "line_no"])
    checked.filter(F.col("valid")).drop("valid", "reasons").write.mode("overwrite").parquet(clean_path)
    checked.filter(~F.col("valid")).drop("valid").write.mode("overwrite").parquet(quarantine_path)


def run_latest_stop_files(details: DataFrame, as_of, per_train_dir: str) -> DataFrame:
    """Write each train's latest stop list to its own folder, replacing only trains present now."""
    latest = S.latest_stop_list(S.nest_stops(S.parsed_details(details)), as_of)
    rows = latest.select("train_no", F.inline("stops")).select("train_no", "stop_seq", "arrival", "departure", "station")
    csv_io.write_stops_by_train(rows, per_train_dir)
    return latest
