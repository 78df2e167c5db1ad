"""Jobs compared with independent DuckDB statements of their results."""

from __future__ import annotations

import pytest
from railyard.operators import dedup, journal
from tests.conftest import assert_matches_sql, scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bucketed_ranks_cross_buckets(spark, scale):
    """Tiny buckets force the carry between buckets; results must not change."""
    from railyard.sources import Tables

    base = scale_dir(scale)
    t = Tables(spark, base)
    ranked = dedup.ingest_rank(t.shard_rows, lines_per_bucket=7).select("file_path", "line_no", "ingest_rank")
    assert_matches_sql(ranked, "SELECT file_path, line_no, row_number() OVER (ORDER BY file_path, line_no) AS ingest_rank FROM shard_rows", base)
    prog = journal.running_progress(t.crawl_journal, lines_per_bucket=5)
    assert_matches_sql(prog, journal.RUNNING_PROGRESS_SQL, base)
