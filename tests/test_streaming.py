"""Tests that streaming output matches batch results despite late data, redelivery and failures."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from tallyloom import streaming
from tallyloom.operators.app_log import user_days, with_install_source
from tallyloom.plans import feed
from tallyloom.plans.app.tables import load_canonical_events
from tallyloom.plans.feed.sql import DASHBOARD_CHARTS, ENGAGEMENT_ROLLUP, VISITS_ROLLUP
from tallyloom.plans.telecom.sql import MONTHLY_USAGE
from tallyloom.sources import files
from tallyloom.sources.store import (
    RETAINED_VERSIONS,
    MAX_WRITES_PER_PARTITION,
    MicroBatch,
    VersionedTable,
)
from tallyloom.sources.tables import read_table
from tallyloom.streaming.incremental import deduplicate_across_batches, read_stream
from tallyloom.streaming.tables import (
    EngagementRollup,
    MonthlyUsageRollup,
    VisitsRollup,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal

FIRST_BATCH = MicroBatch("test", 0)


@pytest.fixture
def deliver(rough_dir, tmp_path_factory):
    """Return a function that writes half of an edge-case table to the stream's input directory.

    The rows are not ordered by event time.
    """
    input_dir = tmp_path_factory.mktemp("inbox")

    def write_half(table_name, half):
        arrow_table = pq.read_table(Path(rough_dir) / f"{table_name}.parquet")
        file_name = f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(
            arrow_table.take(list(range(half, len(arrow_table), 2))),
            input_dir / file_name,
        )
        return str(input_dir)

    return write_half


def test_late_visits_update_previously_written_minutes(
    spark, rough_dir, deliver, tmp_path
):
    for half in (0, 1):
        input_dir = deliver("feed_log", half)
        streaming.stream_visits_rollup(spark, input_dir, store_dir=str(tmp_path))
    noop_rerun_df = streaming.stream_visits_rollup(
        spark, input_dir, store_dir=str(tmp_path)
    )
    assert_matches_sql(noop_rerun_df, VISITS_ROLLUP, rough_dir)


def test_dashboard_charts_from_streamed_rollups_match_sql(
    spark, rough_dir, deliver, tmp_path
):
    for half in (0, 1):
        input_dir = deliver("feed_log", half)
    for job in (streaming.stream_visits_rollup, streaming.stream_engagement_rollup):
        job(spark, input_dir, store_dir=str(tmp_path))
    charts_df = feed.feed_charts(
        spark,
        str(tmp_path),
        topics=["gadgets", "pets", "hiphop", "Рукоделие"],
        age_segments=["18-25", "26-30", "31-35"],
        start=datetime(2019, 9, 24),
        end=datetime(2019, 9, 29),
    )
    assert_matches_sql(charts_df, DASHBOARD_CHARTS, rough_dir)


@pytest.mark.parametrize("session", ["spark", "large_data_spark"])
def test_redelivered_usage_records_are_deduplicated(
    request, rough_dir, deliver, tmp_path, session
):
    for half in (0, 1, 0):
        input_dir = deliver("usage_records", half)
    usage_df = streaming.stream_usage_meter(
        request.getfixturevalue(session),
        input_dir,
        store_dir=str(tmp_path),
        files_per_batch=1,
    )
    assert_matches_sql(usage_df, MONTHLY_USAGE, rough_dir)


def test_daily_activity_counts_events_and_users_once(
    spark, rough_dir, deliver, tmp_path
):
    for half in (1, 0):
        input_dir = deliver("app_events", half)
    activity_df = streaming.stream_daily_activity(
        spark, input_dir, data_dir=rough_dir, store_dir=str(tmp_path), files_per_batch=1
    )
    user_days_df = user_days(load_canonical_events(spark, rough_dir))
    expected_df = (
        with_install_source(user_days_df, read_table(spark, rough_dir, "app_users"))
        .groupBy("event_date", "event_name", coalesce("install_source", lit("unknown")))
        .agg(F.sum("n_events"), count_distinct("user_id"))
    )
    assert_rows_equal(activity_df, expected_df.collect())


@pytest.mark.parametrize("failing_table", ["engagement_seen_users", "engagement"])
@pytest.mark.parametrize("after_commit", [False, True])
def test_restart_after_failure_processes_records_exactly_once(
    spark, rough_dir, deliver, tmp_path, monkeypatch, failing_table, after_commit
):
    original_create_text = files.create_text

    def fail_in_second_batch(session, path, text):
        should_fail = (
            f"/{failing_table}/" in path and json.loads(text)["last_batch"] == 1
        )
        if after_commit or not should_fail:
            original_create_text(session, path, text)
        if should_fail:
            raise OSError("simulated crash")

    for half in (0, 1):
        input_dir = deliver("feed_log", half)
    options = {"store_dir": str(tmp_path), "files_per_batch": 1}
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(files, "create_text", fail_in_second_batch)
        streaming.stream_engagement_rollup(spark, input_dir, **options)
    recovered_df = streaming.stream_engagement_rollup(spark, input_dir, **options)
    assert_matches_sql(recovered_df, ENGAGEMENT_ROLLUP, rough_dir)


def test_small_batch_is_deduplicated_against_large_history(spark, table, tmp_path):
    seen_table = VersionedTable(
        spark, str(tmp_path), "n bigint, note string", col("n") % 2
    )
    deduplicate_across_batches(
        seen_table,
        table("n int, note string", [(n, None) for n in range(100)]),
        FIRST_BATCH,
    )
    batch_df = table(
        "n int, note string", [(4, None), (4, ""), (200, None), (200, None)]
    )
    for _ in range(2):
        assert_rows_equal(
            deduplicate_across_batches(seen_table, batch_df, MicroBatch("test", 1)),
            [(4, ""), (200, None)],
        )
        assert len(seen_table.snapshot().partitions["1"]) == 1


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, rough_dir, tmp_path):
    rollup = VisitsRollup(spark, str(tmp_path))
    log_df = read_table(spark, rough_dir, "feed_log")
    rollup.add_batch(log_df, MicroBatch("test", 5))
    with pytest.raises(RuntimeError, match="saved progress"):
        rollup.add_batch(log_df, FIRST_BATCH)


def test_checkpoint_lost_after_first_batch_is_not_treated_as_replay(
    spark, rough_dir, deliver, tmp_path
):
    VisitsRollup(spark, str(tmp_path)).add_batch(
        read_table(spark, rough_dir, "feed_log"), FIRST_BATCH
    )
    with pytest.raises(StreamingQueryException, match="saved progress"):
        streaming.stream_visits_rollup(
            spark, deliver("feed_log", 0), store_dir=str(tmp_path)
        )


def test_one_new_record_writes_one_row(spark, rough_dir, tmp_path):
    rollup = MonthlyUsageRollup(spark, str(tmp_path))
    records_df = read_table(spark, rough_dir, "usage_records")
    rollup.add_batch(records_df, FIRST_BATCH)
    new_record_df = (
        records_df.filter("kind = 'message'").limit(1).withColumn("record_id", lit(-1))
    )
    rollup.add_batch(new_record_df, MicroBatch("test", 1))
    for table in (rollup.table, rollup.seen_records):
        assert table.snapshot().read_last_write().count() == 1 < table.read().count()


def test_cleanup_bounds_data_dir_count_and_preserves_dirs_from_other_runs(
    spark, data_dir, tmp_path
):
    def make_feed_log(n_topics):
        rows = [
            (1, 0, 1, "show", f"topic {i}", "news", "46+", None)
            for i in range(n_topics)
        ]
        return read_table(spark, data_dir(feed_log=rows), "feed_log")

    previous_run = VisitsRollup(spark, str(tmp_path))
    single_visit_df = make_feed_log(1)
    previous_run.add_batch(make_feed_log(20_000), FIRST_BATCH)
    previous_run.add_batch(single_visit_df, MicroBatch("test", 1))
    large_write, small_write = previous_run.table.snapshot().partitions["1970-01-01"]

    rollup = VisitsRollup(spark, str(tmp_path))
    for batch_id in range(2, 52):
        rollup.add_batch(single_visit_df, MicroBatch("test", batch_id))
    write_dirs = {path.name for path in (tmp_path / "visits" / "data").iterdir()}
    assert {large_write, small_write} <= write_dirs
    assert len(write_dirs) <= 2 * MAX_WRITES_PER_PARTITION + RETAINED_VERSIONS
    assert rollup.table.snapshot().writes() & {large_write, small_write} == {
        large_write
    }
    assert_rows_equal(
        rollup.table.read().groupBy("n_visits").count(), [(52, 1), (1, 19_999)]
    )


def test_running_query_processes_new_files_without_state_operators(
    spark, rough_dir, deliver, tmp_path
):
    rollup = EngagementRollup(spark, str(tmp_path))
    query = rollup.start(
        read_stream(spark, deliver("feed_log", 0), "feed_log"), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        deliver("feed_log", 1)
        query.processAllAvailable()
        assert not any(progress.stateOperators for progress in query.recentProgress)
    finally:
        query.stop()
    assert_matches_sql(rollup.table.read(), ENGAGEMENT_ROLLUP, rough_dir)
