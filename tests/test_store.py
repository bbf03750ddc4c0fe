"""Tests for versioned tables and the shared checkpoint directory."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tallyloom import workspace
from tallyloom.operators.joins import sum_by_keys
from tallyloom.sources.store import MicroBatch, DailyTable
from tests.support.compare import assert_rows_equal

SCHEMA = "at timestamp, note string"


@pytest.fixture
def stored(spark, tmp_path):
    return DailyTable(spark, str(tmp_path), SCHEMA, "at")


@pytest.fixture
def notes(table):
    """Return a factory that builds a DataFrame from ``note=(day_of_month, hour)`` arguments."""

    def build_df(**times):
        return table(
            SCHEMA,
            [(datetime(2020, 1, *day_hour), note) for note, day_hour in times.items()],
        )

    return build_df


def collect_notes(df):
    return sorted(row.note for row in df.collect())


def test_read_distinguishes_empty_table_from_missing_table(stored, notes):
    with pytest.raises(FileNotFoundError):
        stored.read()
    stored.append(notes())
    assert stored.read().dtypes == [("at", "timestamp"), ("note", "string")]
    assert_rows_equal(stored.read(), [])


def test_replace_range_also_overwrites_partitions_without_new_rows(stored, notes):
    stored.append(
        notes(before=(1, 9), first=(1, 10), between=(2, 0), last=(3, 5), after=(3, 6))
    )
    start = datetime(2020, 1, 1, 10)
    end = datetime(2020, 1, 3, 5)
    for _ in range(2):
        stored.replace_range(notes(new=(1, 12), outside=(9, 0)), start, end)
        assert collect_notes(stored.read()) == ["after", "before", "new"]
    assert collect_notes(stored.read_range(start, None)) == ["after", "new"]


def test_replace_range_does_not_rewrite_partitions_outside_range(stored, notes):
    stored.append(notes(kept=(1, 0), replaced=(5, 0)))
    files_before = stored.snapshot().read(["2020-01-01"]).inputFiles()
    stored.replace_range(notes(new=(5, 1)), datetime(2020, 1, 4), None)
    assert stored.read_range(None, datetime(2020, 1, 2)).inputFiles() == files_before


def test_appended_increments_are_merged_on_read_and_replaced_together(
    spark, table, tmp_path
):
    schema = "at timestamp, n bigint"
    day = datetime(2020, 1, 1)
    totals = DailyTable(spark, str(tmp_path), schema, "at", sum_by_keys(["at"]))
    totals.append(
        table(schema, [(day, 1), (day.replace(hour=5), 1), (day.replace(day=2), 7)])
    )
    totals.append(table(schema, [(day, 2), (day.replace(hour=5), 4)]))
    assert_rows_equal(totals.read().select("n"), [(3,), (5,), (7,)])
    totals.replace_range(table(schema, [(day, 10)]), day, day)
    assert_rows_equal(totals.read().select("n"), [(10,), (5,), (7,)])


def test_failed_write_leaves_table_unchanged(stored, notes):
    stored.append(notes(old=(1, 0)))
    failing_df = notes(new=(1, 1)).withColumn(
        "note", raise_error("executor lost").cast("string")
    )
    with pytest.raises(Exception, match="executor lost"):
        stored.replace_range(failing_df, None, None)
    assert collect_notes(stored.read()) == ["old"]


def test_reads_are_snapshot_isolated(stored, notes):
    stored.append(notes(old=(1, 0)))
    snapshot_df = stored.read()
    stored.replace_range(notes(new=(1, 1)), None, None)
    assert collect_notes(snapshot_df) == ["old"]
    (unused_dir,) = stored.unused_folders()
    assert all(unused_dir in file for file in snapshot_df.inputFiles())


def test_conflicting_concurrent_commit_is_rejected(stored, notes):
    first_snapshot = stored.snapshot()
    second_snapshot = stored.snapshot()
    first_snapshot.commit(notes(winner=(1, 0)))
    with pytest.raises(FileExistsError):
        second_snapshot.commit(notes(loser=(1, 0)))
    assert collect_notes(stored.read()) == ["winner"]


def test_compaction_preserves_rows_and_last_batch_id(stored, notes):
    for batch_id in range(5):
        stored.snapshot().commit(
            notes(row=(1, batch_id)), batch=MicroBatch("notes", batch_id)
        )
        assert stored.snapshot().version == batch_id + 1
    compacted = stored.snapshot().compacted(max_writes=4)
    assert (len(compacted.partitions["2020-01-01"]), compacted.last_batch) == (1, 4)
    assert collect_notes(stored.read()) == ["row"] * 5


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    (file,) = workspace.stage_to_parquet(spark.range(0, 1, 1, 1)).inputFiles()
    assert workspace.get_checkpoint_dir(spark).removeprefix("file:") in file


def make_session_without_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=Path
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_checkpoint_dir_is_required_outside_local_mode(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dir = workspace.get_checkpoint_dir(
        make_session_without_checkpoint_dir("local[2]")
    )
    assert Path(checkpoint_dir).parent == tmp_path
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            workspace.get_checkpoint_dir(make_session_without_checkpoint_dir(master))
