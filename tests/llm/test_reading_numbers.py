"""Tests that sequence numbers preserve the training order across a Parquet round trip."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from tallyloom.llm.mixing import with_sequence_numbers


def write_part_files(output_dir, part_numbers, rows_per_file=50):
    """Write Spark-style part files with consecutive ``doc_id`` values and return the directory."""
    for index, part in enumerate(part_numbers):
        ids = pa.array(range(index * rows_per_file, (index + 1) * rows_per_file))
        columns = dict.fromkeys(
            ["doc_id", "_metadata", "file", "row", "reading_no"], ids
        )
        pq.write_table(
            pa.table(columns), output_dir / f"part-{part:05}.parquet", row_group_size=10
        )
    return str(output_dir)


def collect_reading_numbers(df):
    return sorted(map(tuple, df.select("reading_no", "doc_id").collect()))


def test_sequence_numbers_are_stable_when_parallelism_drops_between_scans(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "12")
    numbered_df = with_sequence_numbers(
        session.read.parquet(write_part_files(tmp_path, range(4)))
    )
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    assert collect_reading_numbers(numbered_df) == [(i, i) for i in range(200)]


def test_six_digit_part_files_sort_after_five_digit_ones(spark, tmp_path):
    docs = spark.read.parquet(write_part_files(tmp_path, [7, 99_999, 100_000]))
    numbered_df = with_sequence_numbers(docs)
    assert numbered_df.columns == docs.columns
    assert collect_reading_numbers(numbered_df) == [(i, i) for i in range(150)]


def test_in_memory_rows_are_numbered_in_input_order(table):
    docs = table("doc_id bigint", [(5,), (None,), (5,), (1,)])
    assert collect_reading_numbers(with_sequence_numbers(docs)) == [
        (0, 5),
        (1, None),
        (2, 5),
        (3, 1),
    ]
    assert (
        collect_reading_numbers(with_sequence_numbers(table("doc_id bigint", []))) == []
    )
