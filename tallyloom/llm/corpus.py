"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    inline_outer,
    lit,
    max_by,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyloom.functions.columns import to_column
from tallyloom.llm.batches import split_batches
from tallyloom.workspace import create_scratch_dir

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``name.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(to_column(name), lit(""))


def extract_matches(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all regex matches from ``text``. The default pattern matches words."""
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once, even inside higher-order functions.

    Spark would otherwise re-evaluate it for every array element, which is quadratic in text length.
    """
    return transform(array(value), body)[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into columns so that downstream filters do not re-evaluate it."""
    return inline_outer(array(struct_col))


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``excluded``, compared case-insensitively."""
    excluded_names = {name.lower() for name in excluded}
    return [
        to_column(name) for name in df.columns if name.lower() not in excluded_names
    ]


def with_computed_columns(
    df: DataFrame,
    input_col: str,
    compute_fn_factory: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in ``schema``, computing them in Python from ``input_col``.

    ``compute_fn_factory`` is called once per task. The function it returns is applied to small
    batches of the input column.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_cols = columns_except(df, computed_schema.names)
    output_schema = StructType([*df.select(passthrough_cols).schema, *computed_schema])

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute_fn = compute_fn_factory()
        for batch in split_batches(batches, computed_schema.names[0]):
            *passthrough_arrays, values = batch.columns
            yield pa.record_batch(
                [*passthrough_arrays, *compute_fn(values)], output_schema.names
            )

    return df.select(
        *passthrough_cols, to_column(input_col).alias(computed_schema.names[0])
    ).mapInArrow(process_batches, output_schema)


def deduplicate_by_id(docs: DataFrame, prefer: Iterable[str] = ("text",)) -> DataFrame:
    """Deduplicate documents by ``doc_id``.

    Rows with a null id are dropped. Among duplicates, the row that sorts last by the ``prefer``
    columns is kept. The duplicate check reads only ids, so text is shuffled only if ids repeat.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs
    preferred_row = max_by(struct(*map(to_column, docs.columns)), struct(*prefer))
    return settle(
        docs.groupBy("doc_id").agg(preferred_row.alias("row")).select("row.*")
    )


def pack_records(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the full row as a ``record`` struct, to avoid column name collisions."""
    return docs.select("doc_id", struct(*map(to_column, docs.columns)).alias("record"))


def skew_join_aggregates(
    df: DataFrame, aggregates_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to aggregates on an integer ``key``, letting Spark split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle. The aggregates are
    already partitioned by the key, so joining on its bitwise complement forces that shuffle.
    """
    join_condition = bitwise_not(key) == bitwise_not("_key")
    return df.join(
        aggregates_df.withColumnRenamed(key, "_key"), join_condition, how
    ).drop("_key")


def hash_sample(df: DataFrame, key: Column, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` rows (all, if there are fewer) using only a hash of ``key``."""
    return df.filter(pmod(xxhash64(key), lit(max(df.count(), 1))) < sample_size)


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared scratch directory, clean up its shuffle files and reload it.

    A job checkpointed this way needs disk space for its largest step rather than for all steps
    combined, and losing an executor recomputes at most part of the current step.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'corpus')}/rows"
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint like ``settle``, but bucket by ``key`` so joins on it shuffle only the other side.

    There is one bucket per shuffle partition. Spark reads bucketing metadata only from the
    catalog, so the files are registered as an external table until they have been loaded.
    """
    spark = df.sparkSession
    table_name = f"tallyloom_{uuid.uuid4().hex}"
    path = f"{create_scratch_dir(spark, 'corpus')}/rows"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    try:
        with _shuffle_cleanup_enabled(spark):
            writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
