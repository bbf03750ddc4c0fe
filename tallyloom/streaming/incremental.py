"""Exactly-once incremental aggregation of micro-batches into versioned tables.

A watermark bounds Spark's state only by dropping late rows, but these tables must count every
row. The streaming queries are therefore stateless, and state is kept in partitioned tables: a
batch reads only the daily partitions it touches and writes only new rows. Every commit records
its batch ID, so a replayed batch skips the steps it has already committed.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, broadcast, col, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.joins import get_max_broadcast_bytes
from tallyloom.session import set_utc_time_zone
from tallyloom.sources import files
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.store import MicroBatch, VersionedTable

_BYTES_PER_FINGERPRINT = 16
_MIN_PREFILTER_RATIO = 4


def read_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir``, using the table's declared schema."""
    set_utc_time_zone(spark)
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(input_dir)


def deduplicate_across_batches(
    state_table: VersionedTable, df: DataFrame, batch: MicroBatch
) -> DataFrame:
    """Return the distinct rows of ``df`` not seen in earlier batches, adding them to ``state_table``.

    This is idempotent: a replayed batch returns the same rows as its first attempt.
    """
    snapshot = state_table.snapshot()
    df = df.to(state_table.schema)
    if not snapshot.holds(batch):
        snapshot = snapshot.compacted()
        partition_counts = state_table.partition_sizes(df)
        seen_df = _prefilter_stored_rows(
            snapshot.read(partition_counts), df, sum(partition_counts.values())
        )
        new_df = (
            seen_df.withColumn("_known", lit(True))
            .unionByName(df.withColumn("_known", lit(False)))
            .groupBy(*df.columns)
            .agg(bool_or("_known").alias("_known"))
            .filter(~col("_known"))
        )
        snapshot = snapshot.commit(new_df, batch=batch)
        state_table.expire_own_writes()
    return snapshot.read_last_write()


def _prefilter_stored_rows(
    stored_df: DataFrame, batch_df: DataFrame, n_batch_rows: int
) -> DataFrame:
    """Semi-join on a small batch's row hashes to avoid shuffling stored rows that cannot match."""
    can_broadcast = n_batch_rows * _BYTES_PER_FINGERPRINT <= get_max_broadcast_bytes(
        batch_df
    )
    if not can_broadcast or stored_df.count() < _MIN_PREFILTER_RATIO * n_batch_rows:
        return stored_df
    fingerprint = xxhash64(*batch_df.columns)
    fingerprints_df = broadcast(batch_df.select(fingerprint.alias("_fingerprint")))
    return stored_df.join(
        fingerprints_df, fingerprint == col("_fingerprint"), "left_semi"
    )


class IncrementalTotals(ABC):
    """Base class for tables of per-key sums that are updated incrementally by each micro-batch."""

    source: str

    def __init__(self, table: VersionedTable):
        self.table = table

    @abstractmethod
    def increments(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Compute the batch's increments to the totals: one row per key, in the table's schema."""

    def add_batch(self, df: DataFrame, batch: MicroBatch) -> None:
        """Append the batch's increments, unless the batch is already committed."""
        snapshot = self.table.snapshot()
        if not snapshot.holds(batch):
            snapshot.compacted().commit(self.increments(df, batch), batch=batch)
            self.table.expire_own_writes()

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Follow ``stream`` from the saved progress, which is kept with the table.

        With an ``interval`` such as '1 minute' it runs until stopped; without one it ends when
        it has taken in everything that has arrived.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = f"{self.table.path}/progress"

        def process_batch(df: DataFrame, batch_id: int) -> None:
            # Spark assigns a new query ID whenever it starts without a checkpoint.
            metadata = json.loads(
                files.read_text(self.table.spark, f"{checkpoint_dir}/metadata")
            )
            self.add_batch(df, MicroBatch(metadata["id"], batch_id))

        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all new files in ``input_dir`` and return the updated table."""
        stream_df = read_stream(
            self.table.spark, input_dir, self.source, files_per_batch
        )
        self.start(stream_df).awaitTermination()
        return self.table.snapshot().read()
