"""Versioned, partitioned Parquet tables with atomic commits for batch and streaming jobs.

Overwriting partitions in place loses rows if a job fails midway, and cannot empty a partition.
Instead, every write goes to a new directory, and a small version file (the manifest) then lists
the directories that make up the table. Commits are atomic, so a failed job can simply be rerun.
Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, to_date
from pyspark.sql.types import StructType

from tallyloom.functions.temporal import as_utc, in_period
from tallyloom.session import set_utc_time_zone
from tallyloom.sources import files

MAX_WRITES_PER_PARTITION = 16

# Superseded writes are retained for this many versions so that in-flight reads can finish.
RETAINED_VERSIONS = 8

MergeFunction = Callable[[DataFrame], DataFrame]

_PARTITION_COLUMN = "part"
_NUM_SALT_BUCKETS = 8


class MicroBatch(NamedTuple):
    """A micro-batch: the id of its stream's saved progress, and its number there."""

    stream: str
    number: int


class VersionedTable:
    """A versioned table at ``path``, partitioned by a non-null date or number.

    With ``merge_fn``, which merges rows that share a key, an update appends only deltas. Each
    write holds a key at most once, and a partition's writes are merged on read and on compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column,
        merge_fn: MergeFunction | None = None,
    ):
        set_utc_time_zone(spark)
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_key = partition_by.cast("string").alias(_PARTITION_COLUMN)
        self.fold = merge_fn
        self._removers: dict[str, Callable[[], bool]] = {}
        self._unused_since: dict[str, int] = {}

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, or an empty one if the table has no commits."""

        # Versions are contiguous, so binary search avoids listing an ever-growing directory.
        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self.version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not latest_version:
            return Snapshot(self)
        return Snapshot(
            self,
            **json.loads(
                files.read_text(self.spark, self.version_file(latest_version))
            ),
        )

    def version_file(self, version: int) -> str:
        """Return the path of a version's manifest."""
        return f"{self.path}/versions/{version:010d}.json"

    def read(self) -> DataFrame:
        """Read the latest version. Raises ``FileNotFoundError`` if the table has no commits."""
        return self._written_snapshot().read()

    def append(self, df: DataFrame) -> None:
        """Append rows to the table, compacting it first if needed."""
        self.snapshot().compacted().commit(df)

    def partition_sizes(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` that belong to each partition of this table."""
        return dict(df.groupBy(self.partition_key).count().collect())

    def unused_folders(self) -> list[str]:
        """List the directories of superseded or orphaned writes for a retention policy to expire."""
        active_write_ids = self.snapshot().writes()
        write_ids = files.list_folder_entries(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{write_id}"
            for write_id in write_ids
            if write_id not in active_write_ids
        ]

    def new_write(self, version: int) -> str:
        """Create the data directory for a version and return its name, the write ID."""
        write_id = f"{version:010d}-{uuid.uuid4().hex}"
        self._removers[write_id] = files.create_folder_with_cleanup(
            self.spark, f"{self.path}/data/{write_id}"
        )
        return write_id

    def expire_own_writes(self) -> None:
        """Delete this instance's writes once unreferenced for ``RETAINED_VERSIONS`` versions."""
        snapshot = self.snapshot()
        for write_id in self._removers.keys() - snapshot.writes():
            unused_since = self._unused_since.setdefault(write_id, snapshot.version)
            if snapshot.version - unused_since >= RETAINED_VERSIONS:
                self._removers.pop(write_id)()
                del self._unused_since[write_id]

    def _written_snapshot(self) -> Snapshot:
        snapshot = self.snapshot()
        if not snapshot.version:
            raise FileNotFoundError(f"no stored table in {self.path}")
        return snapshot


@dataclass(frozen=True)
class Snapshot:
    """A single table version, mapping each partition to the writes that contain its data."""

    table: VersionedTable
    version: int = 0
    partitions: dict[str, list[str]] = field(default_factory=dict)
    last_write: str | None = None
    last_batch: int = -1
    stream: str | None = None

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default). Others are pruned before file listing."""
        keys = self.partitions if partitions is None else partitions
        return self._folded({key: self.partitions.get(key, []) for key in keys})

    def writes(self) -> set[str]:
        """Return the IDs of the writes that this version references."""
        return {
            write_id for write_ids in self.partitions.values() for write_id in write_ids
        }

    def holds(self, batch: MicroBatch) -> bool:
        """Return whether ``batch`` is already committed.

        A lost or outdated checkpoint raises ``RuntimeError`` instead of being treated as a replay.
        """
        if self.stream not in (None, batch.stream) or self.last_batch > batch.number:
            raise RuntimeError(
                f"{self.table.path} is ahead of its stream's saved progress"
            )
        return self.last_batch == batch.number

    def read_last_write(self) -> DataFrame:
        """Read the rows added by this version."""
        last_write_id = self.last_write
        return self._load(
            {
                key: [last_write_id]
                for key, write_ids in self.partitions.items()
                if last_write_id in write_ids
            }
        )

    def commit(
        self,
        df: DataFrame,
        replace_partitions: Iterable[str] = (),
        batch: MicroBatch | None = None,
    ) -> Snapshot:
        """Commit the next version: drop the partitions in ``replace_partitions``, then add ``df``.

        ``batch`` is recorded in the same commit, so that a replayed micro-batch can be detected.
        Raises ``FileExistsError`` if another writer has already committed that version.
        """
        table, version = self.table, self.version + 1
        write_id = table.new_write(version)
        write_dir = f"{table.path}/data/{write_id}"
        (
            df.to(table.schema)
            .select(
                "*",
                table.partition_key,
                pmod(F.hash("*"), _NUM_SALT_BUCKETS).alias("_salt"),
            )
            # Rebalance to coalesce small partitions into few files and split large ones across tasks.
            .hint("rebalance", _PARTITION_COLUMN, "_salt")
            .drop("_salt")
            .write.partitionBy(_PARTITION_COLUMN)
            .parquet(write_dir, mode="append")
        )

        entry_names = files.list_folder_entries(table.spark, write_dir)
        written_keys = [
            name.partition("=")[2]
            for name in entry_names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        dropped_keys = set(replace_partitions)
        partitions = {
            key: write_ids
            for key, write_ids in self.partitions.items()
            if key not in dropped_keys
        }
        for key in written_keys:
            partitions[key] = [*partitions.get(key, ()), write_id]
        manifest = {
            "version": version,
            "partitions": partitions,
            "last_write": write_id,
            "last_batch": batch.number if batch else self.last_batch,
            "stream": batch.stream if batch else self.stream,
        }
        files.create_text(
            table.spark, table.version_file(version), json.dumps(manifest)
        )
        return Snapshot(table, **manifest)

    def compacted(self, max_writes: int = MAX_WRITES_PER_PARTITION) -> Snapshot:
        """Compact partitions with more than ``max_writes`` writes and return the resulting snapshot.

        An older write is skipped while it is larger than all later writes combined. This limits
        write amplification: a row is rewritten only a few times, however many small batches follow.
        """
        retained, to_compact = dict(self.partitions), {}
        for key, write_ids in self.partitions.items():
            if len(write_ids) > max_writes:
                sizes = [
                    files.size(self.table.spark, self._path(write_id, key))
                    for write_id in write_ids
                ]
                n_retained = 0
                while n_retained < max_writes // 2 and sizes[n_retained] > sum(
                    sizes[n_retained + 1 :]
                ):
                    n_retained += 1
                retained[key], to_compact[key] = (
                    write_ids[:n_retained],
                    write_ids[n_retained:],
                )
        return (
            replace(self, partitions=retained).commit(self._folded(to_compact))
            if to_compact
            else self
        )

    def _path(self, write_id: str, key: str) -> str:
        return f"{self.table.path}/data/{write_id}/{_PARTITION_COLUMN}={key}"

    def _folded(self, partition_writes: dict[str, list[str]]) -> DataFrame:
        to_merge = {
            key: write_ids
            for key, write_ids in partition_writes.items()
            if len(write_ids) > 1
        }
        if not (self.table.fold and to_merge):
            return self._load(partition_writes)
        single_write_df = self._load(
            {
                key: write_ids
                for key, write_ids in partition_writes.items()
                if key not in to_merge
            }
        )
        return single_write_df.unionByName(self.table.fold(self._load(to_merge)))

    def _load(self, partition_writes: dict[str, list[str]]) -> DataFrame:
        table = self.table
        paths = [
            self._path(write_id, key)
            for key, write_ids in partition_writes.items()
            for write_id in write_ids
        ]
        if not paths:
            null_struct = lit(None).cast(table.schema).alias("row")
            return table.spark.range(1).select(null_struct).select("row.*").limit(0)
        return table.spark.read.schema(table.schema).parquet(*paths)


class DailyTable(VersionedTable):
    """A versioned table partitioned by the date of ``time_column``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_column: str,
        merge_fn: MergeFunction | None = None,
    ):
        super().__init__(spark, path, schema, to_date(time_column), merge_fn)
        self.time = time_column

    def read_range(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Read the rows in an inclusive time range; ``None`` leaves that side unbounded."""
        snapshot = self._written_snapshot()
        partitions = _list_partitions_between(snapshot, start, end)
        return snapshot.read(partitions).filter(in_period(self.time, start, end))

    def replace_range(
        self, df: DataFrame, start: datetime | None, end: datetime | None
    ) -> None:
        """Overwrite an inclusive time range with the rows of ``df`` that fall within it.

        Only the first and last day's partitions are read, to preserve their out-of-range rows.
        """
        snapshot = self.snapshot()
        in_range = in_period(self.time, start, end)
        boundary_partitions = {
            _to_day_partition(bound) for bound in (start, end) if bound is not None
        }
        retained_df = snapshot.read(boundary_partitions).filter(~in_range)
        snapshot.commit(
            df.filter(in_range).unionByName(retained_df),
            _list_partitions_between(snapshot, start, end),
        )


def _to_day_partition(timestamp: datetime) -> str:
    return as_utc(timestamp).date().isoformat()


def _list_partitions_between(
    snapshot: Snapshot, start: datetime | None, end: datetime | None
) -> list[str]:
    return [
        day
        for day in snapshot.partitions
        if (start is None or day >= _to_day_partition(start))
        and (end is None or day <= _to_day_partition(end))
    ]
