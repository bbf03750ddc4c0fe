"""Checkpointing and staging of intermediate results so that they survive executor loss.

Everything is stored in the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors.

    It may be unset only in local mode, where it defaults to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty subdirectory of the checkpoint directory, deleted on application exit."""
    path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    files.create_temporary_folder(spark, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and truncate its lineage. Best for aggregates that are read in full."""
    get_checkpoint_dir(df.sparkSession)
    # A checkpoint preserves its columns' expression IDs, which can break a join with a DataFrame
    # from the same source. Re-aliasing the columns gives them new IDs.
    return df.toDF(*df.columns).checkpoint()


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Best for large tables read with column pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'stage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently, so short jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each call gets its own copy of the caller's job group, tags and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
