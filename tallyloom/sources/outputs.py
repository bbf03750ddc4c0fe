"""Write a job's main result and supplementary reports as Parquet tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyloom.sources import files
from tallyloom.workspace import run_concurrently, create_scratch_dir

log = logging.getLogger(__name__)


def write_output_tables(
    tables: Mapping[str, DataFrame], output_dir: str | None
) -> dict[str, DataFrame]:
    """Write each table to ``output_dir/name.parquet`` and return the written tables by name.

    Existing output is never overwritten, so each run needs its own directory. Without
    ``output_dir`` the tables go to a scratch directory that is deleted on application exit.
    """
    spark = next(iter(tables.values())).sparkSession
    target_dir = output_dir or create_scratch_dir(spark, "output")
    paths = {name: f"{target_dir}/{name}.parquet" for name in tables}
    for path in paths.values():
        if files.exists(spark, path):
            raise FileExistsError(f"{path} holds an earlier result")

    def write_table(name: str) -> DataFrame:
        tables[name].write.parquet(paths[name])
        log.info("wrote %s", paths[name])
        return spark.read.schema(tables[name].schema).parquet(paths[name])

    return dict(zip(tables, run_concurrently(spark, write_table, tables)))
