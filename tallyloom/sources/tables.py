"""Read input tables by name from a directory of Parquet tables or delimited exports."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from tallyloom.session import set_utc_time_zone
from tallyloom.sources import files
from tallyloom.sources.delimited import SEPARATORS, read_delimited
from tallyloom.sources.schemas import SCHEMAS

SINGLE_LINE_TABLES_KEY = "spark.tallyloom.singleLineTables"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name.parquet``, ``name.csv`` or ``name.tsv`` with the table's declared schema.

    The path may be a single file or a directory. A large delimited file is split across tasks
    unless ``requires_multiline`` is true for the table.
    """
    set_utc_time_zone(spark)
    file_format = detect_table_format(spark, data_dir, name)
    path = f"{data_dir}/{name}.{file_format}"
    if file_format == "parquet":
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    multiline = requires_multiline(spark, name)
    return read_delimited(
        spark, path, SCHEMAS[name], SEPARATORS[file_format], multiline
    )


def requires_multiline(spark: SparkSession, name: str) -> bool:
    """Return whether a table has string columns and is not configured as single-line.

    ``spark.tallyloom.singleLineTables`` is a comma-separated list of the tables whose fields
    contain no line breaks.
    """
    single_line_tables = (
        spark.conf.get(SINGLE_LINE_TABLES_KEY, "").replace(",", " ").split()
    )
    return (
        name not in single_line_tables
        and "string" in SCHEMAS[name].replace(",", " ").split()
    )


def detect_table_format(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the first format the table exists in, checking 'parquet', 'csv', then 'tsv'."""
    for file_format in ("parquet", *SEPARATORS):
        if files.exists(spark, f"{data_dir}/{name}.{file_format}"):
            return file_format
    raise FileNotFoundError(
        f"no {name}.parquet, {name}.csv or {name}.tsv in {data_dir}"
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of constants, such as a price list, embedded in the query plan.

    Unlike ``createDataFrame``, it needs no Python workers and the optimizer knows it is small.
    """
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    parsed = from_json(lit(records_json), ArrayType(struct_type), {"mode": "FAILFAST"})
    return spark.range(0, 1, 1, 1).select(inline(parsed))
