"""Lossless reading and writing of CSV and TSV files.

Fields are quoted as in RFC 4180. An empty field is null, and ``""`` is an empty string.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.session import set_utc_time_zone

SEPARATORS = {"csv": ",", "tsv": "\t"}

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads an empty field as ``nullValue``, then converts every string equal to it to null.
# A random marker that appears in no file preserves quoted empty strings.
_NULL_MARKER = uuid.uuid4().hex


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    separator: str = ",",
    multiline: bool = True,
    corrupt_record_column: str | None = None,
) -> DataFrame:
    """Read delimited files with a header, inferring types only if no ``schema`` is given.

    The read fails if the header does not match the schema. It also fails on a malformed record,
    unless ``corrupt_record_column`` names an extra string column in the schema to store it in.
    In multiline mode each file is read by a single task; ``multiline=False`` lets Spark split
    files whose fields contain no line breaks.
    """
    set_utc_time_zone(spark)
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=schema,
        sep=separator,
        multiLine=multiline,
        nullValue=_NULL_MARKER,
        inferSchema=schema is None,
        enforceSchema=False,
        mode="PERMISSIVE" if corrupt_record_column else "FAILFAST",
        columnNameOfCorruptRecord=corrupt_record_column,
    )


def write_delimited(
    df: DataFrame, path: str, separator: str = ",", rows_per_file: int = 1_000_000
) -> None:
    """Write files to a new directory that ``read_delimited`` reads losslessly and in parallel."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        path, sep=separator, lineSep="\n", timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
