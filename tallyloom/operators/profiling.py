"""Data profiling for raw tables: missing values, duplicates, statistics and value counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from tallyloom.functions.columns import ColumnOrName, to_column, unpivot
from tallyloom.functions.numeric import finite_or_null, percent, total
from tallyloom.operators.joins import cross_join_summary, union_all
from tallyloom.operators.quantiles import QUARTILES, compute_quantiles
from tallyloom.operators.reshaping import unpivot_numeric_columns, build_summary_rows
from tallyloom.sources.tables import create_literal_table
from tallyloom.workspace import materialize

COPIES_COL = "copies"

_COPIES_PER_CHUNK = 100_000


def deduplicate_with_counts(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Deduplicate rows, treating nulls as equal, and add each row's count as ``copies``.

    For pre-aggregated input, ``weight`` names the column that holds the row counts.
    """
    group_cols = [to_column(name) for name in df.columns if name != weight]
    return df.groupBy(*group_cols).agg(
        (F.sum(weight) if weight else count("*")).alias(COPIES_COL)
    )


def profile_columns(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row per column with its position, data type, and non-null and null counts."""
    return _compute_column_profile(df, weight).drop("n_repeated")


def build_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report null counts per column and duplicate rows (``n_repeated``) per table.

    Each table must be the output of ``deduplicate_with_counts``.
    """
    return union_all(
        [
            _compute_column_profile(table, COPIES_COL).select(
                lit(name).alias("table_name"), "*"
            )
            for name, table in tables.items()
        ]
    )


def _compute_column_profile(df: DataFrame, weight: str | None) -> DataFrame:
    fields = [field for field in df.schema if field.name != weight]
    row_weight = to_column(weight or lit(1))
    counts = df.agg(
        total(row_weight).alias("n_rows"),
        (total(row_weight) - count("*")).alias("n_repeated"),
        array(
            *[F.sum(when(to_column(f.name).isNull(), row_weight)) for f in fields]
        ).alias("missing"),
    )
    n_missing = zeroifnull("n_missing")
    return counts.select(
        "*", posexplode("missing").alias("position", "n_missing")
    ).select(
        get(lit([f.name for f in fields]), "position").alias("column_name"),
        (col("position") + 1).alias("column_no"),
        get(lit([f.dataType.simpleString() for f in fields]), "position").alias(
            "data_type"
        ),
        "n_rows",
        (col("n_rows") - n_missing).alias("n_filled"),
        n_missing.alias("n_missing"),
        percent(n_missing, "n_rows").alias("pct_missing"),
        "n_repeated",
    )


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all integer, decimal and floating-point columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute count, sum, mean, sample stddev, min, max and exact quartiles of numeric columns."""
    columns = columns or get_numeric_columns(df)
    values = unpivot_numeric_columns(df, columns, "column_name").filter(
        finite_or_null("value").isNotNull()
    )
    moments = values.groupBy("column_name").agg(
        count("*").alias("n"),
        F.sum("value").alias("total"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("deviation"),
    )
    quantiles = compute_quantiles(
        values, "value", {"lowest": 0, **QUARTILES, "highest": 1}, ["column_name"]
    )
    return _fill_missing_column_rows(
        moments.join(quantiles, "column_name"), columns
    ).fillna(0, ["n"])


def describe_categorical(
    df: DataFrame, columns: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Compute count, distinct count, mode, min and max of columns cast to string.

    Ties for ``top_value`` resolve to the first value in code point order.
    """
    string_cols = {
        name: to_column(column).cast("string") for name, column in columns.items()
    }
    frequencies = (
        df.select(unpivot(string_cols, "column_name", "value"))
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    summary = frequencies.groupBy("column_name").agg(
        F.sum("count").alias("n"),
        count("*").alias("n_distinct"),
        min_by("value", struct(-col("count"), "value")).alias("top_value"),
        F.max("count").alias("top_count"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    return _fill_missing_column_rows(summary, list(columns)).fillna(
        0, ["n", "n_distinct"]
    )


def _fill_missing_column_rows(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    names_df = create_literal_table(
        summary.sparkSession, zip(columns), "column_name string"
    )
    return names_df.join(broadcast(summary), "column_name", "left")


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return every occurrence of each row that has an exact duplicate.

    Adds a 1-based ``copy_no``, the duplicate group's size as ``copies``, and ``surplus_rows``, the
    number of rows that deduplication would remove from the whole table.
    """
    duplicate_groups = materialize(
        deduplicate_with_counts(df).filter(col(COPIES_COL) > 1)
    )
    surplus = duplicate_groups.agg(F.sum(col(COPIES_COL) - 1).alias("surplus_rows"))

    # Explode the duplicates in chunks so that a very large group is spread across many tasks.
    chunk_starts = sequence(lit(1), col(COPIES_COL), lit(_COPIES_PER_CHUNK))
    chunk_end = least(col("_chunk") + (_COPIES_PER_CHUNK - 1), col(COPIES_COL))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    input_cols = [to_column(name) for name in df.columns]
    duplicates = (
        duplicate_groups.withColumn("_chunk", explode(chunk_starts))
        .repartition(num_partitions, *input_cols, "_chunk")
        .select(
            *input_cols,
            explode(sequence("_chunk", chunk_end)).alias("copy_no"),
            COPIES_COL,
        )
    )
    return cross_join_summary(duplicates, surplus)


def value_counts(
    df: DataFrame, column: str, candidates: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` for each value of a column, including null.

    Values in ``candidates``, such as suspected misspellings, get a row even if they never occur.
    """
    data_type = df.schema[column].dataType.simpleString()
    zero_counts = create_literal_table(
        df.sparkSession,
        [(value, 0) for value in candidates],
        f"value {data_type}, n int",
    )
    unioned = df.select(to_column(column), lit(1).alias("n")).union(zero_counts)
    return unioned.groupBy(to_column(column)).agg(F.sum("n").alias("n"))


def compute_filter_impact(
    events: DataFrame, condition: Column, user_col: str
) -> DataFrame:
    """Return a single-row summary of how many events and users remain after a filter."""
    per_user = events.groupBy(user_col).agg(
        count("*").alias("all"), count_if(condition).alias("kept")
    )
    n_events = total("all")
    kept_events = total("kept")
    n_users = count(user_col)
    kept_users = count(when(col("kept") > 0, col(user_col)))
    return per_user.agg(
        n_events.alias("n_events"),
        kept_events.alias("kept_events"),
        percent(kept_events, n_events).alias("pct_events"),
        n_users.alias("n_users"),
        kept_users.alias("kept_users"),
        percent(kept_users, n_users).alias("pct_users"),
    )


def compute_rule_impact(
    df: DataFrame, rules: Mapping[str, Column], weight: str | None = None
) -> DataFrame:
    """Report the impact of each filter rule in a sequence; a null result counts as a failure.

    ``n_failed`` and ``share_kept`` describe a rule in isolation. ``n_removed`` counts rows that
    fail it after passing all earlier rules, and ``n_left`` counts rows that pass every rule so far.
    """
    row_weight = to_column(weight or lit(1))
    n_rows = total(row_weight)
    passed_so_far = lit(True)
    summary_rows = []
    for position, (name, rule) in enumerate(rules.items(), start=1):
        passes = rule.eqNullSafe(True)
        summary_rows.append(
            {
                "rule_no": position,
                "rule": name,
                "n_rows": n_rows,
                "n_failed": total(row_weight, where=~passes),
                "share_kept": try_divide(total(row_weight, where=passes), n_rows),
                "n_removed": total(row_weight, where=passed_so_far & ~passes),
                "n_left": total(row_weight, where=passed_so_far & passes),
            }
        )
        passed_so_far = passed_so_far & passes
    return build_summary_rows(df, summary_rows)
