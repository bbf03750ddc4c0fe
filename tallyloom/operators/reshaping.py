"""Reshaping between long format, for single-pass aggregation, and wide format, for reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, inline, lit, struct, when

from tallyloom.functions.columns import ColumnOrName, to_column, unpivot
from tallyloom.functions.numeric import total


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], name_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of column name (``name_col``) and double ``value``."""
    values = [to_column(measure).cast("double").alias(measure) for measure in columns]
    return df.unpivot([to_column(id_col) for id_col in keep], values, name_col, "value")


def build_summary_rows(
    df: DataFrame, rows: Iterable[Mapping[str, Column | str | float]]
) -> DataFrame:
    """Build a fixed set of summary rows in a single pass over ``df``, even if it is empty.

    Each row maps column names to whole-table aggregate expressions or literals.
    """
    row_structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return df.agg(array(*row_structs).alias("lines")).select(inline("lines"))


def unpivot_factors(
    df: DataFrame,
    factors: Mapping[str, ColumnOrName],
    keep: Sequence[str],
    level_col: str,
) -> DataFrame:
    """Unpivot factors into rows of ``factor`` and string level, dropping null levels."""
    levels = {name: to_column(value).cast("string") for name, value in factors.items()}
    return df.select(*keep, unpivot(levels, "factor", level_col)).dropna(
        subset=[level_col]
    )


def compute_crosstab(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    category: str,
    values: Sequence[str],
    other: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return zero-filled row counts per group, with one column for each of ``values``.

    If set, ``other`` names an extra column that counts all remaining values, including null. For
    pre-aggregated input, ``weight`` names the column that holds the row counts.
    """

    def count_where(condition: Column) -> Column:
        return total(weight, where=condition) if weight else count_if(condition)

    category_col = to_column(category)
    counts = [count_where(category_col == value).alias(value) for value in values]
    if other:
        counts.append(
            count_where(category_col.isNull() | ~category_col.isin(list(values))).alias(
                other
            )
        )
    return df.groupBy(*by).agg(*counts)


def pivot_measures(
    df: DataFrame,
    by: Sequence[str],
    pivot_col: str,
    suffixes: Mapping[Any, str],
    measures: Sequence[str],
) -> DataFrame:
    """Pivot one row per group and ``pivot_col`` value into ``<measure>_<suffix>`` columns.

    ``suffixes`` maps each pivot value to include to its suffix; a value with no row yields nulls.
    """
    return df.groupBy(*by).agg(
        *[
            F.max(when(to_column(pivot_col) == value, to_column(measure))).alias(
                f"{measure}_{suffix}"
            )
            for value, suffix in suffixes.items()
            for measure in measures
        ]
    )
