"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct, when

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a name literally, including any dots and spaces."""
    if isinstance(value, Column):
        return value
    escaped = value.replace("`", "``")
    return col(f"`{escaped}`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty iterable evaluates to true."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty iterable evaluates to false."""
    return reduce(or_, conditions, lit(False))


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the result of the first true condition."""
    case_expr = when(lit(False), None)
    for condition, result in cases:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(otherwise)


def map_values(
    value: ColumnOrName, mapping: Mapping[Any, Any], otherwise: Any = None
) -> Column:
    """Look up values by exact match in a small mapping, defaulting to ``otherwise``."""
    value = to_column(value)
    return first_match(((value == old, new) for old, new in mapping.items()), otherwise)


def in_range(
    value: ColumnOrName, low: Any = None, high: Any = None, inclusive: bool = True
) -> Column:
    """Check whether a value is within bounds; ``None`` means unbounded. False for null values."""
    value = to_column(value)
    conditions = [value.isNotNull()]
    if low is not None:
        conditions.append(value >= low if inclusive else value > low)
    if high is not None:
        conditions.append(value <= high if inclusive else value < high)
    return all_of(conditions)


def in_selection(value: ColumnOrName, selection: Iterable[Any] | None) -> Column:
    """Build an optional IN filter: ``None`` matches all rows, and an empty list matches none."""
    if isinstance(selection, str):
        raise TypeError(f"expected a list of values, got the text {selection!r}")
    return lit(True) if selection is None else to_column(value).isin(list(selection))


def unpivot(columns: Mapping[str, ColumnOrName], name: str, value: str) -> Column:
    """Generate one row per entry, with its key in ``name`` and its expression in ``value``."""
    structs = [
        struct(lit(key).alias(name), to_column(column).alias(value))
        for key, column in columns.items()
    ]
    return inline(array(*structs))
