"""Two-sided p-values, computed with the Commons Math library that ships with Spark."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, try_reflect

from tallyloom.functions.columns import ColumnOrName, to_column


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    return try_reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"),
        lit(method),
        *[arg.cast("double") for arg in args],
    ).cast("double")


def normal_p_value(z: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(to_column(z)) / math.sqrt(2))


def student_p_value(t: ColumnOrName, degrees_of_freedom: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t-distribution."""
    t = to_column(t)
    dof = to_column(degrees_of_freedom)
    x = try_divide(dof, dof + t * t)
    return _call_special_function("Beta", "regularizedBeta", x, dof / 2, lit(0.5))
