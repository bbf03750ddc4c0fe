"""Fail any Spark action whose physical plan would not scale to large datasets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

FORBIDDEN_PLAN_PATTERNS = {
    "Python in the plan": r"EvalPython|InPandas|InArrow",
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a whole table sorted in one task": r"Sort \[.*\n.*Exchange SinglePartition",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def validate_plan(df: DataFrame) -> str:
    """Assert that the physical plan contains no forbidden operators, and return it."""
    plan = get_physical_plan(df)
    for violation, pattern in FORBIDDEN_PLAN_PATTERNS.items():
        assert not re.search(pattern, plan), f"{violation}:\n{plan}"
    return plan


def install_plan_guard(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Validate and record the plan of every subsequent collect, checkpoint and Parquet write."""
    plans = []

    def patch_action(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(validate_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_action(ClassicDataFrame, "collect", lambda df: df)
    patch_action(ClassicDataFrame, "checkpoint", lambda df: df)
    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    return plans
