"""Tests that the plan guard detects forbidden physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import rank, udf

from tests.support.plan_guard import install_plan_guard

FORBIDDEN_TRANSFORMS = {
    "Python": lambda df: df.select(udf(abs, "bigint")("id")),
    "cross join": lambda df: df.join(df.toDF("other")),
    "one task": lambda df: df.withColumn("place", rank().over(Window.orderBy("id"))),
}


@pytest.mark.parametrize("problem", FORBIDDEN_TRANSFORMS)
def test_rejects_forbidden_plan_before_execution(spark, monkeypatch, problem):
    install_plan_guard(monkeypatch)
    with pytest.raises(AssertionError, match=problem):
        FORBIDDEN_TRANSFORMS[problem](spark.range(0, 100, 1, 4)).checkpoint()
