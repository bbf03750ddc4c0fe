"""Tests for line item staging in the regional sales job, with nulls and duplicates on both paths."""

from __future__ import annotations

import pytest

from tallyloom.plans import trade
from tests.support.compare import assert_rows_equal
from tests.support.plan_guard import install_plan_guard


@pytest.mark.parametrize(
    ("session", "staged"), [("spark", False), ("large_data_spark", True)]
)
def test_line_items_are_staged_only_if_suppliers_are_not_broadcast(
    request, data_dir, monkeypatch, session, staged
):
    line_items = [
        (1, 1, 30.0),
        (1, 1, 30.0),
        (2, 2, 10.0),
        (1, 1, None),
        (None, 1, 5.0),
        (1, None, 5.0),
    ]
    input_dir = data_dir(
        lineitem=[
            dict(zip(("l_partkey", "l_suppkey", "l_extendedprice"), row))
            for row in line_items
        ],
        part=[{"p_partkey": 1, "p_brand": "a"}, {"p_partkey": 2, "p_brand": ""}],
        supplier=[(1, None, 0, None), (2, None, 0, None), (2, None, 0, None)],
        nation=[(0, "Aland", 0)],
        region=[(0, "EAST")],
    )
    plans = install_plan_guard(monkeypatch)
    profiles_df = trade.regional_sales_job(request.getfixturevalue(session), input_dir)
    assert any("FileScan parquet [title_id" in plan for plan in plans) == staged
    assert_rows_equal(
        profiles_df.select("category", "amount"), [("a", 60.0), ("", 20.0)]
    )
