"""Tests for report operators on examples with known results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tallyloom.operators import catalogue, cohorts, funnels, marketing
from tests.support.compare import assert_rows_equal

ORDERS_SCHEMA = "uid bigint, buy_ts timestamp, revenue double"
VISITS_SCHEMA = "uid bigint, start_ts timestamp, source_id bigint"

NOVEMBER = datetime(2017, 11, 30)
DECEMBER = datetime(2017, 12, 1)
FEBRUARY = datetime(2018, 2, 28)


def test_funnel_steps_are_ordered_by_user_count_unless_specified(table):
    counts = {"main": 7419, "offers": 4593, "cart": 3734, "paid": 3539}
    reach_df = table(
        "arm int, event_name string, n_users bigint", [(1, *c) for c in counts.items()]
    )
    assert_rows_equal(
        funnels.compute_funnel_conversion(reach_df, ["arm"]).drop("arm", "n_users"),
        [
            ("main", 1, 100.0, 100.0),
            ("offers", 2, 61.9, 61.9),
            ("cart", 3, 81.3, 50.3),
            ("paid", 4, 94.8, 47.7),
        ],
    )
    assert_rows_equal(
        funnels.compute_funnel_conversion(
            reach_df, ["arm"], steps=["paid", "cart"]
        ).drop("arm", "n_users"),
        [("paid", 1, 100.0, 100.0), ("cart", 2, 105.5, 105.5)],
    )


def test_lifetime_value_accumulates_across_empty_months(table):
    orders_df = table(
        ORDERS_SCHEMA, [(1, NOVEMBER, 10.0), (2, NOVEMBER, 0.0), (1, FEBRUARY, 6.0)]
    )
    cohort = date(2017, 11, 1)
    assert_rows_equal(
        cohorts.compute_lifetime_value(orders_df),
        [(cohort, 0, 2, 10.0, 5.0, 5.0, 8.0), (cohort, 3, 2, 6.0, 3.0, 8.0, 8.0)],
    )


def test_buyer_retention_can_exceed_one_and_requires_first_month_buyer(table):
    visits_df = table(
        VISITS_SCHEMA, [(1, NOVEMBER, 1), (2, NOVEMBER, 1), (3, DECEMBER, 1)]
    )
    orders = [(1, NOVEMBER), (1, DECEMBER), (2, DECEMBER), (3, NOVEMBER), (3, FEBRUARY)]
    result = cohorts.buyer_retention(
        visits_df, table(ORDERS_SCHEMA, [(*order, 1.0) for order in orders])
    )
    assert_rows_equal(result.drop("cohort"), [(0, 1, 1, 1.0), (1, 2, 1, 2.0)])


def test_order_is_attributed_once_with_multiple_same_day_visits(table):
    hours = [DECEMBER.replace(hour=hour) for hour in range(24)]
    visits = [
        (1, hours[1], None),
        (1, hours[5], 8),
        (1, hours[5], 7),
        (1, hours[5], 7),
        (1, hours[9], 2),
    ]
    orders_df = table(
        ORDERS_SCHEMA, [(1, hours[3], 4.0), (1, hours[20], 5.0), (1, FEBRUARY, 6.0)]
    )
    attributed_df = marketing.attribute_orders(
        orders_df, table(VISITS_SCHEMA, visits), "source_id"
    )
    assert_rows_equal(
        attributed_df.select("source_id", "n_orders", "revenue"),
        [(7, 2, 9.0), (None, 1, 6.0)],
    )


@pytest.mark.parametrize(
    ("per_book", "expected"),
    [(True, [(1, None, 1)]), (False, [(1, "Leaflets", 2), (2, None, 1)])],
)
def test_page_threshold_applies_per_book_or_per_publisher(table, per_book, expected):
    books_df = table(
        "publisher_id int, pages int", [(1, 50), (1, 10), (2, 50), (9, 51)]
    )
    publishers_df = table(
        "publisher_id int, publisher string", [(1, "Leaflets"), (2, "Flyers")]
    )
    assert_rows_equal(
        catalogue.top_publishers(books_df, publishers_df, 50, 5, per_book), expected
    )
