"""End-to-end report tests on small datasets with hand-calculated expected values."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.billing import TariffPlan
from tallyloom.plans import app, overview, realty, shop, telecom, trade
from tests.support.compare import assert_rows_equal

JAN, FEB, MAR, APR = (date(2018, month, 1) for month in (1, 2, 3, 4))


def make_timestamp(day, hour=12):
    return datetime(day.year, day.month, day.day, hour)


def make_visit(uid, day, source=None, hour=12, arm=None):
    return (uid, make_timestamp(day, hour), None, None, source, arm)


def make_orders(*rows):
    """Build orders from (uid, day, revenue[, arm]) tuples, duplicating the first order."""
    orders = [
        (order_id, uid, make_timestamp(day), revenue, *(arm or [None]))
        for order_id, (uid, day, revenue, *arm) in enumerate(rows)
    ]
    return [orders[0], *orders]


def make_events(*rows):
    """Build distinct December 2020 events from (user, name[, day]), then duplicate the first."""
    events = [
        (user, datetime(2020, 12, *(day or [10])) + timedelta(seconds=i), name, None)
        for i, (user, name, *day) in enumerate(rows)
    ]
    return [events[0], *events]


class TestCohorts:
    @pytest.fixture
    def folder(self, data_dir):
        """Visitors 1 and 2 are in the January cohort and 3 in February's. March has no orders."""
        return data_dir(
            visits=[
                *[
                    make_visit(1, JAN, 7),
                    make_visit(1, JAN, 8),
                    make_visit(1, JAN, 7),
                    make_visit(1, APR, 7),
                ],
                *[
                    make_visit(2, JAN, None, hour=1),
                    make_visit(2, JAN, 7),
                    make_visit(2, FEB, 8),
                ],
                *[make_visit(3, FEB, 8), make_visit(3, MAR, 7)],
            ],
            purchases=make_orders(
                *[(1, JAN, 10.0), (1, JAN, 20.0), (1, APR, 60.0)],
                *[(2, JAN, 10.0), (2, FEB, 30.0), (3, FEB, 0.0), (4, FEB, 8.0)],
            ),
            ad_costs=[
                *[(7, JAN, 40.0), (7, JAN, 40.0), (7, MAR, 20.0), (7, FEB, None)],
                *[(8, FEB, 5.0), (8, FEB, -5.0), (9, JAN, 10.0)],
            ],
        )

    def test_retention_omits_inactive_months(self, spark, folder):
        assert_rows_equal(
            shop.cohort_retention(spark, folder),
            [
                (JAN, 0, JAN, 2, 2, 1.0),
                (JAN, 1, FEB, 1, 2, 0.5),
                (JAN, 3, APR, 1, 2, 0.5),
                (FEB, 0, FEB, 1, 1, 1.0),
                (FEB, 1, MAR, 1, 1, 1.0),
            ],
        )

    def test_retention_matrix_extends_to_max_cohort_age(self, spark, data_dir):
        folder = data_dir(
            visits=[
                make_visit(1, JAN),
                make_visit(2, JAN),
                make_visit(1, date(2019, 3, 31)),
            ]
        )
        matrix_df = shop.cohort_retention_matrix(spark, folder)
        assert matrix_df.columns[-1] == "age_14"
        assert_rows_equal(matrix_df, [(JAN, 2, 1.0, *[None] * 13, 0.5)])

    def test_retention_by_source_uses_first_touch_attribution(self, spark, folder):
        assert_rows_equal(
            shop.retention_by_source(spark, folder),
            [
                (7, JAN, 0, 1, 1, 1.0),
                (7, JAN, 3, 1, 1, 1.0),
                (None, JAN, 0, 1, 1, 1.0),
                (None, JAN, 1, 1, 1, 1.0),
                (8, FEB, 0, 1, 1, 1.0),
                (8, FEB, 1, 1, 1, 1.0),
            ],
        )

    def test_buyer_cohorts_deduplicate_orders(self, spark, folder):
        assert_rows_equal(
            shop.buyer_cohorts(spark, folder),
            [
                (JAN, JAN, 0, 2, 2, 3, 1.5),
                (JAN, FEB, 1, 2, 1, 1, 0.5),
                (JAN, APR, 3, 2, 1, 1, 0.5),
                (FEB, FEB, 0, 2, 2, 2, 1.0),
            ],
        )

    def test_source_cac_includes_spend_without_acquisitions(self, spark, folder):
        assert_rows_equal(
            shop.source_cac(spark, folder),
            [
                (7, JAN, 2, 80.0, 40.0),
                (7, MAR, 0, 20.0, None),
                (7, None, 2, 100.0, 50.0),
                (8, FEB, 2, 0.0, 0.0),
                (8, None, 2, 0.0, 0.0),
                (9, JAN, 0, 10.0, None),
                (9, None, 0, 10.0, None),
            ],
        )

    def test_payback_skips_inactive_months_and_zero_cost_cohorts(self, spark, folder):
        assert_rows_equal(
            shop.payback_curve(spark, folder), [(7, 0, 1, 0.5, 3), (7, 3, 1, 1.25, 3)]
        )

    def test_blended_romi_uses_total_revenue_for_each_source(self, spark, folder):
        assert_rows_equal(
            shop.blended_romi(spark, folder),
            [
                (7, JAN, 0, 40.0, 20.0, 0.5),
                (7, JAN, 1, 40.0, 35.0, 0.875),
                (7, JAN, 3, 40.0, 65.0, 1.625),
                (9, JAN, 0, 5.0, 20.0, 4.0),
                (9, JAN, 1, 5.0, 35.0, 7.0),
                (9, JAN, 3, 5.0, 65.0, 13.0),
                (8, FEB, 0, 0.0, 4.0, None),
            ],
        )

    def test_each_matrix_has_own_age_columns_and_null_gaps(self, delivered, folder):
        matrices = delivered(shop.cohort_matrices_job, folder)
        assert_rows_equal(
            matrices["ltv"],
            [(JAN, 20.0, 35.0, None, 65.0), (FEB, 4.0, None, None, None)],
        )
        assert_rows_equal(
            matrices["romi"], [(7, JAN, 0.5, None, None, 1.25), (8, FEB, *[None] * 4)]
        )
        assert_rows_equal(
            matrices["buyer_retention"],
            [(JAN, 1.0, 0.5, None, 0.5), (FEB, 1.0, *[None] * 3)],
        )
        assert matrices["romi"].columns == [
            "source_id",
            "cohort",
            "age_0",
            "age_1",
            "age_2",
            "age_3",
        ]


class TestShopExperiment:
    DAYS = [date(2018, 4, day) for day in (1, 2, 3)]

    @pytest.fixture
    def folder(self, data_dir):
        day1, day2, day3 = self.DAYS
        arm_a_visits = [
            make_visit(*row, arm="A")
            for row in ((1, day1), (1, day1), (2, day1), (1, day2))
        ]
        return data_dir(
            visits=[*arm_a_visits, make_visit(3, day3, arm="B"), make_visit(4, day1)],
            purchases=make_orders(
                (1, day1, 10.0, "A"),
                (1, day3, 30.0, "A"),
                (3, day1, 30.0, "B"),
                (4, day2, 99.0),
            ),
        )

    def test_cumulative_metrics_count_buyers_once_and_visitors_per_day(
        self, spark, folder
    ):
        day1, _, day3 = self.DAYS
        assert_rows_equal(
            shop.ab_cumulative_metrics(spark, folder),
            [
                ("A", day1, 1, 1, 10.0, 2, 10.0, 0.5),
                ("A", day3, 2, 1, 40.0, 3, 20.0, 2 / 3),
                ("B", day1, 1, 1, 30.0, 0, 30.0, None),
            ],
        )

    def test_ledger_zero_fills_inactive_days_and_has_null_lift_without_visitors(
        self, spark, folder
    ):
        day1, day2, day3 = self.DAYS
        assert_rows_equal(
            shop.ab_daily_ledger(spark, folder),
            [
                (day1, 1, 10.0, 2, 1, 10.0, 2, 1, 30.0, 0, 1, 30.0, 0, 2.0, None),
                (day2, 0, 0.0, 1, 1, 10.0, 3, 0, 0.0, 0, 1, 30.0, 0, 2.0, None),
                (day3, 1, 30.0, 0, 2, 40.0, 3, 0, 0.0, 1, 1, 30.0, 1, 0.5, 0.5),
            ],
        )


class TestApp:
    @pytest.fixture
    def folder(self, data_dir):
        return data_dir(
            app_events=make_events(
                *[(1, "tips_show"), (1, "tips_click"), (1, "show_contacts")],
                *[(2, "search_1"), (2, "search_2"), (2, "tips_show")],
                *[(3, "tips_show"), (3, "tips_show"), (3, "contacts_show")],
                *[(4, "tips_show"), (5, "Search"), (6, "search_1")],
            )
        )

    def test_event_reach_merges_aliases_but_is_case_sensitive(self, spark, folder):
        assert_rows_equal(
            app.event_reach(spark, folder),
            [
                ("tips_show", 5, 4, 66.7),
                ("tips_click", 1, 1, 16.7),
                ("contacts_show", 2, 2, 33.3),
                ("search", 3, 2, 33.3),
                ("Search", 1, 1, 16.7),
            ],
        )

    def test_exclusion_funnel_tracks_users_who_never_clicked(self, spark, folder):
        assert_rows_equal(
            app.exclusion_funnel(spark, folder),
            [
                ("tips_show", 4, 3, 100.0),
                ("search", 2, 1, 33.3),
                ("contacts_show", 1, 1, 33.3),
            ],
        )

    def test_empty_segment_has_null_statistic(self, spark, folder):
        z = (1 - 1 / 3) / math.sqrt(0.5 * 0.5 * (1 + 1 / 3))
        assert_rows_equal(
            app.segment_conversion_tests(spark, folder),
            [
                ("tips_click", 1, 1, 3, 1, z, math.erfc(z / math.sqrt(2)), False),
                ("favorites_add", 0, 0, 6, 2, None, None, False),
            ],
        )

    def test_week_is_not_split_at_year_boundary(self, spark, data_dir):
        monday = date(2020, 12, 28)
        sunday = date(2021, 1, 3)
        logins = [(1, monday), (1, sunday), (2, sunday), (2, date(2021, 1, 11))]
        folder = data_dir(
            app_events=[
                (user, make_timestamp(day), "login", None) for user, day in logins
            ]
        )
        expected = [(monday, 0, 2, 2, 1.0), (monday, 2, 1, 2, 0.5)]
        assert_rows_equal(app.weekly_retention(spark, folder), expected)

    def test_mostly_sparse_log_is_complete_from_first_full_day(self, spark, data_dir):
        counts = {
            **dict.fromkeys(range(1, 11), 2),
            5: 0,
            **dict.fromkeys(range(11, 18), 200),
            14: 0,
        }
        events = make_events(
            *[
                (user, "login", day)
                for day, count in counts.items()
                for user in range(count)
            ]
        )
        completeness_df = app.log_completeness(spark, data_dir(app_events=events))
        assert_rows_equal(
            completeness_df.withColumns(
                {name: F.day(name) for name in ("event_date", "complete_from")}
            ),
            [
                (day, count, 200.0, count < 200, 11, day >= 11)
                for day, count in counts.items()
            ],
        )

    @pytest.fixture
    def enrolled(self, data_dir):
        """User 3 is assigned to two arms of the same experiment and is the only user in arm z."""
        assignments = [(1, "x"), (1, "x"), (2, "x"), (3, "y"), (3, "z"), (4, "y")]
        return data_dir(
            ab_participants=[
                *[(user, "fonts", arm) for user, arm in assignments],
                (1, "menu", "A"),
            ],
            app_events=make_events((1, "map"), (3, "map"), (4, "map"), (4, "map")),
        )

    def test_compares_all_arm_pairs_excluding_multi_arm_users(self, spark, enrolled):
        p_value = math.erfc(0.5 / math.sqrt(2 / 3) / math.sqrt(2))
        assert_rows_equal(
            app.events_per_user_test(spark, enrolled),
            [
                ("fonts", "x", "y", 1, 2, 1, 0.5, 2.0, 0.0, p_value, False),
                ("fonts", "x", "z", 1, 2, 0, 0.5, None, None, None, False),
                ("fonts", "y", "z", 1, 1, 0, 2.0, None, None, None, False),
            ],
        )

    def test_overlap_includes_arm_pairs_with_no_shared_users(self, spark, enrolled):
        assert_rows_equal(
            app.arm_balance_overlap(spark, enrolled),
            [
                ("fonts", "x", "fonts", "y", 2, 2, 0.4, 0.4, 0),
                ("fonts", "x", "fonts", "z", 2, 1, 0.4, 0.2, 0),
                ("fonts", "y", "fonts", "z", 2, 1, 0.4, 0.2, 1),
                ("fonts", "x", "menu", "A", 2, 1, 0.4, 1.0, 1),
                ("fonts", "y", "menu", "A", 2, 1, 0.4, 1.0, 0),
                ("fonts", "z", "menu", "A", 1, 1, 0.2, 1.0, 0),
            ],
        )

    def test_overview_and_box_plot_stats_respect_filters(self, spark, data_dir):
        searches = [(1, "search_1", day) for day in (6, 7, 8, 9, 10, *[27] * 9, 28)]
        folder = data_dir(
            app_events=make_events(
                *searches,
                (2, "show_contacts"),
                (2, "map"),
                (3, "search_1"),
                (9, "search_1"),
            ),
            app_users=[
                (user, JAN, None, None, source)
                for user, source in ((1, "social"), (2, "referral"), (3, "store"))
            ],
        )
        search_box_stats = (5, 1.0, 1.0, 1.0, 1, 1, 1)
        null_box_stats = [None] * 7
        assert_rows_equal(
            app.app_overview_job(spark, folder),
            [
                ("event", "search", 13, 1, 13 / 14, *search_box_stats),
                ("event", "contacts_show", 1, 1, 1 / 14, 1, 1.0, 1.0, 1.0, 1, 1, 0),
                ("source", "social", 13, 1, 13 / 14, *null_box_stats),
                ("source", "referral", 1, 1, 1 / 14, *null_box_stats),
                ("total", None, 14, 2, 1.0, *null_box_stats),
            ],
        )
        no_sources_df = app.app_overview_job(spark, folder, sources=[])
        assert_rows_equal(no_sources_df, [("total", None, 0, 0, None, *null_box_stats)])
        filters = {
            "start": date(2020, 12, 7),
            "end": date(2020, 12, 27),
            "sources": ["social"],
        }
        assert_rows_equal(
            app.daily_event_spread(spark, folder, **filters),
            [("search", *search_box_stats)],
        )


class TestTelecom:
    PLANS = (
        TariffPlan("small", 10, 10, 0, 0, 1, 1, 0),
        TariffPlan("large", 30, 100, 5, 0, 1, 1, 0),
    )

    @pytest.fixture
    def folder(self, data_dir):
        """User 1 has monthly bills of 30, 50, 101 and 11. User 2 has no subscriber record."""
        calls = [(1, JAN, 30.0), (1, FEB, 50.0), (1, MAR, 100.5), (2, JAN, 999.0)]
        records = [
            (i, user, "call", day, minutes, None)
            for i, (user, day, minutes) in enumerate(calls)
        ]
        return data_dir(
            usage_records=[*records, records[0], (9, 1, "message", APR, None, None)],
            subscribers=[{"user_id": 1, "tariff": "small", "reg_date": JAN}],
        )

    def test_upgrade_must_be_cheaper_and_cover_all_usage(self, spark, folder):
        candidates_df = telecom.upgrade_candidates(spark, folder, plans=self.PLANS)
        assert_rows_equal(candidates_df, [(1, "small", 4, 48.0, 1, 20.0)])

    def test_histograms_count_zero_usage_months_separately(self, spark, folder):
        bin_options = {"bins": dict.fromkeys(("bill", "minutes", "messages", "mb"), 2)}
        bin_options["tariff_bins"] = {("small", "bill"): 3}
        assert_rows_equal(
            telecom.billing_histograms(
                spark, folder, plans=self.PLANS, **bin_options
            ).drop("tariff"),
            [
                ("bill", 0, 11.0, 41.0, 2, 0),
                ("bill", 1, 41.0, 71.0, 1, 0),
                ("bill", 2, 71.0, 101.0, 1, 0),
                ("minutes", 0, 30.0, 65.5, 2, 1),
                ("minutes", 1, 65.5, 101.0, 1, 1),
                ("messages", 0, 0.5, 1.0, 0, 3),
                ("messages", 1, 1.0, 1.5, 1, 3),
            ],
        )

    def test_outliers_go_to_overflow_bin(self, spark, folder):
        histogram_df = telecom.plan_usage_histograms(spark, folder, bins=2, end_at=0.75)
        assert_rows_equal(
            histogram_df.filter("measure = 'minutes'").drop("tariff", "measure"),
            [
                (0, 0.0, 25.0, 1, 0.01, False),
                (1, 25.0, 50.0, 2, 0.02, False),
                (2, 50.0, 101.0, 1, 0.25 / 51, True),
            ],
        )


class TestTrade:
    def test_counts_only_reviews_by_users_who_rated_the_book(self, spark, data_dir):
        columns = (
            "l_partkey",
            "l_suppkey",
            "l_quantity",
            "l_linestatus",
            "l_returnflag",
        )
        line_items = [
            *[(1, 1, 2.0, "F", "R"), (1, 1, 2.0, "F", "R"), (1, 1, 9.0, "O", "R")],
            *[(1, 2, 9.0, "O", "R"), (1, None, 5.0, "F", "R")],
            *[
                (2, 1, math.nan, "F", "N"),
                (3, 1, 4.0, "O", "R"),
                (None, 1, 4.0, "F", "R"),
            ],
        ]
        folder = data_dir(lineitem=[dict(zip(columns, row)) for row in line_items])
        assert_rows_equal(
            trade.book_review_stats(spark, folder), [(1, 3, 3.0, 3), (2, 1, None, 0)]
        )

    @pytest.fixture
    def rated(self, data_dir):
        """One order per customer, built from (nation, rating count, rating, review count)."""
        customers = [
            (0, 50, 2.0, 50),
            (0, 100, 4.0, 3),
            (1, 51, 3.0, 0),
            (2, 49, 5.0, 9),
        ]
        return data_dir(
            nation=[(0, "Aland", 0), (1, "Borland", 0), (2, "Corland", 0)],
            customer=[
                {"c_custkey": key, "c_nationkey": row[0]}
                for key, row in enumerate(customers)
            ],
            orders=[
                {"o_orderkey": key, "o_custkey": key} for key in range(len(customers))
            ],
            lineitem=[
                {
                    "l_orderkey": key,
                    "l_quantity": rating,
                    "l_returnflag": "NR"[i < review_count],
                }
                for key, (_, rating_count, rating, review_count) in enumerate(customers)
                for i in range(rating_count)
            ],
        )

    def test_top_author_weights_books_equally_and_picks_first_on_tie(
        self, spark, rated
    ):
        assert_rows_equal(trade.top_rated_author(spark, rated), [("Aland", 3.0, 2)])

    def test_mean_excludes_power_users_without_reviews(self, spark, rated):
        assert_rows_equal(trade.power_user_reviews(spark, rated), [(2, 1, 3.0)])

    @pytest.fixture
    def venues(self, data_dir):
        rows = [
            *[("a", "B", "cafe", 10), ("a", "B", "cafe", 20), ("a", "B", "bar", None)],
            *[("b", "B", "cafe", 60), ("b", "B", None, 30)],
            *[("c", "B", "bar", None)] * 2,
            *[("d", None, "cafe", 5)] * 2,
            ("a", "C", "cafe", 20),
        ]
        return data_dir(
            part=[(part_key, *row, None) for part_key, row in enumerate(rows)]
        )

    def test_venues_with_null_type_count_only_in_total(self, spark, venues):
        assert_rows_equal(
            trade.venue_market_job(spark, venues),
            [
                ("cafe", 6, 3, 0.6, 0.5, 20.0),
                ("bar", 3, 3, 0.3, 1.0, None),
                (None, 10, 7, 1.0, 0.7, 150 / 7),
            ],
        )

    def test_chain_at_median_is_labeled_few(self, spark, venues):
        assert_rows_equal(
            trade.chain_profile(spark, venues),
            [
                ("B", "a", 3, 15.0, "many", "few"),
                ("B", "b", 2, 45.0, "few", "many"),
                ("B", "c", 2, None, "few", None),
            ],
        )

    def test_trends_use_market_share_not_sales_amount(self, spark, data_dir):
        sales = [(0, 1990, 500.0), (0, 1996, 7.0), (0, 1997, 50.0), (1, 1997, 50.0)]
        sales += [(0, 1998, 5.0), (1, 1998, 2.0), (2, 1998, 3.0)]
        folder = data_dir(
            part=[
                {"p_partkey": part_key, "p_brand": brand}
                for part_key, brand in enumerate("abc")
            ],
            lineitem=[
                {
                    "l_partkey": part_key,
                    "l_shipdate": datetime(year, 6, 1),
                    "l_extendedprice": amount,
                }
                for part_key, year, amount in sales
            ],
        )
        assert_rows_equal(
            trade.category_trends(spark, folder),
            [
                ("a", 62.0, 0.5, 0.5, 0.0, "steady"),
                ("b", 52.0, 0.5, 0.2, -0.6, "falling"),
                ("c", 3.0, 0.0, 0.3, None, "rising"),
            ],
        )


def test_each_listing_sample_is_binned_over_its_own_range(spark, data_dir):
    columns = (
        "total_area",
        "last_price",
        "city_centers_nearest",
        "floor_no",
        "floors_total",
    )
    listings = [
        (20.0, 50.0, 1000.0, 1, 5),
        (40.0, 140.0, 3000.0, 5, 5),
        (30.0, 90.0, 21000.0, 2, 5),
    ]
    listings += [(60.0, None, 500.0, 9, 9), (900.0, 9000.0, 500.0, 1, 5)]
    common_fields = {
        "locality_name": "Town",
        "ceiling_height": 2.5,
        "days_exposition": 30,
    }
    folder = data_dir(
        listings=[common_fields | dict(zip(columns, row)) for row in listings]
    )
    assert_rows_equal(
        realty.listing_price_bins_job(spark, folder, city="Town", bins=2),
        [
            ("usual_area", "total_area", 0, 20.0, 40.0, 3, 280 / 3, 3.0),
            ("usual_area", "total_area", 1, 40.0, 60.0, 1, None, None),
            ("usual_area", "last_price", 0, 50.0, 95.0, 2, 70.0, 2.5),
            ("usual_area", "last_price", 1, 95.0, 140.0, 1, 140.0, 4.0),
            ("trimmed", "city_centers_nearest", 0, 1000.0, 11000.0, 2, 95.0, 3.0),
            ("trimmed", "city_centers_nearest", 1, 11000.0, 21000.0, 1, 90.0, 3.0),
            ("centre", "total_area", 0, 20.0, 30.0, 1, 50.0, 2.0),
            ("centre", "total_area", 1, 30.0, 40.0, 1, 140.0, 4.0),
            ("centre", "last_price", 0, 50.0, 95.0, 1, 50.0, 2.0),
            ("centre", "last_price", 1, 95.0, 140.0, 1, 140.0, 4.0),
            ("centre", "floor_no", 0, 1.0, 3.0, 1, 50.0, 2.0),
            ("centre", "floor_no", 1, 3.0, 5.0, 1, 140.0, 4.0),
        ],
    )


def test_equal_key_counts_do_not_imply_safe_join(spark, data_dir):
    def make_key_rows(key_column, *keys):
        return [{key_column: key} for key in keys]

    folder = data_dir(
        app_events=make_key_rows("user_id", 1, 1, 2),
        app_users=make_key_rows("user_id", 1, 2),
        ab_participants=make_key_rows("user_id", 1, 3),
        usage_records=[],
        subscribers=make_key_rows("user_id", 1),
        purchases=make_key_rows("uid", 1, 1),
        visits=[{"uid": 1, "source_id": source} for source in (4, None, None)],
        ad_costs=make_key_rows("source_id", 4, None),
    )
    assert_rows_equal(
        overview.join_coverage_audit(spark, folder),
        [
            ("app_events", "app_users", 3, 2, 2, 2, 0, 3, True),
            ("ab_participants", "app_users", 2, 2, 2, 1, 1, 1, False),
            ("usage_records", "subscribers", 0, 0, 1, 0, 0, 0, True),
            ("purchases", "visits", 2, 1, 1, 1, 0, 6, False),
            ("visits", "ad_costs", 3, 1, 1, 1, 2, 1, False),
        ],
    )
