"""Tests for job parameters, secondary outputs and validation, using small hand-checkable inputs."""

from __future__ import annotations

import re
import shutil
from datetime import date, datetime, time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, minute

from tallyloom.functions.temporal import epoch_millis
from tallyloom.functions.text import KeywordRule
from tallyloom.operators import marketing
from tallyloom.operators.app_log import DashboardFilters
from tallyloom.operators.billing import TariffPlan
from tallyloom.operators.cleaning import ReconciliationError
from tallyloom.operators.experiments import Campaign
from tallyloom.operators.flights import Festival
from tallyloom.operators.rollups import bucket_by_minute
from tallyloom.plans import app, credit, feed, overview, realty, shop, telecom, trade
from tallyloom.plans.feed.audience import TimeSlot
from tallyloom.sources.delimited import write_delimited
from tallyloom.sources.tables import SINGLE_LINE_TABLES_KEY, read_table
from tests.support.compare import assert_rows_equal
from tests.support.plan_guard import install_plan_guard, get_physical_plan

NOON = datetime(2019, 9, 23, 12)
DECEMBER_10 = datetime(2020, 12, 10)


def make_show_event(
    event_id, event_time=NOON, topic="pets", source="news", age="18-25", loaded_at=None
):
    return (
        event_id,
        epoch_millis(event_time),
        1,
        "show",
        topic,
        source,
        age,
        loaded_at or event_time,
    )


class TestFeed:
    def test_time_range_is_pushed_down_to_raw_timestamp(self, spark, sample_dir):
        minutes = bucket_by_minute(
            read_table(spark, sample_dir, "feed_log"), NOON, NOON
        ).select("dt")
        plan = get_physical_plan(minutes)
        assert f"GreaterThanOrEqual(ts,{epoch_millis(NOON) - 30_000})" in plan
        assert f"LessThanOrEqual(ts,{epoch_millis(NOON) + 30_999})" in plan
        assert "ReadSchema: struct<ts:bigint>" in plan

    @pytest.mark.parametrize(
        "bad_range", [(NOON, datetime(2019, 9, 1)), ("noon", None)]
    )
    def test_backfill_rejects_invalid_range_before_writing(
        self, spark, sample_dir, tmp_path, bad_range
    ):
        with pytest.raises((TypeError, ValueError)):
            ranges = [(None, None), bad_range]
            feed.feed_rollup_range_job(
                spark, sample_dir, ranges=ranges, store_dir=str(tmp_path)
            )
        assert not list(tmp_path.iterdir())

    def test_refresh_deletes_minutes_missing_from_source(
        self, spark, data_dir, tmp_path
    ):
        later_event = make_show_event(2, NOON.replace(minute=1))
        for events, end in (
            ([make_show_event(1), later_event], None),
            ([later_event], NOON),
        ):
            folder = data_dir(feed_log=events)
            rollups = feed.refresh_feed_rollups(
                spark, folder, store_dir=str(tmp_path), end=end
            )
        minutes = rollups.select("rollup_name", minute("dt"))
        assert_rows_equal(minutes, [("visits", 1), ("engagement", 1)])

    def test_late_data_repair_is_idempotent(self, spark, data_dir, tmp_path):
        late_load_time = datetime(2019, 9, 25)
        one_pm = NOON.replace(hour=13)
        events = [
            make_show_event(1),
            make_show_event(2, loaded_at=late_load_time),
            make_show_event(3, one_pm),
            make_show_event(4, one_pm, loaded_at=late_load_time),
        ]
        for _ in range(2):
            rollup = feed.feed_rollup_late_repair(
                spark,
                data_dir(feed_log=events),
                start=NOON,
                end=NOON,
                store_dir=str(tmp_path),
            )
            assert_rows_equal(rollup.select(hour("dt"), "n_visits"), [(12, 2), (13, 1)])

    def test_dashboard_reads_from_rollups(self, spark, data_dir, delivered, tmp_path):
        folder = data_dir(
            feed_log=[
                make_show_event(1),
                make_show_event(2, NOON.replace(hour=14), "cars", age="46+"),
            ]
        )
        outputs = delivered(feed.feed_dashboard_job, folder, store_dir=str(tmp_path))
        options = outputs["filter_options"]
        assert_rows_equal(
            options.select("filter", "value", hour("earliest"), hour("latest")),
            [
                ("item_topic", "pets", 12, 12),
                ("item_topic", "cars", 14, 14),
                ("age_segment", "18-25", 12, 12),
                ("age_segment", "46+", 14, 14),
                ("dt", None, 12, 14),
            ],
        )
        without_topics = feed.feed_charts(spark, str(tmp_path), topics=[])
        assert_rows_equal(without_topics, [("depth", "show", None, 1.0, 100.0)])
        assert_rows_equal(feed.feed_charts(spark, str(tmp_path), age_segments=[]), [])

    def test_dashboard_refresh_preserves_other_stored_days(
        self, spark, data_dir, tmp_path
    ):
        def run_dashboard(events, **period):
            folder = data_dir(feed_log=events)
            feed.feed_dashboard_job(spark, folder, store_dir=str(tmp_path), **period)
            history = feed.feed_charts(spark, str(tmp_path)).filter("chart = 'history'")
            return history.select(F.day("dt"), "amount")

        next_day = NOON.replace(day=24)
        run_dashboard([make_show_event(1), make_show_event(2, next_day)])
        updated_events = [
            make_show_event(3),
            make_show_event(4),
            make_show_event(2, next_day),
            make_show_event(5, next_day),
        ]
        assert_rows_equal(
            run_dashboard(updated_events, start=next_day, end=next_day),
            [(23, 1.0), (24, 2.0)],
        )
        next_day_events = [*updated_events[2:], make_show_event(6, next_day)]
        assert_rows_equal(
            run_dashboard(next_day_events, start=None, end=None), [(23, 1.0), (24, 3.0)]
        )

    def test_late_and_replayed_loads_do_not_reduce_daily_reach(
        self, spark, data_dir, tmp_path
    ):
        def make_user_event(user_id, loaded_at):
            return (
                user_id,
                epoch_millis(NOON),
                user_id,
                "show",
                "pets",
                "news",
                "46+",
                loaded_at,
            )

        on_time = [make_user_event(user_id, NOON) for user_id in range(100)]
        late = [make_user_event(100, DECEMBER_10)]
        for events, n_users in ((on_time, 100), (late, 101), (on_time + late, 101)):
            reach = feed.approx_topic_reach(
                spark, data_dir(feed_log=events), store_dir=str(tmp_path)
            )
            assert_rows_equal(
                reach.select("n_rows", "est_users"), [(n_users, n_users)] * 2
            )

    def test_top_topics_use_custom_time_slots_and_aliases(self, data_dir, delivered):
        events = [
            make_show_event(1),
            make_show_event(2),
            make_show_event(3, source=None),
            make_show_event(4, source="unknown"),
            make_show_event(5, age=None),
        ]
        outputs = delivered(
            feed.audience_taste_job,
            data_dir(feed_log=events),
            slots={"lunch": TimeSlot("Monday", time(11), time(13))},
            aliases={"pets": "animals"},
        )
        expected = [("18-25", slot, 1, "animals", 2) for slot in ("all", "lunch")]
        assert_rows_equal(outputs["top_topics"], expected)
        assert_rows_equal(outputs["plays_by_weekday"], [("18-25", 2, 0, 0, 0, 0, 0, 0)])
        source_quality = outputs["quality"].filter("column_name = 'source_topic'")
        assert_rows_equal(
            source_quality.select("table_name", "n_rows", "n_missing", "n_repeated"),
            [("raw", 5, 1, 1), ("clean", 2, 0, 0)],
        )


class TestShop:
    @pytest.fixture
    def folder(self, data_dir):
        day = datetime(2018, 1, 1, 10)
        orders = [(1, 1, day, 30.0, "A")] * 2 + [
            (2, 2, day, 5.0, "B"),
            (3, 2, day, 7.0, "B"),
        ]
        return data_dir(
            visits=[(1, day.replace(hour=23), None, "touch", 4, "A")],
            purchases=orders,
            ad_costs=[(4, day.date(), 10.0)] * 2,
        )

    def test_sales_without_visit_are_reported_as_unattributed(self, delivered, folder):
        outputs = delivered(shop.marketing_romi_job, folder)
        assert_rows_equal(
            outputs["romi"], [(4, date(2018, 1, 1), 0, 1, 30.0, 20.0, 30.0, 1.5)]
        )
        assert_rows_equal(outputs["uncredited"], [(date(2018, 1, 1), 2, 1, 12.0)])
        duplicate_counts = (
            outputs["input_quality"].select("table_name", "n_repeated").distinct()
        )
        assert_rows_equal(
            duplicate_counts, [("visits", 0), ("purchases", 1), ("ad_costs", 1)]
        )

    def test_reconciliation_failure_writes_no_output(
        self, spark, folder, tmp_path, monkeypatch
    ):
        attribute_orders = marketing.attribute_orders
        monkeypatch.setattr(
            marketing,
            "attribute_orders",
            lambda *args: attribute_orders(*args).dropna(),
        )
        with pytest.raises(ReconciliationError):
            shop.marketing_romi_job(spark, folder, output_dir=str(tmp_path))
        assert not list(tmp_path.iterdir())

    def test_outlier_buyers_use_custom_thresholds(self, delivered, folder):
        outputs = delivered(
            shop.ab_significance_job, folder, order_limit=1, revenue_limit=30
        )
        assert_rows_equal(
            outputs["abnormal_buyers"], [(2, 2, 7.0, "orders", 1.0, 30.0)]
        )
        order_values = outputs["verdict"].filter("metric = 'order_value'")
        assert_rows_equal(
            order_values.select("variant", "n_b"), [("raw", 2), ("filtered", 0)]
        )

    def test_reports_outlier_threshold_percentiles(self, delivered, folder):
        outputs = delivered(shop.abnormal_buyers, folder, limit_at=0.5)
        assert_rows_equal(
            outputs["percentiles"],
            [("orders", 1.9, 1.95, 1.99, 1.5), ("revenue", 25.4, 27.7, 29.54, 7.0)],
        )

    def test_outputs_period_labels(self, delivered, folder):
        labels = delivered(shop.active_users, folder)["period_labels"].drop(
            "period_start"
        )
        assert_rows_equal(
            labels, [("day", "2018-01-01"), ("week", "2018-01"), ("month", "2018-01")]
        )

    def test_week_is_labelled_with_earliest_festival(self, spark, folder):
        festivals = [Festival("A", date(2018, 1, 7)), Festival("B", date(2018, 1, 2))]
        weeks = shop.festival_demand_job(spark, folder, festivals=festivals)
        assert_rows_equal(weeks, [(date(2018, 1, 1), 1, 3, "B", None, None, False)])

    def test_equal_fractional_scores_tie_in_rank(self, spark, data_dir):
        hypotheses = [
            (1, 2, 1, 1, 3),
            (2, 1, 3, 1, 9),
            (3, 10, 1, 1, 10),
            (4, 5, 5, 5, 0),
        ]
        ranked = shop.rank_hypotheses(spark, data_dir(hypotheses=hypotheses))
        assert_rows_equal(
            ranked.select("hypothesis_id", "ice_rank", "rice_rank"),
            [(1, 1, 2), (2, 1, 3), (3, 3, 1), (4, None, None)],
        )

    def test_small_upsert_writes_only_visitors_in_batch(
        self, spark, data_dir, tmp_path
    ):
        def upsert(uids):
            folder = data_dir(
                visits=[(uid, NOON, None, None, None, None) for uid in uids]
            )
            settings = {"batches": [(None, None)], "store_dir": str(tmp_path)}
            return shop.first_visit_upsert(spark, folder, **settings)

        before, after = upsert(range(200)), upsert([7])
        (new_file,) = set(after.inputFiles()) - set(before.inputFiles())
        assert (spark.read.parquet(new_file).count(), after.count()) == (1, 200)


class TestApp:
    @pytest.fixture
    def folder(self, data_dir):
        events = [(user_id, DECEMBER_10, "login", None) for user_id in (1, 1, 2, 3, 4)]
        events += [(1, datetime(2020, 12, 12), "search_2", "sofa")]
        events += [(9, datetime(2020, 12, 1), "map", "")]
        return data_dir(
            app_events=events,
            app_users=[
                (user_id, date(2020, 12, 20 + user_id), "EU", None, "store")
                for user_id in (1, 2, 4)
            ],
            ab_participants=[(user_id, "banner", "A") for user_id in range(1, 6)]
            + [(2, "banner", "B"), (3, "menu", "A")],
        )

    def test_reports_excluded_user_count_per_rule(self, delivered, folder):
        outputs = delivered(
            app.experiment_audit_job, folder, test="banner", cutoff=date(2020, 12, 23)
        )
        assert_rows_equal(
            outputs["exclusions"].select("rule", "n_removed", "n_left"),
            [
                ("in_one_arm", 1, 4),
                ("in_no_other_test", 1, 3),
                ("has_sign_up", 1, 2),
                ("signed_up_in_time", 1, 1),
            ],
        )
        assert outputs["verdict"].filter("event_name = 'login'").first().users_a == 1

    def test_reports_incomplete_period_and_multi_arm_users(self, delivered, folder):
        outputs = delivered(app.aab_funnel_test_job, folder, test="banner")
        assert_rows_equal(
            outputs["period_impact"].select("lost_events", "lost_users"), [(1, 1)]
        )
        assert_rows_equal(outputs["users_in_several_arms"], [(2, ["A", "B"])])

    def test_funnels_use_custom_anchor_events(self, spark, folder):
        funnels = app.app_conversion_job(
            spark, folder, anchors={"login": ["search", "map"]}
        )
        assert_rows_equal(
            funnels.drop("anchor"),
            [("login", 1, 4, 4, 100.0), ("search", 2, 1, 1, 25.0)],
        )

    def test_filters_apply_to_dashboard_but_not_filter_options(self, delivered, folder):
        day = DECEMBER_10.date()
        outputs = delivered(
            app.app_dashboard_job,
            folder,
            start=day,
            end=day,
            sources=["store"],
            splits=["event"],
        )
        assert_rows_equal(outputs["daily_activity"], [("event", day, "login", 3, 3)])
        options = {row.value for row in outputs["filter_options"].collect()}
        assert options == {"login", "search", "map", "store", None}

    def test_campaign_starting_on_last_test_day_does_not_overlap(self, spark, folder):
        end_date = date(2021, 1, 1)
        campaigns = [
            Campaign(f"from {day}", date(2020, 12, day), end_date) for day in (11, 12)
        ]
        overlaps = app.campaign_overlap(spark, folder, campaigns=campaigns)
        assert_rows_equal(
            overlaps.select("ab_test", "campaign"), [("banner", "from 11")]
        )
        assert_rows_equal(app.campaign_overlap(spark, folder, campaigns=[]), [])

    # Synthetic event lines; the last three are deliberately malformed.
    EVENT_LINES = (
        "user.id;event time;event.name;details",
        "1;2020-12-10 08:00:00.000001;purchase; 12.5 ",
        "1;2020-12-10 08:00:00.000001;purchase; 12.5 ",
        "2;2020-12-10 08:00:00;purchase;",
        '3;2020-12-10 08:00:00;search_1;"a;\n""b"""',
        "4;2020-12-10 08:00:00;purchase;12,50",
        "5;yesterday;login;",
        "six;2020-12-10 08:00:00;login;",
    )

    def test_ingest_quarantines_invalid_rows_and_reload_adds_only_new_rows(
        self, spark, tmp_path
    ):
        def ingest(*lines):
            (tmp_path / "events.txt").write_text("\n".join(lines))
            settings = {"store_dir": f"{tmp_path}/store", "separator": ";"}
            loaded = app.ingest_event_files(spark, f"{tmp_path}/events.txt", **settings)
            return loaded.select("user_id", "details", "amount", "accepted")

        expected = [
            (1, " 12.5 ", 12.5, True),
            (2, None, 0.0, True),
            (3, 'a;\n"b"', None, True),
        ]
        expected += [
            (4, "12,50", None, False),
            (5, None, None, False),
            (None, None, None, False),
        ]
        assert_rows_equal(ingest(*self.EVENT_LINES), expected)
        reloaded = ingest(*self.EVENT_LINES, "7;2020-12-10 09:00:00;purchase;tbd")
        assert_rows_equal(reloaded, [*expected, (7, "tbd", -1.0, True)])

    @pytest.mark.parametrize("single_line", ["", "app_events"])
    def test_partial_timestamps_and_malformed_lines_are_quarantined(
        self, spark, tmp_path, single_line
    ):
        # Synthetic event lines; all but the first and last are deliberately malformed.
        malformed_lines = [
            "4;2020-12-10 08:00:00;login;a;fifth",
            "5;2020-12-10 08:00:00;login",
        ]
        lines = [
            "2;08:00;login;",
            "3;2020;login;",
            *malformed_lines * 2,
            "6;2020-12-10T09:00:00+01:00;map;",
        ]
        (tmp_path / "events.txt").write_text("\n".join([*self.EVENT_LINES[:2], *lines]))
        session = spark.newSession()
        session.conf.set(SINGLE_LINE_TABLES_KEY, single_line)
        settings = {"store_dir": f"{tmp_path}/store", "separator": ";"}
        loaded = app.ingest_event_files(session, f"{tmp_path}/events.txt", **settings)
        rejected_rows = [
            (2, None, False),
            (3, None, False),
            (4, 8, False),
            (5, 8, False),
        ]
        result = loaded.select("user_id", hour("event_time"), "accepted")
        assert_rows_equal(result, [(1, 8, True), *rejected_rows, (6, 8, True)])
        quarantine = spark.read.parquet(f"{tmp_path}/store/quarantine/data/*")
        assert_rows_equal(
            quarantine.select("unreadable_line").dropna(), zip(malformed_lines)
        )

    def test_dashboard_date_filter_is_pushed_down(self, spark, folder):
        day = DECEMBER_10.date()
        tables = (
            read_table(spark, folder, name) for name in ("app_events", "app_users")
        )
        pushed_filters = re.search(
            "PushedFilters: .*",
            get_physical_plan(DashboardFilters(day, day).user_days(*tables)),
        )
        assert "GreaterThanOrEqual(event_time" in pushed_filters[0]


class TestTelecom:
    def test_billing_uses_custom_tariff_plans(self, data_dir, delivered):
        day = date(2018, 3, 9)
        records = [(1, 1, "call", day, 0.1, None)] * 2 + [
            (2, 1, "call", day, 1.1, None)
        ]
        records += [(3, 1, "call", day, 0.0, None), (4, 1, "call", day, None, None)]
        records += [
            (5, 1, "internet", day, None, 127.5),
            (6, 2, "message", day, None, None),
        ]
        subscribers = [{"user_id": 1, "tariff": "tiny", "reg_date": day}]
        outputs = delivered(
            telecom.monthly_billing_job,
            data_dir(usage_records=records, subscribers=subscribers),
            plans=[TariffPlan("tiny", 10, 1, 0, 0, 2, 1, 1)],
        )
        bills = outputs["bills"].select(
            "user_id", "n_calls", "n_minutes", "n_mb", "bill"
        )
        assert_rows_equal(bills, [(1, 2, 3, 128, 14.12), (2, 0, 0, 0, None)])
        assert_rows_equal(outputs["unpriced_months"], [(2, date(2018, 3, 1), None)])
        assert_rows_equal(outputs["empty_calls"], [(4, 1, 0.25, 1)])

    def test_rejects_duplicate_tariff_plans(self, spark, empty_dir):
        with pytest.raises(ValueError, match="one plan"):
            telecom.plan_overage_report(
                spark, empty_dir, plans=[TariffPlan("a", *[1] * 7)] * 2
            )


class TestRealty:
    def test_unparseable_timestamps_are_reported_separately_from_nulls(
        self, data_dir, delivered
    ):
        timestamps = ["2018-02-03T00:00:00", "2018-02-30T00:00:00", None, None]
        listings = [
            {"listing_id": i, "first_day_exposition": ts}
            for i, ts in enumerate(timestamps)
        ]
        outputs = delivered(realty.listing_preparation_job, data_dir(listings=listings))
        assert_rows_equal(outputs["unreadable_times"], [(1, timestamps[1])])
        pct_missing = dict(
            outputs["missing_values"].select("column_name", "pct_missing").collect()
        )
        assert (pct_missing["listing_id"], pct_missing["first_day_exposition"]) == (
            0,
            50,
        )

    def test_final_trimming_count_matches_priced_listings(self, delivered, rough_dir):
        outputs = delivered(realty.listing_price_drivers_job, rough_dir)
        rules = outputs["trimming"].orderBy("rule_no").collect()
        floor_prices = (
            outputs["mean_prices"]
            .filter("zone_name = 'all' AND factor = 'floor'")
            .collect()
        )
        assert len(rules) == 5 and all(0 < rule.share_kept < 1 for rule in rules)
        assert rules[-1].n_left == sum(row.n_listings for row in floor_prices) > 0

    def test_district_lookup_matches_street_spelling_variants(self, spark, data_dir):
        addresses = (
            ["Зелёная улица, 1"] * 3
            + ["улица Мира"] * 2
            + ["Тихий переулок", "шоссе 9"]
        )
        folder = data_dir(
            listings=[
                {"listing_id": i, "locality_name": "посёлок Луг", "address": address}
                for i, address in enumerate(addresses)
            ],
            street_register=[
                ("ЛУГ", "УЛ. ЗЕЛЕНАЯ", "North"),
                ("Луг", "Зелёная ул.", "North"),
                ("Луг", "Зелёная ул.", "South"),
                ("Луг", "ул. Мира", "South"),
                ("Луг", "пер. Тихий", "West"),
                ("Бор", "ш. 9", "Elsewhere"),
            ],
        )
        assert_rows_equal(
            realty.street_districts(spark, folder, top=1).select(
                "street", "district", "top_place"
            ),
            [
                ("зелёная улица", "North", 1),
                ("зелёная улица", "South", 1),
                ("тихий переулок", "West", None),
                ("шоссе 9", None, None),
            ],
        )


class TestCredit:
    @pytest.fixture
    def folder(self, data_dir):
        def make_borrower(status, income, purpose):
            values = {
                "family_status": status,
                "total_income": income,
                "purpose": purpose,
            }
            return {"debt": 0, "dob_years": 40, "family_status_id": 3, **values}

        duplicates = [make_borrower("single", 100.0, "Boats")] * 2 + [
            make_borrower("SINGLE", None, "Boats")
        ]
        return data_dir(
            borrowers=[*duplicates, make_borrower("single", 500.0, "a hat")]
        )

    def test_reports_quality_before_and_after_cleaning(self, delivered, folder):
        quality = delivered(credit.borrower_cleaning_job, folder)["quality"]
        income_quality = quality.filter(
            col("column_name").isin("income", "total_income")
        )
        assert_rows_equal(
            income_quality.select("table_name", "n_rows", "n_missing", "n_repeated"),
            [("raw", 4, 1, 1), ("clean", 2, 0, 0)],
        )

    def test_outputs_quartile_bounds_and_status_codes(self, delivered, folder):
        outputs = delivered(credit.borrower_default_job, folder)
        expected_bounds = [(f"q{i}", 100.0 * i, 100.0 * i + 100) for i in range(1, 5)]
        assert_rows_equal(outputs["income_quartiles"], expected_bounds)
        assert_rows_equal(outputs["family_statuses"], [(3, "single")])

    def test_purpose_categories_use_custom_dictionary_and_rules(
        self, spark, table, folder
    ):
        settings = {"rules": [KeywordRule("travel", ["ship"])], "codes": {"travel": 9}}
        lemma_by_form = {"boats": "ship"}
        for dictionary in (
            lemma_by_form,
            table("form string, lemma string", lemma_by_form.items()),
        ):
            assert_rows_equal(
                credit.purpose_categories(
                    spark, folder, dictionary=dictionary, **settings
                ),
                [("Boats", "ship", "travel", 9, 3), ("a hat", "a hat", None, None, 1)],
            )


class TestTradeAndOverview:
    def test_outputs_excluded_line_counts_and_pivoted_shares(self, data_dir, delivered):
        line_items = [
            (1, 1, 30.0),
            (2, 1, 10.0),
            (1, 1, float("nan")),
            (9, 1, 5.0),
            (1, 9, 5.0),
        ]
        columns = ("l_partkey", "l_suppkey", "l_extendedprice")
        folder = data_dir(
            lineitem=[dict(zip(columns, item)) for item in line_items],
            part=[
                {"p_partkey": 1, "p_brand": "a.b"},
                {"p_partkey": 2, "p_brand": "A.B"},
            ],
            supplier=[(1, None, 0, None)],
            nation=[(0, "Aland", 0)],
            region=[(0, "EAST"), (1, "WEST")],
        )
        outputs = delivered(trade.regional_sales_job, folder)
        assert [row.n_removed for row in outputs["lines_left_out"].collect()] == [
            1,
            1,
            1,
        ]
        assert outputs["running_shares"].columns == [
            "region_name",
            "brand 1 a.b",
            "brand 2 A.B",
        ]
        assert_rows_equal(
            outputs["running_shares"], [("EAST", 0.75, 1.0), ("WEST", None, None)]
        )

    @pytest.mark.parametrize(
        "job",
        [trade.regional_sales_job, trade.flights_by_model, trade.mean_daily_arrivals],
    )
    def test_large_lineitem_csv_is_scanned_once(
        self, large_data_spark, rough_dir, tmp_path, monkeypatch, job
    ):
        for name in ("part", "supplier", "nation", "region"):
            shutil.copy(f"{rough_dir}/{name}.parquet", tmp_path)
        line_items = read_table(large_data_spark, rough_dir, "lineitem")
        write_delimited(line_items, f"{tmp_path}/lineitem.csv")
        plans = install_plan_guard(monkeypatch)
        job(large_data_spark, str(tmp_path)).collect()
        assert "".join(plans).count("FileScan csv") == 1

    def test_preview_is_limited_but_profile_counts_all_rows(self, delivered, rough_dir):
        outputs = delivered(overview.table_profile, rough_dir, tables=["subscribers"])
        assert outputs["subscribers_preview"].count() == 10
        assert outputs["profile"].first().n_rows == 300
