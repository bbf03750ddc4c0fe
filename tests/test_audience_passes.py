"""Tests for the audience report's number of passes over the plays and its deduplication."""

from __future__ import annotations

from datetime import time

import pytest

from tallyloom.plans import feed
from tallyloom.plans.feed.audience import TimeSlot
from tests.support.compare import assert_rows_equal
from tests.support.plan_guard import install_plan_guard
from tests.test_jobs import NOON, make_show_event


@pytest.fixture
def folder(data_dir):
    events = [
        *[
            make_show_event(1),
            make_show_event(2),
            make_show_event(3, topic=None),
            make_show_event(4, age=None),
            make_show_event(5, source=""),
        ],
        *[
            make_show_event(6, topic="hip"),
            make_show_event(7, topic="hop"),
            make_show_event(8, topic="hiphop"),
        ],
        *[
            make_show_event(9, topic="hip", source=None),
            make_show_event(10, topic="hip", source="unknown"),
        ],
        make_show_event(11, topic="hop", source=None),
        (12, None, None, None, "pets", "news", "18-25", NOON),
    ]
    return data_dir(feed_log=events)


def test_plays_are_deduplicated_and_aggregated_once_for_all_reports(
    spark, folder, monkeypatch
):
    plans = install_plan_guard(monkeypatch)
    feed.audience_taste_job(spark, folder)
    assert sum("weekday(" in plan for plan in plans) == 1
    assert sum("Exchange hashpartitioning(ts" in plan for plan in plans) == 2


def test_deduplicates_after_filling_sources_but_before_aliasing_topics(
    folder, delivered
):
    outputs = delivered(feed.audience_taste_job, folder)
    assert_rows_equal(
        outputs["top_topics"].select("item_topic", "plays"),
        [("hiphop", 5), ("pets", 3)],
    )
    assert_rows_equal(outputs["plays_by_weekday"], [("18-25", 7, 0, 0, 0, 0, 0, 0)])
    ts_quality_df = outputs["quality"].filter("column_name = 'ts'")
    assert_rows_equal(
        ts_quality_df.select("table_name", "n_rows", "n_missing", "n_repeated"),
        [("raw", 12, 1, 1), ("clean", 8, 1, 3)],
    )


@pytest.mark.parametrize("aliases", [{}, {"hip": None}])
def test_edge_case_settings_do_not_drop_or_double_count_plays(
    folder, delivered, aliases
):
    slots = {"all": TimeSlot("Monday", time(11), time(13))}
    outputs = delivered(feed.audience_taste_job, folder, slots=slots, aliases=aliases)
    assert_rows_equal(outputs["plays_by_weekday"], [("18-25", 7, 0, 0, 0, 0, 0, 0)])
