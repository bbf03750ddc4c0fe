"""Tests for column expressions against known values, NumPy and the standard library."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, lit, timestamp_millis, unix_seconds

from tallyloom.functions import numeric, probability, temporal, text
from tallyloom.functions.columns import to_column, in_range, in_selection, map_values
from tallyloom.functions.text import KeywordRule


@pytest.fixture
def evaluate(table):
    """Return a function that evaluates an expression for each value of a column ``x``."""

    def evaluate_expr(expr, dtype, values):
        return [
            row[0] for row in table(f"x {dtype}", zip(values)).select(expr).collect()
        ]

    return evaluate_expr


def test_to_column_escapes_dots_and_backticks(table):
    df = table("`user.id` int, `odd``name` int", [(1, 2)])
    assert tuple(df.select(to_column("user.id"), to_column("odd`name")).first()) == (
        1,
        2,
    )


def test_map_values_returns_null_or_default_for_unmapped_values(evaluate):
    values = ["car", "boat", None]
    assert evaluate(map_values("x", {"car": 1}), "string", values) == [1, None, None]
    with_default = map_values("x", {"car": "van"}, col("x"))
    assert evaluate(with_default, "string", values) == ["van", "boat", None]


def test_in_range_is_false_for_null(evaluate):
    values = [1, 2, 3, None]
    assert evaluate(in_range("x", 1, 2), "int", values) == [True, True, False, False]
    assert evaluate(in_range("x", 1, inclusive=False), "int", values) == [
        False,
        True,
        True,
        False,
    ]


def test_in_selection_matches_all_rows_for_none_and_no_rows_for_empty_list(table):
    df = table("x string", [("a",), ("b",), (None,)])
    counts = [
        df.filter(in_selection("x", selection)).count()
        for selection in (None, [], ["a"])
    ]
    assert counts == [3, 0, 1]
    with pytest.raises(TypeError):
        in_selection("x", "ab")


def test_rounding_matches_numpy(evaluate):
    values = [0.125, 1.015, 8.345, 1.005, -2.675, 2.5]
    assert evaluate(numeric.round_half_even("x", 2), "double", values) == list(
        np.round(values, 2)
    )
    integers = evaluate(
        numeric.round_to_bigint("x"), "double", [10.5, 11.5, -0.5, 1e30, None]
    )
    assert integers == [10, 12, 0, None, None]


def test_percent_rounds_exact_ties_to_even(evaluate):
    pct_of_2000 = numeric.percent("x", lit(2000), digits=1)
    assert evaluate(pct_of_2000, "bigint", [1, 3, 5, 7, 125]) == [
        0.0,
        0.2,
        0.2,
        0.4,
        6.2,
    ]
    assert evaluate(numeric.percent(lit(1), "x"), "bigint", [0, 8]) == [None, 12.5]


def test_overage_is_null_for_null_allowance(evaluate):
    assert evaluate(numeric.overage(lit(5), "x"), "int", [3, 5, 9, None]) == [
        2,
        0,
        0,
        None,
    ]


def test_finite_or_null_replaces_nan_and_infinity_with_null(evaluate):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(numeric.finite_or_null("x"), "double", values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_parse_amount_accepts_only_plain_ascii_numbers_or_codes(evaluate):
    cases = {"12.5": 12.5, " 7 ": 7.0, "tbd": -1.0, None: 0.0}
    cases |= dict.fromkeys(
        ["TBD", " tbd", "12,5", "12.", ".5", "-1", "1e3", "7\n", "\t7", "٣", ""]
    )
    amount = numeric.parse_amount("x", {"tbd": -1.0}, missing=0.0)
    assert evaluate(amount, "string", cases) == list(cases.values())


def test_calendar_expressions_match_strftime(table):
    days = [date(2016, 12, 20) + timedelta(days=offset) for offset in range(1500)]
    label_cols = [temporal.period_label("day", grain) for grain in temporal.GRAINS]
    label_cols += [temporal.weekday_name("day"), temporal.month_name("day")]
    rows = table("day date", zip(days)).select(concat_ws(" ", *label_cols)).collect()
    assert [row[0] for row in rows] == [
        day.strftime("%Y-%m-%d %Y-%W %Y-%m %A %B") for day in days
    ]


@pytest.mark.parametrize(
    ("grain", "start", "periods"),
    [
        ("day", date(2021, 1, 1), 1),
        ("week", date(2020, 12, 28), 0),
        ("month", date(2021, 1, 1), 1),
    ],
)
def test_periods_across_year_boundary(evaluate, grain, start, periods):
    timestamps = [datetime(2021, 1, 1, 0, 5)]
    year_end = lit(date(2020, 12, 31))
    assert evaluate(temporal.period_start("x", grain), "timestamp", timestamps) == [
        start
    ]
    assert evaluate(
        temporal.periods_between(year_end, "x", grain), "timestamp", timestamps
    ) == [periods]


def test_unknown_grain_is_rejected(spark):
    with pytest.raises(ValueError, match="grain"):
        temporal.period_start("x", "fortnight")


def test_round_to_minute_rounds_half_to_even_and_ignores_milliseconds(evaluate):
    rounded_seconds = unix_seconds(temporal.round_to_minute(temporal.from_epoch("x")))
    millis = [29_000, 30_000, 30_999, 31_000, 89_999, 90_000, 150_000, -30_001]
    assert evaluate(rounded_seconds, "bigint", millis) == [
        0,
        0,
        0,
        60,
        60,
        120,
        120,
        -60,
    ]
    assert evaluate(unix_seconds(temporal.from_epoch("x", "s")), "bigint", [61]) == [61]


def test_elapsed_seconds_truncates_towards_zero(evaluate):
    start = timestamp_millis(lit(0))
    end = timestamp_millis("x")
    millis = [1_999, -1_999, -60_000, 90_000_000]
    assert evaluate(temporal.elapsed_seconds(start, end), "bigint", millis) == [
        1,
        -1,
        -60,
        90_000,
    ]
    wrapped = temporal.elapsed_seconds(start, end, wrap_day=True)
    assert evaluate(wrapped, "bigint", millis[2:]) == [86_340, 3_600]


def test_parse_iso_timestamp_accepts_only_valid_timestamps_in_strict_format(evaluate):
    invalid_values = [
        "2018-02-30T00:00:00",
        "2018-02-03",
        "2018-2-3T00:00:00",
        "2018-02-03T24:00:00",
    ]
    invalid_values += [
        "2018-02-03T00:00:00Z",
        " 2018-02-03T00:00:00",
        "0000-00-00T00:00:00",
        None,
    ]
    parsed = temporal.parse_iso_timestamp("x").cast("string")
    assert evaluate(parsed, "string", invalid_values) == [None] * len(invalid_values)
    assert evaluate(parsed, "string", ["2016-02-29T23:59:59"]) == [
        "2016-02-29 23:59:59"
    ]


@pytest.mark.parametrize("start_micros", [0, 500_000])
def test_epoch_range_filter_matches_timestamp_range_filter(evaluate, start_micros):
    start = datetime(1970, 1, 1, 0, 0, 2, start_micros)
    end = datetime(1970, 1, 1, 3, 0, 4, tzinfo=timezone(timedelta(hours=3)))
    millis = [1_999, 2_000, 2_999, 3_000, 4_000, 4_999, 5_000]
    epoch_mask = evaluate(temporal.in_epoch_period("x", start, end), "bigint", millis)
    timestamp_mask = evaluate(
        temporal.in_period(temporal.from_epoch("x"), start, end), "bigint", millis
    )
    assert (
        epoch_mask
        == timestamp_mask
        == [False, *[not start_micros] * 2, True, True, True, False]
    )


def test_lemmatize_text_replaces_whole_words_only(evaluate):
    lemmas = text.lemmatize_text("x", {"свадьбы": "свадьба"})
    texts = [" На СВАДЬБЫ,жильё2 ", "свадьбыы", "123", None]
    assert evaluate(lemmas, "string", texts) == [
        "на свадьба жилье",
        "свадьбыы",
        "",
        None,
    ]


def test_keyword_category_uses_first_rule_matching_all_keywords(evaluate):
    rules = [KeywordRule("both", ["a", "b"]), KeywordRule("a", ["a"])]
    category = text.keyword_category("x", rules)
    assert evaluate(category, "string", ["ba", "a", "b", None]) == [
        "both",
        "a",
        None,
        None,
    ]


def test_canonical_name_applies_aliases_before_family_matching(evaluate):
    canonical = text.canonical_name("x", {"find": "search_0", "b_a": "a_b"}, ["search"])
    names = ["find", "b_a", "research", "Search_1"]
    assert evaluate(canonical, "string", names) == [
        "search",
        "a_b",
        "search",
        "Search_1",
    ]


def test_strip_qualifier_tries_only_first_matching_qualifier(evaluate):
    stripped = text.strip_qualifier("x", ["old town", "town", "farm"])
    names = ["old town Elm", "town town Elm", "farm Newtown", "farm Elm", "Elm"]
    assert evaluate(stripped, "string", names) == [
        "Elm",
        "Elm",
        "farm Newtown",
        "Elm",
        "Elm",
    ]


def test_finds_keyword_segment_at_end_of_long_text(evaluate):
    street = text.find_segment_with_keyword("x", ["road", "lane"])
    addresses = [
        "Town,  Mill ROAD , 5, Elm lane",
        "crossroad, 5",
        "note, " * 50_000 + "lane",
        None,
    ]
    assert evaluate(street, "string", addresses) == ["mill road", None, "lane", None]


def test_p_values_match_closed_forms(evaluate):
    values = [0.0, 0.3, -1.96, 6.0]
    normal_p_values = evaluate(probability.normal_p_value("x"), "double", values)
    assert normal_p_values == pytest.approx(
        [math.erfc(abs(z) / math.sqrt(2)) for z in values], rel=1e-12
    )
    cauchy_p_values = evaluate(
        probability.student_p_value("x", lit(1)), "double", values
    )
    assert cauchy_p_values == pytest.approx(
        [1 - 2 * math.atan(abs(t)) / math.pi for t in values]
    )
    student_p_values = evaluate(
        probability.student_p_value("x", lit(10)), "double", [2.228138852, None]
    )
    assert student_p_values == [pytest.approx(0.05), None]
