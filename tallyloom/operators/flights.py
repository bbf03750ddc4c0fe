"""Airline reports: departures by aircraft, arrivals by city and demand by week."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping_id,
    row_number,
    to_date,
    weekofyear,
)

from tallyloom.functions.columns import map_values
from tallyloom.functions.temporal import period_start
from tallyloom.functions.text import KeywordRule, keyword_category


class Festival(NamedTuple):
    """The name and date of an event that may increase travel demand."""

    name: str
    day: date


def count_departures_by_model(
    flights: DataFrame, fleet: DataFrame, family_rules: Sequence[KeywordRule]
) -> DataFrame:
    """Count monthly ``departures`` per ``model``, with subtotals per family and per month.

    ``flights`` has ``aircraft`` and ``departure``; ``fleet`` maps each aircraft to its model.
    Models that match no family rule are labelled 'other'. Flights are pre-aggregated to one row
    per aircraft and month before the join.
    """
    keys = ["month_start", "family", "model"]
    row_kind_by_grouping_id = {0: "model", 1: "family", 3: "total"}
    return (
        flights.dropna(subset=["departure"])
        .groupBy("aircraft", period_start("departure", "month").alias("month_start"))
        .count()
        .join(fleet.dropna(subset=["model"]), "aircraft")
        .groupBy("month_start", "model")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "family", keyword_category("model", family_rules, otherwise="other")
        )
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            map_values(grouping_id(), row_kind_by_grouping_id).alias("row_kind"),
            F.sum("count").alias("departures"),
        )
        .select("month_start", "row_kind", "family", "model", "departures")
    )


def mean_daily_arrivals(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute each ``city``'s mean daily arrivals and rank (``place``) for every month.

    The mean covers only days with at least one ``arrival``. ``airports`` maps each ``airport`` to
    its city. Flights are pre-aggregated to one row per airport and day before the join.
    """
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("mean_arrivals"), "city"
    )
    return (
        flights.dropna(subset=["arrival"])
        .groupBy("airport", to_date("arrival").alias("day"))
        .count()
        .join(airports.dropna(subset=["city"]), "airport")
        .groupBy("city", "day")
        .agg(F.sum("count").alias("count"))
        .groupBy(period_start("day", "month").alias("month_start"), "city")
        .agg(F.sum("count").alias("arrivals"), count("*").alias("n_days"))
        .withColumn("mean_arrivals", col("arrivals") / col("n_days"))
        .withColumn("place", row_number().over(rank_window))
    )


def compute_weekly_demand(
    tickets: DataFrame, time_col: str, festivals: Sequence[Festival]
) -> DataFrame:
    """Count ``tickets`` per week and add the week's earliest ``festival``, omitting empty weeks."""
    festival_by_week: dict[date, str] = {}
    for day, name in sorted((day, name) for name, day in festivals):
        festival_by_week.setdefault(day - timedelta(days=day.weekday()), name)
    return (
        tickets.groupBy(period_start(time_col, "week").alias("week_start"))
        .agg(count("*").alias("tickets"))
        .select(
            "week_start",
            weekofyear("week_start").alias("week_no"),
            "tickets",
            map_values("week_start", festival_by_week).cast("string").alias("festival"),
        )
    )
