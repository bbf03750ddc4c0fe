"""Funnel analysis over an event log with ``user_id`` and ``event_name`` columns.

A user reaches a step if they ever triggered its event; event order is not enforced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    lit,
    map_from_arrays,
    row_number,
)

from tallyloom.functions.numeric import percent, total
from tallyloom.operators.joins import cross_join_summary
from tallyloom.operators.reshaping import build_summary_rows
from tallyloom.operators.windows import add_percent_of_max, add_step_ratios


def count_events_per_user(events: DataFrame, event_names: Sequence[str]) -> DataFrame:
    """Return one row per user with a ``counts`` array of event counts in ``event_names`` order."""
    event_col = col("event_name")
    counts = array(*[count_if(event_col == name) for name in event_names])
    return events.groupBy("user_id").agg(counts.alias("counts"))


def event_reach(events: DataFrame) -> DataFrame:
    """Return the event count, user count and percentage of all users for each event name."""
    reach = _count_events_and_users(events.groupBy("user_id", "event_name").count())
    total_users = events.select("user_id").distinct().agg(count("*").alias("all_users"))
    return cross_join_summary(reach, total_users).select(
        *reach.columns, percent("n_users", "all_users", digits=1).alias("pct")
    )


def exclusion_funnel(events: DataFrame, included: str, excluded: str) -> DataFrame:
    """Return each event's reach among users who triggered ``included`` but never ``excluded``."""
    event_col = col("event_name")
    user_window = Window.partitionBy("user_id")
    in_audience = bool_or(event_col == included).over(user_window) & ~bool_or(
        event_col == excluded
    ).over(user_window)
    audience_events = (
        events.groupBy("user_id", "event_name")
        .count()
        .withColumn("in_audience", in_audience)
        .filter("in_audience")
    )
    # Every audience member triggered the included event, so the max user count is the audience size.
    return add_percent_of_max(_count_events_and_users(audience_events), "n_users")


def _count_events_and_users(user_events: DataFrame) -> DataFrame:
    return user_events.groupBy("event_name").agg(
        F.sum("count").alias("n_events"), count("*").alias("n_users")
    )


def build_anchored_funnels(
    events: DataFrame, funnels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the reach of each funnel step among users who triggered its ``anchor`` event.

    All funnels are computed in a single pass. Steps are numbered by descending user count, with
    the anchor first.
    """
    steps = {
        anchor: list(dict.fromkeys([anchor, *rest])) for anchor, rest in funnels.items()
    }
    event_names = sorted({name for funnel in steps.values() for name in funnel})
    counts = {
        name: col("counts")[position] for position, name in enumerate(event_names)
    }
    summary_rows = [
        {
            "anchor": anchor,
            "event_name": name,
            "n_events": total(counts[name], where=counts[anchor] > 0),
            "n_users": count_if((counts[anchor] > 0) & (counts[name] > 0)),
        }
        for anchor, funnel in steps.items()
        for name in funnel
    ]
    step_window = Window.partitionBy("anchor").orderBy(
        desc("n_users"), col("event_name") != col("anchor"), "event_name"
    )
    user_counts = count_events_per_user(
        events.filter(col("event_name").isin(event_names)), event_names
    )
    return (
        build_summary_rows(user_counts, summary_rows)
        .filter(col("n_users") > 0)
        .select(
            "anchor",
            "event_name",
            row_number().over(step_window).alias("step_no"),
            "n_events",
            "n_users",
            percent("n_users", first("n_users").over(step_window), digits=1).alias(
                "pct"
            ),
        )
    )


def count_users_per_step(
    events: DataFrame,
    assignments: DataFrame,
    steps: Sequence[str],
    everyone: str | None = None,
) -> DataFrame:
    """Return ``n_users`` per ``arm`` and step, plus ``n_active``, the arm's users with any event.

    ``assignments`` has one row per ``user_id`` with an array of their ``arms``. If ``everyone`` is
    set, an extra arm with that name contains all users in the log.
    """
    users = count_events_per_user(events, steps).join(
        assignments, "user_id", "left" if everyone else "inner"
    )
    arms = col("arms")
    if everyone:
        arms = array_union(coalesce(arms, array()), array(lit(everyone)))
    step_counts = [
        count_if(col("counts")[position] > 0) for position in range(len(steps))
    ]
    return (
        users.select(explode(arms).alias("arm"), "counts")
        .groupBy("arm")
        .agg(
            count("*").alias("n_active"),
            map_from_arrays(lit(list(steps)), array(*step_counts)).alias("reached"),
        )
        .select("arm", explode("reached").alias("event_name", "n_users"), "n_active")
    )


def compute_funnel_conversion(
    reach: DataFrame, by: Sequence[str], steps: Sequence[str] | None = None
) -> DataFrame:
    """Number each group's steps and add conversion rates from the previous and first steps.

    Steps are ordered by ``steps`` if given, otherwise by descending ``n_users``.
    """
    order: list[Column] = [desc("n_users"), col("event_name")]
    if steps:
        reach = reach.filter(col("event_name").isin(list(steps)))
        order = [array_position(lit(list(steps)), col("event_name"))]
    step_no = row_number().over(Window.partitionBy(*by).orderBy(*order))
    numbered_steps = reach.select(
        *by, "event_name", step_no.alias("step_no"), "n_users"
    )
    return add_step_ratios(numbered_steps, "n_users", by, "step_no")
