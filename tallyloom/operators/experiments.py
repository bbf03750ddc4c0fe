"""A/B test analysis for funnels: enrolment, arm validation and significance testing.

``participants`` has the columns ``user_id``, ``ab_test`` and ``ab_group``. Duplicate rows do not
affect the results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from tallyloom.functions.numeric import percent
from tallyloom.operators.funnels import count_events_per_user
from tallyloom.operators.ranking import add_row_numbers
from tallyloom.operators.reshaping import build_summary_rows
from tallyloom.operators.significance import (
    DEFAULT_ALPHA,
    ProportionColumns,
    run_proportion_test,
)
from tallyloom.operators.windows import add_share_of_total
from tallyloom.sources.tables import create_literal_table
from tallyloom.workspace import materialize


class Campaign(NamedTuple):
    """A marketing campaign with its start and end dates (inclusive)."""

    name: str
    start: date
    finish: date


class Segment(NamedTuple):
    """A split of users by whether they triggered ``event``.

    If ``among`` is set, only users who triggered that event are included.
    """

    event: str
    among: str | None = None


def get_arm_members(
    participants: DataFrame, test_name: str, groups_by_arm: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per user in a test, with an array of their ``arms``.

    ``groups_by_arm`` maps each arm to its groups, so a pooled control can combine several groups.
    """
    membership_exprs = [
        when(bool_or(col("ab_group").isin(list(groups))), arm)
        for arm, groups in groups_by_arm.items()
    ]
    return (
        participants.filter(col("ab_test") == test_name)
        .groupBy("user_id")
        .agg(array_compact(array(*membership_exprs)).alias("arms"))
    )


def users_in_several_arms(participants: DataFrame, test_name: str) -> DataFrame:
    """Return users assigned to more than one group of a test, with their ``ab_groups``."""
    return (
        participants.filter(col("ab_test") == test_name)
        .groupBy("user_id")
        .agg(sort_array(collect_set("ab_group")).alias("ab_groups"))
        .filter(size("ab_groups") > 1)
    )


def get_enrolments(participants: DataFrame, test_name: str) -> DataFrame:
    """Return one row per user in a test, with their ``arms`` and an ``in_other_test`` flag."""
    in_test = col("ab_test") == test_name
    return (
        participants.groupBy("user_id")
        .agg(
            collect_set(when(in_test, col("ab_group"))).alias("arms"),
            bool_or(~in_test).alias("in_other_test"),
        )
        .filter(size("arms") > 0)
    )


def build_eligibility_rules(cutoff_date: date) -> dict[str, Column]:
    """Build eligibility predicates for ``get_enrolments`` rows joined with sign-up ``first_date``."""
    return {
        "in_one_arm": size("arms") == 1,
        "in_no_other_test": ~col("in_other_test"),
        "has_sign_up": col("first_date").isNotNull(),
        "signed_up_in_time": col("first_date") <= cutoff_date,
    }


def audience_coverage(
    new_users: DataFrame,
    enrolled_users: DataFrame,
    events: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    """Count the new users in each group who are enrolled and have at least one event.

    ``enrolled_users`` must have one row per user.
    """
    active_users = enrolled_users.join(
        events.select("user_id").distinct(), "user_id", "left_semi"
    )
    return (
        new_users.join(
            active_users.select("user_id", lit(True).alias("takes_part")),
            "user_id",
            "left",
        )
        .groupBy(*by)
        .agg(count("*").alias("new_users"), count("takes_part").alias("participants"))
        .withColumn("pct", percent("participants", "new_users", digits=1))
    )


def compute_arm_balance(participants: DataFrame) -> DataFrame:
    """Count the distinct ``users`` in each arm and compute the arm's ``share`` of its test."""
    arm_sizes = participants.groupBy("ab_test", "ab_group").agg(
        count_distinct("user_id").alias("users")
    )
    return add_share_of_total(arm_sizes, "users", ["ab_test"])


def compute_arm_overlap(participants: DataFrame) -> DataFrame:
    """Return arm sizes and shared user counts for every pair of arms, within and across tests."""
    arms = add_row_numbers(compute_arm_balance(participants), ["ab_test", "ab_group"])
    arm_1_df = arms.toDF("test_1", "group_1", "users_1", "share_1", "place_1")
    arm_2_df = arms.toDF("test_2", "group_2", "users_2", "share_2", "place_2")
    pair_keys = ["test_1", "group_1", "test_2", "group_2"]
    return (
        arm_2_df.withColumn("place_1", explode(sequence(lit(0), col("place_2") - 1)))
        .join(arm_1_df, "place_1")
        .join(
            _count_shared_users(participants).toDF(*pair_keys, "shared_users"),
            pair_keys,
            "left",
        )
        .select(*pair_keys, "users_1", "users_2", "share_1", "share_2", "shared_users")
        .fillna(0, ["shared_users"])
    )


def _count_shared_users(participants: DataFrame) -> DataFrame:
    # Pre-aggregate users by arm combination so pairs are generated per combination, not per user.
    combination_counts = (
        participants.groupBy("user_id")
        .agg(sort_array(collect_set(struct("ab_test", "ab_group"))).alias("arms"))
        .groupBy("arms")
        .count()
    )
    remaining_arms = F.slice("arms", col("position") + 2, size("arms"))
    return (
        combination_counts.select("*", posexplode("arms").alias("position", "first"))
        .withColumn("second", explode(remaining_arms))
        .groupBy("first", "second")
        .agg(F.sum("count").alias("users"))
        .select("first.*", "second.*", "users")
    )


def get_experiment_periods(participants: DataFrame, events: DataFrame) -> DataFrame:
    """Return the first and last event date across each test's participants."""
    user_time_ranges = events.groupBy("user_id").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    return (
        participants.select("user_id", "ab_test")
        .distinct()
        .join(user_time_ranges, "user_id")
        .groupBy("ab_test")
        .agg(
            to_date(F.min("first")).alias("test_start"),
            to_date(F.max("last")).alias("test_end"),
        )
    )


def find_overlapping_campaigns(
    periods: DataFrame, campaigns: Sequence[Campaign]
) -> DataFrame:
    """Return one row per test and overlapping campaign; sharing only an endpoint does not count."""
    campaign_array = array(
        *[struct(*map(lit, campaign)) for campaign in campaigns]
    ).cast("array<struct<campaign: string, start_dt: date, finish_dt: date>>")
    return (
        periods.select("*", inline(campaign_array))
        .filter(
            (col("start_dt") < col("test_end")) & (col("finish_dt") > col("test_start"))
        )
        .select(
            "ab_test", "campaign", "test_start", "test_end", "start_dt", "finish_dt"
        )
    )


def run_funnel_tests(
    step_counts: DataFrame,
    arm_pairs: Sequence[tuple[str, str]],
    steps: Sequence[str],
    alpha: float = DEFAULT_ALPHA,
    test_first_step: bool = True,
) -> DataFrame:
    """Run a proportion test for every funnel step and pair of arms.

    ``step_counts`` is the output of ``funnels.count_users_per_step``. The number of trials is the
    arm's user count at the first step. If ``test_first_step`` is true, the first step itself uses
    the arm's active user count instead. Arms are joined on event name, missing counts default
    to 0, and p-values are not corrected for multiple comparisons.
    """
    is_first_step = col("event_name") == steps[0]
    first_step_users = F.max(when(is_first_step, col("n_users"))).over(
        Window.partitionBy("arm")
    )
    trials = when(is_first_step & test_first_step, col("n_active")).otherwise(
        first_step_users
    )
    filtered_counts = step_counts.filter(
        col("arm").isin([arm for pair in arm_pairs for arm in pair])
    )
    samples = materialize(
        filtered_counts.select("arm", "event_name", "n_users", trials.alias("trials"))
    )

    keys = ["arm_1", "arm_2", "event_name"]
    comparisons = create_literal_table(
        step_counts.sparkSession,
        [(*pair, step) for pair in arm_pairs for step in steps],
        "arm_1 string, arm_2 string, event_name string",
    )
    arm_1_cols = ProportionColumns("successes_1", "trials_1")
    arm_2_cols = ProportionColumns("successes_2", "trials_2")
    for arm_col, count_cols in (("arm_1", arm_1_cols), ("arm_2", arm_2_cols)):
        arm_samples = samples.toDF(arm_col, "event_name", *count_cols)
        comparisons = comparisons.join(
            broadcast(arm_samples), [arm_col, "event_name"], "left"
        )
    return run_proportion_test(
        comparisons.select(*keys, *arm_1_cols, *arm_2_cols).fillna(0),
        arm_1_cols,
        arm_2_cols,
        alpha,
    )


def segment_conversion_tests(
    events: DataFrame,
    segments: Sequence[Segment],
    target_event: str,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Compare ``target_event`` conversion between users with and without each segment's event."""
    event_names = sorted(
        {target_event, *(name for segment in segments for name in segment if name)}
    )
    has_event = {
        name: col("counts")[index] > 0 for index, name in enumerate(event_names)
    }
    row_specs = []
    for event, base_event in segments:
        is_eligible = has_event[base_event] if base_event else lit(True)
        in_segment = is_eligible & has_event[event]
        in_complement = is_eligible & ~has_event[event]
        row_specs.append(
            {
                "segment_event": event,
                "n_did": count_if(in_segment),
                "converted_did": count_if(in_segment & has_event[target_event]),
                "n_not": count_if(in_complement),
                "converted_not": count_if(in_complement & has_event[target_event]),
            }
        )
    return run_proportion_test(
        build_summary_rows(count_events_per_user(events, event_names), row_specs),
        ProportionColumns("converted_did", "n_did"),
        ProportionColumns("converted_not", "n_not"),
        alpha,
    )
