"""App experiments: setup validation and significance tests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    flatten,
    size,
    sort_array,
    to_date,
    try_divide,
    zeroifnull,
)

from tallyloom.functions.columns import all_of
from tallyloom.functions.numeric import total
from tallyloom.functions.temporal import in_period
from tallyloom.operators import experiments
from tallyloom.operators.experiments import Campaign
from tallyloom.operators.funnels import compute_funnel_conversion, count_users_per_step
from tallyloom.operators.profiling import (
    compute_filter_impact,
    build_quality_report,
    compute_rule_impact,
)
from tallyloom.operators.reshaping import compute_crosstab
from tallyloom.operators.significance import DEFAULT_ALPHA, run_mann_whitney_test
from tallyloom.plans.app.tables import (
    COMPLETE_PERIOD_START,
    SHOP_FUNNEL_STEPS,
    load_distinct_events,
)
from tallyloom.plans.inputs import load_distinct_tables
from tallyloom.sources.outputs import write_output_tables
from tallyloom.sources.tables import read_table
from tallyloom.workspace import materialize

# The font test has two control groups, which are also pooled, and one treatment.
FONT_TEST = "fonts"
FONT_ARMS = {"246": ["246"], "247": ["247"], "248": ["248"], "pooled": ["246", "247"]}
FONT_COMPARISONS = (("246", "247"), ("246", "248"), ("247", "248"), ("pooled", "248"))

RECOMMENDER_TEST = "recommender"
SIGN_UP_CUTOFF = date(2020, 12, 21)

CAMPAIGNS = (
    Campaign("Leaf Sale", date(2020, 11, 1), date(2020, 11, 20)),
    Campaign("Early Bird", date(2020, 11, 25), date(2020, 11, 30)),
    Campaign("Flash Day", date(2020, 12, 12), date(2020, 12, 12)),
    Campaign("Snow Week", date(2020, 12, 24), date(2021, 1, 2)),
    Campaign("Gift Draw", date(2020, 12, 29), date(2021, 1, 8)),
    Campaign("Fresh Start", date(2021, 1, 4), date(2021, 1, 15)),
)


def funnel_by_arm(
    spark: SparkSession,
    data_dir: str,
    *,
    test: str = FONT_TEST,
    arms: Mapping[str, Sequence[str]] = FONT_ARMS,
    steps: Sequence[str] = SHOP_FUNNEL_STEPS,
) -> DataFrame:
    """Compute the shop funnel's step and overall conversion, for all users and for each arm."""
    arm_members = experiments.get_arm_members(
        read_table(spark, data_dir, "ab_participants"), test, arms
    )
    events = read_table(spark, data_dir, "app_events").filter(
        col("event_name").isin(list(steps))
    )
    step_counts = count_users_per_step(events, arm_members, steps, everyone="all")
    return compute_funnel_conversion(step_counts.filter(col("n_users") > 0), ["arm"])


def aab_funnel_test_job(
    spark: SparkSession,
    data_dir: str,
    *,
    test: str = FONT_TEST,
    arms: Mapping[str, Sequence[str]] = FONT_ARMS,
    comparisons: Sequence[tuple[str, str]] = FONT_COMPARISONS,
    steps: Sequence[str] = SHOP_FUNNEL_STEPS,
    complete_from: datetime = COMPLETE_PERIOD_START,
    alpha: float = DEFAULT_ALPHA,
    output_dir: str | None = None,
) -> DataFrame:
    """Run an A/A/B test on each funnel step: control vs. control, and controls vs. treatment.

    Outputs ``verdict`` (test results), ``input_quality``, ``period_impact`` (the effect of dropping
    incomplete days) and ``users_in_several_arms``. Multi-arm users count in each of their arms.
    """
    tables = load_distinct_tables(spark, data_dir, "app_events", "ab_participants")
    events = tables["app_events"]
    participants = tables["ab_participants"]
    in_complete_period = in_period("event_time", complete_from, None)
    arm_members = experiments.get_arm_members(participants, test, arms)
    step_counts = count_users_per_step(
        events.filter(in_complete_period), arm_members, steps
    )
    dropped_counts = {
        "lost_events": col("n_events") - col("kept_events"),
        "lost_users": col("n_users") - col("kept_users"),
    }
    outputs = {
        "verdict": experiments.run_funnel_tests(step_counts, comparisons, steps, alpha),
        "input_quality": build_quality_report(tables),
        "period_impact": compute_filter_impact(
            events, in_complete_period, "user_id"
        ).withColumns(dropped_counts),
        "users_in_several_arms": experiments.users_in_several_arms(participants, test),
    }
    return write_output_tables(outputs, output_dir)["verdict"]


def experiment_audit_job(
    spark: SparkSession,
    data_dir: str,
    *,
    test: str = RECOMMENDER_TEST,
    control: str = "A",
    treatment: str = "B",
    cutoff: date = SIGN_UP_CUTOFF,
    steps: Sequence[str] = SHOP_FUNNEL_STEPS,
    alpha: float = DEFAULT_ALPHA,
    output_dir: str | None = None,
) -> DataFrame:
    """Exclude contaminated participants and late sign-ups, then test each funnel step between arms.

    Outputs ``verdict`` (test results), ``input_quality`` and ``exclusions`` (per eligibility rule).
    """
    tables = load_distinct_tables(
        spark, data_dir, "ab_participants", "app_users", "app_events"
    )
    sign_ups = tables["app_users"].select("user_id", "first_date")
    enrolled = experiments.get_enrolments(tables["ab_participants"], test)
    enrolled = enrolled.join(sign_ups, "user_id", "left")
    rules = experiments.build_eligibility_rules(cutoff)
    step_counts = count_users_per_step(
        tables["app_events"].filter(col("event_name").isin(list(steps))),
        enrolled.filter(all_of(rules.values())),
        steps,
    )
    comparisons = [(control, treatment)]
    test_results = experiments.run_funnel_tests(
        step_counts, comparisons, steps, alpha, test_first_step=False
    ).select(
        "event_name",
        col("successes_1").alias("users_a"),
        col("successes_2").alias("users_b"),
        try_divide("successes_1", "trials_1").alias("rate_a"),
        try_divide("successes_2", "trials_2").alias("rate_b"),
        "z",
        "p_value",
        "rejected",
    )
    outputs = {
        "verdict": test_results,
        "input_quality": build_quality_report(tables),
        "exclusions": compute_rule_impact(enrolled, rules),
    }
    return write_output_tables(outputs, output_dir)["verdict"]


def events_per_user_test(
    spark: SparkSession, data_dir: str, *, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Run a Mann-Whitney U test on events per user for every pair of arms in each experiment.

    Participants with no events have a count of 0. The samples must be independent, so users in
    multiple arms of the same experiment are excluded and counted in ``n_in_several_arms``.
    """
    event_counts = load_distinct_events(spark, data_dir).groupBy("user_id").count()
    frequencies = materialize(
        read_table(spark, data_dir, "ab_participants")
        .groupBy("ab_test", "user_id")
        .agg(sort_array(collect_set("ab_group")).alias("arms"))
        .join(event_counts, "user_id", "left")
        .groupBy("ab_test", "arms", zeroifnull("count").alias("n_events"))
        .agg(count("*").alias("n_users"))
    )
    arms = col("arms")
    is_multi_arm = size("arms") > 1
    arm_pairs = (
        frequencies.groupBy("ab_test")
        .agg(
            sort_array(array_distinct(flatten(collect_set(arms)))).alias("all"),
            total("n_users", where=is_multi_arm).alias("n_in_several_arms"),
        )
        .withColumn("group_1", explode("all"))
        .withColumn(
            "group_2", explode(F.filter("all", lambda arm: arm > col("group_1")))
        )
        .select("ab_test", "group_1", "group_2", "n_in_several_arms")
    )
    pair_keys = ["ab_test", "group_1", "group_2"]
    in_group_1, in_group_2 = (arms[0] == col(group_col) for group_col in pair_keys[1:])
    samples = frequencies.filter(~is_multi_arm).join(arm_pairs, "ab_test")
    test_results = run_mann_whitney_test(
        samples, "n_events", in_group_1, in_group_2, pair_keys, "n_users", alpha
    )
    return arm_pairs.join(test_results, pair_keys, "left").fillna(
        {"n_1": 0, "n_2": 0, "rejected": False}
    )


def daily_event_crosstab(
    spark: SparkSession, data_dir: str, *, steps: Sequence[str] = SHOP_FUNNEL_STEPS
) -> DataFrame:
    """Count daily events by type for each arm of each test, to detect traffic imbalance."""
    user_day_keys = ["user_id", to_date("event_time").alias("event_date")]
    events = load_distinct_events(spark, data_dir)
    return (
        compute_crosstab(
            events, user_day_keys, "event_name", steps, other="other_events"
        )
        .join(read_table(spark, data_dir, "ab_participants").distinct(), "user_id")
        .groupBy("ab_test", "ab_group", "event_date")
        .agg(*[F.sum(name).alias(name) for name in (*steps, "other_events")])
    )


def arm_balance_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each arm's size and share, and the user overlap of every arm pair across all tests."""
    return experiments.compute_arm_overlap(
        read_table(spark, data_dir, "ab_participants")
    )


def audience_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    test: str = RECOMMENDER_TEST,
    cutoff: date = SIGN_UP_CUTOFF,
) -> DataFrame:
    """Compare a test's active participants with new users by region.

    Participants who are also in another test are not counted as participants.
    """
    new_users = read_table(spark, data_dir, "app_users").filter(
        col("first_date") <= cutoff
    )
    enrolled = experiments.get_enrolments(
        read_table(spark, data_dir, "ab_participants"), test
    )
    return experiments.audience_coverage(
        new_users.dropna(subset=["region"]),
        enrolled.filter(~col("in_other_test")),
        read_table(spark, data_dir, "app_events"),
        ["region"],
    )


def campaign_overlap(
    spark: SparkSession, data_dir: str, *, campaigns: Sequence[Campaign] = CAMPAIGNS
) -> DataFrame:
    """Find marketing campaigns that overlapped each experiment and may have biased its results."""
    periods = experiments.get_experiment_periods(
        read_table(spark, data_dir, "ab_participants"),
        read_table(spark, data_dir, "app_events"),
    )
    return experiments.find_overlapping_campaigns(periods, campaigns)
