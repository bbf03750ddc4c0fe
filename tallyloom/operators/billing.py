"""Mobile usage metering and monthly billing by tariff plan."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    rint,
    when,
)

from tallyloom.functions.columns import any_of, first_match, unpivot
from tallyloom.functions.numeric import overage, total
from tallyloom.functions.temporal import period_start
from tallyloom.sources.tables import create_literal_table

SERVICES = ("call", "message", "internet")
USAGE_MEASURES = ("minutes", "messages", "mb")
MB_PER_GB = 1024


class TariffPlan(NamedTuple):
    """A tariff's monthly fee, included allowances and overage rates."""

    tariff: str
    fee: float
    included_minutes: int
    included_messages: int
    included_mb: int
    minute_price: float
    message_price: float
    gb_price: float


_PLAN_SCHEMA = """
    tariff string, fee double, included_minutes bigint, included_messages bigint,
    included_mb bigint, minute_price double, message_price double, gb_price double"""


def is_valid_usage() -> Column:
    """Return a predicate for valid usage. Zero-duration calls never connected and are excluded."""
    kind = col("kind")
    return kind.isin("message", "internet") | (
        (kind == "call") & (col("duration") != 0)
    )


def get_usage_amount() -> Column:
    """Return unrounded minutes for calls, megabytes for data sessions and null otherwise."""
    kind = col("kind")
    return when(kind == "call", col("duration")).when(
        kind == "internet", col("mb_used")
    )


def aggregate_monthly_usage(records: DataFrame) -> DataFrame:
    """Aggregate calls, minutes, messages and megabytes per subscriber and month.

    ``records`` must already be deduplicated. Each call and data session is rounded up before
    summing, matching how the carrier bills them.
    """
    is_call, is_message, is_internet = (col("kind") == service for service in SERVICES)
    return (
        records.filter(is_valid_usage())
        .groupBy("user_id", period_start("usage_date", "month").alias("bill_month"))
        .agg(
            count_if(is_call).alias("n_calls"),
            total(ceil("duration"), where=is_call).alias("n_minutes"),
            count_if(is_message).alias("n_messages"),
            total(ceil("mb_used"), where=is_internet).alias("n_mb"),
        )
    )


def create_plans_df(spark: SparkSession, plans: Sequence[TariffPlan]) -> DataFrame:
    """Create a DataFrame of plans with one row per ``tariff``."""
    if len({plan.tariff for plan in plans}) < len(plans):
        raise ValueError("each tariff may have only one plan")
    return create_literal_table(spark, plans, _PLAN_SCHEMA)


def compute_monthly_bills(
    usage: DataFrame, subscribers: DataFrame, plans: Sequence[TariffPlan]
) -> DataFrame:
    """Enrich monthly usage with subscriber columns, ``extra_*`` overage columns and the ``bill``.

    Data overage is prorated and rounded to the cent. The overage columns and bill are null if
    the subscriber is unknown or their tariff has no plan.
    """
    plans_df = create_plans_df(usage.sparkSession, plans)
    overages = {
        f"extra_{name}": overage(f"n_{name}", f"included_{name}")
        for name in USAGE_MEASURES
    }
    data_charge_cents = rint(col("extra_mb") * col("gb_price") * 100 / MB_PER_GB)
    bill = (
        col("fee")
        + col("extra_minutes") * col("minute_price")
        + col("extra_messages") * col("message_price")
        + data_charge_cents / 100
    )
    return (
        usage.join(subscribers, "user_id", "left")
        .join(broadcast(plans_df), "tariff", "left")
        .withColumns(overages)
        .withColumn("bill", bill)
        .drop(*plans_df.drop("tariff").columns)
    )


def compute_upgrade_savings(plans: Sequence[TariffPlan]) -> Column:
    """Return the savings from upgrading to the cheapest higher-fee plan that covers all usage.

    The result is null if no such plan has a fee below the current bill.
    """
    upgrade_cases = [
        (
            col("tariff").isin(
                [other.tariff for other in plans if other.fee < plan.fee]
            )
            & (col("bill") > plan.fee)
            & (col("n_minutes") <= plan.included_minutes)
            & (col("n_messages") <= plan.included_messages)
            & (col("n_mb") <= plan.included_mb),
            col("bill") - plan.fee,
        )
        for plan in sorted(plans, key=lambda plan: plan.fee)
    ]
    return first_match(upgrade_cases)


def build_overage_report(bills: DataFrame, plans: Sequence[TariffPlan]) -> DataFrame:
    """Report users over each allowance, mean overage and upgrade candidates per tariff and month."""
    overage_flags = {name: col(f"extra_{name}") > 0 for name in USAGE_MEASURES}
    has_overage = any_of(overage_flags.values())
    return (
        bills.dropna(subset=["bill"])
        .groupBy("tariff", "bill_month")
        .agg(
            count("*").alias("n_users"),
            *[
                count_if(flag).alias(f"over_{name}")
                for name, flag in overage_flags.items()
            ],
            count_if(has_overage).alias("over_any"),
            *[
                avg(when(has_overage, col(f"extra_{name}"))).alias(f"mean_extra_{name}")
                for name in USAGE_MEASURES
            ],
            count(compute_upgrade_savings(plans)).alias("should_upgrade"),
        )
    )


def find_unused_services(subscribers: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per subscriber and ``kind`` of service that they never used."""
    usage_flags = (
        records.filter(is_valid_usage())
        .groupBy("user_id")
        .agg(*[bool_or(col("kind") == kind).alias(f"_{kind}") for kind in SERVICES])
    )
    return (
        subscribers.join(usage_flags, "user_id", "left")
        .select(
            *subscribers.columns,
            unpivot({k: f"_{k}" for k in SERVICES}, "kind", "_used"),
        )
        .filter(~col("_used").eqNullSafe(True))
        .drop("_used")
    )
