"""Analysis of the effect of festivals on ticket demand."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.operators.flights import Festival, compute_weekly_demand
from tallyloom.operators.joins import cross_join_summary
from tallyloom.operators.significance import Comparison, run_t_tests
from tallyloom.sources.tables import read_table
from tallyloom.workspace import materialize

FESTIVALS = (
    Festival("Lantern Days", date(2017, 7, 29)),
    Festival("Frost Fair", date(2017, 11, 25)),
    Festival("Bell Night", date(2017, 12, 30)),
    Festival("Ash Parade", date(2017, 12, 31)),
    Festival("Thaw Songs", date(2018, 3, 12)),
    Festival("Kite Meet", date(2018, 5, 19)),
)


def festival_demand_job(
    spark: SparkSession,
    data_dir: str,
    *,
    festivals: Sequence[Festival] = FESTIVALS,
    alpha: float = 0.01,
) -> DataFrame:
    """Return weekly ticket counts, with the festival vs. non-festival t-test result on each row."""
    tickets = (
        read_table(spark, data_dir, "purchases").select("order_id", "buy_ts").distinct()
    )
    weekly_demand = materialize(compute_weekly_demand(tickets, "buy_ts", festivals))
    is_festival = col("festival").isNotNull()
    t_test = run_t_tests(
        weekly_demand,
        "tickets",
        [Comparison("festival", is_festival, ~is_festival, alpha)],
    )
    return cross_join_summary(
        weekly_demand, t_test.select("t_stat", "p_value", "rejected")
    )
