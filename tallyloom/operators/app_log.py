"""Event name normalisation and daily activity metrics for the marketplace app's event log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, to_date, try_divide

from tallyloom.functions.columns import in_selection, unpivot
from tallyloom.functions.numeric import total
from tallyloom.functions.temporal import in_period
from tallyloom.functions.text import canonical_name
from tallyloom.operators.distributions import compute_box_stats
from tallyloom.operators.joins import cross_join_summary, union_all

# Events that the app logs under multiple names: an exact alias, and the numbered search events.
EVENT_ALIASES = {"show_contacts": "contacts_show"}
EVENT_FAMILIES = ("search",)

# Maps each dashboard breakdown dimension to its source column.
BREAKDOWN_COLUMNS = {"event": "event_name", "source": "install_source"}


@dataclass(frozen=True)
class DashboardFilters:
    """Dashboard filters: an inclusive date range, canonical event names and install sources.

    ``None`` disables a filter, and an empty list matches nothing.
    """

    start: date | None = None
    end: date | None = None
    event_names: Sequence[str] | None = None
    sources: Sequence[str] | None = None

    def __post_init__(self):
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end {self.end}"
            )

    def user_days(self, raw_events: DataFrame, users: DataFrame | None) -> DataFrame:
        """Filter and deduplicate the raw events, then aggregate them with ``user_days``.

        Date and name filters are applied at the scan, so only matching rows are shuffled.
        Install sources are joined and filtered only if ``users`` is provided.
        """
        start_ts = self.start and datetime.combine(self.start, time.min)
        end_ts = self.end and datetime.combine(self.end, time.max)
        event_name = canonical_name("event_name", EVENT_ALIASES, EVENT_FAMILIES)
        predicate = in_period("event_time", start_ts, end_ts) & in_selection(
            event_name, self.event_names
        )
        user_days_df = user_days(
            with_canonical_names(raw_events.filter(predicate).distinct())
        )
        if users is None:
            return user_days_df
        return with_install_source(user_days_df, users).filter(
            in_selection("install_source", self.sources)
        )


def with_canonical_names(events: DataFrame) -> DataFrame:
    """Normalise each ``event_name`` to its canonical form."""
    event_name = canonical_name("event_name", EVENT_ALIASES, EVENT_FAMILIES)
    return events.withColumn("event_name", event_name)


def user_days(events: DataFrame) -> DataFrame:
    """Count ``n_events`` per user, date and event name, so heavy users cannot skew later joins."""
    return events.groupBy(
        "user_id", to_date("event_time").alias("event_date"), "event_name"
    ).agg(count("*").alias("n_events"))


def with_install_source(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add each user's ``install_source``; null for an unknown user."""
    return df.join(users.select("user_id", "install_source"), "user_id", "left")


def daily_activity(user_days_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count events and users per dimension, date and ``label``, from ``user_days`` with sources."""
    if not dimensions or not set(dimensions) <= set(BREAKDOWN_COLUMNS):
        raise ValueError(
            f"choose splits among {sorted(BREAKDOWN_COLUMNS)}, not {dimensions!r}"
        )
    labels = unpivot(
        {dim: BREAKDOWN_COLUMNS[dim] for dim in dimensions}, "dimension", "label"
    )
    return (
        user_days_df.select("user_id", "event_date", "n_events", labels)
        .dropna(subset=["label"])
        .groupBy("dimension", "event_date", "label")
        .agg(
            F.sum("n_events").alias("n_events"),
            count_distinct("user_id").alias("n_users"),
        )
    )


def compute_daily_event_box_stats(user_days_df: DataFrame) -> DataFrame:
    """Compute box plot statistics of the daily counts per event name, from ``user_days``."""
    daily_counts = user_days_df.groupBy("event_name", "event_date").agg(
        F.sum("n_events").alias("n_events")
    )
    box_stats = compute_box_stats(
        daily_counts, "n_events", ["event_name"], bounded_groups=True
    )
    return box_stats.withColumnRenamed("n", "n_days")


def build_activity_panels(user_days_df: DataFrame) -> DataFrame:
    """Compute events, users and event share per ``label`` of each dimension, plus a 'total' panel."""
    agg_exprs = [
        total("n_events").alias("n_events"),
        count_distinct("user_id").alias("n_users"),
    ]
    unpivoted = user_days_df.select(
        "user_id", "n_events", unpivot(BREAKDOWN_COLUMNS, "panel", "label")
    )
    panels = union_all(
        [
            unpivoted.dropna(subset=["label"])
            .groupBy("panel", "label")
            .agg(*agg_exprs),
            user_days_df.agg(lit("total").alias("panel"), *agg_exprs),
        ]
    )
    with_total = cross_join_summary(
        panels, user_days_df.agg(F.sum("n_events").alias("share"))
    )
    return with_total.withColumn("share", try_divide("n_events", "share"))
