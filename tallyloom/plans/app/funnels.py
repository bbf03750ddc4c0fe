"""Funnel and conversion reports for the app."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import experiments, funnels
from tallyloom.operators.app_log import with_canonical_names
from tallyloom.operators.experiments import Segment
from tallyloom.operators.profiling import build_quality_report
from tallyloom.operators.significance import DEFAULT_ALPHA
from tallyloom.plans.app.tables import load_canonical_events
from tallyloom.plans.inputs import load_distinct_tables
from tallyloom.sources.outputs import write_output_tables
from tallyloom.sources.tables import read_table

# Funnels that lead to a seller's contacts, as a mapping from entry event to subsequent steps.
CONTACT_FUNNELS = {
    "search": ("advert_open", "contacts_show", "contacts_call"),
    "tips_show": ("tips_click", "contacts_show", "contacts_call"),
    "map": ("contacts_show", "contacts_call"),
    "favorites_add": ("contacts_show", "contacts_call"),
}

BEHAVIOUR_SEGMENTS = (
    Segment("tips_click", among="tips_show"),
    Segment("favorites_add"),
)


def event_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's count and the percentage of users who triggered it at least once."""
    return funnels.event_reach(load_canonical_events(spark, data_dir))


def exclusion_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    did: str = "tips_show",
    never: str = "tips_click",
) -> DataFrame:
    """Summarize the events of users who have a ``did`` event but no ``never`` event.

    By default, these are users who were shown recommendations but never clicked one.
    """
    return funnels.exclusion_funnel(load_canonical_events(spark, data_dir), did, never)


def app_conversion_job(
    spark: SparkSession,
    data_dir: str,
    *,
    anchors: Mapping[str, Sequence[str]] = CONTACT_FUNNELS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build conversion funnels from search, tips, the map and favourites to a seller's contacts.

    ``anchors`` maps each funnel's entry event to its subsequent steps. Outputs ``funnels`` and
    ``input_quality``.
    """
    tables = load_distinct_tables(spark, data_dir, "app_events")
    outputs = {
        "funnels": funnels.build_anchored_funnels(
            with_canonical_names(tables["app_events"]), anchors
        ),
        "input_quality": build_quality_report(tables),
    }
    return write_output_tables(outputs, output_dir)["funnels"]


def segment_conversion_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: Sequence[Segment] = BEHAVIOUR_SEGMENTS,
    target: str = "contacts_show",
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Test whether users who click a tip or save a favourite view seller contacts more often."""
    events = with_canonical_names(read_table(spark, data_dir, "app_events"))
    return experiments.segment_conversion_tests(events, segments, target, alpha)
