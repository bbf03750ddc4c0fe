"""Market analysis of a city's venues by type, chain and street.

``venues`` must have the columns ``brand``, ``chain_name``, ``venue_type`` and ``seats``. A chain
is two or more venues with the same non-null ``brand`` and ``chain_name``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    broadcast,
    col,
    count,
    desc,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
    try_divide,
    when,
)

from tallyloom.functions.columns import ColumnOrName, all_of, map_values
from tallyloom.functions.numeric import finite_or_null, total
from tallyloom.functions.text import normalize_yo
from tallyloom.operators.joins import cross_join_summary, union_all
from tallyloom.operators.quantiles import (
    QUARTILES,
    build_quantile_exprs,
    compute_quantiles,
)
from tallyloom.operators.ranking import add_cumulative_weights, get_top_k
from tallyloom.operators.reshaping import unpivot_numeric_columns
from tallyloom.workspace import materialize

CHAIN_KEYS = ("brand", "chain_name")


def summarize_venue_types(venues: DataFrame) -> DataFrame:
    """Compute count, share, chain share and mean seats per venue type and overall (null type)."""
    grouped = venues.groupBy(*CHAIN_KEYS, "venue_type").agg(
        count("*").alias("n_venues"),
        count("seats").alias("n_seated"),
        F.sum("seats").alias("seats"),
    )
    has_chain_keys = all_of(col(name).isNotNull() for name in CHAIN_KEYS)
    in_chain = has_chain_keys & (
        F.sum("n_venues").over(Window.partitionBy(*CHAIN_KEYS)) > 1
    )
    sum_exprs = [
        total(name).alias(name) for name in ("n_venues", "n_chain", "n_seated", "seats")
    ]
    type_totals = materialize(
        grouped.withColumn("n_chain", when(in_chain, col("n_venues")))
        .groupBy("venue_type")
        .agg(*sum_exprs)
    )
    grand_total = type_totals.agg(*sum_exprs)
    totals = union_all([type_totals.dropna(subset=["venue_type"]), grand_total])
    return cross_join_summary(
        totals, grand_total.select(col("n_venues").alias("all_venues"))
    ).select(
        "venue_type",
        "n_venues",
        "n_chain",
        try_divide("n_venues", "all_venues").alias("share"),
        try_divide("n_chain", "n_venues").alias("chain_share"),
        try_divide("seats", "n_seated").alias("mean_seats"),
    )


def chain_profile(venues: DataFrame) -> DataFrame:
    """Classify each chain's outlets and mean seats as 'many' (above the median) or 'few'."""
    chains = materialize(
        venues.dropna(subset=CHAIN_KEYS)
        .groupBy(*CHAIN_KEYS)
        .agg(count("*").alias("outlets"), avg("seats").alias("mean_seats"))
        .filter(col("outlets") > 1)
    )
    measures = unpivot_numeric_columns(chains, ["outlets", "mean_seats"], "measure")
    medians = dict(
        compute_quantiles(measures, "value", {"median": 0.5}, ["measure"]).collect()
    )

    def classify_size(measure: str) -> Column:
        return map_values(
            col(measure) > medians.get(measure), {True: "many", False: "few"}
        )

    return chains.withColumns(
        {
            "outlet_class": classify_size("outlets"),
            "seat_class": classify_size("mean_seats"),
        }
    )


def street_density(
    df: DataFrame, street_keys: Sequence[str], size_col: str, k: int
) -> DataFrame:
    """Compute the row count ``n`` and the quartiles of ``size_col`` for each street.

    ``top_place`` ranks the top ``k`` streets by count, and ``is_single`` flags a count of 1.
    """
    size_counts = df.groupBy(*street_keys, finite_or_null(size_col).alias("value")).agg(
        count("*").alias("weight")
    )
    size_counts = materialize(size_counts).dropna(subset=list(street_keys))
    street_counts = size_counts.groupBy(*street_keys).agg(F.sum("weight").alias("n"))
    cumulative_weights = add_cumulative_weights(size_counts.dropna(), street_keys)
    quartiles = cumulative_weights.groupBy(*street_keys).agg(
        *build_quantile_exprs(QUARTILES)
    )
    top_streets = get_top_k(
        street_counts, [desc("n"), *street_keys], k, name="top_place"
    ).drop("n")
    return (
        street_counts.join(quartiles, list(street_keys), "left")
        .join(broadcast(top_streets), list(street_keys), "left")
        .withColumn("is_single", col("n") == 1)
    )


def build_street_key(
    street_name: ColumnOrName, abbreviations: Mapping[str, str]
) -> Column:
    """Normalize a street name into a join key: tokenize, expand abbreviations and sort tokens."""
    tokens = regexp_extract_all(
        normalize_yo(lower(street_name)), lit(r"[\p{L}\p{N}-]+"), 0
    )
    expanded_tokens = transform(
        tokens, lambda token: map_values(token, abbreviations, token)
    )
    return array_join(sort_array(expanded_tokens), " ")
