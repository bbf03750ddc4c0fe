"""Model preprocessing: train/test splitting and feature standardisation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    lit,
    pmod,
    stddev_pop,
    struct,
    xxhash64,
)

from tallyloom.functions.columns import to_column
from tallyloom.workspace import materialize

PARTITIONS_CONF = "spark.tallyloom.trainingPartitions"
DEFAULT_PARTITIONS = 8

_HASH_BUCKETS = 1_000_000


def is_held_out(key: str, fraction: float, seed: int) -> Column:
    """Flag about ``fraction`` of rows as holdout, based only on a seeded hash of the key."""
    if not 0 <= fraction < 1:
        raise ValueError(
            f"the held-out fraction lies from 0 to below 1, not at {fraction}"
        )
    return (
        pmod(xxhash64(lit(seed), to_column(key)), lit(_HASH_BUCKETS))
        < fraction * _HASH_BUCKETS
    )


def checkpoint_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint ``df`` with a partitioning independent of input files, row count and cluster.

    MLlib's random numbers depend on partition and row position, so a seed alone does not make a fit
    reproducible. The partition count is set by ``spark.tallyloom.trainingPartitions``.
    """
    n_partitions = df.sparkSession.conf.get(PARTITIONS_CONF, str(DEFAULT_PARTITIONS))
    return materialize(df.repartition(int(n_partitions), key).sortWithinPartitions(key))


@dataclass(frozen=True)
class Scaling:
    """Each feature's mean and population standard deviation, fitted on ``n_rows`` rows.

    A constant feature is given a standard deviation of 1, so it scales to 0.
    """

    means: dict[str, float]
    deviations: dict[str, float]
    n_rows: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaling:
        """Compute the feature statistics of ``df`` in a single pass."""
        agg_exprs = [
            struct(F.min(column), F.max(column), avg(column), stddev_pop(column))
            for column in map(to_column, features)
        ]
        n_rows, *feature_stats = df.agg(count("*"), *agg_exprs).first()
        means, deviations = {}, {}
        for name, (min_value, max_value, mean, stddev) in zip(features, feature_stats):
            is_constant = min_value == max_value
            means[name] = float(min_value or 0) if is_constant else mean
            deviations[name] = 1.0 if is_constant else stddev
        return cls(means, deviations, n_rows)

    def standardised(self) -> Column:
        """Return the standardised features as an array column."""
        return array(
            *[
                (to_column(name) - mean) / self.deviations[name]
                for name, mean in self.means.items()
            ]
        )

    def vector(self) -> Column:
        """Return the standardised features as an MLlib ``features`` vector column."""
        return array_to_vector(self.standardised()).alias(
            "features", metadata={"ml_attr": {"num_attrs": len(self.means)}}
        )
