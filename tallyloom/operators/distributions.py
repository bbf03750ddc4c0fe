"""Distribution statistics for charts: binning, histograms, box plots and kernel density estimates."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from operator import ge, gt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    percentile,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tallyloom.functions.columns import ColumnOrName, to_column
from tallyloom.functions.numeric import finite_or_null, round_to_bigint, total
from tallyloom.operators.joins import lookup_join, union_all
from tallyloom.operators.quantiles import (
    QUARTILES,
    build_quantile_exprs,
    compute_quantiles,
)
from tallyloom.operators.ranking import (
    add_cumulative_weights,
    compute_value_frequencies,
)
from tallyloom.operators.windows import add_totals

WHISKER_IQR_MULTIPLIER = 1.5

# Measured in bandwidths: the margin by which the KDE grid extends beyond the data, and the cutoff
# at which a kernel has decayed to 1e-31 of its peak and no longer affects a double-precision sum.
_KDE_GRID_MARGIN = 3
_KERNEL_CUTOFF = 12
_MIN_DENSITY = 1e-12


def equal_width_bins(
    df: DataFrame,
    value_col: str,
    n_bins: int,
    by: Sequence[str] = (),
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Split each group's range into equal-width, right-closed bins.

    Returns ``bin_no``, its edges ``lo`` and ``hi``, the count ``n`` and the aggregates in
    ``measures``. The minimum falls in bin 0, and empty bins are included.
    """
    return _aggregate_bins(df, value_col, n_bins, by, gt, 0.0, measures or {}).drop(
        "density"
    )


def compute_histogram(
    df: DataFrame,
    value_col: str,
    n_bins: int,
    by: Sequence[str] = (),
    bins_per_group: Column | None = None,
) -> DataFrame:
    """Compute a histogram with equal-width, left-closed bins; the last bin includes the maximum.

    Returns ``bin_no``, ``lo``, ``hi``, ``n`` and ``density``, which integrates to 1 per group.
    A constant group gets a range of width 1 centred on its value. ``bins_per_group``, an
    expression over the ``by`` columns, sets each group's bin count, capped at ``n_bins``.
    """
    return _aggregate_bins(df, value_col, n_bins, by, ge, 0.5, {}, bins_per_group)


def compute_histogram_with_overflow(
    df: DataFrame,
    value_col: str,
    n_bins: int,
    upper_quantile: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a histogram of values up to ``upper_quantile``, so outliers do not widen the bins.

    An extra bin, flagged ``is_overflow``, counts all larger values and extends to the maximum.
    """
    x = finite_or_null(value_col)
    with_cutoff_df = lookup_join(
        df.filter(x.isNotNull()),
        compute_quantiles(df, x, {"_end": upper_quantile}, by),
        by,
    )
    exceeds_cutoff = x > col("_end")
    overflow_df = with_cutoff_df.groupBy(*by, lit(n_bins).alias("bin_no")).agg(
        F.max(x).cast("double").alias("hi"), count_if(exceeds_cutoff).alias("n")
    )
    is_overflow = col("bin_no") == n_bins
    combined_df = add_totals(
        union_all(
            [
                compute_histogram(
                    with_cutoff_df.filter(~exceeds_cutoff), value_col, n_bins, by
                ),
                overflow_df,
            ]
        ),
        {"_n": F.sum("n"), "_edge": F.max(when(~is_overflow, col("hi")))},
        by,
    )
    low = coalesce("lo", "_edge")
    high = greatest("hi", low)
    return combined_df.select(
        *by,
        "bin_no",
        low.alias("lo"),
        high.alias("hi"),
        "n",
        zeroifnull(try_divide(col("n") / col("_n"), high - low)).alias("density"),
        is_overflow.alias("is_overflow"),
    )


def _aggregate_bins(
    df: DataFrame,
    value_col: str,
    n_bins: int,
    by: Sequence[str],
    edge_comparator: Callable[[Column, Column], Column],
    margin_if_constant: float,
    measures: Mapping[str, Column],
    bins_per_group: Column | None = None,
) -> DataFrame:
    if n_bins < 1:
        raise ValueError(f"at least one bin is needed, not {n_bins}")
    effective_bins = (
        lit(n_bins) if bins_per_group is None else least(bins_per_group, lit(n_bins))
    )
    x = to_column(value_col)
    low = col("_low")
    high = col("_high")
    width = col("_width")
    finite_df = df.filter(finite_or_null(x).isNotNull())
    margin = when(F.min(x) == F.max(x), margin_if_constant).otherwise(0.0)
    ranges = (
        finite_df.groupBy(*by)
        .agg(F.min(x) - margin, F.max(x) + margin, count(x))
        .toDF(*by, "_low", "_high", "_n")
        .withColumn("_width", (high - low) / effective_bins)
    )

    # Dividing by the width could assign a value exactly on an edge to the wrong bin because of
    # floating-point error, so binary search over the same edges that appear in the output.
    bin_no = col("bin_no")
    binned_df = lookup_join(finite_df, ranges, by).withColumn("bin_no", lit(0))
    for bit in reversed(range(n_bins.bit_length())):
        edge_index = bin_no + 2**bit
        should_advance = (edge_index < effective_bins) & edge_comparator(
            x, low + edge_index * width
        )
        binned_df = binned_df.withColumn(
            "bin_no", when(should_advance, edge_index).otherwise(bin_no)
        )
    counts = binned_df.groupBy(*ranges.columns, "bin_no").agg(
        count("*").alias("n"),
        *[measure.alias(name) for name, measure in measures.items()],
    )

    n = zeroifnull("n")
    return _fill_missing_positions(
        counts, ranges.columns, "bin_no", effective_bins
    ).select(
        *by,
        "bin_no",
        (low + bin_no * width).alias("lo"),
        when(bin_no == effective_bins - 1, high)
        .otherwise(low + (bin_no + 1) * width)
        .alias("hi"),
        n.alias("n"),
        try_divide(n / col("_n"), width).alias("density"),
        *measures,
    )


def _fill_missing_positions(
    df: DataFrame, by: Sequence[str], position_col: str, size: int | Column
) -> DataFrame:
    """Densify each group to positions 0 through ``size - 1``; added rows have null values."""
    value_struct = struct(*df.drop(*by, position_col).columns)
    return (
        df.groupBy(*by)
        .agg(
            map_from_entries(collect_list(struct(position_col, value_struct))).alias(
                "_rows"
            )
        )
        .withColumn(position_col, explode(sequence(lit(0), lit(size - 1))))
        .withColumn("_row", try_element_at("_rows", position_col))
        .select(*by, position_col, "_row.*")
    )


def compute_quantile_edges(df: DataFrame, value_col: str, n_bins: int) -> list[float]:
    """Return the ``n_bins + 1`` equal-frequency bin edges, or ``[]`` if there are no values."""
    probabilities = {f"edge_{i}": i / n_bins for i in range(n_bins + 1)}
    return [
        edge
        for edge in compute_quantiles(df, value_col, probabilities).first()
        if edge is not None
    ]


def get_bin_index(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the zero-based bin index. Values on an edge go to the lower bin, so ties share a bin."""
    value = to_column(value)
    above_edge_flags = ((value > edge).cast("int") for edge in edges[1:-1])
    return when(value.isNotNull(), sum(above_edge_flags, lit(0)))


def aggregate_by_rounded_unit(
    df: DataFrame,
    value_col: str,
    unit: float,
    output_col: str,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate by the value rounded to a whole number of units, e.g. metres to kilometres."""
    return (
        df.filter(finite_or_null(value_col).isNotNull())
        .groupBy(round_to_bigint(to_column(value_col) / unit).alias(output_col))
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )


def compute_box_stats(
    df: DataFrame, value_col: str, by: Sequence[str] = (), bounded_groups: bool = False
) -> DataFrame:
    """Compute box plot statistics per group: ``n``, quartiles, whiskers and ``n_outliers``.

    Whiskers extend to the most extreme values within 1.5 IQR of the box. Set ``bounded_groups``
    for a simpler query plan if every group is guaranteed to fit in one task (e.g. daily counts).
    """
    frequencies = compute_value_frequencies(df, value_col, by)
    if bounded_groups:
        group_window = Window.partitionBy(*by)
        with_quartiles_df = frequencies.withColumns(
            {
                name: percentile("value", probability, col("weight")).over(group_window)
                for name, probability in QUARTILES.items()
            }
        )
    else:
        cumulative_df = add_cumulative_weights(frequencies, by)
        quartiles = cumulative_df.groupBy(*by).agg(*build_quantile_exprs(QUARTILES))
        with_quartiles_df = lookup_join(cumulative_df, quartiles, by)

    fence_offset = (col("q3") - col("q1")) * WHISKER_IQR_MULTIPLIER
    is_inlier = col("value").between(col("q1") - fence_offset, col("q3") + fence_offset)
    return with_quartiles_df.groupBy(*by).agg(
        total("weight").alias("n"),
        *[F.max(name).alias(name) for name in QUARTILES],
        F.min(when(is_inlier, col("value"))).alias("whisker_lo"),
        F.max(when(is_inlier, col("value"))).alias("whisker_hi"),
        total("weight", where=~is_inlier).alias("n_outliers"),
    )


def estimate_kernel_density(
    df: DataFrame, value_col: str, by: Sequence[str] = (), points: int = 100
) -> DataFrame:
    """Compute a Gaussian KDE of ``points`` rows for each group with at least two distinct values.

    The bandwidth follows Scott's rule. Each distinct value is exploded only to the grid points
    within the kernel cutoff, so the fan-out decreases as the data grows and the bandwidth shrinks.
    """
    if points < 2:
        raise ValueError(f"a curve needs at least two points, not {points}")
    values_df = df.select(*by, finite_or_null(value_col).cast("double").alias("value"))
    grids = _build_density_grids(values_df, by, points)
    start = col("_start")
    step = col("_step")
    bandwidth = col("bandwidth")
    x = start + col("point_no") * step

    offset = col("value") - start
    kernel_radius = bandwidth * _KERNEL_CUTOFF
    nearby_points = sequence(
        greatest(floor((offset - kernel_radius) / step), lit(0)).cast("int"),
        least(ceil((offset + kernel_radius) / step), lit(points - 1)).cast("int"),
    )
    distance = (x - col("value")) / bandwidth
    kernel_sums = (
        lookup_join(compute_value_frequencies(values_df, "value", by), grids, by)
        .filter(bandwidth.isNotNull())
        .withColumn("point_no", explode(nearby_points))
        .groupBy(*grids.columns, "point_no")
        .agg(F.sum(col("weight") * exp(-0.5 * distance * distance)).alias("height"))
    )

    density = col("height") / (col("_n") * bandwidth * math.sqrt(2 * math.pi))
    return _fill_missing_positions(
        kernel_sums, grids.columns, "point_no", points
    ).select(
        *by,
        "point_no",
        x.alias("x"),
        "bandwidth",
        when(density >= _MIN_DENSITY, density).otherwise(0.0).alias("density"),
    )


def _build_density_grids(
    values_df: DataFrame, by: Sequence[str], points: int
) -> DataFrame:
    low = F.min("value")
    high = F.max("value")
    n = count("value")
    bandwidth = when(low < high, stddev_samp("value") * F.pow(n, -0.2))
    start = low - _KDE_GRID_MARGIN * bandwidth
    end = high + _KDE_GRID_MARGIN * bandwidth
    grids = values_df.groupBy(*by).agg(
        n.alias("_n"),
        bandwidth.alias("bandwidth"),
        start.alias("_start"),
        ((end - start) / (points - 1)).alias("_step"),
    )
    return grids.filter(col("bandwidth") > 0)
