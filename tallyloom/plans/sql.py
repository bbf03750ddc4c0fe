"""Shared SQL builders for the reports in several packages (DuckDB dialect)."""


def rounded_percent_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half-even to one decimal place."""
    return (
        f"round_even(1000 * ({numerator})::DOUBLE / nullif({denominator}, 0), 0) / 10"
    )


def pooled_z_sql(successes_1: str, n_1: str, successes_2: str, n_2: str) -> str:
    """Return SQL for the pooled two-proportion z-statistic, which is null when undefined."""
    pooled_rate = f"(({successes_1} + {successes_2}) / ({n_1} + {n_2}))"
    return f"""
        CASE WHEN {n_1} > 0 AND {n_2} > 0 AND {pooled_rate} > 0 AND {pooled_rate} < 1
        THEN ({successes_1} / {n_1} - {successes_2} / {n_2})
            / sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / {n_1} + 1 / {n_2})) END"""


def normal_p_value_sql(z: str) -> str:
    """Return SQL for the two-sided normal p-value, using the error function's power series."""
    return f"""
        CASE WHEN {z} = 0 THEN 1 WHEN abs({z}) > 7 THEN 0
        ELSE 1 - sqrt(2 / pi()) * list_sum([
            exp(-{z} * {z} / 2 + (2 * k + 1) * ln(abs({z})) + k * ln(2)
                + lgamma(k + 1) - lgamma(2 * k + 2))
            FOR k IN range(200)]) END"""


def student_p_value_sql(t: str, dof: str) -> str:
    """Return SQL for the two-sided Student's t p-value with ``dof`` degrees of freedom.

    Integrates with Simpson's rule after substituting t = sqrt(dof) tan(a).
    """
    angle = f"atan(abs({t}) / sqrt({dof}))"
    step = f"((pi() / 2 - {angle}) / 40000)"
    return f"""
        CASE WHEN {t} IS NOT NULL THEN
        2 * exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2)) / sqrt(pi()) * {step} / 3
        * list_sum([
            (CASE WHEN k IN (0, 40000) THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END)
            * pow(abs(cos({angle} + k * {step})), {dof} - 1)
            FOR k IN range(40001)]) END"""


def significance_columns_sql(p_value: str, alpha: str) -> str:
    """Return the select expressions for the ``p_value`` and ``rejected`` columns."""
    return f"""
        (CASE WHEN {p_value} < 1e-9 THEN 0 ELSE {p_value} END)::DOUBLE AS p_value,
        coalesce({p_value} < {alpha}, false) AS rejected"""


def histogram_sql(query: str, group_by: str, bins: int | str) -> str:
    """Return SQL for a left-closed density histogram of the query's ``value`` column per group."""
    return f"""
    WITH observed AS (SELECT * FROM ({query}) WHERE value IS NOT NULL),
    ranges AS (
        SELECT {group_by}, count(*) AS size, if(min(value) = max(value), 0.5, 0) AS margin,
            min(value) - margin AS low, max(value) + margin AS high,
            (high - low) / {bins} AS width
        FROM observed GROUP BY {group_by}),
    counts AS (
        SELECT {group_by}, len([i FOR i IN range(1, {bins}) IF low + i * width <= value]) AS bin_no,
            count(*) AS filled
        FROM observed JOIN ranges USING ({group_by}) GROUP BY ALL)
    SELECT {group_by}, bin_no::INT AS bin_no, low + bin_no * width AS lo,
        if(bin_no = {bins} - 1, high, low + (bin_no + 1) * width) AS hi,
        coalesce(filled, 0) AS n, n / size / width AS density
    FROM (SELECT *, unnest(range({bins})) AS bin_no FROM ranges)
    LEFT JOIN counts USING ({group_by}, bin_no)"""


def box_stats_sql(query: str, group_by: str) -> str:
    """Return SQL for box plot statistics of the query's ``value`` column per group."""
    return f"""
    WITH observed AS (SELECT * FROM ({query}) WHERE value IS NOT NULL),
    boxes AS (
        SELECT {group_by}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
            quantile_cont(value, 0.75) AS q3
        FROM observed GROUP BY ALL)
    SELECT {group_by}, count(*) AS n, q1, q2, q3, min(value) FILTER (inside) AS whisker_lo,
        max(value) FILTER (inside) AS whisker_hi, count(*) FILTER (NOT inside) AS n_outliers
    FROM (SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM observed JOIN boxes USING ({group_by}))
    GROUP BY ALL"""


def t_tests_sql(query: str, significance_levels: str) -> str:
    """Return SQL for pooled two-sample t-tests.

    ``query`` must provide ``comparison``, ``is_first`` and ``x``. ``significance_levels`` is a
    VALUES list of ``(comparison, alpha)`` rows.
    """
    return f"""
    WITH tests AS (
        SELECT comparison, alpha, count(*) FILTER (is_first) AS n_1,
            count(*) FILTER (NOT is_first) AS n_2, avg(x) FILTER (is_first) AS mean_1,
            avg(x) FILTER (NOT is_first) AS mean_2, n_1 + n_2 - 2 AS freedom,
            (mean_1 - mean_2) / sqrt((1 / n_1 + 1 / n_2) / freedom * nullif(
                n_1 * var_pop(x) FILTER (is_first) + n_2 * var_pop(x) FILTER (NOT is_first),
                0)) AS t_stat
        FROM (VALUES {significance_levels}) levels(comparison, alpha)
        LEFT JOIN ({query}) USING (comparison) GROUP BY comparison, alpha)
    SELECT * EXCLUDE (alpha, freedom, p), {significance_columns_sql("p", "alpha")}
    FROM (SELECT *, {student_p_value_sql("t_stat", "freedom")} AS p FROM tests)"""


def rank_sum_tests_sql(query: str, group_by: str) -> str:
    """Return SQL for a Mann-Whitney U (rank-sum) test per group.

    Compares the query's ``x`` column between ``ab_group`` values A and B.
    """
    return f"""
    WITH ranked AS (
        SELECT *, count(*) OVER (PARTITION BY {group_by}, x)::DOUBLE AS ties,
            rank() OVER (PARTITION BY {group_by} ORDER BY x) + (ties - 1) / 2 AS mid_rank
        FROM ({query})),
    sums AS (
        SELECT {group_by}, count(*) FILTER (ab_group = 'A') AS n_1,
            count(*) FILTER (ab_group = 'B') AS n_2, avg(x) FILTER (ab_group = 'A') AS mean_1,
            avg(x) FILTER (ab_group = 'B') AS mean_2,
            if(n_2 > 0, sum(mid_rank) FILTER (ab_group = 'A') - n_1 * (n_1 + 1) / 2, NULL) AS u_1,
            CASE WHEN min(x) < max(x) AND n_1 * n_2 > 0 THEN
                greatest(abs(u_1 - n_1 * n_2 / 2) - 0.5, 0) / sqrt(n_1 * n_2 / 12
                    * (count(*) + 1 - sum(ties * ties - 1) / count(*) / (count(*) - 1))) END AS z
        FROM ranked GROUP BY {group_by})
    SELECT * EXCLUDE (z, p), {significance_columns_sql("p", "0.05")}
    FROM (SELECT *, {normal_p_value_sql("z")} AS p FROM sums)"""
