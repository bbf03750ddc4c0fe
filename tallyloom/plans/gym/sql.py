"""DuckDB SQL equivalents of the exploratory gym reports."""

from tallyloom.plans.sql import histogram_sql

_FEATURE_VALUES = """
    SELECT member_id, label AS churn, feature, value
    FROM (SELECT member_id, churn AS label, COLUMNS(* EXCLUDE (member_id))::DOUBLE FROM gym_members)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (member_id, label))))"""

_FEATURE_NAMES = "SELECT column_name AS feature FROM (DESCRIBE gym_members) WHERE feature <> 'member_id'"

FEATURE_MEANS = f"""
    SELECT feature, count(value) FILTER (churn = 0) AS n_stayed,
        avg(value) FILTER (churn = 0) AS mean_stayed, count(value) FILTER (churn = 1) AS n_left,
        avg(value) FILTER (churn = 1) AS mean_left
    FROM ({_FEATURE_NAMES}) LEFT JOIN ({_FEATURE_VALUES}) USING (feature) WHERE feature <> 'churn' GROUP BY ALL"""

FEATURE_HISTOGRAMS = histogram_sql(
    f"SELECT * FROM ({_FEATURE_VALUES}) WHERE feature <> 'churn' AND churn IS NOT NULL",
    "feature, churn",
    bins=10,
)

FEATURE_DENSITY = f"""
    WITH observed AS (
        SELECT * FROM ({_FEATURE_VALUES})
        WHERE churn IS NOT NULL AND feature IN (
            'contract_period', 'age', 'lifetime', 'month_to_end_contract',
            'avg_additional_charges_total', 'avg_class_frequency_total',
            'avg_class_frequency_current_month')),
    curves AS (
        SELECT feature, churn, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth,
            min(value) - 3 * bandwidth AS low, max(value) + 3 * bandwidth AS high
        FROM observed GROUP BY feature, churn HAVING min(value) < max(value)),
    heights AS (
        SELECT feature, churn, point_no, x, bandwidth,
            avg(exp(-pow((x - value) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS height
        FROM (SELECT *, low + point_no * (high - low) / 99 AS x
            FROM (SELECT *, unnest(range(100))::INT AS point_no FROM curves))
        JOIN observed USING (feature, churn) GROUP BY ALL)
    SELECT * EXCLUDE (height), if(height < 1e-12, 0, height) AS density FROM heights"""

FEATURE_CORRELATIONS = f"""
    WITH observed AS ({_FEATURE_VALUES}),
    cells AS (
        SELECT a.feature AS column_a, b.feature AS column_b, count(*) AS n,
            CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
        FROM observed a JOIN observed b USING (member_id) GROUP BY 1, 2)
    SELECT column_a, column_b, coalesce(n, 0) AS n, correlation
    FROM (SELECT a.feature AS column_a, b.feature AS column_b FROM ({_FEATURE_NAMES}) a, ({_FEATURE_NAMES}) b)
    LEFT JOIN cells USING (column_a, column_b)"""
