"""DuckDB SQL equivalents of the telecom reports."""

from tallyloom.plans.sql import box_stats_sql, histogram_sql, t_tests_sql

_IS_VALID_USAGE = "kind IN ('message', 'internet') OR (kind = 'call' AND duration <> 0)"

_IS_CHEAPER_ON_ULTRA = """
    tariff = 'smart' AND bill > 1950
    AND n_minutes <= 3000 AND n_messages <= 1000 AND n_mb <= 30720"""

MONTHLY_USAGE = f"""
    SELECT user_id, date_trunc('month', usage_date)::DATE AS bill_month,
        count(*) FILTER (kind = 'call') AS n_calls,
        coalesce(sum(ceil(duration)) FILTER (kind = 'call'), 0)::BIGINT AS n_minutes,
        count(*) FILTER (kind = 'message') AS n_messages,
        coalesce(sum(ceil(mb_used)) FILTER (kind = 'internet'), 0)::BIGINT AS n_mb
    FROM (SELECT DISTINCT * FROM usage_records) WHERE {_IS_VALID_USAGE} GROUP BY ALL"""

MONTHLY_BILLS = f"""
    WITH plans(tariff, fee, minutes, messages, mb, per_minute, per_message, per_gb) AS (VALUES
        ('smart', 600, 500, 30, 12288, 3, 2, 180), ('ultra', 1950, 3000, 1000, 30720, 1, 1, 140))
    SELECT user_id, bill_month, tariff, n_calls, n_minutes, n_messages, n_mb,
        if(n_minutes < minutes, 0, n_minutes - minutes) AS extra_minutes,
        if(n_messages < messages, 0, n_messages - messages) AS extra_messages,
        if(n_mb < mb, 0, n_mb - mb) AS extra_mb,
        fee + extra_minutes * per_minute + extra_messages * per_message
            + round_even(extra_mb * per_gb * 100 / 1024, 0) / 100 AS bill
    FROM ({MONTHLY_USAGE}) LEFT JOIN subscribers USING (user_id) LEFT JOIN plans USING (tariff)"""

PLAN_OVERAGE = f"""
    SELECT tariff, bill_month, count(*) AS n_users,
        count(*) FILTER (extra_minutes > 0) AS over_minutes,
        count(*) FILTER (extra_messages > 0) AS over_messages,
        count(*) FILTER (extra_mb > 0) AS over_mb, count(*) FILTER (exceeds) AS over_any,
        avg(extra_minutes) FILTER (exceeds) AS mean_extra_minutes,
        avg(extra_messages) FILTER (exceeds) AS mean_extra_messages,
        avg(extra_mb) FILTER (exceeds) AS mean_extra_mb,
        count(*) FILTER ({_IS_CHEAPER_ON_ULTRA}) AS should_upgrade
    FROM (SELECT *, extra_minutes + extra_messages + extra_mb > 0 AS exceeds FROM ({MONTHLY_BILLS}))
    WHERE bill IS NOT NULL GROUP BY ALL"""

UPGRADE_CANDIDATES = f"""
    SELECT user_id, tariff, count(*) AS n_months, avg(bill) AS mean_bill,
        count(*) FILTER ({_IS_CHEAPER_ON_ULTRA}) AS overpaid_months,
        sum(bill - 1950) FILTER ({_IS_CHEAPER_ON_ULTRA}) AS overpaid
    FROM ({MONTHLY_BILLS}) GROUP BY ALL HAVING overpaid_months > 0"""

_BILLED_VALUES = f"""
    SELECT tariff, unnest(['minutes', 'messages', 'mb', 'bill']) AS measure,
        unnest([n_minutes, n_messages, n_mb, bill]) AS value
    FROM ({MONTHLY_BILLS}) WHERE bill IS NOT NULL"""

BILL_SPREAD = box_stats_sql(_BILLED_VALUES, "tariff, measure")

_FLAGGED_BILLED_VALUES = f"""
    SELECT tariff, measure, round(value, 2) AS value, value = 0 AND measure <> 'bill' AS unused,
        count(*) FILTER (unused) OVER (PARTITION BY tariff, measure) AS zero_months,
        CASE WHEN measure = 'bill' THEN 40
            WHEN measure = 'minutes' OR (measure = 'mb' AND tariff = 'ultra') THEN 50
            ELSE 20 END AS bins
    FROM ({_BILLED_VALUES}) QUALIFY NOT unused"""

BILLING_HISTOGRAMS = f"""
    SELECT * EXCLUDE (bins, density)
    FROM ({histogram_sql(_FLAGGED_BILLED_VALUES, "tariff, measure, zero_months, bins", "bins")})"""

BILL_T_TESTS = t_tests_sql(
    f"""
    SELECT unnest(['tariff', 'capital']) AS comparison,
        unnest([b.tariff = 'smart', city IS NOT DISTINCT FROM 'Orvensk']) AS is_first, bill AS x
    FROM ({MONTHLY_BILLS}) b JOIN subscribers USING (user_id) WHERE bill IS NOT NULL""",
    "('tariff', 0.01), ('capital', 0.05)",
)

_MONTHLY_TOTALS = f"""
    SELECT tariff, unnest(['minutes', 'messages', 'mb']) AS measure,
        unnest([n_minutes, n_messages, n_mb])::DOUBLE AS value
    FROM ({MONTHLY_USAGE}) JOIN subscribers USING (user_id) WHERE tariff IS NOT NULL"""

USAGE_DISPERSION = f"""
    SELECT tariff, measure, count(*) AS n_months, avg(value) AS mean, var_samp(value) AS variance,
        stddev_samp(value) AS deviation
    FROM ({_MONTHLY_TOTALS}) GROUP BY ALL"""

USAGE_HISTOGRAMS = f"""
    WITH months AS (
        SELECT *, value > quantile_cont(value, 0.99) OVER (PARTITION BY tariff, measure) AS beyond
        FROM ({_MONTHLY_TOTALS})),
    usual AS ({histogram_sql("SELECT * FROM months WHERE NOT beyond", "tariff, measure", 20)})
    SELECT *, bin_no = 20 AS is_overflow,
        coalesce(n / sum(n) OVER (PARTITION BY tariff, measure) / nullif(hi - lo, 0), 0) AS density
    FROM (
        SELECT * EXCLUDE (density) FROM usual
        UNION ALL
        SELECT tariff, measure, 20, hi, greatest(hi, max(value)), count(*) FILTER (beyond)
        FROM usual JOIN months USING (tariff, measure) WHERE bin_no = 19 GROUP BY 1, 2, hi)"""

UNUSED_SERVICES = f"""
    SELECT user_id, kind, tariff, reg_date, churn_date
    FROM (SELECT *, unnest(['call', 'message', 'internet']) AS kind FROM subscribers)
    ANTI JOIN (SELECT * FROM usage_records WHERE {_IS_VALID_USAGE}) USING (user_id, kind)"""

PERCENT_RANKS = """
    WITH amounts AS (
        SELECT DISTINCT record_id, kind, if(kind = 'call', duration, mb_used) AS amount
        FROM usage_records WHERE kind IN ('call', 'internet'))
    SELECT *,
        CASE WHEN amount IS NOT NULL THEN
            (rank() OVER (PARTITION BY kind ORDER BY amount NULLS LAST)
                + (count(*) OVER (PARTITION BY kind, amount) - 1) / 2)
            / count(amount) OVER (PARTITION BY kind) END AS rank_pct,
        coalesce(rank_pct > 0.01 AND rank_pct < 0.99, false) AS kept
    FROM amounts"""
