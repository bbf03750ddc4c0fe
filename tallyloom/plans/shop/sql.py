"""DuckDB SQL equivalents of the shop reports."""

from tallyloom.plans.sql import (
    rank_sum_tests_sql,
    student_p_value_sql,
    significance_columns_sql,
)

_ORDERS_CTE = "sold AS (SELECT DISTINCT * FROM purchases)"
_SESSIONS_CTE = "sessions AS (SELECT DISTINCT * FROM visits)"
_GRAINS = "(VALUES ('day'), ('week'), ('month')) grains(grain)"


def _month_start_sql(time_col: str) -> str:
    return f"date_trunc('month', {time_col})::DATE"


def _pivot_by_age_sql(value_expr: str) -> str:
    return ", ".join(
        f"max({value_expr}) FILTER (age = {age}) AS age_{age}" for age in range(12)
    )


def _fill_missing_ages_sql(source_sql: str, key_cols: str, value_col: str) -> str:
    return f"""
    WITH filled AS ({source_sql})
    SELECT {key_cols}, age::INT AS age, {value_col} AS cell
    FROM (SELECT DISTINCT {key_cols}, unnest(range((SELECT max(age) + 1 FROM filled))) AS age
        FROM filled)
    LEFT JOIN filled USING ({key_cols}, age)"""


def _attributed_orders_sql(channel_col: str) -> str:
    return f"""
    {_ORDERS_CTE},
    touches AS (
        SELECT uid, start_ts::DATE AS day, {channel_col} FROM visits WHERE {channel_col} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY uid, day ORDER BY start_ts, {channel_col}) = 1),
    credited AS (
        SELECT sold.*, {channel_col}
        FROM sold LEFT JOIN touches ON touches.uid = sold.uid AND day = buy_ts::DATE)"""


def _cohort_age_sql(orders_table: str, partition_cols: str) -> str:
    return f"""
    aged AS (
        SELECT *, date_diff('month', cohort, {_month_start_sql("buy_ts")})::INT AS age
        FROM (SELECT *, min({_month_start_sql("buy_ts")}) OVER (PARTITION BY {partition_cols}) AS cohort
            FROM {orders_table}))"""


def _channel_metrics_sql(channel_col: str, default_expr: str) -> str:
    return f"""
    WITH {_attributed_orders_sql(channel_col)}, {_SESSIONS_CTE}
    SELECT month_start, coalesce(channel, {default_expr}) AS {channel_col},
        count(DISTINCT visitor) AS n_users, count(visitor) AS n_sessions,
        count(DISTINCT buyer) AS n_buyers, count(buyer) AS n_orders,
        coalesce(sum(revenue), 0) AS revenue
    FROM (
        SELECT {_month_start_sql("start_ts")} AS month_start, {channel_col} AS channel, uid AS visitor
        FROM sessions
        UNION ALL BY NAME
        SELECT {_month_start_sql("buy_ts")} AS month_start, {channel_col} AS channel, uid AS buyer, revenue
        FROM credited)
    GROUP BY ALL"""


ACTIVE_USERS = f"""
    WITH {_SESSIONS_CTE},
    periods AS (
        SELECT grain, date_trunc(grain, start_ts)::DATE AS period_start,
            count(DISTINCT uid) AS n_users, count(*) AS n_sessions,
            count(*) / count(DISTINCT uid) AS sessions_per_user
        FROM sessions, {_GRAINS} GROUP BY 1, 2)
    SELECT *, avg(n_users) OVER w AS mean_users,
        avg(sessions_per_user) OVER w AS mean_sessions_per_user
    FROM periods WINDOW w AS (PARTITION BY grain)"""

SESSION_LENGTHS = f"""
    WITH {_SESSIONS_CTE},
    lengths AS (
        SELECT trunc((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6)::BIGINT AS s
        FROM sessions WHERE end_ts IS NOT NULL)
    SELECT *
    FROM (SELECT s AS mode_seconds, count(*) AS mode_sessions FROM lengths GROUP BY s
        QUALIFY mode_sessions = max(mode_sessions) OVER ()),
    (SELECT count(*) AS n_sessions, avg(s) AS mean_seconds, min(s) AS min_seconds,
        quantile_cont(s, 0.25) AS q1, quantile_cont(s, 0.5) AS q2, quantile_cont(s, 0.75) AS q3,
        max(s) AS max_seconds
    FROM lengths)"""

DUPLICATE_VISITS = """
    SELECT *, row_number() OVER w::INT AS copy_no, count(*) OVER w AS copies,
        (SELECT count(*) FROM visits) - (SELECT count(*) FROM (SELECT DISTINCT * FROM visits))
            AS surplus_rows
    FROM visits WINDOW w AS (PARTITION BY uid, start_ts, end_ts, device, source_id, ab_group)
    QUALIFY copies > 1"""

METRICS_BY_DEVICE = _channel_metrics_sql("device", "'unknown'")

METRICS_BY_SOURCE = _channel_metrics_sql("source_id", "NULL")

VISITORS = f"""
    SELECT uid, start_ts AS first_ts, source_id AS first_source_id, device AS first_device,
        {_month_start_sql("start_ts")} AS cohort, max(start_ts) OVER (PARTITION BY uid) AS last_ts
    FROM visits
    QUALIFY row_number() OVER (
        PARTITION BY uid ORDER BY start_ts, source_id NULLS LAST, device NULLS LAST) = 1"""

VISITOR_RETENTION = f"""
    WITH cells AS (
        SELECT cohort, date_diff('month', cohort, {_month_start_sql("start_ts")})::INT AS age,
            {_month_start_sql("start_ts")} AS active_month, count(DISTINCT uid) AS n_active
        FROM visits JOIN ({VISITORS}) USING (uid) GROUP BY ALL)
    SELECT *, first(n_active) OVER (PARTITION BY cohort ORDER BY age) AS cohort_size,
        n_active / cohort_size AS retention
    FROM cells"""

VISITOR_RETENTION_MATRIX = f"""
    PIVOT ({_fill_missing_ages_sql(VISITOR_RETENTION, "cohort, cohort_size", "retention")})
    ON 'age_' || age USING max(cell) GROUP BY cohort, cohort_size"""

RETENTION_BY_SOURCE = f"""
    WITH cells AS (
        SELECT first_source_id AS source_id, cohort,
            date_diff('month', cohort, {_month_start_sql("start_ts")})::INT AS age,
            count(DISTINCT uid) AS n_active
        FROM visits JOIN ({VISITORS}) USING (uid) GROUP BY ALL)
    SELECT *, first(n_active) OVER (PARTITION BY source_id, cohort ORDER BY age) AS cohort_size,
        n_active / cohort_size AS retention
    FROM cells"""

BUYER_RETENTION = f"""
    WITH cells AS (
        SELECT cohort, date_diff('month', cohort, {_month_start_sql("buy_ts")})::INT AS age,
            count(DISTINCT uid) AS n_buyers
        FROM purchases JOIN ({VISITORS}) USING (uid) GROUP BY ALL)
    SELECT cells.*, opening.n_buyers AS first_month_buyers,
        cells.n_buyers / opening.n_buyers AS retention
    FROM cells JOIN cells opening ON opening.cohort = cells.cohort AND opening.age = 0
    WHERE cells.age >= 0"""

_BUYER_COHORT_CTES = f"""
    {_ORDERS_CTE}, {_cohort_age_sql("sold", "uid")},
    cells AS (
        SELECT *, first(n_buyers) OVER w AS cohort_size, sum(revenue) OVER w AS cum_revenue
        FROM (SELECT cohort, age, count(DISTINCT uid) AS n_buyers, count(*) AS n_orders,
            sum(revenue) AS revenue FROM aged GROUP BY ALL)
        WINDOW w AS (PARTITION BY cohort ORDER BY age))"""

BUYER_COHORTS = f"""
    WITH {_BUYER_COHORT_CTES}
    SELECT cohort, (cohort + to_months(age))::DATE AS order_month, age, cohort_size, n_buyers,
        n_orders, n_orders / cohort_size AS orders_per_member
    FROM cells"""

DAYS_TO_FIRST_ORDER = """
    WITH waits AS (
        SELECT (bought - visited)::INT AS wait_days
        FROM (SELECT uid, min(start_ts)::DATE AS visited FROM visits GROUP BY ALL)
        JOIN (SELECT uid, min(buy_ts)::DATE AS bought FROM purchases GROUP BY ALL) USING (uid))
    SELECT wait_days, count(*) AS n_buyers, count(*) / (SELECT count(*) FROM waits) AS share
    FROM waits WHERE wait_days < 60 GROUP BY wait_days"""

PURCHASE_METRICS = f"""
    WITH {_ORDERS_CTE}
    SELECT grain, date_trunc(grain, buy_ts)::DATE AS period_start,
        count(DISTINCT uid) AS n_buyers, count(*) AS n_orders, sum(revenue) AS revenue,
        count(*) / count(DISTINCT uid) AS orders_per_buyer, avg(revenue) AS mean_order,
        avg(revenue) FILTER (revenue > 0) AS mean_paid_order
    FROM sold, {_GRAINS} GROUP BY 1, 2"""

LIFETIME_VALUE = f"""
    WITH {_BUYER_COHORT_CTES}
    SELECT cohort, age, cohort_size, revenue, revenue / cohort_size AS ltv,
        cum_revenue / cohort_size AS cum_ltv,
        sum(revenue) OVER (PARTITION BY cohort) / cohort_size AS total_ltv
    FROM cells"""

REVENUE_PER_ACTIVE_BUYER = f"""
    WITH {_BUYER_COHORT_CTES}
    SELECT cohort, cohort_size, {_pivot_by_age_sql("revenue / n_buyers")} FROM cells GROUP BY ALL"""

SPEND_BREAKDOWN = f"""
    SELECT ['source_month', 'source', 'month', 'total'][grouping(source_id, month_start) + 1]
            AS row_kind,
        source_id, month_start, count(*) AS n_bookings, coalesce(sum(costs), 0) AS spend
    FROM (SELECT *, {_month_start_sql("dt")} AS month_start FROM ad_costs)
    GROUP BY CUBE (source_id, month_start)"""

_SPEND_CTE = f"""
    spend AS (
        SELECT source_id, {_month_start_sql("dt")} AS cohort, sum(costs) AS spend
        FROM ad_costs WHERE costs IS NOT NULL GROUP BY ALL)"""

ACQUISITION_COST = f"""
    WITH {_BUYER_COHORT_CTES}, {_SPEND_CTE}
    SELECT cohort, sum(cohort_size)::BIGINT AS new_buyers, sum(spend) AS spend,
        sum(spend) / sum(cohort_size) AS cac
    FROM cells JOIN (SELECT cohort, sum(spend) AS spend FROM spend GROUP BY ALL) USING (cohort)
    WHERE age = 0 GROUP BY ROLLUP (cohort) HAVING count(*) > 0"""

BLENDED_ROMI = f"""
    WITH {_BUYER_COHORT_CTES}, {_SPEND_CTE}
    SELECT source_id, cohort, age, spend / cohort_size AS cac,
        cum_revenue / cohort_size AS cum_ltv, cum_ltv / nullif(cac, 0) AS cum_romi
    FROM cells JOIN spend USING (cohort)"""

REVENUE_BY_SOURCE = f"""
    WITH {_attributed_orders_sql("source_id")}
    SELECT {_month_start_sql("buy_ts")} AS month_start, source_id, count(*) AS n_orders,
        count(DISTINCT uid) AS n_buyers, sum(revenue) AS revenue
    FROM credited GROUP BY ALL"""

ROMI_BY_SOURCE = f"""
    WITH {_attributed_orders_sql("source_id")}, {_cohort_age_sql("credited", "source_id, uid")}, {_SPEND_CTE},
    cells AS (
        SELECT source_id, cohort, age, count(DISTINCT uid) AS n_buyers, sum(revenue) AS revenue
        FROM aged GROUP BY ALL)
    SELECT source_id, cohort, age, first(n_buyers) OVER w AS buyers, revenue,
        spend / buyers AS cac, sum(revenue) OVER w / buyers AS cum_ltv,
        cum_ltv / nullif(cac, 0) AS cum_romi
    FROM cells JOIN spend USING (source_id, cohort)
    WINDOW w AS (PARTITION BY source_id, cohort ORDER BY age)"""

ACQUISITION_COST_BY_SOURCE = f"""
    WITH won AS (SELECT * FROM ({ROMI_BY_SOURCE}) WHERE age = 0), {_SPEND_CTE}
    SELECT source_id, cohort, coalesce(sum(buyers), 0)::BIGINT AS new_buyers, sum(spend) AS spend,
        sum(spend) / sum(buyers) AS cac
    FROM spend LEFT JOIN won USING (source_id, cohort) GROUP BY source_id, ROLLUP (cohort)"""

MATRIX_CELLS = f"""
    SELECT 'romi' AS matrix, * FROM ({_fill_missing_ages_sql(ROMI_BY_SOURCE, "source_id, cohort", "cum_romi")})
    UNION ALL SELECT 'ltv', NULL, * FROM ({_fill_missing_ages_sql(LIFETIME_VALUE, "cohort", "cum_ltv")})
    UNION ALL SELECT 'buyer_retention', NULL, *
    FROM ({_fill_missing_ages_sql(BUYER_RETENTION, "cohort", "retention")})"""

PAYBACK_CURVE = f"""
    SELECT *, min(age) FILTER (mean_cum_romi >= 1) OVER (PARTITION BY source_id) AS payback_age
    FROM (SELECT source_id, age, count(*) AS n_cohorts, avg(cum_romi) AS mean_cum_romi
        FROM ({ROMI_BY_SOURCE}) WHERE cum_romi IS NOT NULL GROUP BY ALL)"""

_DAILY_VISITORS_CTE = """
    daily_visitors AS (
        SELECT ab_group, start_ts::DATE AS day, count(DISTINCT uid) AS visitors
        FROM visits GROUP BY ALL)"""

CUMULATIVE_TEST_METRICS = f"""
    WITH {_ORDERS_CTE}, {_DAILY_VISITORS_CTE},
    days AS (SELECT DISTINCT ab_group, buy_ts::DATE AS order_date FROM sold),
    so_far AS (
        SELECT days.*, count(*) AS cum_orders, count(DISTINCT uid) AS cum_buyers,
            sum(revenue) AS cum_revenue
        FROM days JOIN sold ON sold.ab_group = days.ab_group AND buy_ts::DATE <= order_date
        GROUP BY ALL)
    SELECT *, cum_revenue / cum_orders AS order_value,
        cum_orders / nullif(cum_visitors, 0) AS conversion
    FROM (
        SELECT *, (SELECT coalesce(sum(visitors), 0)::BIGINT FROM daily_visitors v
            WHERE v.ab_group = so_far.ab_group AND day <= order_date) AS cum_visitors
        FROM so_far)"""


def _arm_metric_columns_sql(arm: str) -> str:
    metric_types = {"orders": "BIGINT", "revenue": "DOUBLE", "visitors": "BIGINT"}
    daily_exprs = {
        m: f"coalesce(sum({m}) FILTER (ab_group = '{arm.upper()}'), 0)"
        for m in metric_types
    }
    return ", ".join(
        [f"{daily_exprs[m]}::{metric_types[m]} AS {m}_{arm}" for m in metric_types]
        + [
            f"sum({daily_exprs[m]}) OVER (ORDER BY day)::{metric_types[m]} AS cum_{m}_{arm}"
            for m in metric_types
        ]
    )


DAILY_TEST_COMPARISON = f"""
    WITH {_ORDERS_CTE}, {_DAILY_VISITORS_CTE},
    ledger AS (
        SELECT day AS test_date, {_arm_metric_columns_sql("a")}, {_arm_metric_columns_sql("b")}
        FROM (SELECT ab_group, buy_ts::DATE AS day, 1 AS orders, revenue FROM sold
            UNION ALL BY NAME SELECT * FROM daily_visitors)
        WHERE ab_group IN ('A', 'B') GROUP BY day)
    SELECT *,
        cum_revenue_b / nullif(cum_orders_b, 0)
            / nullif(cum_revenue_a / nullif(cum_orders_a, 0), 0) - 1 AS order_value_lift,
        cum_orders_b / nullif(cum_visitors_b, 0)
            / nullif(cum_orders_a / nullif(cum_visitors_a, 0), 0) - 1 AS conversion_lift
    FROM ledger"""

OUTLIER_BUYERS = """
    WITH sold AS (SELECT DISTINCT * FROM purchases WHERE ab_group IS NOT NULL),
    buyers AS (SELECT uid, count(*) AS n, max(revenue) AS top FROM sold GROUP BY uid, ab_group),
    extremes AS (
        SELECT uid, max(n) AS max_orders, max(top) AS max_revenue,
            (SELECT quantile_cont(n, 0.99) FROM buyers) AS order_limit,
            (SELECT quantile_cont(revenue, 0.99) FROM sold) AS revenue_limit
        FROM buyers GROUP BY uid)
    SELECT uid, max_orders, max_revenue,
        CASE WHEN max_revenue <= revenue_limit THEN 'orders'
            WHEN max_orders <= order_limit THEN 'revenue' ELSE 'both' END AS reason,
        order_limit, revenue_limit
    FROM extremes WHERE max_orders > order_limit OR max_revenue > revenue_limit"""

RANK_SUM_RESULTS = f"""
    WITH sold AS (SELECT DISTINCT * FROM purchases WHERE ab_group IN ('A', 'B')), {_DAILY_VISITORS_CTE},
    buyers AS (SELECT uid, ab_group, count(*) AS n, max(revenue) AS top FROM sold GROUP BY ALL),
    zeros AS (
        SELECT ab_group,
            sum(visitors) - (SELECT count(*) FROM buyers WHERE ab_group = v.ab_group) AS n
        FROM daily_visitors v WHERE ab_group IN ('A', 'B') GROUP BY ab_group),
    observations AS (
        SELECT 'conversion' AS metric, ab_group, uid, n::DOUBLE AS x FROM buyers
        UNION ALL SELECT 'conversion', ab_group, NULL, 0 * unnest(range(n::BIGINT)) FROM zeros
        UNION ALL SELECT 'order_value', ab_group, uid, revenue FROM sold),
    cases AS (
        FROM (VALUES ('conversion'), ('order_value')) m(metric),
            (VALUES ('raw'), ('filtered')) v(variant)),
    kept AS (
        SELECT * FROM observations JOIN cases USING (metric)
        WHERE variant = 'raw' OR uid IS NULL
            OR uid NOT IN (SELECT uid FROM buyers WHERE n > 3 OR top > 30000))
    SELECT metric, variant, n_1 AS n_a, n_2 AS n_b, mean_1 AS mean_a, mean_2 AS mean_b,
        mean_2 / nullif(mean_1, 0) - 1 AS lift, u_1 AS u_a, p_value, rejected
    FROM ({rank_sum_tests_sql("FROM cases NATURAL LEFT JOIN kept", "metric, variant")})"""

FESTIVAL_DEMAND = f"""
    WITH festivals(name, day) AS (VALUES
        ('Lantern Days', DATE '2017-07-29'), ('Frost Fair', DATE '2017-11-25'),
        ('Bell Night', DATE '2017-12-30'), ('Ash Parade', DATE '2017-12-31'),
        ('Thaw Songs', DATE '2018-03-12'), ('Kite Meet', DATE '2018-05-19')),
    weeks AS (
        SELECT week_start, weekofyear(week_start)::INT AS week_no, tickets,
            (SELECT arg_min(name, day) FROM festivals WHERE day - week_start BETWEEN 0 AND 6)
                AS festival
        FROM (SELECT date_trunc('week', buy_ts)::DATE AS week_start,
            count(DISTINCT order_id) AS tickets FROM purchases GROUP BY ALL)),
    sides AS (
        SELECT if(festival IS NULL, -1, 1) AS sign, count(*) AS n, avg(tickets) AS mean,
            var_pop(tickets) * count(*) AS squares
        FROM weeks GROUP BY 1),
    test AS (
        SELECT sum(n) - 2 AS freedom,
            CASE WHEN count(*) = 2 AND sum(squares) > 0
                THEN sum(sign * mean) / sqrt(sum(squares) / freedom * sum(1 / n)) END AS t_stat
        FROM sides)
    SELECT weeks.*, t_stat, {significance_columns_sql("p", "0.01")}
    FROM weeks, (SELECT t_stat, {student_p_value_sql("t_stat", "freedom")} AS p FROM test)"""
