"""DuckDB SQL equivalents of the app reports."""

from tallyloom.plans.sql import (
    box_stats_sql,
    normal_p_value_sql,
    rounded_percent_sql,
    pooled_z_sql,
    rank_sum_tests_sql,
    significance_columns_sql,
)

CANONICAL_EVENTS = """
    SELECT user_id, event_time::DATE AS event_date,
        CASE WHEN event_name = 'show_contacts' THEN 'contacts_show'
            WHEN contains(event_name, 'search') THEN 'search' ELSE event_name END AS event_name
    FROM (SELECT DISTINCT * FROM app_events)"""

_CANONICAL_EVENTS_CTE = f"named AS ({CANONICAL_EVENTS})"
_FUNNEL_STEPS = "(VALUES ('login'), ('product_page'), ('product_cart'), ('purchase')) steps(event_name)"

_FONT_ARMS_CTE = """
    arms AS (
        SELECT ab_group AS arm, user_id FROM ab_participants
        WHERE ab_test = 'fonts' AND ab_group IN ('246', '247', '248')
        UNION
        SELECT 'pooled', user_id FROM ab_participants
        WHERE ab_test = 'fonts' AND ab_group IN ('246', '247'))"""

_RECOMMENDER_ONLY_USERS = """
    SELECT user_id, min(ab_group) AS arm, count(DISTINCT ab_group) AS n_arms
    FROM ab_participants GROUP BY ALL HAVING bool_and(ab_test = 'recommender')"""

WEEKLY_RETENTION = """
    WITH weeks AS (
        SELECT user_id, date_trunc('week', event_time)::DATE AS week,
            min(week) OVER (PARTITION BY user_id) AS cohort
        FROM app_events)
    SELECT *, first(n_active) OVER (PARTITION BY cohort ORDER BY age) AS cohort_size,
        n_active / cohort_size AS retention
    FROM (SELECT cohort, ((week - cohort) // 7)::INT AS age, count(DISTINCT user_id) AS n_active
        FROM weeks GROUP BY ALL)"""

ACTIVE_USERS = f"""
    WITH {_CANONICAL_EVENTS_CTE},
    periods AS (
        SELECT grain, date_trunc(grain, event_date)::DATE AS period_start,
            count(DISTINCT user_id) AS n_users, count(*) AS n_events,
            count(*) / count(DISTINCT user_id) AS events_per_user
        FROM named, (VALUES ('day'), ('week'), ('month')) grains(grain) GROUP BY 1, 2)
    SELECT *, avg(n_users) OVER w AS mean_users,
        avg(events_per_user) OVER w AS mean_events_per_user
    FROM periods WINDOW w AS (PARTITION BY grain)"""

MOST_ACTIVE_USERS = f"""
    WITH {_CANONICAL_EVENTS_CTE}
    SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS place, user_id,
        count(*) AS n_events, count(DISTINCT event_date) AS n_days
    FROM named GROUP BY user_id QUALIFY place <= 10"""

LOG_COMPLETENESS = f"""
    WITH {_CANONICAL_EVENTS_CTE},
    sized AS (SELECT event_date, count(*) OVER (PARTITION BY event_date) AS n FROM named),
    days AS (
        SELECT event_date, coalesce(n, 0) AS n_events,
            (SELECT median(n) FROM sized) AS median_events,
            coalesce(n, 0) < (SELECT median(n) FROM sized) / 2 AS is_sparse
        FROM (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
            AS event_date FROM named)
        LEFT JOIN (SELECT DISTINCT * FROM sized) USING (event_date))
    SELECT *, min(event_date) FILTER (NOT is_sparse) OVER () AS complete_from,
        event_date >= complete_from AS is_complete
    FROM days"""

_DAILY_COUNTS = (
    "SELECT event_name AS label, count(*) AS value FROM shown GROUP BY 1, event_date"
)

OVERVIEW_PANELS = f"""
    WITH {_CANONICAL_EVENTS_CTE},
    shown AS (
        SELECT * FROM named JOIN app_users USING (user_id)
        WHERE event_date BETWEEN '2020-12-07' AND '2020-12-27'
            AND install_source IN ('search_ads', 'social', 'referral') AND event_name
            IN ('search', 'advert_open', 'tips_click', 'contacts_show', 'contacts_call'))
    SELECT * FROM (
        SELECT ['event', 'source', 'total'][grouping(event_name, install_source)] AS panel,
            coalesce(event_name, install_source) AS label, count(*) AS n_events,
            count(DISTINCT user_id) AS n_users,
            count(*) / (SELECT nullif(count(*), 0) FROM shown) AS share
        FROM shown GROUP BY GROUPING SETS (event_name, install_source, ()))
    LEFT JOIN (SELECT 'event' AS panel, * RENAME (n AS n_days)
        FROM ({box_stats_sql(_DAILY_COUNTS, "label")})) USING (panel, label)"""

COMPLETE_PERIOD_IMPACT = f"""
    WITH {_CANONICAL_EVENTS_CTE}
    SELECT count(*) AS n_events, count(*) FILTER (event_date >= '2020-12-07') AS kept_events,
        100 * kept_events / nullif(n_events, 0) AS pct_events, count(DISTINCT user_id) AS n_users,
        count(DISTINCT user_id) FILTER (event_date >= '2020-12-07') AS kept_users,
        100 * kept_users / nullif(n_users, 0) AS pct_users
    FROM named"""

_DAILY_COUNTS = (
    "SELECT event_name, event_date, count(*) AS value FROM named GROUP BY ALL"
)

DAILY_EVENT_SPREAD = f"""
    WITH {_CANONICAL_EVENTS_CTE}
    SELECT * RENAME (n AS n_days) FROM ({box_stats_sql(_DAILY_COUNTS, "event_name")})"""


def _event_reach_sql(events_table: str) -> str:
    return f"""
    SELECT event_name, n_events, n_users, {rounded_percent_sql("n_users", "everyone")} AS pct
    FROM (SELECT event_name, count(*) AS n_events, count(DISTINCT user_id) AS n_users
        FROM {events_table} GROUP BY ALL),
    (SELECT count(DISTINCT user_id) AS everyone FROM {events_table})"""


EVENT_REACH = f"WITH {_CANONICAL_EVENTS_CTE} {_event_reach_sql('named')}"

EXCLUSION_FUNNEL = f"""
    WITH {_CANONICAL_EVENTS_CTE},
    audience_events AS (
        SELECT * FROM named WHERE user_id IN (
            SELECT user_id FROM named WHERE event_name = 'tips_show'
            EXCEPT SELECT user_id FROM named WHERE event_name = 'tips_click'))
    {_event_reach_sql("audience_events")}"""

CONTACT_FUNNELS = f"""
    WITH {_CANONICAL_EVENTS_CTE},
    audiences AS (
        SELECT DISTINCT event_name AS anchor, user_id FROM named
        WHERE event_name IN ('search', 'tips_show', 'map', 'favorites_add')),
    counts AS (
        SELECT anchor, event_name, count(*) AS n_events, count(DISTINCT user_id) AS n_users
        FROM named JOIN audiences USING (user_id)
        WHERE event_name IN (anchor, 'contacts_show', 'contacts_call')
            OR (anchor, event_name) IN (('search', 'advert_open'), ('tips_show', 'tips_click'))
        GROUP BY ALL)
    SELECT anchor, event_name,
        row_number() OVER (
            PARTITION BY anchor ORDER BY n_users DESC, event_name <> anchor, event_name)::INT
            AS step_no,
        n_events, n_users, {rounded_percent_sql("n_users", "audience")} AS pct
    FROM counts
    JOIN (SELECT anchor, count(*) AS audience FROM audiences GROUP BY ALL) USING (anchor)"""


def _proportion_test_sql(counts_table: str, *sample_cols: str) -> str:
    return f"""
    SELECT * EXCLUDE (p), {significance_columns_sql("p", "0.05")}
    FROM (SELECT *, {normal_p_value_sql("z")} AS p
        FROM (SELECT *, {pooled_z_sql(*sample_cols)} AS z FROM {counts_table}))"""


SEGMENT_CONVERSION_TESTS = f"""
    WITH users AS (
        SELECT list(event_name) AS names,
            bool_or(event_name IN ('contacts_show', 'show_contacts')) AS converted
        FROM app_events GROUP BY user_id),
    sides AS (
        SELECT 'tips_click' AS segment_event, 'tips_click' IN names AS did, converted
        FROM users WHERE 'tips_show' IN names
        UNION ALL SELECT 'favorites_add', 'favorites_add' IN names, converted FROM users),
    counts AS (
        SELECT segment_event, count(*) FILTER (did) AS n_did,
            count(*) FILTER (did AND converted) AS converted_did,
            count(*) FILTER (NOT did) AS n_not,
            count(*) FILTER (NOT did AND converted) AS converted_not
        FROM (VALUES ('tips_click'), ('favorites_add')) segments(segment_event)
        LEFT JOIN sides USING (segment_event) GROUP BY ALL)
    {_proportion_test_sql("counts", "converted_did", "n_did", "converted_not", "n_not")}"""

FUNNEL_BY_ARM = f"""
    WITH {_FONT_ARMS_CTE},
    counts AS (
        SELECT arm, event_name, count(DISTINCT user_id) AS n_users
        FROM app_events JOIN {_FUNNEL_STEPS} USING (event_name)
        JOIN (FROM arms UNION SELECT 'all', user_id FROM app_events) USING (user_id)
        GROUP BY ALL),
    ordered AS (
        SELECT *, row_number() OVER w::INT AS step_no,
            lag(n_users, 1, n_users) OVER w AS previous, first(n_users) OVER w AS top
        FROM counts WINDOW w AS (PARTITION BY arm ORDER BY n_users DESC, event_name))
    SELECT arm, event_name, step_no, n_users,
        {rounded_percent_sql("n_users", "previous")} AS pct_previous,
        {rounded_percent_sql("n_users", "top")} AS pct_first
    FROM ordered"""


def _arm_counts_sql(arm_no: int) -> str:
    user_count_sql = (
        f"SELECT count(DISTINCT user_id) FROM seen WHERE arm = arm_{arm_no}"
    )
    return f"""
        ({user_count_sql} AND step = event_name) AS successes_{arm_no},
        ({user_count_sql} AND 'login' IN (step, event_name)) AS trials_{arm_no}"""


FONT_TEST_RESULTS = f"""
    WITH {_FONT_ARMS_CTE},
    seen AS (
        SELECT DISTINCT arm, user_id, event_name AS step
        FROM app_events JOIN arms USING (user_id) WHERE event_time >= '2020-12-07'),
    counts AS (
        SELECT arm_1, arm_2, event_name, {_arm_counts_sql(1)}, {_arm_counts_sql(2)}
        FROM (VALUES ('246', '247'), ('246', '248'), ('247', '248'), ('pooled', '248'))
            pairs(arm_1, arm_2), {_FUNNEL_STEPS})
    {_proportion_test_sql("counts", "successes_1", "trials_1", "successes_2", "trials_2")}"""

RECOMMENDER_TEST_RESULTS = f"""
    WITH seen AS (
        SELECT DISTINCT arm, user_id, event_name
        FROM ({_RECOMMENDER_ONLY_USERS}) JOIN app_users USING (user_id)
        JOIN app_events USING (user_id)
        WHERE n_arms = 1 AND first_date <= '2020-12-21'),
    counts AS (
        SELECT *, max(users_a) FILTER (event_name = 'login') OVER () AS logins_a,
            max(users_b) FILTER (event_name = 'login') OVER () AS logins_b,
            users_a / nullif(logins_a, 0) AS rate_a, users_b / nullif(logins_b, 0) AS rate_b
        FROM (SELECT event_name, count(*) FILTER (arm = 'A') AS users_a,
            count(*) FILTER (arm = 'B') AS users_b
            FROM {_FUNNEL_STEPS} LEFT JOIN seen USING (event_name) GROUP BY ALL))
    SELECT * EXCLUDE (logins_a, logins_b)
    FROM ({_proportion_test_sql("counts", "users_a", "logins_a", "users_b", "logins_b")})"""

_PAIRED_SAMPLES = """
    SELECT ab_test, group_1, group_2, if(arm = group_1, 'A', 'B') AS ab_group, x
    FROM members JOIN pairs USING (ab_test) WHERE n_arms = 1 AND arm IN (group_1, group_2)"""

EVENTS_PER_USER_TEST = f"""
    WITH {_CANONICAL_EVENTS_CTE},
    members AS (
        SELECT ab_test, min(ab_group) AS arm, count(DISTINCT ab_group) AS n_arms,
            (SELECT count(*) FROM named WHERE named.user_id = p.user_id) AS x
        FROM ab_participants p GROUP BY ab_test, user_id),
    arms AS (SELECT DISTINCT ab_test, ab_group FROM ab_participants),
    pairs AS (
        SELECT ab_test, a.ab_group AS group_1, b.ab_group AS group_2,
            (SELECT count(*) FROM members m WHERE m.ab_test = a.ab_test AND n_arms > 1)
                AS n_in_several_arms
        FROM arms a JOIN arms b USING (ab_test) WHERE group_1 < group_2)
    SELECT * REPLACE (
        coalesce(n_1, 0) AS n_1, coalesce(n_2, 0) AS n_2, coalesce(rejected, false) AS rejected)
    FROM pairs LEFT JOIN ({rank_sum_tests_sql(_PAIRED_SAMPLES, "ab_test, group_1, group_2")})
        USING (ab_test, group_1, group_2)"""

DAILY_EVENT_CROSSTAB = f"""
    WITH {_CANONICAL_EVENTS_CTE}
    SELECT ab_test, ab_group, event_date, count(*) FILTER (event_name = 'login') AS login,
        count(*) FILTER (event_name = 'product_page') AS product_page,
        count(*) FILTER (event_name = 'product_cart') AS product_cart,
        count(*) FILTER (event_name = 'purchase') AS purchase,
        count(*) - login - product_page - product_cart - purchase AS other_events
    FROM named JOIN (SELECT DISTINCT * FROM ab_participants) USING (user_id) GROUP BY 1, 2, 3"""

ARM_OVERLAP = """
    WITH arms AS (
        SELECT ab_test, ab_group, list(DISTINCT user_id) AS members, len(members) AS users,
            users / sum(users) OVER (PARTITION BY ab_test) AS share
        FROM ab_participants GROUP BY ab_test, ab_group)
    SELECT a.ab_test AS test_1, a.ab_group AS group_1, b.ab_test AS test_2, b.ab_group AS group_2,
        a.users AS users_1, b.users AS users_2, a.share AS share_1, b.share AS share_2,
        len(list_intersect(a.members, b.members)) AS shared_users
    FROM arms a JOIN arms b ON (a.ab_test, a.ab_group) < (b.ab_test, b.ab_group)"""

AUDIENCE_COVERAGE = f"""
    SELECT *, {rounded_percent_sql("participants", "new_users")} AS pct
    FROM (
        SELECT region, count(*) AS new_users,
            count(*) FILTER (user_id IN (SELECT user_id FROM ({_RECOMMENDER_ONLY_USERS}))
                AND user_id IN (SELECT user_id FROM app_events)) AS participants
        FROM app_users WHERE first_date <= '2020-12-21' AND region IS NOT NULL GROUP BY region)"""

CAMPAIGN_OVERLAP = """
    WITH campaigns(campaign, start_dt, finish_dt) AS (VALUES
        ('Leaf Sale', DATE '2020-11-01', DATE '2020-11-20'),
        ('Early Bird', DATE '2020-11-25', DATE '2020-11-30'),
        ('Flash Day', DATE '2020-12-12', DATE '2020-12-12'),
        ('Snow Week', DATE '2020-12-24', DATE '2021-01-02'),
        ('Gift Draw', DATE '2020-12-29', DATE '2021-01-08'),
        ('Fresh Start', DATE '2021-01-04', DATE '2021-01-15')),
    periods AS (
        SELECT ab_test, min(event_time)::DATE AS test_start, max(event_time)::DATE AS test_end
        FROM ab_participants JOIN app_events USING (user_id) GROUP BY ALL)
    SELECT ab_test, campaign, test_start, test_end, start_dt, finish_dt
    FROM periods JOIN campaigns ON start_dt < test_end AND finish_dt > test_start"""

DASHBOARD_ACTIVITY = f"""
    WITH {_CANONICAL_EVENTS_CTE}
    SELECT 'event' AS dimension, event_date, event_name AS label, count(*) AS n_events,
        count(DISTINCT user_id) AS n_users
    FROM named GROUP BY ALL
    UNION ALL
    SELECT 'source', event_date, install_source, count(*), count(DISTINCT user_id)
    FROM named JOIN app_users USING (user_id) WHERE install_source IS NOT NULL GROUP BY ALL"""
