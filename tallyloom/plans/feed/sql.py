"""DuckDB SQL equivalents of the feed reports."""

from tallyloom.plans.sql import rounded_percent_sql

_MINUTES_CTE = """
    minutes AS (
        SELECT *, make_timestamp((round_even(floor(ts / 1000) / 60, 0) * 60e6)::BIGINT) AS dt
        FROM feed_log)"""

_VISITS = """
    SELECT item_topic, source_topic, age_segment, dt, count(event_name) AS n_visits
    FROM minutes
    WHERE item_topic IS NOT NULL AND source_topic IS NOT NULL AND age_segment IS NOT NULL"""

_ENGAGEMENT = """
    SELECT item_topic, age_segment, dt, event_name, count(DISTINCT user_id) AS unique_users
    FROM minutes
    WHERE item_topic IS NOT NULL AND age_segment IS NOT NULL AND event_name IS NOT NULL"""

VISITS_ROLLUP = f"WITH {_MINUTES_CTE} {_VISITS} GROUP BY ALL"

ENGAGEMENT_ROLLUP = f"WITH {_MINUTES_CTE} {_ENGAGEMENT} GROUP BY ALL"

COMBINED_ROLLUPS = f"""
    SELECT 'visits' AS rollup_name, item_topic, source_topic, age_segment, dt,
        NULL::VARCHAR AS event_name, n_visits AS n
    FROM ({VISITS_ROLLUP})
    UNION ALL
    SELECT 'engagement', item_topic, NULL, age_segment, dt, event_name, unique_users
    FROM ({ENGAGEMENT_ROLLUP})"""

REPAIRED_VISITS_ROLLUP = f"""
    WITH {_MINUTES_CTE} {_VISITS}
        AND (dt BETWEEN '2019-09-24 18:00:00' AND '2019-09-27 06:00:00'
            OR loaded_at <= epoch_ms(ts) + INTERVAL 300 SECOND)
    GROUP BY ALL"""

_DASHBOARD_FILTER = """
    dt BETWEEN '2019-09-24' AND '2019-09-29' AND age_segment IN ('18-25', '26-30', '31-35')"""

DASHBOARD_CHARTS = f"""
    WITH {_MINUTES_CTE},
    shown AS (
        {_VISITS} AND {_DASHBOARD_FILTER} AND item_topic IN ('gadgets', 'pets', 'hiphop', 'Рукоделие')
        GROUP BY ALL),
    sources AS (SELECT source_topic, sum(n_visits)::DOUBLE AS amount FROM shown GROUP BY ALL),
    depth AS (
        SELECT event_name, avg(unique_users) AS amount
        FROM ({_ENGAGEMENT} AND {_DASHBOARD_FILTER} GROUP BY ALL) GROUP BY ALL)
    SELECT 'history' AS chart, item_topic AS label, dt, sum(n_visits)::DOUBLE AS amount,
        NULL::DOUBLE AS pct
    FROM shown GROUP BY item_topic, dt
    UNION ALL
    SELECT 'sources', source_topic, NULL, amount, 100 * amount / nullif(sum(amount) OVER (), 0)
    FROM sources
    UNION ALL
    SELECT 'depth', event_name, NULL, amount, {rounded_percent_sql("amount", "highest")}
    FROM (SELECT *, max(amount) OVER () AS highest FROM depth)"""

TOP_TOPICS = """
    WITH distinct_plays AS (
        SELECT DISTINCT ts, user_id, event_name, item_topic, coalesce(source_topic, 'unknown'),
            age_segment
        FROM feed_log WHERE item_topic IS NOT NULL AND age_segment IS NOT NULL),
    timed AS (
        SELECT age_segment, date_trunc('second', epoch_ms(ts)) AS moment,
            if(item_topic IN ('hip', 'hop', 'hip-hop'), 'hiphop', item_topic) AS item_topic
        FROM distinct_plays),
    slotted AS (
        SELECT *, 'all' AS slot FROM timed
        UNION ALL
        SELECT *, 'monday_morning' FROM timed
        WHERE isodow(moment) = 1 AND moment::TIME > '07:00:00' AND moment::TIME < '11:00:00'
        UNION ALL
        SELECT *, 'friday_evening' FROM timed
        WHERE isodow(moment) = 5 AND moment::TIME > '17:00:00' AND moment::TIME < '23:00:00')
    SELECT age_segment, slot,
        row_number() OVER (PARTITION BY age_segment, slot ORDER BY plays DESC, item_topic)::INT
            AS place,
        item_topic, plays
    FROM (SELECT age_segment, slot, item_topic, count(*) AS plays FROM slotted GROUP BY ALL)
    QUALIFY place <= 10"""

TOPIC_SPELLINGS = """
    WITH candidates AS (SELECT unnest(['hip', 'hop', 'hip-hop', 'hip hop', 'hiphop']) AS spelling),
    counts AS (SELECT item_topic AS topic, count(*) AS n FROM feed_log GROUP BY ALL),
    listed AS (
        SELECT coalesce(topic, spelling) AS item_topic, coalesce(n, 0) AS n,
            spelling IS NOT NULL AS is_candidate
        FROM counts FULL JOIN candidates ON topic = spelling)
    SELECT *, (n > 0)::INT AS occurs,
        row_number() OVER (ORDER BY item_topic IS NULL, n DESC, item_topic)::INT AS place
    FROM listed"""

TEXT_COLUMN_SUMMARY = """
    WITH names AS (
        SELECT ['event_name', 'item_topic', 'source_topic', 'age_segment', 'event_date'] AS list),
    cells AS (
        SELECT unnest((SELECT list FROM names)) AS column_name,
            unnest([event_name, item_topic, source_topic, age_segment,
                strftime(epoch_ms(ts), '%Y-%m-%d')]) AS value
        FROM feed_log),
    counts AS (SELECT *, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL)
    SELECT column_name, coalesce(sum(n), 0)::BIGINT AS n, count(value) AS n_distinct,
        first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count,
        min(value) AS lowest, max(value) AS highest
    FROM (SELECT unnest(list) AS column_name FROM names) LEFT JOIN counts USING (column_name)
    GROUP BY ALL"""
