"""DuckDB SQL equivalents of the overview reports."""

from tallyloom.plans.overview.reports import JOIN_SPECS


def _table_profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, ordinal_position AS column_no,
        CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(data_type) END AS data_type,
        n_rows, n_filled, n_rows - n_filled AS n_missing,
        100 * (n_rows - n_filled) / nullif(n_rows, 0) AS pct_missing
    FROM (
        FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM {table})
        UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows)))))
    JOIN information_schema.columns USING (column_name) WHERE columns.table_name = '{table}'"""


def _join_coverage_sql(left_table: str, right_table: str, join_key: str) -> str:
    return f"""
    SELECT '{left_table}' AS left_table, '{right_table}' AS right_table, count(*) AS left_rows,
        count(DISTINCT {join_key}) AS left_keys,
        (SELECT count(DISTINCT {join_key}) FROM {right_table}) AS right_keys,
        count(DISTINCT {join_key}) FILTER (n > 0) AS shared_keys, count(*) - count(n) AS unmatched_rows,
        coalesce(sum(n), 0)::BIGINT AS joined_rows, count(*) = count(*) FILTER (n = 1) AS is_safe
    FROM {left_table} LEFT JOIN (SELECT {join_key}, count(*) AS n FROM {right_table} GROUP BY ALL) USING ({join_key})"""


JOIN_COVERAGE = " UNION ALL ".join(
    _join_coverage_sql(*join_spec) for join_spec in JOIN_SPECS
)

TABLE_PROFILE = " UNION ALL ".join(
    map(_table_profile_sql, ("listings", "borrowers", "gym_members", "usage_records"))
)

ACTIVITY_DISTRIBUTION = """
    SELECT measure, activity, count(*) AS n_users,
        count(*) / sum(count(*)) OVER (PARTITION BY measure) AS share
    FROM (
        SELECT 'events' AS measure, count(*) AS activity
        FROM (SELECT DISTINCT * FROM app_events) GROUP BY user_id
        UNION ALL SELECT 'orders', count(DISTINCT order_id) FROM purchases GROUP BY uid)
    GROUP BY measure, activity"""
