"""DuckDB SQL equivalents of the real estate reports."""

from tallyloom.plans.realty.features import SETTLEMENT_TYPES
from tallyloom.plans.sql import box_stats_sql

_NORMALIZED_NAME_EXPR = "replace(locality_name, 'ё', 'е')"
_STRIP_SETTLEMENT_TYPE_CASES = " ".join(
    f"WHEN contains({_NORMALIZED_NAME_EXPR}, '{settlement_type}') THEN replace({_NORMALIZED_NAME_EXPR}, '{settlement_type} ', '')"
    for settlement_type in SETTLEMENT_TYPES
)

_TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"

_FLATS_CTE = f"""
    flats AS (
        SELECT * REPLACE (if(studio, 1, rooms) AS rooms),
            CASE WHEN regexp_full_match(first_day_exposition, '{_TIME_PATTERN}')
                AND first_day_exposition >= '0001'
                THEN try_strptime(first_day_exposition, '%Y-%m-%dT%H:%M:%S')::DATE END AS posted,
            round_even(last_price / nullif(total_area, 0), 0)::BIGINT AS price_m2,
            CASE floor_no WHEN 1 THEN 'first' WHEN floors_total THEN 'last' ELSE 'other' END
                AS floor_class,
            locality_name = 'Ладоморск' AND city_centers_nearest <= 10500 AS central,
            CASE WHEN locality_name IS NULL THEN 'Неизвестно' {_STRIP_SETTLEMENT_TYPE_CASES}
                ELSE {_NORMALIZED_NAME_EXPR} END AS clean_name
        FROM listings)"""

_KEY_MEASURES = """
    SELECT last_price,
        unnest(['total_area', 'last_price', 'ceiling_height', 'days_exposition',
            'city_centers_nearest']) AS column_name,
        unnest([total_area, last_price, ceiling_height, days_exposition, city_centers_nearest])
            AS value
    FROM listings"""

PREPARED_LISTINGS = f"""
    WITH {_FLATS_CTE}
    SELECT listing_id, posted, dayname(posted) AS post_weekday, monthname(posted) AS post_month,
        year(posted)::INT AS post_year, rooms, coalesce(balcony, 0) AS balcony,
        is_apartment IS NOT DISTINCT FROM 'True' AS is_apartment, price_m2,
        round_even(living_area / nullif(total_area, 0) * 100 * 1000, 0) / 1000 AS living_pct,
        round_even(kitchen_area / nullif(total_area, 0) * 100 * 1000, 0) / 1000 AS kitchen_pct,
        floor_class
    FROM flats"""

NUMERIC_SUMMARY = """
    WITH numbers AS (
        SELECT COLUMNS(* EXCLUDE (listing_id, first_day_exposition, locality_name, address,
            is_apartment, studio, open_plan))::DOUBLE
        FROM listings)
    SELECT column_name, count(value) AS n, sum(value) AS total, avg(value) AS mean,
        stddev_samp(value) AS deviation, min(value) AS lowest, quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3, max(value) AS highest
    FROM (SELECT column_name FROM (DESCRIBE listings) WHERE column_type IN ('INTEGER', 'DOUBLE'))
    LEFT JOIN (FROM numbers UNPIVOT (value FOR column_name IN (COLUMNS(*)))) USING (column_name)
    GROUP BY ALL"""


def _equal_width_bins_sql(values_sql: str, group_cols: str, agg_exprs: str) -> str:
    return f"""
    WITH observed AS (SELECT * FROM ({values_sql}) WHERE value IS NOT NULL),
    ranges AS (
        SELECT {group_cols}, min(value) AS low, max(value) AS high, (high - low) / 10 AS width
        FROM observed GROUP BY {group_cols}),
    counts AS (
        SELECT {group_cols}, len([i FOR i IN range(1, 10) IF low + i * width < value])::INT AS bin_no,
            count(*) AS filled, {agg_exprs}
        FROM observed JOIN ranges USING ({group_cols}) GROUP BY ALL)
    SELECT * EXCLUDE (low, high, width, filled), low + bin_no * width AS lo,
        if(bin_no = 9, high, low + (bin_no + 1) * width) AS hi, coalesce(filled, 0) AS n
    FROM (SELECT *, unnest(range(10))::INT AS bin_no FROM ranges)
    LEFT JOIN counts USING ({group_cols}, bin_no)"""


EQUAL_WIDTH_BINS = _equal_width_bins_sql(
    _KEY_MEASURES, "column_name", "avg(last_price) AS mean_price"
)

BOX_STATISTICS = box_stats_sql(_KEY_MEASURES, "column_name")


def _percentile_rank_sql(column: str) -> str:
    return f"""
        CASE WHEN {column} IS NOT NULL THEN
            (rank() OVER (ORDER BY {column} NULLS LAST)
                + (count(*) OVER (PARTITION BY {column}) - 1) / 2) / count({column}) OVER () END"""


_ZONES_EXPR = "unnest(if(central, ['all', 'centre'], ['all'])) AS zone_name"

_TRIMMED_CTES = f"""
    {_FLATS_CTE},
    ranked AS (
        SELECT *, {_percentile_rank_sql("ceiling_height")} AS ceiling_rank, {_percentile_rank_sql("days_exposition")} AS days_rank
        FROM (SELECT * FROM flats QUALIFY {_percentile_rank_sql("total_area")} < 0.975)),
    kept AS (
        SELECT *, {_ZONES_EXPR} FROM ranked
        WHERE ceiling_rank > 0.01 AND ceiling_rank < 0.99 AND days_rank > 0.1 AND days_rank < 0.975
            AND floors_total > 0 AND last_price IS NOT NULL)"""

_PRICE_CURVE_SAMPLES = """
    SELECT 'usual_area' AS sample_name, unnest(['total_area', 'last_price']) AS column_name,
        unnest([total_area, last_price]) AS value, last_price, price_m2 FROM ranked
    UNION ALL
    SELECT 'trimmed', 'city_centers_nearest', city_centers_nearest, last_price, price_m2
    FROM kept WHERE zone_name = 'all'
    UNION ALL
    SELECT 'centre', unnest(['total_area', 'last_price', 'floor_no']),
        unnest([total_area, last_price, floor_no]), last_price, price_m2
    FROM kept WHERE zone_name = 'centre'"""

_MEAN_PRICE_AGGS = "avg(last_price) AS mean_price, avg(price_m2) AS mean_price_m2"

PRICE_CURVES = f"""
    WITH {_TRIMMED_CTES}
    SELECT * RENAME (n AS n_listings)
    FROM ({_equal_width_bins_sql(_PRICE_CURVE_SAMPLES, "sample_name, column_name", _MEAN_PRICE_AGGS)})"""

MEAN_PRICE_BY_FACTOR = f"""
    WITH {_TRIMMED_CTES}
    SELECT zone_name, factor, factor_level, count(*) AS n_listings, avg(last_price) AS mean_price
    FROM (
        SELECT *, unnest(['rooms', 'floor', 'weekday', 'month', 'year']) AS factor,
            unnest([rooms::VARCHAR, floor_class, (isodow(posted) - 1)::VARCHAR,
                month(posted)::VARCHAR, year(posted)::VARCHAR]) AS factor_level
        FROM kept)
    WHERE factor_level IS NOT NULL GROUP BY ALL"""

PRICE_CORRELATIONS = f"""
    WITH {_FLATS_CTE}
    SELECT zone_name, factor, regr_count(last_price, value)::BIGINT AS n,
        nullif(corr(last_price, value), 'NaN'::DOUBLE) AS correlation
    FROM (
        SELECT *,
            unnest(['total_area', 'rooms', 'ceiling_height', 'city_centers_nearest']) AS factor,
            unnest([total_area, rooms, ceiling_height, city_centers_nearest]) AS value
        FROM (SELECT *, {_ZONES_EXPR} FROM flats))
    GROUP BY ALL"""

PRICE_BY_DISTANCE = f"""
    WITH {_FLATS_CTE}
    SELECT round_even(city_centers_nearest / 1000, 0)::BIGINT AS km, count(*) AS n_listings,
        avg(last_price) AS mean_price, avg(price_m2) AS mean_price_m2, km < 11 AS is_centre
    FROM flats
    WHERE locality_name = 'Ладоморск' AND city_centers_nearest IS NOT NULL AND price_m2 IS NOT NULL
    GROUP BY km"""

CORRELATION_OF_MEANS = f"""
    WITH {_FLATS_CTE},
    names AS (SELECT unnest(['total_area', 'ceiling_height', 'last_price']) AS name),
    means AS (
        SELECT rooms, name, avg(value) AS mean
        FROM (SELECT rooms, total_area, ceiling_height, last_price FROM flats WHERE central)
        UNPIVOT (value FOR name IN (total_area, ceiling_height, last_price))
        GROUP BY ALL),
    cells AS (
        SELECT a.name AS column_a, b.name AS column_b, count(*) AS n,
            nullif(corr(a.mean, b.mean), 'NaN'::DOUBLE) AS correlation
        FROM means a JOIN means b USING (rooms) GROUP BY ALL)
    SELECT column_a, column_b, coalesce(n, 0) AS n_groups, correlation
    FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a, names b)
    LEFT JOIN cells USING (column_a, column_b)"""

LOCALITY_NAMES = f"""
    WITH {_FLATS_CTE}
    SELECT DISTINCT locality_name, clean_name,
        count(*) OVER (PARTITION BY locality_name) AS n_listings,
        median(city_centers_nearest) OVER (PARTITION BY clean_name) AS median_distance
    FROM flats"""

LOCALITY_PRICES = f"""
    WITH {_FLATS_CTE}
    SELECT *, row_number() OVER (ORDER BY n_listings DESC, clean_name)::INT AS busy_place,
        row_number() OVER (ORDER BY mean_price_m2 DESC, clean_name)::INT AS price_place
    FROM (SELECT clean_name, count(*) AS n_listings, sum(price_m2) / count(*) AS mean_price_m2
        FROM flats WHERE price_m2 IS NOT NULL GROUP BY clean_name)"""

STREET_DENSITY = """
    WITH addressed AS (
        SELECT locality_name, total_area,
            [trim(lower(piece), ' ') FOR piece IN string_split(address, ',')
                IF list_has_any(string_split(lower(piece), ' '),
                    ['улица', 'проспект', 'переулок', 'шоссе', 'бульвар', 'набережная'])][1]
                AS street
        FROM listings WHERE locality_name IS NOT NULL),
    streets AS (
        SELECT locality_name, street, count(*) AS n_listings,
            quantile_cont(total_area, 0.25) AS area_q1, median(total_area) AS area_median,
            quantile_cont(total_area, 0.75) AS area_q3,
            row_number() OVER (ORDER BY count(*) DESC, locality_name, street) AS place
        FROM addressed WHERE street IS NOT NULL GROUP BY locality_name, street)
    SELECT * EXCLUDE (place), if(place <= 10, place, NULL)::INT AS top_place,
        n_listings = 1 AS is_single
    FROM streets"""
