"""DuckDB SQL equivalents of the wholesale trade reports."""

from tallyloom.plans.sql import box_stats_sql, t_tests_sql

BOOK_REVIEW_STATS = """
    WITH ratings AS (SELECT * FROM lineitem WHERE l_linestatus = 'F' AND l_partkey IS NOT NULL),
    reviews AS (
        SELECT l_partkey, count(*) AS n
        FROM (SELECT * FROM lineitem WHERE l_returnflag = 'R')
        SEMI JOIN ratings USING (l_partkey, l_suppkey) GROUP BY ALL)
    SELECT l_partkey AS book_id, count(*) AS n_ratings,
        avg(l_quantity) FILTER (isfinite(l_quantity)) AS mean_rating,
        coalesce(max(n), 0) AS n_reviews
    FROM ratings LEFT JOIN reviews USING (l_partkey) GROUP BY ALL"""

TOP_PUBLISHERS = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, c_name NULLS LAST)::INT AS place,
        c_name AS publisher, count(*) AS n_books,
        (SELECT count(*) FROM orders WHERE o_orderdate::DATE > '2000-01-01') AS recent_books
    FROM orders LEFT JOIN customer ON c_custkey = o_custkey
    WHERE o_orderkey IN (
        SELECT l_orderkey FROM lineitem WHERE isfinite(l_quantity)
        GROUP BY ALL HAVING sum(l_quantity) > 50)
    GROUP BY c_name QUALIFY place <= 5"""

TOP_RATED_AUTHOR = """
    SELECT n_name AS author, avg(rating) AS mean_rating, count(*) AS n_books
    FROM (
        SELECT n_name, avg(l_quantity) AS rating
        FROM lineitem JOIN orders ON o_orderkey = l_orderkey
        JOIN customer ON c_custkey = o_custkey JOIN nation ON n_nationkey = c_nationkey
        WHERE isfinite(l_quantity) GROUP BY c_custkey, n_name HAVING count(*) >= 50)
    GROUP BY ALL ORDER BY mean_rating DESC, author LIMIT 1"""

POWER_USER_REVIEWS = """
    SELECT count(*) AS n_power_users, count(*) FILTER (reviews > 0) AS n_reviewers,
        avg(reviews) FILTER (reviews > 0) AS mean_reviews
    FROM (
        SELECT count(*) FILTER (l_returnflag = 'R') AS reviews
        FROM lineitem JOIN orders ON o_orderkey = l_orderkey WHERE o_custkey IS NOT NULL
        GROUP BY o_custkey HAVING count(l_quantity) > 50)"""

DEPARTURES_BY_MODEL = """
    SELECT month_start,
        CASE grouping(family, model) WHEN 0 THEN 'model' WHEN 1 THEN 'family' ELSE 'total' END
            AS row_kind,
        family, model, count(*) AS departures
    FROM (
        SELECT date_trunc('month', l_shipdate)::DATE AS month_start, p_brand AS model,
            CASE WHEN contains(model, '#1') THEN 'one' WHEN contains(model, '#2') THEN 'two'
                ELSE 'other' END AS family
        FROM lineitem JOIN part ON p_partkey = l_partkey
        WHERE l_shipdate IS NOT NULL AND p_brand IS NOT NULL)
    GROUP BY month_start, ROLLUP (family, model)"""

MEAN_DAILY_ARRIVALS = """
    SELECT *, arrivals / n_days AS mean_arrivals,
        row_number() OVER (PARTITION BY month_start ORDER BY arrivals / n_days DESC, city)::INT
            AS place,
        place <= 10 AS top_ten
    FROM (
        SELECT date_trunc('month', l_shipdate)::DATE AS month_start, n_name AS city,
            count(*) AS arrivals, count(DISTINCT l_shipdate::DATE) AS n_days
        FROM lineitem JOIN supplier ON s_suppkey = l_suppkey
        JOIN nation ON n_nationkey = s_nationkey WHERE l_shipdate IS NOT NULL GROUP BY ALL)"""

_TOTAL_AMOUNT_EXPR = (
    "coalesce(sum(l_extendedprice) FILTER (isfinite(l_extendedprice)), 0)"
)

CATEGORY_LIFECYCLE = f"""
    SELECT *, min(sales_year) OVER w AS first_year, max(sales_year) OVER w AS last_year,
        last_year - first_year + 1 AS span_years
    FROM (
        SELECT p_brand AS category, year(l_shipdate)::INT AS sales_year,
            count(DISTINCT l_partkey) AS n_titles, {_TOTAL_AMOUNT_EXPR} AS amount
        FROM lineitem JOIN part ON p_partkey = l_partkey
        WHERE p_brand IS NOT NULL AND l_shipdate IS NOT NULL GROUP BY ALL)
    WINDOW w AS (PARTITION BY category)"""

CATEGORY_TRENDS = f"""
    WITH years AS (
        SELECT *, max(sales_year) OVER () - sales_year AS age FROM ({CATEGORY_LIFECYCLE})),
    recent AS (
        SELECT category, sum(amount) AS amount, sum(if(age = 1, amount, 0)) AS previous,
            sum(if(age = 0, amount, 0)) AS latest
        FROM years WHERE age < 3 GROUP BY ALL)
    SELECT category, amount, previous / nullif(sum(previous) OVER (), 0) AS previous_share,
        latest / nullif(sum(latest) OVER (), 0) AS last_share,
        last_share / nullif(previous_share, 0) - 1 AS share_growth,
        ['falling', 'steady', 'rising'][sign(last_share - previous_share) + 2] AS trend
    FROM recent"""

_TITLES_CTE = f"""
    titles AS (
        SELECT p_partkey, p_brand AS category, p_type, p_size, p_retailprice, {_TOTAL_AMOUNT_EXPR} AS amount
        FROM lineitem JOIN part ON p_partkey = l_partkey GROUP BY ALL)"""

CATEGORY_SALES_SPREAD = box_stats_sql(
    f"WITH {_TITLES_CTE} SELECT category, amount AS value FROM titles", "category"
)

SALES_CORRELATIONS = f"""
    WITH {_TITLES_CTE}
    SELECT category, factor, count(value) AS n,
        nullif(corr(amount, value), 'NaN'::DOUBLE) AS correlation
    FROM (SELECT *, unnest(['size', 'list_price']) AS factor,
        unnest([p_size, if(isfinite(p_retailprice), p_retailprice, NULL)]) AS value FROM titles)
    WHERE category IS NOT NULL GROUP BY ALL"""

CATEGORY_SALES_T_TESTS = t_tests_sql(
    f"""
    WITH {_TITLES_CTE}
    SELECT 'brand' AS comparison, category = 'Brand#1' AS is_first, amount AS x
    FROM titles WHERE category IN ('Brand#1', 'Brand#2')
    UNION ALL
    SELECT 'type', p_type = 'ECONOMY', amount FROM titles WHERE p_type IN ('ECONOMY', 'PROMO')""",
    "('brand', 0.05), ('type', 0.05)",
)

_REGIONAL_SALES_CTE = """
    sales AS (
        SELECT dimension, category, region_name, sum(l_extendedprice) AS amount
        FROM (
            SELECT unnest(['brand', 'type']) AS dimension, unnest([p_brand, p_type]) AS category,
                r_name AS region_name, l_extendedprice
            FROM lineitem JOIN part ON p_partkey = l_partkey JOIN supplier ON s_suppkey = l_suppkey
            JOIN nation ON n_nationkey = s_nationkey JOIN region ON r_regionkey = n_regionkey
            WHERE isfinite(l_extendedprice) AND r_name IS NOT NULL)
        WHERE category IS NOT NULL GROUP BY ALL)"""

REGIONAL_PROFILES = f"""
    WITH {_REGIONAL_SALES_CTE},
    leaders AS (
        SELECT dimension, category,
            row_number() OVER (PARTITION BY dimension ORDER BY sum(amount) DESC, category)::INT
                AS place
        FROM sales GROUP BY dimension, category QUALIFY place <= 5),
    cells AS (
        SELECT dimension, category, region_name, place, coalesce(amount, 0) AS amount
        FROM (SELECT leaders.*, r_name AS region_name FROM leaders, region)
        LEFT JOIN sales USING (dimension, category, region_name))
    SELECT *, amount / nullif(sum(amount) OVER w, 0) AS share,
        sum(amount) OVER (w ORDER BY place) / nullif(sum(amount) OVER w, 0) AS cum_share
    FROM cells WINDOW w AS (PARTITION BY dimension, region_name)"""

REGIONAL_LEADERS = f"""
    WITH {_REGIONAL_SALES_CTE}
    SELECT *,
        row_number() OVER (PARTITION BY dimension, region_name ORDER BY amount DESC, category)::INT
            AS place
    FROM sales QUALIFY place <= 5"""

VENUE_MIX = """
    WITH venues AS (
        SELECT p_type AS venue_type, p_size,
            p_brand IS NOT NULL AND p_name IS NOT NULL
                AND count(*) OVER (PARTITION BY p_brand, p_name) > 1 AS in_chain
        FROM part)
    SELECT venue_type, count(*) AS n_venues, count(*) FILTER (in_chain) AS n_chain,
        count(*) / (SELECT nullif(count(*), 0) FROM part) AS share,
        n_chain / nullif(n_venues, 0) AS chain_share, avg(p_size) AS mean_seats
    FROM venues GROUP BY ROLLUP (venue_type)
    HAVING venue_type IS NOT NULL OR grouping(venue_type) = 1"""

CHAIN_PROFILE = """
    SELECT *, if(outlets > median(outlets) OVER (), 'many', 'few') AS outlet_class,
        CASE WHEN mean_seats > median(mean_seats) OVER () THEN 'many'
            WHEN mean_seats IS NOT NULL THEN 'few' END AS seat_class
    FROM (
        SELECT p_brand AS brand, p_name AS chain_name, count(*) AS outlets,
            sum(p_size) / count(p_size) AS mean_seats
        FROM part WHERE p_brand IS NOT NULL AND p_name IS NOT NULL
        GROUP BY 1, 2 HAVING count(*) > 1)"""
