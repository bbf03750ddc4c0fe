"""DuckDB SQL equivalents of the credit reports."""

_WORDS_EXPR = r"regexp_extract_all(replace(lower(purpose), 'ё', 'е'), '\p{L}+')"

_LEMMA_EXPR = """
    CASE WHEN word = 'жилья' THEN 'жилье'
        WHEN word IN ('недвижимости', 'недвижимостью') THEN 'недвижимость'
        WHEN word IN ('собственной', 'собственную') THEN 'собственный'
        WHEN word IN ('автомобиля', 'автомобилем', 'автомобили') THEN 'автомобиль'
        WHEN word IN ('образования', 'образованием') THEN 'образование'
        WHEN word IN ('свадьбы', 'свадьбу') THEN 'свадьба' ELSE word END"""

PURPOSE_CATEGORIES = f"""
    SELECT purpose, lemmas,
        CASE WHEN lemmas LIKE '%жил%'
                OR (lemmas LIKE '%собственный%' AND lemmas LIKE '%недвижимость%') THEN 'housing'
            WHEN lemmas LIKE '%недвижимость%' THEN 'commercial'
            WHEN lemmas LIKE '%автомобиль%' THEN 'car'
            WHEN lemmas LIKE '%образование%' THEN 'education'
            WHEN lemmas LIKE '%свадьба%' THEN 'wedding' END AS category,
        list_position(['housing', 'car', 'education', 'wedding', 'commercial'], category) - 1
            AS category_id,
        n
    FROM (
        SELECT *, coalesce(array_to_string([{_LEMMA_EXPR} FOR word IN {_WORDS_EXPR}], ' '), '') AS lemmas
        FROM (SELECT purpose, count(*) AS n FROM borrowers WHERE purpose IS NOT NULL GROUP BY ALL))
    """

PURPOSE_VOCABULARY = f"""
    SELECT {_LEMMA_EXPR} AS lemma, count(*) AS n, count(DISTINCT word) AS n_forms
    FROM (SELECT unnest({_WORDS_EXPR}) AS word FROM borrowers) GROUP BY 1"""

CLEAN_BORROWERS = """
    WITH aged AS (
        SELECT *, coalesce(nullif(dob_years, 0), CASE WHEN income_type IS NOT NULL
            THEN median(nullif(dob_years, 0)) OVER (PARTITION BY income_type) END) AS age
        FROM borrowers),
    banded AS (
        SELECT *, CASE WHEN age >= 50 THEN 3 WHEN age >= 30 THEN 2 WHEN age > 18 THEN 1 END AS band
        FROM aged),
    paid AS (
        SELECT *, coalesce(nullif(total_income, 0), CASE WHEN band IS NOT NULL
            THEN median(nullif(total_income, 0)) OVER (PARTITION BY band) END) AS pay
        FROM banded)
    SELECT children, trunc(abs(days_employed))::BIGINT AS days_employed, age,
        lower(education) AS education, education_id, lower(family_status) AS family_status,
        family_status_id, if(gender = 'XNA', 'M', gender) AS gender, income_type, debt,
        trunc(pay)::BIGINT AS income, purpose, count(*) AS copies
    FROM paid GROUP BY ALL"""

DEFAULT_RATES = f"""
    WITH clean AS ({CLEAN_BORROWERS}),
    levels AS (
        SELECT debt, unnest(['children', 'family_status', 'purpose', 'income']) AS factor,
            unnest([CASE WHEN children = 0 THEN 'none' WHEN children <> 0 THEN 'some' END,
                family_status, category,
                CASE WHEN income <= edges[1] THEN 'q1' WHEN income <= edges[2] THEN 'q2'
                    WHEN income <= edges[3] THEN 'q3' WHEN income > edges[3] THEN 'q4' END])
                AS segment
        FROM clean LEFT JOIN ({PURPOSE_CATEGORIES}) USING (purpose),
        (SELECT quantile_cont(income, [0.25, 0.5, 0.75]) AS edges FROM clean))
    SELECT *, pct / nullif(min(pct) OVER (PARTITION BY factor), 0) - 1 AS excess
    FROM (
        SELECT factor, segment, count(*) AS n_borrowers, count(*) FILTER (debt = 1) AS n_debtors,
            100 * n_debtors / n_borrowers AS pct
        FROM levels WHERE segment IS NOT NULL GROUP BY factor, segment)"""
