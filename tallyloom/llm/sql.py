"""DuckDB reference queries for the corpus job results that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, v.vec_id,
            coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, v.vector)]), 0) AS score
        FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND q.vec_id <> v.vec_id)
    SELECT query_id, vec_id, score::BIGINT AS score,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank
    FROM scores QUALIFY rank <= 10"""

LICENSE_PHRASE_PLACES = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(
            lower(coalesce(text, '')), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents),
    places AS (
        SELECT doc_id, start,
            CASE WHEN words[start + 1:start + 4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
                WHEN words[start + 1:start + 4] = ['apache', 'license', 'version', '2']
                THEN 'apache-2'
                WHEN words[start + 1:start + 3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS label
        FROM (SELECT *, unnest(range(len(words))) AS start FROM texts
            WHERE list_has_any(words, ['license', 'nc'])))
    SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(start) AS first_word,
        max(start) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM texts LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id) GROUP BY ALL"""
