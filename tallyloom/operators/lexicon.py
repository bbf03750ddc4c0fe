"""Text lemmatization using a lexicon table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    count,
    explode,
    posexplode_outer,
    sha2,
    sort_array,
    struct,
    unhex,
)

from tallyloom.functions.text import extract_words
from tallyloom.operators.joins import lookup_join


def lemmatize(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Add a ``lemmas`` column with the lemmatized words of ``text_col``, joined by spaces.

    ``lexicon`` has ``form`` and ``lemma`` columns; out-of-vocabulary words are left unchanged.
    Each distinct text is processed once, and its exploded tokens are keyed by the text's hash so
    that they do not carry the full text.
    """
    hashed = df.withColumn("_text", unhex(sha2(text_col, 256)))
    texts = hashed.select("_text", text_col).dropna().distinct()
    tokens = texts.select(
        "_text", posexplode_outer(extract_words(text_col)).alias("position", "form")
    )
    indexed_lemma = struct("position", coalesce("lemma", "form").alias("lemma"))
    lemmatized = (
        lookup_join(tokens, _deduplicate_lexicon(lexicon), ["form"])
        .groupBy("_text")
        .agg(
            array_join(sort_array(collect_list(indexed_lemma))["lemma"], " ").alias(
                "lemmas"
            )
        )
    )
    return lookup_join(hashed, lemmatized, ["_text"]).drop("_text")


def count_lemmas(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Count occurrences (``n``) and distinct forms (``n_forms``) of each ``lemma`` in a column."""
    form_counts = (
        df.select(explode(extract_words(text_col)).alias("form"))
        .groupBy("form")
        .count()
    )
    return (
        form_counts.join(_deduplicate_lexicon(lexicon), "form", "left")
        .groupBy(coalesce("lemma", "form").alias("lemma"))
        .agg(F.sum("count").alias("n"), count("*").alias("n_forms"))
    )


def _deduplicate_lexicon(lexicon: DataFrame) -> DataFrame:
    return (
        lexicon.dropna(subset=["form"])
        .groupBy("form")
        .agg(F.min("lemma").alias("lemma"))
    )
