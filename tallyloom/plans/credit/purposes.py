"""Lemmatize and categorize free-text loan purposes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyloom.functions.columns import map_values
from tallyloom.functions.text import KeywordRule, keyword_category, lemmatize_text
from tallyloom.operators.lexicon import count_lemmas, lemmatize
from tallyloom.sources.tables import create_literal_table, read_table

# Maps the inflected forms that the rules depend on to their lemmas.
PURPOSE_LEXICON = {
    "жилья": "жилье",
    "недвижимости": "недвижимость",
    "недвижимостью": "недвижимость",
    "собственной": "собственный",
    "собственную": "собственный",
    "автомобиля": "автомобиль",
    "автомобилем": "автомобиль",
    "автомобили": "автомобиль",
    "образования": "образование",
    "образованием": "образование",
    "свадьбы": "свадьба",
    "свадьбу": "свадьба",
}

# The first matching rule wins: real estate is commercial unless described as housing or one's own.
PURPOSE_RULES = (
    KeywordRule("housing", ["жил"]),
    KeywordRule("housing", ["собственный", "недвижимость"]),
    KeywordRule("commercial", ["недвижимость"]),
    KeywordRule("car", ["автомобиль"]),
    KeywordRule("education", ["образование"]),
    KeywordRule("wedding", ["свадьба"]),
)

CATEGORY_CODES = {"housing": 0, "car": 1, "education": 2, "wedding": 3, "commercial": 4}


def purpose_categories(
    spark: SparkSession,
    data_dir: str,
    *,
    dictionary: Mapping[str, str] | DataFrame = PURPOSE_LEXICON,
    rules: Sequence[KeywordRule] = PURPOSE_RULES,
    codes: Mapping[str, int] = CATEGORY_CODES,
) -> DataFrame:
    """Return each distinct purpose with its lemmas, category, category ID and row count.

    Pass a full lexicon as a DataFrame of ``form`` and ``lemma`` to look words up with a join.
    """
    purposes = (
        read_table(spark, data_dir, "borrowers")
        .dropna(subset=["purpose"])
        .groupBy("purpose")
        .agg(count("*").alias("n"))
    )
    if isinstance(dictionary, DataFrame):
        purposes = lemmatize(purposes, "purpose", dictionary)
    else:
        purposes = purposes.withColumn("lemmas", lemmatize_text("purpose", dictionary))
    category_id = map_values("category", codes).cast("int").alias("category_id")
    categorized_df = purposes.withColumn("category", keyword_category("lemmas", rules))
    return categorized_df.select("purpose", "lemmas", "category", category_id, "n")


def purpose_vocabulary(
    spark: SparkSession,
    data_dir: str,
    *,
    dictionary: Mapping[str, str] = PURPOSE_LEXICON,
) -> DataFrame:
    """Count lemma frequencies in the loan purposes, as a basis for choosing keyword rules."""
    lexicon = create_literal_table(
        spark, dictionary.items(), "form string, lemma string"
    )
    return count_lemmas(read_table(spark, data_dir, "borrowers"), "purpose", lexicon)
