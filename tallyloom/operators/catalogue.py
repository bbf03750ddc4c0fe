"""Book catalogue reports.

``ratings`` has ``book_id``, ``reader_id`` and ``rating`` columns; ``reviews`` has the first two.
Rows are pre-aggregated by key before any join to avoid skew from popular books or active readers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    to_date,
    try_divide,
)

from tallyloom.functions.numeric import finite_or_null, total
from tallyloom.operators.joins import outer_join_totals
from tallyloom.operators.ranking import get_top_k


def book_review_stats(ratings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the rating count, mean rating and review count for each rated book.

    Only reviews from readers who also rated the book are counted.
    """
    join_keys = ["book_id", "reader_id"]
    rating = finite_or_null("rating")
    book_reader_totals = outer_join_totals(
        [
            ratings.select(
                *join_keys,
                lit(1).alias("n_ratings"),
                rating.isNotNull().cast("int").alias("n_values"),
                rating.alias("points"),
            ),
            reviews.dropna(subset=join_keys).select(
                *join_keys, lit(1).alias("n_reviews")
            ),
        ],
        join_keys,
    )
    return (
        book_reader_totals.filter(col("book_id").isNotNull() & (col("n_ratings") > 0))
        .groupBy("book_id")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            try_divide(F.sum("points"), F.sum("n_values")).alias("mean_rating"),
            F.sum("n_reviews").alias("n_reviews"),
        )
    )


def count_books_published_after(books: DataFrame, cutoff_date: date) -> DataFrame:
    """Count books ``published`` strictly after ``cutoff_date``, as one ``recent_books`` row."""
    return books.filter(to_date("published") > cutoff_date).agg(
        count("*").alias("recent_books")
    )


def top_publishers(
    books: DataFrame,
    publishers: DataFrame,
    min_pages: float,
    k: int,
    per_book: bool = True,
) -> DataFrame:
    """Return the top ``k`` publishers by number of books with more than ``min_pages`` pages.

    ``books`` has ``publisher_id`` and ``pages``; ``publishers`` maps the ID to the ``publisher``
    name. If ``per_book`` is false, the threshold applies to each publisher's total page count.
    """
    exceeds_min_pages = col("pages") > min_pages
    counts = (
        (books.filter(exceeds_min_pages) if per_book else books)
        .groupBy("publisher_id")
        .agg(count("*").alias("n_books"), F.sum("pages").alias("pages"))
        .join(publishers, "publisher_id", "left")
        .groupBy("publisher")
        .agg(F.sum("n_books").alias("n_books"), F.sum("pages").alias("pages"))
    )
    sort_order = [desc("n_books"), asc_nulls_last("publisher")]
    top_k_df = get_top_k(
        counts if per_book else counts.filter(exceeds_min_pages), sort_order, k
    )
    return top_k_df.select("place", "publisher", "n_books")


def get_top_rated_authors(
    rating_totals: DataFrame, books: DataFrame, min_ratings: int, k: int = 1
) -> DataFrame:
    """Return the top ``k`` authors by the unweighted mean of their books' mean ratings.

    Only books with at least ``min_ratings`` ratings are included. ``rating_totals`` may have
    multiple rows per ``book_id``, each with a rating count (``n_ratings``) and sum (``points``).
    ``books`` maps each book to its ``author``.
    """
    return (
        rating_totals.groupBy("book_id")
        .agg(F.sum("n_ratings").alias("n_ratings"), F.sum("points").alias("points"))
        .filter(col("n_ratings") >= min_ratings)
        .join(books, "book_id")
        .groupBy("author")
        .agg(
            avg(try_divide("points", "n_ratings")).alias("mean_rating"),
            count("*").alias("n_books"),
        )
        .orderBy(desc("mean_rating"), "author")
        .limit(k)
    )


def power_user_reviews(activity: DataFrame, min_ratings: int) -> DataFrame:
    """Return a single-row summary of readers with more than ``min_ratings`` ratings.

    ``mean_reviews`` is averaged over those with at least one review. ``activity`` may have
    multiple rows per ``reader_id``, each with ``n_ratings`` and ``n_reviews``.
    """
    n_reviewers = count_if(col("n_reviews") > 0)
    return (
        activity.dropna(subset=["reader_id"])
        .groupBy("reader_id")
        .agg(
            F.sum("n_ratings").alias("n_ratings"), F.sum("n_reviews").alias("n_reviews")
        )
        .filter(col("n_ratings") > min_ratings)
        .agg(
            count("*").alias("n_power_users"),
            n_reviewers.alias("n_reviewers"),
            try_divide(total("n_reviews"), n_reviewers).alias("mean_reviews"),
        )
    )
