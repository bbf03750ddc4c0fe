"""Book catalogue reports, mapped onto the wholesale tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyloom.functions.numeric import finite_or_null
from tallyloom.operators import catalogue
from tallyloom.operators.joins import cross_join_summary
from tallyloom.plans.trade.tables import located
from tallyloom.sources.tables import read_table

FULFILLED, RETURNED = "F", "R"


def book_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and review count per book.

    Parts map to books and suppliers to readers. A fulfilled line item is a rating whose value is
    its quantity, and a returned line item is a review.
    """
    line_items_df = read_table(spark, data_dir, "lineitem").withColumnsRenamed(
        {"l_partkey": "book_id", "l_suppkey": "reader_id", "l_quantity": "rating"}
    )
    return catalogue.book_review_stats(
        ratings=line_items_df.filter(col("l_linestatus") == FULFILLED),
        reviews=line_items_df.filter(col("l_returnflag") == RETURNED),
    )


def top_publishers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_pages: int = 50,
    top: int = 5,
    published_after: date = date(2000, 1, 1),
) -> DataFrame:
    """Return the publishers with the most books over ``min_pages``, plus the recent book count.

    Orders map to books, total order quantities to page counts and customers to publishers.
    """
    page_counts_df = (
        read_table(spark, data_dir, "lineitem")
        .groupBy(col("l_orderkey").alias("book_id"))
        .agg(F.sum(finite_or_null("l_quantity")).alias("pages"))
    )
    books_df = read_table(spark, data_dir, "orders").withColumnsRenamed(
        {
            "o_orderkey": "book_id",
            "o_custkey": "publisher_id",
            "o_orderdate": "published",
        }
    )
    publishers_df = read_table(spark, data_dir, "customer").withColumnsRenamed(
        {"c_custkey": "publisher_id", "c_name": "publisher"}
    )
    top_publishers_df = catalogue.top_publishers(
        books_df.join(page_counts_df, "book_id"), publishers_df, min_pages, top
    )
    return cross_join_summary(
        top_publishers_df,
        catalogue.count_books_published_after(books_df, published_after),
    )


def top_rated_author(
    spark: SparkSession, data_dir: str, *, min_ratings: int = 50
) -> DataFrame:
    """Return the author with the highest average of per-book mean ratings.

    Only books with at least ``min_ratings`` ratings are included. Customers map to books, their
    nations to authors and line item quantities to ratings.
    """
    rating = finite_or_null("l_quantity")
    agg_exprs = [count(rating).alias("n_ratings"), F.sum(rating).alias("points")]
    rating_totals_df = _load_orders_with_totals(
        spark, data_dir, agg_exprs
    ).withColumnRenamed("o_custkey", "book_id")
    books_df = located(spark, data_dir, "customer", "c_nationkey").select(
        col("c_custkey").alias("book_id"), col("n_name").alias("author")
    )
    return catalogue.get_top_rated_authors(rating_totals_df, books_df, min_ratings)


def power_user_reviews(
    spark: SparkSession, data_dir: str, *, min_ratings: int = 50
) -> DataFrame:
    """Compute the mean review count for readers with more than ``min_ratings`` ratings.

    Customers map to readers. A line item with a non-null quantity is a rating, and a returned
    line item is a review.
    """
    agg_exprs = [
        count("l_quantity").alias("n_ratings"),
        count_if(col("l_returnflag") == RETURNED).alias("n_reviews"),
    ]
    activity_df = _load_orders_with_totals(
        spark, data_dir, agg_exprs
    ).withColumnRenamed("o_custkey", "reader_id")
    return catalogue.power_user_reviews(activity_df, min_ratings)


def _load_orders_with_totals(
    spark: SparkSession, data_dir: str, agg_exprs: list[Column]
) -> DataFrame:
    """Load orders joined to their line item totals, which are aggregated before the join."""
    orders_df = read_table(spark, data_dir, "orders")
    order_totals_df = (
        read_table(spark, data_dir, "lineitem").groupBy("l_orderkey").agg(*agg_exprs)
    )
    return order_totals_df.join(orders_df, col("l_orderkey") == col("o_orderkey"))
