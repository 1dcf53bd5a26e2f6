"""Review reports: answer times per score, scores per category and seller,
and the terms of review comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import hours_between
from basketry.functions.text import terms
from basketry.plans.common import dimension, distinct_rows
from basketry.sources.tables import read_table


def scored_reviews(order_reviews: DataFrame, *columns: str) -> DataFrame:
    """Distinct review rows with a score, with the given further columns."""
    return distinct_rows(order_reviews, "order_reviews", ["review_score", *columns],
                         where=F.col("review_score").isNotNull())


def build_review_response_times(order_reviews: DataFrame) -> DataFrame:
    answer_hours = hours_between("review_creation_date", "review_answer_timestamp")
    has_message = F.col("review_comment_message").rlike(r"\S")
    return scored_reviews(
        order_reviews, "review_comment_message", "review_creation_date", "review_answer_timestamp",
    ).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(has_message, 1)).alias("with_message"),
        F.avg(answer_hours).alias("avg_answer_hours"),
        F.max(answer_hours).alias("max_answer_hours"))


def review_pairs(order_reviews: DataFrame, order_facets: DataFrame) -> DataFrame:
    """Each scored review once per distinct facet value of its order."""
    return scored_reviews(order_reviews).select("order_id", "review_score").join(
        order_facets, "order_id", "inner")


def build_review_score_by_category(order_reviews: DataFrame, order_items: DataFrame,
                                   products: DataFrame) -> DataFrame:
    categories = dimension(products).select("product_id", "product_category_name")
    order_categories = (order_items.select("order_id", "product_id")
                        .join(categories, "product_id", "left")
                        .select("order_id", "product_category_name").distinct())
    return review_pairs(order_reviews, order_categories).groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("avg_score"),
        F.avg(F.when(F.col("review_score") == 5, 1.0).otherwise(0.0)).alias("five_star_share"))


def build_seller_review_scores(order_items: DataFrame, order_reviews: DataFrame) -> DataFrame:
    order_sellers = order_items.select("order_id", "seller_id").distinct()
    return review_pairs(order_reviews, order_sellers).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("avg_score"),
        F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)).alias("low_share"))


def build_review_text_terms(order_reviews: DataFrame) -> DataFrame:
    """Occurrences and reviews per lower-cased term of the comment messages.

    Distinct review rows are identified by (order_id, review_id), which the
    data promises is unique once exact repeats are gone.
    """
    texts = (distinct_rows(order_reviews, "order_reviews", ["review_comment_message"],
                           where=F.col("review_comment_message").isNotNull())
             .select("order_id", "review_id",
                     F.explode(terms("review_comment_message")).alias("term")))
    per_review = texts.groupBy("order_id", "review_id", "term").agg(
        F.count(F.lit(1)).alias("n"))
    return per_review.groupBy("term").agg(
        F.sum("n").cast("bigint").alias("term_count"),
        F.count(F.lit(1)).alias("review_count"))


def review_response_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews, messages and answer hours per review score."""
    return build_review_response_times(read_table(spark, base_dir, "order_reviews"))


def review_score_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and mean score per product category of the order."""
    return build_review_score_by_category(read_table(spark, base_dir, "order_reviews"),
                                          read_table(spark, base_dir, "order_items"),
                                          read_table(spark, base_dir, "products"))


def seller_review_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean review score of the orders each seller took part in."""
    return build_seller_review_scores(read_table(spark, base_dir, "order_items"),
                                      read_table(spark, base_dir, "order_reviews"))


def review_text_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term and review frequencies of words in review comments."""
    return build_review_text_terms(read_table(spark, base_dir, "order_reviews"))


# Reference SQL over the tables as views.

_SR = "(SELECT DISTINCT * FROM order_reviews WHERE review_score IS NOT NULL)"

REVIEW_RESPONSE_TIMES_SQL = rf"""
SELECT review_score, count(*) AS reviews,
       count(*) FILTER (WHERE regexp_matches(review_comment_message, '\S')) AS with_message,
       avg((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0)
         AS avg_answer_hours,
       max((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0)
         AS max_answer_hours
FROM {_SR} r GROUP BY 1
"""

REVIEW_SCORE_BY_CATEGORY_SQL = f"""
SELECT c.product_category_name, count(*) AS reviews, avg(r.review_score) AS avg_score,
       avg(CASE WHEN r.review_score = 5 THEN 1.0 ELSE 0.0 END) AS five_star_share
FROM {_SR} r
JOIN (SELECT DISTINCT i.order_id, p.product_category_name
      FROM order_items i
      LEFT JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p
        ON i.product_id = p.product_id) c ON r.order_id = c.order_id
GROUP BY 1
"""

SELLER_REVIEW_SCORES_SQL = f"""
SELECT s.seller_id, count(*) AS reviews, avg(r.review_score) AS avg_score,
       avg(CASE WHEN r.review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM {_SR} r JOIN (SELECT DISTINCT order_id, seller_id FROM order_items) s
  ON r.order_id = s.order_id
GROUP BY 1
"""
