"""The order fact as the legacy job's text output, from the raw drop files.

The legacy job split every line naively (quote, apostrophe, parenthesis and
bracket characters deleted, then a split on every comma), kept every value
as text, summed price and freight as floating point, and printed the seller
and product values it flattened with a leading space. This module rebuilds
that output with the same relational steps: one item aggregate, inner joins
on raw text keys (an empty key matches an empty key), nothing deduplicated.

Lines the legacy job could not parse (too few fields, bad numbers, blank
lines, repeated header lines) are left out here instead of failing the run.
Floating-point sums are laid out as Python prints them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.text import clean_split, float_text, join_fields
from basketry.operators.reviews import ORDER_ID_LENGTH
from basketry.plans.drop_files import latest_drop_date
from basketry.schemas import ORDER_TIMESTAMPS
from basketry.session import work_dir
from basketry.sources.tables import read_table

# The legacy output header, byte for byte: two source-line continuations
# left four spaces before order_delivered_customer_date and
# product_category_name.
LEGACY_HEADER = (
    "order_id,payment_sequential,payment_type,payment_installments,payment_value,"
    "order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,"
    "    order_delivered_customer_date,order_estimated_delivery_date,review_score,"
    "shipping_limit_date,itens_count,price,freight_value,seller_id,seller_city,seller_state,"
    "product_id,    product_category_name,customer_id,customer_city,customer_state,load_date")

FLOAT_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def feed_fields(feed_lines: DataFrame, feed: str, min_fields: int) -> DataFrame:
    """Split data lines of one feed; keep lines with enough fields that are
    not blank and not a copy of their file's header. A carriage return that
    ends a line belongs to the line end, not to the last field."""
    feed_lines = feed_lines.withColumn("line", F.regexp_replace("line", "\r$", ""))
    headers = feed_lines.where(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("_header"))
    lines = (feed_lines.where((F.col("feed") == feed) & (F.col("line_no") != 1))
             .join(headers, "file_name", "inner")
             .where((F.col("line") != "") & (F.col("line") != F.col("_header"))))
    return (lines.select(clean_split("line").alias("f"))
            .where(F.size("f") >= min_fields))


def f(i: int) -> Column:
    return F.get(F.col("f"), i)


def legacy_order_fact_lines(feed_lines: DataFrame, load_date: dt.date | str) -> DataFrame:
    """One `line` per order fact row, as the legacy job printed it."""
    items = (feed_fields(feed_lines, "order_items", 7)
             .where(f(1).rlike(INT_TEXT) & f(5).rlike(FLOAT_TEXT) & f(6).rlike(FLOAT_TEXT))
             .select(f(0).alias("order_id"), f(2).alias("product_id"),
                     f(3).alias("seller_id"), f(4).alias("shipping_limit_date"),
                     f(5).cast("double").alias("price"),
                     f(6).cast("double").alias("freight_value")))
    groups = items.groupBy("order_id", "product_id", "seller_id", "shipping_limit_date").agg(
        F.count(F.lit(1)).alias("itens_count"), F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight_value"))
    sellers = feed_fields(feed_lines, "sellers", 4).select(
        f(0).alias("seller_id"), f(2).alias("seller_city"), f(3).alias("seller_state"))
    products = feed_fields(feed_lines, "products", 2).select(
        f(0).alias("product_id"), f(1).alias("product_category_name"))
    item_side = groups.join(sellers, "seller_id").join(products, "product_id")

    orders = feed_fields(feed_lines, "orders", 8).where(F.size("f") == 8).select(
        f(0).alias("order_id"), f(1).alias("customer_id"), f(2).alias("order_status"),
        *[f(3 + i).alias(c) for i, c in enumerate(ORDER_TIMESTAMPS)])
    reviews = (feed_fields(feed_lines, "order_reviews", 3)
               .where(F.length(f(1)) == ORDER_ID_LENGTH)
               .select(f(1).alias("order_id"), f(2).alias("review_score")))
    payments = feed_fields(feed_lines, "order_payments", 5).where(F.size("f") == 5).select(
        f(0).alias("order_id"), f(1).alias("payment_sequential"), f(2).alias("payment_type"),
        f(3).alias("payment_installments"), f(4).alias("payment_value"))
    customers = feed_fields(feed_lines, "customers", 5).select(
        f(0).alias("customer_id"), f(3).alias("customer_city"), f(4).alias("customer_state"))
    order_side = (orders.join(customers, "customer_id").join(reviews, "order_id")
                  .join(payments, "order_id"))
    fact = order_side.join(item_side, "order_id")

    def spaced(c: str) -> Column:
        return F.concat(F.lit(" "), F.col(c))

    line = join_fields(
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        "payment_value", "order_status", *ORDER_TIMESTAMPS, "review_score",
        "shipping_limit_date", "itens_count", float_text("price"),
        float_text("freight_value"), "seller_id", spaced("seller_city"),
        spaced("seller_state"), "product_id", spaced("product_category_name"),
        "customer_id", "customer_city", "customer_state", F.lit(str(load_date)))
    return fact.select(line.alias("line"))


def write_legacy_text(lines: DataFrame, path: str) -> None:
    """Write the lines as text, with the header once, as the first part file.

    The part files put together in the order of their names are the legacy file.
    """
    header = lines.sparkSession.createDataFrame([(LEGACY_HEADER,)], "line string").coalesce(1)
    header.union(lines).write.mode("overwrite").text(path)


def order_fact_csv_text(spark: SparkSession, base_dir: str,
                        drop_date: dt.date | str | None = None, output: str | None = None) -> DataFrame:
    """Write the order fact from the drops up to `drop_date` (default: the newest)
    as legacy text to `output` (default: a new work folder) and return the lines
    read back, the header among them. As in the legacy job, every input line
    counts: an order sent again in a later drop adds rows."""
    feed_lines = read_table(spark, base_dir, "feed_lines")
    day = drop_date or latest_drop_date(feed_lines)
    output = output or work_dir(spark, "legacy-text")
    write_legacy_text(legacy_order_fact_lines(
        feed_lines.where(F.col("drop_date") <= F.lit(str(day)).cast("date")), day), output)
    return spark.read.schema("line string").text(output)
