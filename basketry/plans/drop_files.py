"""Jobs over the raw CSV drop files: line views, validation and
quarantine, typed feed tables, the current state of orders, and the order
fact built straight from the drops."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.text import NAME_STRIP_CHARS, clean_split, strip_chars
from basketry.plans.order_fact import build_order_fact
from basketry.session import checkpointed, work_dir
from basketry.sources import drop_files as drops
from basketry.sources.current_orders import VERSION, merge_orders, newest_orders, read_current_orders
from basketry.sources.drop_tables import load_drop_files, read_drop_table
from basketry.sources.tables import OrderTables, read_table


def build_split_clean_lines(feed_lines: DataFrame) -> DataFrame:
    """Legacy split of every data line: delete quote, apostrophe,
    parenthesis and bracket characters, then split on every comma."""
    fields = clean_split("line")
    return drops.data_lines(feed_lines).select(
        "file_name", "line_no", fields.alias("fields"),
        F.size(fields).cast("int").alias("n_fields"))


def until(feed_lines: DataFrame, drop_date: dt.date | str | None) -> DataFrame:
    if drop_date is None:
        return feed_lines
    return feed_lines.where(F.col("drop_date") <= F.lit(str(drop_date)).cast("date"))


def drop_order_fact(feed_lines: DataFrame, drop_date: dt.date | str) -> DataFrame:
    """The order fact from the drop files of `drop_date` and earlier.

    Orders take their latest version; other feeds count identical records
    once. The characters ' ( ) [ ] are removed from city and category names.

    The valid records are parsed once and checkpointed: all seven feeds are
    cut from that copy, where reading each feed from the plan would repeat
    the whole parse seven times.
    """
    records = checkpointed(drops.good_records(until(feed_lines, drop_date)))

    # Repeats go before characters are removed, as records that differ in those are not repeats.
    def feed(name: str) -> DataFrame:
        return drops.typed_feed(records, name).drop("file_name", "line_no", "drop_date").dropDuplicates()

    sellers = feed("sellers").withColumn(
        "seller_city", strip_chars("seller_city", NAME_STRIP_CHARS))
    customers = feed("customers").withColumn(
        "customer_city", strip_chars("customer_city", NAME_STRIP_CHARS))
    products = feed("products").withColumn(
        "product_category_name",
        strip_chars("product_category_name", NAME_STRIP_CHARS))
    tables = OrderTables(
        order_headers=newest_orders(drops.typed_feed(records, "orders")).drop(*VERSION),
        order_items=feed("order_items"),
        order_payments=feed("order_payments"),
        order_reviews=feed("order_reviews"),
        customers=customers, sellers=sellers, products=products)
    return build_order_fact(tables, drop_date)


def latest_drop_date(feed_lines: DataFrame) -> dt.date:
    """The newest drop date present (one aggregated value)."""
    return feed_lines.agg(F.max("drop_date")).first()[0]


# Jobs over a folder holding feed_lines.parquet.

def drop_data_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Physical lines of the drop files, each file's header line skipped."""
    return drops.data_lines(read_table(spark, base_dir, "feed_lines"))


def split_clean_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy comma split of every data line."""
    return build_split_clean_lines(read_table(spark, base_dir, "feed_lines"))


def loaded_drop_files(spark: SparkSession, base_dir: str, feed: str | None = None) -> str:
    """Load all drop files, or those of one feed, into tables under a new work folder."""
    lines, root = read_table(spark, base_dir, "feed_lines"), work_dir(spark, "drop-files")
    load_drop_files(lines.where(F.col("feed") == feed) if feed else lines, root)
    return root


def drop_files_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine table after loading all drop files: bad records with their reason."""
    return read_drop_table(spark, loaded_drop_files(spark, base_dir), "quarantine")


def drop_files_load_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every line of every drop file went when all were loaded."""
    return read_drop_table(spark, loaded_drop_files(spark, base_dir), "ledger")


def ingest_feed(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """One feed's typed table after loading its files; bad records go to quarantine."""
    return read_drop_table(spark, loaded_drop_files(spark, base_dir, feed), feed)


def ingest_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order records of the drops, every version kept."""
    return ingest_feed(spark, base_dir, "orders")


def ingest_order_item_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order item records of the drops."""
    return ingest_feed(spark, base_dir, "order_items")


def ingest_payment_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment records of the drops."""
    return ingest_feed(spark, base_dir, "order_payments")


def ingest_review_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review records of the drops, multi-line comments joined."""
    return ingest_feed(spark, base_dir, "order_reviews")


def ingest_customer_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer records of the drops."""
    return ingest_feed(spark, base_dir, "customers")


def ingest_seller_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seller records of the drops; a re-sent seller gives one row per file."""
    return ingest_feed(spark, base_dir, "sellers")


def ingest_product_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product records of the drops."""
    return ingest_feed(spark, base_dir, "products")


def orders_current_state_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current orders table after merging all drops into it."""
    root = work_dir(spark, "current-orders")
    merge_orders(ingest_feed(spark, base_dir, "orders"), root)
    return read_current_orders(spark, root).drop("line_no", "file_name")


def order_fact_from_drop_files(spark: SparkSession, base_dir: str,
                               drop_date: dt.date | str | None = None) -> DataFrame:
    """The order fact from the drop files up to `drop_date` (default: the
    newest drop)."""
    feed_lines = read_table(spark, base_dir, "feed_lines")
    if drop_date is None:
        drop_date = latest_drop_date(feed_lines)
    return drop_order_fact(feed_lines, drop_date)


def order_fact_from_drop_folder(spark: SparkSession, root: str,
                                drop_date: dt.date | str | None = None) -> DataFrame:
    """The order fact from drop files on disk, laid out as
    `<root>/<feed>/<yyyy-MM-dd>/<name>.csv`, up to `drop_date` (default:
    the newest drop)."""
    feed_lines = drops.read_drop_files(spark, root)
    if drop_date is None:
        drop_date = latest_drop_date(feed_lines)
    return drop_order_fact(feed_lines, drop_date)


# Reference SQL over the tables as views.

DROP_DATA_LINES_SQL = """
SELECT file_name, line_no, line FROM feed_lines WHERE line_no <> 1
"""

SPLIT_CLEAN_LINES_SQL = r"""
SELECT file_name, line_no,
       string_split(regexp_replace(line, '["''()\[\]]', '', 'g'), ',') AS fields,
       CAST(len(string_split(regexp_replace(line, '["''()\[\]]', '', 'g'), ',')) AS INT)
         AS n_fields
FROM feed_lines WHERE line_no > 1
"""
