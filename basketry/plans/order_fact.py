"""The order fact table and the steps it is built from.

    item groups = order_items grouped by (order, product, seller, ship date)
    item side   = item groups + seller location + product category
    order side  = orders + customer location + valid reviews + payments
    order fact  = order side x item side on order_id, stamped with load_date

Every join is inner on exact text and nothing is deduplicated: an order gives
payments x valid reviews x item groups rows. The item rollup combines rows
inside each partition before its shuffle on the whole group key, so even an
order with a vast number of items is spread over many tasks. The final join
on order_id is then an ordinary shuffle, which adaptive execution can split
when one order is hot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import joins
from basketry.operators.projections import project_order_fact, project_order_timeline
from basketry.operators.reviews import valid_reviews as keep_valid_reviews
from basketry.operators.rollup import item_rollup as rollup_items
from basketry.schemas import ORDER_TIMESTAMPS
from basketry.sources.tables import OrderTables, read_table

PAYMENT_COLUMNS = ["payment_sequential", "payment_type", "payment_installments",
                   "payment_value"]


def load_date_column(load_date: dt.date | str | None) -> Column:
    """The load date as a column: the given date, or the run date."""
    if load_date is None:
        return F.current_date()
    return F.lit(str(load_date)).cast("date")


def build_item_rollup_with_sellers(order_items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Item groups with their seller's city and state; unknown sellers drop out."""
    return joins.join_items_sellers(rollup_items(order_items), sellers).select(
        "order_id", "product_id", "seller_id", "shipping_limit_date", "itens_count",
        "price", "freight_value", "seller_city", "seller_state")


def build_item_side(order_items: DataFrame, sellers: DataFrame, products: DataFrame,
              cluster_by_order: bool = False) -> DataFrame:
    """Item groups with seller location and product category.

    With `cluster_by_order` the items are hash-partitioned by order_id before
    the rollup, so a later join on order_id needs no second shuffle of them.
    """
    items = order_items.repartition("order_id") if cluster_by_order else order_items
    grouped = joins.join_items_products(
        joins.join_items_sellers(rollup_items(items), sellers), products)
    return grouped.select("order_id", "product_id", "seller_id", "shipping_limit_date",
                          "itens_count", "price", "freight_value", "seller_city",
                          "seller_state", "product_category_name")


def build_reviewed_orders(order_headers: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Order rows paired with their valid reviews (all eight columns + score)."""
    return joins.join_orders_reviews(order_headers, order_reviews).select(
        "order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS, "review_score")


def build_paid_reviewed_orders(order_headers: DataFrame, order_reviews: DataFrame,
                         order_payments: DataFrame) -> DataFrame:
    """Reviewed orders x their payments; unpaid orders drop out."""
    return joins.join_payments_orders(
        order_payments, build_reviewed_orders(order_headers, order_reviews)).select(
        "order_id", *PAYMENT_COLUMNS, "customer_id", "order_status",
        *ORDER_TIMESTAMPS, "review_score")


def build_order_side(order_headers: DataFrame, order_reviews: DataFrame,
               order_payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with customer location, valid reviews and payments."""
    located = joins.join_orders_customers(order_headers, customers)
    reviewed = joins.join_orders_reviews(located, order_reviews)
    return joins.join_payments_orders(order_payments, reviewed).select(
        "order_id", *PAYMENT_COLUMNS, "customer_id", "order_status",
        *ORDER_TIMESTAMPS, "review_score", "customer_city", "customer_state")


def build_order_timeline(order_headers: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Per reviewed order: key, the five timestamps and the review score."""
    return project_order_timeline(build_reviewed_orders(order_headers, order_reviews))


def build_order_fact(tables: OrderTables, load_date: dt.date | str | None = None) -> DataFrame:
    """The 25-column order fact: one row per payment x valid review x item group.

    Items are not pre-partitioned by order_id: that would save one shuffle
    when the dimensions are broadcast, but it sends all rows of an order to
    one task before any combining, and its partitioning could not be split
    for a hot order.
    """
    items = build_item_side(tables.order_items, tables.sellers, tables.products)
    orders = build_order_side(tables.order_headers, tables.order_reviews,
                        tables.order_payments, tables.customers)
    return project_order_fact(joins.join_orders_items(orders, items),
                              load_date_column(load_date))


def build_dropped_order_reasons(tables: OrderTables) -> DataFrame:
    """Why each order of order_headers has no order fact row.

    Reasons, first that applies: no_valid_review, no_payment,
    unknown_customer, no_items, no_matched_items. Per-order presence flags
    come from one union of order ids and one aggregate, not five joins.
    """
    matched = (tables.order_items.select("order_id", "seller_id", "product_id")
               .join(tables.sellers.select("seller_id"), "seller_id", "left_semi")
               .join(tables.products.select("product_id"), "product_id", "left_semi"))
    tagged = [
        keep_valid_reviews(tables.order_reviews).select("order_id", F.lit(1).alias("tag")),
        tables.order_payments.select("order_id", F.lit(2).alias("tag")),
        tables.order_items.select("order_id", F.lit(4).alias("tag")),
        matched.select("order_id", F.lit(8).alias("tag")),
    ]
    union = tagged[0]
    for part in tagged[1:]:
        union = union.unionByName(part)
    flags = union.groupBy("order_id").agg(F.bit_or("tag").alias("flags"))
    orders = tables.order_headers.select("order_id", "customer_id").dropDuplicates()
    known = tables.customers.select("customer_id", F.lit(True).alias("known_customer"))
    annotated = (orders.join(flags, "order_id", "left")
                 .join(known, "customer_id", "left")
                 .withColumn("flags", F.coalesce("flags", F.lit(0))))

    def lacks(bit: int) -> Column:
        return (F.col("flags").bitwiseAND(bit)) == 0

    reason = (F.when(lacks(1), "no_valid_review")
              .when(lacks(2), "no_payment")
              .when(F.col("known_customer").isNull(), "unknown_customer")
              .when(lacks(4), "no_items")
              .when(lacks(8), "no_matched_items"))
    return (annotated.select("order_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["order_id"]))


# (table, column, referenced table, referenced column)
REFERENCES = [
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
]


def build_orphan_reference_report(tables: OrderTables) -> DataFrame:
    """Rows and distinct keys per reference that match nothing in the target."""
    parts = []
    for table, column, target, target_column in REFERENCES:
        keys = getattr(tables, target).select(F.col(target_column).alias(column))
        orphans = getattr(tables, table).select(column).join(keys, column, "left_anti")
        parts.append(orphans.agg(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.count(F.lit(1)).alias("orphan_rows"),
            F.countDistinct(column).alias("orphan_keys")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def build_duplicate_rows_report(tables: OrderTables) -> DataFrame:
    """Total, distinct and repeated rows of each of the seven tables.

    Rows group on all columns (nulls equal nulls); the partial aggregate
    collapses copies before the shuffle.
    """
    parts = []
    for name in tables.__dataclass_fields__:
        df = getattr(tables, name)
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(copies.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result



# Jobs over a folder holding the tables as <name>.parquet.

def item_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, price and freight per item group."""
    return rollup_items(read_table(spark, base_dir, "order_items"))


def item_rollup_with_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item groups with seller city and state."""
    return build_item_rollup_with_sellers(read_table(spark, base_dir, "order_items"),
                                          read_table(spark, base_dir, "sellers"))


def item_side(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item groups with seller location and product category."""
    return build_item_side(read_table(spark, base_dir, "order_items"),
                           read_table(spark, base_dir, "sellers"),
                           read_table(spark, base_dir, "products"))


def valid_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order id and score of each review with a 32-character order id."""
    return keep_valid_reviews(read_table(spark, base_dir, "order_reviews"))


def reviewed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders joined with their valid reviews."""
    return build_reviewed_orders(read_table(spark, base_dir, "order_headers"),
                                 read_table(spark, base_dir, "order_reviews"))


def paid_reviewed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewed orders joined with their payments."""
    return build_paid_reviewed_orders(read_table(spark, base_dir, "order_headers"),
                                      read_table(spark, base_dir, "order_reviews"),
                                      read_table(spark, base_dir, "order_payments"))


def order_side(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewed, paid orders with customer location."""
    return build_order_side(read_table(spark, base_dir, "order_headers"),
                            read_table(spark, base_dir, "order_reviews"),
                            read_table(spark, base_dir, "order_payments"),
                            read_table(spark, base_dir, "customers"))


def order_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifecycle timestamps and review score per reviewed order."""
    return build_order_timeline(read_table(spark, base_dir, "order_headers"),
                                read_table(spark, base_dir, "order_reviews"))


def order_fact(spark: SparkSession, base_dir: str,
               load_date: dt.date | str | None = None) -> DataFrame:
    """The order fact over the seven tables of a folder."""
    return build_order_fact(OrderTables.load(spark, base_dir), load_date)


def run_order_fact_job(spark: SparkSession, inputs: dict[str, str] | None,
                       output: str | None,
                       load_date: dt.date | str | None = None) -> None:
    """Build the order fact from seven Parquet inputs and write it to `output`.

    Refuses to start unless all seven input paths and the output location
    are given. Inputs are read with their declared schemas; the output is a
    Parquet table whose schema names every column.
    """
    if not output:
        raise ValueError("an output location is required")
    tables = OrderTables.from_paths(spark, inputs or {})
    build_order_fact(tables, load_date).write.mode("overwrite").parquet(output)


def dropped_order_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why each order is missing from the order fact."""
    return build_dropped_order_reasons(OrderTables.load(spark, base_dir))


def orphan_reference_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dangling references between the order tables."""
    return build_orphan_reference_report(OrderTables.load(spark, base_dir))


def duplicate_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly repeated rows per order table."""
    return build_duplicate_rows_report(OrderTables.load(spark, base_dir))

# Reference SQL (DuckDB or Spark SQL over the tables as views) stating what
# each step returns; the tests compare the DataFrame plans with it.

ITEM_ROLLUP_SQL = """
SELECT order_id, product_id, seller_id, shipping_limit_date,
       count(*) AS itens_count,
       CAST(sum(price) AS DECIMAL(28,2)) AS price,
       CAST(sum(freight_value) AS DECIMAL(28,2)) AS freight_value
FROM order_items
GROUP BY order_id, product_id, seller_id, shipping_limit_date
"""

ITEM_ROLLUP_WITH_SELLERS_SQL = f"""
SELECT g.*, s.seller_city, s.seller_state
FROM ({ITEM_ROLLUP_SQL}) g JOIN sellers s ON g.seller_id = s.seller_id
"""

ITEM_SIDE_SQL = f"""
SELECT g.*, p.product_category_name
FROM ({ITEM_ROLLUP_WITH_SELLERS_SQL}) g JOIN products p ON g.product_id = p.product_id
"""

VALID_REVIEWS_SQL = """
SELECT order_id, review_score FROM order_reviews WHERE length(order_id) = 32
"""

REVIEWED_ORDERS_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
       o.order_approved_at, o.order_delivered_carrier_date,
       o.order_delivered_customer_date, o.order_estimated_delivery_date, r.review_score
FROM order_headers o JOIN ({VALID_REVIEWS_SQL}) r ON o.order_id = r.order_id
"""

PAID_REVIEWED_ORDERS_SQL = f"""
SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments,
       p.payment_value, o.customer_id, o.order_status, o.order_purchase_timestamp,
       o.order_approved_at, o.order_delivered_carrier_date,
       o.order_delivered_customer_date, o.order_estimated_delivery_date, o.review_score
FROM order_payments p JOIN ({REVIEWED_ORDERS_SQL}) o ON p.order_id = o.order_id
"""

ORDER_SIDE_SQL = f"""
SELECT o.*, c.customer_city, c.customer_state
FROM ({PAID_REVIEWED_ORDERS_SQL}) o JOIN customers c ON o.customer_id = c.customer_id
"""

ORDER_TIMELINE_SQL = f"""
SELECT order_id AS order_key, order_id, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date, review_score
FROM ({REVIEWED_ORDERS_SQL}) o
"""

ORDER_FACT_SQL = f"""
SELECT o.order_id, o.payment_sequential, o.payment_type, o.payment_installments,
       o.payment_value, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date, o.review_score, i.shipping_limit_date,
       i.itens_count, i.price, i.freight_value, i.seller_id, i.seller_city,
       i.seller_state, i.product_id, i.product_category_name, o.customer_id,
       o.customer_city, o.customer_state, current_date AS load_date
FROM ({ORDER_SIDE_SQL}) o JOIN ({ITEM_SIDE_SQL}) i ON o.order_id = i.order_id
"""

DROPPED_ORDER_REASONS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id FROM order_headers)
SELECT order_id, reason FROM (
  SELECT o.order_id, CASE
    WHEN o.order_id NOT IN (SELECT order_id FROM order_reviews
                            WHERE length(order_id) = 32) THEN 'no_valid_review'
    WHEN o.order_id NOT IN (SELECT order_id FROM order_payments) THEN 'no_payment'
    WHEN o.customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
    WHEN o.order_id NOT IN (SELECT order_id FROM order_items) THEN 'no_items'
    WHEN o.order_id NOT IN (
      SELECT i.order_id FROM order_items i
      JOIN sellers s ON i.seller_id = s.seller_id
      JOIN products p ON i.product_id = p.product_id) THEN 'no_matched_items'
  END AS reason FROM o) t
WHERE reason IS NOT NULL
"""

ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS orphan_rows, "
    f"count(DISTINCT x.{c}) AS orphan_keys FROM {t} x "
    f"WHERE NOT EXISTS (SELECT 1 FROM {rt} y WHERE y.{rc} = x.{c})"
    for t, c, rt, rc in REFERENCES)

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS repeated_rows"
    for t in ["order_headers", "order_items", "order_payments", "order_reviews",
              "customers", "sellers", "products"])
