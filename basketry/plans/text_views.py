"""Text renderings and co-grouped views of the order tables: product lines,
composite item-group keys, per-order lists across feeds, and payment and
review rows paired with item groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.text import composite_key, join_fields, split_key, timestamp_text
from basketry.operators.cogroup import cogroup, expand_pairs
from basketry.operators.reviews import valid_reviews
from basketry.schemas import ITEM_GROUP_KEY
from basketry.sources.tables import read_table


def build_product_lines_text(products: DataFrame) -> DataFrame:
    """Each product as `product_id,category` (a null category is empty)."""
    return products.select("product_id",
                           join_fields("product_id", "product_category_name").alias("line"))


def build_item_group_keys(order_items: DataFrame) -> DataFrame:
    """Each item group with its comma-joined key, the key split back, and
    its unit count."""
    groups = order_items.groupBy(*ITEM_GROUP_KEY).agg(F.count(F.lit(1)).alias("units"))
    key = composite_key("order_id", "product_id", "seller_id",
                        timestamp_text("shipping_limit_date"))
    return groups.select(*ITEM_GROUP_KEY, key.alias("group_key"),
                         split_key(key).alias("parts"), "units")


def build_cogroup_order_feeds(order_headers: DataFrame, order_payments: DataFrame,
                              order_reviews: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per order id seen in any feed: header and item row counts,
    payment sequence numbers and valid review scores as sorted lists."""
    grouped = cogroup(
        "order_id",
        {"payments": (order_payments, "payment_sequential"),
         "review_scores": (valid_reviews(order_reviews), "review_score")},
        counts={"header_rows": order_headers, "item_rows": order_items})
    return grouped.select("order_id", "header_rows", "payments", "review_scores",
                          "item_rows")


def build_cogroup_pair_expansion(order_payments: DataFrame, order_reviews: DataFrame,
                                 order_items: DataFrame) -> DataFrame:
    groups = order_items.select(*ITEM_GROUP_KEY).distinct()
    return expand_pairs("order_id",
                        {"payment": (order_payments, "payment_sequential"),
                         "review": (valid_reviews(order_reviews), "review_score")},
                        groups)


def product_lines_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products rendered as `id,category` text lines."""
    return build_product_lines_text(read_table(spark, base_dir, "products"))


def item_group_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Composite text keys of the item groups."""
    return build_item_group_keys(read_table(spark, base_dir, "order_items"))


def cogroup_order_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order id, its rows in every order feed as counts and lists."""
    return build_cogroup_order_feeds(read_table(spark, base_dir, "order_headers"),
                                     read_table(spark, base_dir, "order_payments"),
                                     read_table(spark, base_dir, "order_reviews"),
                                     read_table(spark, base_dir, "order_items"))


def cogroup_pair_expansion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and valid reviews each paired with the order's item groups."""
    return build_cogroup_pair_expansion(read_table(spark, base_dir, "order_payments"),
                                        read_table(spark, base_dir, "order_reviews"),
                                        read_table(spark, base_dir, "order_items"))


# Reference SQL over the tables as views.

PRODUCT_LINES_TEXT_SQL = """
SELECT product_id, product_id || ',' || coalesce(product_category_name, '') AS line
FROM products
"""

ITEM_GROUP_KEYS_SQL = """
SELECT order_id, product_id, seller_id, shipping_limit_date, group_key,
       string_split(group_key, ',') AS parts, units
FROM (SELECT order_id, product_id, seller_id, shipping_limit_date,
             concat_ws(',', order_id, product_id, seller_id,
                       strftime(shipping_limit_date, '%Y-%m-%d %H:%M:%S')) AS group_key,
             count(*) AS units
      FROM order_items GROUP BY 1, 2, 3, 4) g
"""

COGROUP_ORDER_FEEDS_SQL = """
WITH k AS (SELECT order_id FROM order_headers UNION SELECT order_id FROM order_payments
           UNION SELECT order_id FROM order_reviews WHERE length(order_id) = 32
           UNION SELECT order_id FROM order_items)
SELECT k.order_id,
       (SELECT count(*) FROM order_headers h WHERE h.order_id = k.order_id) AS header_rows,
       coalesce((SELECT list_sort(list(p.payment_sequential), 'ASC', 'NULLS FIRST')
                 FROM order_payments p WHERE p.order_id = k.order_id), []) AS payments,
       coalesce((SELECT list_sort(list(r.review_score), 'ASC', 'NULLS FIRST')
                 FROM order_reviews r
                 WHERE r.order_id = k.order_id AND length(r.order_id) = 32), []) AS review_scores,
       (SELECT count(*) FROM order_items i WHERE i.order_id = k.order_id) AS item_rows
FROM k
"""

COGROUP_PAIR_EXPANSION_SQL = """
WITH g AS (SELECT DISTINCT order_id, product_id, seller_id, shipping_limit_date FROM order_items)
SELECT p.order_id, 'payment' AS source, p.payment_sequential AS value,
       g.product_id, g.seller_id, g.shipping_limit_date
FROM order_payments p JOIN g ON p.order_id = g.order_id
UNION ALL
SELECT r.order_id, 'review' AS source, r.review_score AS value,
       g.product_id, g.seller_id, g.shipping_limit_date
FROM order_reviews r JOIN g ON r.order_id = g.order_id
WHERE length(r.order_id) = 32
"""
