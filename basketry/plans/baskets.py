"""Market-basket reports: product pairs with support, confidence and lift,
category cross-sell, and connected clusters of co-purchased products.

A basket is the set of distinct products of one order. Products in fewer
baskets than the support threshold are pruned before pairing, since no pair
containing them can qualify. Pairs are counted by
`basketry.operators.pairs`, which never lists every pair of a large basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.graph import connected_components
from basketry.operators.pairs import co_occurrence_counts, set_pair_counts
from basketry.plans.common import dimension
from basketry.sources.tables import read_table


def baskets(order_items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs."""
    return order_items.select("order_id", "product_id").distinct()


def build_frequent_product_pairs(order_items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products in at least `min_orders` baskets, with support,
    confidence and lift.

    Baskets are distinct (order, product) rows, so repeated item rows count
    once without deduplicating whole rows.
    """
    pairs_in = baskets(order_items)
    baskets_total = float(pairs_in.select("order_id").distinct().count())
    product_orders = pairs_in.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = product_orders.where(F.col("n") >= min_orders)
    kept = pairs_in.join(frequent.select("product_id"), "product_id", "left_semi")
    together = (co_occurrence_counts(kept, "order_id", "product_id", min_orders)
                .withColumnRenamed("together", "orders_together"))
    n_a = frequent.select(F.col("product_id").alias("a"), F.col("n").alias("n_a"))
    n_b = frequent.select(F.col("product_id").alias("b"), F.col("n").alias("n_b"))
    support = F.col("orders_together") / baskets_total
    return (together.join(n_a, "a", "inner").join(n_b, "b", "inner")
            .select(F.col("a").alias("product_a"), F.col("b").alias("product_b"),
                    "orders_together",
                    support.alias("support"),
                    (F.col("orders_together") / F.col("n_a")).alias("confidence_a_to_b"),
                    (support / ((F.col("n_a") / baskets_total)
                                * (F.col("n_b") / baskets_total))).alias("lift")))


def build_category_cross_sell(order_items: DataFrame, products: DataFrame) -> DataFrame:
    categories = (dimension(products)
                  .where(F.col("product_category_name").isNotNull())
                  .select("product_id", "product_category_name"))
    order_categories = (order_items.select("order_id", "product_id")
                        .join(categories, "product_id", "inner")
                        .select("order_id", "product_category_name"))
    return set_pair_counts(order_categories, "order_id", "product_category_name").select(
        F.col("a").alias("category_a"), F.col("b").alias("category_b"),
        F.col("together").alias("orders"))


def build_product_copurchase_components(order_items: DataFrame) -> DataFrame:
    """Each product with the smallest product id it is linked to through
    shared orders, and the size of that cluster."""
    return connected_components(baskets(order_items), "order_id", "product_id",
                                "component", "component_size")


def frequent_product_pairs(spark: SparkSession, base_dir: str,
                           min_orders: int = 2) -> DataFrame:
    """Product pairs bought together, with support, confidence and lift."""
    return build_frequent_product_pairs(read_table(spark, base_dir, "order_items"), min_orders)


def category_cross_sell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of categories bought in the same order."""
    return build_category_cross_sell(read_table(spark, base_dir, "order_items"),
                                     read_table(spark, base_dir, "products"))


def product_copurchase_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of products linked by being bought in the same order."""
    return build_product_copurchase_components(read_table(spark, base_dir, "order_items"))


# Reference SQL over the tables as views.

FREQUENT_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
     n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
     t AS (SELECT count(DISTINCT order_id) AS total FROM b),
     p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS together
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
           GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT p.a AS product_a, p.b AS product_b, p.together AS orders_together,
       p.together / CAST(t.total AS DOUBLE) AS support,
       p.together / CAST(na.n AS DOUBLE) AS confidence_a_to_b,
       (p.together / CAST(t.total AS DOUBLE))
         / ((na.n / CAST(t.total AS DOUBLE)) * (nb.n / CAST(t.total AS DOUBLE))) AS lift
FROM p JOIN n na ON p.a = na.product_id JOIN n nb ON p.b = nb.product_id, t
"""

CATEGORY_CROSS_SELL_SQL = """
WITH c AS (SELECT DISTINCT i.order_id, p.product_category_name AS cat
           FROM order_items i JOIN products p ON i.product_id = p.product_id
           WHERE p.product_category_name IS NOT NULL)
SELECT x.cat AS category_a, y.cat AS category_b, count(*) AS orders
FROM c x JOIN c y ON x.order_id = y.order_id AND x.cat < y.cat
GROUP BY 1, 2
"""
