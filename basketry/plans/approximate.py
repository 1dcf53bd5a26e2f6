"""Approximate and sampled reports: distinct buyers with a HyperLogLog++
sketch, price quantiles within a rank error, heavy-hitter sellers and a
reproducible stratified sample of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import month_start
from basketry.plans.common import dimension, distinct_rows
from basketry.schemas import MONEY
from basketry.session import checkpoint_root
from basketry.sources.tables import read_table

# Requested relative standard deviation of the distinct-count sketch. Spark
# turns 0.0125 into 2^13 registers, a true deviation of about 1.2%, so a 5%
# error bound sits about four deviations out. Each map task ships one sketch
# per group, so halving the registers halves that shuffle.
DISTINCT_RSD = 0.0125
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000
SAMPLE_BITS = 24


def build_approx_distinct_buyers_by_state_month(order_headers: DataFrame,
                                                customers: DataFrame) -> DataFrame:
    """Distinct persons (HyperLogLog++ estimate) and exact distinct orders
    per customer state and purchase month.

    Orders are first reduced to one row per (state, month, order), which
    Spark does with a partial aggregate before its shuffle; each group then
    needs one sketch and a row count. Counting the exact distinct orders in
    the same aggregate as the sketch would instead make Spark keep a sketch
    per order. A repeated order row is a copy, so it has one customer and
    one person, and the kept row carries them.
    """
    orders = order_headers.select("order_id", "customer_id", "order_purchase_timestamp")
    located = orders.join(customers.select("customer_id", "customer_unique_id",
                                           "customer_state"), "customer_id", "inner")
    per_order = (located.select("customer_state",
                                month_start("order_purchase_timestamp").alias("month"),
                                "order_id", "customer_unique_id")
                 .dropDuplicates(["customer_state", "month", "order_id"]))
    return per_order.groupBy("customer_state", "month").agg(
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("buyers"),
        F.count(F.lit(1)).alias("orders_seen"))


def build_approx_price_quantiles_by_category(order_items: DataFrame,
                                             products: DataFrame) -> DataFrame:
    items = (distinct_rows(order_items, "order_items", ["product_id", "price"])
             .join(dimension(products).select("product_id", "product_category_name"),
                   "product_id", "inner"))
    quantiles = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    return (items.groupBy("product_category_name")
            .agg(F.count(F.lit(1)).alias("items"), quantiles.alias("q"))
            .select("product_category_name", "items",
                    F.col("q")[0].cast(MONEY).alias("median_price"),
                    F.col("q")[1].cast(MONEY).alias("p90_price")))


def build_approx_heavy_hitter_sellers(order_items: DataFrame,
                                      min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least `min_share` of all item rows.

    One pass over the items: per-seller row counts are combined inside each
    partition before the shuffle, and the total is the sum of those counts,
    so the items are read once. The counts are written to the checkpoint
    folder so the total and the filter both reuse them. The counts reported
    are exact.
    """
    checkpoint_root(order_items.sparkSession)
    per_seller = (order_items.groupBy("seller_id")
                  .agg(F.count(F.lit(1)).alias("est_rows"))
                  .checkpoint(eager=True))
    total_rows = per_seller.agg(F.sum("est_rows")).first()[0] or 0
    return per_seller.where(F.col("est_rows") >= F.lit(min_share) * total_rows)


def build_stratified_order_sample(order_headers: DataFrame, customers: DataFrame,
                                  fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each distinct order of a known customer kept with probability
    `fraction`, decided by a seeded hash of its order id. The same seed and
    input always give the same sample, however the data is partitioned, and
    every state is sampled at the same rate."""
    population = (order_headers.select("order_id", "customer_id")
                  .join(customers.select("customer_id", "customer_state"),
                        "customer_id", "inner")
                  .select("order_id", "customer_state").distinct())
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(1 << SAMPLE_BITS))
    return population.where(draw < F.lit(int(fraction * (1 << SAMPLE_BITS))))


def approx_distinct_buyers_by_state_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct buying persons per state and month."""
    return build_approx_distinct_buyers_by_state_month(
        read_table(spark, base_dir, "order_headers"), read_table(spark, base_dir, "customers"))


def approx_price_quantiles_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate price median and 90th percentile per category."""
    return build_approx_price_quantiles_by_category(
        read_table(spark, base_dir, "order_items"), read_table(spark, base_dir, "products"))


def approx_heavy_hitter_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sellers with at least one percent of item rows."""
    return build_approx_heavy_hitter_sellers(read_table(spark, base_dir, "order_items"))


def stratified_order_sample(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """A one-percent sample of orders within each customer state."""
    return build_stratified_order_sample(read_table(spark, base_dir, "order_headers"),
                                         read_table(spark, base_dir, "customers"), seed=seed)
