"""Sales reports: revenue by day and category, seller sales, state flows,
top products and sellers, running revenue, basket sizes and price
percentiles.

Every report first removes exactly repeated input rows, then aggregates
with built-in functions. Dimension joins are inner on exact text unless a
report says unknown keys form their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.dates import month_start
from basketry.plans.common import dimension, distinct_rows, money_sum, order_dates
from basketry.schemas import MONEY
from basketry.sources.tables import read_table


def dated_items(order_items: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Distinct item rows of known orders with their purchase date."""
    return (distinct_rows(order_items, "order_items",
                          ["product_id", "seller_id", "price", "freight_value"])
            .join(order_dates(order_headers), "order_id", "inner")
            .withColumn("purchase_date", F.to_date("order_purchase_timestamp")))


def build_daily_revenue_by_category(order_items: DataFrame, products: DataFrame,
                                    order_headers: DataFrame) -> DataFrame:
    categories = dimension(products).select("product_id", "product_category_name")
    items = dated_items(order_items, order_headers).join(categories, "product_id", "left")
    return items.groupBy("purchase_date", "product_category_name").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("units"),
        money_sum("price", "revenue"),
        money_sum("freight_value", "freight", zero_if_empty=True))


def build_seller_monthly_sales(order_items: DataFrame, order_headers: DataFrame) -> DataFrame:
    items = dated_items(order_items, order_headers).withColumn(
        "month", month_start("purchase_date"))
    return items.groupBy("seller_id", "month").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("units"),
        money_sum("price", "revenue"),
        money_sum("freight_value", "freight", zero_if_empty=True))


def build_seller_customer_state_flows(order_items: DataFrame, sellers: DataFrame,
                                      order_headers: DataFrame,
                                      customers: DataFrame) -> DataFrame:
    orders = distinct_rows(order_headers, "order_headers", ["customer_id"])
    located = orders.join(dimension(customers).select("customer_id", "customer_state"),
                          "customer_id", "inner")
    items = (distinct_rows(order_items, "order_items", ["seller_id", "price", "freight_value"])
             .join(dimension(sellers).select("seller_id", "seller_state"),
                   "seller_id", "inner")
             .join(located, "order_id", "inner"))
    return items.groupBy("seller_state", "customer_state").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("units"),
        money_sum("freight_value", "freight", zero_if_empty=True),
        (F.sum("freight_value").cast("double") / F.count("freight_value"))
        .alias("avg_freight"))


def build_freight_ratio_by_state(order_items: DataFrame, order_headers: DataFrame,
                                 customers: DataFrame) -> DataFrame:
    orders = distinct_rows(order_headers, "order_headers", ["customer_id"])
    items = (distinct_rows(order_items, "order_items", ["price", "freight_value"],
                           where=F.col("freight_value").isNotNull())
             .join(orders, "order_id", "inner")
             .join(dimension(customers).select("customer_id", "customer_state"),
                   "customer_id", "inner"))
    totals = items.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("items"), money_sum("price"), money_sum("freight_value", "freight"))
    return totals.withColumn(
        "freight_ratio",
        F.when(F.col("price") != 0,
               F.col("freight").cast("double") / F.col("price").cast("double")))


def build_top_products_per_category(order_items: DataFrame, products: DataFrame,
                                    top: int = 10) -> DataFrame:
    """The `top` products by revenue per category (ties: smaller product_id).

    The rank filter lets Spark keep only `top` rows per category in each
    partition before the shuffle, so a large category never moves whole.
    """
    per_product = distinct_rows(order_items, "order_items", ["product_id", "price"]).groupBy("product_id").agg(
        money_sum("price", "revenue"), F.count(F.lit(1)).alias("units"))
    categories = dimension(products).select("product_id", "product_category_name")
    ranked = per_product.join(categories, "product_id", "inner").withColumn(
        "rank", F.row_number().over(Window.partitionBy("product_category_name")
                                    .orderBy(F.desc("revenue"), F.asc("product_id"))))
    return (ranked.where(F.col("rank") <= top)
            .select("product_category_name", "rank", "product_id", "revenue", "units"))


def build_top_sellers_per_state(order_items: DataFrame, sellers: DataFrame,
                                top: int = 5) -> DataFrame:
    per_seller = distinct_rows(order_items, "order_items", ["seller_id", "price"]).groupBy("seller_id").agg(
        money_sum("price", "revenue"), F.countDistinct("order_id").alias("orders"))
    known = per_seller.join(dimension(sellers).select("seller_id", "seller_state"),
                            "seller_id", "inner")
    state_totals = known.groupBy("seller_state").agg(F.sum("revenue").alias("state_revenue"))
    ranked = (known.join(state_totals, "seller_state", "inner")
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("seller_state")
                  .orderBy(F.desc("revenue"), F.asc("seller_id")))))
    return (ranked.where(F.col("rank") <= top)
            .select("seller_state", "rank", "seller_id", "revenue", "orders",
                    (F.col("revenue").cast("double") / F.col("state_revenue").cast("double"))
                    .alias("share")))


def build_seller_running_revenue(order_items: DataFrame,
                                 order_headers: DataFrame) -> DataFrame:
    """Daily revenue per seller and its running total.

    The window runs over one row per (seller, day), never over item rows, so
    even the dominant seller's partition holds at most one row per day.
    """
    daily = (dated_items(order_items, order_headers)
             .groupBy("seller_id", F.col("purchase_date").alias("day"))
             .agg(money_sum("price", "day_revenue")))
    by_day = Window.partitionBy("seller_id").orderBy("day")
    return daily.select(
        "seller_id", "day", "day_revenue",
        F.sum("day_revenue").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
        .cast("decimal(28,2)").alias("running_revenue"),
        F.row_number().over(by_day).alias("day_rank"))


def build_basket_size_distribution(order_items: DataFrame) -> DataFrame:
    baskets = distinct_rows(order_items, "order_items", ["product_id", "price"]).groupBy("order_id").agg(
        F.countDistinct("product_id").cast("int").alias("distinct_products"),
        F.count(F.lit(1)).alias("units"),
        F.sum("price").alias("value"))
    return baskets.groupBy("distinct_products").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.avg(F.col("value").cast("double")).alias("avg_value"))


def build_category_price_percentiles(order_items: DataFrame,
                                     products: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of unit price per category.

    The p-quantile is the smallest price v with at least p of the group at or
    below v (a discrete percentile). Spark computes it from per-group counts
    of each distinct price, merged across partitions, so a large category is
    never sorted in one task.
    """
    items = (distinct_rows(order_items, "order_items", ["product_id", "price"])
             .join(dimension(products).select("product_id", "product_category_name"),
                   "product_id", "inner"))
    return items.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("items"),
        F.min("price").alias("min_price"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)")
        .cast(MONEY).alias("median_price"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY price)")
        .cast(MONEY).alias("p90_price"),
        F.max("price").alias("max_price"))


def daily_revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily orders, units, revenue and freight per product category."""
    return build_daily_revenue_by_category(read_table(spark, base_dir, "order_items"),
                                           read_table(spark, base_dir, "products"),
                                           read_table(spark, base_dir, "order_headers"))


def seller_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly orders, units, revenue and freight per seller."""
    return build_seller_monthly_sales(read_table(spark, base_dir, "order_items"),
                                      read_table(spark, base_dir, "order_headers"))


def seller_customer_state_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, units and freight between seller and customer states."""
    return build_seller_customer_state_flows(read_table(spark, base_dir, "order_items"),
                                             read_table(spark, base_dir, "sellers"),
                                             read_table(spark, base_dir, "order_headers"),
                                             read_table(spark, base_dir, "customers"))


def freight_ratio_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freight as a share of price per customer state."""
    return build_freight_ratio_by_state(read_table(spark, base_dir, "order_items"),
                                        read_table(spark, base_dir, "order_headers"),
                                        read_table(spark, base_dir, "customers"))


def top_products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten products with most revenue in each category."""
    return build_top_products_per_category(read_table(spark, base_dir, "order_items"),
                                           read_table(spark, base_dir, "products"))


def top_sellers_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five sellers with most revenue in each seller state."""
    return build_top_sellers_per_state(read_table(spark, base_dir, "order_items"),
                                       read_table(spark, base_dir, "sellers"))


def seller_running_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue per seller with its running total."""
    return build_seller_running_revenue(read_table(spark, base_dir, "order_items"),
                                        read_table(spark, base_dir, "order_headers"))


def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per number of distinct products, with mean order value."""
    return build_basket_size_distribution(read_table(spark, base_dir, "order_items"))


def category_price_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact price median and 90th percentile per product category."""
    return build_category_price_percentiles(read_table(spark, base_dir, "order_items"),
                                            read_table(spark, base_dir, "products"))


# Reference SQL over the tables as views.

_DI = "(SELECT DISTINCT * FROM order_items)"
_DO = "(SELECT DISTINCT order_id, order_purchase_timestamp FROM order_headers)"

DAILY_REVENUE_BY_CATEGORY_SQL = f"""
SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, p.product_category_name,
       count(DISTINCT i.order_id) AS orders, count(*) AS units,
       CAST(sum(i.price) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(i.freight_value), 0) AS DECIMAL(28,2)) AS freight
FROM {_DI} i JOIN {_DO} o ON i.order_id = o.order_id
LEFT JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p
  ON i.product_id = p.product_id
GROUP BY 1, 2
"""

SELLER_MONTHLY_SALES_SQL = f"""
SELECT i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       count(DISTINCT i.order_id) AS orders, count(*) AS units,
       CAST(sum(i.price) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(i.freight_value), 0) AS DECIMAL(28,2)) AS freight
FROM {_DI} i JOIN {_DO} o ON i.order_id = o.order_id
GROUP BY 1, 2
"""

SELLER_CUSTOMER_STATE_FLOWS_SQL = f"""
SELECT s.seller_state, c.customer_state, count(DISTINCT i.order_id) AS orders,
       count(*) AS units, CAST(coalesce(sum(i.freight_value), 0) AS DECIMAL(28,2)) AS freight,
       CAST(sum(i.freight_value) AS DOUBLE) / count(i.freight_value) AS avg_freight
FROM {_DI} i
JOIN (SELECT DISTINCT * FROM sellers) s ON i.seller_id = s.seller_id
JOIN (SELECT DISTINCT order_id, customer_id FROM order_headers) o ON i.order_id = o.order_id
JOIN (SELECT DISTINCT * FROM customers) c ON o.customer_id = c.customer_id
GROUP BY 1, 2
"""

FREIGHT_RATIO_BY_STATE_SQL = f"""
SELECT c.customer_state, count(*) AS items, CAST(sum(i.price) AS DECIMAL(28,2)) AS price,
       CAST(sum(i.freight_value) AS DECIMAL(28,2)) AS freight,
       CASE WHEN sum(i.price) <> 0
            THEN CAST(sum(i.freight_value) AS DOUBLE) / CAST(sum(i.price) AS DOUBLE) END
         AS freight_ratio
FROM {_DI} i
JOIN (SELECT DISTINCT order_id, customer_id FROM order_headers) o ON i.order_id = o.order_id
JOIN (SELECT DISTINCT * FROM customers) c ON o.customer_id = c.customer_id
WHERE i.freight_value IS NOT NULL
GROUP BY 1
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT product_category_name, rank, product_id, revenue, units FROM (
  SELECT p.product_category_name, t.product_id, t.revenue, t.units,
         CAST(row_number() OVER (PARTITION BY p.product_category_name
                                 ORDER BY t.revenue DESC, t.product_id) AS INT) AS rank
  FROM (SELECT product_id, CAST(sum(price) AS DECIMAL(28,2)) AS revenue, count(*) AS units
        FROM {_DI} GROUP BY product_id) t
  JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p
    ON t.product_id = p.product_id) r
WHERE rank <= 10
"""

TOP_SELLERS_PER_STATE_SQL = f"""
SELECT seller_state, rank, seller_id, revenue, orders, share FROM (
  SELECT s.seller_state, t.seller_id, t.revenue, t.orders,
         CAST(row_number() OVER (PARTITION BY s.seller_state
                                 ORDER BY t.revenue DESC, t.seller_id) AS INT) AS rank,
         CAST(t.revenue AS DOUBLE)
           / CAST(sum(t.revenue) OVER (PARTITION BY s.seller_state) AS DOUBLE) AS share
  FROM (SELECT seller_id, CAST(sum(price) AS DECIMAL(28,2)) AS revenue,
               count(DISTINCT order_id) AS orders
        FROM {_DI} GROUP BY seller_id) t
  JOIN (SELECT DISTINCT seller_id, seller_state FROM sellers) s
    ON t.seller_id = s.seller_id) r
WHERE rank <= 5
"""

SELLER_RUNNING_REVENUE_SQL = f"""
SELECT seller_id, day, day_revenue,
       CAST(sum(day_revenue) OVER (PARTITION BY seller_id ORDER BY day) AS DECIMAL(28,2))
         AS running_revenue,
       CAST(row_number() OVER (PARTITION BY seller_id ORDER BY day) AS INT) AS day_rank
FROM (SELECT i.seller_id, CAST(o.order_purchase_timestamp AS DATE) AS day,
             CAST(sum(i.price) AS DECIMAL(28,2)) AS day_revenue
      FROM {_DI} i JOIN {_DO} o ON i.order_id = o.order_id
      GROUP BY 1, 2) d
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT CAST(distinct_products AS INT) AS distinct_products, count(*) AS orders,
       CAST(sum(units) AS BIGINT) AS units, avg(CAST(value AS DOUBLE)) AS avg_value
FROM (SELECT order_id, count(DISTINCT product_id) AS distinct_products,
             count(*) AS units, sum(price) AS value
      FROM {_DI} GROUP BY order_id) b
GROUP BY 1
"""

CATEGORY_PRICE_PERCENTILES_SQL = f"""
WITH x AS (
  SELECT p.product_category_name, i.price,
         cume_dist() OVER (PARTITION BY p.product_category_name ORDER BY i.price) AS cd
  FROM {_DI} i
  JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p
    ON i.product_id = p.product_id)
SELECT product_category_name, count(*) AS items, min(price) AS min_price,
       min(price) FILTER (WHERE cd >= 0.5) AS median_price,
       min(price) FILTER (WHERE cd >= 0.9) AS p90_price, max(price) AS max_price
FROM x GROUP BY 1
"""
