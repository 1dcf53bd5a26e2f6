"""Totals per order, and orders paid partly by voucher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import month_start
from basketry.plans.common import dimension, distinct_rows, money_sum
from basketry.schemas import MONEY_SUM
from basketry.sources.tables import OrderTables, read_table


def build_order_totals(tables: OrderTables) -> DataFrame:
    """Each side is summed per order before the joins, so no row is counted twice."""
    orders = distinct_rows(tables.order_headers, "order_headers",
                           ["customer_id", "order_status", "order_purchase_timestamp"])
    people = dimension(tables.customers).select("customer_id", "customer_unique_id", "customer_state")
    items = (distinct_rows(tables.order_items, "order_items", ["price", "freight_value"]).groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("itens_count"), money_sum("price"), money_sum("freight_value")))
    payments = (distinct_rows(tables.order_payments, "order_payments", ["payment_value"]).groupBy("order_id")
                .agg(F.count(F.lit(1)).alias("payments"), money_sum("payment_value")))
    reviews = (distinct_rows(tables.order_reviews, "order_reviews", ["review_score"],
                             where=F.length("order_id") == 32).groupBy("order_id")
               .agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("review_score")))
    joined = orders.join(people, "customer_id", "left")
    for side in (items, payments, reviews):
        joined = joined.join(side, "order_id", "left")

    def or_zero(column: str, kind: object = "bigint"):
        return F.coalesce(column, F.lit(0).cast(kind)).alias(column)

    return joined.select(
        "order_id", "order_status", "order_purchase_timestamp", "customer_unique_id", "customer_state",
        or_zero("itens_count"), or_zero("price", MONEY_SUM), or_zero("freight_value", MONEY_SUM),
        or_zero("payments"), or_zero("payment_value", MONEY_SUM), or_zero("reviews"), "review_score")


def build_payment_voucher_orders(order_payments: DataFrame, order_headers: DataFrame,
                                 customers: DataFrame) -> DataFrame:
    voucher = F.when(F.col("payment_type") == "voucher", F.col("payment_value"))
    paid = (distinct_rows(order_payments, "order_payments", ["payment_type", "payment_value"])
            .groupBy("order_id")
            .agg(F.sum(voucher).alias("voucher_value"), F.sum("payment_value").alias("order_value"))
            .where("voucher_value > 0 and voucher_value < order_value"))
    orders = distinct_rows(order_headers, "order_headers", ["customer_id", "order_purchase_timestamp"])
    states = dimension(customers).select("customer_id", "customer_state")
    return (paid.join(orders, "order_id").join(states, "customer_id", "left")
            .groupBy(month_start("order_purchase_timestamp").alias("month"), "customer_state")
            .agg(F.count(F.lit(1)).alias("voucher_orders"), money_sum("voucher_value"), money_sum("order_value"))
            .withColumn("voucher_share",
                        F.col("voucher_value").cast("double") / F.col("order_value").cast("double")))


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item, payment and review totals of every order, matched or not."""
    return build_order_totals(OrderTables.load(spark, base_dir))


def payment_voucher_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders paid partly by voucher and the voucher share, per month and customer state."""
    return build_payment_voucher_orders(*[read_table(spark, base_dir, name)
                                          for name in ("order_payments", "order_headers", "customers")])


# Reference SQL over the tables as views.

ORDER_TOTALS_SQL = """
SELECT h.order_id, h.order_status, h.order_purchase_timestamp, c.customer_unique_id, c.customer_state,
       coalesce(i.n, 0) AS itens_count, coalesce(i.price, 0)::DECIMAL(28,2) AS price,
       coalesce(i.freight, 0)::DECIMAL(28,2) AS freight_value,
       coalesce(p.n, 0) AS payments, coalesce(p.paid, 0)::DECIMAL(28,2) AS payment_value,
       coalesce(r.n, 0) AS reviews, r.score AS review_score
FROM (SELECT DISTINCT * FROM order_headers) h
LEFT JOIN customers c USING (customer_id)
LEFT JOIN (SELECT order_id, count(*) AS n, sum(price) AS price, sum(freight_value) AS freight
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1) i ON h.order_id = i.order_id
LEFT JOIN (SELECT order_id, count(*) AS n, sum(payment_value) AS paid
           FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1) p ON h.order_id = p.order_id
LEFT JOIN (SELECT order_id, count(*) AS n, avg(review_score) AS score
           FROM (SELECT DISTINCT * FROM order_reviews) WHERE length(order_id) = 32 GROUP BY 1) r
       ON h.order_id = r.order_id
"""

PAYMENT_VOUCHER_ORDERS_SQL = """
WITH paid AS (
  SELECT order_id, sum(payment_value) FILTER (payment_type = 'voucher') AS voucher_value,
         sum(payment_value) AS order_value
  FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, customer_state,
       count(*) AS voucher_orders, sum(voucher_value)::DECIMAL(28,2) AS voucher_value,
       sum(order_value)::DECIMAL(28,2) AS order_value,
       sum(voucher_value)::DOUBLE / sum(order_value)::DOUBLE AS voucher_share
FROM paid JOIN (SELECT DISTINCT * FROM order_headers) USING (order_id) LEFT JOIN customers USING (customer_id)
WHERE voucher_value > 0 AND voucher_value < order_value
GROUP BY 1, 2
"""
