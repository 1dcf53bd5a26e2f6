"""Order lifecycle and payment reports: purchase times, status funnel,
delivery performance, late orders, shipping-limit breaches, installments,
payment mix and payment reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import days_between, fill_missing, iso_weekday, month_start
from basketry.plans.common import dimension, distinct_rows, money_sum, order_dates
from basketry.schemas import MONEY_SUM, ORDER_TIMESTAMPS
from basketry.sources.tables import read_table


def build_orders_by_weekday_hour(order_headers: DataFrame) -> DataFrame:
    orders = distinct_rows(order_headers, "order_headers", ["order_purchase_timestamp"])
    return orders.groupBy(
        iso_weekday("order_purchase_timestamp").alias("weekday"),
        F.hour("order_purchase_timestamp").alias("hour"),
    ).agg(F.countDistinct("order_id").alias("orders"))


def build_order_status_funnel(order_headers: DataFrame) -> DataFrame:
    orders = distinct_rows(order_headers, "order_headers", ["order_status", *ORDER_TIMESTAMPS])
    return orders.groupBy(month_start("order_purchase_timestamp").alias("month"),
                          "order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_approved_at").alias("approved"),
        F.count("order_delivered_carrier_date").alias("handed_to_carrier"),
        F.count("order_delivered_customer_date").alias("delivered"))


def build_delivery_performance_by_state(order_headers: DataFrame,
                                        customers: DataFrame) -> DataFrame:
    delivered = (distinct_rows(order_headers, "order_headers", ["customer_id", *ORDER_TIMESTAMPS],
                               where=(F.col("order_status") == "delivered")
                               & F.col("order_delivered_customer_date").isNotNull())
                 .join(dimension(customers).select("customer_id", "customer_state"),
                       "customer_id", "inner"))
    late = (F.to_date("order_delivered_customer_date")
            > F.to_date("order_estimated_delivery_date"))
    return (delivered
            .groupBy("customer_state", month_start("order_purchase_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.avg(days_between("order_purchase_timestamp",
                                    "order_delivered_customer_date")).alias("avg_delivery_days"),
                 F.count(F.when(late, 1)).alias("late_orders"))
            .withColumn("late_share",
                        F.col("late_orders").cast("double") / F.col("delivered_orders")))


def build_late_delivered_orders(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    delivered_day = F.to_date("order_delivered_customer_date")
    estimated_day = F.to_date("order_estimated_delivery_date")
    late = (distinct_rows(order_headers, "order_headers",
                          ["customer_id", "order_status", "order_delivered_customer_date",
                           "order_estimated_delivery_date"],
                          where=F.col("order_delivered_customer_date").isNotNull()
                          & (delivered_day > estimated_day))
            .select("order_id", "customer_id", "order_status",
                    F.datediff(delivered_day, estimated_day).cast("int").alias("days_late")))
    states = dimension(customers).select("customer_id", "customer_state")
    return late.join(states, "customer_id", "left").select(
        "order_id", "order_status", "customer_state", "days_late")


def build_shipping_limit_breaches_by_seller(order_items: DataFrame,
                                            order_headers: DataFrame) -> DataFrame:
    carried = distinct_rows(order_headers, "order_headers", ["order_delivered_carrier_date"],
                            where=F.col("order_delivered_carrier_date").isNotNull())
    groups = (order_items.select("order_id", "seller_id", "shipping_limit_date")
              .dropDuplicates()
              .join(carried, "order_id", "inner"))
    return (groups.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count(F.when(F.col("order_delivered_carrier_date")
                       > F.col("shipping_limit_date"), 1)).alias("breaches"))
        .withColumn("breach_share", F.col("breaches").cast("double") / F.col("groups")))


def build_installment_profile(order_payments: DataFrame) -> DataFrame:
    cards = distinct_rows(order_payments, "order_payments",
                          ["payment_installments", "payment_value"],
                          where=F.col("payment_type") == "credit_card")
    return cards.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("order_id").alias("orders"),
        F.avg(F.col("payment_value").cast("double")).alias("avg_value"),
        F.max("payment_value").alias("max_value"))


def build_payment_mix_monthly(order_payments: DataFrame,
                              order_headers: DataFrame) -> DataFrame:
    payments = distinct_rows(
        order_payments, "order_payments",
        ["payment_type", "payment_installments", "payment_value"],
    ).join(order_dates(order_headers), "order_id", "inner")
    return payments.groupBy(month_start("order_purchase_timestamp").alias("month"),
                            "payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("order_id").alias("orders"),
        money_sum("payment_value", "total_value"),
        F.avg(F.col("payment_installments").cast("double")).alias("avg_installments"))


def build_order_payment_reconciliation(order_headers: DataFrame, order_items: DataFrame,
                                       order_payments: DataFrame) -> DataFrame:
    orders = distinct_rows(order_headers, "order_headers", [])
    items = distinct_rows(order_items, "order_items", ["price", "freight_value"]).groupBy("order_id").agg(
        (F.sum("price") + F.sum(F.coalesce("freight_value", F.lit(0))))
        .cast(MONEY_SUM).alias("items_total"))
    paid = distinct_rows(order_payments, "order_payments", ["payment_value"]).groupBy("order_id").agg(
        money_sum("payment_value", "paid_total"))
    joined = orders.join(items, "order_id", "left").join(paid, "order_id", "left")
    difference = (F.col("paid_total") - F.col("items_total")).cast(MONEY_SUM)
    state = (F.when(F.col("items_total").isNull(), "no_items")
             .when(F.col("paid_total").isNull(), "no_payments")
             .when(F.col("difference") == 0, "match")
             .when(F.col("difference") > 0, "overpaid")
             .otherwise("underpaid"))
    return (joined.withColumn("difference", difference)
            .withColumn("state", state)
            .select("order_id", "items_total", "paid_total", "difference", "state"))


def build_fill_missing_dates(order_headers: DataFrame) -> DataFrame:
    """Every order row with missing lifecycle timestamps set to 2099-12-31.

    Present values are unchanged, so applying it twice equals once.
    """
    return order_headers.select(
        "order_id", "customer_id", "order_status",
        *[fill_missing(c).alias(c) for c in ORDER_TIMESTAMPS])


def orders_by_weekday_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per weekday (1 = Monday) and hour of purchase."""
    return build_orders_by_weekday_hour(read_table(spark, base_dir, "order_headers"))


def order_status_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per month and status, with lifecycle steps reached."""
    return build_order_status_funnel(read_table(spark, base_dir, "order_headers"))


def delivery_performance_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders, mean delivery days and late share per state and month."""
    return build_delivery_performance_by_state(read_table(spark, base_dir, "order_headers"),
                                               read_table(spark, base_dir, "customers"))


def late_delivered_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders delivered after their estimated date."""
    return build_late_delivered_orders(read_table(spark, base_dir, "order_headers"),
                                       read_table(spark, base_dir, "customers"))


def shipping_limit_breaches_by_seller(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item groups handed to the carrier after their shipping limit, per seller."""
    return build_shipping_limit_breaches_by_seller(
        read_table(spark, base_dir, "order_items"),
        read_table(spark, base_dir, "order_headers"))


def installment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit card payments per number of installments."""
    return build_installment_profile(read_table(spark, base_dir, "order_payments"))


def payment_mix_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly count, value and installments per payment type."""
    return build_payment_mix_monthly(read_table(spark, base_dir, "order_payments"),
                                     read_table(spark, base_dir, "order_headers"))


def order_payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments against item price plus freight, per order."""
    return build_order_payment_reconciliation(
        read_table(spark, base_dir, "order_headers"),
        read_table(spark, base_dir, "order_items"),
        read_table(spark, base_dir, "order_payments"))


def fill_missing_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows with missing lifecycle timestamps set to the sentinel."""
    return build_fill_missing_dates(read_table(spark, base_dir, "order_headers"))


# Reference SQL over the tables as views.

_DH = "(SELECT DISTINCT * FROM order_headers)"

ORDERS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT CAST(isodow(order_purchase_timestamp) AS INT) AS weekday,
       CAST(hour(order_purchase_timestamp) AS INT) AS hour,
       count(DISTINCT order_id) AS orders
FROM {_DH} GROUP BY 1, 2
"""

ORDER_STATUS_FUNNEL_SQL = f"""
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, order_status,
       count(*) AS orders, count(order_approved_at) AS approved,
       count(order_delivered_carrier_date) AS handed_to_carrier,
       count(order_delivered_customer_date) AS delivered
FROM {_DH} GROUP BY 1, 2
"""

DELIVERY_PERFORMANCE_BY_STATE_SQL = f"""
SELECT c.customer_state, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       count(*) AS delivered_orders,
       avg((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp))
           / 86400000000.0) AS avg_delivery_days,
       count(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE)
                              > CAST(o.order_estimated_delivery_date AS DATE)) AS late_orders,
       count(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE)
                              > CAST(o.order_estimated_delivery_date AS DATE))
         / CAST(count(*) AS DOUBLE) AS late_share
FROM {_DH} o JOIN (SELECT DISTINCT * FROM customers) c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY 1, 2
"""

LATE_DELIVERED_ORDERS_SQL = f"""
SELECT o.order_id, o.order_status, c.customer_state,
       CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                      CAST(o.order_delivered_customer_date AS DATE)) AS INT) AS days_late
FROM {_DH} o LEFT JOIN (SELECT DISTINCT * FROM customers) c ON o.customer_id = c.customer_id
WHERE CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE)
"""

SHIPPING_LIMIT_BREACHES_BY_SELLER_SQL = """
SELECT g.seller_id, count(*) AS groups,
       count(*) FILTER (WHERE o.order_delivered_carrier_date > g.shipping_limit_date) AS breaches,
       count(*) FILTER (WHERE o.order_delivered_carrier_date > g.shipping_limit_date)
         / CAST(count(*) AS DOUBLE) AS breach_share
FROM (SELECT DISTINCT order_id, seller_id, shipping_limit_date FROM order_items) g
JOIN (SELECT DISTINCT order_id, order_delivered_carrier_date FROM order_headers
      WHERE order_delivered_carrier_date IS NOT NULL) o ON g.order_id = o.order_id
GROUP BY 1
"""

INSTALLMENT_PROFILE_SQL = """
SELECT payment_installments, count(*) AS payments, count(DISTINCT order_id) AS orders,
       avg(CAST(payment_value AS DOUBLE)) AS avg_value, max(payment_value) AS max_value
FROM (SELECT DISTINCT * FROM order_payments) p
WHERE payment_type = 'credit_card'
GROUP BY 1
"""

PAYMENT_MIX_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, p.payment_type,
       count(*) AS payments, count(DISTINCT p.order_id) AS orders,
       CAST(sum(p.payment_value) AS DECIMAL(28,2)) AS total_value,
       avg(CAST(p.payment_installments AS DOUBLE)) AS avg_installments
FROM (SELECT DISTINCT * FROM order_payments) p
JOIN (SELECT DISTINCT order_id, order_purchase_timestamp FROM order_headers) o
  ON p.order_id = o.order_id
GROUP BY 1, 2
"""

ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, CAST(sum(price) + sum(coalesce(freight_value, 0)) AS DECIMAL(28,2))
                  AS items_total
           FROM (SELECT DISTINCT * FROM order_items) x GROUP BY 1),
     p AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(28,2)) AS paid_total
           FROM (SELECT DISTINCT * FROM order_payments) y GROUP BY 1),
     j AS (SELECT o.order_id, i.items_total, p.paid_total,
                  CAST(p.paid_total - i.items_total AS DECIMAL(28,2)) AS difference
           FROM (SELECT DISTINCT order_id FROM order_headers) o
           LEFT JOIN i ON o.order_id = i.order_id LEFT JOIN p ON o.order_id = p.order_id)
SELECT order_id, items_total, paid_total, difference,
       CASE WHEN items_total IS NULL THEN 'no_items' WHEN paid_total IS NULL THEN 'no_payments'
            WHEN difference = 0 THEN 'match' WHEN difference > 0 THEN 'overpaid'
            ELSE 'underpaid' END AS state
FROM j
"""

FILL_MISSING_DATES_SQL = """
SELECT order_id, customer_id, order_status,
       coalesce(order_purchase_timestamp, TIMESTAMP '2099-12-31 00:00:00') AS order_purchase_timestamp,
       coalesce(order_approved_at, TIMESTAMP '2099-12-31 00:00:00') AS order_approved_at,
       coalesce(order_delivered_carrier_date, TIMESTAMP '2099-12-31 00:00:00')
         AS order_delivered_carrier_date,
       coalesce(order_delivered_customer_date, TIMESTAMP '2099-12-31 00:00:00')
         AS order_delivered_customer_date,
       coalesce(order_estimated_delivery_date, TIMESTAMP '2099-12-31 00:00:00')
         AS order_estimated_delivery_date
FROM order_headers
"""
