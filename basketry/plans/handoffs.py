"""Handoffs from sellers to the carrier: how long they take, and which are overdue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import MICROS_PER_DAY, hours_between, micros_between, month_start
from basketry.plans.common import distinct_rows, money_sum
from basketry.sources.tables import read_table

# Orders that still wait for their sellers.
OPEN_STATUSES = ["created", "approved", "invoiced", "processing"]
AS_OF = "2018-10-18 00:00:00"


def build_seller_handoff_times(order_items: DataFrame, order_headers: DataFrame) -> DataFrame:
    """One handoff per order and seller, against its earliest shipping limit.

    The percentiles are exact. Spark keeps a count per distinct duration, and
    durations are whole seconds, so a seller of any size fits in one task.
    """
    carried = distinct_rows(order_headers, "order_headers",
                            ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date"],
                            where=F.col("order_delivered_carrier_date").isNotNull())
    handoffs = (order_items.groupBy("order_id", "seller_id")
                .agg(F.min("shipping_limit_date").alias("shipping_limit_date"))
                .join(carried, "order_id")
                .withColumn("hours", hours_between("order_approved_at", "order_delivered_carrier_date")))
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    return (handoffs.groupBy("seller_id", month_start("order_purchase_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("handoffs"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY hours)").alias("median_hours"),
                 F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY hours)").alias("p90_hours"),
                 F.count(F.when(late, 1)).alias("late_handoffs"))
            .withColumn("late_share", F.col("late_handoffs").cast("double") / F.col("handoffs")))


def build_overdue_handoffs(order_headers: DataFrame, order_items: DataFrame,
                           as_of: dt.datetime | str = AS_OF) -> DataFrame:
    now = F.lit(str(as_of)).cast("timestamp_ntz")
    waiting = distinct_rows(order_headers, "order_headers", ["order_status"],
                            where=F.col("order_status").isin(OPEN_STATUSES)
                            & F.col("order_delivered_carrier_date").isNull())
    overdue = distinct_rows(order_items, "order_items", ["seller_id", "shipping_limit_date", "price"],
                            where=F.col("shipping_limit_date") < now)
    return (overdue.join(waiting, "order_id")
            .groupBy("order_id", "seller_id", "order_status")
            .agg(F.min("shipping_limit_date").alias("shipping_limit_date"),
                 F.count(F.lit(1)).alias("units"), money_sum("price"))
            .select("order_id", "seller_id", "order_status", "shipping_limit_date",
                    F.floor(micros_between("shipping_limit_date", now) / MICROS_PER_DAY)
                    .cast("int").alias("days_overdue"), "units", "price"))


def seller_handoff_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours from approval to carrier handoff and the late share, per seller and month."""
    return build_seller_handoff_times(read_table(spark, base_dir, "order_items"),
                                      read_table(spark, base_dir, "order_headers"))


def overdue_handoffs(spark: SparkSession, base_dir: str,
                     as_of: dt.datetime | str = AS_OF) -> DataFrame:
    """Open orders that a seller should have handed to the carrier before `as_of`."""
    return build_overdue_handoffs(read_table(spark, base_dir, "order_headers"),
                                  read_table(spark, base_dir, "order_items"), as_of)


# Reference SQL over the tables as views.

SELLER_HANDOFF_TIMES_SQL = """
WITH handoff AS (
  SELECT i.seller_id, date_trunc('month', h.order_purchase_timestamp)::DATE AS month,
         any_value(epoch_us(h.order_delivered_carrier_date) - epoch_us(h.order_approved_at)) / 3.6e9 AS hours,
         any_value(h.order_delivered_carrier_date) > min(i.shipping_limit_date) AS late
  FROM (SELECT DISTINCT * FROM order_items) i JOIN (SELECT DISTINCT * FROM order_headers) h USING (order_id)
  WHERE h.order_delivered_carrier_date IS NOT NULL
  GROUP BY i.order_id, i.seller_id, h.order_purchase_timestamp)
SELECT seller_id, month, count(*) AS handoffs,
       quantile_disc(hours::DOUBLE, 0.5) AS median_hours, quantile_disc(hours::DOUBLE, 0.9) AS p90_hours,
       count(*) FILTER (late) AS late_handoffs, count(*) FILTER (late) / count(*)::DOUBLE AS late_share
FROM handoff GROUP BY ALL
"""

OVERDUE_HANDOFFS_SQL = f"""
SELECT i.order_id, i.seller_id, h.order_status, min(i.shipping_limit_date) AS shipping_limit_date,
       ((epoch_us(TIMESTAMP '{AS_OF}') - epoch_us(min(i.shipping_limit_date))) // 86400000000)::INT AS days_overdue,
       count(*) AS units, sum(i.price)::DECIMAL(28,2) AS price
FROM (SELECT DISTINCT * FROM order_items) i JOIN (SELECT DISTINCT * FROM order_headers) h USING (order_id)
WHERE h.order_status IN ('created', 'approved', 'invoiced', 'processing')
  AND h.order_delivered_carrier_date IS NULL AND i.shipping_limit_date < TIMESTAMP '{AS_OF}'
GROUP BY i.order_id, i.seller_id, h.order_status
"""
