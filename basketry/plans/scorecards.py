"""Reports that set several measures side by side: sellers by month, open orders by
day, and sales with all subtotals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.dates import month_start
from basketry.plans.common import dimension, distinct_rows, money_sum
from basketry.schemas import MONEY_SUM
from basketry.sources.tables import read_table

AS_OF = "2018-10-18"
MEASURES = ["revenue", "on_time_handoff_share", "on_time_delivery_share", "avg_score"]
SALES_DIMENSIONS = ["month", "customer_state", "product_category_name"]
OPEN_STATES = ["awaiting_approval", "awaiting_handoff", "in_transit", "past_estimate"]


def _share(holds: Column, of: Column) -> Column:
    """The share of rows where `holds`, among those where `of`; null over none."""
    return F.avg(F.when(of, holds.cast("int")))


def build_seller_scorecard_monthly(order_items: DataFrame, order_headers: DataFrame,
                                   order_reviews: DataFrame) -> DataFrame:
    """Items and reviews are brought to one row per order first, so the joins match at
    most one row on each side however many a seller has."""
    sold = (distinct_rows(order_items, "order_items", ["seller_id", "shipping_limit_date", "price"])
            .groupBy("order_id", "seller_id").agg(money_sum("price"), F.min("shipping_limit_date").alias("limit")))
    scores = (distinct_rows(order_reviews, "order_reviews", ["review_score"], where=F.col("review_score").isNotNull())
              .groupBy("order_id").agg(F.sum("review_score").alias("score"), F.count(F.lit(1)).alias("reviews")))
    orders = distinct_rows(order_headers, "order_headers", [
        "order_status", "order_purchase_timestamp", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date"])
    carried, arrived = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    months = (sold.join(orders, "order_id").join(scores, "order_id", "left")
              .groupBy("seller_id", month_start("order_purchase_timestamp").alias("month")).agg(
        money_sum("price", "revenue"),
        _share(carried <= F.col("limit"), carried.isNotNull()).alias("on_time_handoff_share"),
        _share(F.to_date(arrived) <= F.to_date("order_estimated_delivery_date"),
               (F.col("order_status") == "delivered") & arrived.isNotNull()).alias("on_time_delivery_share"),
        (F.sum("score").cast("double") / F.sum("reviews")).alias("avg_score")))
    # One row per month and seller, so a seller of any size is a short window.
    earlier = Window.partitionBy("seller_id").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    return months.select("*", *[
        F.when(follows, F.col(m) - F.lag(m).over(earlier)).cast(MONEY_SUM if m == "revenue" else "double")
        .alias(f"{m}_change") for m in MEASURES])


def build_open_orders_daily(order_headers: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """An order enters and leaves each state once. These steps are counted per day and
    added up along the calendar, so no order is repeated for every day it is open."""
    ended_undated = F.col("order_status").isin("canceled", "unavailable") | (
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull())
    orders = distinct_rows(order_headers, "order_headers", [
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date"], where=~ended_undated)
    orders = orders.select(*[F.to_date(c).alias(name) for name, c in (
        ("bought", "order_purchase_timestamp"), ("approved", "order_approved_at"),
        ("carried", "order_delivered_carrier_date"), ("arrived", "order_delivered_customer_date"),
        ("late", F.date_add("order_estimated_delivery_date", 1)))])
    bought, approved, carried, arrived, late = [F.col(c) for c in orders.columns]
    # First day in each state and first day after it; greatest and least skip nulls.
    stays = [(bought, F.least(approved, carried, arrived)),
             (F.when(approved.isNotNull(), F.greatest(bought, approved)), F.least(carried, arrived)),
             (F.when(carried.isNotNull(), F.greatest(bought, carried)), arrived),
             (F.greatest(bought, late), arrived)]
    steps = []
    for state, (begin, end) in zip(OPEN_STATES, stays):
        stayed = begin.isNotNull() & (end.isNull() | (end > begin))
        steps += [F.struct(F.when(stayed, day).alias("day"), F.lit(state).alias("state"), F.lit(step).alias("step"))
                  for day, step in ((begin, 1), (end, -1))]
    last = F.lit(str(as_of)).cast("date")
    changes = (orders.select(F.explode(F.array(*steps)).alias("s")).select("s.*").where(F.col("day") <= last)
               .groupBy("day").agg(*[F.sum(F.when(F.col("state") == s, F.col("step"))).alias(s) for s in OPEN_STATES]))
    days = orders.agg(F.min("bought").alias("first")).where(F.col("first") <= last).select(
        F.explode(F.sequence("first", last)).alias("day"))
    # One row per calendar day, whatever the number of orders.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).cast("bigint").alias(s) for s in OPEN_STATES])


def _mark_distinct(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Mark one row of each `key` within every combination of values of each subset of the
    sales dimensions. The sum of a subset's marks is then its number of distinct keys.

    The marks are `name`_0 to `name`_7, numbered as grouping_id() numbers the subsets. A row
    is marked if the row before it has other values; each subset begins one of three orders.
    """
    for turn in range(3):
        dimensions = SALES_DIMENSIONS[turn:] + SALES_DIMENSIONS[:turn]
        in_order, marks = Window.partitionBy(key).orderBy(*dimensions), {}
        for size in range(4) if turn == 0 else (1, 2):
            values = F.struct(key, *dimensions[:size])
            new = ~F.lag(values).over(in_order).eqNullSafe(values) & F.col(key).isNotNull()
            left_out = sum(4 >> SALES_DIMENSIONS.index(c) for c in dimensions[size:])
            marks[f"{name}_{left_out}"] = new.cast("int")
        rows = rows.withColumns(marks)
    return rows


def _sales_sums(*marked: str) -> list[Column]:
    """Sums of the marks and of the measures of sales."""
    marks = [f"{name}_{left_out}" for name in marked for left_out in range(8)]
    return [*[F.sum(c).alias(c) for c in (*marks, "units")], money_sum("revenue"), money_sum("freight")]


def build_sales_cube_monthly(order_items: DataFrame, order_headers: DataFrame, customers: DataFrame,
                             products: DataFrame) -> DataFrame:
    """Distinct orders and buyers are marked before the subtotals, so that everything can be
    added up per month, state and category first and only these sums are repeated eight times."""
    orders = (distinct_rows(order_headers, "order_headers", ["customer_id", "order_purchase_timestamp"])
              .join(dimension(customers).select("customer_id", "customer_unique_id", "customer_state"),
                    "customer_id", "left")
              .select("order_id", "customer_unique_id", "customer_state",
                      month_start("order_purchase_timestamp").alias("month")))
    bought = (distinct_rows(order_items, "order_items", ["product_id", "price", "freight_value"])
              .join(dimension(products).select("product_id", "product_category_name"), "product_id", "left")
              .groupBy("order_id", "product_category_name")
              .agg(F.count(F.lit(1)).alias("units"), money_sum("price", "revenue"),
                   money_sum("freight_value", "freight", zero_if_empty=True)))
    sales = (_mark_distinct(bought.join(orders, "order_id"), "order_id", "orders")
             .groupBy("customer_unique_id", *SALES_DIMENSIONS).agg(*_sales_sums("orders")))
    # A buyer of any number of orders has one row per month, state and category here.
    sums = (_mark_distinct(sales, "customer_unique_id", "buyers")
            .groupBy(*SALES_DIMENSIONS).agg(*_sales_sums("orders", "buyers")))
    return (sums.cube(*SALES_DIMENSIONS).agg(
        *[(F.grouping(c) == 0).alias(name)
          for name, c in zip(("by_month", "by_state", "by_category"), SALES_DIMENSIONS)],
        *[F.coalesce(*[F.when(F.grouping_id() == left_out, F.sum(f"{name}_{left_out}")) for left_out in range(8)])
          .alias(name) for name in ("orders", "buyers")],
        F.sum("units").alias("units"), money_sum("revenue"), money_sum("freight"))
        .select("by_month", "by_state", "by_category", *SALES_DIMENSIONS,
                "orders", "buyers", "units", "revenue", "freight"))


def seller_scorecard_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, punctuality and review score per seller and month, with their changes."""
    return build_seller_scorecard_monthly(*[read_table(spark, base_dir, name) for name in (
        "order_items", "order_headers", "order_reviews")])


def open_orders_daily(spark: SparkSession, base_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Orders open at the end of each day up to `as_of`, by what they wait for."""
    return build_open_orders_daily(read_table(spark, base_dir, "order_headers"), as_of)


def sales_cube_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales by month, customer state and category with all subtotals."""
    return build_sales_cube_monthly(*[read_table(spark, base_dir, name) for name in (
        "order_items", "order_headers", "customers", "products")])


# Reference SQL over the tables as views.

SELLER_SCORECARD_MONTHLY_SQL = """
WITH s AS (SELECT order_id, seller_id, sum(price) AS price, min(shipping_limit_date) AS lim
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY ALL),
r AS (SELECT order_id, sum(review_score) AS score, count(review_score) AS n
      FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY ALL),
m AS (SELECT seller_id, date_trunc('month', order_purchase_timestamp)::DATE AS month,
        sum(price)::DECIMAL(28,2) AS revenue,
        avg((order_delivered_carrier_date <= lim)::INT) AS handoff,
        avg((order_delivered_customer_date::DATE <= order_estimated_delivery_date::DATE)::INT)
          FILTER (order_status = 'delivered') AS delivery,
        sum(score)::DOUBLE / nullif(sum(n), 0) AS score
      FROM s JOIN (SELECT DISTINCT * FROM order_headers) USING (order_id) LEFT JOIN r USING (order_id) GROUP BY ALL)
SELECT m.seller_id, m.month, m.revenue, m.handoff AS on_time_handoff_share, m.delivery AS on_time_delivery_share,
       m.score AS avg_score, (m.revenue - p.revenue)::DECIMAL(28,2) AS revenue_change,
       m.handoff - p.handoff AS on_time_handoff_share_change, m.delivery - p.delivery AS on_time_delivery_share_change,
       m.score - p.score AS avg_score_change
FROM m LEFT JOIN m p ON p.seller_id = m.seller_id AND p.month + INTERVAL 1 MONTH = m.month
"""

OPEN_ORDERS_DAILY_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp::DATE AS b, order_approved_at::DATE AS a,
             order_delivered_carrier_date::DATE AS c, order_delivered_customer_date::DATE AS d,
             order_estimated_delivery_date::DATE AS e
           FROM order_headers WHERE order_status NOT IN ('canceled', 'unavailable')
             AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)),
days AS (SELECT unnest(generate_series((SELECT min(b) FROM o), DATE '{AS_OF}', INTERVAL 1 DAY))::DATE AS day)
SELECT day, count(*) FILTER (b IS NOT NULL AND coalesce(c > day, true) AND coalesce(a > day, true)) AS awaiting_approval,
       count(*) FILTER (coalesce(c > day, true) AND a <= day) AS awaiting_handoff,
       count(*) FILTER (c <= day) AS in_transit, count(*) FILTER (e < day) AS past_estimate
FROM days LEFT JOIN o ON b <= day AND coalesce(d > day, true) GROUP BY day
"""

SALES_CUBE_MONTHLY_SQL = """
SELECT grouping(month) = 0 AS by_month, grouping(customer_state) = 0 AS by_state,
       grouping(product_category_name) = 0 AS by_category, month, customer_state, product_category_name,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS buyers, count(*) AS units,
       sum(price)::DECIMAL(28,2) AS revenue, sum(coalesce(freight_value, 0))::DECIMAL(28,2) AS freight
FROM (SELECT i.*, date_trunc('month', order_purchase_timestamp)::DATE AS month, customer_state,
             customer_unique_id, product_category_name
      FROM (SELECT DISTINCT * FROM order_items) i JOIN (SELECT DISTINCT * FROM order_headers) USING (order_id)
      LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id))
GROUP BY CUBE (month, customer_state, product_category_name)
"""
