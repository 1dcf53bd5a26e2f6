"""Inputs shared by the reports: deduplicated tables and per-order facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.schemas import MONEY_SUM


# Columns on which repeated rows of each fact table agree: two rows equal on
# these are copies of each other.
COPY_KEYS = {
    "order_headers": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["order_id", "review_id"],
}


def distinct_rows(df: DataFrame, table: str, columns: list[str] | None = None,
                  where: Column | None = None) -> DataFrame:
    """Rows of one of the fact tables with repeats removed.

    Repeats agree on the table's copy key. Name the `columns` that the caller
    needs and the filter to apply first: then the filter reaches the Parquet
    scan and repeats go in a hash aggregate, without a sort. Without columns
    one row per key is kept whole.
    """
    rows = df if where is None else df.where(where)
    if columns is None:
        return rows.dropDuplicates(COPY_KEYS[table])
    return rows.select(*dict.fromkeys([*COPY_KEYS[table], *columns])).distinct()


def dimension(df: DataFrame) -> DataFrame:
    """A dimension table (customers, sellers or products), as it is.

    These tables never repeat their key column, so no row can be repeated
    exactly and there is nothing to remove. Passing them through unchanged
    avoids reading their unused columns and shuffling them, and leaves a
    small dimension free to be broadcast.
    """
    return df


def money_sum(column: str, alias: str | None = None, zero_if_empty: bool = False):
    """Sum of a DECIMAL(18,2) column as DECIMAL(28,2)."""
    total = F.sum(column).cast(MONEY_SUM)
    if zero_if_empty:
        total = F.coalesce(total, F.lit(0).cast(MONEY_SUM))
    return total.alias(alias or column)


def order_dates(order_headers: DataFrame) -> DataFrame:
    """(order_id, order_purchase_timestamp) of distinct order rows."""
    return distinct_rows(order_headers, "order_headers", ["order_purchase_timestamp"])


def order_values(order_items: DataFrame) -> DataFrame:
    """Per order: sum of price plus freight (null freight as 0) over the
    distinct item rows."""
    items = distinct_rows(order_items, "order_items", ["price", "freight_value"])
    return items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.coalesce("freight_value", F.lit(0)))
        .cast(MONEY_SUM).alias("order_value"))


def person_orders(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order of a known customer with the person (customer_unique_id)
    and the customer's state: one row per distinct order."""
    orders = distinct_rows(order_headers, "order_headers",
                           ["customer_id", "order_purchase_timestamp"])
    people = dimension(customers).select(
        "customer_id", "customer_unique_id", "customer_state")
    return orders.join(people, "customer_id", "inner")
