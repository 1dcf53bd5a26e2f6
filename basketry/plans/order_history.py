"""What changed from drop to drop: states of each order, and rows of the order fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.plans.drop_files import drop_order_fact, ingest_order_lines
from basketry.schemas import ORDER_FACT, ORDER_HEADERS
from basketry.session import work_dir
from basketry.sources.sinks import read_snapshot, write_daily_snapshot
from basketry.sources.tables import read_table

STATE_COLUMNS = ORDER_HEADERS.fieldNames()
ROW_COLUMNS = [c for c in ORDER_FACT.fieldNames() if c != "load_date"]


def add_drops(orders: DataFrame, table_path: str) -> None:
    """Store what each drop says about its orders, one partition per drop_date.

    `orders` holds whole drops. Of several records of an order in a drop the one
    with the highest line number counts, then the greatest file name. A drop
    that is added again replaces its own partition with the same rows.
    """
    last = F.max_by(F.struct(*[c for c in STATE_COLUMNS if c != "order_id"]), F.struct("line_no", "file_name"))
    (orders.groupBy("drop_date", "order_id").agg(last.alias("state"))
     .select("order_id", "state.*", "drop_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("drop_date").parquet(table_path))


def order_states(records: DataFrame) -> DataFrame:
    """The states each order passed through, with the dates between which each held.

    A record equal to the one before opens no new state. A window per order holds
    at most one row per drop.
    """
    by_drop = Window.partitionBy("order_id").orderBy("drop_date")
    state = F.struct(*STATE_COLUMNS)
    opened = (records.withColumn("before", F.lag(state).over(by_drop))
              .where(~state.eqNullSafe(F.col("before"))))
    return opened.select(*STATE_COLUMNS, F.col("drop_date").alias("valid_from"),
                         F.lead("drop_date").over(by_drop).alias("valid_to"))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of two order facts that occur more often in one: added and removed copies.

    Whole rows are compared, except for load_date; nulls equal nulls.
    """
    both = (before.select(*ROW_COLUMNS, F.lit(-1).alias("side"))
            .union(after.select(*ROW_COLUMNS, F.lit(1).alias("side"))))
    return (both.groupBy(*ROW_COLUMNS).agg(F.sum("side").alias("more")).where("more != 0")
            .select(*ROW_COLUMNS, F.greatest("more", F.lit(0)).alias("added"),
                    F.greatest(-F.col("more"), F.lit(0)).alias("removed")))


def changes_per_order(changes: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows before and after, added and removed, of each order in `changes`."""
    changed = changes.groupBy("order_id").agg(F.sum("added").alias("added_rows"), F.sum("removed").alias("removed_rows"))
    counts = [rows.groupBy("order_id").agg(F.count(F.lit(1)).alias(name))
              for rows, name in ((before, "rows_before"), (after, "rows_after"))]
    return (changed.join(counts[0], "order_id", "left").join(counts[1], "order_id", "left")
            .select("order_id", F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
                    F.coalesce("rows_after", F.lit(0)).alias("rows_after"), "added_rows", "removed_rows"))


def order_state_history(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Every state of every order in the daily drops, from the stored history table."""
    table_path = table_path or work_dir(spark, "order-history")
    orders = ingest_order_lines(spark, base_dir)
    add_drops(orders, table_path)
    schema = orders.select(*STATE_COLUMNS, "drop_date").schema
    return order_states(spark.read.schema(schema).parquet(table_path))


def order_fact_snapshot_diff(spark: SparkSession, base_dir: str, first: dt.date | str | None = None,
                             second: dt.date | str | None = None, output: str | None = None) -> DataFrame:
    """Rows of the order fact added and removed between two daily snapshots, per order.

    The dates default to the two latest drops. The snapshots are compared as
    stored, and the changed rows are written to `<output>/changes`.
    """
    feed_lines = read_table(spark, base_dir, "feed_lines")
    if first is None or second is None:
        latest = [r[0] for r in feed_lines.select("drop_date").distinct().orderBy(F.desc("drop_date")).limit(2).collect()]
        first, second = first or latest[-1], second or latest[0]
    output = output or work_dir(spark, "snapshot-diff")
    for day in dict.fromkeys([str(first), str(second)]):
        write_daily_snapshot(drop_order_fact(feed_lines, day), f"{output}/snapshots", day)
    before, after = (read_snapshot(spark, f"{output}/snapshots", ORDER_FACT, day) for day in (first, second))
    changed_rows(before, after).write.mode("overwrite").parquet(f"{output}/changes")
    return changes_per_order(spark.read.parquet(f"{output}/changes"), before, after)
