"""Ranks over a whole table without funnelling it into one task.

A window with no PARTITION BY sorts every row in a single task. Instead the
rows are range-partitioned on the sort key, numbered inside each partition,
and shifted by the row counts of all earlier partitions. The offsets table
has one row per partition, so broadcasting it is bounded by the partition
count, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_global_row_number(df: DataFrame, order: list[Column], name: str,
                           total_name: str | None = None) -> DataFrame:
    """Add `name` = 1-based position of each row in `order`.

    `order` must be a total order (break ties with a unique column) for the
    numbering to be reproducible. The numbered rows are checkpointed to the
    session's checkpoint folder so both uses of them see the same positions.
    With `total_name`, also add the total row count.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = (ordered
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    per_part = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"),
                                             F.min("_pos").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    if total_name:
        offsets = offsets.withColumn(
            total_name, F.sum("_rows").over(Window.orderBy("_part").rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing)))
    result = numbered.join(F.broadcast(offsets.drop("_rows")), "_part", "inner").withColumn(
        name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
    return result.drop("_part", "_pos", "_first", "_offset")
