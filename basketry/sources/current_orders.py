"""A stored table that holds the newest record of every order.

Orders lie in buckets by a hash of their id, each bucket in a folder of its own. A
merge rewrites only the buckets in which a record is new, and publishes them all
in one step. Each record keeps the drop date, file and line that it came from, so
records may be merged in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.schemas import ORDER_HEADERS, struct
from basketry.session import checkpointed
from basketry.sources.versions import new_folder, publish, published

# One task writes a bucket, so a table of some terabytes needs thousands. A table keeps its number.
BUCKETS = 64
BUCKET = "bucket"
VERSION = ["drop_date", "line_no", "file_name"]
CURRENT_ORDERS: T.StructType = struct(
    *[(f.name, f.dataType) for f in ORDER_HEADERS.fields],
    ("drop_date", T.DateType()), ("line_no", T.LongType()), ("file_name", T.StringType()))


def newest_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id: the record of the latest drop, then of the highest
    line number (the file name breaks a remaining tie)."""
    record = F.struct(*[c for c in CURRENT_ORDERS.fieldNames() if c != "order_id"])
    return (orders.groupBy("order_id").agg(F.max_by(record, F.struct(*VERSION)).alias("_newest"))
            .select("order_id", "_newest.*"))


def read_current_orders(spark: SparkSession, root: str, buckets: set[str] | None = None) -> DataFrame:
    """The newest record of every order, or of those in some buckets."""
    folders = [folder for name, folder in published(spark, root).items() if buckets is None or name in buckets]
    if not folders:
        return spark.createDataFrame([], CURRENT_ORDERS)
    return spark.read.schema(CURRENT_ORDERS).parquet(*folders)


def _buckets_of(orders: DataFrame) -> set[str]:
    return {str(row[0]) for row in orders.select(BUCKET).distinct().collect()}


def merge_orders(orders: DataFrame, root: str, buckets: int = BUCKETS) -> set[str]:
    """Insert new orders into the table under `root` and replace older records of known ones.

    `orders` has the columns of `CURRENT_ORDERS`; others are ignored. Returns the
    names of the rewritten buckets: none when every record was merged before or is
    older than the stored one.
    """
    spark = orders.sparkSession
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")
    updates = checkpointed(newest_orders(orders).withColumn(BUCKET, bucket))
    known = read_current_orders(spark, root, _buckets_of(updates)).select("order_id", F.struct(*VERSION).alias("_known"))
    updates = checkpointed(updates.join(known, "order_id", "left")
                           .where(F.col("_known").isNull() | (F.struct(*VERSION) > F.col("_known"))).drop("_known"))
    changed = _buckets_of(updates)
    if changed:
        folder = new_folder(root, "buckets")
        merged = newest_orders(read_current_orders(spark, root, changed).unionByName(updates.drop(BUCKET)))
        merged.withColumn(BUCKET, bucket).repartition(BUCKET).write.partitionBy(BUCKET).parquet(folder)
        publish(spark, root, {name: f"{folder}/{BUCKET}={name}" for name in changed})
    return changed
