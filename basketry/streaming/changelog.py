"""A keyed result table written as one folder per micro-batch.

`foreachBatch` writes each batch's changed rows to `<table>/batch_id=N`
with overwrite, so a replayed batch replaces its own output and never
doubles it. Readers take, per key, the row (or rows) of the newest batch
that touched the key. Only changed keys are written per batch, so the cost
of a batch follows the batch, not the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def batch_writer(table_path: str,
                 transform: Callable[[DataFrame, int], DataFrame] | None = None
                 ) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each (transformed) batch to its own
    partition folder, replacing that folder on replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch, batch_id) if transform else batch
        rows.write.mode("overwrite").parquet(f"{table_path}/{BATCH}={batch_id}")
    return write


def with_batch(schema: T.StructType) -> T.StructType:
    """A copy of `schema` with the batch_id partition column added."""
    return T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])


def read_batches(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """All batch folders of a changelog table, with their batch_id."""
    return spark.read.schema(with_batch(schema)).parquet(table_path)


def latest_per_key(spark: SparkSession, table_path: str, schema: T.StructType,
                   keys: list[str]) -> DataFrame:
    """Per key, the row written by the newest batch (one row per key)."""
    rows = read_batches(spark, table_path, schema)
    record = F.struct(*[c for c in schema.fieldNames() if c not in keys])
    return (rows.groupBy(*keys).agg(F.max_by(record, F.col(BATCH)).alias("_r"))
            .select(*keys, "_r.*"))


def latest_batch_rows(spark: SparkSession, table_path: str, schema: T.StructType,
                      key: str) -> DataFrame:
    """Per key, all rows of the newest batch that wrote the key."""
    rows = read_batches(spark, table_path, schema)
    newest = Window.partitionBy(key)
    return (rows.withColumn("_newest", F.max(BATCH).over(newest))
            .where(F.col(BATCH) == F.col("_newest"))
            .select(*schema.fieldNames()))
