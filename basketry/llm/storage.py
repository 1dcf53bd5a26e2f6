"""Intermediate tables in the shared work folder, and joins planned by measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import work_dir

# A side of at most this many narrow rows is sent to every executor: some
# tens of megabytes. A larger one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000
# Most text that Spark hands to a Python worker at once. Its own limit of 64 MB
# counts for every task and is held twice, by the executor and by the worker.
ARROW_BATCH_BYTES = 8 << 20


def limit_arrow_batches(spark: SparkSession) -> None:
    """From now on hand Python workers batches of a few megabytes, or less if the session says so."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(setting).rstrip("b")) > ARROW_BATCH_BYTES:
        spark.conf.set(setting, f"{ARROW_BATCH_BYTES}b")


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new folder under spark.checkpoint.dir and read back.

    Later steps read only the columns they need, and a lost executor costs a
    reread instead of a rerun.
    """
    limit_arrow_batches(df.sparkSession)
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """`df`, marked for broadcast only when a count shows that it is small.

    `df` should be a stored table of a few numbers per row, so that counting
    it costs little.
    """
    return F.broadcast(df) if df.count() <= rows else df
