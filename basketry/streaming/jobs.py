"""Streaming jobs: item rollup, order de-duplication, daily purchase
windows, current state of orders from drop files, and incremental ingest of
drop files.

Each `start_*` function starts a query and returns it; each `run_*`
function runs a query until the available input is consumed and returns
the result table. Sources are folders (or globs) of Parquet files; new files
are picked up as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry.operators.rollup import item_rollup
from basketry.schemas import (FEED_LINES, ITEM_GROUP_KEY, MONEY_SUM, ORDER_HEADERS,
                              ORDER_ITEMS, struct)
from basketry.session import checkpointed, prepare_streaming, work_dir
from basketry.sources.current_orders import newest_orders
from basketry.sources.drop_tables import load_drop_files, merge_loads, read_drop_table
from basketry.streaming.changelog import BATCH, batch_writer, latest_per_key, read_batches

ROLLUP_SCHEMA = struct(*[(f.name, f.dataType) for f in ORDER_ITEMS.fields
                         if f.name in ITEM_GROUP_KEY],
                       ("itens_count", T.LongType()), ("price", MONEY_SUM),
                       ("freight_value", MONEY_SUM))
WINDOW_SCHEMA = struct(("window_start", T.TimestampNTZType()),
                       ("window_end", T.TimestampNTZType()),
                       ("orders", T.LongType()), ("delivered", T.LongType()))


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(df: DataFrame, checkpoint: str, once: bool, mode: str = "update",
           batch_fn=None, sink_path: str | None = None) -> StreamingQuery:
    prepare_streaming(df.sparkSession)
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format("parquet").start(sink_path)


def start_item_rollup(spark: SparkSession, source: str, table: str, checkpoint: str,
                      once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Running units, price and freight per item group.

    No watermark: a late row of any age still updates its group, so the
    state keeps one entry per item group. Update mode emits only the groups
    a batch changed.
    """
    rollup = item_rollup(read_stream(spark, source, ORDER_ITEMS, files_per_batch))
    return _start(rollup, checkpoint, once, batch_fn=batch_writer(table))


def read_item_rollup(spark: SparkSession, table: str) -> DataFrame:
    return latest_per_key(spark, table, ROLLUP_SCHEMA, ITEM_GROUP_KEY)


def start_order_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Append each order once to a Parquet table, however late a repeat
    arrives. The seen order ids live in the query state, which is kept
    across restarts with the checkpoint; the file sink commits each batch
    exactly once."""
    orders = read_stream(spark, source, ORDER_HEADERS, files_per_batch)
    return _start(orders.dropDuplicates(["order_id"]), checkpoint, once, mode="append",
                  sink_path=sink)


def start_daily_purchase_windows(spark: SparkSession, source: str, table: str,
                                 checkpoint: str, once: bool = True,
                                 files_per_batch: int | None = None) -> StreamingQuery:
    """Orders and delivered orders per calendar day of purchase.

    A repeated order row is dropped by the de-duplication state before it
    reaches the window counts. No watermark, so rows arriving after later
    days still count in their own window.
    """
    orders = read_stream(spark, source, ORDER_HEADERS, files_per_batch)
    windows = (orders.dropDuplicates(["order_id"])
               .groupBy(F.window("order_purchase_timestamp", "1 day"))
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.count(F.when(F.col("order_status") == "delivered", 1)).alias("delivered"))
               .select(F.col("window.start").alias("window_start"),
                       F.col("window.end").alias("window_end"), "orders", "delivered"))
    return _start(windows, checkpoint, once, batch_fn=batch_writer(table))


def read_daily_purchase_windows(spark: SparkSession, table: str) -> DataFrame:
    return latest_per_key(spark, table, WINDOW_SCHEMA, ["window_start"])


def _load_batch(root: str):
    """Keep a batch's lines, then load the files they belong to from all lines so far."""
    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.select(*FEED_LINES.fieldNames()).write.mode("overwrite").partitionBy("drop_date")
         .parquet(f"{root}/lines/{BATCH}={batch_id}"))
        lines = read_batches(spark, f"{root}/lines", FEED_LINES)
        touched = lines.where(F.col(BATCH) == batch_id).select("drop_date", "file_name").distinct()
        whole = (lines.where(F.col(BATCH) <= batch_id).join(touched, ["drop_date", "file_name"], "left_semi")
                 .dropDuplicates(["file_name", "line_no"]))
        load_drop_files(checkpointed(whole.select(*FEED_LINES.fieldNames())), f"{root}/tables")
        merge_loads(spark, f"{root}/tables")
    return load


def start_drop_files_ingest(spark: SparkSession, source: str, root: str, checkpoint: str,
                            feed: str | None = None, once: bool = True,
                            files_per_batch: int | None = None) -> StreamingQuery:
    """Load drop files, or those of one feed, into tables under `root` as their lines arrive.

    A batch takes all lines that have arrived, unless `files_per_batch` says less. Each
    batch parses every drop file that it touches, so many small ones cost far more.

    The lines of a drop file may arrive in any order, in several table files and
    batches. Lines are kept, and with each batch its drop files are parsed again
    from all their lines; what they gave before is replaced in one step. A batch
    that is replayed after a stop replaces its own rows in the same way, so no
    record is lost or repeated and readers never miss one in between.
    """
    lines = read_stream(spark, source, FEED_LINES, files_per_batch)
    if feed:
        lines = lines.where(F.col("feed") == feed)
    return _start(lines, checkpoint, once, batch_fn=_load_batch(root))


def read_ingested(spark: SparkSession, root: str, table: str = "records") -> DataFrame:
    """A table of the ingest: records, quarantine, ledger or a feed's name."""
    return read_drop_table(spark, f"{root}/tables", table)


def read_orders_current_state(spark: SparkSession, root: str) -> DataFrame:
    """The newest state of every order in the orders files ingested so far."""
    return newest_orders(read_ingested(spark, root, "orders")).drop("line_no", "file_name")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Jobs over a folder holding the tables as <name>.parquet: each streams the
# table file, writes its result under a new folder of the checkpoint root
# and returns the result table once the available input is consumed.

def table_source(base_dir: str, name: str) -> str:
    """A file-stream source matching exactly one table file of a folder."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def streaming_item_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item rollup kept current while order items stream in."""
    root = work_dir(spark, "streaming_item_rollup")
    run_to_end(start_item_rollup(spark, table_source(base_dir, "order_items"),
                                 f"{root}/table", f"{root}/checkpoint"))
    return read_item_rollup(spark, f"{root}/table")


def streaming_order_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order passed through once while order headers stream in."""
    root = work_dir(spark, "streaming_order_dedup")
    run_to_end(start_order_dedup(spark, table_source(base_dir, "order_headers"),
                                 f"{root}/table", f"{root}/checkpoint"))
    return spark.read.schema(ORDER_HEADERS).parquet(f"{root}/table")


def streaming_daily_purchase_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per purchase day while order headers stream in."""
    root = work_dir(spark, "streaming_daily_purchase_windows")
    run_to_end(start_daily_purchase_windows(spark, table_source(base_dir, "order_headers"),
                                            f"{root}/table", f"{root}/checkpoint"))
    return read_daily_purchase_windows(spark, f"{root}/table")


def streaming_orders_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every order while orders drop files stream in."""
    root = work_dir(spark, "streaming_orders_current_state")
    run_to_end(start_drop_files_ingest(spark, table_source(base_dir, "feed_lines"), root,
                                       f"{root}/checkpoint", feed="orders"))
    return read_orders_current_state(spark, root)


def drop_files_incremental_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid drop-file record ingested once, as a list of fields."""
    root = work_dir(spark, "drop_files_incremental_ingest")
    run_to_end(start_drop_files_ingest(spark, table_source(base_dir, "feed_lines"), root,
                                       f"{root}/checkpoint"))
    return read_ingested(spark, root)


# Reference SQL of the final results over the tables as views.

STREAMING_ORDER_DEDUP_SQL = "SELECT DISTINCT * FROM order_headers"

STREAMING_DAILY_PURCHASE_WINDOWS_SQL = """
SELECT date_trunc('day', order_purchase_timestamp) AS window_start,
       date_trunc('day', order_purchase_timestamp) + INTERVAL 1 DAY AS window_end,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered') AS delivered
FROM order_headers GROUP BY 1, 2
"""
