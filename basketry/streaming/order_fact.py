"""Keep the order fact current while the seven order tables stream in.

One streaming query reads all seven tables as file streams, tagged and
unioned. Each micro-batch

1. reads the streams once and stores its new rows per table in a new folder,
2. finds the orders it touches: orders with a new header, item, payment or
   review row, and orders linked to a new customer, seller or product,
3. rebuilds the order fact for just those orders from its own rows and the
   earlier ones of these orders, and writes it to the same folder, with the
   touched ids,
4. publishes the folder in one step. A batch that is replayed after that is
   skipped, and one that stopped before leaves nothing that anyone reads.

Readers take each order's rows from the newest batch that touched it. Rows
only ever arrive, so an order's newest rebuild is complete: a row that came
late is never lost (its order is rebuilt) and none is emitted twice (older
rebuilds of the order are superseded).

Ten folders of batches are written together as one of the next level, ten of those
as one of the level above, and so on. Readers therefore open a few dozen folders
however many batches there were, and a row is rewritten once per level.

Rows of the four order tables are stored with a bucket number, a hash of
order_id, and sorted by it inside each file, so every Parquet row group
covers a narrow range of buckets. A rebuild lists the buckets of its touched
orders (at most ORDER_BUCKETS numbers reach the driver) and filters on them;
the scan skips row groups whose bucket range misses them, so a batch
touching few orders reads a matching share of large history files. Orders touched
through a new customer, seller or product are found by scanning earlier
headers or items, which is done only when the batch carries such rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry.plans.daily_run import run_date
from basketry.plans.order_fact import build_order_fact
from basketry.schemas import ORDER_FACT, TABLE_SCHEMAS, struct
from basketry.session import prepare_streaming, work_dir
from basketry.sources.tables import OrderTables
from basketry.sources.versions import new_folder, publish, published
from basketry.streaming.changelog import BATCH, with_batch
from basketry.streaming.jobs import run_to_end, table_source

TABLES = list(OrderTables.__dataclass_fields__)
ORDER_TABLES = ["order_headers", "order_items", "order_payments", "order_reviews"]
TAG = "_table"
BUCKET = "order_bucket"
ORDER_BUCKETS = 256
MOST_FOLDERS = 10
TOUCHED = struct(("order_id", T.StringType()), (BATCH, T.LongType()))


def order_bucket(order_id: str = "order_id"):
    """The storage bucket of an order: a hash of its id."""
    return F.pmod(F.xxhash64(F.col(order_id)), F.lit(ORDER_BUCKETS)).cast("int")


def tagged_streams(spark: SparkSession, sources: dict[str, str]) -> DataFrame:
    streams = None
    for name in TABLES:
        stream = (spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(sources[name])
                  .withColumn(TAG, F.lit(name)))
        streams = stream if streams is None else streams.unionByName(
            stream, allowMissingColumns=True)
    return streams


def stored_schema(name: str) -> T.StructType:
    """The columns of an order table as stored, with their bucket."""
    return T.StructType([*TABLE_SCHEMAS[name].fields, T.StructField(BUCKET, T.IntegerType())])


def _rows(spark: SparkSession, folders: Iterable[str], name: str, schema: T.StructType) -> DataFrame:
    """One table of some published folders."""
    paths = [f"{folder}/{name}" for folder in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _has_rows(df: DataFrame) -> bool:
    return df.limit(1).count() > 0


def _last_batch(name: str) -> int:
    """The last batch in the folder published as `name`, which is its level and that batch."""
    return int(name.split("-")[1])


def _newest_rebuilds(spark: SparkSession, folders: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """The newest batch that touched each order, and the fact rows of these batches.

    No later folder replaces orders of the last one, so its fact rows are all taken.
    """
    in_order = [folders[name] for name in sorted(folders, key=_last_batch)]
    older, last = in_order[:-1], in_order[-1:]
    newest = (_rows(spark, folders.values(), "touched", TOUCHED)
              .groupBy("order_id").agg(F.max(BATCH).alias(BATCH)))
    fact = _rows(spark, last, "fact", with_batch(ORDER_FACT))
    if older:
        fact = fact.unionByName(_rows(spark, older, "fact", with_batch(ORDER_FACT))
                                .join(newest, ["order_id", BATCH], "left_semi").select(*fact.columns))
    return newest, fact


def _write_table(rows: DataFrame, folder: str, name: str) -> None:
    if name in ORDER_TABLES:
        rows = rows.withColumn(BUCKET, order_bucket()).sortWithinPartitions(BUCKET)
    rows.write.parquet(f"{folder}/{name}")


def _store_batch(batch: DataFrame, folder: str) -> None:
    """Write the rows of a batch to one folder per table.

    Each use of a batch reads all seven streams again. So they are first copied as they
    come, a folder for each table, and every table is then sorted from its own copy,
    without the columns of the others. The copy is removed at the end.
    """
    spark, copy = batch.sparkSession, f"{folder}/arrived"
    # Keep a file open per table instead of sorting all rows by table.
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    spark.conf.set(writers, str(len(TABLES)))
    try:
        batch.write.partitionBy(TAG).parquet(copy)
    finally:
        spark.conf.set(writers, before)
    arrived = spark.read.schema(batch.schema).parquet(copy)
    for name in TABLES:
        _write_table(arrived.where(F.col(TAG) == name).select(*TABLE_SCHEMAS[name].fieldNames()), folder, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(copy)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def merge_batches(spark: SparkSession, root: str, most: int = MOST_FOLDERS) -> None:
    """Write the folders of a level together as one of the next when there are `most`."""
    for level in count():
        folders = published(spark, root)
        old = {name: path for name, path in folders.items() if int(name.split("-")[0]) == level}
        if len(old) >= most:
            folder = new_folder(root, "merged")
            for name in TABLES:
                _write_table(_rows(spark, old.values(), name, TABLE_SCHEMAS[name]), folder, name)
            newest, fact = _newest_rebuilds(spark, old)
            newest.write.parquet(f"{folder}/touched")
            fact.write.parquet(f"{folder}/fact")
            publish(spark, root, {f"{level + 1}-{max(map(_last_batch, old))}": folder, **dict.fromkeys(old)})
        elif all(int(name.split("-")[0]) <= level for name in folders):
            return


def _batch_fn(root: str, load_date: dt.date | str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = published(spark, root)
        if any(_last_batch(name) >= batch_id for name in earlier):
            return
        folder = new_folder(root, "batches")
        _store_batch(batch, folder)
        new = {name: _rows(spark, [folder], name, TABLE_SCHEMAS[name]) for name in TABLES}
        touched = (new["order_headers"].select("order_id")
                   .unionByName(new["order_items"].select("order_id"))
                   .unionByName(new["order_payments"].select("order_id"))
                   .unionByName(new["order_reviews"].select("order_id")))
        lookups = [("customers", "customer_id", "order_headers"),
                   ("sellers", "seller_id", "order_items"),
                   ("products", "product_id", "order_items")]
        for dim, key, table in lookups:
            # Orders of this batch's own headers and items are touched already.
            if earlier and _has_rows(new[dim]):
                linked = _rows(spark, earlier.values(), table, TABLE_SCHEMAS[table])
                touched = touched.unionByName(
                    linked.join(new[dim].select(key), key, "left_semi").select("order_id"))
        touched = touched.where(F.col("order_id").isNotNull()).distinct()
        touched.withColumn(BATCH, F.lit(batch_id).cast("long")).write.parquet(f"{folder}/touched")
        tables = OrderTables(**new)
        if earlier:
            ids = _rows(spark, [folder], "touched", TOUCHED).select("order_id")
            buckets = [r[0] for r in ids.select(order_bucket().alias("b")).distinct().collect()]

            def with_earlier(name: str) -> DataFrame:
                """The new rows and earlier ones, of order tables only those of the touched
                orders; row groups outside their buckets are skipped."""
                if name not in ORDER_TABLES:
                    return _rows(spark, [*earlier.values(), folder], name, TABLE_SCHEMAS[name])
                rows = _rows(spark, earlier.values(), name, stored_schema(name)).where(F.col(BUCKET).isin(buckets))
                return new[name].unionByName(rows.drop(BUCKET).join(ids, "order_id", "left_semi"))

            tables = OrderTables(**{name: with_earlier(name) for name in TABLES})
        (build_order_fact(tables, load_date).withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.parquet(f"{folder}/fact"))
        publish(spark, root, {f"0-{batch_id}": folder})
        merge_batches(spark, root)
    return process


def start_order_fact_stream(spark: SparkSession, sources: dict[str, str], root: str,
                            load_date: dt.date | str, once: bool = True) -> StreamingQuery:
    """Start the stream; `sources` maps each of the seven tables to a folder
    or glob of Parquet files."""
    prepare_streaming(spark)
    writer = (tagged_streams(spark, sources).writeStream
              .option("checkpointLocation", f"{root}/checkpoint")
              .foreachBatch(_batch_fn(root, load_date)))
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_order_fact_stream(spark: SparkSession, root: str) -> DataFrame:
    """The current order fact: each order's rows from its newest rebuild."""
    _, fact = _newest_rebuilds(spark, published(spark, root))
    return fact.select(*ORDER_FACT.fieldNames())


def streaming_order_fact(spark: SparkSession, base_dir: str,
                         load_date: dt.date | str | None = None) -> DataFrame:
    """The order fact kept current while the seven tables of a folder stream in."""
    root = work_dir(spark, "streaming_order_fact")
    sources = {name: table_source(base_dir, name) for name in TABLES}
    run_to_end(start_order_fact_stream(spark, sources, root, load_date or run_date(spark)))
    return read_order_fact_stream(spark, root)
