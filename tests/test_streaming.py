"""Streaming jobs fed file by file, stopped and restarted on the same
checkpoint; their final tables must equal the batch results."""

import os

import pytest
from pyspark.sql import functions as F
from basketry.plans.drop_files import orders_current_state_merge
from basketry.session import work_dir
from basketry.sources import drop_files as drops
from basketry.sources.tables import read_table
from basketry.sources.versions import published
from basketry.streaming import jobs
from tests.compare import spark_rows


def land(df, folder, parts):
    """Write `df` as `parts` files, one call per file, into `folder`."""
    pieces = df.randomSplit([1.0] * parts, seed=7)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "odd")


def test_order_dedup_emits_each_order_once(spark, base):
    root = work_dir(spark, "test-stream-dedup")
    orders = read_table(spark, base, "order_headers")
    land(orders, f"{root}/in", 2)
    jobs.run_to_end(jobs.start_order_dedup(spark, f"{root}/in", f"{root}/out", f"{root}/ck",
                                           files_per_batch=1))
    land(orders.limit(50), f"{root}/in", 1)
    jobs.run_to_end(jobs.start_order_dedup(spark, f"{root}/in", f"{root}/out", f"{root}/ck",
                                           files_per_batch=1))
    out = spark.read.parquet(f"{root}/out")
    assert out.count() == orders.select("order_id").distinct().count()
    assert out.groupBy("order_id").count().where("count > 1").count() == 0


def test_orders_current_state_matches_batch_merge(spark, base):
    root = work_dir(spark, "test-stream-current")
    lines = read_table(spark, base, "feed_lines")
    for day in [r[0] for r in lines.select("drop_date").distinct().orderBy("drop_date").collect()]:
        lines.where(F.col("drop_date") == day).coalesce(1).write.mode("append").parquet(
            f"{root}/in")
    jobs.run_to_end(jobs.start_drop_files_ingest(spark, f"{root}/in", f"{root}/out", f"{root}/ck",
                                                 feed="orders", files_per_batch=2))
    assert spark_rows(jobs.read_orders_current_state(spark, f"{root}/out")) == spark_rows(
        orders_current_state_merge(spark, base))


@pytest.mark.parametrize("parts", [1, 2, 4])
def test_ingest_does_not_depend_on_how_lines_arrive(spark, base, parts):
    """Deal the lines over table files at random, so that drop files come in pieces and
    out of order, and stop between two batches."""
    root = work_dir(spark, "test-stream-ingest")
    lines = read_table(spark, base, "feed_lines").where("drop_date < '2018-10-15'")
    pieces = lines.orderBy(F.xxhash64("file_name", "line_no")).randomSplit([1.0] * parts, seed=5)
    for piece in pieces:
        piece.coalesce(1).write.mode("append").parquet(f"{root}/in")
        jobs.run_to_end(jobs.start_drop_files_ingest(spark, f"{root}/in", f"{root}/out", f"{root}/ck"))
    good = drops.good_records(lines)
    assert spark_rows(jobs.read_ingested(spark, f"{root}/out")) == spark_rows(
        good.select("feed", "file_name", "line_no", "drop_date", "fields"))
    assert spark_rows(jobs.read_ingested(spark, f"{root}/out", "quarantine")) == spark_rows(drops.quarantine(lines))


def test_ingest_loads_all_waiting_lines_at_once(spark, base):
    root = work_dir(spark, "test-stream-ingest")
    lines = read_table(spark, base, "feed_lines").where("feed = 'sellers'")
    lines.repartition(6).write.parquet(f"{root}/in")
    jobs.run_to_end(jobs.start_drop_files_ingest(spark, f"{root}/in", f"{root}/out", f"{root}/ck"))
    assert len(published(spark, f"{root}/out/tables")) == 1
    assert jobs.read_ingested(spark, f"{root}/out").count() == drops.good_records(lines).count() > 0


def test_order_fact_stream_with_late_rows(spark, base, monkeypatch):
    """Also with batches written together, and with a batch replayed after it was published."""
    from basketry.plans.order_fact import build_order_fact
    from basketry.sources.tables import OrderTables
    from basketry.streaming import order_fact as stream
    root = work_dir(spark, "test-stream-fact")
    tables = OrderTables.load(spark, base)
    sources = {n: f"{root}/in/{n}" for n in stream.TABLES}
    halves = {n: getattr(tables, n).randomSplit([1.0, 1.0], seed=11) for n in stream.TABLES}
    monkeypatch.setattr(stream.merge_batches, "__defaults__", (2,))
    # Dimensions and items arrive last, after the orders that need them.
    late = {"customers", "sellers", "products", "order_items"}
    for step in (0, 1):
        for name in stream.TABLES:
            part = halves[name][step] if name not in late else (
                halves[name][0].limit(0) if step == 0 else getattr(tables, name))
            part.coalesce(1).write.mode("append").parquet(sources[name])
        jobs.run_to_end(stream.start_order_fact_stream(spark, sources, root, "2024-01-01"))
    expected = spark_rows(build_order_fact(tables, "2024-01-01"))
    assert spark_rows(stream.read_order_fact_stream(spark, root)) == expected
    assert list(published(spark, root)) == ["1-1"]
    replayed = tables.order_items.withColumn(stream.TAG, F.lit("order_items"))
    stream._batch_fn(root, "2024-01-01")(replayed, 1)
    assert spark_rows(stream.read_order_fact_stream(spark, root)) == expected


def test_order_fact_stream_reads_each_row_once(spark, base):
    from basketry.streaming import order_fact as stream
    root = work_dir(spark, "test-stream-fact")
    sources = {n: jobs.table_source(base, n) for n in stream.TABLES}
    query = stream.start_order_fact_stream(spark, sources, root, "2024-01-01")
    jobs.run_to_end(query)
    rows = sum(read_table(spark, base, n).count() for n in stream.TABLES)
    assert sum(p["numInputRows"] for p in query.recentProgress) == rows


def test_order_fact_stream_with_null_ids_and_repeated_rows(spark, base):
    """Rows without an order id match nothing; rows that come twice count twice, also
    when the second copy comes in a later batch."""
    from basketry.plans.order_fact import build_order_fact
    from basketry.sources.tables import OrderTables
    from basketry.streaming import order_fact as stream
    root = work_dir(spark, "test-stream-fact")
    tables = OrderTables.load(spark, base)
    sources = {n: f"{root}/in/{n}" for n in stream.TABLES}
    for step in (0, 1):
        for name in stream.TABLES:
            rows = getattr(tables, name)
            if name in stream.ORDER_TABLES:
                some = rows.orderBy(*rows.columns).limit(20)
                no_id = some.withColumn("order_id", F.lit(None).cast("string"))
                rows = (rows if step == 0 else some).unionByName(no_id)
            elif step == 1:
                rows = rows.limit(0)
            rows.coalesce(1).write.mode("append").parquet(sources[name])
        jobs.run_to_end(stream.start_order_fact_stream(spark, sources, root, "2024-01-01"))
        arrived = OrderTables.from_paths(spark, sources)
        assert spark_rows(stream.read_order_fact_stream(spark, root)) == spark_rows(
            build_order_fact(arrived, "2024-01-01"))
