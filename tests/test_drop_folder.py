"""Drop files read from disk: writing the drop lines of sf0.01 out as real
files and reading them back gives the same lines, numbers and feeds, and the
same order fact."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketry.plans.drop_files import drop_order_fact, order_fact_from_drop_folder
from basketry.sources.drop_files import read_drop_files
from basketry.sources.tables import read_table
from tests.compare import spark_rows


def expected_lines(spark, sf001, columns):
    """The table's lines as the reader gives them: no byte-order mark."""
    table = read_table(spark, sf001, "feed_lines")
    return table.withColumn("line", F.regexp_replace("line", "^\ufeff", "")).select(*columns)


@pytest.fixture(scope="module")
def drop_root(sf001, tmp_path_factory):
    rows = pq.read_table(os.path.join(sf001, "feed_lines.parquet")).to_pylist()
    files: dict[str, list] = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    base = tmp_path_factory.mktemp("drops")
    for name, lines in files.items():
        path = base / name
        path.parent.mkdir(parents=True, exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for _, line in sorted(lines)))
    return str(base / "transient")


def test_lines_round_trip(spark, sf001, drop_root):
    got = read_drop_files(spark, drop_root)
    assert spark_rows(got) == spark_rows(expected_lines(spark, sf001, got.columns))


def test_small_splits_keep_line_order(spark, sf001, drop_root):
    # Force several splits per file so numbering crosses split boundaries.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_drop_files(spark, drop_root)
        assert spark_rows(got) == spark_rows(expected_lines(spark, sf001, got.columns))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_order_fact_from_folder(spark, sf001, drop_root):
    lines = read_table(spark, sf001, "feed_lines")
    got = order_fact_from_drop_folder(spark, drop_root, "2018-10-17")
    assert spark_rows(got) == spark_rows(drop_order_fact(lines, "2018-10-17"))
