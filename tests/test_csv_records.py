"""CSV records read in many small splits, compared with Python's csv module."""

import csv
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources.csv_records import read_csv_records

SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("id", "comment", "city")])


@pytest.fixture
def small_splits(spark):
    """Let Spark cut files every 200 bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    spark.conf.set(names[0], "200")
    spark.conf.set(names[1], "1")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_same_records_as_the_csv_module(spark, tmp_path, small_splits):
    """Made-up comments with quotes, commas and line breaks, some longer than a split."""
    rng = random.Random(5)
    parts = ["word", 'a "quoted" word', "one, two", "\n", "\n\n", '"', "", "é", "(x)"]
    expected = []
    for number, end in enumerate(("\n", "\r\n")):
        rows = [(f"{number}-{i}", " ".join(rng.choices(parts, k=rng.choice([0, 1, 3, 9, 90]))), rng.choice(["rio", ""]))
                for i in range(300)]
        with open(tmp_path / f"{number}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator=end)
            writer.writerows([("id", "a name\nof two lines", "city"), *rows])
        with open(tmp_path / f"{number}.csv", newline="", encoding="utf-8") as file:
            expected += [tuple(v or None for v in row) for row in list(csv.reader(file))[1:]]
    got = read_csv_records(spark, str(tmp_path), SCHEMA)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_one_file_is_read_by_many_tasks(spark, tmp_path, small_splits):
    (tmp_path / "a.csv").write_text("id,comment,city\n" + "".join(f"{i},x,rio\n" for i in range(1000)))
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    assert read_csv_records(spark, str(tmp_path), SCHEMA).count() == 1000


def test_records_of_one_line_stay_in_the_tasks_that_read_them(spark, tmp_path, small_splits):
    (tmp_path / "a.csv").write_text("id,comment,city\n" + "".join(f"{i},x,rio\n" for i in range(1000)))
    tasks = read_csv_records(spark, str(tmp_path), SCHEMA).groupBy(F.spark_partition_id()).agg(
        F.min(F.col("id").cast("int")), F.max(F.col("id").cast("int")), F.count("id")).collect()
    assert len(tasks) > 10
    assert all(last - first + 1 == n for _, first, last, n in tasks)


def test_blank_lines_and_files_without_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,comment,city\n\n1,,\n\n")
    (tmp_path / "b.csv").write_text("id,comment,city\n")
    (tmp_path / "c.csv").write_text("")
    assert [tuple(r) for r in read_csv_records(spark, str(tmp_path), SCHEMA).collect()] == [("1", None, None)]


def test_a_record_with_a_missing_field_fails_the_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,comment,city\n1,x\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv_records(spark, str(tmp_path), SCHEMA).collect()
