"""The legacy text output on a small drop traced by hand."""

import datetime as dt

from pyspark.sql import functions as F
from basketry.plans.legacy_text import (LEGACY_HEADER, legacy_order_fact_lines, order_fact_csv_text,
                                        write_legacy_text)
from basketry.session import work_dir

A, B = "a" * 32, "b" * 32


def feed(spark, rows):
    data = []
    for name, feed_name, lines in rows:
        for i, line in enumerate(lines, start=1):
            data.append((name, i, feed_name, dt.date(2024, 9, 17), line))
    return spark.createDataFrame(data, "file_name string, line_no long, feed string, "
                                       "drop_date date, line string")


def test_legacy_lines(spark):
    # Made-up drop files for the test.
    lines = feed(spark, [
        ("i.csv", "order_items", [
            "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value",
            f'"{A}",1,"p1","s1",2018-01-05 10:00:00,0.10,1.50',
            f"{A},2,p1,s1,2018-01-05 10:00:00,0.20,1.50",
            f"{B},1,p9,s1,2018-02-05 10:00:00,5.00,1.00"]),
        ("s.csv", "sellers", ["seller_id,zip,city,state",
                              '"s2","13450",santa barbara d\'oeste (centro),SP',
                              "s1,13023,campinas,SP"]),
        ("p.csv", "products", ["product_id,category", "p1,perfumaria"]),
        ("o.csv", "orders", ["h", f"{A},c1,delivered,2018-01-01 09:00:00,,,,"]),
        ("r.csv", "order_reviews", ["h", f"r1,{A},5,gostei", "r2,short,4,"]),
        ("pay.csv", "order_payments", ["h", f"{A},1,credit_card,3,20.00"]),
        ("c.csv", "customers", ["h", "c1,u1,01151,são paulo,SP"]),
    ])
    got = [r.line for r in legacy_order_fact_lines(lines, "2024-09-17").collect()]
    assert got == [f"{A},1,credit_card,3,20.00,delivered,2018-01-01 09:00:00,,,,,5,"
                   "2018-01-05 10:00:00,2,0.30000000000000004,3.0,s1, campinas, SP,p1,"
                   " perfumaria,c1,são paulo,SP,2024-09-17"]
    out = work_dir(spark, "legacy-text")
    write_legacy_text(legacy_order_fact_lines(lines, "2024-09-17"), out)
    text = spark.read.text(out).collect()
    assert [r.value for r in text][0] == LEGACY_HEADER
    assert "    order_delivered_customer_date" in LEGACY_HEADER


def test_header_is_written_once(spark, data_root):
    lines = order_fact_csv_text(spark, f"{data_root}/sf0.001").select("line", F.input_file_name().alias("file")).collect()
    assert lines.count(next(r for r in lines if r.line == LEGACY_HEADER)) == 1 < len(lines)
    assert [r.line for r in lines if r.file == min(r.file for r in lines)] == [LEGACY_HEADER]


def test_no_line_holds_a_carriage_return(spark, sf001):
    lines = order_fact_csv_text(spark, sf001)
    assert lines.where(F.col("line").contains("\r")).count() == 0
    assert lines.count() > 0
