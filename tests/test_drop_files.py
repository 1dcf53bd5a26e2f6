"""Drop-file parsing checked against Python's csv module, file by file."""

import csv
import re

import pandas as pd
import pytest

from basketry.plans import drop_files as jobs
from basketry.sources import drop_files as drops

INTEGER = re.compile(drops.INTEGER_TEXT)
MONEY = re.compile(drops.MONEY_TEXT)
CHECKS = {feed: {drops.FEED_SCHEMAS[feed].fieldNames().index(c): re.compile(p)
                 for c, p in cols.items()}
          for feed, cols in drops.CHECKED_NUMBERS.items()}


def brute_force(feed_lines: pd.DataFrame):
    """(file, first line) -> (reason or None, fields) for every record."""
    out = {}
    for name, part in feed_lines.groupby("file_name"):
        part = part.sort_values("line_no")
        lines = [re.sub("\r$", "", s) for s in part["line"]]
        lines[0] = lines[0].removeprefix("\ufeff")
        feed = part["feed"].iloc[0]
        numbers = list(part["line_no"])
        reader = csv.reader([s + "\n" for s in lines])
        header, consumed = None, 0
        for row in reader:
            start = numbers[consumed]
            text = "\n".join(lines[consumed:reader.line_num])
            consumed = reader.line_num
            if header is None:
                header = (row, text)
                continue
            if text == "" or text == header[1]:
                continue
            fields = [v if v != "" else None for v in row]
            reason = None
            if len(fields) != len(header[0]):
                reason = "field_count"
            elif any(fields[i] is not None and not p.match(fields[i])
                     for i, p in CHECKS.get(feed, {}).items()):
                reason = "bad_number"
            elif fields[0] is None:
                reason = "missing_key"
            out[(name, start)] = (reason, tuple(fields), text)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_match_csv_module(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    expected = brute_force(pd.read_parquet(f"{base}/feed_lines.parquet"))
    from basketry.sources.tables import read_table
    parsed = drops.with_reasons(drops.parse_records(read_table(spark, base, "feed_lines")))
    got = {(r.file_name, r.line_no): (r.reason, tuple(r.fields), r.raw)
           for r in parsed.collect()}
    assert got.keys() == expected.keys()
    diffs = [k for k in got if got[k] != expected[k]]
    assert not diffs, [(k, got[k], expected[k]) for k in diffs[:3]]


def test_validation_and_ingest_partition_the_records(spark, sf001):
    bad = jobs.drop_files_validation(spark, sf001).count()
    good = sum(jobs.ingest_feed(spark, sf001, f).count() for f in drops.FEED_SCHEMAS)
    from basketry.sources.tables import read_table
    total = drops.parse_records(read_table(spark, sf001, "feed_lines")).count()
    assert bad + good == total and bad > 0


def test_review_comments_keep_line_breaks(spark, sf001):
    reviews = jobs.ingest_review_lines(spark, sf001)
    multi = reviews.where("review_comment_message LIKE '%\n%'").count()
    assert multi > 0
    assert reviews.where("review_comment_message LIKE '%\r%'").count() == 0
