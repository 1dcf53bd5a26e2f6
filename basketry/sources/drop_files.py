"""Parse the raw CSV drop files, kept as one row per physical line.

A drop file arrives as rows (file_name, line_no, feed, drop_date, line).
Parsing follows RFC 4180: comma-separated, double-quote quoting with ""
escapes, and quoted fields may span lines. Line 1 of a file is its header;
blank lines and later copies of the header are skipped.

Everything runs as DataFrame operations:

* Records. `joined_lines` finds them in blocks of lines, so a huge file is
  spread over many tasks instead of one.
* Fields. A regular expression splits the record into fields and a
  higher-order `transform` removes the quoting, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.schemas import (CUSTOMERS, ORDER_HEADERS, ORDER_ITEMS, ORDER_PAYMENTS,
                              ORDER_REVIEWS, PRODUCTS, SELLERS)
from basketry.session import checkpointed
from basketry.sources.csv_records import joined_lines

# Lines of a file that one task takes at a time.
BLOCK_LINES = 1 << 16
# Headers of at most this many files, some tens of megabytes, are sent to every executor.
BROADCAST_FILES = 100_000

# One CSV field after the start of the record or a comma: either a quoted
# field (runs of non-quote characters or doubled quotes) or anything up to
# the next comma. Possessive quantifiers keep long fields from backtracking.
FIELD_PATTERN = r'(?:^|,)("(?:[^"]++|"")*+"|[^,]*+)'

# Column layouts of the drop files, by feed; products carry six columns.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "orders": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "products": T.StructType(PRODUCTS.fields[:6]),
}

INTEGER_TEXT = r"^-?[0-9]+$"
MONEY_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?$"
DIGITS_TEXT = r"^[0-9]+$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Numeric fields checked during validation, by feed: integers for ids and
# counts, up to two decimals for money.
CHECKED_NUMBERS: dict[str, dict[str, str]] = {
    "order_items": {"order_item_id": INTEGER_TEXT, "price": MONEY_TEXT,
                    "freight_value": MONEY_TEXT},
    "order_payments": {"payment_sequential": INTEGER_TEXT,
                       "payment_installments": INTEGER_TEXT,
                       "payment_value": MONEY_TEXT},
}


# The last three path segments of a drop file: feed, drop date, file name.
DROP_PATH = r"([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$"


def read_drop_files(spark: SparkSession, root: str, name_prefix: str | None = None) -> DataFrame:
    """The drop files under `root`, laid out as
    `<root>/<feed>/<yyyy-MM-dd>/<name>.csv`, as one row per physical line:
    file_name, line_no (1-based within the file), feed, drop_date, line.

    `file_name` is `<name_prefix><feed>/<date>/<name>`, the prefix defaulting
    to the root folder's own name and a slash. Lines split on LF only, so a
    CR before it stays on the line, as it was written; a UTF-8 byte-order
    mark at the start of a file is dropped by the reader.

    Line numbers come without reading any file in one task. Spark reads a
    large file as several splits, each in order. Every line gets the start
    of its split and an id that increases along the split; one row per
    split then yields the offset of each split in its file, and a line's
    number is its split's offset plus its place in the split. The lines
    with their ids are checkpointed first, so both uses see the same ids.
    """
    prefix = name_prefix if name_prefix is not None else root.rstrip("/").rsplit("/", 1)[-1] + "/"
    path = F.col("_metadata.file_path")
    lines = checkpointed(
        spark.read.option("lineSep", "\n").text(f"{root.rstrip('/')}/*/*/*.csv")
        .select(F.col("value").alias("line"), path.alias("_path"),
                F.col("_metadata.file_block_start").alias("_start"),
                F.monotonically_increasing_id().alias("_id")))
    splits = (lines.groupBy("_path", "_start")
              .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    earlier = (Window.partitionBy("_path").orderBy("_start")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    return (lines.join(offsets, ["_path", "_start"], "inner")
            .select(F.concat(F.lit(prefix), F.regexp_extract("_path", DROP_PATH, 0))
                    .alias("file_name"),
                    (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
                    F.regexp_extract("_path", DROP_PATH, 1).alias("feed"),
                    F.regexp_extract("_path", DROP_PATH, 2).cast("date").alias("drop_date"),
                    "line"))


def physical_lines(feed_lines: DataFrame) -> DataFrame:
    """Lines with a trailing carriage return removed, and the byte-order mark
    removed from the start of each file."""
    text = F.regexp_replace("line", "\r$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    return feed_lines.select("file_name", "line_no", "feed", "drop_date", text.alias("text"))


def data_lines(feed_lines: DataFrame) -> DataFrame:
    """Every physical line except each file's first (its header), unchanged.

    Quoted fields spanning lines are not joined; blank lines and repeated
    headers are kept.
    """
    return feed_lines.where(F.col("line_no") != 1).select("file_name", "line_no", "line")


def assemble_records(lines: DataFrame) -> DataFrame:
    """Group physical lines into CSV records.

    Input: physical_lines output. Output: file_name, line_no (first physical
    line of the record), feed, drop_date, text (the record's lines joined by
    newlines), n_lines.
    """
    records = joined_lines(lines.select(
        F.col("file_name").alias("file"), F.floor((F.col("line_no") - 1) / BLOCK_LINES).alias("block"),
        F.col("line_no").alias("place"), "text", "feed", "drop_date"), "feed", "drop_date")
    return records.drop("leads").withColumnsRenamed({"file": "file_name", "place": "line_no"})


def split_fields(text: Column) -> Column:
    """The raw fields of one CSV record, quotes still in place."""
    return F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and undouble inner quotes; empty becomes null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def classified_records(feed_lines: DataFrame) -> DataFrame:
    """Every record of the files whose first line is there.

    Output: file_name, line_no, feed, drop_date, raw (record text), n_lines, kind
    (header, also for its later copies, blank or record), fields (array of text,
    null for empty), header_fields (the header's width).

    The records are checkpointed, since each file's header is taken from them and
    joined to the others.
    """
    records = checkpointed(assemble_records(physical_lines(feed_lines)))
    headers = records.where(F.col("line_no") == 1).select(
        "file_name", F.col("text").alias("_header"),
        F.size(split_fields(F.col("text"))).alias("header_fields"))
    if headers.count() <= BROADCAST_FILES:
        headers = F.broadcast(headers)
    kind = (F.when((F.col("line_no") == 1) | (F.col("text") == F.col("_header")), "header")
            .when(F.col("text") == "", "blank").otherwise("record"))
    return records.join(headers, "file_name", "inner").select(
        "file_name", "line_no", "feed", "drop_date", F.col("text").alias("raw"), "n_lines", kind.alias("kind"),
        F.transform(split_fields(F.col("text")), unquote).alias("fields"), "header_fields")


def parse_records(feed_lines: DataFrame) -> DataFrame:
    """The records of `classified_records` that are neither headers nor blank."""
    return classified_records(feed_lines).where(F.col("kind") == "record").drop("kind", "n_lines")


def _bad_number(feed: Column, fields: Column) -> Column:
    checks = []
    for feed_name, columns in CHECKED_NUMBERS.items():
        names = FEED_SCHEMAS[feed_name].fieldNames()
        for column, pattern in columns.items():
            value = F.get(fields, names.index(column))
            checks.append((feed == feed_name) & value.isNotNull() & ~value.rlike(pattern))
    result = checks[0]
    for check in checks[1:]:
        result = result | check
    return result


def with_reasons(records: DataFrame) -> DataFrame:
    """Add `reason`: field_count, bad_number or missing_key (first that
    applies), null for a good record."""
    fields = F.col("fields")
    reason = (F.when(F.size(fields) != F.col("header_fields"), "field_count")
              .when(_bad_number(F.col("feed"), fields), "bad_number")
              .when(F.get(fields, 0).isNull(), "missing_key"))
    return records.withColumn("reason", reason)


def quarantine(feed_lines: DataFrame) -> DataFrame:
    """The bad records with their reason and raw text."""
    return (with_reasons(parse_records(feed_lines))
            .where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "feed", "drop_date", "reason", "raw"))


def good_records(feed_lines: DataFrame) -> DataFrame:
    """Records that pass validation: file_name, line_no, feed, drop_date, fields."""
    return (with_reasons(parse_records(feed_lines))
            .where(F.col("reason").isNull())
            .select("file_name", "line_no", "feed", "drop_date", "fields"))


def _typed(value: Column, field: T.StructField, feed: str) -> Column:
    kind = field.dataType
    if isinstance(kind, T.TimestampNTZType):
        return F.when(value.rlike(TIMESTAMP_TEXT), value.try_cast(kind))
    if isinstance(kind, T.DecimalType):
        return F.when(value.rlike(MONEY_TEXT), value.try_cast(kind))
    if isinstance(kind, T.IntegerType):
        pattern = DIGITS_TEXT if feed == "products" else INTEGER_TEXT
        return F.when(value.rlike(pattern), value.try_cast(kind))
    return value


def typed_feed(records: DataFrame, feed: str) -> DataFrame:
    """Good records of one feed bound by position to the feed's schema.

    Output: file_name, line_no, drop_date and the feed's typed columns.
    """
    schema = FEED_SCHEMAS[feed]
    fields = F.col("fields")
    columns = [_typed(F.get(fields, i), f, feed).cast(f.dataType).alias(f.name)
               for i, f in enumerate(schema.fields)]
    return (records.where(F.col("feed") == feed)
            .select("file_name", "line_no", "drop_date", *columns))
