"""Put CSV records together from lines, so that many tasks can read one file.

A quoted field may hold line breaks, so a line alone does not tell whether it
begins a record. Only lines with an odd number of quote characters matter for
that: the first of them in a file opens a record that the second one closes, and
so on, and every line outside such a stretch is a record by itself. Files are cut
into blocks. One row per block tells how many such lines came before it and which
was the last; with that, each block is read by itself. Blocks without such lines that
begin outside a record, which most are, need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.session import checkpointed

# Rows about at most this many blocks, some tens of megabytes, are sent to every executor.
BROADCAST_BLOCKS = 100_000

# RFC 4180 quoting, a fixed timestamp format, and a failure rather than a silent
# null for a value that does not convert.
CSV_RECORD_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "emptyValue": "",
    "nullValue": "",
}


def joined_lines(lines: DataFrame, *per_file: str) -> DataFrame:
    """One row per record of `lines`: file, place, `per_file`, text, n_lines, leads.

    `lines` has the columns file, block, place, text and those in `per_file`, which
    have one value for each file. Blocks are numbers in file order, the first being
    0, and places are numbers that rise inside a block and are unique in a file. A
    record's place is that of its first line; its lines are joined with line feeds;
    `leads` tells whether it is the first of its file. Only lines of blocks that hold a
    part of a longer record are shuffled, by block and by record. A quote that is never closed makes one record of the
    rest of its file.
    """
    odd = F.length(F.regexp_replace("text", '[^"]+', "")) % 2 == 1
    lines = lines.withColumn("_turn", F.when(odd, F.col("place")))
    upto_here = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = checkpointed(
        lines.groupBy("file", "block")
        .agg(F.count("_turn").alias("turns"), F.max("_turn").alias("turn"), F.min("place").alias("_begin"),
             (F.count("place") == F.max("place") - F.min("place") + 1).alias("_gapless"))
        .select("file", "block", "_begin", "_gapless", F.coalesce(F.sum("turns").over(upto_here), F.lit(0)).alias("_turns_before"),
                F.last("turn", ignorenulls=True).over(upto_here).alias("_turn_before"), F.col("turns").alias("_turns")))
    if blocks.count() <= BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    leads = ((F.col("block") == 0) & (F.col("place") == F.col("_begin"))).alias("leads")
    # Repeated lines are left to the other way, which puts them in one record.
    is_plain = "_gapless and _turns = 0 and _turns_before % 2 = 0"
    plain = (lines.join(blocks.where(is_plain), ["file", "block"])
             .select("file", "place", *per_file, F.coalesce("text", F.lit("")).alias("text"), F.lit(1).alias("n_lines"), leads))
    inside = Window.partitionBy("file", "block").orderBy("place")
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    is_open = (F.col("_turns_before") + F.count("_turn").over(before)) % 2 == 1
    opened_at = F.coalesce(F.max("_turn").over(before), "_turn_before")
    owned = lines.join(blocks.where(f"not ({is_plain})"), ["file", "block"]).select(
        "file", "block", "place", "text", *per_file,
        F.when(is_open, opened_at).otherwise(F.col("place")).alias("_first"), leads)
    return plain.union(
        owned.groupBy("file", "_first", *per_file)
        .agg(F.array_sort(F.collect_list(F.struct("block", "place", "text"))).alias("_lines"),
             F.max("leads").alias("leads"))
        .select("file", F.col("_first").alias("place"), *per_file,
                F.array_join(F.col("_lines")["text"], "\n").alias("text"),
                F.size("_lines").alias("n_lines"), "leads"))


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of CSV files with a header line each, bound by position to `schema`.

    `path` is a file, folder or glob. Spark reads a large file in several splits,
    which serve as its blocks. Lines end with LF or CR LF; blank lines between records
    are skipped, and line breaks inside quoted fields stay as they are. A record
    with another number of fields, or a value that does not convert, fails the read.
    The lines are checkpointed first, so that every step sees them in the same splits.
    """
    lines = checkpointed(spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("text")))
    # Headers become null here, so that no later check of the values can meet their text.
    text = F.when(~F.col("leads"), F.regexp_replace("text", "\r$", ""))
    records = joined_lines(lines).select(text.alias("text")).where("text != ''")
    row = F.from_csv("text", schema.toDDL(), CSV_RECORD_OPTIONS)
    return records.select(row.alias("row")).select("row.*")
