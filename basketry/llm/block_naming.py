"""Exact duplicates found by naming blocks of text with integers.

Texts are cut into fixed-size blocks. The distinct blocks are sorted and
numbered, so equal blocks share an integer name and different ones never do.
Adjacent names are then paired and the distinct pairs numbered the same way,
until one name stands for a whole text. Two texts get the same name only when
they are equal: no hash decides. A checksum serves one purpose, to leave out
beforehand texts whose length and checksum occur once, as they have no copy.

All work is DataFrame expressions. Equal blocks are merged before the shuffle
that numbers them, so a text with very many copies costs one row per task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.storage import sized, stored

BLOCK_BYTES = 4096
KEY = ["id", "bytes", "checksum"]


def normalised(text: Column) -> Column:
    """`text` with A-Z in lower case and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase,
                       string.ascii_lowercase)


def _named(rows: DataFrame, parts: list[str], name: str) -> DataFrame:
    """Give each distinct value of `parts` a number of its own, as column `name`.

    Equal values meet in one partition and are sorted there. No order over all
    partitions is needed, for which Spark would send sampled blocks to the driver.
    """
    return stored(rows.select(*parts).distinct().sortWithinPartitions(*parts)
                  .withColumn(name, F.monotonically_increasing_id()), "block-names")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of `docs`: id, keep_id, group_size, kept.

    Texts are equal when identical after lower-casing A-Z; null counts as an
    empty text. Of equal texts the one with the largest id stays. Rows that
    repeat an id together with its text count once and share one verdict; a
    row without an id is never the one that stays unless all its copies lack
    an id too. Other columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # Full lower-casing merges at least the texts that lower-casing A-Z
    # merges and is much faster, so it serves the first sieve.
    folded = F.lower(F.coalesce("text", F.lit("")))
    keyed = texts.withColumns({"bytes": F.octet_length(folded), "checksum": F.xxhash64(folded)})
    prints = stored(keyed.select(*KEY), "text-checksums")
    repeated = stored(prints.groupBy("bytes", "checksum").agg(F.count(F.lit(1)).alias("n"))
                      .where("n > 1").drop("n"), "repeated-checksums")
    copies = keyed.join(sized(repeated), ["bytes", "checksum"], "left_semi")

    raw = F.encode(normalised(F.col("text")), "UTF-8")
    count = F.greatest(F.lit(1), F.ceil(F.octet_length("raw") / F.lit(block_bytes))).cast("int")
    blocks = stored(
        copies.select(*KEY, raw.alias("raw")).select(*KEY, "raw", count.alias("width"))
        .select(*KEY, "width", "raw", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("place"))
        .select(*KEY, "width", "place",
                F.expr(f"substring(raw, place * {block_bytes} + 1, {block_bytes})").alias("block")),
        "text-blocks")
    names = blocks.join(_named(blocks, ["block"], "name"), "block").drop("block")
    names = stored(names, "named-blocks")
    longest = names.agg(F.max("width")).first()[0] or 1

    whole, level = names.where("width = 1"), 0
    whole = whole.select(*KEY, F.lit(0).alias("level"), "name")
    while longest > 1:
        level, longest = level + 1, (longest + 1) // 2
        pairs = (names.where("width > 1")
                 .groupBy(*KEY, F.expr("width div 2 + width % 2").cast("int").alias("width"),
                          F.expr("place div 2").cast("int").alias("place"))
                 .agg(F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))),
                                 F.lit(-1)).alias("right")))
        pairs = stored(pairs, "name-pairs")
        names = stored(pairs.join(_named(pairs, ["left", "right"], "name"), ["left", "right"])
                       .drop("left", "right"), "named-pairs")
        whole = whole.unionByName(names.where("width = 1")
                                  .select(*KEY, F.lit(level).alias("level"), "name"))

    whole = whole.distinct()
    groups = (whole.groupBy("level", "name")
              .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1"))
    # An id may come with several texts, so the length and checksum stay in the key.
    verdicts = (whole.join(groups, ["level", "name"])
                .groupBy(*KEY).agg(F.max("keep_id").alias("keep_id"),
                                   F.max("group_size").alias("group_size")))
    same = [F.col(f"p.{k}").eqNullSafe(F.col(f"v.{k}")) for k in KEY]
    return (prints.alias("p").join(verdicts.alias("v"), same[0] & same[1] & same[2], "left")
            .select(F.col("p.id").alias(id_column),
                    F.coalesce("v.keep_id", "p.id").alias("keep_id"),
                    F.coalesce("v.group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("p.id") == F.col("v.keep_id"),
                               F.col("v.keep_id").isNull()).alias("kept")))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's whole text, with each text's SHA-256."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    digests = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    return exact_duplicates(docs).join(digests, "doc_id")


EXACT_DUPLICATE_DOCUMENTS_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""
