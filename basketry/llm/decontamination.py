"""Find benchmark items inside documents.

An item is found in a document that holds at least the given share of the
item's five-word shingles. Documents are far longer than items, so resemblance
of whole texts says nothing; the search is for containment.

Items are partitioned by their number of shingles. Each size partition keeps a
bottom-k MinHash sketch of its items whose length k follows from the size: a
document that holds 75 of 100 shingles misses at most 25, so any 26 of them
include one that it holds. The sketch of an item therefore always meets every
document that contains the item, however long the document is, and every
candidate is then counted on all shingles of the item. An item of fewer than five
words is one run of its own length, so documents are searched for runs of the
lengths that such items have.

All work is DataFrame expressions: per document, only the shingles that meet
the items' table leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from basketry.llm.storage import sized, stored

SHINGLE_WORDS = 5
PERCENT = 75


def words(text: Column) -> Column:
    """The words of a text in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+"), lambda word: word != "")


def shingles(text: Column, *widths: int) -> Column:
    """Distinct hashes of the runs of as many words as each of `widths`, by default five;
    a shorter text has one, its whole sequence, and one without words has none."""
    def runs(w: Column, width: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - F.lit(width - 1), F.lit(1))),
                           lambda i: F.xxhash64(F.slice(w, i, width)))

    # The one-element array binds the words once for all positions.
    found = F.transform(F.array(words(text)), lambda w: F.when(
        F.size(w) > 0, F.concat(*[runs(w, width) for width in widths or (SHINGLE_WORDS,)]))
        .otherwise(F.array().cast("array<bigint>")))
    return F.array_distinct(F.element_at(found, 1))


def contained_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", item_column: str = "item_id",
                    item_text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per document and item found in it: id, item, shared, item_shingles.

    Null and empty texts hold nothing and are found nowhere. An item of fewer
    than five words is found wherever a document has its words in a row.
    Repeated rows count once; rows that share an id are searched as one
    document (or item). Rows without an id are left out, as nothing could name
    them in the result. Other columns are ignored, whatever their names.
    """
    length = F.least(F.size(words(F.col(item_text_column))), F.lit(SHINGLE_WORDS))
    widths = {row[0] for row in items.select(length).distinct().collect()} - {0} | {SHINGLE_WORDS}
    held_shingles = F.explode(shingles(F.col("text"), *sorted(widths))).alias("shingle")
    items = (items.select(F.col(item_column).alias("item"),
                          F.explode(shingles(F.col(item_text_column))).alias("shingle"))
             .where(F.col("item").isNotNull()).distinct())
    size = F.count(F.lit(1)).over(Window.partitionBy("item"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.xxhash64("shingle"), "shingle"))
    items = stored(items.withColumns({"item_shingles": size, "rank": rank}), "item-shingles")
    # An item of n shingles may miss n - ceil(n * percent / 100) of them.
    spare = F.expr(f"item_shingles - (item_shingles * {percent} + 99) div 100")
    sketches = stored(items.where(F.col("rank") <= spare + 1).select("shingle").distinct(),
                      "item-sketches")

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = texts.where(F.col("id").isNotNull())
    held = texts.select("id", held_shingles)
    met = stored(held.join(sized(sketches), "shingle", "left_semi").select("id").distinct(),
                 "documents-meeting-sketches")
    candidates = texts.join(sized(met), "id", "left_semi")
    shared = (candidates.select("id", held_shingles)
              .join(sized(items.select("item", "shingle", "item_shingles")), "shingle")
              .groupBy("id", "item", "item_shingles")
              .agg(F.count_distinct("shingle").alias("shared")))
    return (shared.where(F.col("shared") * 100 >= F.col("item_shingles") * percent)
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column),
                    "shared", F.col("item_shingles").cast("long").alias("item_shingles")))


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds a benchmark item, with the share of it that it holds."""
    found = contained_items(spark.read.parquet(f"{folder}/documents.parquet"),
                            spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.withColumn("containment", F.col("shared") / F.col("item_shingles"))
