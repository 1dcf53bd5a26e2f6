"""Keep documents that read like good ones, by importance resampling.

Two generative models are fitted on labelled documents: one on the good ones,
the target, and one on all of them, the raw text. Both are bags of hashed
n-grams: whole words, their first five bytes, and the punctuation and capitals
around them. A document's importance weight is the ratio of its probabilities
under the two. Adding Gumbel noise to the log weights and keeping the largest
k is a draw of k documents without replacement in proportion to their weights;
k is the labelled share of good documents times the number of documents.

The models are a table of fixed size, so they fit every task. Scores are
ranked by a distributed sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.storage import stored
from basketry.llm.words import PUNCTUATION, mix64, prefix_hashes, small_batches, word_bounds, word_hashes
from basketry.operators.ranking import with_global_row_number

BUCKETS = 1 << 18
# Labelled documents used to fit the models; further labels are left out.
SAMPLE_ROWS = 200_000
# Imagined occurrences of each n-gram at its raw rate, against chance findings.
PRIOR = 2.0
_STEP = np.uint64(0x9E3779B97F4A7C15)

_MARKS = np.where(PUNCTUATION, mix64(np.arange(1, 257, dtype=np.uint64)), np.uint64(0))
_MARKS[ord("A"):ord("Z") + 1] = _STEP


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a batch as pairs of row and bucket.

    Words and prefixes count as often as they occur; each kind of punctuation
    and capitals counts once per text, since every text is full of them.
    """
    words, offsets = word_hashes(texts, PUNCTUATION)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    data, rows, starts, ends = word_bounds(texts)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_MARKS[data], out=sums[1:])
    marks = mix64(sums[ends] - sums[starts] + _STEP) % np.uint64(BUCKETS)
    of = np.searchsorted(rows, starts, side="right") - 1
    once = np.unique(of * BUCKETS + marks.astype(np.int64))
    ngrams = np.concatenate((words, mix64(prefix_hashes(texts, 5, PUNCTUATION) + _STEP)))
    return (np.concatenate((row, row, once // BUCKETS)),
            np.concatenate(((ngrams % np.uint64(BUCKETS)).astype(np.int64), once % BUCKETS)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    target, raw = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
    for batch in small_batches(batches, "text"):
        row, bucket = hashed_ngrams(batch.column("text"))
        good = np.asarray(batch.column("good").to_numpy(zero_copy_only=False), dtype=bool)
        raw += np.bincount(bucket, minlength=BUCKETS)
        target += np.bincount(bucket[good[row]], minlength=BUCKETS)
    seen = np.flatnonzero(raw)
    yield pa.record_batch({"bucket": pa.array(seen), "target": pa.array(target[seen]), "raw": pa.array(raw[seen])})


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of an n-gram's probability in target and raw text, per bucket."""
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + PRIOR) / (expected + PRIOR))


def importance_sample(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text", share: float | None = None,
                      seed: int = 1) -> DataFrame:
    """One row per row of `docs`: id, log_weight, draw, kept.

    `labels` holds the id column and a boolean `good`; null counts as unknown
    and is left out, and an id labelled more than once is good only when every
    label says so. `share` is the part of documents to keep, by default the
    share of good ones among the labels; without labels all are kept. Null and
    empty texts have a log weight of zero. The noise depends on id and seed
    alone, so equal runs keep equal documents. Repeated rows are judged one by
    one and fare alike, except at the very edge. Other columns are ignored.
    """
    labels = (labels.where(f"`{id_column}` is not null and good is not null")
              .groupBy(F.col(id_column).alias("id")).agg(F.bool_and("good").alias("good"))
              .orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(SAMPLE_ROWS))
    labels = stored(labels, "label-sample")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counted = (texts.join(F.broadcast(labels), "id").select("text", "good")
               .mapInArrow(_count, "bucket bigint, target bigint, raw bigint")
               .groupBy("bucket").agg(F.sum("target"), F.sum("raw")).toArrow())
    target, raw = np.zeros((2, BUCKETS))
    bucket = np.asarray(counted.column(0))
    target[bucket], raw[bucket] = np.asarray(counted.column(1)), np.asarray(counted.column(2))
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(target, raw))
    if share is None:
        share = labels.agg(F.avg(F.col("good").cast("int"))).first()[0]
        share = 1.0 if share is None else share

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            row, bucket = hashed_ngrams(batch.column("text"))
            weight = np.bincount(row, ratios.value[bucket], minlength=batch.num_rows).astype(float)
            yield pa.record_batch({"id": batch.column("id"), "log_weight": pa.array(weight)})

    kind = texts.schema["id"].dataType.simpleString()
    # A uniform number strictly between 0 and 1 from 52 bits of a hash.
    uniform = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    drawn = (texts.mapInArrow(weigh, f"id {kind}, log_weight double")
             .withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))))
    ranked = with_global_row_number(drawn, [F.col("draw").desc(), F.col("id")], "place", "total")
    return ranked.select(F.col("id").alias(id_column), "log_weight", "draw",
                         (F.col("place") <= F.round(F.col("total") * F.lit(float(share)))).alias("kept"))


def good_labels(labels: DataFrame) -> DataFrame:
    """Labels table with `good`: of high quality and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay when sampling those that read like good ones."""
    return importance_sample(spark.read.parquet(f"{folder}/documents.parquet"),
                             good_labels(spark.read.parquet(f"{folder}/labels.parquet")))
