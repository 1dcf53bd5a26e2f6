"""Score texts with a hashed maximum-entropy language model.

A word's probability is factored: a softmax gives the class of the next word
from its context, and within its class a word has its smoothed share of the
training tokens. Words fall into classes by their first letters, so every word
has one, seen or not. The context features are the four preceding words, each
by its distance (so three of them skip words), and the classes of the last two;
all are hashed into a weight table of fixed size.

Training goes through the training texts once, in rounds. In each round every
task sums the gradient over its texts with the current weights, Spark adds the
sums up, and the weights take one step. Word counts cover all training texts.
The most frequent words go to every task as a table of bounded size; the counts
of all other words reach the scores by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.storage import stored
from basketry.llm.words import mix64, prefix_hashes, small_batches, word_hashes

CLASSES = 32                     # the last one holds only the end of a text
DISTANCES, BUCKETS = 4, 1 << 12
FEATURES = DISTANCES + 1
FREQUENT_WORDS = 1 << 19
FOLDS, HELD_OUT = 7, 2
STEP_SIZE = 1 / FEATURES
CHUNK = 1 << 15
END = np.uint64(0x1F83D9ABFB41BD6B)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, class and row of every token: each text's words, then its end."""
    words, offsets = word_hashes(texts)
    rows = len(offsets) - 1
    row = np.repeat(np.arange(rows), np.diff(offsets))
    hashes = np.full(len(words) + rows, END)
    classes = np.full(len(hashes), CLASSES - 1)
    at = np.arange(len(words)) + row
    hashes[at] = words
    classes[at] = (prefix_hashes(texts, 2) % np.uint64(CLASSES - 1)).astype(np.int64)
    return hashes, classes, np.repeat(np.arange(rows), np.diff(offsets) + 1)


def context_features(hashes: np.ndarray, classes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """One row per feature with its place in the weight table for every token."""
    place = np.arange(len(row)) - np.searchsorted(row, row)
    features = np.empty((FEATURES, len(row)), dtype=np.int64)
    for distance in range(1, DISTANCES + 1):
        before = np.concatenate((np.zeros(distance, dtype=np.uint64), hashes))[:len(hashes)]
        before = np.where(place >= distance, before, np.uint64(0))
        features[distance - 1] = mix64(before + _STEP) % np.uint64(BUCKETS)
    last = [np.where(place >= d, np.concatenate((np.zeros(d, dtype=np.int64), classes))[:len(classes)], CLASSES)
            for d in (1, 2)]
    features[DISTANCES] = last[0] * (CLASSES + 1) + last[1]
    return features + (np.arange(FEATURES) * BUCKETS)[:, None]


def class_probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Softmax over the classes for every token; the last row of weights is the bias."""
    scores = weights[features[0]] + weights[-1]
    for feature in features[1:]:
        scores += weights[feature]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _gradient(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((FEATURES * BUCKETS, CLASSES + 1), dtype=np.float64)
    for batch in small_batches(batches, "text"):
        hashes, classes, row = tokens(batch.column("text"))
        features = context_features(hashes, classes, row)
        for begin in range(0, len(row), CHUNK):
            part = features[:, begin:begin + CHUNK]
            error = -class_probabilities(weights, part)
            error[np.arange(len(error)), classes[begin:begin + CHUNK]] += 1
            for feature in part:
                order = np.argsort(feature.astype(np.uint16), kind="stable")
                own = feature[order]
                starts = np.flatnonzero(np.diff(own, prepend=-1))
                total[own[starts], :CLASSES] += np.add.reduceat(error[order], starts, axis=0)
                total[own[starts], CLASSES] += np.diff(starts, append=len(own))
    seen = np.flatnonzero(total[:, CLASSES])
    yield pa.record_batch({"feature": pa.array(seen)} | {
        f"g{i}": pa.array(total[seen, i].astype(np.float32)) for i in range(CLASSES + 1)})


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        hashes, classes, _ = tokens(batch.column("text"))
        words, first, count = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.record_batch({"word": pa.array(words.view(np.int64)), "class": pa.array(classes[first]),
                               "count": pa.array(count)})


def train_class_weights(texts: DataFrame, shares: np.ndarray) -> np.ndarray:
    """Weights of the class softmax, one gradient step per fold of `texts` (fold, text)."""
    weights = np.zeros((FEATURES * BUCKETS + 1, CLASSES), dtype=np.float32)
    weights[-1] = np.log(shares)
    schema = "feature bigint, " + ", ".join(f"g{i} float" for i in range(CLASSES + 1))
    for fold in (f for f in range(FOLDS) if f != HELD_OUT):
        current = texts.sparkSession.sparkContext.broadcast(weights)
        sums = (texts.where(F.col("fold") == fold).select("text")
                .mapInArrow(lambda batches, w=current: _gradient(w.value, batches), schema)
                .groupBy("feature").agg(*[F.sum(f"g{i}").alias(f"g{i}") for i in range(CLASSES + 1)])
                .toArrow())  # at most one row per weight-table row
        feature = np.asarray(sums.column(0))
        gradient = np.stack([np.asarray(c) for c in sums.columns[1:]], axis=1)
        # A feature's step is its mean error relative to the class shares.
        step = gradient[:, :CLASSES] / (gradient[:, CLASSES:] * shares + 5)
        weights = weights.copy()
        weights[feature] += (STEP_SIZE * np.clip(step, -2, 2)).astype(np.float32)
    return weights


def score_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are the words, with A-Z in lower case, and one end per text. Texts
    are held out from training when crc32 of the id as text leaves 2 modulo 7;
    a null id counts as held out. base_score is the log10 probability under
    add-one smoothed token counts, score that under the model. A null or empty
    text has one token, its end. Repeated rows each count. Other columns are
    ignored. With no training text all counts are zero.
    """
    fold = F.coalesce((F.crc32(F.col(id_column).cast("string")) % FOLDS).cast("int"), F.lit(HELD_OUT))
    texts = docs.select(F.col(id_column).alias("id"), fold.alias("fold"), F.col(text_column).alias("text"))
    training = texts.where(F.col("fold") != HELD_OUT)
    counts = stored(training.select("text").mapInArrow(_word_counts, "word bigint, class bigint, count bigint")
                    .groupBy("word").agg(F.min("class").alias("class"), F.sum("count").alias("count")), "word-counts")
    per_class = np.zeros((2, CLASSES))
    for c, total, distinct in counts.groupBy("class").agg(F.sum("count"), F.count(F.lit(1))).collect():
        per_class[:, c] = total, distinct
    train_tokens, train_words = (int(x) for x in per_class.sum(axis=1))
    # The smallest count from which on all words fit the table for every task.
    least, room = 1 << 62, FREQUENT_WORDS
    for count, words in counts.groupBy("count").agg(F.count(F.lit(1))).orderBy(F.desc("count")).toLocalIterator():
        room -= words
        if room < 0:
            break
        least = count
    frequent = counts.where(F.col("count") >= least).select("word", "count").toArrow()
    order = np.argsort(np.asarray(frequent.column(0)))
    weights = train_class_weights(training, (per_class[0] + 1) / (per_class[0] + 1).sum())
    model = docs.sparkSession.sparkContext.broadcast(
        (np.append(np.asarray(frequent.column(0))[order], np.iinfo(np.int64).max),
         np.append(np.asarray(frequent.column(1))[order], 0), weights, np.log10(per_class.sum(axis=0) + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, count, weights, class_size = model.value
        for batch in small_batches(batches, "text"):
            hashes, classes, row = tokens(batch.column("text"))
            features = context_features(hashes, classes, row)
            chosen = np.empty(len(row))
            for begin in range(0, len(row), CHUNK):
                own = classes[begin:begin + CHUNK]
                chosen[begin:begin + CHUNK] = class_probabilities(
                    weights, features[:, begin:begin + CHUNK])[np.arange(len(own)), own]
            token = hashes.view(np.int64)
            at = np.minimum(np.searchsorted(words, token), len(words) - 1)
            found = words[at] == token
            per_row = lambda values: np.bincount(row, values, minlength=batch.num_rows)
            others = np.concatenate(([0], np.cumsum(per_row(~found)))).astype(np.int32)
            yield pa.record_batch({
                "id": batch.column("id"), "fold": batch.column("fold"),
                "n_tokens": pa.array(np.bincount(row, minlength=batch.num_rows)),
                "n_frequent": pa.array(per_row(found).astype(np.int64)),
                "log_counts": pa.array(per_row(np.where(found, np.log10(count[at] + 1.0), 0))),
                "log_classes": pa.array(per_row(np.log10(np.maximum(chosen, 1e-30)) - class_size[classes])),
                "others": pa.ListArray.from_arrays(pa.array(others), pa.array(token[~found]))})

    kind = texts.schema["id"].dataType.simpleString()
    scored = stored(texts.mapInArrow(score, f"id {kind}, fold int, n_tokens bigint, n_frequent bigint, "
                                     "log_counts double, log_classes double, others array<bigint>")
                    .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rest = (scored.select("row", F.explode("others").alias("word")).join(counts.where(F.col("count") < least), "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("n_rest"), F.sum(F.log10(F.col("count") + 1)).alias("log_rest")))
    log_counts = F.col("log_counts") + F.coalesce("log_rest", F.lit(0.0))
    return (scored.drop("others").join(rest, "row", "left")
            .select(F.col("id").alias(id_column), (F.col("fold") == HELD_OUT).alias("held_out"), "n_tokens",
                    (F.col("n_frequent") + F.coalesce("n_rest", F.lit(0))).alias("n_known"),
                    F.lit(train_tokens).cast("long").alias("train_tokens"),
                    (log_counts - F.col("n_tokens") * float(np.log10(train_tokens + train_words + 1))).alias("base_score"),
                    (log_counts + F.col("log_classes")).alias("score")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document's whole text."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
