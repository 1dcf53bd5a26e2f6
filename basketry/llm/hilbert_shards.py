"""Shards of equal row counts, cut along a Hilbert curve over metadata columns.

Each metadata column is quantised into bins that hold about equally many rows.
The bins are coordinates in a grid, and a Hilbert curve visits all cells so
that neighbours on the curve are neighbours in the grid. Sorting by curve
index and cutting the order into runs gives shards that are narrow in every
column at once, so a reader that filters on any of them skips most files by
their Parquet statistics.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.storage import stored

SHARDS = 40
BITS = 5
DIMENSIONS = ("lang", "source", "n_chars")


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of grid cells, given one row per axis.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the
    rotations from the coarsest bit down, Gray-decode, then interleave.
    """
    x = cells.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(len(x)):
            inverted = (x[axis] >> bit & 1).astype(bool)
            swapped = (x[0] ^ x[axis]) & below
            if axis:
                x[axis] ^= np.where(inverted, 0, swapped)
            x[0] ^= np.where(inverted, below, swapped)
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            index = index << 1 | (x[axis] >> bit & 1)
    return index


def _as_numbers(docs: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Each column as a double whose order follows the column's order.

    A string stands for the six bytes after the prefix that all strings of the
    column share, which the smallest and the largest string tell.
    """
    texts = [c for c in columns if docs.schema[c].dataType.simpleString() == "string"]
    ends = docs.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in texts for f in (F.min, F.max)]).first() if texts else {}
    numbers = []
    for c in columns:
        if c not in texts:
            numbers.append(F.col(c).cast("double"))
            continue
        low, high = ((ends[f"{end}_{c}"] or "").encode() for end in ("min", "max"))
        shared = len(os.path.commonprefix([low, high]))
        six = F.hex(F.substring(F.encode(F.col(c), "UTF-8"), shared + 1, 6))
        numbers.append(F.conv(F.rpad(six, 12, "0"), 16, 10).cast("double"))
    return numbers


def hilbert_shards(docs: DataFrame, dimensions: Sequence[str] = DIMENSIONS, shards: int = SHARDS,
                   id_column: str = "doc_id", bits: int = BITS) -> DataFrame:
    """Every row of `docs` with curve_index, shard and slot, stored in curve order.

    Shards are numbered from 0 and their row counts differ by at most one;
    with fewer rows than shards some stay empty. Slots count from 0 without
    gaps inside a shard. A null in a dimension counts as smaller than every
    value. Rows on one cell are ordered by id, and repeated rows each keep a
    place of their own. Columns of `docs` named like an added one are replaced.
    """
    numbers = _as_numbers(docs, dimensions)
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = docs.agg(*[F.approx_percentile(n, shares).alias(str(i)) for i, n in enumerate(numbers)]).first()
    bounds = [np.asarray(b or [0.0]) for b in found]

    @F.pandas_udf("long")
    def curve_index(codes: pd.DataFrame) -> pd.Series:
        cells = [np.where(codes.iloc[:, i].isna(), 0, np.searchsorted(b, codes.iloc[:, i].fillna(0), side="left"))
                 for i, b in enumerate(bounds)]
        return pd.Series(hilbert_index(np.stack(cells), bits))

    order = ["curve_index", id_column]
    rows = docs.drop("curve_index", "shard", "slot", "_part", "_place").withColumn(
        "curve_index", curve_index(F.struct(*[n.alias(f"n{i}") for i, n in enumerate(numbers)])))
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumns({"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}),
                  "curve-order")
    # One row per partition of the sort.
    parts = rows.groupBy("_part").agg(F.count(F.lit(1)), F.min("_place")).orderBy("_part").collect()
    total = sum(p[1] for p in parts)
    before = np.concatenate(([0], np.cumsum([p[1] for p in parts]))).tolist()
    shifts = docs.sparkSession.createDataFrame(
        [(p[0], b - p[2]) for p, b in zip(parts, before)], "_part int, _shift long")
    position = F.col("_place") + F.col("_shift")
    shard = F.expr(f"(_position * {shards}) div {max(total, 1)}")
    return (rows.join(F.broadcast(shifts), "_part").withColumn("_position", position)
            .withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.expr(f"_position - (shard * {total}L + {shards - 1}) div {shards}"))
            .drop("_part", "_place", "_shift", "_position"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard, rows in slot order."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def documents_in_curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and place, with the size and checksum of its text."""
    placed = hilbert_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve_index")
