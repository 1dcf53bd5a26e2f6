"""Co-grouping several inputs on one key, and expanding a co-group back
into rows.

`cogroup` gives one row per key found in any input with one sorted list per
input, empty where the key is absent. The inputs are tagged and unioned, so
the whole co-group costs a single shuffle. A key's lists hold that key's
rows only (a few per order).

`expand_pairs` pairs every row of each earlier input with every row of the
last input sharing the key, and unions the results; that is an inner join
per earlier input, so it is written as joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cogroup(key: str, inputs: dict[str, tuple[DataFrame, Column | str]],
            counts: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per key with, for each named input, the sorted list of its
    values (nulls first, repeats kept; empty when absent), and for each
    `counts` input the number of its rows with that key."""
    counts = counts or {}
    parts = []
    for tag, (df, value) in inputs.items():
        v = F.col(value) if isinstance(value, str) else value
        parts.append(df.select(F.col(key), F.lit(tag).alias("_tag"),
                               v.cast("string").alias("_value"),
                               F.lit(True).alias("_listed")))
    for tag, df in counts.items():
        parts.append(df.select(F.col(key), F.lit(tag).alias("_tag"),
                               F.lit(None).cast("string").alias("_value"),
                               F.lit(False).alias("_listed")))
    tagged = parts[0]
    for part in parts[1:]:
        tagged = tagged.unionByName(part)
    aggs = []
    for tag, (df, value) in inputs.items():
        kind = (df.schema[value].dataType if isinstance(value, str) else None)
        collected = F.collect_list(F.when(F.col("_tag") == tag, F.struct(F.col("_value").alias("v"))))
        values = F.transform(collected, lambda s: s["v"])
        if kind is not None:
            values = F.transform(values, lambda x: x.cast(kind))
        aggs.append(F.sort_array(values, asc=True).alias(tag))
    for tag in counts:
        aggs.append(F.count(F.when(F.col("_tag") == tag, 1)).alias(tag))
    return tagged.groupBy(key).agg(*aggs)


def expand_pairs(key: str, earlier: dict[str, tuple[DataFrame, str]],
                 last: DataFrame) -> DataFrame:
    """Union over the earlier inputs of (key, source, value, last's columns)
    for every pair of an earlier row and a last-input row with equal keys."""
    result = None
    for source, (df, value) in earlier.items():
        pairs = df.select(F.col(key), F.lit(source).alias("source"),
                          F.col(value).cast("int").alias("value")).join(last, key, "inner")
        result = pairs if result is None else result.unionByName(pairs)
    return result
