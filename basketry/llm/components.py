"""Connected components of a link table by repeated star contraction.

A distributed union-find: every round points each node and its neighbours at
the smallest node among them, first towards larger neighbours, then towards
smaller ones. Chains halve each round, and a group of any size costs one row
per link, never one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import stored


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)


def link_components(links: DataFrame) -> DataFrame:
    """Columns id, component for every id in `links` (columns a and b).

    component is the smallest id reachable over the links. Links from an id to
    itself or to null say nothing; an empty table gives an empty result.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        outward = both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                              F.col("least").alias("b")).distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = (outward.join(least, "a")
                  .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                            F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
                          .alias("link")).select("link.*").where("a != b").distinct())
        links = stored(inward, "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
