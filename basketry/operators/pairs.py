"""Counting pairs of items that occur in the same group (products in the
same order, categories in the same order) without listing every pair of a
large group.

`co_occurrence_counts` splits groups by size:

* A light group (at most `light_max` items) is collected into one sorted
  array, bounded by `light_max`, and its pairs are listed from it.
* A heavy group never lists its pairs. A pair that must occur in at least
  two groups either occurs in some light group, which lists it as a
  candidate, or lies in the intersection of two heavy groups, which lists
  only the items the two share. Each candidate then gets its heavy count
  exactly, by joining it with the heavy groups that hold its first item and
  keeping those that also hold its second.

The result is exact. The work per light
group is bounded by `light_max` squared; a heavy group of n items costs n
membership rows plus the pairs of what it shares with other heavy groups,
which are results (or candidates for a threshold above two), not every pair
of the group.

`set_pair_counts` handles a small item domain (categories): groups are
first reduced to their distinct item sets with a count, so a combination
seen in a million orders is expanded once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Groups with more distinct items than this are heavy (see module notes).
LIGHT_GROUP_ITEMS = 100


def sorted_array_pairs(items: Column) -> Column:
    """Every (a, b) with a before b in a sorted array of distinct values."""
    return F.flatten(F.transform(items, lambda x, i: F.transform(
        F.slice(items, i + 2, F.greatest(F.size(items), F.lit(1))),
        lambda y: F.struct(x.alias("a"), y.alias("b")))))


def light_pair_counts(light: DataFrame, group: str, item: str) -> DataFrame:
    """(a, b, _light) over groups known to hold at most the light limit of
    distinct items: each group is collected into one sorted array."""
    return (light.groupBy(group)
            .agg(F.array_sort(F.collect_list(item)).alias("_items"))
            .select(F.explode(sorted_array_pairs(F.col("_items"))).alias("_p"))
            .groupBy(F.col("_p.a").alias("a"), F.col("_p.b").alias("b"))
            .agg(F.count(F.lit(1)).alias("_light")))


def co_occurrence_counts(memberships: DataFrame, group: str, item: str,
                         min_groups: int = 2,
                         light_max: int = LIGHT_GROUP_ITEMS) -> DataFrame:
    """(a, b, together) for every a < b held together by at least
    `min_groups` groups, from distinct (group, item) rows.

    With `min_groups` of 1 every pair of every group is a result, so the
    pairs of heavy groups are listed too.
    """
    members = memberships.select(group, item)
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    sized = members.join(sizes, group, "inner")
    light = sized.where(F.col("_size") <= light_max).select(group, item)
    heavy = sized.where(F.col("_size") > light_max).select(group, item)
    light_pairs = light_pair_counts(light, group, item)

    # Items two heavy groups share; a heavy-only result lies in one of these.
    left = heavy.select(F.col(group).alias("_g1"), item)
    right = heavy.select(F.col(group).alias("_g2"), item)
    shared = (left.join(right, item, "inner").where(F.col("_g1") < F.col("_g2"))
              .select("_g1", "_g2", item))
    shared_sizes = shared.groupBy("_g1", "_g2").agg(F.count(F.lit(1)).alias("_n"))
    shared_pairs = (shared.join(shared_sizes.where(F.col("_n") >= 2), ["_g1", "_g2"], "left_semi")
                    .alias("x")
                    .join(shared.alias("y"), ["_g1", "_g2"], "inner")
                    .where(F.col(f"x.{item}") < F.col(f"y.{item}"))
                    .select(F.col(f"x.{item}").alias("a"), F.col(f"y.{item}").alias("b"))
                    .distinct())

    if min_groups < 2:
        shared_pairs = (heavy.alias("x").join(heavy.alias("y"), group)
                        .where(F.col(f"x.{item}") < F.col(f"y.{item}"))
                        .select(F.col(f"x.{item}").alias("a"), F.col(f"y.{item}").alias("b")).distinct())

    candidates = light_pairs.select("a", "b").unionByName(shared_pairs).distinct()
    heavy_counts = (candidates
                    .join(heavy.select(F.col(item).alias("a"), F.col(group).alias("_g")), "a", "inner")
                    .join(heavy.select(F.col(item).alias("b"), F.col(group).alias("_g")),
                          ["b", "_g"], "left_semi")
                    .groupBy("a", "b").agg(F.count(F.lit(1)).alias("_heavy")))
    return (candidates
            .join(light_pairs, ["a", "b"], "left")
            .join(heavy_counts, ["a", "b"], "left")
            .select("a", "b", (F.coalesce("_light", F.lit(0))
                               + F.coalesce("_heavy", F.lit(0))).alias("together"))
            .where(F.col("together") >= min_groups))


def set_pair_counts(memberships: DataFrame, group: str, item: str) -> DataFrame:
    """(a, b, together) for every a < b held together by at least one group,
    from (group, item) rows whose items come from a small domain.

    Each group's item set is bounded by the domain size and is built with
    a partial aggregate before the shuffle, so repeated rows cost nothing.
    Groups with fewer than two items are dropped before the second shuffle,
    and equal item sets are counted together before any pair is formed.
    """
    sets = (memberships.select(group, item).groupBy(group)
            .agg(F.array_sort(F.collect_set(item)).alias("_items"))
            .where(F.size("_items") >= 2)
            .groupBy("_items").agg(F.count(F.lit(1)).alias("_groups")))
    return (sets.select(F.explode(sorted_array_pairs(F.col("_items"))).alias("_p"), "_groups")
            .groupBy(F.col("_p.a").alias("a"), F.col("_p.b").alias("b"))
            .agg(F.sum("_groups").alias("together")))
