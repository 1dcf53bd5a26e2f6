"""Connected components of items linked through shared groups.

Items (for example products) are linked when some group (an order) holds
both. Labels start as each item's own id and repeatedly take the smallest
label seen through any shared group, then jump to their label's label
(pointer jumping), which cuts the number of rounds on long chains. Each
round is two aggregates and joins; the labels are checkpointed every round
so the plan does not grow with the number of rounds. No pair of items is
ever materialised, so a large group costs one row per member. Groups of one
item link nothing, so only the others take part in the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def linking_rows(memberships: DataFrame, group: str, item: str) -> DataFrame:
    """The distinct memberships of groups that hold at least two items."""
    whole = Window.partitionBy(group)
    return (memberships.select(group, item).where(F.col(group).isNotNull() & F.col(item).isNotNull())
            .select(group, item, F.min(item).over(whole).alias("_least"), F.max(item).over(whole).alias("_most"))
            .where("_least < _most").select(group, item).distinct())


def connected_components(memberships: DataFrame, group: str, item: str,
                         component: str = "component",
                         size: str = "component_size") -> DataFrame:
    """One row per item: the smallest item id in its component and the
    component's size. Iterates until no label changes."""
    links = linking_rows(memberships, group, item).checkpoint(eager=True)
    labels = (links.select(item).distinct()
              .withColumn("label", F.col(item))
              .checkpoint(eager=True))
    while True:
        group_min = (links.join(labels, item, "inner")
                     .groupBy(group).agg(F.min("label").alias("group_label")))
        item_min = (links.join(group_min, group, "inner")
                    .groupBy(item).agg(F.min("group_label").alias("seen")))
        stepped = (labels.join(item_min, item, "left")
                   .select(item, F.col("label").alias("_old"),
                           F.least("label", F.coalesce("seen", "label")).alias("label")))
        jumped = (stepped.alias("s")
                  .join(stepped.select(F.col(item).alias("via"),
                                       F.col("label").alias("via_label")),
                        F.col("s.label") == F.col("via"), "left")
                  .select(F.col(f"s.{item}").alias(item), F.col("s._old").alias("_old"),
                          F.least("s.label", F.coalesce("via_label", "s.label")).alias("label"))
                  .checkpoint(eager=True))
        # The old label rides along, so the test for change reads the
        # checkpoint instead of joining the rounds again.
        changed = jumped.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped.drop("_old")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias(size))
    linked = labels.join(sizes, "label", "inner").select(item, F.col("label").alias(component), size)
    items = memberships.select(item).where(F.col(item).isNotNull()).distinct()
    return items.join(linked, item, "left").select(
        item, F.coalesce(component, item).alias(component), F.coalesce(size, F.lit(1).cast("bigint")).alias(size))
