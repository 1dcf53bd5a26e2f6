"""Connected components against a union-find over the same links: chains,
stars, isolated items and the whole sf0.01 baskets."""

import os

import pyarrow.parquet as pq

from basketry.operators.graph import connected_components, linking_rows
from basketry.plans.baskets import product_copurchase_components


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for g, it in pairs:
        find(it)
        by_group.setdefault(g, []).append(it)
    for members in by_group.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for it in parent:
        comps.setdefault(find(it), []).append(it)
    return {it: (min(ms), len(ms)) for ms in comps.values() for it in ms}


def test_chains_stars_and_singletons(spark):
    # Made-up links: a long chain (needs many rounds), a star, and singletons.
    pairs = [(f"c{i}", f"x{i:03d}") for i in range(40)] + \
            [(f"c{i}", f"x{i + 1:03d}") for i in range(40)]
    pairs += [("star", f"s{i}") for i in range(10)]
    pairs += [("solo1", "z1"), ("solo2", "z2"), ("solo2", "z2")]
    df = spark.createDataFrame(pairs, "g string, item string")
    got = {r["item"]: (r["component"], r["component_size"])
           for r in connected_components(df, "g", "item").collect()}
    assert got == union_find(pairs)


def test_copurchase_components_match_union_find(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "order_items.parquet"),
                         columns=["order_id", "product_id"]).to_pylist()
    pairs = {(r["order_id"], r["product_id"]) for r in rows}
    got = {r["product_id"]: (r["component"], r["component_size"])
           for r in product_copurchase_components(spark, sf001).collect()}
    assert got == union_find(sorted(pairs))


def test_groups_of_one_item_stay_out_of_the_rounds(spark):
    pairs = [("a", "x"), ("a", "x"), ("b", "x"), ("b", "y"), ("c", None), ("c", "y"), (None, "x"), (None, "z")]
    df = spark.createDataFrame(pairs, "g string, item string")
    assert sorted(map(tuple, linking_rows(df, "g", "item").collect())) == [("b", "x"), ("b", "y")]
    assert sorted(map(tuple, connected_components(df, "g", "item").collect())) == [("x", "x", 2), ("y", "x", 2), ("z", "z", 1)]
