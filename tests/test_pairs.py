"""Pair counting against brute force on made-up groups, with a small
light-group limit so that heavy groups take the path that never lists
their pairs."""

import itertools
import random
from collections import Counter

import pytest

from basketry.operators.pairs import co_occurrence_counts, set_pair_counts


def made_up_groups(seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    items = [f"item{i:02d}" for i in range(30)]
    rows = set()
    for g in range(60):
        size = rng.choice([1, 2, 2, 3, 3, 4])
        for it in rng.sample(items[:12], size):
            rows.add((f"g{g:03d}", it))
    # Three heavy groups: two near-identical, one sharing little.
    for it in items[:20]:
        rows.add(("h1", it))
    for it in items[2:22]:
        rows.add(("h2", it))
    for it in items[18:30]:
        rows.add(("h3", it))
    return sorted(rows)


def brute_force(rows, min_groups):
    by_group = {}
    for g, it in rows:
        by_group.setdefault(g, set()).add(it)
    counts = Counter(p for members in by_group.values()
                     for p in itertools.combinations(sorted(members), 2))
    return {p: n for p, n in counts.items() if n >= min_groups}


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("min_groups", [1, 2, 3])
@pytest.mark.parametrize("light_max", [3, 100])
def test_co_occurrence_matches_brute_force(spark, seed, min_groups, light_max):
    rows = made_up_groups(seed)
    df = spark.createDataFrame(rows, "g string, item string")
    got = {(r["a"], r["b"]): r["together"] for r in
           co_occurrence_counts(df, "g", "item", min_groups, light_max).collect()}
    assert got == brute_force(rows, min_groups)


def test_set_pairs_match_brute_force(spark):
    rows = made_up_groups(3)
    df = spark.createDataFrame(rows, "g string, item string")
    got = {(r["a"], r["b"]): r["together"] for r in set_pair_counts(df, "g", "item").collect()}
    assert got == brute_force(rows, 1)
