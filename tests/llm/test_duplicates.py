"""Exact copies, near copies, shared passages and benchmark items, against brute force."""

import random
import re

import duckdb
import numpy as np
import pytest
from basketry.llm.block_naming import EXACT_DUPLICATE_DOCUMENTS_SQL, exact_duplicate_documents, exact_duplicates
from basketry.llm.components import link_components
from basketry.llm.decontamination import contained_items
from basketry.llm.near_duplicates import near_duplicates

# Columns that clash with names the operators use themselves.
SCHEMA = "doc_id long, text string, id long, hub string, name string"


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x", None) for i, t in rows], SCHEMA)


def shingle_set(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_exact_duplicates_match_sql(spark, sf001):
    got = {tuple(r) for r in exact_duplicate_documents(spark, sf001).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{sf001}/documents.parquet'")
    assert got == set(con.sql(EXACT_DUPLICATE_DOCUMENTS_SQL).fetchall())


def test_exact_duplicates_of_odd_rows(spark):
    long = "Äb c" * 5000
    rows = [(1, None), (2, ""), (3, "Ab"), (4, "aB"), (5, "É"), (6, "é"), (7, long), (8, long),
            (9, long + "x"), (None, "ab"), (4, "aB")]
    got = sorted({tuple(r) for r in exact_duplicates(table(spark, rows), block_bytes=16).collect()},
                 key=lambda r: (r[0] is None, r))
    assert got == [(1, 2, 2, False), (2, 2, 2, True), (3, 4, 3, False), (4, 4, 3, True),
                   (5, 5, 1, True), (6, 6, 1, True), (7, 8, 2, False), (8, 8, 2, True),
                   (9, 9, 1, True), (None, 4, 3, False)]


def test_near_duplicates_match_brute_force(spark):
    rows = [(1, None), (2, ""), (3, " \t"), (4, "one two"), (5, "ONE two"), (6, "one"), (7, "one two")]
    for group in range(6):
        base = words(group, 120)
        for copy in range(12):
            own, rng = list(base), random.Random(group * 100 + copy)
            for at in rng.sample(range(120), rng.randrange(8)):
                own[at] = f"new{rng.randrange(40)}"
            rows.append((len(rows) + 1, " ".join(own)))
    sets = {i: shingle_set(t) for i, t in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] < label[b]:
                    label[b], changed = label[a], True
    got = {r[0]: tuple(r)[1:] for r in near_duplicates(table(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_items_are_found_inside_long_documents(spark):
    item = words(1, 40)
    changed = item[:20] + ["other"] + item[21:]
    broken = [w if i % 4 else "other" for i, w in enumerate(item)]
    rows = [(1, " ".join(words(2, 3000) + item + words(3, 3000))), (2, " ".join(changed).upper()),
            (3, " ".join(broken)), (4, None), (5, ""), (None, " ".join(item)), (2, " ".join(changed))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    got = sorted(tuple(r) for r in contained_items(table(spark, rows), items).collect())
    assert got == [(1, 7, 36, 36), (2, 7, 31, 36)]


def test_found_items_equal_brute_force(spark):
    """Made-up texts over few words, so that items of every length occur in some documents."""
    rng = np.random.default_rng(4)
    docs = {i: [f"w{w}" for w in rng.integers(0, 12, size)] for i, size in enumerate(rng.integers(0, 400, 60))}
    items = {i: [f"w{w}" for w in rng.integers(0, 12, 1 + i % 8)] for i in range(40)}
    items |= {40 + i: docs[i][3:30] + ["new"] * (i % 9) for i in range(20) if len(docs[i]) > 30}

    def runs(text, width):
        return {tuple(text[i:i + width]) for i in range(max(len(text) - width + 1, 1))} if text else set()

    expected = set()
    for item, text in items.items():
        wanted = runs(text, min(len(text), 5))
        for doc, held in docs.items():
            shared = len(wanted & runs(held, min(len(text), 5)))
            if shared and 100 * shared >= 75 * len(wanted):
                expected.add((doc, item, shared, len(wanted)))
    got = contained_items(table(spark, [(i, " ".join(text)) for i, text in docs.items()]),
                          spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string"))
    assert {len(items[item]) for _, item, _, _ in expected} >= {1, 2, 3, 4, 27}
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(5, 5), (None, 3)]
    got = {r["id"]: r["component"] for r in link_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates])
def test_empty_table(spark, operator):
    assert operator(table(spark, [])).count() == 0
