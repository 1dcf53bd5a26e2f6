"""Spelling variants against a comparison of all pairs, on made-up words."""

import random
from collections import Counter

import pytest

from basketry.llm.spelling_variants import GramDictionary, spelling_variants, word_counts


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def expected(words, times=5):
    found = {}
    for word, n in words.items():
        near = [(-m, other) for other, m in words.items() if one_apart(word, other)]
        top = min(near, default=None)
        found[word] = (n, len(near), top[1] if top and -top[0] >= times * n else None)
    rows = set()
    for word, (n, n_near, form) in found.items():
        root = word
        while found[root][2]:
            root = found[root][2]
        rows.add((word, n, n_near, form, found[form][0] if form else None, root))
    return rows


def rows(df):
    return {tuple(r) for r in df.select("word", "n", "n_near", "form", "form_n", "root").collect()}


@pytest.mark.parametrize("letters,shortest", [("ab", 6), ("abcé", 6), ("ab", 4), ("abcdefgh", 9)])
def test_pairs_match_brute_force(spark, letters, shortest):
    random.seed(len(letters) + shortest)
    words = {}
    for _ in range(150):
        word = "".join(random.choices(letters, k=random.randint(shortest, shortest + 4)))
        words[word] = random.choice([5, 5, 30, 200, 2000])
        at = random.randrange(len(word))
        changed = word[:at] + random.choice(["", letters[0], letters[-1] + word[at]]) + word[at + 1:]
        if len(changed) >= shortest:
            words.setdefault(changed, random.choice([5, 9, 40]))
    df = spark.createDataFrame([(w, n, 0) for w, n in words.items()], "word string, n long, a int")
    assert rows(spelling_variants(df, shortest)) == expected(words)


def test_edits_touch_no_more_grams_than_the_bound():
    random.seed(1)
    words = ["".join(random.choices("abc", k=random.randint(6, 10))) for _ in range(300)]
    counts = Counter(w[a:a + k] for w in words for k in (2, 3, 4) for a in range(len(w) - k + 1))
    grams = GramDictionary({g: n for g, n in counts.items() if n > 12}, 4)
    for word in words[:60]:
        text = f"\x02{word}\x03"
        own = grams.cut(text)
        bound = grams.bound(text, own)
        assert bound < len(own)
        for at in range(1, len(word) + 1):
            for changed in (text[:at] + text[at + 1:], text[:at] + "b" + text[at + 1:], text[:at] + "c" + text[at:]):
                left = Counter(changed[a:b] for a, b in grams.cut(changed))
                assert (Counter(text[a:b] for a, b in own) - left).total() <= bound


def test_odd_texts(spark):
    texts = [None, "", "  ", "Straßen straßen STRAßEN Straßen, straßen; straßem", "aa" * 20_000] + ["naïveté"] * 5
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert {tuple(r) for r in word_counts(docs).collect()} == {("straßen", 5), ("naïveté", 5)}
    long = spark.createDataFrame([("ab" * 20_000, 9), ("ab" * 20_000 + "b", 50), (None, 7), ("short", 9)],
                                 "word string, n long")
    assert [(r.n, r.n_near, r.form_n) for r in spelling_variants(long).orderBy("n").collect()] == [
        (9, 1, 50), (50, 1, None)]
    assert spelling_variants(long.limit(0)).count() == 0
