"""Personal data against plain pattern searches, on made-up texts and numbers."""

import re

from basketry.llm.personal_data import disclosing_words, personal_spans, sanitised_texts

# None of these addresses and numbers belongs to anyone.
TEXTS = [None, "", "nothing here", "é a@b.c_d@e.f and x.y+z@mail.example.com.", "@a.b a@b a@b..c a@b.c.d@e.f",
         "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004 1.2.3", "4111 1111 1111 1111, 4111-1111-1111-1112 41111111 11111111 22",
         "+1 (555) 010-9999. +12 34 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 +999-999-999-", "😀 +44 20 7946 0000 😀 me@home.example.org",
         "a" * 300_000 + " " + "9" * 300_000 + " x@y.zz", "me@home.example.org " * 3000, "+" * 5000 + "1" * 10]
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    # The long runs have no match, and a plain search of them takes hours.
    masked = re.sub(r"a{99,}|9{99,}", lambda m: "_" * 0 + "é" * len(m[0]), text or "")
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, masked)
            if passes(kind, m[0])]


def test_spans_match_plain_searches(spark):
    docs = spark.createDataFrame([(i or None, t, "x", 1) for i, t in enumerate([*TEXTS, TEXTS[8]])],
                                 "doc_id long, text string, kind string, place int")
    got = {r.doc_id or 0: [tuple(s) for s in r.spans] for r in personal_spans(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate([*TEXTS, TEXTS[8]])}
    assert personal_spans(docs.limit(0)).count() == 0


def test_words_that_give_a_value_away(spark):
    """Made-up people: one name always stands by an address, one often, one word everywhere."""
    fill = ["river", "stone", "cloud", "maple", "tiger", "amber", "north", "delta"]
    texts = [f"{fill[i]} wrote Kowalska (zk@example.org) about {fill[-i - 1]} Brandt" for i in range(8)]
    texts += ["Only Kowalska knew the river and wrote.", "Brandt said so."] + ["Brandt wrote again about stone"] * 5
    texts += ["wrote about"] * 40 + ["Lonely lonely@example.org"] * 9
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.word: round(r.chance, 2) for r in disclosing_words(docs).collect()}
    assert found == {"kowalska": 0.89, "brandt": 0.57}
    clean = {r.doc_id: r.text for r in sanitised_texts(docs).collect()}
    assert clean[0] == "river wrote [removed] ([email]) about delta B."
    assert clean[8] == "Only [removed] knew the river and wrote." and clean[60] == "Lonely [email]"
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_spans(docs).collect()}
    assert spans[8] == [("removed", 5, 13)] and spans[9] == [("general", 0, 6)]
