"""Shards, sequences, scores, samples, archives and transcripts on small made-up rows."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest

from basketry.llm.arc_to_warc import arc_captures, arc_records, payload_digest, read_warc, resolved_captures, write_warc
from basketry.llm.hilbert_shards import hilbert_index, hilbert_shards
from basketry.llm.importance_resampling import importance_sample
from basketry.llm.maxent_scoring import score_texts
from basketry.llm.packing import packed_documents, packing_plan
from basketry.llm.transcript_roles import parse_transcripts, train
from basketry.session import work_dir

ODD = [(1, None, None), (2, "", "a"), (3, "One two, three.", None), (3, "One two, three.", None),
       (4, "é " * 6000, "b"), (None, "no id", "b")]


@pytest.fixture
def odd_rows(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, source string")


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij")).reshape(3, -1)
    index = hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    path = cells[:, np.argsort(index)]
    assert (np.abs(np.diff(path, axis=1)).sum(axis=0) == 1).all()


@pytest.mark.parametrize("shards", [2, 4, 9])
def test_shards_are_even_and_gapless(odd_rows, shards):
    placed = hilbert_shards(odd_rows, ["source", "doc_id"], shards).collect()
    counts = Counter(r["shard"] for r in placed)
    assert len(placed) == len(ODD) and max(counts.values()) - min(counts.get(s, 0) for s in range(shards)) <= 1
    for shard, count in counts.items():
        assert sorted(r["slot"] for r in placed if r["shard"] == shard) == list(range(count))


def best_fit(lengths):
    """Sequences of 64 that plain best-fit decreasing needs."""
    gaps = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else 64) - length)
    return len(gaps)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_packing_plan_places_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    counts = rng.integers(0, 4 ** seed, 65) * (rng.random(65) < 0.5)
    counts[0] = 0
    plan = packing_plan(counts)
    lengths = np.repeat(np.arange(65), counts)
    number = np.arange(len(lengths))
    run = np.searchsorted(plan["first"], number, side="right") - 1
    sequence, offset = plan["sequence"][run] + number - plan["first"][run], plan["offset"][run]
    ends: dict = {}
    for s, o, n in sorted(zip(sequence, offset, lengths)):
        assert ends.get(s, 0) == o
        ends[s] = o + n
    assert max(ends.values()) <= 64 and len(ends) <= best_fit(lengths)


def test_packed_pieces_match_the_tokenizer(odd_rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = Counter()
    for doc, text, _ in ODD:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            own = ids[start:start + 4096]
            expected[doc, piece, start, len(own), zlib.crc32(own.tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in packed_documents(odd_rows).collect()) == expected


def test_scores_beat_word_counts_on_held_out_text(spark, odd_rows, sf001):
    scores = score_texts(spark.read.parquet(f"{sf001}/documents.parquet")).where("held_out")
    total = scores.agg({"score": "sum", "base_score": "sum"}).first()
    assert total["sum(score)"] > total["sum(base_score)"]
    assert sorted(r["n_tokens"] for r in score_texts(odd_rows).collect()) == [1, 1, 3, 4, 4, 6001]


def test_sample_keeps_good_and_drops_bad(spark, odd_rows):
    # Made-up texts: the bad ones share a few words that the good ones never use.
    rows = [(i, " ".join(f"w{(i * 7 + j * 13) % 90}" for j in range(40)) + (" awful rotten" * 3 if i % 4 == 0 else ""))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 4 != 0) for i in range(0, 400) if i % 3], "doc_id long, good boolean")
    kept = {r["doc_id"] for r in importance_sample(docs, labels).where("kept").collect()}
    unseen = [i for i in range(0, 400, 3)]
    assert sum((i in kept) == (i % 4 != 0) for i in unseen) >= 0.95 * len(unseen)
    assert importance_sample(odd_rows, labels.limit(0)).where("kept").count() == len(ODD)


# A made-up archive of either version, with a repeated payload and a record cut short.
def archive(version):
    extra = " 200 - - 0 a.arc" if version == 2 else ""
    body = f"{version} 0 Made up\n"
    text = f"filedesc://a.arc 0.0.0.0 19970101000000 text/plain{extra} {len(body)}\n{body}"
    for day, (url, block) in enumerate([("http://a/", "HTTP/1.0 200 OK\r\n\r\nsame"), ("http://b c/", "HTTP/1.0 200 OK\n\nsame"),
                                        ("dns:a", "WARC/1.0\r\n\r\n")]):
        text += f"\n{url} 192.0.2.1 1997010{day + 2}000000 text/html{extra} {len(block)}\n{block}"
    return (text + f"\nhttp://cut/ 192.0.2.1 19970109000000 text/html{extra} 99\nend").encode()


@pytest.mark.parametrize("version", [1, 2])
def test_archives_survive_conversion(spark, version):
    assert [row[-1] for row in arc_captures("a", archive(version))] == [False, False, False, True]
    archives = spark.createDataFrame([("a", archive(version)), ("b", None)], "path string, content binary")
    path = work_dir(spark, "test-warc")
    write_warc(arc_records(archives), path)
    got = {r["url"]: r for r in resolved_captures(read_warc(spark, path)).collect()}
    assert {u: (r["record_type"], r["payload_bytes"]) for u, r in got.items()} == {
        "http://a/": ("response", 4), "http://b c/": ("revisit", 4), "dns:a": ("resource", 12), "http://cut/": ("resource", 3)}
    assert got["http://b c/"]["refers_to"] == got["http://a/"]["record_id"]
    assert got["http://b c/"]["digest"] == payload_digest(b"same") and got["http://a/"]["date"] == "1997-01-02T00:00:00Z"


def test_transcripts_are_read_across_parts(spark):
    # Made-up chats; in every third one the answers carry no marker.
    def lines(i):
        turns = [("user", f"User: how is {i}?"), ("assistant", "more of it" if i % 3 == 0 else "Bot: fine"), ("user", "User: thanks?")]
        return [(line, role, begins) for role, text in turns for line, begins in ((text, True), ("", False))]

    kind = "transcript long, part int, lines array<struct<line string, role string, begins boolean>>"
    labelled = spark.createDataFrame([(i, 0, lines(i)) for i in range(60)], kind)
    rows = [(i, part, "\n".join(t for t, _, _ in lines(i)[cut])) for i in (60, 61)
            for part, cut in enumerate((slice(0, 3), slice(3, None)))]
    rows += [(62, 0, None), (None, 0, "User: hi"), (60, 0, rows[0][2])]
    got = parse_transcripts(spark.createDataFrame(rows, "transcript long, part int, text string"), train(labelled))
    turns = {(r["transcript"], r["turn"]): (r["role"], r["text"]) for r in got.collect()}
    for chat, answer in ((60, "more of it"), (61, "fine")):
        assert [turns[chat, t] for t in range(3)] == [("user", f"how is {chat}?"), ("assistant", answer), ("user", "thanks?")]
    assert turns[None, 0] == ("user", "hi") and len(turns) == 8


def test_transcripts_with_large_ids_and_parts_of_one_number(spark):
    """Made-up chats: ids beyond what a float holds beside a missing one, and parts in the order of their text."""
    kind = "transcript long, part int, lines array<struct<line string, role string, begins boolean>>"
    chat = [("User: one?", "user", True), ("Bot: two", "assistant", True), ("three", "assistant", False)]
    model = train(spark.createDataFrame([(i, 0, chat) for i in range(30)], kind))
    ids = [9007199254740993, 9007199254740994, None]
    rows = [(i, 0, text) for i in ids for text in ("User: c?", "Bot: a", "User: b?", "Bot: d")]
    got = parse_transcripts(spark.createDataFrame(rows, "transcript long, part int, text string").coalesce(1), model)
    found = {(r["transcript"], r["turn"]): r["text"] for r in got.collect()}
    assert found == {(i, turn): text for i in ids for turn, text in enumerate(["a", "d", "b?", "c?"])}
