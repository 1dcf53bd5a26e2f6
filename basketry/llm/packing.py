"""Pack tokenised documents into as few fixed-length training sequences as possible.

How pieces combine depends only on how many there are of each length, and a
sequence of 4,096 tokens allows 4,096 lengths. So the plan is made on that
small table, for any number of documents: take the longest pieces, look up one,
two or three lengths that fill the gap exactly, and use the combination as
often as all its lengths last. Where nothing fits exactly, the longest piece
that fits goes in. The plan then deals places to the pieces of each length in
their order, as a lookup on the piece's number.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.storage import stored
from basketry.llm.words import small_batches
from basketry.operators.ranking import with_global_row_number

CAPACITY = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 600_000


class WordTokenizer:
    """Token ids of texts, encoding each distinct word once.

    For a tokenizer that lower-cases, never joins text across white space and
    splits letters from other characters. Words are cut at spaces and line
    feeds only; other white space is left to the tokenizer. Ids come as
    little-endian 32-bit unsigned integers.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}
        self.stems: dict[str, bytes] = {"": b""}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in found]

    def _encode_stems(self, stems: list[str]) -> None:
        """Encode words of letters only, many to a text, and cut the ids at word ends."""
        if len(self.stems) + len(stems) > CACHED_WORDS:
            self.stems = {"": b""}
        lines = [stems[i:i + 64] for i in range(0, len(stems), 64)]
        for line, ids in zip(lines, self._encode([" ".join(line) for line in lines])):
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            if len(ends) == len(line):
                data = ids.tobytes()
                self.stems.update(zip(line, [data[a:b] for a, b in zip([0, *ends], ends)]))
            else:
                self.stems.update(zip(line, [i.tobytes() for i in self._encode(line)]))

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of distinct words, most of them from the ids of their stem and their
        closing punctuation."""
        parts, others = [], []
        for word in words:
            stem = word.rstrip(".,!?;:")
            # Below U+0130 letters have one lower-case form, itself one letter.
            if stem.isalpha() and max(stem) < "\u0130":
                parts.append((word, stem.lower(), word[len(stem):]))
            else:
                others.append(word)
        missing = {part[1] for part in parts}.difference(self.stems)
        self._encode_stems(list(missing | {part[1] for part in parts}
                                if len(self.stems) + len(missing) > CACHED_WORDS else missing))
        marks = list({part[2] for part in parts} - {""})
        closing = {"": b""} | dict(zip(marks, [i.tobytes() for i in self._encode(marks)]))
        ids = {word: self.stems[stem] + closing[mark] for word, stem, mark in parts}
        ids.update(zip(others, [i.tobytes() for i in self._encode(others)]))
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [text.replace("\n", " ").split(" ") for text in texts]
        ids = self._encode_words(list(set().union(*words).difference(self.known)))
        known = self.known
        if len(known) + len(ids) <= CACHED_WORDS:
            known.update(ids)
            return [b"".join([known[w] for w in own]) for own in words]
        return [b"".join([known[w] if w in known else ids[w] for w in own]) for own in words]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this worker process, with the words it has met so far."""
    return WordTokenizer(definition)


def document_pieces(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                    text_column: str = "text", capacity: int = CAPACITY,
                    end_id: int = END_ID) -> DataFrame:
    """Token ids of every document, cut where longer than `capacity`.

    One row per piece: id, piece (from 0), start (tokens before it), length,
    ids (binary, little-endian 32-bit). A document ends with `end_id`, so a
    null or empty text is one piece of one token. Repeated rows give repeated
    pieces, and a null id stays null.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = array("I", [end_id]).tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One thread per task: Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = word_tokenizer(definition.value)
        for batch in small_batches(batches, "text"):
            rows, piece, ids = [], [], []
            for row, own in enumerate(tokenizer.encode([t or "" for t in batch.column("text").to_pylist()])):
                own += end
                cuts = range(0, len(own), 4 * capacity)
                rows.extend([row] * len(cuts))
                piece.extend(range(len(cuts)))
                ids.extend(own[cut:cut + 4 * capacity] for cut in cuts)
            number = np.array(piece, dtype=np.int32)
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(rows, pa.int64())), "piece": pa.array(number),
                "start": pa.array(number.astype(np.int64) * capacity),
                "length": pa.array(np.array([len(i) // 4 for i in ids], dtype=np.int64)),
                "ids": pa.array(ids, pa.binary())})

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        pieces, f"id {kind}, piece int, start bigint, length bigint, ids binary").withColumnRenamed("id", id_column)


class _Lengths:
    """Available pieces by length, with an index of the exact fills for a gap.

    Pieces are only ever used up, so a gap once found unfillable stays so, and
    a fill stays in the index until one of its lengths runs out.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.int64)
        self.left = self.counts > 0
        self.fills: dict[int, dict[int, tuple[int, ...] | None]] = {1: {}, 2: {}, 3: {}}

    def take(self, length: int, number: int) -> None:
        self.counts[length] -= number
        self.left[length] = self.counts[length] > 0

    def lasts(self, fill: tuple[int, ...]) -> int:
        return min(int(self.counts[length]) // n for length, n in Counter(fill).items())

    def _search(self, gap: int, parts: int) -> tuple[int, ...] | None:
        if parts == 1:
            return (gap,) if self.left[gap] else None
        if parts == 2:
            half = self.left[1:gap // 2 + 1] & self.left[gap - 1:gap - gap // 2 - 1:-1]
            found = np.flatnonzero(half) + 1
            if len(found) and found[-1] * 2 == gap and self.counts[gap // 2] < 2:
                found = found[:-1]
            return (gap - int(found[0]), int(found[0])) if len(found) else None
        for length in np.flatnonzero(self.left[:gap // 3 + 1])[::-1].tolist():
            rest = self._search(gap - length, 2)
            if rest and self.lasts((*rest, length)):
                return (*rest, length)
        return None

    def exact(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that add up to `gap`."""
        for parts, index in self.fills.items():
            fill = index.get(gap, ())
            if fill is not None and not (fill and self.lasts(fill)):
                fill = index[gap] = self._search(gap, parts) if gap >= parts else None
            if fill:
                return fill
        return None

    def longest(self, most: int) -> int:
        found = np.flatnonzero(self.left[:most + 1])
        return int(found[-1]) if len(found) else 0


def packing_plan(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Places for counts[n] pieces of every length n, in sequences of len(counts) - 1.

    Pieces are numbered by ascending length. Entry i of the plan holds for the
    pieces from number first[i] on: the k-th of them goes to sequence
    sequence[i] + k, at offset[i].
    """
    capacity = len(counts) - 1
    lengths, total = _Lengths(counts), int((counts * np.arange(capacity + 1)).sum())
    runs: list[tuple[int, int, int, int]] = []
    sequences = 0

    def close(content: list[tuple[int, int]], number: int) -> None:
        nonlocal sequences, total
        offset = 0
        for length, copies in content:
            for _ in range(copies):
                runs.append((length, number, sequences, offset))
                offset += length
        sequences += number
        total -= offset * number

    while longest := lengths.longest(capacity):
        # No more sequences at once than the rest can fill.
        number = min(int(lengths.counts[longest]), max(1, total // capacity))
        lengths.take(longest, number)
        open_runs = [([(longest, 1)], capacity - longest, number)]
        while open_runs:
            content, gap, number = open_runs.pop()
            fill = lengths.exact(gap) if gap else ()
            if fill is None:
                length = lengths.longest(gap)
                if not length:
                    close(content, number)
                    continue
                used = min(number, int(lengths.counts[length]))
                copies = min(gap // length, int(lengths.counts[length]) // used)
                lengths.take(length, used * copies)
                if used < number:
                    open_runs.append((content, gap, number - used))
                open_runs.append(([*content, (length, copies)], gap - length * copies, used))
                continue
            used = min(number, lengths.lasts(fill)) if fill else number
            for length in fill:
                lengths.take(length, used)
            close([*content, *((length, 1) for length in fill)], used)
            if used < number:
                open_runs.append((content, gap, number - used))

    runs.sort(key=lambda run: run[0])
    table = np.array(runs, dtype=np.int64).reshape(-1, 4)
    return {"first": np.concatenate(([0], np.cumsum(table[:, 1])))[:len(table)],
            "sequence": table[:, 2], "offset": table[:, 3]}


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY, id_column: str = "doc_id") -> DataFrame:
    """`pieces` (id, piece, length and any further columns) with sequence_id and offset.

    Give narrow rows without token ids; join those back by id and piece.
    """
    found = pieces.groupBy("length").count().collect()  # at most `capacity` rows
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, number in found:
        counts[length] = number
    plan = pieces.sparkSession.sparkContext.broadcast(packing_plan(counts))
    numbered = with_global_row_number(pieces, [F.col("length"), F.col(id_column), F.col("piece")], "number")
    names = pieces.columns

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequence, offset = (plan.value[k] for k in ("first", "sequence", "offset"))
        for batch in batches:
            number = np.asarray(batch.column("number")) - 1
            run = np.searchsorted(first, number, side="right") - 1
            columns = {name: batch.column(name) for name in names}
            yield pa.record_batch(columns | {
                "sequence_id": pa.array(sequence[run] + number - first[run]), "offset": pa.array(offset[run])})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(places, f"{schema}, sequence_id bigint, offset bigint")


def packed_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its token ids.

    The token ids themselves stay in the stored pieces; see `document_pieces`.
    """
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    pieces = stored(document_pieces(docs, os.path.join(folder, TOKENIZER)), "token-pieces")
    return place_pieces(pieces.select("doc_id", "piece", "start", "length",
                                      F.crc32("ids").alias("ids_crc32")))


def documents_in_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packed_documents(spark.read.parquet(f"{folder}/documents.parquet"))
