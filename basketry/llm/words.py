"""Word and shingle hashes of whole texts, computed on the bytes of an Arrow batch.

A word is a run of bytes other than space and the controls 0x09 to 0x0D;
letters A-Z count as a-z and every other character as itself. Each word gets a
64-bit polynomial hash taken from one running sum over the batch, so no Python
object is made per word and a text of any length costs the same per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 2 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; equal inputs stay equal, others spread evenly."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Every ASCII character but letters and digits; characters beyond ASCII stay in words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE_CODE = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_CODE[ord("A"):ord("Z") + 1] = _BYTE_CODE[ord("a"):ord("z") + 1]
_BASE = 0xD1342543DE82EF95
_PLACES = mix64(np.arange(101, 201, dtype=np.uint64)) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, `size` of each."""
    if "up" not in _powers or len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def _text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in a row, and where each row begins."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def word_bounds(texts: pa.Array | pa.ChunkedArray, gaps: np.ndarray = WHITE_SPACE
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, where each text begins, and where each word begins and ends."""
    data, rows = _text_bytes(texts)
    if len(data) == 0:
        none = np.zeros(0, dtype=np.int64)
        return data, rows, none, none
    inside = ~gaps[data]
    before = np.empty(len(data), dtype=bool)
    before[0], before[1:] = False, inside[:-1]
    firsts = rows[:-1][rows[:-1] < len(data)]
    before[firsts] = False
    after = np.empty(len(data), dtype=bool)
    after[-1], after[:-1] = False, inside[1:]
    after[firsts[firsts > 0] - 1] = False
    return data, rows, np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def word_hashes(texts: pa.Array | pa.ChunkedArray,
                gaps: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of every text, and where each text's words begin.

    `gaps` tells for every byte whether it separates words.

    Null and empty texts have no words. The second array has one entry more
    than there are texts, so text i owns hashes[offsets[i]:offsets[i + 1]].
    """
    data, rows, starts, ends = word_bounds(texts, gaps)
    hashes = np.empty(len(starts), dtype=np.uint64)
    word = 0
    while word < len(starts):
        origin = starts[word]
        upto = max(word + 1, int(np.searchsorted(ends, origin + CHUNK_BYTES, side="right")))
        size = int(ends[upto - 1] - origin)
        up, down = _power_tables(max(size, CHUNK_BYTES))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODE[data[origin:origin + size]] * up[:size], out=sums[1:])
        s, e = starts[word:upto] - origin, ends[word:upto] - origin
        hashes[word:upto] = mix64((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        word = upto
    return hashes, np.searchsorted(starts, rows)


def prefix_hashes(texts: pa.Array | pa.ChunkedArray, size: int,
                  gaps: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """Hashes of the first `size` bytes of every word, in the order of `word_hashes`."""
    data, _, starts, ends = word_bounds(texts, gaps)
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for place in range(size):
        at = starts + place
        code = _BYTE_CODE[data[np.minimum(at, max(len(data) - 1, 0))]]
        hashes += np.where(at < ends, code, np.uint64(0)) * _PLACES[place]
    return mix64(hashes)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray,
                   width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words, in text order, and each text's offsets.

    A text of fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    counts = np.diff(offsets)
    values = np.zeros(len(words), dtype=np.uint64)
    for place in range(width):
        values[:len(words) - place] += words[place:] * _PLACES[place]
    short = np.flatnonzero((counts > 0) & (counts < width))
    for row in short:
        own = words[offsets[row]:offsets[row + 1]]
        values[offsets[row]] = (own * _PLACES[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    own = np.concatenate(([0], np.cumsum(sizes)))
    at = np.repeat(offsets[:-1] - own[:-1], sizes) + np.arange(own[-1])
    return mix64(values[at]), own


def small_batches(batches: Iterator[pa.RecordBatch], *texts: str,
                  size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text, save for single longer texts."""
    for batch in batches:
        sizes = sum(np.asarray(pc.binary_length(batch.column(t)).fill_null(0)).astype(np.int64)
                    for t in texts)
        part = np.cumsum(sizes) // size
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        for begin, end in zip(cuts, [*cuts[1:], batch.num_rows]):
            yield batch.slice(begin, end - begin)
