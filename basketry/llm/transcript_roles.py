"""Recover who speaks in raw chat transcripts, and render the turns in one format.

A hidden Markov model reads a transcript line by line. Its states are the roles,
each split into the first line of a turn and the lines that follow. It observes
the speaker marker that opens a line, if any, and plain features of the line.
Its probabilities are counted on labelled transcripts. The Viterbi path then
gives the roles, also where markers are missing or new.

A transcript arrives in parts of bounded size, and one of any length is decoded
exactly without bringing it together: every part is first reduced to the best
score from each state before it to each state at its end, a few numbers; these
are chained over the transcript; and then each part is decoded between its known
border states.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.storage import stored

ROLES = ("system", "user", "assistant")
STATES = 2 * len(ROLES)            # role r: 2r begins a turn, 2r + 1 continues it
MARKERS = 512
LINE_KINDS = 16
UNSEEN = 0.02
# A marker is a short opening that ends in a colon, or a heading or tag of one
# or two words on a line of its own.
MARKER = re.compile(r"\s*(?:([^\s:][^:\n]{0,20}):(?=\s|$)|[#<\[*|]+\s*(\w+(?: \w+)?)\s*[#>\]*|:]*\s*$)")


def split_marker(line: str) -> tuple[str, str]:
    """The speaker marker in lower case, or an empty string, and the rest of the line."""
    found = MARKER.match(line)
    if not found or len((found[1] or found[2]).split()) > 2:
        return "", line
    return (found[1] or found[2]).strip("#<[*| ").lower(), line[found.end():].strip()


def observe(lines: list[str]) -> np.ndarray:
    """Marker and kind of every line, as two small numbers."""
    seen = np.empty((len(lines), 2), dtype=np.int64)
    blank = True
    for i, line in enumerate(lines):
        marker, rest = split_marker(line)
        seen[i, 0] = 1 + crc32(marker.encode()) % (MARKERS - 1) if marker else 0
        seen[i, 1] = 8 * blank + 4 * (not rest) + 2 * rest.endswith("?") + (len(rest) > 200)
        blank = not line.strip()
    return seen


class Model:
    """Log probabilities from counts, with a little for events never seen."""

    def __init__(self, moves: np.ndarray, markers: np.ndarray, kinds: np.ndarray):
        share = lambda counts: np.log((counts + UNSEEN) / (counts + UNSEEN).sum(axis=1, keepdims=True))
        # Only the turn under way can go on; a transcript begins with a turn.
        allowed = np.ones((STATES + 1, STATES), dtype=bool)
        for role in range(len(ROLES)):
            allowed[:, 2 * role + 1] = False
            allowed[2 * role:2 * role + 2, 2 * role + 1] = True
        self.moves = np.where(allowed, share(moves), -1e9)
        self.markers, self.kinds = share(markers).T, share(kinds).T

    def emissions(self, lines: list[str]) -> np.ndarray:
        seen = observe(lines)
        return self.markers[seen[:, 0]] + self.kinds[seen[:, 1]]

    def bridge(self, lines: list[str]) -> np.ndarray:
        """Best score from every state before the lines to every state at their end."""
        best = None
        for emission in self.emissions(lines):
            best = (self.moves if best is None
                    else (best[:, :, None] + self.moves[None, :STATES]).max(axis=1)) + emission
        return best

    def decode(self, lines: list[str], before: int, last: int) -> list[int]:
        """The best states of the lines between the state before them and their last state."""
        score, back = None, []
        for emission in self.emissions(lines):
            steps = self.moves[before][None, :] if score is None else score[:, None] + self.moves[:STATES]
            back.append(steps.argmax(axis=0))
            score = steps.max(axis=0) + emission
        path = [last]
        for pointers in reversed(back[1:]):
            path.append(int(pointers[path[-1]]))
        return path[::-1]


def train(labelled: DataFrame) -> Model:
    """Count a model on labelled lines: (part, line, role, begins) per row, as `parts`
    holding `lines` (array of struct(line, role, begins)) in order. Lines without a
    known role are not counted, nor is the step from them to the next line."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            events: dict[tuple[str, int, int], int] = {}
            for rows in batch["lines"]:
                before = STATES
                for row, (marker, kind) in zip(rows, observe([r["line"] for r in rows])):
                    if row["role"] not in ROLES:
                        before = None
                        continue
                    state = 2 * ROLES.index(row["role"]) + (not row["begins"])
                    move = [("move", before, state)] if before is not None else []
                    for event in (*move, ("marker", state, marker), ("kind", state, kind)):
                        events[event] = events.get(event, 0) + 1
                    before = state
            yield pd.DataFrame([(*e, n) for e, n in events.items()], columns=["event", "a", "b", "n"])

    counts = {"move": np.zeros((STATES + 1, STATES)), "marker": np.zeros((STATES, MARKERS)),
              "kind": np.zeros((STATES, LINE_KINDS))}
    found = (labelled.select("lines").mapInPandas(count, "event string, a int, b int, n long")
             .groupBy("event", "a", "b").agg(F.sum("n").alias("n")))  # a few thousand events at most
    for event, a, b, n in found.collect():
        counts[event][a, b] = n
    return Model(counts["move"], counts["marker"], counts["kind"])


def _lines(text: str | None) -> list[str]:
    return (text or "").split("\n")


def parse_transcripts(parts: DataFrame, model: Model) -> DataFrame:
    """The turns of raw transcripts: transcript, turn (from 0), role, text, rendered.

    `parts` holds transcript, part (its order) and text, cut at line ends. A
    marker is taken off the line it opens, and a turn's text loses blank lines
    at both ends. Null and empty parts count as a blank line. Rows without a
    transcript id form one transcript. Repeated rows are read once; parts that
    share a number but not their text are read in the order of their text.
    """
    id_kind, kind = parts.schema["transcript"].dataType.simpleString(), "string"
    # As text, since pandas rounds large numbers when some are null.
    parts = parts.select(F.col("transcript").cast(kind).alias("transcript"), "part",
                         F.coalesce("text", F.lit("")).alias("text")).distinct()
    same_number = Window.partitionBy("transcript", "part").orderBy("text")
    parts = stored(parts.withColumn("key", F.row_number().over(same_number).cast("long")), "transcript-parts")

    def bridges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["bridge"] = [model.bridge(_lines(text)).ravel() for text in batch["text"]]
            yield batch[["transcript", "part", "key", "bridge"]]

    part_kind = parts.schema["part"].dataType.simpleString()

    def chain(group: pd.DataFrame) -> pd.DataFrame:
        """Border states of all parts of one transcript, from its bridges."""
        group = group.sort_values(["part", "key"], na_position="first")
        score, back = None, []
        for bridge in group["bridge"]:
            bridge = np.asarray(bridge).reshape(STATES + 1, STATES)
            steps = bridge[STATES:] if score is None else score[:, None] + bridge[:STATES]
            back.append(steps.argmax(axis=0))
            score = steps.max(axis=0)
        last = [int(score.argmax())]
        for pointers in reversed(back[1:]):
            last.append(int(pointers[last[-1]]))
        group["last"] = last[::-1]
        group["before"] = [STATES, *group["last"][:-1]]
        group["place"] = range(len(group))
        return group[["transcript", "part", "key", "place", "before", "last"]]

    borders = (parts.mapInPandas(bridges, f"transcript {kind}, part {part_kind}, key long, bridge array<double>")
               .groupBy("transcript").applyInPandas(
                   chain, f"transcript {kind}, part {part_kind}, key long, place int, before int, last int"))

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                lines = _lines(row.text)
                for line, state in zip(lines, model.decode(lines, row.before, row.last)):
                    if state % 2 == 0 or not rows or rows[-1][1] != row.place or rows[-1][0] is not row.transcript:
                        rows.append([row.transcript, row.place, len(rows), state % 2 == 0, ROLES[state // 2], []])
                    rows[-1][5].append(split_marker(line)[1] if state % 2 == 0 else line)
            yield pd.DataFrame([[*r[:5], "\n".join(r[5])] for r in rows],
                               columns=["transcript", "place", "segment", "begins", "role", "text"])

    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("transcript", "part", "key")]
    found = stored(parts.alias("p").join(borders.alias("b"), same[0] & same[1] & same[2])
                   .select("p.transcript", "b.place", "b.before", "b.last", "p.text")
                   .mapInPandas(segments, f"transcript {kind}, place int, segment int, begins boolean, role string, text string"),
                   "transcript-segments")
    begun = found.groupBy("transcript", "place").agg(F.sum(F.col("begins").cast("int")).alias("begun"))
    earlier = Window.partitionBy("transcript").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    begun = begun.withColumn("earlier", F.coalesce(F.sum("begun").over(earlier), F.lit(0)))
    within = Window.partitionBy("transcript", "place").orderBy("segment")
    turns = (found.withColumn("own", F.sum(F.col("begins").cast("int")).over(within)).alias("f")
             .join(begun.alias("n"), F.col("f.transcript").eqNullSafe(F.col("n.transcript")) & (F.col("f.place") == F.col("n.place")))
             .groupBy("f.transcript", (F.col("earlier") + F.col("own") - 1).cast("int").alias("turn"))
             .agg(F.min("role").alias("role"),
                  F.array_sort(F.collect_list(F.struct("f.place", "segment", "text"))).alias("segments"))
             .withColumn("text", F.trim(F.array_join(F.transform("segments", lambda s: s["text"]), "\n"), F.lit("\n "))))
    rendered = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>"))
    return turns.select(F.col("transcript").cast(id_kind).alias("transcript"), "turn", "role", "text", rendered.alias("rendered"))
