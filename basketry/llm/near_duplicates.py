"""Near-duplicate documents: SuperMinHash signatures, banding, exact checks.

SuperMinHash gives every shingle of a text one rank per signature slot, and
the ranks of a shingle are a permutation. Whole rounds of ranks can therefore
be dealt at once, and a text is finished as soon as every slot has a value: a
long text needs one or two rounds instead of one hash per slot.

Documents that share a band of slots are candidates. Listing all pairs of a
band would grow with the square of a group, so each document is first compared
with the smallest document of its band, its hub. Where some are not close to
the hub, all that are open or stand for others are compared with the group's
centre, the document whose shingles the others hold most often: edited copies
of one text are closer to it than to each other. What is still apart may yet be
close to some other document: two documents as close as the threshold share one
of the first few of their shingles when both list them rarest first. That leaves
few pairs, and each is compared in full. Links become groups by union-find.

Documents with equal shingle sets are one class, represented by its smallest
id, from the start; copies are never compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.components import link_components
from basketry.llm.storage import sized, stored
from basketry.llm.words import mix64, shingle_hashes, small_batches, word_hashes

PERCENT = 75
# 39 bands of five slots miss a pair at the threshold about once in 40,000
# times and a closer pair far less often. The slot count is prime, so that
# stepping through the slots by any amount visits each once.
SLOTS, BANDS, BAND_SLOTS = 199, 39, 5
_UNSET = np.uint64(0xFFFFFFFFFFFFFFFF)


def superminhash(values: np.ndarray, offsets: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """One row of `slots` minimal ranks per text; texts without values stay unset.

    A shingle's rank in a slot is the round in which it visits the slot, plus
    a random fraction. It visits all slots, one per round, from its own start
    by its own step. Later rounds only give larger ranks, so a text leaves
    when all its slots are set.
    """
    rows = len(offsets) - 1
    signature = np.full(rows * slots, _UNSET)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    start = mix64(values ^ np.uint64(0x5851F42D4C957F2D))
    slot = (start % np.uint64(slots)).astype(np.int64)
    step = ((start >> np.uint64(32)) % np.uint64(slots - 1)).astype(np.int64) + 1
    for level in range(slots):
        fraction = mix64(values + np.uint64(level + 1) * _STEP) >> np.uint64(24)
        np.minimum.at(signature, row * slots + slot, fraction | np.uint64(level << 40))
        open_rows = (signature.reshape(rows, slots) == _UNSET).any(axis=1)
        left = open_rows[row]
        if not left.any():
            break
        values, row, slot, step = values[left], row[left], slot[left], step[left]
        slot = (slot + step) % slots
    return signature.reshape(rows, slots)


_STEP = np.uint64(0x9E3779B97F4A7C15)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; texts agree in a key when they agree in the band."""
    slots = signature[:, :BANDS * BAND_SLOTS].reshape(-1, BANDS, BAND_SLOTS)
    keys = np.zeros(slots.shape[:2], dtype=np.uint64)
    for place in range(BAND_SLOTS):
        keys = mix64(keys * _STEP + slots[:, :, place])
    return mix64(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, and offsets."""
    values, offsets = shingle_hashes(*word_hashes(texts))
    sets = [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    return (np.concatenate(sets) if sets else values,
            np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64))))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        values, offsets = shingle_sets(batch.column("text"))
        sizes = np.diff(offsets)
        sums = np.zeros((2, len(values) + 1), dtype=np.uint64)
        np.cumsum(values, out=sums[0, 1:])
        np.cumsum(mix64(values + _STEP), out=sums[1, 1:])
        first, second = (s[offsets[1:]] - s[offsets[:-1]] for s in sums)
        keys = band_keys(superminhash(values, offsets))
        yield pa.record_batch({
            "id": batch.column("id"), "n_shingles": pa.array(sizes),
            "set_a": pa.array(first.view(np.int64)), "set_b": pa.array(second.view(np.int64)),
            "bands": pa.ListArray.from_arrays(
                pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))})


def _listings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shingle of a text; `text_set` tells texts under one id apart."""
    for batch in small_batches(batches, "text"):
        values, offsets = shingle_sets(batch.column("text"))
        sizes = np.diff(offsets)
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)))
        row = np.repeat(np.arange(len(sizes)), sizes)
        yield pa.record_batch({
            "id": batch.column("id").take(pa.array(row)), "n_shingles": pa.array(sizes[row]),
            "text_set": pa.array((sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)[row]),
            "shingle": pa.array(values.view(np.int64))})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the full shingle sets of texts with their hubs' texts."""
    for batch in small_batches(batches, "text", "hub_text"):
        hubs = np.asarray(batch.column("hub"))
        _, first, which = np.unique(hubs, return_index=True, return_inverse=True)
        hub_values, hub_offsets = shingle_sets(batch.column("hub_text").take(pa.array(first)))
        values, offsets = shingle_sets(batch.column("text"))
        linked = []
        for i, h in enumerate(which):
            own = values[offsets[i]:offsets[i + 1]]
            other = hub_values[hub_offsets[h]:hub_offsets[h + 1]]
            shared = len(np.intersect1d(own, other, assume_unique=True))
            linked.append(100 * shared >= PERCENT * (len(own) + len(other) - shared) and shared > 0)
        yield pa.record_batch({"id": batch.column("id"), "hub": batch.column("hub"),
                               "linked": pa.array(linked, pa.bool_())})


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare each id of `pairs` (id, hub) with its hub on their whole texts."""
    needed = stored(pairs.select("id").union(pairs.select("hub")).distinct(), "compared-ids")
    texts = texts.join(sized(needed), "id", "left_semi")
    both = (pairs.join(texts, "id")
            .join(texts.select(F.col("id").alias("hub"), F.col("text").alias("hub_text")), "hub"))
    kind = pairs.schema["id"].dataType.simpleString()
    return stored(both.select("id", "hub", "text", "hub_text").mapInArrow(
        _compare, f"id {kind}, hub {kind}, linked boolean"), "compared-pairs")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: id, n_shingles, component_id, kept.

    Words are lower-cased in A-Z; a document's set holds its distinct shingles
    of five words, or its whole sequence if it has fewer. Documents are linked
    when the intersection of their sets is at least 75% of the union, and
    component_id is the smallest id reachable over links. Null, empty and
    blank texts have no shingles and are linked with nothing. Rows that share
    an id are one document to the links. A row without an id has no component
    and is kept. Other columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketches = stored(texts.mapInArrow(
        _sketches, f"id {kind}, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"),
        "sketches")
    filled = sketches.where("n_shingles > 0 and id is not null")

    same_set = ["n_shingles", "set_a", "set_b"]
    classes = (filled.groupBy(*same_set).agg(F.min("id").alias("hub"), F.max("id").alias("last"))
               .where("hub < last").drop("last"))
    copies = stored(filled.select("id", *same_set).join(classes, same_set).where("id != hub")
                    .select("id", "hub").distinct(), "copies")
    bands = (filled.join(sized(copies.select("id")), "id", "left_anti")
             .select("id", F.explode("bands").alias("band")))
    hubs = (bands.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
            .where("hub < last").drop("last"))
    pairs = stored(bands.join(hubs, "band").where("id != hub").select("id", "hub").distinct(), "band-pairs")
    compared = _compared(pairs, texts)
    links = compared.where("linked").select("id", "hub")

    # Groups in which a document is not close to the hub, and their shingles.
    apart = compared.where("not linked").select("id", "hub")
    members = stored(compared.join(apart.select("hub").distinct(), "hub", "left_semi").select("id", "hub"), "open-groups")
    listed = stored(texts.join(sized(stored(members.select("id").distinct(), "open-ids")), "id", "left_semi").mapInArrow(
        _listings, f"id {kind}, n_shingles bigint, text_set bigint, shingle bigint"), "open-shingles")
    often = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    listed = stored(listed.join(often, "shingle", "left").withColumn("often", F.coalesce("often", F.lit(1))), "shared-shingles")

    middle = listed.groupBy("id").agg(F.avg(F.log("often")).alias("held"))
    centres = members.join(middle, "id").groupBy("hub").agg(F.max(F.struct("held", "id"))["id"].alias("centre"))
    central = (apart.union(apart.select("hub", "hub").distinct()).toDF("id", "hub").join(centres, "hub")
               .where("id != centre").select("id", F.col("centre").alias("hub")).distinct())
    links = links.union(_compared(stored(central, "centre-pairs"), texts).where("linked").select("id", "hub"))

    groups = stored(link_components(links.toDF("a", "b")), "hub-groups")
    rarest = Window.partitionBy("id", "text_set").orderBy("often", "shingle")
    spare = F.expr(f"n_shingles - ({PERCENT} * n_shingles + 99) div 100")
    listed = stored(listed.withColumn("place", F.dense_rank().over(rarest) - 1)
                    .where((F.col("place") <= spare) & (F.col("often") > 1)).join(groups, "id", "left")
                    .select("id", "n_shingles", "shingle", "place", F.coalesce("component", "id").alias("component")),
                    "rare-shingles")
    # Two sets of n and m shingles at the threshold share at least
    # (n + m) * 75 / 175 of them, so one shared shingle stands early in both.
    least = f"(({PERCENT} * (a.n_shingles + b.n_shingles) + {99 + PERCENT}) div {100 + PERCENT})"
    rest = (listed.alias("a").join(
                listed.alias("b"),
                F.expr("a.shingle = b.shingle and a.id > b.id and a.component != b.component"
                       f" and a.place <= a.n_shingles - {least} and b.place <= b.n_shingles - {least}"))
            .select("a.id", F.col("b.id").alias("hub")).distinct())
    more = _compared(stored(rest, "rest-pairs"), texts).where("linked").select("id", "hub")

    groups = link_components(links.union(more).union(copies).toDF("a", "b"))
    return (sketches.select("id", "n_shingles").join(groups, "id", "left")
            .withColumn("component", F.coalesce("component", "id"))
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.col("component").alias("component_id"),
                    F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
