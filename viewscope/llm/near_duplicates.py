"""Groups near-duplicate texts with SuperMinHash signatures.

A text is the set of its word shingles. In a signature, each shingle visits the slots in an order
of its own (a pseudorandom permutation) and offers the rank of the visit plus a fraction, so one
shingle never wins by chance in many slots and the estimate varies less than with independent
hashes. As ranks only rise, a text is done as soon as all slots hold a value of an earlier
rank: after one pass over a long text.

Signatures are cut into bands; texts that agree in a band are candidates. They are linked only if
the Jaccard similarity of their full sets reaches the threshold. Links are looked for in rounds
with one leader for each bucket. Buckets that still hold several components at the end are compared
in full, but for pairs that share a component and those whose bitmaps prove that their sets differ
too much. So a group of any size costs few comparisons for each member, and no link between
candidates is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope.llm.arrow_batches import by_size, byte_words
from viewscope.operators.components import connected_components
from viewscope.llm.written import written

BATCH_BYTES = 2 << 20
#: Shingles whose permutations are held at once.
CHUNK = 200_000
#: Rounds with one leader for each bucket before the rest is compared in full.
LEADER_ROUNDS = 2
#: 64-bit words in the bitmap that bounds how much two sets can share.
BITMAP_WORDS = 32

#: White space parts words; A-Z are lower-cased.
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[65:91] += 32
_BYTES[9:14] = 32


@dataclass(frozen=True)
class Settings:
    """Texts with a similarity of ``percent`` or more are linked.

    At 80 percent, 32 bands of 5 slots miss a pair that lies exactly on the threshold three times in a million.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100 or self.bands < 1 or self.rows < 1 or self.bands * self.rows > 255:
            raise ValueError("settings out of range")


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit integers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    With fewer words than a shingle takes, all words are one; a null text or one without words has none.
    """
    found, cuts = byte_words(texts, _BYTES)
    coded = found.dictionary_encode()
    distinct = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    hashes = distinct[coded.indices.to_numpy()] if len(found) else np.zeros(0, np.uint64)
    out = []
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        rolled = _mix(rolled + hashes[i : i + len(rolled)] + np.uint64(i + 1))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(rolled[a : b - words + 1]))
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for i in range(a, b):
                whole = _mix(whole + hashes[i] + np.uint64(i - a + 1))
            out.append(_mix(whole + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def super_minhash(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """One signature for each non-empty set: in the top byte of a value the rank, below it the fraction."""
    signatures = np.full((len(sets), slots), np.iinfo(np.uint64).max, np.uint64)
    sizes = np.array([len(s) for s in sets])
    chunks = np.split(np.arange(len(sets)), np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK)) + 1)
    for chunk in (c for c in chunks if len(c)):
        shingles = np.concatenate([sets[i] for i in chunk])
        owner = np.repeat(np.arange(len(chunk)), sizes[chunk])
        own = np.full((len(chunk), slots), np.iinfo(np.uint64).max, np.uint64)
        order = None
        for rank in range(slots):
            drawn = _mix(shingles + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
            pick = rank + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(slots - rank) >> np.uint64(32)).astype(np.int64)
            value = np.uint64(rank << 56) | (drawn >> np.uint64(8))
            if order is None:
                slot, first = pick, pick
            else:
                at = np.arange(len(shingles))
                slot = order[at, pick].astype(np.int64)
                order[at, pick] = order[at, rank]
            np.minimum.at(own.reshape(-1), owner * slots + slot, value)
            open_ = own.max(axis=1) >= np.uint64(rank + 1 << 56) if rank < 255 else np.zeros(len(chunk), bool)
            keep = open_[owner]
            if not keep.any():
                break
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.uint8), (int(keep.sum()), 1))
                order[np.arange(len(order)), first[keep]] = 0
            elif not keep.all():
                order = order[keep]
            shingles, owner = shingles[keep], owner[keep]
        signatures[chunk] = own
    return signatures


def _band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    parts = signatures.reshape(len(signatures), bands, rows)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(signatures), 1))
    for row in range(rows):
        keys = _mix(keys + parts[:, :, row])
    return keys.view(np.int64)


def _fingerprint(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def signature_table(docs: DataFrame, settings: Settings, sign: Callable[[list[np.ndarray], int], np.ndarray] = super_minhash) -> DataFrame:
    """One row for each document: its set's fingerprint, size and band keys, and a hash of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 2, BATCH_BYTES):
            sets = shingle_sets(batch.column(2), settings.words)
            keys = _band_keys(sign(sets, settings.bands * settings.rows), settings.bands, settings.rows)
            bands = [k if len(s) else None for k, s in zip(keys, sets)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(_fingerprint, sets), pa.binary()), pa.array(map(len, sets), pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "set_id", "n_shingles", "bands"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, "doc_id long, text_hash long, set_id binary, n_shingles long, bands array<long>")


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """Each shingle flips one bit, so two sets differ in at least as many shingles as their bitmaps in bits."""
    flips = np.bincount((_mix(shingles) >> np.uint64(1)).astype(np.int64) % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS)
    return np.packbits(flips % 2 == 1, bitorder="little").view("<i8")


def _candidate_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The full shingle sets and bitmaps of some nodes, made again from the text of one document each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 2, BATCH_BYTES):
            sets = shingle_sets(batch.column(2), words)
            same = [_fingerprint(s) == wanted.as_py() for s, wanted in zip(sets, batch.column(1))]
            kept = [s for s, ok in zip(sets, same) if ok]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(same, pa.bool_())), pa.array([s.tobytes() for s in kept], pa.binary()), pa.array(map(_bitmap, kept), pa.list_(pa.int64()))],
                ["node", "shingles", "bitmap"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"), "text")
    same_row = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    found = texts.join(nodes, same_row).select("node", "set_id", "text").mapInArrow(run, "node long, shingles binary, bitmap array<long>")
    return found.groupBy("node").agg(F.first("shingles").alias("shingles"), F.first("bitmap").alias("bitmap"))  # repeated rows give it more than once


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Adds ``linked`` to pairs a, b: whether their full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                small, large = (x, y) if len(x) < len(y) else (y, x)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                both = int((large[at] == small).sum())
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(other, "b").join(one, "a").select("a", "b", "one", "other").mapInArrow(run, "a long, b long, linked boolean")


def _leader_pairs(members: DataFrame, number: int) -> DataFrame:
    """In each bucket with several components, every member of another component than the leader's with the leader."""
    order = F.col("node") if number == 0 else F.xxhash64("node", "bucket", F.lit(number))
    leaders = (
        members.groupBy("bucket")
        .agg(F.min(F.struct(order.alias("order"), "node", "component", "size")).alias("leader"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low <> high")
        .select("bucket", F.col("leader.node").alias("other"), F.col("leader.component").alias("other_component"), F.col("leader.size").alias("other_size"))
    )
    return members.join(leaders, "bucket").where("component <> other_component")


def _other_pairs(members: DataFrame, sets: DataFrame, percent: int, bitmap_words: int) -> DataFrame:
    """Pairs of a bucket's members that lie in different components and may be similar, but for those inside its largest component."""
    counts = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("k")).where("k > 1")
    mixed = members.join(largest.select("bucket", F.col("top.component").alias("top")), "bucket").join(sets.select("node", "bitmap"), "node")
    stray = mixed.where("component <> top").select("bucket", "node", "component", "size", "bitmap")
    others = mixed.select("bucket", *(F.col(c).alias(f"other_{c}") for c in ("component", "size", "bitmap")), F.col("node").alias("other"))
    differ = sum(F.bit_count(F.col("bitmap")[i].bitwiseXOR(F.col("other_bitmap")[i])) for i in range(bitmap_words))
    both = F.col("size") + F.col("other_size")  # twice the shared shingles are at most this less the differing bits
    may_link = (100 + percent) * (both - differ) >= 2 * percent * both
    return stray.join(others, "bucket").where("component <> other_component").where(may_link)


def link_candidates(
    members: DataFrame, sets: DataFrame, percent: int, verify: Callable[[DataFrame, DataFrame, int], DataFrame] = _verified, bitmap_words: int = BITMAP_WORDS
) -> DataFrame:
    """Returns node and component for the members (node, size, bucket) that are linked with another one of a bucket.

    ``sets`` holds each node's shingles, as ``verify`` reads them, and a bitmap of that many words.
    """
    checked = None
    component = sets.select("node", F.col("node").alias("component"))
    for number in range(LEADER_ROUNDS + 1):
        placed = members.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
        pairs = _leader_pairs(placed, number) if number < LEADER_ROUNDS else _other_pairs(placed, sets, percent, bitmap_words)
        pairs = (
            pairs.where(100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size"))
            .select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b"))
            .distinct()
        )
        if checked is not None:
            pairs = pairs.join(checked, ["a", "b"], "left_anti")
        new = verify(pairs, sets, percent).checkpoint()
        checked = new if checked is None else checked.union(new)
        if number == 0 or not new.where("linked").isEmpty():
            component = connected_components(checked.where("linked")).checkpoint()
    return component


def near_duplicate_groups(
    docs: DataFrame, settings: Settings = Settings(), sign: Callable[[list[np.ndarray], int], np.ndarray] = super_minhash
) -> DataFrame:
    """Returns doc_id, n_shingles, component_id (the group's smallest doc_id) and kept for each document.

    ``sign`` turns shingle sets into signatures of a given number of slots, which agree in a slot about
    as often as the sets are similar.

    Texts with equal sets are one node, however many there are. A document is kept if its id is the
    group's. Texts that are null or have no words are linked with nothing and kept. A null doc_id is
    never a group's id unless the whole group has none; then all of them are kept. Rows with the same
    doc_id are grouped by their own texts. Other columns are ignored; an empty table stays empty.
    """
    rows = written(signature_table(docs.select("doc_id", "text"), settings, sign))
    nodes = written(
        rows.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("row"), F.min("doc_id").alias("min_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
        .select("set_id", "row.*", "min_id", "size", "bands", F.monotonically_increasing_id().alias("node"))
    )
    members = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = written(members.join(shared, "bucket"))
    wanted = members.select("node").distinct()
    sets = _candidate_sets(docs, nodes.select("node", "set_id", "doc_id", "text_hash").join(wanted, "node", "left_semi"), settings.words)
    sets = written(sets)

    component = link_candidates(members, sets, settings.percent)
    groups = nodes.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = groups.groupBy("component").agg(F.min("min_id").alias("component_id"))
    named = groups.join(lowest, "component").select("set_id", "component_id")
    alone = rows.where("set_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    grouped = rows.where("set_id is not null").join(named, "set_id").select("doc_id", "n_shingles", "component_id")
    return grouped.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
