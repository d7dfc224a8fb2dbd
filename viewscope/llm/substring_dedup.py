"""Removes strings of a given length that occur more than once in a corpus, byte for byte.

Every window of that length has an anchor: the piece inside it with the smallest hash. Equal windows have
equal anchors, so only stretches that share an anchor need to meet. Stretches that are equal as a whole
are repeated as a whole. The different ones of an anchor are put into a suffix array, where windows that
occur twice are neighbours.

The suffix array is built by linear grouping: suffixes are grouped by their longest Lyndon prefix, from
the highest group down, as each group extends the groups of the suffixes before its own, found
by pointers to the previous smaller one. One pass over the groups then puts every suffix in place.
Many anchors' arrays are built side by side, a step of all at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope.llm.arrow_batches import by_size
from viewscope.llm.near_duplicates import _mix
from viewscope.llm.written import written

BATCH_BYTES = 1 << 18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of stretches that are sorted side by side, unless those of one anchor are more.
ARRAY_BYTES = 1 << 20

_STRETCHES = "anchor long, digest long, row long, start int, length int"
_SPANS = "row long, start int, length int"


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def _lyndon_groups(values: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place its group and the last smaller suffix before it, and for each group its first rank.

    ``values`` has a gap before each text and after the last. Every text goes through its own groups from the
    highest down; one step handles the current group of all texts.
    """
    n, n_texts = len(values), len(gaps) - 1
    text_of = np.repeat(np.arange(n_texts), np.diff(gaps))
    real = np.ones(n, bool)
    real[gaps] = False
    places = np.flatnonzero(real)
    places = places[np.argsort(text_of[places] * 256 + values[places], kind="stable")]
    letter = text_of[places] * 256 + values[places]
    firsts = np.flatnonzero(np.append(True, letter[1:] != letter[:-1])[: len(letter)])
    n_groups = len(firsts)
    members = np.empty(2 * n, np.int64)  # of a group, those who joined it; some have moved on since
    members[: len(places)] = places
    start, size = np.zeros(2 * n, np.int64), np.zeros(2 * n, np.int64)
    start[:n_groups], size[:n_groups] = firsts, np.diff(np.append(firsts, len(places)))
    group = np.full(n, -1)
    group[places] = np.repeat(np.arange(n_groups), size[:n_groups])
    owner = text_of[places[firsts]]
    same = np.append(owner[1:] == owner[:-1], False)[: len(owner)]
    below, above = np.full(2 * n, -1), np.full(2 * n, -1)
    above[:n_groups] = np.where(same, np.arange(1, n_groups + 1), -1)
    below[1:n_groups] = np.where(same[:-1], np.arange(n_groups)[:-1], -1)

    current = np.flatnonzero(~same)
    left = gaps[owner[current] + 1].copy()  # ranks are places too, given out from each text's end
    rank = np.zeros(2 * n, np.int64)
    waiting = np.arange(n)  # the way to the last place before that waits for its group
    smaller = np.full(n, -1)
    n_members = len(places)
    while len(current):
        sizes = size[current]
        own = members[_ranges(start[current], sizes)]
        of = np.repeat(np.arange(len(current)), sizes)
        stays = group[own] == current[of]
        own, of = own[stays], of[stays]
        left -= np.bincount(of, minlength=len(current))
        rank[current] = left
        waiting[own] = own - 1
        at = own - 1
        while True:
            further = waiting[waiting[at]]
            if (further == at).all():
                break
            waiting[at] = further
            at = further
        waiting[own] = smaller[own] = at
        # A suffix that this group follows more often is larger, and all are larger than those it doesn't follow.
        hit = np.sort(at[real[at]])
        if len(hit):
            first = np.flatnonzero(np.append(True, hit[1:] != hit[:-1]))
            times = np.diff(np.append(first, len(hit)))
            hit = hit[first]
            old = group[hit]
            if len(hit) > 1:
                order = np.argsort(old * n + times, kind="stable")
                hit, times, old = hit[order], times[order], old[order]
            other_old = np.append(True, old[1:] != old[:-1])
            first = np.flatnonzero(other_old | np.append(True, times[1:] != times[:-1]))
            old, lowest = old[first], other_old[first]
            highest = np.append(lowest[1:], True)
            fresh = np.arange(n_groups, n_groups + len(first))
            start[fresh], size[fresh] = n_members + first, np.diff(np.append(first, len(hit)))
            members[n_members : n_members + len(hit)] = hit
            group[hit] = np.repeat(fresh, size[fresh])
            below[fresh] = np.where(lowest, old, fresh - 1)
            over = above[old]
            above[fresh] = np.where(highest, over, fresh + 1)
            below[over[highest]] = fresh[highest]
            above[old[lowest]] = fresh[lowest]
            n_groups += len(first)
            n_members += len(hit)
        current = below[current]
        more = current >= 0
        if not more.all():
            current, left = current[more], left[more]
    return group, smaller, rank


def suffix_arrays(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts with a gap before each and one after the last, and the places where their suffixes start.

    The places come text by text, each text's in the order of its suffixes.
    """
    gaps = np.append(0, np.cumsum([len(text) + 1 for text in texts], dtype=np.int64))
    joined = np.frombuffer(b"\0".join([b"", *texts, b""]), np.uint8)
    group, smaller, free = _lyndon_groups(joined.astype(np.int64), gaps)
    waits = np.ones(len(joined), bool)
    waits[gaps] = False
    chars = np.flatnonzero(waits)
    order = np.zeros(len(joined), np.int64)
    # The suffix before the next one in order is the smallest left of its group, then the last smaller one before it, and so on.
    rank, end = gaps[:-1].copy(), gaps[1:]
    at = end - 1
    while len(at):
        ready = np.flatnonzero(waits[at])
        placed = at[ready]
        own = group[placed]
        order[free[own]] = placed
        free[own] += 1
        waits[placed] = False
        at[ready] = smaller[placed]
        done = np.flatnonzero(~waits[at])
        rank[done] += 1
        at[done] = order[np.minimum(rank[done], len(order) - 1)] - 1
        more = rank < end
        if not more.all():
            rank, end, at = rank[more], end[more], at[more]
    return joined, order[chars]


def repeated_starts(groups: list[list[bytes]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where strings of ``size`` bytes begin that occur twice within the stretches of a group.

    Returns numbers of stretches, counted through all groups, and places in them.
    """
    joined, order = suffix_arrays([b"".join(group) for group in groups])
    lengths = np.array([len(stretch) for group in groups for stretch in group], np.int64)
    group_of = np.repeat(np.arange(len(groups)), [len(group) for group in groups])
    starts = np.cumsum(lengths) - lengths + group_of + 1
    inside = np.zeros(len(joined), bool)
    inside[_ranges(starts, np.maximum(lengths - size + 1, 0))] = True
    order = order[inside[order]]
    one, other = order[:-1], order[1:]
    eight = np.lib.stride_tricks.sliding_window_view(joined, 8).copy().view(np.uint64).ravel() if len(joined) >= 8 else joined
    for part in (size - 8, *range(size - 16, -1, -8), 0):  # neighbours differ late, if at all
        same = eight[one + part] == eight[other + part]
        one, other = one[same], other[same]
    found = np.unique(np.append(one, other))
    stretch = np.searchsorted(starts, found, side="right") - 1
    return stretch, found - starts[stretch]


def _doublings(size: int) -> list[int]:
    """Lengths, from 8 bytes on, that double up to an anchor's length: a sixth to a third of a string.

    Shorter anchors meet by chance more often, longer ones cut a text into more stretches.
    """
    return [8 << i for i in range((size // 24).bit_length() - 1)]


def anchored_stretches(texts: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """For each run of windows with one anchor: the anchor's hash, the text, where the run starts and its length in bytes."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if len(raw) < size:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    eight = np.lib.stride_tricks.sliding_window_view(raw, 8).copy().view(np.uint64).ravel()
    hashes = eight * _FACTOR
    for step in _doublings(size):
        hashes = hashes[:-step] * _FACTOR + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
    hashes = _mix(hashes)
    bits = np.uint64(int(len(raw)).bit_length())
    lowest = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)  # of equal pieces the first
    span, width = 1, size - len(raw) + len(hashes)
    while span < width:
        step = min(span, width - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    anchors = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(anchors)]
    whole = np.arange(len(anchors)) + size <= offsets[owner + 1]
    starts = np.flatnonzero(whole & np.append(True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])))
    last = np.flatnonzero(whole & np.append((anchors[1:] != anchors[:-1]) | ~whole[1:] | (owner[1:] != owner[:-1]), True))
    return hashes[anchors[starts]].view(np.int64), owner[starts], starts - offsets[owner[starts]], last - starts + size


def _text_rows(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.xxhash64("doc_id", text).alias("row"), F.col("doc_id"), text.alias("text"))


def repeated_spans(docs: DataFrame, size: int) -> DataFrame:
    """Rows (row, start, length) of bytes that repeated strings cover; they may overlap."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 0, BATCH_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array(anchored_stretches(batch.column(0), size)[0])], ["shared"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1, BATCH_BYTES):
            anchor, owner, start, length = anchored_stretches(batch.column(1), size)
            texts = [x.as_buffer() for x in batch.column(1)]
            digests = [hashlib.md5(texts[o][s : s + n]).digest()[:8] for o, s, n in zip(owner.tolist(), start.tolist(), length.tolist())]
            digests = np.frombuffer(b"".join(digests), np.int64)
            rows = batch.column(0).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(digests), rows, pa.array(start.astype(np.int32)), pa.array(length.astype(np.int32))], [x.split()[0] for x in _STRETCHES.split(", ")])

    texts = _text_rows(docs).select("row", "text")
    shared = texts.select("text").mapInArrow(find_anchors, "shared long").groupBy("shared").agg(F.count("*").alias("n")).where("n > 1")
    # Written tables on both sides of a join let Spark split the rows of a frequent anchor.
    shared = written(shared.select("shared"))
    met = written(texts.mapInArrow(cut, _STRETCHES).join(shared, F.col("anchor") == F.col("shared")).drop("shared"))
    kinds = met.groupBy("anchor", "digest").agg(F.count("*").alias("n"), F.min(F.struct("row", "start", "length")).alias("one"))
    kinds = written(kinds)
    equal = met.join(kinds.where("n > 1").select("anchor", "digest"), ["anchor", "digest"]).select("row", "start", "length")
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("fewest"), F.sum("one.length").alias("bytes")).where("kinds > 1 and fewest = 1")
    mixed = written(mixed.select("anchor", "bytes"))
    asked = kinds.join(mixed, "anchor").groupBy(F.col("one.row").alias("row")).agg(F.collect_list(F.struct("bytes", "anchor", "n", "one.start", "one.length")).alias("asked"))

    bytes_of = texts.withColumn("text", F.col("text").cast("binary")).join(asked, "row").select("row", "text", F.explode("asked").alias("s"))
    pieces = bytes_of.select("s.bytes", "s.anchor", "row", "s.start", "s.n", F.substring(F.col("text"), F.col("s.start") + 1, F.col("s.length")).alias("piece"))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def close() -> pa.RecordBatch:
            groups = [[r[4] for r in rows] for _, rows in groupby(waiting, key=itemgetter(0))]
            owner, found = repeated_starts(groups, size)
            fresh = np.array([r[3] == 1 for r in waiting])[owner]
            found, owner = found[fresh], owner[fresh]
            first = np.flatnonzero(np.append(True, (np.diff(found) != 1) | (np.diff(owner) != 0))[: len(found)])
            final = np.append(first[1:], len(found))[: len(first)] - 1
            start = np.array([r[2] for r in waiting])[owner[first]] + found[first]
            rows = np.array([r[1] for r in waiting])[owner[first]]
            columns = [pa.array(rows, pa.int64()), pa.array(start.astype(np.int32)), pa.array((found[final] - found[first] + size).astype(np.int32))]
            waiting.clear()
            return pa.RecordBatch.from_arrays(columns, ["row", "start", "length"])

        held = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns[1:])):
                if held >= ARRAY_BYTES and row[0] != waiting[-1][0]:
                    yield close()
                    held = 0
                waiting.append(row)
                held += len(row[4])
        if waiting:
            yield close()

    # Groups of about the same size take about as many steps, so they go together. A stated number of partitions isn't merged into fewer.
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return equal.union(pieces.repartitionByRange(n_parts, "bytes", "anchor").sortWithinPartitions("bytes", "anchor").mapInArrow(sort, _SPANS))


def remove_repeats(docs: DataFrame, size: int = 200) -> DataFrame:
    """Returns doc_id, n_bytes, removed spans (start and end in bytes) and the remaining bytes of each text.

    A byte goes if a string of ``size`` bytes that covers it also starts anywhere else in the corpus, in the same
    text included; all occurrences go, the first too. Null texts count as empty and lose nothing, as do texts shorter
    than ``size``. Repeated rows repeat each other's text. Other columns are ignored; an empty table stays empty.
    """
    if size < 24:
        raise ValueError("strings have 24 bytes at least")
    spans = repeated_spans(docs, size).groupBy(F.col("row").alias("of_row")).agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    rows = _text_rows(docs).join(spans, F.col("row") == F.col("of_row"), "left").select("doc_id", "text", "spans")
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary"
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1, BATCH_BYTES):
            removed, kept = [], []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                merged: list[dict] = []
                for s in sorted(spans or [], key=lambda s: s["start"]):
                    if merged and s["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], s["start"] + s["length"])
                    else:
                        merged.append({"start": s["start"], "end": s["start"] + s["length"]})
                raw, at, parts = text.as_buffer().to_pybytes(), 0, []
                for s in merged:
                    parts.append(raw[at : s["start"]])
                    at = s["end"]
                removed.append(merged)
                kept.append(b"".join([*parts, raw[at:]]))
            sizes = pc.cast(pc.binary_length(batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(removed, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return rows.mapInArrow(cut, schema)
