"""Finds benchmark items in a training corpus through suffix arrays of the corpus.

Every task sorts the suffixes of its own documents, word by word: a shard of the corpus's
suffix array. Each suffix of each benchmark item is then looked up by binary search, which
gives all places where at least ``window`` of its words stand verbatim, and the matches are
extended to their full length. Suffixes that begin with a word sequence no item could hold,
because a word isn't in any item, are left out of the sort.

The benchmark is read in blocks of bounded size, each broadcast for one pass over the
documents. Nothing of the corpus is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope.llm.arrow_batches import by_size, byte_words

#: Bytes of benchmark text that are broadcast at once, and of documents in one suffix array.
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 2 << 20

MATCHES = "array<struct<item_id:string,doc_word:int,item_word:int,length:int>>"
_ARROW_MATCHES = pa.list_(pa.struct([("item_id", pa.string()), *((n, pa.int32()) for n in ("doc_word", "item_word", "length"))]))

#: Letters a-z, digits and all bytes of other scripts form words; A-Z are lower-cased.
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[65:91] += 32
_BYTES[:48] = _BYTES[58:65] = _BYTES[91:97] = _BYTES[123:128] = 32


@dataclass
class TestItems:
    """The words of a block of benchmark items, end to end."""

    vocabulary: pa.Array
    words: np.ndarray  # places in the vocabulary from 1; 0 follows each item
    item: np.ndarray  # the item of each word
    start: np.ndarray  # the first word of each item
    length: np.ndarray
    ids: list[str | None]

    @classmethod
    def of(cls, rows: list) -> TestItems:
        words, cuts = byte_words(pa.array([r["text"] for r in rows], pa.string()), _BYTES)
        coded = words.dictionary_encode()
        length = np.diff(cuts)
        start = cuts[:-1] + np.arange(len(rows))
        item = np.repeat(np.arange(len(rows)), length + 1)
        flat = np.zeros(len(item), np.uint32)
        flat[np.arange(len(words)) + np.repeat(np.arange(len(rows)), length)] = coded.indices.to_numpy() + 1
        return cls(coded.dictionary, flat, item, start, length, [r["item_id"] for r in rows])


def _keys(words: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """The n words from each place on as byte strings that sort as the words do."""
    return np.ascontiguousarray(words[at[:, None] + np.arange(n)], ">u4").view(f"S{4 * n}").ravel()


def find_matches(docs: np.ndarray, items: TestItems, window: int) -> np.ndarray:
    """Rows (document word, item word, length) of the longest matches that hold a whole window.

    ``docs`` has the words of a shard as places in the items' vocabulary; 0 stands for other
    words and between documents. An item shorter than the window matches as a whole.
    """
    found = []
    docs = np.append(docs, np.zeros(window, np.uint32))
    unknown = np.flatnonzero(docs == 0)
    known = unknown[np.searchsorted(unknown, np.arange(len(docs)))] - np.arange(len(docs))
    needed = np.minimum(items.length, window)
    for n in np.unique(needed[needed > 0]):
        suffixes = np.flatnonzero(known >= n)
        keys = _keys(docs, suffixes, n)
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        tests = [items.start[i] + np.arange(items.length[i] - n + 1) for i in np.flatnonzero(needed == n)]
        tests = np.concatenate(tests)
        sought = _keys(items.words, tests, n)
        low, high = np.searchsorted(keys, sought, "left"), np.searchsorted(keys, sought, "right")
        count = high - low
        at = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        place, test = suffixes[at], np.repeat(tests, count)
        if n == window:  # keep where a match begins, then follow it to its end
            first = (test == items.start[items.item[test]]) | (place == 0) | (docs[place - 1] != items.words[test - 1])
            place, test = place[first], test[first]
        length = np.full(len(place), n)
        going = np.arange(len(place)) if n == window else np.zeros(0, int)
        while len(going):
            ahead = items.words[test[going] + length[going]]
            going = going[(ahead != 0) & (docs[place[going] + length[going]] == ahead)]
            length[going] += 1
        found.append(np.stack([place, test, length], 1))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def _mark(batch: pa.RecordBatch, text: int, items: TestItems, window: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Matches, words and hit words of each document; earlier blocks' matches are the last column."""
    words, cuts = byte_words(batch.column(text), _BYTES)
    ids = pc.fill_null(pc.index_in(words, value_set=items.vocabulary), -1).to_numpy().astype(np.int64) + 1
    n_docs = batch.num_rows
    starts = cuts[:-1] + np.arange(n_docs)  # a 0 after each document keeps matches inside it
    flat = np.zeros(len(ids) + n_docs, np.uint32)
    flat[np.arange(len(ids)) + np.repeat(np.arange(n_docs), np.diff(cuts))] = ids
    matches = batch.column(batch.num_columns - 1).to_pylist()
    for place, test, length in find_matches(flat, items, window).tolist():
        doc = int(np.searchsorted(starts, place, "right")) - 1
        item = items.item[test]
        matches[doc].append(
            {"item_id": items.ids[item], "doc_word": place - starts[doc], "item_word": test - items.start[item], "length": length}
        )
    hit = np.zeros(n_docs, np.int64)
    for doc in (d for d, found in enumerate(matches) if found):
        covered = np.zeros(cuts[doc + 1] - cuts[doc], bool)
        for m in matches[doc]:
            covered[m["doc_word"] : m["doc_word"] + m["length"]] = True
        hit[doc] = covered.sum()
    return pa.array(matches, _ARROW_MATCHES), pa.array(np.diff(cuts).astype(np.int64)), pa.array(hit)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Adds where each document repeats ``window`` or more words of a benchmark item.

    New columns: ``benchmark_matches`` (item, word where it begins in document and item, words
    long), ``n_words`` and ``n_hit`` (words inside a match). They replace columns of these names.
    Items of fewer words match as a whole; those without words match nothing. Null texts have no
    words. Items without an id still match. Repeated documents and items each count.
    """
    new = ["n_words", "n_hit", "benchmark_matches"]
    out = docs.drop(*new).withColumn("benchmark_matches", F.array().cast(MATCHES))
    text = out.columns.index("text")
    n_bytes = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = n_bytes // BLOCK_BYTES + 1
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    schema = T.StructType(
        [f for f in out.schema if f.name != "benchmark_matches"] + T.StructType.fromDDL(f"n_words long, n_hit long, benchmark_matches {MATCHES}").fields
    )
    for number in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == number).collect()
        shipped = docs.sparkSession.sparkContext.broadcast(TestItems.of(rows))

        def run(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            for batch in by_size(batches, text, SHARD_BYTES):
                matches, n_words, n_hit = _mark(batch, text, shipped.value, window)
                kept = [c for c, name in zip(batch.columns, batch.schema.names) if name not in new]
                yield pa.RecordBatch.from_arrays([*kept, n_words, n_hit, matches], schema.names)

        out = out.mapInArrow(run, schema)
    return out


def matched_items() -> Column:
    """The sorted distinct ids of the items that a document matches."""
    ids = F.transform("benchmark_matches", lambda m: m["item_id"])
    return F.array_sort(F.array_distinct(F.filter(ids, lambda i: i.isNotNull())))
