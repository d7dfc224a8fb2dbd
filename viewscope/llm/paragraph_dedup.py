"""Finds passages that repeat, word for word or nearly, across a corpus, also in the middle of lines.

Lines are cut into pieces of about a dozen words. A cut lies where the hash of two neighbouring words is the
smallest around, so a passage is cut at the same places wherever it stands. Each piece has a MinHash
signature of its word shingles. Pieces that collide in a band are compared by the exact Jaccard similarity of
their sets, and linked ones form clusters. Neighbouring pieces that also stand elsewhere make up a passage, in which single pieces may differ.
Of each cluster one occurrence stays: the first in the document with the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewscope.llm.arrow_batches import by_size
from viewscope.llm.near_duplicates import _BYTES, _mix, link_candidates
from viewscope.llm.written import passing_tables, release_shuffles, written

BATCH_BYTES = 1 << 20
PIECE_FIELDS = "id long, row_key long, number int, line int, whole_line boolean, start int, end int, words int, piece long, bands array<long>"


@dataclass(frozen=True)
class PassageSettings:
    """Passages share ``min_words`` words or more with other places.

    A cut has the smallest hash of ``reach`` places on either side. Pieces are linked if their sets of shingles of
    ``words`` words are similar by ``percent`` or more; at 80 percent, 4 bands of one slot miss a pair right on
    the threshold once in 600 times.
    """

    min_words: int = 30
    reach: int = 6
    words: int = 5
    percent: int = 80
    bands: int = 4

    def __post_init__(self):
        if min(self.min_words, self.reach, self.words, self.bands) < 1 or not 0 < self.percent <= 100:
            raise ValueError("settings out of range")


@dataclass
class Pieces:
    """The pieces of a batch of texts in order, with their distinct shingles from ``cuts[i]`` to ``cuts[i + 1]``."""

    text: np.ndarray
    line: np.ndarray
    whole_line: np.ndarray
    start: np.ndarray
    end: np.ndarray
    words: np.ndarray
    shingles: np.ndarray
    cuts: np.ndarray

    def may_resemble(self, percent: int) -> np.ndarray:
        """Whether a different set can be similar enough; a set of n shingles shares n of n + 1 with the nearest one."""
        sizes = np.diff(self.cuts)
        return 100 * sizes >= percent * (sizes + 1)

    @property
    def keys(self) -> np.ndarray:
        """Equal for pieces with equal sets of shingles."""
        return np.add.reduceat(_mix(self.shingles + np.uint64(1)), self.cuts[:-1]).view(np.int64)


def cut_pieces(texts: pa.Array, settings: PassageSettings) -> Pieces | None:
    """Cuts texts into pieces; None if they have no words. Offsets are code points; space before a piece belongs to it."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    clean = _BYTES[raw]
    inside = clean != 32
    begins = inside & ~np.append(False, inside[:-1])
    text_starts = offsets[:-1][offsets[:-1] < len(raw)]
    begins[text_starts] = inside[text_starts]
    first = np.flatnonzero(begins)
    if not len(first):
        return None

    letters = np.flatnonzero(inside)
    starts_word = begins[letters]
    word = np.cumsum(starts_word) - 1
    starts = np.flatnonzero(starts_word)
    hashes = np.add.reduceat(_mix(clean[letters] + (letters - first[word]).astype(np.uint64) * np.uint64(256)), starts)
    last = letters[np.append(starts[1:], len(letters)) - 1]
    text = np.searchsorted(offsets, first, side="right") - 1
    breaks = np.append(0, np.cumsum(raw == 10))
    line = breaks[first] - breaks[offsets[text]]
    row = breaks[first] + text  # differs between lines and between texts

    n = len(hashes)
    pairs = np.append(np.uint64(0), _mix(hashes[:-1] * np.uint64(3) + hashes[1:]))
    cut = np.ones(n, bool)
    for step in range(1, settings.reach + 1):
        near = row[step:] == row[:-step]
        cut[step:] &= near & (pairs[step:] < pairs[:-step])
        cut[:-step] &= near & (pairs[:-step] <= pairs[step:])
        cut[:step] = cut[-step:] = False
    new_row = np.append(True, row[1:] != row[:-1])
    at = np.flatnonzero(cut | new_row)
    words = np.diff(np.append(at, n))

    rolled = np.zeros(n, np.uint64)
    for i in range(min(settings.words, n)):
        rolled[: n - i] = _mix(rolled[: n - i] + hashes[i:] + np.uint64(i + 1))
    place = (np.arange(n) - np.repeat(at, words)).astype(np.uint64)
    rolled[at] = np.where(words < settings.words, np.add.reduceat(_mix(hashes + _mix(place)), at), rolled[at])
    counts = np.maximum(1, words - settings.words + 1)
    owner = np.repeat(np.arange(len(at)), counts)
    shingles = rolled[np.arange(len(owner)) + np.repeat(at - np.cumsum(counts) + counts, counts)]
    order = np.argsort(shingles + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))  # brings a piece's equal shingles together
    again = (shingles[order[1:]] == shingles[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    distinct = np.ones(len(owner), bool)
    distinct[order[1:][again]] = False
    shingles, owner = shingles[distinct], owner[distinct]

    inner = np.flatnonzero((raw & 0xC0) == 0x80)  # bytes that begin no code point
    begin, end = offsets[text[at]], last[np.append(at[1:], n) - 1] + 1
    end = end - begin - np.searchsorted(inner, end) + np.searchsorted(inner, begin)
    same_text = np.append(False, text[at][1:] == text[at][:-1])
    start = np.where(same_text, np.append(0, end[:-1]), 0)
    whole = new_row[at] & np.append(new_row[at[1:]], True)
    return Pieces(text[at], line[at], whole, start, end, words, shingles, np.searchsorted(owner, np.arange(len(at) + 1)))


def _piece_table(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    random = np.random.default_rng(11)
    factors = random.integers(0, 2**63, settings.bands, np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 2, BATCH_BYTES):
            found = cut_pieces(batch.column(2), settings)
            if found is None:
                continue
            # One slot makes a band: the smallest value that a random hash gives the shingles of a piece.
            bands = np.stack([_mix(np.minimum.reduceat(_mix(found.shingles * f), found.cuts[:-1]) + np.uint64(i)) for i, f in enumerate(factors)], axis=1)
            of_text = pa.array(found.text)
            number = np.arange(len(found.text)) - np.searchsorted(found.text, found.text)
            ints = [pa.array(x.astype(np.int32)) for x in (number, found.line, found.start, found.end, found.words)]
            banded = found.may_resemble(settings.percent)
            ends = np.append(0, np.cumsum(banded * settings.bands)).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, bands[banded].reshape(-1).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(of_text), batch.column(1).take(of_text), *ints[:2], pa.array(found.whole_line), *ints[2:5], pa.array(found.keys), lists],
                [field.split()[0] for field in PIECE_FIELDS.split(", ")],
            )

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), "text").mapInArrow(run, PIECE_FIELDS)


def _piece_sets(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    """The distinct shingles of each piece that may resemble others, and a word in which each shingle flips one bit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 0, BATCH_BYTES):
            found = cut_pieces(batch.column(0), settings)
            if found is not None:
                bits = np.bitwise_xor.reduceat(np.uint64(1) << (_mix(found.shingles) >> np.uint64(58)), found.cuts[:-1]).view(np.int64)
                lists = pa.ListArray.from_arrays(found.cuts.astype(np.int32), found.shingles.view(np.int64))
                sets = pa.RecordBatch.from_arrays([pa.array(found.keys), lists, pa.array(bits)], ["node", "shingles", "bits"])
                yield sets.filter(pa.array(found.may_resemble(settings.percent)))

    return docs.select("text").mapInArrow(run, "node long, shingles array<long>, bits long")


def _same_enough(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    both = F.size(F.array_intersect("one", "other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", (100 * both >= percent * (F.size("one") + F.size("other") - both)).alias("linked"))


def _linked_pieces(docs: DataFrame, pieces: DataFrame, settings: PassageSettings) -> DataFrame:
    """Rows (piece, cluster) for pieces that are similar, but not equal, to others.

    A band alone would bring together all pieces at the edge of a frequent passage, each with other words before
    it. Similar sets also share one of their rarest shingles, so only pieces that agree in both are compared.
    """
    with passing_tables(docs.sparkSession) as passing:
        banded = pieces.select(F.col("piece").alias("node"), F.explode("bands").alias("band"))
        shared = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("band")
        banded = passing(banded.join(shared, "band").distinct())
        sets = _piece_sets(docs, settings).join(banded.select("node").distinct(), "node", "left_semi")
        sets = passing(sets.groupBy("node").agg(F.first("shingles").alias("shingles"), F.array(F.first("bits")).alias("bitmap")))
        release_shuffles(docs.sparkSession)
        parts = sets.select("node", F.explode("shingles").alias("shingle"))
        ranked = parts.join(parts.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shingle", "left")
        ranked = ranked.groupBy("node").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "shingle"))).alias("ranked"))
        needed = F.size("ranked") - F.ceil(F.size("ranked") * settings.percent / 100).cast("int") + 1
        rare = ranked.select("node", F.size("ranked").alias("size"), F.explode(F.slice("ranked", F.lit(1), needed)).alias("rare"))
        rare = rare.where("rare.n > 1").select("node", "size", "rare.shingle")
        members = banded.join(rare, "node").select("node", "size", F.xxhash64("band", "shingle").alias("bucket"))
        several = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("bucket")
        members = passing(members.join(several, "bucket"))
        return link_candidates(members, sets, settings.percent, _same_enough, bitmap_words=1).select(F.col("node").alias("piece"), F.col("component").alias("cluster"))


def _runs(pieces: DataFrame, name: str, skip: int) -> DataFrame:
    """Adds the number ``name`` of the run that a piece lies in; up to ``skip`` other pieces may lie between two of a run."""
    order = Window.partitionBy("row_key").orderBy("number")
    begins = F.col("number") - F.lag("number", 1, -skip - 2).over(order) > skip + 1
    return pieces.withColumn("begins", begins.cast("int")).withColumn(name, F.sum("begins").over(order)).drop("begins")


def _repeated_pieces(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    """The pieces that also stand elsewhere, whether another place keeps them (``copy``), and the ``passage`` that each lies in."""
    with passing_tables(docs.sparkSession) as passing:
        pieces = passing(_piece_table(docs, settings))
        linked = _linked_pieces(docs, pieces, settings)
        release_shuffles(docs.sparkSession)
        place = F.xxhash64("row_key", "number")
        places = pieces.groupBy("piece").agg(F.min(place).alias("low"), F.max(place).alias("high")).join(linked, "piece", "left")
        places = places.withColumn("cluster", F.coalesce("cluster", "piece"))
        several = places.groupBy("cluster").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high").select("cluster")
        repeated = pieces.drop("bands").join(places.join(several, "cluster").select("piece", "cluster"), "piece")
        repeated = passing(repeated.drop("piece").distinct())
        release_shuffles(docs.sparkSession)
        occurrence = F.struct(F.col("id").isNull(), "id", F.col("row_key").alias("first_row"), F.col("number").alias("first_number"))
        first = repeated.groupBy("cluster").agg(F.min(occurrence).alias("first")).select("cluster", "first.first_row", "first.first_number")
        copy = F.expr("row_key <> first_row or number <> first_number")
        return written(_runs(repeated.drop("id").join(first, "cluster").withColumn("copy", copy).drop("cluster", "first_row", "first_number"), "passage", skip=1))


def repeated_passages(docs: DataFrame, settings: PassageSettings = PassageSettings()) -> DataFrame:
    """Adds what of each text also stands elsewhere in the corpus, the text itself included.

    ``n_paragraphs`` counts the lines. ``passages`` are spans (start, end) of which ``min_words`` words or more
    stand elsewhere too, and ``copies`` the parts of them of which another place keeps the first occurrence.
    ``short_lines`` are the places, from 0, of shorter lines that repeat an earlier one. Spans are code points from 0, end
    exclusive, and begin with the space before their first word.

    Rows with the same id and text count as one document. Null texts and those without words have no passages.
    Documents without an id come last when it is decided which occurrence stays. Columns of the new names are
    replaced, all others stay; an empty table stays empty.
    """
    docs = docs.drop("n_paragraphs", "passages", "copies", "short_lines")
    repeated = _repeated_pieces(docs, settings)
    release_shuffles(docs.sparkSession)
    runs = repeated.groupBy("row_key", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n")).where(F.col("n") >= settings.min_words)
    passages = runs.groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("passages"))
    long_runs = runs.select("row_key", "passage")
    copied = _runs(repeated.where("copy").join(long_runs, ["row_key", "passage"], "left_semi"), "part", skip=0)
    copied = copied.groupBy("row_key", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    copies = copied.groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("copies"))
    lines = repeated.where("copy and whole_line").join(long_runs, ["row_key", "passage"], "left_anti")
    lines = lines.groupBy("row_key").agg(F.array_sort(F.collect_list("line")).alias("short_lines"))

    found = passages.join(copies, "row_key", "left").join(lines, "row_key", "full")
    found = found.select(F.struct("row_key", "passages", "copies", "short_lines").alias("_found"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    # Made before the join, so that texts are shuffled only for callers who read them.
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    own = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_own"), n_lines.alias("n_paragraphs"), F.xxhash64("doc_id", "text").alias("_row"))
    return own.join(found, F.col("_row") == F.col("_found.row_key"), "left").select(
        *[F.col("_own")[c].alias(c) for c in docs.columns],
        "n_paragraphs",
        F.coalesce("_found.passages", none).alias("passages"),
        F.coalesce("_found.copies", none).alias("copies"),
        F.coalesce("_found.short_lines", F.array().cast("array<int>")).alias("short_lines"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """Takes the ``copies`` out of each text and drops what ``repeated_passages`` added."""
    begins = F.concat(F.array(F.lit(0)), F.col("copies.end"))
    ends = F.concat(F.col("copies.start"), F.array(F.length("text")))
    kept = F.array_join(F.zip_with(begins, ends, lambda a, b: F.substring(F.col("text"), a + 1, b - a)), "")
    return docs.withColumn("text", F.when(F.size("copies") > 0, kept).otherwise(F.col("text"))).drop("n_paragraphs", "passages", "copies", "short_lines")
