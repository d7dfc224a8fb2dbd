"""Judges the quality of documents by co-training two classifiers.

A good document is of good quality and not toxic. A few words can make a text toxic, and inflected forms
of them too, so each word and its first letters count for themselves.

One classifier sees the text's content: its words and how kinds of characters follow each other.
The other sees what is known of the page: source, language, length and layout. Both start from the
labelled documents. In each round, either names the unlabelled documents that it is sure of, and the
other learns from these too. In the end, labelled documents that neither was fitted on calibrate the
two views into one probability, which every document gets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope.llm.arrow_batches import by_size, byte_words

BATCH_BYTES = 1 << 20
#: Slots for words by hash: so many that a telling word hardly ever shares one with a word of the same text.
WORD_SLOTS = 1 << 18
#: Slots that the content view weighs: those whose words differ most between good and bad documents.
TELLING_SLOTS = 1 << 12
#: Letters at a word's start that stand for all of its forms.
STEM = 5
PAGE_SLOTS = 64

#: Kinds of characters; bytes of other scripts are kind 15 and all others kind 0.
_KINDS = ("\n", " \t", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",", "|", "!?", "#$%&*", "\"'()[]{}", "-_/\\", ":;", "=+<>@^~`")
_KIND_OF = np.zeros(256, np.uint8)
for _kind, _members in enumerate(_KINDS, 1):
    _KIND_OF[list(_members.encode())] = _kind
_KIND_OF[128:] = 15

#: Letters make words, A-Z in lower case; all other ASCII characters part them.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128] = 32
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


@dataclass(frozen=True)
class Settings:
    """``label_rows`` bounds about how many labelled documents take part, drawn by hash; any others count as unlabelled. ``fit_rows`` bounds about how many labelled rows each classifier is fitted on, and how many that the other one named, both drawn evenly by hash; all documents are candidates and all are scored."""

    rounds: int = 2
    sure: float = 0.98
    label_rows: int = 80_000
    fit_rows: int = 60_000
    accept: float = 0.5


@dataclass
class Views:
    """Weights of both classifiers, each with its bias last, and of their combination."""

    content: np.ndarray
    page: np.ndarray
    both: np.ndarray

    def probability(self, content: np.ndarray, words: np.ndarray, cuts: np.ndarray, page: np.ndarray) -> np.ndarray:
        votes = np.stack([content_odds(self.content, content, words, cuts), page / 127.0 @ self.page[:-1] + self.page[-1]], 1)
        return 1 / (1 + np.exp(-np.clip(votes @ self.both[:-1] + self.both[-1], -500, 500)))


def content_odds(weights: np.ndarray, content: np.ndarray, words: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The log-odds that the content view gives each document."""
    n_numbers = content.shape[1]
    owner = np.repeat(np.arange(len(content)), np.diff(cuts))
    return content / 127.0 @ weights[:n_numbers] + np.bincount(owner, weights[n_numbers + words], len(content)) + weights[-1]


def features(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What the views see of each document.

    For the content view, numbers from 0 to 127, the slots of all documents' words in order and the
    places where each document's slots begin and end; for the page view, numbers from 0 to 127.
    """
    n = len(texts)
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + n + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    lengths = np.diff(offsets)
    kinds = _KIND_OF[raw]
    owner = np.repeat(np.arange(n), lengths)
    follows = owner[1:] == owner[:-1]
    steps = np.bincount((owner[1:] * 256 + kinds[:-1] * 16 + kinds[1:])[follows], minlength=n * 256).reshape(n, 256)
    words, cuts = byte_words(texts, _LETTERS)
    n_words = np.diff(cuts)
    coded = words.dictionary_encode()
    size = max(1, len(coded.dictionary))
    held = _distinct(np.repeat(np.arange(n), n_words) * size + coded.indices.to_numpy())
    distinct = np.bincount(held // size, minlength=n)
    stems = pc.utf8_slice_codeunits(coded.dictionary, 0, STEM).dictionary_encode()
    word_slots, stem_slots = (_slots(x) for x in (coded.dictionary, stems.dictionary))
    both = [slots[held % size] for slots in (word_slots, stem_slots[stems.indices.to_numpy()])]
    seen = _distinct(np.concatenate([held // size * WORD_SLOTS + x for x in both]))
    seen_cuts = np.searchsorted(seen, np.arange(n + 1) * WORD_SLOTS)
    share = lambda part, whole: part / np.maximum(1, whole)
    content = np.column_stack([np.sqrt(share(steps, lengths[:, None])), share(distinct, n_words)])
    lines = np.bincount(owner[kinds == 1], minlength=n) + 1
    layout = [np.log1p(lengths) / 20, np.log1p(lines) / 20, np.log1p(lengths / lines) / 20, np.log1p(share(lengths, n_words)) / 10]
    page = np.zeros((n, PAGE_SLOTS))
    for column in (langs, sources):
        slots = [zlib.crc32(str(x).encode()) % PAGE_SLOTS for x in column.to_pylist()]
        page[np.arange(n), slots] += 0.5
    page = np.clip(np.column_stack([*layout, page]), 0, 1)
    return np.rint(127 * content).astype(np.int8), (seen % WORD_SLOTS).astype(np.int32), seen_cuts.astype(np.int32), np.rint(127 * page).astype(np.int8)


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """Sorted distinct numbers; for as many repeats as words have, sorting is faster than np.unique."""
    numbers = np.sort(numbers)
    return numbers[np.append(True, numbers[1:] != numbers[:-1])[: len(numbers)]]


def _slots(words: pa.Array) -> np.ndarray:
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
    return (hashes % np.uint64(WORD_SLOTS)).astype(np.int64)


def _inputs(docs: DataFrame) -> list[Column]:
    return [F.col(c).cast("string").alias(c) for c in ("text", "lang", "source")]


def _feature_table(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1, BATCH_BYTES):
            content, words, cuts, page = features(*batch.columns[1:])
            rows = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.int8())) for x in (content, page)]
            yield pa.RecordBatch.from_arrays([batch.column(0), rows[0], pa.ListArray.from_arrays(cuts, words), rows[1]], ["doc_id", "content", "words", "page"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *_inputs(docs))
    return rows.mapInArrow(run, "doc_id long, content array<tinyint>, words array<int>, page array<tinyint>")


def _content_of(numbers: pa.Array, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A table's columns in the form that ``features`` gives them."""
    cuts = words.offsets.to_numpy()
    return numbers.flatten().to_numpy().reshape(len(numbers), -1), words.flatten().to_numpy(), cuts - cuts[0]


def _telling_slots(rows: DataFrame, label: Column, settings: Settings) -> np.ndarray:
    """The slots whose share of good documents lies furthest from that of all, in standard deviations."""
    rows = rows.select("words", "draw", label.alias("label")).where("label is not null")
    n_rows, share = rows.agg(F.count("*"), F.avg("label")).first()
    held = rows.where(F.col("draw") < settings.fit_rows / n_rows).select(F.explode("words").alias("slot"), "label")
    counts = held.groupBy("slot").agg(F.count("*").alias("n"), F.sum("label").alias("good"))
    strength = F.abs(F.col("good") - F.col("n") * share) / F.sqrt("n")
    found = counts.orderBy(strength.desc(), "slot").limit(TELLING_SLOTS).select("slot").toPandas()
    return np.sort(found["slot"].to_numpy(np.int64))


def _content_vectors(rows: DataFrame, telling: np.ndarray) -> DataFrame:
    """Sparse vectors of what the content view sees, with their labels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            content, words, cuts = _content_of(batch.column(0), batch.column(1))
            n, n_numbers = content.shape
            owner, place = np.nonzero(content)
            known = np.isin(words, telling)
            words = np.searchsorted(telling, words[known])
            owners = np.concatenate([owner, np.repeat(np.arange(n), np.diff(cuts))[known]])
            order = np.argsort(owners, kind="stable")
            places = np.concatenate([place, n_numbers + words])[order].astype(np.int32)
            values = np.concatenate([content[owner, place] / 127.0, np.ones(len(words))])[order]
            ends = np.append(0, np.cumsum(np.bincount(owners, minlength=n))).astype(np.int32)
            parts = [np.zeros(n, np.int8), np.full(n, n_numbers + len(telling), np.int32), pa.ListArray.from_arrays(ends, places), pa.ListArray.from_arrays(ends, values)]
            vectors = pa.StructArray.from_arrays([pa.array(p) if isinstance(p, np.ndarray) else p for p in parts], ["type", "size", "indices", "values"])
            yield pa.RecordBatch.from_arrays([vectors, batch.column(2)], ["features", "label"])

    return rows.select("content", "words", "label").mapInArrow(run, T.StructType().add("features", VectorUDT()).add("label", "double"))


def _labelled(rows: DataFrame, label: Column, vote: Column | None) -> DataFrame:
    """Rows that have a label, which may depend on a column ``vote``."""
    rows = rows if vote is None else rows.withColumn("vote", vote)
    return rows.withColumn("label", label.cast("double")).where("label is not null")


def _fit(rows: DataFrame, view: str, label: Column, settings: Settings, telling: np.ndarray | None = None, vote: Column | None = None) -> np.ndarray:
    """A logistic regression's weights and bias over rows that have a label. Those that the other view named have places of their own, so each view learns from the other however many true labels there are."""
    true = F.col("good").isNotNull()
    n_true, n_named = _labelled(rows, label, vote).agg(F.count_if(true), F.count_if(~true)).first()
    share = F.when(true, settings.fit_rows / max(1, n_true)).otherwise(settings.fit_rows / max(1, n_named))
    drawn = _labelled(rows.where(F.col("draw") < share), label, vote).coalesce(8)  # as many rows at any size of the corpus
    if view == "content":
        # Words keep their scale: stretched to equal variance, the rarest would weigh most.
        vectors = _content_vectors(drawn, telling).persist(StorageLevel.DISK_ONLY)  # the fit reads them a few times, and holds its own form of them in memory
        model = LogisticRegression(maxIter=25, regParam=1e-4, standardization=False).fit(vectors)
        vectors.unpersist()
        found = model.coefficients.toArray()
        numbers, by_word = np.split(found, [len(found) - len(telling)])
        slots = np.zeros(WORD_SLOTS)
        slots[telling] = by_word
        return np.concatenate([numbers, slots, [model.intercept]])
    vectors = drawn.select(array_to_vector(F.transform(view, lambda x: x / 127.0)).alias("features"), "label")
    model = LogisticRegression(maxIter=25, regParam=1e-4).fit(vectors)
    return np.append(model.coefficients.toArray(), model.intercept)


def _vote(view: str, weights: np.ndarray) -> Column:
    """The log-odds that a classifier gives a row."""
    if view == "content":
        odds = F.arrow_udf(lambda numbers, words: pa.array(content_odds(weights, *_content_of(numbers, words))), "double")
        # Else Spark computes it once to filter by it and once to return it, with two Python workers for each task.
        return odds.asNondeterministic()("content", "words")
    products = F.zip_with(view, F.lit(weights[:-1]), lambda x, w: x * w / 127.0)
    return F.aggregate(products, F.lit(float(weights[-1])), lambda total, x: total + x)


def _good(labels: DataFrame) -> Column:
    """1 for labels of a good document, 0 for those of a bad one; null if a label that decides is missing."""
    toxic = F.col("toxic") if "toxic" in labels.columns else F.lit(0)
    return F.when((F.col("quality") <= 0) | (toxic > 0), 0).when((F.col("quality") > 0) & (toxic <= 0), 1)


def co_train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Views | None:
    """Fits both views. None if the labelled documents don't include good and bad ones."""
    agreed = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(F.min(_good(labels)).alias("good"), F.max(_good(labels)).alias("most")).where("good = most").drop("most")
    share = settings.label_rows / max(1, agreed.count())
    agreed = agreed.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 30)) < share * (1 << 30))
    rows = _feature_table(docs).join(F.broadcast(agreed), F.col("doc_id") == F.col("labelled_id"), "left")  # of bounded size, so no features move
    draw = F.pmod(F.xxhash64("doc_id", "content"), F.lit(1 << 30)) / float(1 << 30)
    rows = rows.select("content", "words", "page", "good", draw.alias("draw"), (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("aside")).checkpoint()
    known = {tuple(r) for r in rows.where("good is not null").select(F.coalesce("aside", F.lit(False)), F.col("good") > 0).distinct().collect()}
    if not {(False, True), (False, False)} <= known:
        return None
    own = F.when(~F.col("aside"), (F.col("good") > 0).cast("int"))
    telling = _telling_slots(rows, own, settings)
    odds = float(np.log(settings.sure / (1 - settings.sure)))
    taught = F.when(F.col("good").isNull() & (F.abs("vote") >= odds), (F.col("vote") > 0).cast("int"))
    weights = {view: _fit(rows, view, own, settings, telling) for view in ("content", "page")}
    for _ in range(settings.rounds):
        votes = {view: _vote(other, weights[other]) for view, other in (("content", "page"), ("page", "content"))}
        weights = {view: _fit(rows, view, F.coalesce(own, taught), settings, telling, vote) for view, vote in votes.items()}
    both = np.array([0.5, 0.5, 0.0])
    if {(True, True), (True, False)} <= known:
        votes = F.array(*(_vote(view, weights[view]) for view in weights))
        held = rows.where("aside and good is not null").select(F.transform(votes, lambda v: v * 127.0).alias("votes"), "good", "draw")
        both = _fit(held, "votes", F.col("good") > 0, settings)
    return Views(weights["content"], weights["page"], both)


def score_quality(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Adds ``quality_probability`` and ``accepted`` to every document.

    ``labels`` has doc_id, quality (above 0: good) and, if known, toxic (above 0: toxic, and so not accepted);
    documents labelled both ways count as unlabelled.
    Without labelled documents of both kinds, the probability is null and all are accepted. Null
    texts count as empty, null languages and sources as values of their own. Columns of the new names are
    replaced, all others stay; repeated rows are scored alike, and an empty table stays empty.
    """
    new = ["quality_probability", "accepted"]
    docs = docs.drop(*new)
    views = co_train(docs, labels, settings)
    if views is None:
        return docs.withColumns({"quality_probability": F.lit(None).cast("double"), "accepted": F.lit(True)})
    shipped = docs.sparkSession.sparkContext.broadcast(views)
    at = [docs.columns.index(c) for c in ("text", "lang", "source")]
    schema = T.StructType([*docs.schema.fields, *T.StructType.fromDDL("quality_probability double, accepted boolean").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, at[0], BATCH_BYTES):
            found = shipped.value.probability(*features(*(batch.column(i) for i in at)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found), pa.array(found >= settings.accept)], schema.names)

    return docs.mapInArrow(run, schema)
