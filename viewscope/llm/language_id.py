"""Names the language of texts by how well a model of each language predicts their letters.

Every language has a character model with interpolated Kneser-Ney smoothing: a letter's
probability given the three before it, discounted and filled up from shorter contexts, where a letter counts by
how many different letters it follows. A model is a few sorted arrays of n-gram keys with their
probabilities, searched for all different n-grams of a batch at once.

The language with the lowest cross-entropy for each letter wins. Labelled documents that no model learned from
show how often a lead of a given size is right, which turns the lead into a probability; below a
bound, the answer is marked as rejected.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewscope.llm.arrow_batches import by_size

BATCH_BYTES = 1 << 20
#: Letters in an n-gram.
ORDER = 4
#: Bits that a letter takes in a key.
BITS = 12
UNKNOWN = "und"
#: The lead is measured in steps of a tenth of its logarithm.
STEPS = 10

_SCORED = "doc_id long, language string, probability double, rejected boolean"


@dataclass(frozen=True)
class Settings:
    """``fit_bytes`` bounds about how much labelled text the models learn from, the same for each language and drawn evenly by hash; all documents are judged."""

    fit_bytes: int = 32 << 20
    reject_below: float = 0.5


def letter_codes() -> np.ndarray:
    """A number for each code point: 0 for all but letters and their marks.

    Letters below U+1000 have numbers of their own. Those above share the same numbers by hash, as their scripts hardly mix with the others.
    """
    codes = np.zeros(sys.maxunicode + 1, np.uint16)
    letters = [c for c in range(len(codes)) if unicodedata.category(chr(c))[0] in "LM"]
    codes[letters] = [c if c < 1 << BITS else 1 + c * 2654435761 % ((1 << BITS) - 1) for c in letters]
    return codes


def ngrams(texts: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the n-grams that end in each letter or word end, and for n texts the n + 1 places where theirs begin and end.

    Letters are lower-cased; whatever stands between words counts as one space, and spaces precede each text. A text without letters has none.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    raw = codes[np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")]
    owner = np.repeat(np.arange(len(lengths)), lengths)
    first = np.zeros(len(raw) + 1, bool)
    first[(np.cumsum(lengths) - lengths)] = True
    # A space stays where a letter of the same text comes before it.
    before = np.append(0, raw)[: len(raw)]
    kept = (raw > 0) | ((before > 0) & ~first[: len(raw)])
    raw, owner = raw[kept], owner[kept]
    flat = np.zeros(len(raw) + (ORDER - 1) * len(lengths), np.int64)
    where = np.arange(len(raw)) + (ORDER - 1) * (owner + 1)
    flat[where] = raw
    keys = np.zeros(len(raw), np.int64)
    for back in range(ORDER):
        keys |= flat[where - back] << BITS * back
    return keys, np.searchsorted(owner, np.arange(len(lengths) + 1))


@dataclass
class CharacterModel:
    """For each order from 1 on, sorted n-gram keys with probabilities, and sorted contexts with what they leave to the next shorter order."""

    grams: list[np.ndarray]
    chances: list[np.ndarray]
    contexts: list[np.ndarray]
    left: list[np.ndarray]

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """From the counts of all n-grams of the highest order."""
        by_order = [(keys, counts)]
        for order in range(ORDER - 1, 0, -1):  # a shorter one counts by the different letters before it
            by_order.append(np.unique(by_order[-1][0] & ((1 << BITS * order) - 1), return_counts=True))
        model = cls([], [], [], [])
        for order, (grams, counts) in enumerate(reversed(by_order), 1):
            at = np.argsort(grams)
            grams, counts = grams[at], counts[at].astype(float)
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            contexts, place, kinds = np.unique(grams >> BITS, return_inverse=True, return_counts=True)
            total = np.bincount(place, counts)
            left = discount * kinds / total
            shorter = model.chance(grams, order - 1)
            model.grams.append(grams)
            model.chances.append((counts - discount) / total[place] + left[place] * shorter)
            model.contexts.append(contexts)
            model.left.append(left)
        return model

    def chance(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """The probability of each n-gram's last letter given those before it."""
        if not order:
            return np.full(len(keys), 1 / (1 << BITS))
        keys = keys & ((1 << BITS * order) - 1)
        at, known = _find(self.grams[order - 1], keys)
        out = self.chances[order - 1][at]
        if not known.all():
            new = keys[~known]
            at, met = _find(self.contexts[order - 1], new >> BITS)
            out[~known] = np.where(met, self.left[order - 1][at], 1.0) * self.chance(new, order - 1)
        return out


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class Identifier:
    languages: list[str]
    models: list[CharacterModel]
    codes: np.ndarray
    curve: tuple[float, float] = (1.0, 0.0)

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits for each letter under every model, a row for each text, and the number of letters."""
        keys, cuts = ngrams(texts, self.codes)
        different, code = np.unique(keys, return_inverse=True)
        out = np.zeros((len(texts), len(self.models)))
        for column, model in enumerate(self.models):
            total = np.append(0, np.cumsum(np.log2(model.chance(different))[code]))
            out[:, column] = total[cuts[:-1]] - total[cuts[1:]]
        return out / np.maximum(1, np.diff(cuts))[:, None], np.diff(cuts)

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the best model's number (-1 without letters), its lead over the next one and the probability that it is right.

        A model that knows no letter from another takes part as the next one, too.
        """
        bits, n_letters = self.entropies(texts)
        rivals = np.sort(np.column_stack([bits, np.full(len(bits), float(BITS))]), axis=1)
        lead = np.rint(STEPS * np.log1p((rivals[:, 1] - rivals[:, 0]) * n_letters)) / STEPS
        best = np.where(n_letters > 0, bits.argmin(1), -1)
        slope, shift = self.curve
        return best, lead, np.where(best >= 0, 1 / (1 + np.exp(-(slope * lead + shift))), 0.0)


def _fit_curve(lead: np.ndarray, right: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """A logistic curve through how often each lead was right; one right and one wrong answer more for each keep it from certainty."""
    x = np.column_stack([np.concatenate([lead, lead.mean(keepdims=True)]), np.ones(len(lead) + 1)])
    right, n = np.append(right, 1.0), np.append(n, 2.0)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (right - n * p) - 1e-3 * weights
        weights += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return float(max(0.0, weights[0])), float(weights[1])


def learn_languages(labelled: DataFrame, settings: Settings = Settings()) -> Identifier | None:
    """Fits a model for each value of ``lang`` and the curve that turns a lead into a probability. None without labelled text.

    A fifth of the drawn documents, by hash, is kept from the models and fits the curve.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("doc_id", "text").alias("hash"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("n")).collect() if r["n"]}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*(F.lit(x) for name in languages for x in (name, min(1.0, settings.fit_bytes / len(languages) / sizes[name]))))
    drawn = rows.where(F.pmod("hash", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).withColumn("aside", F.pmod(F.shiftright("hash", 20), F.lit(5)) == 0)
    codes = letter_codes()
    shipped = rows.sparkSession.sparkContext.broadcast((languages, codes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, codes = shipped.value
        for batch in by_size(batches, 1, BATCH_BYTES):
            keys, cuts = ngrams(batch.column(1), codes)
            number = pc.index_in(batch.column(0), value_set=pa.array(languages)).to_numpy()
            found, n = np.unique(keys | np.repeat(number, np.diff(cuts)).astype(np.int64) << BITS * ORDER, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["key", "n"])

    counts = drawn.where("not aside").select("lang", "text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    keys, n = counts.column("key").to_numpy(), counts.column("n").to_numpy()
    number = keys >> BITS * ORDER
    models = {i: CharacterModel.of(keys[number == i] & ((1 << BITS * ORDER) - 1), n[number == i]) for i in np.unique(number).tolist()}
    if not models:
        return None
    identifier = Identifier([languages[i] for i in models], list(models.values()), codes)
    return Identifier(identifier.languages, identifier.models, codes, _calibrate(drawn.where("aside"), identifier))


def _calibrate(aside: DataFrame, identifier: Identifier) -> tuple[float, float]:
    shipped = aside.sparkSession.sparkContext.broadcast(identifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1, BATCH_BYTES):
            best, lead, _ = shipped.value.judge(batch.column(1))
            named = pa.array(shipped.value.languages).take(pa.array(best, mask=best < 0))
            yield pa.RecordBatch.from_arrays([pa.array(lead), pc.equal(named, batch.column(0))], ["lead", "right"])

    judged = aside.select("lang", "text").mapInArrow(run, "lead double, right boolean").where("right is not null")
    by_lead = judged.groupBy("lead").agg(F.count_if("right").alias("right"), F.count("*").alias("n")).toPandas()  # a few hundred steps at most
    return _fit_curve(*(by_lead[c].to_numpy(float) for c in ("lead", "right", "n"))) if len(by_lead) else identifier.curve


def identify_languages(docs: DataFrame, training: Column, settings: Settings = Settings()) -> DataFrame:
    """Names the language of every text after learning from ``lang`` where ``training`` is true.

    Returns doc_id, language (a value of ``lang``), the probability that it is right and whether that lies below the bound. Texts that are
    null or have no letter, and all texts if there is nothing to learn from, are ``und`` with probability 0 and rejected. Only the text decides, so repeated rows
    get the same answer. Other columns are ignored; an empty table stays empty.
    """
    identifier = learn_languages(docs.where(training), settings)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if identifier is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("probability"), F.lit(True).alias("rejected"))
    shipped = docs.sparkSession.sparkContext.broadcast(identifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*shipped.value.languages, UNKNOWN])
        for batch in by_size(batches, 1, BATCH_BYTES):
            best, _, probability = shipped.value.judge(batch.column(1))
            named = names.take(pa.array(np.where(best < 0, len(names) - 1, best)))
            yield pa.RecordBatch.from_arrays([batch.column(0), named, pa.array(probability), pa.array(probability < settings.reject_below)], ["doc_id", "language", "probability", "rejected"])

    return rows.mapInArrow(run, _SCORED)
