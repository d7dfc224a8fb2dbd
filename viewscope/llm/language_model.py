"""A hidden Markov language model trained on the whole corpus.

Each hidden state has its own distribution over word classes (words by hash, so the model has
one size for any vocabulary), and a word is drawn from its class by its count in the corpus. The
states come to stand for languages, topics and styles. Baum-Welch trains them: every task runs the
forward-backward recursion over its texts, Spark adds up the expected counts, and the driver only
handles the small tables of the model. A text's likelihood then comes from the scaled forward
recursion over all of its tokens.

Tokens live in blocks of many texts with a vocabulary for each block, so that what is counted and
joined over the cluster is one row for each word of a block and not one for each token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewscope.llm.arrow_batches import by_size, byte_words
from viewscope.llm.written import passing_tables, release_shuffles, written

BLOCK_BYTES = 8 << 20
CLASSES = 1 << 15
#: Tokens that training treats as one sequence; scoring follows a text from its first token to its last.
STRETCH = 128
#: Share of each state's probability that follows the counts of the whole corpus.
SHARED = 0.05
#: The hash that stands for the end of a text; no word takes part in its class.
END = -1

_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[65:91] += 32
_BYTES[9:14] = 32

_BLOCKS = "block long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, codes binary, words array<long>, counts array<long>"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class Settings:
    states: int = 8
    passes: int = 5

    def __post_init__(self):
        if self.states < 1 or self.passes < 0:
            raise ValueError("settings out of range")


@dataclass
class Model:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # a row for each class, the last for words never seen; a column for each state


def _classes(words: np.ndarray) -> np.ndarray:
    """Each word's class; the end of a text has the first for itself."""
    return np.where(words == END, 0, 1 + words % (CLASSES - 1))


def token_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Texts as codes into a vocabulary for each block, with the words' counts in training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in by_size(batches, 2, BLOCK_BYTES):
            found, cuts = byte_words(batch.column(2), _BYTES)
            coded = found.dictionary_encode()
            hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False).view(np.int64)
            words = np.append(np.where(hashes == END, 0, hashes), END)
            lengths = np.diff(cuts) + 1
            codes = np.full(lengths.sum(), len(words) - 1, np.int32)  # where no word goes, a text ends
            codes[np.arange(len(found)) + np.repeat(np.arange(len(lengths)), lengths - 1)] = coded.indices.to_numpy()
            training = np.repeat(~batch.column(1).to_numpy(zero_copy_only=False).astype(bool), lengths)
            counts = np.bincount(codes[training], minlength=len(words))
            packed = pa.compress(codes.tobytes(), codec="zstd", asbytes=True)
            row = [[number], [batch.column(0)], [batch.column(1)], [lengths.astype(np.int32)], [packed], [words], [counts]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array([_plain(v) for v in x], kind) for x, kind in zip(row, kinds)], [x.split()[0] for x in _BLOCKS.split(", ")])
            number += 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text").mapInArrow(run, _BLOCKS)


def _plain(value):
    return value.to_pylist() if isinstance(value, pa.Array) else value


def _codes(packed: bytes, lengths: np.ndarray) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, decompressed_size=4 * int(lengths.sum()), codec="zstd", asbytes=True), np.int32)


def expected_counts(codes: np.ndarray, lengths: np.ndarray, emits: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions (by code) of all sequences, which advance side by side.

    ``codes`` has the sequences end to end; ``emits`` a row for each code.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    running = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), side="right")
    forward, scales = [], []
    state = np.tile(model.start, (len(lengths), 1))
    for t, n in enumerate(running):
        state = (state[:n] @ model.moves if t else state[:n]) * emits[codes[starts[:n] + t]]
        scale = state.sum(1, keepdims=True)
        state = state / scale
        forward.append(state)
        scales.append(scale)
    moves = np.zeros_like(model.moves)
    posterior = np.zeros((len(codes), len(model.start)))
    back = np.zeros((0, len(model.start)))
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        back = np.concatenate([back, np.ones((n - len(back), len(model.start)))])
        posterior[starts[:n] + t] = forward[t] * back
        if t:
            ahead = emits[codes[starts[:n] + t]] * back / scales[t]
            moves += forward[t - 1][:n].T @ ahead
            back = ahead @ model.moves.T
    weights = np.stack([np.bincount(codes, posterior[:, k], len(emits)) for k in range(len(model.start))], 1)
    return posterior[starts].sum(0), moves * model.moves, weights


def log_likelihoods(codes: np.ndarray, lengths: np.ndarray, emits: np.ndarray, model: Model) -> np.ndarray:
    """Each sequence's log10 probability by the scaled forward recursion."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    running = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), side="right")
    total = np.zeros(len(lengths))
    state = np.tile(model.start, (len(lengths), 1))
    for t, n in enumerate(running):
        state = (state[:n] @ model.moves if t else state[:n]) * emits[codes[starts[:n] + t]]
        scale = state.sum(1)
        total[:n] += np.log10(scale)
        state /= scale[:, None]
    out = np.empty(len(lengths))
    out[order] = total
    return out


def _train(blocks: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One pass of Baum-Welch: expected starts, moves and emissions over all training texts."""
    n_states = len(model.start)
    shipped = blocks.sparkSession.sparkContext.broadcast(model)
    names = [f"s{k}" for k in range(n_states)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shipped.value
        # Behind the classes: a row of moves from each state, then one of starts.
        sums = np.zeros((CLASSES + n_states + 1, n_states))
        for batch in batches:
            for held_out, lengths, packed, words in zip(*(c for c in batch.columns)):
                lengths = lengths.values.to_numpy()
                codes = _codes(packed.as_py(), lengths)
                training = ~held_out.values.to_numpy(zero_copy_only=False).astype(bool)
                if not training.any():
                    continue
                codes, lengths = codes[np.repeat(training, lengths)], lengths[training]
                pieces = -(-lengths // STRETCH)
                cut = np.full(pieces.sum(), STRETCH)
                cut[np.cumsum(pieces) - 1] = lengths - (pieces - 1) * STRETCH
                kinds = _classes(words.values.to_numpy())
                starts, moves, weights = expected_counts(codes, cut, model.emits[kinds], model)
                for k in range(n_states):
                    sums[:CLASSES, k] += np.bincount(kinds, weights[:, k], CLASSES)
                sums[CLASSES:-1] += moves
                sums[-1] += starts
        used = np.flatnonzero(sums.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(sums[used, k]) for k in range(n_states))], ["place", *names])

    parts = blocks.select("held_out", "lengths", "codes", "words").mapInArrow(run, "place long, " + ", ".join(f"{n} double" for n in names))
    found = parts.groupBy("place").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
    sums = np.zeros((CLASSES + n_states + 1, n_states))
    sums[found["place"].to_numpy()] = found[names].to_numpy()
    return sums[-1], sums[CLASSES:-1], sums[:CLASSES]


def _shares(counts: np.ndarray) -> np.ndarray:
    """Rows that sum to 1, with one more count for each cell."""
    return (counts + 1) / (counts + 1).sum(-1, keepdims=True)


def score_texts(docs: DataFrame, held_out: Column, settings: Settings = Settings()) -> DataFrame:
    """Scores every text after training on those that aren't held out.

    A text's tokens are its words, A-Z in lower case, and one end. Returns doc_id, held_out, n_tokens,
    n_known (tokens that training texts hold), train_tokens, base_score (the log10 probability under
    single words' counts with one added) and score (that of the hidden Markov model). Words that training texts
    lack share the probability of a new word, which follows from the number of words met once.

    Null and empty texts are an end alone. Rows with null or repeated ids are each scored by their own
    text; where ``held_out`` is null, a row is trained on. Other columns are ignored; an empty table stays empty.
    The scores are a table in the shared folder; the tables of tokens and words are removed once it is written.
    """
    with passing_tables(docs.sparkSession) as passing:
        return written(_scores(passing(token_blocks(docs, held_out)), settings, passing))


def _scores(blocks: DataFrame, settings: Settings, passing: Callable[[DataFrame], DataFrame]) -> DataFrame:
    spark = blocks.sparkSession
    entries = blocks.select("block", F.explode(F.arrays_zip("words", "counts")).alias("entry")).select("block", "entry.*")
    # Each word keeps the blocks that hold it, so that its count finds them without another join over all entries.
    totals = passing(entries.groupBy("words").agg(F.sum("counts").alias("total"), F.collect_list("block").alias("blocks")).where("total > 0"))
    place = F.when(F.col("words") == END, 0).otherwise(F.pmod("words", F.lit(CLASSES - 1)) + 1)
    masses = totals.groupBy(place.cast("int").alias("place")).agg(
        F.sum(F.col("total") + 1).alias("mass"), F.sum("total").alias("tokens"), F.count("*").alias("words"), F.count_if(F.col("total") == 1).alias("once")
    )
    masses = masses.toPandas().astype("int64")
    n_tokens, n_words, once = (int(masses[c].sum()) for c in ("tokens", "words", "once"))
    mass = np.zeros(CLASSES)
    mass[masses["place"].to_numpy()] = masses["mass"]
    new_word = (once + 1) / (n_tokens + once + 1)
    shared = mass / max(1, mass.sum())

    def emissions(by_state: np.ndarray) -> np.ndarray:
        by_state = by_state / np.maximum(by_state.sum(0), 1e-300)
        known = (1 - new_word) * ((1 - SHARED) * by_state + SHARED * shared[:, None])
        return np.vstack([known, np.full(by_state.shape[1], new_word)])

    random, k = np.random.default_rng(7), settings.states
    moves = np.full((k, k), 0.1 / max(1, k - 1))
    np.fill_diagonal(moves, 0.9 if k > 1 else 1.0)
    model = Model(np.full(k, 1 / k), moves, emissions(shared[:, None] * random.lognormal(0, 1 if k > 1 else 0, (CLASSES, k))))
    for _ in range(settings.passes if n_tokens else 0):
        starts, moves, by_state = _train(blocks, model)
        model = Model(_shares(starts), _shares(moves), emissions(by_state))
    shipped = spark.sparkContext.broadcast((model, mass))
    release_shuffles(spark)

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        model, mass = shipped.value
        texts = texts.combine_chunks()
        get = lambda name: texts.column(name).chunk(0)[0].values
        lengths, words = get("lengths").to_numpy(), get("words").to_numpy()
        codes = _codes(texts.column("codes")[0].as_py(), lengths)
        order = np.argsort(words)
        count = np.zeros(len(words))
        count[order[np.searchsorted(words, known.column("words").to_numpy(), sorter=order)]] = known.column("total").to_numpy()
        kinds = np.where(count > 0, _classes(words), CLASSES)
        within = np.where(count > 0, (count + 1) / np.append(mass, 1)[kinds], 1.0)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        sums = lambda weights: np.bincount(owner, weights[codes], len(lengths))
        base = sums(np.log10((count + 1) / (n_tokens + n_words + 1)))
        model_score = log_likelihoods(codes, lengths, model.emits[kinds], model) + sums(np.log10(within))
        columns = [get("doc_ids"), get("held_out"), lengths.astype(np.int64), sums((count > 0).astype(float)).astype(np.int64), np.full(len(lengths), n_tokens), base, model_score]
        return pa.table([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], [x.split()[0] for x in _SCORES.split(", ")])

    known = totals.select(F.explode("blocks").alias("of_block"), "words", "total")
    return blocks.drop("counts").groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(score, _SCORES)
