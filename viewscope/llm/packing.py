"""Packing tokenised examples into fixed-length training sequences.

Every example has a demand in three dimensions: tokens, segments and loss-bearing tokens.
A sequence is a bin with a limit in each. Bins are filled by the dot-product heuristic of
vector bin packing: of the examples that still fit, the one whose demand points most in the
direction of the room that is left goes in next. When no example fits whole, one is cut to
fill the gap, so a closed sequence is full. What remains at the end of a partition is cut into
sequences whose lengths are powers of two, which need no padding either.

Each task packs the rows of its own input partition in pools of bounded size. Nothing is
shuffled, and a lost task packs the same rows the same way again.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope.llm.arrow_batches import by_size

END_ID = 1
#: Distinct words whose ids a Python worker keeps between batches.
WORDS_KEPT = 500_000
#: Bytes of text that are encoded at once.
BATCH_BYTES = 4 << 20
#: Examples that one pool offers to the heuristic at once.
POOL = 500

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, loss_tokens long"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if self.tokens < 1 or self.segments < 1 or self.loss_tokens < 1:
            raise ValueError("every limit must be at least 1")


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    For tokenizers that lower-case, end each word's last token in ``</w>`` and never join
    characters across white space or between a letter and a comma or full stop.
    """

    #: Words of plain letters, with or without one closing mark, share their letters' ids.
    PLAIN = r"^[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}]+[,.]?$"

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.marks = {m: self.tokenizer.encode(m, add_special_tokens=False).ids for m in ",."}
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._clear()

    def _clear(self) -> None:
        self.words = pa.array([], pa.string())
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode_new(self, plain: list[str], other: list[str]) -> None:
        """Adds the ids of words not met before: plain ones a thousand to a call, as each is one word to the tokenizer."""
        flat, lengths = [], []
        lines = [plain[i : i + 1000] for i in range(0, len(plain), 1000)]
        for found in self.tokenizer.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False):
            flat.append(np.array(found.ids, np.uint32))
            lengths.append(np.diff(np.flatnonzero(self.closes[flat[-1]]), prepend=-1))
        for found in self.tokenizer.encode_batch_fast(other, add_special_tokens=False):
            flat.append(np.array(found.ids, np.uint32))
            lengths.append(np.array([len(found.ids)]))
        self.words = pa.concat_arrays([self.words, pa.array(plain + other, pa.string())])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(lengths))])
        self.ids = np.concatenate([self.ids, *flat])

    def _known(self, words: pa.Array, plain: np.ndarray) -> np.ndarray:
        """Each word's place in the store, after adding the new ones."""
        if len(self.words) > WORDS_KEPT:
            self._clear()
        at = pc.index_in(words, value_set=self.words)
        if at.null_count:
            new = pc.is_null(at)
            self._encode_new(
                pc.unique(words.filter(pc.and_(new, pa.array(plain)))).to_pylist(),
                pc.unique(words.filter(pc.and_(new, pa.array(~plain)))).to_pylist(),
            )
            at = pc.index_in(words, value_set=self.words)
        return at.to_numpy().astype(np.int64)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, then END_ID. Null counts as empty."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        raw = coded.dictionary
        plain = pc.match_substring_regex(raw, self.PLAIN).to_numpy(zero_copy_only=False)
        bare = pc.if_else(pa.array(plain), pc.utf8_lower(pc.utf8_rtrim(raw, ",.")), raw)
        at = self._known(bare, plain)
        lengths = self.ends[at + 1] - self.ends[at]
        starts = self.ends[at]
        marked = np.zeros(len(raw), np.int64)
        for code, mark in enumerate(self.marks, 1):
            marked[plain & pc.ends_with(raw, mark).to_numpy(zero_copy_only=False)] = code
        # A word's ids and those of its mark lie side by side in the batch's own store.
        total = lengths + np.array([0, *map(len, self.marks.values())])[marked]
        ends = np.cumsum(total)
        store = _ragged(self.ids, starts, lengths, ends - total, int(total.sum()))
        for code, mark_ids in enumerate(self.marks.values(), 1):
            for back, one in enumerate(reversed(mark_ids), 1):
                store[ends[marked == code] - back] = one
        words = coded.indices.to_numpy()
        flat_lengths = total[words]
        flat_ends = np.concatenate([[0], np.cumsum(flat_lengths)])
        flat = _ragged(store, (ends - total)[words], flat_lengths, flat_ends[:-1], int(flat_ends[-1]))
        cuts = flat_ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        end = np.array([END_ID], np.uint32)
        return [np.concatenate([flat[a:b], end]) for a, b in zip(cuts[:-1], cuts[1:])]


def _ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, to: np.ndarray, size: int) -> np.ndarray:
    """Copies the stretches values[starts : starts + lengths] to the places ``to`` of a new array."""
    out = np.zeros(size, values.dtype)
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    taken = values[shift + np.arange(len(shift))]
    if len(taken) == size:
        return taken
    out[np.repeat(to - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(shift))] = taken
    return out


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for a Python worker, so that later tasks know the words of earlier ones.

    It keeps to the task's own core: by default the tokenizer starts a thread for each core of the machine, and each
    thread holds on to memory of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json)


@dataclass
class Example:
    """An example or what is left of it; ids from ``loss_from`` on bear loss."""

    doc_id: int | None
    ids: np.ndarray
    loss_from: int = 0
    start: int = 0

    @property
    def left(self) -> int:
        return len(self.ids) - self.start

    def loss(self, length: int) -> int:
        """Loss-bearing tokens among the next ``length``."""
        return min(length, max(0, self.start + length - self.loss_from))


class Packer:
    """Places examples into sequences and hands out the pieces of each closed one."""

    def __init__(self, limits: Limits, first_sequence: int, emit: Callable[..., None]):
        self.limits = limits
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.float64)
        self.next_sequence = first_sequence
        self.emit = emit
        self.pool: list[Example] = []

    def _cut(self, example: Example, tokens: int, loss_tokens: int) -> int:
        """The longest next piece of the example within both limits."""
        free = max(0, example.loss_from - example.start)
        return min(tokens, example.left, free + loss_tokens)

    def _place(self, example: Example, length: int, offset: int) -> None:
        self.emit(example, length, self.next_sequence, offset)
        example.start += length

    def add(self, example: Example) -> None:
        """Stretches that fill a whole sequence leave at once; the rest waits in the pool."""
        while example.left >= self.limits.tokens:
            length = self._cut(example, self.limits.tokens, self.limits.loss_tokens)
            if length < self.limits.tokens:
                break
            self._place(example, length, 0)
            self.next_sequence += 1
        if example.left:
            self.pool.append(example)

    def pack(self, keep: int) -> None:
        """Closes sequences until at most ``keep`` examples or less than one sequence is left."""
        pool = self.pool
        demand = np.array([[e.left, 1, e.loss(e.left)] for e in pool], np.float64).reshape(-1, 3)
        waiting = np.ones(len(pool), bool)
        n_waiting, tokens_waiting = len(pool), demand[:, 0].sum()
        while n_waiting > keep and tokens_waiting >= self.limits.tokens:
            room, offset = self.capacity.copy(), 0
            while room[0] > 0 and room[1] > 0 and n_waiting:
                fits = waiting & (demand[:, 0] <= room[0]) & (demand[:, 2] <= room[2])
                if room[1] == 1:  # the last segment has to fill the sequence
                    fits &= demand[:, 0] == room[0]
                if fits.any():
                    score = demand @ (room / self.capacity**2)
                    at = int(np.argmax(np.where(fits, score, -1.0)))
                    length = pool[at].left
                else:
                    at = int(np.argmax(np.where(waiting, demand[:, 0], -1.0)))
                    length = self._cut(pool[at], int(room[0]), int(room[2]))
                    if not length:
                        break
                room -= (length, 1, pool[at].loss(length))
                self._place(pool[at], length, offset)
                offset += length
                tokens_waiting -= length
                demand[at] = pool[at].left, 1, pool[at].loss(pool[at].left)
                if not pool[at].left:
                    waiting[at] = False
                    n_waiting -= 1
            self.next_sequence += 1
        self.pool = [e for e, w in zip(pool, waiting) if w]

    def close(self) -> None:
        """Packs everything; the end is cut at powers of two."""
        self.pack(0)
        while self.pool:
            left = sum(e.left for e in self.pool)
            size = min(1 << (left.bit_length() - 1), 1 << (self.limits.tokens.bit_length() - 1))
            offset = segments = loss = 0
            while offset < size and segments < self.limits.segments and self.pool:
                example = self.pool[-1]
                length = self._cut(example, size - offset, self.limits.loss_tokens - loss)
                if not length:
                    break
                loss += example.loss(length)
                self._place(example, length, offset)
                offset, segments = offset + length, segments + 1
                if not example.left:
                    self.pool.pop()
            self.next_sequence += 1


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text; by default the word vocabulary in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    limits: Limits = Limits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
) -> DataFrame:
    """Tokenises every text and packs all of its ids into sequences.

    A document's ids are those of its text, then END_ID. With ``prompt_column`` (instruction
    data) the prompt's ids come first and bear no loss. Returns one row per piece: where it
    starts among its document's ids, its length, its ids as little-endian 32-bit integers,
    the document's number of ids, its sequence and its offset there, and its loss-bearing
    tokens. Pieces of a sequence lie side by side from offset 0.

    Null and empty texts have END_ID alone. Rows with null or repeated ids are packed like
    any other row. Other columns are ignored. An empty table gives no rows.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    columns = [F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")]
    if prompt_column:
        columns.append(F.col(prompt_column).alias("prompt"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shipped.value)
        rows: list[tuple] = []

        def emit(example: Example, length: int, sequence: int, offset: int) -> None:
            ids = example.ids[example.start : example.start + length].astype("<u4", copy=False).tobytes()
            loss = example.loss(length)
            rows.append((example.doc_id, example.start, length, ids, len(example.ids), sequence, offset, loss))

        def flush() -> pa.RecordBatch:
            types = [pa.binary() if i == 3 else pa.int64() for i in range(8)]
            names = [x.split()[0] for x in PIECES.split(", ")]
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            rows.clear()
            return out

        packer = Packer(limits, TaskContext.get().partitionId() << 40, emit)
        for part in by_size(batches, 1, BATCH_BYTES):
            encoded, loss_from = encode(part.column(1)), [0] * part.num_rows
            if prompt_column:
                prompts = [x[:-1] for x in encode(part.column(2))]
                encoded, loss_from = [np.concatenate(x) for x in zip(prompts, encoded)], list(map(len, prompts))
            for doc_id, ids, at in zip(part.column(0).to_pylist(), encoded, loss_from):
                packer.add(Example(doc_id, ids, at))
                if len(packer.pool) >= POOL:
                    packer.pack(POOL // 4)
            if rows:
                yield flush()
        packer.close()
        if rows:
            yield flush()

    return docs.select(*columns).mapInArrow(run, PIECES)
