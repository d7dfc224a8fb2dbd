"""Aligns the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes, at different places. All tokens of both are sorted by where
they start, and the furthest end so far is kept along the way: where a token starts at or after
it, no token reaches across and a new group begins. Inside a group, every token of one side is
linked with every token of the other.

How many documents of the corpus link a pair of ids says how well the two belong together. What a
text links is kept in blocks of many documents with a vocabulary of pairs for each block, so what is counted and
joined over the cluster is one row for each pair of a block and not one for each token.
"""

from __future__ import annotations

import json
import os
import re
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
from viewscope.llm.written import written

#: Bytes of text in one block.
BLOCK_BYTES = 1 << 20
#: Links of one group from which on repeated ids are counted first and paired after.
LARGE_GROUP = 64

#: How byte-level vocabularies of this kind part a text before they merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_DOCUMENTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_BLOCKS = f"block long, docs array<struct<{_DOCUMENTS}>>, n_pairs array<int>, codes binary, times binary, pairs array<long>, n_docs array<int>"
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


@dataclass(frozen=True)
class TokenizerFiles:
    """The contents of a byte-level BPE file (A) and of a sentencepiece model (B)."""

    byte_level_json: str
    piece_model: bytes

    @classmethod
    def read(cls, folder: str | None = None) -> TokenizerFiles:
        """From a folder, by default the one that the environment variable TOKENIZER_DIR names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
            return cls(a.read(), b.read())


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Side:
    """One tokenizer's ids of many texts, and the bytes that each id stands for."""

    def __init__(self, tokens: list[bytes], encode):
        self.encode = encode
        self.tokens = pa.array(tokens, pa.binary())
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.names = pa.array([str(i) for i in range(len(tokens))], pa.string())


@lru_cache(maxsize=1)
def _sides(files: TokenizerFiles) -> tuple[Side, Side]:
    import sentencepiece
    import tiktoken

    letters = _byte_letters()
    vocabulary = json.loads(files.byte_level_json)["model"]["vocab"]
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if all(c in letters for c in token)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    # This library merges by rank as the file's own does, in a quarter of the time.
    byte_level = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = sentencepiece.SentencePieceProcessor(model_proto=files.piece_model)
    names = [pieces.id_to_piece(i) for i in range(pieces.vocab_size())]
    by_byte = re.compile("<0x([0-9A-F]{2})>")
    spelled = [bytes.fromhex(m[1]) if (m := by_byte.fullmatch(name)) else name.replace("▁", " ").encode() for name in names]
    return (
        Side(tokens, lambda texts: [byte_level.encode_ordinary(" " + t) for t in texts]),
        Side(spelled, lambda texts: pieces.encode(texts, num_threads=1)),
    )


def encode_both(texts: list[str | None], files: TokenizerFiles) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """For either side, the ids of all texts and how many each text has: none if a side doesn't give back the text's bytes."""
    wanted = [i for i, t in enumerate(texts) if t]
    raw = [b" " + texts[i].encode() for i in wanted]
    ids, whole = [], np.ones(len(wanted), bool)
    for side in _sides(files):
        found = [np.array(x, np.int32) for x in side.encode([texts[i] for i in wanted])]
        for number, (tokens, text) in enumerate(zip(found, raw)):
            spelled = side.tokens.take(pa.array(tokens)).buffers()[2]
            size = int(side.sizes[tokens].sum())
            whole[number] &= size == len(text) and spelled.slice(0, size).equals(pa.py_buffer(text))
        ids.append(found)
    out = []
    for found in ids:
        lengths = np.zeros(len(texts), np.int32)
        lengths[wanted] = [len(x) if ok else 0 for x, ok in zip(found, whole)]
        out.append((np.concatenate([np.zeros(0, np.int32), *(x for x, ok in zip(found, whole) if ok)]), lengths))
    return tuple(out)


def coalesce(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's group, numbered from 0, for tokens of two sides that cover the same bytes."""
    ends = np.concatenate([np.cumsum(sizes_a), np.cumsum(sizes_b)])
    starts = ends - np.concatenate([sizes_a, sizes_b])
    side = np.repeat([0, 1], [len(sizes_a), len(sizes_b)])
    order = np.lexsort((side, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.append(0, np.cumsum(starts[order][1:] >= reach[:-1]))[: len(order)]
    return group[: len(sizes_a)], group[len(sizes_a) :]


def _tally(group: np.ndarray, ids: np.ndarray, large: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups, ids and how often each occurs; ids that repeat inside a large group are one entry."""
    inside = large[group]
    if not inside.any():
        return group, ids, np.ones(len(ids), np.int64)
    keys, times = np.unique(group[inside] << 32 | ids[inside], return_counts=True)
    groups = np.concatenate([group[~inside], keys >> 32])
    order = np.argsort(groups, kind="stable")
    return groups[order], np.concatenate([ids[~inside], keys & 0xFFFFFFFF])[order], np.concatenate([np.ones((~inside).sum(), np.int64), times])[order]


@dataclass
class Alignment:
    """The groups and links of a block of documents."""

    group_a: np.ndarray
    group_b: np.ndarray
    doc_of_group: np.ndarray
    links: np.ndarray  # of each group
    pair: np.ndarray  # id of A << 32 | id of B
    pair_doc: np.ndarray
    times: np.ndarray  # links of the pair in one group


def align(a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray, files: TokenizerFiles) -> Alignment:
    side_a, side_b = _sides(files)
    group_a, group_b = coalesce(side_a.sizes[a], side_b.sizes[b])
    n_groups = int(group_a[-1]) + 1 if len(a) else 0
    doc_of_group = np.zeros(n_groups, np.int64)
    doc_of_group[group_a] = np.repeat(np.arange(len(n_a)), n_a)
    links = np.bincount(group_a, minlength=n_groups) * np.bincount(group_b, minlength=n_groups)
    large = links > LARGE_GROUP
    one_group, one, one_times = _tally(group_a, a.astype(np.int64), large)
    other_group, other, other_times = _tally(group_b, b.astype(np.int64), large)
    partners = np.bincount(other_group, minlength=n_groups)
    first = np.cumsum(partners) - partners
    count = partners[one_group]
    at = np.arange(count.sum()) + np.repeat(first[one_group] - (np.cumsum(count) - count), count)
    pair = np.repeat(one, count) << 32 | other[at]
    return Alignment(group_a, group_b, doc_of_group, links, pair, np.repeat(doc_of_group[one_group], count), np.repeat(one_times, count) * other_times[at])


def spell_groups(a: np.ndarray, n_a: np.ndarray, b: np.ndarray, found: Alignment, files: TokenizerFiles) -> pa.Array:
    """Each document's groups as text: ``a1,a2|b1;a3|b2,b3`` with the ids of both sides in order."""
    side_a, side_b = _sides(files)
    group = np.concatenate([found.group_a, found.group_b])
    side = np.repeat(np.array([0, 1], np.int8), [len(a), len(b)])
    order = np.argsort(group * 2 + side, kind="stable")
    names = pa.concat_arrays([side_a.names.take(pa.array(a)), side_b.names.take(pa.array(b))]).take(pa.array(order))
    group, side = group[order], side[order]
    doc = found.doc_of_group[group] if len(group) else group
    # What follows a token: nothing at a document's end, else a mark by what comes next.
    follows = np.where(side[:-1] != side[1:], 1, 0)
    follows[group[:-1] != group[1:]] = 2
    follows[doc[:-1] != doc[1:]] = 3
    marks = pa.array([",", "|", ";", ""]).take(pa.array(np.append(follows, 3)[: len(group)]))
    joined = pc.binary_join_element_wise(names, marks, "")
    ends = np.searchsorted(doc, np.arange(len(n_a) + 1))
    offsets = np.frombuffer(joined.buffers()[1], np.int32)[: len(joined) + 1] if len(joined) else np.zeros(1, np.int32)
    return pa.StringArray.from_buffers(len(n_a), pa.py_buffer(offsets[ends].copy()), joined.buffers()[2] or pa.py_buffer(b""))


def _pack(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.astype(np.int32).tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, decompressed_size=4 * n, codec="zstd", asbytes=True), np.int32)


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Exact sums of whole numbers between the cuts."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[cuts])


def aligned_blocks(docs: DataFrame, files: TokenizerFiles, keep: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Blocks of documents: what ``align_tokens`` returns of each, and its pairs with how often they are linked.

    Pairs are places in the block's sorted vocabulary, which also says how many documents of the block have each.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in by_size(batches, 1, BLOCK_BYTES):
            (a, n_a), (b, n_b) = encode_both(batch.column(1).to_pylist(), shipped.value)
            found, n = align(a, n_a, b, n_b, shipped.value), batch.num_rows
            cuts = np.searchsorted(found.doc_of_group, np.arange(n + 1))
            counts = [n_a.astype(np.int64), n_b.astype(np.int64), np.diff(cuts), _sums(found.links, cuts)]
            rows = [batch.column(0), *map(pa.array, counts), keep(spell_groups(a, n_a, b, found, shipped.value))]
            documents = pa.StructArray.from_arrays(rows, [x.split()[0] for x in _DOCUMENTS.split(", ")])

            pairs, code = np.unique(found.pair, return_inverse=True)
            held = found.pair_doc * max(1, len(pairs)) + code
            order = np.argsort(held, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(held[order]) > 0)[: len(held)])
            times = np.add.reduceat(found.times[order], first) if len(held) else held
            held = held[order][first]
            code = held % max(1, len(pairs))
            n_pairs = np.bincount(held // max(1, len(pairs)), minlength=n).astype(np.int32)
            n_docs = np.bincount(code, minlength=len(pairs)).astype(np.int32)

            lists = [pa.ListArray.from_arrays([0, len(x)], x if isinstance(x, pa.Array) else pa.array(x)) for x in (documents, n_pairs, pairs, n_docs)]
            steps = np.diff(code, prepend=0)  # codes ascend within a document, so steps are small
            row = [pa.array([number]), *lists[:2], pa.array([_pack(steps)]), pa.array([_pack(times)]), *lists[2:]]
            yield pa.RecordBatch.from_arrays(row, ["block", "docs", "n_pairs", "codes", "times", "pairs", "n_docs"])
            number += 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _BLOCKS)


def align_tokens(docs: DataFrame, files: TokenizerFiles, keep: Callable[[pa.Array], pa.Array] = lambda groups: groups) -> DataFrame:
    """Aligns the tokens of every text and rates each link by how many documents share it.

    Returns doc_id, n_a and n_b (tokens of either side), n_groups, n_links, n_best (links to the partner
    that the token of A has in the most documents, ties included), count_sum (over all links, the documents that link the
    same ids) and groups (all ids by group, as ``a1,a2|b1;a3|b2,b3``). As groups take several times the room of
    the texts, ``keep`` can turn them into something shorter where they are made.

    Texts that are null, empty or not given back byte for byte by both sides have no tokens: zeros and an empty ``groups``. Rows with null or
    repeated ids are documents of their own. Other columns are ignored; an empty table stays empty.
    """
    blocks = written(aligned_blocks(docs, files, keep))
    entries = blocks.select("block", F.inline(F.arrays_zip("pairs", "n_docs"))).withColumnRenamed("pairs", "pair")
    counts = written(entries.groupBy("pair").agg(F.sum("n_docs").alias("n")))
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("most"))
    rated = counts.join(most, F.shiftright("pair", 32) == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    known = entries.select(F.col("block").alias("of_block"), "pair").join(rated, "pair")

    def rate(block: pa.Table, known: pa.Table) -> pa.Table:
        get = lambda name: block.column(name).combine_chunks()[0]
        n_pairs = get("n_pairs").values.to_numpy()
        cuts = np.append(0, np.cumsum(n_pairs))
        code, times = np.cumsum(_unpack(get("codes").as_py(), cuts[-1])), _unpack(get("times").as_py(), cuts[-1])
        order = np.argsort(known.column("pair").to_numpy())  # the block's vocabulary again, in its order
        count, best = known.column("n").to_numpy()[order], known.column("best").to_numpy()[order].astype(bool)
        documents = get("docs").values
        rated = {"n_best": pa.array(_sums(times * best[code], cuts)), "count_sum": pa.array(_sums(times * count[code], cuts))}
        names = [x.split()[0] for x in _ALIGNED.split(", ")]
        return pa.table([rated[c] if c in rated else documents.field(c) for c in names], names)

    return blocks.drop("pairs", "n_docs").groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(rate, _ALIGNED)
