"""Cutting Arrow batches to a bounded amount of text, and words as Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_size(batches: Iterator[pa.RecordBatch], column: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Cuts batches where the texts of a column reach ``limit`` bytes; a longer text stands alone.

    At the end, memory that Arrow no longer uses goes back to the system: a Python worker outlives its task, and
    would hold it while later stages run.
    """
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(at, end - at)
            at = end
    pa.default_memory_pool().release_unused()


def byte_words(texts: pa.Array, table: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Words after each byte is replaced by ``table``, where a space parts words.

    Returns all words in order and, for n texts, the n + 1 places where each text's words
    begin and end. A null text has none.
    """
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    # A space before each text keeps words of neighbours apart; starts are then rises from space.
    clean = np.full(len(raw) + len(texts) + 1, 32, np.uint8)
    where = np.arange(len(raw)) + np.repeat(np.arange(1, len(texts) + 1), np.diff(offsets))
    clean[where] = table[raw]
    inside = clean != 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    letters = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(np.diff(np.append(np.cumsum(inside)[starts] - 1, inside.sum())), out=letters[1:])
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(letters), pa.py_buffer(clean[inside]))
    text_starts = offsets - offsets[0] + np.arange(len(texts) + 1)
    return words, np.searchsorted(starts, text_starts)
