"""Arrow batches of texts cut into slices of bounded size, and their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once. A longer text makes a slice of its own.
SLICE_BYTES = 2_000_000


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The batch in runs of rows, each with its texts (null read as empty)."""
    texts = pc.fill_null(batch.column(column), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words (runs without ASCII white space) in order, and each one's row."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), rows[real.to_numpy(zero_copy_only=False)]


def codes_of(values: pa.Array) -> np.ndarray:
    """Equal values get equal small numbers."""
    return values.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
