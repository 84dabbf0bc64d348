"""Convert between Arrow batches and NumPy arrays inside tasks, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the arrays derived from a slice to fit in the CPU cache.
SLICE_BYTES = 1 << 18


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below ``limit``."""
    offsets = np.cumsum(sizes) - sizes
    boundaries = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*boundaries.tolist(), len(sizes)])
    )


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_BYTES``, replacing nulls with empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[chunk].fill_null("") for chunk in slice_by_size(sizes, SLICE_BYTES))


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a Python string, replacing nulls with empty strings."""
    return (text for chunk in iter_text_slices(texts) for text in chunk.to_pylist())


def to_list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow ``ListArray`` with one list per NumPy array."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(offsets, values)


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a 2D NumPy array with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), width)
