"""Helpers for applying vectorized functions to text columns in size-bounded batches on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedtally.llm.expressions import null_to_empty

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 64


def map_text_batches(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int,
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF. It must return one value per text.

    Texts are never split, so a slice may exceed ``slice_bytes`` by at most its last text. Nulls are passed as empty
    strings, and invalid UTF-8 bytes as replacement characters.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy() + ROW_BYTES, slice_bytes
            ):
                yield func(texts[row_slice].cast(pa.string()))
                # Workers are reused across tasks and would otherwise retain their peak memory allocation.
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)(
        F.make_valid_utf8(null_to_empty(text))
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices, each exceeding ``limit`` by at most the size of its last item."""
    return [
        slice(start, end)
        for start, end in pairwise(
            find_run_boundaries(lengths_to_offsets(sizes)[:-1] // limit).tolist()
        )
    ]


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and the offsets of the texts within it."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run in a flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each item of a flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def lengths_to_local_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each item of a flattened array within its own run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
