"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def rank_within_key(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position among equal keys in a sorted array."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each numeric segment into one binary value to avoid per-element overhead in Spark."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(packed: pa.Array, dtype: type) -> np.ndarray:
    """Unpack the output of :func:`to_binary` into a flat NumPy array."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def to_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_chunk_bounds(sizes: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) bounds for chunks of about ``chunk_size``, never splitting an element."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // chunk_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of whole texts so that working memory does not depend on the batch size."""
    for start, end in iter_chunk_bounds(byte_lengths(texts) + 64, CHUNK_BYTES):
        yield texts[start:end]


def release_memory() -> None:
    """Return unused memory to the OS, because Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield one table per group from a partition sorted by a non-null key.

    Unlike ``applyInArrow``, this has low per-group overhead and lets groups share task state.
    """
    group_batches, group_key = [], None
    for batch in batches:
        runs = pc.run_end_encode(batch[key])
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for run_key, (start, end) in zip(runs.values.to_pylist(), bounds):
            if group_batches and run_key != group_key:
                yield pa.Table.from_batches(group_batches)
                group_batches = []
            group_batches.append(batch[start:end])
            group_key = run_key
    if group_batches:
        yield pa.Table.from_batches(group_batches)
