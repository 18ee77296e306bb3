"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text, so process texts in slices of this many bytes.
SLICE_BYTES = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to Arrow-style offsets: the start of each item, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def chunk_ranges_by_size(
    offsets: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Yield index ranges of consecutive items totaling at most `max_size`. An oversized item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield start, stop
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split an array of non-null texts into slices of about `max_bytes`, keeping each text intact."""
    for start, stop in chunk_ranges_by_size(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), max_bytes
    ):
        yield texts[start:stop]
    _release_memory()


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about `max_bytes` in the `text` column."""
    for batch in batches:
        for start, stop in chunk_ranges_by_size(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy()), max_bytes
        ):
            yield batch[start:stop]
        _release_memory()


def slice_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str, data_col: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches sorted by `key` at key boundaries, into slices with about `max_bytes` in `data_col`."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        if not rows.num_rows:
            continue
        key_offsets = np.append(
            np.flatnonzero(run_start_mask(rows[key].to_numpy())), rows.num_rows
        )
        byte_offsets = lengths_to_offsets(pc.binary_length(rows[data_col]).to_numpy())[
            key_offsets
        ]
        *complete, pending = (
            rows[key_offsets[start] : key_offsets[stop]]
            for start, stop in chunk_ranges_by_size(byte_offsets, max_bytes)
        )
        yield from complete
    if pending is not None:
        yield pending


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, along with their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.Array:
    """Group values into a list array, given each value's list index. `parent_indices` must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and their parent indices, treating null lists as empty. Inverse of `to_list_array`."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.repeat(np.arange(len(lists)), lengths)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the dictionary-encoded words with each word's source text index."""
    words, parent_indices = flatten_lists(pc.ascii_split_whitespace(texts))
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.dictionary_encode().filter(non_empty), parent_indices[non_empty]


def _release_memory() -> None:
    """Release unused Arrow memory. Python workers outlive their tasks and would otherwise retain it while idle."""
    pa.default_memory_pool().release_unused()
