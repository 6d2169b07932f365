"""Helpers for processing text batches within a task, as flat arrays in bounded-size slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Maximum bytes of text a task processes at once. A longer text gets a slice of its own.
SLICE_BYTES = 2**20


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``kernel`` to slices of a text column, as an Arrow UDF returning ``return_type``."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                yield kernel(texts[row_slice])

    # Nondeterministic, so the optimizer does not duplicate the UDF into every filter on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(
        text_or_empty(text)
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array with one field per keyword argument."""
    return pa.record_batch(fields).to_struct_array()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of non-null texts within ``SLICE_BYTES``, releasing unused memory after each."""
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy() + 1, SLICE_BYTES):
        yield row_slice
        pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in the flattened array, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each position in the flattened array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, as_text: bool = True
) -> pa.Array:
    """Build a string or binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.string() if as_text else pa.binary(), len(offsets) - 1, buffers
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of the texts and the length of each text."""
    utf32_bytes = str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), pc.utf8_length(texts).to_numpy()


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace and return each word's text index along with the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return sizes_to_parent_indices(pc.list_value_length(word_lists).to_numpy())[
        is_word
    ], words.filter(is_word)


def iter_ngram_keys(
    symbols: np.ndarray, sizes: np.ndarray, order: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per block, each symbol's text index and the key of the n-gram ending at that symbol.

    Each n-gram is packed into one integer with ``bits`` bits per symbol and the last symbol in the
    lowest bits. Positions before the start of a text are padded with the all-ones symbol.
    """
    offsets = sizes_to_offsets(sizes)
    for block_start in range(0, len(symbols), SLICE_BYTES):
        overlap = min(block_start, order - 1)
        block = symbols[block_start - overlap : block_start + SLICE_BYTES]
        keys = np.zeros(len(block), np.int64)
        for lag in reversed(range(min(order, len(block)))):
            keys <<= bits
            keys[lag:] |= block[: len(block) - lag]
        keys = keys[overlap:]
        for position in range(order - 1):
            pad_indices = offsets[:-1][sizes > position] + position - block_start
            padding = (1 << bits * order) - (1 << bits * (position + 1))
            keys[pad_indices[(pad_indices >= 0) & (pad_indices < len(keys))]] |= padding
        yield sizes_to_parent_indices(
            np.diff(np.clip(offsets - block_start, 0, len(keys)))
        ), keys
