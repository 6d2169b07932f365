"""Units for measuring repeated substrings: bytes or words.

A unit defines how the ``bytes`` column is split into symbols, both in SQL and inside a task. In a
task, an instance holds a concatenated batch of texts, with their symbol offsets in ``offsets``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, ltrim, regexp_replace

from filmloom.llm import arrays

_BYTE_HASHES = np.random.default_rng(0).integers(2**64, size=256, dtype=np.uint64)


class ByteUnit:
    """Treats each byte of the UTF-8 text as a symbol."""

    SIZE = "length(bytes)"
    SYMBOLS = "bytes"

    @staticmethod
    def encoded() -> Column:
        """Return the expression that derives the ``bytes`` column from ``text``."""
        return coalesce("text", lit("")).cast("binary")

    @staticmethod
    def part(symbols: str, start: str, size: str | int) -> str:
        """Return SQL that extracts the bytes of ``size`` symbols from zero-based ``start``."""
        return f"substring({symbols}, {start} + 1, {size})"

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = arrays.flatten_bytes(texts)

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the bytes of the symbols in ``[start, stop)``."""
        return self.data[start:stop]

    def hashes(self, start: int, stop: int) -> np.ndarray:
        """Return a hash for each symbol in ``[start, stop)``, consistent across batches."""
        return self.between(start, stop)

    def codes(self) -> np.ndarray:
        """Encode symbols as positive integers, unique per distinct symbol within this batch."""
        return self.data.astype(np.int16) + 1


class WordUnit:
    """Like ``ByteUnit``, but for words split on ASCII whitespace, each terminated by one space."""

    SIZE = "length(bytes) - octet_length(replace(string(bytes), ' '))"
    SYMBOLS = "split(string(bytes), ' ')"

    @staticmethod
    def encoded() -> Column:
        terminated_text = concat(arrays.text_or_empty(), lit(" "))
        return ltrim(regexp_replace(terminated_text, r"[\x20\x09-\x0D]+", " ")).cast(
            "binary"
        )

    @staticmethod
    def part(symbols: str, start: str, size: str | int) -> str:
        return f"binary(array_join(slice({symbols}, {start} + 1, {size}), ' ') || ' ')"

    def __init__(self, texts: pa.Array):
        self.data, byte_offsets = arrays.flatten_bytes(texts)
        self.bounds = np.append(0, np.flatnonzero(self.data == ord(" ")) + 1)
        self.offsets = np.searchsorted(self.bounds, byte_offsets)

    def between(self, start: int, stop: int) -> np.ndarray:
        return self.data[self.bounds[start] : self.bounds[stop]]

    def hashes(self, start: int, stop: int) -> np.ndarray:
        word_starts = self.bounds[start:stop] - self.bounds[start]
        return np.add.reduceat(_BYTE_HASHES[self.between(start, stop)], word_starts)

    def codes(self) -> np.ndarray:
        words = arrays.unflatten_bytes(self.data, self.bounds, as_text=False)
        return words.dictionary_encode().indices.to_numpy() + 1


Unit = type[ByteUnit] | type[WordUnit]
