"""BPE encoding and decoding as column expressions, matching the ``tokenizers`` library's output.

Token ids are packed as little-endian unsigned 32-bit integers, the format that training jobs
memory-map. Rows are processed independently, so no shuffle is needed.
"""

from array import array
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from filmloom.llm import arrays
from filmloom.llm.transducers import TextDecoder, WordEncoder
from filmloom.llm.vocabulary import Vocabulary

ID_BYTES = 4

# Each task caches the token ids of up to this many short words and text chunks.
_CACHE_ENTRIES = 2**18
_MAX_CACHED_LENGTH = 32
_DECODE_BATCH_SIZE = 2**16

# ASCII whitespace, and the UTF-8 lead bytes of all other characters that may count as whitespace.
_ASCII_WHITESPACE = b"\t\n\v\f\r "
_WHITESPACE_LEAD_BYTES = _ASCII_WHITESPACE + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"


class BytePairCodec:
    """BPE encoder and decoder for a tokenizer file, which is read only on the driver."""

    def __init__(self, path: str):
        self._vocabulary = Vocabulary.load(path)
        self._words = WordEncoder(self._vocabulary)
        self._texts = pa.array(self._vocabulary.texts, pa.large_binary())
        self._names = pa.array(
            [b" " + name for name in self._vocabulary.names], pa.large_binary()
        )
        self._cache: dict[str | bytes, bytes] = {}

    def encode(self, text: Column | str) -> Column:
        """Encode a whole text as packed ids (empty for null), without adding special tokens."""
        return arrays.apply_text_kernel(self.encode_texts, "binary", text)

    def decode(self, ids: Column | str, readable: bool = False) -> Column:
        """Decode packed ids (empty for null), skipping unknown ids and keeping special tokens.

        If the tokenizer file defines no decoder, returns token names unless ``readable`` is set.
        """
        decode = partial(self.decode_texts, readable=readable)
        return arrow_udf(lambda packed_ids: decode(packed_ids), "string")(
            coalesce(ids, lit(b""))
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of packed ``ids`` and the text ``decoded`` from them, in one pass."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            return arrays.make_struct_array(ids=ids, decoded=self.decode_texts(ids))

        return arrays.apply_text_kernel(
            encode_and_decode, "ids binary, decoded string", text
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow batch of non-null texts; see ``encode``.

        There is always a word boundary before the last character of a whitespace run. Texts are
        split there, and each distinct chunk is encoded once.
        """
        data, offsets = arrays.flatten_bytes(texts)
        space_indices = np.flatnonzero(
            np.isin(np.arange(256), list(_ASCII_WHITESPACE))[data[:-1]]
        )
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[space_indices] = ~np.isin(
            np.arange(256), list(_WHITESPACE_LEAD_BYTES)
        )[data[space_indices + 1]]
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        chunks = pc.dictionary_encode(arrays.unflatten_bytes(data, split_points))
        get_cached = self._cache.get
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        encoded_distinct = [
            get_cached(chunk) or self._encode(chunk) for chunk in distinct_chunks
        ]
        encoded_chunks = pa.array(encoded_distinct, pa.large_binary()).take(
            chunks.indices
        )
        packed_ids, chunk_offsets = arrays.flatten_bytes(encoded_chunks)
        return arrays.unflatten_bytes(
            packed_ids,
            chunk_offsets[np.searchsorted(split_points, offsets)],
            as_text=False,
        )

    def decode_texts(self, packed_ids: pa.Array, readable: bool = False) -> pa.Array:
        """Decode an Arrow batch of non-null packed ids; see ``decode``."""
        as_text = readable or self._vocabulary.has_decoder
        texts = []
        for value in packed_ids:
            ids = np.frombuffer(value.as_buffer(), "<u4")
            ids = pa.array(ids[ids < len(self._texts)])
            decoder = (
                TextDecoder(self._texts)
                if as_text
                else TextDecoder(self._names, skip=1)
            )
            starts = range(0, len(ids), _DECODE_BATCH_SIZE)
            parts = [
                decoder.feed(ids.slice(start, _DECODE_BATCH_SIZE)) for start in starts
            ]
            texts.append("".join(parts) + decoder.finish())
        return pa.array(texts, pa.string())

    def _encode(self, chunk: str) -> bytes:
        get_cached = self._cache.get
        words = self._vocabulary.words(chunk)
        return self._remember(
            chunk, b"".join([get_cached(word) or self._pack(word) for word in words])
        )

    def _pack(self, word: bytes | int) -> bytes:
        if isinstance(word, int):
            return word.to_bytes(ID_BYTES, "little")
        return self._remember(word, array("I", self._words.encode(word)).tobytes())

    def _remember(self, text: str | bytes, packed_ids: bytes) -> bytes:
        if len(text) <= _MAX_CACHED_LENGTH and len(self._cache) < _CACHE_ENTRIES:
            self._cache[text] = packed_ids
        return packed_ids
