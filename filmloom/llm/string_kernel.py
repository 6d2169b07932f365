"""Gap-weighted subsequence kernel on words, and its Nyström approximation.

Word similarity is based on shared subsequences, each down-weighted for every character it skips
(Lodhi et al., "Text Classification Using String Kernels", 2002). The kernel of two sentences is
the sum of the kernel over their word pairs.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmloom.llm import arrays

SUBSEQUENCE_LENGTH = 4
MAX_SKIPPED = 2
DECAY = 0.8

# The word index, subsequence and skip count are packed into one integer, so one sort groups them.
_CHARACTER_BITS = 11
_SKIP_BITS = 2
_BLOCK_CHARACTERS = 2**15
_OFFSET_PATTERNS = [
    (0, *offsets)
    for offsets in combinations(
        range(1, SUBSEQUENCE_LENGTH + MAX_SKIPPED), SUBSEQUENCE_LENGTH - 1
    )
]


def iter_subsequences(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of words as sparse unit vectors: (word indices, subsequence keys, weights).

    The start and end boundaries of a word count as characters.
    """
    feature_bits = SUBSEQUENCE_LENGTH * _CHARACTER_BITS
    for block in arrays.slice_by_size(
        pc.utf8_length(words).to_numpy() + 2, _BLOCK_CHARACTERS
    ):
        code_points, sizes = arrays.to_code_points(
            pc.binary_join_element_wise("", words[block], "", " ")
        )
        symbols = code_points.astype(np.int64) % (2**_CHARACTER_BITS - 1)
        parent_indices = arrays.sizes_to_parent_indices(sizes)
        remaining_chars = np.cumsum(sizes)[parent_indices] - np.arange(
            len(parent_indices)
        )
        key_chunks = []
        for pattern in _OFFSET_PATTERNS:
            starts = np.flatnonzero(remaining_chars > pattern[-1])
            keys = parent_indices[starts]
            for offset in pattern:
                keys <<= _CHARACTER_BITS
                keys |= symbols[offset:][starts]
            key_chunks.append(keys << _SKIP_BITS | pattern[-1] + 1 - SUBSEQUENCE_LENGTH)
        keys = np.sort(np.concatenate(key_chunks))
        decays = (DECAY ** np.arange(2**_SKIP_BITS))[keys & 2**_SKIP_BITS - 1]
        keys >>= _SKIP_BITS
        run_starts = arrays.find_run_starts(keys)
        keys = keys[run_starts]
        weights = np.add.reduceat(decays, run_starts)
        word_indices = keys >> feature_bits
        weights /= np.sqrt(np.bincount(word_indices, weights**2))[word_indices]
        yield word_indices + block.start, keys & 2**feature_bits - 1, weights


class LandmarkFeatureMap:
    """Feature map whose inner products equal the kernel within the span of the landmark words."""

    def __init__(self, words: pa.Array):
        empty_block = (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        word_indices, features, weights = map(
            np.concatenate, zip(empty_block, *iter_subsequences(words))
        )
        feature_order = np.argsort(features, kind="stable")
        self._numbers = word_indices[feature_order]
        self._weights = weights[feature_order]
        self._features, self._holders = np.unique(features, return_counts=True)
        self._count = len(words)
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(words, np.arange(len(words)), len(words))
        )
        self._whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )

    def kernel(
        self, words: pa.Array, sentence_indices: np.ndarray, num_sentences: int
    ) -> np.ndarray:
        """Return the kernel matrix between sentences (rows) and landmarks (columns)."""
        flat_kernel = np.zeros(num_sentences * self._count)
        feature_offsets = arrays.sizes_to_offsets(self._holders)
        for word_indices, feature_indices, weights in _iter_known_subsequences(
            words, self._features
        ):
            match_counts = self._holders[feature_indices]
            match_indices = arrays.spans(feature_offsets[feature_indices], match_counts)
            flat_indices = np.repeat(
                sentence_indices[word_indices] * self._count, match_counts
            )
            flat_indices += self._numbers[match_indices]
            np.add.at(
                flat_kernel,
                flat_indices,
                np.repeat(weights, match_counts) * self._weights[match_indices],
            )
        return flat_kernel.reshape(num_sentences, self._count)

    def embed(
        self, words: pa.Array, sentence_indices: np.ndarray, num_sentences: int
    ) -> np.ndarray:
        """Return the Nyström features of each sentence."""
        return self.kernel(words, sentence_indices, num_sentences) @ self._whitening

    def scorer(self, coefficients: np.ndarray) -> "WordScorer":
        """Build a word scorer for ``features @ coefficients`` without materializing features."""
        contributions = (self._whitening @ coefficients)[self._numbers] * self._weights
        return WordScorer(
            self._features,
            np.bincount(arrays.sizes_to_parent_indices(self._holders), contributions),
        )


class WordScorer:
    """Linear scoring function on words, defined by sorted subsequence keys and their weights."""

    def __init__(self, features: np.ndarray, weights: np.ndarray):
        self._features, self._weights = features, weights

    def __call__(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros(len(words))
        for word_indices, feature_indices, weights in _iter_known_subsequences(
            words, self._features
        ):
            np.add.at(scores, word_indices, weights * self._weights[feature_indices])
        return scores


def _iter_known_subsequences(
    words: pa.Array, known_features: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Filter ``iter_subsequences`` to ``known_features``, mapping each key to its index there."""
    for word_indices, features, weights in iter_subsequences(words):
        feature_indices = (
            pc.index_in(features, pa.array(known_features)).fill_null(-1).to_numpy()
        )
        matches = np.flatnonzero(feature_indices >= 0)
        yield word_indices[matches], feature_indices[matches], weights[matches]
