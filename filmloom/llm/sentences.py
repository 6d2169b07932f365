"""Split texts into sentences of normalized words, reversing common word obfuscations."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmloom.llm import arrays

# Sentences and words that exceed these limits are split, not truncated.
MAX_SENTENCE_WORDS = 16
MAX_WORD_CHARACTERS = 64


class Sentences(NamedTuple):
    """Dictionary-encoded sentences: the ``words`` vocabulary and each token's index into it."""

    words: pa.Array
    word_at: np.ndarray
    # Sentence start offsets plus the final end offset, and each sentence's source text index.
    offsets: np.ndarray
    owners: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences of lowercase alphanumeric words, joining ``s p a c e d`` words.

    Words are deduplicated within each sentence so that repetition does not increase their weight.
    """
    text_indices, tokens = arrays.split_words(texts)
    if (pc.max(pc.binary_length(tokens)).as_py() or 0) > MAX_WORD_CHARACTERS:
        long_word_regex = rf"([^\t-\r ]{{{MAX_WORD_CHARACTERS}}})"
        text_indices, tokens = arrays.split_words(
            pc.replace_substring_regex(texts, long_word_regex, r"\1 ")
        )
    text_indices, tokens = _join_spaced_letters(text_indices, tokens)

    encoded_tokens = pc.dictionary_encode(tokens)
    lowercased = pc.utf8_lower(encoded_tokens.dictionary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    non_alnum_tokens = lowercased.filter(has_non_alnum)
    stripped = pc.replace_substring_regex(non_alnum_tokens, r"[^\pL\pN\pM]+", "")
    normalized = pc.dictionary_encode(
        pc.replace_with_mask(lowercased, has_non_alnum, stripped)
    )
    is_sentence_end = pc.replace_with_mask(
        has_non_alnum,
        has_non_alnum,
        pc.match_substring_regex(non_alnum_tokens, r"[.!?]$"),
    )

    token_ids = encoded_tokens.indices.to_numpy()
    is_sentence_start = np.ones(len(token_ids), bool)
    is_sentence_start[1:] = is_sentence_end.to_numpy(zero_copy_only=False)[
        token_ids[:-1]
    ] | (np.diff(text_indices) > 0)
    lengths = np.diff(np.flatnonzero(is_sentence_start), append=len(token_ids))
    sentence_ids = np.cumsum(
        arrays.spans(np.zeros_like(lengths), lengths) % MAX_SENTENCE_WORDS == 0
    )
    word_ids = normalized.indices.to_numpy()[token_ids]
    unique_indices = np.sort(
        np.unique(sentence_ids << 32 | word_ids, return_index=True)[1]
    )
    starts = arrays.find_run_starts(sentence_ids[unique_indices])
    offsets = np.append(starts, len(unique_indices))
    return Sentences(
        normalized.dictionary,
        word_ids[unique_indices],
        offsets,
        text_indices[unique_indices[starts]],
    )


def _join_spaced_letters(
    text_indices: np.ndarray, tokens: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Merge each run of three or more single-character tokens into one token."""
    is_single_char = pc.utf8_length(tokens).to_numpy() == 1
    continues_run = np.zeros(len(tokens) + 2, bool)
    continues_run[2:-1] = (
        is_single_char[1:] & is_single_char[:-1] & (np.diff(text_indices) == 0)
    )
    is_token_start = ~(continues_run[1:-1] & (continues_run[:-2] | continues_run[2:]))
    data, offsets = arrays.flatten_bytes(tokens)
    return text_indices[is_token_start], arrays.unflatten_bytes(
        data, offsets[np.append(is_token_start, True)]
    )
