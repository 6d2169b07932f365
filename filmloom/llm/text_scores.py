"""Text likelihood scores under language models trained on the corpus itself.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with one end token. Both
models are built from counts over all training documents and stored as DataFrames.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from filmloom.llm import arrays
from filmloom.llm.context_tree import compute_ngram_probabilities
from filmloom.llm.key_sums import count_keys, sum_over_keys
from filmloom.storage.scratch import materialize

# Safe sentinels: words never contain a space, and UTF-8 text never contains byte 255.
END_WORD = " "
END_BYTE = 255

# Longer words are keyed by their digest to bound the key size.
_MAX_WORD_BYTES = 64


def score_texts(
    documents: DataFrame,
    is_training: Column,
    depth: int = 4,
    max_sent_keys: int = 2**19,
) -> DataFrame:
    """Score all documents with models trained on the rows where ``is_training`` is true.

    ``score`` is the log10 probability of the space-joined words plus the end marker, under
    context-tree weighting with up to ``depth`` bytes of context; ``bits_per_byte`` expresses it as
    a code length. ``base_score`` is the baseline from a word-unigram model with add-0.5 smoothing.
    ``n_known`` counts how many of a text's ``n_tokens`` occur among the ``train_tokens``.

    A null or empty text consists of the end token only. Without training documents, every bit has
    probability 0.5. Rows with a duplicate ``doc_id`` all count in training and are averaged into
    one output row. ``max_sent_keys`` limits how much of each model is broadcast to all tasks and
    does not affect the result.
    """
    texts = documents.select(
        col("doc_id").cast("long"),
        arrays.text_or_empty().alias("text"),
        is_training.eqNullSafe(True).alias("is_training"),
    )
    unigram_scores = _compute_unigram_scores(texts, max_sent_keys)
    context_tree_scores = _compute_context_tree_scores(
        texts, depth, max_sent_keys
    ).withColumnRenamed("doc_id", "id")
    return unigram_scores.join(
        context_tree_scores, col("doc_id").eqNullSafe(col("id"))
    ).drop("id")


def _compute_context_tree_scores(
    texts: DataFrame, depth: int, max_broadcast_keys: int
) -> DataFrame:
    extract_ngrams = partial(_iter_byte_ngrams, order=depth + 1)
    counts = materialize(count_keys(texts, extract_ngrams, "long"), free_shuffles=True)
    model = materialize(compute_ngram_probabilities(counts, depth), free_shuffles=True)
    return sum_over_keys(
        texts, extract_ngrams, model, ["log10_p"], max_broadcast_keys
    ).selectExpr(
        "doc_id", "log10_p AS score", f"-log10_p * {log2(10)}D / keys AS bits_per_byte"
    )


def _compute_unigram_scores(texts: DataFrame, max_broadcast_keys: int) -> DataFrame:
    counts = materialize(count_keys(texts, _iter_tokens, "string"), free_shuffles=True)
    num_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(trained), 0)", "count_if(trained > 0)"
    ).first()
    model = counts.selectExpr(
        "*",
        f"log10((trained + 0.5D) / ({num_tokens} + 0.5D * {vocab_size + 1})) AS log10_p",
        "double(trained > 0) AS known",
    )
    return sum_over_keys(
        texts, _iter_tokens, model, ["log10_p", "known"], max_broadcast_keys
    ).selectExpr(
        "doc_id",
        "keys AS n_tokens",
        "bigint(known) AS n_known",
        f"{num_tokens}L AS train_tokens",
        "log10_p AS base_score",
    )


def _iter_tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    text_indices, words = arrays.split_words(pc.ascii_lower(texts))
    is_long = pc.greater(pc.binary_length(words), _MAX_WORD_BYTES)
    if long_words := words.filter(is_long).to_pylist():
        digests = [
            f" {hashlib.sha256(word.encode()).hexdigest()}" for word in long_words
        ]
        words = pc.replace_with_mask(words, is_long, pa.array(digests))
    yield text_indices, words
    yield np.arange(len(texts)), pa.repeat(END_WORD, len(texts))


def _iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    data, offsets = arrays.flatten_bytes(pc.binary_join(words, " "))
    return arrays.iter_ngram_keys(
        np.insert(data, offsets[1:], END_BYTE), np.diff(offsets) + 1, order, 8
    )
