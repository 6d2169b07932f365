"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

Labels apply to whole documents, which may be single sentences. Every sentence of a clean document
is clean, and a toxic document's top-scoring sentence is toxic. Training therefore alternates
between selecting each document's top-scoring sentences on the cluster and refitting the SVM on them
(Andrews, Tsochantaridis and Hofmann, "Support Vector Machines for Multiple-Instance Learning",
2002).
"""

import random
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from filmloom.llm import arrays
from filmloom.llm.corpus import sample_labelled_documents
from filmloom.llm.linear import fit_logistic, fit_svm, sigmoid
from filmloom.llm.sentences import Sentences, split_sentences
from filmloom.llm.string_kernel import LandmarkFeatureMap

WordScorer = Callable[[pa.Array], np.ndarray]

# Before the first SVM fit, sentences are ranked by word prefixes overrepresented in toxic documents.
_STEM_LENGTHS = (3, 5, 7)
_MAX_TOXIC_STEMS = 200
_TOP_K_SENTENCES = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. A sentence's margin is the sum of its word scores plus ``bias``."""

    score_words: WordScorer
    bias: float
    # Logistic regression weights that map document features to a probability.
    calibration: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts score as clean."""

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            features = _compute_document_features(texts, self.score_words, self.bias)
            return pa.array(
                sigmoid(features @ self.calibration[:-1] + self.calibration[-1])
            )

        return arrays.apply_text_kernel(predict_probabilities, "double", text)


class _Example(NamedTuple):
    words: tuple[str, ...]
    worst: int


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 2000,
    max_bytes: int = 2**24,
    num_landmarks: int = 384,
    cost: float = 10.0,
    num_iterations: int = 3,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Samples at most ``max_documents`` and about ``max_bytes`` per class, and collects only two
    sentences per document to the driver in each iteration. If either class is missing, all texts
    get the same score: the smoothed fraction of toxic examples.
    """
    valid_labels = labels.filter("toxic IN (0, 1)").selectExpr(
        "doc_id", "int(toxic) AS label"
    )
    sample = sample_labelled_documents(
        documents, valid_labels, max_documents, max_bytes
    )
    class_counts = Counter(dict(sample.groupBy("label").count().collect()))
    if len(class_counts) < 2:
        log_odds = np.log((class_counts[1] + 0.5) / (class_counts[0] + 1))
        return ToxicityModel(
            lambda words: np.zeros(len(words)), 0, np.array([0, 0, 0, log_odds])
        )

    score_words, bias, clean_examples = (
        _fit_stem_scorer(sample, class_counts[1] / class_counts[0]),
        -np.inf,
        set(),
    )
    for _ in range(num_iterations):
        top_sentences = _collect_top_sentences(sample, score_words)
        examples = [
            (row, _Example(tuple(row["words"]), row["worst"])) for row in top_sentences
        ]
        clean_examples |= {example for row, example in examples if not row["label"]}
        toxic_examples = {
            example
            for row, example in examples
            if row["label"] and (row["place"] == 0 or row["score"] + bias > 0)
        }
        score_words, bias = _fit_kernel_svm(
            sorted(toxic_examples), sorted(clean_examples), num_landmarks, cost
        )
    return ToxicityModel(score_words, bias, _fit_calibration(sample, score_words, bias))


def _fit_kernel_svm(
    toxic_examples: list[_Example],
    clean_examples: list[_Example],
    num_landmarks: int,
    cost: float,
) -> tuple[WordScorer, float]:
    """Fit the SVM, using each class's most frequent top-scoring words as landmarks."""

    def select_landmarks(examples: list[_Example], count: int) -> list[str]:
        return [
            word
            for word, _ in Counter(e.words[e.worst] for e in examples).most_common(
                count
            )
        ]

    landmarks = select_landmarks(toxic_examples, 2 * num_landmarks // 3)
    landmarks += select_landmarks(clean_examples, num_landmarks - len(landmarks))
    feature_map = LandmarkFeatureMap(pa.array(sorted(set(landmarks)), pa.string()))
    sentences = [
        *map(_obfuscate_example, toxic_examples),
        *(example.words for example in toxic_examples + clean_examples),
    ]
    sentence_indices = arrays.sizes_to_parent_indices(
        np.array([len(words) for words in sentences], int)
    )
    features = feature_map.embed(
        pa.array(chain(*sentences), pa.string()), sentence_indices, len(sentences)
    )
    labels = np.repeat([1, -1], [2 * len(toxic_examples), len(clean_examples)])
    weights = fit_svm(features, labels, np.full(len(labels), cost))
    return feature_map.scorer(weights[:-1]), weights[-1]


def _obfuscate_example(example: _Example) -> tuple[str, ...]:
    """Insert an underscore into the top-scoring word to create an augmented toxic example."""
    words = list(example.words)
    word = words[example.worst]
    position = random.Random(" ".join(words)).randint(0, len(word))
    words[example.worst] = f"{word[:position]}_{word[position:]}"
    return tuple(words)


def _fit_stem_scorer(sample: DataFrame, toxic_to_clean_ratio: float) -> WordScorer:
    def iter_document_stems(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sentences = split_sentences(batch["text"])
            text_indices = np.repeat(sentences.owners, np.diff(sentences.offsets))
            for length in _STEM_LENGTHS:
                encoded = pc.dictionary_encode(_extract_stems(sentences.words, length))
                stem_indices = encoded.indices.to_numpy()[sentences.word_at]
                packed_keys = pc.unique(text_indices << 32 | stem_indices).to_numpy()
                labels = batch["label"].take(packed_keys >> 32)
                stems = encoded.dictionary.take(packed_keys % 2**32)
                yield pa.record_batch({"label": labels, "stem": stems})

    ratio = expr(
        f"(sum(label) + 1) / (sum(1 - label) * {toxic_to_clean_ratio}D + 1) AS ratio"
    )
    stem_ratios = (
        sample.mapInArrow(iter_document_stems, "label int, stem string")
        .groupBy("stem")
        .agg(ratio)
    )
    toxic_stems = (
        stem_ratios.orderBy(desc("ratio"), "stem").limit(_MAX_TOXIC_STEMS).toArrow()
    )

    def score_words(words: pa.Array) -> np.ndarray:
        indices_by_length = (
            pc.index_in(_extract_stems(words, length), toxic_stems["stem"])
            for length in _STEM_LENGTHS
        )
        return sum(
            toxic_stems["ratio"].take(indices).fill_null(0).to_numpy() ** 4
            for indices in indices_by_length
        )

    return score_words


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    return pc.utf8_rpad(pc.utf8_slice_codeunits(words, 0, length), length)


def _rank_sentences(
    sentences: Sentences, word_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sentence's score and its rank within its text (0 for the highest score)."""
    scores = np.add.reduceat(word_scores[sentences.word_at], sentences.offsets[:-1])
    ranks = np.empty(len(scores), int)
    text_starts = np.searchsorted(sentences.owners, sentences.owners)
    ranks[np.lexsort((-scores, sentences.owners))] = (
        np.arange(len(scores)) - text_starts
    )
    return scores, ranks


def _collect_top_sentences(sample: DataFrame, score_words: WordScorer) -> list[dict]:
    def select_top_sentences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sentences = split_sentences(batch["text"])
            word_scores = score_words(sentences.words)
            scores, ranks = _rank_sentences(sentences, word_scores)
            top_indices = np.flatnonzero(ranks < _TOP_K_SENTENCES)
            word_indices = [
                sentences.word_at[sentences.offsets[i] : sentences.offsets[i + 1]]
                for i in top_indices
            ]
            sentence_words = [
                sentences.words.take(indices).to_pylist() for indices in word_indices
            ]
            columns = {
                "label": batch["label"].take(sentences.owners[top_indices]),
                "place": ranks[top_indices],
                "score": scores[top_indices],
                "words": pa.array(sentence_words, pa.list_(pa.string())),
                "worst": pa.array(
                    [word_scores[indices].argmax() for indices in word_indices],
                    pa.int64(),
                ),
            }
            yield pa.record_batch(columns)

    schema = "label int, place long, score double, words array<string>, worst long"
    return sample.mapInArrow(select_top_sentences, schema).toArrow().to_pylist()


def _compute_document_features(
    texts: pa.Array, score_words: WordScorer, bias: float
) -> np.ndarray:
    """Return each text's highest, second-highest and RMS sentence toxicity, all in [0, 1]."""
    sentences = split_sentences(texts)
    scores, ranks = _rank_sentences(sentences, score_words(sentences.words))
    toxicity = np.clip((scores + bias + 1) / 2, 0, 1)
    features = np.zeros((len(texts), 3))
    # Single-sentence texts reuse the highest toxicity as the second highest.
    features[sentences.owners[ranks == 0], :2] = toxicity[ranks == 0, None]
    features[sentences.owners[ranks == 1], 1] = toxicity[ranks == 1]
    sentence_counts = np.maximum(np.bincount(sentences.owners, minlength=len(texts)), 1)
    features[:, 2] = np.sqrt(
        np.bincount(sentences.owners, toxicity**2, len(texts)) / sentence_counts
    )
    return features


def _fit_calibration(
    sample: DataFrame, score_words: WordScorer, bias: float
) -> np.ndarray:
    compute_features = partial(
        _compute_document_features, score_words=score_words, bias=bias
    )
    features_col = arrays.apply_text_kernel(
        lambda texts: pa.array(list(compute_features(texts))), "array<double>", "text"
    )
    rows = sorted(sample.select(features_col, "label", "weight").collect())
    features, labels, weights = map(np.array, zip(*rows, strict=True))
    return fit_logistic(features, labels, 10 * weights / weights.mean())
