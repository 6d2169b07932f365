"""Test the string kernel against its definition, and the toxicity classifier on synthetic data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from filmloom.llm.sentences import split_sentences
from filmloom.llm.string_kernel import (
    DECAY,
    SUBSEQUENCE_LENGTH,
    MAX_SKIPPED,
    LandmarkFeatureMap,
)
from filmloom.llm.toxicity import fit_toxicity_model
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import create_df, to_sorted_tuples

INSULTS = ["blockhead", "nitwit", "dimbulb"]
LABEL_SCHEMA = "doc_id long, toxic int"


def kernel(a: str, b: str) -> float:
    def extract_features(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for positions in combinations(range(len(padded)), SUBSEQUENCE_LENGTH):
            if (
                skipped := positions[-1] - positions[0] + 1 - SUBSEQUENCE_LENGTH
            ) <= MAX_SKIPPED:
                weights["".join(padded[position] for position in positions)] += (
                    DECAY**skipped
                )
        return weights

    def dot(x: str, y: str) -> float:
        return sum(
            weight * extract_features(y)[feature]
            for feature, weight in extract_features(x).items()
        )

    return dot(a, b) and dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5


def make_text_with_words(seed: int, words: list[str]) -> str:
    rng = random.Random(seed)
    tokens = generate_prose(seed, 60).split()
    for word in words:
        tokens.insert(rng.randrange(len(tokens)), word)
    return " ".join(tokens)


def scores(spark, model, texts) -> list[float]:
    scored_df = documents(spark, texts).select("doc_id", model.score("text").alias("p"))
    return [score for _, score in to_sorted_tuples(scored_df)]


def test_kernel_and_feature_map_match_reference():
    landmarks = ["nitwit", "banana", "wit", "a"]
    words = ["nitwit", "niitwit", "bananas", "", "été"]
    feature_map = LandmarkFeatureMap(pa.array(landmarks))
    indices = np.arange(len(words))
    expected = np.array(
        [[kernel(word, landmark) for landmark in landmarks] for word in words]
    )
    assert feature_map.kernel(pa.array(words), indices, len(words)) == pytest.approx(
        expected
    )
    features = feature_map.embed(pa.array(words), indices, len(words))
    assert features @ feature_map.embed(
        pa.array(landmarks), indices[:4], 4
    ).T == pytest.approx(expected)
    weights = np.arange(features.shape[1]) - 1.0
    assert feature_map.scorer(weights)(pa.array(words)) == pytest.approx(
        features @ weights
    )


def test_split_sentences_deobfuscates_and_deduplicates_words():
    sentences = split_sentences(
        pa.array(["You N.i.t-wit! a b so d i m", "", "x" * 100, "go " * 20])
    )
    words = sentences.words.take(sentences.word_at).to_pylist()
    assert words == [
        "you",
        "nitwit",
        "a",
        "b",
        "so",
        "dim",
        "x" * 64,
        "x" * 36,
        "go",
        "go",
    ]
    assert sentences.offsets.tolist() == [0, 2, 6, 8, 9, 10]
    assert sentences.owners.tolist() == [0, 0, 2, 3, 3]


def test_model_trained_on_document_labels_detects_obfuscated_insults(spark):
    texts = [
        make_text_with_words(n, random.Random(n).choices(INSULTS, k=3 * (n % 4 == 0)))
        for n in range(240)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(244)),
        (245, None),
        (999, 1),
        (None, 1),
    ]
    model = fit_toxicity_model(
        documents(spark, texts + EDGE_CASE_TEXTS),
        create_df(spark, LABEL_SCHEMA, labels),
    )

    obfuscated = [
        "NITWIT",
        "n.i.t.w.i.t",
        "d i m b u l b",
        "blocckhead",
        "dimxbulb",
        "b-lockhe4ad",
    ]
    toxic = [
        make_text_with_words(500 + n, [word] * 3) for n, word in enumerate(obfuscated)
    ]
    toxic.append(f"{generate_prose(0, 30_000)} {make_text_with_words(1, INSULTS * 20)}")
    clean = [
        *(generate_prose(600 + n, 10 * n) for n in range(30)),
        generate_prose(0, 30_000),
        "z" * 100_000,
        *EDGE_CASE_TEXTS,
    ]
    actual = scores(spark, model, toxic + clean)
    assert [score >= 0.5 for score in actual] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert all(0 <= score <= 1 for score in actual)


@pytest.mark.parametrize("labels", [[], [(3, 0)], [(0, 1), (1, 0), (2, 0)]])
def test_uninformative_training_data_yields_constant_score(spark, labels):
    model = fit_toxicity_model(
        documents(spark, EDGE_CASE_TEXTS), create_df(spark, LABEL_SCHEMA, labels)
    )
    (score,) = set(scores(spark, model, EDGE_CASE_TEXTS))
    assert 0 < score < 0.5
