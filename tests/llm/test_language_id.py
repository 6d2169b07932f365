"""Test language identification on synthetic languages."""

import numpy as np
import pytest

from filmloom.llm.corpus import sample_labelled_documents
from filmloom.llm.language_id import (
    CHARACTER_BITS,
    fit_language_identifier,
    compute_ngram_probabilities,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, to_sorted_tuples

KNOWN_LANGUAGES = ["east", "north", "south"]
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def predict_languages(spark, identifier, texts) -> list[dict]:
    rows_by_id = collect_by_id(
        documents(spark, texts).select(
            "doc_id", identifier.identify("text").alias("it")
        )
    )
    return [rows_by_id[doc_id]["it"] for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (i, generate_prose(i, 80, KNOWN_LANGUAGES[i % 3]), KNOWN_LANGUAGES[i % 3])
        for i in range(150)
    ]
    rows += [
        (200, None, "north"),
        (201, "123", "digits"),
        (202, generate_prose(0, 80, "west"), None),
        rows[0],
    ]
    return fit_language_identifier(
        with_conflicting_columns(create_df(spark, LABELLED_SCHEMA, rows))
    )


def test_identifies_language_of_unseen_texts_of_any_length(spark, identifier):
    texts = [
        generate_prose(1000 + num_words, num_words, lang)
        for num_words in (3, 30, 3000)
        for lang in KNOWN_LANGUAGES
    ]
    texts += [texts[6] * 130, texts[7].upper().replace(" ", "### 42 ")]
    predictions = predict_languages(spark, identifier, texts)
    assert [pred["language"] for pred in predictions] == (KNOWN_LANGUAGES * 4)[:11]
    assert all(
        pred["confidence"] > 0.99 and not pred["rejected"] for pred in predictions
    )
    assert predictions[9]["cross_entropy"] == pytest.approx(
        predictions[6]["cross_entropy"], abs=0.01
    )


def test_unknown_languages_and_texts_without_letters_are_rejected(spark, identifier):
    unknown_lang, unknown_script, *non_alphabetic = predict_languages(
        spark,
        identifier,
        [generate_prose(1, 200, "west"), "日本語の文章" * 50, None, "", "12 + 3!"],
    )
    assert (
        unknown_lang["rejected"]
        and unknown_script["rejected"]
        and unknown_lang["language"] in KNOWN_LANGUAGES
    )
    assert (
        non_alphabetic
        == [
            {
                "language": "und",
                "confidence": 0,
                "cross_entropy": None,
                "rejected": True,
            }
        ]
        * 3
    )


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(identifier):
    assert identifier.languages == KNOWN_LANGUAGES
    for tables in identifier.tables:
        for context in (*tables[-1].contexts[::40], 12345):
            ngrams = (context << CHARACTER_BITS) + np.arange(2**CHARACTER_BITS)
            assert compute_ngram_probabilities(tables, ngrams).sum() == pytest.approx(1)


def test_unigram_probabilities_use_continuation_counts_not_frequency(spark):
    text = "qu " * 50 + "ae be ce"
    unigrams = fit_language_identifier(
        create_df(spark, LABELLED_SCHEMA, [(0, text, "tiny")])
    ).tables[0][:1]
    many_contexts_prob, high_frequency_prob = compute_ngram_probabilities(
        unigrams, np.array([ord("e") + 1, ord("u") + 1])
    )
    assert many_contexts_prob > 3 * high_frequency_prob


def test_language_is_undetermined_without_training_data(spark):
    untrained = fit_language_identifier(create_df(spark, LABELLED_SCHEMA, []))
    assert {
        pred["language"]
        for pred in predict_languages(spark, untrained, EDGE_CASE_TEXTS)
    } == {"und"}


def test_sampling_respects_per_label_document_and_byte_limits(spark):
    rows = [
        (i, "x" * (100 if i % 3 else 1), "long" if i % 3 else "short")
        for i in range(3000)
    ]
    df = create_df(spark, "doc_id long, text string, label string", rows)
    sample_df = sample_labelled_documents(df, df, max_documents=50, max_bytes=1000)
    assert to_sorted_tuples(sample_df.groupBy("label", "weight").count()) == [
        ("long", 200, 10),
        ("short", 20, 50),
    ]
