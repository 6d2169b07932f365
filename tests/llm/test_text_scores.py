"""Test language model scores against reference implementations using exact arithmetic."""

import re
from collections import Counter
from fractions import Fraction
from functools import cache
from math import log2, log10, prod

import pytest
from pyspark.sql.functions import expr, lit

from filmloom.llm import arrays
from filmloom.llm.text_scores import score_texts
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose

CONTEXT_DEPTH = 2


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def get_bit_contexts(text: str | None) -> list[tuple[str, bytes, int]]:
    """Return (preceding bits in the byte, preceding bytes in reverse order, value) for each bit."""
    data = b"\xff" * CONTEXT_DEPTH + b" ".join(words(text)) + b"\xff"
    return [
        (
            f"{data[n]:08b}"[:bit_index],
            data[n - CONTEXT_DEPTH : n][::-1],
            int(f"{data[n]:08b}"[bit_index]),
        )
        for n in range(CONTEXT_DEPTH, len(data))
        for bit_index in range(8)
    ]


def weighted(events: list[tuple[bytes, int]], depth: int = 0) -> Fraction:
    ones = sum(bit for _, bit in events)
    numerator = prod(range(1, 2 * ones, 2)) * prod(
        range(1, 2 * (len(events) - ones), 2)
    )
    kt_estimate = Fraction(numerator, prod(range(2, 2 * len(events) + 1, 2)))
    if depth == CONTEXT_DEPTH:
        return kt_estimate
    context_bytes = {context[depth] for context, _ in events}
    children = (
        [event for event in events if event[0][depth] == byte] for byte in context_bytes
    )
    return (kt_estimate + prod(weighted(child, depth + 1) for child in children)) / 2


@pytest.mark.parametrize("max_sent_keys", [12, 2**19])
def test_scores_match_reference_regardless_of_join_strategy(
    spark, monkeypatch, max_sent_keys
):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 50)
    texts = [
        *(generate_prose(n, 12) for n in range(6)),
        *EDGE_CASE_TEXTS,
        "SK  \n Ul É ",
        *["w" * 70] * 2,
        "w" * 71,
    ]
    train_texts = [text for n, text in enumerate(texts) if n % 3]
    actual = collect_by_id(
        score_texts(
            documents(spark, texts),
            expr("doc_id % 3 > 0"),
            CONTEXT_DEPTH,
            max_sent_keys,
        )
    )

    counts = Counter(token for text in train_texts for token in [*words(text), None])
    train_events = [event for text in train_texts for event in get_bit_contexts(text)]

    @cache
    def log10_p(bit_prefix: str, context: bytes, bit: int) -> float:
        events = [
            (history, value)
            for prefix, history, value in train_events
            if prefix == bit_prefix
        ]
        return log10(weighted([*events, (context, bit)]) / weighted(events))

    for n, text in enumerate(texts):
        tokens, score = [*words(text), None], sum(
            log10_p(*event) for event in get_bit_contexts(text)
        )
        smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
        expected = {
            "doc_id": n,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
            "base_score": sum(
                log10((counts[token] + 0.5) / smoothed_total) for token in tokens
            ),
            "score": score,
            "bits_per_byte": -score * log2(10) / (len(get_bit_contexts(text)) / 8),
        }
        assert actual[n] == pytest.approx(expected, rel=1e-9)


def test_untrained_model_assigns_uniform_bit_probabilities(spark):
    actual = collect_by_id(
        score_texts(documents(spark, ["ab " * 900_000, None]), lit(False), depth=1)
    )
    assert [actual[n]["bits_per_byte"] for n in (0, 1)] == pytest.approx([8, 8])
    assert (actual[0]["n_tokens"], actual[0]["n_known"], actual[0]["base_score"]) == (
        900_001,
        0,
        0,
    )


def test_duplicated_row_gets_same_score_as_single_row(spark):
    df = documents(spark, ["ab cd ab", "ab cd ab"])
    duplicated_df = df.union(df.filter("doc_id = 1"))
    actual = collect_by_id(
        score_texts(duplicated_df, lit(True), depth=1, max_sent_keys=1)
    )
    assert (actual[1]["n_tokens"], actual[1]["train_tokens"]) == (4, 12)
    assert actual[1] == pytest.approx(actual[0] | {"doc_id": 1})


def test_empty_input_returns_no_scores(spark):
    assert score_texts(documents(spark, []), lit(True), depth=1).count() == 0
