"""Test PII detection against reference regexes. All names, addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from filmloom.llm.label_model import estimate_reliabilities
from filmloom.llm.pii import find_personal_data, mask_personal_data
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import create_df, records, to_sorted_tuples

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"@.-+ (é🙂\n",
    "a",
    "b.c",
    "x@y.z",
    "1",
    "256",
    "0007",
    "1.2.3.4",
    CARD_NUMBER,
    "+1 555 010 0199",
]


def find_strict_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        terms = (
            digit * (1 + pos % 2)
            for pos, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 10 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_strict_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        f"1.2.3.{'0' * 30}4",
        f"1.2.3.{'9' * 30}",
        "0" * 14,
        "0" * 20,
    ]
    df = documents(spark, texts)
    spans_df = find_personal_data(df.union(df.filter("doc_id < 50"))).filter(
        "is_strict"
    )
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in find_strict_spans(text or "")
    ]
    assert to_sorted_tuples(spans_df, "doc_id", "kind", "start", "stop") == sorted(
        expected
    )


def test_label_model_detects_spans_missed_by_strict_patterns(spark):
    pii_cases = {
        "Please call (415) 555-0132 today.": ("phone", "(415) 555-0132"),
        "Her SSN is 219-09-9999.": ("national_id", "219-09-9999"),
        "Pay to DE89 3704 0044 0532 0130 00 soon.": (
            "iban",
            "DE89 3704 0044 0532 0130 00",
        ),
        "We met Maria Quillfeather there.": ("name", "Maria Quillfeather"),
        "Ask Dr. Orvo Tannik about it.": ("name", "Orvo Tannik"),
        "Write to kim [at] example [dot] org now.": (
            "email",
            "kim [at] example [dot] org",
        ),
        "He was born on 03/04/1985.": ("birth_date", "03/04/1985"),
        "She lives at 12 Old Mill Road now.": ("address", "12 Old Mill Road"),
        "Call +1 (415) 555-0132.": ("phone", "+1 (415) 555-0132"),
    }
    non_pii_texts = [
        "Your order 415-555-0132 has left.",
        "The part AB-219-09-9999-X fits.",
        "The Peter Vale Museum opened on 03/04/1985 under the Apache License.",
        "We counted 4111 1111 1111 1112 grains in Green Valley.",
    ]
    texts = [*pii_cases, *non_pii_texts]
    spans = records(find_personal_data(documents(spark, texts)))
    actual = [
        (text := texts[s["doc_id"]], (s["kind"], text[s["start"] : s["stop"]]))
        for s in spans
    ]
    assert sorted(actual) == sorted(pii_cases.items())


def test_masking_replaces_only_pii_spans_regardless_of_text_length(spark):
    filler = generate_prose(0, 40_000, "south")
    pathological_text = f"{'1 ' * 200_000}{'a' * 300_000} @b{'.c' * 50_000}"
    expected_by_text = {
        "é🙂 x@y.z, 10.0.0.1 ü": "é🙂 [EMAIL], [IP] ü",
        "1.2.3.4@host.example": "[EMAIL]",
        f"{CARD_NUMBER}@y.z!": "[CARD][EMAIL]!",
        f"{filler} {CARD_NUMBER}": f"{filler} [CARD]",
        "é x@y.z" * 5000: "é [EMAIL]" * 5000,
        pathological_text: pathological_text,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    df = documents(spark, expected_by_text)
    masked_df = mask_personal_data(df)
    assert masked_df.dtypes == df.dtypes
    assert to_sorted_tuples(masked_df, "doc_id", "text") == list(
        enumerate(expected_by_text.values())
    )


def test_rows_with_null_ids_duplicate_ids_or_invalid_utf8_are_masked_independently(
    spark,
):
    # The last text intentionally contains invalid UTF-8.
    cases = [
        (None, b"to x@y.z", "to [EMAIL]"),
        (None, b"10.0.0.1 is up", "[IP] is up"),
        *[(1, b"a@b.c and d@e.f", "[EMAIL] and [EMAIL]")] * 2,
        (1, b"write to kim@mail.example now", "write to [EMAIL] now"),
        (1, b"nothing here", "nothing here"),
        (2, b"\xff\xff kim@mail.example, thanks", "\ufffd\ufffd [EMAIL], thanks"),
    ]
    df = create_df(spark, "doc_id long, text binary, expected string", cases)
    masked_df = mask_personal_data(df.withColumn("text", df["text"].cast("string")))
    assert to_sorted_tuples(masked_df, "doc_id", "text") == to_sorted_tuples(
        df, "doc_id", "expected"
    )


def test_masking_empty_input_returns_no_rows(spark):
    assert mask_personal_data(documents(spark, [])).count() == 0


def test_reliabilities_are_recovered_from_agreement_alone():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.8, 0.6, 0.85])
    labels = rng.choice([-1, 1], size=(20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((20_000, 4)) < 0.7
    )
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(vote_patterns, counts, np.full(4, 0.7))[
        0
    ] == pytest.approx(true_reliabilities, abs=0.02)
