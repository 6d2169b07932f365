"""Test repeat removal against brute-force window counts, and suffix sorting against sorted()."""

import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest

from filmloom.llm import anchors
from filmloom.llm.repeats import find_repeated_passages, remove_repeats
from filmloom.llm.suffix_sort import MODULUS, sort_suffixes
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose
from tests.support import to_sorted_tuples


def brute_force_repeats(texts: list[str | None], length: int) -> dict[int, dict]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[n : n + length] for data in encoded for n in range(len(data) - length + 1)
    )
    results = {}
    for doc_id, data in enumerate(encoded):
        is_removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                is_removed[start : start + length] = [True] * length
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), is_removed.__getitem__)
            if removed
        ]
        results[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "removed": [{"start": run[0], "stop": run[-1] + 1} for run in runs],
            "kept": bytes(
                byte
                for byte, removed in zip(data, is_removed, strict=True)
                if not removed
            ),
        }
    return results


def find_repeated_word_positions(
    texts: list[str | None], length: int
) -> list[set[int]]:
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    windows = [
        [words[n : n + length] for n in range(len(words) - length + 1)]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        {
            n + offset
            for n, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(length)
        }
        for doc_windows in windows
    ]


@pytest.mark.parametrize(("length", "max_bucket"), [(1, 500), (13, 500), (13, 2)])
def test_removes_dense_repeats_across_blocks_and_split_buckets(
    spark, monkeypatch, length, max_bucket
):
    monkeypatch.setattr(anchors, "BLOCK_WINDOWS", 97)
    rng = random.Random(length)
    texts = ["".join(rng.choices("aab", k=rng.randrange(90))) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS, "c" * 13, "d" * 14, "é" * 30, "\0" * 13, "\0" * 12]
    actual = collect_by_id(remove_repeats(documents(spark, texts), length, max_bucket))
    assert actual == brute_force_repeats(texts, length)


def test_removes_shared_passages_at_or_above_min_length(spark):
    passage = generate_prose(0, 300)
    long_text = generate_prose(1, 20_000, "south")
    texts = [
        f"{generate_prose(n, 70)}{passage[: 385 + n]}{generate_prose(-n, 70, 'east')}"
        for n in range(2, 40)
    ]
    texts += [f"{n}{passage[500:899]}{n}" for n in (1, 2)] + [
        f"{n}{passage[900:1300]}{n}" for n in (1, 2)
    ]
    texts += [long_text + long_text[5000:5600], *[generate_prose(50, 200)] * 30]
    assert collect_by_id(
        remove_repeats(documents(spark, texts), max_bucket=8)
    ) == brute_force_repeats(texts, 400)


def test_remove_repeats_handles_duplicate_rows_and_empty_input(spark):
    df = documents(spark, ["abcdefgh"])
    assert to_sorted_tuples(remove_repeats(df.union(df), length=4), "kept") == [
        (b"",),
        (b"",),
    ]
    assert remove_repeats(documents(spark, [])).count() == 0


@pytest.mark.parametrize(("length", "max_bucket"), [(1, 500), (9, 500), (9, 2)])
def test_finds_repeated_passages_regardless_of_whitespace(
    spark, monkeypatch, length, max_bucket
):
    monkeypatch.setattr(anchors, "BLOCK_WINDOWS", 97)
    # Synthetic words. The anagrams' hashes collide, so only a byte comparison distinguishes them.
    rng = random.Random(length)
    words = ["ab", "ab", "ba", "é\xa0é"]
    separators = [" ", "\r\n", " \t\v"]
    texts = [
        "".join(
            rng.choice(separators) + rng.choice(words) for _ in range(rng.randrange(70))
        )
        for _ in range(60)
    ]
    texts += [*EDGE_CASE_TEXTS, "c " * 9, "d " * 10, "\0 " * 12, "e " * 5, "e " * 5]
    expected = {}
    for doc_id, positions in enumerate(find_repeated_word_positions(texts, length)):
        boundaries = sorted(positions ^ {position + 1 for position in positions})
        if passages := [
            {"start": a, "stop": b} for a, b in zip(boundaries[::2], boundaries[1::2])
        ]:
            expected[doc_id] = {"doc_id": doc_id, "passages": passages}
    assert (
        collect_by_id(
            find_repeated_passages(documents(spark, texts), length, max_bucket)
        )
        == expected
    )


def test_find_repeated_passages_handles_duplicate_rows_and_empty_input(spark):
    df = documents(spark, ["a b c d e"])
    actual = collect_by_id(find_repeated_passages(df.union(df), words=4))
    assert actual == {0: {"doc_id": 0, "passages": [{"start": 0, "stop": 5}]}}
    assert find_repeated_passages(documents(spark, []), words=4).count() == 0


@pytest.mark.parametrize("modulus", [MODULUS, 257])
def test_suffix_sort_is_correct_despite_hash_collisions(modulus):
    rng, sizes = random.Random(0), [1, 23, 2, 9]
    for _ in range(20):
        rows = [rng.choices([1, 2], k=rng.randrange(12)) for _ in range(sum(sizes))]
        padded = np.array([row + [0] * (12 - len(row)) for row in rows])
        order, common_prefix_lengths = sort_suffixes(padded, np.array(sizes), modulus)
        for start, stop in pairwise(np.cumsum([0, *sizes])):
            expected = sorted(rows[start:stop])
            assert [rows[n] for n in order[start:stop]] == expected
            assert list(common_prefix_lengths[start:stop]) == [
                -1,
                *map(len, map(commonprefix, pairwise(expected))),
            ]
