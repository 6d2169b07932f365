"""Test SimHash fingerprints and clusters against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from filmloom.llm.simhash import find_near_duplicate_pairs, cluster_by_simhash
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import create_df, to_sorted_tuples


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(fingerprints: list[int]) -> list[int]:
    labels = list(range(len(fingerprints)))
    for a, b in find_close_pairs(fingerprints, 2):
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def test_clusters_near_duplicates_transitively(spark):
    words = generate_prose(0, 900).split()
    overlapping_texts = [" ".join(words[n : n + 600]) for n in range(0, 120, 2)]
    texts = [
        *overlapping_texts,
        *EDGE_CASE_TEXTS,
        "One  TWO",
        "one\ttwo",
        "a b c d",
        *[generate_prose(1, 50)] * 40,
    ]
    fingerprints = [fingerprint(text) for text in texts]
    df = documents(spark, texts)
    actual = to_sorted_tuples(cluster_by_simhash(df.union(df.filter("doc_id = 3"))))
    assert [value % 2**64 for _, value, _ in actual] == fingerprints
    assert [component for _, _, component in actual] == find_connected_components(
        fingerprints
    )
    assert (
        len(set(find_connected_components(fingerprints))) < len(set(fingerprints)) - 10
    )


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(2, 1000), (2, 10), (3, 60), (0, 10)]
)
def test_finds_each_near_duplicate_pair_once_despite_bucket_skew(
    spark, distance, max_bucket
):
    rng = random.Random(0)
    bit_masks = [-(2**63), *(2**bit for bit in rng.sample(range(63), 13))]
    fingerprints = list(
        {12345 ^ sum(rng.sample(bit_masks, rng.randrange(5))) for _ in range(400)}
    )
    df = create_df(spark, "node long, fingerprint long", enumerate(fingerprints))
    assert to_sorted_tuples(
        find_near_duplicate_pairs(df, distance, max_bucket)
    ) == find_close_pairs(fingerprints, distance)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(documents(spark, [])).count() == 0
