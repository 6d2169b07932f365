"""Test exact-result queries on a full sample corpus against Python reference implementations."""

import os
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256
from math import log10
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from filmloom.llm import queries
from filmloom.llm.stages import TOKENIZER_FILE
from tests.llm import (
    test_neighbours,
    test_pii,
    test_repeats,
    test_simhash,
    test_text_scores,
)
from tests.llm.support import collect_by_id, documents
from tests.support import read_source_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def corpus(test_data):
    return str(test_data / "sf0.001")


@pytest.fixture(scope="module")
def texts(corpus):
    rows = read_source_rows(corpus, "documents")
    return dict(sorted((row["doc_id"], row["text"] or "") for row in rows))


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


def test_embedding_neighbours(spark, corpus):
    rows = read_source_rows(corpus, "embeddings")
    vectors = {row["vec_id"]: np.array(row["embedding"] or [], float) for row in rows}
    valid_vectors = {
        i: v.tolist() for i, v in vectors.items() if v.any() and np.isfinite(v).all()
    }
    expected = sorted(
        test_neighbours.brute_force_neighbours(
            valid_vectors, [i for i in valid_vectors if i % 50 == 0], 5
        )
    )
    actual = to_sorted_tuples(queries.embedding_neighbours(spark, corpus))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def test_token_digests(spark, corpus, texts):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in texts.items():
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (doc_id, len(ids), digest(np.array(ids, "<u4").tobytes()), digest(decoded))
        )
    assert to_sorted_tuples(queries.token_digests(spark, corpus)) == expected


def test_personal_data_spans(spark, corpus, texts):
    actual = collect_by_id(queries.personal_data_spans(spark, corpus))
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        spans = sorted(
            test_pii.find_strict_spans(texts[doc_id]), key=lambda span: span[1]
        )
        serialized_spans = [f"{kind}:{start}:{stop}" for kind, start, stop in spans]
        assert row["base_sha256"] == digest(",".join(serialized_spans).encode())
        assert set(serialized_spans) <= set(row["spans"].split(","))
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_language_model_scores(spark, corpus, texts):
    tokens = {
        doc_id: [*test_text_scores.words(text), None] for doc_id, text in texts.items()
    }
    held_out = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 5 == 1}
    train_counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens[doc_id]
    )
    smoothed_total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    actual = collect_by_id(queries.language_model_scores(spark, corpus))
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        token_counts = [train_counts[token] for token in tokens[doc_id]]
        assert (row["held_out"], row["train_tokens"]) == (
            doc_id in held_out,
            train_counts.total(),
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        base_score = sum(
            log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-9)


def test_repeated_bytes(spark, corpus, texts):
    deduplicated = test_repeats.brute_force_repeats(list(texts.values()), 400).values()
    expected = [
        (
            doc_id,
            doc["n_bytes"],
            doc["n_bytes"] - len(doc["kept"]),
            len(doc["removed"]),
            digest(doc["kept"]),
        )
        for doc_id, doc in zip(texts, deduplicated, strict=True)
    ]
    repeated_positions = test_repeats.find_repeated_word_positions(
        list(texts.values()), 51
    )
    expected = [
        (*row, len(positions))
        for row, positions in zip(expected, repeated_positions, strict=True)
    ]
    assert to_sorted_tuples(queries.repeated_bytes(spark, corpus)) == expected


def test_repeats_of_over_fifty_short_words_are_reported_but_not_removed(
    spark, tmp_path
):
    over_limit = [f"a{i}" for i in range(51)]
    at_limit = [f"b{i}" for i in range(50)]
    texts = [
        f"{i} {' '.join(words)} {i}"
        for i, words in enumerate([over_limit, over_limit, at_limit, at_limit])
    ]
    documents(spark, [*texts, None]).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_bytes(spark, str(tmp_path))
    assert to_sorted_tuples(result_df, "doc_id", "n_removed", "n_repeated_words") == [
        (0, 0, 51),
        (1, 0, 51),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_archived_pages(spark, corpus):
    first_id_by_payload, expected = {}, []
    for page in sorted(
        read_source_rows(corpus, "pages"), key=lambda page: page["page_id"]
    ):
        page_id = page["page_id"]
        payload = (page["html"] or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    assert to_sorted_tuples(queries.archived_pages(spark, corpus)) == expected


def test_near_duplicate_groups(spark, corpus, texts):
    doc_ids = list(texts)
    fingerprints = [test_simhash.fingerprint(text) for text in texts.values()]
    groups = zip(
        doc_ids,
        fingerprints,
        test_simhash.find_connected_components(fingerprints),
        strict=True,
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", doc_ids[root])
        for doc_id, fingerprint, root in groups
    ]
    assert to_sorted_tuples(queries.near_duplicate_groups(spark, corpus)) == expected
