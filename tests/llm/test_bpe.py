"""Test the streaming BPE encoder and decoder against the tokenizers library."""

import json
import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filmloom.llm.bpe import BytePairCodec
from filmloom.llm.transducers import TextDecoder, compute_required_lookahead
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose

PIECES = [
    *"aAb1 \n\t'sΣß́ \x1c\x85é日🙂!<",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'ll",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    path = str(Path(os.environ["TOKENIZER_DIR"], request.param))
    return BytePairCodec(path), Tokenizer.from_file(path)


def assert_matches_reference(
    reference: Tokenizer, text: str, packed_ids: bytes, decoded: str
) -> None:
    ids = reference.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packed_ids, "<u4").tolist() == ids
    assert decoded == reference.decode(ids, skip_special_tokens=False)


def apply_merges(symbols: tuple, merges: list) -> list[str]:
    tokens = list(symbols)
    for left, right, merged in merges:
        pos = 0
        while pos < len(tokens):
            if tokens[pos : pos + 2] == [left, right]:
                tokens[pos : pos + 2] = [merged]
            pos += 1
    return tokens


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_on_edge_cases(pair, texts):
    codec, reference = pair
    packed_ids = codec.encode_texts(pa.array(texts))
    for case in zip(
        texts,
        packed_ids.to_pylist(),
        codec.decode_texts(packed_ids).to_pylist(),
        strict=True,
    ):
        assert_matches_reference(reference, *case)


def test_normalization_and_pretokenization_match_reference_across_unicode_versions():
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    codec = BytePairCodec(path)
    reference = Tokenizer.from_file(path)
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x34000)])
    # Put each character between a letter and punctuation, and between out-of-order combining marks.
    texts = [
        *(f"a{char}! \u0345{char}\u0334" for char in characters),
        "\U00011935\U00011930",
    ]
    actual = codec.encode_texts(pa.array(texts)).to_pylist()
    expected = reference.encode_batch_fast(texts, add_special_tokens=False)
    cases = zip(texts, actual, expected, strict=True)
    assert not [
        text
        for text, ids, encoding in cases
        if np.frombuffer(ids, "<u4").tolist() != encoding.ids
    ]


def test_column_functions_handle_edge_cases_and_words_exceeding_buffer_size(
    spark, pair
):
    codec, reference = pair
    long_word = generate_prose(1, 9000).replace(" ", "").replace(".", "")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(2, 60_000),
        long_word,
        "a" * 20_001,
        "=-" * 5000,
        "日本" * 3000,
    ]
    round_trip_df = documents(spark, texts).select(
        "doc_id",
        codec.round_trip("text").alias("both"),
        codec.decode(codec.encode("text")).alias("again"),
    )
    actual = collect_by_id(round_trip_df)
    for doc_id, text in enumerate(texts):
        assert_matches_reference(
            reference, text or "", *actual[doc_id]["both"].values()
        )
        assert actual[doc_id]["again"] == actual[doc_id]["both"]["decoded"]


@pytest.mark.parametrize("seed", range(20))
def test_tokens_before_lookahead_window_are_stable_for_any_suffix(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 4:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right, left + right))
    lookahead = compute_required_lookahead(merges)
    for _ in range(30):
        prefix = tuple(rng.choices("ab", k=lookahead + 4))
        stable_tokens = apply_merges(prefix, merges)
        while len("".join(stable_tokens)) > len(prefix) - lookahead:
            stable_tokens.pop()
        for suffix in product("ab", repeat=4):
            assert (
                apply_merges(prefix + suffix, merges)[: len(stable_tokens)]
                == stable_tokens
            )


def test_required_lookahead_equals_merge_chain_length():
    assert (
        compute_required_lookahead(
            [("c", "d", "cd"), ("b", "c", "bc"), ("a", "b", "ab")]
        )
        == 3
    )
    assert (
        compute_required_lookahead(
            [("a", "b", "ab"), ("b", "c", "bc"), ("c", "d", "cd")]
        )
        == 1
    )
    with pytest.raises(ValueError, match="before any merge that uses it"):
        compute_required_lookahead([("ab", "c", "abc"), ("a", "b", "ab")])


def test_decoder_buffers_incomplete_utf8_sequence():
    decoder = TextDecoder(pa.array([b"a\xe6", b"\x97", b"\xa5", b"\xff"]))
    assert [decoder.feed(pa.array([token_id])) for token_id in (0, 1, 2, 3, 0)] == [
        "a",
        "",
        "日",
        "�",
        "a",
    ]
    assert decoder.finish() == "�"


def test_readable_decoding_restores_original_text(pair):
    codec, _ = pair
    packed_ids = codec.encode_texts(pa.array(["grüße aus 日本"]))
    assert (
        codec.decode_texts(packed_ids, readable=True)[0].as_py().strip()
        == "grüße aus 日本"
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "Strip"}})
    )
    with pytest.raises(ValueError, match="Strip"):
        BytePairCodec(str(tmp_path / "other.json"))
