"""Byte-level BPE vocabularies, loaded from ``tokenizers`` library JSON files."""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import regex

from filmloom.llm import characters

# Default split pattern of the byte-level pre-tokenizer, used when the config does not define one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes represented by the Latin-1 character with the same code point.
_PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables and settings for BPE encoding and decoding. Tokens are referenced by ID."""

    normalizers: tuple[str, ...]
    word_pattern: "regex.Pattern"
    special_pattern: "regex.Pattern"
    special_ids: dict[str, int]
    # Token ID of each byte in word-internal and word-final position.
    inner_ids: list[int]
    final_ids: list[int]
    # (left, right, merged) token IDs of each merge, highest priority first.
    merges: list[tuple[int, int, int]]
    # For each token, its decoded bytes and its token string in the tokenizer file.
    texts: list[bytes]
    names: list[bytes]
    # Without a configured decoder, decoding joins the token strings with spaces.
    has_decoder: bool

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a local tokenizer file. Raises ``ValueError`` for unsupported settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        normalizers = _get_steps(config["normalizer"], "normalizers")
        word_pattern = regex.compile(
            _get_word_pattern(_get_steps(config["pre_tokenizer"], "pretokenizers"))
        )
        if not word_pattern.search(" "):
            normalizers = [
                step for step in normalizers if step != _WHITESPACE_NORMALIZER
            ]
        _check_supported(config, normalizers)

        token_to_id = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        special_ids = {token["content"]: token["id"] for token in added_tokens}
        special_regex = "|".join(
            map(regex.escape, sorted(special_ids, key=len, reverse=True))
        )
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        alphabet = _build_byte_alphabet()
        code_point_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}

        def decode_token(token: str) -> bytes:
            if token in special_ids:
                return token.encode()
            stem = token.removesuffix(word_suffix)
            return stem.translate(code_point_to_byte).encode("latin-1") + b" " * (
                stem != token
            )

        id_to_token = {
            token_id: token for token, token_id in (token_to_id | special_ids).items()
        }
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        return cls(
            normalizers=tuple(step["type"] for step in normalizers),
            word_pattern=word_pattern,
            special_pattern=regex.compile(f"({special_regex or '(?!)'})"),
            special_ids=special_ids,
            inner_ids=[token_to_id[char] for char in alphabet],
            final_ids=[token_to_id[char + word_suffix] for char in alphabet],
            merges=[
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in merge_pairs
            ],
            texts=[decode_token(token) for token in tokens],
            names=[token.encode() for token in tokens],
            has_decoder=config["decoder"] is not None,
        )

    def words(self, text: str) -> Iterator[bytes | int]:
        """Pre-tokenize a text, yielding normalized UTF-8 words and special token IDs in order."""
        for part in self.special_pattern.split(text):
            if part in self.special_ids:
                yield self.special_ids[part]
                continue
            for step in self.normalizers:
                part = characters.normalized(step, part)
            yield from characters.split_words(self.word_pattern, part)


def _build_byte_alphabet() -> list[str]:
    """Return the printable character that represents each byte in token strings."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(fallback_code_points))
        for byte in range(256)
    ]


def _get_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")


def _check_supported(config: dict, normalizers: list[dict]) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    component_types = {
        model.get("type", "BPE"),
        decoder["type"],
        *(step["type"] for step in normalizers),
    }
    unsupported = component_types - {"BPE", "ByteLevel", "NFC", "NFD", "Lowercase"}
    unsupported |= set(
        filter(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for token in config["added_tokens"]:
        unsupported |= set(filter(token.get, ("single_word", "lstrip", "rstrip")))
        if normalizers and token.get("normalized"):
            unsupported.add("normalized")
    if unsupported:
        raise ValueError(f"Unsupported tokenizer settings: {sorted(unsupported)}")
