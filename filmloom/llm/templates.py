"""Text templates: word sequences with typed placeholders for numbers, units and names.

Case, punctuation and spacing are ignored. Any capitalized word that is not a common function word
is a candidate name. Since this is only a heuristic, each word window is emitted in two variants:
with and without its names masked.
"""

from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from filmloom.llm import arrays

# A window with fewer fixed words would match tables of numbers and lists of names.
MIN_FIXED_WORDS = 4

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed and currency. Each also matches with a trailing "s".
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard yd mile mi
    mg g kg milligram gram kilogram ton tonne ounce oz pound lb
    ml milliliter millilitre liter litre cup pint quart gallon
    second sec minute min hour hr day week month year mph kph
    cent dollar euro yen usd eur gbp percent degree
""".split()

# English words that are capitalized at the start of a sentence but are not names.
FUNCTION_WORDS = """
    a an the this that these those each every all some
    i you he she it we they his her its our their there
    how what when where which who why if then and but or so
    after at before by for from in of on to with is are was were do does did
""".split()

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_DIGIT, _LETTER = 1, 2
_BYTE_CLASSES = bytes(
    _LETTER if byte > 127 or chr(byte).isalpha() else _DIGIT * chr(byte).isdigit()
    for byte in range(256)
)


class SlotType(IntEnum):
    """Placeholder type of a word, or ``FIXED`` for a literal word."""

    FIXED = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3


class TypedWords(NamedTuple):
    """Flattened word hashes and slot types for a batch of texts, with per-text offsets."""

    values: np.ndarray
    slots: np.ndarray
    offsets: np.ndarray


def extract_typed_words(texts: pa.Array) -> TypedWords:
    """Split texts into typed words: runs of letters, or of digits with inner periods and commas."""
    cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pN\pM]", " ")
    data, offsets = arrays.flatten_bytes(cleaned_texts)
    classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASSES), np.uint8)
    digit_positions = np.flatnonzero(classes == _DIGIT)
    digit_gaps = digit_positions[:-1][np.diff(digit_positions) == 2] + 1
    digit_gaps = digit_gaps[
        ~np.isin(digit_gaps, offsets) & ~np.isin(digit_gaps + 1, offsets)
    ]
    classes[digit_gaps[np.isin(data[digit_gaps], list(b".,"))]] = _DIGIT

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = classes[boundaries[:-1]] > 0
    encoded = pc.dictionary_encode(
        arrays.unflatten_bytes(data, boundaries).filter(is_word)
    )
    casefolded_words = pc.utf8_lower(encoded.dictionary)
    word_indices = encoded.indices.to_numpy()
    casefolded_words = pc.replace_substring(casefolded_words, "ß", "ss")
    hashes = pd.util.hash_array(
        casefolded_words.to_numpy(zero_copy_only=False), categorize=False
    )
    slots = _classify_slots(encoded.dictionary, casefolded_words)
    return TypedWords(
        hashes[word_indices],
        slots[word_indices],
        np.searchsorted(boundaries[:-1][is_word], offsets),
    )


def iter_template_windows(
    words: TypedWords, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (window starts, window hashes, slot types of all words) for each template variant.

    A window with too few fixed words is left unmasked, so it only matches the same word sequence.
    """
    remaining_words = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
        len(words.values)
    )
    starts = np.flatnonzero(remaining_words >= width)

    def count_fixed_words(slots: np.ndarray) -> np.ndarray:
        prefix_sums = arrays.sizes_to_offsets(slots == SlotType.FIXED)
        return prefix_sums[starts + width] - prefix_sums[starts]

    slots_names_kept = np.where(
        words.slots == SlotType.NAME, np.int8(SlotType.FIXED), words.slots
    )
    num_fixed = count_fixed_words(words.slots)
    num_fixed_names_kept = count_fixed_words(slots_names_kept)
    variants = [
        (
            words.slots,
            (num_fixed >= MIN_FIXED_WORDS) & (num_fixed < num_fixed_names_kept),
        ),
        (slots_names_kept, num_fixed_names_kept >= MIN_FIXED_WORDS),
        (np.zeros_like(slots_names_kept), num_fixed_names_kept < MIN_FIXED_WORDS),
    ]
    for slots, is_applicable in variants:
        if len(selected_starts := starts[is_applicable]):
            symbols = np.where(
                slots == SlotType.FIXED, words.values, slots.astype(np.uint64)
            )
            hashes = np.zeros(len(symbols) - width + 1, np.uint64)
            for offset in range(width):
                hashes += symbols[offset : offset + len(hashes)]
                hashes *= _HASH_BASE
            yield selected_starts, hashes[selected_starts], slots


def _classify_slots(original_words: pa.Array, casefolded_words: pa.Array) -> np.ndarray:
    def is_in(words: list[str]) -> pa.Array:
        return pc.is_in(casefolded_words, pa.array(words))

    conditions = {
        SlotType.NUMBER: pc.or_(pc.less(casefolded_words, ":"), is_in(NUMBER_WORDS)),
        SlotType.UNIT: is_in([*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)]),
        SlotType.NAME: pc.and_not(
            pc.utf8_is_title(original_words), is_in(FUNCTION_WORDS)
        ),
    }
    masks = [
        condition.to_numpy(zero_copy_only=False) for condition in conditions.values()
    ]
    return np.select(masks, list(conditions), SlotType.FIXED).astype(np.int8)
