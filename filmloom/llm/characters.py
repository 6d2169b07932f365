"""Text normalization and splitting that match the ``tokenizers`` library's Unicode versions.

The library uses Unicode 9 for normalization, 16 for letter/number classes, and 17 for lowercasing.
These tables cover the differences from Python 3.13 and ``regex``; later versions may need updates.
"""

import re
import unicodedata
from collections.abc import Iterator

import regex

# Code points of combining marks added after Unicode 9.
_NEWER_UNICODE_MARKS = """
    7FD 898-89F 8CA-8D3 9FE C3C D3B-D3C EBA 1715 1ABF-1ACE 1DF6-1DFA A82C 10D24-10D27 10EAB-10EAC
    10EFD-10EFF 10F46-10F50 10F82-10F85 11070 1133B 1145E 11839-1183A 11930 1193D-1193E 11943 119E0
    11A34 11A47 11A99 11D42 11D44-11D45 11D97 11F41-11F42 16FF0-16FF1 1E08F 1E130-1E136 1E2AE
    1E2EC-1E2EF 1E4EC-1E4EF
"""

# Code points of letters and numbers added after Unicode 16.
_NEWER_UNICODE_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479
"""

# Uppercase-to-lowercase mappings added in Unicode 16 and 17.
_NEWER_UNICODE_LOWERCASE_MAP = {
    0x1C89: 0x1C8A,
    0xA7CB: 0x0264,
    **{upper: upper + 1 for upper in (0xA7CC, 0xA7CE, 0xA7D2, 0xA7D4, 0xA7DA)},
    0xA7DC: 0x019B,
    **{upper: upper + 32 for upper in range(0x10D50, 0x10D66)},
    **{upper: upper + 27 for upper in range(0x16EA0, 0x16EB9)},
}


def _compile_character_class(ranges: str) -> re.Pattern:
    char_ranges = re.sub(r"\w+", lambda match: chr(int(match[0], 16)), ranges)
    return re.compile(f"([{''.join(char_ranges.split())}])")


_LATER_MARK = _compile_character_class(_NEWER_UNICODE_MARKS)
_LATER_LETTER = _compile_character_class(_NEWER_UNICODE_LETTERS)


def normalized(step: str, text: str) -> str:
    """Apply one normalization step to the text: ``Lowercase``, ``NFC`` or ``NFD``."""
    if text.isascii():
        return text.lower() if step == "Lowercase" else text
    if step == "Lowercase":
        # Lowercasing is per character, so sigma never takes its word-final form.
        return text.replace("Σ", "σ").lower().translate(_NEWER_UNICODE_LOWERCASE_MAP)
    # Marks added after Unicode 9 stay in place and block reordering and composition across them.
    return "".join(
        [unicodedata.normalize(step, part) for part in _LATER_MARK.split(text)]
    )


def split_words(pattern: "regex.Pattern", text: str) -> Iterator[bytes]:
    """Yield matches as UTF-8, treating letters and numbers added after Unicode 16 as symbols."""
    masked_text = text if text.isascii() else _LATER_LETTER.sub("�", text)
    for match in pattern.finditer(masked_text):
        yield text[match.start() : match.end()].encode()
