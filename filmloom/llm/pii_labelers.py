"""PII patterns and the weak supervision labeling functions that vote on each candidate.

Checks are SQL predicates on a candidate's ``value``, its ``digits``, and the text ``before`` and
``after`` it. The patterns never backtrack or recurse, so they run in linear time on any input.
"""

from typing import NamedTuple

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = """
    Alice Ana Andrew Anna Anne Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma François Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John
    José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Luis Manuel Maria María Marie Mark Mary
    Matthew Michael Michel Monika Nathalie Patricia Paul Peter Pierre Richard Robert Sabine Sarah
    Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()

# Words that mark a capitalized phrase as a place, an organization or a document.
IMPERSONAL_WORDS = """
    Airport Avenue Bank Church City College Commons Company County Foundation Hospital Inc Institute
    Lake License Museum Park Prize River Road Saint San School Software Street University
""".split()

# Personal email providers, and role-based mailboxes that do not identify an individual.
MAIL_PROVIDERS = "aol|gmail|gmx|hotmail|icloud|outlook|proton|protonmail|yahoo"
ROLE_MAILBOXES = "admin|contact|info|no-?reply|sales|support|webmaster"

# English street suffixes.
STREET_TYPES = "Ave|Avenue|Boulevard|Drive|Lane|Rd|Road|Street"

# Honorifics and other words that commonly precede a name.
NAME_PREFIXES = (
    "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra|Dear|Contact|Patient|Signed|Name"
)

# Context keywords indicating that the following number is not a personal identifier.
IMPERSONAL_CUES = (
    "build|invoice|isbn|order|part|release|section|serial|sku|tracking|version"
)

_MAILBOX = "[A-Za-z0-9._%+-]"
_CAPITALIZED = r"\p{Lu}\p{Ll}++"
_LUHN_SUM = """aggregate(
    transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, term) -> total + term % 10 + int(term > 9))"""
_IBAN_REMAINDER = """aggregate(
    transform(split(replace(substr(value, 5) || left(value, 4), ' '), ''),
                  letter -> int(conv(letter, 36, 10))),
    0, (rest, n) -> (rest * if(n > 9, 100, 10) + n) % 97)"""


class Pattern(NamedTuple):
    """The regex and validation rules for one format of a PII kind."""

    kind: str
    regex: str
    # Cheap prefilter on ``text`` and ``has_digit``; must hold for every text that has a match.
    requires: str
    # Context keywords that typically precede this kind of PII.
    cues: str
    # Whether the value passes validation for its kind; null if there are no checks.
    is_well_formed: str = "boolean(null)"
    # Whether a gazetteer lists the value as personal or non-personal, respectively.
    is_listed: str = "false"
    is_impersonal: str = "false"
    # A well-formed match of a strict pattern is always PII, regardless of the votes.
    is_strict: bool = False


def _contains_any_word(words: list[str]) -> str:
    return f"arrays_overlap(split(value, ' '), array({', '.join(map(repr, words))}))"


_MAIL_CUES = "e-?mail|mail|write|contact|reach"
_PHONE_CUES = "call|fax|mobile|phone|reach|tel|telephone"

PATTERNS = (
    Pattern(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        requires="contains(text, '@')",
        cues=_MAIL_CUES,
        is_well_formed="true",
        is_listed=f"value RLIKE '(?i)@({MAIL_PROVIDERS})[.]'",
        is_impersonal=f"value RLIKE '(?i)^({ROLE_MAILBOXES})@'",
        is_strict=True,
    ),
    Pattern(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        requires="has_digit",
        cues="address|client|from|host|ip",
        is_well_formed="forall(split(value, '[.]'), n -> (try_cast(n AS int) <= 255) <=> true)",
        is_impersonal="value RLIKE '^(0|10|127|192[.]168)[.]'",
        is_strict=True,
    ),
    Pattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){13,}+",
        requires="has_digit",
        cues="amex|card|credit|mastercard|visa",
        is_well_formed=f"if(length(digits) <= 19, {_LUHN_SUM} % 10 = 0, false)",
        is_listed="digits RLIKE '^(3[47].{13}|4.{15}|5[1-5].{14}|6011.{12})$'",
        is_strict=True,
    ),
    Pattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        requires="has_digit",
        cues=_PHONE_CUES,
        is_well_formed="length(digits) BETWEEN 10 AND 15",
        is_listed="value RLIKE '^[+](1|33|34|44|49)[ (-]'",
        is_strict=True,
    ),
    Pattern(
        "phone",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
        requires="has_digit",
        cues=_PHONE_CUES,
        is_well_formed="nullif(value RLIKE '^[(]?[2-9].*-', false)",
    ),
    Pattern(
        "email",
        rf"(?<!{_MAILBOX}){_MAILBOX}++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        requires="contains(text, '[at]') OR contains(text, '(at)')",
        cues=_MAIL_CUES,
        is_well_formed="value RLIKE '[A-Za-z]{2}$'",
        is_listed=f"value RLIKE '(?i)({MAIL_PROVIDERS})'",
        is_impersonal=f"value RLIKE '(?i)^({ROLE_MAILBOXES})[^a-z.]'",
    ),
    Pattern(
        "national_id",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        requires="has_digit",
        cues="social security|ssn|taxpayer",
        is_well_formed="NOT value RLIKE '^(000|666|9)|-00-|0000$'",
    ),
    Pattern(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[A-Z0-9]{1,3}+\b)?",
        requires="has_digit",
        cues="account|bank|iban|transfer",
        is_well_formed=f"{_IBAN_REMAINDER} = 1",
        is_listed="left(value, 2) IN ('AT', 'BE', 'CH', 'DE', 'ES', 'FR', 'GB', 'IT', 'NL')",
    ),
    Pattern(
        "birth_date",
        r"[0-9](?:[0-9]{3}-[01][0-9]-[0-3][0-9]|[0-9]?[./][0-3]?[0-9][./][12][0-9]{3})",
        requires="has_digit",
        cues="birth|birthday|born|dob",
    ),
    Pattern(
        "address",
        rf"[0-9]{{1,5}}+(?: {_CAPITALIZED}){{1,3}} (?:{STREET_TYPES})\b",
        requires="has_digit",
        cues="address|deliver|lives|living|resides|ship",
        is_listed="true",
    ),
    Pattern(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!{NAME_PREFIXES})(?: {_CAPITALIZED})++",
        requires="true",
        cues=rf"(?:{NAME_PREFIXES})(?=(?: is|[.:,])? $)",
        is_well_formed="if(size(split(value, ' ')) > 4, false, null)",
        is_listed=_contains_any_word(GIVEN_NAMES),
        is_impersonal=_contains_any_word(IMPERSONAL_WORDS),
    ),
)

KINDS = tuple(dict.fromkeys(pattern.kind for pattern in PATTERNS))


def case_by_pattern(exprs: list[str]) -> str:
    """Build a SQL CASE on the ``pattern`` column, given one expression per ``PATTERNS`` entry."""
    cases = " ".join(f"WHEN {index} THEN {expr}" for index, expr in enumerate(exprs))
    return f"CASE pattern {cases} END"


class Labeler(NamedTuple):
    """A labeling function: a SQL vote (1 PII, -1 not PII, 0 abstain) and its prior accuracy."""

    vote: str
    presumed_reliability: float


def _preceded_by(cues: str) -> str:
    return rf"before RLIKE r'(?i)\b(?:{cues})\b[^\n0-9]{{0,20}}$'"


LABELERS = {
    "form": Labeler("coalesce(2 * int(is_well_formed) - 1, 0)", 0.9),
    "inside_token": Labeler(
        r"-int(before RLIKE r'[\w/-]\z' OR after RLIKE r'^[./-]?\w')", 0.95
    ),
    "listed": Labeler(f"int({case_by_pattern([p.is_listed for p in PATTERNS])})", 0.75),
    "listed_impersonal": Labeler(
        f"-int({case_by_pattern([p.is_impersonal for p in PATTERNS])})", 0.95
    ),
    "cue": Labeler(
        f"int({case_by_pattern([_preceded_by(p.cues) for p in PATTERNS])})", 0.85
    ),
    "impersonal_cue": Labeler(f"-int({_preceded_by(IMPERSONAL_CUES)})", 0.95),
}
