"""Test template-based decontamination on synthetic benchmark questions."""

from filmloom.llm.decontamination import decontaminate, find_contamination
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose
from tests.support import create_df, to_sorted_tuples

QUESTION = (
    "{} walks {} {} to the market and meets {} on the way. Then {} buys {} pears and gives half of "
    "them to {}. How many pears are left in the basket?"
)
ORIGINAL = QUESTION.format("Ann", "3", "miles", "Bob", "Ann", "12", "Bob")
SHORT = "Which river runs through ancient Zorvia?"
NUMBERS = "2 3 5 7 11 13 17 19 23 29 31 37 41 43"
BENCHMARK_ITEMS = [
    (1, ORIGINAL),
    (2, ORIGINAL),
    (3, SHORT),
    (4, NUMBERS),
    (5, "Too short"),
    (6, None),
    (7, ""),
]

CONTAMINATED_CASES = {
    "verbatim": (ORIGINAL, 1),
    "shouted": (ORIGINAL.upper().replace(" ", "!! "), 1),
    "lower-cased": (ORIGINAL.lower().replace(" ", " "), 1),
    "new parameters": (
        QUESTION.format("Zoë", "4.5", "km", "Raj", "Zoë", "twenty", "Raj"),
        1,
    ),
    "swapped names": (
        QUESTION.format("Bob", "3", "miles", "Ann", "Bob", "1,200", "Ann"),
        1,
    ),
    "a long part": (" ".join(ORIGINAL.split()[5:21]), 1),
    "short item": (SHORT.replace("Zorvia", "Melmark"), 3),
    "same numbers": (NUMBERS, 4),
}
CLEAN_CASES = {
    "one name becomes two": QUESTION.format("Zoë", "4", "km", "Raj", "Eve", "9", "Tim"),
    "two names become one": QUESTION.format("Zoë", "4", "km", "Zoë", "Zoë", "9", "Zoë"),
    "a common phrase": "How many pears are left in the basket?",
    "other numbers": " ".join(map(str, range(40))),
    "too short": "Too short",
}


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, "item_id long, text string", items)


def test_detects_template_variants_and_ignores_inconsistent_substitutions(spark):
    passages = [
        *(text for text, _ in CONTAMINATED_CASES.values()),
        *CLEAN_CASES.values(),
    ]
    texts = [
        f"{generate_prose(i, 30)} {passage} {generate_prose(-i, 30)}"
        for i, passage in enumerate(passages)
    ]
    matches = collect_by_id(
        find_contamination(documents(spark, texts + EDGE_CASE_TEXTS), benchmark(spark))
    )
    case_names = [*CONTAMINATED_CASES, *CLEAN_CASES]
    assert {case_names[doc_id]: row["item_id"] for doc_id, row in matches.items()} == {
        name: item_id for name, (_, item_id) in CONTAMINATED_CASES.items()
    }
    verbatim = matches[case_names.index("verbatim")]
    variant = matches[case_names.index("new parameters")]
    assert verbatim["verbatim_words"] == verbatim["item_words"] == len(ORIGINAL.split())
    assert variant["matched_words"] == verbatim["item_words"]
    assert variant["verbatim_words"] == 8


def test_matches_item_at_end_of_long_document_but_not_across_documents(spark):
    prefix, suffix = SHORT.split(" through")
    df = documents(
        spark,
        [f"{generate_prose(1, 500) * 700} {SHORT}", prefix, f" through{suffix}", None],
    )
    clean_df = decontaminate(df.union(df), benchmark(spark))
    assert clean_df.columns == df.columns
    assert to_sorted_tuples(clean_df, "doc_id") == [(1,), (1,), (2,), (2,), (3,), (3,)]


def test_rows_with_null_ids_are_filtered_independently(spark):
    null_id_rows = [(None, ORIGINAL), (None, "fine"), (None, None)]
    df = create_df(spark, "doc_id long, text string", null_id_rows)
    assert to_sorted_tuples(decontaminate(df, benchmark(spark))) == [
        (None, None),
        (None, "fine"),
    ]


def test_empty_inputs_return_no_matches(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).count() == 0
    assert (
        find_contamination(documents(spark, [ORIGINAL]), benchmark(spark, [])).count()
        == 0
    )
