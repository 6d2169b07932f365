"""Helpers for building small corpora. All texts, names and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 345",
    "Ünï cödé 日本語 🙂",
    "a\x00b",
    "İ ΟΔΟΣ ß",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    bytes start stop key count label words fingerprint spans row id value pattern bucket width
    payload refers_to score weight node shift
""".split()

SYLLABLES = {
    "north": "sk jor ul ven tra ki ost rud fja berg".split(),
    "south": "ma ri ña lo que za ti bue ción del".split(),
    "east": "по ра ски ве ну да жи тор ля ко".split(),
    "west": "wy dd gwe ll ych pw rh aeth cw ff".split(),
}


def generate_prose(seed: int, num_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with zero-based IDs and extra columns with conflicting names."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", enumerate(texts))
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
