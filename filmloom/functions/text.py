"""Title normalisation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    nullif,
    octet_length,
    reflect,
    regexp_replace,
    when,
)

from filmloom.functions import ColumnLike, to_column


def match_key(title: ColumnLike) -> Column:
    """Lowercase a title and strip accents, whitespace and punctuation; return null if empty.

    Spark has no Unicode NFKD function, but it bundles the ICU library for collations.
    Calling ICU via reflection keeps the work in the JVM. ASCII strings skip decomposition.
    """
    title = to_column(title)
    nfkd = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), title, lit(True)
    )
    decomposed = when(octet_length(title) != length(title), nfkd).otherwise(title)
    normalised = regexp_replace(lower(decomposed), r"[^\p{L}\p{Nd}]+", "")
    return nullif(normalised, lit(""))
