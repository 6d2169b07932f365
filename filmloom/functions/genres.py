"""Parsing of the comma-separated genre strings stored by both sources."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    lit,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from filmloom.functions import ColumnLike

# Maps dump genre names to their API equivalents where the two differ.
API_GENRE_ALIASES = {"Sci-Fi": "Science Fiction"}

_MISSING_GENRE_VALUES = ("", "\\N")


def genre_pieces(text: ColumnLike) -> Column:
    """Split on commas, keeping whitespace, empty tokens and duplicates. Null input returns null."""
    return split(text, ",")


def distinct_genres(text: ColumnLike) -> Column:
    """Return distinct non-empty genres, sorted but untrimmed. Null input returns an empty array."""
    genres = array_remove(genre_pieces(coalesce(text, lit(""))), "")
    return sort_array(array_distinct(genres))


def canonical_genres(text: ColumnLike) -> Column:
    """Return distinct genres, trimmed and mapped to API names for comparison across sources."""

    def normalise_genre(genre: Column) -> Column:
        trimmed = normalised = trim(genre)
        for dump_name, api_name in API_GENRE_ALIASES.items():
            normalised = when(trimmed == dump_name, api_name).otherwise(normalised)
        return normalised

    genres = transform(genre_pieces(coalesce(text, lit(""))), normalise_genre)
    return array_except(genres, lit(list(_MISSING_GENRE_VALUES)))
