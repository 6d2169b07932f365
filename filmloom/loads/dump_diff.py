"""Diff consecutive full dumps so that only changed rows need loading."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    map_from_arrays,
    min_by,
    struct,
    try_element_at,
    when,
)

from filmloom.frames import collect_distinct_dates
from filmloom.functions.changes import concat_flags
from filmloom.functions.dates import date_array
from filmloom.sources.title_dumps import FIELDS, LINE_KEY, extract_well_formed_fields

_COMPARED_FIELDS = {header: name for header, name in FIELDS.items() if name != "tconst"}


def diff_dumps(lines: DataFrame) -> DataFrame:
    """Return the titles added, removed or changed in each dump, comparing fields as raw strings.

    Each line is the new side of its own dump's comparison and the old side of the next dump's.
    A single aggregation then selects the first line per title on each side, avoiding a join.
    """
    dates = collect_distinct_dates(lines, "dump_date")
    next_date_map = map_from_arrays(date_array(dates[:-1]), date_array(dates[1:]))
    current_dump_date = when(
        array_contains(date_array(dates[1:]), col("dump_date")), col("dump_date")
    )
    comparison_dates = array(
        current_dump_date, try_element_at(next_date_map, col("dump_date"))
    )
    comparison_rows = (
        extract_well_formed_fields(lines)
        .withColumn("compared_on", explode(comparison_dates))
        .filter("tconst IS NOT NULL AND compared_on IS NOT NULL")
    )
    fields = struct(*_COMPARED_FIELDS.values())
    position = struct(*LINE_KEY)
    is_new = col("compared_on") == col("dump_date")
    pairs = comparison_rows.groupBy("compared_on", "tconst").agg(
        min_by(fields, when(~is_new, position)).alias("old"),
        min_by(fields, when(is_new, position)).alias("new"),
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    change_flags = {
        header: ~old[name].eqNullSafe(new[name])
        for header, name in _COMPARED_FIELDS.items()
    }
    return pairs.filter(~old.eqNullSafe(new)).select(
        col("compared_on").alias("dump_date"),
        "tconst",
        change_type.alias("change_type"),
        when(old != new, concat_flags(change_flags))
        .otherwise("")
        .alias("changed_fields"),
        coalesce(new, old)["primary_title"].alias("primary_title"),
    )
