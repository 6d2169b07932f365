"""Source data profiling without large shuffles: column statistics and frequent titles."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct
from pyspark.sql.types import AtomicType, StringType

from filmloom.frames import union_all
from filmloom.functions.sketches import distinct_estimate, build_distinct_sketch
from filmloom.sources.title_dumps import extract_well_formed_fields

FREQUENCY_THRESHOLD = 0.005


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and empty-string counts and estimated cardinality per scalar column.

    Each table is scanned once, and each task emits a single row.
    """
    return union_all(
        _profile_table(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def find_frequent_titles(
    lines: DataFrame, threshold: float = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Find the frequent titles in each dump and estimate their counts.

    A title is frequent if its share of the lines with a non-null title exceeds ``threshold``.

    Exact counts would shuffle nearly the whole dump. Instead, each task keeps a frequent-items
    sketch, sized so that the count error is at most a tenth of the threshold. No frequent title is
    missed, and none below four fifths of the threshold is reported.
    """
    cutoff = 0.9 * threshold
    top_k_expr = (
        f"approx_top_k(primary_title, {ceil(1.25 / threshold)}, {ceil(50 / threshold)})"
    )
    titles = extract_well_formed_fields(lines).filter("primary_title IS NOT NULL")
    dump_stats = titles.groupBy("dump_date").agg(
        expr("count(*) AS total_lines"), expr(f"{top_k_expr} AS leaders")
    )
    title_counts = dump_stats.selectExpr(
        "*", "inline(leaders) AS (primary_title, line_estimate)"
    )
    frequent = title_counts.filter(f"line_estimate > {cutoff} * total_lines")
    return frequent.select("dump_date", "primary_title", "total_lines", "line_estimate")


def _profile_table(df: DataFrame) -> DataFrame:
    profiles = []
    for field in df.schema.fields:
        if isinstance(field.dataType, AtomicType):
            column = col(field.name)
            is_string = isinstance(field.dataType, StringType)
            empty_count = (
                count_if(column == "") if is_string else lit(None).cast("long")
            )
            profile = struct(
                lit(field.name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(column.isNull()).alias("null_count"),
                empty_count.alias("empty_count"),
                distinct_estimate(build_distinct_sketch(column)).alias(
                    "distinct_estimate"
                ),
            )
            profiles.append(profile)
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
