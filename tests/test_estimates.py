"""Test that sketch-based queries stay within their error bounds relative to exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from filmloom.quality.profile import find_frequent_titles, profile_columns
from filmloom.quality.queries import (
    PROFILED_SOURCES,
    approx_frequent_titles,
    source_column_profile,
)
from filmloom.reports.queries import approx_distinct_movies, approx_popularity_quantiles
from filmloom.schemas import STRING
from filmloom.sources.archive import SOURCES
from tests.support import records, run_sql_spec, read_source_rows, to_sorted_tuples


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_movies(spark, archive):
    ids_by_group = defaultdict(list, {("all", None, None): []})
    for poll in read_source_rows(archive, "listing_polls"):
        week = poll["polled_at"].date() - timedelta(days=poll["polled_at"].weekday())
        if poll["id"] is not None:
            ids_by_group["week_language", week, poll["original_language"]].append(
                poll["id"]
            )
            ids_by_group["week", week, None].append(poll["id"])
            ids_by_group["all", None, None].append(poll["id"])
    actual = to_sorted_tuples(approx_distinct_movies(spark, archive))
    assert len(actual) == len(ids_by_group)
    assert {row[:3]: row[3:] for row in actual} == {
        group: (len(movie_ids), approx_count(len(set(movie_ids))))
        for group, movie_ids in ids_by_group.items()
    }


def test_popularity_quantiles(spark, archive):
    names = {
        row["genre_code"]: row["genre_name"]
        for row in read_source_rows(archive, "genre_names")
    }
    values = defaultdict(list)
    for poll in records(run_sql_spec(archive, "distinct_polls")):
        if (poll["popularity"] or 0) > 0:
            for code in set(poll["genre_ids"] or []) & names.keys():
                values[code].append(poll["popularity"])
    actual = to_sorted_tuples(approx_popularity_quantiles(spark, archive))
    assert [row[:3] for row in actual] == [
        (c, names[c], len(values[c])) for c in sorted(values)
    ]
    for code, _, count, *quantiles in actual:
        sorted_values = sorted(values[code])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in sorted_values
            assert bisect_left(sorted_values, value) / count <= probability + 0.005
            assert bisect_right(sorted_values, value) / count >= probability - 0.005


def test_frequent_titles(spark, archive):
    lines = records(run_sql_spec(archive, "dump_fields"))
    valid_lines = [
        line for line in lines if line["well_formed"] and line["primary_title"]
    ]
    totals = Counter(line["dump_date"] for line in valid_lines)
    counts = Counter((line["dump_date"], line["primary_title"]) for line in valid_lines)
    actual = to_sorted_tuples(approx_frequent_titles(spark, archive))
    frequent = {key for key, count in counts.items() if count > 0.005 * totals[key[0]]}
    assert frequent <= {row[:2] for row in actual}
    for day, title, total, estimate in actual:
        assert total == totals[day]
        assert counts[day, title] >= 0.004 * total
        assert abs(estimate - counts[day, title]) <= 0.001 * total


def test_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = "if(id % 1000 < 5 OR id = 9, 'In', if(id % 1000 > 996, 'Out', name))"
    lines = (
        spark.range(400_000)
        .selectExpr("*", "string(id) AS name")
        .selectExpr(
            "id + 2 AS line_no",
            "DATE '2024-12-04' AS dump_date",
            rf"'t\tshort\t' || {title_expr} || repeat('\t', 6) AS line_text",
        )
    )
    [(_, frequent_title, total, estimate)] = to_sorted_tuples(
        find_frequent_titles(lines)
    )
    assert (frequent_title, total, estimate) == (
        "In",
        400_000,
        pytest.approx(2001, abs=400),
    )


def test_column_profile(spark, archive):
    actual = records(source_column_profile(spark, archive))
    assert (
        len({(row["table_name"], row["column_name"]) for row in actual})
        == len(actual)
        == 30
    )
    sources = {name: read_source_rows(archive, name) for name in PROFILED_SOURCES}
    for profile in actual:
        values = [row[profile["column_name"]] for row in sources[profile["table_name"]]]
        assert (profile["row_count"], profile["null_count"]) == (
            len(values),
            values.count(None),
        )
        assert profile["distinct_estimate"] == approx_count(len(set(values) - {None}))
        is_string = (
            SOURCES[profile["table_name"]][profile["column_name"]].dataType == STRING
        )
        assert profile["empty_count"] == (values.count("") if is_string else None)


def test_distinct_estimate_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(600_000).selectExpr("id", "string(id % 70000) AS text")
    actual = to_sorted_tuples(
        profile_columns({"t": df}), "column_name", "distinct_estimate"
    )
    assert actual == [("id", approx_count(600_000)), ("text", approx_count(70_000))]
