"""Test imputation of missing measures: imputed values must be in range, and all others exact."""

import pyarrow as pa
import pytest
from filmloom.plans.queries import weekly_refresh
from tests.support import assert_same_rows, records, run_sql_spec

RANGES = {
    "popularity": range(1, 11),
    "vote_average": range(1, 11),
    "vote_count": range(1, 21),
}


def assert_same_rows_except_filled(
    actual: pa.Table, unfilled: pa.Table, key: str
) -> None:
    rows = records(actual)
    expected = {row[key]: row for row in records(unfilled)}
    for row in rows:
        is_loaded = row.get("run_id", "any") is not None
        for measure, valid_range in RANGES.items():
            if is_loaded and expected[row[key]][measure] is None:
                assert row[measure] in valid_range
                row[measure] = None
    assert_same_rows(pa.Table.from_pylist(rows, actual.schema), unfilled)


def test_refreshed_genre_popularity_is_within_imputation_bounds(spark, archive):
    bound_rows = records(run_sql_spec(archive, "refreshed_genre_bounds"))
    bounds = {row["genre_name"]: row for row in bound_rows}
    actual = records(weekly_refresh(spark, archive))
    assert sorted(row["genre_name"] for row in actual) == sorted(bounds)
    for row in actual:
        bound = bounds[row["genre_name"]]
        tolerance = 1e-9 * abs(row["avg_popularity"])
        assert row["movie_count"] == bound["movie_count"]
        assert (
            bound["lowest"] - tolerance
            <= row["avg_popularity"]
            <= bound["highest"] + tolerance
        )
