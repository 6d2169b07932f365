"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from filmloom.history.queries import top_10_tenure
from filmloom.quality.queries import missed_releases
from filmloom.reports import queries
from tests.support import sort_rows, to_sorted_tuples, parse_utc, write_archive


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *columns: str, **sources) -> list[tuple]:
        return to_sorted_tuples(
            query(spark, write_archive(tmp_path, sources)), *columns
        )

    return run_query


def polls(*rows: tuple, **fields) -> list[dict]:
    """Build poll records from (movie ID, day of December, popularity) tuples."""
    return [
        {"poll_id": poll_id, "id": movie_id, "popularity": popularity, **fields}
        | dict.fromkeys(["polled_at", "landed_at"], parse_utc(f"2024-12-{day:02}"))
        for poll_id, (movie_id, day, popularity) in enumerate(rows)
    ]


def test_genre_pairs(run):
    rows = [
        ("War,Drama", 1.0),
        ("Drama,War,War", 3.0),
        ("Drama", 5.0),
        ("Music", 7.0),
        ("", 9.0),
    ]
    movies = [
        {"movie_id": n, "genre_ids": g, "popularity": p}
        for n, (g, p) in enumerate(rows)
    ]
    assert run(queries.genre_pairs, raw_movies=movies) == [
        ("Drama", "War", 2, 2.0, 8 / 6)
    ]


def test_cube_counts_each_movie_once_in_subtotals_across_genres(run):
    movies = [
        {
            "movie_id": 1,
            "title": "Harbor",
            "original_language": "en",
            "popularity": 2.0,
        },
        {"movie_id": 2, "title": "Other", "original_language": "en", "popularity": 4.0},
    ]
    titles = [
        {"tconst": g, "primary_title": "Harbor", "genres": g}
        for g in ("War", "Drama,War")
    ]
    columns = ("grouped_by", "genre", "movie_count", "avg_popularity")
    actual = run(
        queries.genre_language_year_cube, *columns, raw_movies=movies, raw_titles=titles
    )
    per_genre = [(None, 1, 4.0), ("Drama", 1, 2.0), ("War", 1, 2.0)]
    expected = [(grouping_set, None, 2, 3.0) for grouping_set in ("", "l", "y", "ly")]
    expected += [
        (grouping_set, *row)
        for grouping_set in ("g", "gl", "gy", "gly")
        for row in per_genre
    ]
    assert actual == sort_rows(expected)


def test_listing_stint_ends_when_gap_exceeds_seven_days(run):
    poll_rows = polls(
        (7, 1, 2.0), (7, 1, 3.0), (7, 8, 1.0), (7, 16, 0.0), region_code="US"
    )
    assert run(queries.listing_stints, listing_polls=[*poll_rows, poll_rows[0]]) == [
        (7, "US", date(2024, 12, 1), date(2024, 12, 8), 2, 3, 3.0),
        (7, "US", date(2024, 12, 16), date(2024, 12, 16), 1, 1, None),
    ]


def test_risers_compare_latest_polls_of_consecutive_weeks(run):
    rising = [
        (1, 2, 9.0),
        (1, 8, 2.0),
        (1, 9, 8.0),
        (1, 15, 5.0),
        (2, 3, 1.0),
        (2, 10, 4.0),
    ]
    falling_or_absent = [(3, 3, 5.0), (3, 10, 4.0), (4, 3, 1.0), (4, 17, 50.0)]
    actual = run(
        queries.weekly_popularity_risers,
        listing_polls=polls(*rising, *falling_or_absent),
    )
    week_start = date(2024, 12, 9)
    assert actual == [
        (week_start, 1, 1, 5.0, 2.0, 3.0),
        (week_start, 2, 2, 4.0, 1.0, 3.0),
    ]


def test_one_week_top_10_entry_breaks_streak_of_tenth_ranked_movie(run):
    since_june = {"valid_from": parse_utc("2024-06-01")}
    versions = [
        {"movie_id": n, "popularity": 20.0 - n, **since_june} for n in range(1, 11)
    ]
    one_week = {
        "valid_from": parse_utc("2024-06-15"),
        "valid_to": parse_utc("2024-06-23 12:00"),
    }
    versions.append({"movie_id": 99, "popularity": 50.0, **one_week})
    assert run(top_10_tenure, movie_versions=versions)[-2:] == [
        (10, 25, 10, date(2024, 6, 2), date(2024, 11, 24), 23),
        (99, 1, 1, date(2024, 6, 16), date(2024, 6, 16), 1),
    ]


def test_missed_releases_are_classified_by_reason(run):
    release_dates = [
        "soon",
        "2024-12-16",
        "2024-12-7",
        "2024-12-08",
        "2024-12-08",
        "2024-12-08",
    ]
    poll_rows = polls(*[(movie_id, 1, 1.0) for movie_id in range(6)])
    sources = {
        "listing_polls": [
            poll | {"release_date": day} for poll, day in zip(poll_rows, release_dates)
        ],
        "raw_movies": [{"movie_id": 4}],
        "movie_batches": [{"seq": 1, "load_date": date(2024, 12, 15), "movie_id": 5}],
    }
    reasons = ["no_date", "not_due", "no_load", "not_delivered"]
    assert run(missed_releases, "movie_id", "reason", **sources) == list(
        enumerate(reasons)
    )
