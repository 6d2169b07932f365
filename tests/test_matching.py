"""Compare matching jobs with brute-force results and check that master record IDs are stable."""

import unicodedata
from collections import defaultdict
from datetime import date, timedelta
from random import Random
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from filmloom import schemas
from filmloom.matching import one_to_one, queries
from filmloom.matching.duplicates import find_likely_duplicates
from filmloom.matching.master import resolve_id_redirects, refresh_films
from filmloom.matching.one_to_one import match_one_to_one
from filmloom.matching.queues import UNKNOWN_YEAR, pairs_of_name
from filmloom.models.staging import Staging
from tests.support import (
    create_df,
    records,
    run_sql_spec,
    read_source_rows,
    to_sorted_tuples,
)


def normalize_title(title: str | None) -> str:
    decomposed = unicodedata.normalize("NFKD", title or "").lower()
    return "".join(char for char in decomposed if char.isalpha() or char.isdecimal())


def gap(movie: dict, title: dict) -> int | None:
    if movie["release_date"] is None or title["start_year"] is None:
        return None
    return abs(movie["release_date"].year - title["start_year"])


def brute_force_best_matches(movies: list[dict], titles: list[dict]) -> list[tuple]:
    titles_by_key = defaultdict(list)
    for title in titles:
        titles_by_key[normalize_title(title["primary_title"]) or None].append(title)
    rows = []
    for movie in movies:
        name, candidates = (
            movie["title"],
            titles_by_key[normalize_title(movie["title"])],
        )
        ranked = sorted(
            (
                gap(movie, t) is None,
                gap(movie, t),
                t["primary_title"] != name,
                t["tconst"],
                t,
            )
            for t in candidates
        )
        matches = [
            (tconst, t["genres"], year_gap, not inexact)
            for _, year_gap, inexact, tconst, t in ranked
        ]
        rows.append(
            (movie["movie_id"], len(ranked), *(matches[0] if matches else [None] * 4))
        )
    return sorted(rows)


def brute_force_greedy_matches(movies: list[dict], titles: list[dict]) -> list[tuple]:
    candidates = sorted(
        (
            gap(movie, title) is None,
            gap(movie, title),
            movie["movie_id"],
            title["tconst"],
        )
        for movie in movies
        for title in titles
        if movie["title"] is not None and movie["title"] == title["primary_title"]
    )
    matched_ids, matches = set(), []
    for _, year_gap, movie_id, tconst in candidates:
        if not matched_ids & {movie_id, tconst}:
            matched_ids |= {movie_id, tconst}
            matches.append((movie_id, tconst, year_gap))
    return sorted(matches)


def make_movie(movie_id: int, name: str, year: int | None) -> dict:
    return {
        "movie_id": movie_id,
        "title": name,
        "release_date": year and date(year, 1, 1),
    }


def make_title(tconst: str, name: str, year: int | None) -> dict:
    return {"tconst": tconst, "primary_title": name, "start_year": year}


@pytest.fixture
def both_sides(archive):
    return read_source_rows(archive, "raw_movies"), read_source_rows(
        archive, "raw_titles"
    )


def test_best_title_match_equals_brute_force(spark, archive, both_sides):
    actual_df = queries.title_match_normalized(spark, archive)
    assert to_sorted_tuples(actual_df) == brute_force_best_matches(*both_sides)


def test_one_to_one_match_equals_brute_force(spark, archive, both_sides):
    actual = to_sorted_tuples(queries.one_to_one_title_match(spark, archive))
    assert [row[0] for row in actual] == sorted(
        movie["movie_id"] for movie in both_sides[0]
    )
    assert [
        row for row in actual if row[1:] != (None, None)
    ] == brute_force_greedy_matches(*both_sides)


YEARS = st.lists(st.none() | st.integers(2018, 2024), max_size=12)


@given(YEARS, YEARS)
def test_queue_matching_equals_greedy_matching(movie_years, title_years):
    movies = [make_movie(i, "x", year) for i, year in enumerate(movie_years)]
    titles = [make_title(f"t{i}", "x", year) for i, year in enumerate(title_years)]
    pairs = pairs_of_name(
        [{"id": i, "year": year or UNKNOWN_YEAR} for i, year in enumerate(movie_years)],
        [
            {"id": title["tconst"], "year": title["start_year"] or UNKNOWN_YEAR}
            for title in titles
        ],
    )
    expected = [row[:2] for row in brute_force_greedy_matches(movies, titles)]
    assert sorted((pair["movie_id"], pair["tconst"]) for pair in pairs) == expected


def test_one_to_one_handles_large_and_unbalanced_title_groups(spark):
    rng = Random(3)
    movie_years = [None, 2019, 2021, 2023]
    title_years = [None, 2018, 2020, 2022, 2023]
    movies = [
        make_movie(n, name, rng.choice(movie_years))
        for n, name in enumerate("a" * 50 + "bbc")
    ]
    titles = [
        make_title(f"t{n}", name, rng.choice(title_years))
        for n, name in enumerate("ab" * 45)
    ]
    input_dfs = create_df(spark, schemas.MOVIE, movies), create_df(
        spark, schemas.TITLE, titles
    )
    actual_df = match_one_to_one(*input_dfs, small_side=3, front=6)
    assert to_sorted_tuples(actual_df) == brute_force_greedy_matches(movies, titles)


@pytest.mark.parametrize("size", [60, 240])
def test_one_to_one_resolves_year_gap_ties_in_one_pass(spark, monkeypatch, size):
    years = {
        "movies in between": ([2020], [2019, 2021]),
        "titles in between": ([2018, 2022, 2020], [2020]),
        "undated titles": ([2001, 2002, 2003, None], [None]),
    }
    rng, names = Random(size), list(years) * size
    movies = [
        make_movie(n, name, rng.choice(years[name][0]))
        for n, name in enumerate(names[7:])
    ]
    titles = [
        make_title(f"t{n}", name, rng.choice(years[name][1]))
        for n, name in enumerate(names)
    ]
    movies += [make_movie(-n, "titles in between", 2018) for n in range(1, 10)]
    monkeypatch.setattr(
        one_to_one, "_plan_runs", plan_runs_spy := Mock(wraps=one_to_one._plan_runs)
    )
    input_dfs = create_df(spark, schemas.MOVIE, movies), create_df(
        spark, schemas.TITLE, titles
    )
    actual_df = match_one_to_one(*input_dfs, small_side=3, front=6)
    assert to_sorted_tuples(actual_df) == brute_force_greedy_matches(movies, titles)
    # The second pass only confirms that no candidates remain.
    assert plan_runs_spy.call_count == 2


def test_match_quality_counts_per_method(spark, archive, both_sides):
    reviews = sorted(
        read_source_rows(archive, "match_labels"), key=lambda row: row["review_id"]
    )
    labeled = [review for review in reviews if review["same_film"] is not None]
    labels = {
        (review["movie_id"], review["tconst"]): review["same_film"]
        for review in labeled
    }
    names = {movie["movie_id"]: movie["title"] for movie in both_sides[0]}
    names |= {title["tconst"]: title["primary_title"] for title in both_sides[1]}
    pairs_by_method = {
        "exact": {
            (m, t) for m, t in labels if names.get(m) == names.get(t) is not None
        },
        "normalized": {
            (row[0], row[2]) for row in brute_force_best_matches(*both_sides)
        },
        "one_to_one": {row[:2] for row in brute_force_greedy_matches(*both_sides)},
    }
    true_matches = {pair for pair, is_match in labels.items() if is_match}
    assert [
        row[:4] for row in to_sorted_tuples(queries.title_match_quality(spark, archive))
    ] == [
        (
            method,
            len(pairs & true_matches),
            len(pairs & labels.keys() - true_matches),
            len(true_matches - pairs),
        )
        for method, pairs in pairs_by_method.items()
    ]


def test_finds_duplicates_and_ignores_distinct_movies_with_same_title(spark):
    def make_row(
        movie_id: int,
        name: str,
        day_offset: int,
        genres: str = "Drama,War",
        votes: int = 5,
    ):
        return (
            movie_id,
            name,
            date(2024, 1, 1) + timedelta(days=day_offset),
            "en",
            1.0,
            5.0,
            votes,
            genres,
        )

    duplicates = [
        make_row(1, "Harbor", 0),
        make_row(2, "HARBOR!", 3, "War,Drama", 9),
        make_row(3, "Harbor", 3),
    ]
    same_title = [make_row(4, "Harbor", 200), make_row(5, "Harbor", 0, "Comedy")]
    without_genres = [make_row(6, "Quay", 0, ""), make_row(7, "Quay", 0, "")]
    placeholders = [make_row(100 + n, "Untitled", n // 2) for n in range(40)]
    movies_df = create_df(
        spark, schemas.MOVIE, duplicates + same_title + without_genres + placeholders
    )
    actual = to_sorted_tuples(
        find_likely_duplicates(movies_df), "movie_id", "kept_id", "group_size"
    )
    assert actual == [(1, 2, 3), (2, 2, 3), (3, 2, 3)]


def test_both_records_of_rejected_pair_match_next_candidates(spark, warehouse):
    movies = [
        make_movie(1, "Harbor", 2024),
        make_movie(2, "Quay", 2024),
        make_movie(3, "Quay", 2023),
    ]
    titles = [make_title(key, "Harbor", 2024) for key in "AB"] + [
        make_title("C", "Quay", 2024)
    ]
    staging = Staging(
        create_df(spark, schemas.MOVIE, movies), create_df(spark, schemas.TITLE, titles)
    )
    reviews_df = create_df(
        spark, schemas.MATCH_LABEL, [(1, 1, "A", False), (2, 2, "C", False)]
    )
    films_df = refresh_films(warehouse, staging, reviews_df).read()
    assert to_sorted_tuples(films_df, "movie_id", "tconst") == [
        (None, "A"),
        (1, "B"),
        (2, None),
        (3, "C"),
    ]


def test_every_source_record_is_in_exactly_one_film(spark, archive):
    films = records(queries.movie_master_records(spark, archive))
    spec_by_column = {
        "movie_id": "movie_batch_upsert",
        "tconst": "title_catalogue_backfill",
    }
    for column, spec_name in spec_by_column.items():
        source_ids = sorted(
            (film[column],) for film in films if film[column] is not None
        )
        assert source_ids == to_sorted_tuples(run_sql_spec(archive, spec_name), column)
    ids = [
        film[name] for film in films for name in ("film_id", "merged_id") if film[name]
    ]
    assert len(ids) == len(set(ids))


def test_film_ids_are_stable_across_merges_renames_and_corrections(spark, warehouse):
    def upsert_and_refresh(movies=(), titles=(), reviews=()) -> list[tuple]:
        warehouse.movies.upsert(create_df(spark, schemas.STORED_MOVIE, movies))
        warehouse.titles.upsert(create_df(spark, schemas.TITLE, titles))
        reviews_df = create_df(spark, schemas.MATCH_LABEL, reviews)
        films_df = refresh_films(warehouse, Staging.of(warehouse), reviews_df).read()
        return to_sorted_tuples(films_df, "film_id", "movie_id", "tconst", "link")

    unmatched = ("film-tB", None, "B", None)
    titles = [make_title("A", "Harbor", 2024), make_title("B", "Harbor", 1990)]
    assert upsert_and_refresh(titles=titles) == [
        ("film-tA", None, "A", None),
        unmatched,
    ]
    assert upsert_and_refresh([make_movie(1, "HARBOR!", 2023)]) == [
        ("film-tA", 1, "A", "matched"),
        unmatched,
    ]
    assert upsert_and_refresh([make_movie(1, "Renamed", 2023)]) == [
        ("film-tA", 1, "A", "kept"),
        unmatched,
    ]
    assert ("film-m1", "film-tA") in to_sorted_tuples(
        resolve_id_redirects(warehouse.read("master.films"))
    )
    corrected = upsert_and_refresh(reviews=[(1, 1, "A", False), (2, 1, "B", True)])
    assert corrected == [("film-tA", None, "A", None), ("film-tB", 1, "B", "reviewed")]
    assert ("film-m1", "film-tB") in to_sorted_tuples(
        resolve_id_redirects(warehouse.read("master.films"))
    )
