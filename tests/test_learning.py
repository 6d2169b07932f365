"""Test the ML models for holdout accuracy, data leakage and edge-case inputs."""

from math import exp, log, sqrt
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from filmloom import schemas
from filmloom.functions.dates import week_start
from filmloom.learning import queries
from filmloom.learning.effects import fit_effects
from filmloom.learning.forecast import forecast_last_week
from filmloom.learning.matcher import predict_match_probabilities
from filmloom.learning.overviews import predict_genres
from filmloom.learning.ratings import predict_ratings
from filmloom.models.queries import read_archived_staging
from filmloom.session import settings
from filmloom.sources.archive import read_source
from filmloom.sources.genre_names import read_genre_names
from tests.support import (
    assert_same_rows,
    create_df,
    records,
    run_sql_spec,
    run_sql,
    read_source_rows,
    to_sorted_tuples,
)


def test_effects_match_closed_form_ridge_solution(spark, archive):
    movies = [
        row for row in read_source_rows(archive, "raw_movies") if row["popularity"] > 0
    ]
    terms_per_movie = [
        {("base", None), ("language", movie["original_language"])}
        | {("genre", genre) for genre in (movie["genre_ids"] or "").split(",") if genre}
        for movie in movies
    ]
    terms = list(set().union(*terms_per_movie))
    design = np.array(
        [[term in movie_terms for term in terms] for movie_terms in terms_per_movie],
        dtype=float,
    )
    expected = {}
    if movies:
        penalty = np.diag([float(kind != "base") for kind, _ in terms])
        targets = [log(movie["popularity"]) for movie in movies]
        coefficients = np.linalg.solve(design.T @ design + penalty, design.T @ targets)
        for term, count, coefficient in zip(terms, design.sum(axis=0), coefficients):
            expected[term] = (count, pytest.approx(exp(coefficient), rel=1e-8))
    actual = to_sorted_tuples(queries.genre_language_effects(spark, archive))
    assert {row[:2]: row[2:] for row in actual} == expected


@pytest.mark.parametrize(("terms", "broadcast_limit"), [(5000, "10mb"), (6, "-1")])
def test_fitted_effects_have_zero_gradient_regardless_of_model_size(
    spark, terms, broadcast_limit
):
    rng = np.random.default_rng(0)
    term_indices = (rng.integers(terms, size=(4 * terms, 1)) + [0, 1, 3]) % terms
    targets = rng.normal(size=len(term_indices))
    examples = zip(term_indices.astype(str).tolist(), targets.tolist(), strict=True)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        model = fit_effects(
            create_df(spark, "terms array<string>, target double", examples), penalty=2
        )
    coefficients = dict(to_sorted_tuples(model.table, "term", "value"))
    effects = np.array([coefficients.get(str(i), 0) for i in range(terms)])
    residuals = coefficients["base"] + effects[term_indices].sum(axis=1) - targets
    gradient = (
        np.bincount(term_indices.ravel(), np.repeat(residuals, 3), terms) + 2 * effects
    )
    assert max(abs(residuals.sum()), *np.abs(gradient)) < 1e-8


def test_predicts_rating_for_every_listed_movie(spark, archive):
    actual = queries.learned_vote_fill(spark, archive).toArrow()
    expected = [
        (poll["id"], poll["id"] % 5 == 0, max(poll["vote_average"] or 0, 0) or None)
        for poll in records(run_sql_spec(archive, "latest_polls"))
    ]
    assert to_sorted_tuples(actual, "movie_id", "held_out", "observed") == sorted(
        expected
    )
    assert all(0 <= row["predicted"] <= 10 for row in records(actual))


def test_rating_model_beats_mean_baseline_without_leakage(spark, large_archive):
    polls = read_source(spark, large_archive, "listing_polls")
    predictions = predict_ratings(polls).toArrow()
    rated_rows = [row for row in records(predictions) if row["observed"]]
    train_mean = mean(row["observed"] for row in rated_rows if not row["held_out"])
    holdout_rows = [row for row in rated_rows if row["held_out"]]
    rmse = sqrt(mean((row["predicted"] - row["observed"]) ** 2 for row in holdout_rows))
    assert rmse <= 0.85 * sqrt(
        mean((train_mean - row["observed"]) ** 2 for row in holdout_rows)
    )

    masked_polls = polls.withColumn(
        "vote_average", expr("if(id % 5 = 0, 1, vote_average)")
    )
    assert_same_rows(
        predict_ratings(masked_polls).drop("observed"),
        predictions.drop_columns("observed"),
    )


def test_predicts_genre_for_every_movie_with_overview(spark, archive):
    names = {
        row["genre_code"]: row["genre_name"]
        for row in read_source_rows(archive, "genre_names")
    }
    latest_polls = records(run_sql_spec(archive, "latest_polls"))
    polls = {row["id"]: row for row in latest_polls if row["overview"]}
    actual = to_sorted_tuples(queries.learned_genre_from_overview(spark, archive))
    assert [row[:3] for row in actual] == [
        (
            movie_id,
            movie_id % 5 == 0,
            bool(names.keys() & set(polls[movie_id]["genre_ids"] or [])),
        )
        for movie_id in sorted(polls)
    ]
    predictions = {
        (polls[movie_id]["overview"], genre) for movie_id, _, _, genre in actual
    }
    assert len(predictions) == len(dict(predictions))
    assert {genre for _, genre in predictions} <= set(names.values())


def test_genre_model_meets_accuracy_threshold_without_leakage(spark, large_archive):
    polls = read_source(spark, large_archive, "listing_polls")
    genre_names = read_source(spark, large_archive, "genre_names")
    codes = dict(to_sorted_tuples(genre_names, "genre_name", "genre_code"))
    labels = dict(
        to_sorted_tuples(run_sql_spec(large_archive, "latest_polls"), "id", "genre_ids")
    )
    predictions = predict_genres(polls, genre_names).toArrow()
    holdout_rows = [
        row for row in records(predictions) if row["held_out"] and row["labelled"]
    ]
    assert (
        mean(
            codes[row["predicted_genre"]] in labels[row["movie_id"]]
            for row in holdout_rows
        )
        >= 0.6
    )

    masked_polls = polls.withColumn(
        "genre_ids", expr("if(id % 5 = 0, array(37), genre_ids)")
    )
    masked_predictions = predict_genres(masked_polls, genre_names)
    assert_same_rows(
        masked_predictions.drop("labelled"), predictions.drop_columns("labelled")
    )


def test_genre_model_retains_rare_words_in_large_vocabulary(spark):
    frequent_words = " ".join(f"w{i}" for i in range(270_000))
    overviews = [
        (1, f"{frequent_words} {frequent_words}", [18, 37]),
        (2, "lasso", [37]),
        (3, "tear tear", [18]),
    ]
    rows = [
        {"poll_id": movie_id, "id": movie_id, "overview": overview, "genre_ids": codes}
        for movie_id, overview, codes in [
            *overviews,
            (5, "lasso", None),
            (10, "tear", None),
        ]
    ]
    predictions = predict_genres(
        create_df(spark, schemas.LISTING_POLL, rows), read_genre_names(spark)
    )
    actual = to_sorted_tuples(
        predictions.filter("held_out"), "movie_id", "predicted_genre"
    )
    assert actual == [(5, "Western"), (10, "Drama")]


def test_matcher_returns_label_and_probability_for_every_candidate_pair(spark, archive):
    expected_sql = """
        SELECT movie_id, tconst, movie_id % 5 = 0 AS held_out,
               arg_max(same_film, review_id) AS label
        FROM raw_movies JOIN raw_titles ON title = primary_title
        LEFT JOIN match_labels USING (movie_id, tconst)
        GROUP BY ALL"""
    actual = queries.learned_title_matcher(spark, archive).toArrow()
    assert_same_rows(actual.drop_columns("probability"), run_sql(archive, expected_sql))
    assert all(0 <= row["probability"] <= 1 for row in records(actual))


def test_matcher_meets_accuracy_threshold_without_leakage(spark, large_archive):
    staging = read_archived_staging(spark, large_archive)
    reviews = read_source(spark, large_archive, "match_labels")
    predictions = predict_match_probabilities(staging, reviews).toArrow()
    holdout_rows = [
        row
        for row in records(predictions)
        if row["held_out"] and row["label"] is not None
    ]
    assert (
        mean((row["probability"] >= 0.5) == row["label"] for row in holdout_rows)
        >= 0.75
    )

    masked_predictions = predict_match_probabilities(
        staging, reviews.filter("movie_id % 5 != 0")
    )
    assert_same_rows(
        masked_predictions.drop("label"), predictions.drop_columns("label")
    )


def test_forecasts_every_movie_from_previous_week(spark, archive):
    expected_sql = """
        WITH weeks AS (
            SELECT id, date_trunc('week', polled_at) AS monday, avg(popularity) AS level
            FROM (SELECT DISTINCT * FROM listing_polls WHERE id IS NOT NULL AND popularity > 0)
            GROUP BY ALL
        )
        SELECT a.id AS movie_id, a.level AS previous, b.level AS actual
        FROM weeks AS a LEFT JOIN weeks AS b ON a.id = b.id AND b.monday > a.monday
        WHERE a.monday + INTERVAL 7 DAY = (SELECT max(monday) FROM weeks)"""
    forecasts = queries.popularity_forecast(spark, archive).toArrow()
    assert_same_rows(forecasts.drop_columns("forecast"), run_sql(archive, expected_sql))
    assert all(row["forecast"] > 0 for row in records(forecasts))


def test_forecast_beats_naive_baseline_without_leakage(spark, large_archive):
    polls = read_source(spark, large_archive, "listing_polls")
    forecasts = forecast_last_week(polls).toArrow()
    holdout_rows = [row for row in records(forecasts) if row["actual"]]

    def mean_abs_log_error(prediction_col: str) -> float:
        return mean(
            abs(log(row[prediction_col] / row["actual"])) for row in holdout_rows
        )

    assert mean_abs_log_error("forecast") <= 0.9 * mean_abs_log_error("previous")

    is_last_week = (
        week_start("polled_at") == polls.agg(week_start(F.max("polled_at"))).first()[0]
    )
    masked_polls = polls.withColumn(
        "popularity", when(is_last_week, 1.0).otherwise(col("popularity"))
    )
    assert_same_rows(
        forecast_last_week(masked_polls).drop("actual"),
        forecasts.drop_columns("actual"),
    )
