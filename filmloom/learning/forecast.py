"""One-week-ahead popularity forecasts for listed movies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, expr, floor, lit, unix_date

from filmloom.frames import measured
from filmloom.functions.dates import readable_date, utc_date, week_start
from filmloom.learning.effects import fit_effects, term
from filmloom.sources.polls import distinct_polls, filter_polls_with_popularity
from filmloom.storage.scratch import materialize

L2_PENALTY = 5

# Popularity rises until release and then decays. It is flat outside this age range, in days.
AGE_RANGE = (-21, 63)

# One-day spikes do not predict the next week, so the weekly level is capped relative to the week's
# lowest poll and the growth target is clipped. Both limits are differences of natural logarithms.
MAX_LEVEL_ABOVE_LOW = 0.2
MAX_GROWTH = 0.5


def forecast_last_week(polls_df: DataFrame) -> DataFrame:
    """Return ``previous``, ``forecast`` and ``actual`` for movies polled in the penultimate week.

    The forecast is the movie's level times the growth that movies of the same age showed in earlier
    weeks. No data from the last week leaks into it.
    """
    age = datediff(utc_date("polled_at"), readable_date("release_date")).alias("age")
    week = week_start("polled_at").alias("week")
    deduped_df = distinct_polls(
        filter_polls_with_popularity(polls_df), "movie_id", week, age, "popularity"
    )
    weekly_df, metrics = measured(
        materialize, _build_weekly_pairs(deduped_df), last_week=F.max("week")
    )
    weeks_before_last = datediff(lit(metrics["last_week"]), "week") / 7
    growth_expr = (
        f"greatest(-{MAX_GROWTH}, least({MAX_GROWTH}, ln(actual) - level)) AS target"
    )
    train_df = weekly_df.filter((weeks_before_last > 1) & col("actual").isNotNull())
    test_df = weekly_df.filter(weeks_before_last == 1)
    model = fit_effects(train_df.selectExpr("terms", growth_expr), L2_PENALTY)
    scored_df = (
        model.predict(test_df) if model else test_df.withColumn("prediction", lit(0.0))
    )
    forecast_expr = "exp(level + prediction) AS forecast"
    return scored_df.selectExpr("movie_id", "previous", "actual", forecast_expr)


def _build_weekly_pairs(polls_df: DataFrame) -> DataFrame:
    """Pair each movie's weekly mean popularity (``previous``) with the next week's (``actual``)."""
    level_expr = (
        f"least(avg(ln(popularity)), ln(min(popularity)) + {MAX_LEVEL_ABOVE_LOW})"
    )
    min_age, max_age = AGE_RANGE
    weekly_df = polls_df.groupBy("movie_id", "week").agg(
        expr("avg(popularity) AS previous"),
        expr(f"{level_expr} AS level"),
        expr(
            f"nvl2(avg(age), greatest({min_age}, least({max_age}, avg(age))), NULL) AS age"
        ),
    )
    next_week_window = (
        Window.partitionBy("movie_id").orderBy(unix_date("week")).rangeBetween(7, 7)
    )
    terms = array(
        *[term(f"age_by_{days}", floor(col("age") / days)) for days in (2, 7)]
    )
    return weekly_df.withColumns(
        {"actual": F.max("previous").over(next_week_window), "terms": terms}
    )
