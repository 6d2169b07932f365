"""Test column expressions on edge cases."""

from datetime import date

from pyspark.sql.functions import col, lit

from filmloom.functions.dates import is_recent, readable_date, utc_date, week_start
from filmloom.functions.genres import canonical_genres, distinct_genres, genre_pieces
from filmloom.functions.text import match_key
from filmloom.session import settings
from tests.support import create_df, records, parse_utc


def assert_maps(spark, function, cases: dict, input_type: str = "string") -> None:
    df = create_df(spark, f"given {input_type}", [[value] for value in cases])
    actual = records(df.withColumn("result", function(col("given"))))
    assert {row["given"]: row["result"] for row in actual} == cases


def test_parses_only_valid_dates_without_surrounding_characters(spark):
    invalid = [
        None,
        "",
        "2024",
        "2024-12",
        "2023-02-29",
        "0000-01-01",
        "24-1-5",
        "+2024-01-05",
    ]
    with_extra_chars = [
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T00:00",
        "2024-01-05 x",
    ]
    valid = {"2024-1-5": date(2024, 1, 5), "2024-02-29": date(2024, 2, 29)}
    assert_maps(spark, readable_date, valid | dict.fromkeys(invalid + with_extra_chars))


def test_date_seven_days_ago_is_recent_only_at_midnight(spark):
    expected_by_time = {
        "2024-12-15": True,
        "2024-12-15 00:00:00.000001": False,
        "2020-01-01": True,
    }
    cases = {parse_utc(now): expected for now, expected in expected_by_time.items()}
    assert_maps(
        spark, lambda now: is_recent(lit(date(2024, 12, 8)), now), cases, "timestamp"
    )


def test_utc_date_and_week_start_ignore_session_time_zone(spark):
    sunday = parse_utc("2024-12-08 23:59")
    monday = parse_utc("2024-12-09")
    pre_epoch = parse_utc("1969-12-31 12:00")
    days = {timestamp: timestamp.date() for timestamp in (sunday, monday, pre_epoch)}
    weeks = {sunday: date(2024, 12, 2), monday: date(2024, 12, 9)}
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert_maps(spark, utc_date, days, "timestamp")
        assert_maps(spark, week_start, weeks, "timestamp")


def test_splits_deduplicates_and_canonicalizes_genres(spark):
    text = "War, Sci-Fi,War,\\N,"
    assert_maps(spark, genre_pieces, {None: None, "": [""], text: text.split(",")})
    assert_maps(
        spark, distinct_genres, {None: [], "": [], text: [" Sci-Fi", "War", "\\N"]}
    )
    assert_maps(
        spark, canonical_genres, {None: [], "": [], text: ["War", "Science Fiction"]}
    )


def test_match_keys(spark):
    cases = {
        "Café-Noir ２!": "cafenoir2",
        "ﬁn_de Siècle": "findesiecle",
        "Ночь 7": "ночь7",
    }
    assert_maps(spark, match_key, cases | dict.fromkeys([None, "", "?!", "🎬"]))
