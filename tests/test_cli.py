"""Test the CLI end to end, from landed files to query results."""

import pytest

from filmloom.cli import EXIT_CHECKS_FAILED, EXIT_REFUSED, main
from filmloom.registry import get_all_queries
from filmloom.sources.archive import read_source
from filmloom.sources.polls import land_polls
from tests.landed import make_film_line, land_dump, land_pages, make_page, record
from tests.support import assert_same_rows, run_sql_spec, to_sorted_tuples, parse_utc


def test_refresh_then_query_and_maintenance_commands(
    spark, warehouse, tmp_path, capsys
):
    pages = land_pages(tmp_path / "pages", make_page(1, 1, 1, record(1)))
    films = make_film_line("a"), make_film_line("b", year="1999")
    dumps = land_dump(tmp_path / "dumps", "2024-12-04", 1, *films)
    assert (
        main(
            [
                "refresh",
                warehouse.location,
                pages,
                dumps,
                "--run-at",
                "2024-12-08T00:30",
            ]
        )
        == 0
    )
    assert to_sorted_tuples(warehouse.read("history.top_10"), "valid_from") == [
        (parse_utc("2024-12-08 00:30"),)
    ]

    main(["sql", warehouse.location, "SELECT lower(genre) FROM models_movies_by_genre"])
    main(["tables", warehouse.location])
    stdout = capsys.readouterr().out
    assert "drama" in stdout and "last_processed_date=2024-12-05" in stdout

    # The backfill adds a film with the same title, so the movie appears twice in the top list.
    main(["backfill-titles", warehouse.location, dumps])
    assert main(["transform", warehouse.location]) == EXIT_CHECKS_FAILED
    main(["link-films", warehouse.location])
    assert to_sorted_tuples(warehouse.read("master.films"), "tconst", "movie_id") == [
        ("a", 1),
        ("b", None),
    ]
    main(["repair", warehouse.location])
    main(["unused", warehouse.location, "--keep", "1"])
    assert "/history/movies/data/" in capsys.readouterr().out


def test_build_check_and_snapshot_run_as_separate_commands(warehouse, tmp_path):
    def run(command: str, *options: str) -> int:
        return main([command, warehouse.location, *options])

    declaration_path = tmp_path / "models.toml"
    declaration_path.write_text("""
        staging_movies.columns.genres = { description = "Of the title.", checks = ["not_null"] }
        movies_by_genre.columns.genre = { description = "One genre." }
        """)
    pages = land_pages(tmp_path / "pages", make_page(1, 1, 1, record(1)))
    assert run("load-movies", pages, str(tmp_path / "polls")) == 0
    assert run("check") == EXIT_REFUSED
    assert (run("build", "--declaration", str(declaration_path)), run("snapshot")) == (
        0,
        EXIT_REFUSED,
    )
    genre_field = warehouse.table("models.movies_by_genre").head().schema["genre"]
    assert genre_field.metadata == {"comment": "One genre."}
    assert (run("check", "--declaration", str(declaration_path)), run("snapshot")) == (
        EXIT_CHECKS_FAILED,
        EXIT_REFUSED,
    )
    assert (run("check"), run("snapshot", "--close-vanished")) == (0, 0)
    assert to_sorted_tuples(
        warehouse.read("history.movies"), "movie_id", "removed"
    ) == [(1, False)]
    assert (run("build"), run("snapshot")) == (0, EXIT_REFUSED)


def test_individual_load_and_stream_commands(
    spark, warehouse, awkward_archive, tmp_path
):
    polls = str(tmp_path / "polls")
    land_polls(read_source(spark, awkward_archive, "listing_polls"), polls)
    landing_paths = {
        "load-pages": land_pages(tmp_path / "pages", make_page(1, 1, 1, record(1000))),
        "load-batches": f"{awkward_archive}/movie_batches.parquet",
        "load-listing": polls,
    }
    for command, landing_path in landing_paths.items():
        count_before = warehouse.movies.read().count()
        assert main([command, warehouse.location, landing_path]) == 0
        assert warehouse.movies.read().count() > count_before
    main(
        [
            "load-dumps",
            warehouse.location,
            land_dump(tmp_path, "2024-12-04", 1, make_film_line("a")),
        ]
    )
    main(["quarantine", warehouse.location, polls])
    main(["stream", "daily_top", warehouse.location, polls])
    assert {"raw.titles", "audit.quarantined_polls", "live.daily_top"} <= set(
        warehouse.names()
    )


def test_query_writes_full_result_to_output(spark, awkward_archive, tmp_path):
    main(["query", "genre_pairs", awkward_archive, "--output", str(tmp_path / "out")])
    actual = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(actual, run_sql_spec(awkward_archive, "genre_pairs"))


def test_lists_queries_and_rejects_unknown_query(capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])
