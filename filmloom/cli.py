"""Loads, models, checks and history for a movie catalogue, on Spark.

Every command can be repeated safely, so a scheduler may simply retry one that failed.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from filmloom import schemas
from filmloom.history.faults import repair_history
from filmloom.history.snapshots import get_history_table
from filmloom.loads.batches import load_weekly_batches
from filmloom.loads.listing import load_now_playing, quarantine_polls
from filmloom.loads.movie_api import load_movie_pages
from filmloom.loads.title_dump import backfill_catalogue, load_title_dumps
from filmloom.loads.weekly import load_week
from filmloom.matching.master import refresh_films
from filmloom.models.declaration import read_declaration
from filmloom.models.staging import Staging
from filmloom.plans.refresh import run_refresh
from filmloom.plans.transform import (
    Refused,
    TransformResult,
    run_build,
    run_check,
    run_snapshot,
    run_transform,
)
from filmloom.registry import get_all_queries
from filmloom.session import get_session
from filmloom.sources.genre_names import read_genre_names
from filmloom.sources.polls import read_polls
from filmloom.sources.title_dumps import list_dump_dates, read_dump_lines
from filmloom.storage.scratch import tidy_scratch
from filmloom.storage.warehouse import Warehouse
from filmloom.streaming.page_ingest import PageIngest
from filmloom.streaming.queries import POLL_STREAMS

# The exit status of a run whose models were built, but failed a check and got no snapshots.
EXIT_CHECKS_FAILED = 3
# The exit status of a check without a finished build, or a snapshot without a passed check.
EXIT_REFUSED = 4


def refresh(args: Namespace) -> int:
    """Load landed API pages and dumps, then build, check and snapshot the models."""
    warehouse = _open_warehouse(args)
    genre_names = read_genre_names(warehouse.spark, args.genre_names)
    result = run_refresh(
        warehouse, args.pages, args.dumps, genre_names, args.run_at, args.declaration
    )
    return _report_result(result.transform)


def transform(args: Namespace) -> int:
    """Build the models, check them, and snapshot them if every check passes."""
    return _report_result(
        run_transform(_open_warehouse(args), args.run_at, args.declaration)
    )


def build(args: Namespace) -> None:
    """Replace the six model tables."""
    _print_counts(run_build(_open_warehouse(args), args.declaration), "rows")


def check(args: Namespace) -> int:
    """Check the latest build. With a declaration, also publish the catalogue."""
    return (
        0
        if run_check(_open_warehouse(args), args.declaration).passed
        else EXIT_CHECKS_FAILED
    )


def snapshot(args: Namespace) -> None:
    """Snapshot the latest build, which must have passed its check."""
    _print_counts(
        run_snapshot(_open_warehouse(args), args.run_at, args.close_vanished),
        "new versions",
    )


def load_movies(args: Namespace) -> None:
    """Upsert the newly landed API pages and polls in one step, the newest observation winning."""
    warehouse = _open_warehouse(args)
    genre_names = read_genre_names(warehouse.spark, args.genre_names)
    load_week(warehouse, args.pages, args.polls, genre_names)


def load_pages(args: Namespace) -> None:
    """Upsert the movies of the complete API runs in a folder of JSON files."""
    warehouse = _open_warehouse(args)
    load_movie_pages(
        warehouse, args.landing, read_genre_names(warehouse.spark, args.genre_names)
    )


def load_dumps(args: Namespace) -> None:
    """Upsert the current year's films from the new gzip files in a folder of dumps."""
    load_title_dumps(_open_warehouse(args), args.landing)


def backfill_titles(args: Namespace) -> None:
    """Upsert the films of all years from the newest dump."""
    warehouse = _open_warehouse(args)
    for newest in list_dump_dates(warehouse.spark, args.landing)[-1:]:
        backfill_catalogue(
            warehouse, read_dump_lines(warehouse.spark, args.landing, newest)
        )


def load_listing(args: Namespace) -> None:
    """Upsert this year's movies from a folder of polls of the now-playing listing."""
    warehouse = _open_warehouse(args)
    load_now_playing(warehouse, read_polls(warehouse.spark, args.landing))


def load_batches(args: Namespace) -> None:
    """Upsert cleaned weekly batches from a Parquet table, one published version per week."""
    warehouse = _open_warehouse(args)
    load_weekly_batches(warehouse, warehouse.spark.read.parquet(args.landing))


def quarantine(args: Namespace) -> None:
    """Sort a folder of polls into accepted and faulty ones."""
    warehouse = _open_warehouse(args)
    quarantine_polls(warehouse, read_polls(warehouse.spark, args.landing))


def stream(args: Namespace) -> None:
    """Run a stream on newly landed files: once, or for good with --every."""
    warehouse = _open_warehouse(args)
    if args.name == PageIngest.name:
        job = PageIngest(warehouse, read_genre_names(warehouse.spark, args.genre_names))
    else:
        job = POLL_STREAMS[args.name](warehouse)
    if args.every:
        job.writer(args.landing).trigger(
            processingTime=args.every
        ).start().awaitTermination()
    else:
        job.drain(args.landing)
    if args.finish:
        job.finish()


def link_films(args: Namespace) -> None:
    """Bring the master records up to date with the stored movies and titles."""
    warehouse = _open_warehouse(args)
    reader = warehouse.spark.read.schema(schemas.MATCH_LABEL)
    reviews = reader.parquet(args.reviews) if args.reviews else None
    warehouse.compact_sources()
    refresh_films(warehouse, Staging.of(warehouse), reviews)


def repair(args: Namespace) -> None:
    """Rewrite the movie history as one unbroken chain of real changes per movie."""
    repair_history(get_history_table(_open_warehouse(args), "movies"))


def sql(args: Namespace) -> None:
    """Run Spark SQL on the views <layer>_<table> and staging_movies."""
    warehouse = _open_warehouse(args)
    warehouse.register_views()
    Staging.of(warehouse).register_view()
    _write_or_show(warehouse.spark.sql(args.statement), args)


def tables(args: Namespace) -> None:
    """List the published tables, with their versions and marks."""
    warehouse = _open_warehouse(args)
    for name in warehouse.names():
        head = warehouse.table(name).head()
        marks = " ".join(f"{mark}={value}" for mark, value in head.marks.items())
        print(f"{name:40} version {head.number:<5} {marks}".rstrip())


def unused(args: Namespace) -> None:
    """List the data folders that only old versions need. Nothing is deleted."""
    warehouse = _open_warehouse(args)
    for name in warehouse.names():
        for folder in warehouse.table(name).unused_folders(args.keep):
            print(folder)


def query(args: Namespace) -> None:
    """Run a named query on an archive of the source tables."""
    _write_or_show(
        get_all_queries()[args.name](get_session(args.master), args.archive), args
    )


def queries(_: Namespace) -> None:
    """List the named queries."""
    for name, function in get_all_queries().items():
        print(f"{name:34}{function.__doc__.splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("filmloom").setLevel(logging.INFO)
    try:
        with tidy_scratch():
            return args.run(args) or 0
    except Refused as refusal:
        logging.getLogger("filmloom").error("%s", refusal)
        return EXIT_REFUSED


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="filmloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    arguments = {
        "warehouse": {"help": "the folder of the tables"},
        "archive": {"help": "a folder with one <source>.parquet per source table"},
        "landing": {"help": "the folder in which the source's files land"},
        "pages": {"help": "the landing folder of API responses"},
        "dumps": {"help": "the landing folder of title dumps"},
        "polls": {"help": "the landing folder of polls"},
        "statement": {"help": "a Spark SQL query"},
        "--run-at": {
            "type": _utc_time,
            "default": datetime.now(UTC),
            "help": "snapshot time",
        },
        "--genre-names": {
            "help": "a Parquet table to use in place of the built-in dictionary"
        },
        "--reviews": {"help": "a Parquet table of hand reviews"},
        "--every": {"help": "the trigger interval, such as '5 minutes'"},
        "--finish": {
            "action": "store_true",
            "help": "also release what waits for late rows",
        },
        "--declaration": {
            "type": read_declaration,
            "help": "descriptions and checks, in TOML",
        },
        "--close-vanished": {
            "action": "store_true",
            "help": "end the versions of absent keys",
        },
        "--keep": {
            "type": int,
            "default": 10,
            "help": "how many versions stay readable",
        },
        "--output": {
            "help": "write all rows to this new folder as Parquet, and show none"
        },
        "--show": {"type": int, "default": 20, "help": "how many rows to show"},
    }

    def command(run: Callable, *names: str, choices: Sequence[str] = ()) -> None:
        sub = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        sub.set_defaults(run=run)
        if choices:
            sub.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(choices)
            )
        for name in names:
            sub.add_argument(name, **arguments[name])

    command(
        refresh,
        "warehouse",
        "pages",
        "dumps",
        "--run-at",
        "--genre-names",
        "--declaration",
    )
    command(transform, "warehouse", "--run-at", "--declaration")
    command(build, "warehouse", "--declaration")
    command(check, "warehouse", "--declaration")
    command(snapshot, "warehouse", "--run-at", "--close-vanished")
    command(load_movies, "warehouse", "pages", "polls", "--genre-names")
    command(load_pages, "warehouse", "landing", "--genre-names")
    for load in (load_dumps, backfill_titles, load_listing, load_batches, quarantine):
        command(load, "warehouse", "landing")
    streams = [PageIngest.name, *POLL_STREAMS]
    command(
        stream,
        "warehouse",
        "landing",
        "--every",
        "--finish",
        "--genre-names",
        choices=streams,
    )
    command(link_films, "warehouse", "--reviews")
    command(repair, "warehouse")
    command(sql, "warehouse", "statement", "--output", "--show")
    command(tables, "warehouse")
    command(unused, "warehouse", "--keep")
    command(query, "archive", "--output", "--show", choices=list(get_all_queries()))
    command(queries)
    return parser


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(get_session(args.master), args.warehouse)


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=False)


def _print_counts(counts: Mapping[str, int], unit: str) -> None:
    for model, count in counts.items():
        print(f"{model:30}{count:>12,} {unit}")


def _report_result(result: TransformResult) -> int:
    for model, rows in result.row_counts.items():
        failures = result.checks.failures(model)
        added = result.versions_added.get(model, 0)
        print(
            f"{model:30}{rows:>12,} rows{failures:>6,} failures{added:>12,} new versions"
        )
    return 0 if result.checks.passed else EXIT_CHECKS_FAILED
