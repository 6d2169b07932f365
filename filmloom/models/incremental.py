"""Incremental maintenance of genre popularity from changed movies, without a full rebuild.

Each change subtracts a movie's old contribution from the stored sums and adds the new one.
Subtracting a very large value from a floating-point sum would leave a permanent rounding error, so
sums are bucketed into bands by order of magnitude, and a band is dropped once it is empty.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from filmloom import schemas
from filmloom.frames import (
    collect_distinct_dates,
    create_local_df,
    union_all,
    coalesce_if_tiny,
)
from filmloom.functions.genres import genre_pieces
from filmloom.loads.batches import build_change_feed
from filmloom.loads.marks import stored_date
from filmloom.operators.joins import prefilter_by_keys
from filmloom.operators.merge import upsert
from filmloom.operators.ranking import latest_per_key
from filmloom.session import run_concurrently
from filmloom.storage.scratch import materialize
from filmloom.storage.table import Table
from filmloom.storage.warehouse import Warehouse

GENRE_SUMS = schemas.struct(
    genre_name=schemas.STRING,
    band=schemas.DOUBLE,
    movie_count=schemas.LONG,
    popularity_sum=schemas.DOUBLE,
)

_COUNTED_MOVIE_SCHEMA = schemas.pick(schemas.MOVIE, "movie_id", "title", "popularity")

# Values in one band differ by a factor of at most 1024. Null popularity maps to a null band.
_BAND = "rint(log2(abs(popularity) + 1e-300) / 10)"


def genre_sums(movies: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute the genre sums for a full build."""
    return compute_genre_deltas(movies.withColumn("sign", lit(1)), titles)


def compute_genre_deltas(
    movies: DataFrame, titles: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute genre sum deltas, adding movies with ``sign`` 1 and subtracting those with -1."""
    movie_totals = movies.groupBy(*group_cols, "title", expr(f"{_BAND} AS band")).agg(
        expr("sum(sign) AS movies"), expr("sum(sign * popularity) AS popularity")
    )
    title_counts = titles.groupBy(col("primary_title").alias("title"), "genres").count()
    matched = movie_totals.join(title_counts, "title")
    exploded = matched.withColumn("genre_name", explode(genre_pieces("genres")))
    return exploded.groupBy(*group_cols, "genre_name", "band").agg(
        expr("sum(movies * count) AS movie_count"),
        expr("sum(popularity * count) AS popularity_sum"),
    )


def compute_change_deltas(
    changes: DataFrame, titles: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute genre deltas from a change feed's ``old`` and ``new`` (title, popularity) structs.

    For small change sets, unaffected titles are filtered out before the shuffle.
    """
    unpivoted = changes.filter("NOT old <=> new").selectExpr(
        *group_cols, "stack(2, -1, old, 1, new) (sign, m)"
    )
    signed = unpivoted.selectExpr(
        *group_cols, "sign", "m.title", "m.popularity"
    ).filter("title IS NOT NULL")
    changed_keys = signed.selectExpr("title AS primary_title")
    return compute_genre_deltas(
        signed, prefilter_by_keys(titles, changed_keys, ["primary_title"]), *group_cols
    )


def apply_deltas(sums: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply the deltas to the sums, dropping bands and genres that become empty."""
    updated_sums = (
        coalesce_if_tiny(union_all([sums, deltas]))
        .groupBy("genre_name", "band")
        .agg(
            expr("sum(movie_count) AS movie_count"),
            expr("sum(popularity_sum) AS popularity_sum"),
        )
    )
    return updated_sums.filter("movie_count != 0")


def genre_popularity(sums: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the occurrence count and mean popularity per genre from the stored sums."""
    non_null_count = "sum(movie_count) FILTER (WHERE band IS NOT NULL)"
    return sums.groupBy(*group_cols, "genre_name").agg(
        expr("sum(movie_count) AS movie_count"),
        expr(f"try_divide(sum(popularity_sum), {non_null_count}) AS avg_popularity"),
    )


def roll_up_loads(
    warehouse: Warehouse,
    initial_movies: DataFrame,
    titles: DataFrame,
    batches: DataFrame,
) -> Table:
    """Incrementally update ``models.genre_sums``, publishing one version per unprocessed load.

    ``initial_movies`` is the movie table before any batches and is aggregated only on the first
    build. ``models.counted_movies`` tracks the latest state of each movie loaded since then, so
    batches that are already applied are not read again.
    """
    table = warehouse.table("models.genre_sums", GENRE_SUMS)
    state_draft = warehouse.table(
        "models.counted_movies", _COUNTED_MOVIE_SCHEMA, ["movie_id"]
    ).draft()
    previous_movies = initial_movies.to(_COUNTED_MOVIE_SCHEMA)
    if watermark := stored_date(state_draft.base, "load_date"):
        batches = batches.filter(col("load_date") > watermark)
        previous_movies = upsert(previous_movies, [state_draft.read()], ["movie_id"])

    def initialize_sums() -> None:
        if table.head().number == 0:
            table.replace(genre_sums(initial_movies, titles))

    changes, load_dates, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            build_change_feed(previous_movies, batches, "title", "popularity")
        ),
        lambda: collect_distinct_dates(batches, "load_date"),
        initialize_sums,
    )
    new_states = changes.select("movie_id", "load_date", "new.*")
    deltas, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(compute_change_deltas(changes, titles, "load_date")),
        lambda: state_draft.write(
            latest_per_key(new_states, ["movie_id"], ["load_date"])
        ),
    )
    for load_date in load_dates:
        if draft := table.draft_step("load_date", load_date):
            draft.replace(
                apply_deltas(draft.read(), deltas.filter(col("load_date") == load_date))
            )
            draft.publish()
    # Publish the state last: if interrupted before this, a rerun skips loads already in the sums.
    if load_dates:
        state_draft.publish(load_date=load_dates[-1])
    return table


def genre_popularity_by_load(table: Table) -> DataFrame:
    """Return genre popularity as of each load applied by ``roll_up_loads``."""
    schema = schemas.combine(schemas.struct(load_date=schemas.DATE), GENRE_SUMS)
    snapshots = [
        table.read(version).withColumn("load_date", lit(load_date))
        for version in table.versions()
        if (load_date := stored_date(version, "load_date"))
    ]
    sums = (
        union_all(snapshots) if snapshots else create_local_df(table.spark, [], schema)
    )
    return genre_popularity(sums, "load_date")
