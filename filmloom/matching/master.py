"""Build one master record per film by merging both sources, with stable film IDs.

A film is a movie, a title, or a linked pair of the two. Link rules, in order of precedence:

``reviewed``
    A manual review confirms that the two are the same film. The latest review takes precedence.
``kept``
    The two were linked in the previous refresh, so renaming either side does not split a film.
``matched``
    Their normalized names are equal and their years differ by at most one.

A review that rejects a pair removes its link and makes both records eligible for rematching. Every
source record has a permanent ID. A film uses the ID of the member that was seen first, preferring
the movie on a tie, and stores the other member's ID as ``merged_id``. IDs are therefore never
orphaned: after any merge or split, an ID resolves to the film that contains its source record.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_union,
    col,
    count,
    explode,
    expr,
    lit,
    sort_array,
)

from filmloom import schemas
from filmloom.frames import create_local_df, measured, union_all
from filmloom.functions.genres import canonical_genres
from filmloom.functions.text import match_key
from filmloom.matching.one_to_one import match_one_to_one
from filmloom.matching.reviews import PAIR_KEY, get_latest_verdicts
from filmloom.models.staging import Staging
from filmloom.operators.joins import spread_join
from filmloom.operators.ranking import first_per_key, latest_per_key
from filmloom.storage.scratch import materialize
from filmloom.storage.table import Table
from filmloom.storage.warehouse import Warehouse

MAX_YEAR_GAP = 1

FILM = schemas.struct(
    film_id=schemas.STRING,
    merged_id=schemas.STRING,
    movie_id=schemas.LONG,
    tconst=schemas.STRING,
    link=schemas.STRING,
    title=schemas.STRING,
    release_year=schemas.INT,
    release_date=schemas.DATE,
    original_language=schemas.STRING,
    genres=schemas.STRING,
    popularity=schemas.DOUBLE,
    vote_average=schemas.DOUBLE,
    vote_count=schemas.INT,
    movie_known_since=schemas.INT,
    title_known_since=schemas.INT,
)


def refresh_films(
    warehouse: Warehouse, sources: Staging, reviews: DataFrame | None = None
) -> Table:
    """Bring ``master.films`` up to date with these movies and titles, all or nothing.

    Values come from the movie, and from the title where the movie has none. Genres are united.
    """
    table = warehouse.table("master.films", FILM)
    draft = table.draft()
    if reviews is None:
        reviews = create_local_df(warehouse.spark, [], schemas.MATCH_LABEL)
    links = _build_links(sources, draft.read(), get_latest_verdicts(reviews))
    draft.replace(
        _build_master_records(
            sources, materialize(links), draft.read(), draft.base.number + 1
        )
    )
    draft.publish()
    return table


def resolve_id_redirects(films: DataFrame) -> DataFrame:
    """Map every ID ever assigned (``known_id``) to its current ``film_id``."""
    ids = films.selectExpr("explode(array(film_id, merged_id)) AS known_id", "film_id")
    return ids.filter("known_id IS NOT NULL")


def _build_links(
    sources: Staging, previous_films: DataFrame, verdicts: DataFrame
) -> DataFrame:
    rejected = verdicts.filter("NOT same_film")
    confirmed = _filter_to_stored_records(verdicts.filter("same_film"), sources)
    for id_col in PAIR_KEY:
        confirmed = latest_per_key(confirmed, [id_col], ["review_id"])
    reviewed = materialize(confirmed.selectExpr(*PAIR_KEY, "'reviewed' AS link"))

    retained = _filter_to_stored_records(
        previous_films.selectExpr(*PAIR_KEY, "'kept' AS link"), sources
    )
    retained = _filter_unlinked(
        retained.join(rejected, PAIR_KEY, "left_anti"), reviewed, *PAIR_KEY
    )
    resolved_links = materialize(reviewed.unionByName(retained))

    movies = _filter_unlinked(sources.movies, resolved_links, "movie_id").withColumn(
        "title", match_key("title")
    )
    titles = _filter_unlinked(sources.titles, resolved_links, "tconst")
    titles = titles.withColumn("primary_title", match_key("primary_title"))
    initial_matches = match_one_to_one(movies, titles).filter(
        col("year_gap") <= MAX_YEAR_GAP
    )
    initial_matches = initial_matches.join(rejected, PAIR_KEY, "left")
    initial_matches, metrics = measured(
        materialize, initial_matches, undone=count("review_id")
    )
    matched = [initial_matches.filter("review_id IS NULL")]
    if metrics["undone"]:
        unmatched = _filter_unlinked(movies, matched[0], "movie_id"), _filter_unlinked(
            titles, matched[0], "tconst"
        )
        candidates = _find_rematch_candidates(
            *unmatched, freed=initial_matches.filter("review_id IS NOT NULL")
        )
        matched += _match_greedily(candidates.join(rejected, PAIR_KEY, "left_anti"))
    links = [pairs.selectExpr(*PAIR_KEY, "'matched' AS link") for pairs in matched]
    return union_all([resolved_links, *links])


def _find_rematch_candidates(
    movies: DataFrame, titles: DataFrame, freed: DataFrame
) -> DataFrame:
    """Return pairs of unmatched records with the same name and years within ``MAX_YEAR_GAP``.

    Every such pair includes a record from ``freed``; otherwise it would already have been matched.
    """
    year_offsets = explode(lit(list(range(-MAX_YEAR_GAP, MAX_YEAR_GAP + 1)))).alias(
        "gap"
    )
    movies = movies.select("*", year_offsets).selectExpr(
        "movie_id", "gap", "title", "year(release_date) + gap year"
    )
    titles = titles.selectExpr("tconst", "primary_title AS title", "start_year AS year")
    movies = materialize(movies.dropna())
    titles = materialize(titles.dropna())
    join_inputs = [
        (movies.join(freed, "movie_id", "left_semi"), titles),
        (movies, titles.join(freed, "tconst", "left_semi")),
    ]
    id_kwargs = {"left_id": ["movie_id"], "right_id": ["tconst"]}
    return union_all(
        spread_join(*dfs, ["title", "year"], **id_kwargs) for dfs in join_inputs
    )


def _match_greedily(candidates: DataFrame) -> Iterator[DataFrame]:
    """Yield the mutual best matches of each iteration until no candidates remain.

    Year gap ties are broken by a hash, which keeps the number of iterations logarithmic.
    """
    candidates = candidates.selectExpr(
        *PAIR_KEY, "abs(gap) AS gap", "xxhash64(movie_id, tconst) AS lot"
    )
    while True:
        candidates, metrics = measured(materialize, candidates)
        if not metrics["rows"]:
            return
        best_per_side = [
            first_per_key(candidates, [id_col], ["gap", "lot", *PAIR_KEY])
            for id_col in PAIR_KEY
        ]
        accepted = materialize(
            best_per_side[0].join(best_per_side[1], PAIR_KEY, "left_semi")
        )
        yield accepted
        candidates = _filter_unlinked(candidates, accepted, *PAIR_KEY)


def _filter_to_stored_records(pairs: DataFrame, sources: Staging) -> DataFrame:
    with_movie = pairs.dropna(subset=PAIR_KEY).join(
        sources.movies, "movie_id", "left_semi"
    )
    return with_movie.join(sources.titles, "tconst", "left_semi")


def _filter_unlinked(df: DataFrame, links: DataFrame, *id_cols: str) -> DataFrame:
    for id_col in id_cols:
        df = df.join(links.select(id_col), id_col, "left_anti")
    return df


def _build_master_records(
    sources: Staging, links: DataFrame, previous_films: DataFrame, refresh_no: int
) -> DataFrame:
    def with_known_since(records: DataFrame, id_col: str, since_col: str) -> DataFrame:
        first_seen = previous_films.dropna(subset=id_col).select(id_col, since_col)
        return records.join(first_seen, id_col, "left").fillna(
            refresh_no, subset=since_col
        )

    movies = with_known_since(sources.movies, "movie_id", "movie_known_since").join(
        links, "movie_id", "left"
    )
    titles = with_known_since(sources.titles, "tconst", "title_known_since")
    # Unlinked movies bypass the join to avoid skew on the null join key.
    combined = titles.join(
        movies.filter("tconst IS NOT NULL"), "tconst", "left"
    ).unionByName(movies.filter("tconst IS NULL"), allowMissingColumns=True)
    genres = array_union(canonical_genres("genre_ids"), canonical_genres("genres"))
    with_ids = combined.withColumn(
        "genres", array_join(sort_array(genres), ",")
    ).selectExpr(
        "*",
        "'film-m' || movie_id AS movies_id",
        "'film-t' || tconst AS titles_id",
        "movie_id IS NULL OR title_known_since < movie_known_since AS title_leads",
    )
    merged = with_ids.withColumns(
        {
            "film_id": expr("if(title_leads, titles_id, movies_id)"),
            "merged_id": expr("if(title_leads, movies_id, titles_id)"),
            "title": expr("coalesce(nullif(title, ''), primary_title, title)"),
            "release_year": expr("coalesce(year(release_date), start_year)"),
        }
    )
    return merged.select(*FILM.names)
