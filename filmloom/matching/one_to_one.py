"""One-to-one matching of movies and titles with the same name, smallest year gap first.

Records with the same name, side and year form a queue, ordered by ID. If either side has only a few
records, only the heads of the other side's queues can match, so these are collected and matched in
one step. A name group that is large on both sides is never collected in full. Its records are
ranked in parallel, one task plans match runs from the queue sizes and heads, and the runs are
executed as joins on rank. Queues that all compete for the same queue (a hub) are merged with a
parallel sort, so the number of passes depends on the years rather than the record count. Only a
chain of four or more competing queues, where each choice depends on the previous one, is limited to
one queue head per pass.
"""

import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    udf,
)

from filmloom.frames import measured, get_shuffle_partitions, union_all
from filmloom.matching import queues as queue_module
from filmloom.matching.queues import (
    UNKNOWN_YEAR,
    Queue,
    match_queues,
    find_hub_claims,
    pairs_of_name,
)
from filmloom.operators.joins import spread_join
from filmloom.operators.ranking import with_rank, top_k
from filmloom.storage.scratch import materialize

# Pickle the queue matching module by value so executors do not need this package installed.
register_pickle_by_value(queue_module)

# A name group is large if both sides have more than this many records.
SMALL_SIDE_THRESHOLD = 250

# Number of IDs read per queue in a planning pass, and of pairs that a task expands at a time.
QUEUE_HEAD_SIZE = 20_000

_QUEUE_KEY = ["name", "is_movie", "year"]
_PAIRS_TYPE = "array<struct<movie_id: bigint, movie_year: bigint, tconst: string, title_year: bigint>>"
_RUNS_TYPE = """array<struct<movie_year: bigint, movie_rank: bigint, title_year: bigint,
    title_rank: bigint, length: bigint, hub_is_movie: boolean>>"""


def match_one_to_one(
    movies: DataFrame,
    titles: DataFrame,
    small_side: int = SMALL_SIDE_THRESHOLD,
    front: int = QUEUE_HEAD_SIZE,
) -> DataFrame:
    """Match movies to titles by name, returning ``movie_id``, ``tconst`` and ``year_gap``.

    Pairs are considered in order of year gap (nulls last), movie ID and title ID, and accepted if
    both records are still unmatched.
    """
    sides = [
        movies.selectExpr(
            "title name", "true is_movie", "year(release_date) year", "movie_id"
        ),
        titles.selectExpr(
            "primary_title name", "false is_movie", "start_year year", "tconst"
        ),
    ]
    records = union_all(sides).filter("name IS NOT NULL")
    records = records.withColumn("year", coalesce("year", lit(UNKNOWN_YEAR)))
    queue_heads = top_k(
        records, [col("movie_id"), col("tconst")], small_side + 1, per=_QUEUE_KEY
    )
    name_groups = queue_heads.groupBy("name").agg(
        expr(
            "collect_list(if(is_movie, struct(movie_id AS id, year), NULL)) AS movies"
        ),
        expr("collect_list(if(is_movie, NULL, struct(tconst AS id, year))) AS titles"),
    )
    min_side_size = expr("least(size(movies), size(titles))")
    is_large_group = min_side_size > small_side
    matchable_groups = name_groups.filter(min_side_size > 0)
    name_groups, metrics = measured(
        materialize, matchable_groups, crowded=count_if(is_large_group)
    )
    pairs = _match_small_groups(name_groups.filter(~is_large_group))
    if metrics["crowded"]:
        large_groups = name_groups.filter(is_large_group).select("name")
        large_group_records = spread_join(
            records, large_groups, ["name"], left_id=["movie_id", "tconst"]
        )
        pairs = pairs.unionByName(_match_large_groups(large_group_records, front))
    has_both_years = f"greatest(movie_year, title_year) < {UNKNOWN_YEAR}"
    gap_expr = f"if({has_both_years}, try_cast(abs(movie_year - title_year) AS int), NULL) AS year_gap"
    return pairs.selectExpr("movie_id", "tconst", gap_expr)


def _match_small_groups(names: DataFrame) -> DataFrame:
    @arrow_udf(_PAIRS_TYPE)
    def match_pairs_udf(movies: pa.Array, titles: pa.Array) -> pa.Array:
        return pa.array(map(pairs_of_name, movies.to_pylist(), titles.to_pylist()))

    unambiguous_pairs = names.filter(
        "size(movies) = 1 AND size(titles) = 1"
    ).selectExpr(
        "movies[0].id AS movie_id",
        "movies[0].year AS movie_year",
        "titles[0].id AS tconst",
        "titles[0].year AS title_year",
    )
    ambiguous_groups = names.filter("bigint(size(movies)) * size(titles) > 1").hint(
        "rebalance"
    )
    return unambiguous_pairs.unionByName(
        ambiguous_groups.select(inline(match_pairs_udf("movies", "titles")))
    )


def _match_large_groups(records: DataFrame, front_size: int) -> DataFrame:
    records = with_rank(records, _QUEUE_KEY, ["movie_id", "tconst"])
    # Partition by rank range so each pass reads only the partitions containing the queue heads.
    records = materialize(
        records.selectExpr("*", f"rank DIV {front_size} AS stretch"), "stretch"
    )
    queues = records.groupBy(*_QUEUE_KEY).agg(
        count("*").alias("size"), expr("0L AS taken")
    )
    planned_runs = []
    while True:
        queues = materialize(queues)
        plan = _plan_runs(records, queues, front_size)
        plan, metrics = measured(materialize, plan, claims=count("hub_is_movie"))
        runs = plan.filter("hub_is_movie IS NULL")
        claims = plan.filter("hub_is_movie IS NOT NULL")
        if metrics["claims"]:
            runs = union_all([runs, materialize(_resolve_hub_claims(claims, records))])
        planned_runs.append(runs)
        if not metrics["rows"]:
            return _expand_runs(union_all(planned_runs), records)
        unpivot_expr = (
            "stack(2, true, movie_year, false, title_year) AS (is_movie, year)"
        )
        progress = union_all(
            [queues, runs.selectExpr("name", unpivot_expr, "length AS taken")]
        )
        queues = progress.groupBy(*_QUEUE_KEY).agg(
            expr("sum(size) size"), expr("sum(taken) taken")
        )


def _plan_runs(records: DataFrame, queues: DataFrame, front_size: int) -> DataFrame:
    """Plan match runs from the queue heads, followed by hub claims (``hub_is_movie`` not null)."""

    @udf(_RUNS_TYPE, useArrow=True)
    def plan_runs_udf(heads: list) -> list[tuple]:
        sides = {True: [], False: []}
        for head in heads:
            ids = sorted(head["movie_ids"] if head["is_movie"] else head["tconsts"])
            queue = Queue(head["year"], head["size"], head["taken"], ids)
            sides[head["is_movie"]].append(queue)
        runs = [(run, None) for run in match_queues(sides[True], sides[False])]
        runs += [
            (run, hub is run.movies)
            for run, hub in find_hub_claims(sides[True], sides[False])
        ]
        return [
            (
                run.movies.year,
                run.movie_rank,
                run.titles.year,
                run.title_rank,
                run.length,
                hub_is_movie,
            )
            for run, hub_is_movie in runs
        ]

    open_queues = queues.filter("taken < size")
    head_partitions = open_queues.selectExpr(
        f"collect_set(taken DIV {front_size})"
    ).first()
    pruned_records = records.filter(
        col("stretch").isin(
            [n + offset for n in head_partitions[0] for offset in (0, 1)]
        )
    )
    with_queue_state = spread_join(pruned_records, queues, _QUEUE_KEY, left_id=["rank"])
    queue_heads = (
        with_queue_state.filter(f"rank >= taken AND rank < taken + {front_size}")
        .groupBy(*queues.columns)
        .agg(
            expr("collect_list(movie_id) movie_ids"),
            expr("collect_list(tconst) tconsts"),
        )
    )
    name_groups = queue_heads.groupBy("name").agg(
        collect_list(struct("*")).alias("fronts")
    )
    return name_groups.select("name", inline(plan_runs_udf("fronts")))


def _resolve_hub_claims(claims: DataFrame, records: DataFrame) -> DataFrame:
    """Match each hub's n-th unmatched record to its n-th candidate, as runs of length one."""
    competing_queues = claims.selectExpr(
        "*",
        "NOT hub_is_movie AS is_movie",
        "if(hub_is_movie, title_year, movie_year) AS year",
        "if(hub_is_movie, title_rank, movie_rank) AS taken",
        "if(hub_is_movie, movie_year, title_year) AS hub_year",
    )
    queue_records = spread_join(records, competing_queues, _QUEUE_KEY, left_id=["rank"])
    candidates = queue_records.filter("rank >= taken AND rank < taken + length")
    candidates = candidates.withColumnRenamed("rank", "own_rank")
    ranked = with_rank(
        candidates, ["name", "is_movie", "hub_year"], ["movie_id", "tconst"]
    )
    return ranked.filter("rank < length").selectExpr(
        *("name", "movie_year", "title_year", "1L AS length"),
        "if(is_movie, own_rank, movie_rank + rank) AS movie_rank",
        "if(is_movie, title_rank + rank, own_rank) AS title_rank",
    )


def _expand_runs(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Expand runs into matched pairs, splitting long runs into chunks across tasks."""
    chunk_starts = f"explode(sequence(0, length - 1, {QUEUE_HEAD_SIZE})) AS start"
    offsets = f"explode(sequence(start, least(start + {QUEUE_HEAD_SIZE}, length) - 1)) AS step"
    pairs = (
        runs.selectExpr("*", chunk_starts)
        .repartition(get_shuffle_partitions(runs))
        .selectExpr("*", offsets)
    )
    for side, id_col, is_movie in (
        ("movie", "movie_id", True),
        ("title", "tconst", False),
    ):
        join_keys = ["name", f"{side}_year", f"{side}_rank"]
        side_records = records.filter(f"is_movie = {is_movie}").select(
            "name", "year", "rank", id_col
        )
        pairs = pairs.withColumn(join_keys[-1], col(join_keys[-1]) + col("step"))
        pairs = pairs.join(side_records.toDF(*join_keys, id_col), join_keys)
    return pairs.select("movie_id", "movie_year", "tconst", "title_year")
