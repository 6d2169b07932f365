"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from filmloom import schemas
from filmloom.history import queries as history
from filmloom.models.queries import read_archived_staging
from filmloom.models.tables import MODELS
from filmloom.operators.merge import with_stored
from filmloom.operators.ranking import one_per_key
from filmloom.registry import get_all_queries
from filmloom.reports import queries as reports
from filmloom.session import settings
from filmloom.sources.archive import read_source
from tests.support import create_df

READ_ONLY_QUERIES = [
    query
    for query in get_all_queries().values()
    if query.__module__.split(".")[1] in ("reports", "quality")
    and "model" not in query.__name__
]


@pytest.fixture
def plan(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("query", READ_ONLY_QUERIES)
def test_no_nested_loop_joins_or_python_udfs(
    spark, sample_archive, no_broadcast, plan, query
):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", plan(query(spark, sample_archive))
    )


def test_models_prune_columns_and_aggregate_before_join(
    spark, sample_archive, no_broadcast, plan
):
    plan_text = plan(
        MODELS["most_popular_genres"].rows(read_archived_staging(spark, sample_archive))
    )
    assert set(re.findall(r"ReadSchema: (.*)", plan_text)) == {
        "struct<title:string,popularity:double>",
        "struct<primary_title:string,genres:string>",
    }
    join_subtree = plan_text.split("SortMergeJoin")[1].split("\n\n")[0]
    assert join_subtree.count("HashAggregate") == 4 and "Broadcast" not in plan_text


def test_top_n_avoids_global_sort(spark, sample_archive, plan):
    plan_text = plan(read_archived_staging(spark, sample_archive).leaders())
    assert "TakeOrderedAndProject" in plan_text and "Exchange" not in plan_text


def test_group_limits_and_deduplication_apply_before_shuffle(
    spark, sample_archive, plan
):
    polls_df = read_source(spark, sample_archive, "listing_polls")
    assert ", 10, Partial" in plan(
        reports.top_movies_per_genre_year(spark, sample_archive)
    )
    assert ", 1, Partial" in plan(one_per_key(polls_df, ["poll_id"]))


def test_as_of_filter_is_pushed_down_to_history_scan(spark, sample_archive, plan):
    plan_text = plan(history.movies_as_of(spark, sample_archive))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(valid_from", plan_text)


@pytest.mark.parametrize("query", [history.history_change_log, reports.listing_stints])
def test_unskewed_keys_require_one_shuffle(spark, sample_archive, plan, query):
    assert len(re.findall(r"\(\d+\) Exchange", plan(query(spark, sample_archive)))) == 1


def test_small_batch_prefilters_large_table_with_broadcast_semi_join(
    spark, large_archive, plan
):
    stored_df = read_source(spark, large_archive, "raw_movies")
    batch_df = create_df(spark, schemas.MOVIE, [[1]])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        plan_text = plan(with_stored(batch_df, stored_df, ["movie_id"], ["title"]))
    assert "BroadcastHashJoin LeftSemi" in plan_text
