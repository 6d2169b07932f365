"""Streaming aggregation of daily poll counts, movie counts and popularity per language."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from filmloom import schemas
from filmloom.frames import measured, union_all
from filmloom.functions.dates import utc_date
from filmloom.functions.numbers import positive
from filmloom.sources.polls import POLL_ORDER, landed_within, filter_movie_polls
from filmloom.storage.scratch import materialize
from filmloom.storage.table import Draft, Table
from filmloom.streaming.job import ALLOWED_DELAY_HOURS, StreamJob

_GROUP_SCHEMA = schemas.struct(poll_date=schemas.DATE, original_language=schemas.STRING)
_TOTALS_SCHEMA = schemas.struct(
    poll_count=schemas.LONG,
    movie_count=schemas.LONG,
    measures=schemas.LONG,
    total=schemas.DOUBLE,
)
_POLL_SCHEMA = schemas.pick(schemas.LISTING_POLL, "poll_id", "landed_at")
_MOVIE_SCHEMA = schemas.combine(_GROUP_SCHEMA, schemas.pick(schemas.MOVIE, "movie_id"))


class DailyLanguages(StreamJob):
    """Counts each day's polls that landed within the allowed delay, and their distinct movies.

    ``live.daily_languages`` holds running totals. Each micro-batch is deduplicated against two
    state tables, of polls and of movies, before it is added. Only the micro-batch's time range is
    read from them, so they cost the same as expiring state but never drop late-arriving files.
    """

    name = "daily_languages"
    reads = ("id", *POLL_ORDER, "landed_at", "original_language", "popularity")

    @property
    def table(self) -> Table:
        """The table of running totals per day and language."""
        return self.warehouse.table(
            "live.daily_languages", schemas.combine(_GROUP_SCHEMA, _TOTALS_SCHEMA)
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        valid_df = filter_movie_polls(raw_df).filter(landed_within(ALLOWED_DELAY_HOURS))
        derived_cols = {
            "poll_date": utc_date("polled_at"),
            "popularity": positive("popularity"),
        }
        return valid_df.withColumns(derived_cols).drop("polled_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        tables = (
            self.table,
            self.warehouse.table(
                "live.daily_language_movies", _MOVIE_SCHEMA, grows_by="poll_date"
            ),
            self.warehouse.table(
                "live.daily_language_polls",
                _POLL_SCHEMA,
                grows_by="unix_micros(landed_at)",
            ),
        )
        totals_draft, movies_draft, polls_draft = drafts = [
            self.draft_for(table, batch_id) for table in tables
        ]
        # Each table derives from those committed after it, so uncommitted ones catch up on restart.
        new_polls_df = polls_draft and _remember(polls_draft, batch_df)
        new_movies_df = movies_draft and _remember(
            movies_draft, new_polls_df.select(*_MOVIE_SCHEMA.names)
        )
        if totals_draft:
            popularity_exprs = [
                "int(popularity IS NOT NULL) AS measures",
                "popularity AS total",
            ]
            delta_dfs = [
                new_polls_df.selectExpr(
                    *_GROUP_SCHEMA.names, "1 AS poll_count", *popularity_exprs
                ),
                new_movies_df.selectExpr(*_GROUP_SCHEMA.names, "1 AS movie_count"),
            ]
            agg_exprs = [F.sum(name).alias(name) for name in _TOTALS_SCHEMA.names]
            totals_draft.replace(
                union_all([totals_draft.read(), *delta_dfs])
                .groupBy(*_GROUP_SCHEMA.names)
                .agg(*agg_exprs)
            )
        for draft in filter(None, drafts):
            draft.publish()

    def result(self) -> DataFrame:
        avg_expr = "try_divide(total, measures) AS avg_popularity"
        return self.table.read().selectExpr(
            *_GROUP_SCHEMA.names, "poll_count", "movie_count", avg_expr
        )


def _remember(state_draft: Draft, df: DataFrame) -> DataFrame:
    """Append and return the distinct rows that are not already in the state table."""
    range_col = expr(state_draft.table.grows_by)
    columns = state_draft.schema.names
    new_df, metrics = measured(
        materialize, df.distinct(), low=F.min(range_col), high=F.max(range_col)
    )
    if metrics["rows"]:
        existing_df = state_draft.read(metrics["low"], metrics["high"]).select(
            struct(*columns).alias("known")
        )
        new_df = new_df.join(existing_df, struct(*columns) == col("known"), "left_anti")
        state_draft.write(new_df)
    return new_df
