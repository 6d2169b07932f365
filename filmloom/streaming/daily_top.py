"""Daily top 10 movies, updated incrementally from the poll stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from filmloom import schemas
from filmloom.frames import collect_distinct_dates, measured
from filmloom.functions.dates import utc_date
from filmloom.models.staging import TOP_N, popularity_order
from filmloom.operators.ranking import latest_per_key, top_k
from filmloom.sources.polls import POLL_ORDER, filter_polls_with_popularity
from filmloom.storage.scratch import materialize
from filmloom.storage.table import Draft, Table
from filmloom.streaming.daily import add_daily_values
from filmloom.streaming.job import StreamJob

_DAY_SCHEMA = schemas.struct(poll_date=schemas.DATE)
_POLLED_MOVIE_SCHEMA = schemas.combine(
    schemas.pick(schemas.TRACKED_MOVIE, "movie_id", "movie_title", "popularity"),
    schemas.pick(schemas.LISTING_POLL, *POLL_ORDER),
)
_STANDING_SCHEMA = schemas.combine(_DAY_SCHEMA, _POLLED_MOVIE_SCHEMA)
_RANKING_SCHEMA = schemas.combine(
    _DAY_SCHEMA, schemas.struct(place=schemas.INT), _POLLED_MOVIE_SCHEMA
)

_latest_per_movie_day = partial(
    latest_per_key, key=["movie_id", "poll_date"], order=POLL_ORDER
)


class DailyTop(StreamJob):
    """Ranks, in ``live.daily_top``, each day's movies by their last poll of that day.

    That value can fall and let any other movie move up, so ``live.daily_standings`` keeps it for
    all movies. A day is ranked again only if a poll could change its list, which late ones seldom
    do.
    """

    name = "daily_top"
    reads = ("id", *POLL_ORDER, "title", "popularity")

    @property
    def table(self) -> Table:
        """The table of daily rankings."""
        return self.warehouse.table("live.daily_top", _RANKING_SCHEMA)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        polls_df = filter_polls_with_popularity(raw_df).withColumnRenamed(
            "title", "movie_title"
        )
        return polls_df.withColumn("poll_date", utc_date("polled_at"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.warehouse.table(
            "live.daily_standings", _STANDING_SCHEMA, grows_by="poll_date"
        )
        standings_draft = self.draft_for(table, batch_id)
        if standings_draft is None:
            return
        incoming_df, metrics = measured(
            materialize, _latest_per_movie_day(batch_df), newest=F.max("poll_date")
        )
        if metrics["rows"]:
            add_daily_values(
                standings_draft, incoming_df, metrics["newest"], _latest_per_movie_day
            )
            self._rank_again(standings_draft, incoming_df)
        # Commit the standings last: if the job fails first, the retry just re-ranks the same days.
        standings_draft.publish()

    def result(self) -> DataFrame:
        return self.table.read().drop(*POLL_ORDER)

    def _rank_again(self, standings_draft: Draft, incoming_df: DataFrame) -> None:
        rankings_draft = self.table.draft()
        if dates := collect_distinct_dates(
            _filter_top_candidates(incoming_df, rankings_draft.read()), "poll_date"
        ):
            is_affected = col("poll_date").isin(dates)
            candidates_df = _latest_per_movie_day(
                standings_draft.read(dates[0], dates[-1]).filter(is_affected)
            )
            reranked_df = top_k(
                candidates_df, popularity_order(), TOP_N, per=["poll_date"]
            )
            rankings_draft.replace(
                rankings_draft.read().filter(~is_affected).unionByName(reranked_df)
            )
            rankings_draft.publish()


def _filter_top_candidates(incoming_df: DataFrame, rankings_df: DataFrame) -> DataFrame:
    """Keep newer polls of ranked movies, and polls of unranked movies that meet the day's cutoff."""
    ranked_df = rankings_df.selectExpr(
        "poll_date", "movie_id", "(polled_at, poll_id) AS listed_poll"
    )
    cutoffs_df = rankings_df.filter(col("place") == TOP_N).selectExpr(
        "poll_date", "popularity AS bar"
    )
    # Safe to broadcast: the rankings have at most TOP_N rows per day.
    joined_df = incoming_df.join(
        broadcast(ranked_df), ["poll_date", "movie_id"], "left"
    )
    return joined_df.join(broadcast(cutoffs_df), "poll_date", "left").filter(
        "coalesce((polled_at, poll_id) > listed_poll, popularity >= bar, true)"
    )
