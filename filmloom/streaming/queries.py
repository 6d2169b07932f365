"""Streaming jobs to replay against the archived source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.sources.archive import read_source, read_sources, create_scratch_warehouse
from filmloom.storage.warehouse import Warehouse
from filmloom.streaming.daily_languages import DailyLanguages
from filmloom.streaming.daily_top import DailyTop
from filmloom.streaming.genre_popularity import GenrePopularity
from filmloom.streaming.latest_movies import LatestMovies
from filmloom.streaming.movie_history import MovieHistory
from filmloom.streaming.poll_health import PollHealth
from filmloom.streaming.poll_lanes import PollRouter
from filmloom.streaming.spikes import PopularitySpikes

POLL_STREAMS = {
    job.name: job
    for job in (
        PollRouter,
        PollHealth,
        LatestMovies,
        DailyLanguages,
        DailyTop,
        GenrePopularity,
        MovieHistory,
        PopularitySpikes,
    )
}
