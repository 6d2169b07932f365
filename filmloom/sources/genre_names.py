"""The API's genre lookup table, used by default when a load does not supply its own."""

from pyspark.sql import DataFrame, SparkSession

from filmloom import schemas
from filmloom.frames import create_local_df

# Movie API genre codes mapped to genre names, sorted by name.
API_GENRES = {
    28: "Action",
    12: "Adventure",
    16: "Animation",
    35: "Comedy",
    80: "Crime",
    99: "Documentary",
    18: "Drama",
    10751: "Family",
    14: "Fantasy",
    36: "History",
    27: "Horror",
    10402: "Music",
    9648: "Mystery",
    10749: "Romance",
    878: "Science Fiction",
    10770: "TV Movie",
    53: "Thriller",
    10752: "War",
    37: "Western",
}


def read_genre_names(spark: SparkSession, location: str | None = None) -> DataFrame:
    """Read the genre lookup from Parquet if ``location`` is given, else use the built-in one."""
    if location:
        return spark.read.schema(schemas.GENRE_NAME).parquet(location)
    return create_local_df(spark, API_GENRES.items(), schemas.GENRE_NAME)
