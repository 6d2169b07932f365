"""Explicit schemas for everything the library reads. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(**columns: DataType) -> StructType:
    """Build a schema from the given columns, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def pick(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named columns."""
    return StructType([schema[name] for name in names])


def combine(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas into one schema."""
    return StructType([field for schema in schemas for field in schema.fields])


API_RESPONSE = struct(
    run_id=LONG,
    page_no=INT,
    run_at=TIMESTAMP,
    landed_at=TIMESTAMP,
    http_status=INT,
    body_json=STRING,
)

MOVIE_RECORD = struct(
    id=LONG,
    title=STRING,
    original_title=STRING,
    original_language=STRING,
    overview=STRING,
    release_date=STRING,
    genre_ids=ArrayType(INT),
    popularity=DOUBLE,
    vote_average=DOUBLE,
    vote_count=INT,
    adult=BOOLEAN,
    video=BOOLEAN,
    poster_path=STRING,
    backdrop_path=STRING,
)

LISTING_POLL = combine(
    struct(poll_id=LONG, polled_at=TIMESTAMP, landed_at=TIMESTAMP, region_code=STRING),
    MOVIE_RECORD,
)

DUMP_LINE = struct(file_id=LONG, line_no=LONG, dump_date=DATE, line_text=STRING)

# In stored movies ``genre_ids`` holds comma-separated genre names, not codes.
MOVIE = struct(
    movie_id=LONG,
    title=STRING,
    release_date=DATE,
    original_language=STRING,
    popularity=DOUBLE,
    vote_average=DOUBLE,
    vote_count=INT,
    genre_ids=STRING,
)

MOVIE_BATCH = combine(struct(seq=LONG, load_date=DATE), MOVIE)

# The latest API run and poll merged into a movie since the last weekly batch that wrote it.
MOVIE_LINEAGE = struct(
    run_id=LONG,
    run_at=TIMESTAMP,
    poll_id=LONG,
    polled_at=TIMESTAMP,
    last_load_date=DATE,
)

STORED_MOVIE = combine(MOVIE, MOVIE_LINEAGE)

TITLE = struct(
    tconst=STRING,
    title_type=STRING,
    primary_title=STRING,
    start_year=INT,
    genres=STRING,
)

VALIDITY = struct(valid_from=TIMESTAMP, valid_to=TIMESTAMP)

TRACKED_MOVIE = struct(
    movie_id=LONG,
    movie_title=STRING,
    release_date=DATE,
    original_language=STRING,
    vote_count=INT,
    vote_average=DOUBLE,
    popularity=DOUBLE,
)

MOVIE_VERSION = combine(TRACKED_MOVIE, VALIDITY)

MATCH_LABEL = struct(review_id=LONG, movie_id=LONG, tconst=STRING, same_film=BOOLEAN)

GENRE_NAME = struct(genre_code=LONG, genre_name=STRING)
