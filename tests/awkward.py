"""Small source tables with many ties, nulls, duplicates and boundary values.

All titles, responses and malformed lines are synthetic test data.
"""

import json
from datetime import date, timedelta
from random import Random

from tests.support import parse_utc

NAMES = [
    None,
    "",
    " ",
    "NA",
    "None",
    "?!",
    "Untitled",
    "Untitled",
    "Untitled",
    "untitled",
    "Untitled ",
    "Café Noir 2",
    "Café Noir 2",
    "CAFE-NOIR ２",
    'The "Long Wait',
    "The Long Wait",
    "The Long Waltz",
    "O'Harbor \\ Lights",
    "夜の港の物語です 🎬",
    "夜の港の物語でした 🎬",
    "Line\rBreak",
    *[f"Harbor Story {number}" for number in range(12)],
]
GENRE_TEXTS = [
    None,
    "",
    ",",
    "\\N",
    "Drama",
    "drama",
    "Drama,",
    "Drama,Drama",
    "Drama, Comedy",
    "Comedy,Drama,War",
    "Sci-Fi,War",
    "Science Fiction, Sci-Fi",
    "777,Drama",
]
LANGUAGES = [None, "", "None", "en", "en", "en", "EN", "ja"]
POPULARITIES = [0.0, -1.0, 0.25, 1.0, 2.5, 2.5, 7.0, 90.0, 1e9]
DATE_TEXTS = [
    None,
    "",
    "TBA",
    "2024-02-30",
    "2024-12",
    " 2024-12-09",
    "2024-12-09\n",
    "1999-1-5",
]
GENRE_LISTS = [
    None,
    [],
    [None],
    [18],
    [18, 18],
    [35, None, 18],
    [777],
    [10752, 777, 35],
]
YEAR_TEXTS = [
    "\\N",
    "",
    "2024",
    "2024",
    "2024.0",
    "2024.5",
    "2025",
    "1999",
    "0",
    "1e12",
    "unknown",
]
GENRE_NAMES = {18: "Drama", 35: "Comedy", 37: "Western", 10752: "War"}

MOVIE_IDS = [-5, 0, 2**40, *range(1, 70)]
TITLE_KEYS = [f"t{number}" for number in range(80)]
FIRST_POLL = parse_utc("2024-12-09")


def generate_edge_case_sources(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table. Each seed produces different value combinations."""
    rng = Random(seed)
    return {
        "raw_movies": [_random_movie(rng, key) for key in rng.sample(MOVIE_IDS, 45)],
        "raw_titles": [_random_title(rng, key) for key in rng.sample(TITLE_KEYS, 45)],
        "movie_batches": _random_batches(rng),
        "listing_polls": _with_duplicates(
            rng, [_random_poll(rng, poll_id) for poll_id in range(900)]
        ),
        "api_responses": _with_duplicates(rng, _random_responses(rng)),
        "dump_lines": _random_dump_lines(rng),
        "movie_versions": _with_duplicates(rng, _versions(rng)),
        "match_labels": _random_reviews(rng),
        "genre_names": [
            {"genre_code": k, "genre_name": v} for k, v in GENRE_NAMES.items()
        ],
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_movie(rng: Random, movie_id: int | None) -> dict:
    return {
        "movie_id": movie_id,
        "title": rng.choice(NAMES),
        "release_date": rng.choice([None, date(rng.randint(2020, 2024), 12, 31)]),
        "original_language": rng.choice(LANGUAGES),
        "popularity": rng.choice(POPULARITIES),
        "vote_average": rng.choice([None, 0.0, 6.5]),
        "vote_count": rng.choice([None, 0, 3, 2**31 - 1]),
        "genre_ids": rng.choice(GENRE_TEXTS),
    }


def _random_title(rng: Random, tconst: str) -> dict:
    return {
        "tconst": tconst,
        "title_type": rng.choice(["movie", None]),
        "primary_title": rng.choice(NAMES),
        "start_year": rng.choice([None, *range(2019, 2026)]),
        "genres": rng.choice(GENRE_TEXTS),
    }


def _random_batches(rng: Random) -> list[dict]:
    def clean_movie(movie: dict) -> dict:
        release = date(2024, 12, 1) + timedelta(days=rng.randrange(40))
        genres = movie["genre_ids"] or ""
        return movie | dict(
            release_date=release, vote_average=5.0, vote_count=7, genre_ids=genres
        )

    pool = [
        clean_movie(_random_movie(rng, rng.choice([None, *MOVIE_IDS[:25]])))
        for _ in range(40)
    ]
    batches = {date(2024, 12, day): rng.choices(pool, k=20) for day in (8, 15, 29)}
    batches[date(2025, 1, 5)] = [clean_movie(_random_movie(rng, None))]
    batches[date(2025, 1, 12)] = batches[date(2024, 12, 8)]
    rows = [
        movie | {"load_date": day}
        for day, movies in batches.items()
        for movie in movies
    ]
    seq_numbers = rng.sample(range(len(rows)), len(rows))
    return [row | {"seq": seq} for row, seq in zip(rows, seq_numbers)]


def _random_record(rng: Random, as_of_date: date) -> dict:
    release = as_of_date + timedelta(days=rng.randint(-9, 1))
    unpadded_date = f"{release.year}-{release.month}-{release.day}"
    return {
        "id": rng.choice([None, 1, 1, 1, 2, 3, rng.choice(MOVIE_IDS)]),
        "title": rng.choice(NAMES),
        "original_title": rng.choice(NAMES),
        "original_language": rng.choice(LANGUAGES),
        "overview": rng.choice([None, "", "...", "a war\nat sea", "two friends joke"]),
        "release_date": rng.choice(
            [str(release), unpadded_date, rng.choice(DATE_TEXTS)]
        ),
        "genre_ids": rng.choice(GENRE_LISTS),
        "popularity": rng.choice([None, *POPULARITIES[:-1], rng.choice(POPULARITIES)]),
        "vote_average": rng.choice([None, 0.0, -1.0, 6.5, 8.25]),
        "vote_count": rng.choice([None, 0, -1, 40]),
        "adult": rng.choice([None, False]),
        "video": rng.choice([None, True]),
        "poster_path": rng.choice([None, "/p.jpg"]),
    }


def _random_poll(rng: Random, poll_id: int) -> dict:
    polled_at = FIRST_POLL + timedelta(hours=6 * rng.randrange(110))
    polled_at -= timedelta(microseconds=rng.choice([0, 0, 1]))
    delay = timedelta(hours=rng.choice([-300, -1, 0, 1, 1, 1, 1, 24, 48, 200]))
    delay += timedelta(microseconds=rng.choice([0, 0, 1]))
    # Occasionally use a fixed seed so that some polls contain no changes.
    record = _random_record(rng.choice([rng, rng, Random(0)]), polled_at.date())
    region = rng.choice(["US", "US", "US", "us", "DE", None])
    timestamps = {"polled_at": polled_at, "landed_at": polled_at + delay}
    return {"poll_id": poll_id, "region_code": region, **timestamps, **record}


def _random_responses(rng: Random) -> list[dict]:
    responses = []
    for run_id in range(40):
        run_at = FIRST_POLL + timedelta(hours=12 * rng.randrange(8))
        total_pages = rng.randint(1, 3)
        for page_no in range(1, total_pages + rng.choice([1, 1, 1, 2])):
            if rng.random() < 0.95:
                status, body = _random_http_response(rng, total_pages, run_at.date())
                landed_at = run_at + timedelta(hours=rng.choice([0, 1, 90]))
                page = {"run_id": run_id, "page_no": page_no, "run_at": run_at}
                response = {
                    "landed_at": landed_at,
                    "http_status": status,
                    "body_json": body,
                }
                responses.append(page | response)
    return responses


def _random_http_response(
    rng: Random, total_pages: int, as_of_date: date
) -> tuple[int, str | None]:
    def simulate_schema_drift(record: dict) -> dict:
        fields = record | rng.choice([{}, {}, {"Title": "x"}, {"origin": {"id": None}}])
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    results = [
        simulate_schema_drift(_random_record(rng, as_of_date))
        for _ in range(rng.randrange(8))
    ]
    payload = {"results": results, "total_pages": total_pages}
    text = json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    if rng.random() < 0.75:
        return 200, text
    bad_totals = [
        payload | {"total_pages": total}
        for total in (0, total_pages + 1, str(total_pages), 1.5, None)
    ]
    bad_results = [
        {"total_pages": total_pages},
        payload | {"results": None},
        payload | {"results": [{}]},
    ]
    malformed = [
        None,
        "",
        "<html>",
        text[:-9],
        text + "}",
        text + "]",
        f"{text},{text}",
        f"[{text}]",
    ]
    bodies = [*malformed, *map(json.dumps, bad_totals + bad_results)]
    return rng.choice([(500, text), *[(200, body) for body in bodies]])


def _random_dump_lines(rng: Random) -> list[dict]:
    def random_line() -> str:
        fields = [
            rng.choice(["\\N", "", *TITLE_KEYS[:40]]),
            rng.choice(["movie"] * 5 + ["Movie", "short", "\\N"]),
            rng.choice(NAMES) or "\\N",
            rng.choice([""] * 9 + [rng.choice(NAMES) or ""]),
            rng.choice(["0", "0", "1", "2"]),
            rng.choice(YEAR_TEXTS),
            "\\N",
            rng.choice(["90", "90", "long"]),
            rng.choice(GENRE_TEXTS) or "",
        ]
        return "\t".join(rng.choice([fields] * 12 + [[], fields[:-1], [*fields, "x"]]))

    dump_dates = [
        date(2024, 12, 4),
        date(2024, 12, 4),
        date(2024, 12, 20),
        date(2025, 1, 8),
    ]
    date_by_file_id = dict(zip([7, 10, 3, 4], dump_dates))
    pool = [random_line() for _ in range(120)]
    lines = [
        {
            "file_id": file_id,
            "line_no": line_no,
            "dump_date": dump_date,
            "line_text": rng.choice(pool),
        }
        for file_id, dump_date in date_by_file_id.items()
        for line_no in range(1, 70)
    ]
    return rng.sample(lines, len(lines) - 4)


def _versions(rng: Random) -> list[dict]:
    sundays = [
        parse_utc("2024-06-02 00:30") + timedelta(weeks=week)
        for week in range(0, 32, 2)
    ]
    boundaries = [
        parse_utc("2024-08-01"),
        parse_utc("2024-09-01 12:00"),
        FIRST_POLL + timedelta(days=3),
    ]
    timestamps = [
        *sundays,
        *boundaries,
        *[sunday + timedelta(seconds=2) for sunday in sundays[::3]],
    ]
    versions = []
    for movie_id in MOVIE_IDS[:30]:
        states = [_random_movie(rng, movie_id) for _ in range(2)]
        states.append(states[0] | {"popularity": None})
        starts = sorted(rng.sample(timestamps, rng.randint(1, 9)))
        for start, next_start in zip(starts, [*starts[1:], None]):
            state = rng.choice(states)
            end = rng.choice([next_start, next_start, None, rng.choice(timestamps)])
            validity = {"valid_from": start, "valid_to": end}
            versions.append(state | validity | {"movie_title": state["title"]})
    return versions


def _random_reviews(rng: Random) -> list[dict]:
    return [
        {
            "review_id": review_id,
            "movie_id": rng.choice(MOVIE_IDS),
            "tconst": rng.choice(TITLE_KEYS),
            "same_film": rng.choice([None, False, False, False, True]),
        }
        for review_id in range(3000)
    ]
