"""Helpers that write landing files in the fetchers' format. All records and lines are synthetic."""

import gzip
import json
from pathlib import Path
from uuid import uuid4

from filmloom.sources.title_dumps import FIELDS


def record(movie_id: int | None, title: str = "Harbor", **overrides) -> dict:
    defaults = {
        "release_date": "2024-12-05",
        "original_language": "en",
        "genre_ids": [18, 777],
    }
    metrics = {"popularity": 2.5, "vote_average": 6.5, "vote_count": 40}
    return {"id": movie_id, "title": title, **defaults, **metrics, **overrides}


def make_page(
    run_id: int,
    page_no: int,
    total_pages: int,
    *results: dict,
    status: int = 200,
    hour: int = 0,
) -> str:
    run_at = f"2024-12-08T{hour or run_id:02}:00:00Z"
    envelope = f'"run_id":{run_id},"page_no":{page_no},"run_at":"{run_at}","http_status":{status}'
    body = json.dumps({"results": results, "total_pages": total_pages})
    return f'{{{envelope},"body":[{body}],"is_whole":true}}'


def land_pages(landing_dir: Path, *pages: str) -> str:
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / f"{uuid4().hex}.json").write_text(
        "".join(f"{line}\n" for line in pages)
    )
    return str(landing_dir)


def make_film_line(
    tconst: str, title: str = "Harbor", year: str = "2024", genres: str = "Drama"
) -> str:
    return "\t".join([tconst, "movie", title, title, "0", year, "\\N", "90", genres])


def land_dump(landing_dir: Path, dump_date: str, file_id: int, *lines: str) -> str:
    partition_dir = (
        landing_dir / f"dump_date={dump_date}" / f"file_id={file_id}" / "first_line=1"
    )
    partition_dir.mkdir(parents=True)
    text = "".join(f"{line}\n" for line in ["\t".join(FIELDS), *lines])
    (partition_dir / "titles.tsv.gz").write_bytes(gzip.compress(text.encode()))
    return str(landing_dir)
