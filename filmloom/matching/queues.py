"""Greedy matching of movies and titles that share a name, without enumerating candidate pairs.

Records with the same side and year form a queue, ordered by ID. Pairs are accepted in order of year
gap, movie ID and title ID, so records are only ever removed from the head of a queue.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

# Sentinel for a null year, so years can be used as join keys. Outside the range of an int column.
UNKNOWN_YEAR = 2**40


@dataclass(eq=False)
class Queue:
    """A queue of ``size`` records, of which the first ``taken`` are already matched.

    ``ids`` holds the IDs of the next records and may not extend to the end of the queue.
    """

    year: int
    size: int
    taken: int
    ids: Sequence

    def __post_init__(self):
        self._first_known = self.taken

    def front(self):
        """Return the ID of the first unmatched record, or None if it is beyond ``ids``."""
        index = self.taken - self._first_known
        return self.ids[index] if index < len(self.ids) else None


_QueuePair = tuple[Queue, Queue]


class MatchRun(NamedTuple):
    """A run of ``length`` consecutive movie-title matches, starting at the given ranks."""

    movies: Queue
    movie_rank: int
    titles: Queue
    title_rank: int
    length: int


def match_queues(
    movies: Sequence[Queue], titles: Sequence[Queue]
) -> Iterator[MatchRun]:
    """Yield match runs until no pairs remain or the next match needs an ID that is not loaded.

    Two queues with no competitor at their year gap are matched from their heads in a single run,
    which needs no IDs. Only competing queues are matched one pair at a time.
    """
    for queue_pairs in _group_queue_pairs_by_gap(movies, titles):
        while open_pairs := _filter_open_queue_pairs(queue_pairs):
            degrees = Counter(queue for pair in open_pairs for queue in pair)
            uncontested_pairs = [
                pair
                for pair in open_pairs
                if all(degrees[queue] == 1 for queue in pair)
            ]
            if uncontested_pairs:
                yield from (
                    _dequeue_run(*pair, _count_available_pairs(*pair))
                    for pair in uncontested_pairs
                )
            elif any(queue.front() is None for queue in degrees):
                return
            else:
                yield _dequeue_run(
                    *min(
                        open_pairs, key=lambda pair: (pair[0].front(), pair[1].front())
                    ),
                    1,
                )


def find_hub_claims(
    movies: Sequence[Queue], titles: Sequence[Queue]
) -> Iterator[tuple[MatchRun, Queue]]:
    """Yield ``(claim, hub)`` for each partner of a hub at the smallest remaining year gap.

    A hub is a queue with multiple partner queues, none of which has another partner. A claim is a
    candidate run spanning all of the hub's unmatched records. These are assigned to the partners'
    records in ID order, so a single sort replaces pair-by-pair matching.
    """
    open_pairs = next(
        filter(
            None,
            map(_filter_open_queue_pairs, _group_queue_pairs_by_gap(movies, titles)),
        ),
        [],
    )
    degrees = Counter(queue for pair in open_pairs for queue in pair)
    for hub in degrees:
        hub_pairs = [pair for pair in open_pairs if hub in pair]
        if len(hub_pairs) > 1 and all(
            1 in (degrees[movie], degrees[title]) for movie, title in hub_pairs
        ):
            for movie, title in hub_pairs:
                yield MatchRun(
                    movie, movie.taken, title, title.taken, hub.size - hub.taken
                ), hub


def pairs_of_name(movies: list[dict], titles: list[dict]) -> list[dict]:
    """Return the matched pairs for one name. Each input record has an ``id`` and a ``year``."""

    def build_queues(records: list[dict]) -> list[Queue]:
        ids_by_year: dict[int, list] = {}
        for record in records:
            ids_by_year.setdefault(record["year"], []).append(record["id"])
        return [
            Queue(year, len(ids), 0, sorted(ids)) for year, ids in ids_by_year.items()
        ]

    return [
        {
            "movie_id": run.movies.ids[run.movie_rank + offset],
            "movie_year": run.movies.year,
            "tconst": run.titles.ids[run.title_rank + offset],
            "title_year": run.titles.year,
        }
        for run in match_queues(build_queues(movies), build_queues(titles))
        for offset in range(run.length)
    ]


def _group_queue_pairs_by_gap(
    movies: Sequence[Queue], titles: Sequence[Queue]
) -> list[list[_QueuePair]]:
    pairs_by_gap = defaultdict(list)
    for movie in movies:
        for title in titles:
            has_both_years = UNKNOWN_YEAR not in (movie.year, title.year)
            pairs_by_gap[
                abs(movie.year - title.year) if has_both_years else inf
            ].append((movie, title))
    return [pairs_by_gap[gap] for gap in sorted(pairs_by_gap)]


def _filter_open_queue_pairs(links: list[_QueuePair]) -> list[_QueuePair]:
    return [pair for pair in links if _count_available_pairs(*pair)]


def _count_available_pairs(movies: Queue, titles: Queue) -> int:
    return min(movies.size - movies.taken, titles.size - titles.taken)


def _dequeue_run(movies: Queue, titles: Queue, length: int) -> MatchRun:
    run = MatchRun(movies, movies.taken, titles, titles.taken, length)
    movies.taken += length
    titles.taken += length
    return run
