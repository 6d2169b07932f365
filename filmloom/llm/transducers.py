"""Constant-memory state machines that encode bytes to BPE tokens and decode tokens to text.

Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023, show that a bounded lookahead
is sufficient.
"""

import codecs
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa

from filmloom.llm import arrays
from filmloom.llm.vocabulary import Vocabulary


def compute_required_lookahead(merges: list[tuple[int, int, int]]) -> int:
    """Return the number of bytes that must follow a token before further input cannot change it.

    Unread input can invalidate preceding tokens, from right to left. A merge extends the unstable
    region over its left token if its right token can start that region. Each merge is applied
    once, in rank order, so a single pass finds how far back each token can be unstable.
    """
    merged_ids = {merged_id for _, _, merged_id in merges}
    token_sizes: dict[int, int] = {}
    lookaheads: dict[int, int] = defaultdict(int)
    for left, right, merged_id in merges:
        if merged_id in token_sizes or any(
            token in merged_ids and token not in token_sizes for token in (left, right)
        ):
            raise ValueError(
                "Each token must be made by one merge, before any merge that uses it."
            )
        token_sizes[merged_id] = token_sizes.get(left, 1) + token_sizes.get(right, 1)
        lookaheads[left] = lookaheads[merged_id] = max(
            lookaheads[left], lookaheads[right] + token_sizes.get(left, 1)
        )
    return max(lookaheads.values(), default=0)


class WordEncoder:
    """Encodes words of any length using a buffer a few times the size of the lookahead."""

    def __init__(self, vocabulary: Vocabulary):
        self.lookahead = compute_required_lookahead(vocabulary.merges)
        self._capacity = 4 * self.lookahead + max(map(len, vocabulary.texts))
        self._inner_ids = vocabulary.inner_ids
        self._final_ids = vocabulary.final_ids
        self._ranks = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        self._results = [merged_id for _, _, merged_id in vocabulary.merges]

    def encode(self, word: bytes) -> Iterator[int]:
        """Yield each token ID of a word as soon as its lookahead has been read."""
        consumed = 0
        while consumed < len(word):
            buffer = [
                self._inner_ids[byte]
                for byte in word[consumed : consumed + self._capacity]
            ]
            stable_end = len(buffer) - self.lookahead
            if consumed + len(buffer) == len(word):
                buffer[-1], stable_end = self._final_ids[word[-1]], len(buffer)
            end_offsets, pos = self._merge(buffer), 0
            while pos < stable_end and end_offsets[pos] <= stable_end:
                yield buffer[pos]
                pos = end_offsets[pos]
            consumed += pos

    def _merge(self, tokens: list[int | None]) -> list[int]:
        """Apply merges in place by rank, leftmost first, and return the tokens' end offsets.

        Each merged token is stored at its start offset.
        """
        size, get_rank = len(tokens), self._ranks.get
        end_offsets = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        ranks = enumerate(map(get_rank, pairwise(tokens)))
        merge_heap = [(rank, pos) for pos, rank in ranks if rank is not None]
        heapify(merge_heap)
        tokens.append(None)
        while merge_heap:
            rank, pos = heappop(merge_heap)
            right_pos = end_offsets[pos]
            if get_rank((tokens[pos], tokens[right_pos])) != rank:
                continue
            tokens[pos] = merged_id = self._results[rank]
            tokens[right_pos] = None
            end_offsets[pos] = next_pos = end_offsets[right_pos]
            prev_starts[next_pos], prev_pos = pos, prev_starts[pos]
            if (rank := get_rank((tokens[prev_pos], merged_id))) is not None:
                heappush(merge_heap, (rank, prev_pos))
            if (rank := get_rank((merged_id, tokens[next_pos]))) is not None:
                heappush(merge_heap, (rank, pos))
        return end_offsets


class TextDecoder:
    """Incrementally decodes one token sequence, fed in chunks of any size.

    ``token_bytes`` holds the bytes of each token. The state consists of any incomplete UTF-8
    sequence and the number of leading separator bytes left to ``skip``.
    """

    def __init__(self, token_bytes: pa.Array, skip: int = 0):
        self._pieces = token_bytes
        self._skip = skip
        self._pending = b""

    def feed(self, token_ids: pa.Array) -> str:
        """Return the characters completed by these tokens, replacing invalid bytes with U+FFFD."""
        chunk = arrays.flatten_bytes(self._pieces.take(token_ids))[0].tobytes()
        data, self._skip = self._pending + chunk[self._skip :], max(
            self._skip - len(chunk), 0
        )
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._pending = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush the decoder: return U+FFFD if input ended mid-character, else an empty string."""
        remaining, self._pending = self._pending, b""
        return remaining.decode(errors="replace")
