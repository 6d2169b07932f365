"""Content-defined text segmentation, in which identical windows get identical anchors.

The anchors are minimizers: Roberts et al., "Reducing Storage Requirements for Biological Sequence
Comparison", 2004.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from filmloom.llm import arrays
from filmloom.llm.units import Unit

# Windows are scanned in blocks that fit the CPU cache, regardless of text length.
BLOCK_WINDOWS = 2**15

_HASH_BASE = 0x9E3779B97F4A7C15


def build_anchored_segments(
    chunks_df: DataFrame, unit: Unit, length: int, with_bytes: bool
) -> DataFrame:
    """Group consecutive windows of ``length`` symbols into segments that share an anchor.

    Each input chunk holds the ``bytes`` of document ``doc_id`` from offset ``start``. Each of its
    windows belongs to exactly one segment, ``[start, stop)``. The anchor is a quarter of the window
    length; ``bucket`` is its hash and ``anchor`` its offset from ``start``. The ``bytes`` covered
    by a segment are null unless ``with_bytes`` is set.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _AnchorFinder(length)
        for batch in batches:
            texts = unit(batch["bytes"])
            offsets = texts.offsets
            num_symbols = int(texts.offsets[-1])
            shifts = batch["start"].to_numpy() - offsets[:-1]
            for block_start in range(0, num_symbols - length + 1, BLOCK_WINDOWS):
                block = texts.hashes(
                    block_start,
                    min(block_start + BLOCK_WINDOWS + length - 1, num_symbols),
                )
                text_indices, starts, stops, anchors, hashes = finder.runs(
                    block, offsets, block_start
                )
                segment_bytes = (
                    run.tobytes()
                    for run in map(texts.between, starts, stops + length - 1)
                )
                columns = {
                    "bucket": hashes.view(np.int64),
                    "doc_id": batch["doc_id"].take(text_indices),
                    "start": (starts + shifts[text_indices]).astype(np.int32),
                    "stop": (stops + shifts[text_indices]).astype(np.int32),
                    "anchor": (anchors - starts).astype(np.int32),
                    "bytes": pa.array(
                        segment_bytes if with_bytes else [None] * len(text_indices),
                        pa.binary(),
                    ),
                }
                yield pa.record_batch(columns)

    schema = "bucket long, doc_id long, start int, stop int, anchor int, bytes binary"
    return chunks_df.mapInArrow(segment_batches, schema)


class _AnchorFinder:
    def __init__(self, length: int):
        self.length = length
        self.anchor_length = max(length // 4, 1)
        size = BLOCK_WINDOWS + length
        self.places = np.arange(size, dtype=np.uint64)
        self.place_mask = np.uint64(2 ** size.bit_length() - 1)
        self.powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self.inverse_powers = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def runs(
        self, block: np.ndarray, offsets: np.ndarray, first: int
    ) -> tuple[np.ndarray, ...]:
        """Return each run's text index, start, stop, anchor and hash for the block at ``first``."""
        hashes = self._rolling_hashes(block)
        anchors = self._leftmost_minima(hashes)
        # Also split runs where windows start or stop crossing a text boundary.
        in_block = slice(
            *np.searchsorted(offsets, [first, first + len(anchors) + self.length])
        )
        boundaries = (
            np.concatenate([offsets[in_block], offsets[in_block] - self.length + 1])
            - first
        )
        split_points = np.concatenate(
            [arrays.find_run_starts(anchors), boundaries, [len(anchors)]]
        )
        split_points = np.unique(np.clip(split_points, 0, len(anchors))) + first
        text_indices = np.searchsorted(offsets, split_points[:-1], "right") - 1
        in_bounds = split_points[:-1] + self.length <= offsets[text_indices + 1]
        starts = split_points[:-1][in_bounds]
        stops = split_points[1:][in_bounds]
        run_anchors = anchors[starts - first]
        return (
            text_indices[in_bounds],
            starts,
            stops,
            run_anchors + first,
            hashes[run_anchors],
        )

    def _rolling_hashes(self, block: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * self.inverse_powers[: len(block)], out=prefix_sums[1:])
        width = self.anchor_length
        return (prefix_sums[width:] - prefix_sums[:-width]) * self.powers[
            width : len(prefix_sums)
        ]

    def _leftmost_minima(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each window's minimum hash, doubling the span on each pass."""
        minima = (hashes & ~self.place_mask) | self.places[: len(hashes)]
        span = 1
        num_candidates = self.length - self.anchor_length + 1
        while span < num_candidates:
            shift = min(span, num_candidates - span)
            minima = np.minimum(minima[:-shift], minima[shift:])
            span = span + shift
        return (minima & self.place_mask).view(np.int64)
