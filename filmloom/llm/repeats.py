"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A *window* is the ``length``-byte substring at a given offset in a text. Its *anchor* (minimizer) is
the short substring within it that has the smallest hash, so identical windows have the same anchor
at the same offset. Consecutive windows that share an anchor form a *segment*. The job identifies
the unique windows and treats the rest as repeated. A unique window belongs to exactly one document,
which avoids a fan-out join back to the duplicates.

1. Count anchors by hash. A window whose anchor occurs once is unique.
2. Extract the remaining segments and deduplicate them, keeping an occurrence count.
3. Bucket segments by anchor. Split oversized buckets on longer substrings around the anchor.
4. Build two sparse suffix arrays per bucket: one for the text starting at the anchor, and one for
   the reversed text before it. Two windows are equal if their prefixes match in both.

Hashes only determine which segments are compared. Window equality is always checked on the bytes.

The same algorithm finds repeated word sequences, with lengths and offsets measured in words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, first, lit, struct

from filmloom.frames import measured, union_all
from filmloom.llm import arrays
from filmloom.llm.anchors import build_anchored_segments
from filmloom.llm.suffix_sort import sort_suffixes
from filmloom.llm.units import ByteUnit, Unit, WordUnit
from filmloom.operators.joins import spread_join
from filmloom.storage.scratch import materialize

# Approximate number of symbols that a task suffix-sorts in one batch.
_SORT_BATCH_SYMBOLS = 2**21
_SPLIT_FANOUT = 8


def remove_repeats(
    documents: DataFrame, length: int = 400, max_bucket: int = 500
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Texts are encoded as UTF-8, with null treated as empty. All occurrences are removed, including
    overlapping ones and repeats within a single text. Substrings never cross document boundaries.

    Returns each row's ``doc_id``, ``n_bytes``, maximal ``removed`` ranges (``start`` and exclusive
    ``stop``) and ``kept`` bytes, which may end mid-character. Rows with the same ID must be exact
    duplicates and count as repeats of each other; rows with a null ID are dropped. ``max_bucket``
    limits how many segments are sorted together and does not affect the result.
    """
    kept_slices_sql = "transform(kept, it -> string(substring(bytes, it.start + 1, it.stop - it.start)))"
    return _annotate_repeated_ranges(
        documents, ByteUnit, length, max_bucket
    ).selectExpr(
        "doc_id",
        "cast(size AS long) AS n_bytes",
        "repeated AS removed",
        f"binary(array_join({kept_slices_sql}, '')) AS kept",
    )


def find_repeated_passages(
    documents: DataFrame, words: int, max_bucket: int = 500
) -> DataFrame:
    """Find passages covered by word n-grams of length ``words`` that occur more than once.

    A byte threshold misses passages with short words or different line wrapping. This function
    splits on ASCII whitespace and ignores its type and amount. Returns one row per document with
    repeats: its ``doc_id`` and maximal ``passages`` (``start`` and exclusive ``stop``, as word
    offsets). Occurrences, nulls, duplicate IDs and ``max_bucket`` are handled as in
    ``remove_repeats``.
    """
    annotated = _annotate_repeated_ranges(documents, WordUnit, words, max_bucket)
    passages = annotated.groupBy("doc_id").agg(first("repeated").alias("passages"))
    return materialize(passages.filter("size(passages) > 0"), free_shuffles=True)


def _annotate_repeated_ranges(
    documents: DataFrame, unit: Unit, length: int, max_bucket: int
) -> DataFrame:
    """Return each text's ``bytes``, ``size``, and ``repeated`` and ``kept`` symbol ranges."""
    texts = documents.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), unit.encoded().alias("bytes")
    )
    candidates = materialize(
        _find_candidate_windows(texts, unit, length), free_shuffles=True
    )
    segments = _build_segments(
        _add_candidate_ranges(texts, candidates, unit, length), unit, length
    )
    unique_runs = _find_unique_windows(
        _split_oversized_buckets(segments, unit, length, max_bucket), unit, length
    )
    annotated = _add_candidate_ranges(texts, candidates, unit, length)
    repeated = annotated.join(
        _group_runs_by_document(unique_runs), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "bytes",
        "size",
        f"{_subtract_ranges_sql('doubtful', 'coalesce(ranges, array())')} AS windows",
    )
    kept_ranges_sql = _ranges_sql(
        f"concat(array(0), transform(windows, run -> run.stop + {length - 1}))",
        "concat(windows.start, array(size))",
    )
    return repeated.selectExpr(
        "doc_id", "bytes", "size", f"{kept_ranges_sql} AS kept"
    ).selectExpr(
        "*",
        f"{_subtract_ranges_sql(_ranges_sql('array(0)', 'array(size)'), 'kept')} AS repeated",
    )


def _ranges_sql(starts: str, stops: str) -> str:
    """Build SQL that zips start and stop offsets into ranges and drops the empty ones."""
    zipped_sql = (
        f"zip_with({starts}, {stops}, (a, b) -> named_struct('start', a, 'stop', b))"
    )
    return f"filter({zipped_sql}, range -> range.start < range.stop)"


def _subtract_ranges_sql(ranges: str, excluded: str) -> str:
    """Build SQL that subtracts the ``excluded`` ranges from ``ranges``.

    Each input must contain disjoint ranges, and every excluded range must lie within ``ranges``.
    """
    return _ranges_sql(
        f"sort_array(concat({ranges}.start, {excluded}.stop))",
        f"sort_array(concat({ranges}.stop, {excluded}.start))",
    )


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect each document's runs into an array, whose size is bounded by the text length."""
    return runs.groupBy("doc_id").agg(
        collect_list(struct("start", "stop")).alias("ranges")
    )


def _find_candidate_windows(texts: DataFrame, unit: Unit, length: int) -> DataFrame:
    """Return the ranges of potentially repeated windows in the ``doubtful`` column.

    Only documents with at least one unique anchor are included. The last range is open-ended.
    """
    spans = texts.withColumn("start", lit(0))
    segments = build_anchored_segments(spans, unit, length, with_bytes=False)
    location_aggs = [F.min(name).alias(name) for name in ("doc_id", "start", "stop")]
    singletons = (
        segments.groupBy("bucket")
        .agg(count("*").alias("uses"), *location_aggs)
        .filter("uses = 1")
    )
    full_range_sql = _ranges_sql("array(0)", f"array({2**31 - 1})")
    candidates_sql = _subtract_ranges_sql(full_range_sql, "ranges")
    return _group_runs_by_document(singletons).selectExpr(
        "doc_id", f"{candidates_sql} AS doubtful"
    )


def _add_candidate_ranges(
    texts: DataFrame, candidates: DataFrame, unit: Unit, length: int
) -> DataFrame:
    num_windows_sql = f"size - {length - 1}"
    clipped_sql = _ranges_sql(
        "coalesce(doubtful.start, array(0))",
        f"transform(coalesce(doubtful.stop, array({num_windows_sql})), stop -> least(stop, {num_windows_sql}))",
    )
    joined = texts.selectExpr("*", f"{unit.SIZE} AS size").join(
        candidates, "doc_id", "left"
    )
    return joined.selectExpr("doc_id", "bytes", "size", f"{clipped_sql} AS doubtful")


def _build_segments(texts: DataFrame, unit: Unit, length: int) -> DataFrame:
    slice_sql = unit.part(
        "symbols", "run.start", f"run.stop - run.start + {length - 1}"
    )
    span_sql = f"named_struct('start', run.start, 'bytes', {slice_sql})"
    spans = texts.selectExpr(
        "doc_id", "doubtful", f"{unit.SYMBOLS} AS symbols"
    ).selectExpr("doc_id", f"inline(transform(doubtful, run -> {span_sql}))")
    segments = build_anchored_segments(spans, unit, length, with_bytes=True)
    return segments.withColumn("copies", lit(1))


def _split_oversized_buckets(
    segments: DataFrame, unit: Unit, length: int, max_bucket: int
) -> DataFrame:
    """Deduplicate segments, counting them in ``copies``, and split oversized buckets.

    A segment's ``doc_id`` and ``start`` are only meaningful when ``copies`` is 1.
    """
    aggs = [
        F.sum("copies").alias("copies"),
        *(F.min(c).alias(c) for c in ("doc_id", "start")),
    ]
    finalized, step = [], length
    while True:
        distinct = segments.groupBy("bucket", "anchor", "bytes").agg(*aggs)
        distinct = materialize(distinct, free_shuffles=True)
        bucket_sizes = distinct.groupBy("bucket").count()
        oversized, metrics = measured(
            materialize, bucket_sizes.filter(col("count") > max_bucket)
        )
        if not metrics["rows"] or step == 1:
            return union_all([*finalized, distinct])
        joined = spread_join(
            distinct, oversized, ["bucket"], "left", left_id=["doc_id", "start"]
        )
        finalized.append(joined.filter("count IS NULL").drop("count"))
        step = -(-step // _SPLIT_FANOUT)
        segments = _split_into_bands(
            joined.filter("count IS NOT NULL"), unit, length, step
        )


def _split_into_bands(
    segments: DataFrame, unit: Unit, length: int, step: int
) -> DataFrame:
    """Split segments into bands of ``step`` consecutive windows, counted from the anchor.

    All windows in a band share ``length - step + 1`` symbols, which determine its new bucket key.
    With a step of 1 this is the entire window, so each bucket contains only exact duplicates.
    """
    min_offset_sql = f"(anchor - ({unit.SIZE}) + {length})"
    bands_sql = f"explode(sequence(int({min_offset_sql} DIV {step}), int(anchor DIV {step}))) AS band"
    bands = segments.selectExpr("*", bands_sql).selectExpr(
        "*",
        f"greatest(band * {step}, {min_offset_sql}) AS near",
        f"least(band * {step} + {step - 1}, anchor) AS far",
    )
    shared_slice_sql = unit.part(
        unit.SYMBOLS, f"anchor - band * {step}", length - step + 1
    )
    band_slice_sql = unit.part(unit.SYMBOLS, "anchor - far", f"{length} + far - near")
    return bands.selectExpr(
        f"xxhash64(bucket, band, {shared_slice_sql}) AS bucket",
        f"{band_slice_sql} AS bytes",
        "start + anchor - far AS start",
        "far AS anchor",
        "doc_id",
        "copies",
    )


def _find_unique_windows(segments: DataFrame, unit: Unit, length: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``stop`` for each run of windows that occur only once."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            bucket_offsets = np.append(
                arrays.find_run_starts(batch["bucket"].to_numpy()), len(batch)
            )
            bucket_sizes = np.diff(bucket_offsets)
            for chunk in arrays.slice_by_size(
                bucket_sizes, _SORT_BATCH_SYMBOLS // length
            ):
                rows = batch[bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]]
                yield _find_unique_runs(rows, bucket_sizes[chunk], unit, length)

    sorted_segments = segments.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_segments.mapInArrow(
        process_partition, "doc_id long, start int, stop int"
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_bucket_start = pc.index(rows["bucket"], rows["bucket"][-1]).as_py()
        pending = [rows[last_bucket_start:]]
        yield rows[:last_bucket_start]
    yield from pending


def _find_unique_runs(
    segments: pa.RecordBatch, bucket_sizes: np.ndarray, unit: Unit, length: int
) -> pa.RecordBatch:
    texts = unit(segments["bytes"])
    data, offsets = texts.codes(), texts.offsets
    left_lengths = segments["anchor"].to_numpy()
    num_segments = len(segments)
    right_lengths = np.diff(offsets) - left_lengths
    anchors = offsets[:-1] + left_lengths
    forward = sort_suffixes(
        _extract_suffixes(data, anchors, right_lengths, direction=1), bucket_sizes
    )
    backward = sort_suffixes(
        _extract_suffixes(data, anchors - 1, left_lengths, direction=-1), bucket_sizes
    )

    is_single_copy = segments["copies"].to_numpy() == 1
    is_unique = np.zeros((num_segments, length + 2), np.int8)
    for anchor_offset in range(left_lengths.max() + 1):
        eligible_rows = np.flatnonzero(
            (left_lengths >= anchor_offset) & (right_lengths >= length - anchor_offset)
        )
        window_keys = _assign_prefix_classes(
            *forward, length - anchor_offset
        ) * num_segments + _assign_prefix_classes(*backward, anchor_offset)
        _, first_indices, counts = np.unique(
            window_keys[eligible_rows], return_index=True, return_counts=True
        )
        unique_rows = eligible_rows[first_indices[counts == 1]]
        is_unique[unique_rows, left_lengths[unique_rows] - anchor_offset + 1] = (
            is_single_copy[unique_rows]
        )

    segment_indices, run_boundaries = np.nonzero(np.diff(is_unique, axis=1))
    positions = (segments["start"].to_numpy()[segment_indices] + run_boundaries).astype(
        np.int32
    )
    doc_ids = segments["doc_id"].take(segment_indices[::2])
    return pa.record_batch(
        {"doc_id": doc_ids, "start": positions[::2], "stop": positions[1::2]}
    )


def _extract_suffixes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, direction: int
) -> np.ndarray:
    offsets = np.arange(sizes.max() + 1)
    symbols = data.take(starts[:, None] + direction * offsets, mode="clip")
    return symbols * (offsets < sizes[:, None])


def _assign_prefix_classes(
    order: np.ndarray, lcp: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Assign the same class ID to suffixes whose first ``prefix_length`` symbols are equal."""
    class_ids = np.empty(len(order), np.int64)
    class_ids[order] = np.cumsum(lcp < prefix_length) - 1
    return class_ids
