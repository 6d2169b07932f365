"""Detect benchmark items in a corpus, including variants with changed numbers, names or units.

Documents and items are converted to templates, and sliding windows of those are joined by hash.
Windows that match at the same offset form an alignment. A true variant substitutes slot values
consistently: for example, every "Ann" becomes "Bob". For an inconsistent alignment, only the
windows that match verbatim are counted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from filmloom.frames import estimate_size_bytes, measured
from filmloom.llm import arrays
from filmloom.llm.templates import SlotType, iter_template_windows, extract_typed_words
from filmloom.storage.scratch import materialize

# Size limits for data sent to every task: the prefilter bitmap and the materialized item windows.
_MAX_PREFILTER_BITS = 27
_MAX_BROADCAST_BYTES = 2**23

_WINDOW_SCHEMA = "id long, words int, start int, template long, values array<long>, slots array<byte>"


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Remove the documents flagged by ``find_contamination``, preserving all columns.

    Rows with a null id are keyed by a hash of their text.
    """
    join_key = coalesce(documents["doc_id"], xxhash64(documents["text"]))
    matches = find_contamination(
        documents.withColumn("doc_id", join_key), benchmark, **settings
    )
    contaminated_ids = materialize(matches.select("doc_id").distinct())
    return documents.join(
        contaminated_ids, join_key == contaminated_ids["doc_id"], "left_anti"
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_share: float = 0.7,
    min_item_words: int = 5,
) -> DataFrame:
    """Return the ``doc_id`` and ``item_id`` pairs whose ``text`` overlap meets the threshold.

    At least ``min_words`` or the fraction ``min_share`` of the item's words must fall in matching
    windows of ``window`` words. Out of ``item_words``, ``matched_words`` counts all matches and
    ``verbatim_words`` the exact ones. Items shorter than the window must match in full. Null items
    never match, nor do those under ``min_item_words``, which could match by chance. Items with the
    same text are reported under the smallest id. Rows that share an id count as one document.
    """
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("id"))
    word_count = arrays.apply_text_kernel(
        lambda texts: pa.array(np.diff(extract_typed_words(texts).offsets)),
        "long",
        "text",
    )
    items_with_width = items.withColumn("width", least(word_count, lit(window)))
    valid_items = items_with_width.filter(col("width") >= min(min_item_words, window))
    items, item_metrics = measured(
        materialize, valid_items, widths=collect_set("width")
    )
    item_windows = _extract_windows(items, item_metrics["widths"]).filter(
        f"size(values) = least(words, {window})"
    )
    item_windows, window_metrics = measured(materialize, item_windows)

    texts = documents.selectExpr("doc_id AS id", "text")
    doc_windows = _extract_windows(
        texts,
        item_metrics["widths"],
        _BitmapPrefilter(item_windows, window_metrics["rows"]),
    ).selectExpr(
        "id AS doc_id", "template", "start AS doc_start", "values AS doc_values"
    )
    can_broadcast = estimate_size_bytes(item_windows) <= _MAX_BROADCAST_BYTES
    matches = doc_windows.join(
        broadcast(item_windows) if can_broadcast else item_windows, "template"
    )
    coverage = (
        _aggregate_alignments(matches)
        .groupBy("doc_id", "item_id", "item_words")
        .agg(
            expr(
                "size(array_distinct(flatten(collect_list(matched)))) AS matched_words"
            ),
            expr(
                "size(array_distinct(flatten(collect_list(verbatim)))) AS verbatim_words"
            ),
        )
    )
    return coverage.filter(
        f"matched_words >= least({min_words}, {min_share} * item_words)"
    )


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Collect the ``matched`` and ``verbatim`` item positions per document, item and offset."""
    word_pairs = matches.selectExpr(
        "doc_id",
        "id AS item_id",
        "words AS item_words",
        "doc_start - start AS shift",
        "values = doc_values AS is_verbatim",
        """inline(transform(slots, (slot, n) ->
               struct(start + n AS place, slot slot, values[n] AS old, doc_values[n] AS new)))""",
    )

    def count_distinct_sql(value: str, condition: str) -> str:
        return f"size(collect_set({value}) FILTER (WHERE {condition}))"

    # Each original value must have one replacement, and distinct names must remain distinct.
    is_slot = f"slot != {SlotType.FIXED}"
    is_name = f"slot = {SlotType.NAME}"
    substitution = "xxhash64(old, new)"
    is_consistent = f"""{count_distinct_sql(substitution, is_slot)} = {count_distinct_sql("old", is_slot)}
        AND {count_distinct_sql(substitution, is_name)} = {count_distinct_sql("new", is_name)}"""
    verbatim_positions = "collect_set(place) FILTER (WHERE is_verbatim)"
    return word_pairs.groupBy("doc_id", "item_id", "item_words", "shift").agg(
        expr(
            f"if({is_consistent}, collect_set(place), {verbatim_positions}) AS matched"
        ),
        expr(f"{verbatim_positions} AS verbatim"),
    )


class _BitmapPrefilter:
    """A bitmap of item template hashes that drops most non-matching windows before the join."""

    def __init__(self, item_windows: DataFrame, count: int):
        bits = min(count.bit_length() + 10, _MAX_PREFILTER_BITS)
        self._shift = 64 - bits
        bit_positions = item_windows.select(
            shiftrightunsigned("template", self._shift).alias("place")
        )
        bitmask = expr("bit_or(shiftleft(1L, int(place % 64))) AS marks")
        cells = (
            bit_positions.groupBy(shiftright("place", 6).alias("cell"))
            .agg(bitmask)
            .toArrow()
        )
        self._cells = np.zeros(2**bits // 64, np.int64)
        self._cells[cells["cell"].to_numpy()] = cells["marks"].to_numpy()

    def passes(self, templates: np.ndarray) -> np.ndarray:
        bit_positions = (templates >> self._shift).view(np.int64)
        return np.flatnonzero(
            self._cells[bit_positions >> 6] >> (bit_positions & 63) & 1
        )


def _extract_windows(
    texts: DataFrame, widths: list[int], prefilter: _BitmapPrefilter | None = None
) -> DataFrame:
    """Extract the template windows and their word ``values`` for each ``id`` and ``text``."""

    def process_slice(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = extract_typed_words(rows["text"])
        for width in widths:
            for starts, templates, slots in iter_template_windows(words, width):
                selected = prefilter.passes(templates) if prefilter else slice(None)
                starts = starts[selected]
                templates = templates[selected]
                row_indices = np.searchsorted(words.offsets, starts, "right") - 1
                word_indices = (starts[:, None] + np.arange(width)).ravel()
                list_offsets = np.arange(len(starts) + 1) * width
                columns = {
                    "id": rows["id"].take(row_indices),
                    "words": np.diff(words.offsets)[row_indices].astype(np.int32),
                    "start": (starts - words.offsets[row_indices]).astype(np.int32),
                    "template": templates.view(np.int64),
                    "values": pa.ListArray.from_arrays(
                        list_offsets, words.values[word_indices].view("i8")
                    ),
                    "slots": pa.ListArray.from_arrays(
                        list_offsets, slots[word_indices]
                    ),
                }
                yield pa.record_batch(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_text_slices(batch["text"]):
                yield from process_slice(batch[row_slice])

    input_df = texts.select(
        col("id").cast("long"), arrays.text_or_empty().alias("text")
    )
    return input_df.mapInArrow(process_partition, _WINDOW_SCHEMA)
