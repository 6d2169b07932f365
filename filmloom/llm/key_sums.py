"""Count keys extracted from text, such as words or n-grams, and sum lookup values over them.

The lookup table grows with the corpus, so it cannot be broadcast, and its frequent keys would skew
a join. To avoid both problems, a bounded number of the most frequent keys is sent to every task
for a map-side lookup, and the remaining keys are joined.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, floor, log2

from filmloom.llm import arrays
from filmloom.storage.scratch import materialize

# Takes a batch of texts and yields chunks of (row index of each key, keys).
KeyExtractor = Callable[[pa.Array], Iterator[tuple[np.ndarray, pa.Array | np.ndarray]]]


def count_keys(
    texts: DataFrame, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Count each ``key`` in all rows (``seen``) and in ``is_training`` rows (``trained``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slice_batches(batches):
            is_training = rows["is_training"].to_numpy(zero_copy_only=False)
            for row_indices, keys in extract_keys(rows["text"]):
                encoded = pc.dictionary_encode(keys)
                bins = 2 * encoded.indices.to_numpy() + is_training[row_indices]
                counts = np.bincount(bins, minlength=2 * len(encoded.dictionary))
                totals = {"seen": counts[::2] + counts[1::2], "trained": counts[1::2]}
                yield pa.record_batch({"key": encoded.dictionary, **totals})

    partial_counts = texts.mapInArrow(
        count_partition, f"key {key_type}, seen long, trained long"
    )
    return partial_counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("seen", "trained"))
    )


def sum_over_keys(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    lookup_table: DataFrame,
    value_columns: Sequence[str],
    max_broadcast_rows: int,
) -> DataFrame:
    """Return the number of ``keys`` and the sums of their ``value_columns`` for each ``doc_id``.

    The materialized lookup table must contain every key in the texts, with its ``seen`` count. At
    most ``max_broadcast_rows`` of its rows are collected to the driver. Rows that share an id are
    averaged, so duplicate rows count once.
    """
    frequent_keys = (
        _select_frequent_keys(lookup_table, max_broadcast_rows)
        .select("key", *value_columns)
        .toArrow()
    )

    def look_up_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = pd.Index(frequent_keys["key"].to_numpy())
        # Missing keys get index -1, which selects the appended 0.
        columns = {
            name: np.append(frequent_keys[name].to_numpy(), 0.0)
            for name in value_columns
        }
        for rows in _slice_batches(batches):
            sums = {name: np.zeros(len(rows)) for name in ("keys", *value_columns)}
            for row_indices, keys in extract_keys(rows["text"]):
                encoded = pc.dictionary_encode(keys)
                lookup_indices = index.get_indexer(
                    encoded.dictionary.to_numpy(zero_copy_only=False)
                )
                key_indices = encoded.indices.to_numpy().astype(np.intp)
                starts = arrays.find_run_starts(row_indices)
                sums["keys"][row_indices[starts]] += np.diff(
                    starts, append=len(row_indices)
                )
                for name, column in columns.items():
                    sums[name][row_indices[starts]] += np.add.reduceat(
                        column[lookup_indices][key_indices], starts
                    )
                rare_indices = np.flatnonzero((lookup_indices < 0)[key_indices])
                doc_ids = rows["doc_id"].take(row_indices[rare_indices])
                rare_keys = encoded.dictionary.take(key_indices[rare_indices])
                null_sums = dict.fromkeys(
                    sums, pa.nulls(len(rare_indices), pa.float64())
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids, "key": rare_keys, **null_sums}
                )
            null_keys = pa.nulls(len(rows), frequent_keys["key"].type)
            yield pa.record_batch({"doc_id": rows["doc_id"], "key": null_keys, **sums})

    schema_fields = [
        f"doc_id long, key {dict(lookup_table.dtypes)['key']}, keys double"
    ]
    schema_fields += [f"{name} double" for name in value_columns]
    lookup_results = materialize(
        texts.mapInArrow(look_up_frequent_keys, ", ".join(schema_fields))
    )
    rare_values = lookup_results.select("doc_id", "key").join(
        lookup_table.select("key", *value_columns), "key"
    )
    partial_sums = lookup_results.where("key IS NULL").unionByName(
        rare_values, allowMissingColumns=True
    )
    # Each input row has one summary row, and only summary rows have a non-null key count.
    totals = [(F.sum(name) / count("keys")).alias(name) for name in value_columns]
    return partial_sums.groupBy("doc_id").agg(
        avg("keys").cast("long").alias("keys"), *totals
    )


def _select_frequent_keys(lookup_table: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent keys, using a histogram to avoid a table sort."""
    bucket_expr = floor(8 * log2("seen"))
    histogram = lookup_table.groupBy(bucket_expr).count().collect()
    for bucket, row_count in sorted(histogram, reverse=True):
        limit -= row_count
        if limit < 0:
            return lookup_table.where(bucket_expr > bucket)
    return lookup_table


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in arrays.iter_text_slices(batch["text"])
    )
