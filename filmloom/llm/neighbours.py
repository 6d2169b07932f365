"""Exact nearest-neighbour search by cosine similarity, joining query blocks to candidate blocks.

Each pair of blocks forms a tile. Within a tile, an int8 matrix product estimates all similarities,
and the quantization error norms bound the error of each estimate. Only pairs that could be in the
top ``k`` are rescored in double precision. The per-tile results are then merged with heaps. No true
neighbour can be pruned, so the result matches a brute-force search.
"""

import heapq
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    struct,
    try_element_at,
    xxhash64,
)

from filmloom.llm import arrays

# Approximate maximum number of elements per array when searching a tile.
_MAX_CHUNK_CELLS = 2**20
# Allows for single-precision rounding error when computing the bounds.
_BOUND_TOLERANCE = 1e-5
# Up to this many dimensions, int8 dot products are exact in single precision.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // 127**2

_BLOCK_SCHEMA = "width int, block int, ids binary, codes binary, scales binary, errors binary, vectors binary"


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_values: int = 2**19
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``. The score is cosine similarity, ranks start at 1,
    and ties go to the smaller id. Each query is compared with all candidates of the same dimension,
    except the one with its own id. Rows with a null id are ignored, as are vectors that are null,
    zero or contain a null or non-finite component. Duplicate rows count once.

    Each block holds about ``block_values`` components, which bounds memory use per task.
    """
    queries = _filter_valid_embeddings(queries)
    candidates = _filter_valid_embeddings(candidates)
    num_query_blocks = _block_count(queries, block_values)
    num_candidate_blocks = _block_count(candidates, block_values)

    def replicate_blocks(
        blocks: DataFrame, side: str, other_side: str, num_other_blocks: Column
    ) -> DataFrame:
        other_block_id = explode(sequence(lit(0), num_other_blocks - 1)).alias(
            f"{other_side}_block"
        )
        block_id = col("block").alias(f"{side}_block")
        return blocks.select(
            "width", block_id, other_block_id, struct(*_Block._fields).alias(side)
        )

    def search_partition(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tiles:
            for query_block, candidate_block in zip(
                batch["query"], batch["candidate"], strict=True
            ):
                yield from _search_tile(
                    _Block.unpack(query_block), _Block.unpack(candidate_block), k
                )

    # Only the first k + 1 copies of a vector can be neighbours, since one may be the query itself.
    candidate_blocks = _pack_blocks(candidates, num_candidate_blocks, max_copies=k + 1)
    tiles = replicate_blocks(
        _pack_blocks(queries, num_query_blocks),
        "query",
        "candidate",
        num_candidate_blocks,
    ).join(
        replicate_blocks(candidate_blocks, "candidate", "query", num_query_blocks).hint(
            "merge"
        ),
        ["width", "query_block", "candidate_block"],
    )
    tile_matches = tiles.mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )
    return _merge_top_k(tile_matches, k)


class _Block(NamedTuple):
    """Vectors sorted by id. ``codes * scales`` approximates the unit vectors within ``errors``."""

    ids: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def quantize(ids: np.ndarray, vectors: np.ndarray) -> "_Block":
        # Scaling by a power of two preserves cosines and avoids overflow when squaring components.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None])
        errors = (
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
            + _BOUND_TOLERANCE
        )
        return _Block(
            ids, codes.astype(np.int8), scales, errors.astype(np.float32), vectors
        )

    @staticmethod
    def unpack(packed: pa.StructScalar) -> "_Block":
        dtypes = (np.int64, np.int8, np.float32, np.float32, np.float64)
        ids, codes, scales, errors, vectors = map(
            np.frombuffer, packed.as_py().values(), dtypes
        )
        shape = (len(ids), -1)
        return _Block(ids, codes.reshape(shape), scales, errors, vectors.reshape(shape))


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "cast(vec_id AS long) AS vec_id",
        "cast(embedding AS array<double>) AS embedding",
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = typed_df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.withColumn("width", size("embedding"))


def _block_count(df: DataFrame, block_values: int) -> Column:
    """Return the number of blocks for a row's ``width``, or null if no vector has that width."""
    num_blocks = expr(f"int(least(count, ceil(count * width / {block_values})))")
    block_counts = df.groupBy("width").count().select("width", num_blocks).collect()
    counts_by_width = create_map(*(lit(value) for row in block_counts for value in row))
    return try_element_at(counts_by_width.cast("map<int, int>"), col("width"))


def _pack_blocks(
    df: DataFrame, num_blocks: Column, max_copies: int | None = None
) -> DataFrame:
    """Pack vectors into one row per block, so they are quantized once and shuffled in bulk."""

    def pack_block(group: pa.Table) -> pa.Table:
        ids, first_indices = np.unique(group["vec_id"].to_numpy(), return_index=True)
        values = group["embedding"].combine_chunks().flatten().to_numpy()
        vectors = values.reshape(len(group), -1)[first_indices]
        if max_copies:
            duplicate_groups = np.unique(
                vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
            )[1]
            keep_indices = np.sort(
                _top_k_per_group(
                    duplicate_groups,
                    np.argsort(duplicate_groups, kind="stable"),
                    max_copies,
                )
            )
            ids = ids[keep_indices]
            vectors = vectors[keep_indices]
        fields = _Block.quantize(ids, vectors)._asdict()
        group_key = {name: group[name][:1] for name in ("width", "block")}
        return pa.table(
            group_key | {name: [field.tobytes()] for name, field in fields.items()}
        )

    bucketed_df = df.withColumn(
        "block", pmod(xxhash64("vec_id"), num_blocks).cast("int")
    )
    return bucketed_df.groupBy("width", "block").applyInArrow(pack_block, _BLOCK_SCHEMA)


def _search_tile(
    queries: _Block, candidates: _Block, k: int
) -> Iterator[pa.RecordBatch]:
    num_candidates, num_dims = candidates.codes.shape
    # These float types represent the integer products exactly and have fast matrix routines.
    matmul_dtype = np.float32 if num_dims <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    candidate_codes = candidates.codes.T.astype(matmul_dtype)
    for row_slice in arrays.slice_by_size(
        np.full(len(queries.ids), num_candidates), _MAX_CHUNK_CELLS
    ):
        query_chunk = _Block(*(field[row_slice] for field in queries))
        products = query_chunk.codes.astype(matmul_dtype) @ candidate_codes
        estimates = products * query_chunk.scales[:, None] * candidates.scales
        error_bounds = np.outer(1 + query_chunk.errors, 1 + candidates.errors) - 1
        is_not_self = query_chunk.ids[:, None] != candidates.ids
        lower_bounds = np.where(is_not_self, estimates - error_bounds, -np.inf)
        kth_index = max(num_candidates - k, 0)
        threshold = np.partition(lower_bounds, kth_index, axis=1)[:, kth_index, None]
        query_indices, candidate_indices = np.nonzero(
            is_not_self & (estimates + error_bounds >= threshold)
        )

        scores = np.empty(len(query_indices))
        for pair_slice in arrays.slice_by_size(
            np.full(len(query_indices), num_dims), _MAX_CHUNK_CELLS
        ):
            a = query_chunk.vectors[query_indices[pair_slice]]
            b = candidates.vectors[candidate_indices[pair_slice]]
            norm_products = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
            scores[pair_slice] = (a * b).sum(axis=1) / norm_products
        top_k = _top_k_per_group(
            query_indices, np.lexsort((candidate_indices, -scores, query_indices)), k
        )
        ids = {
            "query_id": query_chunk.ids[query_indices[top_k]],
            "vec_id": candidates.ids[candidate_indices[top_k]],
        }
        yield pa.record_batch(ids | {"score": scores[top_k]})


def _top_k_per_group(groups: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Return the first ``k`` indices per group from ``order``, which must sort by group first."""
    sorted_groups = groups[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < k
    ]


def _merge_top_k(tile_matches: DataFrame, k: int) -> DataFrame:
    """Merge and rank each query's per-tile matches by streaming them through a size-``k`` heap."""
    field_types = dict(
        query_id=pa.int64(), rank=pa.int32(), vec_id=pa.int64(), score=pa.float64()
    )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        ranked = (
            (query_id, rank, vec_id, score)
            for query_id, matches in groupby(rows, itemgetter(0))
            for rank, (_, vec_id, score) in enumerate(
                heapq.nlargest(k, matches, _similarity_sort_key), start=1
            )
        )
        for chunk in batched(ranked, 10_000):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(field_types))
            )

    by_query = tile_matches.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        merge_partition, "query_id long, rank int, vec_id long, score double"
    )


def _similarity_sort_key(find: tuple[int, int, float]) -> tuple[float, int]:
    _, vec_id, score = find
    return score, -vec_id
