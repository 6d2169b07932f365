"""Detect near duplicates by the Hamming distance between their SimHash fingerprints.

Candidate pairs are found using the pigeonhole principle. When split into ``max_distance + 2``
blocks, two fingerprints within that distance match exactly on at least two blocks, so a join on
block pairs finds them (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling",
2007). A bucket that is too large to self-join is split again in the same way, using the bits on
which its members may still differ.
"""

from collections.abc import Iterator
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    regexp_extract_all,
    translate,
)

from filmloom.frames import union_all
from filmloom.operators.components import connected_components
from filmloom.operators.joins import spread_join
from filmloom.storage.scratch import materialize

_BUCKET_KEY = ["mask", "passed_over", "bits"]


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 256,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is labeled with its smallest document ID. Fingerprints are deduplicated
    before the search. See ``compute_fingerprints`` for how nulls and duplicate IDs are handled.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        find_near_duplicate_pairs(nodes, max_distance, max_bucket)
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    labeled_nodes = spread_join(components, min_ids, ["component"], left_id=["node"])
    labels = nodes.join(labeled_nodes, "node", "left").select(
        "fingerprint", coalesce("smallest", "node").alias("component_id")
    )
    clustered = spread_join(fingerprints, labels, ["fingerprint"], left_id=["doc_id"])
    return clustered.select("doc_id", "fingerprint", "component_id")


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute a 64-bit SimHash ``fingerprint`` for each ``doc_id``.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    including duplicates. Texts are split on ASCII whitespace, and only A-Z is lowercased. A text
    with fewer than ``shingle_words`` words forms one shingle; a null text or one with no words has
    fingerprint 0. Rows with the same ID count as one document, and rows with a null ID are dropped.
    """
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(r"[^\x20\x09-\x0D]+"), 0)
    tokenized = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", words.alias("words")
    )
    starts_sql = f"sequence(0, greatest(size(words) - {shingle_words}, 0))"
    shingle_sql = ", ".join(
        f"get(words, start + {offset})" for offset in range(shingle_words)
    )
    hashes = tokenized.selectExpr(
        "*", f"explode_outer({starts_sql}) AS start"
    ).selectExpr(
        "doc_id",
        f"if(size(words) > 0, xxhash64(concat_ws(' ', {shingle_sql})), 0L) AS hash",
    )
    # Each sum packs two bit counters, one in each 32-bit half of a long.
    sum_exprs = [
        f"sum(shiftright(hash, {bit}) & {2**32 + 1}L) AS ones_{bit}"
        for bit in range(32)
    ]
    counts = hashes.groupBy("doc_id").agg(
        count("*").alias("shingles"), *map(expr, sum_exprs)
    )
    bit_count_exprs = [f"ones_{bit} & {2**32 - 1}L" for bit in range(32)]
    bit_count_exprs += [f"shiftright(ones_{bit}, 32)" for bit in range(32)]
    fingerprint_sql = f"""aggregate(
        array({", ".join(reversed(bit_count_exprs))}), 0L,
        (higher, ones) -> shiftleft(higher, 1) | if(2 * ones > shingles, 1L, 0L))"""
    return counts.selectExpr("doc_id", f"{fingerprint_sql} AS fingerprint")


def find_near_duplicate_pairs(
    nodes: DataFrame, max_distance: int, max_bucket: int = 256
) -> DataFrame:
    """Return each node pair (``a``, ``b``) within Hamming distance ``max_distance`` exactly once.

    ``nodes`` must have one ``node`` per ``fingerprint``. Buckets with more than ``max_bucket``
    fingerprints are split further, which affects performance but not the result.
    """
    # A bucket with fewer free bits than blocks cannot be split, but never exceeds this size.
    max_bucket = max(max_bucket, 2 ** (max_distance + 1))
    pending = nodes.selectExpr(
        "node",
        "fingerprint",
        "0L AS mask",
        "cast(array() AS array<long>) AS passed_over",
    )
    masks, pairs = [0], []
    while masks:
        members = _refine_buckets(pending, masks, max_distance)
        bucket_sizes = materialize(
            members.groupBy(*_BUCKET_KEY).count().filter("count > 1")
        )
        candidates = materialize(
            spread_join(members, bucket_sizes, _BUCKET_KEY, left_id=["fingerprint"])
        )
        is_oversized = col("count") > max_bucket
        pairs.append(
            _verify_candidate_pairs(candidates.filter(~is_oversized), max_distance)
        )
        pending = candidates.filter(is_oversized)
        # Safe to collect: bounded by the number of block combinations, regardless of data size.
        masks = [
            row.mask
            for row in bucket_sizes.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        ]
    return union_all(pairs)


def _refine_buckets(
    members: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    def build_when_clause(mask: int) -> str:
        structs = (
            f"struct({refined_mask}L finer_mask, array({', '.join(f'{b}L' for b in skipped)}) skipped)"
            for refined_mask, skipped in _iter_mask_refinements(mask, max_distance)
        )
        return f"WHEN {mask}L THEN array({', '.join(structs)})"

    return members.selectExpr(
        "*", f"inline(CASE mask {' '.join(map(build_when_clause, masks))} END)"
    ).selectExpr(
        "node",
        "fingerprint",
        "finer_mask AS mask",
        "concat(passed_over, skipped) AS passed_over",
        "fingerprint & finer_mask AS bits",
    )


def _iter_mask_refinements(
    mask: int, max_distance: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield each extension of ``mask`` by two free-bit blocks, with the earlier blocks it skips."""
    free_bits = [
        value
        for value in (*(2**bit for bit in range(63)), -(2**63))
        if not mask & value
    ]
    num_blocks = max_distance + 2
    blocks = [sum(free_bits[index::num_blocks]) for index in range(num_blocks)]
    for first, second in combinations(range(num_blocks), 2):
        yield mask | blocks[first] | blocks[second], blocks[:first] + blocks[
            first + 1 : second
        ]


def _verify_candidate_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    """Self-join each bucket and keep the pairs within Hamming distance ``max_distance``.

    To avoid duplicates, a pair is emitted only from the bucket of its first matching blocks.
    """
    left = members.selectExpr(*_BUCKET_KEY, "node AS a", "fingerprint AS print_a")
    right = members.selectExpr(*_BUCKET_KEY, "node AS b", "fingerprint AS print_b")
    is_within_distance = f"a < b AND bit_count(print_a ^ print_b) <= {max_distance}"
    is_first_match = "forall(passed_over, block -> (print_a ^ print_b) & block != 0)"
    return (
        left.join(right, _BUCKET_KEY)
        .filter(f"{is_within_distance} AND {is_first_match}")
        .select("a", "b")
    )
