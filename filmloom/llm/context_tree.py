"""Byte-level context-tree weighting, with one DataFrame of nodes per depth.

Each byte is split into eight binary decisions, each with its own tree over the preceding bytes. A
node averages its Krichevsky-Trofimov (KT) estimate with the product of its children's, which
weights all prunings of the tree at once (Willems, Shtarkov and Tjalkens, "The Context-Tree
Weighting Method: Basic Properties", 1995). The estimates depend on counts but not on order, so the
trees can be built by aggregation. A node has at most 256 children, which limits key skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    greatest,
    lit,
    log,
    log10,
    pi,
    shiftright,
    when,
)

from filmloom.storage.scratch import materialize

# The context plus the next byte must fit in a positive long.
MAX_DEPTH = 6

_NODE_KEY = ["context", "decision"]


def compute_ngram_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add ``log10_p``, the log probability of each n-gram's last byte given ``depth`` prior bytes.

    ``key`` packs the bytes, with the last byte least significant. ``trained`` is the n-gram's count
    in the training data and may be 0. Each bit is scored with the weighted trees' predictive
    probability, as if it were the next observation after all the training data.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be between 0 and {MAX_DEPTH}, not {depth}")
    # The deepest level and the final join and aggregation all reuse this partitioning by context.
    by_context = ngrams.withColumn("context", shiftright("key", 8)).repartition(
        "context"
    )
    bits = by_context.selectExpr("*", "explode(sequence(0, 7)) AS place").selectExpr(
        "*",
        "shiftright(256 + (key & 255), 8 - place) AS decision",
        "shiftright(key, 7 - place) & 1 AS bit",
    )
    leaves = _mix_path_estimates(_compute_node_weights(bits, depth))
    bit_log_prob = log10(when(col("bit") == 1, col("p_one")).otherwise(col("p_zero")))
    by_ngram = bits.join(leaves, _NODE_KEY).groupBy("context", *ngrams.columns)
    return by_ngram.agg(F.sum(bit_log_prob).alias("log10_p")).drop("context")


def _compute_node_weights(bits: DataFrame, depth: int) -> list[DataFrame]:
    """Return the nodes per depth, root first. ``trust`` is the weight of a node's KT estimate."""
    log_kt = _log_kt_estimate(col("zeros"), col("ones"))
    counts = bits.groupBy(*_NODE_KEY).agg(
        expr("sum(trained * (1 - bit)) AS zeros"), expr("sum(trained * bit) AS ones")
    )
    levels = [materialize(counts).withColumns({"weighted": log_kt, "trust": lit(1.0)})]
    for parent_depth in reversed(range(depth)):
        sums = [F.sum(name).alias(name) for name in ("zeros", "ones", "weighted")]
        parents = (
            levels[0]
            .groupBy(_context_suffix(parent_depth).alias("context"), "decision")
            .agg(*sums)
        )
        log_odds = col("advantage")
        log_mixture = greatest(log_odds, lit(0)) + log((1 + exp(-F.abs(log_odds))) / 2)
        weighted_nodes = parents.withColumn(
            "advantage", log_kt - col("weighted")
        ).withColumns(
            {
                "weighted": col("weighted") + log_mixture,
                "trust": 1 / (1 + exp(-log_odds)),
            }
        )
        levels.insert(0, materialize(weighted_nodes.drop("advantage")))
    return levels


def _mix_path_estimates(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's ``p_zero`` and ``p_one`` by mixing the estimates along its path."""

    def accumulate_estimates(nodes: DataFrame) -> DataFrame:
        return nodes.selectExpr(
            *_NODE_KEY,
            "p_zero + rest * trust * (zeros + 0.5D) / (zeros + ones + 1) AS p_zero",
            "p_one + rest * trust * (ones + 0.5D) / (zeros + ones + 1) AS p_one",
            "rest * (1 - trust) AS rest",
        )

    paths = accumulate_estimates(
        levels[0].selectExpr("*", "0D AS p_zero", "0D AS p_one", "1D AS rest")
    )
    for parent_depth, level in enumerate(levels[1:]):
        children = level.withColumn("parent", _context_suffix(parent_depth))
        parents = paths.withColumnRenamed("context", "parent")
        paths = accumulate_estimates(children.join(parents, ["parent", "decision"]))
    return paths


def _context_suffix(num_bytes: int) -> Column:
    return col("context").bitwiseAND(lit(256**num_bytes - 1).cast("long"))


def _log_kt_estimate(zeros: Column, ones: Column) -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability for the given bit counts."""
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    log_p = log_numerator - _log_gamma(zeros + ones + 1.0) - log(pi())
    return when(zeros + ones == 0, 0.0).otherwise(log_p)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at ``x + 8``, to about 11 decimal places."""
    z, rising_factorial = x + 8, x
    for step in range(1, 8):
        rising_factorial *= x + step
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    return (z - 0.5) * log(z) - z + log(2 * pi()) / 2 + series - log(rising_factorial)
