"""An exact edit-distance join that uses blocking to avoid all-pairs comparison of large groups.

If a string is split into ``max_edits + 1`` segments, at least one is unaffected by the edits and
stays near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Only strings that
share a segment therefore need to be compared. Common phrases in titles produce oversized blocks,
however. These are split recursively by removing the shared segment and blocking on the remainder,
until every block is small on at least one side.
"""

from string import ascii_lowercase, digits

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein, lit, when, xxhash64

from filmloom.frames import measured, union_all
from filmloom.operators.joins import spread_join
from filmloom.storage.scratch import materialize

# A block is compared directly if its smaller side has roughly this many strings or fewer.
SMALL_SIDE_THRESHOLD = 64

_SAMPLES_PER_SIDE = 6
_ALPHABET = ascii_lowercase + digits


def find_similar_texts(
    probes: DataFrame,
    targets: DataFrame,
    max_edits: int,
    small_side_threshold: int = SMALL_SIDE_THRESHOLD,
) -> DataFrame:
    """Return all (``probe``, ``target``) pairs within ``max_edits``, with their ``distance``.

    Both DataFrames must have a single string column. Probing is more expensive, so pass the
    smaller one as ``probes``.
    """
    blocks = _build_length_blocks(probes, targets, max_edits)
    final_blocks = []
    while True:
        oversized, metrics = measured(
            materialize, _find_oversized_blocks(blocks, max_edits, small_side_threshold)
        )
        blocks = _split_blocks(blocks, max_edits)
        if not metrics["rows"]:
            return _compare_candidates(union_all([*final_blocks, blocks]), max_edits)
        flagged = spread_join(blocks, oversized, ["block"], "left", left_id=["text"])
        final_blocks.append(flagged.filter("is_crowded IS NULL").drop("is_crowded"))
        blocks = materialize(flagged.filter("is_crowded").drop("is_crowded").distinct())


def _build_length_blocks(
    probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Block by length, with one row per string and target length that it could match.

    ``excess`` is the string's length minus the target length. ``rest`` is the part of the string
    not yet removed, and ``width`` is the length of that part in the targets.
    """
    combined = union_all(
        texts.toDF("text").withColumn("is_probe", lit(is_probe))
        for texts, is_probe in ((probes, True), (targets, False))
    )
    max_length_diff = f"if(is_probe, {max_edits}, 0)"
    char_bits = [
        f"if(contains(text, '{char}'), {1 << n}L, 0L)"
        for n, char in enumerate(_ALPHABET)
    ]
    texts = materialize(
        combined.dropna().distinct().withColumn("letters", expr(" | ".join(char_bits)))
    )
    length_diffs = f"explode(sequence(-{max_length_diff}, {max_length_diff})) AS excess"
    exploded = texts.selectExpr("*", "text AS rest", length_diffs)
    with_width = exploded.withColumn("width", expr("length(text) - excess")).filter(
        "width >= 0"
    )
    return with_width.withColumn("block", xxhash64("width"))


def _split_blocks(df: DataFrame, max_edits: int) -> DataFrame:
    """Assign each string to one sub-block per segment and possible shift of that segment.

    At least one unedited segment has no more edits on either side than there are segments on that
    side, which bounds how far it can have shifted.
    """
    segment_ids = range(max_edits + 1)

    def build_shifts_sql(length_diff: int, is_probe: bool = True) -> str:
        structs = [
            f"struct({segment} AS segment, {shift} AS shift)"
            for segment in segment_ids
            for shift in (range(-segment, segment + 1) if is_probe else [0])
            if abs(length_diff - shift) <= max_edits - segment
        ]
        return f"array({', '.join(structs)})"

    probe_shifts = ", ".join(
        build_shifts_sql(diff) for diff in range(-max_edits, max_edits + 1)
    )
    shifts = f"if(is_probe, get(array({probe_shifts}), excess + {max_edits}), {build_shifts_sql(0, False)})"
    segments = df.selectExpr("*", f"inline_outer({shifts})").selectExpr(
        "*",
        f"int(segment * width DIV {len(segment_ids)}) + shift AS start",
        f"int((segment + 1) * width DIV {len(segment_ids)}) + shift - start AS size",
    )
    return segments.selectExpr(
        "text",
        "overlay(rest, '', start + 1, size) AS rest",
        "is_probe",
        "excess",
        "letters",
        "width - size AS width",
        "xxhash64(block, segment, substring(rest, start + 1, size)) AS block",
    )


def _find_oversized_blocks(df: DataFrame, max_edits: int, threshold: int) -> DataFrame:
    """Estimate from a sample which blocks will be oversized after the next split.

    Misclassifying a block costs time but never loses a match. Blocks whose remainder is too short
    to split are excluded, since their targets are already within ``max_edits`` of each other.
    """
    fraction = min(1.0, _SAMPLES_PER_SIDE / threshold)
    blocks = _split_blocks(df.sample(fraction, seed=0), max_edits).filter(
        f"width > {max_edits}"
    )
    smaller_side_size = (
        expr("least(count_if(is_probe), count_if(NOT is_probe))") / fraction
    )
    flagged = blocks.groupBy("block").agg(
        (smaller_side_size > threshold).alias("is_crowded")
    )
    return flagged.filter("is_crowded")


def _compare_candidates(df: DataFrame, max_edits: int) -> DataFrame:
    """Return the distinct probe-target pairs that share a block and are within ``max_edits``.

    An edit adds at most one character and removes at most one, so comparing character bitmasks
    rules out most pairs cheaply before the Levenshtein distance is computed.
    """
    probes = df.filter("is_probe").selectExpr(
        "block", "text AS probe", "letters AS own"
    )
    targets = df.filter("NOT is_probe").selectExpr(
        "block", "text AS target", "letters AS other"
    )
    is_candidate = (
        expr("greatest(bit_count(own & ~other), bit_count(other & ~own))") <= max_edits
    )
    distance = when(is_candidate, levenshtein("probe", "target", max_edits)).alias(
        "distance"
    )
    pairs = probes.join(targets, "block").select("probe", "target", distance)
    return pairs.filter("distance >= 0").distinct()
