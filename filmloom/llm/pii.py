"""Finding and masking personal data by weak supervision, with built-in functions only.

Patterns propose candidate spans, and regex, gazetteer and context labelers vote on each. Counting
the candidates by their votes and shape leaves a table whose size depends on the number of features,
not on the corpus. On it, expectation-maximization estimates the labelers' reliabilities and labels
the candidates. A logistic classifier is fitted to those labels and applied as a column expression.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    zip_with,
)

from filmloom.llm.corpus import document_key
from filmloom.llm.label_model import estimate_reliabilities
from filmloom.llm.linear import fit_logistic
from filmloom.llm.pii_labelers import KINDS, LABELERS, PATTERNS, case_by_pattern
from filmloom.storage.scratch import materialize

CONTEXT_CHARACTERS = 40

_HAS_DIGIT = "text RLIKE '[0-9]'"

# What the classifier sees of a candidate besides its pattern and its votes.
_SHAPE_FEATURES = (
    r"int(before RLIKE r'[:=]\s*$')",
    r"int(before RLIKE r'(^|[.!?\n])\s*$')",
    "int(contains(value, ' '))",
    "int(length(value) > 24)",
)
# The loss of one candidate, against half the squared length of the classifier's weights.
_COST = 100


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per span: ``doc_id``, ``kind``, ``start``, ``stop``, ``is_strict``, ``probability``.

    Positions count code points from 0, and ``stop`` is exclusive; ``byte_start`` and ``byte_stop``
    count UTF-8 bytes. Well-formed e-mail and IP addresses, card and international phone numbers
    are strict: always reported, even where they overlap. The classifier adds further spans, unless
    they lie inside another. Null texts have none, and repeated rows give theirs once. Where ids
    are null or shared, the column ``document`` says which text a span belongs to.
    """
    candidates = materialize(_add_labeler_votes(_extract_candidates(documents)))
    scored = candidates.withColumn("probability", _fit_classifier(candidates))
    in_order = Window.partitionBy("document").orderBy(
        "start", desc("stop"), desc("is_strict"), "pattern"
    )
    covered_to = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    accepted = scored.filter("is_strict OR probability > 0.5").withColumn(
        "covered_to", covered_to
    )
    return accepted.filter("is_strict OR stop > coalesce(covered_to, 0)").select(
        *(
            "document",
            "document.doc_id",
            "kind",
            "start",
            "stop",
            "byte_start",
            "byte_stop",
        ),
        *("is_strict", "probability"),
    )


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Each ``document`` with its ``spans``, by start and then in the order of ``KINDS``."""
    kind_no = array_position(lit(list(KINDS)), col("kind")).alias("kind_no")
    span = struct("start", kind_no, *spans.drop("document", "doc_id", "start").columns)
    return spans.groupBy("document").agg(sort_array(collect_list(span)).alias("spans"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents, with each span of ``text`` replaced by its kind, as in ``[EMAIL]``.

    Spans that overlap leave nothing between their marks. Other columns and null texts stay. Rows
    whose id is null or shared are masked like any other. Only texts in which a pattern matches are
    shuffled to meet their spans; in those, bytes that are not UTF-8 become U+FFFD.
    """
    earlier = Window.partitionBy("document").orderBy("start", desc("stop"), "kind")
    masked_to = F.max("byte_stop").over(
        earlier.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = find_personal_data(documents).withColumn(
        "kept_from", coalesce(masked_to, lit(0))
    )
    lists = materialize(group_spans_by_document(spans.filter("byte_stop > kept_from")))
    # Bytes can be cut at any position in constant time, which characters cannot.
    row = (
        struct("*")
        .withField("text", make_valid_utf8("text").cast("binary"))
        .alias("row")
    )
    keyed = documents.filter(_has_candidate()).select(row, document_key())
    rows = keyed.join(lists, "document", "left")
    kept = "string(substring(row.text, span.kept_from + 1, span.byte_start - span.kept_from))"
    marked = f"array_join(transform(spans, span -> {kept} || '[' || upper(span.kind) || ']'), '')"
    rest = "string(substring(row.text, array_max(spans.byte_stop) + 1))"
    masked = expr(f"if(spans IS NULL, string(row.text), {marked} || {rest})")
    changed = rows.select(col("row").withField("text", masked).alias("row")).select(
        "row.*"
    )
    return documents.filter(~_has_candidate()).union(changed)


def _has_candidate() -> Column:
    tests = (f"({p.requires}) AND text RLIKE r'{p.regex}'" for p in PATTERNS)
    return expr(
        f"exists(array({_HAS_DIGIT}), has_digit -> {' OR '.join(tests)}) <=> true"
    )


def _extract_candidates(documents: DataFrame) -> DataFrame:
    """The leftmost non-overlapping matches of each pattern, with their context and position.

    Splitting at a pattern gives the gaps between its matches, and positions are running sums of
    the lengths of gaps and matches. Only matches and their contexts are shuffled.
    """
    texts = documents.select(document_key(), "text").selectExpr(
        "document", "make_valid_utf8(text) AS text", f"{_HAS_DIGIT} AS has_digit"
    )
    searches = [
        f"if({p.requires}, regexp_extract_all(text, r'{p.regex}', 0), null)"
        for p in PATTERNS
    ]
    found = texts.selectExpr(
        "*", f"posexplode(array({', '.join(searches)})) AS (pattern, matches)"
    )
    gaps = case_by_pattern([f"split(text, r'{pattern.regex}')" for pattern in PATTERNS])
    split = found.filter("size(matches) > 0").selectExpr(
        "document", "pattern", "matches", f"{gaps} gaps"
    )
    each = split.selectExpr("*", "posexplode(matches) AS (n, value)").selectExpr(
        "document",
        "pattern",
        "n",
        "value",
        f"right(concat_ws('', get(matches, n - 1), gaps[n]), {CONTEXT_CHARACTERS}) AS before",
        "left(gaps[n + 1], 2) AS after",
        "length(gaps[n]) + length(value) AS characters",
        "octet_length(gaps[n]) + octet_length(value) AS bytes",
    )
    so_far = "OVER (PARTITION BY document, pattern ORDER BY n)"
    return (
        each.repartition("document")
        .distinct()
        .selectExpr(
            "*",
            f"int(sum(characters) {so_far}) - length(value) AS start",
            f"int(sum(characters) {so_far}) AS stop",
            f"int(sum(bytes) {so_far}) - octet_length(value) AS byte_start",
            f"int(sum(bytes) {so_far}) AS byte_stop",
        )
    )


def _add_labeler_votes(candidates: DataFrame) -> DataFrame:
    """Votes and features in place of the values, so no personal data is stored along the way."""
    checked = candidates.selectExpr(
        "*", "regexp_replace(value, '[^0-9]', '') AS digits"
    ).selectExpr(
        "*",
        f"{case_by_pattern([pattern.is_well_formed for pattern in PATTERNS])} AS is_well_formed",
    )
    return checked.selectExpr(
        *("document", "pattern", "start", "stop", "byte_start", "byte_stop"),
        f"{case_by_pattern([repr(pattern.kind) for pattern in PATTERNS])} AS kind",
        f"{case_by_pattern([str(p.is_strict) for p in PATTERNS])} AND is_well_formed AS is_strict",
        f"array({', '.join(labeler.vote for labeler in LABELERS.values())}) AS votes",
        f"array({', '.join(_SHAPE_FEATURES)}) AS shape",
    )


def _fit_classifier(candidates: DataFrame) -> Column:
    """A candidate's probability of being personal data. One that no vote supports is not."""
    is_supported = array_contains("votes", 1)
    flags = [
        is_supported,
        *(col("pattern") == number for number in range(len(PATTERNS))),
    ]
    features = concat("votes", "shape", array(*(flag.cast("int") for flag in flags)))
    kinds = sorted(
        candidates.groupBy(features, "votes", is_supported).count().collect()
    )
    if not kinds:
        return lit(0.0)
    values, votes, supported, counts = map(np.array, zip(*kinds, strict=True))
    presumed = np.array([labeler.presumed_reliability for labeler in LABELERS.values()])
    _, positive = estimate_reliabilities(votes, counts, presumed)
    *weights, intercept = fit_logistic(
        values, positive * supported, _COST * counts
    ).tolist()
    terms = zip_with(features, lit(weights), lambda value, weight: value * weight)
    return 1 / (
        1 + exp(-aggregate(terms, lit(intercept), lambda total, term: total + term))
    )
