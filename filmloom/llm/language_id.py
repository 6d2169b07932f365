"""Language identification with one interpolated Kneser-Ney character model per language.

Text is normalized to runs of lowercase letters, each followed by one space. The predicted language
is the one with the lowest cross-entropy in bits per character. If that exceeds the language's
calibrated threshold, the text is rejected as not belonging to any known language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit, posexplode

from filmloom.llm import arrays
from filmloom.llm.corpus import sample_labelled_documents
from filmloom.storage.scratch import materialize

UNDETERMINED = "und"

# An n-gram hash concatenates the bits of its character hashes, so shifting it gives the context
# hash and masking it gives the suffix hashes.
NGRAM_ORDER = 4
CHARACTER_BITS = 15

# About three standard deviations of per-character surprisal. Dividing by the square root of the
# text length gives the margin by which cross-entropy may exceed a threshold due to sampling noise.
ENTROPY_MARGIN_BITS = 6.0

_PREDICTION_SCHEMA = (
    "language string, confidence double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class GramTable:
    """The n-grams of one order for one language, stored as sorted hash arrays."""

    grams: np.ndarray
    discounted_shares: np.ndarray
    contexts: np.ndarray
    leftover_shares: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "GramTable":
        """Build a table from sorted n-grams using the standard count-of-counts discount."""
        singletons = np.sum(counts == 1)
        doubletons = np.sum(counts == 2)
        discount = (
            singletons / (singletons + 2 * doubletons)
            if singletons and doubletons
            else 0.75
        )
        contexts, context_indices, successor_counts = np.unique(
            ngrams >> CHARACTER_BITS, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_indices, counts)
        discounted_probs = (counts - discount) / totals[context_indices]
        return cls(
            ngrams, discounted_probs, contexts, discount * successor_counts / totals
        )

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return n-gram probabilities interpolated with their suffixes' ``lower_order_probs``."""
        discounted_probs = _look_up(
            self.grams, self.discounted_shares, ngrams, missing=0
        )
        backoff_weights = _look_up(
            self.contexts, self.leftover_shares, ngrams >> CHARACTER_BITS, missing=1
        )
        return discounted_probs + backoff_weights * lower_order_probs


@dataclass(frozen=True)
class LanguageIdentifier:
    """N-gram tables (lowest order first) and rejection thresholds, sorted by language name."""

    languages: list[str]
    tables: list[list[GramTable]]
    limits: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``language``, ``confidence``, ``cross_entropy`` and ``rejected``.

        Confidence is the posterior probability among the known languages; ties are broken by name.
        A rejected text keeps its closest language. If the text is null or has no letters, or the
        model has no languages, the text is rejected as ``und`` with confidence 0.
        """
        return arrays.apply_text_kernel(self._verdicts, _PREDICTION_SCHEMA, text)

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language matrix of bits per character, and the text lengths."""
        symbols, sizes = _hash_characters(texts)
        bits = np.zeros((len(texts), len(self.languages)))
        for row_indices, keys in arrays.iter_ngram_keys(
            symbols, sizes, NGRAM_ORDER, CHARACTER_BITS
        ):
            encoded = pc.dictionary_encode(keys)
            ngrams = encoded.dictionary.to_numpy()
            ngram_indices = encoded.indices.to_numpy().astype(np.intp)
            sort_order = np.argsort(ngrams)
            starts = arrays.find_run_starts(row_indices)
            surprisal = np.empty(len(ngrams))
            for language_index, tables in enumerate(self.tables):
                surprisal[sort_order] = -np.log2(
                    compute_ngram_probabilities(tables, ngrams[sort_order])
                )
                bits[row_indices[starts], language_index] += np.add.reduceat(
                    surprisal[ngram_indices], starts
                )
        return bits / np.maximum(sizes, 1)[:, None], sizes

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        entropies, sizes = self.cross_entropies(texts)
        is_undetermined = (sizes == 0) | (not self.languages)
        best_indices = (
            entropies.argmin(axis=1) if self.languages else np.zeros(len(texts), int)
        )
        best_indices[is_undetermined] = len(self.languages)
        min_entropy = entropies.min(axis=1, initial=np.inf)
        normalizer = np.exp2((min_entropy[:, None] - entropies) * sizes[:, None]).sum(
            axis=1
        )
        return arrays.make_struct_array(
            language=pa.array([*self.languages, UNDETERMINED]).take(best_indices),
            confidence=np.where(is_undetermined, 0, 1 / np.maximum(normalizer, 1)),
            cross_entropy=pa.array(min_entropy, mask=is_undetermined),
            rejected=_subtract_entropy_margin(min_entropy, sizes)
            > np.append(self.limits, -np.inf)[best_indices],
        )


def fit_language_identifier(
    documents: DataFrame,
    max_documents: int = 2000,
    max_bytes: int = 2**23,
    false_rejections: float = 0.0001,
    false_acceptances: float = 0.1,
) -> LanguageIdentifier:
    """Fit a model for each language in the ``lang`` column, ignoring rows where it is null.

    To bound model size, training uses at most ``max_documents`` and about ``max_bytes`` per
    language. It also uses at most 80% of each language's documents. The held-out documents
    calibrate the rejection thresholds, with other languages as a proxy for unknown ones. Each
    threshold accepts the fraction ``false_acceptances`` of those, and is then raised to reject at
    most ``false_rejections`` of its own language. Without calibration data there is no threshold.
    """
    labelled = documents.where("lang IS NOT NULL").selectExpr(
        "doc_id", "text", "lang AS label"
    )
    sample = sample_labelled_documents(
        documents, labelled, max_documents, max_bytes, max_share=0.8
    )
    counts = (
        _compute_kneser_ney_counts(sample).toArrow().to_pandas().sort_values("gram")
    )
    tables = {
        language: [
            GramTable.from_counts(
                order_counts["gram"].to_numpy(), order_counts["count"].to_numpy()
            )
            for _, order_counts in language_counts.groupby("length")
        ]
        for language, language_counts in counts.groupby("label")
    }
    model = LanguageIdentifier(
        list(tables), list(tables.values()), np.full(len(tables), np.inf)
    )
    holdout = labelled.join(broadcast(sample.select("doc_id")), "doc_id", "left_anti")
    return replace(
        model,
        limits=_fit_rejection_thresholds(
            model, holdout, false_rejections, false_acceptances
        ),
    )


def compute_ngram_probabilities(
    tables: list[GramTable], ngrams: np.ndarray
) -> np.ndarray:
    """Return the probability of each n-gram's last character given the preceding characters."""
    probs = np.full(len(ngrams), 2.0**-CHARACTER_BITS)
    for length, table in enumerate(tables, start=1):
        probs = table.interpolate(ngrams & ((1 << CHARACTER_BITS * length) - 1), probs)
    return probs


def _compute_kneser_ney_counts(sample: DataFrame) -> DataFrame:
    """Compute raw counts for the highest-order n-grams and continuation counts for lower orders."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                symbols, sizes = _hash_characters(
                    batch["text"].filter(pc.equal(batch["label"], label))
                )
                for _, keys in arrays.iter_ngram_keys(
                    symbols, sizes, NGRAM_ORDER, CHARACTER_BITS
                ):
                    ngrams, counts = np.unique(keys, return_counts=True)
                    labels = pa.repeat(label, len(ngrams))
                    yield pa.record_batch(
                        {"label": labels, "gram": ngrams, "count": counts}
                    )

    def extract_suffix(length: str) -> Column:
        return expr(
            f"gram & (shiftleft(1L, {CHARACTER_BITS} * ({length})) - 1) AS gram"
        )

    partial_counts = sample.mapInArrow(
        count_partition, "label string, gram long, count long"
    )
    raw_counts = materialize(
        partial_counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))
    )
    by_length = raw_counts.withColumn(
        "length", explode(lit(list(range(1, NGRAM_ORDER))))
    )
    extensions = by_length.select(
        "label", "length", extract_suffix("length + 1")
    ).distinct()
    continuation_counts = extensions.groupBy(
        "label", "length", extract_suffix("length")
    ).count()
    return continuation_counts.unionByName(
        raw_counts.withColumn("length", lit(NGRAM_ORDER))
    )


def _fit_rejection_thresholds(
    model: LanguageIdentifier,
    holdout: DataFrame,
    false_rejections: float,
    false_acceptances: float,
) -> np.ndarray:
    """Calibrate each language's threshold from cross-entropy histograms with 0.01-bit bins."""

    def bin_entropies(texts: pa.Array) -> pa.Array:
        entropies, sizes = model.cross_entropies(texts)
        rounded = (
            np.ceil(100 * _subtract_entropy_margin(entropies, sizes[:, None])) / 100
        )
        return pa.array(list(rounded), pa.list_(pa.float64()), mask=sizes == 0)

    thresholds = np.full(len(model.languages), np.nan)
    if not model.languages:
        return thresholds
    scored = holdout.select(
        "label",
        arrays.apply_text_kernel(bin_entropies, "array<double>", "text").alias("all"),
    )
    language_scores = scored.select(
        "label", posexplode("all").alias("language", "level")
    )
    matches_label = lit(model.languages)[col("language")] == col("label")
    histograms = language_scores.groupBy(
        "language", matches_label.alias("is_own"), "level"
    ).count()
    sorted_bins = histograms.toArrow().to_pandas().sort_values("level")
    for (language_index, is_match), histogram in sorted_bins.groupby(
        ["language", "is_own"]
    ):
        acceptance_rate = 1 - false_rejections if is_match else false_acceptances
        threshold = np.quantile(
            histogram["level"],
            acceptance_rate,
            weights=histogram["count"],
            method="inverted_cdf",
        )
        thresholds[language_index] = np.fmax(thresholds[language_index], threshold)
    return np.where(np.isnan(thresholds), np.inf, thresholds)


def _subtract_entropy_margin(entropies: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return entropies - ENTROPY_MARGIN_BITS / np.sqrt(np.maximum(sizes, 1))


def _hash_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated character hashes and the lengths of the normalized texts."""
    padded = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    code_points, sizes = arrays.to_code_points(padded)
    alphabet = np.arange(code_points.max() + 1, dtype=np.uint32)
    is_letter = np.char.isalpha(alphabet.view("U1"))
    hashes = np.where(is_letter, alphabet % (2**CHARACTER_BITS - 2) + 1, 0)
    symbols = hashes.astype(np.uint16)[code_points]
    keep_mask = symbols != 0
    keep_mask[1:] |= symbols[:-1] != 0
    return symbols[keep_mask], np.add.reduceat(
        keep_mask, arrays.sizes_to_offsets(sizes)[:-1], dtype=np.int32
    )


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, missing: int
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], missing)
