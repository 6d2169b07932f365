"""Additive models: an intercept plus one effect for each of a row's terms."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    concat_ws,
    explode,
    expr,
    lit,
    ln,
    split,
    transform,
)

from filmloom.frames import fits_broadcast
from filmloom.functions import ColumnLike, to_column
from filmloom.functions.genres import distinct_genres
from filmloom.operators.joins import spread_join
from filmloom.storage.scratch import materialize

INTERCEPT_TERM = "base"

# The solver stops when the squared residual falls to this fraction of its initial value.
_TOLERANCE = 1e-28
_MAX_ITERATIONS = 10_000


def term(kind: str, name: ColumnLike) -> Column:
    """Build the term ``kind=name``, or just ``kind`` if the name is null."""
    return concat_ws("=", lit(kind), to_column(name).cast("string"))


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model: training ``rows`` and coefficient ``value`` per ``term`` and the intercept."""

    table: DataFrame

    def predict(self, movies_df: DataFrame) -> DataFrame:
        """Add the ``prediction`` for each movie's ``terms``. Unknown terms have no effect."""
        terms_df = (
            movies_df.select("terms").distinct().withColumn("term", _explode_terms())
        )
        effects_df = spread_join(terms_df, self.table, ["term"], left_id=["terms"])
        predictions_df = materialize(
            effects_df.groupBy("terms").agg(F.sum("value").alias("prediction"))
        )
        return spread_join(movies_df, predictions_df, ["terms"], left_id=["movie_id"])


def fit_effects(train_df: DataFrame, penalty: float) -> EffectsModel | None:
    """Fit a ridge regression of ``target`` on the distinct strings in ``terms``.

    Minimises the squared error plus ``penalty`` times the squared effects; the intercept is not
    penalised. The rows are aggregated into a term co-occurrence matrix, and the normal equations
    are solved by conjugate gradient. Returns None for empty input and raises ``ArithmeticError``
    if the solver does not converge.
    """
    grouped_df = train_df.groupBy("terms").agg(
        expr("sum(target) target"), expr("count(*) rows")
    )
    pairs_df = grouped_df.withColumn("term", _explode_terms()).withColumn(
        "other", _explode_terms()
    )
    sums = [F.sum(name).alias(name) for name in ("rows", "target")]
    cooccurrence_df = materialize(pairs_df.groupBy("term", "other").agg(*sums))
    term_stats = (
        cooccurrence_df.filter("term = other").drop("other").toArrow().sort_by("term")
    )
    if not len(term_stats):
        return None
    penalties = penalty * (term_stats["term"].to_numpy() != INTERCEPT_TERM)
    matvec = _build_matvec(cooccurrence_df, term_stats["term"])
    coefficients = _solve_conjugate_gradient(
        lambda vector: matvec(vector) + penalties * vector,
        term_stats["target"].to_numpy(),
        diagonal=term_stats["rows"].to_numpy() + penalties,
    )
    model_table = term_stats.drop_columns("target").append_column(
        "value", pa.array(coefficients)
    )
    return EffectsModel(train_df.sparkSession.createDataFrame(model_table))


def estimate_popularity_factors(movies_df: DataFrame) -> DataFrame:
    """Estimate the ``factor`` by which each language and genre multiplies baseline popularity.

    Simple means per genre or language are confounded, because the genre mix varies by language.
    """
    genre_terms = transform(
        distinct_genres("genre_ids"), lambda genre: term("genre", genre)
    )
    terms = array_append(genre_terms, term("language", "original_language"))
    target = ln("popularity").alias("target")
    train_df = movies_df.filter("popularity > 0").select(terms.alias("terms"), target)
    model = fit_effects(train_df, penalty=1)
    effects_df = (
        model.table
        if model
        else train_df.selectExpr("'' AS term", "0L AS rows", "0D AS value")
    )
    return effects_df.withColumn("parts", split("term", "=", 2)).selectExpr(
        "parts[0] AS kind",
        "get(parts, 1) AS name",
        "rows AS movie_count",
        "exp(value) AS factor",
    )


def _explode_terms() -> Column:
    return explode(array_append("terms", INTERCEPT_TERM))


def _build_matvec(
    cooccurrence_df: DataFrame, terms: pa.ChunkedArray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build the co-occurrence matrix-vector product: on the driver if small, else as a join."""

    def get_indices(names: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(names, terms).to_numpy()

    def distributed_matvec(vector: np.ndarray) -> np.ndarray:
        vector_df = cooccurrence_df.sparkSession.createDataFrame(
            pa.table({"other": terms, "factor": vector})
        )
        by_term = cooccurrence_df.join(vector_df, "other").groupBy("term")
        sums = by_term.agg(expr("sum(rows * factor) AS total")).toArrow()
        return np.bincount(get_indices(sums["term"]), sums["total"])

    if not fits_broadcast(cooccurrence_df):
        return distributed_matvec
    entries = cooccurrence_df.toArrow()
    row_idx = get_indices(entries["term"])
    col_idx = get_indices(entries["other"])
    counts = entries["rows"].to_numpy()
    return lambda vector: np.bincount(row_idx, counts * vector[col_idx])


def _solve_conjugate_gradient(
    matvec: Callable, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(_MAX_ITERATIONS):
        if sq_norm <= _TOLERANCE * initial_sq_norm:
            return solution
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = residual @ (residual / diagonal), sq_norm
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    raise ArithmeticError(f"The effects did not converge in {_MAX_ITERATIONS:,} steps")
