"""Lightweight machine learning models that impute missing catalogue data."""

from pyspark.sql import Column
from pyspark.sql.functions import col

# One in this many movies is held out from training for model evaluation.
HOLDOUT_MODULUS = 5

# Predictions are rounded to this many decimals to hide differences caused by summation order.
DECIMALS = 6


def held_out() -> Column:
    """Flag movies in the holdout set, which are excluded from training but still scored."""
    return (col("movie_id") % HOLDOUT_MODULUS == 0).alias("held_out")
