"""DataFrame utilities: local DataFrames, unions, metrics and size checks."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Transform = Callable[[DataFrame], DataFrame]

# A DataFrame up to this size cannot overload a task, regardless of key skew.
TINY_BYTES = 2**20


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so no Python worker is started."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def measured(
    action: Callable[[DataFrame], Any], rows: DataFrame, /, **measures: Column
) -> tuple[Any, dict[str, Any]]:
    """Run an action on a DataFrame and return its result and the metrics defined by ``measures``.

    The row count is always included as ``rows``. Metrics are observed while the action runs, so
    they need no extra pass over the data.
    """
    observation = Observation()
    result = action(
        rows.observe(observation, *alias_columns(rows=count("*"), **measures))
    )
    return result, observation.get


def collect_distinct_dates(rows: DataFrame, name: str) -> list:
    """Return a date column's sorted distinct values. Low cardinality makes the collect safe."""
    return sorted(row[name] for row in rows.select(name).distinct().collect())


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame, times: int = 1) -> bool:
    """Whether ``times`` copies of the frame fit ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) * times <= sql_conf.autoBroadcastJoinThreshold()


def is_tiny(rows: DataFrame) -> bool:
    """Check if the DataFrame's estimated size is at most ``TINY_BYTES``."""
    return estimate_size_bytes(rows) <= TINY_BYTES


def coalesce_if_tiny(summary: DataFrame) -> DataFrame:
    """Coalesce a tiny stored summary to one partition to avoid grouping and sorting shuffles."""
    return summary.coalesce(1) if is_tiny(summary) else summary
