"""Column expressions shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def to_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(value) if isinstance(value, str) else value
