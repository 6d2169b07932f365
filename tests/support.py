"""Test helpers for building small inputs and comparing results row by row."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmloom.sources.archive import SOURCES
from filmloom.specs import load_sql_spec


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def write_archive(directory: Path, sources: Mapping[str, Sequence[dict]]) -> str:
    """Write every source table as Parquet. Tables missing from `sources` are written empty."""
    for name, schema in SOURCES.items():
        table = pa.Table.from_pylist(
            list(sources.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def run_sql(archive: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against an archive's tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SOURCES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{archive}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def run_sql_spec(archive: str, name: str) -> pa.Table:
    return run_sql(archive, load_sql_spec(name))


def read_source_rows(archive: str, name: str) -> list[dict]:
    return pq.read_table(f"{archive}/{name}.parquet").to_pylist()


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def to_sorted_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sort_rows(
        tuple(row[name] for name in columns or row) for row in records(table)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and rounding error in doubles."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _layout(actual) == _layout(
        expected
    ), f"{_layout(actual)} != {_layout(expected)}"
    doubles_last = sorted(actual.schema, key=lambda column: column.type == pa.float64())
    names = [column.name for column in doubles_last]
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual, *names), to_sorted_tuples(expected, *names)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{names}: {actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def _layout(table: pa.Table) -> list[tuple]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(column.name, normalize_type(column.type)) for column in table.schema]


def _sort_key(value):
    if isinstance(value, list | tuple):
        return True, [_sort_key(item) for item in value]
    return value is not None, value


def _values_match(have, want) -> bool:
    if isinstance(have, float) and isinstance(want, float):
        return isclose(have, want, rel_tol=1e-9, abs_tol=1e-9)
    return have == want
