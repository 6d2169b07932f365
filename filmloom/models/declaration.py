"""User-defined model descriptions and data quality checks, declared in a TOML file.

For example::

    [movies_by_genre]
    description = "Number of movies per genre."
    columns.genre = { description = "Genre from the title dumps.", checks = ["not_null", "unique"] }
"""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class DeclaredColumn:
    """A column's description and the names of the checks it must pass."""

    description: str
    checks: Sequence[str] = ()


@dataclass(frozen=True)
class DeclaredModel:
    """A model's description and expected columns."""

    description: str | None = None
    columns: Mapping[str, DeclaredColumn] = field(default_factory=dict)

    def described(self, df: DataFrame) -> DataFrame:
        """Attach the declared descriptions as column comments, which ``DESCRIBE`` shows."""
        for name in self.columns.keys() & set(df.columns):
            df = df.withMetadata(name, {"comment": self.columns[name].description})
        return df


Declaration = Mapping[str, DeclaredModel]


def read_declaration(path: str | Path) -> Declaration:
    """Read the declared models from a local file, keyed by name. Unknown settings are rejected."""

    def parse_model(
        description: str | None = None, columns: dict | None = None
    ) -> DeclaredModel:
        declared_columns = {
            name: DeclaredColumn(**column) for name, column in (columns or {}).items()
        }
        return DeclaredModel(description, declared_columns)

    sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    try:
        return {name: parse_model(**section) for name, section in sections.items()}
    except TypeError as error:
        raise ValueError(f"{path} is no valid declaration: {error}") from error
