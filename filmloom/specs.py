"""Reference SQL specs for validating query results on another engine.

Each package keeps its specs in a ``sql`` folder. They use the DuckDB dialect and read views named
after the source tables. A ``${name}`` placeholder includes another spec as a subquery.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_sql_spec(name: str) -> str:
    """Load the named SQL spec, recursively inlining the specs it references."""
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_spec(match[1])})", sql)


def list_spec_names() -> set[str]:
    """Return all spec names. A spec named after a query returns exactly that query's rows."""
    return {path.stem for path in _PACKAGE.glob("*/sql/*.sql")}
