"""Loader for the brute-force DuckDB SQL that defines the expected results of the exact queries.

Each statement is stored in the ``sql`` folder next to its query's code, and the tests compare their
results. A statement can include another with ``${name}``.
"""

import re
from pathlib import Path


def expand_sql(statement: str) -> str:
    """Recursively expand the ``${name}`` includes in a SQL statement."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: load_expected_sql(match[1]), statement
    ).strip()


def load_expected_sql(name: str) -> str:
    """Load and expand ``<name>.sql``, which queries views named after the tables."""
    [path] = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return expand_sql(path.read_text(encoding="utf-8"))
