"""Reference SQL, in DuckDB's dialect, that specifies the expected result of each query.

Each statement is a file in the ``sql`` directory next to the query it describes, and reads the raw
tables by name. ``${other}`` is a placeholder for the result of ``other.sql``. The tests compare
every Spark query with its reference SQL; no job depends on these statements.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


def load_spec_sql(name: str) -> str:
    """Load the named SQL statement and expand its placeholders."""
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return expand_placeholders(path.read_text(encoding="utf-8"))
    raise KeyError(f"no SQL statement is called {name}")


def expand_placeholders(sql: str) -> str:
    """Replace every ``${name}`` in ``sql`` with that statement as a subquery."""
    return _PLACEHOLDER.sub(lambda match: f"(\n{load_spec_sql(match[1])})", sql)
