"""Public jobs composed from the operators.

Every function here takes DataFrames and parameters and returns a lazy
DataFrame; reading inputs and writing results are left to ``sources`` and
``jobs``.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the query ``name`` returns, over tables registered under their names."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
