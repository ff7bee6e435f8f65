"""Reference DuckDB statements that independently compute the expected results of the plans.

A statement that starts with ``-- uses: a, b`` depends on the common table expressions (CTEs) in those
files of the ``shared`` folder.
"""

from collections.abc import Sequence
from pathlib import Path

_PLANS = Path(__file__).parent
_SHARED = _PLANS / "shared"
_USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> list[str]:
    """Return the sorted names of the plans that have a SQL statement."""
    return sorted(
        file.stem for file in _PLANS.glob("*/*.sql") if file.parent != _SHARED
    )


def load_statement(plan_name: str) -> str:
    """Load a plan's SQL with its shared CTEs included. It queries views named after the data folder's tables."""
    (file,) = (
        file for file in _PLANS.glob(f"*/{plan_name}.sql") if file.parent != _SHARED
    )
    sql = file.read_text(encoding="utf-8")
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    dependencies, _, query = sql.removeprefix(_USES_DIRECTIVE).partition("\n")
    return prepend_shared_ctes(
        [name.strip() for name in dependencies.split(",")], query
    )


def prepend_shared_ctes(file_names: Sequence[str], query: str) -> str:
    """Prepend the CTEs from the named shared files to the query."""
    ctes = [
        (_SHARED / f"{name}.sql").read_text(encoding="utf-8").strip()
        for name in file_names
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"
