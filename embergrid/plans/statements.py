"""Reference SQL that defines each query's expected result, which the tests run on DuckDB.

Each package has one file per query in its `sql` directory. The statements favour clarity over
performance and may reference the CTEs in this package's `shared_definitions.sql`.
"""

from pathlib import Path

_MODULE_DIR = Path(__file__).parent


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs to make a statement self-contained."""
    return f"{(_MODULE_DIR / 'shared_definitions.sql').read_text(encoding='utf-8')}SELECT * FROM (\n{sql})"


def load_statements() -> dict[str, str]:
    """Load self-contained SQL statements over the input tables, keyed by query name."""
    paths = sorted(_MODULE_DIR.parent.glob("*/sql/*.sql"))
    return {
        path.stem: with_shared_ctes(path.read_text(encoding="utf-8")) for path in paths
    }
