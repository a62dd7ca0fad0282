"""Reference SQL definitions of the queries, in the DuckDB dialect.

They favour clarity over scalability and run against views named after the tables. ``terms.sql``
defines the shared CTEs, such as messages and served rides.
"""

from pathlib import Path

_PLANS_DIR = Path(__file__).parent


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to ``query`` to make it self-contained."""
    return f"{(_PLANS_DIR / 'terms.sql').read_text()}SELECT * FROM (\n{query})"


def load_sql_definitions() -> dict[str, str]:
    """Load all available SQL definitions, keyed by query name."""
    return {
        path.stem: with_shared_ctes(path.read_text())
        for path in sorted(_PLANS_DIR.glob("*/*.sql"))
    }
