"""Reference implementations of the queries in plain DuckDB SQL over a snapshot's tables.

The statements favour readability over performance and assume the UTC time zone. A `$name`
placeholder expands to the common table expressions in `shared/<name>.sql`.
"""

from importlib.resources import files
from string import Template


def get_reference_sql(name: str) -> str:
    """Return the reference SQL for the named query function, with shared CTEs expanded."""
    sql_dir = files(__name__)
    shared_ctes = {
        cte_file.name.removesuffix(".sql"): cte_file.read_text("utf-8").strip()
        for cte_file in (sql_dir / "shared").iterdir()
    }
    return Template((sql_dir / f"{name}.sql").read_text("utf-8")).safe_substitute(
        shared_ctes
    )


def list_queries_with_sql() -> list[str]:
    """Return the sorted names of the query functions that have reference SQL."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))
