"""Independent reference queries for the jobs, written in DuckDB SQL over views named after the input tables.

A query can include another as a subquery with ``$name``. The tests compare each job's output with its reference query.
"""

from pathlib import Path
from string import Template


def load_sql(name: str, *search_dirs: Path) -> str:
    """Load ``<name>.sql`` from this package or ``search_dirs``, recursively expanding included queries."""
    for directory in (Path(__file__).parent, *search_dirs):
        if (path := directory / f"{name}.sql").exists():
            template = Template(path.read_text(encoding="utf-8"))
            subqueries = {
                identifier: f"(\n{load_sql(identifier, *search_dirs)})"
                for identifier in template.get_identifiers()
            }
            return template.substitute(subqueries)
    raise FileNotFoundError(f"There is no statement named {name}")
