"""Reference implementations of the queries in plain DuckDB SQL.

Each statement lives in the `sql` folder of the package that defines its query. The statements
favour clarity over scalability, and the tests compare the Spark results against them. A `$name`
placeholder expands to the statement of that name as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_statement_names() -> list[str]:
    """Return the names of all SQL statements."""
    return list(_files())


def load_statement(name: str) -> str:
    """Load a SQL statement, recursively expanding its `$name` placeholders.

    The result depends only on the dataset's tables, registered as views under their own names.
    """
    template = Template(_files()[name].read_text(encoding="utf-8"))
    subqueries = {ref: f"({load_statement(ref)})" for ref in template.get_identifiers()}
    return template.substitute(subqueries)
