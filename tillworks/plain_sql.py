"""Reference implementations of the jobs in plain DuckDB SQL.

The statements live in a ``sql`` directory next to the jobs. They favour clear correctness over
performance, and the tests compare each job's output with its statement's. A statement can select from
another by name, and uses the ``$cutoff`` and ``$as_of`` placeholders for the period bounds.
"""

import re
from functools import cache
from pathlib import Path
from string import Template

from tillworks.period import DEFAULT_PERIOD, Period

TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by name."""
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def render_named_sql(name: str, period: Period = DEFAULT_PERIOD) -> str:
    """Render a named statement to run against views of the ``src_`` tables. The session time zone must be UTC."""
    return render_source_query(statements()[name], period)


def render_source_query(query: str, period: Period = DEFAULT_PERIOD) -> str:
    """Prepend the statements a query depends on as CTEs and substitute the period bounds."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in TABLE_REFERENCE_PATTERN.findall(sql):
            if name in statements() and name not in ctes:
                collect_dependencies(statements()[name])
                ctes[name] = f"{name} AS (\n{statements()[name]})"

    collect_dependencies(query)
    full_query = (
        "WITH {}\nSELECT * FROM (\n{})".format(",\n".join(ctes.values()), query)
        if ctes
        else query
    )
    bounds = {
        name: f"TIMESTAMPTZ '{getattr(period, name).isoformat()}'"
        for name in ("cutoff", "as_of")
    }
    return Template(full_query).safe_substitute(bounds)
