"""Reference SQL queries used to independently verify job results.

Each `<job>.sql` is stored next to the job's code and runs in DuckDB against views named after the landing tables,
assuming the job's default arguments. A `-- uses: a, b` line exposes the results of `a.sql` and `b.sql` as tables.
`a after b` evaluates `a` against the documents returned by `b`, and is exposed as `a_after_b`.
"""

import re
from pathlib import Path

_SPEC_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_spec(name: str) -> bool:
    """Return whether the job `name` has a SQL spec."""
    return name in _SPEC_FILES


def spec_sql(name: str) -> str:
    """Return the SQL query for `name`, with its dependencies included as CTEs."""
    name, _, upstream = name.partition(" after ")
    if upstream:
        return _prepend_ctes({"unit_documents": upstream}, spec_sql(name))
    query = _SPEC_FILES[name].read_text()
    dependencies = [
        dep for line in _USES_PATTERN.findall(query) for dep in line.split(", ")
    ]
    return (
        _prepend_ctes({dep.replace(" ", "_"): dep for dep in dependencies}, query)
        if dependencies
        else query
    )


def _prepend_ctes(specs_by_alias: dict[str, str], query: str) -> str:
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{spec_sql(name)})"
        for alias, name in specs_by_alias.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
