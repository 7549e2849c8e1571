"""Reference SQL definitions of job outputs.

Each job has a `.sql` file next to it that defines its result in straightforward, unoptimized DuckDB SQL. The
files document the business rules, and the tests validate the Spark plans against them. They are never run by
the jobs themselves.

A file declares the definitions it reads as tables with a line such as `-- Uses: staging, suggestions`. A
placeholder such as `{suggestions}` instead inlines that definition as a subquery, so it picks up any source
tables that the enclosing file overrides.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)
_INLINE_REF_PATTERN = re.compile(r"\{(\w+)\}")


def load_sql_definition(name: str) -> str:
    """Load `<name>.sql` and its dependencies as a single query over the source tables."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    files = list(Path(__file__).parent.rglob(f"{name}.sql"))
    if len(files) != 1:
        raise LookupError(f"expected one definition named {name}, found {len(files)}")
    sql = files[0].read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(","):
            _collect_ctes(dependency.strip(), ctes)
    ctes[name] = _INLINE_REF_PATTERN.sub(
        lambda match: f"({load_sql_definition(match[1])})", sql
    )
