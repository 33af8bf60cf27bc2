"""Reference DuckDB queries that compute each job's expected result for the tests.

Each query is stored next to its job as `<job>.sql` and favours readability over speed. It may use the shared
terms defined in `expected_terms.sql`: tables (CTEs) by name, and expression macros as `@name(column, ...)`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_TERMS_PATH = _PACKAGE_DIR / "expected_terms.sql"
_MACRO_PATTERN = re.compile(r"@(\w+)\(([^()]*)\)")


@cache
def _load_terms(kind: str) -> dict[str, str]:
    pattern = rf"^-- {kind} (\w+):.*\n((?:.+\n)+)"
    return {
        name: body.strip()
        for name, body in re.findall(
            pattern, _TERMS_PATH.read_text("utf-8"), re.MULTILINE
        )
    }


def _expand_macros(sql: str) -> str:
    def expand_match(match: re.Match) -> str:
        args = [arg.strip() for arg in match[2].split(",")]
        body = re.sub(
            r"\$(\d)",
            lambda placeholder: args[int(placeholder[1]) - 1],
            _load_terms("expression")[match[1]],
        )
        return f"({_expand_macros(body)})"

    return _MACRO_PATTERN.sub(expand_match, sql)


def load_expected_sql(job_name: str) -> str:
    """Load a job's reference query and expand it with `resolve_terms`."""
    (path,) = _PACKAGE_DIR.rglob(f"{job_name}.sql")
    return resolve_terms(path.read_text("utf-8"))


def resolve_terms(sql: str) -> str:
    """Expand macros and prepend the CTEs that the query depends on.

    The result is a self-contained SELECT over views named after the landing tables.
    """
    statement = f"SELECT * FROM (\n{_expand_macros(sql)})"
    ctes = []
    for name, body in reversed(_load_terms("table").items()):
        if re.search(rf"\b{name}\b", " ".join([statement, *ctes])):
            ctes.insert(0, f"{name} AS MATERIALIZED (\n{_expand_macros(body)}\n)")
    return ("WITH " + ",\n".join(ctes) + "\n" if ctes else "") + statement
