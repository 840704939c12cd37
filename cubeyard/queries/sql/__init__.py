"""DuckDB SQL reference implementations of the queries, used to verify results independently.

Each file is named after its query and reads the tables as views. A header line such as
``-- uses: lies_within, records`` imports common table expressions (CTEs) from the ``shared`` folder.
``@answers`` inlines that CTE as a subquery, which resolves table names in the scope where it appears.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Return the fully resolved statement for each query with a SQL file, keyed by query name."""
    files = sorted(_SQL_DIR.glob("*.sql"))
    return {file.stem: resolve_ctes(file.read_text(encoding="utf-8")) for file in files}


def resolve_ctes(query: str) -> str:
    """Expand ``@name`` references in ``query`` and prepend the shared CTEs it depends on."""
    query = re.sub(r"@(\w+)", _expand_subquery, query)
    ctes = {}
    _collect_ctes(query, ctes)
    if not ctes:
        return query
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH RECURSIVE {definitions}\nSELECT * FROM (\n{query})"


def _expand_subquery(reference: re.Match) -> str:
    return "({})".format(resolve_ctes(f"-- uses: {reference[1]}\nFROM {reference[1]}"))


def _collect_ctes(sql: str, ctes: dict[str, str]) -> None:
    """Recursively add the CTEs that ``sql`` uses to ``ctes``, in dependency order."""
    header = re.match(r"-- uses: (.*)", sql)
    for name in header[1].split(", ") if header else ():
        if name not in ctes:
            body = (_SQL_DIR / "shared" / f"{name}.sql").read_text(encoding="utf-8")
            _collect_ctes(body, ctes)
            ctes[name] = body
