"""Reference implementations of each query in plain DuckDB SQL.

The statements are in the ``sql`` folder next to each query's code. They favour obvious
correctness over speed, and the tests compare the Spark jobs against them. A statement may
select from the source tables or from any other statement, referenced by its file name.
"""

import re
from pathlib import Path

from claimlake.functions.cells import MISSING_TOKENS
from claimlake.functions.times import run_time

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_UTC_OFFSET_SQL = r"coalesce(try_cast(regexp_extract(@, ':\d\d[.\d]*\+?(-?\d\d:\d\d)$', 1) || ':00' AS INTERVAL), '0 days')"

# Macros that statements invoke as ``$name(column)``. ``@`` is the placeholder for the column.
_SQL_MACROS = {
    "cells": rf"CASE WHEN COLUMNS(*) NOT IN ({_MISSING_TOKENS_SQL}) THEN COLUMNS(*) END AS '\0'",
    "time": (
        f"CASE WHEN regexp_full_match(@, '{_TIMESTAMP_PATTERN}') AND @ >= '0001' "
        rf"THEN try_cast(regexp_replace(@, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - {_UTC_OFFSET_SQL} END"
    ),
    "is_number": f"regexp_full_match(@, '{_NUMBER_PATTERN}')",
    "amount": f"CASE WHEN regexp_full_match(@, '{_NUMBER_PATTERN}') THEN try_cast(trim(@) AS DOUBLE) ELSE 0 END",
    "exact": "CAST(CAST(@ AS VARCHAR) AS DECIMAL(34, 4))",
    "total": "CAST(coalesce(sum(CAST(CAST(@ AS VARCHAR) AS DECIMAL(34, 4))), 0) AS DOUBLE)",
    "title": (
        r"array_to_string(list_transform(regexp_extract_all(@, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), "
        "lambda run: upper(run[1]) || lower(run[2:])), '')"
    ),
}


def build_sql_definition(name: str, *extra_folders: Path) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies inlined as CTEs."""
    paths = {
        path.stem: path
        for folder in (Path(__file__).parent, *extra_folders)
        for path in folder.rglob("*.sql")
    }
    macros = _SQL_MACROS | {"as_of": f"TIMESTAMP '{run_time():%Y-%m-%d %H:%M:%S}'"}
    statements: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in paths and dependency not in statements:
                add_cte(dependency)
        statements[cte_name] = re.sub(
            r"\$(\w+)\(([\w.\"]*)\)",
            lambda match: macros[match[1]].replace("@", match[2]),
            sql,
        )

    add_cte(name)
    ctes = ",\n".join(f"{table} AS (\n{sql})" for table, sql in statements.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
