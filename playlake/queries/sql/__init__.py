"""DuckDB SQL reference implementations of the queries, used by tests to verify results.

Each file contains one SELECT and is named after its result. It references landed tables and other
files by name. The statements favor readability over performance and are meant for small tables.
Prefixing a name with `earlier_` runs that file on the responses available at the last full refresh.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)")
_RAW_TABLE_PATTERN = re.compile(r"\bFROM\s+raw_[a-z_]+")
_CUTOFF_FILTER_TEMPLATE = (
    r"FROM (\g<0> WHERE epoch(landed_at) < (SELECT instant FROM last_full_refresh))"
)
_EARLIER_PREFIX = "earlier_"


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build the named query over the landed tables, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        if relation.startswith(_EARLIER_PREFIX):
            sql = _RAW_TABLE_PATTERN.sub(
                _CUTOFF_FILTER_TEMPLATE,
                build_statement(relation.removeprefix(_EARLIER_PREFIX)),
            )
            dependencies = _RELATION_PATTERN.findall(_CUTOFF_FILTER_TEMPLATE)
        else:
            sql = (_SQL_DIR / f"{relation}.sql").read_text(encoding="utf-8")
            dependencies = _RELATION_PATTERN.findall(sql)
        for dependency in dependencies:
            if dependency not in ctes and has_statement(
                dependency.removeprefix(_EARLIER_PREFIX)
            ):
                add_cte(dependency)
        ctes[relation] = f"{relation} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
