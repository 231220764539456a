"""Reference implementations of the queries in DuckDB SQL.

These statements define the expected results that tests compare each query against. No job runs them,
and they are not optimized for scale. A statement can reference another by name after FROM or JOIN.
"""

import re
from importlib import resources

_TABLE_NAME_PATTERN = re.compile(r"(?<=FROM |JOIN )\w+")


def names() -> list[str]:
    """Return the sorted names of the available SQL statements."""
    filenames = (file.name for file in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def build_statement(name: str, **table_overrides: str) -> str:
    """Build a statement with its dependencies as CTEs, replacing table names using ``table_overrides``."""
    statement_names = set(names()) - set(table_overrides)
    ctes = {}

    def add_cte(cte_name: str) -> None:
        sql = resources.files(__name__).joinpath(f"{cte_name}.sql").read_text("utf-8")
        for table in _TABLE_NAME_PATTERN.findall(sql):
            if table in statement_names and table not in ctes:
                add_cte(table)
        ctes[cte_name] = _TABLE_NAME_PATTERN.sub(
            lambda match: table_overrides.get(match[0], match[0]), sql
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
