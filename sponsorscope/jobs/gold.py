"""Export of the gold tables, and ad hoc SQL queries over them for trusted callers."""

from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.errors import MissingInputError
from sponsorscope.operators.checks import control_totals
from sponsorscope.reports import gold
from sponsorscope.session import run_concurrently
from sponsorscope.sources.sinks import write_parquet
from sponsorscope.storage import files
from sponsorscope.warehouse import Warehouse

MAX_RESULT_ROWS = 200

# Temp views are session-scoped, so concurrent queries on different locations must resolve them under a lock.
_views_lock = Lock()

_CONTROL_TOTAL_EXPRS = dict.fromkeys(gold.TABLES, "certified_applications") | {
    "employer_approvals": "total_approved",
    "role_wages": "applications",
    "coverage": "applications",
}


def export_gold(warehouse: Warehouse, location: str) -> DataFrame:
    """Overwrite the six gold tables and return the row count and control total of each written table."""

    def write_table(name: str) -> tuple[str, DataFrame]:
        return name, write_parquet(gold.TABLES[name](warehouse), f"{location}/{name}")

    stored_tables = run_concurrently(
        warehouse.spark, *(partial(write_table, name) for name in gold.TABLES)
    )
    return control_totals(dict(stored_tables), _CONTROL_TOTAL_EXPRS)


def read_gold_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Return the stored gold tables by name."""
    names = [
        name
        for name in files.list_visible_names(spark, location)
        if name in gold.TABLES
    ]
    if not names:
        raise MissingInputError(
            f"there is no gold table in {location}; export them first"
        )
    return {name: spark.read.parquet(f"{location}/{name}") for name in names}


def query_gold(
    spark: SparkSession, location: str, sql: str, max_rows: int = MAX_RESULT_ROWS
) -> DataFrame:
    """Register the gold tables as temp views, run ``sql`` and return up to ``max_rows`` rows in query order.

    The first column is ``row_position``; the last, ``truncated``, flags whether more rows exist. The SQL runs
    as a subquery, so a command such as DROP is a syntax error. It can still access any data or function
    available to the session, so it must come from a trusted caller.
    """
    tables = read_gold_tables(spark, location)
    with _views_lock:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        result_df = spark.sql(f"SELECT * FROM (\n{sql.strip().removesuffix(';')}\n)")
    head_df = result_df.limit(max_rows + 1).selectExpr(
        "collect_list(struct(*)) AS head"
    )
    rows_df = head_df.selectExpr(
        f"posexplode(slice(head, 1, {max_rows:d}))",
        f"size(head) > {max_rows:d} AS truncated",
    )
    return rows_df.selectExpr("pos + 1 AS row_position", "col.*", "truncated")
