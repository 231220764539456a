"""Export of the five JSON feeds used by the dashboard.

Each feed is a directory of text part files that form one compact JSON document when concatenated in name
order. Its main array has one item per line, so tasks can write and read it in parallel at any size.
Rebuilds are byte-identical except for ``generated_at``.
"""

import json
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorscope.operators.ranking import add_row_numbers
from sponsorscope.operators.union import union_all
from sponsorscope.plans.inventory import manifest_sources
from sponsorscope.plans.wages import WAGE_GRAIN
from sponsorscope.reports import dashboard
from sponsorscope.reports.growth import role_growth
from sponsorscope.reports.roles import DISPLAY_ORDER, role_menu
from sponsorscope.session import run_concurrently
from sponsorscope.sources.sinks import ROWS_PER_PART, write_json_list
from sponsorscope.warehouse import Warehouse

_TREND_SCHEMA = "by_fy map<string, struct<rows: array<struct<current: bigint>>>>"
_META_SCHEMA = "coverage array<struct<applications: bigint>>, totals array<struct<certified: bigint>>"
_META_TAIL_EXPR = f"from_json('{{' || substring(value, 3), '{_META_SCHEMA}')"
# For each published list: (feed name, prefix of the lines with its entries, expression for the values to sum).
_FEED_LIST_SPECS = {
    "wages": ("wages", "[", "array(get_json_object(value, '$[4]'))"),
    "employers": ("employers", "[", "array(get_json_object(value, '$[4]'))"),
    "states": ("states", "[", "array(get_json_object(value, '$[3]'))"),
    "trend": (
        "trend",
        "{",
        f"flatten(map_values(from_json(value, '{_TREND_SCHEMA}').by_fy).rows).current",
    ),
    "sources": ("meta", '{"source_file"', "array(get_json_object(value, '$.rows'))"),
    "coverage": ("meta", "]", f"{_META_TAIL_EXPR}.coverage.applications"),
    "totals": ("meta", "]", f"{_META_TAIL_EXPR}.totals.certified"),
}


def export_dashboard(
    warehouse: Warehouse,
    labels: DataFrame,
    location: str,
    manifests_df: DataFrame | None = None,
    role_order: Sequence[str] = DISPLAY_ORDER,
    part_rows: int = ROWS_PER_PART,
) -> DataFrame:
    """Overwrite the feeds and return the entry count and control total of each written list.

    Without ``manifests_df``, the sources are the files referenced by the filings, with null checksums.
    """

    def write_table_feed(name: str, numbered_df: DataFrame) -> None:
        """Write the column names once and each row as an array, which is far smaller than one object per row."""
        columns = [column for column in numbered_df.columns if column != "row_position"]
        row_json = F.expr(
            f"to_json(array({', '.join(f'CAST({column} AS variant)' for column in columns)}))"
        )
        columns_json = F.when(
            F.col("items") > 0, json.dumps(columns, separators=(",", ":"))
        ).otherwise("[]")
        prefix = F.concat(F.lit('{"cols":'), columns_json, F.lit(',"rows":['))
        write_json_list(
            numbered_df, prefix, row_json, F.lit("]}"), f"{location}/{name}", part_rows
        )

    def write_meta_feed() -> None:
        sources_df = (
            warehouse.filing_sources
            if manifests_df is None
            else manifest_sources(manifests_df)
        )
        prefix = F.lit(
            f'{{"generated_at":"{datetime.now(UTC).isoformat(timespec="seconds")}","sources":['
        )
        source_json = _to_json_object(
            source_file=F.col("source_file"),
            sha256=F.col("sha256"),
            rows=F.col("row_count"),
        )
        suffix = F.overlay(
            _build_meta_fields(warehouse, labels, role_order), F.lit("],"), 1, 1
        )
        write_json_list(
            _with_row_position(sources_df, ["source_file"]),
            prefix,
            source_json,
            suffix,
            f"{location}/meta",
            part_rows,
        )

    number_by_state = partial(
        _with_row_position, order=["fiscal_year", "state", "role_family"]
    )
    run_concurrently(
        warehouse.spark,
        lambda: write_table_feed(
            "wages",
            _with_row_position(dashboard.wage_feed(warehouse, labels), WAGE_GRAIN),
        ),
        lambda: write_table_feed(
            "employers", dashboard.employer_feed(warehouse, labels)
        ),
        lambda: write_table_feed(
            "states", number_by_state(dashboard.state_feed(warehouse, labels))
        ),
        lambda: _build_trend_feed(role_growth(warehouse, labels))
        .write.mode("overwrite")
        .text(f"{location}/trend"),
        write_meta_feed,
    )
    return _summarize_feeds(warehouse.spark, location)


def _with_row_position(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    return add_row_numbers(rows, [], order, "row_position")


def _to_json_object(**fields: Column) -> Column:
    return F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )


def _build_trend_feed(growth_df: DataFrame) -> DataFrame:
    """Build a nested JSON document, keyed by fiscal year, from one row per year and labeled role."""
    entry_expr = "struct(role_family, prior_count AS prior, current_count AS current)"
    yearly_df = growth_df.groupBy("fiscal_year", "months").agg(
        F.expr(
            f"sort_array(collect_list(struct(-current_count, {entry_expr} AS entry))).entry AS rows"
        )
    )
    year_map_expr = "map_from_entries(sort_array(collect_list(struct(fiscal_year, struct(months, rows)))))"
    return yearly_df.select(_to_json_object(by_fy=F.expr(year_map_expr)))


def _build_meta_fields(
    warehouse: Warehouse, labels: DataFrame, role_order: Sequence[str]
) -> Column:
    """Return a JSON object of the meta feed's small fields, which have at most one row per year and role."""

    def to_sorted_array(rows: DataFrame) -> Column:
        return rows.selectExpr("sort_array(collect_list(struct(*)))").scalar()

    families = F.expr(
        "sort_array(collect_list(struct(role_position, role_family))).role_family AS families"
    )
    groups = to_sorted_array(
        role_menu(labels, role_order)
        .groupBy("group_position", "role_group")
        .agg(families)
    )
    return _to_json_object(
        coverage=to_sorted_array(warehouse.fiscal_coverage),
        totals=to_sorted_array(dashboard.role_totals(warehouse, labels)),
        roles=F.flatten(groups["families"]),
        role_groups=F.map_from_arrays(groups["role_group"], groups["families"]),
        min_employer_apps=F.lit(dashboard.MIN_EMPLOYER_APPLICATIONS),
    )


def _summarize_feeds(spark: SparkSession, location: str) -> DataFrame:
    def read_measures(
        name: str, feed: str, line_prefix: str, measures_expr: str
    ) -> DataFrame:
        lines_df = spark.read.text(f"{location}/{feed}", lineSep="\n").selectExpr(
            "rtrim(',', value) AS value"
        )
        parse_expr = f"if(startswith(value, '{line_prefix}'), CAST({measures_expr} AS array<bigint>), array())"
        return lines_df.selectExpr(f"'{name}' AS list_name", f"{parse_expr} AS figures")

    return (
        union_all(read_measures(name, *spec) for name, spec in _FEED_LIST_SPECS.items())
        .groupBy("list_name")
        .agg(
            F.expr("sum(size(figures)) AS entries"),
            F.expr(
                "sum(aggregate(array_compact(figures), 0L, (total, figure) -> total + figure)) AS control_total"
            ),
        )
    )
