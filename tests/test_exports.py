"""Tests that read exported files the way downstream consumers, such as browsers and spreadsheets, would."""

import csv
import json
import re
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from sponsorscope.errors import MissingInputError
from sponsorscope.jobs.extracts import export_bi, export_sponsor_profiles
from sponsorscope.jobs.feeds import export_dashboard
from sponsorscope.jobs.gold import export_gold, query_gold
from sponsorscope.queries.sql import build_statement
from tests.support import run_sql

FEED_ORDER = {"wages": "1, 2, 3, 4", "states": "1, 2, 3", "employers": "row_position"}


def _query_expected_rows(name: str, order: str, data_dir: str) -> list[dict]:
    return run_sql(
        f"FROM ({build_statement(name)}) ORDER BY {order}", data_dir
    ).to_pylist()


def _read_part_files(output_dir) -> list[str]:
    return [
        part_file.read_text("utf-8") for part_file in sorted(output_dir.glob("part-*"))
    ]


def _read_records(output_dir) -> list[dict]:
    records = []
    for part_file in sorted(output_dir.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


@pytest.fixture(scope="module")
def labels(tables):
    return tables.read("role_labels")


@pytest.fixture(scope="module")
def feeds(warehouse, labels, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("feeds")
    export_dashboard(warehouse, labels, str(output_dir), part_rows=150)
    return output_dir


@pytest.fixture(scope="module")
def gold(warehouse, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("gold")
    export_gold(warehouse, str(output_dir))
    return output_dir


@pytest.mark.parametrize("feed", FEED_ORDER)
def test_feed_part_files_concatenate_to_json_with_sorted_rows(feeds, data_dir, feed):
    parts = _read_part_files(feeds / feed)
    assert len(parts) > 1 and all(part.count("\n") <= 150 for part in parts)
    document = json.loads("".join(parts))
    assert list(document) == ["cols", "rows"]
    expected = _query_expected_rows(f"feed_{feed}", FEED_ORDER[feed], data_dir)
    assert [
        list(zip(document["cols"], row, strict=True)) for row in document["rows"]
    ] == [
        [item for item in row.items() if item[0] != "row_position"] for row in expected
    ]


def test_trend_feed_groups_roles_by_fiscal_year(feeds, data_dir):
    by_year = {}
    for row in _query_expected_rows(
        "same_month_growth", "fiscal_year, current_count DESC, role_family", data_dir
    ):
        year_entry = by_year.setdefault(
            str(row["fiscal_year"]),
            {"months": json.loads(f"[{row['months']}]"), "rows": []},
        )
        counts = {"prior": row["prior_count"], "current": row["current_count"]}
        year_entry["rows"].append({"role_family": row["role_family"], **counts})
    assert _read_part_files(feeds / "trend") == [
        json.dumps({"by_fy": by_year}, separators=(",", ":")) + "\n"
    ]


def test_meta_feed_falls_back_to_source_file_column(feeds, data_dir):
    meta = json.loads("".join(_read_part_files(feeds / "meta")))
    assert datetime.fromisoformat(meta["generated_at"]).utcoffset() == timedelta(0)
    file_counts_sql = "SELECT source_file, NULL AS sha256, count(*) AS rows FROM lca_filings GROUP BY 1 ORDER BY 1"
    assert meta["sources"] == run_sql(file_counts_sql, data_dir).to_pylist()
    coverage = _query_expected_rows("fiscal_coverage", "1", data_dir)
    assert meta["coverage"] == json.loads(json.dumps(coverage, default=date.isoformat))
    assert meta["totals"] == _query_expected_rows("role_totals", "1, 2", data_dir)
    group_by_family = {
        family: group
        for group, families in meta["role_groups"].items()
        for family in families
    }
    assert group_by_family == {
        row["role_family"]: row["role_group"]
        for row in _query_expected_rows("reported_roles", "1", data_dir)
    }
    assert (meta["roles"], meta["min_employer_apps"]) == (list(group_by_family), 3)
    assert meta["roles"] == [
        row["role_family"]
        for row in _query_expected_rows("role_menu", "role_position", data_dir)
    ]


def test_feed_export_is_idempotent(warehouse, labels, feeds):
    def snapshot_feeds():
        return {
            feed: [
                re.sub('"generated_at":"[^"]*"', "", part)
                for part in _read_part_files(feed)
            ]
            for feed in feeds.iterdir()
        }

    before = snapshot_feeds()
    (feeds / "wages/part-99999.txt").write_text("left by an earlier, longer export")
    export_dashboard(warehouse, labels, str(feeds), part_rows=150)
    assert snapshot_feeds() == before


def test_bi_extracts_are_sorted(warehouse, labels, data_dir, tmp_path):
    export_bi(warehouse, labels, str(tmp_path))
    sort_orders = {
        "sponsors": "fiscal_year, role, rank_in_role",
        "states": "fiscal_year, role, rank_in_role",
        "wages": "fiscal_year, role, wage_level",
        "growth": "fiscal_year, pct_change DESC NULLS LAST, role",
    }
    for name, order in sort_orders.items():
        expected = _query_expected_rows(f"bi_{name}", order, data_dir)
        expected_csv_rows = [
            {
                column: "" if value is None else str(value)
                for column, value in row.items()
            }
            for row in expected
        ]
        assert _read_records(tmp_path / name) == expected_csv_rows


def test_sponsor_profiles_are_sorted_by_filing_count_descending(
    warehouse, labels, tmp_path
):
    profiles_df = export_sponsor_profiles(
        warehouse, labels, str(tmp_path), min_filings=10
    )
    filing_counts = [
        int(record["filings_all"])
        for record in _read_records(tmp_path / "sponsor_profiles")
    ]
    assert filing_counts == sorted(filing_counts, reverse=True)
    assert (len(filing_counts), filing_counts[-1]) == (profiles_df.count(), 10)


def test_gold_tables_use_zstd_and_exclude_case_numbers(gold):
    parts = [pq.ParquetFile(part) for part in gold.glob("*/*.parquet")]
    assert len(list(gold.iterdir())) == 6
    assert all("case_number" not in part.schema.names for part in parts)
    assert {
        part.metadata.row_group(0).column(0).compression
        for part in parts
        if part.num_row_groups
    } == {"ZSTD"}


@pytest.mark.parametrize(("wanted", "truncated"), [(200, False), (201, True)])
def test_ad_hoc_query_truncates_to_200_rows_and_preserves_order(
    spark, gold, wanted, truncated
):
    query = f"SELECT DISTINCT employer FROM employer_role_year ORDER BY employer DESC LIMIT {wanted}"
    names = sorted(
        set(pq.read_table(gold / "employer_role_year")["employer"].to_pylist()),
        reverse=True,
    )
    expected = [
        (position, name, truncated)
        for position, name in enumerate(names[:200], start=1)
    ]
    assert query_gold(spark, str(gold), query).collect() == expected


def test_ad_hoc_query_allows_select_and_rejects_ddl(spark, gold):
    query = "WITH years AS (SELECT * FROM coverage) SELECT count(*) > 0 FROM years -- any at all?\n;"
    assert query_gold(spark, str(gold), query).collect() == [(1, True, False)]
    with pytest.raises(AnalysisException):
        query_gold(spark, str(gold), "DROP VIEW coverage")
    assert spark.catalog.tableExists("coverage")


def test_ad_hoc_query_requires_gold_tables(spark, tmp_path):
    with pytest.raises(MissingInputError):
        query_gold(spark, str(tmp_path), "SELECT 1")
