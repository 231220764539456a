"""The shape of the physical plans: what is read, what is shuffled, and what is never done."""

import inspect
import re

import pytest
from pyspark.sql import DataFrameWriter

from sponsorscope.cli.ask import REPORTS
from sponsorscope.queries import cases
from sponsorscope.reports import dashboard, extracts, profiles, sponsors
from sponsorscope.schemas import FILINGS

FORBIDDEN_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|MapInArrow"
)
RELATIONAL_REPORTS = [
    *(
        report
        for name, report in REPORTS.items()
        if not name.startswith(("learned", "cluster"))
    ),
    dashboard.employer_feed,
    extracts.sponsors,
]


@pytest.fixture
def plan_of(capsys):
    def explain(rows) -> str:
        rows.explain("formatted")
        return capsys.readouterr().out

    return explain


def _count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def _get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.mark.parametrize(
    "report", RELATIONAL_REPORTS, ids=lambda report: report.__name__
)
def test_no_step_of_a_report_pairs_all_rows_or_runs_python(
    warehouse, tables, plan_of, monkeypatch, report
):
    steps, write = [], DataFrameWriter.parquet

    def note_and_write(writer, *arguments, **options):
        steps.append(writer._df)
        write(writer, *arguments, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", note_and_write)
    labels = (
        [tables.read("role_labels")]
        if "labels" in inspect.signature(report).parameters
        else []
    )
    steps.append(report(warehouse, *labels))
    assert not any(FORBIDDEN_OPERATORS.search(plan_of(step)) for step in steps)


@pytest.mark.parametrize("query", [cases.stage_applications, cases.stage_decisions])
def test_row_by_row_work_does_not_shuffle(spark, data_dir, plan_of, query):
    plan = plan_of(query(spark, data_dir))
    assert _count_shuffles(plan) == 0
    assert not FORBIDDEN_OPERATORS.search(plan)


def test_cases_are_deduplicated_and_classified_in_one_shuffle_that_copies_cannot_flood(
    spark, data_dir, plan_of
):
    plan = plan_of(cases.classify_cases(spark, data_dir))
    assert _count_shuffles(plan) == 1
    assert "row_number(), 1, Partial" in plan
    assert "Join" not in plan


def test_a_filter_on_the_family_does_not_repeat_the_rules(spark, data_dir, plan_of):
    classified = cases.classify_cases(spark, data_dir).select("role_family")
    assert plan_of(classified.where("role_family = 'other'")).count("RLIKE") == plan_of(
        classified
    ).count("RLIKE")


def test_top_sponsors_are_cut_before_the_shuffle(warehouse, tables, plan_of):
    assert "row_number(), 15, Partial" in plan_of(
        sponsors.top_sponsors(warehouse, tables.read("role_labels"))
    )


def test_recent_sponsors_read_only_recent_partitions(warehouse, tables, plan_of):
    plan = plan_of(profiles.recent_sponsors(warehouse, tables.read("role_labels")))
    assert re.search(r"PartitionFilters: .*fiscal_year#\d+ >= 20\d\d", plan)
