"""Tests for the broadcasts, sorts and shuffles that determine whether jobs scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from sponsorscope import schemas
from sponsorscope.jobs.build import CONTROL_TOTAL_EXPRS, build_warehouse
from sponsorscope.jobs.merge import StoredFact
from sponsorscope.jobs.update import BronzeTables, update_warehouse
from sponsorscope.operators import latest, screening
from sponsorscope.operators.checks import count_changes
from sponsorscope.operators.similarity import (
    MAX_SHARED_SIGNATURE,
    join_within_two_edits,
)
from sponsorscope.plans import cases
from sponsorscope.queries import marts
from sponsorscope.reports.history import reissue_report
from sponsorscope.sources.releases import Release, write_releases
from sponsorscope.storage.scratch import materialize
from sponsorscope.warehouse import Warehouse
from tests.support import (
    RULES,
    assert_same_table,
    column,
    make_filing,
    create_df,
    collect_as_dict,
    make_petition,
    write_tables,
)


def _get_physical_plan(rows) -> str:
    return rows.select("*")._jdf.queryExecution().executedPlan().toString()


def _find_plan_lines(plan: str, *keywords: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if all(keyword in line for keyword in keywords)
    ]


def _create_petitions_and_rules(spark):
    rules_df = create_df(spark, [rule._asdict() for rule in RULES], schemas.ROLE_RULES)
    return create_df(spark, [make_petition()], schemas.PETITIONS), rules_df


@pytest.fixture
def as_if_large(monkeypatch):
    """Force small inputs through the large-table code paths."""
    monkeypatch.setattr(screening, "MAX_UNSCREENED_ROWS", 0)


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written to Parquet."""
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured_dfs


@pytest.fixture
def executed(spark):
    """Return a function that fetches all physical plans executed since the test started, including writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 100, 0), 100
        )
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in map(executions.apply, range(executions.size()))
        }

    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    last_execution_id = max(get_recent_plans(), default=-1)
    return lambda: "\n".join(
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id > last_execution_id
    )


@pytest.mark.parametrize(
    "max_shared", [MAX_SHARED_SIGNATURE, 0], ids=["segments", "deletions"]
)
def test_edit_distance_join_does_not_broadcast_signatures(spark, max_shared):
    probes_df, candidates_df = (
        materialize(spark.sql(f"SELECT 1 AS block, '{name}' AS name"))
        for name in ("VEX LBS", "VEX LABS")
    )
    pairs_df = join_within_two_edits(
        probes_df, candidates_df, "block", "name", max_shared
    )
    assert not _find_plan_lines(
        _get_physical_plan(pairs_df), "BroadcastHashJoin", "Inner"
    )
    assert collect_as_dict(pairs_df, "candidate", "edits") == {"VEX LABS": 1}


def test_near_name_matches_does_not_broadcast_employers(spark, tmp_path, written):
    input_dir = write_tables(
        tmp_path,
        lca_filings=[make_filing("a")],
        petition_counts=[make_petition(employer_name="VEX LBS")],
    )
    assert collect_as_dict(
        marts.near_name_matches(spark, input_dir), "employer_key", "suggested_key"
    ) == {"VEX LBS": "VEX LABS"}
    assert not any(
        _find_plan_lines(_get_physical_plan(df), "BroadcastHashJoin [employer_key")
        for df in written
    )


@pytest.mark.parametrize(
    "words", [screening.MAX_FILTER_WORDS, 200], ids=["roomy", "crowded"]
)
def test_semi_and_anti_joins_are_exact_regardless_of_filter_saturation(
    spark, as_if_large, monkeypatch, words
):
    monkeypatch.setattr(screening, "MAX_FILTER_WORDS", words)
    df = spark.range(40_000).selectExpr("nullif(int(id % 20000), 0) AS key")
    keys_df = spark.range(10_000).selectExpr("nullif(id % 5000, 0) AS key")
    assert column(screening.semi_join(df, keys_df, ["key"]), "key") == [
        None,
        None,
        *sorted([*range(1, 5000)] * 2),
    ]
    assert column(screening.anti_join(df, keys_df, ["key"]), "key") == sorted(
        [*range(5000, 20_000)] * 2
    )


def test_membership_filter_has_low_false_positive_rate(spark):
    assert (
        spark.range(10_000, 30_000)
        .filter(screening.build_membership_filter(spark.range(10_000), ["id"]))
        .count()
        < 400
    )


def test_count_changes_detects_shifted_nulls_and_ignores_rounding(spark):
    schema = "key int, one string, other string, wage double"
    before = [
        (None, "a", "b", 1.0),
        (1, "a", None, 1.0),
        (2, "a", "b", None),
        (3, "ab", "", 1.0),
        (4, "", "", 1.0),
    ]
    after = [
        (None, "a", "b", 1.0000001),
        (1, None, "a", 1.0),
        (2, "a", "b", 0.0),
        (3, "a", "b", 1.0),
        (5, "", "", 1.0),
    ]
    counts_df = count_changes(
        *(spark.createDataFrame(rows, schema) for rows in (before, after)),
        ["key"],
        "key",
    )
    assert counts_df.first().asDict() == {
        "inserted": 1,
        "updated": 3,
        "deleted": 1,
        "unchanged": 1,
        "control_total": 11,
    }


def test_large_update_does_not_broadcast_cases_or_employers(
    spark, tmp_path, as_if_large, written
):
    petitions_df, rules_df = _create_petitions_and_rules(spark)
    initial_df = create_df(
        spark, [make_filing("stays", employer_name="Acme"), make_filing("moves")]
    )
    incoming_df = create_df(
        spark,
        [
            make_filing(case_number, (2025, 2), employer_name="Orr")
            for case_number in ("moves", "new")
        ],
    )
    build_warehouse(initial_df, petitions_df, rules_df, str(tmp_path))
    result = update_warehouse(
        str(tmp_path),
        BronzeTables(initial_df, petitions_df),
        BronzeTables(incoming_df, petitions_df),
    )

    plans = "\n".join(map(_get_physical_plan, written))
    assert not _find_plan_lines(plans, "BroadcastHashJoin", "case_number")
    assert not _find_plan_lines(plans, "BroadcastHashJoin", "employer_key", "LeftSemi")
    rebuilt = (
        Warehouse(initial_df.union(incoming_df), petitions_df, rules_df)
        .keep("latest_cases")
        .keep("fact_applications")
    )
    for table_name in CONTROL_TOTAL_EXPRS:
        assert_same_table(
            result.build.warehouse.table(table_name), rebuilt.table(table_name)
        )


def test_deduplication_skips_sort_for_unique_cases(spark, as_if_large, monkeypatch):
    ranked_dfs = []
    original_latest_per_key = latest.latest_per_key
    monkeypatch.setattr(
        latest,
        "latest_per_key",
        lambda rows, *args: ranked_dfs.append(rows)
        or original_latest_per_key(rows, *args),
    )
    latest_filings = [
        *(make_filing(f"once {i}") for i in range(500)),
        make_filing("copied"),
        make_filing("twice", (2025, 2)),
    ]
    duplicate_filings = [
        make_filing("twice", case_status="Denied"),
        *[make_filing("copied")] * 3,
    ]
    actual_df = cases.latest_cases(create_df(spark, duplicate_filings + latest_filings))
    assert_same_table(
        actual_df, cases.stage_applications(create_df(spark, latest_filings))
    )
    (duplicate_candidates_df,) = ranked_dfs
    assert 6 <= duplicate_candidates_df.count() < 20


def test_large_reissue_writes_partitions_without_sorting(
    spark, tmp_path, as_if_large, executed
):
    release = Release(2025, 2)
    bronze_path = str(tmp_path / "bronze")
    older = [make_filing("stays"), make_filing("reverts")]
    reissued = [make_filing("kept", release)]
    original = [
        *reissued,
        make_filing("reverts", release),
        make_filing("vanishes", release),
    ]
    fact = StoredFact(spark, str(tmp_path / "fact"), RULES)
    write_releases(create_df(spark, older + original), bronze_path)
    fact.merge(create_df(spark, older + original))
    before_df = fact.read()
    fact.replace_release(bronze_path, release, create_df(spark, reissued))

    report_df = reissue_report(
        create_df(spark, original), create_df(spark, reissued), before_df, fact.read()
    )
    assert collect_as_dict(report_df, "case_number", "change") == {
        "reverts": "reverted",
        "vanishes": "removed",
    }
    assert collect_as_dict(fact.cases.read(), "case_number", "source_quarter") == {
        "stays": 1,
        "reverts": 1,
        "kept": 2,
    }
    plans = executed()
    assert "WriteFiles" in plans
    assert not _find_plan_lines(plans, "Sort [source_fiscal_year") + _find_plan_lines(
        plans, "Sort [key_part"
    )
    assert not _find_plan_lines(plans, "BroadcastHashJoin", "case_number")


def test_build_partitions_fact_by_year_without_sorting(spark, tmp_path, executed):
    filings_df = create_df(
        spark,
        [
            make_filing(str(year), decision_date=f"{year}-01-01")
            for year in (2025, 2023, 2024)
        ],
    )
    fact_df = build_warehouse(
        filings_df, *_create_petitions_and_rules(spark), str(tmp_path)
    ).warehouse.fact_applications
    assert collect_as_dict(fact_df, "case_number", "fiscal_year") == {
        "2023": 2023,
        "2024": 2024,
        "2025": 2025,
    }
    assert len(list(tmp_path.glob("*/fact_applications/fiscal_year=*"))) == 3
    write_plans = re.findall(
        r"InsertIntoHadoopFsRelationCommand \S*/fact_applications,(?:.*\n){4}",
        executed(),
    )
    assert write_plans and not any("Sort [" in plan for plan in write_plans)


def test_merge_stages_only_rows_that_change_fact(
    spark, tmp_path, as_if_large, monkeypatch
):
    fact = StoredFact(spark, str(tmp_path), RULES)
    fact.merge(create_df(spark, [make_filing("known", (2025, 2))]))
    staged_dfs = []
    original_stage = cases.stage_applications
    monkeypatch.setattr(
        cases,
        "stage_applications",
        lambda rows, limits: staged_dfs.append(rows) or original_stage(rows, limits),
    )
    for _ in range(2):
        fact.merge(create_df(spark, [make_filing("known"), make_filing("late")]))
    assert [column(df, "case_number") for df in staged_dfs] == [["late"], []]
    assert collect_as_dict(fact.cases.read(), "case_number", "source_quarter") == {
        "known": 2,
        "late": 1,
    }


def test_stale_row_does_not_overwrite_newer_row_when_filter_is_saturated(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(screening, "MAX_FILTER_WORDS", 1)
    fact = StoredFact(spark, str(tmp_path), RULES)
    fact.merge(create_df(spark, [make_filing("0", (2025, 2))]))
    fact.merge(create_df(spark, [make_filing(str(i)) for i in range(300)]))
    expected = {str(i): 1 for i in range(1, 300)} | {"0": 2}
    assert (
        collect_as_dict(fact.cases.read(), "case_number", "source_quarter") == expected
    )
