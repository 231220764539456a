"""Streaming tests covering out-of-order input, mid-batch failures and micro-batch replay."""

import random
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from sponsorscope import schemas
from sponsorscope.jobs.merge import StoredFact
from sponsorscope.plans.cases import classify_cases, fact_applications, latest_cases
from sponsorscope.sources.keyed_table import KeyedTable
from sponsorscope.sources.releases import write_releases
from sponsorscope.sources.tables import stream_table
from sponsorscope.streaming.alerts import (
    open_alerts_table,
    open_link_stats_table,
    stream_alerts,
)
from sponsorscope.streaming.filings import (
    MonthlyRoleCounts,
    stream_fact,
    stream_monthly_counts,
)
from sponsorscope.streaming.ingest import (
    list_file_statuses,
    stream_folder,
    stream_ingest,
)
from sponsorscope.streaming.petitions import open_outcomes_table, stream_outcomes
from sponsorscope.streaming.runner import StreamConfig
from sponsorscope.warehouse import Warehouse
from tests.support import (
    FIXED_TIMESTAMP,
    RULES,
    Stop,
    assert_same_table,
    column,
    make_filing,
    create_df,
    collect_as_dict,
    make_petition,
    write_table,
)


@pytest.fixture
def schedule(tmp_path):
    return StreamConfig(str(tmp_path / "checkpoint"))


@pytest.fixture
def run_with_stop(monkeypatch):
    """Fail a query right after its first table commit, before Spark checkpoints the batch, then restart it."""
    original_commit = KeyedTable._commit

    def commit_and_stop(*args):
        original_commit(*args)
        raise Stop

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(KeyedTable, "_commit", commit_and_stop)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def deliver(spark, tmp_path, run_with_stop):
    """Write input batches one at a time, restarting the query for each. The last batch is interrupted and replayed."""

    def run(batches, schema, start_query):
        input_dir = tmp_path / "arriving rows"
        for batch_number, rows in enumerate(batches, start=1):
            write_table(input_dir / f"{batch_number}.parquet", rows, schema)
            if batch_number < len(batches):
                start_query(
                    stream_table(spark, str(input_dir), schema)
                ).awaitTermination()
        run_with_stop(lambda: start_query(stream_table(spark, str(input_dir), schema)))

    return run


def test_streamed_fact_table_matches_batch_rebuild(spark, tmp_path, schedule, deliver):
    rng = random.Random(8)
    dates = ["2023-05-01", "2024-09-30", "2024-10-01", None]
    rows = [
        make_filing(
            str(case),
            (2025, quarter),
            decision_date=rng.choice(dates),
            job_title=rng.choice(["SWE", "Cook"]),
        )
        for case in range(40)
        for quarter in rng.sample(range(1, 5), rng.randint(1, 4))
    ]
    shuffled = rng.sample(rows * 2, len(rows) * 2)
    fact = StoredFact(spark, str(tmp_path / "fact"), RULES)
    deliver(
        [shuffled[n::3] for n in range(3)],
        schemas.FILINGS,
        lambda df: stream_fact(df, fact, schedule),
    )
    assert_same_table(
        fact.read(),
        fact_applications(classify_cases(latest_cases(create_df(spark, rows)), RULES)),
    )


def test_streaming_releases_preserves_partition_columns(spark, tmp_path, schedule):
    rows = [
        make_filing("a", (2024, 4)),
        make_filing("a", (2025, 2), case_status="Denied"),
        make_filing("a", (2025, 1)),
    ]
    write_releases(create_df(spark, rows), str(tmp_path / "bronze"))
    fact = StoredFact(spark, str(tmp_path / "fact"), RULES)
    stream_fact(
        stream_table(spark, str(tmp_path / "bronze"), schemas.FILINGS, 2),
        fact,
        schedule,
    ).awaitTermination()
    assert collect_as_dict(
        fact.read(with_release=True), "case_status", "source_quarter"
    ) == {"Denied": 2}


def test_monthly_counts_retract_superseded_filings(spark, tmp_path, schedule, deliver):
    next_release = (2025, 2)
    batches = [
        [
            make_filing("stays", total_worker_positions="5"),
            make_filing("moves"),
            make_filing("undated"),
            make_filing("denied"),
        ],
        [
            make_filing("empties", decision_date="2020-01-15"),
            make_filing("undated", next_release, decision_date=None),
            make_filing("stays"),
        ],
        [
            make_filing(
                "moves",
                next_release,
                decision_date="2024-09-30",
                job_title="SWE",
                new_employment="0",
            ),
            make_filing("denied", next_release, case_status="Denied"),
            make_filing("empties", next_release, visa_class=None),
            make_filing("undated", (2024, 1)),
        ],
    ]
    monthly = MonthlyRoleCounts(spark, str(tmp_path / "monthly"), RULES)
    deliver(
        batches,
        schemas.FILINGS,
        lambda df: stream_monthly_counts(df, monthly, schedule),
    )
    assert sorted(monthly.counts.read().collect()) == [
        (date(2024, 9, 1), "software_engineer", 2024, 1, 1, 0),
        (date(2024, 11, 1), "data_analyst", 2025, 1, 5, 1),
    ]


def test_outcomes_count_duplicate_rows_but_skip_replayed_batches(
    spark, tmp_path, schedule, deliver
):
    batches = [
        [
            make_petition(tax_id_last4="1"),
            make_petition(fiscal_year=None),
            make_petition(employer_name="NEVER FILED"),
        ],
        [
            make_petition(),
            make_petition("New Employment Denial", "5"),
            make_petition(fiscal_year="2024"),
        ],
        [make_petition(), make_petition(fiscal_year="FY2025")],
    ]
    petitions_df = create_df(
        spark, [row for batch in batches for row in batch], schemas.PETITIONS
    )
    warehouse = Warehouse(create_df(spark, [make_filing("a")]), petitions_df)
    outcomes = open_outcomes_table(spark, str(tmp_path / "outcomes"))
    deliver(
        batches,
        schemas.PETITIONS,
        lambda df: stream_outcomes(df, warehouse, outcomes, schedule),
    )
    assert_same_table(outcomes.read(), warehouse.employer_outcomes)
    assert collect_as_dict(outcomes.read(), "fiscal_year", "total_approved") == {
        2025: 30,
        2024: 10,
        None: 20,
    }


def test_each_new_release_emits_exactly_one_alert(spark, tmp_path, schedule, deliver):
    file_name = "LCA_Disclosure_Data_FY2026_Q{}.xlsx".format

    def make_page(fetch_id, offset_days, *quarters):
        html = (
            "".join(
                f'<a href="/{fetch_id}/{file_name(quarter)}">' for quarter in quarters
            )
            or None
        )
        return {
            "fetch_id": fetch_id,
            "url": "https://a.example",
            "fetched_at": FIXED_TIMESTAMP + timedelta(offset_days),
            "html": html,
        }

    batches = [
        [make_page(1, 0, 1, 2, 2), make_page(2, 0)],
        [make_page(3, 5, 2)],
        [make_page(4, -900, 2, 3)],
    ]
    seen_df = create_df(spark, [{"file_name": file_name(1)}], schemas.SEEN_RELEASES)
    alerts_path = str(tmp_path / "alerts")
    deliver(
        batches,
        schemas.RELEASE_PAGES,
        lambda pages_df: stream_alerts(pages_df, seen_df, alerts_path, schedule),
    )

    assert collect_as_dict(
        open_alerts_table(spark, alerts_path).read(), "file_name", "download_url"
    ) == {
        file_name(2): f"https://a.example/1/{file_name(2)}",
        file_name(3): f"https://a.example/4/{file_name(3)}",
    }
    stats_expr = (
        "((unix_seconds(last_seen_at) - unix_seconds(first_seen_at)) / 86400, fetches)"
    )
    assert collect_as_dict(
        open_link_stats_table(spark, alerts_path).read(), "file_name", stats_expr
    ) == {file_name(2): (905, 3), file_name(3): (0, 1)}
