"""Tests comparing each SQL-expressible query with its reference SQL on provided, edge-case, fuzzed and empty inputs."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from sponsorscope.queries import sql
from sponsorscope.queries.catalog import all_queries
from tests.garbled import generate_fuzzed_tables
from tests.support import (
    FIXED_TIMESTAMP,
    RULES,
    assert_same_table,
    make_filing,
    make_petition,
    make_raw_file,
    run_sql,
    write_tables,
)

QUERIES = all_queries()
STATEMENTS = {name: name for name in sql.names() if name in QUERIES} | {
    "stream_fact_upserts": "fact_applications",
    "stream_monthly_role_counts": "monthly_role_counts",
    "stream_employer_outcomes": "employer_outcomes",
    "stream_release_alerts": "release_sightings",
}
EDGE_CASE_QUERIES = """stage_applications stage_decisions status_changes employer_dimension employer_role_year
    wage_distribution employer_match gold_employer_approvals gold_employer_state_role_year same_month_growth
    role_summary role_market_overview sponsor_search top_sponsors recent_sponsors export_sponsor_profiles
    wage_premium warehouse_checks employer_groups ingest_plan watch_new_releases""".split()
FUZZED_INPUT_QUERIES = """stage_applications stage_decisions classify_cases gold_employer_role_year employer_outcomes
    near_name_matches state_role_growth""".split()
EMPTY_INPUT_QUERIES = """top_sponsors role_summary role_market_overview sponsor_search export_dashboard export_bi
    export_sponsor_profiles gold_adhoc_query build_warehouse check_not_null check_invalid_wage_share
    employer_groups near_name_matches watch_new_releases stream_fact_upserts""".split()
CASES = [
    *(("given", name) for name in STATEMENTS),
    *(("odd", name) for name in EDGE_CASE_QUERIES),
    *(("garbled", name) for name in FUZZED_INPUT_QUERIES),
    *(("empty", name) for name in EMPTY_INPUT_QUERIES),
]

LOOKUP_TABLES = {
    "role_rules": [rule._asdict() for rule in RULES],
    "role_labels": [
        {
            "role_family": family,
            "role_label": f'"{family}", shown',
            "role_group": "G",
            "is_reported": is_reported,
        }
        | {"profile_group": group}
        for family, is_reported, group in [
            ("data_analyst", True, "analyst"),
            ("software_engineer", False, "software"),
            ("without_cases", True, None),
        ]
    ],
    "dashboard_views": [
        {
            "view_id": view_id,
            "role_family": "data_analyst",
            "fiscal_year": year,
            "search_text": text,
            "shown": limit,
        }
        for view_id, (year, text, limit) in enumerate(
            [
                (None, None, 25),
                (2025, " É\t", 25),
                (2025, "%", 25),
                (2025, "", 1),
                (2025, "", 5000),
                (1999, "", 0),
            ]
        )
    ],
}


def _build_edge_case_tables() -> dict[str, list[dict]]:
    filings = [
        *[make_filing("copied")] * 3,
        make_filing("copied "),
        make_filing("undated later"),
        make_filing(
            "undated later", (2025, 2), decision_date="pending", case_status=None
        ),
        make_filing("moves year"),
        make_filing(
            "moves year",
            (2026, 1),
            decision_date="2023-11-30",
            employer_name="vex labs llc",
        ),
        make_filing("gap year", decision_date="2020-11-01", job_title="SWE"),
        make_filing(
            "latest year is denied", decision_date="2025-10-01", case_status="Denied"
        ),
        make_filing("says all", pw_wage_level="ALL", worksite_state="all"),
        make_filing(
            "blank",
            employer_name="Blank",
            worksite_state=" ",
            naics_code="",
            employer_state=None,
        ),
        make_filing(
            "no key", employer_name="---", worksite_state=None, pw_wage_level="N/A"
        ),
        make_filing(
            "typo",
            wage_rate_of_pay_from="1111111111",
            total_worker_positions="2147483647",
        ),
        make_filing(
            "hourly",
            wage_rate_of_pay_from="43.27",
            wage_unit_of_pay="Hour",
            prevailing_wage="90001.6",
        ),
        make_filing(
            "part time",
            employer_name="Café Uno",
            employer_fein="99-9999999",
            full_time_position="N",
        ),
        make_filing(
            "only undated",
            employer_name="Ghost",
            employer_fein="00-0000042",
            decision_date=None,
        ),
        make_filing("bare")
        | dict.fromkeys(
            ["case_status", "visa_class", "job_title", "employer_name", "soc_code"]
        ),
        *(
            make_filing(
                f"silent {n}",
                employer_name="Silent",
                willful_violator=None,
                employer_fein=None,
            )
            for n in range(3)
        ),
        *(
            make_filing(
                f"school {n}",
                employer_name="No\nSector",
                naics_code=None,
                worksite_state=None,
            )
            for n in range(3)
        ),
    ]
    petitions = [
        *[make_petition(count="7.0")] * 2,
        make_petition("New Employment Denial", "withheld"),
        make_petition(
            "Reopened Approval", "12000", tax_id_last4="9999", fiscal_year="2024"
        ),
        make_petition(None, fiscal_year="FY2025", tax_id_last4=None),
        make_petition(employer_name="GHOST", tax_id_last4="42"),
        make_petition(employer_name="UNKNOWN TO THE FILINGS"),
        make_petition(employer_name=None),
        make_petition(employer_name="..."),
    ]
    make_link = '<a href="{}LCA_Disclosure_Data_FY2026_Q{}.xlsx">'.format
    pages = [
        (1, "https://a.example/x/y", FIXED_TIMESTAMP, make_link("", 1)),
        (
            2,
            "https://a.example/x/y",
            FIXED_TIMESTAMP,
            make_link("/old/", 2)
            + make_link("../new/", 2)
            + make_link("", 2).lower()
            + make_link("", 3),
        ),
        (3, "https://b.example/", FIXED_TIMESTAMP, None),
        (
            4,
            "https://b.example/",
            FIXED_TIMESTAMP - timedelta(days=1),
            make_link("//cdn.example/", 4),
        ),
    ]
    return {
        "lca_filings": filings,
        "petition_counts": petitions,
        "release_pages": [
            dict(zip(("fetch_id", "url", "fetched_at", "html"), page, strict=True))
            for page in pages
        ],
        "seen_releases": [{"file_name": "LCA_Disclosure_Data_FY2026_Q3.xlsx"}] * 2,
        "raw_files": [
            make_raw_file(f"{prefix}LCA_Disclosure_Data_FY2026_Q1.xlsx{suffix}", b"")
            for prefix in ("lca/", "lca", "LCA/", "x/lca/", "uscis/")
            for suffix in ("", "\n", "/")
        ],
    }


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "given": data_dir,
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **LOOKUP_TABLES, **_build_edge_case_tables()
        ),
        "garbled": write_tables(
            tmp_path_factory.mktemp("garbled"),
            **LOOKUP_TABLES,
            **generate_fuzzed_tables(5000, seed=1),
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), **LOOKUP_TABLES),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Submit the selected queries to a thread pool, since a single query on small tables leaves most cores idle."""

    def run_query(tables, name):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(results, folders, tables, name):
    assert_same_table(
        results[tables, name].result(),
        run_sql(sql.build_statement(STATEMENTS[name]), folders[tables]),
    )
