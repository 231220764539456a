"""Test reports against hand-calculated results, with cases on both sides of every threshold."""

from datetime import date

import pytest

from sponsorscope import schemas
from sponsorscope.functions.titles import RoleRule
from sponsorscope.plans import periods
from sponsorscope.reports import (
    dashboard,
    extracts,
    growth,
    history,
    market,
    profiles,
    roles,
    sponsors,
    titles,
)
from sponsorscope.warehouse import Warehouse
from tests.support import RULES, make_filing, create_df, make_petition

ANALYST = "data_analyst"
SOFTWARE = "software_engineer"
COOK = "cook"
LABELS = [
    (ANALYST, "Analysis", "Data", True, "analyst"),
    (SOFTWARE, "Code", "Other", False, "software"),
]


def _create_dataframe(spark, rows, schema):
    return create_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def _build_warehouse(spark, filing_groups, petitions=()):
    """Build a warehouse from (filing count, field overrides) pairs."""
    filing_overrides = (
        overrides for count, overrides in filing_groups for _ in range(count)
    )
    filings = [
        make_filing(str(case_number), **overrides)
        for case_number, overrides in enumerate(filing_overrides)
    ]
    rules_df = _create_dataframe(
        spark, [*RULES, RoleRule(3, COOK, "cook", False)], schemas.ROLE_RULES
    )
    return Warehouse(
        create_df(spark, filings),
        create_df(spark, petitions, schemas.PETITIONS),
        rules_df,
    ).keep("fact_applications")


def _assert_rows_equal(df, *expected):
    def round_floats(row):
        return tuple(
            round(value, 4) if isinstance(value, float) else value for value in row
        )

    actual = [round_floats(row) for row in df.collect()]
    assert len(actual) == len(expected) and set(actual) == set(expected)


@pytest.fixture(scope="module")
def labels(spark):
    return _create_dataframe(
        spark, [*LABELS, (COOK, "Kitchen", "Other", False, None)], schemas.ROLE_LABELS
    )


@pytest.fixture(scope="module")
def years(spark):
    """Build a warehouse with one FY2020 filing, a gap, all of FY2024, and only November and January of FY2025."""
    monthly_dates = [f"{2024 - (month > 9)}-{month:02d}-01" for month in range(1, 13)]
    entry_level_fields = {
        "employer_name": "Orr",
        "pw_wage_level": "I",
        "wage_rate_of_pay_from": "60000",
    }
    return _build_warehouse(
        spark,
        [
            (1, {"decision_date": "2019-11-01", "job_title": "Cook"}),
            *(
                (1, {"decision_date": day, "case_status": "Denied"})
                for day in monthly_dates
            ),
            (20, {"decision_date": "2023-11-02"}),
            (7, {"decision_date": "2024-06-02", **entry_level_fields}),
            (19, {"decision_date": "2024-01-02", "job_title": "SWE"}),
            (21, {"decision_date": "2024-11-02"}),
            (4, {"decision_date": "2025-01-02", "worksite_state": "OH"}),
        ],
    )


@pytest.fixture(scope="module")
def employers(spark):
    """Build a warehouse with four FY2025 analyst sponsors. Bo and Cy tie on filings and have 20 and 19 decisions."""

    def make_sponsor_fields(name, wage, state, **overrides):
        return {
            "employer_name": name,
            "wage_rate_of_pay_from": str(wage),
            "worksite_state": state,
            **overrides,
        }

    def make_employer_petitions(name, approved, denied):
        outcomes = {
            "New Employment Approval": approved,
            "New Employment Denial": denied,
        }
        return [
            make_petition(measure, str(count), employer_name=name)
            for measure, count in outcomes.items()
            if count
        ]

    filing_groups = [
        (4, make_sponsor_fields("Al", 90_000, "TX", pw_wage_level="I")),
        (1, make_sponsor_fields("Al", 135_000, "TX", new_employment="0")),
        (3, make_sponsor_fields("Cy", 80_000, "OH", naics_code="611310")),
        (1, make_sponsor_fields("Bo", 100_000, "OH", job_title="Junior Data Analyst")),
        (1, make_sponsor_fields("Bo", 100_001, "UT")),
        (
            1,
            make_sponsor_fields(
                "Bo", 50_000, "UT", full_time_position="N", decision_date="2025-02-03"
            ),
        ),
        (2, make_sponsor_fields("Di", 5, None, willful_violator="Y")),
    ]
    warehouse = _build_warehouse(
        spark,
        filing_groups,
        [
            *make_employer_petitions("Al", 40, None),
            *make_employer_petitions("Bo", 15, 5),
            *make_employer_petitions("Cy", 18, 1),
        ],
    )
    return (
        warehouse.keep("employer_dimension")
        .keep("employer_outcomes")
        .keep("wage_distribution")
    )


def test_growth_compares_same_months_of_consecutive_years(years, labels):
    _assert_rows_equal(growth.comparable_years(years).select("fiscal_year"), (2025,))
    _assert_rows_equal(
        periods.get_reference_years(years.fiscal_coverage), (2025, 2025, 2024, 2024)
    )
    _assert_rows_equal(
        growth.same_month_growth(years, labels),
        (2025, ANALYST, "1,11", 20, 25),
        (2025, SOFTWARE, "1,11", 19, 0),
        (2025, COOK, "1,11", 0, 0),
    )
    comparison_label = "FY2025 vs FY2024 (same 2 months)"
    _assert_rows_equal(
        extracts.growth(years, labels),
        (2025, comparison_label, "Analysis", "Data", 20, 25, 0.25),
        (2025, comparison_label, "Code", "Other", 19, 0, -1),
        (2025, comparison_label, "Kitchen", "Other", 0, 0, None),
    )


def test_growth_rate_requires_baseline_of_twenty_applications(years, labels):
    _assert_rows_equal(
        growth.growth_ranking(years, labels),
        (2025, ANALYST, 20, 25, 0.25, "Growing", True, 1),
        (2025, SOFTWARE, 19, 0, -1, "Shrinking", False, 2),
    )
    _assert_rows_equal(
        growth.state_role_growth(years),
        (2025, ANALYST, "TX", 20, 21, 0.05, 0.25),
        (2025, ANALYST, "OH", 0, 4, None, 0.25),
        (2025, SOFTWARE, "TX", 19, 0, None, None),
    )


def test_role_summary_reports(years, labels):
    _assert_rows_equal(
        dashboard.role_totals(years, labels),
        (2024, ANALYST, 27, 2),
        (2025, ANALYST, 25, 1),
    )
    trend_label = "Nov–Jan of FY2025 vs the same months of FY2024"
    _assert_rows_equal(
        dashboard.role_summary(years, labels),
        (2020, ANALYST, "FY2020 (Nov–Nov only)", *[None] * 7),
        (2024, ANALYST, "FY2024", 27, 2, 80_000, 100_000, 100_000, None, None),
        (
            2025,
            ANALYST,
            "FY2025 (Nov–Jan only)",
            25,
            1,
            100_000,
            100_000,
            100_000,
            0.25,
            trend_label,
        ),
    )
    _assert_rows_equal(
        market.role_market_overview(years, labels),
        (ANALYST, 2024, 27, 100_000, 60_000, None, 0.25, "Vex Labs, Inc.", 0.7407),
        (SOFTWARE, 2024, 19, 100_000, None, None, -1, "Vex Labs, Inc.", 1),
        (COOK, 2024, 0, *[None] * 6),
    )


def test_top_sponsors_breaks_ties_at_cutoff_by_name(spark, employers, labels):
    _assert_rows_equal(
        sponsors.top_sponsors(employers, labels, k=2),
        (2025, ANALYST, 1, "Al", 5, 4, 4, 90_000, True),
        (2025, ANALYST, 2, "Bo", 3, 1, 3, 100_001, True),
    )
    mixed_case_warehouse = _build_warehouse(
        spark, [(1, {"employer_name": "al"}), (1, {"employer_name": "Bo"})]
    )
    _assert_rows_equal(
        sponsors.top_sponsors(mixed_case_warehouse, labels, k=1).select("employer"),
        ("Bo",),
    )


def test_sponsor_lists_require_three_applications_only_on_dashboard(
    spark, employers, labels
):
    _assert_rows_equal(
        extracts.sponsors(employers, labels),
        ("Al", "TX", 2025, "Analysis", "Data", 5, 4, 4, 90_000, 40, None, 1),
        ("Bo", "TX", 2025, "Analysis", "Data", 3, 1, 3, 100_001, 15, 5, 2),
        ("Cy", "TX", 2025, "Analysis", "Data", 3, 0, 3, 80_000, 18, 1, 3),
        ("Di", "TX", 2025, "Analysis", "Data", 2, 0, 2, None, None, None, 4),
    )
    _assert_rows_equal(
        dashboard.employer_feed(employers, labels),
        (1, "Al", "TX", 2025, ANALYST, 5, 4, 4, 90_000, 40, None),
        (2, "Bo", "TX", 2025, ANALYST, 3, 1, 3, 100_001, 15, 5),
        (3, "Cy", "TX", 2025, ANALYST, 3, 0, 3, 80_000, 18, 1),
    )
    views = [
        (1, ANALYST, None, None, 2),
        (2, ANALYST, 2025, " cY ", 25),
        (3, ANALYST, 2025, "%", 25),
    ]
    _assert_rows_equal(
        dashboard.sponsor_search(
            employers, labels, _create_dataframe(spark, views, schemas.DASHBOARD_VIEWS)
        ),
        (1, 1, 1, 3, 2025, "Al", 5, 90_000, 0),
        (1, 2, 1, 3, 2025, "Bo", 3, 100_001, 0.25),
        (2, 1, 1, 1, 2025, "Cy", 3, 80_000, 0.0526),
    )


def test_denial_rate_requires_twenty_decisions(employers, labels):
    _assert_rows_equal(
        sponsors.denial_leaderboard(employers, labels),
        (2025, "Analysis", 1, "Bo", 2, 20, 0.25),
        (2025, "Analysis", 2, "Al", 1, 40, None),
    )
    _assert_rows_equal(
        sponsors.lowest_denial_sponsors(employers),
        (2025, ANALYST, False, 1, "Bo", 3, 20, 0.25),
    )
    _assert_rows_equal(
        sponsors.denial_rates_by_sector(employers),
        (2025, "54", 2, 55, 5, 0.0833, 0.0759),
        (2025, "61", 1, 18, 1, None, 0.0759),
    )


def test_dashboard_excludes_states_below_five_applications(employers, labels):
    _assert_rows_equal(
        dashboard.state_feed(employers, labels), (2025, "TX", ANALYST, 5, 90_000)
    )
    _assert_rows_equal(
        dashboard.top_states(employers, labels), (2025, ANALYST, 1, "TX", 5, 90_000)
    )
    _assert_rows_equal(
        extracts.states(employers, labels),
        (2025, "Analysis", "Data", "TX", 5, 90_000, 1),
        (2025, "Analysis", "Data", "OH", 4, 80_000, 2),
        (2025, "Analysis", "Data", "UT", 2, 100_001, 3),
    )


def test_wage_percentiles_interpolate_and_dashboard_suppresses_small_groups(
    employers, labels
):
    _assert_rows_equal(
        employers.wage_distribution.drop("fiscal_year", "role_family"),
        ("I", "TX", 4, *[90_000] * 5),
        ("I", "ALL", 4, *[90_000] * 5),
        ("II", "TX", 1, *[135_000] * 5),
        ("II", "UT", 1, *[100_001] * 5),
        ("II", "OH", 4, 80_000, 80_000, 80_000, 85_000, 94_000),
        ("II", "ALL", 6, 80_000, 80_000, 90_000, 100_000.75, 117_500.5),
        ("ALL", "ALL", 10, 80_000, 82_500, 90_000, 97_500, 103_500.9),
    )
    overall_stats = (10, 80_000, 82_500, 90_000, 97_500, 103_501)
    _assert_rows_equal(
        dashboard.wage_feed(employers, labels),
        (2025, ANALYST, "ALL", "ALL", *overall_stats),
    )
    _assert_rows_equal(
        extracts.wages(employers, labels).drop("fiscal_year", "role", "role_group"),
        ("I", 4, *[90_000] * 5),
        ("II", 6, 80_000, 80_000, 90_000, 100_001, 117_501),
        ("ALL", *overall_stats),
    )


def test_entry_pay_and_wage_premiums(employers):
    _assert_rows_equal(
        market.entry_pay_by_state(employers),
        (2025, ANALYST, "TX", 4, 1, 90_000, 90_000, 1),
        (2025, ANALYST, "OH", 1, 1, 100_000, 90_000, 1.1111),
    )
    _assert_rows_equal(
        market.wage_premium(employers),
        ("AL", 2025, 5, 1, 4, 0),
        ("BO", 2025, 2, 1.1111, 0, 0),
        ("CY", 2025, 3, 0.8889, 0, 3),
    )


def test_sponsor_profiles_include_part_time_wages(employers, labels):
    default_date = date(2024, 11, 5)
    _assert_rows_equal(
        profiles.recent_sponsors(employers, labels),
        ("AL", 5, 5, 0, 0, 0, 0, 1, 4, 0.8, 90_000, default_date, False, "54", "TX"),
        (
            "BO",
            3,
            3,
            0,
            0,
            0,
            0,
            2,
            3,
            1,
            100_000,
            date(2025, 2, 3),
            False,
            "54",
            "OH,UT",
        ),
        ("CY", 3, 3, 0, 0, 0, 0, 1, 3, 1, 80_000, default_date, False, "61", "OH"),
        ("DI", 2, 2, 0, 0, 0, 0, 1, 2, 1, None, default_date, True, "54", None),
    )


def test_title_reports(spark, labels):
    title_counts = {
        "Data Analyst": 4,
        "SWE Data Analyst": 2,
        "Data Analyst B": 1,
        "Data Analyst A": 1,
        "SWE": 1,
    }
    title_counts |= {"Poet": 2, "POET": 1, "Mime": 1}
    warehouse = _build_warehouse(
        spark, [(count, {"job_title": title}) for title, count in title_counts.items()]
    )
    _assert_rows_equal(
        titles.rule_overlaps(warehouse),
        (ANALYST, ANALYST, 4, 8, "data analyst"),
        (ANALYST, SOFTWARE, 1, 2, "swe data analyst"),
        (SOFTWARE, SOFTWARE, 1, 1, "swe"),
    )
    _assert_rows_equal(
        titles.unclassified_titles(warehouse),
        ("15-2051", 1, "poet", 3, 1),
        ("15-2051", 2, "mime", 1, 1),
    )
    _assert_rows_equal(
        titles.employer_title_mix(warehouse, labels),
        ("VEX LABS", "Data", 1, "data analyst", 4, 0.5),
        ("VEX LABS", "Data", 2, "swe data analyst", 2, 0.25),
        ("VEX LABS", "Data", 3, "data analyst a", 1, 0.125),
    )


def test_status_changes_track_cases_across_releases(spark):
    withdrawn = make_filing(
        "a", (2025, 3), case_status="Withdrawn", decision_date="2025-10-01"
    )
    filings = [
        make_filing("a"),
        withdrawn,
        withdrawn,
        make_filing("once"),
        make_filing("b", (2024, 4), wage_rate_of_pay_from=None),
    ]
    filings += [make_filing("b"), make_filing("b", (2025, 2), employer_name="Orr")]
    _assert_rows_equal(
        history.status_changes(create_df(spark, filings)),
        ("Certified", "Withdrawn", 1, 1, 1, 0, 0),
        ("Certified", "Certified", 2, 1, 0, 1, 1),
    )


def test_role_menu_keeps_groups_contiguous_and_sorts_unlisted_families_last(spark):
    rows = [
        ("z", "1", "X", True),
        ("b", "2", "Y", True),
        ("y", "3", "X", True),
        ("A", "4", "x", True),
    ]
    rows.append(("c", "5", "Y", False))
    _assert_rows_equal(
        roles.role_menu(
            _create_dataframe(spark, rows, schemas.ROLE_LABELS),
            ["c", "absent", "z", "b"],
        ),
        ("z", "1", "X", 1, 1),
        ("y", "3", "X", 1, 2),
        ("b", "2", "Y", 2, 3),
        ("A", "4", "x", 3, 4),
    )
