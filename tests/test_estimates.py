"""Tests that compare sketch estimates with exact results and evaluate ML models on a holdout year."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sponsorscope import schemas
from sponsorscope.functions.titles import RoleRule
from sponsorscope.learning.denial_rates import learned_denial_rates
from sponsorscope.learning.title_clusters import cluster_unclassified_titles
from sponsorscope.learning.title_roles import learned_title_roles
from sponsorscope.learning.wages import learned_wage_estimate
from sponsorscope.queries import estimates
from sponsorscope.queries.sql import build_statement
from sponsorscope.reports.estimates import (
    approx_employer_counts,
    approx_leading_sponsors,
    approx_wage_distribution,
)
from sponsorscope.warehouse import Warehouse
from tests.support import (
    RULES,
    column,
    make_filing,
    create_df,
    collect_as_dict,
    make_petition,
    run_sql,
)

EARLIER_DATE = "2023-11-05"


def _query_exact_results(
    data_dir: str, name: str, sql_template: str = "FROM {}"
) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(
            sql_template.format(f"({build_statement(name)})"), data_dir
        ).to_pylist()
    ]


def test_wage_percentile_rank_error_is_within_one_percent(spark, data_dir):
    wages_by_group = defaultdict(list)
    for year, family, wage, level, state in sorted(
        _query_exact_results(data_dir, "wage_cells")
    ):
        wages_by_group[year, family, level, state].append(wage)
    rows = estimates.approx_wage_distribution(spark, data_dir).collect()
    assert {row[:4]: row.applications for row in rows} == {
        key: len(values) for key, values in wages_by_group.items()
    }
    for row in rows:
        values, n = wages_by_group[row[:4]], row.applications
        for p, estimate in zip((0.1, 0.25, 0.5, 0.75, 0.9), row[5:], strict=True):
            min_rank = max(math.floor((p - 0.01) * n), 1)
            max_rank = min(math.ceil((p + 0.01) * n + 1), n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
        assert list(row[5:]) == sorted(row[5:])


def test_approx_employer_counts_are_within_tolerance_for_all_grouping_sets(
    spark, data_dir
):
    cube_sql = """SELECT fiscal_year, role_family, worksite_state, count(*), count(DISTINCT employer_key) FROM {}
        WHERE employer_key IS NOT NULL AND worksite_state IS NOT NULL
        GROUP BY CUBE (fiscal_year, role_family, worksite_state)"""
    exact_counts = {
        row[:3]: row[3:]
        for row in _query_exact_results(data_dir, "sponsored_cases", cube_sql)
    }
    rows = estimates.approx_employer_counts(spark, data_dir).collect()
    assert {row[:3]: row.applications for row in rows} == {
        key: counts[0] for key, counts in exact_counts.items()
    }
    assert all(
        row.employers_estimate
        == pytest.approx(exact_counts[row[:3]][1], rel=0.05, abs=2)
        for row in rows
    )


def test_approx_leading_sponsors_match_exact_heavy_hitters(spark, data_dir):
    pairs = _query_exact_results(
        data_dir,
        "sponsored_cases",
        "SELECT role_family, employer_key FROM {} WHERE employer_key NOT NULL",
    )
    role_counts = Counter(family for family, _ in pairs)
    expected = [
        (*pair, role_counts[pair[0]], n)
        for pair, n in Counter(pairs).items()
        if n * 100 >= role_counts[pair[0]]
    ]
    assert sorted(
        estimates.approx_leading_sponsors(spark, data_dir).collect()
    ) == sorted(expected)


def test_sketches_are_exact_on_small_edge_case_input(spark):
    rows = [
        *[make_filing("copied", wage_rate_of_pay_from="50000")] * 3,
        make_filing(
            "says all",
            pw_wage_level="ALL",
            worksite_state="all",
            employer_name="VEX LABS LLC",
        ),
        make_filing(
            "nowhere", pw_wage_level=None, worksite_state=None, employer_name="---"
        ),
        make_filing("typo", wage_rate_of_pay_from="1e9", employer_name="Orr"),
        make_filing("undated", decision_date=None),
    ]
    warehouse = Warehouse(create_df(spark, rows))
    distribution_df = approx_wage_distribution(warehouse)
    assert collect_as_dict(
        distribution_df,
        "(wage_level, worksite_state)",
        "(applications, p10_wage, median_wage)",
    ) == {
        **dict.fromkeys([("II", "TX"), ("II", "ALL")], (1, 50_000, 50_000)),
        **dict.fromkeys(
            [("Unknown", "UNKNOWN"), ("Unknown", "ALL")], (2, 100_000, 100_000)
        ),
        ("ALL", "ALL"): (3, 50_000, 100_000),
    }
    state_counts_df = approx_employer_counts(warehouse).where(
        "fiscal_year IS NULL AND role_family IS NULL"
    )
    assert collect_as_dict(state_counts_df, "worksite_state", "employers_estimate") == {
        "TX": 2,
        "ALL": 1,
        None: 2,
    }
    top_sponsors_df = approx_leading_sponsors(warehouse)
    assert collect_as_dict(
        top_sponsors_df, "employer_key", "applications_estimate"
    ) == {"VEX LABS": 2, "ORR": 1}


def test_sketch_error_bounds_hold_when_cardinality_exceeds_capacity(spark):
    warehouse = Warehouse()
    cases_df = spark.range(300_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'EDGE' WHEN id % 200 = 1 THEN 'SMALL' WHEN id % 4 = 2 THEN 'HOT' "
        "ELSE string(id) END AS employer_key",
        "true AS is_certified",
        "true AS is_h1b",
        "2025 AS fiscal_year",
        "'other' AS role_family",
        "'TX' AS worksite_state",
    )
    warehouse.use("fact_applications", cases_df)
    top_sponsors = collect_as_dict(
        approx_leading_sponsors(warehouse), "employer_key", "applications_estimate"
    )
    assert top_sponsors == pytest.approx({"HOT": 75_000, "EDGE": 3_000}, abs=600)
    assert column(
        approx_employer_counts(warehouse), "employers_estimate"
    ) == pytest.approx([220_503] * 8, rel=0.05)


def test_denial_rate_model_outperforms_pooled_baseline(spark, data_dir):
    predictions_pdf = estimates.learned_denial_rates(spark, data_dir).toPandas()
    ((latest_year, *_),) = _query_exact_results(data_dir, "default_year")
    prior_totals_sql = f"SELECT sum(total_denied), sum(total_approved) FROM {{}} WHERE fiscal_year < {latest_year}"
    ((denied, approved),) = _query_exact_results(
        data_dir, "employer_outcomes", prior_totals_sql
    )

    def log_loss(rate):
        return -(
            predictions_pdf.denied * np.log(rate)
            + (predictions_pdf.decisions - predictions_pdf.denied) * np.log(1 - rate)
        ).sum()

    assert predictions_pdf.employer_key.is_unique
    assert predictions_pdf.predicted_rate.between(0, 1, inclusive="neither").all()
    assert log_loss(predictions_pdf.predicted_rate) < 0.9 * log_loss(
        float(denied / (denied + approved))
    )


def test_wage_model_outperforms_median_baseline(spark, data_dir):
    predictions_pdf = estimates.learned_wage_estimate(spark, data_dir).toPandas()
    valid_pdf = predictions_pdf[predictions_pdf.is_wage_valid]
    assert predictions_pdf.case_number.is_unique
    assert predictions_pdf.predicted_wage.between(15_000, 1_000_000).all()
    mae = (valid_pdf.predicted_wage - valid_pdf.annual_wage).abs().mean()
    assert (
        mae
        < 0.45 * (valid_pdf.annual_wage.median() - valid_pdf.annual_wage).abs().mean()
    )


def test_role_model_matches_rules_on_holdout_titles(spark, data_dir):
    predictions_pdf = estimates.learned_title_roles(spark, data_dir).toPandas()
    holdout_pdf = predictions_pdf[predictions_pdf.split == "test"]
    is_correct = holdout_pdf.predicted_family == holdout_pdf.rule_family
    assert len(holdout_pdf) > 100
    assert is_correct.mean() > 0.95
    assert predictions_pdf.confidence.between(0, 1).all()
    assert (
        holdout_pdf.confidence[is_correct].mean()
        > predictions_pdf.confidence[predictions_pdf.split == "unlabeled"].mean()
    )


def test_predictions_are_null_without_prior_year_data(spark):
    warehouse = Warehouse(
        create_df(spark, [make_filing("a")]),
        create_df(spark, [make_petition()], schemas.PETITIONS),
    )
    assert learned_denial_rates(warehouse).collect() == [("VEX LABS", 10, 0, None)]
    assert learned_wage_estimate(warehouse).collect() == [("a", 100_000, True, None)]
    assert learned_title_roles(warehouse, RULES).collect() == [
        ("data analyst", "test", "data_analyst", None, None)
    ]


def test_models_train_on_single_example_without_holdout_leakage(spark):
    null_fields = dict.fromkeys(
        [
            "job_title",
            "employer_name",
            "soc_code",
            "worksite_state",
            "wage_rate_of_pay_from",
        ]
    )
    filings = [
        make_filing("old", decision_date=EARLIER_DATE),
        make_filing("new", job_title="SWE", wage_rate_of_pay_from="900000"),
        make_filing("bare", **null_fields),
    ]
    history = [make_petition(fiscal_year="2024")]
    rates = [
        column(
            learned_denial_rates(
                Warehouse(
                    create_df(spark, filings), create_df(spark, rows, schemas.PETITIONS)
                )
            ),
            3,
        )
        for rows in (
            [*history, make_petition()],
            [
                *history,
                make_petition("Amended Denial"),
                make_petition(fiscal_year="2026"),
            ],
        )
    ]
    assert rates[0] == rates[1]
    assert 0 < rates[0][0] < 1
    warehouse = Warehouse(create_df(spark, filings))
    assert column(learned_wage_estimate(warehouse), "predicted_wage") == pytest.approx(
        [100_000] * 2
    )
    assert (
        column(learned_title_roles(warehouse, RULES), "predicted_family")
        == ["data_analyst"] * 2
    )


def test_unclassified_titles_cluster_by_job_and_soc_code(spark):
    test_cases = [
        ("QA Analyst", "15-1253.00", "qa analyst"),
        ("Sr. QA Analyst II – Billing [R123]", "15-1253.00", "qa analyst"),
        ("Manager, QA Analyst (Maps)", "15-1252.00", "qa analyst"),
        ("SDET", "15-1253.00", "qa analyst"),
        ("Senior Product Manager", "15-1299.00", "product manager"),
        ("Technology Specialist", "15-1299.00", "technology specialist"),
        ("Senior", None, "senior"),
        ("Engineer, Quality Assurance", "17-2112.00", "engineer quality"),
        ("Engineer, Bridges", "17-2051.00", "engineer bridges"),
        ("C++ Tutor\n(Night_Shift)", None, "c++ tutor"),
        ("(Sr.) ?", None, "(sr.) ?"),
    ]
    rows = [
        make_filing(title, job_title=title, soc_code=code)
        for title, code, _ in test_cases
    ] + [make_filing("has a rule")]
    clusters_df = cluster_unclassified_titles(Warehouse(create_df(spark, rows)), RULES)
    assert collect_as_dict(clusters_df, "title", "candidate_family") == {
        title.lower(): family for title, _, family in test_cases
    }
    assert clusters_df.where("title = 'sdet'").first()[-2:] == (4, r"\bsdet\b")

    suggested_rules = [
        RoleRule(3, row.job, row.suggested_pattern, False)
        for row in clusters_df.collect()
    ]
    assert cluster_unclassified_titles(
        Warehouse(create_df(spark, rows)), RULES + suggested_rules
    ).isEmpty()


def test_clustering_covers_all_unclassified_titles_with_few_clusters(spark, data_dir):
    clusters_pdf = estimates.cluster_unclassified_titles(spark, data_dir).toPandas()
    fact_titles = {
        title
        for (title,) in _query_exact_results(
            data_dir, "fact_applications", "SELECT lower(job_title) FROM {}"
        )
    }
    unmatched_titles = {
        title
        for title, family, *_ in _query_exact_results(data_dir, "classify_titles")
        if family is None
    }
    assert sorted(clusters_pdf.title) == sorted(unmatched_titles & fact_titles)
    assert clusters_pdf.candidate_family.nunique() < len(clusters_pdf) / 10
    assert all(
        re.search(pattern, title, re.ASCII)
        for title, pattern in zip(clusters_pdf.title, clusters_pdf.suggested_pattern)
    )


def test_clustering_recovers_holdout_role_family(warehouse):
    holdout_family = "software_engineer"
    rules = warehouse.rules
    (pattern,) = (
        rule.title_pattern for rule in rules if rule.role_family == holdout_family
    )
    clusters_pdf = cluster_unclassified_titles(
        warehouse, [rule for rule in rules if rule.role_family != holdout_family]
    ).toPandas()
    holdout_pdf = clusters_pdf[
        [bool(re.search(pattern, title, re.ASCII)) for title in clusters_pdf.title]
    ]
    holdout_counts = holdout_pdf.groupby("candidate_family").cases.sum()
    assert (
        holdout_counts.max()
        >= 0.9
        * clusters_pdf[
            clusters_pdf.candidate_family == holdout_counts.idxmax()
        ].cases.sum()
    )
    assert holdout_counts.max() >= 0.75 * holdout_pdf.cases.sum()


def test_wage_trend_is_robust_to_outlier_year(spark):
    wages_by_year = {2022: "100000", 2023: "110000", 2024: "121000", 2025: None}
    filings = [
        make_filing(
            f"{year}-{index}", decision_date=f"{year}-01-15", wage_rate_of_pay_from=wage
        )
        for year, wage in wages_by_year.items()
        for index in range(200)
    ]
    predictions_df = learned_wage_estimate(
        Warehouse(
            create_df(
                spark, [*filings, make_filing("stray", decision_date="1024-01-15")]
            )
        )
    )
    assert column(predictions_df, "predicted_wage") == pytest.approx(
        [133_100] * 200, rel=0.005
    )
