"""Job title reports, including diagnostics for maintaining the classification rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions.titles import (
    OTHER_FAMILY,
    RoleRule,
    rule_branches,
    seniority,
)
from sponsorscope.operators.labeling import with_all_labels, with_first_label
from sponsorscope.operators.modes import max_by_weight
from sponsorscope.operators.ranking import top_k
from sponsorscope.plans.cases import IS_SPONSORED, classify_cases
from sponsorscope.storage.scratch import materialize
from sponsorscope.warehouse import Warehouse


def _count_cases_by_title(warehouse: Warehouse) -> DataFrame:
    cases_with_title = warehouse.latest_cases.filter("job_title_lower IS NOT NULL")
    return cases_with_title.groupBy("job_title_lower").agg(F.expr("count(*) AS cases"))


def classify_titles(warehouse: Warehouse) -> DataFrame:
    """Label each distinct title with its seniority and the family of its first matching rule, if any."""
    branches = rule_branches("job_title_lower", warehouse.rules)
    return with_first_label(
        _count_cases_by_title(warehouse), "rule_family", branches
    ).select(
        "job_title_lower",
        "rule_family",
        seniority("job_title_lower").alias("seniority"),
        "cases",
    )


def rule_overlaps(warehouse: Warehouse) -> DataFrame:
    """Count titles and cases per pair of assigned and matching families, to show where rule priority matters."""
    branches = rule_branches("job_title_lower", warehouse.rules)
    matches = with_all_labels(
        _count_cases_by_title(warehouse), "families", branches
    ).selectExpr(
        "*",
        "get(families, 0) AS winning_family",
        "explode(families) AS matching_family",
    )
    return matches.groupBy("winning_family", "matching_family").agg(
        F.expr("count(*) AS titles"),
        F.expr("sum(cases) AS cases"),
        max_by_weight("job_title_lower", "cases").alias("example_title"),
    )


def unclassified_titles(warehouse: Warehouse, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent sponsored titles that match no rule, per occupation code."""
    unclassified_cases = warehouse.fact_applications.filter(
        f"{IS_SPONSORED} AND role_family = '{OTHER_FAMILY}' AND job_title IS NOT NULL"
    )
    counts = unclassified_cases.groupBy(
        "soc_code", F.expr("lower(job_title) AS title")
    ).agg(
        F.expr("count(*) AS applications"),
        F.expr("count(DISTINCT employer_key) AS employers"),
    )
    top_titles = top_k(
        counts, ["soc_code"], [F.desc("applications"), "title"], k, "title_rank"
    )
    return top_titles.selectExpr(
        "soc_code", "title_rank", "title", "applications", "employers"
    )


def employer_title_mix(
    warehouse: Warehouse, labels: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` most frequent titles per employer and role group, for reported roles only."""
    group_keys = ["employer_key", "role_group"]
    counts = materialize(
        warehouse.fact_applications.filter(
            f"{IS_SPONSORED} AND employer_key IS NOT NULL"
        )
        .join(labels.filter("is_reported"), "role_family")
        .groupBy(*group_keys, F.expr("lower(job_title) AS title"))
        .agg(F.expr("count(*) AS applications"))
    )
    top_titles = top_k(
        counts.filter("title IS NOT NULL"),
        group_keys,
        [F.desc("applications"), "title"],
        k,
        "title_rank",
    )
    totals = counts.groupBy(*group_keys).agg(F.expr("sum(applications) AS total"))
    return top_titles.join(totals, group_keys).selectExpr(
        *group_keys,
        "title_rank",
        "title",
        "applications",
        "applications / total AS title_share",
    )


def family_moves(
    warehouse: Warehouse, rules: Sequence[RoleRule], edited_rules: Sequence[RoleRule]
) -> DataFrame:
    """Count cases by old and new role family under the edited rules, including unchanged cases.

    Both rule sets are applied to the distinct pairs of title and occupation code, not to every case.
    """
    title_counts = warehouse.fact_applications.groupBy(
        F.expr("lower(job_title) AS job_title_lower"), "soc_code"
    ).agg(
        F.expr("count(*) AS cases"),
        F.expr(f"count_if({IS_SPONSORED}) AS certified_h1b"),
    )
    baseline = classify_cases(title_counts, rules).selectExpr(
        *title_counts.columns, "role_family AS old_family"
    )
    return (
        classify_cases(baseline, edited_rules)
        .groupBy("old_family", F.expr("role_family AS new_family"))
        .agg(
            F.expr("sum(cases) AS cases"),
            F.expr("sum(certified_h1b) AS certified_h1b"),
            F.expr("count(DISTINCT job_title_lower) AS titles"),
        )
    )
