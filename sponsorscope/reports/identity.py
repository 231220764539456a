"""Employer entity resolution using shared tax IDs and fuzzy name matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions.employers import usable_tax_id
from sponsorscope.operators.components import connected_components
from sponsorscope.operators.similarity import join_within_two_edits
from sponsorscope.plans.cases import IS_SPONSORED
from sponsorscope.plans.employers import employer_tax_ids
from sponsorscope.storage.scratch import materialize
from sponsorscope.warehouse import Warehouse


def employer_groups(warehouse: Warehouse) -> DataFrame:
    """Group employer keys that are linked by shared tax IDs, directly or transitively.

    Each key is linked only to the smallest key with the same tax ID, so n keys produce n edges instead of n^2.
    """
    employer_tax_ids_df = materialize(
        employer_tax_ids(warehouse.lca_filings)
        .select("employer_key", usable_tax_id("employer_fein").alias("tax_id"))
        .distinct()
    )
    shared_tax_ids_df = materialize(
        employer_tax_ids_df.filter("tax_id IS NOT NULL")
        .groupBy("tax_id")
        .agg(F.expr("min(employer_key) AS anchor"), F.expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    components_df = connected_components(
        employer_tax_ids_df.join(shared_tax_ids_df, "tax_id"), "employer_key", "anchor"
    )

    certified_counts_df = (
        warehouse.fact_applications.filter(
            f"{IS_SPONSORED} AND employer_key IS NOT NULL"
        )
        .selectExpr("employer_key", "1 AS certified")
        .unionByName(employer_tax_ids_df.selectExpr("employer_key", "0 AS certified"))
        .groupBy("employer_key")
        .agg(F.expr("sum(certified) AS certified"))
    )
    members_df = materialize(
        certified_counts_df.join(
            components_df.withColumnRenamed("node", "employer_key"),
            "employer_key",
            "left",
        ).selectExpr(
            "employer_key",
            "coalesce(component, employer_key) AS group_key",
            "certified",
        )
    )
    group_totals_df = materialize(
        members_df.groupBy("group_key").agg(
            F.expr("count(*) AS group_size"),
            F.expr("sum(certified) AS group_certified"),
        )
    )
    return members_df.join(group_totals_df, "group_key").selectExpr(
        "employer_key", "group_key", "group_size", "group_certified"
    )


def near_name_matches(warehouse: Warehouse) -> DataFrame:
    """Suggest a filing employer for each unmatched petitioner: same tax ID suffix, name edit distance at most 2."""
    petitioner_keys = ["employer_key", "tax_id_last4"]
    unmatched_df = materialize(
        warehouse.employer_match.filter(
            "match_type = 'unmatched' AND tax_id_last4 IS NOT NULL"
        )
        .groupBy(*petitioner_keys)
        .agg(F.expr("coalesce(sum(total_approved), 0) AS approvals"))
    )
    candidates_df = warehouse.filed_tax_digits.join(
        unmatched_df.select("tax_id_last4").distinct(), "tax_id_last4"
    )
    suggestions_df = (
        join_within_two_edits(
            unmatched_df, candidates_df, "tax_id_last4", "employer_key"
        )
        .groupBy(*petitioner_keys)
        .agg(
            F.expr("count(*) AS candidates"),
            F.expr("min(struct(edits, candidate)) AS best"),
        )
    )
    return unmatched_df.join(suggestions_df, petitioner_keys, "left").selectExpr(
        *petitioner_keys,
        "approvals",
        "coalesce(candidates, 0) AS candidates",
        "best.candidate AS suggested_key",
        "best.edits AS edits",
    )
