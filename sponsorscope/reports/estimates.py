"""Single-pass approximate aggregations using fixed-size sketches, for when exact results are too slow to compute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.plans.cases import IS_SPONSORED
from sponsorscope.plans.wages import WAGE_GRAIN, PERCENTILES, expand_wage_rollups
from sponsorscope.warehouse import Warehouse

# These settings give a 0.1% percentile rank error, a 0.8% standard error in distinct counts, and a
# per-sponsor count error of at most 0.09% of the role's applications.
_PERCENTILE_ACCURACY = 1_000
_DISTINCT_SKETCH_BITS = 14
_MAX_TRACKED_SPONSORS = 3_000


def approx_wage_distribution(warehouse: Warehouse) -> DataFrame:
    """Estimate the five wage percentiles for every group and subtotal. The counts are exact."""
    percentiles_df = (
        expand_wage_rollups(warehouse.fact_applications)
        .groupBy(*WAGE_GRAIN)
        .agg(
            F.expr("count(*) AS applications"),
            F.percentile_approx(
                "annual_wage", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
            ).alias("wages"),
        )
    )
    return percentiles_df.selectExpr(
        *WAGE_GRAIN,
        "applications",
        *(f"wages[{i}] AS {name}" for i, name in enumerate(PERCENTILES)),
    )


def approx_employer_counts(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct sponsors for every combination of year, role and state.

    Each case is added to one HyperLogLog sketch. The cube's eight grouping sets merge those sketches
    instead of reprocessing the cases.
    """
    group_keys = ["fiscal_year", "role_family", "worksite_state"]
    sketches_df = (
        warehouse.fact_applications.filter(
            f"{IS_SPONSORED} AND employer_key IS NOT NULL AND worksite_state IS NOT NULL"
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS applications"),
            F.hll_sketch_agg("employer_key", _DISTINCT_SKETCH_BITS).alias("sponsors"),
        )
    )
    return sketches_df.cube(*group_keys).agg(
        F.expr("sum(applications) AS applications"),
        F.expr("hll_sketch_estimate(hll_union_agg(sponsors)) AS employers_estimate"),
    )


def approx_leading_sponsors(
    warehouse: Warehouse, min_percent: float = 1.0
) -> DataFrame:
    """Find the sponsors that file at least ``min_percent`` of a role's applications.

    The frequent-items sketch never underestimates a count, so there are no false negatives.
    """
    sketches_df = (
        warehouse.fact_applications.filter(
            f"{IS_SPONSORED} AND employer_key IS NOT NULL"
        )
        .groupBy("role_family")
        .agg(
            F.expr("count(*) AS role_applications"),
            F.expr(
                f"approx_top_k(employer_key, {_MAX_TRACKED_SPONSORS}, {_MAX_TRACKED_SPONSORS}) AS leaders"
            ),
        )
    )
    return (
        sketches_df.selectExpr(
            "*", "inline(leaders) AS (employer_key, applications_estimate)"
        )
        .filter(f"applications_estimate * 100 >= role_applications * {min_percent}")
        .selectExpr(
            "role_family", "employer_key", "role_applications", "applications_estimate"
        )
    )
