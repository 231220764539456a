"""Job market and wage reports by role, state and employer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions.wages import is_plausible
from sponsorscope.operators.modes import max_by_weight
from sponsorscope.operators.percentiles import aggregate_with_percentiles
from sponsorscope.plans.cases import IS_ENTRY_LEVEL, HAS_USABLE_WAGE, IS_SPONSORED
from sponsorscope.plans.wages import expand_wage_rollups
from sponsorscope.reports.growth import role_growth
from sponsorscope.warehouse import Warehouse

# Annual wages within half a cent of each other are treated as equal.
_WAGE_TOLERANCE = 0.005


def role_market_overview(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """Return each role's volume, wages and top sponsor for the default year, with growth for that year and the next."""
    default_year = F.lit(warehouse.years.default_year).cast("int")
    is_default_year = F.col("fiscal_year") == default_year
    is_next_year = F.col("fiscal_year") == default_year + 1
    cases_df = warehouse.fact_applications.filter(is_default_year)
    national_wages_df = expand_wage_rollups(cases_df).filter(
        "worksite_state = 'ALL' AND wage_level IN ('ALL', 'I')"
    )
    medians_df = aggregate_with_percentiles(
        national_wages_df,
        ["role_family", "wage_level"],
        ["count(*) AS wages"],
        "annual_wage",
        {"median_wage": 0.5},
    )
    median_template = "max(median_wage) FILTER (WHERE wage_level = '{}') AS {}"
    metric_dfs = [
        cases_df.groupBy("role_family").agg(
            F.expr(f"count_if({IS_SPONSORED}) AS applications")
        ),
        medians_df.groupBy("role_family").agg(
            F.expr(median_template.format("ALL", "median_wage")),
            F.expr(median_template.format("I", "level_one_wage")),
        ),
        role_growth(warehouse, labels)
        .groupBy("role_family")
        .agg(
            F.max(F.when(is_default_year, F.col("pct_change"))).alias("pct_change"),
            F.max(F.when(is_next_year, F.col("pct_change"))).alias("next_pct_change"),
        ),
        warehouse.sponsor_counts.filter(is_default_year)
        .groupBy("role_family")
        .agg(
            max_by_weight("display_name", "certified_applications").alias(
                "top_employer"
            ),
            F.expr("max(certified_applications) AS top_applications"),
        ),
    ]
    overview_df = labels.select("role_family", default_year.alias("fiscal_year"))
    for metric_df in metric_dfs:
        overview_df = overview_df.join(metric_df, "role_family", "left")
    return overview_df.selectExpr(
        "role_family",
        "fiscal_year",
        "coalesce(applications, 0) AS applications",
        "median_wage",
        "level_one_wage",
        "pct_change",
        "next_pct_change",
        "top_employer",
        "try_divide(top_applications, applications) AS top_share",
    )


def entry_pay_by_state(warehouse: Warehouse) -> DataFrame:
    """Compare each role's median entry-level wage per state with its national entry-level median."""
    entry_level_df = warehouse.fact_applications.filter(
        f"{IS_SPONSORED} AND {HAS_USABLE_WAGE} AND {IS_ENTRY_LEVEL}"
    )
    metrics_df = aggregate_with_percentiles(
        entry_level_df.selectExpr(
            "*", "stack(2, false, worksite_state, true, NULL) AS (is_national, state)"
        ),
        keys=["fiscal_year", "role_family", "is_national", "state"],
        aggregates=[
            "count(*) AS applications",
            "count(DISTINCT if(is_national, NULL, employer_key)) AS employers",
        ],
        value="annual_wage",
        percentiles={"median_wage": 0.5},
    )
    national_median_expr = "max(if(is_national, median_wage, NULL)) OVER (PARTITION BY fiscal_year, role_family)"
    return (
        metrics_df.selectExpr("*", f"{national_median_expr} AS national_median")
        .filter("state IS NOT NULL")
        .selectExpr(
            "fiscal_year",
            "role_family",
            "state AS worksite_state",
            "applications",
            "employers",
            "median_wage",
            "national_median",
            "try_divide(median_wage, national_median) AS pay_index",
        )
    )


def wage_premium(warehouse: Warehouse) -> DataFrame:
    """Return the median offered-to-prevailing wage ratio and at/below-prevailing counts per employer and year."""
    valid_wages_df = warehouse.fact_applications.filter(
        f"{IS_SPONSORED} AND {HAS_USABLE_WAGE} AND employer_key IS NOT NULL"
    ).filter(is_plausible("annual_prevailing_wage", warehouse.limits))
    shortfall_expr = "annual_prevailing_wage - annual_wage"
    return aggregate_with_percentiles(
        valid_wages_df,
        keys=["employer_key", "fiscal_year"],
        aggregates=[
            "count(*) AS applications",
            f"count_if(abs({shortfall_expr}) <= {_WAGE_TOLERANCE}) AS at_prevailing",
            f"count_if({shortfall_expr} > {_WAGE_TOLERANCE}) AS below_prevailing",
        ],
        value="try_divide(annual_wage, annual_prevailing_wage)",
        percentiles={"median_premium": 0.5},
    ).selectExpr(
        "employer_key",
        "fiscal_year",
        "applications",
        "median_premium",
        "at_prevailing",
        "below_prevailing",
    )
