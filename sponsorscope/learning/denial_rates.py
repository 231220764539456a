"""Smoothed denial rates for all sponsors, including those with few decisions.

Raw rates from small samples, such as one denial in two petitions, are unreliable. Each employer's rate is
therefore shrunk toward its industry's (a beta-binomial model), with the prior strength estimated from the data.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sponsorscope.plans.employers import employer_sectors
from sponsorscope.storage.scratch import materialize
from sponsorscope.warehouse import Warehouse

# Minimum and maximum prior strength, as a pseudo-count of decisions.
_PRIOR_STRENGTH_BOUNDS = (5.0, 1_000.0)
# Industry rates are shrunk toward the overall rate, which is weighted as this many employers.
_PRIOR_EMPLOYERS = 10


def learned_denial_rates(warehouse: Warehouse) -> DataFrame:
    """Return each employer's latest-year decision counts and the denial rate predicted from earlier years."""
    latest_year = F.lit(warehouse.years.latest_year).cast("bigint")
    decisions_df = (
        warehouse.employer_outcomes.withColumn(
            "age", latest_year - F.col("fiscal_year")
        )
        .selectExpr(
            "employer_key",
            "age",
            "coalesce(total_approved, 0) + coalesce(total_denied, 0) AS decisions",
            "coalesce(total_denied, 0) AS denied",
        )
        .filter("age >= 0 AND decisions > 0")
    )
    employers_df = materialize(
        decisions_df.groupBy("employer_key")
        .agg(
            F.expr("sum(decisions) FILTER (WHERE age = 0) AS decisions"),
            F.expr("sum(denied) FILTER (WHERE age = 0) AS denied"),
            F.expr("double(sum(if(age > 0, decisions, 0))) AS past_decisions"),
            F.expr(
                "double(sum(if(age > 0, least(greatest(denied, 0), decisions), 0))) AS past_denied"
            ),
        )
        .join(employer_sectors(warehouse.fact_applications), "employer_key", "left")
    )
    current_df = employers_df.filter("decisions IS NOT NULL")
    history_df = employers_df.filter("past_decisions > 0")
    moments = history_df.selectExpr(
        "count(*) AS employers",
        "sum(past_decisions) AS decisions",
        "sum(past_denied) AS denied",
        "sum(past_decisions * past_decisions) AS squared_decisions",
        "sum(past_denied * past_denied / past_decisions) AS squared_rates",
    ).first()
    if not moments.employers:
        return current_df.selectExpr(
            "employer_key", "decisions", "denied", "double(NULL) AS predicted_rate"
        )

    overall_rate = (moments.denied + 0.5) / (moments.decisions + 1)
    prior_strength = _estimate_prior_strength(moments, overall_rate)
    sector_rates_df = history_df.groupBy("naics_sector").agg(
        F.expr(
            f"(sum(past_denied / (past_decisions + {prior_strength}D)) + {_PRIOR_EMPLOYERS * overall_rate}D)"
            f" / (sum(past_decisions / (past_decisions + {prior_strength}D)) + {_PRIOR_EMPLOYERS}) AS sector_rate"
        )
    )
    return current_df.join(sector_rates_df, "naics_sector", "left").selectExpr(
        "employer_key",
        "decisions",
        "denied",
        f"(past_denied + {prior_strength}D * coalesce(sector_rate, {overall_rate}D))"
        f" / (past_decisions + {prior_strength}D) AS predicted_rate",
    )


def _estimate_prior_strength(moments: Row, overall_rate: float) -> float:
    """Estimate the prior strength by the method of moments. Greater overdispersion gives a weaker prior."""
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    chi_squared = (moments.squared_rates - moments.denied**2 / moments.decisions) / (
        overall_rate * (1 - overall_rate)
    )
    overdispersion = chi_squared - (moments.employers - 1)
    scale = (
        moments.decisions
        - moments.squared_decisions / moments.decisions
        - (moments.employers - 1)
    )
    return (
        min(max(scale / overdispersion - 1, min_strength), max_strength)
        if overdispersion > 0
        else max_strength
    )
