"""Wage prediction for filings, including those whose reported wage is missing or mistyped.

Log wage is modeled as a ridge regression on job, location and year, plus an employer premium. The regression
uses a fixed number of hashed features. Employer cardinality is too high for that, so premiums are kept in a
lookup table. Each year has its own fixed effect, extrapolated using medians so that a few filings with a
date mistyped by a century cannot flatten the trend.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.plans.cases import IS_SPONSORED
from sponsorscope.storage.scratch import materialize
from sponsorscope.warehouse import Warehouse

FEATURE_COLUMNS = (
    "role_family",
    "seniority",
    "wage_level",
    "soc_code",
    "worksite_state",
    "naics_sector",
)

_NUM_FEATURES = 1 << 14
_MAX_ITERATIONS = 20
# Regularization strength as a pseudo-count of filings that shrinks every effect toward zero.
_PRIOR_FILINGS = 2


def learned_wage_estimate(warehouse: Warehouse) -> DataFrame:
    """Predict wages for the latest year's full-time certified filings from the valid wages of earlier years."""
    filings_df = warehouse.fact_applications.filter(
        f"{IS_SPONSORED} AND is_full_time"
    ).withColumn("age", F.lit(warehouse.years.latest_year) - F.col("fiscal_year"))
    current_df = filings_df.filter("age = 0")
    history_df = filings_df.filter("age > 0 AND is_wage_valid AND annual_wage > 0")
    passthrough_cols = ("case_number", "annual_wage", "is_wage_valid")
    training_row_count = history_df.count()
    if not training_row_count:
        return current_df.selectExpr(
            *passthrough_cols, "double(NULL) AS predicted_wage"
        )

    # Aggregate filings with identical features into one weighted example to get the same fit from far fewer rows.
    train_df = history_df.groupBy(*FEATURE_COLUMNS, "age").agg(
        F.expr("avg(ln(annual_wage)) AS label"), F.expr("count(*) AS filings")
    )
    regression = LinearRegression(
        weightCol="filings",
        regParam=_PRIOR_FILINGS / training_row_count,
        standardization=False,
        solver="l-bfgs",
        maxIter=_MAX_ITERATIONS,
    )
    hasher = FeatureHasher(
        inputCols=[*FEATURE_COLUMNS, "age"],
        categoricalCols=["age"],
        outputCol="features",
        numFeatures=_NUM_FEATURES,
    )
    train_df = materialize(train_df)
    model = Pipeline(stages=[hasher, regression]).fit(train_df)

    def predict_without_year_effect(df: DataFrame) -> DataFrame:
        return model.transform(
            df.withColumns({"years_ago": F.col("age"), "age": F.lit(None).cast("int")})
        )

    year_effect = _extrapolate_log_wage(predict_without_year_effect(train_df))

    premiums_df = materialize(
        model.transform(history_df.filter("employer_key IS NOT NULL"))
        .groupBy("employer_key")
        .agg(
            F.expr(
                f"sum(ln(annual_wage) - prediction) / (count(*) + {_PRIOR_FILINGS}) AS premium"
            )
        )
    )
    wage_expr = f"exp(prediction + {year_effect!r}D + coalesce(premium, 0))"
    clamped_wage_expr = (
        f"least(greatest({wage_expr}, {warehouse.limits.low}), {warehouse.limits.high})"
    )
    scored_df = predict_without_year_effect(current_df).join(
        premiums_df, "employer_key", "left"
    )
    return scored_df.selectExpr(
        *passthrough_cols, f"{clamped_wage_expr} AS predicted_wage"
    )


def _extrapolate_log_wage(predictions_df: DataFrame) -> float:
    """Extrapolate the log-wage year effects (one row per year) to the latest year using weighted median growth."""
    yearly_df = predictions_df.groupBy("years_ago").agg(
        F.expr("sum((label - prediction) * filings) / sum(filings) AS level"),
        F.expr("sum(filings) AS filings"),
    )
    year_pairs_df = yearly_df.selectExpr(
        "*", "lead(struct(*)) OVER (ORDER BY years_ago) AS older"
    )
    slope_expr = "(level - older.level) / (older.years_ago - years_ago)"
    (growth,) = year_pairs_df.selectExpr(
        f"coalesce(percentile({slope_expr}, 0.5, least(filings, older.filings)), 0)"
    ).first()
    return yearly_df.selectExpr(
        f"percentile(level + {growth!r}D * years_ago, 0.5, filings)"
    ).first()[0]
