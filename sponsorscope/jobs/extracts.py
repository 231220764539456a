"""CSV exports: the four BI extracts and the sponsor profiles."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.operators.union import union_all
from sponsorscope.reports import extracts
from sponsorscope.reports.profiles import MIN_FILINGS, sponsor_profiles
from sponsorscope.session import run_concurrently
from sponsorscope.sources.sinks import write_csv
from sponsorscope.warehouse import Warehouse


def export_bi(warehouse: Warehouse, labels: DataFrame, location: str) -> DataFrame:
    """Overwrite the four extracts and return the written row count and control total per extract and role."""
    rank_order = ["fiscal_year", "role", "rank_in_role"]
    extract_specs = {
        "sponsors": (extracts.sponsors, rank_order, "certified_applications"),
        "wages": (
            extracts.wages,
            ["fiscal_year", "role", "wage_level"],
            "applications",
        ),
        "states": (extracts.states, rank_order, "certified_applications"),
        "growth": (
            extracts.growth,
            ["fiscal_year", F.desc_nulls_last("pct_change"), "role"],
            "this_year",
        ),
    }

    def write_extract(name: str) -> DataFrame:
        build_report, order, measure_col = extract_specs[name]
        stored_df = write_csv(
            build_report(warehouse, labels), f"{location}/{name}", order
        )
        return stored_df.selectExpr(
            f"'{name}' AS extract_name", "role", f"{measure_col} AS figure"
        )

    measures_df = union_all(
        run_concurrently(
            warehouse.spark, *(partial(write_extract, name) for name in extract_specs)
        )
    )
    return measures_df.groupBy("extract_name", "role").agg(
        F.expr("count(*) AS row_count"), F.expr("sum(figure) AS control_total")
    )


def export_sponsor_profiles(
    warehouse: Warehouse,
    labels: DataFrame,
    location: str,
    min_filings: int = MIN_FILINGS,
) -> DataFrame:
    """Overwrite the sponsor profiles, sorted by filing count descending, and return the written rows."""
    profiles_df = sponsor_profiles(warehouse, labels, min_filings)
    return write_csv(
        profiles_df,
        f"{location}/sponsor_profiles",
        [F.desc("filings_all"), "employer_key"],
    )
