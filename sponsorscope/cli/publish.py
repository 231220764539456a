"""Commands that export a built warehouse."""

from argparse import Namespace

from pyspark.sql import SparkSession

from sponsorscope.cli import options
from sponsorscope.jobs import extracts, feeds, gold
from sponsorscope.sources.lake import Lake
from sponsorscope.sources.rules import read_labels
from sponsorscope.warehouse import open_warehouse


def export_gold(spark: SparkSession, chosen: Namespace) -> None:
    """Write the six gold tables."""
    options.deliver(
        gold.export_gold(open_warehouse(spark, chosen.warehouse), chosen.gold)
    )


def export_dashboard(spark: SparkSession, chosen: Namespace) -> None:
    """Write the five JSON feeds for the dashboard."""
    warehouse = open_warehouse(spark, chosen.warehouse)
    labels = read_labels(spark, chosen.labels)
    manifests = Lake(spark, chosen.lake).sources() if chosen.lake else None
    options.deliver(
        feeds.export_dashboard(
            warehouse, labels, chosen.output, manifests, chosen.role_order
        )
    )


def export_bi(spark: SparkSession, chosen: Namespace) -> None:
    """Write the four CSV extracts for BI tools."""
    warehouse = open_warehouse(spark, chosen.warehouse)
    labels = read_labels(spark, chosen.labels)
    role_counts_df = extracts.export_bi(warehouse, labels, chosen.output)
    options.deliver(
        role_counts_df.groupBy("extract_name")
        .sum("row_count")
        .toDF("extract_name", "row_count")
    )


def export_profiles(spark: SparkSession, chosen: Namespace) -> None:
    """Write the sponsor profiles as CSV."""
    warehouse = open_warehouse(spark, chosen.warehouse)
    labels = read_labels(spark, chosen.labels)
    profiles_df = extracts.export_sponsor_profiles(
        warehouse, labels, chosen.output, chosen.min_filings
    )
    print(f"wrote {profiles_df.count()} sponsor profiles")


COMMANDS = {
    export_gold: "--warehouse --gold",
    export_dashboard: "--warehouse --output [--labels] [--role-order] [--lake]",
    export_bi: "--warehouse --output [--labels]",
    export_profiles: "--warehouse --output [--labels] [--min-filings]",
}
