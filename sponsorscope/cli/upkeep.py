"""Table maintenance commands. They list directories that are safe to remove but never delete them."""

from argparse import Namespace

from pyspark.sql import SparkSession

from sponsorscope.cli import options
from sponsorscope.sources.keyed_table import KeyedTable
from sponsorscope.sources.lake import Lake
from sponsorscope.sources.raw import SOURCES
from sponsorscope.warehouse import list_unused_builds


def current_rows(spark: SparkSession, chosen: Namespace) -> None:
    """Show the current rows of a table maintained by merges or streams, or export them as plain Parquet."""
    options.deliver(
        KeyedTable.open(spark, chosen.table).read(), chosen.output, "current_rows"
    )


def compact_table(spark: SparkSession, chosen: Namespace) -> None:
    """Compact a table's changes into a single snapshot and list its unused directories."""
    table = KeyedTable.open(spark, chosen.table)
    table.compact()
    print(*table.unused_folders(), sep="\n")


def compact_lake(spark: SparkSession, chosen: Namespace) -> None:
    """Compact the bronze tables and the ledger, and list the lake's unused directories."""
    lake = Lake(spark, chosen.lake)
    ledger = KeyedTable.open(spark, lake.ledger.path)
    for source in SOURCES:
        lake.compact(source)
    ledger.compact()
    print(
        *(load for source in SOURCES for load in lake.unused_loads(source)),
        *ledger.unused_folders(),
        sep="\n"
    )


def old_builds(spark: SparkSession, chosen: Namespace) -> None:
    """List warehouse directories that the current build does not use."""
    print(*list_unused_builds(spark, chosen.warehouse), sep="\n")


COMMANDS = {
    current_rows: "--table [--output]",
    compact_table: "--table",
    compact_lake: "--lake",
    old_builds: "--warehouse",
}
