"""Bronze filings stored as Parquet and partitioned by release, since publishers may reissue whole releases."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.errors import InvalidInputError
from sponsorscope.schemas import FILINGS, RELEASE_COLUMNS
from sponsorscope.sources.sinks import create_partitioned_writer
from sponsorscope.sources.tables import read_table
from sponsorscope.storage import files


class Release(NamedTuple):
    """A quarterly data release. Instances compare in publication order."""

    fiscal_year: int
    quarter: int

    @property
    def condition(self) -> str:
        """The SQL predicate matching rows from this release."""
        return f"(source_fiscal_year = {self.fiscal_year:d} AND source_quarter = {self.quarter:d})"

    @property
    def superseding_condition(self) -> str:
        """The SQL predicate matching rows from later releases."""
        return f"(struct(source_fiscal_year, source_quarter) > struct({self.fiscal_year:d}, {self.quarter:d}))"


def write_releases(filings: DataFrame, folder: str) -> None:
    """Overwrite the partition of each release in ``filings``, keeping the input schema. Others are unchanged."""
    writer = (
        create_partitioned_writer(filings, RELEASE_COLUMNS)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.parquet(folder, compression="zstd")


def add_releases(filings: DataFrame, folder: str) -> None:
    """Add complete releases idempotently. Raise an error if a release is already stored with different rows."""
    spark = filings.sparkSession
    if files.exists(spark, folder):
        existing_rows = read_releases(spark, folder).join(
            filings.select(*RELEASE_COLUMNS).distinct(),
            list(RELEASE_COLUMNS),
            "left_semi",
        )
        incoming_rows = filings.join(
            existing_rows.select(*RELEASE_COLUMNS).distinct(),
            list(RELEASE_COLUMNS),
            "left_semi",
        ).select(existing_rows.columns)
        if not (
            existing_rows.exceptAll(incoming_rows).isEmpty()
            and incoming_rows.exceptAll(existing_rows).isEmpty()
        ):
            raise InvalidInputError(
                f"{folder} holds other rows for one of these releases; replace it instead"
            )
    write_releases(filings, folder)


def overwrite_release(filings: DataFrame, folder: str, release: Release) -> None:
    """Overwrite one release's partition, even if ``filings`` is empty."""
    partition = "/".join(
        f"{column}={value:d}"
        for column, value in zip(RELEASE_COLUMNS, release, strict=True)
    )
    filings.drop(*RELEASE_COLUMNS).write.parquet(
        f"{folder}/{partition}", mode="overwrite", compression="zstd"
    )


def read_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Read all releases as one table. Columns are matched by name, and are null where a release lacks them."""
    return read_table(spark, folder, FILINGS)
