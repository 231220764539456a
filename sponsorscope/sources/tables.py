"""Parquet input tables with explicit schemas. Columns are resolved by name, and missing ones are null."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sponsorscope import schemas
from sponsorscope.storage import files

# By default the file source ignores files over a week older than the newest one, which can skip copied files.
UNLIMITED_FILE_AGE = "36500d"

SCHEMAS = {
    "lca_filings": schemas.FILINGS,
    "petition_counts": schemas.PETITIONS,
    "raw_files": schemas.RAW_FILES,
    "ingest_manifests": schemas.MANIFESTS,
    "build_sources": schemas.BUILD_SOURCES,
    "release_pages": schemas.RELEASE_PAGES,
    "seen_releases": schemas.SEEN_RELEASES,
    "role_rules": schemas.ROLE_RULES,
    "role_labels": schemas.ROLE_LABELS,
    "dashboard_views": schemas.DASHBOARD_VIEWS,
}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder with all columns, including partition columns, in schema order."""
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.selectExpr(*schema.names)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema).option("maxFileAge", UNLIMITED_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.is_folder(spark, path) or not files.exists(spark, path):
        return reader.parquet(path)
    # The file source accepts a single file only as a glob pattern, so wrap its name in braces.
    parent, name = files.escape_glob(files.qualify_path(spark, path)).rsplit("/", 1)
    pattern = "{" + name.replace(",", "\\,") + "}"
    return reader.parquet(f"{parent}/{pattern}")


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


@dataclass(frozen=True)
class TableFolder:
    """A folder that holds input tables as ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.path}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table."""
        return read_table(self.spark, self.location(name), SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream."""
        return stream_table(self.spark, self.location(name), SCHEMAS[name])
