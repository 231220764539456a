"""Source file inventory for a build, and change detection against the current lake."""

from pyspark.sql import DataFrame

from sponsorscope.schemas import BUILD_SOURCES


def manifest_sources(manifests: DataFrame) -> DataFrame:
    """Return the source files recorded in the manifests, with checksums and row counts."""
    return manifests.select(*BUILD_SOURCES.names)


def filing_sources(filings: DataFrame) -> DataFrame:
    """Derive source files from bronze rows, as a fallback when no manifests exist. Checksums are null."""
    counts = filings.groupBy("source_file").count()
    return counts.selectExpr(
        "source_file", "string(NULL) AS sha256", "count AS row_count"
    )


def source_inventory(manifests: DataFrame, filings: DataFrame) -> DataFrame:
    """Union the manifest and filing sources, with a ``basis`` column identifying each row's origin."""
    manifest_files = manifest_sources(manifests).selectExpr("'manifest' AS basis", "*")
    return manifest_files.unionByName(
        filing_sources(filings).selectExpr("'filings' AS basis", "*")
    )


def detect_source_changes(
    lake_sources: DataFrame, build_sources: DataFrame
) -> DataFrame:
    """Return the files added, removed or changed since a build. An empty result means the build is up to date."""
    joined = lake_sources.selectExpr(
        "source_file", "sha256 AS lake_sha256", "true AS in_lake"
    ).join(
        build_sources.selectExpr(
            "source_file", "sha256 AS build_sha256", "true AS in_build"
        ),
        "source_file",
        "full",
    )
    return joined.filter("(lake_sha256 = build_sha256) IS NOT TRUE").selectExpr(
        "source_file",
        "CASE WHEN in_build IS NULL THEN 'added' WHEN in_lake IS NULL THEN 'removed' "
        "ELSE 'changed' END AS change",
        "lake_sha256",
        "build_sha256",
    )
