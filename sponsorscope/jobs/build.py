"""Full rebuild of the warehouse from bronze, with data quality checks on the stored tables."""

from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame

from sponsorscope.functions.wages import DEFAULT_WAGE_LIMITS, WageLimits
from sponsorscope.operators.checks import control_totals
from sponsorscope.plans import cases
from sponsorscope.reports import quality
from sponsorscope.session import run_concurrently
from sponsorscope.sources.sinks import write_parquet
from sponsorscope.storage.scratch import scratch_scope
from sponsorscope.warehouse import Warehouse, commit_build

# For each of the nine tables in a build, the expression summed as its control total to verify completeness.
CONTROL_TOTAL_EXPRS = {
    "latest_cases": "worker_positions",
    "classify_cases": "int(is_data_role)",
    "fact_applications": f"int({cases.IS_SPONSORED})",
    "employer_dimension": "name_variants",
    "employer_role_year": "certified_applications",
    "wage_distribution": "applications",
    "fiscal_coverage": "months_covered",
    "employer_match": "total_approved",
    "employer_outcomes": "total_approved",
}


@dataclass(frozen=True)
class CheckResult:
    """Data quality results: a report with one row per check, the violating rows, and the number of failed checks."""

    report: DataFrame
    violations: DataFrame
    failed: int


@dataclass(frozen=True)
class BuildResult:
    """A stored warehouse and its data quality results."""

    warehouse: Warehouse
    checks: CheckResult

    def summary(self) -> DataFrame:
        """Read the nine tables back and return the row count and control total of each."""
        return control_totals(
            {name: self.warehouse.table(name) for name in CONTROL_TOTAL_EXPRS},
            CONTROL_TOTAL_EXPRS,
        )


@dataclass(frozen=True)
class StagedBuild:
    """An in-progress build, staged in its own directory and invisible to readers until published."""

    warehouse: Warehouse
    location: str
    folder: str = field(default_factory=lambda: f"build-{uuid4().hex}")
    stored: dict[str, DataFrame] = field(default_factory=dict)

    def store(self, *names: str) -> None:
        """Write the named tables sequentially, so that downstream tables read the persisted output."""
        for name in names:
            self.store_as(name, self.warehouse.table(name))

    def store_as(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the named table and register the persisted copy with the warehouse."""
        partition_by = ["fiscal_year"] if name == "fact_applications" else []
        self.stored[name] = write_parquet(
            df, f"{self.location}/{self.folder}/{name}", partition_by
        )
        self.warehouse.use(name, self.stored[name])

    def publish(self) -> BuildResult:
        """Run the data quality checks, then atomically commit the staged tables as the current build."""
        staged = self.warehouse
        checks = check_warehouse(staged, f"{self.location}/{self.folder}")
        commit_build(
            staged.spark, self.location, self.folder, self.stored, staged.limits
        )
        published = Warehouse(
            staged.lca_filings, staged.petition_counts, limits=staged.limits
        )
        for name, df in self.stored.items():
            published.use(name, df)
        return BuildResult(published, checks)


def check_warehouse(warehouse: Warehouse, location: str) -> CheckResult:
    """Write ``check_report`` (all checks) and ``check_violations`` (failed checks only) to ``location``."""
    report_df = write_parquet(
        quality.check_report(warehouse), f"{location}/check_report"
    )
    failed = [
        tuple(check)
        for check in report_df.filter("NOT passed")
        .select("check_kind", "target")
        .collect()
    ]
    violations_df = quality.violation_records(warehouse, failed).hint("rebalance")
    return CheckResult(
        report_df,
        write_parquet(violations_df, f"{location}/check_violations"),
        len(failed),
    )


def build_warehouse(
    filings_df: DataFrame,
    petitions_df: DataFrame,
    role_rules: DataFrame,
    location: str,
    limits: WageLimits = DEFAULT_WAGE_LIMITS,
) -> BuildResult:
    """Rebuild the warehouse in ``location``. Failed checks are reported but do not drop any rows.

    Each table is computed from its persisted upstream tables, so all reflect the same input and nothing
    is recomputed. Readers see the complete previous build until the final commit, even if the run is interrupted.
    """
    spark = filings_df.sparkSession
    warehouse = Warehouse(filings_df, petitions_df, role_rules, limits)
    staged_build = StagedBuild(warehouse, location)
    rules = warehouse.rules
    warehouse.use(
        "latest_cases", cases.latest_cases(filings_df, limits, repeatable=True)
    )
    with scratch_scope(spark):
        run_concurrently(
            spark,
            lambda: staged_build.store("latest_cases", "fact_applications"),
            lambda: staged_build.store(
                "filing_sources", "role_rules", "filed_tax_digits"
            ),
            lambda: warehouse.keep("stage_decisions").keep("decision_pivot"),
        )
        # The fact table already has labels for dated cases, so only undated cases need to be classified.
        undated_df = cases.classify_cases(
            warehouse.latest_cases.filter("decision_date IS NULL"), rules
        )
        labeled_dfs = [
            df.select(*cases.LABEL_COLUMNS)
            for df in (warehouse.fact_applications, undated_df)
        ]
        warehouse.use("classify_cases", labeled_dfs[0].union(labeled_dfs[1]))
        run_concurrently(
            spark,
            lambda: staged_build.store("employer_dimension", "employer_role_year"),
            lambda: staged_build.store("employer_match", "employer_outcomes"),
            lambda: staged_build.store("wage_distribution"),
            lambda: staged_build.store("classify_cases", "fiscal_coverage"),
        )
        return staged_build.publish()
