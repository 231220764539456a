"""The warehouse tables that all reports, checks and exports read from."""

import json
from collections.abc import Iterable
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from sponsorscope.errors import MissingInputError
from sponsorscope.functions.titles import RoleRule
from sponsorscope.functions.wages import DEFAULT_WAGE_LIMITS, WageLimits
from sponsorscope.plans import (
    cases,
    employers,
    inventory,
    periods,
    petitions,
    staging,
    wages,
)
from sponsorscope.sources.rules import collect_ordered_rules
from sponsorscope.sources.tables import read_table
from sponsorscope.storage import files
from sponsorscope.storage.scratch import materialize

_CATALOG_FOLDER = "_builds"


class Warehouse:
    """Tables derived lazily from bronze, unless overridden by a stored table.

    Reports therefore run unchanged on a committed build (``open_warehouse``) or directly on bronze.
    An input may be omitted if no table that depends on it is used. Without ``role_rules`` no rules are applied.
    """

    def __init__(
        self,
        lca_filings: DataFrame | None = None,
        petition_counts: DataFrame | None = None,
        role_rules: DataFrame | None = None,
        limits: WageLimits = DEFAULT_WAGE_LIMITS,
    ) -> None:
        self.role_rules = role_rules
        self.limits = limits
        self._stored: set[str] = set()
        for name, bronze_df in (
            ("lca_filings", lca_filings),
            ("petition_counts", petition_counts),
        ):
            if bronze_df is not None:
                self.use(name, bronze_df)

    @property
    def spark(self) -> SparkSession:
        """The session that the tables belong to."""
        return self.fact_applications.sparkSession

    def table(self, name: str) -> DataFrame:
        """Return an input or a derived table by name."""
        return getattr(self, name)

    def use(self, name: str, stored_df: DataFrame) -> None:
        """Register a stored table as ``name`` for all subsequently derived tables."""
        setattr(self, name, stored_df)
        self._stored.add(name)

    def is_stored(self, name: str) -> bool:
        """Return whether a table is already stored and does not need to be derived."""
        return name in self._stored

    def keep(self, name: str, columns: Iterable[str] = ("*",)) -> "Warehouse":
        """Materialize the given columns of a table to avoid recomputing them on repeated reads."""
        self.use(
            name, materialize(self.table(name).selectExpr(*dict.fromkeys(columns)))
        )
        return self

    @cached_property
    def lca_filings(self) -> DataFrame:
        """The bronze filings."""
        raise MissingInputError(
            "this needs the bronze filings; give the warehouse its lca_filings"
        )

    @cached_property
    def petition_counts(self) -> DataFrame:
        """The bronze petition counts."""
        raise MissingInputError(
            "this needs the bronze petition counts; give the warehouse its petition_counts"
        )

    @cached_property
    def rules(self) -> list[RoleRule]:
        """The title rules in order of precedence."""
        return [] if self.role_rules is None else collect_ordered_rules(self.role_rules)

    @cached_property
    def years(self) -> Row:
        """The latest, latest sponsored, latest complete and default fiscal year. Each may be None."""
        return periods.get_reference_years(self.fiscal_coverage).first()

    @cached_property
    def latest_cases(self) -> DataFrame:
        """Staged filings, deduplicated to the latest release of each case."""
        return cases.latest_cases(self.lca_filings, self.limits)

    @cached_property
    def classify_cases(self) -> DataFrame:
        """Classification labels for every case, including undated ones."""
        return cases.classify_cases(self.latest_cases, self.rules).select(
            *cases.LABEL_COLUMNS
        )

    @cached_property
    def fact_applications(self) -> DataFrame:
        """One classified row per dated case."""
        return cases.fact_applications(
            cases.classify_cases(self.latest_cases, self.rules)
        )

    @cached_property
    def employer_dimension(self) -> DataFrame:
        """One row per employer."""
        return employers.employer_dimension(self.fact_applications)

    @cached_property
    def employer_role_year(self) -> DataFrame:
        """Sponsorship and wage metrics per employer, year and role."""
        return employers.employer_role_year(
            self.fact_applications, self.employer_dimension
        )

    @cached_property
    def sponsor_counts(self) -> DataFrame:
        """Certified applications per named employer, year and role. Reuses the stored mart if available."""
        if self.is_stored("employer_role_year"):
            return self.employer_role_year
        return employers.sponsor_counts(self.fact_applications, self.employer_dimension)

    @cached_property
    def wage_distribution(self) -> DataFrame:
        """Wage percentiles per year, role, level and state, with subtotals."""
        return wages.wage_distribution(
            materialize(wages.wage_counts(self.fact_applications))
        )

    @cached_property
    def fiscal_coverage(self) -> DataFrame:
        """Coverage of each fiscal year by the loaded data."""
        return periods.fiscal_coverage(self.fact_applications)

    @cached_property
    def stage_decisions(self) -> DataFrame:
        """Typed petition counts."""
        return staging.stage_decisions(self.petition_counts)

    @cached_property
    def decision_pivot(self) -> DataFrame:
        """Approvals and denials pivoted into columns per employer key, tax ID digits and year."""
        return petitions.decision_pivot(self.stage_decisions)

    @cached_property
    def filed_tax_digits(self) -> DataFrame:
        """The pairs of employer key and tax ID digits that occur in any filing."""
        return petitions.filed_tax_digits(self.lca_filings)

    @cached_property
    def filing_employers(self) -> DataFrame:
        """The distinct employer keys in the fact table. Reuses the stored dimension if available."""
        if self.is_stored("employer_dimension"):
            return self.employer_dimension.select("employer_key")
        return employers.filing_employers(self.fact_applications)

    @cached_property
    def employer_match(self) -> DataFrame:
        """Petition counts per employer key, tax ID digits and year, with the employer match type."""
        return petitions.employer_match(
            self.decision_pivot, self.filed_tax_digits, self.filing_employers
        )

    @cached_property
    def employer_outcomes(self) -> DataFrame:
        """Petition outcomes per matched employer and year."""
        return petitions.employer_outcomes(self.employer_match)

    @cached_property
    def filing_sources(self) -> DataFrame:
        """The source files of the filings."""
        return inventory.filing_sources(self.lca_filings)


def _read_current_catalog(spark: SparkSession, base_path: str) -> dict:
    path = files.find_last_match(spark, f"{base_path}/{_CATALOG_FOLDER}", "*.json")
    return json.loads(files.read_text(spark, path)) if path else {}


def commit_build(
    spark: SparkSession,
    base_path: str,
    folder: str,
    tables: dict[str, DataFrame],
    limits: WageLimits,
) -> None:
    """Atomically commit the tables in ``folder`` under ``base_path`` as the current build."""
    build_number = _read_current_catalog(spark, base_path).get("number", 0) + 1
    schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
    catalog = {
        "number": build_number,
        "folder": folder,
        "tables": schemas,
        "limits": asdict(limits),
    }
    files.write_text_atomically(
        spark,
        f"{base_path}/{_CATALOG_FOLDER}",
        f"{build_number:012d}.json",
        json.dumps(catalog),
    )


def list_unused_builds(spark: SparkSession, base_path: str) -> list[str]:
    """List the folders of superseded and uncommitted builds, for a retention policy to remove."""
    current_folder = _read_current_catalog(spark, base_path).get("folder")
    names = files.list_visible_names(spark, base_path)
    return [
        f"{base_path}/{name}"
        for name in names
        if name.startswith("build-") and name != current_folder
    ]


def open_warehouse(
    spark: SparkSession,
    base_path: str,
    lca_filings: DataFrame | None = None,
    petition_counts: DataFrame | None = None,
) -> Warehouse:
    """Open the current build with the rules and wage limits that it used. Most reports need no bronze inputs."""
    catalog = _read_current_catalog(spark, base_path)
    if not catalog:
        raise MissingInputError(
            f"there is no finished warehouse in {base_path}; run the build first"
        )
    warehouse = Warehouse(
        lca_filings, petition_counts, limits=WageLimits(**catalog["limits"])
    )
    for name, schema in catalog["tables"].items():
        warehouse.use(
            name,
            read_table(
                spark,
                f"{base_path}/{catalog['folder']}/{name}",
                StructType.fromJson(schema),
            ),
        )
    return warehouse
