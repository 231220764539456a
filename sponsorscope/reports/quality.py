"""Data quality checks for a build. They report violations and never drop rows."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions.dates import parse_date
from sponsorscope.functions.text import sql_string
from sponsorscope.functions.titles import OTHER_FAMILY
from sponsorscope.operators import checks
from sponsorscope.operators.union import union_all
from sponsorscope.plans.cases import IS_SPONSORED
from sponsorscope.plans.wages import WAGE_GRAIN
from sponsorscope.schemas import PETITIONS, STRING, build_schema
from sponsorscope.sources.tables import create_empty_table
from sponsorscope.warehouse import Warehouse

# A target is a warehouse table name, or a column in table.column format.
REQUIRED_COLUMNS = (
    "lca_filings.case_number",
    "petition_counts.measure_name",
    "stage_decisions.decision",
    "stage_decisions.fiscal_year",
    "role_rules.priority",
    "role_rules.role_family",
    "fact_applications.case_number",
    "fact_applications.fiscal_year",
    "fact_applications.role_family",
    "employer_dimension.employer_key",
    "employer_dimension.display_name",
    "fiscal_coverage.fiscal_year",
)
UNIQUE_KEYS = {
    "role_rules.priority": ("priority",),
    "role_rules.role_family": ("role_family",),
    "fact_applications": ("case_number",),
    "employer_dimension": ("employer_key",),
    "fiscal_coverage": ("fiscal_year",),
    "employer_role_year": ("employer_key", "fiscal_year", "role_family"),
    "wage_distribution": WAGE_GRAIN,
    "employer_outcomes": ("employer_key", "fiscal_year"),
}
# Source data is known to contain duplicates, so these keys are monitored but do not fail a build.
BRONZE_KEYS = {
    "lca_filings": ("case_number", "source_file"),
    "petition_counts": tuple(
        name for name in PETITIONS.names if name != "measure_value"
    ),
}
ACCEPTED_VALUES = {
    "fact_applications.case_status": (
        "Certified",
        "Certified - Withdrawn",
        "Withdrawn",
        "Denied",
    ),
    "fact_applications.visa_class": (
        "H-1B",
        "E-3 Australian",
        "H-1B1 Chile",
        "H-1B1 Singapore",
    ),
    "fact_applications.seniority": (
        "intern",
        "entry",
        "mid",
        "senior",
        "manager",
        "director",
    ),
    "fact_applications.wage_level": ("I", "II", "III", "IV"),
    "stage_decisions.petition_type": (
        "new_employment",
        "change_of_employer",
        "continuation",
        "change_with_same_employer",
        "new_concurrent",
        "amended",
    ),
    "stage_decisions.decision": ("approval", "denial"),
    "employer_outcomes.match_type": ("name_and_tax_id", "name_only"),
}
# Maps each foreign key column to its parent table and a SQL predicate selecting the rows to check.
FOREIGN_KEYS = {
    "fact_applications.role_family": ("role_rules", f"role_family <> '{OTHER_FAMILY}'"),
    "employer_outcomes.employer_key": ("employer_dimension", "true"),
}

MAX_INVALID_WAGE_PERCENT = 1
MIN_MATCH_PERCENT = 85
MIN_YEARLY_APPROVALS = 10_000


def _get_target_table(warehouse: Warehouse, target: str) -> DataFrame:
    return warehouse.table(target.partition(".")[0])


def _get_target_column(target: str) -> str:
    return target.partition(".")[2]


def _union_by_target(results: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(f"'{target}' AS target", "*") for target, df in results.items()
    )


def _find_unexpected_values(warehouse: Warehouse, target: str) -> DataFrame:
    return checks.find_unexpected_values(
        _get_target_table(warehouse, target),
        _get_target_column(target),
        ACCEPTED_VALUES[target],
    )


def _find_orphan_rows(warehouse: Warehouse, target: str) -> DataFrame:
    parent_table, row_filter = FOREIGN_KEYS[target]
    return checks.find_orphan_rows(
        _get_target_table(warehouse, target).filter(row_filter),
        warehouse.table(parent_table),
        _get_target_column(target),
    )


def null_counts(warehouse: Warehouse) -> DataFrame:
    """Count the nulls in every required column, in one pass over each table."""
    exprs_by_table: dict[str, list[str]] = {}
    for target in REQUIRED_COLUMNS:
        exprs_by_table.setdefault(target.partition(".")[0], []).append(
            f"struct('{target}' AS target, count(*) AS total_rows, count_if({_get_target_column(target)} IS NULL) AS null_rows)"
        )
    table_counts = union_all(
        warehouse.table(name).selectExpr(f"array({', '.join(exprs)}) AS counts")
        for name, exprs in exprs_by_table.items()
    )
    return table_counts.selectExpr("inline(counts)").selectExpr(
        "*", "null_rows > 0 AS failed"
    )


def key_repeats(warehouse: Warehouse) -> DataFrame:
    """Count duplicates for each declared unique key and each bronze natural key."""
    return _union_by_target(
        {
            target: checks.count_by_key(
                _get_target_table(warehouse, target), key_columns
            ).selectExpr(
                "count(*) AS distinct_keys",
                "count_if(row_count > 1) AS repeated_keys",
                "coalesce(sum(row_count - 1), 0) AS surplus_rows",
                "count_if(row_count > 1) > 0 AS failed",
            )
            for target, key_columns in (UNIQUE_KEYS | BRONZE_KEYS).items()
        }
    )


def unexpected_values(warehouse: Warehouse) -> DataFrame:
    """Return the values not in ``ACCEPTED_VALUES``, with their row counts."""
    return _union_by_target(
        {
            target: _find_unexpected_values(warehouse, target)
            for target in ACCEPTED_VALUES
        }
    )


def orphan_values(warehouse: Warehouse) -> DataFrame:
    """Return orphaned foreign keys: role families without a rule and employers missing from the dimension."""
    orphans_by_target = {
        target: _find_orphan_rows(warehouse, target).selectExpr(
            f"{_get_target_column(target)} AS orphan_value"
        )
        for target in FOREIGN_KEYS
    }
    return checks.count_by_key(
        _union_by_target(orphans_by_target), ["target", "orphan_value"]
    )


def invalid_wage_share(warehouse: Warehouse) -> DataFrame:
    """Return the share of invalid wages per source file, plus a grand total row with a null ``source_file``."""
    file_counts = (
        warehouse.fact_applications.filter(IS_SPONSORED)
        .groupBy("source_file")
        .agg(
            F.expr("count(*) AS applications"),
            F.expr("count_if(NOT is_wage_valid) AS invalid_wages"),
        )
    )
    rollup_rows = file_counts.selectExpr(
        "explode(array_distinct(array(source_file, NULL))) AS source_file",
        "applications",
        "invalid_wages",
    )
    default_total = file_counts.sparkSession.sql(
        "SELECT string(NULL) AS source_file, 0L AS applications, 0L AS invalid_wages"
    )
    return (
        rollup_rows.unionByName(default_total)
        .groupBy("source_file")
        .agg(
            F.expr("sum(applications) AS applications"),
            F.expr("sum(invalid_wages) AS invalid_wages"),
        )
        .selectExpr(
            "*",
            "try_divide(invalid_wages, applications) AS invalid_share",
            f"invalid_wages * 100 > applications * {MAX_INVALID_WAGE_PERCENT} AS failed",
        )
    )


def lost_cases(warehouse: Warehouse) -> DataFrame:
    """Reconcile the count of distinct bronze cases with a valid decision date against the fact table's row count."""
    dated_cases = (
        warehouse.lca_filings.filter(parse_date("decision_date").isNotNull())
        .select("case_number")
        .distinct()
    )
    source_flags = dated_cases.selectExpr("true AS in_bronze").unionByName(
        warehouse.fact_applications.selectExpr("false AS in_bronze")
    )
    counts = source_flags.selectExpr(
        "count_if(in_bronze) AS bronze_cases", "count_if(NOT in_bronze) AS fact_cases"
    )
    return counts.selectExpr(
        "*",
        "bronze_cases - fact_cases AS lost_cases",
        "bronze_cases <> fact_cases AS failed",
    )


def match_rate(warehouse: Warehouse) -> DataFrame:
    """Return each year's share of approvals matched on name and tax ID. A year with no matches can still fail."""
    yearly_totals = warehouse.employer_match.groupBy("fiscal_year").agg(
        F.expr("coalesce(sum(total_approved), 0) AS approved"),
        F.expr(
            "coalesce(sum(total_approved) FILTER (WHERE match_type = 'name_and_tax_id'), 0) AS matched"
        ),
    )
    return yearly_totals.selectExpr(
        "*",
        "try_divide(matched, approved) AS match_share",
        f"approved >= {MIN_YEARLY_APPROVALS} AND matched * 100 < approved * {MIN_MATCH_PERCENT} AS failed",
    )


_ASSERTIONS = {
    "check_invalid_wage_share": lambda warehouse: invalid_wage_share(warehouse).filter(
        "source_file IS NULL"
    ),
    "check_lost_cases": lost_cases,
    "check_match_rate": match_rate,
}
# Maps each check type to its targets and a function that returns the violating rows for a target.
_CHECK_TYPES = {
    "not_null": (
        REQUIRED_COLUMNS,
        lambda warehouse, target: checks.find_null_rows(
            _get_target_table(warehouse, target), _get_target_column(target)
        ),
    ),
    "unique": (
        UNIQUE_KEYS,
        lambda warehouse, target: checks.find_duplicate_keys(
            _get_target_table(warehouse, target), UNIQUE_KEYS[target]
        ),
    ),
    "accepted_values": (ACCEPTED_VALUES, _find_unexpected_values),
    "relationship": (FOREIGN_KEYS, _find_orphan_rows),
    "assertion": (
        _ASSERTIONS,
        lambda warehouse, target: _ASSERTIONS[target](warehouse).filter("failed"),
    ),
}
CHECKS = [
    (check_type, target)
    for check_type, (targets, _) in _CHECK_TYPES.items()
    for target in targets
]


def _extract_check_values(warehouse: Warehouse) -> DataFrame:
    """Scan each table once and explode each row into the values that the checks aggregate."""
    exprs_by_table = defaultdict(list)

    def add_check_expr(
        check_type: str,
        target: str,
        condition: str,
        value_sql: str,
        parent_table: str | None = None,
    ) -> None:
        fields = f"{CHECKS.index((check_type, target))} AS check, string({value_sql}) AS value, {bool(parent_table)} AS is_parent"
        exprs_by_table[parent_table or target.partition(".")[0]].append(
            f"if({condition}, struct({fields}), NULL)"
        )

    for target in REQUIRED_COLUMNS:
        add_check_expr(
            "not_null", target, f"{_get_target_column(target)} IS NULL", "NULL"
        )
    for target, key_columns in UNIQUE_KEYS.items():
        add_check_expr(
            "unique",
            target,
            "true",
            (
                key_columns[0]
                if len(key_columns) == 1
                else f"to_json(struct({', '.join(key_columns)}))"
            ),
        )
    for target, accepted_values in ACCEPTED_VALUES.items():
        accepted_sql = ", ".join(map(sql_string, accepted_values))
        add_check_expr(
            "accepted_values",
            target,
            f"{_get_target_column(target)} NOT IN ({accepted_sql})",
            _get_target_column(target),
        )
    for target, (parent_table, row_filter) in FOREIGN_KEYS.items():
        add_check_expr(
            "relationship",
            target,
            f"{_get_target_column(target)} IS NOT NULL AND {row_filter}",
            _get_target_column(target),
        )
        add_check_expr(
            "relationship", target, "true", _get_target_column(target), parent_table
        )
    return union_all(
        warehouse.table(name).selectExpr(f"inline(array({', '.join(exprs)}))")
        for name, exprs in exprs_by_table.items()
    ).filter("check IS NOT NULL")


def check_report(warehouse: Warehouse) -> DataFrame:
    """Return a row for each of the 32 checks, with its violation count and whether it passed.

    All column and key checks share one scan of each table and one shuffle.
    """
    check_type_sql, target_sql = (
        f"array({', '.join(map(sql_string, names))})[check]" for names in zip(*CHECKS)
    )
    violations_sql = f"""CASE {check_type_sql}
        WHEN 'unique' THEN int(uses > 1)
        WHEN 'accepted_values' THEN 1
        ELSE if(has_parent, 0, uses)
    END AS violations"""
    grouped_values = _extract_check_values(warehouse).groupBy("check", "value")
    value_counts = grouped_values.agg(
        F.expr("count(*) AS uses"), F.expr("bool_or(is_parent) AS has_parent")
    )
    assertion_results = (
        assertion(warehouse).selectExpr(
            f"{CHECKS.index(('assertion', name))} AS check", "int(failed) AS violations"
        )
        for name, assertion in _ASSERTIONS.items()
    )
    default_counts = warehouse.spark.sql(
        f"SELECT explode(sequence(0, {len(CHECKS) - 1})) AS check, 0 AS violations"
    )
    return (
        union_all(
            [
                value_counts.selectExpr("check", violations_sql),
                *assertion_results,
                default_counts,
            ]
        )
        .groupBy("check")
        .agg(F.expr("sum(violations) AS violations"))
        .selectExpr(
            f"{check_type_sql} AS check_kind",
            f"{target_sql} AS target",
            "violations",
            "violations = 0 AS passed",
        )
    )


def violation_records(
    warehouse: Warehouse, selected_checks: Sequence[tuple[str, str]]
) -> DataFrame:
    """Union the violating rows of the selected ``CHECKS``, serializing each as a JSON ``record``."""
    record_sql = "to_json(struct(*), map('ignoreNullFields', 'false')) AS record"
    violation_dfs = [
        _CHECK_TYPES[check_type][1](warehouse, target).selectExpr(
            f"'{check_type}' AS check_kind", f"'{target}' AS target", record_sql
        )
        for check_type, target in selected_checks
    ]
    return union_all(
        violation_dfs
        or [
            create_empty_table(
                warehouse.spark,
                build_schema(check_kind=STRING, target=STRING, record=STRING),
            )
        ]
    )
