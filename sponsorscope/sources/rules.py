"""Readers for the manually maintained lookup tables: ordered title rules and role family labels."""

import csv
import re
from collections import Counter
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from sponsorscope import schemas
from sponsorscope.errors import InvalidInputError
from sponsorscope.functions.titles import RoleRule
from sponsorscope.sources.tables import read_table


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read rules from CSV or Parquet."""
    return _read_lookup(spark, path, schemas.ROLE_RULES)


def read_labels(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read labels from CSV or Parquet, or use the bundled defaults if no path is given."""
    if path:
        return _read_lookup(spark, path, schemas.ROLE_LABELS)
    lines = (
        resources.files("sponsorscope")
        .joinpath("defaults", "role_labels.csv")
        .read_text("utf-8")
        .splitlines()
    )
    records = csv.DictReader(line for line in lines if not line.startswith("#"))
    return _cast_to_schema(
        spark.createDataFrame(pa.Table.from_pylist(list(records))), schemas.ROLE_LABELS
    )


def _read_lookup(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not path.lower().endswith(".csv"):
        return read_table(spark, path, schema)
    raw_df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    if missing_columns := [name for name in schema.names if name not in raw_df.columns]:
        raise InvalidInputError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    is_malformed = " OR ".join(
        f"({field.name} <> '' AND {_cast_field_sql(field)} IS NULL)" for field in schema
    )
    if malformed_row := raw_df.filter(is_malformed).first():
        raise InvalidInputError(
            f"{path} has a value of the wrong type in {malformed_row}"
        )
    return _cast_to_schema(raw_df, schema)


def _cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    return raw_df.selectExpr(
        *(f"{_cast_field_sql(field)} AS {field.name}" for field in schema)
    )


def _cast_field_sql(field: StructField) -> str:
    return f"try_cast(nullif({field.name}, '') AS {field.dataType.simpleString()})"


def collect_ordered_rules(
    rules_df: DataFrame, *, strict: bool = False
) -> list[RoleRule]:
    """Collect rules in priority order, raising an error for missing required fields or invalid patterns.

    ``strict`` also rejects duplicate priorities or families. A build leaves that to its data quality checks.
    """
    rules = [RoleRule(*row) for row in rules_df.selectExpr(*RoleRule._fields).collect()]
    for rule in rules:
        if None in (rule.priority, rule.role_family, rule.title_pattern):
            raise InvalidInputError(
                f"a rule needs a priority, a family and a pattern: {rule}"
            )
        try:
            re.compile(rule.title_pattern)
        except re.error as error:
            raise InvalidInputError(
                f"the pattern of {rule.role_family} is malformed: {error}"
            ) from error
    if strict:
        for field in ("priority", "role_family"):
            value_counts = Counter(getattr(rule, field) for rule in rules)
            if duplicates := [
                value for value, count in value_counts.items() if count > 1
            ]:
                raise InvalidInputError(
                    f"several rules have the same {field}: {duplicates}"
                )
    return sorted(rules, key=lambda rule: (rule.priority, rule.role_family))
