"""Filtering, labeling and ordering of the roles shown in reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The order of role families in the dashboard menu.
DISPLAY_ORDER = (
    "data_analyst",
    "bi_analyst",
    "data_engineer",
    "analytics_engineer",
    "data_scientist",
    "ai_engineer",
    "ml_engineer",
    "cybersecurity",
    "cloud_engineer",
    "devops_engineer",
)

_MAX_LISTED_FAMILIES = 1_000


def filter_reported_roles(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter to rows in reported role families.

    A short list of families becomes an ``IN`` predicate, which Spark pushes down through aggregations to the scan.
    """
    families = labels.filter("is_reported").select("role_family")
    family_names = [row.role_family for row in families.take(_MAX_LISTED_FAMILIES + 1)]
    if len(family_names) > _MAX_LISTED_FAMILIES:
        return df.join(families, "role_family", "left_semi")
    return df.filter(F.col("role_family").isin(family_names))


def with_role_names(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``role`` and ``role_group``. Rows whose family has no label are dropped."""
    return df.join(
        labels.selectExpr("role_family", "role_label AS role", "role_group"),
        "role_family",
    )


def role_menu(labels: DataFrame, order: Sequence[str] = DISPLAY_ORDER) -> DataFrame:
    """Assign display positions to reported roles and their groups. Families not in ``order`` sort last, by name.

    Groups are ordered by their first family, and roles in the same group stay contiguous.
    """
    position = F.array_position(
        F.lit(list(order)).cast("array<string>"), F.col("role_family")
    )
    sort_key = F.struct(
        (position == 0).alias("is_omitted"), position.alias("rank"), "role_family"
    )
    roles = labels.filter("is_reported").withColumn("place", sort_key)
    return roles.selectExpr(
        "*", "min(place) OVER (PARTITION BY role_group) AS group_place"
    ).selectExpr(
        "role_family",
        "role_label",
        "role_group",
        "dense_rank() OVER (ORDER BY group_place) AS group_position",
        "row_number() OVER (ORDER BY group_place, place) AS role_position",
    )
