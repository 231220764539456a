"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorscope.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def empty_if_null(column_name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column_name), F.lit(""))


def words_of(text: Column) -> Column:
    """Split text on ASCII whitespace. Splitting on a single literal character avoids a regex match per word."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null sort key that orders null ids last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    Spark may inline a plain column into an array function's lambda, recomputing it for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join a key-value lookup table with unique keys, adding the value as ``output_col`` (null if unmatched).

    The join is null-safe. Pass a materialized lookup table so that Spark broadcasts it only if it is
    small, and otherwise splits skewed partitions.
    """
    key_col = unique_column_name(df, "lookup_key")
    value_col = unique_column_name(df, "lookup_value")
    joined_df = df.join(
        lookup_df.toDF(key_col, value_col), join_key.eqNullSafe(F.col(key_col)), "left"
    )
    return joined_df.withColumn(output_col, F.col(value_col)).drop(key_col, value_col)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_bucket(df: DataFrame) -> DataFrame:
    """Assign numbered buckets to partitions round-robin, and sort each partition by bucket."""
    partitioned_df = df.repartitionById(
        shuffle_partitions(df), F.col("bucket").cast("int")
    )
    return partitioned_df.sortWithinPartitions("bucket")


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and delete its shuffle files immediately, without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
