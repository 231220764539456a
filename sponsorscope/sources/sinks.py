"""Output sinks. Each output is written by the executors in overwrite mode, and tables are read back."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from sponsorscope.functions.text import ColumnOrName
from sponsorscope.sources.tables import read_table

ROWS_PER_PART = 250_000
MAX_OPEN_FILES = 48

# Spark pads part file numbers to five digits, so only this many sort correctly by name.
_MAX_PARTS = 100_000
_MAX_OPEN_FILES_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}


def create_partitioned_writer(df: DataFrame, columns: Sequence[str]) -> DataFrameWriter:
    """Return a writer partitioned by ``columns`` that uses concurrent output file writers.

    By default a task keeps one file open, so it sorts all its rows first and spills many times the bytes
    that it writes. This sets the session's concurrent writer limit unless it is already configured.
    """
    conf = df.sparkSession.conf
    if columns and conf.get(_MAX_OPEN_FILES_CONF_KEY, None) is None:
        conf.set(_MAX_OPEN_FILES_CONF_KEY, MAX_OPEN_FILES)
    return df.write.partitionBy(*columns)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a zstd-compressed Parquet table and read it back."""
    create_partitioned_writer(df, partition_by).parquet(
        path, mode="overwrite", compression="zstd"
    )
    return read_table(df.sparkSession, path, df.schema)


def write_csv(df: DataFrame, path: str, order: Sequence[ColumnOrName]) -> DataFrame:
    """Write sorted RFC 4180 CSV files, each with a header, and read them back.

    Nulls are written as empty fields and empty strings as ``""``. Whitespace is preserved.
    """
    writer = df.orderBy(*order).write.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.csv(path, mode="overwrite", **_CSV_OPTIONS)
    # A non-default nullValue makes the reader distinguish an empty field from "".
    return df.sparkSession.read.csv(
        path, df.schema, multiLine=True, nullValue="\uffff", **_CSV_OPTIONS
    )


def write_json_list(
    numbered_df: DataFrame,
    header: Column,
    item: Column,
    footer: Column,
    path: str,
    target_part_rows: int = ROWS_PER_PART,
) -> None:
    """Write part files that, concatenated in name order, form one JSON document with one item per line.

    Items are ordered by the 1-based ``row_position``. ``header`` and ``footer`` are the text before
    and after the items, and may reference the item count through the ``items`` column.
    """
    count = numbered_df.count()
    comma = F.when(F.col("row_position") < count, ",").otherwise("")
    count_df = numbered_df.sparkSession.sql(f"SELECT {count}L AS items")
    envelope_df = count_df.select(
        F.inline(
            F.array(
                _build_line_struct(F.lit(0), header),
                _build_line_struct(F.col("items") + 1, footer),
            )
        )
    )
    lines_df = envelope_df.union(
        numbered_df.select("row_position", F.concat(item, comma))
    )
    rows_per_part = max(target_part_rows, (count + 1) // _MAX_PARTS + 1)
    partitioned_df = lines_df.repartitionById(
        (count + 1) // rows_per_part + 1, F.expr(f"int(position div {rows_per_part})")
    )
    partitioned_df.sortWithinPartitions("position").select("text").write.mode(
        "overwrite"
    ).text(path)


def _build_line_struct(position: Column, text: Column) -> Column:
    return F.struct(position.cast("long").alias("position"), text.alias("text"))
