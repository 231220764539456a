"""Count tokens per document in flat token files that have no index.

Each file is a sequence of token ids with a separator id after each document. Files are split into
blocks that tasks scan independently. A document may start many blocks before its separator, so a
prefix scan over one summary row per block provides the start offset and index of each block's first
document.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sponsorscope.errors import InvalidInputError
from sponsorscope.llm.batches import iter_rows
from sponsorscope.llm.columns import shuffle_partitions
from sponsorscope.llm.tasks import configure_python_workers
from sponsorscope.storage import files
from sponsorscope.storage.scratch import materialize
from sponsorscope.storage.streams import open_file


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of matching files in a folder, without reading them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(files.escape_glob(folder)).select("path", "length")


def count_tokens(
    token_files: DataFrame,
    separator: int,
    token_dtype: str = "<u2",
    block_tokens: int = 1 << 21,
) -> DataFrame:
    """Return one row per document in ``token_files``, reading token ids as the NumPy dtype ``token_dtype``.

    The columns are ``path``, ``doc_index`` and ``start`` (both zero-based within the file), ``n_tokens``
    (excluding the separator) and ``is_terminated``. Consecutive separators produce an empty document.
    Tokens after a file's last separator form an unterminated document, and a trailing partial token is
    ignored. Files are deduplicated by path; null or empty entries produce no rows.
    ``block_tokens`` does not affect the result.
    """
    dtype = np.dtype(token_dtype)
    if not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max or block_tokens < 1:
        raise InvalidInputError(
            f"the separator must be a {dtype.name}, and a block must hold a token"
        )
    configure_python_workers(token_files.sparkSession)
    file_sizes = (
        token_files.filter("path IS NOT NULL")
        .groupBy("path")
        .agg(F.expr(f"max(length) div {dtype.itemsize} AS total"))
    )
    blocks = file_sizes.filter("total > 0").selectExpr(
        "*", f"explode(sequence(0L, total - 1, {block_tokens})) AS first"
    )
    scanned = materialize(
        blocks.repartition(shuffle_partitions(token_files), "path", "first").mapInArrow(
            partial(_scan, separator, dtype, block_tokens),
            "path string, first long, total long, found long, last_end long, ends array<long>",
        )
    )

    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = scanned.select(
        "path",
        "first",
        F.coalesce(F.sum("found").over(preceding_blocks), F.lit(0)).alias(
            "first_index"
        ),
        F.coalesce(F.max("last_end").over(preceding_blocks), F.lit(-1)).alias(
            "end_before"
        ),
    )
    spans_expr = "transform(ends, (end, i) -> struct(coalesce(get(ends, i - 1), end_before) + 1 AS start, end AS end))"
    return (
        scanned.join(block_offsets, ["path", "first"])
        .selectExpr(
            "path", "total", "first_index", f"posexplode({spans_expr}) AS (place, span)"
        )
        .selectExpr(
            "path",
            "first_index + place AS doc_index",
            "span.start",
            "span.end - span.start AS n_tokens",
            "span.end < total AS is_terminated",
        )
    )


def _scan(
    separator: int, kind: np.dtype, block_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the document end offsets in each block. An unterminated document ends at the end of the file."""
    for path, total_tokens, block_start in iter_rows(batches):
        block_end = min(block_start + block_tokens, total_tokens)
        with open_file(path) as file:
            tokens = np.frombuffer(
                file.read_at(
                    (block_end - block_start) * kind.itemsize,
                    block_start * kind.itemsize,
                ),
                kind,
            )
        ends = block_start + np.flatnonzero(tokens == separator)
        if block_end == total_tokens and tokens[-1] != separator:
            ends = np.append(ends, total_tokens)
        if len(ends):
            summary = {
                "path": path,
                "first": block_start,
                "total": total_tokens,
                "found": len(ends),
                "last_end": ends[-1],
            }
            yield pa.RecordBatch.from_pylist([summary | {"ends": ends}])
