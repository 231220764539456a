"""Intermediate tables in the shared folder configured by ``spark.checkpoint.dir``.

A materialized table survives executor loss, truncates the lineage, allows column pruning in later
steps, and gives the planner accurate size statistics before a join strategy is chosen.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.errors import InvalidInputError
from sponsorscope.storage.files import TemporaryFolder

_application_folders: dict[str, TemporaryFolder] = {}
_folders_lock = Lock()
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return f"file://{tempfile.gettempdir()}"
    raise InvalidInputError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    shared_folder = _get_shared_folder(spark)
    with _folders_lock:
        if shared_folder not in _application_folders:
            _application_folders[shared_folder] = TemporaryFolder(
                spark, shared_folder, "sponsorscope"
            )
        return _application_folders[shared_folder]


def application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is kept until the application exits, regardless of scope."""
    return f"{_get_application_folder(spark).path}/{prefix}-{uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is deleted when the enclosing scope or the application exits."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this context on exit, so that jobs and streams do not leak them."""
    folder = TemporaryFolder(spark, _get_application_folder(spark).path, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return a DataFrame backed by the written files."""
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
