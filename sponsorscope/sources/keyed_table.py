"""Upserts into Parquet, for clusters without a table format that supports ``MERGE``.

A keyed table is a Parquet snapshot plus subsequent change sets, all partitioned by key. Lookups read
only the partitions containing their keys, and partitions are rewritten only once enough changes accumulate.
Data folders are immutable and become visible only when a small commit file references them, so a job
that fails at any point leaves the previous state intact. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import chain
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sponsorscope.errors import MissingInputError
from sponsorscope.operators.latest import latest_per_key
from sponsorscope.operators.screening import semi_join, anti_join
from sponsorscope.schemas import BOOLEAN, LONG, build_schema
from sponsorscope.sources.sinks import create_partitioned_writer
from sponsorscope.sources.tables import create_empty_table
from sponsorscope.storage import files

TOMBSTONE_COLUMN = "is_deleted"
MAX_CHANGE_SETS = 16
MAX_PARTITIONS = 256
# Below this ratio of change set size to affected snapshot size, change sets are merged only with each other.
MIN_COMPACTION_RATIO = 0.2


@dataclass(frozen=True)
class _Commit:
    """Commit metadata listing the folders of the snapshot and each change set, one per non-empty partition."""

    number: int = 0
    snapshot: Sequence[str] = ()
    change_sets: Sequence[Sequence[str]] = ()
    last_batches: dict[str, int] = field(default_factory=dict)
    layout: dict = field(default_factory=dict)

    def changes(self) -> list[str]:
        return list(chain.from_iterable(self.change_sets))

    def within(self, partitions: Collection[str]) -> "_Commit":
        def filter_folders(folders: Sequence[str]) -> list[str]:
            return [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]

        change_sets = list(filter(None, map(filter_folders, self.change_sets)))
        return replace(
            self, snapshot=filter_folders(self.snapshot), change_sets=change_sets
        )


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/key_part=")[2]


def _read_last_commit(spark: SparkSession, table_path: str) -> _Commit:
    path = files.find_last_match(spark, f"{table_path}/_commits", "*.json")
    return _Commit(**json.loads(files.read_text(spark, path))) if path else _Commit()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch identifier. Tables track the last committed batch per stream to detect replays."""

    stream: str
    number: int


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one row per value of ``keys``. Key comparison is null-safe.

    ``key_range`` is a SQL expression over the keys, used to place rows that tend to change together
    in the same partition. Without it the table is unpartitioned.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    key_range: str | None = None
    max_change_sets: int = MAX_CHANGE_SETS

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table using its stored schema and keys."""
        layout = _read_last_commit(spark, path).layout
        if not layout:
            raise MissingInputError(f"there is no keyed table in {path}")
        return cls(
            spark,
            path,
            StructType.fromJson(layout["schema"]),
            layout["keys"],
            layout["key_range"],
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return _read_last_commit(self.spark, self.path).number > 0

    def read(self) -> DataFrame:
        """Return the current rows. Later commits do not affect the returned DataFrame."""
        return self._rows(_read_last_commit(self.spark, self.path))

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows whose key occurs in ``lookup_df``, which may be evaluated more than once."""
        state = _read_last_commit(self.spark, self.path)
        keys = lookup_df.select(*self.keys)
        if self.key_range and state.number:
            state = state.within(
                {
                    partition
                    for (partition,) in keys.selectExpr(self._part_sql())
                    .distinct()
                    .collect()
                }
            )
        return semi_join(self._rows(state), keys, self.keys)

    def has_taken(self, batch: MicroBatch) -> bool:
        """Return whether the micro-batch has already been committed."""
        return (
            _read_last_commit(self.spark, self.path).last_batches.get(batch.stream, -1)
            >= batch.number
        )

    def overwrite(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        last_commit = _read_last_commit(self.spark, self.path)
        self._commit(
            replace(last_commit, snapshot=self._write("snapshot", df), change_sets=()),
            batch,
        )

    def upsert(self, changes: DataFrame, batch: MicroBatch | None = None) -> None:
        """Insert or replace one row per key, or delete it if its ``is_deleted`` column is true."""
        state = _read_last_commit(self.spark, self.path)
        if TOMBSTONE_COLUMN not in changes.columns:
            changes = changes.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if not state.number:
            state = replace(
                state,
                snapshot=self._write(
                    "snapshot", changes.filter(f"NOT {TOMBSTONE_COLUMN}")
                ),
            )
        elif change_folders := self._write_changes(changes, state):
            state = replace(state, change_sets=[*state.change_sets, change_folders])
        if len(state.change_sets) > self.max_change_sets:
            state = self._folded(state)
        self._commit(state, batch)

    def compact(self) -> None:
        """Compact all change sets into a new snapshot immediately."""
        self.overwrite(self.read())

    def unused_folders(self) -> list[str]:
        """List the folders not referenced by the latest commit, for a retention policy to remove."""
        last_commit = _read_last_commit(self.spark, self.path)
        active_folders = {
            folder.partition("/")[0]
            for folder in (*last_commit.snapshot, *last_commit.changes())
        }
        return [
            f"{self.path}/{name}"
            for name in files.list_visible_names(self.spark, self.path)
            if name not in active_folders
        ]

    def _rows(self, state: _Commit) -> DataFrame:
        snapshot = self._scan(state.snapshot, self.schema)
        if not state.change_sets:
            return snapshot
        unchanged_rows = anti_join(snapshot, self._all_changes(state), self.keys)
        return unchanged_rows.unionByName(
            self._last_changes(state)
            .filter(f"NOT {TOMBSTONE_COLUMN}")
            .drop(TOMBSTONE_COLUMN, "_sequence")
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_table(self.spark, schema)
        )

    def _all_changes(self, state: _Commit) -> DataFrame:
        return self._scan(
            state.changes(),
            StructType(
                [
                    *self.schema,
                    *build_schema(**{TOMBSTONE_COLUMN: BOOLEAN}, _sequence=LONG),
                ]
            ),
        )

    def _last_changes(self, state: _Commit) -> DataFrame:
        changes = self._all_changes(state)
        return (
            changes
            if len(state.change_sets) == 1
            else latest_per_key(changes, self.keys, ["_sequence"])
        )

    def _folded(self, state: _Commit) -> _Commit:
        def get_total_size(folders: Sequence[str]) -> int:
            return sum(
                files.size(self.spark, f"{self.path}/{folder}") for folder in folders
            )

        affected_state = state.within(set(map(_parse_partition_value, state.changes())))
        if get_total_size(
            affected_state.changes()
        ) < MIN_COMPACTION_RATIO * get_total_size(affected_state.snapshot):
            return replace(
                state,
                change_sets=[self._write_changes(self._last_changes(state), state)],
            )
        unchanged_folders = [
            folder for folder in state.snapshot if folder not in affected_state.snapshot
        ]
        return replace(
            state,
            snapshot=unchanged_folders
            + self._write("snapshot", self._rows(affected_state)),
            change_sets=(),
        )

    def _part_sql(self) -> str:
        return f"string(pmod(xxhash64(string({self.key_range})), {MAX_PARTITIONS})) AS key_part"

    def _write_changes(self, changes: DataFrame, state: _Commit) -> list[str]:
        return self._write(
            "changes", changes, TOMBSTONE_COLUMN, f"{state.number}L AS _sequence"
        )

    def _write(self, prefix: str, df: DataFrame, *extra_columns: str) -> list[str]:
        column_types = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        cast_exprs = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        )
        folder = f"{prefix}-{uuid4().hex}"
        df = df.selectExpr(*cast_exprs, *extra_columns)
        if not self.key_range:
            df.write.parquet(f"{self.path}/{folder}", compression="zstd")
            return [folder]
        writer = create_partitioned_writer(
            df.selectExpr("*", self._part_sql()), ["key_part"]
        )
        writer.parquet(f"{self.path}/{folder}", compression="zstd")
        return [
            f"{folder}/{name}"
            for name in files.list_visible_names(self.spark, f"{self.path}/{folder}")
        ]

    def _commit(self, state: _Commit, batch: MicroBatch | None) -> None:
        batch_update = {batch.stream: batch.number} if batch else {}
        layout = {
            "schema": self.schema.jsonValue(),
            "keys": self.keys,
            "key_range": self.key_range,
        }
        state = replace(
            state,
            number=state.number + 1,
            last_batches=state.last_batches | batch_update,
            layout=layout,
        )
        files.write_text_atomically(
            self.spark,
            f"{self.path}/_commits",
            f"{state.number:012d}.json",
            json.dumps(asdict(state)),
        )
