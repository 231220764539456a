"""Tests for keyed tables, per-release bronze storage, sinks and scratch space."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sponsorscope.errors import InvalidInputError
from sponsorscope.schemas import INT, STRING, build_schema
from sponsorscope.sources.keyed_table import MicroBatch, KeyedTable
from sponsorscope.sources.releases import (
    Release,
    overwrite_release,
    read_releases,
    write_releases,
)
from sponsorscope.sources.sinks import write_csv
from sponsorscope.storage import files
from sponsorscope.storage.scratch import materialize, scratch_path, scratch_scope
from tests.support import (
    Stop,
    assert_same_table,
    column,
    make_filing,
    create_df,
    collect_as_dict,
    stop,
)

CHANGES_SCHEMA = "key string, year int, is_deleted boolean"


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "a table")
    return KeyedTable(
        spark,
        path,
        build_schema(key=STRING, year=INT),
        ["key"],
        "length(key)",
        max_change_sets=2,
    )


def test_upserts_match_dict_semantics_across_compactions(spark, table):
    batches = [
        [("a", 1, False), ("b", 1, False), (None, 1, False), ("never there", 1, True)],
        [("a", 2, False), ("b", 1, True)],
        [("b", None, False), (None, 3, False), ("a", 3, False)],
        [("a", 3, True)],
        [(None, 3, True), ("c", 1, False)],
    ]
    expected, history = {}, [(table.read(), {})]
    for changes in batches:
        table.upsert(spark.createDataFrame(changes, CHANGES_SCHEMA))
        expected = expected | {key: year for key, year, _ in changes}
        expected = {
            key: year
            for key, year in expected.items()
            if (key, year, True) not in changes
        }
        history.append((table.read(), expected))
    for df, expected_state in history:
        assert collect_as_dict(df, "key", "year") == expected_state
    active_dirs = {Path(path).parents[1].name for path in table.read().inputFiles()}
    assert len(table.unused_folders()) == 4
    assert not active_dirs & {Path(folder).name for folder in table.unused_folders()}


def test_small_upserts_do_not_rewrite_large_snapshot(spark, table):
    table.overwrite(
        spark.range(20_000).selectExpr(
            "if(id < 3, repeat(id, 32), md5(string(id))) AS key", "1 AS year"
        )
    )
    snapshot_files = set(table.read().inputFiles())
    for key, *change in [
        ("0", 1, True),
        ("1", 2, False),
        ("2", 1, True),
        ("2", 3, False),
        ("1", 4, False),
    ]:
        table.upsert(spark.createDataFrame([(key * 32, *change)], CHANGES_SCHEMA))
    assert snapshot_files < set(table.read().inputFiles())
    assert (
        len(
            {
                Path(path).parent
                for path in set(table.read().inputFiles()) - snapshot_files
            }
        )
        == 1
    )
    assert collect_as_dict(
        table.read().filter("key = repeat(left(key, 1), 32)"), "left(key, 1)", "year"
    ) == {"1": 4, "2": 3}


def test_compaction_rewrites_only_changed_partitions(spark, table):
    table.overwrite(spark.range(1000).selectExpr("string(id) AS key", "1 AS year"))
    unchanged_files = set(
        table.lookup(
            spark.createDataFrame([("10",), ("100",)], "key string")
        ).inputFiles()
    )
    for year in (2, 3, 4):
        table.upsert(spark.createDataFrame([("7", year, False)], CHANGES_SCHEMA))
    rewritten_files = set(table.read().inputFiles()) - unchanged_files
    assert unchanged_files < set(table.read().inputFiles()) and all(
        "snapshot" in path for path in rewritten_files
    )
    assert collect_as_dict(table.read().filter("year > 1"), "key", "year") == {"7": 4}
    assert table.read().count() == 1000


def test_failure_before_commit_leaves_table_unchanged(spark, table, monkeypatch):
    table.upsert(
        spark.createDataFrame([("a", 1, False)], CHANGES_SCHEMA),
        MicroBatch("stream", 0),
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(files, "rename", stop)
        table.upsert(
            spark.createDataFrame([("a", 2, False)], CHANGES_SCHEMA),
            MicroBatch("stream", 1),
        )
    assert collect_as_dict(table.read(), "key", "year") == {"a": 1}
    assert table.has_taken(MicroBatch("stream", 0))
    assert not table.has_taken(MicroBatch("stream", 1))
    assert not table.has_taken(MicroBatch("another stream", 0))


def test_atomic_write_does_not_overwrite_existing_marker(spark, tmp_path):
    files.write_text_atomically(spark, str(tmp_path), "marker", "first")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, str(tmp_path), "marker", "second")
    assert files.read_text(spark, str(tmp_path / "marker")) == "first"


def test_releases_with_different_schemas_are_aligned_by_column_name(spark, tmp_path):
    bronze_path = str(tmp_path)
    old_filing = make_filing("a", (2024, 1), job_title="")
    new_filing = make_filing("a", (2024, 2), job_title=" padded ")
    write_releases(
        create_df(spark, [old_filing, old_filing]).drop("employer_fein"), bronze_path
    )
    new_df = create_df(spark, [new_filing])
    write_releases(
        new_df.select(*reversed(new_df.columns), F.lit("x").alias("unknown")),
        bronze_path,
    )
    without_tax_id = old_filing | {"employer_fein": None}
    assert_same_table(
        read_releases(spark, bronze_path),
        create_df(spark, [without_tax_id, without_tax_id, new_filing]),
    )

    overwrite_release(create_df(spark, []), bronze_path, Release(2024, 1))
    assert column(read_releases(spark, bronze_path), "source_quarter") == [2]


def test_csv_preserves_row_order_and_special_characters(spark, tmp_path):
    names = [
        'Defense ("Cyber"), Inc.',
        " padded\t",
        "two\nlines",
        "carriage\rreturn",
        "both\r\nends",
        "Café 星河",
    ]
    names += ["back\\slash\\", "#hash", '"', "", None, "null"]
    df = spark.createDataFrame(
        [(name, i) for i, name in enumerate(names)], "name string, number int"
    )
    assert_same_table(write_csv(df, str(tmp_path), [F.desc("number")]), df)

    records = []
    for part_file in sorted(tmp_path.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    assert [record["name"] for record in records] == [
        name or "" for name in reversed(names)
    ]


def test_empty_csv_includes_header(spark, tmp_path):
    assert (
        write_csv(
            spark.range(0).selectExpr("id", "'x' AS name"), str(tmp_path), ["id"]
        ).count()
        == 0
    )
    assert [part_file.read_text() for part_file in tmp_path.glob("*.csv")] == [
        "id,name\n"
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(3)).inputFiles()[0]
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert files.qualify_path(spark, scoped_file).startswith(
            files.qualify_path(spark, checkpoint_dir)
        )
    assert not files.exists(spark, scoped_file)
    assert unscoped_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidInputError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "table")
