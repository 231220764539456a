"""Tests comparing generic operators with brute-force results on skewed data (one key has at least a third of the rows)."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from sponsorscope.operators.components import connected_components
from sponsorscope.operators.latest import latest_per_key
from sponsorscope.operators.modes import mode_per_group
from sponsorscope.operators.percentiles import (
    MAX_SORTED_ROWS,
    aggregate_with_percentiles,
)
from sponsorscope.operators.ranking import add_row_numbers, top_k
from sponsorscope.operators.similarity import (
    MAX_SHARED_SIGNATURE,
    join_within_two_edits,
)
from tests.support import collect_as_dict


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    "max_sorted_rows",
    [MAX_SORTED_ROWS, 500, 50, 0],
    ids=["sorted", "one", "most", "narrowed"],
)
def test_percentiles_are_exact_on_every_code_path(spark, monkeypatch, max_sorted_rows):
    monkeypatch.setattr("sponsorscope.operators.percentiles.MAX_LISTED_GROUPS", 5)
    rng = random.Random(3)
    groups = {
        "hot": [
            rng.choice([100_000.0, round(rng.lognormvariate(11.5, 0.4), 2), None])
            for _ in range(3000)
        ],
        "crowded cell": [1 + rng.random() * 1e-9 for _ in range(300)],
        "both signs": [
            rng.uniform(-5, 5) * 10 ** rng.randint(-8, 200) for _ in range(300)
        ]
        + [0.0, -0.0],
        None: [float(rng.randint(1, 4)) for _ in range(200)],
        "no values": [None] * 60,
        "single": [7.0],
        "pair": [1.0, 2.0, None],
    }
    percentiles = {"least": 0, "p10": 0.1, "median": 0.5, "p75": 0.75, "most": 1}
    df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values],
        "key string, v double",
    )
    result = aggregate_with_percentiles(
        df,
        ["key"],
        ["count(*) AS size", "count(DISTINCT v) AS different"],
        "v",
        percentiles,
        max_sorted_rows,
    ).collect()

    assert Counter(row.key for row in result) == Counter(list(groups))
    for key, row_count, distinct_count, *actual in result:
        values = [value for value in groups[key] if value is not None]
        assert (row_count, distinct_count) == (len(groups[key]), len(set(values)))
        if values:
            assert actual == pytest.approx(
                list(np.quantile(values, list(percentiles.values()))), rel=1e-13, abs=0
            )
        else:
            assert actual == [None] * len(percentiles)


@pytest.mark.parametrize("groups", [["key"], []], ids=["per group", "overall"])
def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions, groups):
    rng = random.Random(4)
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", "a", "b", None]),
            rng.choice([1, 1, 1, 2, 9]),
        )
        for row_id in range(2000)
    ]
    group_counts, expected = Counter(), {}
    for row_id, key, _ in sorted(rows, key=lambda row: (-row[2], row[0])):
        group = key if groups else None
        group_counts[group] += 1
        expected[row_id] = group_counts[group]
    df = spark.createDataFrame(rows, "name int, key string, size int")
    assert (
        collect_as_dict(
            add_row_numbers(df, groups, [F.desc("size"), "name"], "place"),
            "name",
            "place",
        )
        == expected
    )


@pytest.mark.parametrize("k", [0, 3, 1200])
def test_top_k_returns_first_k_rows_per_group(spark, many_partitions, k):
    df = spark.range(3000).selectExpr("id", "id < 2 AS is_small")
    top_df = top_k(df, ["is_small"], [F.desc("id")], k, "place")
    expected = {3000 - rank: rank for rank in range(1, k + 1)} | (
        {1: 1, 0: 2} if k else {}
    )
    assert collect_as_dict(top_df, "id", "place") == expected
    assert dict(top_df.dtypes)["place"] == "int"


def test_latest_per_key_preserves_entire_row(spark):
    rows = [
        ("a", 2024, 4, "old"),
        ("a", 2025, 1, None),
        (None, 2024, 1, "x"),
        *[("b", 2024, 2, "copy")] * 500,
    ]
    df = spark.createDataFrame(rows, "key string, year int, quarter int, note string")
    actual = collect_as_dict(
        latest_per_key(df, ["key"], ["year", "quarter"]), "key", "note"
    )
    assert actual == {"a": None, "b": "copy", None: "x"}


def test_mode_ignores_nulls_and_breaks_ties_by_code_point(spark):
    rows = [
        (1, "a"),
        (1, "Z"),
        (1, None),
        (1, None),
        (2, "b"),
        (2, "b"),
        (2, "a"),
        (3, None),
    ]
    df = spark.createDataFrame(rows, "key int, name string")
    assert collect_as_dict(mode_per_group(df, ["key"], "name"), "key", "name") == {
        1: "Z",
        2: "b",
    }


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(10_000), 700)
    chain_nodes = nodes[:150]
    star_nodes = nodes[150:500]
    random_nodes = nodes[500:]
    edges = [*pairwise(chain_nodes), *((max(star_nodes), node) for node in star_nodes)]
    edges += [
        (rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(150)
    ] * 2
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = {
        node: min(component)
        for node, component in component_by_node.items()
        if node != min(component)
    }
    actual_df = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "one int, other int"), "one", "other"
    )
    assert collect_as_dict(actual_df, "node", "component") == expected


@pytest.mark.parametrize(
    "max_shared",
    [MAX_SHARED_SIGNATURE * 100, 3, 0],
    ids=["segments", "mixed", "deletions"],
)
def test_edit_distance_join_finds_all_pairs(spark, max_shared):
    rng = random.Random(6)

    def add_typos(name: str) -> str:
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(name))
            name = (
                name[:position]
                + rng.choice(["", "A", "B", " "])
                + name[position + rng.randint(0, 1) :]
            )
        return name

    names = ["".join(rng.choices("ABC ", k=rng.randint(0, 26))) for _ in range(120)]
    names += [f"VEX BRANCH {i:03d}" for i in range(60)]
    candidates = {(rng.choice("xxy"), name) for name in names}
    probes = {
        (block, add_typos(name)) for block, name in sorted(candidates) for _ in range(2)
    }
    candidates_by_block = defaultdict(list)
    for block, name in candidates:
        candidates_by_block[block].append(name)
    expected = [
        (block, probe, name, distance)
        for block, probe in probes
        for name in candidates_by_block[block]
        if abs(len(name) - len(probe)) <= 2
        and (distance := _edit_distance(probe, name)) <= 2
    ]
    input_dfs = (
        spark.createDataFrame(sorted(rows), "block string, name string")
        for rows in (probes, candidates)
    )
    assert sorted(
        join_within_two_edits(*input_dfs, "block", "name", max_shared).collect()
    ) == sorted(expected)
