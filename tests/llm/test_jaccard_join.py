"""Test the prefix-tree Jaccard join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from sponsorscope.llm import queries
from sponsorscope.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from sponsorscope.llm.prefix_tree import OrderedSet, PrefixTree
from tests.llm.support import (
    to_multiset,
    create_documents_df,
    preserves_input_columns,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
)

OUTPUT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def expected_components(rows, width, threshold_percent):
    shingle_sets = []
    for row in rows:
        tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), row[1] or ""))
        shingle_sets.append(
            {
                " ".join(tokens[i : i + width])
                for i in range(max(len(tokens) - width + 1, 1))
                if tokens
            }
        )
    link_counts = [0] * len(rows)
    components = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if min_size and 100 * min_size >= threshold_percent * max_size:
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                link_counts[a], link_counts[b], merged = (
                    link_counts[a] + 1,
                    link_counts[b] + 1,
                    components[a] | components[b],
                )
                for member in merged:
                    components[member] = merged
    component_ids = [
        min({rows[index][0] for index in component} - {None}, default=None)
        for component in components
    ]
    return to_multiset(
        zip(
            (row[0] for row in rows), map(len, shingle_sets), component_ids, link_counts
        )
    )


def edited(text, rng, num_edits):
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(["x", "y", "z", ""])
    return " ".join(tokens)


small_sets = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=12,
)


@given(small_sets, small_sets, st.integers(1, 10))
def test_prefix_tree_matches_brute_force(indexed_sets, probe_sets, threshold_tenths):
    def to_ordered_sets(sets):
        return [
            OrderedSet(np.array(sorted(elements)), len(elements) + num_unshared)
            for elements, num_unshared in sets
        ]

    actual = PrefixTree(to_ordered_sets(indexed_sets)).similar(
        to_ordered_sets(probe_sets), Fraction(threshold_tenths, 10)
    )
    assert sorted(
        (member, probe) for member, matches in actual for probe in matches
    ) == [
        (i, j)
        for i, (a, num_unshared_a) in enumerate(indexed_sets)
        for j, (b, num_unshared_b) in enumerate(probe_sets)
        if 10 * len(a & b)
        >= threshold_tenths * (len(a | b) + num_unshared_a + num_unshared_b)
    ]


def test_jaccard_groups_handles_large_components_chains_and_edge_cases(spark):
    rng = random.Random(1)
    base_text = generate_text("base", 60)
    chain_text = generate_text("chain", 80)
    rows = [(i, edited(base_text, rng, rng.randrange(5))) for i in range(250)]
    for i in range(40):
        chain_text = edited(chain_text, rng, 1)
        rows.append((500 - i, chain_text))
    rows += [
        (600 + i, " ".join(rng.choices("abAé", k=rng.randrange(7)))) for i in range(150)
    ]
    rows += [*make_edge_case_documents(), (950, generate_text("long", 29_000))]
    groups_df = jaccard_groups(
        create_documents_df(spark, rows), width=2, threshold=0.8, part_load=8000
    )
    assert to_multiset(groups_df.select(*OUTPUT_COLUMNS)) == expected_components(
        rows, 2, 80
    )


def test_deduplication_keeps_one_row_per_component_with_inclusive_threshold(spark):
    rows = [
        (3, "a b c d"),
        (2, "A B C D E"),
        (2, "A B C D E"),
        (None, "a b c d"),
        (4, "p q r"),
        (5, "p q r s"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (6, None), (7, ""), (2, "z")])
    )
    deduplicated_df = drop_near_duplicates(docs_df, width=1, threshold=0.8)
    expected = [
        (2, "A B C D E"),
        (2, "z"),
        (4, "p q r"),
        (5, "p q r s"),
        (6, None),
        (7, ""),
    ]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )
    assert preserves_input_columns(deduplicated_df, docs_df)

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = (
            deduplicated_df.select("*")._jdf.queryExecution().executedPlan().toString()
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_corpus(spark, data_dir, corpus):
    assert to_multiset(
        queries.near_duplicate_groups(spark, data_dir)
    ) == expected_components(corpus, 4, 85)
