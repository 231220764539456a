"""Test source targets against a reference budget allocation, and copy counts against sampling rates."""

from collections import Counter

import pytest

from sponsorscope.llm import queries
from sponsorscope.llm.mixing import MixConfig, mix_sources, source_rates, with_copies
from tests.llm.support import (
    to_multiset,
    create_documents_df,
    preserves_input_columns,
    make_edge_case_documents,
    with_conflicting_columns,
    words,
)


def expected_targets(rows):
    word_counts = Counter()
    for _, text, _, source in rows:
        word_counts[source] += len(words(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, budget = {}, 1.5 * sum(word_counts.values())
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in weights
            if allocations[source] > 2 * word_counts[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * word_counts[source]
            budget -= targets[source]
            del weights[source]


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    rows = [
        (0, "w " * size, "en", source)
        for source, size in (("a", 10), ("b", 150), (None, 40))
    ]
    rates_df = source_rates(
        create_documents_df(spark, rows), queries.MIX_CONFIG
    ).select("source", "weight", "target")
    assert to_multiset(rates_df) == to_multiset(
        [("a", 3, 20), ("b", 1, 200), (None, 2, 80)]
    )


def test_mixing_handles_edge_case_documents(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents())
    )
    allocations = with_copies(docs_df, "share", queries.MIX_CONFIG).collect()
    assert {row.source: row.share.target for row in allocations} == pytest.approx(
        expected_targets(make_edge_case_documents())
    )
    mixed_df = mix_sources(docs_df, queries.MIX_CONFIG)
    assert to_multiset(mixed_df) == to_multiset(
        row[:-1] for row in allocations for _ in range(row.share.copies)
    )
    assert preserves_input_columns(mixed_df, docs_df)


def test_fractional_sampling_matches_rate_and_is_deterministic_per_seed(spark):
    rows = [(doc_id, "w", "en", "abc"[doc_id % 3]) for doc_id in range(6000)]

    def run_mix(seed, num_partitions):
        return to_multiset(
            mix_sources(
                create_documents_df(spark, rows, num_partitions),
                MixConfig({"a": 9, "b": 1}, seed=seed),
            )
        )

    row_counts = run_mix(0, 2)
    assert {(row[3], copies) for row, copies in row_counts.items()} == {
        ("a", 2),
        ("a", 3),
        ("b", 1),
    }
    assert Counter(row[3] for row in row_counts.elements()) == pytest.approx(
        {"a": 5400, "b": 600}, abs=70
    )
    assert row_counts == run_mix(0, 5) != run_mix(1, 2)


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(create_documents_df(spark, []), queries.MIX_CONFIG).collect() == []
    )


def test_query_meets_source_targets_on_corpus(spark, data_dir, corpus):
    actual = queries.source_mix(spark, data_dir).collect()
    targets = expected_targets(corpus)
    assert {row.doc_id: row.size for row in actual} == {
        row[0]: len(words(row[1])) for row in corpus
    }
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in actual)
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        max_stddev = sum(row.size**2 for row in source_rows) ** 0.5 / 2
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=3 * max_stddev
        )
