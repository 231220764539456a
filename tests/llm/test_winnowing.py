"""Test winnowing fingerprints against a rolling-hash reference implementation."""

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sponsorscope.llm.columns import words_of
from sponsorscope.llm.winnowing import (
    WinnowingConfig,
    format_fingerprint,
    character_tokens,
    fingerprint,
    fingerprint_similarity,
    shared_hashes,
)
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def expected_fingerprints(tokens, ngram_size, window_size):
    def rotate_left(value, bits):
        return (value << bits | value >> (64 - bits)) % 2**64

    token_hashes = [xxh64_intdigest(token.encode(), 42) for token in tokens]
    rolling_hash = 0
    ngram_hashes = []
    for i, token_hash in enumerate(token_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ token_hash
            ^ (
                rotate_left(token_hashes[i - ngram_size], ngram_size)
                if i >= ngram_size
                else 0
            )
        )
        if i >= min(ngram_size, len(token_hashes)) - 1:
            ngram_hashes.append((rolling_hash + 2**63) % 2**64 - 2**63)
    windows = (
        range(start, min(start + window_size, len(ngram_hashes)))
        for start in range(max(len(ngram_hashes) - window_size + 1, 1))
    )
    selected_positions = {
        min(positions, key=lambda i: (ngram_hashes[i], -i))
        for positions in windows
        if positions
    }
    return [(i, ngram_hashes[i]) for i in sorted(selected_positions)]


@pytest.mark.parametrize(("gram", "window"), [(1, 1), (4, 5), (7, 3)])
def test_fingerprints_match_rolling_hash_reference(spark, gram, window):
    rng = random.Random(gram)
    rows = [
        (length, " ".join(rng.choices("ab", k=length))) for length in range(40)
    ] + make_edge_case_documents()
    fingerprint_col = fingerprint(
        F.col("text"), WinnowingConfig(gram, window, words_of)
    )
    for text, actual in (
        with_conflicting_columns(create_documents_df(spark, rows))
        .select("text", fingerprint_col)
        .collect()
    ):
        assert actual == expected_fingerprints(
            words((text or "").lower()), gram, window
        )


def test_hash_ties_select_rightmost_position(spark):
    fingerprint_col = fingerprint(
        F.lit("aa aaaa"), WinnowingConfig(2, 3, character_tokens)
    )
    assert spark.range(1).select(fingerprint_col["position"]).first()[0] == [2, 3, 4]


def test_shared_hashes_locates_long_passages_and_ignores_short_ones(spark):
    def make_overlapping_pair(seed, overlap_length):
        passage = [f"p{seed}x{i}" for i in range(overlap_length)]
        return [
            " ".join([*filler * prefix_length, *passage, filler])
            for filler, prefix_length in (("l", 9), ("r", 14))
        ]

    rows = [
        (overlap_length, *make_overlapping_pair(seed, overlap_length))
        for seed in range(60)
        for overlap_length in (3, 8)
    ]
    pairs_df = spark.createDataFrame(rows, "n int, a string, b string")
    for overlap_length, matches in pairs_df.select(
        "n", shared_hashes(fingerprint(F.col("a")), fingerprint(F.col("b")))
    ).collect():
        assert {match.right - match.left for match in matches} == (
            {5} if overlap_length == 8 else set()
        )


def test_fingerprint_similarity_and_equality(spark):
    text = generate_text(1, 300)
    rows = [
        (text, other)
        for other in (
            text.upper().replace(" ", " ,\n"),
            generate_text(1, 150),
            generate_text(2, 300),
        )
    ]
    rows += [(None, ""), (None, "a")]
    a = fingerprint(F.col("a"))
    b = fingerprint(F.col("b"))
    actual = (
        spark.createDataFrame(rows, "a string, b string")
        .select(
            fingerprint_similarity(a, b), format_fingerprint(a) == format_fingerprint(b)
        )
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx([1, 0.5, 0, 1, 0], abs=0.07)
    assert [row[1] for row in actual] == [True, False, False, True, False]


def test_fingerprint_needs_no_python_udf_or_shuffle_and_handles_empty_input(
    spark, data_dir
):
    fingerprints_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        fingerprint(F.col("text"))
    )
    plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert (
        create_documents_df(spark, []).select(fingerprint(F.col("text"))).collect()
        == []
    )
