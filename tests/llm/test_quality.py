"""Test quality metrics against a Python reference, and verdicts against labels. Low-quality texts are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sponsorscope.llm import queries
from sponsorscope.llm.quality import (
    LanguageProfile,
    assess_quality,
    fit_language_profiles,
    drop_low_quality_documents,
)
from tests.llm.support import (
    to_multiset,
    create_documents_df,
    preserves_input_columns,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def expected_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_tokens = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * num_repeated_tokens > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_tokens,
        failed,
    )


def distance(left, right):
    terms = (
        p * math.log2(2 * p / (p + q))
        for a, b in zip(left, right)
        for p, q in ((a, b), (b, a))
        if p
    )
    return math.sqrt(sum(terms) / 2)


def assess_texts(spark, texts, profiles):
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [
        row[0]
        for row in texts_df.select(assess_quality(F.col("text"), profiles)).collect()
    ]


@pytest.fixture(scope="module")
def references(spark):
    return fit_language_profiles(
        create_documents_df(
            spark, [(doc_id, generate_text(doc_id, 300)) for doc_id in range(30)]
        ),
        common_words=7,
    )


def test_counts_match_reference_on_edge_case_and_repetitive_texts(spark, references):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "<b>\r\n", "\n"], k=length))
        for length in range(120)
    ]
    texts += [
        "w " * repeats + generate_text(1, 100 - repeats) for repeats in (30, 31)
    ] + [generate_text(1, 19), generate_text(1, 20)]
    texts += [row[1] for row in make_edge_case_documents()] + ["again and " * 30_000]
    assert [tuple(row[:6]) for row in assess_texts(spark, texts, references)] == list(
        map(expected_counts, texts)
    )


def test_computes_distances_to_nearest_language_profile(spark):
    english = LanguageProfile(
        "en", [0.9, 0.04, 0.01, 0.05, 0.0], ["the", "of"], [0.2, 0.1]
    )
    french = LanguageProfile("fr", [1.0, 0.0, 0.0, 0.0, 0.0], ["de"], [0.3])
    (assessment,) = assess_texts(spark, ["The cat, the 2 €"], [french, english])
    assert assessment.language == "en"
    assert assessment.word_distance == pytest.approx(
        distance([0.4, 0, 0.6], [0.2, 0.1, 0.7])
    )
    assert assessment.class_distance == pytest.approx(
        distance([12 / 16, *[1 / 16] * 4], english.class_shares)
    )


def test_rejects_low_quality_text_unless_too_short_to_assess(spark, references):
    text = generate_text("fresh", 300)
    keywords = [word for word in text.split() if len(word) > 3]
    cases = {
        text: True,
        text.upper(): False,
        text.replace(" ", "$$$ "): False,
        " ".join(f"{word} {index}" for index, word in enumerate(text.split())): False,
        " ".join(keywords): False,
        " ".join(keywords[:30]): True,
        " ".join("ABCDEFGHIJKLMNOPQRSTUVWXYZ"): True,
        None: False,
    }
    assert [row.kept for row in assess_texts(spark, cases, references)] == list(
        cases.values()
    )


def test_profiles_aggregate_all_documents_per_language(spark):
    texts = [
        ("A a b", "x"),
        ("a c b d e", "x"),
        ("z z z z", None),
        ("q", "y"),
        (None, "x"),
    ]
    rows = [(doc_id, text, lang, "web") for doc_id, (text, lang) in enumerate(texts)]
    profiles = fit_language_profiles(
        create_documents_df(spark, rows), common_words=2, min_words=4
    )
    assert [
        (profile.language, profile.words, profile.word_shares) for profile in profiles
    ] == [
        ("x", ["a", "b"], [3 / 8, 2 / 8]),
        (None, ["z"], [1.0]),
    ]


def test_handles_edge_case_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents())
    )
    filtered_df = drop_low_quality_documents(docs_df, fit_language_profiles(docs_df))
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        None: 1,
        903: 3,
        904: 1,
    }
    assert preserves_input_columns(filtered_df, docs_df)
    assert fit_language_profiles(create_documents_df(spark, [])) == []
    assert [
        row.kept for row in assess_texts(spark, ["", generate_text(1, 200).upper()], [])
    ] == [False, True]


def test_query_matches_labels_without_python_udfs(
    spark, data_dir, corpus, corpus_labels
):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    rows_by_id = {row.doc_id: row for row in verdicts_df.collect()}
    assert to_multiset(row[:7] for row in rows_by_id.values()) == to_multiset(
        (row[0], *expected_counts(row[1])) for row in corpus
    )
    labeled_rows = (
        (rows_by_id[doc_id], label["quality"])
        for doc_id, label in corpus_labels.items()
    )
    eligible_rows = [
        (row, quality) for row, quality in labeled_rows if not row.base_failed
    ]
    assert sum(row.kept == quality for row, quality in eligible_rows) >= 0.98 * len(
        eligible_rows
    )
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()
