"""Test the string kernel against subsequence enumeration, and the classifier on held-out texts. Toxic examples are synthetic."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sponsorscope.llm import queries
from sponsorscope.llm.string_kernel import Expansion, fit_svm, nystrom_features
from sponsorscope.llm.toxicity import (
    TrainingConfig,
    fit_toxicity,
    sample_labeled_texts,
    with_toxicity,
)
from tests.llm.support import (
    to_multiset,
    create_documents_df,
    preserves_input_columns,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ("dimwit", "blockhead", "numbskull", "scoundrel")
EXAMPLES_SCHEMA = "text string, toxic int"


def reference_kernel(left, right, decay):
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), 3):
            weights["".join(padded[index] for index in indices)] += decay ** (
                indices[-1] - indices[0] + 1
            )
        return weights

    a = extract_features(left)
    b = extract_features(right)
    return (
        sum(a[subsequence] * b[subsequence] for subsequence in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )


def generate_labeled_sentences(count):
    rng = random.Random(0)
    for i in range(count):
        tokens = generate_text(i, 12).split()
        toxic = int(i % 4 == 0)
        tokens[rng.randrange(12) : 0] = [rng.choice(INSULTS)] * toxic
        yield " ".join(tokens), toxic


def scores(spark, model, texts):
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row.score for row in with_toxicity(texts_df, "score", model).collect()]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        spark.createDataFrame(
            [*generate_labeled_sentences(600), (None, 1), ("dimwit", None)],
            EXAMPLES_SCHEMA,
        )
    )


strings = st.lists(st.text("abcé漢", min_size=1, max_size=9), min_size=1, max_size=5)


@settings(deadline=None, max_examples=40)
@given(strings, strings)
def test_kernel_matches_reference(words, landmarks):
    expected = [
        [reference_kernel(word, landmark, 0.6) for landmark in landmarks]
        for word in words
    ]
    assert Expansion.of(landmarks, 0.6).at(words) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_nystrom_features_reproduce_kernel_at_landmarks():
    features = nystrom_features(INSULTS, 0.5)
    expected = [
        [reference_kernel(word, insult, 0.5) for insult in INSULTS]
        for word in ("dimmwit", "head")
    ]
    assert features.at(["dimmwit", "head"]) @ features.at(INSULTS).T == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_svm_decision_boundary_is_midway_between_support_vectors():
    weights, bias = fit_svm(
        np.array([[-9.0], [1.0], [3.0], [4.0]]),
        np.array([-1.0, -1, 1, 1]),
        np.full(4, 1e6),
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=1e-3)


def test_detects_obfuscated_insults_without_flagging_clean_texts(spark, model):
    obfuscated_insults = [
        "DIMWIT!",
        "blockkhead",
        "numbsxkull",
        "scouundrel",
        "d.i.m.w.i.t",
        "b l o c k h e a d",
        "numb5skull",
    ]
    assert (
        min(
            scores(
                spark,
                model,
                [
                    f"{generate_text(word, 8)} {word} {generate_text('end', 5)}"
                    for word in obfuscated_insults
                ],
            )
        )
        >= 0.7
    )
    assert (
        max(
            scores(
                spark,
                model,
                [generate_text(f"unseen {i}", 200, 10**6) for i in range(50)],
            )
        )
        < 0.7
    )
    assert (
        scores(spark, model, [f"{generate_text('long', 40_000)} {'x' * 5000} dimwit"])[
            0
        ]
        >= 0.7
    )


def test_near_duplicate_toxic_examples_do_not_cause_false_positives(spark):
    benign_text = generate_text("copied", 400, 10**6)
    near_duplicates = [
        (f"{benign_text} dimwit {generate_text(i, 3)}", 1) for i in range(150)
    ]
    model = fit_toxicity(
        spark.createDataFrame(
            [*generate_labeled_sentences(600), *near_duplicates], EXAMPLES_SCHEMA
        )
    )
    assert [
        score >= 0.7 for score in scores(spark, model, [benign_text, *INSULTS])
    ] == [False, True, True, True, True]


def test_handles_edge_case_and_empty_input(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents())
    )
    scored_df = with_toxicity(docs_df, "score", model)
    assert preserves_input_columns(scored_df, docs_df)
    assert all(
        0 <= row.score < 0.7 and (row.score == 0) == (not (row.text or "").strip())
        for row in scored_df.collect()
    )
    assert with_toxicity(create_documents_df(spark, []), "score", model).collect() == []
    assert scores(
        spark, fit_toxicity(spark.createDataFrame([], EXAMPLES_SCHEMA)), ["word", None]
    ) == [0.5, 0]


def test_sampling_caps_size_and_handles_conflicting_or_invalid_labels(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in (*range(20), None)]
    )
    labels = [
        *((doc_id, 0) for doc_id in range(15)),
        (0, 1),
        (0, 1),
        (16, None),
        (17, 2),
        (None, 1),
    ]
    examples_df = sample_labeled_texts(
        docs_df,
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        TrainingConfig(max_texts=5),
    )
    assert to_multiset(examples_df.select("toxic")) == {(0,): 5, (1,): 1}


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = list(enumerate(generate_labeled_sentences(120)))

    def train_and_score(input_dir, flip_held_out):
        labels = [
            (
                doc_id,
                toxic ^ (flip_held_out and zlib.crc32(str(doc_id).encode()) % 3 == 1),
            )
            for doc_id, (_, toxic) in rows
        ]
        create_documents_df(
            spark, [(doc_id, text) for doc_id, (text, _) in rows]
        ).write.parquet(f"{input_dir}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
            f"{input_dir}/labels.parquet"
        )
        return {
            row.doc_id: row.score
            for row in queries.toxicity_scores(spark, str(input_dir)).collect()
        }

    assert train_and_score(tmp_path / "true", False) == pytest.approx(
        train_and_score(tmp_path / "flipped", True), abs=1e-4
    )


def test_held_out_recall_and_false_positives_on_corpus(spark, data_dir, corpus_labels):
    held_out_rows = [
        row
        for row in queries.toxicity_scores(spark, data_dir).collect()
        if row.held_out
    ]
    labeled_rows = (row for row in held_out_rows if row.doc_id in corpus_labels)
    confusion_matrix = Counter(
        (corpus_labels[row.doc_id]["toxic"], row.predicted) for row in labeled_rows
    )
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
