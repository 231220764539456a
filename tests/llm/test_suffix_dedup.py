"""Test repeated span detection against a brute-force index of all byte windows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sponsorscope.llm import queries
from sponsorscope.llm.radix_sort import find_equal_suffixes
from sponsorscope.llm.suffix_buckets import (
    Segments,
    compute_anchors,
    split_into_segments,
)
from sponsorscope.llm.suffix_dedup import remove_repeated_spans, with_repeated_spans
from tests.llm.support import (
    to_multiset,
    create_documents_df,
    preserves_input_columns,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def expected_spans(rows, width):
    ranked_docs = [
        (float("inf") if row[0] is None else row[0], (row[1] or "").encode())
        for row in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked_docs, reverse=True):
        min_rank_by_window.update(
            (data[start : start + width], rank)
            for start in range(len(data) - width + 1)
        )
    for rank, data in ranked_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank:
                duplicate_mask[start : start + width] = b"x" * width
        yield tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))


def assert_spans(spark, rows, width, **kwargs):
    actual = with_repeated_spans(
        create_documents_df(spark, rows), "spans", width, **kwargs
    ).collect()
    expected = [
        (row[0], row[1], spans) for row, spans in zip(rows, expected_spans(rows, width))
    ]
    assert to_multiset(
        (row.doc_id, row.text, tuple(map(tuple, row.spans))) for row in actual
    ) == to_multiset(expected)


@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=200).map(bytes), st.integers(1, 20)
)
def test_radix_sort_returns_only_tied_suffixes_in_order(data, depth):
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    starts, groups = find_equal_suffixes(data, np.arange(len(windows)), depth)
    duplicates = sorted(
        (window, start)
        for start, window in enumerate(windows)
        if windows.count(window) > 1
    )
    assert starts.tolist() == [start for _, start in duplicates]
    assert groups.tolist() == [
        sorted({window for window, _ in duplicates}).index(window)
        for window, _ in duplicates
    ]


def test_removes_spans_seen_in_earlier_documents(spark):
    rows = [
        (1, "abcdefgh"),
        (2, "xxbcdeyyefghzz"),
        (3, "qqqqqqqqqq"),
        (4, "eyye"),
        (5, "ghxx"),
    ]
    assert dict(
        remove_repeated_spans(create_documents_df(spark, rows), 4)
        .select("doc_id", "text")
        .collect()
    ) == {
        1: "abcdefgh",
        2: "xxyyzz",
        3: "qqqqqqqqqq",
        4: "",
        5: "ghxx",
    }


@pytest.mark.parametrize(
    ("width", "bucket_windows"), [(1, 1 << 22), (11, 64), (17, 1 << 22)]
)
def test_spans_match_reference_on_two_letter_alphabet(spark, width, bucket_windows):
    rng = random.Random(width)
    rows = [
        (rng.randrange(50), "".join(rng.choices("aé", k=rng.randrange(90))))
        for _ in range(60)
    ]
    assert_spans(spark, rows, width, bucket_windows=bucket_windows)


def test_handles_edge_cases_and_skew_from_shared_passage(spark):
    passage = generate_text("hot", 15)
    rows = [
        (doc_id, f"{generate_text(doc_id, 10)} {passage} {generate_text(-doc_id, 10)}")
        for doc_id in range(200)
    ]
    rows += [
        (300, "a" * 200_000),
        (301, "a" * 49),
        (302, "ab" * 40_000),
        (303, "ba" * 30),
    ]
    rows.append((999, generate_text("long", 29_000)))
    assert_spans(spark, rows + make_edge_case_documents(), 50, bucket_windows=4096)


def test_redistributes_windows_with_hot_anchor():
    texts = [
        (
            doc_id,
            0,
            (
                generate_text(doc_id, 20)
                + generate_text("hot", 12)
                + generate_text(-doc_id, 20)
            ).encode(),
        )
        for doc_id in range(300)
    ]
    hot_anchor, hot_anchor_count = Counter(
        np.concatenate([compute_anchors(text, 50) for *_, text in texts]).tolist()
    ).most_common(1)[0]
    segments = Segments.joined(
        list(split_into_segments(texts, 50, np.array([hot_anchor], np.uint64)))
    ).places
    windows_per_key = defaultdict(int)
    for segment in segments:
        windows_per_key[int(segment["key"])] += int(segment["windows"])
    assert hot_anchor_count > 3000 and hot_anchor not in windows_per_key
    assert sum(windows_per_key.values()) == sum(len(text) - 49 for *_, text in texts)


def test_span_removal_respects_utf8_character_boundaries(spark):
    rows = [(1, "éabcdé"), (2, "ũabcdè"), (3, None), (4, "😀"), (5, "😁")]
    actual = dict(
        remove_repeated_spans(create_documents_df(spark, rows), 3)
        .select("doc_id", "text")
        .collect()
    )
    assert actual == {1: "éabcdé", 2: "ũè", 3: None, 4: "😀", 5: "😁"}


def test_handles_empty_input_and_conflicting_columns(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).collect() == []
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(1, generate_text(1, 30)), (2, generate_text(1, 30))]
        )
    )
    assert preserves_input_columns(remove_repeated_spans(docs_df), docs_df)


def test_query_matches_reference_on_corpus(spark, data_dir, corpus):
    expected = []
    for (doc_id, text, *_), spans in zip(corpus, expected_spans(corpus, 50)):
        remaining_bytes = bytearray(text.encode())
        for start, end in reversed(spans):
            del remaining_bytes[start:end]
        original_size = len(text.encode())
        expected.append(
            (
                doc_id,
                original_size,
                original_size - len(remaining_bytes),
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert to_multiset(queries.repeated_passages(spark, data_dir)) == to_multiset(
        expected
    )
