"""Test that sequence packing preserves every document's token IDs and achieves high utilization."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sponsorscope.llm import queries
from sponsorscope.llm.packing import (
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from sponsorscope.llm.tokenization import (
    TOKEN_DTYPE,
    Encoder,
    Vocabulary,
    tokenizer_file,
)
from tests.llm.support import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(queries.training_vocabulary().path)
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_DTYPE,
        )
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids[start : start + capacity]), len(ids), ids[
                start : start + capacity
            ].tobytes()


def validate_and_measure_utilization(chunks, capacity):
    """Assert that sequences are contiguous and within capacity, and return the fraction of capacity used."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return sum(sequence_lengths.values()) / (len(sequence_lengths) * capacity)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    texts = [
        "",
        "It's  a\n\ntest 's",
        "e \u0301x ΟΔΟΣ Σ İ",
        "a\x1cb\x85c\u00a0d\x0be\x00",
        "x<|endoftext|>y 12 😀!!",
    ]
    texts += ["Straße, ÉTÉ!! ÿí$$$ a×b dogs' x.'s word<|endoftext|>"]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoded = map(
        Encoder(Vocabulary(tokenizer_file(name), 7)).encode, map(str.encode, texts)
    )
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [np.frombuffer(ids, TOKEN_DTYPE).tolist() for ids in encoded] == expected


def test_best_fit_picks_tightest_sequence_and_evicts_fullest():
    chunks = [Piece(0, 0, length, length, b"") for length in (5, 7, 2, 6, 4, 3)]
    sequences = [
        ([chunk.length for chunk in contents], is_open)
        for contents, is_open in pack_best_fit(chunks, 10, 2)
    ]
    assert sequences == [([7, 2], False), ([6, 4], False), ([5, 3], True)]


def test_multi_pass_merge_preserves_edge_case_documents(spark):
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 23)) for doc_id in range(200)
    ] + make_edge_case_documents()
    docs_df = with_conflicting_columns(create_documents_df(spark, rows, partitions=7))
    chunks_df = pack_documents(
        docs_df,
        queries.training_vocabulary(),
        PackingConfig(100, open_sequences=4, merge_width=2),
    )
    assert to_multiset(chunks_df.select(*Piece._fields)) == to_multiset(
        expected_chunks(rows, 100)
    )
    assert validate_and_measure_utilization(chunks_df.collect(), 100) > 0.95


def test_merges_partial_sequences_across_partitions(spark):
    chunks_df = pack_documents(
        create_documents_df(spark, [(doc_id, "word") for doc_id in range(6)], 6),
        queries.training_vocabulary(),
    )
    (sequence,) = assemble_sequences(chunks_df, pad_id=9).collect()
    assert sequence.n_tokens == 12
    assert np.frombuffer(sequence.ids, TOKEN_DTYPE).tolist()[11:] == [1] + [9] * 2036
    assert (
        len(assemble_sequences(chunks_df.filter("offset < 8")).first().ids)
        == 8 * TOKEN_DTYPE.itemsize
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), queries.training_vocabulary()
        ).collect()
        == []
    )


def test_query_matches_reference_on_corpus(spark, data_dir, corpus):
    chunks_df = queries.packed_pieces(spark, data_dir)
    expected = [
        (*chunk[:-1], zlib.crc32(chunk[-1])) for chunk in expected_chunks(corpus, 2048)
    ]
    assert to_multiset(
        chunks_df.select("doc_id", "start", "length", "doc_tokens", "ids_crc32")
    ) == to_multiset(expected)
    assert validate_and_measure_utilization(chunks_df.collect(), 2048) > 0.98
