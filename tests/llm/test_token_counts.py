"""Test block-wise token counting against splitting whole files on the EOS token."""

import numpy as np
import pytest

from sponsorscope.errors import InvalidInputError
from sponsorscope.llm.token_counts import count_tokens, list_token_files
from tests.llm.support import to_multiset

EOS_TOKEN_ID = 257


def expected_documents(tokens):
    start = 0
    for position, token in enumerate(tokens):
        if token == EOS_TOKEN_ID:
            yield start, position - start, True
            start = position + 1
    if start < len(tokens):
        yield start, len(tokens) - start, False


@pytest.mark.parametrize(
    ("token_type", "block_tokens"),
    [("<u2", 1), ("<u2", 7), (">u4", 64), ("<i4", 1 << 21)],
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, token_type, block_tokens
):
    tokens_by_file = {
        "random": np.random.default_rng(0)
        .choice([EOS_TOKEN_ID, 1, 256, 5], 500, p=[0.1, 0.3, 0.3, 0.3])
        .tolist(),
        "one long": [3] * 300 + [EOS_TOKEN_ID],
        "no separator": [256, 1] * 14,
        "only separators": [EOS_TOKEN_ID] * 9,
        "empty": [],
    }
    for name, tokens in tokens_by_file.items():
        (tmp_path / f"{name}.bin").write_bytes(
            np.array(tokens, token_type).tobytes() + b"\x01"
        )
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID, token_type, block_tokens
    )
    assert to_multiset(counts_df) == to_multiset(
        (f"file:{tmp_path}/{name}.bin", index, *document)
        for name, tokens in tokens_by_file.items()
        for index, document in enumerate(expected_documents(tokens))
    )


def test_handles_edge_case_file_listings_and_rejects_out_of_range_eos(spark, tmp_path):
    path = tmp_path / "tokens.bin"
    path.write_bytes(np.array([4, 4, EOS_TOKEN_ID], "<u2").tobytes())
    rows = [
        (str(path), 6, 1, 1),
        (str(path), 6, 2, 2),
        (None, 6, 3, 3),
        ("missing", None, 4, 4),
    ]
    files_df = spark.createDataFrame(
        rows, "path string, length long, total int, first int"
    )
    assert count_tokens(files_df, EOS_TOKEN_ID).collect() == [
        (str(path), 0, 0, 2, True)
    ]
    assert count_tokens(files_df.limit(0), EOS_TOKEN_ID).collect() == []
    with pytest.raises(InvalidInputError):
        count_tokens(files_df, 70_000)
