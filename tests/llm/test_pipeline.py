"""Test that each pipeline stage is applied to the output of the previous stage."""

import pytest

import corpus_pipeline
from sponsorscope.storage.scratch import materialize
from tests.llm.support import (
    create_documents_df,
    preserves_input_columns,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def test_injected_defects_are_removed_at_expected_stage(spark):
    passage = generate_text("passage", 60)
    clean_rows = [
        (doc_id, generate_text(doc_id, 200), "en", "ab"[doc_id % 2])
        for doc_id in range(20)
    ]
    injected_rows = [
        (100, generate_text("shouted", 200).upper()),
        (101, clean_rows[0][1]),
        (102, clean_rows[1][1] + " and more"),
        (103, f"{generate_text('first', 150)}\n{passage}"),
        (104, f"{passage}\t{generate_text('second', 150)}"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, clean_rows + injected_rows + make_edge_case_documents()
        ).selectExpr("*", "0L AS n_chars")
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "unused")))
    filtered, deduplicated, span_deduplicated, mixed, chunks = (
        df.collect() for df in stage_dfs[1:]
    )

    assert all(
        df.columns == docs_df.columns and preserves_input_columns(df, docs_df)
        for df in stage_dfs[1:-1]
    )
    assert {row.doc_id for row in filtered} == {
        *range(20),
        101,
        102,
        103,
        104,
        903,
        904,
        None,
    }
    assert sorted(row.doc_id for row in deduplicated) == [
        *range(20),
        103,
        104,
        903,
        903,
        904,
    ]
    text_by_id = {row.doc_id: row.text for row in span_deduplicated}
    assert (
        text_by_id[104] == f"\t{generate_text('second', 150)}"
        and passage in text_by_id[103]
    )
    assert all(text_by_id[doc_id] == text for doc_id, text, *_ in clean_rows)
    assert all(row.n_chars == len(row.text) for row in span_deduplicated)
    assert set(mixed) <= set(span_deduplicated) and len(mixed) > len(span_deduplicated)
    assert sorted(row.doc_id for row in chunks if row.start == 0) == sorted(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 50))]], ids=["empty", "single"]
)
def test_run_handles_empty_and_single_row_input(spark, tmp_path, rows):
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == {row[0] for row in rows}
