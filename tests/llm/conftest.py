"""Fixtures for the corpus tests."""

import duckdb
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(data_dir) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def corpus_labels(data_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture
def ask_duckdb():
    def run_query(sql: str, pages_path: str) -> list[tuple]:
        with duckdb.connect() as connection:
            connection.sql(f"CREATE VIEW pages AS FROM read_parquet('{pages_path}')")
            return connection.sql(sql).fetchall()

    return run_query
