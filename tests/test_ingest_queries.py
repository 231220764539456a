"""Tests comparing the ingestion queries with a slow single-node reference parser on the provided raw files."""

import csv
import hashlib
import io
import math
import re
import zipfile
from dataclasses import dataclass, field
from datetime import date, timedelta
from xml.dom import minidom

import numpy as np
import pyarrow.parquet as pq
import pytest

from sponsorscope import schemas
from sponsorscope.queries import builds, streams
from sponsorscope.queries.sql import build_statement
from tests.support import assert_same_table, run_sql, write_tables

FILE_NAME_PATTERNS = {
    "lca": re.compile(r"lca_disclosure_data_fy(\d{4})_q([1-4])\.xlsx$"),
    "uscis": re.compile(r"uscis_h1b_employers_fy(\d{4})()\.csv$"),
}
EXPECTED_HEADERS = {
    "lca": {name.upper() for name in schemas.FILING_COLUMNS},
    "uscis": set(schemas.PETITION_HEADERS),
}
PARSER_VERSIONS = {"lca": "xlsx-2", "uscis": "csv-2"}


@dataclass
class RawFile:
    path: str
    etag: str
    content: bytes
    status: str = "ignored"
    period: tuple = ()
    headers: list | None = None
    rows: list = field(default_factory=list)

    @property
    def source(self) -> str:
        return self.path.split("/")[0]

    @property
    def name(self) -> str:
        return self.path.split("/")[-1]

    @property
    def sha256(self) -> str:
        return hashlib.sha256(self.content).hexdigest()


def _extract_text(node, tag: str) -> str:
    return "".join(
        child.data
        for element in node.getElementsByTagName(tag)
        for child in element.childNodes
    )


def _parse_sheet(content: bytes) -> list[dict]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheet_path = targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ]
    shared_strings = [
        _extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]

    def get_cell_value(cell):
        return (
            shared_strings[int(_extract_text(cell, "v"))]
            if cell.getAttribute("t") == "s"
            else _extract_text(cell, "v") + _extract_text(cell, "t")
        )

    return [
        {
            re.sub(r"\d", "", cell.getAttribute("r")): get_cell_value(cell)
            for cell in row.getElementsByTagName("c")
        }
        for row in find_elements("xl/" + sheet_path.removeprefix("/xl/"), "row")
    ]


def _stored(column_name: str, text: str | None) -> str | None:
    if text and re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
    ):
        if column_name.endswith("_date"):
            return f"{date(1899, 12, 30) + timedelta(math.floor(float(text)))} 00:00:00"
        if re.search(
            "^wage_rate|^prevailing|^total_|_employment$|^change_employer|^amended",
            column_name,
        ):
            return np.format_float_positional(float(text), trim="-")
    return text or None


def _read_workbook(file: RawFile) -> None:
    try:
        header, *rows = _parse_sheet(file.content)
    except zipfile.BadZipFile:
        return
    file.status, file.headers = "processed", list(header.values())
    lineage = dict(
        zip(
            (*schemas.RELEASE_COLUMNS, "source_file"),
            (*file.period, file.name),
            strict=True,
        )
    )
    for row in rows:
        cells = {header.get(column_letter): text for column_letter, text in row.items()}
        if cells.get("CASE_NUMBER"):
            file.rows.append(
                {
                    name: _stored(name, cells.get(name.upper()))
                    for name in schemas.FILING_COLUMNS
                }
                | lineage
            )


def _read_export(file: RawFile) -> None:
    header, *records = csv.reader(
        io.StringIO(file.content.decode("utf-8-sig"), newline="")
    )
    file.headers = [name.strip() for name in header]
    if EXPECTED_HEADERS["uscis"] <= set(file.headers):
        file.status = "processed"
        for record in records:
            cells = dict(zip(file.headers, record, strict=True))
            row = {
                name: cells[source_header].strip(" \u00a0") or None
                for source_header, name in schemas.PETITION_HEADERS.items()
            }
            count = cells["Measure Values"].replace(",", "") or None
            file.rows.append(row | {"measure_value": count, "source_file": file.name})


@pytest.fixture(scope="module")
def raw_files(data_dir) -> list[RawFile]:
    rows = pq.read_table(f"{data_dir}/raw_files.parquet").to_pylist()
    files = [RawFile(row["file_path"], row["etag"], row["content"]) for row in rows]
    files = [file for file in files if file.source in FILE_NAME_PATTERNS]
    for file in files:
        if period_match := FILE_NAME_PATTERNS[file.source].search(file.name.lower()):
            file.status, file.period = "failed", tuple(
                int(part) if part else None for part in period_match.groups()
            )
            (_read_workbook if file.source == "lca" else _read_export)(file)
    assert {file.status for file in files} == {"ignored", "failed", "processed"}
    return files


def _get_bronze_rows(raw_files, source: str) -> list[dict]:
    return [row for file in raw_files if file.source == source for row in file.rows]


def test_lake_ingest_stream(spark, data_dir, raw_files):
    expected = [
        (
            file.path,
            file.status,
            *(
                (file.sha256, len(file.rows))
                if file.status == "processed"
                else (None, None)
            ),
        )
        for file in raw_files
    ]
    assert sorted(streams.lake_ingest_stream(spark, data_dir).collect()) == sorted(
        expected
    )


def test_raw_to_gold(spark, data_dir, raw_files, tmp_path):
    bronze_path = write_tables(
        tmp_path,
        lca_filings=_get_bronze_rows(raw_files, "lca"),
        petition_counts=_get_bronze_rows(raw_files, "uscis"),
        role_rules=pq.read_table(f"{data_dir}/role_rules.parquet").to_pylist(),
    )
    sponsors_sql = f"""
        SELECT employer, fiscal_year, role_family, certified_applications, median_wage,
               match_type, total_approved, total_denied
        FROM ({build_statement("gold_employer_role_year")})
        LEFT JOIN ({build_statement("gold_employer_approvals")}) USING (employer, fiscal_year)
    """
    assert_same_table(
        builds.raw_to_gold(spark, data_dir), run_sql(sponsors_sql, bronze_path)
    )
