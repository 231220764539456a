"""Test data builders and assertion helpers. All names, numbers and contact details are synthetic."""

import csv
import io
import math
import zipfile
from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sponsorscope import schemas
from sponsorscope.functions.titles import RoleRule
from sponsorscope.sources.tables import SCHEMAS

FIXED_TIMESTAMP = datetime(2025, 3, 1, 12, tzinfo=UTC)
RULES = [
    RoleRule(1, "data_analyst", "data analyst", True),
    RoleRule(2, "software_engineer", r"software|\bswe\b", False),
]


def make_filing(case_number, release=(2025, 1), **overrides) -> dict:
    """Return a valid, certified bronze filing row with optional column overrides."""
    year, quarter = release
    return {
        "case_number": case_number,
        "case_status": "Certified",
        "decision_date": "2024-11-05 00:00:00",
        "visa_class": "H-1B",
        "job_title": "Data Analyst",
        "soc_code": "15-2051.00",
        "full_time_position": "Y",
        "total_worker_positions": "1",
        "new_employment": "1",
        "employer_name": "Vex Labs, Inc.",
        "employer_state": "TX",
        "employer_fein": "12-3456789",
        "naics_code": "541511",
        "worksite_state": "TX",
        "wage_rate_of_pay_from": "100000",
        "wage_unit_of_pay": "Year",
        "prevailing_wage": "90000",
        "pw_unit_of_pay": "Year",
        "pw_wage_level": "II",
        "willful_violator": "N",
        "source_fiscal_year": year,
        "source_quarter": quarter,
        "source_file": f"LCA_Disclosure_Data_FY{year}_Q{quarter}.xlsx",
    } | overrides


def make_petition(measure="New Employment Approval", count="10", **overrides) -> dict:
    """Return a bronze petition count row for the default employer in ``make_filing``."""
    return {
        "employer_name": "VEX LABS INC",
        "fiscal_year": "2025",
        "measure_name": measure,
        "tax_id_last4": "6789",
        "measure_value": count,
        "source_file": "uscis_h1b_employers_fy2025.csv",
    } | overrides


def make_raw_file(
    path: str, content: bytes, etag: str = "1", modified_at: datetime = FIXED_TIMESTAMP
) -> dict:
    return {
        "file_path": path,
        "etag": etag,
        "modified_at": modified_at,
        "content": content,
    }


def create_arrow_table(rows, schema) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark, rows, schema=schemas.FILINGS):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_table(path: Path, rows, schema) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def write_tables(folder: Path, **rows) -> str:
    """Write every input table as Parquet, leaving it empty if no rows are provided."""
    for name, schema in SCHEMAS.items():
        write_table(folder / f"{name}.parquet", rows.get(name, []), schema)
    return str(folder)


def evaluate_column_function(spark, function, values, schema="text string") -> list:
    """Apply a column function to each value or tuple of arguments and collect the results."""
    df = spark.createDataFrame(
        [value if isinstance(value, tuple) else (value,) for value in values], schema
    )
    return [row[0] for row in df.select(function(*df.columns)).collect()]


def make_workbook_from_xml(sheet_rows: str, shared_strings: str | None = None) -> bytes:
    """Build an XLSX workbook with the given row XML as its first sheet.

    The sheet is stored as ``sheet2.xml`` with an absolute relationship target to mimic some XLSX writers.
    """
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    document_rels_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def build_rels_xml(*targets):
        relationships = (
            f'<Relationship Id="rId{rel_id}" Type="{document_rels_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, start=1)
        )
        package_rels_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_rels_ns}">{"".join(relationships)}</Relationships>'

    sheet_rels = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
    ]
    shared_string_rels = (
        [("sharedStrings", "sharedStrings.xml")] if shared_strings else []
    )
    parts = {
        "_rels/.rels": build_rels_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_rels_xml(*sheet_rels, *shared_string_rels),
        "xl/workbook.xml": f'<workbook xmlns="{main_ns}" xmlns:r="{document_rels_ns}"><sheets>'
        '<sheet name="Cases" sheetId="2" r:id="rId2"/><sheet name="Notes" sheetId="1" r:id="rId1"/>'
        "</sheets></workbook>",
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{main_ns}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{main_ns}"><sheetData>{sheet_rows}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main_ns}">{shared_strings or ""}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_sheet_xml(*rows) -> str:
    cell_template = '<c t="inlineStr"><is><t>{}</t></is></c>'
    return "".join(
        "<row>" + "".join(cell_template.format(escape(text)) for text in row) + "</row>"
        for row in rows
    )


def make_workbook(*rows) -> bytes:
    """Build an XLSX workbook from rows of strings, where the first row is the header."""
    return make_workbook_from_xml(make_sheet_xml(*rows))


def make_filings_workbook(*filings: dict) -> bytes:
    columns = schemas.FILING_COLUMNS
    return make_workbook(
        [name.upper() for name in columns],
        *([row.get(name) or "" for name in columns] for row in filings),
    )


def make_petitions_csv(*petitions: dict) -> bytes:
    buffer = io.StringIO()
    records = (
        [row.get(name) for name in schemas.PETITION_HEADERS.values()]
        for row in petitions
    )
    csv.writer(buffer).writerows([schemas.PETITION_HEADERS, *records])
    return buffer.getvalue().encode()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]

    def sort_key(row):
        return repr(
            [f"{value:.9g}" if isinstance(value, float) else value for value in row]
        )

    return sorted(zip(*columns, strict=True), key=sort_key)


def assert_same_table(actual, expected) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )

    def get_dtypes(table):
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"{get_dtypes(actual)} != {get_dtypes(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(one, other) -> bool:
    both_floats = isinstance(one, float) and isinstance(other, float)
    return math.isclose(one, other, rel_tol=1e-12) if both_floats else one == other


def column(rows, name: str) -> list:
    """Return a column's values in sorted order, nulls first."""
    return sorted(
        (row[name] for row in rows.collect()),
        key=lambda value: (value is not None, value),
    )


def collect_as_dict(rows, key: str, value: str) -> dict:
    pairs = rows.selectExpr(key, value).collect()
    assert len(dict(pairs)) == len(pairs), f"{key} is repeated"
    return dict(pairs)


class Stop(Exception):
    """Raised to simulate a job being killed at a specific point."""


def stop(*_arguments, **_options):
    raise Stop
