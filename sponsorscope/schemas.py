"""Explicit schemas for the inputs and the fact table. The library never relies on schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Allowlist of filing columns that may be stored, in source order. Personal contact columns,
# and any column the publisher adds later, are never ingested from the workbook.
FILING_COLUMNS = (
    "case_number",
    "case_status",
    "received_date",
    "decision_date",
    "original_cert_date",
    "visa_class",
    "job_title",
    "soc_code",
    "soc_title",
    "full_time_position",
    "begin_date",
    "end_date",
    "total_worker_positions",
    "new_employment",
    "continued_employment",
    "change_previous_employment",
    "new_concurrent_employment",
    "change_employer",
    "amended_petition",
    "employer_name",
    "trade_name_dba",
    "employer_city",
    "employer_state",
    "employer_postal_code",
    "employer_country",
    "employer_fein",
    "naics_code",
    "agent_representing_employer",
    "secondary_entity",
    "worksite_city",
    "worksite_county",
    "worksite_state",
    "worksite_postal_code",
    "wage_rate_of_pay_from",
    "wage_rate_of_pay_to",
    "wage_unit_of_pay",
    "prevailing_wage",
    "pw_unit_of_pay",
    "pw_wage_level",
    "pw_oes_year",
    "total_worksite_locations",
    "willful_violator",
    "support_h1b",
    "h1b_dependent",
    "statutory_basis",
)

# Maps each required petition export header to its bronze column.
PETITION_HEADERS = {
    "Employer (Petitioner) Name": "employer_name",
    "Fiscal Year": "fiscal_year",
    "Industry (NAICS) Code": "naics",
    "Measure Names": "measure_name",
    "Petitioner City": "petitioner_city",
    "Petitioner State": "petitioner_state",
    "Petitioner Zip Code": "petitioner_zip",
    "Tax ID": "tax_id_last4",
    "Measure Values": "measure_value",
}

# The columns that identify a release. A later release overrides an earlier one.
RELEASE_COLUMNS = ("source_fiscal_year", "source_quarter")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FILINGS = build_schema(
    **dict.fromkeys(FILING_COLUMNS, STRING),
    source_fiscal_year=INT,
    source_quarter=INT,
    source_file=STRING
)
PETITIONS = build_schema(
    **dict.fromkeys(PETITION_HEADERS.values(), STRING), source_file=STRING
)
RAW_FILES = build_schema(
    file_path=STRING, etag=STRING, modified_at=TIMESTAMP, content=BinaryType()
)
MANIFESTS = build_schema(
    source_file=STRING,
    source_etag=STRING,
    source_bytes=LONG,
    sha256=STRING,
    fiscal_year=INT,
    fiscal_quarter=INT,
    row_count=LONG,
    column_count=INT,
    bronze_blob=STRING,
    reader_version=STRING,
    bronze_bytes=LONG,
    processed_at=TIMESTAMP,
    elapsed_seconds=DOUBLE,
)
BUILD_SOURCES = build_schema(source_file=STRING, sha256=STRING, row_count=LONG)
RELEASE_PAGES = build_schema(
    fetch_id=LONG, url=STRING, fetched_at=TIMESTAMP, html=STRING
)
SEEN_RELEASES = build_schema(file_name=STRING)
ROLE_RULES = build_schema(
    priority=LONG, role_family=STRING, title_pattern=STRING, is_data_role=BOOLEAN
)
ROLE_LABELS = build_schema(
    role_family=STRING,
    role_label=STRING,
    role_group=STRING,
    is_reported=BOOLEAN,
    profile_group=STRING,
)
DASHBOARD_VIEWS = build_schema(
    view_id=LONG, role_family=STRING, fiscal_year=INT, search_text=STRING, shown=INT
)
FACT = build_schema(
    case_number=STRING,
    fiscal_year=INT,
    decision_date=DATE,
    received_date=DATE,
    case_status=STRING,
    is_certified=BOOLEAN,
    visa_class=STRING,
    is_h1b=BOOLEAN,
    employer_key=STRING,
    employer_name=STRING,
    employer_state=STRING,
    naics_code=STRING,
    naics_sector=STRING,
    job_title=STRING,
    role_family=STRING,
    is_data_role=BOOLEAN,
    seniority=STRING,
    soc_code=STRING,
    soc_title=STRING,
    wage_level=STRING,
    is_full_time=BOOLEAN,
    worker_positions=INT,
    is_new_employment=BOOLEAN,
    is_change_employer=BOOLEAN,
    is_continued_employment=BOOLEAN,
    worksite_city=STRING,
    worksite_state=STRING,
    worksite_zip=STRING,
    annual_wage=DOUBLE,
    annual_prevailing_wage=DOUBLE,
    is_wage_valid=BOOLEAN,
    is_willful_violator=BOOLEAN,
    begin_date=DATE,
    end_date=DATE,
    source_file=STRING,
)
