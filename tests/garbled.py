"""Synthetic bronze rows with randomly corrupted text, for fuzz tests."""

import random

from tests.support import make_filing, make_petition

_NOISE = [
    *"0159-/.,+eET &'\"\\%_\t\n\r\x0b",
    "\u00a0",
    "\u3000",
    "é",
    "星",
    "😀",
    " Inc",
    " i",
]
_NUMBERS = ["1", "0", "2.5", "3.5", "-4", "1e2", "40"]
_FILING_VALUES = {
    "case_status": ["Certified"] * 6 + ["Certified - Withdrawn", "Denied"],
    "decision_date": [
        f"{year}-{month}-9" for year in (2023, 2024, 2025) for month in range(1, 13)
    ],
    "received_date": ["2024/02/29", "2023-12-31T23:00", "2024-10-01 00:00:00"],
    "job_title": [
        "Data Analyst",
        "Sr Data Analyst",
        "data analyst I",
        "SWE IV",
        "Risk Lead",
        "Head of Software",
    ],
    "soc_code": ["15-1212.00", "15-2051"],
    "employer_name": [
        "Vex Co., Ltd.",
        "vex l.l.c.",
        "Orr & Yun",
        "Orr and Yun PC",
        "Vax Hospital",
        "LLC",
    ],
    "employer_state": ["TX", "ny"],
    "employer_fein": ["12-3456789", "98-7650042", "00-0000000"],
    "naics_code": ["541511", "611310"],
    "worksite_state": ["TX", "ca", "all"],
    "full_time_position": ["Y", "Y", "Y", "N"],
    "total_worker_positions": _NUMBERS,
    "new_employment": _NUMBERS,
    "wage_rate_of_pay_from": [
        "15000",
        "88753.6",
        "100001",
        "120000",
        "1000000",
        "48.5",
    ],
    "wage_unit_of_pay": ["Year"] * 5 + ["Hour", "Bi-Weekly"],
    "prevailing_wage": ["88753.604", "100001.01"],
    "pw_wage_level": ["I", "II", "N/A", "ALL"],
}
_PETITION_VALUES = {
    "employer_name": ["VEX", "ORR AND YUN", "VAX HOSPITAL"],
    "fiscal_year": ["2024", "2025"],
    "measure_name": [
        "New Employment Approval",
        "New Employment Denial",
        "Change of Employer Approval",
    ],
    "tax_id_last4": ["6789", "42"],
    "measure_value": _NUMBERS,
}


def _generate_fuzzed_row(
    rng: random.Random, values_by_column: dict[str, list[str]]
) -> dict[str, str | None]:
    row = {}
    for name, values in values_by_column.items():
        text = rng.choice(values)
        while rng.random() < 0.2:
            index = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:index]
                + rng.choice(["", *_NOISE])
                + text[index + rng.randint(0, 1) :]
            )
        row[name] = text if rng.random() > 0.03 else None
    return row


def generate_fuzzed_tables(num_rows: int, seed: int) -> dict[str, list[dict]]:
    """Return fuzzed filings and petition counts. Many cases appear in multiple releases."""
    rng = random.Random(seed)
    versions = {
        (str(rng.randrange(num_rows)), (rng.randint(2024, 2025), rng.randint(1, 4)))
        for _ in range(num_rows)
    }
    return {
        "lca_filings": [
            make_filing(*version, **_generate_fuzzed_row(rng, _FILING_VALUES))
            for version in sorted(versions)
        ],
        "petition_counts": [
            make_petition(**_generate_fuzzed_row(rng, _PETITION_VALUES))
            for _ in range(num_rows)
        ],
    }
