"""Tests that incremental merges, reissues, refreshes and the release watcher match a full rebuild."""

import json
from functools import partial
from pathlib import Path

import pytest

from sponsorscope import schemas
from sponsorscope.errors import InvalidInputError
from sponsorscope.jobs import refresh
from sponsorscope.jobs.merge import StoredFact
from sponsorscope.jobs.watch import open_seen_files, watch_releases
from sponsorscope.plans.cases import classify_cases, fact_applications, latest_cases
from sponsorscope.plans.links import extract_release_links
from sponsorscope.reports.history import merge_report, reissue_report
from sponsorscope.sources.keyed_table import KeyedTable
from sponsorscope.sources.releases import (
    Release,
    add_releases,
    read_releases,
    write_releases,
)
from sponsorscope.sources.rules import read_labels
from tests.support import (
    FIXED_TIMESTAMP,
    RULES,
    Stop,
    assert_same_table,
    column,
    make_filing,
    create_df,
    collect_as_dict,
    make_petition,
    stop,
)

OLD = Release(2024, 4)
MIDDLE = Release(2025, 1)
NEW = Release(2025, 2)


def _rebuild_fact(spark, filings):
    return fact_applications(
        classify_cases(latest_cases(create_df(spark, filings)), RULES)
    )


def _create_pages_df(spark, *html_pages):
    pages = [
        {
            "fetch_id": fetch_id,
            "url": f"https://agency.example/{fetch_id}/",
            "fetched_at": FIXED_TIMESTAMP,
            "html": html,
        }
        for fetch_id, html in enumerate(html_pages)
    ]
    return create_df(spark, pages, schemas.RELEASE_PAGES)


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    initial = [
        make_filing(case_number, MIDDLE)
        for case_number in ("stays", "moves", "loses date")
    ]
    newer = [
        make_filing("moves", NEW, decision_date="2025-10-02"),
        make_filing("loses date", NEW, decision_date=None),
        make_filing("never dated again", NEW, decision_date="pending"),
    ]
    older = [
        make_filing(case_number, OLD, case_status="Denied")
        for case_number in ("stays", "loses date", "never dated again", "late")
    ]
    fact = StoredFact(spark, str(tmp_path), RULES)
    fact.merge(create_df(spark, initial))
    before_df = fact.read(with_release=True)
    for batch in (newer, older, newer):
        fact.merge(create_df(spark, batch))

    assert_same_table(fact.read(), _rebuild_fact(spark, initial + newer + older))
    assert collect_as_dict(
        merge_report(before_df, fact.read(with_release=True)),
        "case_number",
        "(change, fiscal_year)",
    ) == {
        "stays": ("unchanged", 2025),
        "moves": ("updated", 2026),
        "loses date": ("deleted", None),
        "late": ("inserted", 2025),
    }


def test_small_batch_merge_reads_only_affected_partition(spark, tmp_path):
    fact = StoredFact(spark, str(tmp_path), RULES)
    case_numbers = (
        f"I-200-{year}{day:03d}-1" for year in range(20, 26) for day in range(1, 366)
    )
    fact.merge(
        create_df(
            spark, [make_filing(case_number, OLD) for case_number in case_numbers]
        )
    )
    batch_df = create_df(
        spark, [make_filing("I-200-25301-1", NEW), make_filing("I-200-25302-2", NEW)]
    )
    scanned_files = {
        Path(path).name for path in fact.cases.lookup(batch_df).inputFiles()
    }
    (partition,) = {
        Path(path).parent.name for path in fact.cases.lookup(batch_df).inputFiles()
    }
    pruned_files = [
        path for path in tmp_path.rglob("*.parquet") if path.parent.name != partition
    ]
    assert len(pruned_files) > 15 * len(scanned_files)

    # Deliberately corrupt the other partitions' files so the merge fails if it opens any of them.
    for path in pruned_files:
        path.write_bytes(b"not Parquet")
    fact.merge(batch_df)
    assert column(fact.cases.lookup(batch_df), "source_quarter") == [NEW.quarter] * 2


def test_reissue_repairs_fact_after_interrupted_run(spark, tmp_path, monkeypatch):
    older = [make_filing("reverts", OLD), make_filing("returns", OLD)]
    retained = [make_filing("kept", NEW)]
    dropped = [
        make_filing("reverts", NEW, case_status="Withdrawn"),
        make_filing("returns", NEW, decision_date=None),
    ]
    dropped.append(make_filing("vanishes", NEW))
    reissued = [
        make_filing("kept", NEW, job_title="Software Engineer"),
        make_filing("added", NEW),
    ]
    bronze_path = str(tmp_path / "bronze")
    fact = StoredFact(spark, str(tmp_path / "fact"), RULES)
    write_releases(create_df(spark, older + retained + dropped), bronze_path)
    fact.merge(read_releases(spark, bronze_path))
    before_df = fact.read()

    with pytest.raises(InvalidInputError):
        fact.replace_release(bronze_path, NEW, create_df(spark, older))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(KeyedTable, "upsert", stop)
        fact.replace_release(bronze_path, NEW, create_df(spark, reissued))
    for _ in range(2):
        fact.replace_release(bronze_path, NEW, create_df(spark, reissued))
        assert_same_table(fact.read(), _rebuild_fact(spark, older + reissued))
    report_df = reissue_report(
        create_df(spark, retained + dropped),
        create_df(spark, reissued),
        before_df,
        fact.read(),
    )
    expected = {"reverts": "reverted", "returns": "restored", "vanishes": "removed"}
    assert collect_as_dict(report_df, "case_number", "change") == expected

    fact.replace_release(bronze_path, NEW, create_df(spark, []))
    assert_same_table(read_releases(spark, bronze_path), create_df(spark, older))
    assert_same_table(fact.read(), _rebuild_fact(spark, older))


def test_reissue_preserves_updates_from_later_release(spark, tmp_path):
    bronze_path = str(tmp_path / "bronze")
    fact = StoredFact(spark, str(tmp_path / "fact"), RULES)
    initial = [make_filing("changed", OLD), make_filing("corrected", OLD)]
    later = [make_filing("changed", NEW, case_status="Withdrawn")]
    reissued = [row | {"job_title": "SWE"} for row in initial]
    for _ in range(2):
        add_releases(create_df(spark, initial), bronze_path)
    fact.merge(create_df(spark, initial + later))
    fact.replace_release(bronze_path, OLD, create_df(spark, reissued))
    assert_same_table(fact.read(), _rebuild_fact(spark, reissued + later))


def test_refresh_publishes_only_when_inputs_change_and_checks_pass(
    spark, tmp_path, monkeypatch
):
    site_dir = tmp_path / "site"

    def run_refresh(checksum, read_bronze):
        manifests_df = create_df(
            spark,
            [{"source_file": "a", "sha256": checksum, "row_count": 1}],
            schemas.MANIFESTS,
        )
        lookups = create_df(
            spark, [rule._asdict() for rule in RULES], schemas.ROLE_RULES
        ), read_labels(spark)
        return refresh.refresh(
            manifests_df,
            read_bronze,
            *lookups,
            str(tmp_path / "warehouse"),
            str(site_dir),
        )

    def create_bronze(**overrides):
        return create_df(spark, [make_filing("a", **overrides)]), create_df(
            spark, [make_petition()], schemas.PETITIONS
        )

    def read_published_files():
        return {
            path: path.read_bytes() for path in site_dir.rglob("*") if path.is_file()
        }

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(refresh, "export_dashboard", stop)
        run_refresh("first", create_bronze)
    assert run_refresh("first", create_bronze) == (1, True, 1, 0, True)
    outputs = read_published_files()
    assert {"gold", "dashboard"} < {path.name for path in site_dir.iterdir()}

    assert run_refresh("first", stop) == (0, False, None, None, False)
    assert run_refresh("second", partial(create_bronze, case_status="CERTIFIED")) == (
        1,
        True,
        1,
        1,
        False,
    )
    assert read_published_files() == outputs


def test_extracts_only_exact_release_links(spark):
    name = "LCA_Disclosure_Data_FY2026_Q1"
    non_matching_html = f"""href='{name}.xlsx' href = "{name}.xlsx" href="{name}.xlsx?v=2" href="{name}/layout.xlsx" """
    matching_html = f"""href="unclosed HREF="get?file={name}_{name}.XLSX" href="a/{name}.xlsx" href="../b/{name}.xlsx" """
    assert collect_as_dict(
        extract_release_links(
            _create_pages_df(spark, non_matching_html, matching_html)
        ),
        "file_name",
        "download_url",
    ) == {
        f"{name}_{name}.XLSX": f"https://agency.example/1/get?file={name}_{name}.XLSX",
        f"{name}.xlsx": f"https://agency.example/b/{name}.xlsx",
    }


def test_new_releases_are_reported_until_seen_files_are_updated(spark, tmp_path):
    file_names = [
        f"LCA_Disclosure_Data_FY2026_Q{quarter}.xlsx" for quarter in (1, 2, 3)
    ]
    pages_df = _create_pages_df(
        spark,
        "".join(f'<a href="{name}">' for name in reversed(file_names)),
        "<p>We have moved</p>",
    )
    seen_files = open_seen_files(spark, str(tmp_path / "seen"))
    seen_files.overwrite(
        create_df(spark, [{"file_name": file_names[0]}], schemas.SEEN_RELEASES)
    )

    def run_watcher(**options):
        result = watch_releases(pages_df, seen_files, str(tmp_path), **options)
        assert column(result.errors, "page_url") == ["https://agency.example/1/"]
        part_files = sorted((tmp_path / "new_releases").glob("*.json"))
        return [
            json.loads(line)
            for part_file in part_files
            for line in part_file.read_text().splitlines()
        ]

    expected = [
        {"file": name, "url": f"https://agency.example/0/{name}"}
        for name in file_names[1:]
    ]
    assert run_watcher() == expected
    assert run_watcher(update=True) == expected
    assert run_watcher() == []
    assert column(seen_files.read(), "file_name") == file_names
