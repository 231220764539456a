"""Tests for job title rules, seniority classification, and the substring search used in place of regex matching."""

import random
import re

import pytest

from sponsorscope.errors import InvalidInputError
from sponsorscope.functions.patterns import search_sql
from sponsorscope.functions.titles import RoleRule
from sponsorscope.operators.labeling import with_all_labels, with_first_label
from sponsorscope.plans.cases import classify_cases
from sponsorscope.plans.staging import stage_applications
from sponsorscope.reports.titles import family_moves
from sponsorscope.sources.rules import collect_ordered_rules, read_labels, read_rules
from sponsorscope.warehouse import Warehouse
from tests.support import RULES, column, make_filing, create_df, collect_as_dict

KITCHEN_RULES = [
    RoleRule(1, "trainer", "cookery (coach|tutor)", False),
    RoleRule(2, "baker", r"\bbak(er|ing)\b|pastry", False),
    RoleRule(3, "cook", r"\bsous\b.*\bchef\b|line[ -]?cook", False),
]
EXPECTED_FAMILIES = {
    "Night BAKER": "baker",
    "Bakery Clerk": "other",
    "Pastry Sous Chef": "baker",
    "Cookery Tutor, Pastry": "trainer",
    "Sous-Chef": "cook",
    "Chef, Sous": "other",
    "Linecook II": "cook",
    "Line  Cook": "other",
    "Sous\nChef": "other",
    "Sous\rChef": "cook",
    "éBAKERé": "baker",
    "bread_baker": "other",
    "filler " * 2000 + "PASTRY": "baker",
    None: "other",
}
EXPECTED_SENIORITY = {
    "Senior Manager": "manager",
    "VP, Intern Programs": "intern",
    "Internist": "mid",
    "Head of Data": "director",
    "Vice-President": "mid",
    "Sr. Analyst": "senior",
    "Analyst IV\n": "senior",
    "Analyst II": "mid",
    "Analyst I": "entry",
    "Analyst I, Billing": "mid",
    "Dev": "mid",
    "Staffing Associate": "entry",
    "": "mid",
    None: "mid",
}


def _classify_titles(spark, rules, titles, label_col):
    staged_df = stage_applications(
        create_df(spark, [make_filing("c", job_title=title) for title in titles])
    )
    return collect_as_dict(classify_cases(staged_df, rules), "job_title", label_col)


def _random_pattern(rng: random.Random, depth: int = 0) -> str:
    def generate_fragment() -> str:
        if depth < 2 and rng.random() < 0.2:
            return f"({_random_pattern(rng, depth + 1)})" + rng.choice(["", "?"])
        return rng.choice(
            [
                "a",
                "b",
                "ab",
                " ",
                "é",
                "-",
                "'",
                "a?",
                "[ -]",
                "[a-b]?",
                "[^a]",
                ".*",
                r"\b",
                r"\b",
            ]
        )

    return "|".join(
        "".join(generate_fragment() for _ in range(rng.randint(1, 4)))
        for _ in range(rng.randint(1, 3))
    )


def test_first_matching_rule_determines_role_family(spark):
    assert (
        _classify_titles(spark, KITCHEN_RULES, EXPECTED_FAMILIES, "role_family")
        == EXPECTED_FAMILIES
    )


def test_seniority_matches_whole_words_and_level_suffixes(spark):
    assert (
        _classify_titles(spark, [], EXPECTED_SENIORITY, "seniority")
        == EXPECTED_SENIORITY
    )


def test_soc_code_fallback_requires_security_title_and_does_not_override_rules(spark):
    expected_families = {
        "Risk Advisor": "cybersecurity",
        "Manager": "other",
        "Risk Data Analyst": "data_analyst",
    }
    rows = [
        make_filing(title, job_title=title, soc_code="15-1212.00")
        for title in expected_families
    ]
    rows.append(
        make_filing("padded code", job_title="Risk Advisor", soc_code=" 15-1212")
    )
    classified_df = classify_cases(stage_applications(create_df(spark, rows)), RULES)
    assert collect_as_dict(
        classified_df, "case_number", "role_family"
    ) == expected_families | {"padded code": "other"}
    assert column(classified_df.filter("is_data_role"), "case_number") == [
        "Risk Data Analyst"
    ]


def test_substring_search_matches_python_regex(spark):
    rng = random.Random(7)
    edge_cases = [
        "a.b",
        "(?:ab)+",
        "^a",
        "a{2}",
        r"a\-b",
        "",
        "a|",
        "[ab][ab][ab][ab][ab][ab][ab][ab]",
        ".",
        "a.?b",
    ]
    edge_cases += ["a[([ ]b", "a[&& ]b", r"[\]a]b", r"\[?a"]
    patterns = list(
        dict.fromkeys([*(_random_pattern(rng) for _ in range(80)), *edge_cases])
    )
    titles = {
        "".join(rng.choices("aab é-_'\n\r", k=rng.randint(0, 9))) for _ in range(400)
    }
    titles_df = spark.createDataFrame([(title,) for title in titles], "title string")
    for start in range(0, len(patterns), 30):
        batch = patterns[start : start + 30]
        branches = [(search_sql("title", pattern), pattern) for pattern in batch]
        expected = {
            title: [p for p in batch if re.search(p, title, re.ASCII)]
            for title in titles
        }
        assert (
            collect_as_dict(
                with_all_labels(titles_df, "found", branches), "title", "found"
            )
            == expected
        )
    first_matches = {
        title: next(iter(matches), None) for title, matches in expected.items()
    }
    assert (
        collect_as_dict(
            with_first_label(titles_df, "found", branches), "title", "found"
        )
        == first_matches
    )


def test_every_built_in_label_has_a_rule(spark, tables):
    labels_df = read_labels(spark)
    assert set(column(labels_df, "role_family")) < set(
        column(tables.read("role_rules"), "role_family")
    )
    assert labels_df.filter("is_reported").count() == 10


def test_rule_files_are_read_by_column_name(spark, tmp_path):
    path = tmp_path / "rules.csv"
    path.write_text(
        'title_pattern,is_data_role,role_family,priority\n"a,? \\b",,second,9\nb,true,first,-1\n'
    )
    expected = [
        RoleRule(-1, "first", "b", True),
        RoleRule(9, "second", r"a,? \b", None),
    ]
    assert collect_ordered_rules(read_rules(spark, str(path)), strict=True) == expected


@pytest.mark.parametrize(
    "line",
    [
        "1,b,x,true",
        "2,a,x,true",
        ",b,x,true",
        "2,,x,true",
        "2,b,(x,true",
        "two,b,x,true",
    ],
)
def test_invalid_rules_are_rejected(spark, tmp_path, line):
    path = tmp_path / "rules.csv"
    path.write_text(
        f"priority,role_family,title_pattern,is_data_role\n1,a,x,true\n{line}\n"
    )
    with pytest.raises(InvalidInputError):
        collect_ordered_rules(read_rules(spark, str(path)), strict=True)


def test_rule_changes_reclassify_cases(spark):
    titles = [
        "QA Software Tester",
        "qa software tester",
        "Software Engineer",
        "Data Analyst",
        None,
    ]
    warehouse = Warehouse(
        create_df(
            spark,
            [
                make_filing(str(index), job_title=title)
                for index, title in enumerate(titles)
            ],
        )
    )
    updated_rules = [RoleRule(0, "tester", r"\bqa\b", False), RULES[1]]
    assert sorted(family_moves(warehouse, RULES, updated_rules).collect()) == [
        ("data_analyst", "other", 1, 1, 1),
        ("other", "other", 1, 1, 0),
        ("software_engineer", "software_engineer", 1, 1, 1),
        ("software_engineer", "tester", 2, 2, 1),
    ]
