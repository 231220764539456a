"""Test the Bloom filter cascade against set membership, and URL rule matching against a linear scan. All URLs are synthetic."""

import random

from sponsorscope.llm import queries
from sponsorscope.llm.bloom_cascade import build_cascade
from sponsorscope.llm.reference_sql import URL_VERDICTS_SQL
from sponsorscope.llm.url_filter import with_url_rule
from tests.llm.support import (
    to_multiset,
    preserves_input_columns,
    with_conflicting_columns,
)

RULES_SCHEMA = "host string, path string, verdict string"


def test_bloom_cascade_is_compact_and_exact_on_known_keys(spark):
    all_keys_df = spark.range(60_000).selectExpr("binary(string(id % 40000)) AS key")
    cascade = build_cascade(
        spark.range(0, 50_000, 10).selectExpr("binary(string(id)) AS key"), all_keys_df
    )
    is_member = cascade.contains([str(i).encode() for i in range(40_000)])
    assert is_member.tolist() == [i % 10 == 0 for i in range(40_000)]
    assert len(cascade.levels) > 2
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 5000


def test_example_urls_get_expected_verdicts(spark, tmp_path, ask_duckdb):
    cases = [
        (
            "https://WWW.Example.com/en/a?x=/es/",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://example.com/en/1#top",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://example.com/en/1#top",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        (
            "x://É.net/fr/\n://example.com/en/",
            "É.net",
            "/fr/\n://example.com/en/",
            "net/fr/",
            "block",
        ),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        (
            "://" + "a." * 50_000 + "net/es/",
            "a." * 50_000 + "net",
            "/es/",
            "net/es/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = spark.createDataFrame(
        [(None, case[0]) for case in cases], "page_id long, url string"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = to_multiset((None, *case[1:]) for case in cases)
    assert to_multiset(queries.url_verdicts(spark, str(tmp_path))) == expected
    assert (
        to_multiset(ask_duckdb(URL_VERDICTS_SQL, f"{tmp_path}/pages.parquet/*.parquet"))
        == expected
    )


def test_applies_large_rule_set_in_multiple_passes(spark):
    rng = random.Random(0)

    def generate_host_and_path(num_labels, path_length):
        return (
            ".".join(rng.choices("abcd", k=num_labels)),
            ("/" + "".join(rng.choices("xy/", k=path_length)))[:path_length],
        )

    rules = [
        (
            *generate_host_and_path(rng.randint(2, 4), rng.randrange(5)),
            rng.choice(["allow", "block"]),
        )
        for _ in range(150)
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("a", "/", None),
        ("a", ".a/", "block"),
    ]
    url_parts = [
        generate_host_and_path(rng.randint(1, 5), rng.randrange(7)) for _ in range(1500)
    ]

    def get_expected_decision(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return best_rule and (best_rule[0] + best_rule[1], best_rule[2])

    expected = [
        (f"h://{host}{path}", get_expected_decision(host, path))
        for host, path in url_parts
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url, _ in expected], "url string")
    )
    result_df = with_url_rule(
        pages_df,
        "decision",
        spark.createDataFrame(rules + invalid_rules, RULES_SCHEMA),
        rules_per_pass=80,
    )
    assert to_multiset(result_df.select("url", "decision")) == to_multiset(expected)
    assert preserves_input_columns(result_df, pages_df)


def test_rule_matching_avoids_joins_and_handles_empty_input(spark):
    pages_df = spark.createDataFrame([("h://a.b",)], "url string")
    rules_df = spark.createDataFrame([("B", None, "block")], RULES_SCHEMA)
    result_df = with_url_rule(pages_df, "decision", rules_df)
    assert result_df.first().decision == ("b", "block")
    assert "Join" not in result_df._jdf.queryExecution().toString()
    assert with_url_rule(pages_df.limit(0), "decision", rules_df).collect() == []
    assert (
        with_url_rule(pages_df, "decision", rules_df.limit(0)).first().decision is None
    )


def test_query_matches_reference_sql(spark, data_dir, ask_duckdb):
    assert to_multiset(queries.url_verdicts(spark, data_dir)) == to_multiset(
        ask_duckdb(URL_VERDICTS_SQL, f"{data_dir}/pages.parquet")
    )
