"""Clustering of titles that match no rule into candidate role families.

``job`` is the base title without seniority terms, so ``Sr. QA Analyst II - Billing [R123]`` becomes
``qa analyst billing``. ``theme`` is its bigram most strongly associated with a single occupation (SOC)
code, here ``qa analyst``. Bigrams share a cluster if most of their cases are filed under the same
code, which groups misspellings as well as synonyms with no words in common.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions.titles import RoleRule, rule_branches
from sponsorscope.operators.labeling import with_first_label
from sponsorscope.operators.modes import max_by_weight
from sponsorscope.storage.scratch import materialize
from sponsorscope.warehouse import Warehouse

# Terms that indicate seniority or grade rather than the type of job.
_SENIORITY_PATTERN = (
    "senior|sr|junior|jr|lead|principal|staff|associate|assistant|chief|entry level|new grad|graduate"
    "|intern|internship|director|vice president|vp|head of|i|ii|iii|iv|v"
)
_SENIORITY_OR_NUMBER_PATTERN = rf"(?<!\S)(?:{_SENIORITY_PATTERN}|\S?\d+)(?!\S)"
# SOC codes ending in 9 are "all other" categories and do not identify a specific occupation.
_SPECIFIC_OCCUPATION_PATTERN = r"^\d\d-\d\d\d[0-8]\z"


def extract_base_title(title_col: str) -> Column:
    """Strip punctuation, seniority terms and numbers from a lowercased title, keeping it as is if nothing remains."""
    words = F.regexp_replace(title_col, r"[^\p{L}\p{N}_&+#]+", " ")
    base_title = F.trim(
        F.regexp_replace(
            F.regexp_replace(words, _SENIORITY_OR_NUMBER_PATTERN, ""), "  +", " "
        )
    )
    return F.coalesce(F.nullif(base_title, F.lit("")), F.col(title_col))


def cluster_unclassified_titles(
    warehouse: Warehouse, rules: Sequence[RoleRule]
) -> DataFrame:
    """Assign each unmatched title a candidate family, named after its most frequent bigram, and a rule pattern."""
    case_counts_df = (
        warehouse.fact_applications.filter("job_title IS NOT NULL")
        .groupBy(F.expr("lower(job_title) AS title"), "soc_code")
        .agg(F.expr("count(*) AS cases"))
    )
    unmatched_df = with_first_label(
        case_counts_df, "family", rule_branches("title", rules)
    ).filter("family IS NULL")
    normalized_df = materialize(
        unmatched_df.select(
            "title", extract_base_title("title").alias("job"), "soc_code", "cases"
        )
    )
    clustered_df = materialize(_assign_cluster_keys(normalized_df))
    bigram_counts_df = clustered_df.groupBy("family_key", "soc_code", "theme").agg(
        F.expr("sum(cases) AS cases")
    )
    families_df = bigram_counts_df.groupBy("family_key", "soc_code").agg(
        max_by_weight("theme", "cases").alias("candidate_family"),
        F.expr("sum(cases) AS family_cases"),
    )
    titles_df = normalized_df.groupBy("title", "job").agg(F.expr("sum(cases) AS cases"))
    members_df = titles_df.join(clustered_df.drop("cases", "soc_code"), "job")
    return members_df.join(materialize(families_df), "family_key").selectExpr(
        "title",
        "job",
        "theme",
        "cases",
        "candidate_family",
        "soc_code",
        "family_cases",
        "suggested_pattern",
    )


def _assign_cluster_keys(normalized_df: DataFrame) -> DataFrame:
    """Key each base title by its top bigram's majority SOC code. A bigram without one forms its own cluster."""
    bigrams = F.regexp_extract_all("job", F.lit(r"(?<![^ ])(?=([^ ]+ [^ ]+))"), 1)
    bigrams_df = normalized_df.withColumn(
        "theme",
        F.explode(F.when(F.size(bigrams) > 0, bigrams).otherwise(F.array("job"))),
    )
    bigram_stats_df = (
        bigrams_df.groupBy("theme", "soc_code")
        .agg(F.expr("sum(cases) AS cases"))
        .groupBy("theme")
        .agg(
            F.expr("sum(cases) AS cases"),
            max_by_weight("soc_code", "cases").alias("usual_code"),
            F.expr("max(if(soc_code IS NULL, 0, cases)) AS usual_cases"),
        )
    )
    has_specific_majority = F.col("usual_code").rlike(
        _SPECIFIC_OCCUPATION_PATTERN
    ) & F.expr("usual_cases * 2 > cases")
    majority_code = F.when(has_specific_majority, F.col("usual_code"))
    score = F.expr("pow(usual_cases / (cases + 1), 4) * cases")
    scored_df = materialize(
        bigram_stats_df.select(
            "theme", majority_code.alias("code"), score.alias("firmness")
        )
    )
    top_bigram_df = (
        bigrams_df.join(scored_df, "theme")
        .groupBy("job", "theme", "code", "firmness")
        .agg(
            F.expr("sum(cases) AS cases"),
            F.expr(r"bool_or(contains(title, '\n')) AS spans_lines"),
        )
        .groupBy("job", "cases", "spans_lines")
        .agg(F.expr("min(struct(-firmness, theme, code)) AS best"))
    )
    return top_bigram_df.select(
        "job",
        "cases",
        "best.theme",
        F.col("best.code").alias("soc_code"),
        F.expr("coalesce(best.code, concat('theme ', best.theme)) AS family_key"),
        _build_title_pattern(F.col("job"), F.col("spans_lines")).alias(
            "suggested_pattern"
        ),
    )


def _build_title_pattern(base_title: Column, is_multiline: Column) -> Column:
    """Build a regex for the words in order with any gaps. ``.`` excludes newlines, so multiline titles avoid it."""
    escaped = F.regexp_replace(base_title, r"[\\^$.|?*+()\[\]{}]", r"\\$0")
    whole_words = F.regexp_replace(escaped, r"(?<![^ ])(?=\w)|(?<=\w)(?![^ ])", r"\\b")
    return F.replace(
        whole_words, F.lit(" "), F.when(is_multiline, r"[\s\S]*").otherwise(".*")
    )
