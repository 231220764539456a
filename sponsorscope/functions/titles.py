"""Classify job titles by role family and seniority. Titles are passed as the name of a lowercased column."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from sponsorscope.functions.patterns import Branch, first_label_sql, search_sql
from sponsorscope.functions.text import (
    ASCII_WHITE_SPACE,
    ColumnOrName,
    as_column,
    sql_string,
)

OTHER_FAMILY = "other"

# Fallback when no rule matches: the security analyst occupation code, confirmed by title keywords.
SECURITY_FAMILY = "cybersecurity"
SECURITY_OCCUPATION = "15-1212"
SECURITY_TITLE_PATTERN = "secur|threat|vulnerab|risk|privacy|forensic"

# (seniority level, keyword pattern, grade suffixes), in order of precedence.
SENIORITY_PATTERNS = (
    ("intern", r"\bintern\b|internship", ()),
    ("director", r"\b(director|vp|vice president|head of)\b", ()),
    ("manager", r"\bmanager\b", ()),
    ("senior", r"\b(senior|sr|lead|principal|staff)\b", ("iii", "iv", "v")),
    ("entry", r"\b(junior|jr|entry|associate|graduate|new grad)\b", ("i",)),
)
DEFAULT_SENIORITY = "mid"


class RoleRule(NamedTuple):
    """Rule mapping titles that match ``title_pattern`` to ``role_family``. The lowest ``priority`` value wins."""

    priority: int
    role_family: str
    title_pattern: str
    is_data_role: bool | None


def rule_branches(title_col: str, rules: Sequence[RoleRule]) -> list[Branch]:
    """Convert ordered rules to (SQL condition, role family) pairs."""
    return [
        (search_sql(title_col, rule.title_pattern), rule.role_family) for rule in rules
    ]


def fallback_family(title_col: str, occupation_col: str) -> Column:
    """Classify an unmatched case as ``cybersecurity`` by occupation code and title, or else as ``other``."""
    is_security = f"{occupation_col} = '{SECURITY_OCCUPATION}' AND {search_sql(title_col, SECURITY_TITLE_PATTERN)}"
    return F.expr(first_label_sql([(is_security, SECURITY_FAMILY)], OTHER_FAMILY))


def is_data_role(family: ColumnOrName, rules: Sequence[RoleRule]) -> Column:
    """Return whether a rule marks the family as a data role. False for families without a rule."""
    return as_column(family).isin(
        [rule.role_family for rule in rules if rule.is_data_role]
    )


def seniority(title_col: str) -> Column:
    """Return the first seniority level matching the title's keywords or grade suffix, defaulting to ``mid``."""
    branches = [
        (
            " OR ".join(
                [
                    search_sql(title_col, pattern),
                    *(_ends_with_word_sql(title_col, grade) for grade in grades),
                ]
            ),
            level,
        )
        for level, pattern, grades in SENIORITY_PATTERNS
    ]
    return F.expr(first_label_sql(branches, DEFAULT_SENIORITY))


def _ends_with_word_sql(title_col: str, word: str) -> str:
    """Build a SQL condition for titles ending in ``word``. A last-character check usually skips the regex."""
    last_characters = sql_string(word[-1] + ASCII_WHITE_SPACE)
    suffix_pattern = sql_string(rf"{word}(?<!\w{word})\s*+\z")
    return f"contains({last_characters}, substring({title_col}, -1)) AND {title_col} RLIKE {suffix_pattern}"
