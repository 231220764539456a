r"""Fast keyword pattern matching for job title rules.

A rule such as ``data (lake )?engineer|\betl\b`` expands to a short list of phrases. Matching each
phrase with ``contains`` is several times cheaper than evaluating the full regex, so a regex runs
only to verify the word boundaries or wildcards of a candidate match. This makes it cheap enough
to classify every row within its partition, avoiding a shuffle on skewed titles.

Regardless of Java version, word characters are ASCII letters, digits and underscore, and a dot
matches any character except a line feed.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import groupby

from sponsorscope.functions.text import sql_string

# A sequence of single-character literals and multi-character regex fragments.
Phrase = tuple[str, ...]
# A SQL condition and its resulting label.
Branch = tuple[str, str]

_MAX_PHRASES = 128
_PREFIX_LENGTH = 4
_WORD_BOUNDARY = r"\b"
_ASCII_WORD_BOUNDARY = r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))"
_KEYWORD_TOKEN = re.compile(r"\\b|\.\*|\[[^\[\]\\]+\]|\((?!\?)|[^\\\[\](.*+{}^$]")
_ESCAPE_OR_CLASS = re.compile(r"\\.|\[\^?\]?(?:\\.|[^\\\]])*\]")
_SIMPLE_CHAR_CLASS = re.compile(r"\[-?[^-^&]*-?\]")


def search_sql(column: str, pattern: str) -> str:
    """Return a SQL condition that is true when ``pattern`` matches anywhere in ``column``.

    Fall back to a plain regex match if the pattern expands to too many phrases or uses syntax
    other than groups, ``|``, ``?``, character classes, ``.*`` and word boundaries.
    """
    tokens = _KEYWORD_TOKEN.findall(pattern)
    phrases = _expand_phrases(iter(tokens)) if "".join(tokens) == pattern else None
    if phrases is None:
        return _regex_sql(column, pattern)
    groups = groupby(
        sorted(set(phrases), key=lambda phrase: (_literal_prefix(phrase), phrase)),
        key=_literal_prefix,
    )
    return (
        "("
        + " OR ".join(
            _prefix_group_sql(column, prefix, list(group)) for prefix, group in groups
        )
        + ")"
    )


def first_label_sql(branches: Sequence[Branch], default: str | None = None) -> str:
    """Build a SQL CASE expression that returns the label of the first matching condition."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {sql_string(label)}" for condition, label in branches
    )
    return f"CASE {when_clauses} ELSE {'NULL' if default is None else sql_string(default)} END"


def _expand_phrases(tokens: Iterator[str]) -> list[Phrase] | None:
    """Expand the current group's tokens into phrases, or return None if they exceed ``_MAX_PHRASES``."""
    phrases: list[Phrase] = []
    prefixes: list[Phrase] = [()]
    suffixes: list[Phrase] | None = [()]
    for token in tokens:
        if token == ")":
            break
        if token == "?":
            suffixes = [*suffixes, ()]
            continue
        prefixes = [prefix + suffix for prefix in prefixes for suffix in suffixes]
        if token == "|":
            phrases, prefixes, suffixes = phrases + prefixes, [()], [()]
        elif token == "(":
            suffixes = _expand_phrases(tokens)
        elif _SIMPLE_CHAR_CLASS.fullmatch(token):
            suffixes = [(character,) for character in token[1:-1]]
        else:
            suffixes = [(token,)]
        if (
            suffixes is None
            or len(phrases) + len(prefixes) * len(suffixes) > _MAX_PHRASES
        ):
            return None
    return phrases + [prefix + suffix for prefix in prefixes for suffix in suffixes]


def _split_literal_runs(phrase: Phrase) -> list[tuple[bool, str]]:
    """Split a phrase into consecutive ``(is_literal, text)`` runs."""
    return [
        (is_literal, "".join(run))
        for is_literal, run in groupby(phrase, key=lambda token: len(token) == 1)
    ]


def _literal_prefix(phrase: Phrase) -> str:
    return next(
        (
            text[:_PREFIX_LENGTH]
            for is_literal, text in _split_literal_runs(phrase)
            if is_literal
        ),
        "",
    )


def _prefix_group_sql(column: str, prefix: str, phrases: Sequence[Phrase]) -> str:
    """Build a SQL condition matching any of the phrases, short-circuiting if their shared prefix is absent."""
    any_phrase = " OR ".join(_phrase_sql(column, phrase) for phrase in phrases)
    return (
        f"contains({column}, {sql_string(prefix)}) AND ({any_phrase})"
        if len(phrases) > 1
        else any_phrase
    )


def _phrase_sql(column: str, phrase: Phrase) -> str:
    runs = _split_literal_runs(phrase)
    conditions = [
        f"contains({column}, {sql_string(text)})"
        for is_literal, text in runs
        if is_literal
    ]
    if len(runs) != 1 or not conditions:
        fragments = [
            re.escape(text) if is_literal else text for is_literal, text in runs
        ]
        if (
            len(fragments) > 1
            and fragments[0] == _WORD_BOUNDARY
            and re.match(r"\w", fragments[1], re.ASCII)
        ):
            # Put the literal first: Java skips ahead to a leading literal but tests a boundary at every position.
            fragments[:2] = [rf"{fragments[1]}(?<!\w{fragments[1]})"]
        conditions.append(_regex_sql(column, "".join(fragments)))
    return " AND ".join(conditions)


def _regex_sql(column: str, pattern: str) -> str:
    return f"{column} RLIKE {sql_string('(?d)' + _ESCAPE_OR_CLASS.sub(_to_java_regex, pattern))}"


def _to_java_regex(found: re.Match) -> str:
    """Expand a word boundary to ASCII lookarounds, or escape Java-specific set operators in a character class."""
    if found[0] == _WORD_BOUNDARY:
        return _ASCII_WORD_BOUNDARY
    if found[0].startswith("["):
        return "[" + re.sub(
            r"(\\.)|[\[&]", lambda match: match[1] or f"\\{match[0]}", found[0][1:]
        )
    return found[0]
