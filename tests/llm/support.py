"""Small synthetic corpora for the tests."""

import random
import re
from collections import Counter

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "size",
        "count",
        "key",
        "rate",
        "target",
        "copies",
        "row",
        "data",
        "start",
        "words",
        "kept",
        "host",
        "path",
    ),
    *(
        "_doc",
        "_PLACE",
        "_spans",
        "_share",
        "_copy",
        "_keys",
        "_best_rule",
        "_lookup_key",
        "_lookup_value",
        "a.b c",
    ),
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocab_size=5000):
    """Return text that mixes synthetic words with English stop words."""
    rng = random.Random(seed)
    stop_words = ["the", "the", "the", "of", "of", "and", "to", "a", "in", "is"]

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(stop_words)
        digits = map(int, str(rng.randrange(vocab_size)))
        return "".join("bakemilonu"[digit] + "aeiou"[digit % 5] for digit in digits)

    return " ".join(generate_word() for _ in range(num_words))


def make_edge_case_documents():
    """Return documents covering nulls in every column, duplicate rows and IDs, and blank, non-Latin and very long text."""
    shared_text = generate_text("shared", 60)
    return [
        (900, None, None, None),
        (901, "", "en", "web"),
        (902, " \t\n\x0b\x0c\r", "en", None),
        (None, shared_text, "en", "web"),
        (None, None, None, None),
        (903, shared_text, "en", "web"),
        (903, shared_text, "en", "web"),
        (903, generate_text("other", 40), None, "books"),
        (-5, "Ünï 漢字 😀 no\u00a0break " * 12, "xx", "Éa"),
        (2**62, "ünï 漢字 😀 no\u00a0break " * 12 + shared_text.upper(), "xx", "😀"),
        (904, generate_text("long", 30_000) + " " + shared_text, "en", "\uffee"),
        (905, "one", "en", "web"),
    ]


def create_documents_df(spark, rows, partitions=3):
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def preserves_input_columns(result_df, input_df):
    """Return whether the result is non-empty and preserves the input column order and the conflicting columns' values."""
    rows = result_df.collect()
    values_unchanged = all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )
    return (
        bool(rows)
        and values_unchanged
        and result_df.columns[: len(input_df.columns)] == input_df.columns
    )


def to_multiset(rows):
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))
