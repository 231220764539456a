"""Document quality filters based on repetition counts and histogram distances from language profiles.

Each document is summarized by the relative frequencies of its character classes and of each language's
most common words. Both are compared with language profiles by Jensen-Shannon distance, which ranges from
0 for identical histograms to 1 for disjoint ones. Scoring uses only row-level Spark expressions, so it
needs no shuffle or Python UDF.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorscope.llm.columns import WORD_PATTERN, bind_once, empty_if_null, words_of
from sponsorscope.operators.ranking import top_k

# The first class covers lowercase letters, caseless letters and whitespace. The last covers all unmatched characters.
_PLAIN_CHARS_PATTERN = r"[a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}\p{Z}]+"
_CHAR_CLASS_PATTERNS = {
    "capitals": r"[\p{Lu}\p{Lt}]",
    "digits": r"\p{N}",
    "punctuation": r"[.,;:?'\"()\p{Pd}\p{Pi}\p{Pf}、。]",
}
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_LANGUAGE_PROFILE_SCHEMA = "struct<language:string, class_shares:array<double>, words:array<string>, word_shares:array<double>>"


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of a language's character classes and most common words."""

    language: str | None
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    The base rules require at least ``min_words`` words, of which at most ``max_repeat_percent`` may fall in
    repeated n-grams of ``repeat_window`` words. The distance thresholds pair a minimum length, in characters
    or words, with the maximum distance allowed from that length on. Shorter texts have noisier
    histograms, so the distance check is skipped below the first length.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    class_distances: Sequence[tuple[int, float]] = ((150, 0.36), (600, 0.26))
    word_distances: Sequence[tuple[int, float]] = ((40, 0.42), (100, 0.32))


def fit_language_profiles(
    docs: DataFrame,
    common_words: int = 24,
    min_words: int = 2000,
    max_languages: int = 256,
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` with at least ``min_words`` words in total. Null is treated as its own language.

    Only the profiles of the ``max_languages`` largest languages are collected to the driver. Class shares are
    averaged as square roots, which limits the influence of a minority of junk documents.
    """
    text = empty_if_null("text")
    sqrt_shares = F.transform(_class_shares(text), lambda share: F.sqrt(share))
    class_shares_df = (
        docs.filter(text != "")
        .select(
            F.struct("lang").alias("language"),
            F.posexplode(sqrt_shares).alias("kind", "root"),
        )
        .groupBy("language", "kind")
        .agg(F.round(F.avg("root") ** 2, 9).alias("share"))
        .groupBy("language")
        .agg(
            F.sort_array(F.collect_list(F.struct("kind", "share")))["share"].alias(
                "shares"
            )
        )
    )
    # The empty string is never a real word, so it serves as a sentinel that holds the total word count and ranks first.
    words_df = docs.select("lang", words_of(F.lower(text)).alias("words"))
    word_counts_df = (
        words_df.select(
            "lang",
            F.size("words").alias("total"),
            F.array_append("words", "").alias("words"),
        )
        .select("lang", "total", F.explode_outer("words").alias("word"))
        .groupBy("lang", "word")
        .agg(
            F.sum(F.when(F.col("word") == "", F.col("total")).otherwise(1)).alias(
                "uses"
            )
        )
    )
    top_words_df = (
        top_k(
            word_counts_df, ["lang"], [F.desc("uses"), "word"], common_words + 1, "rank"
        )
        .groupBy(F.struct("lang").alias("language"))
        .agg(
            F.max("uses").alias("total"),
            F.sort_array(F.collect_list(F.struct("rank", "word", "uses"))).alias("top"),
        )
    )
    profiles_df = top_words_df.filter(F.col("total") >= max(min_words, 1)).join(
        class_shares_df, "language"
    )
    return [
        LanguageProfile(
            row.language.lang,
            [share / sum(row.shares) for share in row.shares],
            [entry.word for entry in row.top[1:]],
            [entry.uses / row.total for entry in row.top[1:]],
        )
        for row in profiles_df.orderBy(F.desc("total"), "language")
        .limit(max_languages)
        .collect()
    ]


def assess_quality(
    text: Column,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> Column:
    """Return a struct with a text's counts, profile distances and ``kept`` flag.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, and
    determine ``base_failed``. ``word_distance`` and ``class_distance`` are measured against the ``language``
    with the nearest word distribution, so a wrong or missing language label has no effect.

    A null or blank text has zero counts and null distances, and is rejected. If there are no profiles,
    the distances are null and only the base rules apply.
    """
    text = F.coalesce(text, F.lit(""))

    def compute_metrics(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words, thresholds.repeat_window),
        }
        nearest = F.when(F.size(words) > 0, _nearest_profile(text, words, profiles))
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            nearest.alias("nearest"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        nearest = metrics["nearest"]
        is_repetitive = (
            100 * metrics["n_repeat_words"] > thresholds.max_repeat_percent * n_words
        )
        base_failed = (n_words < thresholds.min_words) | is_repetitive
        class_failed = _exceeds_distance_limit(
            F.length(text), nearest["class_distance"], thresholds.class_distances
        )
        word_failed = _exceeds_distance_limit(
            n_words, nearest["word_distance"], thresholds.word_distances
        )
        is_kept = ~base_failed & ~F.coalesce(class_failed | word_failed, F.lit(False))
        assessment = (
            metrics.dropFields("nearest")
            .withField("base_failed", base_failed)
            .withField("kept", is_kept)
        )
        for name in ("language", "class_distance", "word_distance"):
            assessment = assessment.withField(name, nearest[name])
        return assessment

    return bind_once(bind_once(words_of(text), compute_metrics), apply_thresholds)


def drop_low_quality_documents(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Drop the rows that ``assess_quality`` rejects. Rows are evaluated independently, so duplicates get the same result."""
    return docs.filter(assess_quality(F.col("text"), profiles, thresholds)["kept"])


def jensen_shannon(left: Column, right: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two probability arrays that each sum to 1."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return F.when(
            prob > 0, prob * F.log2(2 * prob / (prob + other_prob))
        ).otherwise(0.0)

    divergence = (
        _array_sum(F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p)))
        / 2
    )
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _exceeds_distance_limit(
    length: Column, distance: Column, limits: Sequence[tuple[int, float]]
) -> Column:
    return reduce(
        or_,
        (
            (length >= min_length) & (distance > max_distance)
            for min_length, max_distance in limits
        ),
        F.lit(False),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _append_remainder(shares: Column) -> Column:
    return bind_once(
        shares,
        lambda arr: F.array_append(arr, F.greatest(1 - _array_sum(arr), F.lit(0.0))),
    )


def _class_shares(text: Column) -> Column:
    """Return each character class's share of the text. Plain characters are stripped first so the other patterns scan less."""

    def compute_shares(non_plain: Column, length: Column) -> Column:
        counts = [
            length - F.length(non_plain),
            *(
                F.regexp_count(non_plain, F.lit(pattern))
                for pattern in _CHAR_CLASS_PATTERNS.values()
            ),
        ]
        return _append_remainder(
            F.array(*(F.try_divide(count, length) for count in counts))
        )

    return bind_once(
        F.regexp_replace(text, _PLAIN_CHARS_PATTERN, ""),
        lambda non_plain: bind_once(
            F.length(text), lambda n: compute_shares(non_plain, n)
        ),
    )


def _word_counts(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return a map from each vocabulary word found in the text to its occurrence count."""

    def run_length_encode(sorted_words: Column) -> Column:
        run_ends = F.transform(
            sorted_words,
            lambda word, i: F.when(~word.eqNullSafe(F.get(sorted_words, i + 1)), i + 1),
        )
        return bind_once(
            F.array_compact(run_ends),
            lambda ends: F.map_from_arrays(
                F.transform(ends, lambda end: sorted_words[end - 1]),
                F.transform(
                    ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(0))
                ),
            ),
        )

    case_variants = sorted(
        {
            variant
            for word in vocabulary
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    matched_words = F.transform(
        F.filter(words, lambda word: word.isin(*case_variants)),
        lambda word: F.lower(word),
    )
    return bind_once(F.sort_array(matched_words), run_length_encode)


def _nearest_profile(
    text: Column, words: Column, profiles: Sequence[LanguageProfile]
) -> Column:
    profile_array = F.from_json(
        F.lit(json.dumps([asdict(profile) for profile in profiles])),
        f"array<{_LANGUAGE_PROFILE_SCHEMA}>",
    )
    vocabulary = sorted({word for profile in profiles for word in profile.words})

    def compute_distances(
        profile: Column, word_counts: Column, class_shares: Column
    ) -> Column:
        word_shares = F.transform(
            profile["words"],
            lambda word: F.coalesce(word_counts[word], F.lit(0)) / F.size(words),
        )
        return F.struct(
            jensen_shannon(
                _append_remainder(word_shares),
                _append_remainder(profile["word_shares"]),
            ).alias("word_distance"),
            jensen_shannon(class_shares, profile["class_shares"]).alias(
                "class_distance"
            ),
            profile["language"].alias("language"),
        )

    def find_nearest(word_counts: Column, class_shares: Column) -> Column:
        return F.array_min(
            F.transform(
                profile_array,
                lambda profile: compute_distances(profile, word_counts, class_shares),
            )
        )

    shares = _class_shares(text)
    return bind_once(
        _word_counts(words, vocabulary),
        lambda word_counts: bind_once(
            shares, lambda class_shares: find_nearest(word_counts, class_shares)
        ),
    )


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by an n-gram of ``width`` words that occurs more than once in the text.

    Hashing a few words of each n-gram rules out nearly all of them. Only the remaining candidates are compared in full.
    """

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(width)),
            )
        )

    def count_repeats(hashes: Column) -> Column:
        candidate_starts = _starts_with_duplicate_keys(
            F.sequence(F.lit(0), F.size(hashes) - 1), lambda start: hashes[start]
        )
        repeated_starts = _starts_with_duplicate_keys(
            candidate_starts,
            lambda start: F.array_join(F.slice(words, start + 1, width), " "),
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            bind_once(repeated_starts, count_covered_words),
        ).otherwise(0)

    offsets = sorted({step * (width - 1) // 3 for step in range(4)})
    starts = F.sequence(F.lit(0), F.size(words) - width)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(*(words[start + offset] for offset in offsets))
    )
    return F.when(F.size(words) > width, bind_once(hashes, count_repeats)).otherwise(0)


def _starts_with_duplicate_keys(
    starts: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the start positions whose key occurs more than once, in ascending order."""

    def find_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry["key"] == F.get(sorted_entries, i - 1)["key"]) | (
                entry["key"] == F.get(sorted_entries, i + 1)["key"]
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    entries = F.transform(
        starts, lambda start: F.struct(key(start).alias("key"), start.alias("start"))
    )
    return bind_once(F.sort_array(entries), find_duplicates)
