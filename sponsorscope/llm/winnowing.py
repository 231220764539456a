"""Document fingerprinting by winnowing, implemented as row-level Spark expressions.

The algorithm is from Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (2003). Each n-gram of ``gram`` tokens is hashed, and the minimum of every ``window``
consecutive hashes is selected with its position. Two texts that share ``window + gram - 1`` consecutive
tokens therefore share a selected hash within that passage. Matches shorter than ``gram`` tokens are ignored.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sponsorscope.errors import InvalidInputError
from sponsorscope.llm.columns import bind_once, words_of

# Thai, Lao, kana and Han, which are written without spaces.
_UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\u0EFF\u3040-\u9FFF]"
_FINGERPRINT_SCHEMA = "array<struct<position:int, hash:bigint>>"
_LOW_32_BITS_MASK = 2**32 - 1


def word_tokens(text: Column) -> Column:
    """Tokenize on whitespace and sentence punctuation. Scripts without spaces yield one token per character."""
    spaced = F.regexp_replace(
        F.regexp_replace(text, r"[\x09-\x0D.,;:!?]", " "),
        _UNSPACED_SCRIPT_PATTERN,
        " $0 ",
    )
    return F.array_remove(F.split(spaced, " "), "")


def character_tokens(text: Column) -> Column:
    """Tokenize text into its non-whitespace characters."""
    return F.array_remove(F.split(F.array_join(words_of(text), ""), ""), "")


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters: n-gram size in tokens, window size in hashes, and the tokenizer for lowercased text."""

    gram: int = 4
    window: int = 5
    tokens: Callable[[Column], Column] = word_tokens

    def __post_init__(self) -> None:
        if not 1 <= self.gram < 64 or self.window < 1:
            raise InvalidInputError(
                "a run has 1 to 63 tokens, and a window at least one run"
            )


def fingerprint(text: Column, config: WinnowingConfig = WinnowingConfig()) -> Column:
    """Return the zero-based token ``position`` and ``hash`` of each selected n-gram, ordered by position.

    Ties within a window go to the rightmost hash. Text shorter than one n-gram or window is treated
    as a single n-gram or window, so only null or tokenless text has an empty fingerprint.
    """
    tokens = config.tokens(F.lower(F.coalesce(text, F.lit(""))))

    def winnow(hashes: Column) -> Column:
        text_hash = F.aggregate(
            hashes,
            F.lit(0).cast("long"),
            lambda acc, token_hash: _extend_hash(acc, token_hash, 1),
        )
        ngrams = F.when(
            F.size(hashes) >= config.gram, _rolling_hashes(hashes, config.gram)
        ).otherwise(F.array(text_hash))
        selected = bind_once(
            ngrams, lambda ngram_hashes: _select_min_hashes(ngram_hashes, config.window)
        )
        return F.when(F.size(hashes) > 0, selected).otherwise(
            F.array().cast(_FINGERPRINT_SCHEMA)
        )

    return bind_once(F.transform(tokens, lambda token: F.xxhash64(token)), winnow)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    shared_count = F.size(F.array_intersect(left["hash"], right["hash"]))
    return F.coalesce(
        F.try_divide(shared_count, F.size(F.array_union(left["hash"], right["hash"]))),
        F.lit(1.0),
    )


def shared_hashes(left: Column, right: Column) -> Column:
    """Return each shared ``hash`` with its last ``left`` and first ``right`` position, to locate common passages."""

    def tag_side(entries: Column, side: int) -> Column:
        tag = F.lit(side).alias("side")
        return F.transform(
            entries,
            lambda x: F.struct(x["hash"].alias("hash"), tag, x["position"].alias("at")),
        )

    def find_matches(sorted_entries: Column) -> Column:
        def match_next(entry: Column, i: Column) -> Column:
            next_entry = F.get(sorted_entries, i + 1)
            match = F.struct(
                entry["at"].alias("left"),
                next_entry["at"].alias("right"),
                entry["hash"].alias("hash"),
            )
            return F.when(
                (entry["hash"] == next_entry["hash"])
                & (entry["side"] < next_entry["side"]),
                match,
            )

        return F.sort_array(F.array_compact(F.transform(sorted_entries, match_next)))

    return bind_once(
        F.sort_array(F.concat(tag_side(left, 0), tag_side(right, 1))), find_matches
    )


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as ``position:hash`` pairs, with the hash in hexadecimal."""
    pairs = F.transform(
        entries,
        lambda x: F.concat(x["position"].cast("string"), F.lit(":"), F.hex(x["hash"])),
    )
    return F.concat_ws(" ", pairs)


def _extend_hash(
    prefix_hash: Column, suffix_hash: Column, suffix_length: int
) -> Column:
    """Extend a cyclic polynomial hash with the hash of the next ``suffix_length`` tokens."""
    rotated = F.shiftleft(prefix_hash, suffix_length).bitwiseOR(
        F.shiftrightunsigned(prefix_hash, 64 - suffix_length)
    )
    return rotated.bitwiseXOR(suffix_hash)


def _rolling_hashes(token_hashes: Column, length: int) -> Column:
    """Return the rolling hash of every n-gram of ``length`` tokens.

    Array functions cannot carry state between elements, so all positions are extended together,
    doubling the n-gram length where possible.
    """
    if length == 1:
        return token_hashes
    step = 1 if length % 2 else length // 2

    def extend(prefix_hashes: Column) -> Column:
        suffix_hashes = F.slice(
            token_hashes if length % 2 else prefix_hashes,
            length - step + 1,
            F.size(token_hashes),
        )
        extended = F.zip_with(
            prefix_hashes,
            suffix_hashes,
            lambda prefix, suffix: _extend_hash(prefix, suffix, step),
        )
        return F.slice(extended, 1, F.size(token_hashes) - (length - 1))

    return bind_once(_rolling_hashes(token_hashes, length - step), extend)


def _select_min_hashes(ngram_hashes: Column, window: int) -> Column:
    """Select each window's rightmost minimum hash, ranking by the high 32 bits with the position in the low 32."""
    ranks = F.transform(
        ngram_hashes,
        lambda ngram_hash, position: ngram_hash.bitwiseOR(_LOW_32_BITS_MASK) - position,
    )
    minima = F.slice(
        _sliding_minima(ranks, window),
        1,
        F.greatest(F.size(ngram_hashes) - (window - 1), F.lit(1)),
    )

    def decode_rank(rank: Column) -> Column:
        position = F.bitwise_not(rank).bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        return F.struct(
            position.alias("position"), ngram_hashes[position].alias("hash")
        )

    return F.transform(F.array_distinct(minima), decode_rank)


def _sliding_minima(values: Column, window: int) -> Column:
    if window == 1:
        return values
    step = window // 2

    def widen_window(minima: Column) -> Column:
        return F.zip_with(
            minima,
            F.slice(minima, step + 1, F.size(minima)),
            lambda left, right: F.least(left, right),
        )

    return bind_once(_sliding_minima(values, window - step), widen_window)
