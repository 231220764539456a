"""Filter rows by key without shuffling unrelated rows or broadcasting a large key set.

The keys are summarized in a Bloom filter of at most 16 MB. Rows it rejects cannot match any key and
skip the shuffle. Only the remaining rows go through an exact check, so a saturated filter affects
performance but never correctness.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions.text import bind_once

# Inputs up to this size are cheap to shuffle or broadcast, so a Bloom filter is not worth building.
MAX_UNSCREENED_ROWS = 200_000
MAX_FILTER_WORDS = 1 << 21

_KEYS_PER_WORD = 4
_WORDS_PER_BLOCK = 1024
# Only used to size the filter. At a much higher duplicate rate, most rows would be shuffled anyway.
_ROWS_PER_REPEATED_KEY = 12


def build_membership_filter(
    keys_df: DataFrame, keys: Sequence[str], size: int | None = None
) -> Column:
    """Return a non-null predicate that matches all ``size`` keys in ``keys_df``, with few false positives.

    The filtered DataFrame must have key columns with the same names and types. ``keys_df`` is rescanned
    each time that DataFrame is evaluated, so it should be materialized.
    """
    key_hash = _hash(keys)
    return _build_bloom_filter(
        keys_df.selectExpr(f"{key_hash} AS hash"),
        key_hash,
        keys_df.count() if size is None else size,
    )


def build_duplicate_key_filter(
    rows: DataFrame, keys: Sequence[str], size: int
) -> Column:
    """Return a predicate that matches every duplicate key among the ``size`` rows, with few false positives."""
    key_hash = _hash(keys)
    duplicates_df = (
        rows.groupBy(F.expr(f"{key_hash} AS hash")).count().filter("count > 1")
    )
    return _build_bloom_filter(duplicates_df, key_hash, size // _ROWS_PER_REPEATED_KEY)


def semi_join(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, using null-safe equality. ``keys_df`` is scanned more than once."""
    keys_df, size = _cast_keys_to_match(rows, keys_df, keys), keys_df.count()
    if size <= MAX_UNSCREENED_ROWS:
        return _join_on_keys(rows, keys_df.distinct(), keys, "left_semi")
    return _join_on_keys(
        rows.filter(build_membership_filter(keys_df, keys, size)),
        keys_df.distinct().hint("merge"),
        keys,
        "left_semi",
    )


def anti_join(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key is in ``keys_df``, using null-safe equality. Both inputs are scanned more than once."""
    keys_df, size = _cast_keys_to_match(rows, keys_df, keys), keys_df.count()
    if size <= MAX_UNSCREENED_ROWS:
        return _join_on_keys(rows, keys_df, keys, "left_anti")
    maybe_match = build_membership_filter(keys_df, keys, size)
    return rows.filter(~maybe_match).union(
        _join_on_keys(
            rows.filter(maybe_match), keys_df.hint("merge"), keys, "left_anti"
        )
    )


def build_null_safe_join_condition(
    keys: Sequence[str], other_keys: Sequence[str]
) -> Column:
    """Return a null-safe equi-join condition. The key types must match on both sides.

    Putting the hash first lets the sorts compare eight bytes instead of identifiers with a long common prefix.
    """
    keys_equal = " AND ".join(
        f"{left} <=> {right}" for left, right in zip(keys, other_keys, strict=True)
    )
    return F.expr(f"{_hash(keys)} = {_hash(other_keys)} AND {keys_equal}")


def _hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _cast_keys_to_match(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    dtypes = dict(rows.dtypes)
    return keys_df.selectExpr(
        *(f"CAST({key} AS {dtypes[key]}) AS {key}" for key in keys)
    )


def _join_on_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = [f"_other_{key}" for key in keys]
    return rows.join(
        keys_df.toDF(*other_keys), build_null_safe_join_condition(keys, other_keys), how
    )


def _build_bloom_filter(hashes_df: DataFrame, probe_expr: str, size: int) -> Column:
    """Build a Bloom filter with three bits of one word per ``hash``, and return a membership test for ``probe_expr``."""
    num_words = min(size // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)

    def word_index(hash_value: Column) -> Column:
        return (F.shiftrightunsigned(hash_value, 18) % num_words).cast("int")

    def bit_mask(hash_value: Column) -> Column:
        positions = (
            F.shiftright(hash_value, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        first, second, third = (
            F.call_function("shiftleft", F.expr("1L"), position)
            for position in positions
        )
        return first.bitwiseOR(second).bitwiseOR(third)

    bitset_df = (
        hashes_df.select(
            word_index(F.col("hash")).alias("word"),
            bit_mask(F.col("hash")).alias("bits"),
        )
        .union(hashes_df.sparkSession.range(num_words).selectExpr("int(id)", "0L"))
        .groupBy("word")
        .agg(F.expr("bit_or(bits) AS bits"))
        .groupBy(F.expr(f"word DIV {_WORDS_PER_BLOCK} AS block"))
        .agg(F.expr("sort_array(collect_list(struct(word, bits))).bits AS bits"))
        .selectExpr("flatten(sort_array(collect_list(struct(block, bits))).bits)")
    )
    probe = F.expr(probe_expr)
    # ``bind_once`` also keeps this test out of the next operator's generated method, which could get too large to compile.
    return (
        F.bitwise_not(F.get(bitset_df.scalar(), word_index(probe))).bitwiseAND(
            bind_once(probe, bit_mask)
        )
        == 0
    )
