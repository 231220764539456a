"""Similarity join on strings within edit distance 2, without comparing all pairs in a block.

Each string is split into six segments. Two edits affect at most two segments, so the other four appear in
any match, shifted by at most two positions. A hash of those four, the signature, is the join key. Strings
that differ only in a short substring, such as numbered branch names, share a signature and cause skew.
These must also match on that substring after deleting up to two characters, which limits candidate pairs
to close strings. Every pair is then verified on the full strings, and there are no false negatives.
"""

from itertools import combinations, pairwise, product

from pyspark.sql import DataFrame

from sponsorscope.storage.scratch import materialize

MAX_SHARED_SIGNATURE = 64

_NUM_SEGMENTS = 6
_EDITED_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), 2))
_UNSHIFTED_SPLITS = [(first, second, 0, 0) for first, second in _EDITED_SEGMENT_PAIRS]
# Each edited segment may shift the text after it by one position. Adjacent segments have no middle part to shift.
_SHIFTED_SPLITS = sorted(
    {
        (
            first,
            second,
            0 if second == first + 1 else first_shift,
            first_shift + second_shift,
        )
        for (first, second), first_shift, second_shift in product(
            _EDITED_SEGMENT_PAIRS, (-1, 0, 1), (-1, 0, 1)
        )
    }
)


def join_within_two_edits(
    probes_df: DataFrame,
    candidates_df: DataFrame,
    block_key: str,
    text_column: str,
    max_shared_signature: int = MAX_SHARED_SIGNATURE,
) -> DataFrame:
    """Join each probe to every candidate with the same blocking key and an edit distance of at most 2.

    Both inputs must contain ``block_key`` and ``text_column`` and are scanned more than once. The result
    has one row per pair, with those two probe columns followed by ``candidate`` and ``edits``.
    """
    query_df = _build_segment_signatures(
        probes_df.select(block_key, text_column), text_column, _SHIFTED_SPLITS
    )
    index_df = _build_segment_signatures(
        candidates_df.selectExpr(block_key, f"{text_column} AS candidate"),
        "candidate",
        _UNSHIFTED_SPLITS,
    )
    join_keys = ["_signature", block_key]
    hot_keys_df = materialize(
        index_df.groupBy(*join_keys).count().filter(f"count > {max_shared_signature}")
    )
    # Force a sort-merge join: the planner estimates exploded rows at their input size and would broadcast them.
    if hot_keys_df.isEmpty():
        pairs_df = query_df.join(index_df.hint("merge"), join_keys)
    else:
        unskewed_df = query_df.join(
            index_df.join(hot_keys_df, join_keys, "left_anti").hint("merge"), join_keys
        )
        hot_query_df, hot_index_df = (
            _build_deletion_signatures(df.join(hot_keys_df, join_keys, "left_semi"))
            for df in (query_df, index_df)
        )
        pairs_df = unskewed_df.drop("_stretch").unionByName(
            hot_query_df.join(hot_index_df.hint("merge"), join_keys)
        )
    distances_df = pairs_df.selectExpr(
        block_key,
        text_column,
        "candidate",
        f"levenshtein({text_column}, candidate, 2) AS edits",
    )
    return distances_df.filter("edits >= 0").distinct()


def _build_segment_signatures(
    df: DataFrame, text_column: str, splits: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Hash all but two segments, which are kept as ``_stretch``. Boundaries follow the implied candidate length."""
    candidate_length = f"(length({text_column}) - _tail_shift)"

    def offset_sql(segment: str) -> str:
        return f"int(({segment}) * {candidate_length} DIV {_NUM_SEGMENTS})"

    boundaries = (
        "0",
        offset_sql("_first"),
        f"{offset_sql('_first + 1')} + _middle_shift",
        f"{offset_sql('_second')} + _middle_shift",
        f"{offset_sql('_second + 1')} + _tail_shift",
        f"length({text_column})",
    )
    head, first, middle, second, tail = (
        f"substring({text_column}, {start} + 1, {end} - ({start}))"
        for start, end in pairwise(boundaries)
    )
    contiguous_span = f"substring({text_column}, {boundaries[1]} + 1, {boundaries[4]} - {boundaries[1]})"
    edited_text = (
        f"if(_second = _first + 1, {contiguous_span}, concat({first}, {second}))"
    )
    splits_sql = ", ".join(f"struct{split}" for split in splits)
    exploded_df = df.selectExpr(
        "*",
        f"inline(array({splits_sql})) AS (_first, _second, _middle_shift, _tail_shift)",
    )
    signature = (
        f"xxhash64({candidate_length}, _first, _second, {head}, {middle}, {tail})"
    )
    return exploded_df.selectExpr(
        *df.columns, f"{signature} AS _signature", f"{edited_text} AS _stretch"
    )


def _build_deletion_signatures(df: DataFrame) -> DataFrame:
    """Rehash each signature with every 0-2 character deletion of ``_stretch``. Out-of-range positions are no-ops."""
    deletions_df = df.selectExpr(
        "*", "explode(sequence(1, length(_stretch) + 1)) AS _first"
    ).selectExpr(
        "*", "explode(sequence(_first, greatest(_first, length(_stretch)))) AS _second"
    )
    variant_expr = "overlay(overlay(_stretch, '', _first, 1), '', _second, 1)"
    return deletions_df.selectExpr(
        "* EXCEPT (_signature, _stretch, _first, _second)",
        f"xxhash64(_signature, {variant_expr}) AS _signature",
    ).distinct()
