"""Exact Jaccard similarity self-join of documents on their word n-grams, using prefix trees.

1. Documents with identical shingle sets are deduplicated into one set before the join.
2. Shingles are globally ordered, rarest first; a set's ordered shingles form its path. Shingles unique
   to a set come first, and sets with too few remaining shingles to match are pruned before being shuffled.
3. Two similar sets must share a shingle in their path prefixes. Each set uses one prefix shingle as its
   home bucket, and is replicated to the larger buckets that contain any of its prefix shingles.
4. Each bucket's own sets are indexed in prefix trees, which are probed with those sets and the replicas.
   Large buckets are split into parts, so a huge group of near-duplicates becomes many bounded tasks.
5. Each task emits match counts and a spanning forest instead of all matching pairs. Connected
   components then give the final groups.

Shingles are compared by hash. With 56 bits or more, two texts of a thousand words have a hash collision
about once in 10^11 comparisons.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sponsorscope.errors import InvalidInputError
from sponsorscope.llm.batches import to_record_batch, chunk_by_weight, iter_rows
from sponsorscope.llm.bloom_cascade import build_filter
from sponsorscope.llm.columns import (
    MAX_DOC_ID,
    doc_id_sort_key,
    bind_once,
    empty_if_null,
    shuffle_partitions,
    materialize_and_clean_shuffle,
    unique_column_name,
)
from sponsorscope.llm.prefix_tree import OrderedSet, PrefixTree
from sponsorscope.llm.shingles import (
    count_private_shingles,
    set_summary,
    shingle_hashes,
)
from sponsorscope.llm.tasks import configure_python_workers
from sponsorscope.operators.components import connected_components
from sponsorscope.storage.scratch import materialize

# A path element holds this many bits of the shingle's hash, with its frequency class in the bits above.
_HASH_BITS = 56
_MAX_BLOOM_FILTER_SETS = 1 << 25
_MIN_SET_LOAD = 256
_MIN_SETS_PER_PART = 64
_JOIN_RESULT_SCHEMA = pa.schema(
    {"set_id": pa.int64(), "root": pa.int64(), "links": pa.int64()}
)


class _JoinEntry(NamedTuple):
    task: tuple[int, int, int]
    part: int
    set_id: int
    copies: int
    content: OrderedSet


def jaccard_groups(
    docs_df: DataFrame, width: int = 5, threshold: float = 0.8, part_load: int = 1 << 19
) -> DataFrame:
    """Match and group documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``text_hash`` (distinguishes rows with the same id),
    ``n_shingles``, ``n_links`` (number of other matching rows), ``component_id`` (smallest id in the connected
    component, null if there is none) and ``is_first`` (whether the id and text are the group representative's).

    A text shorter than ``width`` words is one shingle. A null or blank text has none and matches nothing.
    Duplicate rows match each other. ``part_load`` bounds the number of shingles per prefix tree and
    does not affect the result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise InvalidInputError(
            "shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    configure_python_workers(docs_df.sparkSession)
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts_df = docs_df.select(
        "doc_id",
        _doc_key().alias("row"),
        empty_if_null("text").cast("binary").alias("data"),
    )
    summaries_df = texts_df.select(
        "doc_id", "row", set_summary(F.col("data"), width).alias("set")
    )
    doc_sets_df = materialize(summaries_df.select("doc_id", "row", "set.*"))
    sets_df = materialize(
        doc_sets_df.filter("size > 0")
        .groupBy("owner", "digest", "size")
        .agg(F.count("*").alias("copies"), F.min("row").alias("row"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )

    paths_df = _build_ordered_paths(
        texts_df,
        _filter_candidate_sets(sets_df, count_private_shingles(texts_df, width), ratio),
        width,
        ratio,
    )
    matches_df = materialize_and_clean_shuffle(
        _assign_join_tasks(paths_df, part_load)
        .repartition("home", "tree_part", "probe_part")
        .sortWithinPartitions("home", "tree_part", "probe_part", "part")
        .mapInArrow(
            partial(_join_partition, ratio), "set_id long, root long, links long"
        )
    )

    representative = F.coalesce("first", "row")
    return doc_sets_df.join(
        _assign_set_groups(sets_df, matches_df), ["owner", "digest", "size"], "left"
    ).select(
        "doc_id",
        F.col("row.text_hash"),
        F.col("size").alias("n_shingles"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.nullif(representative["doc"], F.lit(MAX_DOC_ID)), "doc_id").alias(
            "component_id"
        ),
        (representative == F.col("row")).alias("is_first"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each ``jaccard_groups`` group.

    Ties are broken by the smallest text hash, then the smallest hash of the whole row. Blank texts are
    all kept, except that rows with the same id and text are always deduplicated.
    """
    groups_df = jaccard_groups(docs_df, width, threshold)
    # Joining on two plain columns instead of a struct lets the join reuse the window's shuffle of the texts.
    key_cols = {
        unique_column_name(docs_df, field): _doc_key()[field]
        for field in ("doc", "text_hash")
    }
    rank_col = unique_column_name(docs_df, "place")
    duplicates_df = materialize(
        groups_df.filter("NOT is_first")
        .select(doc_id_sort_key(), "text_hash")
        .toDF(*key_cols)
        .distinct()
    )
    dedup_window = Window.partitionBy(*key_cols).orderBy(
        F.xxhash64(F.to_json(F.struct("*")))
    )
    distinct_df = (
        docs_df.withColumns(key_cols)
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
    )
    return distinct_df.join(duplicates_df, list(key_cols), "left_anti").drop(
        *key_cols, rank_col
    )


def _doc_key() -> Column:
    return F.struct(
        doc_id_sort_key().alias("doc"),
        F.xxhash64(empty_if_null("text")).alias("text_hash"),
    )


def _min_overlap(ratio: Fraction) -> Column:
    return F.expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )


def _filter_candidate_sets(
    sets_df: DataFrame, private_counts_df: DataFrame, ratio: Fraction
) -> DataFrame:
    """Keep the sets that share enough shingles with the rest of the corpus for a match to be possible."""
    shared_count = F.sum("size").over(Window.partitionBy("owner")) - F.coalesce(
        "private", F.lit(0)
    )
    counts_df = sets_df.join(private_counts_df, "owner", "left").withColumn(
        "shared", shared_count
    )
    candidates_df = counts_df.filter(F.col("shared") >= _min_overlap(ratio))
    return materialize_and_clean_shuffle(
        candidates_df.select("set_id", "row", "size", "copies")
    )


def _fetch_set_texts(sets_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Fetch one text per set. A Bloom filter of at most 40 MB drops most other texts before the join's shuffle."""
    key = F.col("row.text_hash").cast("string").cast("binary").alias("key")
    bloom_filter = build_filter(
        sets_df.select(key), min(sets_df.count() + 1, _MAX_BLOOM_FILTER_SETS), 1 / 64
    )
    broadcast_filter = texts_df.sparkSession.sparkContext.broadcast(bloom_filter)

    @F.arrow_udf("boolean")
    def might_contain(keys: pa.Array) -> pa.Array:
        return pa.array(broadcast_filter.value.admits(keys.to_pylist()))

    candidates_df = texts_df.filter(might_contain(key)).dropDuplicates(["row"])
    return candidates_df.join(sets_df, "row").select("set_id", "data")


def _build_ordered_paths(
    texts_df: DataFrame, sets_df: DataFrame, width: int, ratio: Fraction
) -> DataFrame:
    """Compute each set's globally ordered shared shingles, the ``prefix`` any match must overlap, and its ``home`` bucket."""
    set_texts_df = _fetch_set_texts(sets_df, texts_df)
    postings_df = materialize_and_clean_shuffle(
        set_texts_df.select(
            "set_id", F.explode(shingle_hashes(F.col("data"), width)).alias("shingle")
        )
    )
    element = F.shiftleft(
        F.floor(2 * F.log2("count")), _HASH_BITS
    ) + F.shiftrightunsigned("shingle", 64 - _HASH_BITS)
    counts_df = postings_df.groupBy("shingle").count().filter("count > 1")
    shingle_order_df = materialize(
        counts_df.select("shingle", element.alias("element"))
    )

    def select_home_bucket(prefix: Column) -> Column:
        max_frequency_class = F.shiftright(F.element_at(prefix, -1), _HASH_BITS)
        return F.array_min(
            F.filter(
                prefix, lambda x: F.shiftright(x, _HASH_BITS) == max_frequency_class
            )
        )

    prefix_length = F.size("path") - _min_overlap(ratio) + 1
    return materialize_and_clean_shuffle(
        postings_df.join(shingle_order_df, "shingle")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list("element")).alias("path"))
        .join(sets_df.drop("row"), "set_id")
        .filter(prefix_length > 0)
        .withColumn("prefix", F.slice("path", 1, prefix_length.cast("int")))
        .withColumn("home", bind_once(F.col("prefix"), select_home_bucket))
    )


def _assign_join_tasks(paths_df: DataFrame, part_load: int) -> DataFrame:
    """Replicate sets across join tasks so that each pair sharing a prefix element is compared once.

    Each bucket's own sets, followed by its replicas from other buckets, are split into numbered parts. A task
    indexes one part of the bucket's own sets in a prefix tree and probes it with that part or a later one.
    """
    max_parallel_parts = math.isqrt(4 * shuffle_partitions(paths_df))
    load = F.sum(F.greatest("size", F.lit(_MIN_SET_LOAD)))
    parallel_parts = F.least(
        F.ceil(F.count("*") / _MIN_SETS_PER_PART), F.lit(max_parallel_parts)
    )
    num_parts = F.greatest(F.ceil(load / part_load), parallel_parts)

    buckets_df = materialize(
        paths_df.groupBy("home").agg(load.alias("load"), num_parts.alias("trees"))
    )
    home_bucket = F.struct("load", "home").alias("own")
    prefix_elements_df = paths_df.join(buckets_df, "home").select(
        "set_id", home_bucket, F.explode("prefix").alias("lead")
    )
    bucket_index_df = materialize(
        prefix_elements_df.select("lead", F.col("own").alias("host")).distinct()
    )
    replica_targets_df = (
        prefix_elements_df.join(bucket_index_df, "lead")
        .filter("own < host")
        .select("set_id", "host.home")
        .distinct()
    )
    replicas_df = materialize(
        paths_df.drop("home", "prefix").join(replica_targets_df, "set_id")
    )
    replica_parts_df = replicas_df.groupBy("home").agg(num_parts.alias("visiting"))
    part_counts_df = materialize(
        buckets_df.join(replica_parts_df, "home", "left")
        .fillna(0, "visiting")
        .drop("load")
    )

    home_sets_df = paths_df.drop("prefix").withColumn("resides", F.lit(True))
    all_sets_df = home_sets_df.unionByName(
        replicas_df.withColumn("resides", F.lit(False))
    )
    return (
        all_sets_df.join(part_counts_df, "home")
        .withColumn(
            "part",
            F.expr(
                "if(resides, 0, trees) + pmod(xxhash64(set_id), if(resides, trees, visiting))"
            ),
        )
        .withColumn(
            "other",
            F.explode(F.expr("sequence(0L, trees + if(resides, visiting, 0) - 1)")),
        )
        .selectExpr(
            "home",
            "least(part, other) AS tree_part",
            "greatest(part, other) AS probe_part",
            *("part", "set_id", "copies", "size", "path"),
        )
    )


def _join_partition(
    ratio: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tasks = groupby(_iter_entries(batches), lambda entry: entry.task)
    results = (
        result for _, entries in tasks for result in _join_task(list(entries), ratio)
    )
    for chunk in chunk_by_weight(results, lambda _: 1, 10_000):
        yield to_record_batch(chunk, _JOIN_RESULT_SCHEMA)


def _iter_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[_JoinEntry]:
    for batch in batches:
        for (*task, part, set_id, copies, size), path in zip(
            iter_rows([batch.drop_columns("path")]), batch["path"]
        ):
            yield _JoinEntry(
                tuple(task),
                part,
                set_id,
                copies,
                OrderedSet(path.values.to_numpy(), size),
            )


def _join_task(
    entries: list[_JoinEntry], ratio: Fraction
) -> Iterator[tuple[int, int, int]]:
    """Yield each matched set's id, the smallest set id in its task-local component, and its matching document count."""
    _, tree_part, probe_part = entries[0].task
    indexed_sets = [entry.content for entry in entries if entry.part == tree_part]
    probes = [entry.content for entry in entries if entry.part == probe_part]
    if len(entries) < 2 or not indexed_sets or not probes:
        return
    copies = np.array([entry.copies for entry in entries])
    match_counts = np.zeros(len(entries), np.int64)
    roots = np.array([entry.set_id for entry in entries])
    for set_index, matches in PrefixTree(indexed_sets).similar(probes, ratio):
        neighbors = matches + (len(entries) - len(probes))
        neighbors = neighbors[neighbors > set_index]
        match_counts[neighbors] += copies[set_index]
        match_counts[set_index] += copies[neighbors].sum()
        if (roots[neighbors] != roots[set_index]).any():
            roots_to_merge = np.append(roots[neighbors], roots[set_index])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    for index in np.flatnonzero(match_counts):
        yield entries[index].set_id, int(roots[index]), int(match_counts[index])


def _assign_set_groups(sets_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Label each set with its match count and the representative row (``first``) of its connected component."""
    components_df = connected_components(
        matches_df, "set_id", "root"
    ).withColumnRenamed("node", "set_id")
    match_counts_df = matches_df.groupBy("set_id").agg(F.sum("links").alias("links"))
    labeled_df = materialize(
        sets_df.join(components_df, "set_id", "left")
        .join(match_counts_df, "set_id", "left")
        .selectExpr(
            *("owner", "digest", "size", "row"),
            "coalesce(component, set_id) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    representatives_df = materialize(
        labeled_df.groupBy("component").agg(F.min("row").alias("first"))
    )
    return labeled_df.join(representatives_df, "component").drop("component", "row")
