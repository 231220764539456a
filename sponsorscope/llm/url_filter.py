"""Allow or block pages by host and path, without joining the pages to the rules.

A URL can match only a few keys: each suffix of its host combined with a prefix of its path. These keys,
across all pages, form the universe of a Bloom filter cascade that identifies exactly which are rules. A
second cascade, built over the rules only, identifies the block rules. Pages are evaluated without a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorscope.llm.bloom_cascade import build_cascade
from sponsorscope.llm.columns import bind_once, empty_if_null, unique_column_name
from sponsorscope.storage.scratch import materialize

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_UNLISTED, _ALLOWED, _BLOCKED = 0, 1, 2


def url_host() -> Column:
    """Extract the host from ``url``: the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return _lower_ascii(F.regexp_extract(empty_if_null("url"), _HOST_PATH_PATTERN, 1))


def url_path() -> Column:
    """Extract the path from ``url``: the text after the host up to ``?`` or ``#``."""
    return F.regexp_extract(empty_if_null("url"), _HOST_PATH_PATTERN, 2)


def with_url_rule(
    pages: DataFrame, output_col: str, rules: DataFrame, rules_per_pass: int = 8_000_000
) -> DataFrame:
    """Add ``output_col`` with the best matching ``rule`` for each ``url`` and its ``verdict``, or null if none matches.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of ``allow`` or ``block``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, with ties going to
    the longer host, and a rule listed with both verdicts blocks. A null path matches every path. Rules without a
    host, with any other verdict or with a path that does not start with ``/`` are ignored. A null URL, or
    one without ``://``, has an empty host and matches no rule.

    Each broadcast holds about ``rules_per_pass`` rules at most, at under 32 bytes each. Larger rule sets are
    sharded by hash and applied one shard per pass, with the same result.
    """
    valid_rules = materialize(
        rules.select(
            _lower_ascii(F.col("host")).alias("host"),
            empty_if_null("path").alias("path"),
            "verdict",
        )
        .filter(
            "host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/') AND verdict IN ('allow', 'block')"
        )
        .groupBy("host", "path")
        .agg(F.bool_or(F.col("verdict") == "block").alias("blocks"))
        .withColumn("key", F.concat("host", "path").cast("binary"))
    )
    num_rules, host_depths, path_lengths = valid_rules.agg(
        F.count("*"),
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
    ).first()
    num_shards = max(-(-num_rules // rules_per_pass), 1)

    best_col = unique_column_name(pages, "best_rule")
    keys_col = unique_column_name(pages, "keys")
    result = pages.withColumn(best_col, F.lit(None))
    for shard in range(num_shards):
        in_shard = partial(_in_shard, shard, num_shards)
        candidates = F.filter(
            _candidate_keys(host_depths, path_lengths), lambda key: in_shard(key)
        )
        shard_rules = valid_rules.filter(in_shard(F.col("key")))
        cascades = (
            build_cascade(
                shard_rules, pages.select(F.explode(candidates).alias("key"))
            ),
            build_cascade(shard_rules.filter("blocks"), shard_rules),
        )
        shard_match = _best_match(
            F.col(keys_col), pages.sparkSession.sparkContext.broadcast(cascades)
        )
        result = (
            result.withColumn(keys_col, candidates)
            .withColumn(best_col, F.greatest(best_col, shard_match))
            .drop(keys_col)
        )
        if shard < num_shards - 1:
            result = materialize(result)

    verdict = F.when(F.col(best_col)["blocks"], "block").otherwise("allow")
    decision = F.struct(F.col(best_col)["rule"].alias("rule"), verdict.alias("verdict"))
    return result.withColumn(
        output_col, F.when(F.col(best_col).isNotNull(), decision)
    ).drop(best_col)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _in_shard(share: int, shares: int, key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shares)) == share


def _candidate_keys(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Build the rule keys that could match a URL, limited to the host depths and path lengths that rules use."""

    def to_int_array(values: list[int]) -> Column:
        return F.lit(sorted(values)).cast("array<int>")

    def combine(hosts: Column, paths: Column) -> Column:
        return F.flatten(
            F.transform(
                hosts,
                lambda host: F.transform(paths, lambda path: F.concat(host, path)),
            )
        )

    def get_host_suffixes(host: Column) -> Column:
        return F.transform(
            to_int_array(host_depths),
            lambda depth: F.call_function("substring_index", host, F.lit("."), -depth),
        )

    hosts = F.array_distinct(bind_once(url_host(), get_host_suffixes))
    paths = F.array_distinct(
        bind_once(
            url_path(),
            lambda path: F.transform(
                to_int_array(path_lengths), lambda n: F.left(path, n)
            ),
        )
    )
    return bind_once(paths, lambda prefixes: combine(hosts, prefixes)).cast(
        "array<binary>"
    )


def _best_match(keys: Column, cascades: Broadcast) -> Column:
    @F.arrow_udf("array<tinyint>")
    def status_udf(key_lists: pa.Array) -> pa.Array:
        rule_cascade, block_cascade = cascades.value
        flat_keys = key_lists.flatten().to_pylist()
        matched_indices = np.flatnonzero(rule_cascade.contains(flat_keys))
        statuses = np.full(len(flat_keys), _UNLISTED, np.int8)
        statuses[matched_indices] = np.where(
            block_cascade.contains([flat_keys[index] for index in matched_indices]),
            _BLOCKED,
            _ALLOWED,
        )
        offsets = key_lists.offsets.to_numpy()
        return pa.ListArray.from_arrays(offsets - offsets[0], statuses)

    def build_match(key: Column, status: Column) -> Column:
        rule = key.cast("string")
        precedence = F.array(F.length(rule), F.length(F.substring_index(rule, "/", 1)))
        fields = (
            precedence.alias("precedence"),
            rule.alias("rule"),
            (status == _BLOCKED).alias("blocks"),
        )
        return F.when(status != _UNLISTED, F.struct(*fields))

    return F.array_max(F.zip_with(keys, status_udf(keys), build_match))
