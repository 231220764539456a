"""Exact membership tests over a known universe of keys, using a Bloom filter cascade.

The first level encodes the member keys. The second encodes the first level's false positives among
the rest of the universe, the third encodes the member keys that pass the second, and so on until a
level has no false positives. The first level that rejects a key determines its membership. The method
is from Larisch et al., "CRLite" (2017).
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sponsorscope.llm.batches import mix64
from sponsorscope.llm.tasks import configure_python_workers
from sponsorscope.storage.scratch import materialize


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level: a bit array stored as 64-bit words, the number of hash probes per key, and the hash seed."""

    words: np.ndarray
    probes: int
    seed: int

    def admits(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter, i.e. whose bits are all set."""
        mask = np.ones(len(keys), bool)
        for word_indices, bit_masks in _bit_positions(
            keys, len(self.words), self.probes, self.seed
        ):
            mask &= self.words[word_indices] & bit_masks != 0
        return mask


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels that alternately encode member keys and false positives."""

    levels: tuple[BloomFilter, ...]

    def contains(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return a boolean membership mask. The result is exact for keys in the universe."""
        is_member = np.zeros(len(keys), bool)
        active_indices = np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            active_indices = active_indices[
                level.admits([keys[index] for index in active_indices])
            ]
            is_member[active_indices] = depth % 2 == 0
        return is_member


def build_filter(
    keys_df: DataFrame, num_keys: int, false_positive_rate: float, seed: int = 0
) -> BloomFilter:
    """Build a Bloom filter from the binary ``key`` column, sized for ``num_keys`` keys."""
    probes = math.ceil(-math.log2(false_positive_rate))
    words = np.zeros(math.ceil(num_keys * probes / math.log(2) / 64), np.int64)
    bits_df = keys_df.select("key").mapInArrow(
        partial(_emit_bit_positions, len(words), probes, seed), "word long, bit long"
    )
    nonzero_words = bits_df.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(words, probes, seed)


def build_cascade(members_df: DataFrame, universe_df: DataFrame) -> BloomCascade:
    """Build a cascade for the binary ``key`` column of ``members_df`` against ``universe_df``, which may have duplicates.

    Each level is sized to produce fewer false positives than the keys it encodes, so the cascade takes
    under 16 bytes per member for any universe below 2^64 keys. The universe is only scanned; just the
    distinct keys that pass the first level are shuffled, for the anti join that removes the members.
    """
    configure_python_workers(members_df.sparkSession)
    levels: list[BloomFilter] = []
    included_df, excluded_df = members_df, universe_df
    num_included = members_df.count()
    num_excluded = universe_df.count()
    while num_included:
        level = build_filter(
            included_df,
            num_included,
            min(num_included / max(num_excluded, 1), 1) / 8,
            len(levels),
        )
        false_positives_df = _filter_by_bloom(excluded_df, level)
        if not levels:
            false_positives_df = false_positives_df.distinct().join(
                members_df, "key", "left_anti"
            )
        levels.append(level)
        included_df, excluded_df = materialize(false_positives_df), included_df
        num_included, num_excluded = included_df.count(), num_included
    return BloomCascade(tuple(levels))


def _bit_positions(
    keys: Sequence[bytes], words: int, probes: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    hashes = np.fromiter(
        (xxh3_64_intdigest(key, seed) for key in keys), np.uint64, len(keys)
    )
    for _ in range(probes):
        hashes = mix64(hashes + np.uint64(1))
        yield ((hashes >> 6) % words).view(np.int64), (
            np.uint64(1) << (hashes & 63)
        ).view(np.int64)


def _emit_bit_positions(
    words: int, probes: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for word_indices, bit_masks in _bit_positions(
            batch["key"].to_pylist(), words, probes, seed
        ):
            yield pa.record_batch({"word": word_indices, "bit": bit_masks})


def _filter_by_bloom(keys_df: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    broadcast_filter = keys_df.sparkSession.sparkContext.broadcast(bloom_filter)

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(broadcast_filter.value.admits(batch["key"].to_pylist()))

    return keys_df.select("key").mapInArrow(filter_batches, "key binary")
