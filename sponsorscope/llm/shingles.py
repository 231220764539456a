"""Build shingle (word n-gram) sets and count the shingles that are unique to each set in the corpus."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from sponsorscope.llm.batches import to_record_batch, chunk_by_weight, iter_rows, mix64
from sponsorscope.llm.columns import repartition_by_bucket, shuffle_partitions
from sponsorscope.llm.radix_sort import uint64_prefixes

_TEXT_BYTES_PER_CHUNK = 1 << 16
_SHINGLES_PER_BLOCK = 1 << 20
_TEXT_BYTES_PER_BUCKET = 20 << 20
_SHARED_OWNER = 0
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "numbers": pa.binary(), "owners": pa.binary()}
)
_SHUFFLE_BLOCK_DDL = "bucket long, numbers binary, owners binary"


def shingle_sets(texts: Iterable[bytes], width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words produces one shingle, and a text with no words produces none.
    """
    for chunk in chunk_by_weight(
        texts, lambda text: len(text) + 1, _TEXT_BYTES_PER_CHUNK
    ):
        word_starts, word_hashes = _words(b" ".join([b"", *chunk, b""]).lower())
        ngram_hashes = _hash_ngrams(word_hashes, width)
        boundaries = np.searchsorted(
            word_starts, np.cumsum([1, *(len(text) + 1 for text in chunk)])
        )
        for start, end in pairwise(boundaries.tolist()):
            n_words = end - start
            shingles = np.sort(
                ngram_hashes[start : end - width + 1]
                if n_words >= width
                else _hash_ngrams(word_hashes[start:end], n_words)
            )
            yield shingles[_first_occurrence_mask(shingles)]


def shingle_hashes(data: Column, width: int) -> Column:
    """Return the shingle set of a UTF-8 text as an array of signed 64-bit hashes."""

    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets((text.as_py() for text in texts), width)
        return pa.array(
            [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
        )

    return hash_shingles(data)


def set_summary(data: Column, width: int) -> Column:
    """Return the ``size`` of a text's shingle set and its 128-bit digest, split into ``owner`` and ``digest``."""

    @F.arrow_udf("size long, owner long, digest long")
    def summarize_sets(texts: pa.Array) -> pa.Array:
        sets = shingle_sets((text.as_py() for text in texts), width)
        struct_type = pa.struct(
            {"size": pa.int64(), "owner": pa.int64(), "digest": pa.int64()}
        )
        return pa.array(
            [(len(shingles), *_digest(shingles)) for shingles in sets], struct_type
        )

    return summarize_sets(data)


def count_private_shingles(texts_df: DataFrame, width: int) -> DataFrame:
    """Return, per ``owner``, the ``private`` count of shingles that appear in no other set built from the ``data`` column.

    This is the only shuffle over every shingle in the corpus, so hashes are truncated to 32 bits and
    packed into binary blocks. A collision can only cause an undercount. Shingles are deduplicated within
    each chunk before the shuffle. The counts are then shuffled by owner in the same packed format.
    """
    text_bytes = texts_df.agg(F.sum(F.length("data"))).first()[0] or 0
    buckets = max(
        -(-text_bytes // _TEXT_BYTES_PER_BUCKET), shuffle_partitions(texts_df)
    )
    shingles_df = texts_df.select("data").mapInArrow(
        partial(_bucket_shingles, width, buckets), _SHUFFLE_BLOCK_DDL
    )
    counts_df = repartition_by_bucket(shingles_df).mapInArrow(
        partial(_count_private, buckets), _SHUFFLE_BLOCK_DDL
    )
    return repartition_by_bucket(counts_df).mapInArrow(
        _sum_counts, "owner long, private long"
    )


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each word. ``data`` must begin and end with a space.

    Words of up to 16 bytes are hashed from their length and their first and last eight bytes, which avoids a Python loop.
    """
    byte_values = np.frombuffer(data, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    starts, ends = (
        (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    lengths = ends - starts
    prefixes = uint64_prefixes(data)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    heads = prefixes[starts] >> excess_bits
    tails = prefixes[np.maximum(ends - 8, starts)] >> excess_bits
    hashes = mix64(mix64(mix64(heads) + lengths.view(np.uint64)) + tails)
    long_indices = np.flatnonzero(lengths > 16)
    spans = map(slice, starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = np.fromiter(
        (xxh3_64_intdigest(data[span]) for span in spans), np.uint64, len(long_indices)
    )
    return starts, hashes


def _hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    ngram_hashes = word_hashes
    for offset in range(1, width):
        ngram_hashes = mix64(ngram_hashes[:-1]) + word_hashes[offset:]
    return ngram_hashes


def _digest(shingles: np.ndarray) -> list[int]:
    return np.frombuffer(xxh3_128_digest(shingles.tobytes()), "<i8").tolist()


def _first_occurrence_mask(values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def _reduce_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (shingle, owner) pairs by shingle, assigning ``_SHARED_OWNER`` to shingles with multiple owners."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    del order
    is_first = _first_occurrence_mask(shingles)
    distinct_shingles = shingles[is_first]
    reduced_owners = owners[is_first]
    reduced_owners[
        np.searchsorted(
            distinct_shingles, shingles[_first_occurrence_mask(owners) & ~is_first]
        )
    ] = _SHARED_OWNER
    return distinct_shingles, reduced_owners


def _bucket_shingles(
    width: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sets = shingle_sets((text for (text,) in iter_rows(batches)), width)
    for chunk in chunk_by_weight(filter(len, sets), len, _SHINGLES_PER_BLOCK):
        sets_by_owner = {_digest(shingles)[0]: shingles for shingles in chunk}
        hashes = np.concatenate(list(sets_by_owner.values()))
        owner_indices = np.repeat(
            np.arange(1, len(sets_by_owner) + 1),
            [len(shingles) for shingles in sets_by_owner.values()],
        )
        hashes, owner_indices = _reduce_shingle_owners(hashes, owner_indices)

        # Sort by owner within each bucket so that repeated owner ids compress well in the shuffle.
        bucket_ids = ((hashes >> 32) % buckets).view(np.int64)
        order = np.argsort(bucket_ids << 32 | owner_indices)
        yield _pack_shuffle_blocks(
            bucket_ids[order],
            hashes[order],
            np.array([_SHARED_OWNER, *sets_by_owner])[owner_indices[order]],
        )


def _count_private(
    buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, owners in _reduce_buckets(batches, _reduce_shingle_owners):
        owners, counts = np.unique(owners[owners != _SHARED_OWNER], return_counts=True)
        if len(owners):
            order = np.argsort(owners % buckets)
            yield _pack_shuffle_blocks(
                owners[order] % buckets, counts[order], owners[order]
            )


def _sum_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sum_by_owner(
        counts: np.ndarray, owners: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        distinct_owners, owner_indices = np.unique(owners, return_inverse=True)
        return np.bincount(owner_indices, counts).astype(np.int64), distinct_owners

    for counts, owners in _reduce_buckets(batches, sum_by_owner):
        yield pa.record_batch({"owner": owners, "private": counts})


def _pack_shuffle_blocks(
    bucket_ids: np.ndarray, values: np.ndarray, owners: np.ndarray
) -> pa.RecordBatch:
    """Pack (32-bit value, owner) pairs into one row per bucket. The input must be sorted by bucket."""
    bucket_starts = np.flatnonzero(_first_occurrence_mask(bucket_ids))
    columns = values.astype("<u4"), owners.astype("<i8")
    packed = (
        map(np.ndarray.tobytes, np.split(column, bucket_starts[1:]))
        for column in columns
    )
    return to_record_batch(
        list(zip(bucket_ids[bucket_starts].tolist(), *packed)), _SHUFFLE_BLOCK_SCHEMA
    )


def _reduce_buckets(
    batches: Iterable[pa.RecordBatch], reducer: Callable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Reduce each bucket's pairs incrementally so that duplicates do not accumulate in memory."""
    for _, rows in groupby(iter_rows(batches), itemgetter(0)):
        values = np.empty(0, "<u4")
        owners = np.empty(0, "<i8")
        for chunk in chunk_by_weight(
            rows, lambda row: len(row[1]) // 4, 2 * _SHINGLES_PER_BLOCK
        ):
            values = np.concatenate(
                [values, *(np.frombuffer(row[1], "<u4") for row in chunk)]
            )
            owners = np.concatenate(
                [owners, *(np.frombuffer(row[2], "<i8") for row in chunk)]
            )
            chunk.clear()
            values, owners = reducer(values, owners)
        yield values, owners
