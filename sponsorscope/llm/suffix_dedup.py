"""Remove passages that also occur in an earlier document, using a depth-limited suffix sort.

A single shuffle assigns every suffix of every text to a bucket. Each bucket is radix-sorted on the
first ``width`` bytes, and the groups that still tie are exactly the repeated windows. Hashes are only
used for bucketing; equality is determined by comparing bytes.

Two measures prevent bucket skew when millions of documents share a passage. Segments are
deduplicated before the shuffle, and again while a bucket is read. Windows that only overlap the
passage, and so share its anchor, are bucketed by their full content.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorscope.errors import InvalidInputError
from sponsorscope.llm.batches import (
    to_record_batch,
    chunk_by_weight,
    concat_ranges,
    iter_rows,
    mix64,
)
from sponsorscope.llm.columns import (
    repartition_by_bucket,
    doc_id_sort_key,
    bind_once,
    with_lookup,
    empty_if_null,
    shuffle_partitions,
    materialize_and_clean_shuffle,
    unique_column_name,
)
from sponsorscope.llm.radix_sort import find_equal_suffixes
from sponsorscope.llm.suffix_buckets import (
    NUM_SUBKEYS,
    Segments,
    compute_anchors,
    split_into_segments,
)
from sponsorscope.llm.tasks import configure_python_workers

_BLOCK_BYTES = 1 << 24
_WINDOWS_PER_SORT = 1 << 15
_MAX_HOT_ANCHORS = 1 << 20
_SAMPLES_PER_HOT_ANCHOR = 16
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "header": pa.binary(), "text": pa.binary()}
)


def with_repeated_spans(
    docs: DataFrame, output_col: str, width: int = 50, bucket_windows: int = 1 << 22
) -> DataFrame:
    """Add ``output_col`` with the byte spans of each text that also occur in a document with a smaller id.

    A UTF-8 byte is covered if it falls in a window of ``width`` bytes that such a document also contains.
    Spans are maximal and sorted, with a zero-based ``start`` and an exclusive ``end``. Texts that are null,
    empty or shorter than ``width`` have no spans. Repeats within a text, or between rows with the same id,
    are ignored. Null ids sort last. ``bucket_windows`` limits how many windows a task sorts at a
    time and does not affect the result.
    """
    if width < 1:
        raise InvalidInputError("a window needs at least one byte")
    configure_python_workers(docs.sparkSession)
    text_bytes = empty_if_null("text").cast("binary")
    key_cols = (doc_id_sort_key().alias("doc"), F.crc32(text_bytes).alias("checksum"))
    texts = docs.select(*key_cols, text_bytes.alias("data")).filter(
        F.length("data") >= width
    )

    num_windows = texts.agg(F.sum(F.length("data") - (width - 1))).first()[0] or 0
    num_partitions = shuffle_partitions(docs)
    num_buckets = (
        num_windows // (bucket_windows * num_partitions) + 1
    ) * num_partitions
    hot_threshold = max(bucket_windows // 4, num_windows // _MAX_HOT_ANCHORS)
    hot_anchors = docs.sparkSession.sparkContext.broadcast(
        _find_hot_anchors(texts, width, hot_threshold)
    )

    # Deduplication within a block depends on row order, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions("doc", "checksum")
    shuffle_blocks = sorted_texts.mapInArrow(
        partial(_bucket_segments, width, num_buckets, hot_anchors),
        "bucket long, header binary, text binary",
    )
    runs = repartition_by_bucket(shuffle_blocks).mapInArrow(
        partial(_sort_buckets, width), "doc long, checksum long, start int, end int"
    )
    spans = runs.groupBy("doc", "checksum").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("runs")
    )
    spans = materialize_and_clean_shuffle(
        spans.select(
            F.struct("doc", "checksum").alias("row"),
            _merge_adjacent_spans("runs").alias("spans"),
        )
    )
    joined = with_lookup(docs, F.struct(*key_cols), spans, output_col)
    return joined.withColumn(
        output_col,
        F.coalesce(output_col, F.array().cast(spans.schema["spans"].dataType)),
    )


def remaining_bytes(text: Column, spans: Column) -> Column:
    """Concatenate the UTF-8 bytes outside the spans. A span may begin or end within a character."""
    return F.array_join(_slices_between_spans(text, spans), "").cast("binary")


def remove_repeated_spans(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove the spans found by ``with_repeated_spans`` from ``text``. Rows are kept even if the text becomes empty.

    A character is removed only if all its bytes are covered, so the result is valid UTF-8. Nulls are preserved.
    """
    spans_col = unique_column_name(docs, "spans")
    spans, text = F.col(spans_col), F.col("text")
    deduped_text = bind_once(
        _align_to_char_boundaries(text, spans),
        lambda aligned: F.array_join(_slices_between_spans(text, aligned), ""),
    )
    docs_with_spans = with_repeated_spans(docs, spans_col, width)
    return docs_with_spans.withColumn(
        "text", F.when(F.size(spans) > 0, deduped_text).otherwise(text)
    ).drop(spans_col)


def _find_hot_anchors(texts: DataFrame, width: int, min_windows: int) -> np.ndarray:
    """Return the anchors shared by roughly ``min_windows`` windows or more, estimated from an evenly spaced sample."""

    @F.arrow_udf("long")
    def anchor_udf(windows: pa.Array) -> pa.Array:
        return pa.array(
            compute_anchors(b"".join(windows.to_pylist()), width)[::width].view(
                np.int64
            )
        )

    stride = max(min_windows // _SAMPLES_PER_HOT_ANCHOR, 1)
    first = F.pmod(F.xxhash64("doc", "checksum"), F.lit(stride)) + 1
    last = F.length("data") - (width - 1)
    starts = F.when(first <= last, F.sequence(first.cast("int"), last, F.lit(stride)))
    samples = F.explode(
        F.transform(starts, lambda start: F.substring("data", start, width))
    )
    counts = (
        texts.select(samples.alias("probe"))
        .groupBy(anchor_udf("probe").alias("anchor"))
        .count()
    )
    hot_anchors = (
        counts.filter(F.col("count") >= _SAMPLES_PER_HOT_ANCHOR)
        .select("anchor")
        .toArrow()
    )
    return np.sort(hot_anchors["anchor"].to_numpy().view(np.uint64))


def _bucket_segments(
    width: int, buckets: int, crowded: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    unique_docs = (
        next(duplicates)
        for _, duplicates in groupby(iter_rows(batches), itemgetter(0, 1))
    )
    for parts in chunk_by_weight(
        split_into_segments(unique_docs, width, crowded.value),
        Segments.size,
        _BLOCK_BYTES,
    ):
        block = _merge_segments(parts)
        subkeys, bucket_ids = np.divmod(mix64(block.places["key"]), buckets)
        block.places["key"] = subkeys % NUM_SUBKEYS
        yield to_record_batch(
            [
                (bucket_id, *segments.packed())
                for bucket_id, segments in block.split(bucket_ids)
            ],
            _SHUFFLE_BLOCK_SCHEMA,
        )


def _merge_segments(parts: list[Segments]) -> Segments:
    """Concatenate and deduplicate segments. ``parts`` is cleared between the two steps to free memory."""
    combined = Segments.joined(parts)
    parts.clear()
    return combined.without_copies()


def _sort_buckets(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, shuffle_blocks in groupby(iter_rows(batches), itemgetter(0)):
        buffered: list[Segments] = []
        incoming = (
            Segments.unpacked(header, text, width) for _, header, text in shuffle_blocks
        )
        for parts in chunk_by_weight(incoming, Segments.size, 2 * _BLOCK_BYTES):
            parts.extend(buffered)
            buffered.clear()
            bucket = _merge_segments(parts)
            duplicates = bucket.places[~bucket.has_text()]
            yield _to_span_batch(duplicates, 0, duplicates["windows"], width)
            buffered.append(bucket := bucket.take(np.flatnonzero(bucket.has_text())))
        num_sorts = int(bucket.places["windows"].sum()) // _WINDOWS_PER_SORT + 1
        span_batches = [
            _find_repeated_spans(part, width)
            for _, part in bucket.split(bucket.places["key"] % num_sorts)
        ]
        if span_batches:
            yield pa.concat_batches(span_batches)


def _find_repeated_spans(segments: Segments, width: int) -> pa.RecordBatch:
    """Return the runs of consecutive windows that also occur in a document with a smaller id."""
    window_counts = segments.places["windows"].astype(np.int64)
    lengths = window_counts + (width - 1)
    segment_starts = np.cumsum(lengths) - lengths
    suffix_starts, group_ids = find_equal_suffixes(
        segments.data(), concat_ranges(segment_starts, window_counts), width
    )

    doc_ids = segments.places["doc"][
        np.searchsorted(segment_starts, suffix_starts, "right") - 1
    ]
    min_doc_ids = np.minimum.reduceat(
        doc_ids, np.flatnonzero(np.diff(group_ids, prepend=-1))
    )
    repeated = np.sort(suffix_starts[doc_ids > min_doc_ids[group_ids]])

    segment_ids = np.searchsorted(segment_starts, repeated, "right") - 1
    run_starts = np.flatnonzero(
        (np.diff(repeated, prepend=-2) > 1) | (np.diff(segment_ids, prepend=-1) > 0)
    )
    offsets = repeated[run_starts] - segment_starts[segment_ids[run_starts]]
    return _to_span_batch(
        segments.places[segment_ids[run_starts]],
        offsets,
        np.diff(run_starts, append=len(repeated)),
        width,
    )


def _to_span_batch(
    locations: np.ndarray,
    offsets: np.ndarray | int,
    window_counts: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    starts = locations["start"] + offsets
    return pa.record_batch(
        {
            "doc": locations["doc"].astype(np.int64),
            "checksum": locations["checksum"].astype(np.int64),
            "start": starts.astype(np.int32),
            "end": (starts + window_counts + (width - 1)).astype(np.int32),
        }
    )


def _merge_adjacent_spans(runs_col: str) -> Column:
    """Merge sorted runs that overlap or are adjacent. Runs never share a window, so their ends are sorted too."""

    def merge(runs: Column) -> Column:
        first_runs = F.filter(
            runs, lambda run, i: (i == 0) | (run["start"] > F.get(runs, i - 1)["end"])
        )
        last_runs = F.filter(
            runs,
            lambda run, i: (i == F.size(runs) - 1)
            | (run["end"] < F.get(runs, i + 1)["start"]),
        )
        return F.zip_with(
            first_runs,
            last_runs,
            lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
        )

    return bind_once(F.col(runs_col), merge)


def _slices_between_spans(text: Column, spans: Column) -> Column:
    def slice_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return bind_once(text.cast("binary"), slice_gaps)


def _align_to_char_boundaries(text: Column, spans: Column) -> Column:
    """Shrink each span to the characters that it fully covers."""

    def align_spans(data: Column) -> Column:
        def find_boundary(offset: Column, step: int) -> Column:
            candidates = F.array(*(offset + step * distance for distance in range(4)))
            boundaries = F.filter(
                candidates,
                lambda pos: ~F.hex(F.substring(data, pos + 1, 1)).between("80", "BF"),
            )
            return F.coalesce(F.get(boundaries, 0), offset)

        aligned = F.transform(
            spans,
            lambda span: F.struct(
                find_boundary(span["start"], 1).alias("start"),
                find_boundary(span["end"], -1).alias("end"),
            ),
        )
        return F.filter(aligned, lambda span: span["start"] < span["end"])

    return bind_once(text.cast("binary"), align_spans)
