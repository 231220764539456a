"""Partition suffixes into buckets that co-locate equal windows, without shuffling each window separately.

A window is the first ``width`` bytes of a suffix. Its bucket is determined by its anchor (minimizer): the
minimum hash over its substrings of a quarter of its width. Equal windows share an anchor, as do most
adjacent windows, which are therefore shuffled together as one text segment. This shuffles about three
times the input size, compared with ``width`` times when partitioning by leading bytes.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from sponsorscope.llm.batches import chunk_by_weight, concat_ranges, mix64
from sponsorscope.llm.radix_sort import uint64_prefixes

# A segment's source location, window count and routing key.
LOCATION_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("checksum", "<u4"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("key", "<u8"),
    ]
)
NUM_SUBKEYS = 256

_WINDOWS_PER_CHUNK = 1 << 16


class Segments(NamedTuple):
    """Runs of adjacent windows. Empty text marks a segment already known to duplicate one in an earlier document."""

    places: np.ndarray
    texts: pa.LargeBinaryArray

    @classmethod
    def joined(cls, parts: list["Segments"]) -> "Segments":
        """Concatenate one or more batches of segments."""
        locations = np.frombuffer(
            b"".join(part.places.tobytes() for part in parts), LOCATION_DTYPE
        )
        return cls(locations, pa.concat_arrays([part.texts for part in parts]))

    @classmethod
    def unpacked(cls, header: bytes, payload: bytes, width: int) -> "Segments":
        """Deserialize segments from the output of ``packed``."""
        byte_planes = np.frombuffer(zstandard.decompress(header), np.uint8).reshape(
            LOCATION_DTYPE.itemsize + 1, -1
        )
        locations = np.frombuffer(byte_planes[:-1].T.tobytes(), LOCATION_DTYPE)
        return cls(
            locations,
            _binary_array(
                zstandard.decompress(payload),
                (locations["windows"] + width - 1) * byte_planes[-1],
            ),
        )

    def packed(self) -> tuple[bytes, bytes]:
        """Serialize to a compressed header of locations, split into byte planes, and a compressed text payload."""
        byte_planes = self.places.view(np.uint8).reshape(-1, LOCATION_DTYPE.itemsize).T
        return zstandard.compress(
            byte_planes.tobytes() + self.has_text().tobytes(), 1
        ), zstandard.compress(self.data(), 3)

    def size(self) -> int:
        """Return the in-memory size of the segments in bytes."""
        return self.places.nbytes + self.texts.nbytes

    def has_text(self) -> np.ndarray:
        """Return a mask of the segments that have text and still need a duplicate check."""
        return np.diff(self._offsets()) > 0

    def data(self) -> bytes:
        """Return the concatenated text of all segments."""
        offsets = self._offsets()
        return self.texts.buffers()[2][int(offsets[0]) : int(offsets[-1])].to_pybytes()

    def take(self, indices: np.ndarray) -> "Segments":
        """Select segments by index."""
        return Segments(self.places.take(indices), self.texts.take(indices))

    def split(self, labels: np.ndarray) -> Iterator[tuple[int, "Segments"]]:
        """Group the segments by label and yield (label, segments) pairs."""
        order = np.argsort(labels, kind="stable")
        distinct_labels, group_starts = np.unique(labels[order], return_index=True)
        for label, indices in zip(
            distinct_labels.tolist(), np.split(order, group_starts[1:])
        ):
            yield label, self.take(indices)

    def without_copies(self) -> "Segments":
        """Clear the text of each segment that duplicates one with a lower document id, and rekey it by its own document."""
        text_ids = self.texts.dictionary_encode().indices.to_numpy()
        min_doc_ids = np.full(len(text_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, text_ids, self.places["doc"].copy())
        is_duplicate = self.places["doc"] > min_doc_ids[text_ids]
        locations = self.places.copy()
        locations["key"][is_duplicate] = (
            locations["doc"][is_duplicate] ^ locations["checksum"][is_duplicate]
        ).view(np.uint64)
        return Segments(
            locations,
            pc.if_else(is_duplicate, pa.scalar(b"", pa.large_binary()), self.texts),
        )

    def _offsets(self) -> np.ndarray:
        return np.frombuffer(
            self.texts.buffers()[1],
            np.int64,
            len(self.texts) + 1,
            8 * self.texts.offset,
        )


def compute_anchors(data: bytes, width: int) -> np.ndarray:
    """Return the anchor of every window of ``data``."""
    anchor_length = max(width // 4, 1)
    min_hashes = _hash_substrings(
        uint64_prefixes(data), slice(len(data) - anchor_length + 1), anchor_length
    )
    span, target_span = 1, width - anchor_length + 1
    while span < target_span:
        step = min(span, target_span - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    return min_hashes


def split_into_segments(
    documents: Iterable[tuple[int, int, bytes]], width: int, hot_anchors: np.ndarray
) -> Iterator[Segments]:
    """Split (id, checksum, text) documents into segments so that each window belongs to exactly one segment.

    Windows whose anchor is in the sorted array ``hot_anchors`` are routed by a hash of the full window instead.
    """
    pieces = (
        (doc_id, checksum, start, text[start : start + _WINDOWS_PER_CHUNK + width - 1])
        for doc_id, checksum, text in documents
        for start in range(0, len(text) - width + 1, _WINDOWS_PER_CHUNK)
    )
    for chunk in chunk_by_weight(
        pieces, lambda piece: len(piece[-1]), _WINDOWS_PER_CHUNK
    ):
        doc_ids, checksums, offsets, texts = zip(*chunk)
        data = b"".join(texts)
        sizes = np.array([len(text) for text in texts])
        piece_starts = np.cumsum(sizes) - sizes
        window_limits = piece_starts + sizes - width + 1

        keys = _routing_keys(data, width, hot_anchors)
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        is_boundary[piece_starts] = is_boundary[window_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        piece_indices = np.searchsorted(piece_starts, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < window_limits[piece_indices]
        starts = boundaries[:-1][in_bounds]
        window_counts = np.diff(boundaries)[in_bounds]
        piece_indices = piece_indices[in_bounds]

        locations = np.empty(len(starts), LOCATION_DTYPE)
        locations["doc"], locations["checksum"] = np.take(
            doc_ids, piece_indices
        ), np.take(checksums, piece_indices)
        locations["start"] = (
            starts - piece_starts[piece_indices] + np.take(offsets, piece_indices)
        )
        locations["windows"], locations["key"] = window_counts, keys[starts]
        lengths = window_counts + width - 1
        yield Segments(
            locations,
            _binary_array(
                np.frombuffer(data, np.uint8).take(concat_ranges(starts, lengths)),
                lengths,
            ),
        )


def _routing_keys(data: bytes, width: int, hot_anchors: np.ndarray) -> np.ndarray:
    keys = compute_anchors(data, width)
    if len(hot_anchors):
        run_boundaries = np.flatnonzero(
            np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        )
        run_keys = keys[run_boundaries[:-1]]
        is_hot = (
            hot_anchors.take(np.searchsorted(hot_anchors, run_keys), mode="clip")
            == run_keys
        )
        window_starts = concat_ranges(
            run_boundaries[:-1][is_hot], np.diff(run_boundaries)[is_hot]
        )
        keys[window_starts] = _hash_substrings(
            uint64_prefixes(data), window_starts, width
        )
    return keys


def _hash_substrings(
    prefixes: np.ndarray, positions: np.ndarray | slice, length: int
) -> np.ndarray:
    hashes = np.uint64(length)
    for offset in range(0, length, 8):
        hashes = mix64(
            hashes + (prefixes[offset:][positions] >> 8 * max(offset + 8 - length, 0))
        )
    return hashes


def _binary_array(data: bytes | np.ndarray, lengths: np.ndarray) -> pa.LargeBinaryArray:
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
