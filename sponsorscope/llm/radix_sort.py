"""Depth-limited most-significant-digit (MSD) radix sort for suffixes."""

import numpy as np


def uint64_prefixes(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset of ``data`` as a big-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,))


def find_equal_suffixes(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the suffixes at ``starts`` that share their first ``depth`` bytes with another suffix.

    Returns their start offsets in sorted suffix order and a group id for each, shared by matching
    suffixes. Every suffix must be at least ``depth`` bytes long.

    Each pass splits every group by its next digit and drops singleton groups from later passes.
    A digit has as many bytes as fit in a 64-bit sort key alongside the group id and suffix
    index, so all groups are split in one vectorized operation.
    """
    prefixes = uint64_prefixes(data)
    group_ids = np.zeros(len(starts), np.uint64)
    sorted_depth = 0
    while sorted_depth < depth and len(starts):
        index_bits = len(starts).bit_length()
        digit_bytes = min(
            (64 - index_bits - int(group_ids[-1]).bit_length()) // 8,
            depth - sorted_depth,
        )
        keys = group_ids << (8 * digit_bytes) | prefixes[starts + sorted_depth] >> (
            64 - 8 * digit_bytes
        )
        keys <<= index_bits
        keys |= np.arange(len(starts), dtype=np.uint64)
        keys.sort()

        digits = keys >> index_bits
        is_boundary = np.ones(len(keys) + 1, bool)
        np.not_equal(digits[1:], digits[:-1], out=is_boundary[1:-1])
        tied_indices = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        starts = starts[(keys[tied_indices] & (2**index_bits - 1)).view(np.int64)]
        group_ids = np.cumsum(is_boundary[tied_indices], dtype=np.uint64) - 1
        sorted_depth += digit_bytes
    return starts, group_ids.view(np.int64)
