"""A path-compressed trie of ordered sets for Jaccard similarity search."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_TABLE_CELLS = 1 << 24


class OrderedSet(NamedTuple):
    """A set's elements in ascending order, and its full size. Elements unique to this set may be omitted."""

    elements: np.ndarray
    size: int


class _Node(NamedTuple):
    edge: np.ndarray
    longest_rest: int
    smallest_size: int
    ending: list[int]
    children: list["_Node"]


class PrefixTree:
    """An index of non-empty sets in which sets with a common prefix share a path."""

    def __init__(self, sets: Sequence[OrderedSet]) -> None:
        self._alphabet = np.unique(
            np.concatenate([ordered_set.elements for ordered_set in sets])
        )
        self._sizes = np.array([ordered_set.size for ordered_set in sets])
        self._top = self._grow(
            [
                np.searchsorted(self._alphabet, ordered_set.elements)
                for ordered_set in sets
            ]
        )

    def similar(
        self, probes: Sequence[OrderedSet], threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set index, probe indices)`` for matches with a Jaccard similarity of at least ``threshold``."""
        batch_size = max(_TABLE_CELLS // len(self._alphabet), 1)
        for start in range(0, len(probes), batch_size):
            for set_index, matches in self._descend(
                probes[start : start + batch_size], threshold
            ):
                yield set_index, matches + start

    def _grow(self, paths: list[np.ndarray]) -> list[_Node]:
        order = sorted(
            range(len(paths)), key=lambda index: paths[index].astype(">u4").tobytes()
        )
        lengths = np.array([len(paths[index]) for index in order])
        sizes = self._sizes[order]
        prefix_lengths = np.array(
            [_common_prefix_length(paths[a], paths[b]) for a, b in pairwise(order)],
            np.int64,
        )
        roots: list[_Node] = []
        stack = [(roots, 0, len(order), 0)]
        while stack:
            siblings, start, stop, depth = stack.pop()
            split_points = (
                start + 1 + np.flatnonzero(prefix_lengths[start : stop - 1] == depth)
            )
            for low, high in pairwise([start, *split_points.tolist(), stop]):
                end_depth = prefix_lengths[low : high - 1].min(initial=lengths[low])
                children_start = low + np.count_nonzero(lengths[low:high] == end_depth)
                edge = paths[order[low]][depth:end_depth]
                max_length = lengths[low:high].max()
                siblings.append(
                    _Node(
                        edge,
                        max_length - depth,
                        sizes[low:high].min(),
                        order[low:children_start],
                        [],
                    )
                )
                if children_start < high:
                    stack.append(
                        (siblings[-1].children, children_start, high, end_depth)
                    )
        return roots

    def _descend(
        self, probes: Sequence[OrderedSet], threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the tree once with all probes, computing each edge's overlap once for all the sets below it.

        A probe is pruned from a subtree when its current overlap, plus the smaller of its remaining length and
        the subtree's maximum remaining length, cannot reach the threshold even for the subtree's smallest set.
        """
        alphabet_size = len(self._alphabet)
        probe_sizes = np.array([probe.size for probe in probes])
        elements = np.concatenate([probe.elements for probe in probes])
        probe_indices = np.repeat(
            np.arange(len(probes)), [len(probe.elements) for probe in probes]
        )
        ranks = np.searchsorted(self._alphabet, elements)
        in_alphabet = self._alphabet.take(ranks, mode="clip") == elements
        membership = np.zeros((alphabet_size, len(probes)), np.uint8)
        membership[ranks[in_alphabet], probe_indices[in_alphabet]] = 1
        flat_indices = probe_indices[in_alphabet] * alphabet_size + ranks[in_alphabet]
        probe_ends = np.searchsorted(
            flat_indices, (np.arange(len(probes)) + 1) * alphabet_size
        )

        def meets_threshold(overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
            return (
                overlaps * threshold.denominator
                >= (size_sums - overlaps) * threshold.numerator
            )

        all_probes = np.arange(len(probes))
        initial_overlaps = np.zeros(len(probes), np.int64)
        stack = [(node, all_probes, initial_overlaps) for node in self._top]
        while stack:
            node, active, overlaps = stack.pop()
            remaining = probe_ends[active] - np.searchsorted(
                flat_indices, active * alphabet_size + node.edge[0]
            )
            is_candidate = meets_threshold(
                overlaps + np.minimum(remaining, node.longest_rest),
                probe_sizes[active] + node.smallest_size,
            )
            if not is_candidate.any():
                continue
            active = active[is_candidate]
            overlaps = overlaps[is_candidate] + membership[node.edge].take(
                active, axis=1
            ).sum(axis=0, dtype=np.int32)
            for set_index in node.ending:
                matches = active[
                    meets_threshold(
                        overlaps, probe_sizes[active] + self._sizes[set_index]
                    )
                ]
                if len(matches):
                    yield set_index, matches
            stack.extend((child, active, overlaps) for child in node.children)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
