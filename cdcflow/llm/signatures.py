"""Pigeonhole signatures and probe selection for set similarity joins (Deng, Li, Wen and Feng, 2015).

Sets are grouped into bands by size. Each band hash-partitions the token universe into segments, splitting every set
into one subset per segment. A set is indexed under each subset, and under each subset with one token deleted.

To find all sets that differ from it in at most ``budget`` tokens, a query set allocates ``budget + 1`` units across
segments. One unit finds the sets with an identical subset in that segment. Two also find those whose subset differs
by one token. A set that matches no probe differs in at least as many tokens as units were allocated, which exceeds
the budget. Units are allocated to the shortest posting lists. Each unique token of a candidate also counts as a
difference, so finding it takes one unit less: the most expensive units, with the longest posting lists, are only
needed for candidates with very few unique tokens.

This module operates on blocks of sets: ``tokens`` with ``offsets``, and each set's count of ``unique`` tokens, which
occur in no other set and are excluded from ``tokens``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cdcflow.llm import arrays
from cdcflow.llm.blocks import Block

# Band k covers the sizes from edge k (inclusive) to edge k + 1 (exclusive).
_BAND_EDGES = np.unique(np.floor(1.5 ** np.arange(60)).astype(np.int64))
_DELETION_SALT = np.uint64(0x5555555555555555)


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(_BAND_EDGES, np.maximum(sizes, 1), "right") - 1


def difference_budget(
    max_overlap: np.ndarray, unique_counts: np.ndarray | int, percent: int
) -> np.ndarray:
    """Return how many non-unique tokens may differ between a set and a match sharing at most ``max_overlap`` tokens."""
    return max_overlap * (100 - percent) // percent - unique_counts


@dataclass(frozen=True)
class Signatures:
    """Subset hashes for a collection of sets, each partitioned according to a size band.

    ``whole`` holds one hash per segment, delimited per set by ``offsets``. ``reduced`` holds one hash per token: that
    of its segment's subset with the token deleted. ``segment`` holds each token's segment index.
    """

    sets: np.ndarray
    bands: np.ndarray
    offsets: np.ndarray
    whole: np.ndarray
    reduced: np.ndarray
    segment: np.ndarray

    @classmethod
    def of(
        cls, block: Block, set_ids: np.ndarray, bands: np.ndarray, percent: int
    ) -> Signatures:
        sizes = np.diff(block["offsets"])[set_ids]
        segment_counts = difference_budget(_BAND_EDGES[bands + 1] - 1, 0, percent) + 1
        tokens = block["tokens"][arrays.ranges(block["offsets"][set_ids], sizes)]
        offsets = arrays.sizes_to_offsets(segment_counts)
        local_segment = (tokens >> np.uint64(1)).astype(np.int64) % np.repeat(
            segment_counts, sizes
        )
        segment = np.repeat(offsets[:-1], sizes) + local_segment
        subset_hashes = arrays.mix64(
            (
                np.repeat(bands, segment_counts) << 40
                | arrays.ranges(0, segment_counts)
            ).astype(np.uint64)
        )
        np.add.at(subset_hashes, segment, tokens)
        return cls(
            set_ids,
            bands,
            offsets,
            arrays.mix64(subset_hashes),
            arrays.mix64(subset_hashes[segment] - tokens),
            segment,
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the set that each segment belongs to."""
        return self.sets[arrays.owners(self.offsets)]


def build_postings(block: Block, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverted index keys for a block, and the index of the set that each key belongs to."""
    sizes = np.diff(block["offsets"])
    signatures = Signatures.of(
        block, np.arange(len(sizes)), _get_size_band(sizes), percent
    )
    return np.append(signatures.whole, signatures.reduced ^ _DELETION_SALT), np.append(
        signatures.owners, signatures.owners[signatures.segment]
    )


@dataclass(frozen=True)
class Probes:
    """All possible index lookups for a block of sets, in every band that can contain a match.

    An option is the first or second unit allocated to a segment. Each of the ``keys`` belongs to one ``option``.
    """

    signatures: Signatures
    units: np.ndarray
    keys: np.ndarray
    option: np.ndarray

    @classmethod
    def of(cls, block: Block, percent: int) -> Probes:
        sizes = np.diff(block["offsets"])
        unique_counts = block["unique"]
        max_diff = difference_budget(sizes, unique_counts, percent)
        min_bands = _get_size_band(sizes - max_diff)
        band_counts = (
            _get_size_band(sizes + max_diff) - _get_size_band(sizes - max_diff) + 1
        )
        set_ids = np.repeat(np.arange(len(sizes)), band_counts)
        bands = arrays.ranges(min_bands, band_counts)
        budgets = difference_budget(
            np.minimum(sizes[set_ids], _BAND_EDGES[bands + 1] - 1),
            unique_counts[set_ids],
            percent,
        )
        signatures = Signatures.of(
            block, set_ids[budgets >= 0], bands[budgets >= 0], percent
        )
        exact_options = np.arange(len(signatures.whole)) * 2
        keys = np.concatenate(
            [signatures.whole, signatures.whole ^ _DELETION_SALT, signatures.reduced]
        )
        return cls(
            signatures,
            budgets[budgets >= 0] + 1,
            keys,
            np.concatenate(
                [exact_options, exact_options + 1, signatures.segment * 2 + 1]
            ),
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the set that each key belongs to."""
        return self.signatures.owners[self.option // 2]

    def allocate(self, posting_lengths: np.ndarray) -> np.ndarray:
        """Allocate each set's units to its lowest-cost options, given the length of each key's posting list.

        Returns, per key, the maximum number of unique tokens in a candidate that requires the key, or -1 if the key
        isn't probed.
        """
        offsets = self.signatures.offsets * 2
        costs = np.bincount(self.option, posting_lengths, offsets[-1])
        # A second unit costs at least as much as the first and the sort is stable, so it is never selected alone.
        costs[1::2] += costs[::2]
        order = np.lexsort([costs, arrays.owners(offsets)])
        selected = order[arrays.ranges(offsets[:-1], self.units)]
        max_unique_tokens = np.full(len(costs), -1)
        max_unique_tokens[selected] = np.repeat(
            self.units - 1, self.units
        ) - arrays.ranges(0, self.units)
        return max_unique_tokens[self.option]
