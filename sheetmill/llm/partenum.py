"""PartEnum signatures, based on Arasu et al., "Efficient Exact Set-Similarity Joins" (2006).

Sets above a Jaccard similarity threshold have similar sizes and differ in few elements. Sizes are
bucketed into power-of-two bands, and two sets are compared in the band of the smaller one. Each
band partitions the element domain into groups, and each group into ``N_PARTS`` parts. A signature
hashes a set's elements in all but one part of a group, and every such subset is enumerated. There
are enough groups that similar sets differ by at most one element in some group, and therefore share
a signature.

As in prefix filtering, a set emits only its rarest signatures, stopping once missing all of them
would require more differences than a similar set can have. This prevents boilerplate from
generating candidate pairs.
"""

from typing import NamedTuple

import numpy as np

from sheetmill.llm.arrays import find, lengths_to_offsets, concat_ranges, mix_hash64

N_PARTS = 3


def is_similar(
    overlaps: np.ndarray, size: int, sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Check which sets meet the Jaccard threshold with a set of ``size``, in exact arithmetic."""
    return 100 * overlaps >= percent * (size + sizes - overlaps)


def signatures(
    shared: np.ndarray, frequencies: np.ndarray, size: int, percent: int
) -> np.ndarray:
    """Compute a set's signatures, such that any set at least ``percent`` similar shares one.

    ``shared`` holds those of the set's ``size`` elements that also occur in another set, and
    ``frequencies`` the number of sets containing each. Every other element is a guaranteed
    difference.
    """
    min_size = -(-size * percent // 100)
    max_size = len(shared) * (100 + percent) // percent - size
    band_signatures = []
    for band in range(min_size.bit_length(), size.bit_length() + 1):
        max_other_size = (
            max_size if band == size.bit_length() else min(max_size, (1 << band) - 1)
        )
        max_diffs = (size + max_other_size) * (100 - percent) // (100 + percent) - (
            size - len(shared)
        )
        n_groups = 1 + (3 << band) * (100 - percent) // (2 * percent)
        band_signatures.append(
            _select_rarest_signatures(
                *_enumerate_signatures(shared, frequencies, band, n_groups), max_diffs
            )
        )
    return np.concatenate(band_signatures).view(np.int64)


def _enumerate_signatures(
    elements: np.ndarray, frequencies: np.ndarray, band: int, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signature and its rarest element's frequency for each group and omitted part."""
    n_parts = n_groups * N_PARTS
    part_ids = elements % n_parts
    part_sums = np.zeros(n_parts, np.uint64)
    np.add.at(part_sums, part_ids, elements.view(np.uint64))
    min_frequencies = np.full(n_parts, np.iinfo(np.int64).max)
    np.minimum.at(min_frequencies, part_ids, frequencies)

    subsets = np.array(
        [np.delete(np.arange(N_PARTS), omitted) for omitted in range(N_PARTS)]
    )
    subset_sums = part_sums.reshape(-1, N_PARTS)[:, subsets].sum(axis=2).ravel()
    position_hashes = mix_hash64(
        np.arange(n_parts, dtype=np.uint64) << np.uint64(8) | np.uint64(band)
    )
    return (
        mix_hash64(subset_sums + position_hashes),
        min_frequencies.reshape(-1, N_PARTS)[:, subsets].min(axis=2).ravel(),
    )


def _select_rarest_signatures(
    hashes: np.ndarray, frequencies: np.ndarray, max_diffs: int
) -> np.ndarray:
    """Select the rarest signatures needed to match any set with at most ``max_diffs`` differences.

    Missing one signature of a group implies one difference, and missing all of them implies two.
    """
    order = np.lexsort((hashes, frequencies))
    ranks = np.argsort(order).reshape(-1, N_PARTS)
    implied_diffs = np.zeros(len(order), int)
    implied_diffs[ranks.min(axis=1)] = implied_diffs[ranks.max(axis=1)] = 1
    return hashes[order[lengths_to_offsets(implied_diffs)[:-1] <= max_diffs]]


class SignedSet(NamedTuple):
    component: int
    size: int
    shared: np.ndarray
    signatures: np.ndarray


class Tile:
    """An inverted signature index over a bounded number of sets, probed to find similar sets."""

    def __init__(self, indexed_sets: list[SignedSet], percent: int) -> None:
        components, sizes, shared, set_signatures = zip(*indexed_sets)
        self._percent = percent
        self._components = np.array(components)
        self._sizes = np.array(sizes)
        self._member_of = {component: i for i, component in enumerate(components)}
        self._lengths = np.array([len(elements) for elements in shared])
        self._starts = lengths_to_offsets(self._lengths)
        self._domain, self._elements = np.unique(
            np.concatenate(shared), return_inverse=True
        )
        set_indices = np.repeat(
            np.arange(len(sizes)), [len(hashes) for hashes in set_signatures]
        )
        hashes = np.concatenate(set_signatures)
        order = np.argsort(hashes)
        self._signatures = hashes[order]
        self._owners = set_indices[order]

    def pairs(self, probe: SignedSet) -> list[tuple[int, float]]:
        """Return (component, similarity) for every similar set with a lower component id."""
        matches, similarities = self._similar(probe, self._components < probe.component)
        return list(zip(self._components[matches], similarities))

    def link(self, probe: SignedSet) -> list[tuple[int, float]]:
        """Like ``pairs``, but return one edge per component not yet connected to ``probe``.

        Linked components are merged, so a tile emits no more edges than the number of sets it sees.
        """
        member_index = self._member_of.get(probe.component)
        probe_component = (
            probe.component if member_index is None else self._components[member_index]
        )
        matches, similarities = self._similar(
            probe, self._components != probe_component
        )
        linked_components, first_indices = np.unique(
            self._components[matches], return_index=True
        )
        if len(linked_components):
            self._components[find(linked_components, self._components) >= 0] = (
                probe_component
            )
            self._member_of[probe.component] = matches[0]
        return list(zip(linked_components, similarities[first_indices]))

    def _similar(
        self, probe: SignedSet, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = self._candidates(probe)
        candidates = candidates[is_eligible[candidates]]
        if not len(candidates):
            return candidates, np.empty(0)
        overlaps = self._overlaps(probe, candidates)
        sizes = self._sizes[candidates]
        is_match = is_similar(overlaps, probe.size, sizes, self._percent)
        return (
            candidates[is_match],
            (overlaps / (probe.size + sizes - overlaps))[is_match],
        )

    def _candidates(self, probe: SignedSet) -> np.ndarray:
        """Return the sets that share a signature with ``probe`` and could overlap it enough."""
        starts = np.searchsorted(self._signatures, probe.signatures)
        ends = np.searchsorted(self._signatures, probe.signatures, "right")
        candidates = np.flatnonzero(
            np.bincount(self._owners[concat_ranges(starts, ends - starts)])
        )
        max_overlaps = np.minimum(self._lengths[candidates], len(probe.shared))
        return candidates[
            is_similar(max_overlaps, probe.size, self._sizes[candidates], self._percent)
        ]

    def _overlaps(self, probe: SignedSet, candidates: np.ndarray) -> np.ndarray:
        in_probe = np.zeros(len(self._domain) + 1, bool)
        in_probe[find(self._domain, probe.shared)] = True
        lengths = self._lengths[candidates]
        hits = in_probe[
            self._elements[concat_ranges(self._starts[candidates], lengths)]
        ]
        return np.add.reduceat(hits, lengths_to_offsets(lengths)[:-1], dtype=np.int64)
