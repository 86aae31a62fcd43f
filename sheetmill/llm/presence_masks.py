"""Top-k retrieval within a block of documents, pruned with term presence bitmaps.

Each term has a bitmap of the documents that contain it. Intersecting with each query term's bitmap
and its complement partitions the documents into groups, one per mask of matched terms. The sum of
those terms' maximum impacts is an upper bound on any score in the group. Groups are scored in
descending order of that bound, stopping once it falls below the current k-th best score.
"""

from typing import NamedTuple

import numpy as np

from sheetmill.llm.arrays import find, find_run_starts

WORD_BITS = 64
_CELLS_PER_BATCH = 1 << 20


class Query(NamedTuple):
    """Distinct query terms and the weight applied to each term's impact."""

    terms: np.ndarray
    weights: np.ndarray


class TopK:
    """The running top ``k`` ids, by descending score then ascending id, with each id's best score."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.ids = self.scores = np.empty(0, np.int64)

    @property
    def threshold(self) -> int:
        """The minimum score that can still enter the top k. Ties are won by the lower id."""
        return int(self.scores[-1]) if len(self.ids) == self.k else 1

    def admit(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if not (meets_threshold := scores >= self.threshold).any():
            return
        ids = np.append(self.ids, ids[meets_threshold])
        scores = np.append(self.scores, scores[meets_threshold])
        order = np.lexsort((ids, -scores))
        top_indices = order[
            np.sort(np.unique(ids[order], return_index=True)[1])[: self.k]
        ]
        self.ids, self.scores = ids[top_indices], scores[top_indices]


class Groups(NamedTuple):
    """Sparse document bitmaps, stored as their nonzero words along with each word's group."""

    mask_nos: np.ndarray
    bounds: np.ndarray
    word_nos: np.ndarray
    words: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Groups":
        return Groups(*(column[indices] for column in self))

    def places(self) -> np.ndarray:
        set_bits = np.flatnonzero(
            np.unpackbits(self.words.view(np.uint8), bitorder="little")
        )
        return self.word_nos[set_bits // WORD_BITS] * WORD_BITS + set_bits % WORD_BITS


class PostingsBlock:
    """A block of documents, built from postings of a position in ``ids``, a term and its impact."""

    def __init__(
        self,
        ids: np.ndarray,
        places: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        order = np.argsort(terms.astype(np.int64) * len(ids) + places)
        places = places[order]
        terms = terms[order]
        self._impacts = impacts[order]
        term_starts = find_run_starts(terms)
        self._ids, self._terms = ids, terms[term_starts]
        self._peaks = np.maximum.reduceat(self._impacts, term_starts)

        word_indices = places // WORD_BITS
        word_starts = find_run_starts(terms, word_indices)
        cells = (
            np.searchsorted(self._terms, terms[word_starts]),
            word_indices[word_starts],
        )
        self._bitmaps = np.zeros(
            (len(term_starts), -(-len(ids) // WORD_BITS)), np.uint64
        )
        self._bitmaps[cells] = np.bitwise_or.reduceat(_bit_mask(places), word_starts)
        self._first_posting = np.zeros(self._bitmaps.shape, np.int64)
        self._first_posting[cells] = word_starts

    def search(self, query: Query, top_k: TopK) -> int:
        """Update ``top_k`` with every document that may qualify, and return how many were scored."""
        term_rows = find(self._terms, query.terms)
        is_active = (term_rows >= 0) & (query.weights > 0)
        term_rows = term_rows[is_active]
        weights = query.weights[is_active]
        groups = self.group_by_mask(
            term_rows, weights * self._peaks[term_rows], top_k.threshold
        )

        # Score masks in doubling batches, as one call per mask would cost more than pruning saves.
        group_starts = np.append(find_run_starts(groups.mask_nos), len(groups.words))
        n_scored, n_masks = 0, top_k.k
        while n_remaining := np.count_nonzero(
            groups.bounds[group_starts[:-1]] >= top_k.threshold
        ):
            n_masks = min(2 * n_masks, n_remaining)
            doc_positions = groups.take(
                slice(group_starts[0], group_starts[n_masks])
            ).places()
            for chunk in np.array_split(
                doc_positions,
                1 + len(doc_positions) * len(term_rows) // _CELLS_PER_BATCH,
            ):
                top_k.admit(
                    self._ids[chunk], weights @ self._impacts_of(term_rows, chunk)
                )
            group_starts = group_starts[n_masks:]
            n_scored = n_scored + len(doc_positions)
        return n_scored

    def group_by_mask(
        self, term_rows: np.ndarray, max_scores: np.ndarray, threshold: int
    ) -> Groups:
        """Group documents by which of ``term_rows`` they contain, highest upper bound first.

        ``max_scores`` is each term's maximum contribution to a score. A group is pruned once it
        cannot reach the threshold.
        """
        words = np.bitwise_or.reduce(self._bitmaps[term_rows])
        word_indices = np.flatnonzero(words)
        bounds = np.full(len(word_indices), max_scores.sum())
        groups = Groups(
            np.zeros_like(word_indices), bounds, word_indices, words[word_indices]
        )
        for term_idx in np.argsort(-max_scores, kind="stable"):
            mask_ids, bounds, word_indices, words = groups
            if not len(words):
                break
            matched_words = words & self._bitmaps[term_rows[term_idx], word_indices]
            split_groups = Groups(
                np.concatenate([mask_ids, mask_ids + mask_ids[-1] + 1]),
                np.concatenate([bounds, bounds - max_scores[term_idx]]),
                np.concatenate([word_indices, word_indices]),
                np.concatenate([matched_words, words ^ matched_words]),
            )
            groups = split_groups.take(
                np.flatnonzero(
                    (split_groups.words != 0) & (split_groups.bounds >= threshold)
                )
            )
            groups.mask_nos[1:] = np.cumsum(groups.mask_nos[1:] != groups.mask_nos[:-1])
            groups.mask_nos[:1] = 0
        return groups.take(np.argsort(-groups.bounds, kind="stable"))

    def _impacts_of(self, term_rows: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Return a term-by-document impact matrix, locating postings by popcount of lower bits."""
        cells = np.ix_(term_rows, places // WORD_BITS)
        bit_masks = _bit_mask(places)
        words = self._bitmaps[cells]
        posting_indices = self._first_posting[cells] + np.bitwise_count(
            words & (bit_masks - np.uint64(1))
        )
        return np.where(
            words & bit_masks, self._impacts.take(posting_indices, mode="clip"), 0
        )


def _bit_mask(places: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (places % WORD_BITS).astype(np.uint64)
