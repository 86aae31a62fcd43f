"""Approximate multi-pattern string matching, with an edit distance limit per pattern.

A pattern that allows k edits is split into k + 1 pieces, so every match contains one piece exactly.
All pieces are found in one pass, and the surrounding text is verified with the bit-parallel
algorithm of Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching" (1999).

Most hits are false positives, so verification has two stages. By the same pigeonhole argument, some
segment of n adjacent pieces has fewer than n edits. A segment fits in one machine word, so
thousands are checked at once, and the full pattern is verified only where its segment matches.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import ahocorasick
import numpy as np

from sheetmill.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)

WORD_BITS = 64
PIECES_PER_SEGMENT = 4
HITS_PER_STEP = 1 << 13
# Segments are compared by code point modulo this value, which can only underestimate a distance.
_ALPHABET_SIZE = 128


def least_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``."""
    char_masks = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        vp, vn, hp, hn = _myers_step(char_masks.get(char, 0), vp, vn)
        vp, vn = vp & full_mask, vn & full_mask
        distance += (hp >> len(pattern) - 1 & 1) - (hn >> len(pattern) - 1 & 1)
        min_distance = min(min_distance, distance)
    return min_distance


def _myers_step(match_mask, vp, vn):
    """Compute the next column of the distance matrix. Bit vectors may be ints or integer arrays.

    Returns the positive and negative vertical deltas (``vp``, ``vn``), then the positive and
    negative horizontal deltas (``hp``, ``hn``) relative to the previous column.
    """
    diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
    hp = vn | ~(diagonal_zero | vp)
    hn = diagonal_zero & vp
    hp_shifted = hp << 1
    return (hn << 1) | ~(diagonal_zero | hp_shifted), diagonal_zero & hp_shifted, hp, hn


class PatternIndex:
    """An index of non-empty patterns, each allowing ``error_percent`` edits per 100 characters."""

    def __init__(self, patterns: Sequence[str], error_percent: int) -> None:
        self._patterns = patterns
        self._budgets = [len(pattern) * error_percent // 100 for pattern in patterns]
        segments, piece_postings = [], defaultdict(list)
        for idx, (pattern, max_edits) in enumerate(zip(patterns, self._budgets)):
            for bounds in _split_segments(len(pattern), max_edits + 1):
                for start, end in zip(bounds, bounds[1:]):
                    piece_postings[pattern[start:end]].append(
                        (len(segments), end - bounds[0])
                    )
                segments.append(
                    (
                        idx,
                        bounds[0],
                        min(bounds[-1] - bounds[0], WORD_BITS),
                        len(bounds) - 2,
                    )
                )

        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for idx, piece in enumerate(piece_postings):
            self._pieces.add_word(piece, idx)
        self._pieces.make_automaton()
        self._n_uses = np.array([len(postings) for postings in piece_postings.values()])
        self._first_use = lengths_to_offsets(self._n_uses)
        self._uses = np.array(list(chain.from_iterable(piece_postings.values())))

        self._stretches = np.array(segments)
        self._places = np.zeros((len(segments), _ALPHABET_SIZE), np.uint64)
        for char_masks, (idx, start, length, _) in zip(self._places, segments):
            char_codes = (
                to_code_points(patterns[idx][start : start + length]) % _ALPHABET_SIZE
            )
            np.bitwise_or.at(
                char_masks, char_codes, 1 << np.arange(length, dtype=np.uint64)
            )

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, pattern index and minimum edit distance of each match."""
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        candidates = defaultdict(set)
        for hit_ends, pattern_indices, pattern_starts in self._promising_hits(
            "".join(texts)
        ):
            text_indices = np.searchsorted(text_offsets, hit_ends, "right") - 1
            for text_idx, pattern_idx, start in np.c_[
                text_indices,
                pattern_indices,
                pattern_starts - text_offsets[text_indices],
            ].tolist():
                candidates[text_idx, pattern_idx].add(start)
        for (text_idx, pattern_idx), starts in candidates.items():
            distance = self._verify(pattern_idx, texts[text_idx], sorted(starts))
            if distance <= self._budgets[pattern_idx]:
                yield text_idx, pattern_idx, distance

    def _promising_hits(self, text: str) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield end offsets, pattern indices and pattern starts for hits whose segment matches."""
        char_codes = (to_code_points(text) % _ALPHABET_SIZE).astype(np.uint8)
        hits = chain.from_iterable(self._pieces.iter(text))
        while len(hit_batch := np.fromiter(islice(hits, 2 * HITS_PER_STEP), np.int64)):
            all_ends = hit_batch[::2]
            piece_indices = hit_batch[1::2]
            for chunk in slice_by_size(self._n_uses[piece_indices], 2 * HITS_PER_STEP):
                n_postings = self._n_uses[piece_indices[chunk]]
                segment_indices, prefix_lengths = self._uses[
                    concat_ranges(self._first_use[piece_indices[chunk]], n_postings)
                ].T
                ends = np.repeat(all_ends[chunk], n_postings)
                is_match = self._stretch_holds(
                    char_codes, segment_indices, ends + 1 - prefix_lengths
                )
                pattern_indices, offsets, _, _ = self._stretches[
                    segment_indices[is_match]
                ].T
                yield ends[is_match], pattern_indices, (ends + 1 - prefix_lengths)[
                    is_match
                ] - offsets

    def _stretch_holds(
        self, char_codes: np.ndarray, segment_indices: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        _, _, lengths, max_edits = self._stretches[segment_indices].T
        window_starts = starts - max_edits
        row_offsets = segment_indices * _ALPHABET_SIZE
        min_distance = distance = lengths.astype(np.uint64)
        top_bit = distance - 1
        vn = np.zeros_like(distance)
        vp = ~vn
        for step in range((lengths + 2 * max_edits).max()):
            match_mask = self._places.take(
                row_offsets + char_codes.take(window_starts + step, mode="clip")
            )
            vp, vn, hp, hn = _myers_step(match_mask, vp, vn)
            distance = distance + (hp >> top_bit & 1) - (hn >> top_bit & 1)
            min_distance = np.minimum(min_distance, distance)
        return min_distance <= max_edits

    def _verify(self, pattern_idx: int, text: str, starts: list[int]) -> int:
        pattern = self._patterns[pattern_idx]
        max_edits = self._budgets[pattern_idx]
        windows = []
        for start in starts:
            if not windows or start - max_edits > windows[-1][1]:
                windows.append([max(start - max_edits, 0), 0])
            windows[-1][1] = start + len(pattern) + max_edits
        return min(least_distance(pattern, text[start:end]) for start, end in windows)


def _split_segments(length: int, n_pieces: int) -> Iterator[list[int]]:
    """Yield each segment's piece boundaries, sizing pieces and segments as evenly as possible."""
    bounds = [length * idx // n_pieces for idx in range(n_pieces + 1)]
    pieces_per_segment = min(
        max(WORD_BITS // -(-length // n_pieces), 1), PIECES_PER_SEGMENT
    )
    n_segments = -(-n_pieces // pieces_per_segment)
    for idx in range(n_segments):
        yield bounds[
            n_pieces * idx // n_segments : n_pieces * (idx + 1) // n_segments + 1
        ]
