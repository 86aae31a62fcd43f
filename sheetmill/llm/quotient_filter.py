"""A counting quotient filter, based on Pandey et al., "A General-Purpose Counting Filter" (2017).

A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored.
Remainders with the same quotient form a sorted run that starts at the home slot, or at the first
free slot after earlier runs. A count above one is encoded after its remainder, in slots flagged as
digits. Fingerprints are therefore stored in sorted order, and filters of any size merge losslessly.
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from sheetmill.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts

MAX_LOAD_FACTOR = 0.95
_FLAG_BITS = 3


class CountingQuotientFilter(NamedTuple):
    """``occupied`` flags home slots that have a run, and ``run_end`` flags each run's last slot."""

    fingerprint_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_end: np.ndarray
    is_digit: np.ndarray
    slots: np.ndarray

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> Self:
        """Build the smallest filter that fits the given ascending, distinct fingerprints."""
        quotient_bits = int(len(fingerprints) / MAX_LOAD_FACTOR).bit_length()
        remainder_bits = max(fingerprint_bits - quotient_bits, 1)
        remainder_mask = (1 << remainder_bits) - 1
        quotients = fingerprints >> remainder_bits
        extra_counts = counts - 1

        n_digits = -(-np.frexp(extra_counts)[1] // remainder_bits)
        offsets = lengths_to_offsets(1 + n_digits)[:-1]
        starts = offsets + np.maximum.accumulate(quotients - offsets)
        ends = starts + n_digits

        n_slots = max(1 << (fingerprint_bits - remainder_bits), ends.max(initial=0) + 1)
        occupied, run_end, is_digit = np.zeros((_FLAG_BITS, n_slots), bool)
        slots = np.zeros(n_slots, np.int64)
        occupied[quotients] = True
        run_end[ends[find_run_starts(quotients) - 1]] = True
        slots[starts] = fingerprints & remainder_mask
        digit_slots = concat_ranges(starts + 1, n_digits)
        is_digit[digit_slots] = True
        shifts = remainder_bits * (digit_slots - np.repeat(starts + 1, n_digits))
        slots[digit_slots] = (
            np.repeat(extra_counts, n_digits) >> shifts
        ) & remainder_mask
        return cls(fingerprint_bits, remainder_bits, occupied, run_end, is_digit, slots)

    @classmethod
    def merge(cls, filters: Iterable[Self], fingerprint_bits: int) -> Self:
        """Merge several filters into one, summing the counts of each fingerprint."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        # A stable sort detects each filter's presorted run and only has to merge them.
        order = np.argsort(fingerprints, kind="stable")
        run_starts = find_run_starts(fingerprints[order])
        totals = np.add.reduceat(counts[order], run_starts)
        return cls.build(fingerprints[order[run_starts]], totals, fingerprint_bits)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, along with their counts."""
        # The n-th occupied home slot corresponds to the n-th run end.
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_end) + 1
        starts = np.maximum(quotients, np.concatenate([[0], ends])[:-1])
        used_slots = concat_ranges(starts, ends - starts)
        values = self.slots[used_slots]
        is_digit = self.is_digit[used_slots]

        entry_starts = np.flatnonzero(~is_digit)
        digit_positions = (
            np.arange(len(used_slots)) - entry_starts[np.cumsum(~is_digit) - 1] - 1
        )
        extra_counts = np.where(
            is_digit, values << (self.remainder_bits * digit_positions.clip(0)), 0
        )
        home_slots = np.repeat(quotients, ends - starts)[entry_starts]
        return home_slots << self.remainder_bits | values[
            entry_starts
        ], 1 + np.add.reduceat(extra_counts, entry_starts)

    def to_bytes(self) -> bytes:
        """Serialize the filter, bit-packing each slot's remainder and three flag bits."""
        bit_planes = [
            (self.slots >> bit & 1).astype(bool) for bit in range(self.remainder_bits)
        ]
        packed = np.packbits(
            [self.occupied, self.run_end, self.is_digit, *bit_planes], axis=1
        )
        return bytes([self.fingerprint_bits, self.remainder_bits]) + packed.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        fingerprint_bits, remainder_bits = data[:2]
        packed = np.frombuffer(data, np.uint8, offset=2).reshape(
            _FLAG_BITS + remainder_bits, -1
        )
        bit_planes = np.unpackbits(packed, axis=1)
        slots = sum(
            plane.astype(np.int64) << bit
            for bit, plane in enumerate(bit_planes[_FLAG_BITS:])
        )
        return cls(
            fingerprint_bits,
            remainder_bits,
            *bit_planes[:_FLAG_BITS].astype(bool),
            slots
        )
