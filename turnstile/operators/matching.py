"""Pairing two sorted lists of times."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def closest_pairs(old: Sequence[tuple[int, str]], new: Sequence[tuple[int, str]]) -> list[tuple]:
    """Pairs of ``old`` and ``new`` entries (second, text) with the least sum of differences in seconds.

    Both lists are ascending. Every entry of the shorter one is paired. Of equally good
    pairings it is the one whose ascending list of pairs comes first.

    Pairs that cross can be uncrossed without loss, and the list then comes earlier.
    So entries are paired in order, and only which of the longer list stay alone is open:
    ``take`` says whether the best pairing of the entries from (i, j) on pairs these two.
    It holds one bit for each entry of the shorter list and each one to spare.
    """
    if len(old) > len(new):
        return [(a, b) for b, a in closest_pairs(new, old)]
    few, many = (np.array([second for second, _ in side], np.int64) for side in (old, new))
    spare = len(many) - len(few) + 1
    cost, take = np.zeros(spare, np.int64), []
    for i in range(len(few) - 1, -1, -1):
        paired = np.abs(few[i] - many[i:i + spare]) + cost
        cost = np.minimum.accumulate(paired[::-1])[::-1]
        take.append(np.packbits(paired == cost))
    pairs, skipped = [], 0
    for i, bits in enumerate(reversed(take)):
        skipped += int(np.unpackbits(bits, count=spare)[skipped:].argmax())
        pairs.append((old[i], new[i + skipped]))
    return pairs
