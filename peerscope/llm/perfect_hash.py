"""A minimal perfect hash: n keys take the numbers 0 to n - 1, in about three bits each.

Keys are dropped into a bit array twice their number. Those that land alone set their bit; the
rest try again in a smaller array behind it, until none is left. A key's number is the count of
bits set before its own. Keys are pairs of 64-bit hashes, given as two arrays.
"""

from __future__ import annotations

import numpy as np

#: Places in a bit array for each key that is still to be placed.
ROOM = 2


def _places(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each key in the array of a level; two different pairs part on some level."""
    x = first + second * np.uint64(level + 1)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (29, 0xC4CEB9FE1A85EC53)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return ((x ^ x >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def build_hash(first: np.ndarray, second: np.ndarray) -> dict[str, np.ndarray]:
    """Bit arrays of the distinct keys, one behind another, and what finding a number takes."""
    taken, sizes = [], []
    while len(first):
        size = ROOM * len(first) + 1
        place = _places(first, second, len(sizes), size)
        alone = np.bincount(place, minlength=size) == 1
        taken.append(alone)
        sizes.append(size)
        left = ~alone[place]
        first, second = first[left], second[left]
    flags = np.concatenate([*taken, np.zeros(64, dtype=bool)])
    bits = np.packbits(flags[:len(flags) // 64 * 64], bitorder="little").view(np.uint64)
    return {"sizes": np.array(sizes, dtype=np.int64), "bits": bits,
            "before": (np.cumsum(np.bitwise_count(bits), dtype=np.int64)
                       - np.bitwise_count(bits)).astype(np.uint32)}


def find_numbers(table: dict[str, np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Number of each key. A key that isn't in the table gets -1 or the number of another one,
    so compare what is stored under the number."""
    out = np.full(len(first), -1, dtype=np.int64)
    rows = np.arange(len(first))
    start = 0
    for level, size in enumerate(table["sizes"].tolist()):
        place = start + _places(first[rows], second[rows], level, size)
        word, bit = table["bits"][place >> 6], (place & 63).astype(np.uint64)
        here = (word >> bit & np.uint64(1)).astype(bool)
        below = np.bitwise_count(word & (np.uint64(1) << bit) - np.uint64(1))
        out[rows[here]] = (table["before"][place >> 6] + below)[here]
        rows = rows[~here]
        start += size
    return out
