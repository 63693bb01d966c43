"""A minimal perfect hash over 64-bit key hashes: n keys get the slots 0 to n-1, one each.

Keys that fall alone into a cell of the first bit field are settled there; the rest
try the next field, and so on (Limasset, Rizk, Chikhi and Peterlongo, "Fast and
Scalable Minimal Perfect Hashing for Massive Key Sets", SEA 2017). A key's slot is
the number of settled cells before its own. About three bits are stored a key, and
a lookup reads a few cells however many keys there are.
"""

from __future__ import annotations

import numpy as np

#: Cells of a field for each key that is not settled yet.
CELLS_PER_KEY = 2


def mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """Uniform 64-bit values from unsigned 64-bit ``keys``, another set for each salt."""
    x = keys + np.uint64((salt * 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build(keys: np.ndarray) -> list[bytes]:
    """The bit fields for distinct ``keys``."""
    fields, left = [], keys
    while len(left):
        cells = 8 * (-(-CELLS_PER_KEY * len(left) // 8))
        at = mixed(left, len(fields) + 1) % np.uint64(cells)
        alone = np.bincount(at.astype(np.int64), minlength=cells) == 1
        fields.append(np.packbits(alone).tobytes())
        left = left[~alone[at]]
    return fields


def slots(fields: list[bytes], keys: np.ndarray) -> np.ndarray:
    """Each key's slot; -1 for a key that no field settles, which was surely not among those built from."""
    out = np.full(len(keys), -1, np.int64)
    open_, before = np.arange(len(keys)), 0
    for k, field in enumerate(fields, 1):
        bits = np.unpackbits(np.frombuffer(field, np.uint8))
        at = mixed(keys[open_], k) % np.uint64(len(bits))
        here = bits[at] == 1
        out[open_[here]] = before + np.cumsum(bits, dtype=np.int64)[at[here]] - 1
        open_, before = open_[~here], before + int(bits.sum())
    return out
