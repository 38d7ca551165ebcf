"""XXH64 hashes of many short byte strings at once."""

from __future__ import annotations

import numpy as np
import xxhash

# The five primes of XXH64.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64_spans(text: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """The hash of ``text[start:end]`` for each span, as unsigned longs.

    Spans under 32 bytes are hashed column-wise: eight bytes at a time, then
    four, then single ones. Longer spans go to the hash library.
    """
    padded = np.frombuffer(text + bytes(8), np.uint8)
    eights = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))
    fours = np.ndarray(len(text) + 1, "<u4", padded, strides=(1,))
    at, left = starts.copy(), ends - starts
    h = left.astype(np.uint64) + np.uint64(seed) + P5
    for _ in range(3):
        on = np.flatnonzero(left >= 8)
        h[on] = _turn(h[on] ^ _turn(eights[at[on]] * P2, 31) * P1, 27) * P1 + P4
        at[on] += 8
        left[on] -= 8
    on = np.flatnonzero(left >= 4)
    h[on] = _turn(h[on] ^ fours[at[on]].astype(np.uint64) * P1, 23) * P2 + P3
    at[on] += 4
    left[on] -= 4
    for _ in range(3):
        on = np.flatnonzero(left > 0)
        h[on] = _turn(h[on] ^ padded[at[on]].astype(np.uint64) * P5, 11) * P1
        at[on] += 1
        left[on] -= 1
    h = (h ^ h >> np.uint64(33)) * P2
    h = (h ^ h >> np.uint64(29)) * P3
    h ^= h >> np.uint64(32)
    long = np.flatnonzero(ends - starts >= 32)
    h[long] = [xxhash.xxh64_intdigest(text[a:b], seed)
               for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True)]
    return h
