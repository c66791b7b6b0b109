"""Signatures of multisets whose agreement estimates their weighted Jaccard similarity."""

from __future__ import annotations

import numpy as np

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_POINTS_AT_ONCE = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on all (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def weight_levels(items: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each item's weight range at powers of two: which item, the lower end, and the width of each level."""
    levels = np.where(counts > 1, np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1, 1)
    owner = np.repeat(np.arange(len(items)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    return owner, low, np.maximum(low, 1)


def signatures(bag: np.ndarray, items: np.ndarray, counts: np.ndarray, bags: int, size: int) -> np.ndarray:
    """One row of ``size`` numbers for each bag: ``bag``, ``items`` and ``counts`` list what the bags hold.

    Each item has a Poisson process over time and weight that depends on
    nothing but the item. Its points fall on random places of the signature,
    and each place keeps the earliest point below the item's weight. Two bags
    agree in a place with a probability equal to their weighted Jaccard
    similarity. Weights are split at powers of two, each level with a process
    as dense as the level is wide, so a weight of a thousand costs ten levels
    and not a thousand hashes. Processes run only until no place could improve.
    A bag without items has infinite numbers.
    """
    best = np.full(bags * size, np.inf)
    if not len(items):
        return best.reshape(bags, size)
    owner, low, width = weight_levels(items, counts)
    seed = mix(items[owner] ^ (low.astype(np.uint64) * _GOLDEN))
    top, of_bag, time, step = counts[owner], bag[owner], np.zeros(len(owner)), 0
    while len(seed):
        points = int(np.clip(_POINTS_AT_ONCE // len(seed), 1, 64)) if step else 1
        number = np.arange(step + 1, step + 1 + points, dtype=np.uint64)
        random = mix(seed[:, None] + number * _GOLDEN)
        waits = -np.log(((random >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / width[:, None]
        # Added one after the other, so that an item's times never depend on its company.
        times = np.cumsum(np.concatenate([time[:, None], waits], axis=1), axis=1)[:, 1:]
        other = mix(random ^ _GOLDEN)
        place = of_bag[:, None] * size + ((other >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
        weight = low[:, None] + (other & np.uint64(0xFFFFFFFF)) * 2.0**-32 * width[:, None]
        below = weight < top[:, None]
        np.minimum.at(best, place[below], times[below])
        latest = best.reshape(bags, size).max(axis=1)
        going = times[:, -1] < latest[of_bag]
        seed, low, width, top, of_bag, time = (a[going] for a in (seed, low, width, top, of_bag, times[:, -1]))
        step += points
    return best.reshape(bags, size)
