"""Word-shingle sets of texts, and signatures that similar sets share.

The signatures follow PartEnum: the domain of shingles is dealt into partitions, few enough errors
hit each, and every choice of cells that leaves the errors out gives one signature.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash

SHINGLE_WORDS = 5
# Sets are linked from this Jaccard similarity on, as a fraction of whole numbers.
SIMILAR = (75, 100)
# Partitions that give signatures.  Two sets at the limit of similarity miss each other in one with
# a chance of under 2/3, so that 40 leave a chance of 1 in 10 million, and far less above the limit.
PARTITIONS = 40
# Each partition has three cells; a signature covers two of them, so one error does no harm.
CELLS = 3

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MORE = np.uint64(0xBF58476D1CE4E5B9)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit numbers evenly, differently for each seed."""
    x = x + np.uint64((seed * 0x632BE59BD9B4E019 + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * _MORE
    x = (x ^ (x >> np.uint64(27))) * _MIX
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered; emptied when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(words: list[bytes], hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words; of all words if there are fewer."""
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(len(ids) - width + 1, width, np.uint64)
    for k in range(width):
        total = mixed(total * _MIX + ids[k:len(ids) - width + 1 + k])
    return np.unique(total)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets without repeats reach the similarity; empty sets never do."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both > 0 and SIMILAR[1] * both >= SIMILAR[0] * (len(a) + len(b) - both)


def _bands(size: int) -> tuple[int, int]:
    """The size bands of a set: its own, and the next, where its larger partners are.

    Band b holds sizes up to (4/3) ** b; a partner is at most 4/3 times as large.
    """
    own = max(0, math.ceil(math.log(size) / math.log(4 / 3) - 1e-9))
    return own, own + 1


def signatures(shingles: np.ndarray) -> np.ndarray:
    """The set's signatures.  Sets of one to three shingles are similar to equal ones only, and
    have none.

    In a band of sizes up to u, similar sets differ in at most 2u/7 elements.  With one partition
    more than half of that, some have one error or none.  Of a large set, the first PARTITIONS
    count; a small set is dealt out again with other hashes until there are as many.
    """
    found = []
    for band in _bands(len(shingles)) if len(shingles) > 2 else ():
        errors = int(2 * (4 / 3) ** band / 7)
        if not errors:
            continue
        parts = errors // 2 + 1
        least = 2 if parts > 3 else 1
        for turn in range(-(-PARTITIONS // parts)):
            spread = mixed(shingles, turn + 1)
            part = (spread % np.uint64(parts)).astype(np.int64)
            used = part < PARTITIONS - turn * parts
            spread, part = spread[used], part[used]
            cell = part * CELLS + ((spread >> np.uint64(40)) % np.uint64(CELLS)).astype(np.int64)
            n = min(parts, PARTITIONS) * CELLS
            sums, counts = np.zeros(n, np.uint64), np.bincount(cell, minlength=n)
            np.add.at(sums, cell, mixed(spread))
            sums, counts = sums.reshape(-1, CELLS), counts.reshape(-1, CELLS)
            # All cells of the partition but one.
            rest = sums.sum(axis=1, dtype=np.uint64)[:, None] - sums
            left = counts.sum(axis=1)[:, None] - counts
            place = np.arange(n, dtype=np.uint64).reshape(-1, CELLS) + np.uint64(
                (band * 64 + turn) << 20)
            found.append(mixed(rest + mixed(place))[left >= least])
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)
