"""A Bloom filter (Bloom, 1970) over a benchmark's word n-grams (windows), to prefilter texts that may contain one.

There are no false negatives. A filter that is too small for its benchmark only produces more false positives.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import xxhash

BITS_PER_WINDOW = 8
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class BloomFilter(NamedTuple):
    """A bit array packed into bytes, and the sizes in words of the windows it contains."""

    bits: np.ndarray
    sizes: set[int]


def build_bloom_filter(
    items: Iterable[Sequence[bytes]], window_size: int, n_bytes: int
) -> BloomFilter:
    """Build a filter of `n_bytes` from each item's windows of `window_size` words. Shorter items are added whole."""
    bloom_filter = BloomFilter(np.zeros(n_bytes, np.uint8), set())
    for words in filter(None, items):
        size = min(window_size, len(words))
        bloom_filter.sizes.add(size)
        (hashes,) = _hash_windows(words, [size])
        for _ in range(BITS_PER_WINDOW):
            hashes, byte_indices, masks = _rehash_to_bit_positions(hashes, n_bytes)
            np.bitwise_or.at(bloom_filter.bits, byte_indices, masks)
    return bloom_filter


def might_contain_window(bloom_filter: BloomFilter, words: Iterable[bytes]) -> bool:
    """Return whether any window of `words` has all of its bits set in the filter."""
    for hashes in _hash_windows(words, bloom_filter.sizes):
        for _ in range(BITS_PER_WINDOW):
            hashes, byte_indices, masks = _rehash_to_bit_positions(
                hashes, len(bloom_filter.bits)
            )
            hashes = hashes[bloom_filter.bits[byte_indices] & masks > 0]
            if not len(hashes):
                break
        else:
            return True
    return False


def _hash_windows(words: Iterable[bytes], sizes: Iterable[int]) -> Iterator[np.ndarray]:
    """Yield the hashes of all sliding windows for each size. A window's hash is the sum of its word hashes."""
    prefix_sums = np.fromiter(
        chain([0], map(xxhash.xxh64_intdigest, words)), np.uint64
    ).cumsum()
    return (prefix_sums[size:] - prefix_sums[:-size] for size in sizes)


def _rehash_to_bit_positions(
    hashes: np.ndarray, n_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rehash the values and return the new hashes with their byte indices and bit masks."""
    hashes = (hashes ^ hashes >> 31) * HASH_MULTIPLIER
    return hashes, (hashes >> 16) % n_bytes, (1 << (hashes >> 61)).astype(np.uint8)
