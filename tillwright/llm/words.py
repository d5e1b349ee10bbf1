"""Word n-gram hashing. Words are split on ASCII whitespace and are not normalised."""

import numpy as np
import xxhash

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    byte_values = np.frombuffer(b" " + text + b" ", np.uint8)
    is_space = (byte_values == 32) | (byte_values >= 9) & (byte_values <= 13)
    bounds = np.flatnonzero(is_space[:-1] != is_space[1:])
    return bounds[::2], bounds[1::2]


def word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each word in a long text, avoiding a Python object per word.

    A word of up to 16 bytes is uniquely identified by its length and its first and last eight
    bytes. Longer words fall back to xxHash.
    """
    lengths = (ends - starts).view(np.uint64)
    byte_windows = np.ndarray(len(text), "<u8", text + bytes(8), strides=1)
    unused_bits = 64 - 8 * np.minimum(lengths, 8)
    head, tail = (
        byte_windows[offsets] << unused_bits
        for offsets in (starts, np.maximum(ends - 8, starts))
    )
    hashes = mix_hashes(mix_hashes(mix_hashes(head) + lengths) + tail)
    long_indices = np.flatnonzero(lengths > 16)
    long_words = map(
        text.__getitem__,
        map(slice, starts[long_indices].tolist(), ends[long_indices].tolist()),
    )
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_words), np.uint64, len(long_indices)
    )
    return hashes


def ngram_hashes(words: list[bytes], n: int) -> np.ndarray:
    """Return a 64-bit hash per word n-gram, in order; empty if there are fewer than ``n`` words."""
    return rolling_hashes(
        np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), n
    )


def rolling_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each sliding window of ``n`` hashes into one hash, in order."""
    window_size = 1
    while window_size < n:
        step = min(window_size, n - window_size)
        hashes = mix_hashes(hashes[:-step]) + hashes[step:]
        window_size += step
    return hashes


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix, used to make summed hashes order-sensitive."""
    multiplied = hashes * _MULTIPLIER
    return (multiplied ^ (multiplied >> np.uint64(29))) * _MULTIPLIER
