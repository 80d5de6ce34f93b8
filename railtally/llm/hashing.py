"""Vectorised 64-bit hashes of words, shingles and byte strings, for use inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

from railtally.llm.tasks import chunk_by_size

# Chunks of this size keep the working set in the CPU cache.
CHUNK_BYTES = 1 << 18

# 2^64 divided by the golden ratio, and a multiplier of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def word_hashes(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Yield the word hashes of each text, splitting on ASCII whitespace and ignoring ASCII case."""
    for chunk in chunk_by_size(texts, CHUNK_BYTES):
        buffer = b" ".join([b"", *chunk, b" " * 8]).lower()
        codes = np.frombuffer(buffer, np.uint8)
        in_word = (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]

        uint64_view = sliding_8byte_view(buffer, "<u8")
        hashes = lengths.astype(np.uint64) * _GOLDEN_RATIO_64
        pending = np.arange(len(starts))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = _mix_bits(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxh3_64_intdigest(buffer[starts[i] : starts[i] + lengths[i]])

        text_ends = np.cumsum([len(text) + 1 for text in chunk])
        yield from np.split(hashes, np.searchsorted(starts, text_ends[:-1]))


def shingle_sets(texts: Iterable[bytes], width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """
    for words in word_hashes(texts):
        n_shingles = max(len(words) - width + 1, 1)
        shingles = words[:n_shingles].copy()
        for offset in range(1, min(width, len(words))):
            shingles *= _GOLDEN_RATIO_64
            shingles += words[offset : offset + n_shingles]
        shingles.sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        yield shingles[is_first]


def window_minimizers(
    data: bytes, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum hash of the ``gram``-byte substrings in each ``window``-byte sliding window.

    The second array flags windows whose leftmost minimizer position differs from the previous one's.
    """
    if gram >= 8:
        hashes = sliding_8byte_view(data, "<u8").copy()
        width = 8
    else:
        hashes = np.frombuffer(data, np.uint8).astype(np.uint64)
        width = 1
    while width < gram:
        step = min(width, gram - width)
        combined = hashes[:-step] * _SPLITMIX_MULTIPLIER
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes, width = combined, width + step
    hashes *= _GOLDEN_RATIO_64

    minima = hashes
    while width < window:
        step = min(width - gram + 1, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    has_moved = np.ones(len(minima), bool)
    has_moved[1:] = (minima[1:] != minima[:-1]) | (
        hashes[: len(minima) - 1] == minima[:-1]
    )
    return minima, has_moved


def sliding_8byte_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a zero-copy view that reads the eight bytes at each offset as one ``dtype`` value."""
    return np.ndarray(len(data) - 7, dtype, data, strides=(1,))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 32)) * _SPLITMIX_MULTIPLIER
    values = (values ^ (values >> 29)) * _GOLDEN_RATIO_64
    return values ^ (values >> 32)
