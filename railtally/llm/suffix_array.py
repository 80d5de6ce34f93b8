"""Suffix arrays by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003), in NumPy.

Suffixes are compared on their first ``depth`` bytes only, with the data zero-padded at the end.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from railtally.llm.hashing import sliding_8byte_view
from railtally.llm.tasks import find_run_starts

# Suffixes are copied for comparison in chunks of about this many bytes.
_COMPARED_BYTES = 1 << 21


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return suffix offsets in lexicographic order, breaking ties on ``depth`` bytes arbitrarily.

    The first stage sorts only the S-type suffixes, which are smaller than their successors. Within
    each first-byte bucket they follow the L-type suffixes, which the second stage orders by induced
    sorting: it scans the buckets in order and inserts each suffix's L-type predecessor into the
    next free slot of the predecessor's bucket.
    """
    codes = np.frombuffer(data, np.uint8)
    s_type_mask = _is_s_type(codes)
    s_suffixes = _sort_by_prefix(data, np.flatnonzero(s_type_mask), depth)

    bucket_sizes = np.bincount(codes, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    bucket_starts = bucket_ends - bucket_sizes
    l_counts = bucket_sizes - np.bincount(codes[s_suffixes], minlength=256)
    suffix_array = np.empty(len(codes), np.int64)
    suffix_array[
        np.arange(len(s_suffixes)) + np.cumsum(l_counts)[codes[s_suffixes]]
    ] = s_suffixes
    next_free = bucket_starts.copy()

    def insert_into_buckets(suffixes: np.ndarray) -> None:
        buckets = codes[suffixes]
        by_bucket = np.argsort(buckets, kind="stable")
        counts = np.bincount(buckets, minlength=256)
        shifts = next_free - (np.cumsum(counts) - counts)
        suffix_array[np.arange(len(suffixes)) + shifts[buckets[by_bucket]]] = suffixes[
            by_bucket
        ]
        next_free[:] += counts

    def induce(suffixes: np.ndarray) -> None:
        predecessors = suffixes[suffixes > 0] - 1
        insert_into_buckets(predecessors[~s_type_mask[predecessors]])

    # The empty suffix sorts before all others.
    induce(np.array([len(codes)]))
    for bucket in np.flatnonzero(bucket_sizes):
        position = bucket_starts[bucket]
        while position < next_free[bucket]:
            filled_end = next_free[bucket]
            induce(suffix_array[position:filled_end])
            position = filled_end
        induce(suffix_array[position : bucket_ends[bucket]])
    return suffix_array


def compute_lcp_array(data: bytes, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous entry, capped at ``depth``."""
    prefixes = _prefixes(data, depth)
    lcp = np.zeros(len(suffix_array), np.int64)
    pending = np.arange(1, len(suffix_array))
    # Most adjacent suffixes differ early, so checking a short prefix avoids most full comparisons.
    for width in sorted({min(16, depth), depth}):
        for ranks in np.array_split(
            pending, len(pending) * width // _COMPARED_BYTES + 1
        ):
            mismatches = (
                prefixes[suffix_array[ranks], :width]
                != prefixes[suffix_array[ranks - 1], :width]
            )
            first_mismatch = mismatches.argmax(axis=1)
            lcp[ranks] = np.where(
                (first_mismatch > 0) | mismatches[:, 0], first_mismatch, width
            )
        pending = pending[lcp[pending] == width]
    return lcp


def _is_s_type(codes: np.ndarray) -> np.ndarray:
    """Flag suffixes smaller than their successor. A run's type depends on the byte after it."""
    run_starts = find_run_starts(codes)
    is_s_run = np.zeros(len(run_starts), bool)
    is_s_run[:-1] = codes[run_starts[:-1]] < codes[run_starts[1:]]
    return np.repeat(is_s_run, np.diff(run_starts, append=len(codes)))


def _sort_by_prefix(data: bytes, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes as an integer, breaking ties on ``depth`` bytes."""
    sort_keys = sliding_8byte_view(data + bytes(8), ">u8")[suffixes].astype(np.uint64)
    order = np.argsort(sort_keys)
    suffixes = suffixes[order]
    run_lengths = np.diff(find_run_starts(sort_keys[order]), append=len(suffixes))
    tied = np.flatnonzero(np.repeat(run_lengths > 1, run_lengths))

    tie_ends = np.cumsum(run_lengths[run_lengths > 1])
    prefixes = _prefixes(data, depth)
    for indices in np.split(
        tied, tie_ends[find_run_starts(tie_ends * depth // _COMPARED_BYTES)]
    ):
        strings = prefixes[suffixes[indices]].view(f"V{depth}").ravel()
        suffixes[indices] = suffixes[indices][np.argsort(strings, kind="stable")]
    return suffixes


def _prefixes(data: bytes, depth: int) -> np.ndarray:
    return sliding_window_view(np.frombuffer(data + bytes(depth), np.uint8), depth)
