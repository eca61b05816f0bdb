"""Per-task suffix sort routines: anchor-based string splitting and bucket refinement."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fareledger.llm.hashing import mix64, mark_run_starts

# Suffixes are initially bucketed by the longest prefix that fits in a 64-bit integer.
GRAM_BYTES = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class StringBuffer(NamedTuple):
    """Concatenated byte strings. ``grams[i]`` is the eight bytes at position i as an integer."""

    data: np.ndarray
    grams: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def rooms(self) -> np.ndarray:
        """Return the number of bytes from each position to the end of its string."""
        ends = np.repeat((self.starts + self.sizes).astype(np.int32), self.sizes)
        return ends - np.arange(len(ends), dtype=np.int32)

    def hashes(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Hash the ``length`` bytes starting at each position."""
        hashes = np.zeros(len(positions), np.uint64)
        for offset in _gram_offsets(length):
            hashes = mix64(hashes + self.grams[positions + offset])
        return hashes

    def cut(self, positions: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Extract the given byte ranges as an Arrow binary array."""
        offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
        source_shifts = np.repeat((positions - offsets[:-1]).astype(np.int32), sizes)
        data = self.data.take(
            source_shifts + np.arange(len(source_shifts), dtype=np.int32)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def to_string_buffer(strings: pa.BinaryArray) -> StringBuffer:
    """Copy an Arrow array into a single padded buffer."""
    _, offsets, values = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[strings.offset :][
        : len(strings) + 1
    ].astype(np.intp)
    data = np.pad(
        np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]], (0, GRAM_BYTES)
    )
    grams = np.ndarray(len(data) - GRAM_BYTES, "<u8", data, strides=(1,))
    return StringBuffer(data, grams, offsets[:-1] - offsets[0], np.diff(offsets))


def find_anchored_runs(
    strings: StringBuffer, length: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Group the sliding windows of ``length`` bytes into runs that share an anchor.

    A window's anchor is its minimizer: the q-gram with the lowest hash, leftmost on ties. It
    depends only on the window's bytes, so identical windows have identical anchors. Returns the
    start position, window count and anchor position of each run.
    """
    num_grams = len(strings.grams) - anchor_bytes + 1
    min_hashes = np.zeros(num_grams, np.uint64)
    for offset in _gram_offsets(anchor_bytes):
        min_hashes += strings.grams[offset : offset + num_grams]
        min_hashes ^= min_hashes >> 29
        min_hashes *= _HASH_MULTIPLIER
    min_hashes = min_hashes >> 32 << 32 | np.arange(num_grams, dtype=np.uint64)
    span = 1
    grams_per_window = length - anchor_bytes + 1
    while span < grams_per_window:
        step = min(span, grams_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step

    windows = np.flatnonzero(strings.rooms() >= length)
    anchors = min_hashes.astype(np.uint32)[windows]
    run_starts = np.flatnonzero(mark_run_starts(anchors))
    return (
        windows[run_starts],
        np.diff(run_starts, append=len(windows)),
        anchors[run_starts].astype(np.intp),
    )


def find_duplicate_windows(
    strings: StringBuffer, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and bucket of each ``length``-byte window that has a duplicate.

    Uses bucket-pointer refinement (Schuermann and Stoye, "An Incomplex Algorithm for Fast Suffix
    Array Construction", 2007), stopped at depth ``length``. A suffix's pointer is the start of its
    bucket in the suffix array. Suffixes are first bucketed by q-gram, then each bucket is split by
    sorting on the pointer of the suffix at a later offset. The new pointers are written back, so
    each pass reads refined buckets and can double the depth. Singleton buckets are dropped.
    """
    remaining_bytes = strings.rooms()
    suffixes = np.flatnonzero(remaining_bytes >= GRAM_BYTES)
    pointers = np.zeros(len(remaining_bytes), np.int64)
    keys, depth = strings.grams[suffixes], GRAM_BYTES
    while True:
        order = keys.argsort()
        suffixes = suffixes[order]
        is_bucket_start = mark_run_starts(keys[order])
        parents = pointers[suffixes]
        pointers[suffixes] = (
            parents
            + _run_start_indices(is_bucket_start)
            - _run_start_indices(mark_run_starts(parents))
        )
        suffixes = suffixes[~(is_bucket_start & np.roll(is_bucket_start, -1))]
        if depth == length:
            return suffixes, pointers[suffixes]
        offset = min(depth, length - depth)
        depth += offset
        suffixes = suffixes[remaining_bytes[suffixes] >= depth]
        keys = pointers[suffixes] << 32 | pointers[suffixes + offset]


def _gram_offsets(length: int) -> list[int]:
    """Return the gram offsets needed to cover ``length`` bytes."""
    return [*range(0, length - GRAM_BYTES, GRAM_BYTES), length - GRAM_BYTES]


def _run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run that contains each element."""
    return np.maximum.accumulate(is_run_start * np.arange(len(is_run_start)))
