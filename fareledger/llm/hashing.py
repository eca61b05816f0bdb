"""Hashing of words inside tasks, with no Python object per word."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITESPACE_BYTES = list(b" \t\n\v\f\r")

# A long text is hashed in stretches that end at white space, which bounds the working arrays.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The bytes of each text, one at a time."""
    return (text.as_buffer().to_pybytes() for text in texts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one; the constants are those of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it, and the first."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def hash_tokens(text: bytes, byte_classes: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each run of bytes of one class, in order. Class 0 only separates."""
    hashes = [np.empty(0, np.uint64)]
    for stretch in _CHUNK_PATTERN.finditer(text):
        data = np.frombuffer(stretch[0], np.uint8)
        classes = byte_classes.take(data)
        starts = np.flatnonzero(mark_run_starts(classes))
        places = np.arange(len(data)) - np.repeat(
            starts, np.diff(starts, append=len(data))
        )
        sums = np.add.reduceat(mix64((places << 8 | data).view(np.uint64)), starts)
        hashes.append(sums[classes[starts] > 0])
    return np.concatenate(hashes)
