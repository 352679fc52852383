"""Word and shingle hashes of whole batches of texts, computed with array operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
# Texts are hashed in slices of about this many bytes, which bounds the memory of the arrays.
SLICE_BYTES = 1 << 21
# Shingles need several arrays of eight times that, so they take smaller slices.
SHINGLE_SLICE_BYTES = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A number for each byte. White space counts nothing, capitals count as small letters.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_BYTE_VALUES[list(SPACES)] = 0
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True


def utf8_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each value's first byte, with the end last; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), starts


def slices(starts: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of values of about ``size`` bytes together; a longer value is a range of its own."""
    first = 0
    while first < len(starts) - 1:
        end = int(np.searchsorted(starts, starts[first] + size, side="right")) - 1
        end = max(first + 1, end)
        yield first, end
        first = end


def text_slices(batches: Iterator[pa.RecordBatch], size: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose texts take about ``size`` bytes together.

    However many rows a batch has, what is computed from a slice then fits in bounded memory. A
    longer text is a slice of its own.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        for first, end in slices(np.append(0, np.cumsum(lengths, dtype=np.int64)), size):
            yield batch.slice(first, end - first)


def word_starts(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word in ``data``, and how many words precede each value and the end.

    ``starts`` are the values' first bytes, relative to ``data``, with the end last.
    """
    space = _IS_SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    own = starts[:-1][starts[:-1] < starts[1:]]
    begins[own] = ~space[own]
    at = np.flatnonzero(begins)
    return at, np.searchsorted(at, starts)


def word_hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash of each word of ``data``, given the words' first bytes; equal words hash alike anywhere."""
    if not len(at):
        return np.zeros(0, dtype=np.uint64)
    lengths = np.diff(np.append(at, len(data)))
    place = np.arange(len(data), dtype=np.int64)
    place[:at[0]] = 0
    place[at[0]:] -= np.repeat(at, lengths)
    # A byte's weight depends on its place in the word; words beyond the table reuse it shifted.
    if lengths.max() <= len(_PLACE_WEIGHTS):
        weights = _PLACE_WEIGHTS.take(place)
    else:
        weights = _PLACE_WEIGHTS[place & 1023] + (place >> 10).astype(np.uint64)
    weights *= _BYTE_VALUES.take(data)
    return mix(np.add.reduceat(weights, at))


_PLACE_WEIGHTS = mix(np.arange(1024, dtype=np.uint64) + np.uint64(77)) | np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``words`` words.

    A shorter text is one run; one without words has none. Letters A to Z count as small.
    """
    data, starts = utf8_parts(column)
    for first, end in slices(starts, SHINGLE_SLICE_BYTES):
        base = starts[first]
        own = data[base:starts[end]]
        at, before = word_starts(own, starts[first:end + 1] - base)
        hashes = word_hashes(own, at)
        runs = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for k in range(words):
            runs += hashes[k:k + len(runs)] * _PLACE_WEIGHTS[k]
        runs = mix(runs)
        spans = list(zip(before[:-1].tolist(), before[1:].tolist()))
        for lo, hi in spans:
            if hi - lo >= words:
                runs[lo:hi - words + 1].sort()
        again = np.append(False, runs[1:] == runs[:-1])
        for lo, hi in spans:
            if hi - lo >= words:
                repeats = again[lo:hi - words + 1]
                repeats[0] = False
                yield runs[lo:hi - words + 1][~repeats]
            elif hi > lo:
                yield mix(np.sum(hashes[lo:hi] * _PLACE_WEIGHTS[:hi - lo], keepdims=True) + np.uint64(hi - lo))
            else:
                yield np.zeros(0, dtype=np.uint64)
