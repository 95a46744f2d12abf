"""Words of whole text columns, found and hashed in numpy.

The jobs that run in Arrow batches all need the words of many texts.  Here a
batch is one array of UTF-8 bytes: a word is a run of bytes that an
``Alphabet`` counts as word bytes, and its 64-bit hash is a polynomial over
them.  No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes worked on at a time; a longer text is a piece of its own.
PIECE_BYTES = 2 << 20
# Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """``hash`` and ``start`` (a byte position) of each word, and ``bound``:
    text i holds the words ``bound[i]`` to ``bound[i + 1]``."""

    hash: np.ndarray
    start: np.ndarray
    bound: np.ndarray

    def owner(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.bound) - 1), np.diff(self.bound))


def alphabet(separators: Iterable[int]) -> np.ndarray:
    """A random odd number for every byte, equal for both cases of A-Z, and
    0 for the separators."""
    value = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    value[ord("A") : ord("Z") + 1] = value[ord("a") : ord("z") + 1]
    value[list(separators)] = 0
    return value


# Words between white space, and words of letters, digits and all beyond ASCII.
BY_SPACE = alphabet(b"\x20\x09\x0a\x0b\x0c\x0d")
ALPHANUMERIC = alphabet([b for b in range(128) if not chr(b).isalnum()])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(which: str, base: int, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full(max(n, 2 * len(_powers[which])), base, np.uint64)
        steps[0] = 1
        _powers[which] = np.multiply.accumulate(steps)
    return _powers[which][:n]


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``limit`` text bytes."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        # The constant bounds the number of rows of a slice to 2**16.
        part = np.cumsum(size.astype(np.int64) + limit // 32768) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column and the len + 1 bounds between
    them; a null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bound = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bound[-1] == bound[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bound[0] : bound[-1]], bound - bound[0]


def split_words(column: pa.Array, letters: np.ndarray = BY_SPACE) -> Words:
    data, bound = utf8(column)
    value = letters[data]
    inside = value != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = bound[:-1][np.diff(bound) > 0]
    first[begins] = inside[begins]
    start = np.flatnonzero(first)
    if not len(start):
        return Words(np.zeros(0, np.uint64), start, np.zeros(len(bound), np.int64))
    value *= _power("up", BASE, len(data))
    total = np.add.reduceat(value, start) * _power("down", pow(BASE, -1, 1 << 64), len(data))[start]
    return Words(mixed(total), start, np.searchsorted(start, bound))


def shingles(words: Words, size: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words of each text, as sorted hashes
    with the number of their text, ordered by text.  A text with fewer words
    has its whole sequence as the only one; a text without words has none."""
    if not len(words.hash):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count, owner = np.diff(words.bound), words.owner()
    left = words.bound[1:][owner] - np.arange(len(owner))  # words from here to the end of the text
    run = np.zeros(len(owner), np.uint64)
    for k in range(size):
        step = np.zeros(len(owner), np.uint64)
        step[: max(len(owner) - k, 0)] = words.hash[k:]
        run = mixed(run * np.uint64(3) + np.where(left > k, step, np.uint64(k + 1)))
    whole = np.zeros(len(owner), bool)
    short = (count > 0) & (count < size)
    whole[words.bound[:-1][short]] = True
    keep = (left >= size) | whole
    run, owner = run[keep], owner[keep]
    order = np.argsort(run)
    order = order[np.argsort(owner[order].astype(np.uint16 if len(count) <= 1 << 16 else np.int64), kind="stable")]
    run, owner = run[order], owner[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (owner[1:] != owner[:-1])
    return run[new], owner[new]


def binary_column(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the bytes of the next ``counts[i]``
    values; ``np.frombuffer`` reads them back."""
    offsets = (np.concatenate(([0], np.cumsum(counts))) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
