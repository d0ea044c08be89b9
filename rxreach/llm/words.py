"""Vectorised word, line and n-gram hashing over Arrow string columns.

A word is a maximal run of bytes other than ASCII white space (space, and tab
to carriage return). Words are hashed in numpy over the whole column at once,
so no Python object is made per word. Hashes are 64 bits wide and equal on
every machine. Working memory is about forty times the text of one slice, and
a slice holds at most ``SLICE_BYTES`` of text or one longer document.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)
WORD_CODES = np.where(SPACES, np.uint64(0), _CODES)
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
LOWER_WORD_CODES = WORD_CODES[_LOWER]
LINE_CODES = np.where(np.arange(256) == ord("\n"), np.uint64(0), _CODES)

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the rolling-hash base, and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 5 << 18)
        for i, base in enumerate((_STEP, _STEP_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def free_memory() -> None:
    """Give freed working memory back to the system.

    Spark keeps Python workers for later tasks, and their allocators keep what
    was freed. Tables of powers go too; they are made again when needed.
    """
    _powers[:] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frees_memory(task: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Free a task's working memory when it ends."""

    @functools.wraps(task)
    def run(*args) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(*args)
        finally:
            free_memory()

    return run


def frees_after_batch(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Free the working memory of a column function after each batch."""

    @functools.wraps(function)
    def run(*columns) -> pa.Array:
        try:
            return function(*columns)
        finally:
            free_memory()

    return run


class Text(NamedTuple):
    """UTF-8 bytes of consecutive rows; row i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word hashes, the row and first byte of each word, and each row's first word."""

    hashes: np.ndarray
    row: np.ndarray
    start: np.ndarray
    first: np.ndarray


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a column, each with a bounded amount of text; nulls become empty."""
    texts = texts.fill_null("")
    ends = text_of(texts).offsets[1:]
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield texts.slice(at, upto - at)
        at = upto


def singly(texts: pa.Array) -> Iterator[pa.Array]:
    """Every value of a column as a column of its own; nulls become empty."""
    texts = texts.fill_null("")
    for at in range(len(texts)):
        yield texts.slice(at, 1)


def text_of(texts: pa.Array) -> Text:
    """The bytes behind a string column without nulls."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, ends, data = texts.buffers()
    if not len(texts):
        return Text(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Text(held[offsets[0] : offsets[-1]], offsets - offsets[0])


def segment_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash the bytes from each start to the next one; bytes whose code is 0 do not count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = powers(len(data))
    return mix(np.add.reduceat(codes[data] * power, starts) * inverse[starts])


def words_of(text: Text, codes: np.ndarray = WORD_CODES) -> Words:
    """Find and hash the words of every row."""
    data, offsets = text
    inside = ~SPACES[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[row_starts] = inside[row_starts]
    start = np.flatnonzero(begins)
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(segment_hashes(data, start, codes), row, start, first)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one row, and the index of their first words."""
    count = len(words.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    power, inverse = powers(len(words.hashes) + 1)
    sums = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(words.hashes * power[:-1], out=sums[1:])
    at = np.flatnonzero(words.row[:count] == words.row[n - 1 :])
    return mix((sums[at + n] - sums[at]) * inverse[at]), at


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which are equal to an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    many, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    many[order[1:][same]] = True
    many[order[:-1][same]] = True
    return many, later


def by_row(keys: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Keys that are equal only within one row."""
    return mix(keys ^ mix(row.astype(np.uint64) + np.uint64(1)))
