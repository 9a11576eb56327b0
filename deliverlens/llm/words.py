"""Words and word hashes of many texts at once, computed on the UTF-8 bytes of an Arrow column.

A word is a run of ASCII digits, ASCII letters and characters outside ASCII; A-Z count as a-z.
Every byte of a character outside ASCII is above 0x7F, so words can be cut on bytes.  All work is
done by NumPy over a chunk of texts, with no Python loop over texts or words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
IN_WORD = (((LOWER >= ord("a")) & (LOWER <= ord("z")))
           | ((_BYTES >= ord("0")) & (_BYTES <= ord("9"))) | (_BYTES > 0x7F))

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept for the life of the worker."""
    if len(_powers["up"]) < length:
        size = max(length, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:length], _powers["down"][:length]


@dataclass
class Texts:
    """Consecutive texts: ``data`` holds their bytes, text i from ``offsets[i]`` to ``offsets[i+1]``;
    ``first`` is the row of text 0 in its batch."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words in text order: the text each belongs to, its byte range and its hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    per_text: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word."""
        return np.concatenate(([0], np.cumsum(self.per_text)[:-1])) if len(self.per_text) else \
            self.per_text


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``chunk_bytes``; a longer text is a
    run of its own.  Null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()) if column.null_count == 0 else \
        column.cast(pa.large_binary()).fill_null(b"")
    rows = len(column)
    if not rows:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + rows + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1
        end = min(max(end, row + 1), rows)
        yield Texts(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], row)
        row = end


def find_words(texts: Texts) -> Words:
    """All words of ``texts`` with 64-bit hashes that depend only on the word."""
    data, offsets = texts.data, texts.offsets
    size = len(data)
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = IN_WORD[data]
    text_start = np.zeros(size + 1, bool)
    text_start[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | text_start[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | text_start[1:])) + 1
    up, down = _power_tables(size + 1)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[LOWER[data]] * up[:size], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    per_text = np.diff(np.searchsorted(start, offsets))
    return Words(np.repeat(np.arange(len(texts)), per_text), start, end, hashes, per_text)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of a text, as ``(text, hash)`` in text order.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    base = np.uint64(_BASE)
    texts, hashes = [], []
    total = len(words.hash)
    if total >= width:
        joined = words.hash[:total - width + 1].copy()
        for step in range(1, width):
            joined *= base
            joined += words.hash[step:total - width + 1 + step]
        whole = words.text[:total - width + 1] == words.text[width - 1:]
        texts.append(words.text[:total - width + 1][whole])
        hashes.append(joined[whole])
    for length in range(1, width):
        short = np.flatnonzero(words.per_text == length)
        if len(short):
            first = words.first[short]
            joined = words.hash[first].copy()
            for step in range(1, length):
                joined = joined * base + words.hash[first + step]
            texts.append(short)
            hashes.append(joined + np.uint64(length))
    if not texts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text, joined = np.concatenate(texts), mix(np.concatenate(hashes))
    order = np.argsort(text, kind="stable")
    return text[order], joined[order]
