"""Words and hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts arrive as Arrow columns of bytes. They are handled in blocks of a few
megabytes, so memory stays bounded whatever the batch holds; a text longer than
a block is a block of its own. A word is a longest run of bytes other than the
space and the ASCII controls from tab to carriage return, none of which occurs
inside a longer UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(base: int, exponent_bits: int) -> np.ndarray:
    steps = np.full(1 << exponent_bits, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums of 64-bit codes, from which every span's hash follows."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_STEP, max(20, len(codes).bit_length()))[: len(codes)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per span [start, end); equal sequences have equal hashes wherever they stand."""
    back = _powers(pow(_STEP, -1, 1 << 64), max(20, len(sums).bit_length()))
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def is_repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


@dataclass
class TextBlock:
    """Consecutive texts: their bytes, the bytes each begins at, and their words."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    word_starts: np.ndarray
    word_ends: np.ndarray
    word_offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def word_counts(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    def text_sums(self) -> np.ndarray:
        return prefix_sums(_BYTE_CODES[self.data])

    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.text_sums(), self.word_starts, self.word_ends)

    def windows(self, words: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, text and hash of every run of ``words`` words within one text.

        With ``whole_if_shorter`` a text of fewer words, but at least one, gives its whole sequence.
        """
        counts = self.word_counts
        texts = np.repeat(np.arange(len(self)), counts)
        firsts = np.arange(len(self.word_starts))
        left = self.word_offsets[texts + 1] - firsts
        fits = left >= words
        if whole_if_shorter:
            fits |= (counts[texts] < words) & (firsts == self.word_offsets[texts])
        firsts, texts = firsts[fits], texts[fits]
        sums = prefix_sums(self.word_hashes())
        return firsts, texts, span_hashes(sums, firsts, firsts + np.minimum(left[fits], words))


def as_bytes(column: pa.Array) -> pa.Array:
    """The column as plain binary with empty values for nulls."""
    if not pa.types.is_binary(column.type):
        column = column.cast(pa.binary())
    return column.fill_null(b"") if column.null_count else column


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts of one Arrow column (nulls count as empty) as blocks of about ``limit`` bytes."""
    column = as_bytes(column)
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(column) + 1, column.offset * 4).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield _block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def _block(row: int, data: np.ndarray, offsets: np.ndarray) -> TextBlock:
    inside = ~SEPARATORS[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]  # a text's end also ends its last word
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return TextBlock(row, data, offsets, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))
