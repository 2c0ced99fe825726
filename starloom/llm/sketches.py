"""Document fingerprints that keep every shingle hash below a fixed fraction.

A fingerprint is the sorted set of those 32-bit hashes of a text's word shingles
that fall into the lower half of all hashes. Whether a shingle is kept depends
on nothing but itself, so the share of a short text's hashes that a long text
also has estimates how much of the short text the long one contains. A text with
words but no hash in that half keeps its smallest one, so that only texts
without words have an empty fingerprint.

A longer text drops that one hash, so a text that it contains whole then counts
as not contained. With shingles of five words this befalls about half of the
texts of 5 words, 6 % at 8 words, 0.4 % at 12 and none to speak of from 20 on. A
text shorter than a shingle is only like texts of the same words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text_blocks import text_blocks

SHINGLE_WORDS = 5
KEPT_FRACTION = 0.5


def _limit(fraction: float) -> np.uint64:
    return np.uint64(int(fraction * (1 << 32)))


def _hash_sets(texts: pa.Array, shingle_words: int, fraction: float) -> pa.Array:
    found = []
    for block in text_blocks(texts):
        _, of, hashes = block.windows(shingle_words, whole_if_shorter=True)
        hashes = hashes >> np.uint64(32)
        keep = hashes < _limit(fraction)
        starts = np.searchsorted(of, np.arange(len(block)))
        worded = block.word_counts > 0
        if len(hashes):
            lowest = np.minimum.reduceat(hashes, starts[worded])
            keep |= hashes == np.repeat(lowest, np.diff(np.append(starts[worded], len(hashes))))
        keys = np.unique((of[keep].astype(np.uint64) << np.uint64(32)) | hashes[keep])
        ends = np.searchsorted(keys, np.arange(len(block) + 1).astype(np.uint64) << np.uint64(32))
        values = (keys & np.uint64(0xFFFFFFFF)).astype(">u4").tobytes()
        found += [values[4 * a : 4 * b] for a, b in zip(ends, ends[1:])]
    return pa.array(found, pa.binary())


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS, fraction: float = KEPT_FRACTION) -> Column:
    """The fingerprint of a text column: its kept hashes, ascending, four bytes each.

    A text of fewer words than a shingle gives its whole sequence; a null text counts as empty.
    """
    sets = F.arrow_udf(lambda texts: _hash_sets(texts, shingle_words, fraction), "binary")
    return sets.asNondeterministic()(F.col(text).cast("binary"))


def _hashes(value: bytes | None) -> np.ndarray:
    return np.frombuffer(value or b"", ">u4")


def merged(one: str, other: str, fraction: float = KEPT_FRACTION) -> Column:
    """The fingerprint of the shingles of two texts together, from those of each, made with the same ``fraction``."""

    def union(x: bytes | None, y: bytes | None) -> bytes:
        both = np.union1d(_hashes(x), _hashes(y))
        # A hash beyond the fraction stays only if there is no other.
        return both[: max(1, np.searchsorted(both, _limit(fraction)))].astype(">u4").tobytes()

    def unions(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([union(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.binary())

    return F.arrow_udf(unions, "binary")(F.col(one), F.col(other))


def _shares(a: pa.Array, b: pa.Array) -> pa.Array:
    values = []
    for x, y in zip(a, b):
        x, y = _hashes(x.as_py()), _hashes(y.as_py())
        least = min(len(x), len(y))
        values.append(len(np.intersect1d(x, y, assume_unique=True)) / least if least else float(len(x) == len(y)))
    return pa.array(values, pa.float64())


def containment(one: str, other: str) -> Column:
    """The estimated share, 0 to 1, of the smaller text's shingles that the other has too.

    Two empty fingerprints are alike (1); an empty one is unlike any other (0).
    """
    return F.arrow_udf(lambda a, b: _shares(a, b), "double")(F.col(one), F.col(other))


def compared(texts: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Add ``fingerprint`` of the column ``text``, and for each other text column its likeness to it.

    ``others`` gives text columns and the names of their likeness; each also gets
    a column ``<name>_fingerprint``. All are made in one pass, so that a task needs one
    Python worker and fingerprints don't go back to it to be compared.
    """
    names = ["fingerprint", *(f"{name}_fingerprint" for name in others.values()), *others.values()]
    kinds = ["binary"] * (1 + len(others)) + ["double"] * len(others)

    def marks(*columns: pa.Array) -> pa.Array:
        own, *prints = (_hash_sets(column, SHINGLE_WORDS, KEPT_FRACTION) for column in columns)
        return pa.StructArray.from_arrays([own, *prints, *(_shares(own, other) for other in prints)], names)

    made = F.arrow_udf(marks, ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds))).asNondeterministic()
    marked = texts.withColumn("marks of texts", made(*(F.col(c).cast("binary") for c in (text, *others))))
    return marked.select(*(F.col(f"`{c}`") for c in texts.columns), "marks of texts.*")
