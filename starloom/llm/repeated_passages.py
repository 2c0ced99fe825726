"""Passages that occur more than once, found by difference-cover anchors.

A window is a fixed number of consecutive words. Instead of every window, only
short anchors at some positions are hashed and shuffled: those whose position,
modulo a period, is in a difference cover. For any two positions such a cover
has a shift, below the period, that brings both onto it. So two equal windows
share an anchor that was hashed in both, wherever they stand. Each anchor that
occurs twice is then extended to the windows around it, and these are compared
whole, by their hashes.

Hashes that one task sees several times are sent on once, and sorted runs are
read as a stream, so a passage that very many documents share needs neither
much memory nor pairs of its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import extended_schema, read_table
from starloom.llm.text_blocks import TextBlock, is_repeated, mixed, text_blocks

WINDOW_WORDS = 35
#: Perfect difference sets: every shift below the period is the difference of exactly one pair.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
#: Only the hash and the word differ from one sighting to the next; side by side, they compress best.
_SIGHTING = "hash long, word int, row long, known boolean"


def period_for(window_words: int) -> int:
    """The longest period that leaves an anchor at least two fifths of the window."""
    return max(p for p in COVERS if p == 1 or window_words - p + 1 >= 0.4 * window_words)


def _sightings(rows: np.ndarray, words: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """One record per sighting; of those with equal hashes only the first still travels by its hash."""
    known = is_repeated(hashes)
    again = np.ones(len(hashes), bool)
    again[np.unique(hashes, return_index=True)[1]] = False
    travel = hashes.copy()
    travel[again] = mixed(rows[again].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + words[again].astype(np.uint64))
    return pa.RecordBatch.from_arrays(
        [pa.array(travel.view(np.int64)), pa.array(words.astype(np.int32)), pa.array(rows), pa.array(known)],
        ["hash", "word", "row", "known"],
    )


def _seen_twice(sightings: DataFrame) -> DataFrame:
    """Per row, the words at which something begins that was seen elsewhere too."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the latest sighting, not yet returned: its hash, row and word
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes, words, rows = (np.asarray(batch.column(k)) for k in range(3))
            found = batch.column(3).to_numpy(zero_copy_only=False).copy()
            same = hashes[1:] == hashes[:-1]
            found[1:] |= same
            found[:-1] |= same
            if last and last[0] == hashes[0]:
                found[0] = True
                if not last[3]:
                    yield pa.RecordBatch.from_arrays([pa.array([last[1]], pa.int64()), pa.array([last[2]], pa.int32())], ["row", "word"])
            last = (hashes[-1], int(rows[-1]), int(words[-1]), bool(found[-1]))
            yield pa.RecordBatch.from_arrays([pa.array(rows[found]), pa.array(words[found])], ["row", "word"])

    ordered = sightings.repartition("hash").sortWithinPartitions("hash")
    return ordered.mapInArrow(runs, "row long, word int").groupBy("row").agg(F.collect_list("word").alias("words"))


def _anchors(window_words: int):
    period = period_for(window_words)
    on_cover = np.isin(np.arange(period), COVERS[period])

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column("row"))
            for block in text_blocks(batch.column("text")):
                firsts, texts, hashes = block.windows(window_words - period + 1)
                places = firsts - block.word_offsets[texts]
                # An anchor matters only within a text that has room for a whole window.
                chosen = on_cover[places % period] & (block.word_counts[texts] >= window_words)
                yield _sightings(rows[block.first_row + texts[chosen]], places[chosen], hashes[chosen])

    return anchors


def _marked(block: TextBlock, marks: pa.ListArray, before: int, after: int) -> np.ndarray:
    """True for the words from ``before`` words ahead of a mark to ``after`` words past it, within each text."""
    marks = marks.slice(block.first_row, len(block))
    places = np.asarray(marks.flatten()).astype(np.int64)
    counts = np.asarray(marks.value_lengths().fill_null(0))
    texts = np.repeat(np.arange(len(block)), counts)
    low, high = block.word_offsets[texts], block.word_offsets[texts + 1]
    changes = np.zeros(len(block.word_starts) + 1, np.int64)
    np.add.at(changes, np.maximum(low + places - before, low), 1)
    np.add.at(changes, np.minimum(low + places + after + 1, high), -1)
    return np.cumsum(changes[:-1]) > 0


def _windows(window_words: int):
    period = period_for(window_words)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column("row"))
            for block in text_blocks(batch.column("text")):
                firsts, texts, hashes = block.windows(window_words)
                near = _marked(block, batch.column("words"), period - 1, 0)[firsts]
                firsts, texts = firsts[near], texts[near]
                yield _sightings(rows[block.first_row + texts], firsts - block.word_offsets[texts], hashes[near])

    return windows


def with_repeated_windows(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with ``words``: where in the text a window begins that also begins anywhere else.

    ``documents`` has a unique ``row`` and the ``text`` as bytes; ``words`` is
    null if the text has no such window. The texts are shuffled once, by row,
    and all three passes read that shuffle.
    """
    by_row = documents.repartition("row")
    spots = _seen_twice(by_row.mapInArrow(_anchors(window_words), _SIGHTING))
    near = by_row.join(spots, "row")
    return by_row.join(_seen_twice(near.mapInArrow(_windows(window_words), _SIGHTING)), "row", "left")


def _kept_digests(block: TextBlock, kept: np.ndarray) -> list[pa.Array]:
    """Words, removed words and the digest of the words that stay, per text."""
    data, digests = block.data.tobytes(), []
    for k in range(len(block)):
        words = data[block.offsets[k] : block.offsets[k + 1]].split()
        keep = kept[block.word_offsets[k] : block.word_offsets[k + 1]]
        if not keep.all():
            words = [w for w, stays in zip(words, keep.tolist()) if stays]
        digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
    removed = np.concatenate(([0], np.cumsum(~kept)))[block.word_offsets]
    return [pa.array(block.word_counts.astype(np.int64)), pa.array(np.diff(removed).astype(np.int64)), pa.array(digests, pa.string())]


def _kept_texts(block: TextBlock, kept: np.ndarray) -> list[pa.Array]:
    """The texts without the removed words and the separators that follow them."""
    gone = np.flatnonzero(~kept)
    text_of = np.searchsorted(block.word_offsets, gone, "right") - 1
    following = np.append(block.word_starts, len(block.data))[gone + 1]
    changes = np.zeros(len(block.data) + 1, np.int64)
    np.add.at(changes, block.word_starts[gone], 1)
    np.add.at(changes, np.minimum(following, block.offsets[text_of + 1]), -1)
    stays = np.cumsum(changes[:-1]) == 0
    offsets = np.concatenate(([0], np.cumsum(stays)))[block.offsets].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(block.data[stays])]
    return [pa.Array.from_buffers(pa.binary(), len(block), buffers)]


def _rewritten(documents: DataFrame, window_words: int, write, fields: str) -> DataFrame:
    """Every document's columns in one struct ``kept``, and what ``write`` makes of its text."""
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("text").cast("binary").alias("text"),
        F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "text"), F.col("text").isNull().alias("no text")).alias("kept"),
    )
    names = ["kept", *(f.split()[0] for f in fields.split(", "))]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                stays = ~_marked(block, batch.column("words"), 0, window_words - 1)
                own = batch.column("kept").slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays([own, *write(block, stays)], names)

    return with_repeated_windows(rows, window_words).mapInArrow(finish, extended_schema(rows, ["kept"], fields))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its words, how many stand in a repeated window, and a digest of the rest."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = _rewritten(documents, WINDOW_WORDS, _kept_digests, "n_words long, n_removed long, kept_sha256 string")
    return found.select("kept.doc_id", "n_words", "n_removed", "kept_sha256")


def without_repeated_passages(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any words that stand in a repeated window; ``n_chars`` follows the text.

    Every document keeps its row, and a text without repeats stays as it is, null
    and empty ones included. Of repeated rows with room for a window none keeps its
    words, so leave one of each group of copies beforehand.
    """
    cut = _rewritten(documents, window_words, _kept_texts, "text binary")
    text = F.when(~F.col("kept.`no text`"), F.col("text").cast("string"))
    changed = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return cut.select(*(changed.get(c, F.col(f"kept.`{c}`")).alias(c) for c in documents.columns))
