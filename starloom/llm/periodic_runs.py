"""Runs of words that repeat with a fixed period, such as a sentence said ten times in a row.

A run is a stretch of consecutive words that equal the word one period before or
after them, cannot be extended on either side, and lasts for several periods. Its
period is the smallest one. All runs of a text are found, in three steps:

1. A run of period q holds several words in a row that recur q words later. Their
   windows' hashes are compared on a grid whose step grows with q. Over all periods
   that takes about n log n comparisons (a harmonic sum), and texts in which
   nothing recurs at a fixed distance are done with.
2. From each place found, the run extends as far as the words ahead, and those
   behind, agree with the words q later. ``CommonPrefixes`` tells how far.
3. A run found from several places or under a multiple of its period counts once.

Texts are handled in blocks of bounded size, a very long text as one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import extended_schema
from starloom.llm.text_blocks import TextBlock, prefix_sums, span_hashes, text_blocks

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Every difference modulo COVER_PERIOD is one of two members of COVER.
COVER_PERIOD = 13
COVER = np.array([0, 1, 3, 9])
WINDOW = 8
QUERIES_AT_ONCE = 1 << 20
_IN_COVER = np.isin(np.arange(2 * COVER_PERIOD) % COVER_PERIOD, COVER)
#: Words from places with remainders r and s to the next ones that are both in the cover.
_SHIFT = np.array([
    [next(t for t in range(COVER_PERIOD) if _IN_COVER[r + t] and _IN_COVER[s + t]) for s in range(COVER_PERIOD)]
    for r in range(COVER_PERIOD)
])


class CommonPrefixes:
    """How many words two places of a sequence have in common from there on.

    Only suffixes that begin at places in a difference cover are sorted, in units
    of ``COVER_PERIOD`` words. From any two places a few words lead to a pair in the
    cover. How many whole units such a pair shares is the least that neighbours
    between them in the sorted order share, which a sparse table answers at once.
    """

    def __init__(self, words: np.ndarray):
        """``words`` are numbers from 0. No two places may agree up to the end, so the last word has to be unique."""
        count, step = len(words), COVER_PERIOD
        self._words = np.concatenate([words, words.max(initial=0) + 1 + np.arange(2 * step)])
        places = np.flatnonzero(_IN_COVER[np.arange(count) % step])
        self._index = np.full(count + step, len(places))
        self._index[places] = np.arange(len(places))
        sums = prefix_sums(self._words.astype(np.uint64) + np.uint64(1))
        rank = np.unique(span_hashes(sums, places, places + step), return_inverse=True)[1]
        levels, units = [], 1
        while True:
            levels.append(np.append(rank, -1))
            if rank.max(initial=0) == len(places) - 1 or not len(places):
                break
            after = levels[-1][self._index[np.minimum(places + units * step, count)]]
            rank = np.unique(rank * (len(places) + 1) + after + 1, return_inverse=True)[1]
            units *= 2
        order = np.argsort(rank)
        self._rank = rank
        left, right = places[order[:-1]], places[order[1:]]
        shared = np.zeros(len(left), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            a, b = (self._index[np.minimum(side + shared * step, count)] for side in (left, right))
            shared += (levels[level][a] == levels[level][b]) * (1 << level)
        self._table = [shared]
        while 2 << len(self._table) - 1 <= len(shared):
            last, half = self._table[-1], 1 << len(self._table) - 1
            self._table.append(np.minimum(last[:-half], last[half:]))

    def _same_words(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words in common from a and b on, at most ``most``, which is below ``COVER_PERIOD``."""
        same, length = np.ones(len(a), bool), np.zeros(len(a), np.int64)
        for t in range(int(most.max(initial=0))):
            same &= (self._words[a + t] == self._words[b + t]) & (t < most)
            length += same
        return length

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of words in common from each place in ``a`` and the other one in ``b`` on."""
        shift = _SHIFT[a % COVER_PERIOD, b % COVER_PERIOD]
        length = self._same_words(a, b, shift)
        end = len(self._index) - COVER_PERIOD
        on = np.flatnonzero((length == shift) & (np.maximum(a, b) + shift < end))
        a, b = a[on] + shift[on], b[on] + shift[on]
        low, high = np.sort([self._rank[self._index[a]], self._rank[self._index[b]]], axis=0)
        level = np.frexp(high - low)[1] - 1
        units = np.zeros(len(on), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            units[at] = np.minimum(self._table[k][low[at]], self._table[k][high[at] - (1 << k)])
        whole = units * COVER_PERIOD
        length[on] += whole + self._same_words(a + whole, b + whole, np.full(len(on), COVER_PERIOD - 1))
        return length


def _recurring_places(block: TextBlock, least_words: int, least_periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word, period) on a grid that meets every run, where a window of words recurs one period later."""
    counts = block.word_counts
    sums = prefix_sums(block.word_hashes())
    firsts = np.arange(max(0, len(block.word_starts) - WINDOW + 1))
    hashes = span_hashes(sums, firsts, firsts + WINDOW)
    periods = np.where(counts >= least_words, counts // least_periods, 0)
    texts = np.repeat(np.arange(len(block)), periods)
    period = np.arange(len(texts)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    # A run agrees with itself one period later for so many words in a row at least.
    step = np.maximum(least_words - period, (least_periods - 1) * period) - WINDOW + 1
    points = np.maximum(0, (counts[texts] - period - WINDOW) // step + 1)
    ends = np.cumsum(points)
    cut = 0
    while cut < len(texts):
        until = max(cut + 1, int(np.searchsorted(ends, (ends[cut - 1] if cut else 0) + QUERIES_AT_ONCE, "right")))
        own = points[cut:until]
        of = np.repeat(np.arange(cut, until), own)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(own) - own, own)
        word = block.word_offsets[texts[of]] + nth * step[of]
        same = hashes[word] == hashes[word + period[of]]
        if same.any():
            yield word[same], period[of[same]]
        cut = until


def runs_of(block: TextBlock, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows (text, start, length, period) of every run, ordered by text, start and period."""
    found = list(_recurring_places(block, least_words, least_periods))
    if not found:
        return np.zeros((0, 4), np.int64)
    word, period = (np.concatenate(x) for x in zip(*found))
    text = np.searchsorted(block.word_offsets, word, "right") - 1
    # The texts in question, each followed by a word of its own.
    texts = np.unique(text)
    counts = block.word_counts[texts]
    ends = np.cumsum(counts + 1) - 1
    inside = np.ones(int(ends[-1]) + 1, bool)
    inside[ends] = False
    chosen = np.repeat(block.word_offsets[texts] - (ends - counts), counts) + np.flatnonzero(inside)
    numbers = np.unique(block.word_hashes()[chosen], return_inverse=True)[1]
    words = np.empty(len(inside), np.int64)
    words[inside], words[ends] = numbers, numbers.max() + 1 + np.arange(len(texts))
    nth = np.searchsorted(texts, text)
    begin = (ends - counts)[nth]
    place = word - block.word_offsets[text] + begin
    ahead = CommonPrefixes(words).lengths(place, place + period)
    mirrored = np.append(words[:-1][::-1], words[-1])  # its last word is unique, too
    last = len(words) - 1
    back = CommonPrefixes(mirrored).lengths(last - place - period, last - place)
    start, length = place - back - begin, back + ahead + period
    runs = np.stack([text, start, length, period], axis=1)[length >= np.maximum(least_words, least_periods * period)]
    runs = runs[np.lexsort(runs.T[::-1])]  # by text, start, length, period
    again = (runs[1:, :3] == runs[:-1, :3]).all(1)
    runs = runs[np.concatenate(([True], ~again))[: len(runs)]]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    words = text.split()
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, runs[:, 1] + runs[:, 2], -1)
    return b" ".join(compress(words, (np.cumsum(change[:-1]) == 0).tolist()))


def collapse_periodic_runs(
    documents: DataFrame, *, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS
) -> DataFrame:
    """The columns of ``documents`` other than text, then ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists the start (the number of its first word, from 0), length and
    period, in words, of every run of at least ``least_words`` words and
    ``least_periods`` periods (24 and 3 at least), ordered by start, then period. ``collapsed`` is
    the text with each run cut down to its first period, words joined by one space; a
    word stays only if no run drops it. Null and empty texts have no runs and an
    empty ``collapsed``. Every row is handled by itself, so repeated rows and ids and
    nulls in other columns make no difference; an empty table gives no rows.
    """
    if least_periods < 3 or least_words < LEAST_WORDS:
        raise ValueError("runs need at least 3 periods and 24 words")
    kept = [c for c in documents.columns if c not in ("text", "n_words", "runs", "collapsed")]
    fields = [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(len(kept))):
                runs = runs_of(block, least_words, least_periods)
                cuts = np.searchsorted(runs[:, 0], np.arange(len(block) + 1))
                spans = pa.StructArray.from_arrays([pa.array(runs[:, k + 1].copy()) for k in range(3)], fields=[pa.field(*f) for f in fields])
                data, ends = block.data.tobytes(), block.offsets.tolist()
                texts = [_collapsed(data[ends[n] : ends[n + 1]], runs[cuts[n] : cuts[n + 1]]) for n in range(len(block))]
                rows = batch.slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[: len(kept)], pa.array(block.word_counts), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans), pa.array(texts, pa.binary()).cast(pa.string())],
                    [*kept, "n_words", "runs", "collapsed"],
                )

    rows = documents.select(*(F.col(f"`{c}`") for c in kept), F.col("text").cast("binary").alias("text"))
    added = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(collapse, extended_schema(documents, kept, added))


def run_digests(documents: DataFrame) -> DataFrame:
    """doc_id, the number of runs, the one with most periods, and digests of all runs and the collapsed text.

    Of runs with equally many periods, the first counts, then the one with the smaller period.
    """
    found = collapse_periodic_runs(documents.select("doc_id", "text"))
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")
    )))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).alias("start"), F.col("most.length").alias("length"), (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
