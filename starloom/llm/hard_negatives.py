"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

The search is Fagin's threshold algorithm. A block of vectors is sorted once by each
component. For an anchor, all lists are read from the end where the anchor's sign
makes products large, a few rows at a time. Every row met is scored in whole numbers.
A row not met yet can't score more than the sum over all lists of the anchor's
component times the value reached there. Reading stops when this threshold falls
below what can still enter a result: ties never go unseen.

Blocks of vectors meet blocks of anchors, each in a task of its own, and the best
of all blocks are ranked by Spark. So memory is bounded by the block sizes, and
the blocks are equal however labels and vectors are spread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import staged

POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
SCALE = 256
MOST_BLOCK_ROWS = 1 << 17
LEAST_BLOCK_ROWS = 1 << 12
FIRST_DEPTH = 64


def whole_number_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and ``vector``, the components of ``embedding`` times ``scale``, rounded down.

    Rows with a null id, label, vector or component, or with a component that isn't
    finite, are left out, as are vectors without components. Of rows with one id, that
    with the smallest label and then vector stays. Further columns aren't kept.
    """
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))"
    vector = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    rows = embeddings.select("vec_id", "label", "embedding").where(usable).select("vec_id", F.struct("label", vector.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector")


class SortedLists:
    """A block of vectors, one per row, sorted by every component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self._order = np.argsort(vectors, axis=0).astype(np.int32)
        self._values = np.take_along_axis(vectors, self._order, axis=0)

    def read(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """The scores of all rows met so far, -inf for others, and the most that any other can score."""
        rows = len(self.vectors)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor <= 0)
        scores, met = np.full(rows, -np.inf), np.zeros(rows, bool)
        begin, end = 0, min(FIRST_DEPTH, rows)
        while True:
            fresh = np.zeros(rows, bool)
            fresh[self._order[rows - end : rows - begin, up]] = True
            fresh[self._order[begin:end, down]] = True
            fresh = np.flatnonzero(fresh & ~met)
            met[fresh] = True
            scores[fresh] = self.vectors[fresh] @ anchor
            if end == rows:
                yield scores, -np.inf
                return
            yield scores, anchor[up] @ self._values[rows - end - 1, up] + anchor[down] @ self._values[end, down]
            begin, end = end, min(2 * end, rows)

    def best(self, anchor: np.ndarray, eligible: np.ndarray, windows: Sequence[tuple[float, float]], count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, the first ``count`` eligible rows in it and their scores, highest first, then by row."""
        found = {}
        for scores, threshold in self.read(anchor):
            for n, (low, high) in enumerate(windows):
                if n in found:
                    continue
                rows = np.flatnonzero(eligible & (scores >= low) & (scores <= high) & (scores > -np.inf))
                least = low
                if len(rows) >= count:
                    least = max(low, np.partition(scores[rows], len(rows) - count)[len(rows) - count])
                if threshold < least or threshold == -np.inf:
                    rows = rows[scores[rows] >= least]
                    rows = rows[np.argsort(-scores[rows], kind="stable")[:count]]
                    found[n] = rows, scores[rows].astype(np.int64)
            if len(found) == len(windows):
                break
        return [found[n] for n in range(len(windows))]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of floats, which hold their whole-number products exactly, or else of integers."""
    lists = column.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
    exact = values.shape[1] * float(np.abs(values).max(initial=0)) ** 2 < 2**53
    return values.astype(np.float64) if exact else values


def _blocks(rows: int, cores: int) -> int:
    """In how many blocks to search so many rows: enough for all cores, and bounded in size."""
    return max(math.ceil(rows / MOST_BLOCK_ROWS), min(2 * cores, rows // LEAST_BLOCK_ROWS), 1)


def _search(vectors: DataFrame, anchors: DataFrame, blocks: tuple[int, int], same_label: bool, count: int) -> DataFrame:
    """(anchor_id, high, found_id, score): the best of each block for every anchor and window of scores.

    ``anchors`` has anchor_id, anchor_label, anchor and ``windows``, an array of lowest and highest scores.
    """

    def search(own: pa.Table, searching: pa.Table) -> pa.Table:
        result = [(np.zeros(0, np.int64),) * 4]
        if own.num_rows and searching.num_rows:
            own = own.sort_by("vec_id")
            ids, labels, lists = own.column("vec_id").to_numpy(), own.column("label").to_numpy(), SortedLists(_matrix(own.column("vector")))
            wanted = zip(*(searching.column(c).to_pylist() for c in ("anchor_id", "anchor_label", "windows")), _matrix(searching.column("anchor")))
            for anchor_id, label, windows, anchor in wanted:
                eligible = (labels == label) & (ids != anchor_id) if same_label else labels != label
                bounds = [(-np.inf if w["low"] is None else w["low"], np.inf if w["high"] is None else w["high"]) for w in windows]
                for (_, high), (rows, scores) in zip(bounds, lists.best(anchor, eligible, bounds, count)):
                    of = np.full(len(rows), anchor_id), np.full(len(rows), 0 if high == np.inf else high, np.int64)
                    result.append((*of, ids[rows], scores))
        return pa.table(dict(zip(("anchor_id", "high", "found_id", "score"), map(np.concatenate, zip(*result)))))

    def dealt(rows: DataFrame, key: str, name: str, own: int, other_name: str, other: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(other_name)
        placed = rows.select("*", F.pmod(F.xxhash64(key), F.lit(own)).cast("int").alias(name), every)
        return placed.repartition(blocks[0] * blocks[1], "block", "anchor_block")

    sides = (
        dealt(vectors, "vec_id", "block", blocks[0], "anchor_block", blocks[1]),
        dealt(anchors, "anchor_id", "anchor_block", blocks[1], "block", blocks[0]),
    )
    grouped = [side.groupBy("block", "anchor_block") for side in sides]
    return grouped[0].cogroup(grouped[1]).applyInArrow(search, "anchor_id long, high long, found_id long, score long")


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The first ``count`` rows of each key by score, then id, with their ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, *, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor.

    ``vectors`` has vec_id (each once), label and vector, whole numbers, equally many in
    every row (see ``whole_number_vectors``). A score is the inner product with
    the anchor; higher scores come first, then smaller ids. An anchor's positives are its
    first ``positives`` other vectors of the same label. For each of them, its hard
    negatives are the first ``negatives`` vectors of other labels whose score is at most the
    positive's and at least ``least_percent`` percent of it. Where there are fewer, all are
    returned; a negative score leaves no such range. Without vectors or anchors there are no rows.
    """
    vectors = staged(vectors.select("vec_id", "label", "vector"), "vectors")
    anchors = vectors.where(is_anchor).select(*(F.col(c).alias(a) for c, a in [("vec_id", "anchor_id"), ("label", "anchor_label"), ("vector", "anchor")]))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = _blocks(vectors.count(), cores), max(1, math.ceil(anchors.count() / MOST_BLOCK_ROWS))
    everything = F.array(F.struct(F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("high")))
    found = _search(vectors, anchors.withColumn("windows", everything), blocks, True, positives)
    nearest = staged(_first(found, ["anchor_id"], positives).select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    lowest = F.ceil(F.col("positive_score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    window = F.struct(lowest.alias("low"), F.col("positive_score").alias("high"))
    windows = nearest.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_set(window).alias("windows"))
    searching = anchors.join(windows, "anchor_id")
    ranked = _first(_search(vectors, searching, blocks, False, negatives), ["anchor_id", "high"], negatives)
    ranked = ranked.select("anchor_id", F.col("high").alias("positive_score"), "rank", F.col("found_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return nearest.join(ranked, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
