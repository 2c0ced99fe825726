"""Mined negatives against a search that scores every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import hard_negatives
from starloom.llm.hard_negatives import SortedLists, whole_number_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, block string, rank string"


def every_pair(rows, is_anchor, positives=5, negatives=5):
    """rows: id -> (label, whole-number vector)."""
    found = []
    for a, (label, anchor) in rows.items():
        if not is_anchor(a):
            continue
        ranked = sorted((-int(np.dot(anchor, v)), i, other) for i, (other, v) in rows.items() if i != a)
        for score, p, _ in [r for r in ranked if r[2] == label][:positives]:
            near = [(i, s) for s, i, other in ranked if other != label and 80 * -score <= 100 * -s <= 100 * -score]
            found += [(a, p, n, i, -score, -s) for n, (i, s) in enumerate(near[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [1 << 17, 90])
def test_negatives_equal_a_search_over_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "MOST_BLOCK_ROWS", block_rows)
    random = np.random.default_rng(4)
    vectors = random.normal(size=(400, 6)).astype(np.float32)
    vectors[50:90] = vectors[50]  # repeated vectors tie
    vectors[90:110] = np.round(vectors[90:110])
    vectors[7] = 0
    labels = random.integers(0, 3, 400).tolist()
    labels[5] = 9  # the only one of its label
    rows = [(i, v.tolist(), label, "x", "y", "z") for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, 1), (1001, [1.0] * 6, None), (None, [1.0] * 6, 1), (1002, [1.0, None] * 3, 1), (1003, [float("nan")] * 6, 1), (1004, [float("-inf")] * 6, 1), (1005, [], 1)]
    table = spark.createDataFrame([*rows, *rows[:20], *((*r, "x", "y", "z") for r in odd)], SCHEMA)
    expected = {i: (label, np.floor(v.astype(float) * 256).astype(int)) for i, (v, label) in enumerate(zip(vectors, labels))}
    found = hard_negatives.hard_negatives(whole_number_vectors(table), F.col("vec_id") % 5 < 3).collect()
    assert sorted(tuple(r) for r in found) == every_pair(expected, lambda i: i % 5 < 3)
    assert len(found) > 500


def test_reading_stops_before_the_end_of_the_lists():
    vectors = np.zeros((10_000, 4))
    vectors[:, 0] = np.arange(10_000)
    lists = SortedLists(vectors)
    [(rows, scores)] = lists.best(np.array([1.0, 0, 0, 0]), np.ones(10_000, bool), [(-np.inf, np.inf)], 3)
    assert (rows.tolist(), scores.tolist()) == ([9999, 9998, 9997], [9999, 9998, 9997])
    met, threshold = next(lists.read(np.array([1.0, 0, 0, 0])))
    assert np.isfinite(met).sum() < 1000 and threshold < scores[-1]


def test_no_vectors(spark):
    nothing = whole_number_vectors(spark.createDataFrame([], SCHEMA))
    assert hard_negatives.hard_negatives(nothing, F.lit(True)).count() == 0
