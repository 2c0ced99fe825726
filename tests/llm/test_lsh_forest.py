"""Near copies found through the forest against all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from starloom.llm import lsh_forest
from tests.llm.texts import odd_texts, prose

SCHEMA = "doc_id long, text string, place string, a string, signature string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def all_pairs(texts):
    """(component's smallest id, size of the set) for each text, comparing every pair."""
    sets = [shingles(text) for _, text in texts]
    group = list(range(len(texts)))

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                group[root(i)] = root(j)
    first = {}
    for i, (doc_id, _) in enumerate(texts):
        if doc_id is not None:
            first[root(i)] = min(doc_id, first.get(root(i), doc_id))
    return sorted(((d, len(s), first.get(root(i))) for i, ((d, _), s) in enumerate(zip(texts, sets))), key=repr)


def edited(text, edits, seed):
    words, choice = text.split(), random.Random(seed)
    for _ in range(edits):
        words[choice.randrange(len(words))] = f"w{choice.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("task_rows", [lsh_forest.TASK_ROWS, 700])
def test_components_equal_all_pairs(spark, tmp_path, monkeypatch, task_rows):
    monkeypatch.setattr(lsh_forest, "TASK_ROWS", task_rows)
    texts = [(n, text) for n, (_, text, *_) in enumerate(odd_texts())] + [(None, prose(3, 83)), (None, None)]
    for group, (words, copies, edits) in enumerate([(200, 150, 3), (90, 40, 2), (30, 20, 1), (400, 3, 9), (5, 4, 1)]):
        base = prose(500 + group, words)
        texts += [(1000 * (group + 1) + n, edited(base, n % (edits + 1), n).upper() if n % 5 == 0 else edited(base, n % (edits + 1), n)) for n in range(copies)]
    path = str(tmp_path / "texts")
    spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], SCHEMA).repartition(4).write.parquet(path)
    rows = lsh_forest.near_duplicate_sets(spark.read.parquet(path)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in rows), key=repr) == all_pairs(texts)
    assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in rows)


def test_members_of_a_dense_region_skip_what_connects_them_already(spark, monkeypatch):
    compared, confirmed = [], lsh_forest.confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(lsh_forest, "confirmed", counted)
    base = prose(77, 300)
    texts = spark.createDataFrame([(n, edited(base, 4, n)) for n in range(600)], "doc_id long, text string")
    assert {r.component_id for r in lsh_forest.near_duplicate_sets(texts).collect()} == {0}
    assert sum(compared) < 60 * 600


def test_members_too_different_from_centres_are_ruled_out_by_parities(spark, monkeypatch):
    compared, confirmed = [], lsh_forest.confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(lsh_forest, "confirmed", counted)
    base = prose(78, 150)
    texts = [(n, edited(base, 6, n)) for n in range(400)]
    rows = lsh_forest.near_duplicate_sets(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in rows), key=repr) == all_pairs(texts)
    assert sum(compared) < 20 * len(texts)


def test_parities_differ_in_no_more_bits_than_sets_in_hashes():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 1 << 64, 3000, np.uint64)
    sets = [np.unique(rng.choice(pool[: 4 * size], size)) for size in (1, 2, 30, 31, 400, 700)]
    rows = lsh_forest.parities(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    for a, row in zip(sets, rows):
        for b, other in zip(sets, rows):
            bits = int(np.bitwise_count(row ^ other).sum())
            assert bits <= len(np.setxor1d(a, b)) and bits % 2 == len(np.setxor1d(a, b)) % 2


def joined_rows(plan):
    """Rows that the joins of an executed plan have put out."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return joined_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return joined_rows(plan.plan())
    own = plan.metrics().apply("numOutputRows").value() if "Join" in kind else 0
    return own + sum(joined_rows(plan.children().apply(n)) for n in range(plan.children().size()))


def test_a_group_that_is_dense_in_many_orders_is_joined_once_an_order(spark):
    members = spark.range(14 * 300).selectExpr("id % 14 AS tree", "'r' AS region", "id div 14 AS a", "100 AS size", "1000 - id div 14 AS levels")
    pairs = lsh_forest.central_pairs(members, None, 32, 85)
    found = {tuple(r) for r in pairs.collect()}
    assert all(a < b for a, b in found) and {n for pair in found for n in pair} == set(range(300))
    assert joined_rows(pairs._jdf.queryExecution().executedPlan()) <= 14 * 300


def test_no_documents(spark, no_documents):
    assert lsh_forest.near_duplicate_sets(no_documents).columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert lsh_forest.near_duplicate_sets(no_documents).count() == 0


def test_dense_regions_need_a_longer_prefix():
    labels = np.zeros((20, 8), np.uint32)
    labels[:12, 4] = np.repeat([1, 2, 3], 4)  # twelve rows share four values, four at a time share five
    labels[12:, 0] = np.arange(1, 9)
    labels[12:14] = labels[12]
    first, second, depth = lsh_forest.region_neighbours(labels, 4)
    assert depth.tolist() == [5] * 12 + [4] * 8
    pairs = set(zip(first.tolist(), second.tolist()))
    within = {(i, j) for g in (0, 4, 8) for i in range(g, g + 4) for j in range(i + 1, g + 4)}
    assert pairs == within | {(3, 4), (7, 8), (12, 13)}
