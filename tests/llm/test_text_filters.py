"""Deduplication, quality rules and passages against brute-force versions."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starloom.llm import quality_outliers, repeated_passages, simhash
from starloom.llm.components import connected_components
from starloom.llm.tables import row_place
from tests.llm.texts import prose

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORDS.findall(text or "")


def simple_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    own = words(lower)
    hashes = [xxhash.xxh64_intdigest(" ".join(own[i : i + 4]).encode(), 42) for i in range(max(1, len(own) - 3))] if own else []
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in ("", " \n", "One", "One two THREE four five", "a b c d a b c d a b", "é É x " * 50):
        assert simhash.fingerprint(text.encode()) == simple_fingerprint(text)


def test_groups_equal_all_pairs_within_the_distance(spark):
    random = np.random.default_rng(5)
    centres = random.integers(0, 1 << 63, 12, dtype=np.uint64)
    values = [int(c) ^ sum(1 << int(b) for b in random.choice(64, k, replace=False)) for c in centres for k in (0, 0, 2, 3, 4, 5, 6, 9)]
    prints = spark.createDataFrame([(n, int(np.uint64(v).view(np.int64))) for n, v in enumerate(values)], "doc_id long, fingerprint long")
    found = {r.fingerprint: r.component_id for r in simhash.near_duplicate_groups(prints).collect()}
    group = list(range(len(values)))
    for _ in values:
        for a, x in enumerate(values):
            for b, y in enumerate(values):
                if (x ^ y).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert [found[int(np.uint64(v).view(np.int64))] for v in values] == group


def test_variants_made_in_parts_meet_alike():
    random = np.random.default_rng(1)
    values = random.integers(0, 1 << 12, 60, dtype=np.uint64)
    owners, budget = np.arange(60), np.full(60, 2)
    whole, parts = (
        {frozenset((a, b)) for x, y in simhash.meeting_pairs(values, owners, budget, 12, n) for a, b in zip(x.tolist(), y.tolist())}
        for n in (1 << 22, 50)
    )
    for pairs in (whole, parts):
        assert all(int(values[a] ^ values[b]).bit_count() <= 4 for a, b in map(tuple, pairs))
    root = lambda pairs: simhash.local_roots(60, *np.array([tuple(p) for p in pairs]).T).tolist()
    assert root(whole) == root(parts)


@pytest.mark.parametrize("most_bits", [1, 2, 3, 4])
def test_every_close_pair_is_connected(most_bits):
    random = np.random.default_rng(most_bits)
    cases = [np.array([0b0101, 0b1000, 0b1100, 0b1101], np.uint64)]
    cases += [np.unique(random.integers(0, 1 << 10, n, dtype=np.uint64)) for n in (5, 10, 20, 40, 80) for _ in range(20)]
    for values in cases:
        n = len(values)
        close = np.bitwise_count(values[:, None] ^ values) <= most_bits
        for at_once in (1 << 22, 50):
            pairs = simhash.meeting_pairs(values, np.arange(n), np.full(n, (most_bits + 1) // 2), 10, at_once)
            a, b = np.concatenate([np.zeros((2, 0), int), *map(np.stack, pairs)], axis=1)
            linked = close[a, b]
            assert simhash.local_roots(n, a[linked], b[linked]).tolist() == simhash.local_roots(n, *np.nonzero(close)).tolist()


def test_long_chains_are_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(900, 901), (901, 901)], "a long, b long"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {n: 0 for n in range(1, 201)} | {901: 900}


def test_one_document_of_each_group_stays(documents):
    kept = simhash.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert 40 not in ids and ids[3] == 1 and ids[4] == 1
    # All texts without words are alike; the one with the smallest id stays.
    assert ids[60] == 2 and 61 not in ids and 62 not in ids and ids[None] == 1
    assert all(ids[n] == 1 for n in range(30))


def brute_force_kept(texts, window):
    own = [words(t) for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in own for i in range(len(w) - window + 1))
    kept = []
    for w in own:
        keep = [True] * len(w)
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                keep[i : i + window] = [False] * window
        kept.append([x for x, k in zip(w, keep) if k])
    return kept


@pytest.mark.parametrize("window", [5, 35])
def test_repeated_passages_go_and_the_rest_stays(documents, window):
    before = documents.collect()
    after = repeated_passages.without_repeated_passages(documents, window)
    assert after.columns == documents.columns
    expected = Counter((r.doc_id, r.text is None, *w) for r, w in zip(before, brute_force_kept([r.text for r in before], window)))
    rows = after.collect()
    assert Counter((r.doc_id, r.text is None, *words(r.text)) for r in rows) == expected
    assert all(r.n_chars == (None if r.text is None else len(r.text)) and r.row == "x" for r in rows)
    clean = {r.text for r in before if r.doc_id in (0, 1, 2)}
    assert clean <= {r.text for r in rows}


def test_covers_bring_any_two_positions_together():
    for period, cover in repeated_passages.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_statistics_equal_plain_counts(documents):
    rows = documents.select("text", quality_outliers.statistics_of("text").alias("s")).collect()
    for r in rows:
        own, text = words(r.text), r.text or ""
        runs = Counter(zip(own, own[1:], own[2:]))
        again = {i + k for i in range(len(own) - 2) if runs[tuple(own[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        assert tuple(r.s) == (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again), len(lines))


def test_outliers_go_and_clean_texts_stay(spark, documents):
    clean = [(n, prose(n, 120), "en", "s") for n in range(300)]
    # Made-up junk: symbols after each word, and words run together.
    junk = [(1000 + n, prose(n, 120).replace(" ", "%%% " if n % 2 else "xxxxxxxx "), "en", "s") for n in range(40)]
    table = spark.createDataFrame(clean + junk, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_outliers.keep_good_texts(table).collect()}
    assert kept == set(range(300))
    odd = quality_outliers.keep_good_texts(documents)
    assert odd.columns == documents.columns
    assert {r.doc_id for r in odd.collect()} >= {*range(30), 64}
    assert not {60, 61, 62, 63, None} & {r.doc_id for r in odd.collect()}


def test_small_groups_get_the_best_of_all_halves():
    random = np.random.default_rng(2)
    floor = np.diag(np.square(quality_outliers.LEAST_SPREAD))
    for _ in range(20):
        vectors = np.round(np.concatenate([random.normal(0, 0.3, (8, 4)), random.normal(2, 0.05, (4, 4))]), 2)
        halves = [vectors[list(half)] for half in combinations(range(12), 6)]
        best = min(np.linalg.det(np.cov(h.T, bias=True) * quality_outliers._half_correction() + floor) for h in halves)
        _, spread = quality_outliers.robust_estimate(vectors, np.ones(12, int))
        assert np.linalg.det(spread) == pytest.approx(best)


def test_few_texts_are_judged_by_their_own_norm(spark):
    # Made-up texts: small sources and a rare language with a symbol after three words in ten, and junk among them.
    marked = lambda n: prose(n, 120).replace(" ", "# ", 36)
    clean = [(n, prose(n, 120), "en", "plain") for n in range(300)]
    clean += [(1000 + n, marked(n), "en", "marked") for n in range(150)]
    clean += [(2000 + n, marked(n), "en", "few") for n in range(5)] + [(3000 + n, marked(n), "rare", None) for n in range(20)]
    junk = [(9000 + n, prose(n, 120).replace(" ", "%%% "), "en", source) for n, source in enumerate(["plain", "marked", "few"])]
    table = spark.createDataFrame(clean + junk, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_outliers.keep_good_texts(table).collect()} == {row[0] for row in clean}


def test_empty_tables_stay_empty(no_documents):
    for keep in (quality_outliers.keep_good_texts, simhash.keep_one_of_each_group, repeated_passages.without_repeated_passages):
        result = keep(no_documents)
        assert result.columns == no_documents.columns and result.count() == 0


def test_choices_hold_when_files_are_split_anew(spark, tmp_path):
    from starloom.llm import mixing
    rows = [(n, prose(n // 2, 60), f"s{n % 2}") for n in range(400)]
    path = str(tmp_path / "copies.parquet")
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4).write.option("parquet.block.size", 4096).parquet(path)
    table = spark.read.parquet(path)
    places = []
    for cut in ("128MB", "8KB"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", cut)
        again = spark.read.parquet(path)
        places.append((again.rdd.getNumPartitions(), {(r.doc_id, tuple(r.place)) for r in again.select("doc_id", row_place(again).alias("place")).collect()}))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert places[0][0] < places[1][0] and places[0][1] == places[1][1]
    assert sorted(r.doc_id for r in simhash.keep_one_of_each_group(table).collect()) == list(range(0, 400, 2))
    assert {r.doc_id for r in mixing.keep_mixed(table).collect()} <= set(range(400))
