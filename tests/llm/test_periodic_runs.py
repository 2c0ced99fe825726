"""Runs against a search over every period and word."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import periodic_runs
from starloom.llm.text_blocks import text_blocks
from tests.llm.texts import odd_texts, prose


def every_run(words):
    """(start, length, period) of all runs, by trying every period from the smallest on."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(24, 3 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def repetitive(seed):
    """A made-up text of few different words with stretches that repeat, some within others."""
    choice = random.Random(seed)
    words = []
    for _ in range(choice.randint(1, 5)):
        part = [choice.choice("abcd") for _ in range(choice.randint(1, 30))]
        if choice.random() < 0.4:
            part = part[:4] * choice.randint(1, 12) + part
        words += part * choice.randint(1, 6) + part[: choice.randint(0, len(part))]
        words += [choice.choice("abxyz") for _ in range(choice.randint(0, 9))]
    return words


def test_runs_equal_a_search_over_all_periods():
    texts = [repetitive(seed) for seed in range(400)] + [["a"] * 500, ["a", "b"] * 12, ["a"] * 23, ["a"] * 24, []]
    expected = [(n, *run) for n, words in enumerate(texts) for run in every_run(words)]
    column = pa.array([" ".join(words) for words in texts])
    for limit in (1 << 19, 3000):
        found = [(b.first_row + t, *run) for b in text_blocks(column, limit) for t, *run in periodic_runs.runs_of(b).tolist()]
        assert found == expected
    assert len(expected) > 400


def test_common_prefixes():
    random_words = np.random.default_rng(3)
    for size in (1, 2, 14, 60, 300):
        words = np.append(random_words.integers(0, 2, size) * random_words.integers(0, 2, size), 9)
        a, b = np.triu_indices(len(words), 1)
        expected = [next(k for k in range(len(words)) if words[i + k] != words[j + k] or j + k == len(words) - 1) for i, j in zip(a, b)]
        assert periodic_runs.CommonPrefixes(words).lengths(a, b).tolist() == expected


def test_texts_are_collapsed_and_other_columns_kept(spark):
    repeated = "Say it " + "once more or not, " * 9 + "and stop."
    rows = [(n, text, "x") for n, (_, text, *_) in enumerate(odd_texts())] + [(100, repeated, None), (None, f"\t{repeated}\n\n{prose(1, 3000)}", "y"), (100, repeated, None)]
    found = periodic_runs.collapse_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs2 string")).collect()
    by_text = {(r.doc_id, r.runs2): r for r in found}
    assert len(found) == len(rows) and found[0].asDict().keys() == {"doc_id", "runs2", "n_words", "runs", "collapsed"}
    for doc_id, text, other in rows[:-3]:
        row = by_text[doc_id, other]
        assert (row.n_words, row.runs, row.collapsed) == (len((text or "").split()), [], " ".join((text or "").split()))
    assert by_text[100, None].collapsed == "Say it once more or not, and stop."
    assert [tuple(r) for r in by_text[100, None].runs] == [(2, 36, 4)]
    assert by_text[None, "y"].collapsed == " ".join(f"Say it once more or not, and stop. {prose(1, 3000)}".split())


def test_no_documents(spark, no_documents):
    assert periodic_runs.run_digests(no_documents).count() == 0


def test_short_runs_are_refused(no_documents):
    with pytest.raises(ValueError):
        periodic_runs.collapse_periodic_runs(no_documents, least_periods=2)
