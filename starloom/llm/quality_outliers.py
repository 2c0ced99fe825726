"""Quality rules: fixed limits, then robust outliers per language and source.

Each text gives a vector of transformed statistics. For every language and
source a minimum-covariance-determinant estimate finds the centre and spread of
the half of the texts that lie closest together, which outliers can't distort.
Texts too far from that centre, by Mahalanobis distance, are rejected.

Vectors are rounded to hundredths and counted, so that an estimate over all
texts of a source, however many, works on a bounded number of distinct vectors.
The centre is always that of a source's own texts in a language, however few.
Their spread is blended with that of the whole language, and the language's with
that of all texts, each as if it came from a fixed number of further texts. So
few texts that differ from the rest are judged by their own norm; the only text
of its language and source is one itself.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import read_table
from starloom.llm.text_blocks import SEPARATORS, TextBlock, is_repeated, mixed, span_hashes, text_blocks
from starloom.session import staged

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
#: Least spread of each part of the vector: log of the mean word length, and per word or line the
#: symbols, repeated lines and repeated words. Smaller deviations are normal in any clean text.
LEAST_SPREAD = (0.08, 0.05, 0.1, 0.1)
#: A normal text is farther out than this once in ten thousand (chi-square, four degrees of freedom).
MOST_DISTANCE = 23.51
#: The spread of the wider group counts as much as that of so many texts.
#: Random starts of the search for a covariance, and how many of them are followed to the end.
STARTS = 200
FOLLOWED = 10
PRIOR_TEXTS = 50
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _per_text(block: TextBlock, flags: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[block.offsets])


def _keyed(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return hashes ^ mixed(texts.astype(np.uint64) + np.uint64(1))


def _line_counts(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those equal to an earlier one, per text."""
    breaks = np.flatnonzero(block.data == 10)
    starts = np.concatenate((block.offsets[:-1], breaks + 1))
    texts = np.concatenate((np.arange(len(block)), np.searchsorted(block.offsets, breaks, "right") - 1))
    ends = np.minimum(np.append(breaks, len(block.data))[np.searchsorted(breaks, starts)], block.offsets[texts + 1])
    worded = np.searchsorted(block.word_starts, ends) > np.searchsorted(block.word_starts, starts)
    starts, ends, texts = starts[worded], ends[worded], texts[worded]
    keys = _keyed(span_hashes(block.text_sums(), starts, ends), texts)
    lines = np.bincount(texts, minlength=len(block))
    distinct = np.bincount(texts[np.unique(keys, return_index=True)[1]], minlength=len(block))
    return lines, lines - distinct


def _repeated_words(block: TextBlock) -> np.ndarray:
    """Words in a run of three that occurs more than once in the text, per text."""
    firsts, texts, hashes = block.windows(3)
    changes = np.zeros(len(block.word_starts) + 1, np.int64)
    again = firsts[is_repeated(_keyed(hashes, texts))]
    changes[again] += 1
    np.add.at(changes, again + 3, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(changes[:-1]) > 0)))
    return np.diff(covered[block.word_offsets])


def text_statistics(texts: pa.Array) -> pa.Array:
    parts = [np.zeros((len(STATISTICS), 0), np.int64)]
    for block in text_blocks(texts):
        lines, repeated = _line_counts(block)
        characters = (block.data & 0xC0) != 0x80
        parts.append(np.stack([
            block.word_counts,
            _per_text(block, characters & ~SEPARATORS[block.data]),
            _per_text(block, _IS_SYMBOL[block.data]),
            repeated,
            _repeated_words(block),
            lines,
        ]))
    return pa.StructArray.from_arrays([pa.array(p.astype(np.int64)) for p in np.concatenate(parts, axis=1)], STATISTICS)


def statistics_of(text: str) -> Column:
    """The counts of one text column, as a struct; a null text has none of anything."""
    count = F.arrow_udf(text_statistics, ", ".join(f"{s} long" for s in STATISTICS))
    return count.asNondeterministic()(F.col(text).cast("binary"))


def base_failed(stats: str) -> Column:
    words, repeated = F.col(f"{stats}.n_words"), F.col(f"{stats}.n_repeat_words")
    return (words < LEAST_WORDS) | (repeated * 100 > words * MOST_REPEATED_PERCENT)


def vector(stats: str) -> Column:
    """Log of the mean word length and shares of symbols, repeated lines and repeated words, rounded."""
    part = lambda name: F.col(f"{stats}.{name}")
    words, lines = F.greatest(part("n_words"), F.lit(1)), F.greatest(part("n_lines"), F.lit(1))
    parts = (
        F.log(F.greatest(part("word_chars"), F.lit(1)) / words),
        F.least(part("n_symbols") / words, F.lit(4.0)),
        part("n_dup_lines") / lines,
        part("n_repeat_words") / words,
    )
    return F.array(*(F.round(p, 2) for p in parts))


def _half_correction() -> float:
    """By how much the closest half of normal vectors in four dimensions understates their spread."""
    median = 3.3567  # of the chi-square distribution with four degrees of freedom
    return 0.5 / (1 - math.exp(-median / 2) * (1 + median / 2 + median**2 / 8))


def robust_estimate(vectors: np.ndarray, counts: np.ndarray, rounds: int = 30, starts: int = STARTS) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of the half of the counted vectors whose covariance has the smallest determinant.

    From any half, going on to the half closest to its own centre never raises the
    determinant, but may end in a poor one, for instance among outliers that lie close
    together. So the search starts from the medians and from many small random samples,
    always the same ones, and follows the best of them to the end.
    """
    order = np.lexsort(vectors.T)
    vectors, counts = vectors[order], counts[order]
    half = (counts.sum() + 1) // 2
    floor = np.diag(np.square(LEAST_SPREAD))

    def closest(centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
        away = vectors - centre
        order = np.argsort(np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread), away), kind="stable")
        taken = np.clip(half - (np.cumsum(counts[order]) - counts[order]), 0, counts[order])
        weights = np.zeros(len(counts))
        weights[order] = taken
        return weights

    def estimate(weights: np.ndarray, correction: float) -> tuple[np.ndarray, np.ndarray]:
        centre = weights @ vectors / weights.sum()
        away = vectors - centre
        return centre, (away * weights[:, None]).T @ away / weights.sum() * correction + floor

    def improved(weights: np.ndarray, rounds: int) -> tuple[float, np.ndarray]:
        for _ in range(rounds):
            better = closest(*estimate(weights, _half_correction()))
            if np.array_equal(better, weights):
                break
            weights = better
        return np.linalg.det(estimate(weights, _half_correction())[1]), weights

    middle = np.array([v[np.argsort(v)][np.searchsorted(np.cumsum(counts[np.argsort(v)]), half)] for v in vectors.T])
    begun = [improved(closest(middle, floor), 2)]
    samples = np.random.default_rng(0).choice(len(counts), (starts, vectors.shape[1] + 1), p=counts / counts.sum())
    for sample in samples:
        begun.append(improved(closest(*estimate(np.bincount(sample, minlength=len(counts)).astype(float), 1.0)), 2))
    best = sorted(range(len(begun)), key=lambda n: begun[n][0])[:FOLLOWED]
    _, weights = min((improved(begun[n][1], rounds) for n in best), key=lambda end: end[0])
    return estimate(weights, _half_correction())


def blended_inverse(texts: np.ndarray, spreads: np.ndarray, wider_texts: np.ndarray, wider: np.ndarray, widest: np.ndarray) -> np.ndarray:
    """Inverse covariances of groups, each blended with its wider group's and that with the widest's.

    A centre of few texts is uncertain itself, which adds to the distances from it.
    """
    blend = lambda n, own, prior: (n * own + PRIOR_TEXTS * prior) / (n + PRIOR_TEXTS)
    n, wider_n = texts[:, None, None], wider_texts[:, None, None]
    return np.linalg.inv(blend(n, spreads, blend(wider_n, wider, widest)) * (1 + 2 / n))


def fit_estimates(measured: DataFrame) -> DataFrame:
    """One row per language and source: the centre and inverse covariance that judge its texts.

    ``measured`` has columns lang, source and vector. Null is a language and a source of its own.
    """
    counted = measured.groupBy("lang", "source", "vector").count()
    none = F.lit(None).cast("string")
    keys = ((F.col("lang"), F.col("source")), (F.col("lang"), none), (none, none))
    levels = F.array(*(
        F.struct(F.lit(level).alias("level"), lang.alias("lang"), source.alias("source"))
        for level, (lang, source) in enumerate(keys)
    ))
    wider = counted.select(F.explode(levels).alias("of"), "vector", "count").groupBy("of", "vector").agg(F.sum("count").alias("count"))

    def estimate(group: pd.DataFrame) -> pd.DataFrame:
        of = group.iloc[0]
        centre, spread = robust_estimate(np.stack(group["vector"]), group["count"].to_numpy())
        return pd.DataFrame({
            "level": [of["level"]], "lang": [of["lang"]], "source": [of["source"]],
            "texts": [group["count"].sum()], "centre": [centre], "spread": [spread.ravel()],
        })

    fitted = staged(
        wider.select("of.*", "vector", "count").groupBy("level", "lang", "source").applyInPandas(
            estimate, "level int, lang string, source string, texts long, centre array<double>, spread array<double>"
        ),
        "outlier-estimates",
    )
    at = lambda level, *columns: fitted.where(F.col("level") == level).select(*columns)
    own = at(0, "lang", "source", "texts", "centre", "spread")
    by_lang = at(1, F.col("lang").alias("same"), F.col("texts").alias("lang_texts"), F.col("spread").alias("lang_spread"))
    overall = at(2, F.lit(0).alias("all"), F.col("spread").alias("all_spread"))

    @F.pandas_udf("array<double>")
    def inverse(texts: pd.Series, spread: pd.Series, lang_texts: pd.Series, lang_spread: pd.Series, all_spread: pd.Series) -> pd.Series:
        square = lambda spreads: np.array(spreads.tolist()).reshape(-1, len(LEAST_SPREAD), len(LEAST_SPREAD))
        found = blended_inverse(texts.to_numpy(), square(spread), lang_texts.to_numpy(), square(lang_spread), square(all_spread))
        return pd.Series([x.ravel() for x in found], dtype=object)

    return (
        own.join(by_lang, F.col("lang").eqNullSafe(F.col("same")))
        .withColumn("all", F.lit(0))
        .join(overall, "all")
        .withColumn("inverse", inverse("texts", "spread", "lang_texts", "lang_spread", "all_spread"))
        .select("lang", "source", F.struct("centre", "inverse").alias("estimate"))
    )


def distance(vectors: Column, estimate: Column) -> Column:
    """The squared Mahalanobis distance of a vector from an estimate's centre."""
    size = len(LEAST_SPREAD)
    away = [vectors[i] - estimate["centre"][i] for i in range(size)]
    return sum(away[i] * away[j] * estimate["inverse"][i * size + j] for i in range(size) for j in range(size))


def judged(measured: DataFrame, estimates: DataFrame, stats: str) -> DataFrame:
    """``measured`` with a column ``passes``: within the fixed limits and no outlier of its language and source."""
    known = estimates.select(F.col("lang").alias("known lang"), F.col("source").alias("known source"), F.col("estimate").alias("known estimate"))
    same = F.col("lang").eqNullSafe(F.col("known lang")) & F.col("source").eqNullSafe(F.col("known source"))
    near = distance(vector(stats), F.col("known estimate")) <= MOST_DISTANCE
    return measured.join(known, same, "left").withColumn("passes", ~base_failed(stats) & F.coalesce(near, F.lit(True)))


def _measured(documents: DataFrame) -> DataFrame:
    return staged(documents.select("doc_id", "lang", "source", statistics_of("text").alias("stats")), "statistics")


def _estimates(measured: DataFrame) -> DataFrame:
    """Texts beyond the fixed limits are out already and don't count."""
    return fit_estimates(measured.where(~base_failed("stats")).select("lang", "source", vector("stats").alias("vector")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics, whether it fails the fixed limits, and whether it is kept."""
    measured = _measured(read_table(spark, folder, "documents"))
    return judged(measured, _estimates(measured), "stats").select(
        "doc_id", "stats.*", base_failed("stats").alias("base_failed"), F.col("passes").alias("kept")
    )


def keep_good_texts(documents: DataFrame) -> DataFrame:
    """The documents that pass all quality rules, with the columns they had.

    Null and empty texts have too few words to stay. A null language or source
    is one of its own, and repeated rows stay or go together.
    """
    estimates = _estimates(_measured(documents))
    measured = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"), "lang", "source", statistics_of("text").alias("stats")
    )
    return judged(measured, estimates, "stats").where("passes").select("document.*")
