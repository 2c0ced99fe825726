"""A text-quality classifier from learned subword vectors.

Every word and every run of three and four bytes (letters, marks and the spaces
between words) has a learned vector, found by its hash. So has the way in which a
word comes again: how far back the text had it last, and whether the word before
came again at the same distance. A document is the sum of the mean vectors of
these four families, and a softmax over two outputs turns that into a score.
Vectors and outputs are trained together by stochastic gradient descent in numpy.

Training uses a bounded number of labelled documents, so it costs the same at
every corpus size. Since the output is linear in the mean, each vector's share of
it is computed once, and scoring a document only averages one number per subword.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import read_table
from starloom.llm.text_blocks import TextBlock, mixed, text_blocks

BUCKET_BITS = 16
FAMILIES = 4
VECTOR_SIZE = 8
MOST_EXAMPLES = 3000
EPOCHS = 12
LEARNING_RATE = 1.0
HELD_OUT_OF = 3


def _recurrences(block: TextBlock, words: np.ndarray) -> np.ndarray:
    """For each word a number for how far back it last occurred in its text; 0 if it is new there."""
    texts = np.repeat(np.arange(len(block)), block.word_counts)
    keys = words ^ mixed(texts.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    back = np.zeros(len(words), np.int64)
    same = keys[order[1:]] == keys[order[:-1]]
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    alike = np.zeros(len(words), bool)
    alike[1:] = (back[1:] == back[:-1]) & (back[1:] > 0)
    return np.where(back > 0, 2 * np.log2(np.maximum(back, 1)).astype(np.int64) + 2 + alike, 0)


def subwords(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each family, the hash buckets of all its subwords and where each text's begin."""
    words = block.word_hashes()
    yield (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), block.word_offsets
    yield (_recurrences(block, words) + (3 << BUCKET_BITS)).astype(np.int32), block.word_offsets
    data = block.data.astype(np.uint32)
    data[block.data < 33] = 32
    for family, size in ((1, 3), (2, 4)):
        if len(data) >= size:
            runs = data[: len(data) - size + 1].copy()
            for k in range(1, size):
                runs |= data[k : len(data) - size + 1 + k] << np.uint32(8 * k)
            places = np.arange(len(runs))
            ends = np.repeat(block.offsets[1:], np.diff(block.offsets))[: len(runs)]
            inside = places + size <= ends
            buckets = ((runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32) + (family << BUCKET_BITS)
            kept = np.concatenate(([0], np.cumsum(inside)))
            yield buckets[inside], kept[np.minimum(block.offsets, len(runs))]


def subword_counts(texts: pa.Array) -> pa.Array:
    """The distinct subwords of each text and how often each occurs, as pairs of 32-bit numbers."""
    found = []
    for block in text_blocks(texts):
        families = list(subwords(block))
        for k in range(len(block)):
            own = np.concatenate([buckets[at[k] : at[k + 1]] for buckets, at in families])
            found.append(np.stack(np.unique(own, return_counts=True)).astype("<i4").tobytes())
    return pa.array(found, pa.binary())


def _shares(buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each subword's share of its family in one text."""
    family = buckets >> BUCKET_BITS
    return (counts / np.bincount(family, counts)[family]).astype(np.float32)


def train(examples: list[tuple[bytes, int]], seed: int = 0) -> np.ndarray:
    """What each subword adds to the log-odds of label 1, and last the bias, from counted subwords and labels."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (FAMILIES << BUCKET_BITS, VECTOR_SIZE)).astype(np.float32) / VECTOR_SIZE
    outputs, bias = np.zeros((VECTOR_SIZE, 2), np.float32), np.zeros(2, np.float32)
    counted = [(np.frombuffer(c, "<i4").reshape(2, -1), label) for c, label in examples]
    counted = [(c[0], _shares(*c), label) for c, label in counted if c.shape[1]]
    steps = EPOCHS * max(1, len(counted))
    for step in range(EPOCHS * len(counted)):
        if step % len(counted) == 0:
            order = random.permutation(len(counted))
        buckets, shares, label = counted[order[step % len(counted)]]
        rate = LEARNING_RATE * (1 - step / steps)
        mean = shares @ vectors[buckets]
        logits = mean @ outputs + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[label] -= 1
        back = outputs @ error
        outputs -= rate * np.outer(mean, error)
        bias -= rate * 0.1 * error
        vectors[buckets] -= rate * shares[:, None] * back
    return np.append(vectors @ (outputs[:, 1] - outputs[:, 0]), bias[1] - bias[0]).astype(np.float32)


def fit(documents: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> np.ndarray:
    """Train on at most ``most_examples`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and a label of 0 or 1; other rows are left out. The
    sample's subwords are gathered in one task, which returns the trained weights.
    Without any labelled text every weight is 0 and every score 0.5.
    """
    chosen = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("doc_id", "label")).limit(most_examples)
    counts = F.arrow_udf(subword_counts, "binary").asNondeterministic()
    examples = documents.where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", counts(F.col("text").cast("binary")).alias("counts"), F.col("label").cast("int").alias("label")
    )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(r for b in batches for r in zip(*(b.column(k).to_pylist() for k in range(3))))
        yield pa.RecordBatch.from_arrays([pa.array([train([r[1:] for r in rows]).tobytes()], pa.binary())], ["weights"])

    weights = examples.repartition(1).mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(weights[0]["weights"], np.float32) if weights else np.zeros((FAMILIES << BUCKET_BITS) + 1, np.float32)


def score(spark: SparkSession, weights: np.ndarray, text: str) -> Column:
    """The probability of label 1 for a text column; an empty or null text has that of no subwords at all."""
    shared = spark.sparkContext.broadcast(weights)

    def scores(texts: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for block in text_blocks(texts):
            total = np.zeros(len(block))
            for buckets, at in subwords(block):
                sums = np.concatenate(([0.0], np.cumsum(shared.value[buckets], dtype=np.float64)))
                total += (sums[at[1:]] - sums[at[:-1]]) / np.maximum(np.diff(at), 1)
            parts.append(1 / (1 + np.exp(-(total + shared.value[-1]))))
        return pa.array(np.concatenate(parts))

    return F.arrow_udf(scores, "double").asNondeterministic()(F.col(text).cast("binary"))


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_OF == 1, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's text; labels of held-out ids are never learned."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = fit(documents, labels.where(~held_out(F.col("doc_id"))))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(spark, weights, "text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
