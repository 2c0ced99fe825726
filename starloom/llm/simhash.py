"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A fingerprint has 64 bits; bit i is set if it is set in more than half of the
XXH64 hashes of the document's shingles. Two fingerprints that differ in at
most 2 r bits share a variant: a 64-bit value within r bits of both. So every
distinct fingerprint is hashed to all its variants, and fingerprints that meet
on one are verified and linked.

Instead of every variant, only the distinct leading bits of a fingerprint's
variants are shuffled, with the fingerprint. The task that gets one value of
the leading bits makes the variants that begin with it, a bounded number at a
time, and returns links to one fingerprint of each local component, never all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import connected_components, local_roots
from starloom.llm.tables import extended_schema, read_table, row_place, stored
from starloom.llm.text_blocks import as_bytes
from starloom.session import staged

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42
BITS = 64
GROUP_FINGERPRINTS = 50_000
VARIANTS_AT_ONCE = 1 << 22
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, A-Z lower-cased; a text without words has 0.

    Repeated shingles count each time; a text of fewer words is one shingle.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 14):
        rows = hashes[part : part + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns of ``documents`` other than text, and ``fingerprint`` as a signed 64-bit number."""
    kept = [c for c in documents.columns if c != "text"]

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in as_bytes(batch.column("text"))]
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.array(values, np.uint64).view(np.int64))], [*kept, "fingerprint"])

    texts = documents.select(*kept, F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(prints, extended_schema(documents, kept, "fingerprint long"))


@lru_cache(maxsize=256)
def _flips(bits: int, count: int) -> np.ndarray:
    """Every 64-bit value with exactly ``count`` of its lowest ``bits`` bits set."""
    return np.array([sum(1 << i for i in c) for c in combinations(range(bits), count)], np.uint64)


def ball(bits: int, radius: int) -> int:
    """How many values lie within ``radius`` flips of one in ``bits`` bits."""
    return sum(comb(bits, k) for k in range(radius + 1))


def meeting_pairs(
    values: np.ndarray, owners: np.ndarray, budget: np.ndarray, bits: int, at_once: int = VARIANTS_AT_ONCE
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of owners that meet on a variant: one of each variant's owners with every other.

    That one has flips to spare, if any has. With an odd distance only such an
    owner is sure to be close to all others, and every close pair meets on a
    variant that one of the two reaches with flips to spare.

    ``values`` agree above their lowest ``bits`` bits, of which each may still
    flip ``budget``. Too many variants are made in two halves, by the next bit.
    """
    sizes = np.array([ball(bits, r) for r in range(int(budget.max(initial=0)) + 1)])
    if len(values) < 2:
        return
    if sizes[budget].sum() > at_once and bits:
        bit = np.uint64(1 << (bits - 1))
        side, may_flip = (values & bit) != 0, budget > 0
        for near in (side, ~side):
            far = ~near & may_flip
            yield from meeting_pairs(
                np.concatenate([values[near], values[far] ^ bit]),
                np.concatenate([owners[near], owners[far]]),
                np.concatenate([budget[near], budget[far] - 1]),
                bits - 1, at_once,
            )
        return
    variants, of, spent = [], [], []
    for flips in range(len(sizes)):
        able = budget >= flips
        masks = _flips(bits, flips)
        variants.append((values[able][:, None] ^ masks).ravel())
        of.append(np.repeat(owners[able], len(masks)))
        spent.append(np.repeat(budget[able] == flips, len(masks)))
    variants, of, spent = np.concatenate(variants), np.concatenate(of), np.concatenate(spent)
    ordered = np.sort(variants)
    met = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(met):
        return
    seen = np.zeros(1 << 20, bool)
    place = lambda v: ((v * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
    seen[place(met)] = True
    likely = np.flatnonzero(seen[place(variants)])
    likely = likely[np.lexsort((spent[likely], variants[likely]))]
    same = np.concatenate(([False], variants[likely[1:]] == variants[likely[:-1]]))
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(likely))))
    yield of[likely[first[same]]], of[likely[same]]


def leading_bits(fingerprints: int, radius: int) -> int:
    """Leading bits to shuffle on, so that a group has a bounded number of fingerprints on average."""
    return next(k for k in range(6, BITS) if fingerprints * ball(k, radius) <= GROUP_FINGERPRINTS << k)


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of ``prints`` within ``most_bits`` of each other.

    Not every close pair is returned, but every close pair is connected.
    """
    radius = (most_bits + 1) // 2
    lead = leading_bits(prints.count(), radius)
    rest = np.uint64(BITS - lead)
    masks = np.concatenate([_flips(lead, k) for k in range(radius + 1)])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 4096):
                values = np.asarray(batch.column(0))[part : part + 4096]
                groups = (values.view(np.uint64) >> rest)[:, None] ^ masks
                yield pa.RecordBatch.from_arrays(
                    [pa.array(groups.ravel().view(np.int64)), pa.array(np.repeat(values, len(masks)))], ["lead", "fingerprint"]
                )

    def link(group: pa.Table) -> pa.Table:
        values = np.unique(group.column("fingerprint").to_numpy()).view(np.uint64)
        start = np.uint64(group.column("lead")[0].as_py())
        budget = radius - np.bitwise_count((values >> rest) ^ start).astype(np.int64)
        below = values & np.uint64((1 << int(rest)) - 1)
        root = np.arange(len(values))
        for a, b in meeting_pairs(below, root.copy(), budget, int(rest)):
            close = np.bitwise_count(values[a] ^ values[b]) <= most_bits
            joined = np.unique(root[a[close]] * len(values) + root[b[close]])
            root = local_roots(len(values), joined // len(values), joined % len(values))[root]
        linked = np.flatnonzero(root != np.arange(len(values)))
        signed = values.view(np.int64)
        return pa.table({"a": signed[linked], "b": signed[root[linked]]})

    return prints.mapInArrow(spread, "lead long, fingerprint long").groupBy("lead").applyInArrow(link, "a long, b long")


def near_duplicate_groups(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """(fingerprint, root, component_id) for every distinct fingerprint of a stored table.

    ``prints`` has columns doc_id and fingerprint. The component's id is the
    smallest doc_id that can be reached over links of at most ``most_bits``
    bits; null only if none of its documents has an id. The root is one
    fingerprint of the component.
    """
    first = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(fingerprint_links(first.select("fingerprint"), most_bits))
    rooted = first.join(roots, first.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(ids, "root").select("fingerprint", "root", "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hex and the smallest id of its group of near copies."""
    prints = staged(with_fingerprints(read_table(spark, folder, "documents").select("doc_id", "text")), "simhash")
    return prints.join(near_duplicate_groups(prints), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each group, the row with the smallest doc_id stays.

    Ids come before nulls, and rows with equal ids are told apart by their place in
    the table. All texts without a word are near copies of each other. The table
    is read twice; rows that come from no file are stored first.
    """
    documents = stored(documents, "documents")
    row = row_place(documents)
    prints = staged(with_fingerprints(documents.select(row.alias("row"), "doc_id", "text")), "simhash")
    members = prints.join(near_duplicate_groups(prints), "fingerprint")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    kept = members.groupBy("root").agg(F.min(rank).alias("first")).select(F.col("first.row").alias("kept row"))
    return (
        documents.withColumn("own row", row)
        .join(kept, F.col("own row") == F.col("kept row"), "left_semi")
        .select(*(F.col(f"`{c}`") for c in documents.columns))
    )
