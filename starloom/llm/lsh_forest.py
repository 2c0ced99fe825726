"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document's set holds its distinct word shingles, A-Z lower-cased, as 64-bit
hashes. Its signature has one smallest hash for each of many hash functions; two
sets agree on such a value as often as their similarity (intersection by union).

Each tree of the forest is one sorted order of all signatures, beginning with
values of its own. Sets that share a long prefix in an order stand next to each
other there. How long the prefix must be adapts to the region: it starts at
``LEAST_DEPTH`` values and grows where more than ``REGION_SETS`` sets share them,
so that dense regions give no more candidates a set than sparse ones. Two sets of
similarity 0.85 meet in at least one of the 16 orders but for 8 in a million
pairs. Members of a dense region are also compared with the region's centres.

Every candidate that matters is confirmed on the full sets. Only distinct sets take
part, so exact copies cost nothing more. Neighbours in a few orders are confirmed
first, and whatever they connect needs no further comparison. Nor do members and
centres whose parities prove them too different; see ``parities``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.tables import read_table, row_place, stored
from starloom.llm.text_blocks import TextBlock, text_blocks
from starloom.session import staged

SHINGLE_WORDS = 3
LEAST_PERCENT = 85
TREES = 16
LEAST_DEPTH = 4
MOST_DEPTH = 8
REGION_SETS = 8
#: Sets of each dense region that all its members are compared with.
CENTRES = 32
#: Of those, how many are confirmed first. Their links join most members, who then skip the others.
FIRST_CENTRES = 4
#: Orders whose direct neighbours are confirmed first.
FIRST_TREES = 3
#: 64-bit words of a set's parities.
PARITY_WORDS = 8
TASK_ROWS = 400_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTORS, _MASKS = np.random.default_rng(20).integers(0, 1 << 32, (2, TREES * LEAST_DEPTH), dtype=np.uint32)
_FACTORS |= 1


def shingle_sets(block: TextBlock, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of a block's texts, ascending within each text, and where each text begins.

    A text of fewer words is one shingle; one without words has none.
    """
    block.data = _LOWER[block.data]
    _, texts, hashes = block.windows(shingle_words, whole_if_shorter=True)
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return hashes[fresh], np.searchsorted(texts[fresh], np.arange(len(block) + 1))


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of smallest hashes for each set, none of which may be empty."""
    upper = (hashes >> np.uint64(32)).astype(np.uint32)
    values = [np.minimum.reduceat((upper ^ mask) * factor, offsets[:-1]) for factor, mask in zip(_FACTORS, _MASKS)]
    return np.stack(values, axis=1)


def parities(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of bits for each set, none of which may be empty: whether an odd number of its hashes fall on the bit.

    Hashes that two sets share cancel out, so the sets differ in at least as many
    hashes as bits. That proves many pairs too different without their full sets.
    """
    bits, words = np.uint64(1) << (hashes & np.uint64(63)), hashes >> np.uint64(6) & np.uint64(PARITY_WORDS - 1)
    return np.stack([np.bitwise_xor.reduceat(bits * (words == n), offsets[:-1]) for n in range(PARITY_WORDS)], axis=1)


def with_signatures(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, place, n_shingles, set_id, signature and parities of every document with a word in its text.

    ``documents`` is a stored table; ``place`` tells its rows apart. Documents with
    equal sets have equal ids of the set. Others have a null set_id and no shingles.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes, offsets = shingle_sets(block, shingle_words)
                sizes = np.diff(offsets)
                some = np.flatnonzero(sizes)
                ids, prints = np.zeros(len(block), np.int64), np.full(len(block), None, object)
                odd = np.zeros((len(some), PARITY_WORDS), np.uint64)
                if len(some):
                    starts = np.append(offsets[some], len(hashes))
                    ids[some] = (np.add.reduceat(hashes * (hashes >> np.uint64(7) | np.uint64(1)), starts[:-1]) ^ sizes[some].astype(np.uint64)).view(np.int64)
                    prints[some] = [row.tobytes() for row in signatures(hashes, starts).astype(">u4")]
                    odd = parities(hashes, starts)
                odd = pa.ListArray.from_arrays(pa.array(PARITY_WORDS * np.append(0, np.cumsum(sizes > 0)), pa.int32()), pa.array(odd.view(np.int64).ravel()))
                rows = batch.slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("place"), pa.array(sizes), pa.array(ids, mask=sizes == 0), pa.array(prints, pa.binary()), odd],
                    ["doc_id", "place", "n_shingles", "set_id", "signature", "parities"],
                )

    rows = documents.select("doc_id", row_place(documents).alias("place"), F.col("text").cast("binary").alias("text"))
    fields = "place struct<file: long, index: long>, n_shingles long, set_id long, signature binary, parities array<long>"
    return rows.mapInArrow(sign, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {fields}")


def region_neighbours(labels: np.ndarray, most: int = REGION_SETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidate pairs (i, j), i < j, among sorted rows of values, and the depth of every row's region.

    The depth is the fewest values, at least ``LEAST_DEPTH``, that a row shares
    with fewer than ``most`` other rows. It is paired with those, and every row with
    the next one if they agree in the least depth.
    """
    rows, longest = labels.shape
    differ = labels[1:] != labels[:-1]
    shared = np.where(differ.any(1), differ.argmax(1), longest)
    depth = np.full(rows, longest + 1)
    for d in range(longest, LEAST_DEPTH - 1, -1):
        region = np.concatenate(([0], np.cumsum(shared < d)))
        depth[np.bincount(region)[region] <= most] = d
    beside = np.flatnonzero(shared >= LEAST_DEPTH)
    first, second, common = [beside], [beside + 1], shared
    for step in range(2, min(most, rows)):
        common = np.minimum(common[:-1], shared[step - 1 :])
        found = np.flatnonzero(common >= depth[:-step])
        first.append(found)
        second.append(found + step)
    return np.concatenate(first), np.concatenate(second), depth


#: What a task finds in its run of an order: pairs (a, b); rows a of dense regions, with b the
#: levels at which the region is too dense; and the rows at the run's ends, for the runs beside it.
PAIR, FIRST_PAIR, DENSE, EDGE = range(4)
FOUND = "kind int, tree int, label binary, a long, size long, b long"


def _found(kind: int | np.ndarray, rows: pa.Table, a: np.ndarray, b: np.ndarray | None = None) -> pa.RecordBatch:
    kinds = np.broadcast_to(np.asarray(kind, np.int32), len(a))
    b = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b, pa.int64())
    columns = [pa.array(kinds), *(rows.column(c).combine_chunks() for c in ("tree", "label")), pa.array(a), rows.column("size").combine_chunks(), b]
    return pa.RecordBatch.from_arrays(columns, ["kind", "tree", "label", "a", "size", "b"])


def _compared_in_order(batches: Iterator[pa.RecordBatch], least_percent: int) -> Iterator[pa.RecordBatch]:
    """Everything that one sorted run of (tree, label, a, size) gives; see ``FOUND``."""
    last = head = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if last is None else [*last.to_batches(), batch])
        head = rows.slice(0, REGION_SETS) if head is None or head.num_rows < REGION_SETS else head
        last = rows.slice(max(0, rows.num_rows - REGION_SETS))
        tree, node, size = (rows.column(c).to_numpy() for c in ("tree", "a", "size"))
        i, j, depth = region_neighbours(np.frombuffer(b"".join(rows.column("label").to_pylist()), ">u4").reshape(-1, MOST_DEPTH))
        alike = 100 * np.minimum(size[i], size[j]) >= least_percent * np.maximum(size[i], size[j])
        i, j = i[alike], j[alike]
        kind = np.where((j == i + 1) & (tree[i] < FIRST_TREES), FIRST_PAIR, PAIR)
        yield _found(kind, rows.take(i), np.minimum(node[i], node[j]), np.maximum(node[i], node[j]))
        dense = np.flatnonzero(depth > LEAST_DEPTH)
        yield _found(DENSE, rows.take(dense), node[dense], depth[dense] - LEAST_DEPTH)
    if head is not None:
        for edge in (head, last):
            yield _found(EDGE, edge, edge.column("a").to_numpy())


def _found_in_orders(sets: DataFrame, least_percent: int) -> DataFrame:
    """``FOUND`` over all orders of the sets.

    The orders are cut into ranges of rows. Neighbours across a cut are found in a
    further pass over the rows beside the cuts, which are few.
    """
    twice = F.concat("signature", "signature")
    labels = [F.struct(F.lit(t).alias("tree"), F.substring(twice, 1 + 4 * LEAST_DEPTH * t, 4 * MOST_DEPTH).alias("label")) for t in range(TREES)]
    rows = sets.select(F.explode(F.array(*labels)).alias("of"), F.col("set_id").alias("a"), F.col("n_shingles").alias("size"))
    rows, count = rows.select("of.tree", "of.label", "a", "size"), sets.count() * TREES
    # Sets that agree in a whole label stand in another sequence in each order.
    order, found = ["tree", "label", F.xxhash64("tree", "a")], None
    while True:
        parts = math.ceil(count / TASK_ROWS)
        dealt = rows.repartitionByRange(parts, *order) if parts > 1 else rows.coalesce(1)
        compare = partial(_compared_in_order, least_percent=least_percent)
        out = staged(dealt.sortWithinPartitions(*order).mapInArrow(compare, FOUND), "neighbours")
        found = out if found is None else found.union(out)
        if parts <= 1:
            return found.where(F.col("kind") != EDGE)
        rows = out.where(F.col("kind") == EDGE).select("tree", "label", "a", "size").distinct()
        count = rows.count()


def neighbour_pairs(found: DataFrame) -> DataFrame:
    """(a, b, first) for the ids of sets beside each other in some order; ``first`` marks those to confirm before the others."""
    beside = found.where(F.col("kind") <= FIRST_PAIR)
    return beside.groupBy("a", "b").agg(F.max(F.col("kind") == FIRST_PAIR).alias("first"))


def dense_members(found: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of dense regions: tree, region, a, size, parities, and levels, by which centres are told.

    Many copies of one text with changes of their own are each closer to that text
    than to each other. It shares prefixes with others in more orders, and longer
    ones, than any copy does.
    """
    region = F.substring("label", 1, 4 * LEAST_DEPTH).alias("region")
    dense = found.where(F.col("kind") == DENSE).groupBy("tree", region, "a").agg(F.max("size").alias("size"), F.max("b").alias("depth"))
    dense = staged(dense, "dense")
    levels = dense.groupBy(F.col("a").alias("set_id")).agg(F.sum("depth").alias("levels")).join(sets.select("set_id", "parities"), "set_id")
    return dense.drop("depth").join(levels, F.col("a") == F.col("set_id")).drop("set_id")


def central_pairs(members: DataFrame, groups: DataFrame | None, centres: int, least_percent: int) -> DataFrame:
    """(a, b) for every member of a dense region and each of the region's ``centres`` that may be similar to it.

    Pairs that ``groups``, components found before, already connect are left out, and so
    are those that the members' parities, if given, prove too different. A group
    of near copies is a dense region in most orders, with much the same centres, so each
    member's centres are gathered over all orders before pairs are made.
    """
    if groups is None:
        members = members.withColumn("group", F.col("a"))
    else:
        members = members.join(groups, F.col("a") == F.col("node"), "left").withColumn("group", F.coalesce("root", "a")).drop("node", "root")
    lot = F.pmod(F.xxhash64("a"), F.lit(centres)).alias("lot")
    told = [c for c in ("a", "size", "group", "parities") if c in members.columns]
    best = members.groupBy("tree", "region", lot).agg(F.max(F.struct("levels", *told)).alias("best"))
    central = best.groupBy("tree", "region").agg(F.collect_list(F.struct(*(f"best.{c}" for c in told))).alias("centres"))
    alike = lambda c: 100 * F.least("size", c["size"]) >= least_percent * F.greatest("size", c["size"])
    wanted = lambda c: (c["group"] != F.col("group")) & alike(c)
    differing = lambda c: sum(F.bit_count(F.get("parities", F.lit(n)).bitwiseXOR(F.get(c["parities"], F.lit(n)))) for n in range(PARITY_WORDS))
    possible = lambda c: (100 + least_percent) * differing(c) <= (100 - least_percent) * (F.col("size") + c["size"])
    compared = (lambda c: wanted(c) & possible(c)) if "parities" in told else wanted
    same_region = (members["tree"] == central["tree"]) & (members["region"] == central["region"])
    met = members.join(central, same_region & F.exists("centres", wanted)).select("a", F.filter("centres", compared)["a"].alias("centres"))
    paired = met.groupBy("a").agg(F.flatten(F.collect_set("centres")).alias("centres")).select("a", F.explode(F.array_distinct("centres")).alias("centre"))
    return paired.select(F.least("a", "centre").alias("a"), F.greatest("a", "centre").alias("b")).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough. ``sets`` has set_id and shingles."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"of {name}"))
    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("of a", "of b"))
    total = F.size("of a") + F.size("of b") - shared
    return both.where(100 * shared >= least_percent * total).select("a", "b")


def full_sets(documents: DataFrame, places: DataFrame, shingle_words: int) -> DataFrame:
    """set_id and shingles of the rows of ``documents`` that ``places`` names."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes, offsets = shingle_sets(block, shingle_words)
                shingles = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("set_id").slice(block.first_row, len(block)), shingles], ["set_id", "shingles"])

    texts = documents.select(row_place(documents).alias("place"), F.col("text").cast("binary").alias("text"))
    return texts.join(places, "place").select("set_id", "text").mapInArrow(collect, "set_id long, shingles array<long>")


def near_duplicate_sets(documents: DataFrame, *, shingle_words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Every row's doc_id, n_shingles and component_id, the smallest doc_id in reach over similar sets; and kept.

    Two documents are linked if their sets' intersection has at least
    ``least_percent`` percent of their union. Documents without a word are linked
    with nothing and are their own component. Equal texts and repeated rows are in
    one component. Rows without an id are linked like others but name no component,
    so component_id is null only if no row in reach has an id. ``kept`` is true for
    the rows whose id is their component's. Further columns aren't read. An empty
    table gives no rows. The table is read twice; rows that come from no file are
    stored first.
    """
    documents = stored(documents, "documents")
    prints = staged(with_signatures(documents, shingle_words), "signatures")
    sets = staged(prints.where("set_id IS NOT NULL").dropDuplicates(["set_id"]).drop("doc_id"), "sets")
    found = _found_in_orders(sets, least_percent)
    beside, dense = staged(neighbour_pairs(found), "pairs"), staged(dense_members(found, sets), "members")
    wanted = beside.select(F.explode(F.array("a", "b")).alias("set_id")).union(dense.select("a")).distinct()
    full = staged(full_sets(documents, sets.select("set_id", "place").join(wanted, "set_id"), shingle_words), "shingles")
    first = beside.where("first").select("a", "b").union(central_pairs(dense, None, FIRST_CENTRES, least_percent)).distinct()
    links = staged(confirmed(first, full, least_percent), "links")
    groups = connected_components(links)
    root = lambda name: groups.select(F.col("node").alias(name), F.col("root").alias(f"root of {name}"))
    apart = F.coalesce("root of a", "a") != F.coalesce("root of b", "b")
    rest = beside.where("NOT first").join(root("a"), "a", "left").join(root("b"), "b", "left").where(apart).select("a", "b")
    rest = rest.union(central_pairs(dense, groups, CENTRES, least_percent)).distinct()
    groups = connected_components(confirmed(rest, full, least_percent).union(groups))
    members = prints.join(groups, prints.set_id == groups.node, "left").select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    first = members.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("first_id"))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    found = members.join(first, "root", "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and the smallest id of its group of near copies."""
    return near_duplicate_sets(read_table(spark, folder, "documents"))
