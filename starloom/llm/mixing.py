"""Mixing sources to target weights along a low-discrepancy schedule.

Each source's documents are shuffled into one stream of words and cut into
blocks of equal size. The schedule has one slot per block to take. Slots are
the cells of [0, 1) that the sources' cumulative weights divide among them, in
the order in which van der Corput's sequence (bits of the position, reversed)
visits them, so that every stretch of the schedule holds the sources in nearly
their target proportions. The k-th slot of a source takes the k-th block of its
stream, starting over when the stream ends; the last slot takes only the words
that are still missing to the target.

Ranks and running sums are taken within chunks of bounded size and completed
with sums over chunks, so a source that holds most rows is still spread over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import WORD_PATTERN, read_table, row_place, stored
from starloom.session import staged

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 1024
CHUNK_ROWS = 50_000


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Words to take from each source, given one row per source with its ``source_size``.

    Sources in code-point order, null last, get the ``weights`` in turn and
    share the sum of all sizes by weight. No target exceeds ``most_repeats``
    times the source's size; what is above goes to the others by weight. With
    sources ordered by size per weight, the level reached if exactly those
    before a source are full rises up to the true level and falls after it, so
    the largest of these levels is the true one.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room_per_weight", "source_no")
    before, everything = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    room = F.col("source_size") * most_repeats
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sizes.withColumn("source_no", F.row_number().over(in_turn) - 1)
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("source_no") % len(weights) + 1))
        .withColumn("room_per_weight", room / F.col("weight"))
        .withColumn("level", left / open_weight)
        .withColumn("target", F.least(room.cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def running_sum(rows: DataFrame, value: str, group: str, chunk: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over earlier rows of the group, by chunk and then by order."""
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, chunk).agg(F.sum(value).alias("chunk_sum")).select(
        group, chunk, F.coalesce(F.sum("chunk_sum").over(earlier), F.lit(0)).alias("chunk_start")
    )
    return (
        rows.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(starts, [group, chunk])
        .withColumn(name, F.col(name) + F.col("chunk_start"))
        .drop("chunk_start")
    )


def reversed_bits(value: Column, bits: int) -> Column:
    """The lowest ``bits`` bits of a number in reverse order."""
    return F.conv(F.reverse(F.lpad(F.bin(value), bits, "0")), 2, 10).cast("long")


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """One row per slot: its position, source_no, block of the source's stream, and words to take."""
    whole = F.floor("target").cast("long")
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    rest = F.expr("IF(source_size = 0, 0, words % source_size)")
    planned = (
        sources.withColumn("words", whole)
        .withColumn("blocks", blocks)
        .withColumn("rest", rest)
        .withColumn("slots", F.expr(f"IF(source_size = 0, 0, words div source_size * blocks + CAST(ceil(rest / {block_words}) AS LONG))"))
        .withColumn("cells_end", F.sum("slots").over(Window.orderBy("source_no")))
        .where("slots > 0")
    )
    cells = planned.agg(F.coalesce(F.max("cells_end"), F.lit(0))).first()[0]
    bits = max(1, int(cells).bit_length())
    ranges = planned.withColumn(
        "cell_chunk", F.explode(F.expr(f"sequence((cells_end - slots) div {CHUNK_ROWS}, (cells_end - 1) div {CHUNK_ROWS})"))
    )
    slots = (
        sources.sparkSession.range(cells)
        .withColumn("cell_chunk", F.expr(f"id div {CHUNK_ROWS}"))
        .join(ranges, "cell_chunk")
        .where("id >= cells_end - slots AND id < cells_end")
        .withColumn("position", reversed_bits(F.col("id"), bits))
        .withColumn("one", F.lit(1))
        .withColumn("position_chunk", F.expr(f"position div {CHUNK_ROWS}"))
        .select("source_no", "position", "position_chunk", "one", "blocks", "slots", "rest")
    )
    last = f"rank = slots - 1 AND rest % {block_words} > 0"
    return running_sum(slots, "one", "source_no", "position_chunk", ["position"], "rank").select(
        "position",
        "source_no",
        F.expr("rank % blocks").alias("block"),
        F.expr(f"IF({last}, rest % {block_words}, {block_words})").alias("slot_words"),
    )


def sized_documents(documents: DataFrame) -> DataFrame:
    """row, doc_id, source, size in words and a shuffled place per document, stored for repeated reads.

    ``row`` is the document's place in its file. A null or empty text has size 0,
    and a null source is a source of its own.
    """
    documents = stored(documents, "documents")
    return staged(
        documents.select(
            row_place(documents).alias("row"),
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit("mix"), "doc_id", "text").alias("place"),
        ),
        "mix-sizes",
    )


def mixed_documents(
    sized: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """The targets of the sources, and the mix itself: the part of a document that each slot takes.

    The mix has one row per document, block and slot with the number of words
    taken; a document that no slot takes has one row without a position. A
    document without words takes no part, but keeps its row. Rows that agree in
    every column may stand in for one another.
    """
    sources = staged(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats),
        "mix-sources",
    )
    chunk_bits = min(24, max(7, (sized.count() // CHUNK_ROWS).bit_length()))
    numbered = sized.join(sources.select(F.col("source").alias("known"), "source_no"), F.col("source").eqNullSafe(F.col("known"))).drop("known")
    streams = running_sum(
        numbered.withColumn("chunk", F.shiftrightunsigned("place", 64 - chunk_bits)),
        "size", "source_no", "chunk", ["place", "row"], "start",
    )
    pieces = streams.withColumn(
        "block", F.explode_outer(F.expr(f"IF(size > 0, sequence(start div {block_words}, (start + size - 1) div {block_words}), NULL)"))
    )
    first = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    end = F.least(F.col("start") + F.col("size") - F.col("block") * block_words, F.coalesce("slot_words", F.lit(0)))
    mix = pieces.join(schedule(sources, block_words), ["source_no", "block"], "left").select(
        "row", "doc_id", "size", "source_no", "position",
        F.coalesce(F.greatest(end - first, F.lit(0)), F.lit(0)).cast("long").alias("words"),
    )
    return sources, mix


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its size, its source's size and target, the words that the mix takes of it, and the first slot that does."""
    sources, mix = mixed_documents(sized_documents(read_table(spark, folder, "documents")))
    taken = mix.groupBy("row", "doc_id", "size", "source_no").agg(
        F.sum("words").alias("taken"), F.min(F.when(F.col("words") > 0, F.col("position"))).alias("first_position")
    )
    return taken.join(sources, "source_no").select("doc_id", "size", "source_size", "target", "taken", "first_position")


def keep_mixed(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents as the mix takes them: one row for each time, in the order of the schedule.

    A document is repeated as often as the mix takes its words, rounded to whole
    documents; only where a source's target ends inside one does this differ
    from the mix. Each time stands where the schedule first comes to it, so every
    stretch of the rows holds the sources near their target shares. Documents without words are left out. The table is read twice; rows that come from no file
    are stored first.
    """
    documents = stored(documents, "documents")
    _, mix = mixed_documents(sized_documents(documents), block_words=block_words)
    taken = mix.where("words > 0").groupBy("row", "size").agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_list("position")).alias("positions")  # one for each block of the document and time
    )
    times = taken.where("taken * 2 >= size").withColumn("times", F.expr("CAST(floor(taken / size + 0.5) AS INT)")).select(
        F.col("row").alias("mixed row"),
        F.explode(F.expr("transform(sequence(0, times - 1), n -> positions[CAST(n * size(positions) div times AS INT)])")).alias("mixed position"),
    )
    return (
        documents.withColumn("own row", row_place(documents))
        .join(times, F.col("own row") == F.col("mixed row"))
        .orderBy("mixed position", "own row")
        .select(*(F.col(f"`{c}`") for c in documents.columns))
    )
