"""Parent-pointer hierarchies by pointer jumping: tops of chains, totals of teams.

Each member starts pointing at its parent. In every round a member not yet at
the top takes its target's pointer and adds its target's distance, so the
covered chain length doubles per round: a chain of depth d needs about
log2(d) rounds, each one distributed self-join of the members still on their
way. A member still unresolved after the pointers could have covered every
member sits on or leads into a cycle. Every round is checkpointed, so the plan
stays one join deep.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir


def _q(name: str):
    return F.col(f"`{name}`")


def chain_tops(
    members: DataFrame,
    key: str,
    parent: str,
    *,
    top_name: str = "top_manager_code",
    depth_name: str = "depth",
    end_name: str = "chain_end",
) -> DataFrame:
    """For every member: the top of its chain, the number of moves and how it ends.

    ``key`` must be unique. A chain ends at a member whose ``parent`` is NULL
    (``head``) or names no member (``unknown``); reaching a member twice is a
    ``cycle``, with NULL top and depth.
    """
    spark = members.sparkSession
    checkpoint_dir(spark)
    nodes = members.select(_q(key).alias("node"), _q(parent).alias("parent"))
    known = nodes.select(F.col("node").alias("__sl_known"))
    start = nodes.join(known, nodes["parent"] == known["__sl_known"], "left").select(
        "node",
        F.when(F.col("__sl_known").isNotNull(), F.col("parent")).otherwise(F.col("node")).alias("anc"),
        F.when(F.col("__sl_known").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.col("__sl_known").isNull().alias("done"),
        F.when(F.col("parent").isNull(), F.lit("head"))
        .when(F.col("__sl_known").isNull(), F.lit("unknown"))
        .alias("end"),
    )
    start = start.checkpoint(eager=True)
    finished, moving = start.where("done"), start.where("not done")
    left = moving.count()
    # Only members that are still moving can lie on a cycle.
    for _ in range(left.bit_length() + 1):
        if not left:
            break
        targets = finished.union(moving).select(
            F.col("node").alias("anc"), F.col("anc").alias("t_anc"), F.col("dist").alias("t_dist"), "done", "end"
        )
        moved = (
            moving.select("node", "anc", "dist")
            .join(targets, "anc")
            .select("node", F.col("t_anc").alias("anc"), (F.col("dist") + F.col("t_dist")).alias("dist"), "done", "end")
            .checkpoint(eager=True)
        )
        finished, moving = finished.union(moved.where("done")), moved.where("not done")
        left = moving.count()
    state = finished.union(moving)
    return state.select(
        F.col("node").alias(key),
        F.when(F.col("done"), F.col("anc")).alias(top_name),
        F.when(F.col("done"), F.col("dist")).cast("int").alias(depth_name),
        F.when(F.col("done"), F.col("end")).otherwise(F.lit("cycle")).alias(end_name),
    )


def _jumped(jumps: DataFrame) -> DataFrame:
    """Jumps of double length; those that would pass the end of a chain are gone.

    ``low`` is the smallest member among those that a jump starts from or passes.
    """
    onward = jumps.select(F.col("node").alias("anc"), F.col("anc").alias("next"), F.col("low").alias("next_low"))
    return (
        jumps.join(onward, "anc")
        .select("node", F.col("next").alias("anc"), F.least("low", "next_low").alias("low"))
        .checkpoint(eager=True)
    )


def _cycle_members(jumps: DataFrame) -> DataFrame:
    """(node, cycle) for every member on a cycle; a cycle is named by its smallest member.

    After at least as many steps as there are members, every chain that still
    goes on stands on its cycle, and together they stand on all of it.
    """
    steps, left = 1, jumps.count()
    while left and steps < left:
        jumps = _jumped(jumps)
        steps, left = 2 * steps, jumps.count()
    return jumps.join(jumps.select(F.col("anc").alias("node")).distinct(), "node", "left_semi").select(
        "node", F.col("low").alias("cycle")
    )


def team_totals(members: DataFrame, key: str, parent: str, values: Sequence[str]) -> DataFrame:
    """For every member: ``key`` and the sums of ``values`` over the member and all members below.

    ``key`` must be unique and the values not null. A member counts once per
    team; those on a cycle are all below each other and share one team. Totals
    over the members less than 2^k levels below grow by those of the members
    exactly 2^k levels below, so no pairs of members and managers are listed.
    """
    checkpoint_dir(members.sparkSession)
    nodes = members.select(_q(key).alias("node"), _q(parent).alias("anc"), *map(_q, values)).checkpoint(eager=True)
    jumps = nodes.join(nodes.select(F.col("node").alias("anc")), "anc", "left_semi").select(
        "node", "anc", F.col("node").alias("low")
    ).checkpoint(eager=True)
    cycles = _cycle_members(jumps).checkpoint(eager=True)
    # Without the steps along a cycle, what is left are trees.
    jumps = jumps.join(cycles, "node", "left_anti").checkpoint(eager=True)
    sums = [F.sum(_q(v)).cast(members.schema[v].dataType).alias(v) for v in values]
    totals = nodes.select("node", *map(_q, values))
    while not jumps.isEmpty():
        below = jumps.join(totals, "node").groupBy(F.col("anc").alias("node")).agg(*sums)
        totals = totals.union(below).groupBy("node").agg(*sums).checkpoint(eager=True)
        jumps = _jumped(jumps)
    on_cycle = totals.join(cycles, "node")
    shared = on_cycle.select("node", "cycle").join(on_cycle.groupBy("cycle").agg(*sums), "cycle")
    return (
        totals.join(cycles, "node", "left_anti")
        .unionByName(shared.drop("cycle"))
        .select(F.col("node").alias(key), *map(_q, values))
    )
