"""Following parent links (copied-from chains) to their roots.

Every key points to a place further up its chain, at first its parent.  Each round lets it
point to where that place points, so the distance doubles: a chain of a thousand links takes
about ten rounds.  Each round is written to the shared state folder, so the plan does not
grow and a lost executor never forces a replay of earlier rounds.

Links may run in circles.  Each key also knows the least key on the way to its place.  If the
next stretch of the way has the same least key, the way has met itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erp_marts.sources.sinks import stage_copy


def _doubled(links: DataFrame) -> DataFrame:
    """``node``, the end ``to`` of its chain and the ``steps`` there, from links ``node``, ``to``.

    Where ``loops`` is set the chain has no end: ``to`` lies on a circle, and ``low`` is the
    least key on the way, which from ``to`` on is the whole circle.
    """
    state = links.select("node", "to", F.lit(1).cast("long").alias("steps"), F.col("to").alias("low"),
                         F.lit(False).alias("loops"), F.lit(False).alias("ended"))
    while True:
        onward = state.select(F.col("node").alias("to"), F.col("to").alias("far"), F.col("steps").alias("more"),
                              F.col("low").alias("next_low"), F.col("loops").alias("next_loops"),
                              F.col("ended").alias("next_ended"))
        met = F.col("loops") | F.coalesce("next_loops", F.lit(False)) | F.coalesce(F.col("low") == F.col("next_low"), F.lit(False))
        state = stage_copy(state.join(onward, "to", "left").select(
            "node", F.coalesce("far", "to").alias("to"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.least("low", "next_low").alias("low"), met.alias("loops"), F.coalesce("next_ended", F.lit(True)).alias("ended")), "chain_ways")
        if state.where("NOT ended AND NOT loops").isEmpty():
            return state


def _circles(links: DataFrame, leaders: DataFrame) -> DataFrame:
    """The keys ``at`` of each circle by their distance ``pos`` from its ``leader``, and its ``size``."""
    found = leaders.select("leader", F.col("leader").alias("at"), F.lit(0).cast("long").alias("pos"))
    known, distance = leaders.count(), 1
    while True:
        further = found.join(links.withColumnRenamed("node", "at"), "at").select(
            "leader", F.col("to").alias("at"), (F.col("pos") + distance).alias("pos"))
        found = stage_copy(found.unionByName(further).groupBy("leader", "at").agg(F.min("pos").alias("pos")), "circles")
        if (count := found.count()) == known:
            sizes = found.groupBy("leader").agg(F.count("*").alias("size"))
            return found.join(sizes, "leader")
        known, distance = count, distance * 2
        onward = links.toDF("to", "far")
        links = stage_copy(links.join(onward, "to").select("node", F.col("far").alias("to")), "circle_links")


def _around_circles(links: DataFrame, looping: DataFrame) -> DataFrame:
    """``node``, ``root`` and ``depth`` of keys whose chain runs into a circle.

    Such a chain ends before the first key that it would meet again.
    """
    own = stage_copy(links.join(looping.select("node"), "node", "left_semi"), "circle_links")
    leaders = (looping.select(F.col("to").alias("node")).distinct().join(looping.select("node", "low"), "node")
               .select(F.col("low").alias("leader")).distinct())
    circle = _circles(own, leaders)
    last = circle.select("leader", F.col("at").alias("root"), F.pmod(F.col("pos") + 1, "size").alias("pos"))
    ends = circle.join(last, ["leader", "pos"]).select(F.col("at").alias("to"), "root", (F.col("size") - 1).alias("around"))
    tails = _doubled(own.join(ends.select(F.col("to").alias("node")), "node", "left_anti"))
    return (tails.select("node", "to", "steps").unionByName(ends.select(F.col("to").alias("node"), "to", F.lit(0).alias("steps")))
            .join(ends, "to").select("node", "root", (F.col("steps") + F.col("around")).alias("depth")))


def follow_to_root(keys: DataFrame, links: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Root, depth and cycle flag of every key.

    ``keys`` holds the distinct keys; ``links`` maps a key to its parent key
    (columns ``p_<key>``).  A parent that is not itself a key ends the chain,
    as does a missing link.  If a parent is already on the path the walk stops
    before it and ``cycle`` is true.  Output: the key columns,
    ``root_<key>`` columns, ``depth`` (links followed) and ``cycle``.
    """
    k = list(key_cols)
    nodes = keys.select(F.struct(*k).alias("node"))
    # One parent per key, and only parents that exist as keys.
    parents = links.groupBy(F.struct(*k).alias("node")).agg(
        F.min(F.struct(*[F.col(f"p_{c}").alias(c) for c in k])).alias("to"))
    edges = stage_copy(
        parents.join(nodes, "node", "left_semi").join(nodes.withColumnRenamed("node", "to"), "to", "left_semi")
        .select("node", "to"), "chain_links")
    ways = _doubled(edges)
    found = ways.where("NOT loops").select("node", F.col("to").alias("root"), F.col("steps").alias("depth"),
                                           F.lit(False).alias("cycle"))
    looping = ways.where("loops")
    if not looping.isEmpty():
        found = found.unionByName(_around_circles(edges, looping).withColumn("cycle", F.lit(True)))
    root = F.coalesce("root", "node")
    return nodes.join(found, "node", "left").select(
        *[F.col(f"node.{c}").alias(c) for c in k], *[root[c].alias(f"root_{c}") for c in k],
        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"), F.coalesce("cycle", F.lit(False)).alias("cycle"))
