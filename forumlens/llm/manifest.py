"""Merkle manifest of a dataset: one digest for all rows and a short proof for each.

Every tree node is labelled with the interval of leaf ranks that it covers, so
ancestors are the nodes whose intervals hold a leaf's rank, and the siblings of
a node are what its parent's interval covers besides the node's own. Eight
levels of a tree are kept together in buckets of up to 256 neighbouring nodes.
A bucket is climbed in one task and then meets only the one bucket above it,
which keeps the top of a tree from becoming a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.ordering import numbered
from forumlens.llm.storage import stored

#: Levels of a tree that one bucket spans; it holds up to 2 ** LEVELS nodes of its lowest level.
LEVELS = 8
_NO_PATH = "array<struct<digest:string,before:boolean>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row in lower-case hex: each value with its length in bytes, ``-`` for a null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def merkle_manifest(rows: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """Add the digests above every row: ``subroot``, ``root`` and ``path``.

    The ``leaf`` digests of a ``group`` are hashed in pairs, by ascending
    ``key``, until one is left, the group's ``subroot``; a last one without a
    partner is hashed alone. The subroots, by ascending group, are hashed to the
    ``root`` in the same way. ``path`` holds one entry per level from the leaf to
    the root: the sibling's digest (null without one) and whether it comes
    before. A null group is a group of its own, the first one. Rows that repeat a
    key are leaves of their own, by ascending digest. Columns of ``rows`` with the
    names of the new ones are replaced. An empty table has no rows and no root.
    """
    rows = rows.drop("subroot", "root", "path")
    item = F.struct(*(F.col(f"`{name}`") for name in rows.columns)).alias("item")
    leaves = numbered(rows.select(F.col(f"`{group}`").alias("tree"), F.col(f"`{key}`").alias("key"),
                                  F.col(f"`{leaf}`").alias("digest"), item), ["key", "digest"], ["tree"])
    trees = _climbed(leaves)
    tops = trees[-1].select(F.col("tree").alias("item"), F.col("top.digest").alias("digest"))
    crown = _climbed(numbered(tops, ["item"]).withColumn("tree", F.lit(0)))
    root = crown[-1].select("tree", F.lit(0).cast("long").alias("lo"), F.lit(None).cast("string").alias("subroot"),
                            F.col("top.digest").alias("root"), F.array().cast(_NO_PATH).alias("path"))
    groups = _descended(crown, root).select(
        F.col("item").alias("tree"), F.lit(0).cast("long").alias("lo"), F.col("digest").alias("subroot"), "root", "path")
    return _descended(trees, groups).select("item.*", "subroot", "root", "path")


def proof_digests(path: Column) -> Column:
    """The siblings' digests of a path one after another, from the leaf's to the one below the root."""
    return F.concat_ws("", F.transform(path, lambda step: step["digest"]))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    def up(digest: Column, step: Column) -> Column:
        sibling = F.coalesce(step["digest"], F.lit(""))
        return F.sha2(F.when(step["before"], F.concat(sibling, digest)).otherwise(F.concat(digest, sibling)), 256)

    return F.aggregate(path, leaf, up)


def _climbed(leaves: DataFrame) -> list[DataFrame]:
    """Buckets of all trees, from those that hold the leaves up to the one at the top of each tree.

    A bucket has ``levels``, the nodes of each of its levels as (lo, hi, digest),
    and ``top``, its one node on the highest. Lower trees pass through the upper
    buckets as a single node.
    """
    tallest = leaves.agg(F.max("total")).first()[0] or 1
    nodes = leaves.select("tree", "total", F.col("position").alias("lo"), (F.col("position") + 1).alias("hi"), "digest", "item")
    buckets = []
    while True:
        below = LEVELS * len(buckets)
        height = F.when(F.col("total") > 1, F.length(F.bin(F.col("total") - 1))).otherwise(0)
        climb = F.greatest(F.least(height - below, F.lit(LEVELS)), F.lit(0))
        held = (nodes.groupBy("tree", "total", F.shiftright("lo", below + LEVELS).alias("bucket"))
                .agg(F.sort_array(F.collect_list(F.struct("lo", "hi", "digest", *(["item"] if not buckets else [])))).alias("held")))
        levels = F.aggregate(F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), climb),
                             F.array(F.transform("held", lambda n: F.struct(n["lo"], n["hi"], n["digest"]))), _with_parents)
        held = held.withColumn("levels", levels).withColumn("top", F.element_at(F.element_at("levels", -1), 1))
        buckets.append(stored(held.drop("bucket"), "buckets"))
        if tallest <= 1 << (below + LEVELS):
            return buckets
        nodes = buckets[-1].select("tree", "total", "top.*")


def _with_parents(levels: Column, _: Column) -> Column:
    """Add the level above the last one: each node covers the intervals of two neighbours, or of one left over."""
    last = F.element_at(levels, -1)

    def parent(i: Column) -> Column:
        left, right = F.get(last, 2 * i), F.get(last, 2 * i + 1)
        return F.struct(left["lo"].alias("lo"), F.coalesce(right["hi"], left["hi"]).alias("hi"),
                        F.sha2(F.concat(left["digest"], F.coalesce(right["digest"], F.lit(""))), 256).alias("digest"))

    return F.concat(levels, F.array(F.transform(F.sequence(F.lit(0), F.floor((F.size(last) - 1) / 2).cast("int")), parent)))


def _descended(buckets: list[DataFrame], above: DataFrame) -> DataFrame:
    """Follow the trees down from ``above`` (tree, lo, subroot, root, path) and return their leaves with whole paths."""
    for held in reversed(buckets):
        above = above.select(F.col("tree").alias("__tree"), F.col("lo").alias("__lo"), "subroot", "root", F.col("path").alias("upper"))
        met = held.join(above, F.col("tree").eqNullSafe(F.col("__tree")) & (F.col("top.lo") == F.col("__lo")))
        node = F.posexplode("held").alias("place", "node")
        above = met.select("tree", "subroot", "root", "upper", "levels", node).select(
            "tree", "node.*", "subroot", "root", F.concat(_siblings(F.col("levels"), F.col("place")), "upper").alias("path"))
    return above


def _siblings(levels: Column, place: Column) -> Column:
    """For each level that a bucket's lowest node climbs, what the parent's interval covers besides the node's own."""
    def sibling(level: Column) -> Column:
        nodes, at = F.get(levels, level), F.call_function("shiftright", place, level)
        node, parent = F.get(nodes, at), F.get(F.get(levels, level + 1), F.call_function("shiftright", at, F.lit(1)))
        before = parent["lo"] < node["lo"]
        other = F.when(before, F.get(nodes, at - 1)).when(node["hi"] < parent["hi"], F.get(nodes, at + 1))
        return F.struct(other["digest"].alias("digest"), before.alias("before"))

    return F.transform(F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), F.size(levels) - 1), sibling)
