"""Merkle tree over the rows of a dataset, with a proof for every row.

The rows of each group form a tree in key order, and the groups' roots form a
tree above them, so one hash vouches for the whole dataset.  A row's proof is
the siblings on its way up: with them and the row alone, anyone can recompute
the root.

Rows are dealt to blocks of ``fanout ** BLOCK_LEVELS`` consecutive leaves, and
each block hashes its own subtree.  The levels above come from a butterfly
exchange: in round r every block meets the ``fanout - 1`` blocks whose number
differs in digit r alone.  They swap the roots they hold and each of them
hashes the same ancestor, so that every block learns its siblings on the way up
and needs no second pass down.  Blocks missing from the last group of a tree
take part as empty ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitetally.llm.common import read_table, stored

FANOUT = 2
#: Levels of the tree inside one block, so 4096 leaves for the usual fanout.
BLOCK_LEVELS = 12
#: Rounds of the exchange after which the blocks are written, so that few are repeated after a loss.
ROUNDS_A_WRITE = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<array<string>>"


def field(value: Column) -> Column:
    """A value with its length in bytes in front, or ``-`` for NULL, so that fields can't run together."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_hash(values: Sequence[Column]) -> Column:
    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def levels(leaves: Sequence[str], fanout: int, height: int | None) -> list[list[str]]:
    """Nodes of a subtree level by level: ``height`` levels above the leaves, or up to a single node."""
    out = [list(leaves)]
    while len(out[-1]) > 1 if height is None else len(out) <= height:
        nodes = out[-1]
        out.append([hashlib.sha256("".join(nodes[i:i + fanout]).encode()).hexdigest()
                    for i in range(0, len(nodes), fanout)])
    return out


def sibling_steps(tree: list[list[str]], fanout: int) -> list[str]:
    """For each leaf, level by level, the siblings before it and after it: ``before/after;before/after``."""
    steps = []
    for nodes in tree[:-1]:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        steps.append([f"{''.join(run[:k])}/{''.join(run[k + 1:])}" for run in runs for k in range(len(run))])
    return [";".join([step[i // fanout**level] for level, step in enumerate(steps)]) for i in range(len(tree[0]))]


def as_path(steps: Column) -> Column:
    """Array of (before, after) from the text form, which leaves Python faster than nested arrays."""
    return F.when(steps == "", F.array().cast(PATH)).otherwise(
        F.transform(F.split(steps, ";"), lambda step: F.split(step, "/")))


def numbered(leaves: DataFrame, fanout: int, block_levels: int) -> DataFrame:
    """Leaves with their place in their tree, its block, and whether the block is the whole tree."""
    order = ["tree", "id", "leaf"]
    rows = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "merkle-rows")
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    block = fanout**block_levels
    parts = parts.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first"))
                         .alias("shift"), (F.sum("n").over(tree) <= block).alias("alone"))
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).withColumn(
        "block", F.floor(F.col("place") / block)).drop("part", "at", "shift")


def exchange(nodes: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """The root of each tree and the path to it from each of its nodes (tree, block, node).

    Columns: tree, block, node (now the root) and path (siblings before and
    after, level by level).
    """
    powers = F.array(*[F.lit(fanout**k) for k in range(62 // max(1, (fanout - 1).bit_length()))])
    trees = nodes.groupBy("tree").agg(F.count("*").alias("blocks")).withColumn(
        "rounds", F.size(F.filter(powers, lambda p: p < F.col("blocks"))))
    trees = stored(trees.withColumn("full", F.element_at(powers, F.col("rounds") + 1)), "merkle-trees")
    missing = trees.where("blocks < full").select("tree", "rounds", F.explode(
        F.sequence("blocks", F.col("full") - 1)).alias("block"), F.lit(None).cast("string").alias("node"))
    state = nodes.join(trees.select("tree", "rounds"), "tree").select("tree", "rounds", "block", "node").union(
        missing.select("tree", "rounds", "block", "node")).withColumn("path", F.array().cast(PATH))

    for r in range(trees.agg(F.max("rounds")).first()[0] or 0):
        stride, going = fanout**r, F.col("rounds") > r  # trees with fewer levels stay as they are
        met = state.groupBy(
            "tree", "rounds",
            F.when(going, F.floor(F.col("block") / (stride * fanout))).otherwise(F.col("block")).alias("group"),
            F.when(going, F.col("block") % stride).alias("lane")).agg(
            F.sort_array(F.collect_list(F.struct("block", "node", "path"))).alias("all"))
        each = met.select("tree", "rounds", "all", F.explode("all").alias("own"))

        def joined(chosen: Callable[[Column], Column]) -> Column:
            """Roots of the chosen members run together; empty blocks have none."""
            return F.array_join(F.transform(F.filter("all", chosen), lambda x: x["node"]), "")

        everything = joined(lambda x: F.lit(True))
        step = F.array(joined(lambda x: x["block"] < F.col("own.block")),
                       joined(lambda x: x["block"] > F.col("own.block")))
        state = each.select(
            "tree", "rounds", "own.block",
            F.when(~going, F.col("own.node")).when(everything != "", F.sha2(everything, 256)).alias("node"),
            F.when(going, F.concat("own.path", F.array(step))).otherwise(F.col("own.path")).alias("path"))
        if r % ROUNDS_A_WRITE == ROUNDS_A_WRITE - 1:
            state = stored(state, "merkle-exchange")
    return state.join(trees.select("tree", "blocks"), "tree").where("block < blocks").select(
        "tree", "block", "node", "path")


def grow(leaves: DataFrame, fanout: int, block_levels: int) -> tuple[DataFrame, DataFrame]:
    """``leaves`` (tree, id, leaf, and more text columns) with root and path there, and all roots (tree, root)."""
    # the key's own type decides the order; as text it passes through Python unchanged
    rows = stored(numbered(leaves, fanout, block_levels).withColumn("id", F.col("id").cast("string")), "merkle-leaves")

    def subtree(block: pd.DataFrame) -> list[list[str]]:
        return levels(block["leaf"], fanout, None if block["alone"].iloc[0] else block_levels)

    def top(block: pd.DataFrame) -> pd.DataFrame:
        return block[["tree", "block"]].head(1).assign(node=subtree(block.sort_values("place"))[-1])

    def paths(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        return block[kept].assign(inner=sibling_steps(subtree(block), fanout))

    kept = ["tree", "block", *[c for c in leaves.columns if c != "tree"]]
    schema = ", ".join(f"{c} {'long' if c == 'block' else 'string'}" for c in kept)
    blocks = stored(rows.select("tree", "block", "alone", "place", "leaf").groupBy("tree", "block").applyInPandas(
        top, "tree string, block long, node string"), "merkle-blocks")
    above = stored(exchange(blocks, fanout), "merkle-roots").withColumnRenamed("node", "root")
    grown = rows.groupBy("tree", "block").applyInPandas(paths, f"{schema}, inner string").join(
        above, ["tree", "block"]).withColumn("path", F.concat(as_path(F.col("inner")), "path")).drop("inner", "block")
    return grown, above.where("block = 0").select("tree", "root")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step[0], node, step[1]), 256))


def prove(docs: DataFrame, fields: Sequence[str] = FIELDS, group: str = "lang", key: str = "doc_id",
          claim: dict[str, Column] | None = None, fanout: int = FANOUT,
          block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Hash, root and proof of every row of ``docs``.

    Columns: id (the key), leaf, claimed, subroot (root of the row's group),
    root, path.  ``path`` holds, level by level, the siblings before and after the
    row's ancestor.  ``claimed`` is the hash of the row with the values of ``claim``
    (by field) instead of its own, for checks against another copy of the data.

    Within a group rows are ordered by key, NULL first, and equal keys by hash.
    Rows without a group form one of their own, before the others.  Repeated rows
    are leaves of their own.  Other columns don't count.  An empty table gives an
    empty result.
    """
    own = {c: F.col(f"`{c}`") for c in fields}
    tree = F.coalesce(F.concat(F.lit("1"), F.col(f"`{group}`").cast("string")), F.lit("0"))
    changed = row_hash(list((own | claim).values())) if claim else F.lit(None)
    leaves = stored(docs.select(tree.alias("tree"), F.col(f"`{key}`").alias("id"), row_hash(list(own.values())).alias(
        "leaf"), changed.cast("string").alias("claimed")), "merkle-hashes")
    grown, subroots = grow(leaves, fanout, block_levels)
    above, _ = grow(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("leaf")),
                    fanout, block_levels)
    above = above.select(F.col("id").alias("tree"), F.col("root").alias("whole"), F.col("path").alias("upper"))
    return grown.join(above, "tree").select(
        F.col("id").cast(leaves.schema["id"].dataType).alias("id"), "leaf",
        F.coalesce("claimed", "leaf").alias("claimed"), F.col("root").alias("subroot"),
        F.col("whole").alias("root"), F.concat("path", "upper").alias("path"))


def manifest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashes of every document, and a check against a copy with some character counts changed.

    In the copy every seventh document or so, by a checksum of its id, says that it
    has one character more.
    """
    picked = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    altered = F.when(picked, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    proofs = prove(read_table(spark, data_dir, "documents"), claim={"n_chars": altered})
    return proofs.withColumn("folded_root", fold(F.col("claimed"), F.col("path"))).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root",
        F.sha2(F.array_join(F.flatten("path"), ""), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
