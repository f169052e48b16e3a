"""A Merkle manifest of a dataset: one digest that vouches for every document, and a proof for each of them.

Documents are leaves, in order of their key, of one tree per group (such as a
language); the groups' roots are the leaves of a last tree. Every node digests
up to eight nodes below it.

The trees are persistent. A changed document makes a new version of its tree by
*path copying*: only its ancestors are copied, everything else is shared with
the version before. Trees are cut into aligned blocks of 4,096 leaves. A task
builds one block and copies paths inside it; the version continues in the
block above, whose siblings were found the same way, up to the last root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from forgetrail.llm.small import broadcast_if_small
from forgetrail.sinks.intermediate import stored

FAN = 8
HEIGHT = 4

PATH = "array<struct<before:string,after:string>>"


def leaf_digest(columns: Iterable[Column]) -> Column:
    """SHA-256 of a document's fields: ``-`` for null, else the length in bytes, a colon and the value."""
    field = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


class Block:
    """An aligned part of a tree: its nodes by level, from the lowest to its top."""

    def __init__(self, nodes: pd.DataFrame, height: int):
        """A tree that fits into one block ends where one node remains; blocks of larger trees have equal heights."""
        self.levels = [nodes["node"].tolist()]
        while len(self.levels) <= height if nodes["n"].iloc[0] > FAN**height else len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([digest(*below[i:i + FAN]) for i in range(0, len(below), FAN)])

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def path(self, i: int) -> list[tuple[str, str]]:
        """The siblings before and after each node from lowest node ``i`` to the top."""
        found = []
        for level in self.levels[:-1]:
            start = i - i % FAN
            found.append(("".join(level[start:i]), "".join(level[i + 1:start + FAN])))
            i //= FAN
        return found


def copied_nodes(node: str, path: list[tuple[str, str]]) -> list[str]:
    """What a version with ``node`` in place of the former one doesn't share: the node and its ancestors, the new root last."""
    copies = [node]
    for before, after in path:
        copies.append(digest(before, copies[-1], after))
    return copies


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their position ``pos`` in their ``tree`` and the number ``n`` of nodes there.

    Rows are sorted into ranges, so a tree may span any number of tasks; the
    ranges' sizes give the positions. Equal rows may be split anywhere.
    """
    keys = ["tree", *order, "tie"]
    ranges = nodes.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = stored(ranges.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()).drop("tie"))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    whole, earlier = Window.partitionBy("tree"), Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("n")
    )
    placed = rows.join(broadcast_if_small(parts), ["tree", "part"])
    return placed.withColumn("pos", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _blocks(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.groupBy("tree", F.floor(F.col("pos") / FAN**height))


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top of every block of ``nodes`` (tree, pos, n, node), as nodes of the blocks above."""
    def top(block: pd.DataFrame) -> pd.DataFrame:
        block, size = block.sort_values("pos"), FAN**height
        return block.head(1).assign(pos=lambda b: b["pos"] // size, n=lambda b: -(-b["n"] // size), node=Block(block, height).top)

    return _blocks(nodes.select("tree", "pos", "n", "node"), height).applyInPandas(top, "tree string, pos long, n long, node string")


def _levels(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, again and again, until each tree has one node."""
    levels = [nodes]
    while not levels[-1].filter("n > 1").isEmpty():
        levels.append(stored(_tops(levels[-1], height)))
    return levels


def _paths(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``(tree, pos, subroot, root, path)`` of each node, given the same for the blocks they lie in."""
    def extend(block: pd.DataFrame, of: pd.DataFrame) -> pd.DataFrame:
        block, of = block.sort_values("pos"), of.iloc[0]
        tree = Block(block, height)
        upper = [(p["before"], p["after"]) for p in of["path"]]
        return pd.DataFrame({
            "tree": block["tree"], "pos": block["pos"], "subroot": of["subroot"], "root": of["root"], "path": [tree.path(i) + upper for i in range(len(block))],
        })

    blocks = _blocks(nodes.select("tree", "pos", "n", "node"), height).cogroup(above.groupBy("tree", "pos"))
    return blocks.applyInPandas(extend, f"tree string, pos long, subroot string, root string, path {PATH}")


def verify_documents(docs: DataFrame, fields: dict[str, Column], found: dict[str, Column], group: str = "lang", key: str = "doc_id", height: int = HEIGHT) -> DataFrame:
    """Builds the manifest of ``docs`` and checks what was found of each document against it.

    ``fields`` are the columns that a leaf vouches for, by name; ``found`` replaces
    some of them by what a later reader has in hand. Returns, per row: the key,
    ``leaf``, its group's ``subroot``, the ``root`` of all, ``proof_sha256`` (a
    digest of all siblings on the way to the root), ``folded_root`` (the root of
    the version that holds the found document) and ``verified``, whether it is
    the root. ``copied`` counts the nodes that this version doesn't share.

    Null fields have a mark of their own. Leaves ascend by key, null first, and
    by digest where keys repeat. Rows without a group form the first tree. An
    empty table has no rows and no root. Columns not named in ``fields`` don't
    matter. A task holds blocks of ``8**height`` leaves; the result doesn't depend on it.
    """
    leaves = stored(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("key"),
        leaf_digest(fields.values()).alias("node"), leaf_digest((fields | found).values()).alias("found"),
    ))
    levels = _levels(_numbered(leaves, ["key", "node"]), height)
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), "node")
    forest = _levels(_numbered(subroots, ["member"]), height)

    above = forest[-1].select("tree", "pos", F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"), F.array().cast(PATH).alias("path"))
    for level in reversed(forest[:-1]):
        above = _paths(level, above, height)
    above = forest[0].join(above.drop("tree", "subroot"), "pos").select(F.col("member").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("node").alias("subroot"), "root", "path")
    for level in reversed(levels[1:-1]):
        above = _paths(level, above, height)

    def check(block: pd.DataFrame, of: pd.DataFrame) -> pd.DataFrame:
        block, of = block.sort_values("pos"), of.iloc[0]
        tree = Block(block, height)
        upper = [(p["before"], p["after"]) for p in of["path"]]
        proofs, roots, copied = [], [], []
        for i, now in enumerate(block["found"]):
            path = tree.path(i) + upper
            copies = copied_nodes(now, path)
            proofs.append(digest(*(s for pair in path for s in pair)))
            roots.append(copies[-1])
            copied.append(len(copies))
        return pd.DataFrame({
            "key": block["key"], "leaf": block["node"], "subroot": of["subroot"], "root": of["root"],
            "proof_sha256": proofs, "folded_root": roots, "verified": [r == of["root"] for r in roots], "copied": copied,
        })

    kind = leaves.schema["key"].dataType.simpleString()
    blocks = _blocks(levels[0], height).cogroup(above.groupBy("tree", "pos"))
    checked = blocks.applyInPandas(check, f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean, copied int")
    return checked.withColumnRenamed("key", key)
