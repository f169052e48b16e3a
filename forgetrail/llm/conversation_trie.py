"""The prefix trie of conversations: which openings they share, and how much text training on the trie would save.

A node is a distinct sequence of first turns. Nodes are found by *truncation
peeling*: from the greatest depth down, conversations that end there join the
nodes that are left, everyone loses the last turn, and equal remainders become
one node of the next depth. What a node says of its subtree is complete when it
appears, so one pass finds and measures all nodes.

Conversations with the same turns are brought together first. The rest is
peeled in groups that share their first turns, of at most ``TOGETHER`` different
conversations each. Nodes with more below them are too many for one task but
few in number: what the groups found is summed for every such node above them.

Turns are compared by 128-bit digests, so texts are read once and not moved.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetrail.llm.small import broadcast_if_small
from forgetrail.sinks.intermediate import stored

TOGETHER = 2000
ID_RANGE = 512
NO_ENDS = hashlib.sha256(b"").hexdigest()


def gather_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` from one row per turn (conv_id, turn, role, text).

    Ordered by turn, null first, then role and text; null roles and texts become
    empty. Rows without a conversation are left out, repeated rows stay.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return gathered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))


def _prefix_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A digest of each conversation's first 0, 1, 2 ... turns."""
    for batch in batches:
        keys = []
        for turns in batch["turns"]:
            path = [b"root".ljust(16)]
            for turn in turns:
                path.append(hashlib.blake2b(path[-1] + turn, digest_size=16).digest())
            keys.append(path)
        yield pd.DataFrame({"conv_id": batch["conv_id"], "keys": keys, "chars": batch["chars"]})


def _ends(conversations: DataFrame) -> DataFrame:
    """``(key, conv_id, n, ends)`` per distinct conversation: smallest id, number, and a digest of the sorted ids.

    Ids are joined to strings in ranges, which Spark does in parallel for a
    conversation that occurs very often; the strings then stream through a hash.
    """
    ends = conversations.select(F.element_at("keys", -1).alias("key"), "conv_id")
    ranges = ends.groupBy("key", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    ranges = ranges.select("key", "range", F.get("ids", F.lit(0)).alias("conv_id"), F.size("ids").alias("n"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = hashed = None
        for batch in batches:
            rows = []
            for k, conv_id, n, ids in zip(batch["key"], batch["conv_id"], batch["n"], batch["ids"]):
                if k == key:
                    hashed.update(b"," + ids.encode())
                    total += n
                    continue
                if key is not None:
                    rows.append((key, first, total, hashed.hexdigest()))
                key, first, total, hashed = k, conv_id, n, hashlib.sha256(ids.encode())
            yield pd.DataFrame(rows, columns=["key", "conv_id", "n", "ends"])
        if key is not None:
            yield pd.DataFrame([(key, first, total, hashed.hexdigest())], columns=["key", "conv_id", "n", "ends"])

    return ranges.repartition("key").sortWithinPartitions("key", "range").mapInPandas(digests, "key binary, conv_id long, n long, ends string")


class Node:
    """A node with what is known of its subtree; ``at`` is a conversation that passes through it."""

    __slots__ = ("at", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends")

    def __init__(self, at: int):
        self.at, self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved, self.ends = at, None, 0, 0, 0, 0, NO_ENDS

    def join(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


def peel(keys: list, chars: list, ids: list[int], counts: list[int], ends: list[str], top: int) -> Iterator[tuple[int, int | None, Node]]:
    """``(depth, parent_conv_id, node)`` of all nodes from the greatest depth down to ``top``, whose nodes have no parent here."""
    ending: dict[int, list[int]] = {}
    for i, path in enumerate(keys):
        ending.setdefault(len(path) - 1, []).append(i)
    left: dict[bytes, Node] = {}
    for depth in range(max(ending, default=-1), top - 1, -1):
        nodes: dict[bytes, Node] = {}
        parents = []
        for child in left.values():
            parent = nodes.setdefault(keys[child.at][depth], Node(child.at))
            parent.join(child.conv_id, child.n_convs)
            parent.n_children += 1
            parent.n_leaves += child.n_leaves
            parent.saved += child.saved
            parents.append((child, parent))
        for i in ending.get(depth, ()):
            node = nodes.setdefault(keys[i][depth], Node(i))
            node.join(ids[i], counts[i])
            node.ends = ends[i]
        for node in nodes.values():
            node.n_leaves = node.n_leaves or 1
            node.saved += (node.n_convs - 1) * (int(chars[node.at][depth - 1]) if depth else 0)
        for child, parent in parents:
            yield depth + 1, parent.conv_id, child
        left = nodes
    for node in left.values():
        yield top, None, node


NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _peel_group(group: pd.DataFrame) -> pd.DataFrame:
    top = int(group["top"].iloc[0])
    keys = group["keys"].tolist()
    rows = [
        (n.conv_id, depth, parent, n.n_convs, n.n_children, n.n_leaves, n.saved, n.ends, list(keys[n.at][:top]) if depth == top else None, list(group["chars"].iloc[n.at][:top]) if depth == top else None)
        for depth, parent, n in peel(keys, group["chars"].tolist(), group["conv_id"].tolist(), group["n"].tolist(), group["ends"].tolist(), top)
    ]
    columns = [c.split()[0] for c in NODE.split(", ")] + ["above", "chars"]
    return pd.DataFrame(rows, columns=columns).astype({"parent_conv_id": "Int64"})


def _crowded_nodes(below: DataFrame) -> DataFrame:
    """Nodes with more below them than a task peels, from rows that each add to all nodes ``above`` them.

    A row is the top of a peeled group, or a conversation that ends at the last of ``above`` (``ends``).
    """
    last = F.col("level") == F.size("above") - 1
    rows = below.select("*", F.posexplode("above").alias("level", "key"))
    path = F.struct(F.slice("above", F.lit(1), F.col("level") + 1).alias("keys"), F.when(F.col("level") > 0, F.get("chars", F.col("level") - 1)).otherwise(F.lit(0)).alias("chars"))
    nodes = rows.select("*", path.alias("path")).groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("level").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.count_if(last & F.col("is_child")).alias("children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"),
        F.max(F.when(last & ~F.col("is_child"), F.col("ends_sha256"))).alias("ends"), F.any_value("path").alias("path"),
    )
    nodes = stored(nodes.select("*", F.get("path.keys", F.col("depth") - 1).alias("parent"), ((F.col("n_convs") - 1) * F.col("path.chars")).alias("own")))
    inner = nodes.select(F.explode("path.keys").alias("key"), "own").groupBy("key").agg(F.sum("own").alias("inner"))
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("crowded"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(inner, "key").join(children, "key", "left").join(parents, "parent", "left").select(
        "key", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", (F.col("children") + F.coalesce("crowded", F.lit(0))).alias("n_children"),
        "n_leaves", (F.col("saved") + F.col("inner")).alias("saved_tokens"), F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"),
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns of ``conversations`` (``conv_id`` and ``turns``, an array of role and text).

    ``conv_id`` is the smallest that begins so, ``depth`` the number of turns,
    ``parent_conv_id`` the same of the node without the last turn (null for the
    root, which has no turns); ``n_convs`` counts conversations, ``n_children``
    nodes one turn longer, ``n_leaves`` childless nodes in the subtree.
    ``saved_tokens`` is the text that the subtree holds once instead of once per
    conversation, in characters. ``ends_sha256`` digests the sorted ids of those
    that end here.

    Ids should be unique. Rows without an id are left out; null turns, roles and
    texts count as none or empty. No conversations, no nodes. Other columns are
    ignored. The turns of one conversation come together in a task as digests.
    """
    role, text = (lambda t, name=name: F.coalesce(t[name], F.lit("")) for name in ("role", "text"))
    turns = F.coalesce("turns", F.array())
    digests = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform(turns, lambda t: F.unhex(F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))).alias("turns"),
        F.transform(turns, lambda t: F.length(text(t)).cast("long")).alias("chars"),
    )
    paths = stored(digests.mapInPandas(_prefix_keys, "conv_id long, keys array<binary>, chars array<long>"))
    different = stored(_ends(paths).join(paths, "conv_id").drop("key"))

    nodes = different.select("conv_id", F.explode("keys").alias("key"))
    crowded = nodes.groupBy("key").count().filter(F.col("count") > TOGETHER).select("key")
    # Nodes above a crowded one are crowded, so their number is the depth down to which the path is too full.
    tops = nodes.join(broadcast_if_small(crowded), "key", "left_semi").groupBy("conv_id").agg(F.count("*").cast("int").alias("top"))
    placed = stored(different.join(tops, "conv_id", "left").withColumn("top", F.greatest(F.coalesce("top", F.lit(0)), F.lit(1))))

    # Small groups of one depth are peeled together.
    parts = math.ceil(different.count() / TOGETHER) or 1
    groups = placed.filter(F.size("keys") > F.col("top")).groupBy("top", F.pmod(F.xxhash64(F.get("keys", F.col("top"))), F.lit(parts)))
    peeled = stored(groups.applyInPandas(_peel_group, f"{NODE}, above array<binary>, chars array<long>"))
    ended = placed.filter(F.size("keys") <= F.col("top")).select(
        "conv_id", F.col("n").alias("n_convs"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"), F.col("ends").alias("ends_sha256"), F.col("keys").alias("above"), "chars", F.lit(False).alias("is_child")
    )
    is_top = F.col("above").isNotNull()
    tops = peeled.filter(is_top).select("conv_id", "n_convs", "n_leaves", "saved_tokens", "ends_sha256", "above", "chars", F.lit(True).alias("is_child"))
    upper = stored(_crowded_nodes(tops.union(ended)))
    # A root without any turns below it is its own leaf.
    upper_rows = upper.withColumn("n_leaves", F.greatest("n_leaves", (F.col("n_children") == 0).cast("long"))).drop("key")

    columns = [c.split()[0] for c in NODE.split(", ")]
    parents = broadcast_if_small(upper.select(F.col("key").alias("parent"), F.col("conv_id").alias("of")))
    first = peeled.filter(is_top).withColumn("parent", F.element_at("above", -1)).join(parents, "parent").withColumn("parent_conv_id", F.col("of"))
    return peeled.filter(~is_top).select(columns).union(first.select(columns)).union(upper_rows.select(columns))
