"""The prefix tree of conversations: which beginnings they share, and what sharing saves.

A node at depth d stands for a sequence of d turns with which at least one conversation
begins.  Every turn is reduced to a digest, so a conversation is a path of digests, and
the paths are sorted over the whole table.  The deepest nodes that neighbours share are
their longest common beginnings.  Taken from the deepest to the shallowest, each of these
joins two groups of neighbours, and every join is a node where the tree branches.

This runs in blocks of sorted paths.  Only the nodes on a block's first and last path can
have members in other blocks; everything else is finished there and then and only adds its
sums to the node above.  What the blocks know of the shared nodes is added up, and one pass
over these nodes alone, a few for each block, sums them up to the root.

Turns without a conversation key are left out.  A null role or text counts as empty.  Turns
of equal number (null first) stand in the order of their digests.  Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guidescope.llm.digests import joined_digests
from guidescope.session import materialize

# Bytes of a turn's digest.
WIDTH = 16
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def conversation_paths(turns: DataFrame, conversations: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv, path, sizes): the digests of a conversation's turns in order, and the code points of their texts."""
    role, text = (F.coalesce(name, F.lit("")) for name in (role, text))
    # The role's length keeps role and text apart.
    digest = F.md5(F.concat_ws(":", F.length(role), role, text))
    own = turns.select(F.col(key).alias("conv"), F.struct(F.col(turn), digest.alias("digest"), F.length(text).alias("size")).alias("turn"))
    # Conversations without turns have an empty path.
    known = own.unionByName(conversations.select(F.col(key).alias("conv")), allowMissingColumns=True).where("conv is not null")
    return known.groupBy("conv").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes")
    )


def shared_depth(a: bytes, b: bytes) -> int:
    """Turns with which both paths begin."""
    least = min(len(a), len(b))
    if a[:least] == b[:least]:
        return least // WIDTH
    depth = 0
    while a[depth : depth + WIDTH] == b[depth : depth + WIDTH]:
        depth += WIDTH
    return depth // WIDTH


class Forest:
    """The branching nodes and ends of one block of sorted paths.

    Node i is the end of conversation i until a deeper join makes it part of another node.
    Nodes with members at either edge of the block are open: their children leave their sums
    to the later pass, if open as well.
    """

    def __init__(self, convs: list, paths: list[bytes], sizes: list):
        self.convs, self.paths = convs, paths
        # Code points of each conversation's first texts.
        self.chars = [list(accumulate(own, initial=0)) for own in sizes]
        n = self.n = len(convs)
        self.depth = [len(path) // WIDTH for path in paths]
        self.members, self.least = [1] * n, list(convs)
        self.first, self.last = list(range(n)), list(range(n))
        self.children, self.leaves, self.saved = [0] * n, [0] * n, [0] * n
        self.above: list[int | None] = [None] * n
        self.same = list(range(n))
        self.join_all()

    def node(self, k: int) -> int:
        """The node that k has become part of."""
        while self.same[k] != k:
            self.same[k] = k = self.same[self.same[k]]
        return k

    def is_open(self, k: int) -> bool:
        return self.first[k] == 0 or self.last[k] == self.n - 1

    def new_node(self, depth: int, of: int) -> int:
        k = len(self.depth)
        for column, value in (
            (self.depth, depth), (self.members, 0), (self.least, self.least[of]), (self.first, self.first[of]), (self.last, self.last[of]),
            (self.children, 0), (self.leaves, 0), (self.saved, 0), (self.above, None), (self.same, k),
        ):
            column.append(value)
        return k

    def take_members(self, k: int, other: int) -> None:
        self.members[k] += self.members[other]
        self.least[k] = min(self.least[k], self.least[other])
        self.first[k], self.last[k] = min(self.first[k], self.first[other]), max(self.last[k], self.last[other])

    def saved_from(self, k: int, depth: int) -> int:
        """Code points saved below and at the turns of node k from ``depth`` on."""
        chars = self.chars[self.first[k]]
        return self.saved[k] + (self.members[k] - 1) * (chars[self.depth[k]] - chars[depth])

    def put_below(self, child: int, k: int) -> None:
        self.above[child] = k
        self.take_members(k, child)
        if not self.is_open(child):
            self.children[k] += 1
            self.leaves[k] += self.leaves[child] or 1
            self.saved[k] += self.saved_from(child, self.depth[k])

    def join_all(self) -> None:
        group = list(range(self.n))
        top = list(range(self.n))

        def find(i: int) -> int:
            while group[i] != i:
                group[i] = i = group[group[i]]
            return i

        edges = [shared_depth(a, b) for a, b in zip(self.paths, self.paths[1:])]
        for i in sorted(range(len(edges)), key=edges.__getitem__, reverse=True):
            depth, left, right = edges[i], find(i), find(i + 1)
            a, b = top[left], top[right]
            if self.depth[a] == depth == self.depth[b]:
                self.same[b] = a
                self.take_members(a, b)
                for column in (self.children, self.leaves, self.saved):
                    column[a] += column[b]
            elif self.depth[a] == depth:
                self.put_below(b, a)
            elif self.depth[b] == depth:
                self.put_below(a, b)
                a = b
            else:
                a, parts = self.new_node(depth, a), (a, b)
                for part in parts:
                    self.put_below(part, a)
            group[right], top[left] = left, a
        root = top[find(0)]
        if self.depth[root]:
            self.put_below(root, self.new_node(0, root))

    def rows(self, block: int):
        """Finished nodes, and what this block knows of the open ones, as rows of ``block_nodes``."""
        ends: dict[int, list[str]] = {}
        for i, conv in enumerate(self.convs):
            ends.setdefault(self.node(i), []).append(str(conv))
        names = {}
        for side, edge in enumerate(dict.fromkeys((0, self.n - 1))):
            state = hashlib.md5()
            for depth in range(self.depth[edge] + 1):
                state.update(self.paths[edge][(depth - 1) * WIDTH : depth * WIDTH] if depth else b"")
                names[edge, depth] = side, state.hexdigest()
        for k in range(len(self.depth)):
            if self.same[k] != k:
                continue
            above = self.above[k] if self.above[k] is None else self.node(self.above[k])
            start = 0 if above is None else self.depth[above] + 1
            end, members, least = self.depth[k], self.members[k], self.least[k]
            chars, ended = self.chars[self.first[k]], ",".join(ends[k]) if k in ends else None
            if self.is_open(k):
                edge = 0 if self.first[k] == 0 else self.n - 1
                for depth in range(start, end + 1):
                    side, name = names[edge, depth]
                    own = (self.children[k], self.leaves[k], self.saved[k], ended) if depth == end else (0, 0, 0, None)
                    yield least, depth, None, members, *own, name, (block, side, depth), chars[depth] - chars[depth - 1] if depth else 0
                continue
            leaves = self.leaves[k] or 1
            for depth in range(start, end + 1):
                parent, name = least, None
                if depth == start:
                    if self.is_open(above):
                        parent, name = None, names[0 if self.first[above] == 0 else self.n - 1, depth - 1][1]
                    else:
                        parent = self.least[above]
                children = self.children[k] if depth == end else 1
                own = children, leaves, self.saved_from(k, depth - 1), ended if depth == end else None
                yield least, depth, parent, members, *own, name, None, None


def block_nodes(paths: DataFrame) -> DataFrame:
    """The nodes of every block of sorted paths; those with ``rank`` are open and known in part.

    ``node`` names an open node, or the open one above a finished node.  ``ended`` lists the
    block's conversations that end at a node.
    """
    kind = paths.schema["conv"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in COUNTS)
    schema = f"conv {kind}, depth long, parent {kind}, {counts}, ended string, node string, rank struct<block:long,side:int,depth:long>, size long"
    names = [column.split()[0] for column in schema.split(", ")]

    def build(batches):
        # Blocks are numbered in the order of their paths.
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            if len(batch):
                forest = Forest(batch["conv"].tolist(), batch["path"].tolist(), batch["sizes"].tolist())
                yield pd.DataFrame(forest.rows(block), columns=names, dtype=object)
                block += 1

    return paths.repartitionByRange("path", "conv").sortWithinPartitions("path", "conv").mapInPandas(build, schema)


def open_nodes(parts: DataFrame) -> DataFrame:
    """The nodes shared by several blocks, finished: sums over each node's subtree.

    The rows come parents first, so that the nodes above the current one are all that is held.
    """
    whole = parts.groupBy("node").agg(
        F.min("rank").alias("rank"), F.min("conv").alias("conv"), F.first("size").alias("size"), *[F.sum(name).alias(name) for name in COUNTS]
    )
    names = ["conv", "depth", "parent", *COUNTS, "node"]
    # Blocks are sorted by path and conversation, so their lists follow each other.
    lists = parts.where("ended is not null").select("node", "rank", "ended").repartition("node").sortWithinPartitions("node", "rank")
    kinds = {field.name: field.dataType.simpleString() for field in parts.schema}

    def add_up(batches):
        held: list[list] = []

        def finish():
            conv, depth, parent, members, children, leaves, saved, node, size = held.pop()
            leaves, saved = leaves or 1, saved + (members - 1) * size
            if held:
                held[-1][5] += leaves
                held[-1][6] += saved
            return conv, depth, parent, members, children, leaves, saved, node

        for batch in batches:
            done = []
            for conv, depth, members, children, leaves, saved, node, size in batch.itertuples(index=False, name=None):
                while held and held[-1][1] >= depth:
                    done.append(finish())
                if held:
                    held[-1][4] += 1
                held.append([conv, depth, held[-1][0] if held else None, members, children, leaves, saved, node, size])
            yield pd.DataFrame(done, columns=names, dtype=object)
        if held:
            yield pd.DataFrame([finish() for _ in range(len(held))], columns=names, dtype=object)

    ordered = whole.repartition(1).sortWithinPartitions("rank").select("conv", "rank.depth", *COUNTS, "node", "size")
    summed = ordered.mapInPandas(add_up, ", ".join(f"{name} {kinds[name]}" for name in names))
    return summed.join(joined_digests(lists, "node", "ended", ","), "node", "left")


def prefix_tree(
    turns: DataFrame, conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per node: its smallest member, depth, parent, sizes, and who ends there.

    Columns: key, depth, parent_key (the parent's key, null at the root), n_convs (members),
    n_children, n_leaves (nodes without children in its subtree), saved_tokens (code points
    of texts that need not be stored again in its subtree), ends_sha256 (digest of the keys
    of the conversations that end there, ascending and joined by commas).
    ``conversations`` lists all keys, also those without turns.
    """
    nodes = materialize(block_nodes(conversation_paths(turns, conversations, key, turn, role, text)))
    shared = materialize(open_nodes(nodes.where("rank is not null")))
    # Nodes below finished ones get names that match nothing, so that they do not meet in one task.
    above = F.coalesce("node", F.concat_ws("/", "conv", "depth"))
    finished = (
        nodes.where("rank is null").withColumn("node", above)
        .join(shared.select("node", F.col("conv").alias("open_parent")), "node", "left")
        .withColumns({"parent": F.coalesce("parent", "open_parent"), "sha256": F.sha2(F.col("ended").cast("binary"), 256)})
    )
    return finished.select(shared.columns).union(shared).select(
        F.col("conv").alias(key), "depth", F.col("parent").alias(f"parent_{key}"), *COUNTS,
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
