"""Trie of conversation prefixes: which conversations start alike, and how many tokens a shared prefix cache saves.

Every turn gets an id of fixed width, big-endian, so a conversation is one byte string, and byte order puts
conversations with a common start next to each other.  The strings are sorted over the cluster, and every task
builds adaptive radix trees over runs of them.  A node of the trie is a place in such a tree whose depth in bytes is a
whole number of turns.

A run's first and last strings share their starts with the runs beside it.  Nodes on these starts are built in several runs.
All their figures are sums, and each run counts what no other run counts, so adding them up gives whole nodes.
All other nodes are complete at once.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiscope.llm.tables import broadcast_if_small, pinned

WORD = r"[^\x20\x09-\x0D]+"
# A turn id: 12 bytes of a digest of role and text, then the text's number of words in 4 bytes.
DIGEST_BYTES, COUNT_BYTES = 12, 4
TURN_BYTES = DIGEST_BYTES + COUNT_BYTES
# Bytes of keys in one radix tree.
RUN_BYTES = 4 << 20

FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class RadixNode:
    """A node of an adaptive radix tree: the bytes that all keys below share, and children by next byte.

    Up to 16 children lie in sorted order, up to 48 behind an index of one byte each, and more in a full table.
    """
    __slots__ = ("path", "ends", "labels", "children")

    def __init__(self, path: bytes):
        self.path, self.ends = path, None
        self.labels: bytearray | None = bytearray()
        self.children: list[RadixNode | None] = []

    def get(self, byte: int) -> RadixNode | None:
        labels, children = self.labels, self.children
        if labels is None:
            return children[byte]
        if len(labels) == 256:
            return children[labels[byte] - 1] if labels[byte] else None
        at = bisect_left(labels, byte)
        return children[at] if at < len(labels) and labels[at] == byte else None

    def put(self, byte: int, child: RadixNode) -> None:
        """Set the child of a byte, and move to the next layout when this one is full."""
        labels, children = self.labels, self.children
        if labels is None:
            children[byte] = child
        elif len(labels) == 256:
            if labels[byte]:
                children[labels[byte] - 1] = child
            elif len(children) < 48:
                children.append(child)
                labels[byte] = len(children)
            else:
                self.children = [children[i - 1] if i else None for i in labels]
                self.labels = None
                self.children[byte] = child
        else:
            at = bisect_left(labels, byte)
            if at < len(labels) and labels[at] == byte:
                children[at] = child
            elif len(labels) < 16:
                labels.insert(at, byte)
                children.insert(at, child)
            else:
                index = bytearray(256)
                for i, label in enumerate(labels, 1):
                    index[label] = i
                self.labels = index
                self.put(byte, child)

    def items(self) -> list[tuple[int, RadixNode]]:
        """Children with their bytes, in byte order."""
        if self.labels is None:
            return [(byte, child) for byte, child in enumerate(self.children) if child is not None]
        if len(self.labels) == 256:
            return [(byte, self.children[i - 1]) for byte, i in enumerate(self.labels) if i]
        return list(zip(self.labels, self.children))


def common_bytes(a: bytes, b: bytes) -> int:
    """Length of the common start of two byte strings."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differ.bit_length() + 7) // 8


def insert(root: RadixNode, key: bytes, owner: int) -> None:
    """Add a key that belongs to ``owner``."""
    node, parent, byte, at = root, None, 0, 0
    while True:
        same = common_bytes(node.path, key[at:at + len(node.path)])
        if same < len(node.path):
            upper = RadixNode(node.path[:same])
            upper.put(node.path[same], node)
            node.path = node.path[same + 1:]
            parent.put(byte, upper)
            node = upper
        at += same
        if at == len(key):
            node.ends = node.ends or []
            node.ends.append(owner)
            return
        parent, byte = node, key[at]
        node = parent.get(byte)
        at += 1
        if node is None:
            node = RadixNode(key[at:])
            node.ends = [owner]
            parent.put(byte, node)
            return


def turn_nodes(root: RadixNode) -> Iterator[tuple[int, bytes, list[int]]]:
    """Depth in turns, last turn id and owners of every turn-aligned place of the tree, parents first, in key order."""
    path, todo = bytearray(), [(0, b"", root)]
    while todo:
        start, byte, node = todo.pop()
        del path[start:]
        path += byte
        path += node.path
        first = start // TURN_BYTES + 1 if start or byte else 0
        last = len(path) // TURN_BYTES
        for depth in range(first, last + 1):
            ends = node.ends if depth == last and len(path) % TURN_BYTES == 0 else None
            yield depth, bytes(path[(depth - 1) * TURN_BYTES:depth * TURN_BYTES]) if depth else b"", ends or []
        todo += [(len(path), bytes([b]), child) for b, child in reversed(node.items())]


def _decimal(owners: list[int]) -> bytes:
    return ",".join(map(str, owners)).encode()


def run_nodes(keys: list[tuple[bytes, int]], before: bytes | None, after: bytes | None) -> dict[str, list]:
    """The trie nodes of a run of sorted keys, given the keys next to the run.

    ``node`` is a digest of the whole prefix for nodes that another run has too, else null; ``parent`` likewise.
    """
    root = RadixNode(b"")
    for key, owner in keys:
        insert(root, key, owner)
    depths, parents, turns, owners, path = [], [], [], [], []
    for i, (depth, turn, ends) in enumerate(turn_nodes(root)):
        del path[depth:]
        parents.append(path[-1] if path else -1)
        path.append(i)
        depths.append(depth)
        turns.append(turn)
        owners.append(ends)
    total = len(depths)
    # The first key's places are the first ones, and ``path`` ends with the last key's.
    seen = -1 if before is None else common_bytes(before, keys[0][0]) // TURN_BYTES
    goes_on = -1 if after is None else common_bytes(after, keys[-1][0]) // TURN_BYTES
    shared = dict.fromkeys([*range(seen + 1), *path[:goes_on + 1]])
    later = set(path[:goes_on + 1])
    members = [len(ends) for ends in owners]
    least = [min(ends, default=None) for ends in owners]
    children, leaves, saved = [0] * total, [0] * total, [0] * total
    for i in range(total - 1, -1, -1):
        new = i > seen
        words = int.from_bytes(turns[i][DIGEST_BYTES:], "big")
        saved[i] += words * (members[i] - new)
        if not leaves[i] and children[i] == 0 and i not in later and (i + 1 == total or parents[i + 1] != i):
            leaves[i] = 1
        up = parents[i]
        if up >= 0:
            members[up] += members[i]
            leaves[up] += leaves[i]
            saved[up] += saved[i]
            children[up] += new
            least[up] = least[i] if least[up] is None else min(least[up], least[i])
    for i in sorted(shared):
        shared[i] = hashlib.md5((shared[parents[i]] if i else b"") + turns[i]).digest()
    ends = [_decimal(found) for found in owners]
    return {"node": [shared.get(i) for i in range(total)], "parent": [shared.get(i) for i in parents],
            "conv_id": least, "depth": depths, "turn": turns,
            "parent_conv_id": [None if up < 0 or up in shared else least[up] for up in parents],
            "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
            "ends": [end if i in shared else None for i, end in enumerate(ends)],
            "ends_sha256": [None if i in shared else hashlib.sha256(end).hexdigest() for i, end in enumerate(ends)]}


_NODE_TYPES = {"node": pa.binary(), "parent": pa.binary(), "conv_id": pa.int64(), "depth": pa.int64(), "turn": pa.binary(),
               "parent_conv_id": pa.int64(), **dict.fromkeys(FIGURES, pa.int64()), "ends": pa.binary(),
               "ends_sha256": pa.string(), "run": pa.int64()}
_NODE_SCHEMA = ("node binary, parent binary, conv_id long, depth long, turn binary, parent_conv_id long, "
                + ", ".join(f"{f} long" for f in FIGURES) + ", ends binary, ends_sha256 string, run long")


def ordered_turns(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, the ids of its turns in order, as hexadecimal text.

    Null turn numbers come first; rows of one turn number are ordered by turn id.  A null role or text is empty.
    Whole texts count, and repeated rows count each.  Rows without a conversation are left out.
    """
    said, by = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    digest = F.md5(F.concat_ws(":", F.length(by), by, said))
    turn_id = F.concat(F.substring(digest, 1, 2 * DIGEST_BYTES),
                       F.lpad(F.lower(F.hex(F.regexp_count(said, F.lit(WORD)))), 2 * COUNT_BYTES, "0"))
    ids = rows.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv_id"), F.struct(F.col(turn).alias("at"), turn_id.alias("id")).alias("turn"))
    return ids.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn"))["id"].alias("turns"))


def _runs(batches: Iterator[pa.RecordBatch], run_bytes: int) -> Iterator[list[tuple[bytes, int]]]:
    keys, size = [], 0
    for batch in batches:
        for key, owner in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if size > run_bytes:
                yield keys
                keys, size = [], 0
            keys.append((key, owner))
            size += len(key) + TURN_BYTES
    if keys:
        yield keys


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up consecutive rows of one node."""
    node, digest = None, None

    def finished() -> pa.RecordBatch:
        row = {**node, "ends_sha256": digest.hexdigest(), "ends": None}
        return pa.RecordBatch.from_arrays([pa.array([row[c]], t) for c, t in _NODE_TYPES.items()], names=list(_NODE_TYPES))

    for batch in batches:
        for row in batch.to_pylist():
            if node is None or row["node"] != node["node"]:
                if node is not None:
                    yield finished()
                node, digest, started = row, hashlib.sha256(row["ends"]), bool(row["ends"])
                continue
            for figure in FIGURES:
                node[figure] += row[figure]
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
            if row["ends"]:
                digest.update(b"," + row["ends"] if started else row["ends"])
                started = True
    if node is not None:
        yield finished()


def prefix_trie(conversations: DataFrame, run_bytes: int = RUN_BYTES) -> DataFrame:
    """One row per distinct start of the conversations, from the empty one (depth 0) on.

    ``conversations`` has ``conv_id`` and ``turns`` as :func:`ordered_turns` gives them; each row is a conversation, also
    one without turns.  A node's members are the conversations that start with it, and its subtree includes itself.

    ``conv_id`` is the smallest member and ``parent_conv_id`` that of the parent (null for the root).  ``n_convs`` counts
    members, ``n_children`` children, ``n_leaves`` the childless nodes of the subtree.  ``saved_tokens`` adds up, over
    the subtree, the words of each node's last turn times its members but one.  ``ends_sha256`` is the SHA-256 of the ids of
    the members that end here, ascending and joined by commas.  ``turn`` is the last turn's id.
    A tree holds about ``run_bytes`` of keys; the result does not depend on it.  An empty table has no nodes.  One conversation must fit a task's memory, at 16 bytes a turn.
    """
    spark = conversations.sparkSession
    keys = conversations.select(F.unhex(F.array_join("turns", "")).alias("key"), "conv_id")
    ordered = pinned(keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id"))
    # Two keys per partition: they tell each task what lies next to its part.
    edges = sorted(tuple(r) for r in ordered.groupBy(F.spark_partition_id().alias("part")).agg(
        F.min("key").alias("first"), F.max("key").alias("last")).collect())
    beside = {part: (edges[i - 1][2] if i else None, edges[i + 1][1] if i + 1 < len(edges) else None)
              for i, (part, _, _) in enumerate(edges)}
    shared = spark.sparkContext.broadcast({k: tuple(None if b is None else bytes(b) for b in v) for k, v in beside.items()})

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        before, after = shared.value.get(part, (None, None))
        waiting, number = None, 0
        for run in _runs(batches, run_bytes):
            if waiting:
                yield nodes_of(waiting, before, run[0][0], part, number)
                before, number = waiting[-1][0], number + 1
            waiting = run
        if waiting:
            yield nodes_of(waiting, before, after, part, number)

    def nodes_of(run, before, after, part, number) -> pa.RecordBatch:
        nodes = run_nodes(run, before, after)
        nodes["run"] = [(part << 32) + number] * len(nodes["depth"])
        return pa.RecordBatch.from_arrays([pa.array(nodes[c], t) for c, t in _NODE_TYPES.items()], names=list(_NODE_TYPES))

    nodes = pinned(ordered.mapInArrow(build, _NODE_SCHEMA))
    open_nodes = pinned(nodes.where("node is not null").repartition("node").sortWithinPartitions("node", "run")
                        .mapInArrow(_merged, _NODE_SCHEMA))
    names = broadcast_if_small(open_nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent")))
    every = nodes.where("node is null").unionByName(open_nodes)
    below_open = every.where("parent is not null").join(names, "parent").withColumn("parent_conv_id", F.col("of_parent"))
    return every.where("parent is null").unionByName(below_open.drop("of_parent")).select(
        "conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256", "turn")
