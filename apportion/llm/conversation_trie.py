"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Every distinct sequence of first turns is a node.  Conversations are dealt to shards in
the order of their turns, so each node covers neighbouring rows.  A shard holds its
conversations as padded matrices of turn numbers, sorts their rows, marks where a row
leaves the path of the row before it, and sums up every node of every depth between
such marks.  Only nodes that reach over the edge of a shard are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from apportion.sources.workspace import ensure_checkpointing

WIDTH = 16
ID_BYTES = 16
ROWS_OUT = 50_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
# A node that reaches over an edge has a key, the digest of its turns, and lists its ends; its children name that key.
PARTS = f"{NODES}, shard int, key binary, parent_key binary, ends string"


def _turn_id() -> Column:
    """128 bits of a digest that tells role and text apart."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * ID_BYTES))


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, ids and sizes (code points) of its turns in order."""
    turn = F.struct("turn", _turn_id().alias("id"), F.length(F.coalesce("text", F.lit(""))).alias("size"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")), allowMissingColumns=True)
    grouped = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return grouped.select("conv_id", F.col("t.id").alias("ids"), F.col("t.size").alias("sizes"))


class Shard:
    """The nodes of neighbouring conversations.

    ``before`` and ``after`` say how many first turns the first and last conversation
    share with the neighbours outside; -1 stands for no neighbour.
    """

    def __init__(self, conv_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, sizes: np.ndarray, before: int, after: int):
        self.ids, turn_numbers = ids, np.unique(ids, return_inverse=True)[1].astype(np.int32)
        self.numbers = np.append(turn_numbers, np.int32(len(ids)))  # the last one pads, and sorts behind all others
        self.lengths, self.offsets = lengths, np.cumsum(lengths) - lengths
        order = self._sorted(np.argsort(conv_ids, kind="stable"))
        self.conv_ids, self.lengths, self.offsets = conv_ids[order], lengths[order], self.offsets[order]

        # One entry per conversation and depth, from 0, the root.
        self.first = np.cumsum(self.lengths + 1) - (self.lengths + 1)
        self.row = np.repeat(np.arange(len(order)), self.lengths + 1)
        self.depth = np.arange(len(self.row)) - self.first[self.row]
        new = self._new_nodes()
        new[: self.lengths[0] + 1] = np.arange(self.lengths[0] + 1) > before
        self._aggregate(new, sizes)
        self._find_open(before, after)

    def _matrix(self, rows: np.ndarray, column: int) -> np.ndarray:
        """Turn numbers of the rows from ``column`` on, padded to WIDTH columns."""
        columns = column + np.arange(WIDTH)
        places = self.offsets[rows, None] + columns
        return self.numbers[np.where(columns < self.lengths[rows, None], places, len(self.ids))]

    def _sorted(self, order: np.ndarray) -> np.ndarray:
        """Rows by their turns, longer ones first among those that agree, then by conv_id.

        Runs from the last columns to the first, each time over the rows that reach them.
        """
        for column in reversed(range(0, int(self.lengths.max()), WIDTH)):
            reach = self.lengths[order] > column
            rows = order[reach]
            order = np.concatenate([rows[np.lexsort(self._matrix(rows, column).T[::-1])], order[~reach]])
        return order

    def _new_nodes(self) -> np.ndarray:
        """For each entry, whether its row is the first with this path."""
        new = np.zeros(len(self.row), bool)
        left = np.zeros(len(self.conv_ids), bool)
        for column in range(0, int(self.lengths.max()), WIDTH):
            rows = np.flatnonzero(self.lengths > column)
            matrix = self._matrix(rows, column)
            changed = np.ones((len(rows), WIDTH + 1), bool)
            changed[:, 0] = left[rows]
            changed[1:, 1:] = matrix[1:] != matrix[:-1]
            changed = np.logical_or.accumulate(changed, axis=1)
            left[rows] = changed[:, -1]
            columns = column + np.arange(WIDTH)
            inside = columns < self.lengths[rows, None]
            new[(self.first[rows, None] + columns + 1)[inside]] = changed[:, 1:][inside]
        return new

    def _aggregate(self, new: np.ndarray, sizes: np.ndarray) -> None:
        """Sum up the entries of each node; entries of one depth stand together."""
        last = self.first + self.lengths
        size = np.zeros(len(new), np.int64)
        below = self.depth > 0
        size[below] = sizes[(self.offsets[self.row] + self.depth - 1)[below]]
        repeated = np.where(new, 0, size)
        running = np.cumsum(repeated)
        ends = self.depth == self.lengths[self.row]
        children = np.append(new[1:], False) & ~ends

        by_depth = np.argsort(self.depth, kind="stable")
        depths = self.depth[by_depth]
        heads = new[by_depth] | (np.diff(depths, prepend=-1) > 0)
        starts = np.flatnonzero(heads)
        self.node = np.empty(len(new), np.int64)
        self.node[by_depth] = np.cumsum(heads) - 1

        def total(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values[by_depth].astype(np.int64), starts)

        self.sums = {
            "conv_id": np.minimum.reduceat(self.conv_ids[self.row][by_depth], starts),
            "depth": depths[starts],
            "n_convs": total(np.ones(len(new), np.int64)),
            "n_children": total(children),
            "n_leaves": total(new[last][self.row]),
            "saved_tokens": total(running[last][self.row] - running + repeated),
        }
        head = by_depth[starts]
        self.parent = np.where(self.depth[head] > 0, self.node[head - 1], -1)
        # The conversations that end at a node are its last entries, in ascending order.
        stops = np.append(starts[1:], len(new))
        self.end_ids, self.end_spans = self.conv_ids[self.row][by_depth], np.stack([stops - total(ends), stops], axis=1)

    def _find_open(self, before: int, after: int) -> None:
        """Keys of the nodes that a neighbour outside shares."""
        self.keys: dict[int, bytes] = {}
        for row, shared in ((0, before), (len(self.conv_ids) - 1, after)):
            digest = hashlib.sha256()
            for depth in range(min(shared, int(self.lengths[row])) + 1):
                if depth:
                    digest.update(self.ids[self.offsets[row] + depth - 1].ljust(ID_BYTES, b"\0"))
                self.keys[int(self.node[self.first[row] + depth])] = digest.digest()

    def batches(self, shard: int) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(self.parent), ROWS_OUT):
            nodes = range(at, min(at + ROWS_OUT, len(self.parent)))
            part = {name: pa.array(values[nodes.start : nodes.stop], pa.int64()) for name, values in self.sums.items()}
            parents = self.parent[nodes.start : nodes.stop].tolist()
            known = [None if p < 0 or p in self.keys else int(self.sums["conv_id"][p]) for p in parents]
            part["parent_conv_id"] = pa.array(known, pa.int64())
            ends = [",".join(map(str, self.end_ids[a:b].tolist())) for a, b in self.end_spans[nodes.start : nodes.stop]]
            keys = [self.keys.get(n) for n in nodes]
            part["ends_sha256"] = pa.array([None if k else hashlib.sha256(e.encode()).hexdigest() for k, e in zip(keys, ends)], pa.string())
            part["shard"] = pa.array([shard] * len(nodes), pa.int32())
            part["key"] = pa.array(keys, pa.binary())
            part["parent_key"] = pa.array([self.keys.get(p) for p in parents], pa.binary())
            part["ends"] = pa.array([e if k else None for k, e in zip(keys, ends)], pa.string())
            yield pa.RecordBatch.from_pydict({name: part[name] for name in (c.strip().split()[0] for c in PARTS.split(","))})


def _edges(sharded: DataFrame) -> dict[int, tuple[int, int]]:
    """For every shard, how many first turns its first and last conversation share with the next outside.

    Two numbers per shard come to the driver, and one row per shard meets in a task.
    """
    ends = sharded.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    differs = F.zip_with("low", F.lag("high").over(Window.orderBy("shard")), lambda a, b: F.when(a.eqNullSafe(b), 0).otherwise(1))
    place = F.array_position(differs, 1)
    shared = F.when(place == 0, F.size("low")).otherwise(place - 1)
    rows = ends.select("shard", F.coalesce(shared, F.lit(-1)).cast("int").alias("shared")).orderBy("shard").collect()
    after = [r.shared for r in rows[1:]] + [-1]
    return {r.shard: (r.shared, a) for r, a in zip(rows, after)}


def _end_digests(parts: DataFrame) -> DataFrame:
    """key and ends_sha256 of nodes in several shards; the lists are hashed piece by piece, in the order of shards."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(key: bytes, digest) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": pa.array([digest.hexdigest()])})

        current, digest = None, None
        for batch in batches:
            for key, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
                if key == current:
                    digest.update(b",")
                else:
                    if current is not None:
                        yield found(current, digest)
                    current, digest = key, hashlib.sha256()
                digest.update(ends.encode())
        if current is not None:
            yield found(current, digest)

    pieces = parts.where("ends <> ''").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    return pieces.mapInArrow(digests, "key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """The nodes of the trie over ``turns`` (conv_id, turn, role, text), from the root without a turn.

    Turns follow each other by ``turn``, null first, equal ones by a digest of their
    content.  ``conversations`` may name further conv_ids, which count as conversations
    without turns.  Returns per node: conv_id (smallest member), depth, parent_conv_id
    (null for the root), n_convs (members), n_children, n_leaves (nodes without children
    in its subtree, itself included), saved_tokens (code points of turns in its subtree
    that repeat an earlier member's) and ends_sha256 (of the comma-joined conv_ids that end
    at the node, ascending).

    Null roles and texts count as empty.  Repeated rows are repeated turns.  Rows without
    a conv_id are left out.  Empty tables have no nodes; other columns are ignored.  The
    digests of one conversation, and those of one shard, have to fit a task; ``shards``
    sets their number, by default that of shuffle partitions.
    """
    ensure_checkpointing(turns.sparkSession)
    rows = paths(turns, conversations).checkpoint()
    # Behind all digests, so that a conversation follows those that go on from its last turn.
    path = F.concat("ids", F.array(F.unhex(F.lit("ff" * (ID_BYTES + 1)))))
    dealt = rows.repartitionByRange(*([shards] if shards else []), path, "conv_id")
    sharded = dealt.select("*", F.spark_partition_id().alias("shard")).checkpoint()
    edges = _edges(sharded.select("shard", path.alias("path")))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        ids, sizes = table["ids"].combine_chunks(), table["sizes"].combine_chunks()
        shard = table["shard"][0].as_py()
        lengths = ids.value_lengths().to_numpy().astype(np.int64)
        digests = np.frombuffer(b"".join(ids.flatten().to_pylist()), f"S{ID_BYTES}")
        yield from Shard(table["conv_id"].to_numpy(), lengths, digests, sizes.flatten().to_numpy(), *edges[shard]).batches(shard)

    parts = sharded.mapInArrow(nodes, PARTS).checkpoint()
    names = NODES.replace(" bigint", "").replace(" string", "").split(", ")
    pieces, inside = parts.where("key IS NOT NULL"), parts.where("key IS NULL")
    sums = [F.sum(c).alias(c) for c in COUNTS]
    whole = pieces.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"), *sums)
    heads = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    across = whole.join(heads, "parent_key", "left").join(_end_digests(pieces), "key", "left")
    across = across.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    # Children look their parent up within their own shard, so those of a common one are not gathered.
    local = pieces.select("shard", F.col("key").alias("parent_key")).join(heads, "parent_key")
    below = inside.where("parent_key IS NOT NULL").drop("parent_conv_id").join(local, ["shard", "parent_key"])
    return inside.where("parent_key IS NULL").select(names).union(below.select(names)).union(across.select(names))
