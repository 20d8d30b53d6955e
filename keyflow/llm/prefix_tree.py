"""Prefix tree of conversations: which openings they share, and the tokens saved by storing each once.

A node is a distinct sequence of first turns, and its members are the
conversations that begin with it. Turns become ids, and conversations are range
partitioned by their sequence of ids, so the members of a node lie together.
Each shard pads its ids to matrices, sorts them, and marks where a column or one
before it changes: there a node starts. Sums between the marks give the figures
of all nodes of a depth at once. Nodes that reach over the edge of a shard come
as one part from each and are put together at the end.

Copies of one conversation are spread over shards by their ids, so a very common
one does not fill a single shard. A conversation's turn ids (24 bytes a turn, not
its texts) must fit in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: A shard holds about so many conversations, or so many turns.
SHARD_CONVERSATIONS, SHARD_TURNS = 1 << 18, 1 << 20
#: Columns of a padded matrix; longer conversations go on in further matrices, with only those that reach them.
STRIP = 16
_PAD = np.iinfo(np.int64).min

_NODE = [("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
         ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())]
#: ``node`` and ``parent`` name nodes that reach over the edge of their shard.
_PART = pa.schema([*_NODE, ("node", pa.binary()), ("parent", pa.binary()), ("shard", pa.int32()), ("ends", pa.string())])
_PART_DDL = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
             "ends_sha256 string, node binary, parent binary, shard int, ends string")


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, ids, words``: per conversation two hashes of each turn, in order, and its number of words."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).alias("turn")))
    inner = F.lit(int(_PAD) + 1)
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", lambda t: F.array(F.greatest(t["a"], inner), F.greatest(t["b"], inner)))).alias("ids"),
                    F.transform("turns", lambda t: t["words"]).alias("words")))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, null first, then by role and content; a null
    role or text is empty. ``conversations`` (``conv_id``) may add some without
    turns, which belong to the root alone. Rows without a ``conv_id`` are left
    out, and without conversations there are no nodes.

    Returns ``conv_id`` (the smallest member), ``depth`` (0: the root),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` (in the node's subtree: childless nodes, and the words of
    each node's last turn times its members but one), and ``ends_sha256`` (of the
    comma-joined ids of the members that end here).
    """
    sequences = stored(turn_sequences(turns, conversations), "prefix-sequences")
    if shards is None:
        size = sequences.agg(F.count("*"), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()
        shards = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                     size[0] // SHARD_CONVERSATIONS, size[1] // SHARD_TURNS)
    rows = stored(sequences.repartitionByRange(shards, "ids", "conv_id").withColumn("shard", F.spark_partition_id()), "prefix-shards")

    # Each shard also gets the last conversation before it and the first after it: one row per shard each.
    order, sides = F.struct("ids", "conv_id", "words"), Window.orderBy("shard")
    edges = rows.groupBy("shard").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    edges = edges.select("shard", F.lag("last").over(sides).alias("before"), F.lead("first").over(sides).alias("after"))
    edges = (edges.select("shard", "before.*", F.lit(-1).alias("side"))
             .union(edges.select("shard", "after.*", F.lit(1).alias("side"))).where("conv_id is not null"))
    parts = stored(rows.withColumn("side", F.lit(0)).unionByName(edges).groupBy("shard").applyInArrow(_shard_nodes, _PART_DDL), "prefix-parts")

    split = stored(parts.where("node is not null").repartition("node").sortWithinPartitions("node", "shard")
                   .mapInArrow(_joined_parts, _PART_DDL), "prefix-joined")
    nodes = parts.where("node is null").union(split)
    parents = split.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    columns = ["conv_id", "depth", "parent_conv_id", *(name for name, _ in _NODE[3:])]
    below = nodes.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("found"))
    return nodes.where("parent is null").select(*columns).union(below.select(*columns))


class _Sequences:
    """A shard's conversations; ``take`` reorders them."""

    def __init__(self, table: pa.Table):
        ids, words = (table[c].combine_chunks() for c in ("ids", "words"))
        self.length = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.ids = ids.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
        self.words = np.concatenate([[0], np.cumsum(words.flatten().to_numpy(zero_copy_only=False))]).astype(np.int64)
        self.conv, self.side = table["conv_id"].to_numpy(), table["side"].to_numpy()

    def take(self, rows: np.ndarray) -> None:
        for name in ("length", "start", "conv", "side"):
            setattr(self, name, getattr(self, name)[rows])

    def matrix(self, rows: np.ndarray, depth: int) -> np.ndarray:
        """The ids of the turns after ``depth``, two columns each, padded to the same width."""
        turns = np.arange(depth, min(depth + STRIP, self.length[rows].max()))
        inside = turns < self.length[rows][:, None]
        padded = np.full((*inside.shape, 2), _PAD)
        padded[inside] = self.ids[(self.start[rows][:, None] + turns)[inside]]
        return padded.reshape(len(rows), -1)

    def sort(self) -> None:
        """By ids, shorter sequences before those that go on; from the last strip to the first, as each sort is stable."""
        order = np.lexsort((self.conv, self.side))
        for depth in reversed(range(0, self.length.max(), STRIP)):
            reach = self.length[order] > depth
            far = order[reach]
            order = np.concatenate([order[~reach], far[np.lexsort(self.matrix(far, depth).T[::-1])]])
        self.take(order)

    def shared(self) -> np.ndarray:
        """How many first turns each row shares with the row before it; -1 for the very first."""
        shared = np.zeros(len(self.conv), np.int64)
        for depth in range(0, self.length.max(), STRIP):
            far = np.flatnonzero(self.length > depth)
            ids = self.matrix(far, depth)
            changed = np.ones(ids.shape, bool)
            changed[1:] = ids[1:] != ids[:-1]
            changed[:, 0] |= (shared[far] < depth) | (np.diff(far, prepend=-2) > 1)
            starts = np.logical_or.accumulate(changed, axis=1)[:, 1::2]
            shared[far] += np.count_nonzero(~starts, axis=1)
        shared = np.minimum(shared, self.length)
        shared[0] = -1
        return shared

    def names(self, row: int) -> list[bytes]:
        """A digest of each prefix of a row, the empty one first."""
        digest = hashlib.blake2b(digest_size=16)
        names = [digest.digest()]
        for turn in self.ids[self.start[row]:self.start[row] + self.length[row]]:
            digest.update(turn.tobytes())
            names.append(digest.digest())
        return names


def _sha256(ends: str) -> str:
    return hashlib.sha256(ends.encode()).hexdigest()


def _shard_nodes(table: pa.Table) -> pa.Table:
    """The nodes of a shard, or the shard's part of them where they reach over its edge."""
    s = _Sequences(table)
    s.sort()
    shared = s.shared()
    following = np.append(shared[1:], -1)
    own = s.side == 0
    s.take(own)
    shared, following = shared[own], following[own]
    last_of_leaf = following < s.length
    saved = s.words[s.start + np.maximum(shared, 0)]
    edges, shard = (s.names(0), s.names(-1)), table["shard"][0].as_py()
    nothing = _sha256("")

    out, rows = [], np.arange(len(s.conv))
    parent, parent_edge = np.zeros(len(rows), np.int64), np.full(len(rows), -1)
    for depth in range(s.length.max() + 1):
        rows = rows[s.length[rows] >= depth]
        new = shared[rows] < depth
        cuts = np.flatnonzero(new | (np.arange(len(rows)) == 0))
        ends_here = s.length[rows] == depth
        n_convs = np.diff(cuts, append=len(rows))
        lowest = np.minimum.reduceat(s.conv[rows], cuts)
        before = s.words[s.start[rows] + max(depth - 1, 0)]
        n_ends = np.add.reduceat(ends_here.astype(np.int64), cuts)
        edge = np.full(len(cuts), -1)  # 0: named by the shard's first row, 1: by its last
        if rows[-1] == len(s.conv) - 1 and following[-1] >= depth:
            edge[-1] = 1
        if not new[0]:
            edge[0] = 0
        ends = [",".join(map(str, s.conv[rows[at:at + n]].tolist())) if n else "" for at, n in zip(cuts.tolist(), n_ends.tolist())]
        above, known = parent_edge[rows[cuts]], depth > 0
        out.append(pa.Table.from_arrays([
            pa.array(np.full(len(cuts), depth)), pa.array(lowest), pa.array(parent[rows[cuts]], mask=(above >= 0) | (not known)),
            pa.array(n_convs), pa.array(np.add.reduceat(((s.length[rows] > depth) & (shared[rows] <= depth)).astype(np.int64), cuts)),
            pa.array(np.add.reduceat(last_of_leaf[rows].astype(np.int64), cuts)),
            pa.array(np.add.reduceat(np.where(new, 0, saved[rows] - before), cuts)),
            pa.array([None if e >= 0 else _sha256(x) if x else nothing for e, x in zip(edge.tolist(), ends)], pa.string()),
            pa.array([edges[e][depth] if e >= 0 else None for e in edge.tolist()], pa.binary()),
            pa.array([edges[e][depth - 1] if e >= 0 and known else None for e in above.tolist()], pa.binary()),
            pa.array(np.full(len(cuts), shard, np.int32)),
            pa.array([x if e >= 0 else None for e, x in zip(edge.tolist(), ends)], pa.string())], schema=_PART))
        parent[rows], parent_edge[rows] = np.repeat(lowest, n_convs), np.repeat(edge, n_convs)
    return pa.concat_tables(out)


def _joined_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the parts of each node together; they come in order of node and shard."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest(), "ends": None}], _PART)

    for batch in batches:
        for part in batch.to_pylist():
            if node is None or part["node"] != node["node"]:
                if node is not None:
                    yield done()
                node, digest, any_ends = part, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += part[name]
            if part["ends"]:
                digest.update(("," if any_ends else "").encode() + part["ends"].encode())
                any_ends = True
    if node is not None:
        yield done()
