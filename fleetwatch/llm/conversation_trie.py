"""The trie of all conversations: which ones start alike, and how far.

A node stands for one sequence of first turns; its members are the conversations
that start with it.  Training on a trie instead of single conversations handles
shared first turns once, and each node tells how much text that saves.

A conversation's path is a string of fixed-size codes, one a turn, so sorted paths
keep the members of every node together.  Distinct paths are cut into sorted shards.
Only a node that the path at some cut starts with can have members on both sides of
it.  Those nodes form the skeleton, a small trie known to every task.  A task sweeps
its shard once and finishes all other nodes; for skeleton nodes it gives its share,
and the shares are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

WORD = r"[^\x20\x09-\x0D]+"
HASH_BYTES = 16
CODE_BYTES = HASH_BYTES + 4  # a hash of the turn, then its number of words
#: Paths are cut at their first turns only, which bounds the skeleton: 1280 bytes a cut.
CUT_TURNS = 64
MAX_SHARDS = 4096
TEXT_BYTES = 1 << 16
ROWS_AT_ONCE = 10_000
ROOT = md5(b"").digest()

NODE_SCHEMA = ("node_id binary, parent_id binary, depth bigint, conv_id bigint, "
               "parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
               "saved_tokens bigint, n_words bigint, shared boolean")
NODE_ARROW = pa.schema([
    ("node_id", pa.binary()), ("parent_id", pa.binary()), ("depth", pa.int64()),
    ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
    ("n_words", pa.int64()), ("shared", pa.bool_())])


def turn_code() -> Column:
    """A turn's code in hex; a null role or text counts as empty."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return F.concat(content, F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), 8, "0"))


def conversation_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, end_id) of every conversation; ``end_id`` is the node where it ends.

    Turns are taken in the order of their numbers, null first; those of one number by
    their content.  ``conv_ids`` may name conversations without turns.  Rows without a
    conv_id belong to none.
    """
    turn = F.struct(F.col("turn").isNotNull(), F.col("turn"), turn_code().alias("code"))
    known = turns.select("conv_id", turn.alias("turn"))
    if conv_ids is not None:
        known = known.unionByName(conv_ids.select("conv_id"), allowMissingColumns=True)
    path = F.unhex(F.array_join(F.sort_array(F.collect_list("turn"))["code"], ""))
    paths = known.where("conv_id IS NOT NULL").groupBy("conv_id").agg(path.alias("path"))
    return paths.withColumn("end_id", F.unhex(F.md5("path")))


def sharded(paths: DataFrame, shards: int) -> DataFrame:
    """(shard, path, conv_id, n): distinct paths in ranges that follow each other.

    ``conv_id`` is the smallest of the ``n`` conversations with that path.
    """
    distinct = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"),
                                         F.count(F.lit(1)).alias("n"))
    start = F.substring("path", 1, CUT_TURNS * CODE_BYTES)
    # Stored, as another run could cut the ranges elsewhere.
    return stored(distinct.repartitionByRange(shards, start).select(
        F.spark_partition_id().alias("shard"), "*"), "conversation_shards")


def skeleton(shards: DataFrame) -> frozenset[bytes]:
    """The nodes that may have members in several shards: the root and all starts of a cut."""
    start = F.substring("path", 1, CUT_TURNS * CODE_BYTES)
    nodes = {ROOT}
    for row in shards.groupBy("shard").agg(F.min(start).alias("cut")).collect():
        so_far = md5()
        for i in range(0, len(row["cut"]), CODE_BYTES):
            so_far.update(row["cut"][i:i + CODE_BYTES])
            nodes.add(so_far.digest())
    return frozenset(nodes)


class Node:
    """A node whose members are being read."""

    __slots__ = ("hash", "node_id", "code", "conv_id", "n_convs", "n_children", "n_leaves", "saved",
                 "waiting")

    def __init__(self, parent: Node | None, code: bytes):
        self.hash = parent.hash.copy() if parent else md5()
        self.hash.update(code)
        self.node_id, self.code = self.hash.digest(), code
        self.conv_id: int | None = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.waiting: list[tuple] = []

    def add(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(conv_id, self.conv_id)
        self.n_convs += n


class Sweep:
    """One pass over a shard's sorted paths; ``rows`` takes the nodes as they are finished."""

    def __init__(self, shared: frozenset[bytes]):
        self.shared, self.rows = shared, []
        self.open: list[Node] = []

    def close(self) -> None:
        """Finish the deepest open node, or give this shard's share of it.

        A child's row waits for its parent's smallest member, unless the parent is
        shared: that one is looked up at the end.
        """
        node = self.open.pop()
        parent = self.open[-1] if self.open else None
        shared, n_words = node.node_id in self.shared, int.from_bytes(node.code[HASH_BYTES:])
        if not shared:
            node.saved += (node.n_convs - 1) * n_words
            node.n_leaves = node.n_leaves or 1
            self.rows.extend((*row[:4], node.conv_id, *row[4:]) for row in node.waiting)
        row = (node.node_id, parent and parent.node_id, len(self.open), node.conv_id, node.n_convs,
               node.n_children, node.n_leaves, node.saved, n_words, shared)
        if parent is None or parent.node_id in self.shared:
            self.rows.append((*row[:4], None, *row[4:]))
        else:
            parent.waiting.append(row)
        if parent:
            parent.add(node.conv_id, node.n_convs)
            if not shared:
                parent.n_children += 1
                parent.n_leaves += node.n_leaves
                parent.saved += node.saved

    def add(self, path: bytes, conv_id: int, n: int) -> None:
        """Read the next path; nodes that it leaves are finished."""
        depth = 0
        while (depth + 1 < len(self.open)
               and path.startswith(self.open[depth + 1].code, depth * CODE_BYTES)):
            depth += 1
        while len(self.open) > depth + 1:
            self.close()
        if not self.open:
            self.open.append(Node(None, b""))
        for i in range(depth * CODE_BYTES, len(path), CODE_BYTES):
            self.open.append(Node(self.open[-1], path[i:i + CODE_BYTES]))
        self.open[-1].add(conv_id, n)

    def finish(self) -> None:
        while self.open:
            self.close()


def swept(shards: DataFrame, shared: frozenset[bytes]) -> DataFrame:
    """The finished nodes of all shards, and each shard's share of the skeleton's nodes."""
    known = shards.sparkSession.sparkContext.broadcast(shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sweep, shard = Sweep(known.value), None

        def taken(least: int) -> Iterator[pa.RecordBatch]:
            if len(sweep.rows) >= least:
                columns = zip(*sweep.rows)
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, NODE_ARROW)],
                                      schema=NODE_ARROW)
                sweep.rows = []

        for batch in batches:
            for number, path, conv_id, n in zip(*(c.to_pylist() for c in batch.columns)):
                if number != shard:
                    sweep.finish()
                    shard = number
                sweep.add(path, conv_id, n)
            yield from taken(ROWS_AT_ONCE)
        sweep.finish()
        yield from taken(1)

    rows = shards.select("shard", "path", F.col("conv_id").cast("bigint"), "n")
    return rows.repartition("shard").sortWithinPartitions("shard", "path").mapInArrow(
        run, NODE_SCHEMA)


def joined_skeleton(nodes: DataFrame) -> DataFrame:
    """The skeleton's nodes with the shares of all shards added up, then summed from below."""
    shares = nodes.where("shared").groupBy("node_id", "parent_id", "depth", "n_words").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in (
            "n_convs", "n_children", "n_leaves", "saved_tokens")])
    whole = {row["node_id"]: row.asDict() for row in shares.collect()}
    for node in sorted(whole.values(), key=lambda x: -x["depth"]):
        node["shared"] = True
        node["saved_tokens"] += (node["n_convs"] - 1) * node["n_words"]
        node["n_leaves"] = node["n_leaves"] or 1
        parent = whole.get(node["parent_id"])
        node["parent_conv_id"] = parent and parent["conv_id"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    return nodes.sparkSession.createDataFrame(list(whole.values()), NODE_SCHEMA)


def build_trie(paths: DataFrame, shards: int | None = None) -> DataFrame:
    """One row for every node of the trie of ``paths``, from ``conversation_paths``.

    Columns: node_id; parent_id; depth, the number of turns; conv_id, the smallest
    member, which names the node together with its depth; parent_conv_id; n_convs, the
    members; n_children; n_leaves, the nodes without children below or at it; n_words of
    its last turn; saved_tokens, the words that members need not repeat below or at it.

    The root has no turns, no parent and every conversation as a member, also those
    without turns.  No conversations give no nodes.  A path takes 20 bytes a turn and is
    handled as one value, like a text.
    """
    wanted = shards or int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = sharded(paths, min(wanted, MAX_SHARDS))
    nodes = stored(swept(cut, skeleton(cut)), "conversation_nodes")
    top = joined_skeleton(nodes)
    parents = F.broadcast(top.select(F.col("node_id").alias("parent_id"),
                                     F.col("conv_id").alias("top_conv_id")))
    rest = nodes.where("NOT shared").join(parents, "parent_id", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id"))
    return rest.select(*top.columns).unionByName(top).drop("shared")


def end_digests(paths: DataFrame) -> DataFrame:
    """(node_id, digest): SHA-256 over the ids of the conversations that end at a node.

    The ids are written in decimal, ascending, with commas between them.  They are sorted
    and written in many tasks, whatever their node; only the text is read in one go.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, first, ids, size, done = None, None, [], 0, []
        for batch in batches:
            for end_id, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if end_id != node or size > TEXT_BYTES:
                    if ids:
                        done.append((node, first, ",".join(ids)))
                    node, first, ids, size = end_id, conv_id, [], 0
                ids.append(str(conv_id))
                size += len(ids[-1]) + 1
            if done:
                yield pa.record_batch(list(zip(*done)), ["node_id", "first", "ids"])
                done = []
        if ids:
            yield pa.record_batch([[node], [first], [",".join(ids)]], ["node_id", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, so_far, done = None, None, []
        for batch in batches:
            for end_id, ids in zip(*(batch.column(c).to_pylist() for c in ("node_id", "ids"))):
                if end_id == node:
                    so_far.update(b"," + ids.encode())
                    continue
                if so_far:
                    done.append((node, so_far.hexdigest()))
                node, so_far = end_id, sha256(ids.encode())
            if done:
                yield pa.record_batch(list(zip(*done)), ["node_id", "digest"])
                done = []
        if so_far:
            yield pa.record_batch([[node], [so_far.hexdigest()]], ["node_id", "digest"])

    ends = paths.select("end_id", F.col("conv_id").cast("bigint"))
    texts = ends.repartitionByRange("end_id", "conv_id").sortWithinPartitions(
        "end_id", "conv_id").mapInArrow(write, "node_id binary, first bigint, ids string")
    return texts.repartition("node_id").sortWithinPartitions("node_id", "first").mapInArrow(
        digest, "node_id binary, digest string")
