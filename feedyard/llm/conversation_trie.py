"""A prefix tree over conversations, built from vertical bitmaps.

Conversations are packed into shards of neighbouring ids.  In a shard, each turn
at each position has a bitset of the conversations that say it there.  Going
down from the root, a node's conversations are its parent's bitset intersected
with the bitset of its last turn.  A node is named by a digest of its turns, so
the shards' nodes add up by name, and no task ever sees the whole tree.

What a subtree saves needs no walk over the merged tree.  Each node belongs to
its smallest conversation, and the nodes that a conversation owns are the end of
its path.  The turns before them are said by an earlier conversation too: these
are the ones saved, and every shard can add them up for its own nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.frames import ready_workers
from feedyard.session import scratch_dir

SHARD = 4096     # conversations of a shard, bits of its bitsets
TURNS = 200_000  # turns of a shard, unless one conversation has more
SALTS = 32       # copies of a shared node where its children look it up
DIGEST = 16      # bytes naming a turn or a node
ROOT = bytes(DIGEST)

SHARD_FIELDS = "shard long, ids array<long>, sizes array<long>, turns binary, lengths array<long>"
NODE_FIELDS = "node binary, parent binary, depth long, conv_id long, n_convs long, length long, ends string"


def pack(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards from turns ordered by conversation; a turn without digest only names its conversation."""
    ids: list[int] = []
    sizes: list[int] = []
    turns: list[bytes] = []
    lengths: list[int] = []

    def shard() -> pa.RecordBatch:
        columns = [pa.array([ids[0]]), pa.array([ids]), pa.array([sizes]), pa.array([b"".join(turns)]), pa.array([lengths], pa.list_(pa.int64()))]
        return pa.record_batch(columns, ["shard", "ids", "sizes", "turns", "lengths"])

    for frame in frames:
        for conversation, digest, length in zip(*(frame.column(i).to_pylist() for i in range(3))):
            if not ids or ids[-1] != conversation:
                if len(ids) == SHARD or len(turns) >= TURNS:
                    yield shard()
                    ids, sizes, turns, lengths = [], [], [], []
                ids.append(conversation)
                sizes.append(0)
            if digest is not None:
                sizes[-1] += 1
                turns.append(digest)
                lengths.append(length)
    if ids:
        yield shard()


class Shard:
    """Bitmaps of one shard and the way down its tree."""

    def __init__(self, row: dict):
        self.ids, self.sizes, self.turns, self.lengths = row["ids"], row["sizes"], row["turns"], row["lengths"]
        self.starts = [0]
        for size in self.sizes:
            self.starts.append(self.starts[-1] + size)
        self.said: list[dict[bytes, int]] = [{} for _ in range(max(self.sizes))]  # by position, then turn
        self.ending = [0] * (len(self.said) + 1)                                  # by number of turns
        for i, size in enumerate(self.sizes):
            bit = 1 << i
            self.ending[size] |= bit
            for position in range(size):
                turn = self.turn(i, position)
                self.said[position][turn] = self.said[position].get(turn, 0) | bit

    def turn(self, i: int, position: int) -> bytes:
        at = (self.starts[i] + position) * DIGEST
        return self.turns[at:at + DIGEST]

    def nodes(self):
        """Depth first: name, parent's name, depth, bitset of the members and of those that end here."""
        below = [(ROOT, None, 0, (1 << len(self.ids)) - 1)]
        while below:
            node, parent, depth, members = below.pop()
            ending = members & self.ending[depth]
            yield node, parent, depth, members, ending
            going = members ^ ending
            while going:
                turn = self.turn(lowest(going), depth)
                child = going & self.said[depth][turn]
                going ^= child
                below.append((blake2b(node + turn, digest_size=DIGEST).digest(), node, depth + 1, child))


def lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def members_of(bits: int) -> Iterator[int]:
    while bits:
        yield lowest(bits)
        bits &= bits - 1


def walk(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each shard, with the ids of the conversations that end there."""
    for frame in frames:
        for row in frame.to_pylist():
            shard, found = Shard(row), []
            for node, parent, depth, members, ending in shard.nodes():
                first = lowest(members)
                length = shard.lengths[shard.starts[first] + depth - 1] if depth else 0
                ends = ",".join(str(shard.ids[i]) for i in members_of(ending)) if ending else None
                found.append((node, parent, depth, shard.ids[first], members.bit_count(), length, ends))
            types = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                  ["node", "parent", "depth", "conv_id", "n_convs", "length", "ends"])


def add_up(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per node of a shard: turns said earlier, in UTF-8 bytes from this depth on, and childless nodes.

    ``owned`` has, for each conversation that owns a node, the depth of its first one
    and whether it owns a childless one.
    """
    for frame in frames:
        for row in frame.to_pylist():
            shard, owned = Shard(row), {o["conv_id"]: o for o in row["owned"] or ()}
            saved, leaves = [0] * (len(shard.turns) // DIGEST), [0] * len(shard.ids)  # saved: from this turn on
            for i, conversation in enumerate(shard.ids):
                own, total = owned.get(conversation), 0
                leaves[i] = int(own is not None and own["leaf"])
                for position in range(shard.sizes[i] - 1, -1, -1):
                    at = shard.starts[i] + position
                    if own is None or position + 1 < own["depth"]:
                        total += shard.lengths[at]
                    saved[at] = total
            found = []
            for node, _, depth, members, _ in shard.nodes():
                inside = list(members_of(members))
                below = sum(saved[shard.starts[i] + max(depth - 1, 0)] for i in inside if shard.sizes[i])
                found.append((node, below, sum(leaves[i] for i in inside)))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), [pa.binary(), pa.int64(), pa.int64()])],
                                  ["node", "saved_tokens", "n_leaves"])


def digest_ends(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list of ids, whose parts arrive in order; only one part is held at a time."""
    last, running = None, None
    for frame in frames:
        nodes, digests = [], []
        for node, ends in zip(frame.column("node").to_pylist(), frame.column("ends").to_pylist()):
            if node != last:
                if last is not None:
                    nodes.append(last)
                    digests.append(running.hexdigest())
                last, running = node, sha256(ends.encode())
            else:
                running.update(f",{ends}".encode())
        yield pa.record_batch([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if last is not None:
        yield pa.record_batch([pa.array([last], pa.binary()), pa.array([running.hexdigest()])], ["node", "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Columns: conv_id (smallest member), depth (number of turns), parent_conv_id (NULL for
    the root), n_convs (members), n_children, n_leaves (childless nodes from here down),
    saved_tokens (UTF-8 bytes of the texts from here down that need no second reading) and
    ends_sha256 (of the ids that end here, ascending, joined by commas).

    ``conversations`` (conv_id) names conversations that may have no turn; they end at the
    root.  Turns are ordered by ``turn``, NULL first, ties by a digest of role and text.  A NULL
    role or text counts as empty and a repeated row is a turn of its own.  Rows without conv_id take
    no part, other columns are ignored, and no conversations give an empty result.  A
    conversation stays in one task, which holds some hundred bytes for each of its turns but
    no text.
    """
    spark = turns.sparkSession
    ready_workers(spark)
    stored = scratch_dir(spark, "conversation_trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.lit(1).alias("is_turn"), F.col("turn").cast("long").alias("turn")).alias("order"),
        F.unhex(F.md5(F.concat_ws("\n", F.length(role), role, text))).alias("digest"), F.octet_length(text).cast("long").alias("length"))
    if conversations is not None:
        said = said.unionByName(conversations.where(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.lit(0).alias("is_turn"), F.lit(None).cast("long").alias("turn")).alias("order"),
            F.lit(None).cast("binary").alias("digest"), F.lit(None).cast("long").alias("length")))
    # Ranges keep the ids of a shard together, so that lists of ids join in order.
    ordered = said.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "order", "digest")
    ordered.select("conv_id", "digest", "length").mapInArrow(pack, SHARD_FIELDS).write.parquet(f"{stored}/shards")
    shards = spark.read.schema(SHARD_FIELDS).parquet(f"{stored}/shards")
    shards.mapInArrow(walk, NODE_FIELDS).write.parquet(f"{stored}/nodes")
    parts = spark.read.schema(NODE_FIELDS).parquet(f"{stored}/nodes")

    merged = parts.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                       F.sum("n_convs").alias("n_convs"))
    children = merged.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    merged.join(children, "node", "left").fillna(0, "n_children").write.parquet(f"{stored}/tree")
    tree = spark.read.parquet(f"{stored}/tree")

    owned = tree.groupBy("conv_id").agg(F.min("depth").alias("depth"), F.max(F.col("n_children") == 0).alias("leaf"))
    facts = (shards.select("shard", F.explode("ids").alias("conv_id")).join(owned, "conv_id")
             .groupBy("shard").agg(F.collect_list(F.struct("conv_id", "depth", "leaf")).alias("owned")))  # at most SHARD
    sums = (shards.join(facts, "shard", "left").mapInArrow(add_up, "node binary, saved_tokens long, n_leaves long")
            .groupBy("node").agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves")))
    ends = (parts.where("ends is not null").select("node", "conv_id", "ends").repartition("node")
            .sortWithinPartitions("node", "conv_id").mapInArrow(digest_ends, "node binary, ends_sha256 string"))
    # A conversation's first own node hangs on another one's; below it the parent is its own.  A common
    # beginning has very many such children, so shared nodes are copied SALTS times and each child asks one copy.
    above = tree.where("n_convs > 1").select(F.col("node").alias("parent"), F.col("conv_id").alias("above"),
                                             F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    top = (tree.join(owned.select("conv_id", F.col("depth").alias("own_depth")), "conv_id").where("depth = own_depth and parent is not null")
           .select("node", "parent", F.pmod(F.xxhash64("node"), F.lit(SALTS)).cast("int").alias("salt"))
           .join(above, ["parent", "salt"]).select("node", "above"))
    return (tree.join(sums, "node").join(ends, "node", "left").join(top, "node", "left")
            .select("conv_id", "depth", F.when(F.col("parent").isNotNull(), F.coalesce("above", "conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))
