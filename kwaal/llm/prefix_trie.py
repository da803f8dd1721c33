"""The prefix trie of conversations: which openings they share, and what storing those once saves.

Conversations are sorted by their turns over many tasks. Whatever starts with
the same turns then stands together, so a task sees most nodes of the trie
whole and finishes them alone. Only openings that lead up to a border between
two tasks can go on in the next one. These form a small trie, the skeleton,
which every task gets: for its nodes a task returns partial sums, which are
added up afterwards.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwaal.llm.shared import written

# A turn in a path: 16 bytes of digest, 8 bytes of text length.
TURN_BYTES = 24
# Turns in a task. There is a border, and a path in the skeleton, for each so many.
SHARD_TURNS = 1_000_000
# Longer conversations are never borders, which bounds the skeleton.
LONGEST_BORDER = 4096
_IDS_PIECE = 1 << 20

NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)
# Nodes, and for the skeleton's nodes partial sums (``node``) and runs of ids that end there (``ids``).
_PARTS = f"{NODE}, node long, parent_node long, ids string"


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` in order, each as a key for ``prefix_trie``.

    Turns go by ``turn``, null first; turns with the same number by a digest of
    what they say, so that the order of rows does not matter. Null roles and
    texts are empty ones. Rows without a ``conv_id`` belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    size = F.octet_length(text)
    said = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    key = F.concat(said, F.lpad(F.hex(size.cast("long")), 16, "0"))
    turns = F.sort_array(F.collect_list(F.struct("turn", key.alias("key"))))
    return conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(turns.getField("key").alias("turns"))


def share_openings(conversations: DataFrame, origin: Column, length: Column, longest: int) -> DataFrame:
    """Conversations whose first ``length`` turns are replaced by those of the conversation ``origin``.

    Takes and returns ``conv_id`` and ``turns``. ``length`` is at most
    ``longest``. An origin that doesn't exist has no turns.
    """
    openings = conversations.select(F.col("conv_id").alias("origin"), F.slice("turns", 1, longest).alias("opening"))
    named = conversations.withColumn("origin", origin).withColumn("length", length.cast("int"))
    opening = F.coalesce(F.slice("opening", F.lit(1), F.col("length")), F.array().cast("array<string>"))
    own = F.slice("turns", F.col("length") + 1, F.greatest(F.size("turns"), F.lit(1)))
    return named.join(openings, "origin", "left").select("conv_id", F.concat(opening, own).alias("turns"))


class Skeleton:
    """The trie of border paths. Node 0 is the root."""

    def __init__(self, paths: list[bytes]):
        self.parents, self.depths = [-1], [0]
        self.children: dict[tuple[int, bytes], int] = {}
        self.sizes = [0]  # text bytes of the last turn
        for path in paths:
            node = 0
            for at in range(0, len(path), TURN_BYTES):
                turn = path[at : at + TURN_BYTES]
                below = self.children.setdefault((node, turn), len(self.parents))
                if below == len(self.parents):
                    self.parents.append(node)
                    self.depths.append(self.depths[node] + 1)
                    self.sizes.append(int.from_bytes(turn[16:], "big"))
                node = below


class _Open:
    """A node that the walk stands in or below."""

    __slots__ = ("turn", "node", "conv", "count", "children", "leaves", "saved", "digest", "ids", "below")

    def __init__(self, turn: bytes, node: int | None):
        self.turn, self.node = turn, node
        self.conv = None
        self.count = self.children = self.leaves = self.saved = 0
        self.digest, self.ids = None, []
        self.below = []  # finished children, waiting for this node's smallest conversation


def _walk(paths: Iterator[tuple[int, int, bytes]], skeleton: Skeleton) -> Iterator[tuple]:
    """Rows of ``_PARTS`` for conversations (shard, id, path) in the order of their paths and ids."""
    open_: list[_Open] = []
    shard, last = None, b""

    def ids_row(top: _Open) -> tuple:
        row = (top.ids[0], *[None] * 7, top.node, None, ",".join(map(str, top.ids)))
        top.ids = []
        return row

    def close() -> Iterator[tuple]:
        top = open_.pop()
        depth = len(open_)
        if top.node is not None:
            if top.ids:
                yield ids_row(top)
            yield (top.conv, None, None, top.count, top.children, top.leaves, top.saved, None, top.node, None, None)
            return
        size = int.from_bytes(top.turn[16:], "big")
        leaves, saved = top.leaves or 1, top.saved + (top.count - 1) * size
        digest = (top.digest or sha256()).hexdigest()
        for child in top.below:
            yield (*child[:2], top.conv, *child[3:])
        above = open_[-1]
        row = (top.conv, depth, None, top.count, top.children, leaves, saved, digest, None, above.node, None)
        if above.node is None:
            above.below.append(row)
        else:
            yield row
        above.conv = top.conv if above.conv is None else min(above.conv, top.conv)
        above.count += top.count
        above.children += 1
        above.leaves += leaves
        above.saved += saved

    for number, conv, path in paths:
        if number != shard:
            while open_:
                yield from close()
            open_.append(_Open(b"", 0))
            shard, last = number, b""
        if path != last:
            shared, at = 0, 0
            while shared < len(open_) - 1 and path.startswith(open_[shared + 1].turn, at):
                shared, at = shared + 1, at + TURN_BYTES
            while len(open_) > shared + 1:
                yield from close()
            for at in range(at, len(path), TURN_BYTES):
                turn, above = path[at : at + TURN_BYTES], open_[-1].node
                open_.append(_Open(turn, None if above is None else skeleton.children.get((above, turn))))
            last = path
        top = open_[-1]
        top.count += 1
        top.conv = conv if top.conv is None else min(top.conv, conv)
        if top.node is not None:
            top.ids.append(conv)
            if len(top.ids) * 8 >= _IDS_PIECE:
                yield ids_row(top)
        elif top.digest is None:
            top.digest = sha256(str(conv).encode())
        else:
            top.digest.update(b",%d" % conv)
    while open_:
        yield from close()


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1] or "")
        if len(held) == size or chars > 4 * _IDS_PIECE:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def _ends(parts: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end in each skeleton node, from runs of them in rising order."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            node, found = None, None
            for batch in batches:
                for at, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if at != node:
                        if found:
                            yield node, found.hexdigest()
                        node, found = at, sha256()
                    else:
                        found.update(b",")
                    found.update(ids.encode())
            if found:
                yield node, found.hexdigest()

        yield from _batches(rows(), _arrow("node long, ends_sha256 string"))

    runs = parts.where("ids IS NOT NULL").repartition("node").sortWithinPartitions("node", "conv_id").select("node", "ids")
    return runs.mapInArrow(digest, "node long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the trie of ``turns``, the root included.

    Takes ``conv_id`` (unique) and ``turns`` as ``conversation_turns`` gives
    them; a null or empty list is a conversation that ends at the root. Members of a node are
    the conversations that start with its turns. Columns: ``conv_id`` (smallest
    member), ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes below or at the node), ``saved_tokens`` (text
    bytes that storing each turn once saves from the node down) and
    ``ends_sha256`` of the ids that end here, in order. No rows without conversations.

    Copies of one conversation may stand in many tasks: ids break ties in the
    sorting, so borders also fall between copies.
    """
    spark = conversations.sparkSession
    path = F.unhex(F.coalesce(F.array_join("turns", ""), F.lit(""))).alias("path")
    paths = written(conversations.select("conv_id", path), "paths")
    n_convs, n_turns = paths.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("path")), F.lit(0)) / TURN_BYTES).first()
    if not n_convs:
        return spark.createDataFrame([], NODE)
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(n_turns // shard_turns) + 1)
    likely = paths.where(F.octet_length("path") <= LONGEST_BORDER * TURN_BYTES).sample(min(1.0, 10 * shards / n_convs), seed=1)
    sample = sorted((bytes(r["path"]), r["conv_id"]) for r in likely.select("path", "conv_id").toLocalIterator())
    borders = sorted({sample[i * len(sample) // shards] for i in range(1, shards)}) if sample else []
    skeleton = Skeleton([path for path, _ in borders])

    @F.pandas_udf("int")
    def shard_of(path: pd.Series, conv: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(borders, (bytes(p), c)) for p, c in zip(path, conv, strict=True)], dtype="int32")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        yield from _batches(_walk(rows, skeleton), _arrow(_PARTS))

    sharded = paths.withColumn("shard", shard_of("path", "conv_id")).repartitionById(len(borders) + 1, F.col("shard"))
    ordered = sharded.sortWithinPartitions("shard", "path", "conv_id").select("shard", "conv_id", "path")
    parts = written(ordered.mapInArrow(walk, _PARTS), "trie_parts")

    # The skeleton has a bounded number of nodes; its sums are carried up from the deepest nodes.
    partial = parts.where("node IS NOT NULL AND ids IS NULL").groupBy("node")
    sums = partial.agg(F.min("conv_id"), *map(F.sum, ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    totals = {node: list(found) for node, *found in sums.collect()}
    for node in sorted(totals, key=lambda n: -skeleton.depths[n]):
        found = totals[node]
        found[3] = found[3] or 1
        found[4] += (found[1] - 1) * skeleton.sizes[node] if node else 0
        if node:
            above = totals[skeleton.parents[node]]
            above[0] = min((c for c in (above[0], found[0]) if c is not None))
            above[1:] = [above[1] + found[1], above[2] + 1, above[3] + found[3], above[4] + found[4]]
    rows = [
        (found[0], skeleton.depths[n], totals[skeleton.parents[n]][0] if n else None, *found[1:], n) for n, found in totals.items()
    ]
    shared = spark.createDataFrame(rows, NODE.replace(", ends_sha256 string", ", node long"))
    ends = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    names = [c.split()[0] for c in NODE.split(", ")]
    skeleton_nodes = shared.join(_ends(parts), "node", "left").select(*names[:-1], ends)
    above = shared.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("above"))
    parent = F.coalesce("parent_conv_id", "above").alias("parent_conv_id")
    finished = parts.where("node IS NULL").join(F.broadcast(above), "parent_node", "left")
    return finished.select(*(parent if c == "parent_conv_id" else c for c in names)).unionByName(skeleton_nodes)


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of conversations that open with turns of the first one of their five.

    Of each conversation, up to eight first turns (as many as its id's checksum
    says) are those of the conversation whose id is the next lower multiple of five.
    """
    length = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9
    turns = written(conversation_turns(conversations), "conversation_turns")
    return prefix_trie(share_openings(turns, F.col("conv_id") - F.col("conv_id") % 5, length, 8))
