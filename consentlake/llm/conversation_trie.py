"""A trie of conversations: turns that conversations share from the start are one node each.

Every conversation is cut into blocks of a fixed number of turns, and each block is
named by a digest of all turns up to its end.  Conversations are first grouped by
these names alone.  Where all that follows a common beginning is one and the same
block, its turns are nodes as they stand; only where siblings diverge inside a block
are its turn boundaries looked at one by one.

A node belongs to its smallest member.  The nodes of one owner are the end of that
conversation's own path, so whatever is summed over a subtree is a sum over the
subtree's members, less what lies above on the owner's path.  No step walks the tree
level by level, and no group is gathered in one place.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consentlake.llm.common import stage

_ROOT = bytes(16)
_TURNS = "array<struct<node: binary, parent: binary, depth: bigint, bytes: bigint>>"
_TURNS_ARROW = pa.list_(pa.struct([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("bytes", pa.int64())]))
_ROWS = 2048
_CHUNK = 1 << 20


def _content() -> Column:
    """A digest of a turn's role and text; null is empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))


def _in_order() -> list[Column]:
    """Turns in order, those without a number first; turns of one number in an order that their content fixes."""
    return [F.col("turn").asc_nulls_first(), F.col("content")]


def _name_blocks(length: int):
    """From sorted turns, one row per conversation and block; a conversation of any length takes the memory of one block."""

    def batch(rows):
        ids, ends, turns = zip(*rows, strict=True)
        return pa.RecordBatch.from_pydict({"conv_id": pa.array(ids, pa.int64()), "ends": pa.array(ends), "turns": pa.array(turns, _TURNS_ARROW)})

    def run(batches):
        conversation, node, depth, held, rows = None, _ROOT, 0, [], []
        for part in batches:
            for conv_id, content, size in zip(*(part.column(c).to_pylist() for c in ("conv_id", "content", "bytes")), strict=True):
                if held and (conv_id != conversation or len(held) == length):
                    rows.append((conversation, conv_id != conversation, held))
                    held = []
                if conv_id != conversation:
                    conversation, node, depth = conv_id, _ROOT, 0
                parent, node, depth = node, hashlib.blake2b(node + content, digest_size=16).digest(), depth + 1
                held.append({"node": node, "parent": parent, "depth": depth, "bytes": size})
                if len(rows) == _ROWS:
                    yield batch(rows)
                    rows = []
        if held:
            rows.append((conversation, True, held))
        if rows:
            yield batch(rows)

    return run


def _by_node(blocks: DataFrame, only: DataFrame, **values: Column) -> DataFrame:
    """Values of distinct blocks (name, turns, and the given columns) combined per node.

    The turns of a block that alone follows its beginning (`only`) take the
    block's values as they are; those of diverging blocks are combined.
    """
    turns = blocks.join(only, "name", "left").select("alone", *values, F.inline("turns"))
    same, keys = turns.filter("alone").drop("alone"), ["node", "parent", "depth", "bytes"]
    return same.unionByName(turns.filter("alone is null").groupBy(*keys).agg(*(v.alias(c) for c, v in values.items())))


def build(turns: DataFrame, conversations: DataFrame | None = None, block: int = 8) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    `turns` holds conv_id (bigint), turn, role and text; `conversations` may list
    more conv_ids, of conversations without turns, which end at the root.  Turns
    are equal if role and text are, null counting as empty.  Turns without a
    number come first; turns that share one follow each other, each counted.  Rows
    without a conv_id take no part, other columns are ignored, and without any
    conversation there are no nodes.

    Nodes: node and parent (16 bytes each; null above the root), depth, conv_id
    (the smallest member), parent_conv_id, n_convs, n_children, n_leaves (of the
    subtree), bytes (of the node's own text), saved_bytes (what a store that holds
    each node's text once saves in the subtree).  Ends: conv_id, node.
    """
    light = turns.filter("conv_id is not null").select(F.col("conv_id").cast("bigint"), "turn", _content().alias("content"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("bytes"))
    ordered = light.repartition("conv_id").sortWithinPartitions("conv_id", *_in_order())
    blocks = stage(ordered.mapInArrow(_name_blocks(block), f"conv_id bigint, ends boolean, turns {_TURNS}"), "prefix-blocks")
    name, begin = F.element_at("turns", -1)["node"].alias("name"), F.col("turns")[0]["parent"].alias("begin")

    ends = blocks.filter("ends").select("conv_id", name.alias("node"))
    if conversations is not None:
        silent = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("bigint")).distinct().join(ends, "conv_id", "left_anti")
        ends = ends.union(silent.select("conv_id", F.lit(_ROOT)))

    distinct = blocks.groupBy(name, begin, "turns").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    only = distinct.groupBy("begin").agg(F.count("*").alias("n"), F.min("name").alias("name")).filter("n = 1").select("name", F.lit(True).alias("alone"))
    nodes = stage(_by_node(distinct, only, n_convs=F.sum("n_convs"), conv_id=F.min("conv_id")), "prefix-nodes")

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"]).withColumns({"leaf": (F.col("n_children") == 0).cast("bigint"), "saved": (F.col("n_convs") - 1) * F.col("bytes")})
    nodes = stage(nodes, "prefix-nodes")
    owners = nodes.groupBy("conv_id").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))
    sums = blocks.join(owners, "conv_id").groupBy(name, "turns").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes"))
    sums = _by_node(sums, only, n_leaves=F.sum("n_leaves"), saved_bytes=F.sum("saved_bytes")).select("node", "n_leaves", "saved_bytes")
    above = F.coalesce(F.sum("saved").over(Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # The root is one row; all nodes of depth 1 take their parent from it instead of meeting in a join.
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    tops = nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"), F.sum("leaf").alias("n_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_bytes"))
    root = root.withColumn("node", F.lit(_ROOT)).join(F.broadcast(tops.withColumn("node", F.lit(_ROOT))), "node").select(
        "node", F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("bigint").alias("depth"), "conv_id", F.lit(None).cast("bigint").alias("parent_conv_id"),
        "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.lit(0).cast("bigint").alias("bytes"), "saved_bytes",
    )
    below = nodes.withColumn("above", above).join(sums, "node").withColumn("saved_bytes", F.col("saved_bytes") - F.col("above"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    deeper = below.filter("depth > 1").join(parents, "parent")
    first = below.filter("depth = 1").join(F.broadcast(root.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))), "parent")
    return root.unionByName(first.select(*root.columns)).unionByName(deeper.select(*root.columns)), ends


def with_texts(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """The nodes with role and text of their turn, each text once: what a store of the conversations keeps (the root has none)."""
    depth = F.row_number().over(Window.partitionBy("conv_id").orderBy(*_in_order()))
    placed = turns.select("conv_id", "turn", "role", "text", _content().alias("content")).withColumn("depth", depth.cast("bigint"))
    return nodes.join(placed.select("conv_id", "depth", "role", "text"), ["conv_id", "depth"], "left")


def _join_ids(batches):
    """Sorted ids of each node as comma-separated text, in pieces of about a megabyte."""
    node, first, held, size = None, None, [], 0
    piece = lambda: pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "first": pa.array([first], pa.int64()), "ids": [",".join(held)]})
    for part in batches:
        for at, conv_id in zip(part.column("node").to_pylist(), part.column("conv_id").to_pylist(), strict=True):
            if held and (at != node or size > _CHUNK):
                yield piece()
                held, size = [], 0
            if not held:
                node, first = at, conv_id
            held.append(str(conv_id))
            size += len(held[-1]) + 1
    if held:
        yield piece()


def _hash_pieces(batches):
    node, state = None, None
    done = lambda: pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [state.hexdigest()]})
    for part in batches:
        for at, ids in zip(part.column("node").to_pylist(), part.column("ids").to_pylist(), strict=True):
            if state is not None and at == node:
                state.update(b"," + ids.encode())
                continue
            if state is not None:
                yield done()
            node, state = at, hashlib.sha256(ids.encode())
    if state is not None:
        yield done()


def digest_ends(ends: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids, ascending and comma-separated.

    Two tries can thus be compared without moving their members.  The ids of a
    node with very many are joined by several tasks; one task then only hashes.
    """
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_join_ids, "node binary, first bigint, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hash_pieces, "node binary, ends_sha256 string")
