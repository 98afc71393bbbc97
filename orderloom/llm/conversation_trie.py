"""The trie of conversation openings: which conversations share their first turns.

Each distinct sequence of first turns is a node. Totals over subtrees are computed by
time-forward processing: nodes are sorted by reverse level order, and each sends its totals to
its parent through a priority queue, so a parent finds all of them when its turn comes.

The trie is cut into shards where the number of conversations falls below a capacity. A shard
has no more nodes on a level than that, which bounds its queue, however large the trie; tasks
need no disk of their own. Shard roots then send their totals to the part above them, which is
cut in the same way at the square of the capacity, and so on up to the root.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.saved import saved

SHARD_CONVERSATIONS = 10_000
CHUNK_IDS = 4096

_TOTALS = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
           "n_leaves bigint, saved_tokens bigint, is_top boolean")


def _openings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and number of first turns, from 0 on, with a 128-bit hash of those turns."""
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.withColumn("depth", F.row_number().over(order).cast("bigint"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paths = placed.select("conv_id", "depth", F.length("text").cast("bigint").alias("chars"),
                          F.bit_xor(F.xxhash64("depth", "role", "text")).over(so_far).alias("high"),
                          F.bit_xor(F.xxhash64("text", "role", "depth")).over(so_far).alias("low"))
    ids = turns.select("conv_id")
    ids = ids if conversations is None else ids.unionByName(conversations.select("conv_id"))
    none = F.lit(0).cast("bigint")
    return paths.unionByName(ids.distinct().select("conv_id", *[none.alias(c) for c in ("depth", "chars", "high", "low")]))


def _layer(n_convs: Column, capacity: int) -> Column:
    """0 for up to ``capacity`` conversations, 1 for up to its square, and so on."""
    layer, size = F.lit(0), capacity
    while size < 1 << 62:
        layer = layer + (n_convs > size).cast("int")
        size *= capacity
    return layer


def _forward(batches):
    """Subtree totals of shards whose nodes come in reverse level order."""
    queue: list[tuple[int, int, int, int]] = []
    shard = None
    for batch in batches:
        columns = batch.to_pydict()
        out = []
        for conv, depth, parent, n_convs, children, leaves, tokens, top_conv, top_depth in zip(
                *(columns[c] for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                       "saved_tokens", "top_conv_id", "top_depth"))):
            if shard != (top_conv, top_depth):
                shard, queue = (top_conv, top_depth), []
            while queue and queue[0][:2] == (-depth, conv):
                _, _, more_leaves, more_tokens = heappop(queue)
                children, leaves, tokens = children + 1, leaves + more_leaves, tokens + more_tokens
            leaves = leaves if children else 1
            is_top = (conv, depth) == shard
            if not is_top:
                heappush(queue, (1 - depth, parent, leaves, tokens))
            out.append((conv, depth, parent, n_convs, children, leaves, tokens, is_top))
        if out:
            kinds = [pa.int64()] * 7 + [pa.bool_()]
            names = [part.split()[0] for part in _TOTALS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out), kinds)], names)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                capacity: int = SHARD_CONVERSATIONS) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of all conversation openings, and where each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by ``turn``, nulls
    first, then role and text. A null role or text counts as empty. ``conversations`` may
    name more conversations, which have no turns and end at the root. A repeated row is one more turn.

    A node is named by its smallest conversation and its ``depth``, the number of turns. The first
    result has ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves``, the
    childless nodes below it or itself, and ``saved_tokens``, the characters that are stored once
    instead of once per conversation in its subtree. The second has ``conv_id`` and ``depth`` of a
    node and ``member_id``, a conversation that ends there. Both are empty without conversations.

    The turns of one conversation are numbered in one task, which sorts them on disk if need be.
    """
    if capacity < 2:
        raise ValueError("capacity must be at least 2")
    openings = saved(_openings(turns, conversations), "openings")
    key = ["depth", "high", "low"]
    groups = saved(openings.groupBy(*key).agg(F.min("conv_id").alias("first_id"), F.count(F.lit(1)).alias("n_convs")), "groups")
    path = Window.partitionBy("conv_id").orderBy("depth")
    layers = Window.partitionBy("conv_id", "layer").orderBy("depth")
    placed = openings.join(groups, key).withColumn("layer", _layer(F.col("n_convs"), capacity))
    placed = saved(placed.select(
        "conv_id", "depth", "first_id", "n_convs", "layer", F.lag("first_id").over(path).alias("parent_conv_id"),
        F.lead("depth").over(path).isNull().alias("is_end"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
        F.first("first_id").over(layers).alias("top_conv_id"), F.first("depth").over(layers).alias("top_depth")), "placed")
    nodes = placed.filter("conv_id = first_id").drop("first_id", "is_end")
    done, arrived = [], None
    for (layer,) in nodes.select("layer").distinct().orderBy("layer").collect():
        part = nodes.filter(F.col("layer") == layer)
        none = F.lit(0).cast("bigint")
        if arrived is None:
            part = part.withColumns({"n_children": none, "n_leaves": none})
        else:
            part = part.join(arrived, ["conv_id", "depth"], "left").withColumns({
                "n_children": F.coalesce("children", none), "n_leaves": F.coalesce("leaves", none),
                "saved_tokens": F.col("saved_tokens") + F.coalesce("tokens", none)})
        shards = part.repartition("top_conv_id", "top_depth").sortWithinPartitions(
            "top_conv_id", "top_depth", F.desc("depth"), "conv_id")
        done.append(saved(shards.mapInArrow(_forward, _TOTALS), "totals"))
        tops = done[0]
        for more in done[1:]:
            tops = tops.unionByName(more)
        arrived = tops.filter("is_top AND depth > 0").groupBy(
            F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
            F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("tokens"))
    totals = nodes.sparkSession.createDataFrame([], _TOTALS)
    for part in done:
        totals = totals.unionByName(part)
    ends = placed.filter("is_end").select(F.col("first_id").alias("conv_id"), "depth", F.col("conv_id").alias("member_id"))
    return totals.drop("is_top"), ends


def _chunks(batches):
    """Runs of sorted ids of the same node as one row of text."""
    node, first, ids = None, None, []

    def row():
        return pa.RecordBatch.from_pylist([{"conv_id": node[0], "depth": node[1], "first_id": first, "ids": ",".join(ids)}], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("first_id", pa.int64()), ("ids", pa.string())])
    for batch in batches:
        for conv, depth, member in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "member_id"))):
            if ids and (node != (conv, depth) or len(ids) == CHUNK_IDS):
                yield row()
                ids = []
            if not ids:
                node, first = (conv, depth), member
            ids.append(str(member))
    if ids:
        yield row()


def _digests(batches):
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    node, digest = None, None
    for batch in batches:
        out = []
        for conv, depth, ids in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "ids"))):
            if node != (conv, depth):
                if node:
                    out.append({"conv_id": node[0], "depth": node[1], "ends_sha256": digest.hexdigest()})
                node, digest = (conv, depth), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist(out, schema=schema)
    if node:
        yield pa.RecordBatch.from_pylist([{"conv_id": node[0], "depth": node[1], "ends_sha256": digest.hexdigest()}], schema=schema)


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    Ids are sorted over all tasks and joined in long pieces first, so that a node where very many
    conversations end sends few rows to the task that digests them, one piece at a time.
    """
    order = ["conv_id", "depth", "member_id"]
    pieces = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _chunks, "conv_id bigint, depth bigint, first_id bigint, ids string")
    return pieces.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "first_id").mapInArrow(
        _digests, "conv_id bigint, depth bigint, ends_sha256 string")
