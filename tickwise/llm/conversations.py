"""Prefix trie of conversations, by digests of blocks of turns.

Every turn gets a digest of its conversation up to and including it.
Conversations are grouped by the digests at the ends of fixed-length blocks of
turns first.  Where all conversations that go on after a block share the next
one, its turns have the same members and follow from the group; only blocks
where siblings diverge are looked at turn by turn.  No task holds a whole
conversation or all members of a node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.selection import join_counted
from tickwise.sinks.tables import materialize

BLOCK_TURNS = 4
#: Conversation ids of a node are joined to texts by ranges of this many ids.
ID_RANGE = 65_536
NODE = ["depth", "a", "b"]


def _running(rows: DataFrame, spread: list[int], values: dict[str, Column], backwards: bool = False) -> DataFrame:
    """Add running aggregates of each conversation's turns, the current one included.

    ``values`` are columns of an aggregate function over numbers; names starting with
    ``x_`` are combined by exclusive or, others by addition.  Conversations in
    ``spread`` lie in several parts, whose totals carry over to the next part.
    """
    way = F.desc if backwards else F.asc
    inner = Window.partitionBy("conv_id", "part").orderBy(way("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows.select("*", *[v.over(inner).alias(name) for name, v in values.items()])
    if not spread:
        return out
    earlier = Window.partitionBy("conv_id").orderBy(way("part")).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.where(F.col("conv_id").isin(spread)).groupBy("conv_id", "part").agg(*[v.alias(name) for name, v in values.items()])
    fold = lambda name: (F.bit_xor if name.startswith("x_") else F.sum)(name).over(earlier).alias(f"before_{name}")
    before = totals.select("conv_id", "part", *[fold(name) for name in values])
    out = out.join(F.broadcast(before), ["conv_id", "part"], "left")
    for name in values:
        so_far = F.coalesce(f"before_{name}", F.lit(0))
        out = out.withColumn(name, F.col(name).bitwiseXOR(so_far) if name.startswith("x_") else F.col(name) + so_far)
    return out.drop(*[f"before_{name}" for name in values])


def turn_digests(turns: DataFrame) -> tuple[DataFrame, list[int]]:
    """``conv_id, depth, a, b, up_a, up_b, chars, part, at``: two digests of the conversation up to each turn, and up to the one before.

    Also returns the conversations that lie in more than one part; there are fewer of them than parts.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("h"), F.xxhash64(text, role).alias("g"),
                                                     F.length(text).cast("long").alias("chars"))
    order = ["conv_id", F.asc_nulls_first("turn"), "h", "g"]
    placed = F.monotonically_increasing_id()
    rows = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "h", "g", "chars", placed.alias("at"))
                       .withColumn("part", F.call_function("shiftright", F.col("at"), F.lit(33))), "turns")
    ends = rows.groupBy("part").agg(F.min("conv_id").alias("lo"), F.max("conv_id").alias("hi"))
    spread = [r[0] for r in ends.select(F.explode(F.array_distinct(F.array("lo", "hi"))).alias("c")).groupBy("c").count().where("count > 1").collect()]
    rows = _running(rows, spread, {"depth": F.count(F.lit(1))})
    rows = rows.withColumn("h", F.xxhash64("depth", "h", "g")).withColumn("g", F.xxhash64("g", "h", "depth"))
    rows = _running(rows, spread, {"x_a": F.bit_xor("h"), "x_b": F.bit_xor("g")})
    rows = rows.select("conv_id", "depth", F.col("x_a").alias("a"), F.col("x_b").alias("b"), F.col("x_a").bitwiseXOR(F.col("h")).alias("up_a"),
                       F.col("x_b").bitwiseXOR(F.col("g")).alias("up_b"), "chars", "part", "at")
    return materialize(rows, "turn_digests"), spread


def _nodes(turns: DataFrame, block_turns: int) -> DataFrame:
    """``depth, a, b, up_a, up_b, chars, n, least``: the distinct prefixes with their number of conversations and the smallest one."""
    turn = F.struct("depth", "a", "b", "up_a", "up_b", "chars")
    block = F.floor((F.col("depth") - 1) / block_turns).alias("block")
    blocks = turns.groupBy("conv_id", block).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    first, last = F.col("turns")[0], F.element_at("turns", -1)
    blocks = blocks.select("conv_id", "turns", first["depth"].alias("start"), first["up_a"].alias("up_a"), first["up_b"].alias("up_b"),
                           *[last[c].alias(c) for c in NODE])
    groups = materialize(blocks.groupBy("start", "up_a", "up_b", *NODE).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("conv_id", "turns")).alias("m"))
                         .select("start", "up_a", "up_b", "n", F.col("m.conv_id").alias("least"), "m.turns"), "blocks")
    starts = groups.groupBy("start", "up_a", "up_b").agg(F.count(F.lit(1)).alias("siblings"))
    groups = materialize(join_counted(groups, starts, ["start", "up_a", "up_b"], "siblings").select("siblings", "n", "least", F.explode("turns").alias("t")), "siblings")
    turns = groups.select("siblings", "t.*", "n", "least")
    refined = turns.where("siblings > 1").groupBy("depth", "a", "b", "up_a", "up_b", "chars").agg(F.sum("n").alias("n"), F.min("least").alias("least"))
    return turns.where("siblings = 1").drop("siblings").unionByName(refined)


def _id_digests(ends: DataFrame) -> DataFrame:
    """``depth, a, b, ends_sha256``: SHA-256 of each node's ``conv_id`` in ascending order, joined by commas.

    Ranges of ids are joined to texts in parallel; what is left to do in order for one node is the digest.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    texts = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, done = None, None, []
        for batch in batches:
            for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if key == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])
                done = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], [*NODE, "ends_sha256"])

    rows = texts.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids")
    return rows.mapInArrow(run, "depth long, a long, b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations: a node of their prefix trie.

    ``turns`` has ``conv_id, turn, role, text``, ordered by turn (null first;
    equal turns in an order that follows from their contents alone).  Null roles
    and texts count as empty, rows without a ``conv_id`` are left out, repeated
    rows are turns of their own, and other columns are not read.
    ``conversations`` (``conv_id``) may name conversations without turns.

    Columns: ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null
    for the root), ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (code
    points that members share, over the subtree) and ``ends_sha256`` (digest of the
    members that end here).  Without conversations there are no rows.
    """
    spark = turns.sparkSession
    rows, spread = turn_digests(turns)
    nodes = materialize(_nodes(rows, block_turns), "trie_nodes")
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "trie_nodes")

    # Each node hands its share to its smallest member; a subtree's sum is that of its members' shares from its depth on.
    share = nodes.select(F.col("least").alias("conv_id"), "depth", ((F.col("n") - 1) * F.col("chars")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    held = rows.select("conv_id", "part", "at", *NODE).join(share, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaf"])
    held = materialize(_running(held, spread, {"below": F.sum("saved"), "leaves": F.sum("leaf"), "left": F.count(F.lit(1))}, backwards=True), "trie_shares")
    sums = held.groupBy(*NODE).agg(F.sum("below").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))

    ids = rows.select("conv_id") if conversations is None else rows.select("conv_id").unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    ids = ids.groupBy("conv_id").count().select("conv_id")
    silent = ids.join(rows.where("depth = 1").select("conv_id"), "conv_id", "left_anti").select(*[F.lit(0).cast("long").alias(c) for c in NODE], "conv_id")
    ends = _id_digests(held.where("left = 1").select(*NODE, "conv_id").unionByName(silent))

    least, members = ids.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    if not members:
        return nodes.select(*[F.lit(None).cast("long").alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")],
                            F.lit("").alias("ends_sha256")).limit(0)
    top = sums.where("depth = 1").agg(F.coalesce(F.sum("saved_tokens"), F.lit(0)), F.coalesce(F.sum("n_leaves"), F.lit(0)), F.count(F.lit(1))).first()
    root = spark.createDataFrame([(0, 0, 0, least, None, members, top[2], top[1] or 1, top[0])],
                                 "depth long, a long, b long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
    parents = nodes.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                                                   F.col("least").alias("parent_conv_id"), F.col("n_children").alias("siblings"))
    below = nodes.where("depth = 1").withColumn("parent_conv_id", F.lit(least)).unionByName(
        join_counted(nodes.where("depth > 1"), parents, ["depth", "up_a", "up_b"], "siblings").drop("siblings"))
    below = below.join(sums, NODE).select(*NODE, F.col("least").alias("conv_id"), "parent_conv_id", F.col("n").alias("n_convs"), "n_children", "n_leaves", "saved_tokens")
    nothing = hashlib.sha256(b"").hexdigest()
    return below.unionByName(root).join(ends, NODE, "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                                                                   F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
