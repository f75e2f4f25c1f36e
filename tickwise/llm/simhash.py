"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint sums up a document's word shingles in 64 bits.  Fingerprints
within ``max_bits`` of each other agree exactly on at least two of
``max_bits + 2`` blocks of bits, so only fingerprints that share such a pair of
blocks meet.  There, a table of distances to fixed reference fingerprints
(pivots) rules pairs out: by the triangle inequality two fingerprints within
``max_bits`` differ by at most that much in every column.  Survivors are
verified on the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.selection import join_counted, keep_rows
from tickwise.sinks.tables import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Shingles of one text that are hashed at once.
SHINGLE_BLOCK = 65_536
#: Reference fingerprints of the distance table: random, but the same everywhere.  One byte each holds a distance.
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 8, dtype=np.uint64).view(np.int64).tolist()
#: Fingerprints of one bucket that a task compares at once; larger buckets are cut into parts that meet pairwise.
BUCKET_ROWS = 8_192


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's shingles of ``words`` lower-cased (A-Z) words, as an unsigned 64-bit number.

    A bit is set if it is set in over half of the shingles' hashes, repeats
    included.  A text with fewer words is one shingle; without words it gives 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined, digest = b" ".join(tokens), xxhash.xxh64_digest
    if len(tokens) <= words:
        return int.from_bytes(digest(joined, HASH_SEED))
    starts = [0, *accumulate(len(t) + 1 for t in tokens)]
    ends, total, ones = starts[words:], 0, np.zeros(64, np.int64)
    while total < len(ends):  # a block of shingles at a time, so that long texts need little memory
        block = zip(starts[total:total + SHINGLE_BLOCK], ends[total:total + SHINGLE_BLOCK])
        hashes = np.frombuffer(b"".join([digest(joined[a:b - 1], HASH_SEED) for a, b in block]), np.uint8).reshape(-1, 8)
        ones += np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes())


def document_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, digest, print``: a hash of each document's exact text, and its fingerprint as a signed BIGINT."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(2)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))], ["doc_id", "digest", "print"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, digest long, print long")


def _masks(max_bits: int) -> list[int]:
    """One mask for each pair of blocks, as signed 64-bit numbers."""
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def pivot_distances(prints: Column) -> Column:
    """Distances of a fingerprint to all pivots, a byte each, as one BIGINT."""
    packed = F.lit(0).cast("long")
    for i, pivot in enumerate(PIVOTS):
        packed = packed.bitwiseOR(F.call_function("shiftleft", F.bit_count(prints.bitwiseXOR(F.lit(pivot))).cast("long"), F.lit(8 * i)))
    return packed


def _near(prints, table, others, other_table, max_bits: int):
    """Which of two equally long (or broadcast) rows of fingerprints are within ``max_bits``."""
    gap = np.abs(table.astype(np.int8) - other_table.astype(np.int8)).max(axis=-1)
    found = gap <= max_bits
    prints, others = np.broadcast_arrays(prints, others)
    found[found] = np.bitwise_count(prints[found] ^ others[found]) <= max_bits
    return found


def _bucket_links(ids, prints, table, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join up each group of fingerprints of a bucket, one for each member but the first.

    Fingerprints that are reached leave the rest, so a dense group costs little
    and no pair is written twice.
    """
    rest = np.argsort(ids, kind="stable")
    while len(rest):
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            at = reached.pop()
            near = _near(prints[rest], table[rest], prints[at], table[at], max_bits)
            for i in rest[near]:
                yield ids[i], ids[root]
            reached.extend(rest[near])
            rest = rest[~near]


def _links(max_bits: int):
    """Links of rows (``bucket`` columns, ``node``, ``print``) that arrive ordered by bucket."""
    def flush(table: pa.Table) -> pa.RecordBatch:
        ids, prints, packed = (table.column(c).to_numpy() for c in ("node", "print", "distances"))
        prints, distances = prints.view(np.uint64), packed.view(np.uint8).reshape(-1, len(PIVOTS))
        keys = np.stack([table.column(c).to_numpy() for c in ("mask", "value", "part", "other")])
        starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
        sizes = np.diff(np.r_[starts, len(ids)])
        two = starts[sizes == 2]
        near = two[_near(prints[two], distances[two], prints[two + 1], distances[two + 1], max_bits)]
        found = [(ids[near], ids[near + 1])]
        for a, n in zip(starts[sizes > 2], sizes[sizes > 2]):
            pairs = list(_bucket_links(ids[a:a + n], prints[a:a + n], distances[a:a + n], max_bits))
            if pairs:
                found.append(tuple(np.array(pairs, np.int64).T))
        left, right = (np.concatenate(x) for x in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["node", "near"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            keys = np.stack([table.column(c).to_numpy() for c in ("mask", "value", "part", "other")])
            same = (keys == keys[:, -1:]).all(axis=0)
            cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
            if cut:  # the last bucket may go on in the next batch
                yield flush(table.slice(0, cut))
            held = table.slice(cut)
        if held is not None:
            yield flush(held)

    return run


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``node, near``: links that connect all distinct fingerprints (``node, print``) within ``max_bits``.

    Every pair within reach ends up in one connected component; not every pair is listed.
    """
    buckets = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("value"))
                                  for i, m in enumerate(_masks(max_bits))]))
    # The distance table is computed once, before fingerprints are copied to their buckets.
    known = materialize(nodes.select("node", "print", pivot_distances(F.col("print")).alias("distances")), "pivot_distances")
    keyed = known.select("node", "print", "distances", buckets.alias("b")).select("node", "print", "distances", "b.*")
    full = (keyed.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .select("mask", "value", F.ceil(F.col("n") / bucket_rows).cast("int").alias("parts")))
    keyed = keyed.join(full, ["mask", "value"])
    own = F.pmod(F.xxhash64("node"), "parts").cast("int")
    meets = keyed.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = meets.select("mask", "value", F.least("own", "with").alias("part"), F.greatest("own", "with").alias("other"), "node", "print", "distances")
    keys = ["mask", "value", "part", "other"]
    return cells.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_links(max_bits), "node long, near long")


def _grouped(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """Fingerprints of all documents, with the ``group`` of each and the group's smallest ``doc_id`` as ``component_id``."""
    prints = materialize(document_fingerprints(docs, words), "fingerprints")
    nodes = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies")).withColumn("node", F.col("print")), "fingerprint_nodes")
    components = connected_components(fingerprint_links(nodes, max_bits))
    grouped = materialize(nodes.join(components, "node", "left").select("print", "least", "copies", F.coalesce("component", "node").alias("group")), "fingerprint_groups")
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"), F.count(F.lit(1)).alias("members"))
    known = join_counted(grouped, least, ["group"], "members").select("print", "copies", "group", "component_id")
    return join_counted(prints, known, ["print"], "copies").drop("copies")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links reach.  Documents
    without words, null texts included, share fingerprint 0.  Rows with a null
    ``doc_id`` are linked as well; a component without any id has a null one.
    Rows that repeat a ``doc_id`` are each returned.  Other columns are not read.
    """
    return _grouped(docs, words, max_bits).select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest ``doc_id``.

    Where several texts of a group share that id, or have none, one of them stays.
    """
    rows = _grouped(docs, words, max_bits).groupBy("doc_id", "digest").agg(
        F.min("group").alias("group"), F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("copies"))
    first = rows.where("doc_id <=> component_id").groupBy("group").agg(F.min("digest").alias("first"), F.count(F.lit(1)).alias("texts"))
    rows = rows.join(first.where("texts > 1"), "group", "left")
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("first").isNull() | (F.col("digest") == F.col("first")))
    return keep_rows(docs, F.xxhash64("text"), rows.select("doc_id", "digest", kept.alias("kept"), "copies"))
