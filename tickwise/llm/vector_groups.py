"""Near-duplicate vectors, by counting collisions of one-dimensional projections.

Inside a cell of vectors, each of several orthogonal projections is sorted, and
every vector looks at the window around its own value.  Two vectors within reach
of each other can miss the window in few projections only, as the squared gaps
add up to at most their squared distance; pairs with enough collisions are
verified by their cosine.

Cells keep work from growing with the square of the table.  They come from the
sides of random planes, drawn in as many independent tables as it takes for pairs
at the threshold to share a cell in one of them with probability ``recall``.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.selection import join_counted
from tickwise.sinks.tables import materialize

LEAST_COSINE = 0.98
RECALL = 0.99999
PROJECTIONS = 16
#: Vectors that a cell is meant to hold; fuller cells are cut into parts that meet pairwise.
CELL_ROWS = 2_048
#: Half the width of a window, as a share of the greatest distance at the threshold.
WINDOW = 0.5
_QUERIES, _PAIRS = 256, 65_536
CELL = ["label", "size", "table", "code", "part", "other"]


def usable(values: Column) -> Column:
    """Whether an ``array<double>`` is a direction: not null, empty or zero, and without null or non-finite components."""
    return F.coalesce((F.size(values) > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0),
                      F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, so that very large and very small components neither overflow nor vanish."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def colliding_pairs(units: np.ndarray, least: float = LEAST_COSINE, projections: int = PROJECTIONS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows (``i < j`` in the order of the first projection) with a cosine of ``least`` or more; none is missed."""
    rows, size = units.shape
    count = min(projections, size)
    turn = np.linalg.qr(np.random.default_rng(13).normal(size=(size, count)))[0]
    values = units @ turn
    order = np.argsort(values[:, 0], kind="stable")
    values, units = values[order], units[order]
    reach = 2 - 2 * least
    half = WINDOW * np.sqrt(reach) + 1e-9
    needed = count - (ceil(1 / WINDOW**2) - 1)  # one more miss would use up the distance
    ranks, first, width = (np.empty((count, rows), np.uint16) for _ in range(3))
    for p in range(count):
        ranked = np.argsort(values[:, p], kind="stable")
        ranks[p, ranked] = np.arange(rows)
        ordered = values[ranked, p]
        first[p] = np.searchsorted(ordered, values[:, p] - half)
        width[p] = np.searchsorted(ordered, values[:, p] + half, "right") - first[p]
    for at in range(0, rows, _QUERIES):
        end = min(at + _QUERIES, rows)
        stop = int(first[0, end - 1]) + int(width[0, end - 1])
        hits = np.zeros((end - at, stop - at), np.uint8)
        for p in range(count):  # unsigned, so that ranks before the window wrap around beyond its width
            hits += (ranks[p, None, at:stop] - first[p, at:end, None]) < width[p, at:end, None]
        i, j = np.nonzero(hits >= needed)
        i, j = i[j > i] + at, j[j > i] + at
        for k in range(0, len(i), _PAIRS):
            a, b = i[k:k + _PAIRS], j[k:k + _PAIRS]
            near = np.einsum("ij,ij->i", units[a], units[b]) >= least
            yield order[a[near]], order[b[near]]


def _cell_links(table: pa.Table, least: float) -> pa.Table:
    """``node, near, links``: each linked vector of a cell, the first one of its group there, and how many others it links to.

    Links are counted in the first table in which both vectors share a cell.
    """
    rows = len(table)
    nodes, copies, own = (table.column(c).to_numpy() for c in ("node", "copies", "own"))
    tables, across = table.column("table")[0].as_py(), table.column("part")[0].as_py() != table.column("other")[0].as_py()
    codes = table.column("codes").combine_chunks().flatten().to_numpy().reshape(rows, -1)[:, :tables]
    links, linked, group = np.zeros(rows, np.int64), np.zeros(rows, bool), np.arange(rows)

    def root(i):
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for a, b in colliding_pairs(directions(matrix(table.column("vector"), rows)), least):
        if across:
            apart = own[a] != own[b]
            a, b = a[apart], b[apart]
        linked[a] = linked[b] = True
        new = ~(codes[a] == codes[b]).any(axis=1)
        np.add.at(links, a[new], copies[b[new]])
        np.add.at(links, b[new], copies[a[new]])
        # Most pairs of a dense group are joined already; only the others are walked through.
        while True:
            tops = group[group[group]]
            group[:] = tops
            open_pairs = np.flatnonzero(group[a] != group[b])
            if not len(open_pairs):
                break
            a, b = a[open_pairs], b[open_pairs]
            for i, j in zip(a[:rows], b[:rows]):
                i, j = root(i), root(j)
                group[max(i, j)] = min(i, j)
    near = np.array([root(i) for i in np.flatnonzero(linked)], np.int64)
    return pa.table({"node": pa.array(nodes[linked]), "near": pa.array(nodes[near]), "links": pa.array(links[linked])})


def _coded(nodes: DataFrame, bits: int, tables: int) -> DataFrame:
    """Add ``codes``: in each table, on which sides of ``bits`` random planes a vector lies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros((len(batch), tables), np.int64)
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes) if bits else ():
                at = np.flatnonzero(sizes == size)
                planes = np.random.default_rng(29).normal(size=(size, tables * bits))
                sides = directions(matrix(batch.column("vector").take(pa.array(at)), len(at))) @ planes > 0
                codes[at] = sides.reshape(len(at), tables, bits) @ (1 << np.arange(bits))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * tables, pa.int32()), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "codes"])

    return nodes.mapInArrow(run, "node long, label string, size int, copies long, vector array<double>, codes array<long>")


def vector_links(nodes: DataFrame, least: float = LEAST_COSINE, recall: float = RECALL, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``node, near, links`` of distinct vectors (``node, label, size, copies, vector``) by cell; nodes may repeat."""
    most = nodes.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    bits = max(0, ceil(log2(most / cell_rows))) if most else 0
    together = (1 - acos(least) / pi) ** bits
    tables = ceil(log(1 - recall) / log(1 - together)) if bits else 1
    coded = materialize(_coded(nodes, bits, tables), "coded_vectors")
    placed = coded.select("*", F.posexplode("codes").alias("table", "code"))
    cells = coded.select("label", "size", F.posexplode("codes").alias("table", "code")).groupBy("label", "size", "table", "code").agg(F.count(F.lit(1)).alias("n"))
    cells = materialize(cells.where("n > 1"), "vector_cells")
    placed = join_counted(placed, cells, ["label", "size", "table", "code"], "n").withColumn("parts", F.ceil(F.col("n") / cell_rows).cast("int"))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.select("label", "size", "table", "code", F.least("own", "with").alias("part"), F.greatest("own", "with").alias("other"), "own", "node", "copies",
                           "vector", "codes")
    return placed.groupBy(*CELL).applyInArrow(lambda table: _cell_links(table, least), "node long, near long, links long")


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE, recall: float = RECALL) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors with the same ``label`` whose cosine is ``least`` or more are linked;
    ``n_links`` counts the others linked directly, ``component_id`` is the smallest
    ``vec_id`` that links reach, and the vector with that id is kept.  ``recall`` is
    the chance of finding a pair right at the threshold; closer ones are found more
    surely, and none below it is linked.

    Equal vectors are compared once and counted in full.  Vectors that are null,
    empty, zero or hold null or non-finite components, and those without a label or
    id, link with nothing; vectors of different lengths don't either.  Rows that
    repeat an id count as vectors of their own.
    """
    values = F.col("embedding").cast("array<double>")
    takes_part = usable(values) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    rows = materialize(vectors.select(F.col("vec_id").cast("long"), F.when(takes_part, F.col("label").cast("string")).alias("label"),
                                      F.when(takes_part, values).alias("vector")).withColumn("node", F.xxhash64("label", "vector")), "vectors")
    sound = rows.where("vector IS NOT NULL")
    nodes = sound.groupBy("node", "label").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"), F.any_value("vector").alias("vector"))
    nodes = materialize(nodes, "distinct_vectors")
    links = materialize(vector_links(nodes.select("node", "label", F.size("vector").alias("size"), "copies", "vector"), least, recall), "vector_links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links.where("node != near").select("node", "near"))
    found = nodes.select("node", "copies", "least").join(counts, "node", "left").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    found = materialize(found.select("node", "copies", "least", "group", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector_groups")
    least_ids = found.groupBy("group").agg(F.min("least").alias("component_id"), F.count(F.lit(1)).alias("members"))
    found = join_counted(found, least_ids, ["group"], "members").select("node", "copies", "n_links", "component_id")
    out = join_counted(sound.select("vec_id", "node"), found, ["node"], "copies").select("vec_id", "n_links", "component_id")
    alone = rows.where("vector IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return out.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
