"""Nearest neighbours by inner product over randomly rotated one-bit codes.

Each vector is rotated by one random orthogonal matrix and stored as the signs
of its coordinates plus two correction scalars.  From the packed signs a
query's inner product with every vector is estimated together with a bound of
the error; only vectors whose bound reaches the best exact products so far are
compared on the original values.  Vectors and queries are split into blocks,
and each pair of blocks is one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tickwise.sinks.tables import materialize

NEIGHBOURS = 20
#: Vectors, and queries, of one block.  Each vector is sent once to every block of queries.
VECTOR_BLOCK = 8_192
QUERY_BLOCK = 8_192
#: Width of the error bound in standard deviations.
BOUND = 3.0
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32)


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same for the same size."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, their norms, and how well the signs follow the direction (0 to 1)."""
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    rotated = (vectors / norms[:, None]) @ turn
    return np.packbits(rotated > 0, axis=1), norms, np.abs(rotated).sum(axis=1) / np.sqrt(vectors.shape[1])


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _search_block(table: pa.Table, neighbours: int) -> pa.Table:
    """The best ``neighbours`` of the block's vectors for each of its queries."""
    asks = table.column("is_query").to_numpy(zero_copy_only=False)
    ids, vectors = table.column("vec_id").to_numpy(), _matrix(table.column("vector"), len(table))
    order = np.argsort(ids[~asks], kind="stable")
    own, rows = ids[~asks][order], vectors[~asks][order]
    found: list[tuple] = []
    if len(own):
        size, turn = rows.shape[1], rotation(rows.shape[1])
        codes, norms, fit = encode(rows, turn)
        codes = np.ascontiguousarray(codes.T)
        spread = norms * BOUND * np.sqrt(np.maximum(0.0, 1 - fit * fit)) / fit / np.sqrt(max(1, size - 1))
        scale = norms / fit / np.sqrt(size)
        for query_id, query in zip(ids[asks], vectors[asks]):
            turned = query @ turn
            padded = np.zeros(8 * len(codes))
            padded[:size] = turned
            sums = _BITS @ padded.reshape(-1, 8).T  # what each value of each code byte adds
            estimate = scale * (2 * sum(sums[:, i].take(code) for i, code in enumerate(codes)) - turned.sum())
            bound = estimate + spread * np.linalg.norm(query)
            bound[own == query_id] = -np.inf
            first = np.argpartition(-estimate, min(2 * neighbours, len(own) - 1))[:2 * neighbours + 1]
            first = first[own[first] != query_id]
            exact = np.sort((rows[first] * query).sum(axis=1))[::-1]
            least = exact[neighbours - 1] if len(exact) >= neighbours else -np.inf
            chosen = (bound >= least) & np.isfinite(bound)
            chosen[first] = True
            near = np.flatnonzero(chosen)
            scores = (rows[near] * query).sum(axis=1)
            best = np.lexsort((own[near], -scores))[:neighbours]
            found.append((np.full(len(best), query_id), own[near][best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.array([], np.int64)] * 2 + [np.array([])]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: nearest vectors of each query, nearest first.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` selects the rows
    to search for, each against all rows but those with its own id.  Ties go to
    the smaller id.  Vectors that are null, empty, zero, without an id or with a
    component that is null or not finite take no part; vectors of different
    lengths are not compared.  Fewer candidates than ``neighbours`` give fewer rows.
    """
    # Single-precision values travel as they are and are widened, which is exact, where they are compared.
    single = vectors.schema["embedding"].dataType == ArrayType(FloatType())
    values = F.col("embedding") if single else F.col("embedding").cast("array<double>")
    sound = F.col("vec_id").isNotNull() & (F.size(values) > 0) & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = materialize(vectors.where(sound).select(F.col("vec_id").cast("long"), values.alias("vector"), F.size(values).alias("length"),
                                                   F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = -(-total // VECTOR_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1
    spread = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = rows.withColumn("block", spread(blocks, 1)).withColumn("query_block", every(query_blocks)).withColumn("is_query", F.lit(False))
    queries = rows.where("asks").withColumn("query_block", spread(query_blocks, 2)).withColumn("block", every(blocks)).withColumn("is_query", F.lit(True))
    cells = data.unionByName(queries).drop("asks").groupBy("length", "block", "query_block")
    found = cells.applyInArrow(lambda table: _search_block(table, neighbours), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
