"""Keeping one document of each group, also where rows or ids repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.sinks.tables import materialize


def whole_rows(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, so that added columns cannot clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns])


#: Bits of the map by which most documents are told apart from those with a verdict to look up, in pieces of PIECE bits.
MARK_BITS, PIECE = 1 << 23, 1 << 15


def _marked(rows: DataFrame, cases: DataFrame) -> DataFrame:
    """``rows`` with ``marked``, which is true for all rows that ``cases`` (``of_id, of_digest``) names and for few others.

    The map of hashed cases has a fixed size, so it is broadcast whatever the number of rows.
    """
    def place(*key: str) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(MARK_BITS))

    bits = (cases.select(place("of_id", "of_digest").alias("at")).groupBy(F.floor(F.col("at") / PIECE).alias("piece"))
            .agg(F.bitmap_construct_agg(F.col("at") % PIECE).alias("bits")))
    at = F.col("at") % PIECE
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return (rows.withColumn("at", place("doc_id", "digest")).withColumn("piece", F.floor(F.col("at") / PIECE))
            .join(F.broadcast(bits), "piece", "left").select(*rows.columns, marked.alias("marked")))


def keep_rows(docs: DataFrame, digest: Column, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``verdicts`` keeps, one of each row that repeats.

    ``verdicts`` (``doc_id, digest, kept, copies``) has one row for each pair of
    ``doc_id`` and ``digest``; ``digest`` computes the latter from ``docs``.  Both
    identify a row, as different texts may share an id, or have none.
    Only documents that may have an open verdict are moved to look it up.
    """
    open_cases = materialize(verdicts.where("NOT kept OR copies > 1")
                             .select(F.col("doc_id").alias("of_id"), F.col("digest").alias("of_digest"), "kept"), "verdicts")
    rows = docs.select("doc_id", digest.alias("digest"), whole_rows(docs).alias("document"))
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("digest") == F.col("of_digest"))
    marked = _marked(rows, open_cases)
    settled = marked.where("NOT marked").unionByName(marked.where("marked").join(open_cases, same, "left_anti")).select("document.*")
    repeated = open_cases.where("kept")
    if repeated.isEmpty():
        return settled
    copies = rows.join(repeated, same, "left_semi").groupBy("doc_id", "digest").agg(F.first("document").alias("document"))
    return settled.unionByName(copies.select("document.*"))


#: Keys that hold over this share of all rows are joined without moving their rows.
HEAVY_SHARE = 1_000


def join_counted(rows: DataFrame, groups: DataFrame, keys: list[str], count: str, total: int | None = None) -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has one row per key, and ``count`` says how many rows have it.

    Keys with more than a thousandth of the rows are fewer than a thousand, so
    these groups are broadcast and a key with a third of all rows stays spread
    over the cluster.  The others are joined by a shuffle.  ``total`` is the number
    of rows, if known.
    """
    total = (groups.agg(F.sum(count)).first()[0] or 0) if total is None else total
    heavy = groups.where(F.col(count) * HEAVY_SHARE > total)
    if total < HEAVY_SHARE ** 2 or heavy.isEmpty():
        return rows.join(groups, keys)
    light = rows.join(F.broadcast(heavy.select(*keys)), keys, "left_anti").join(groups.where(F.col(count) * HEAVY_SHARE <= total), keys)
    return light.unionByName(rows.join(F.broadcast(heavy), keys))
