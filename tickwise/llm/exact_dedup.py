"""Exact deduplication of documents by a digest of their white-space-normalised text.

Frequent digests are found first with a counter sketch of fixed size
(``approx_top_k``, a Misra-Gries summary), counted exactly, and broadcast, so
that rows of very large groups are resolved where they are read.  Only the
remaining digests, none of which is frequent, are grouped by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.selection import keep_rows
from tickwise.sinks.tables import materialize

#: Digests that the broadcast table holds at most, and counters the sketch keeps to find them.
FREQUENT_DIGESTS = 1_000
SKETCH_COUNTERS = 10_000

#: White-space runs other than a single space, which stays as it is.
_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest() -> Column:
    """SHA-256 of ``text`` with each white-space run as one space (null: empty)."""
    return F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), _RUNS, " ").cast("binary"), 256)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of documents with equal texts the one with the smallest ``doc_id`` is kept.
    Null and empty texts are equal.  Rows that repeat a ``doc_id`` count in
    ``group_size`` and share one verdict; a null ``doc_id`` is kept only where
    no row of its group has an id.  Other columns are not read.
    """
    digests = materialize(docs.select("doc_id", text_digest().alias("text_sha256")), "text_digests")
    summary = F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    frequent = digests.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT_DIGESTS}, {SKETCH_COUNTERS})").alias("top"))
    frequent = frequent.select(F.explode("top.item").alias("text_sha256"))
    winners = digests.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256").agg(*summary)
    resolved = digests.join(F.broadcast(winners), "text_sha256", "left")
    rest = resolved.where("group_size IS NULL").select("doc_id", "text_sha256")
    rest = rest.join(rest.groupBy("text_sha256").agg(*summary), "text_sha256")
    return (resolved.where("group_size IS NOT NULL").unionByName(rest)
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts: that with the smallest ``doc_id``, or any one if the id repeats."""
    groups = duplicate_groups(docs.select("doc_id", "text"))
    verdicts = groups.groupBy("doc_id", F.col("text_sha256").alias("digest")).agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("copies"))
    return keep_rows(docs, text_digest(), verdicts)
