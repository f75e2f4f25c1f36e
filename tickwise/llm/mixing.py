"""Mixing document sources to target weights along a training curriculum.

Each source's weight is a linear function of training time.  Its integral is
the source's share of all words; the inverse of the running integral gives the
training time at which each use of a document is due.  Documents are
never gathered by source: offsets within a source come from sums over hash
ranges, followed by a running sum inside each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.selection import whole_rows
from tickwise.sinks.tables import materialize

#: Weights of the sources in code-point order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Ratio of a source's weight at the end of training to that at the start, by the same rule:
#: heavy sources lead, light ones grow towards the end.
RAMPS = (0.5, 1.0, 2.0)
#: Times that a document may be used at most.
MAX_PASSES = 3
#: Hash ranges per source, as a power of two; a range's rows are ordered by one task.
RANGE_BITS = 12


def count_words(text):
    """Number of white-space-separated words (null: 0)."""
    marks = F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x"), " \t\n\x0b\x0c\r", "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def _digest():
    """Tells rows apart that share a ``doc_id``, or have none."""
    return F.xxhash64("source", "text")


def _by_turn(values, turn):
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (turn % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights=WEIGHTS, ramps=RAMPS, max_passes: int = MAX_PASSES) -> DataFrame:
    """``source, source_size, target, ramp``: words that each source gives to the mix.

    Sources share the words of all documents by weight.  A target above
    ``max_passes`` times the source's size stops there and the excess goes to
    the others by weight.  Tables here have one row per source.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("limit", F.col("source").asc_nulls_last())
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    per = per.withColumn("turn", F.row_number().over(names) - 1)
    per = per.withColumn("weight", _by_turn(weights, F.col("turn"))).withColumn("ramp", _by_turn(ramps, F.col("turn")))
    per = per.withColumn("limit", max_passes * F.col("source_size") / F.col("weight"))
    # Sources reach their limit in the order of limit; level: words per weight if all before this one are full.
    full = F.coalesce(F.sum(max_passes * F.col("source_size")).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy())
    per = per.withColumn("level", (everything - full) / open_weight)
    first_open = F.min(F.when(F.col("level") <= F.col("limit"), F.struct("limit", "level"))).over(Window.partitionBy())
    level = F.coalesce(first_open["level"], F.max("limit").over(Window.partitionBy()))
    return per.select("source", "source_size", "ramp", F.least(max_passes * F.col("source_size").cast("double"), level * F.col("weight")).alias("target"))


def _planned(docs: DataFrame, weights=WEIGHTS, ramps=RAMPS, max_passes: int = MAX_PASSES, seed: int = 17) -> DataFrame:
    """The columns of :func:`mixture` and ``digest``, in any order."""
    sizes = materialize(docs.select("doc_id", "source", count_words("text").alias("size"), _digest().alias("digest")), "document_sizes")
    targets = source_targets(sizes, weights, ramps, max_passes).withColumnRenamed("source", "of_source")
    rows = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    rows = rows.withColumn("range", F.shiftright("draw", 64 - RANGE_BITS))
    before = Window.partitionBy("of_source").orderBy("of_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy(F.col("source").alias("of_source"), F.col("range").alias("of_range"))
              .agg(F.sum("size").alias("range_size"))
              .select("of_source", "of_range", F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("range_start")))
    ranges = (ranges.join(targets.withColumnRenamed("of_source", "t_source"), F.col("of_source").eqNullSafe(F.col("t_source")))
              .drop("t_source"))
    within = Window.partitionBy("source", "range").orderBy("draw", "doc_id", "size", "digest").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(ranges, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range")))
    offset = F.col("range_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    rows = rows.withColumn("offset", offset).withColumn("budget", F.round("target").cast("long"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.try_divide("budget", "source_size"))).otherwise(0)
    rows = rows.withColumn("passes", passes)
    last = F.greatest(F.lit(0), F.least("size", F.col("budget") - F.col("passes") * F.col("source_size") - F.col("offset")))
    rows = rows.withColumn("taken", (F.col("passes") * F.col("size") + last).cast("long"))
    # The weight runs from 2 / (1 + ramp) to ramp times that, with mean 1; solve its integral for the time.
    start = 2 / (1 + F.col("ramp"))

    def due(turn):
        done = F.try_divide(F.col("offset") + turn * F.col("source_size"), F.col("budget"))
        return 2 * done / (start + F.sqrt(start * start + 2 * start * (F.col("ramp") - 1) * done))

    uses = F.ceil(F.try_divide("taken", "size"))
    positions = F.when(F.col("taken") > 0, F.transform(F.sequence(F.lit(0).cast("long"), uses - 1), due)).otherwise(F.array().cast("array<double>"))
    rows = rows.withColumn("positions", positions)
    return rows.select("doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position"), "positions", "digest")


def mixture(docs: DataFrame, **settings) -> DataFrame:
    """One row per document, in training order: ``doc_id, size, source_size, target, taken, position, positions``.

    ``size`` counts words; ``taken`` is the number of words that the mix uses
    of the document, repeats counted.  A source's documents are laid end to end
    in an order fixed by ``seed`` and repeated until its target is met, so its
    ``taken`` sum to the target; one document of a source may be used in part.
    ``positions`` (0 to 1) are the times of all uses, and ``position`` is the
    first of them, null for unused documents.
    Null sources form one source; documents without words take nothing.
    Rows that repeat a ``doc_id`` count as documents of their own.
    ``settings`` are ``weights``, ``ramps``, ``max_passes`` and ``seed``.
    """
    return _planned(docs, **settings).drop("digest").orderBy(F.col("position").asc_nulls_last(), "doc_id")


def mixed_corpus(docs: DataFrame, **settings) -> DataFrame:
    """The documents of :func:`mixture` themselves, whole, once for each use, in training order.

    A last use counts if it covers at least half of the document.  Rows that
    repeat ``doc_id``, source and text share their positions.
    """
    plan = _planned(docs.select("doc_id", "source", "text"), **settings)
    uses = plan.select("doc_id", "digest", F.slice("positions", 1, F.round(F.try_divide("taken", "size")).cast("int")).alias("positions")).where("size(positions) > 0")
    uses = uses.groupBy(F.col("doc_id").alias("of_id"), F.col("digest").alias("of_digest")).agg(F.max("positions").alias("positions"))
    marked = docs.select("doc_id", _digest().alias("digest"), whole_rows(docs).alias("document"))
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("digest") == F.col("of_digest"))
    return (marked.join(uses, same).select("doc_id", "digest", "document", F.explode("positions").alias("position"))
            .orderBy("position", "doc_id", "digest").select("document.*"))
