"""Character spans of regular-expression matches, as column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,value:string,kind:string,rank:int>>"


def matches(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Leftmost non-overlapping matches as structs (``start, end, value, kind, rank``).

    Offsets count code points, ``end`` exclusive.  They follow from the lengths
    of the matches and of the text between them.
    """
    found = F.filter(F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                                lambda hit, gap: F.struct(hit.alias("hit"), F.length(gap).alias("gap"))),
                     lambda x: x["hit"].isNotNull())
    none = F.array().cast(SPAN)

    def add(done, x):
        start = F.coalesce(F.element_at(F.slice(done, -1, 1), 1)["end"], F.lit(0)) + x["gap"]
        span = F.struct(start.alias("start"), (start + F.length(x["hit"])).alias("end"), x["hit"].alias("value"),
                        F.lit(kind).alias("kind"), F.lit(rank).alias("rank"))
        return F.concat(done, F.array(span)).cast(SPAN)

    return F.when(F.length(text) > 0, F.aggregate(found, none, lambda done, x: F.when(F.size(done) > 0, add(done, x)).otherwise(
        F.array(F.struct(x["gap"].alias("start"), (x["gap"] + F.length(x["hit"])).alias("end"), x["hit"].alias("value"),
                         F.lit(kind).alias("kind"), F.lit(rank).alias("rank"))).cast(SPAN)))).otherwise(none)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans by start, then rank, joined by commas."""
    keys = F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keys), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))
