"""Secrets in documents: regular-expression rules behind a trigram index.

From each rule's expression follows a Boolean query over the character triples
that every match must contain.  The index lists the documents of each of these
trigrams; intersecting the lists of a query gives the rule's candidates, and the
rule runs on their texts alone.  A rule without a mandatory trigram runs on all
texts.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.spans import SPAN, count_kind, listed, matches
from tickwise.sinks.tables import materialize

#: Kind, expression, and the least length of a reported match or of its quoted value.
BASE_RULES = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}",
}
#: Published formats of service credentials.
MORE_RULES = {
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----",
    "github": r"gh[pousr]_[A-Za-z0-9]{36,}",
    "slack": r"xox[abprs]-[A-Za-z0-9-]{10,}",
    "google": r"AIza[A-Za-z0-9_-]{35}",
    "stripe": r"[rs]k_live_[A-Za-z0-9]{24,}",
    "web_token": r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}",
}
#: The value of an assignment, after the name, quotes and sign.
_VALUE = r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?"""
_GAP = "\0"
#: Trigrams that a query takes from each way to match; more of them exclude hardly any further text.
GRAMS = 3


def _literals(tree) -> list[str]:
    """Every way in which the fixed characters of a parsed expression can follow each other; gaps are NUL."""
    def part(op, value) -> list[str]:
        name = str(op)
        if name == "LITERAL":
            return [chr(value)]
        if name == "BRANCH":
            return [s for branch in value[1] for s in _literals(branch)]
        if name == "SUBPATTERN":
            return _literals(value[-1])
        if name.endswith("REPEAT"):
            least, most, inner = value
            if least == 0:
                return ["", *_literals(inner)] if most == 1 and len(inner) == 1 and str(inner[0][0]) == "LITERAL" else [_GAP]
            return [s + _GAP for s in _literals(inner)]
        return [_GAP]

    return ["".join(choice) for choice in product(*(part(op, value) for op, value in tree))]


def trigram_query(pattern: str, most: int = GRAMS) -> list[set[str]]:
    """Alternatives of lower-case trigrams, one of which occurs in full in each match; empty if a match may have none.

    Of a longer literal, ``most`` trigrams spread over its length are taken.
    """
    alternatives = []
    for way in _literals(re._parser.parse(pattern)):
        grams = list(dict.fromkeys(piece[i:i + 3].lower() for piece in way.split(_GAP) for i in range(len(piece) - 2)))
        alternatives.append({grams[i * (len(grams) - 1) // max(1, most - 1)] for i in range(most)} if len(grams) > most else set(grams))
    return [] if not all(alternatives) else [a for i, a in enumerate(alternatives) if a not in alternatives[:i]]


def _key() -> Column:
    """Names a document in the index.  Rows that share an id share their entries; the rules decide on each text anyway."""
    return F.xxhash64("doc_id")


def trigram_index(docs: DataFrame, grams: list[str]) -> DataFrame:
    """``gram, key``: the documents in which each of the trigrams occurs, in any letter case."""
    lowered = docs.select(_key().alias("key"), F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(g)), F.lit(g)) for g in grams]))
    return lowered.select(F.explode(held).alias("gram"), "key")


def candidates(index: DataFrame, queries: dict[str, list[set[str]]]) -> DataFrame:
    """``key, rules``: the rules whose query a document satisfies, by intersecting the postings of its trigrams."""
    terms = [F.struct(F.lit(kind).alias("rule"), F.lit(way).alias("way"), F.lit(gram).alias("gram"), F.lit(len(grams)).alias("needed"))
             for kind, query in queries.items() for way, grams in enumerate(query) for gram in sorted(grams)]
    wanted = index.sparkSession.range(1).select(F.inline(F.array(*terms)))
    both = index.distinct().join(F.broadcast(wanted), "gram").groupBy("key", "rule", "way", "needed").agg(F.count(F.lit(1)).alias("held"))
    return both.where("held = needed").groupBy("key").agg(F.collect_set("rule").alias("rules"))


def secret_spans(docs: DataFrame, more_rules: dict[str, str] = MORE_RULES) -> DataFrame:
    """``doc_id, spans``: secrets of every whole text (null: none), rule by rule."""
    rules = {**BASE_RULES, **more_rules}
    queries = {kind: trigram_query(pattern) for kind, pattern in rules.items()}
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    index = materialize(trigram_index(docs, sorted({g for query in queries.values() for way in query for g in way})), "trigram_index")
    found = materialize(candidates(index, queries), "secret_candidates")
    # Spark broadcasts the candidates while they are few, and joins by a shuffle beyond that.
    rows = docs.withColumn("key", _key()).join(found, "key", "left")
    spans = []
    for rank, (kind, pattern) in enumerate(rules.items()):
        runs = F.coalesce(F.array_contains("rules", kind), F.lit(False)) if queries[kind] else F.lit(True)
        hits = F.when(runs & F.col("text").rlike(pattern), matches(F.col("text"), pattern, kind, rank))
        if kind == "assign":
            hits = F.filter(hits, lambda s: F.length(F.regexp_replace(s["value"], _VALUE, "")) >= 8)
        rows = rows.withColumn(f"found_{rank}", F.coalesce(hits, F.array().cast(SPAN)))
        spans.append(f"found_{rank}")
    return rows.select("doc_id", F.concat(*spans).alias("spans"))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    ``spans`` lists all finds as ``kind:start:end``; ``base_sha256`` is the digest
    of that list for the first three kinds alone.  Documents without secrets,
    empty and null texts have zero counts and the digest of an empty list.
    Rows that repeat a ``doc_id`` are each scanned; other columns are not read.
    """
    rows = secret_spans(docs)
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return rows.select("doc_id", *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in BASE_RULES],
                       F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
