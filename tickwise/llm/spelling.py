"""Spelling variants of frequent words, by a search through a trie with one edit.

The trie is a table of edges between prefixes, spread over the cluster.  Search
states (word, position, node, and the word aimed at once an edit was made) are
joined with the edges of one level after the other.  One edit leaves either the
first or the second half of a word as it is, so words are searched forwards from
their middle, and once more reversed; the crowded top of the trie is never
visited.  A state ends where a single word is left below its node.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.selection import join_counted
from tickwise.session import run_dir
from tickwise.sinks.tables import materialize

LEAST_LETTERS = 6
LEAST_USES = 5
#: How many times as frequent as a word its usual form must be.
RATIO = 5
#: Distinct words that a task counts before it passes them on.
WORDS_HELD = 200_000


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES) -> DataFrame:
    """``word, n``: runs of letters (A-Z, and U+00C0 to U+00FF) of all texts, with A-Z in lower case."""
    runs = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def passed_on(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Bytes know lower case for A-Z alone.
                counts.update(map(itemgetter(0), runs.finditer((text.as_py() or "").encode().lower().decode())))
                if len(counts) > WORDS_HELD:
                    yield passed_on(counts)
                    counts.clear()
        yield passed_on(counts)

    counted = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_uses)


def _node(prefix: Column) -> Column:
    return F.xxhash64("back", prefix)


def _letter(at: Column) -> Column:
    return F.substring(F.col("s"), at + 1, F.lit(1))


def _bit(letter: Column) -> Column:
    """One of 64 bits for a letter, none after the end of a word."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(letter), F.lit(64)).cast("int"))
    return F.when(letter != "", bit).otherwise(F.lit(0).cast("long"))


def _trie_edges(paths: DataFrame) -> DataFrame:
    """Edges from the middle of each path on: what lies below, which word if only one, and which word ends there."""
    steps = paths.select("back", "s", "id", F.explode(F.sequence("middle", F.length("s") - 1)).alias("depth"))
    deeper = F.col("depth") + 1
    steps = steps.select("depth", _node(F.left("s", "depth")).alias("node"), _letter(F.col("depth")).alias("letter"), _node(F.left("s", deeper)).alias("child"),
                         "id", (F.length("s") == deeper).alias("last"), _bit(_letter(deeper)).alias("then"))
    return steps.groupBy("depth", "node", "child").agg(
        F.min("letter").alias("letter"), F.count(F.lit(1)).alias("below"), F.min("id").alias("only"), F.max(F.when(F.col("last"), F.col("id"))).alias("ends"),
        F.bit_or("then").alias("then"))


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states after one more edge, with ``found`` where a neighbour is reached and ``live`` where the search goes on."""
    at, letter, child = F.col("at"), F.col("letter"), F.col("child")
    own, after = _letter(at), _letter(at + 1)
    rest = lambda n: F.substring(F.col("s"), at + 1 + n, F.length("s"))
    aim = lambda text: F.xxhash64(F.when(F.col("back"), F.reverse(text)).otherwise(text))
    same = letter == own
    dropped, changed = ~same & (letter == after), ~same & (letter > own)
    before = F.left("s", at)
    free = F.col("aim").isNull()
    # Without an edit so far: go on, leave out the word's letter, or replace it by a later one (earlier ones are found from the other word).
    ways = F.when(free, F.filter(F.array(
        F.when(same, F.struct((at + 1).alias("at"), F.lit(None).cast("long").alias("aim"))),
        F.when(dropped, F.struct((at + 2).alias("at"), aim(F.concat(before, rest(1))).alias("aim"))),
        F.when(changed, F.struct((at + 1).alias("at"), aim(F.concat(before, letter, rest(1))).alias("aim")))), lambda x: x.isNotNull())
    ).when(same, F.array(F.struct((at + 1).alias("at"), F.col("aim").alias("aim"))))
    moved = states.join(edges, "node").select("back", "s", "id", child.alias("node"), "below", "only", "ends", "then", F.explode(ways).alias("w"))
    moved = moved.select("*", "w.at", "w.aim").drop("w")
    left = F.length("s") - F.col("at")
    # A word that ends here is the searched one without its last letter.
    found = (F.when(F.col("aim").isNull(), F.when(left == 1, F.col("ends")))
             .when(F.when(left == 0, F.col("ends")).when(F.col("below") == 1, F.col("only")) == F.col("aim"), F.col("aim")))
    live = (F.col("below") > 1) & (left > 0) & (F.col("aim").isNull() | (F.col("then").bitwiseAND(_bit(_letter(F.col("at")))) != 0))
    return moved.select("back", "s", "id", "node", "at", "aim", found.alias("found"), live.alias("live")).where("found IS NOT NULL OR live")


def near_words(words: DataFrame) -> DataFrame:
    """``id, near``: all pairs of ``words`` (``id, word``) that differ by one inserted, deleted or replaced letter, both ways round.

    ``id`` is the word's XXH64.  The number of rounds is the depth at which words
    can be told apart, less half their length.
    """
    spark = words.sparkSession
    half = F.floor(F.length("word") / 2).cast("int")
    ways = F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("s"), half.alias("middle")),
                   F.struct(F.lit(True).alias("back"), F.reverse("word").alias("s"), (F.length("word") - half).alias("middle")))
    paths = materialize(words.select("id", F.explode(ways).alias("p")).select("id", "p.*"), "word_paths")
    folder = run_dir(spark, "trie_edges")
    _trie_edges(paths).write.partitionBy("depth").parquet(folder)
    starts = sorted(r[0] for r in paths.select("middle").distinct().collect())
    if not starts:
        return spark.createDataFrame([], "id long, near long")
    edges = spark.read.schema("node long, child long, letter string, below long, only long, ends long, then long, depth int").parquet(folder)
    frontier, pairs, depth = None, [], starts[0]
    while depth is not None:
        states = paths.where(F.col("middle") == depth).select("back", "s", "id", _node(F.left("s", "middle")).alias("node"), F.col("middle").alias("at"),
                                                              F.lit(None).cast("long").alias("aim"))
        states = states if frontier is None else states.unionByName(frontier)
        reached = materialize(_step(states, edges.where(F.col("depth") == depth).drop("depth")), "trie_frontier")
        pairs.append(reached.where("found IS NOT NULL").select("id", F.col("found").alias("near")))
        frontier = reached.where("live").drop("found", "live")
        later = [s for s in starts if s > depth]
        depth = depth + 1 if not frontier.isEmpty() else later[0] if later else None
    found = pairs[0]
    for more in pairs[1:]:
        found = found.unionByName(more)
    # Where equal letters meet in a word's middle, both directions find the same pair.
    found = found.distinct()
    return found.unionByName(found.select(F.col("near").alias("id"), F.col("id").alias("near")))


def _roots(forms: DataFrame) -> DataFrame:
    """``id, root``: the last form that following ``forms`` (``id, root``) reaches; each round doubles the steps."""
    current = materialize(forms, "forms")
    while True:
        further = current.select(F.col("id").alias("root"), F.col("root").alias("further"))
        current = materialize(current.join(further, "root", "left"), "forms")
        if current.where("further IS NOT NULL").isEmpty():
            return current.select("id", "root")
        current = current.select("id", F.coalesce("further", "root").alias("root"))


def spelling_groups(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES, ratio: float = RATIO) -> DataFrame:
    """One row per frequent word: ``word, form, root, n, n_near, form_n``.

    ``n_near`` counts the words one edit away; ``form`` is the most frequent of
    them (ties: the first in code-point order) if it is ``ratio`` times as frequent
    as the word, and ``root`` the last one that forms lead to.  Words without a
    form have null there and are their own root.  Null and empty texts hold no
    words, repeated rows count again, an empty table gives no rows, and other
    columns than ``text`` are not read.
    """
    words = materialize(word_counts(docs, least_letters, least_uses).select(F.xxhash64("word").alias("id"), "word", "n"), "words")
    near = words.select(F.col("id").alias("near"), F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("form"), F.col("near").alias("form_id")))
    best = near_words(words).join(near, "near").groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), best.alias("b"))
    usual = -F.col("b.less") >= ratio * F.col("n")
    rows = materialize(words.join(best, "id", "left").select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *[
        F.when(usual, value).alias(name) for name, value in {"form": F.col("b.form"), "form_id": F.col("b.form_id"), "form_n": -F.col("b.less")}.items()]), "forms")
    roots = _roots(rows.where("form IS NOT NULL").select("id", F.col("form_id").alias("root")))
    names = words.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("held")).join(names, "root")
    named = join_counted(roots, sizes, ["root"], "held").select("id", "root_word")
    return rows.join(named, "id", "left").select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
