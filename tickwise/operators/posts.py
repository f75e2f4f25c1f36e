"""Forum posts: community filter, keyword tagging, latest versions, mentions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.text import keyword_matches, phrases, post_text, tracked_community
from tickwise.sinks.tables import materialize

POST_COLUMNS = ["id", "subreddit", "title", "selftext", "score", "upvote_ratio", "num_comments",
                "url", "created_utc", "fetched_at"]


def tagged_posts(posts: DataFrame, catalog: DataFrame, since=None, whole_word: bool = False,
                 communities: list[str] | None = None) -> DataFrame:
    """Posts of the tracked communities (created_utc >= since) with a sorted
    ``symbols`` array; posts without a tag are dropped.

    The posts' distinct phrases are searched for keywords first, and the posts
    then look up the phrases that have some."""
    p = posts.where(tracked_community(communities))
    if since is not None:
        p = p.where(F.col("created_utc") >= F.lit(since))
    # The outer form keeps Spark from cutting every text twice to leave out those without phrases earlier.
    phrase = F.explode_outer(phrases(post_text(), catalog)).alias("_phrase")
    known = keyword_matches(p.select(phrase).distinct(), F.col("_phrase"), catalog, whole_word)
    known = materialize(known.groupBy("_phrase").agg(F.collect_set(F.struct("symbol"))["symbol"].alias("_symbols")), "known_phrases")
    # Equal rows stay apart by a number of their own.
    found = p.withColumn("_row", F.monotonically_increasing_id()).select("*", phrase).join(known, "_phrase")
    symbols = F.sort_array(F.array_distinct(F.flatten(F.collect_set("_symbols"))))
    return found.groupBy("_row").agg(*[F.any_value(c).alias(c) for c in posts.columns], symbols.alias("symbols")).drop("_row")


def _record_fields(now_ms) -> list[Column]:
    """What all records of a tagged post share."""
    now = F.unix_millis(F.current_timestamp()) if now_ms is None else (
        now_ms if isinstance(now_ms, Column) else F.lit(int(now_ms)))
    return [F.col("id").alias("post_id"), *map(F.col, ["subreddit", "title", "score", "upvote_ratio", "num_comments", "symbols", "url"]),
            F.col("created_utc").cast("bigint").alias("created_utc"), now.cast("bigint").alias("ingested_at")]


def post_records(tagged: DataFrame, now_ms=None) -> DataFrame:
    """One record per (post row, tagged symbol), the body dropped and
    created_utc truncated to whole seconds; ingested_at = ``now_ms``."""
    return tagged.select(F.explode("symbols").alias("symbol"), *_record_fields(now_ms))


def record_messages(tagged: DataFrame, now_ms=None) -> DataFrame:
    """The records of :func:`post_records` as JSON messages keyed by symbol.

    The fields that a post's records share are encoded once for each post.
    """
    shared = tagged.select("symbols", F.to_json(F.struct(*_record_fields(now_ms))).alias("_shared"))
    symbol = F.to_json(F.struct("symbol"))
    first = F.when(F.col("symbol").isNull(), "{").otherwise(F.concat(F.left(symbol, F.length(symbol) - 1), F.lit(",")))
    value = F.concat(first, F.substring("_shared", 2, 2**31 - 1))
    return shared.select(F.explode("symbols").alias("symbol"), "_shared").select(
        F.encode("symbol", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"))


def whole_word_tags(posts: DataFrame, catalog: DataFrame, since=None) -> DataFrame:
    """post_id and sorted symbols, tagged only where a keyword is a whole word."""
    return tagged_posts(posts, catalog, since, whole_word=True).select(
        F.col("id").alias("post_id"), "symbols")


def version_order() -> Column:
    """Order of a post's versions: fetched_at, then score, then num_comments;
    remaining ties go to created_utc, upvote_ratio and a digest of the text
    fields, so the chosen version never depends on input order."""
    digest = F.md5(F.concat_ws("\u0001", "subreddit", "title", F.coalesce("selftext", F.lit("\u0002")), "url"))
    return F.struct("fetched_at", "score", "num_comments", "created_utc", "upvote_ratio", digest.alias("d"))


def latest_versions(posts: DataFrame) -> DataFrame:
    """Latest version of each post id (greatest fetched_at, then score, then
    num_comments) with the number of versions delivered."""
    row = F.struct(*POST_COLUMNS)
    order = version_order()
    return (posts.groupBy("id").agg(F.max_by(row, order).alias("r"), F.count(F.lit(1)).alias("versions"))
            .select("r.*", "versions"))


def mentions_hourly(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per symbol and UTC hour of created_utc: posts, total score and total
    comments, over the latest version of each tracked post.

    Versions in tracked communities are tagged where they are read, and only narrow
    rows (no text) are shuffled to pick each id's latest version; ids are
    unique after that, so a plain count counts distinct posts.
    """
    values = ["id", "score", "num_comments", "created_utc", "_order"]
    versions = posts.withColumn("_order", version_order())
    # A version with tags comes twice, and its tagged row counts as the later one.
    both = versions.select(*values).unionByName(tagged_posts(versions, catalog).select(*values, "symbols"), allowMissingColumns=True)
    row = F.struct("symbols", "score", "num_comments", "created_utc")
    latest = both.groupBy("id").agg(F.max_by(row, F.struct("_order", F.col("symbols").isNotNull())).alias("r")).select("id", "r.*")
    tagged = latest.where(F.col("symbols").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.col("created_utc") / 3600) * 3600)
    per = tagged.select(F.explode("symbols").alias("symbol"), hour.alias("hour"), "score", "num_comments")
    return per.groupBy("symbol", "hour").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("score").alias("total_score"),
        F.sum("num_comments").alias("total_comments"))
