"""Keyword tagging of free text against the asset catalog's keyword lists.

:func:`keyword_matches` looks up the words that begin at each position of a text, so
its work grows with the text and not with the catalog.  Texts repeat their words, so
:func:`phrases` cuts them for it, and each distinct phrase is searched once.
:func:`tag_symbols` searches a text for every entry of a short keyword list that is at
hand as one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Communities whose posts are tracked (matched ignoring letter case).
TRACKED_COMMUNITIES = ["CryptoCurrency", "Bitcoin", "Ethereum", "Solana"]


def post_text() -> Column:
    """lower(title) + ' ' + lower(selftext), a NULL selftext read as empty."""
    return F.concat(F.lower(F.col("title")), F.lit(" "), F.lower(F.coalesce(F.col("selftext"), F.lit(""))))


def tracked_community(communities: list[str] | None = None) -> Column:
    names = [c.lower() for c in (communities or TRACKED_COMMUNITIES)]
    return F.lower(F.col("subreddit")).isin(names)


def _escaped(keyword: Column) -> Column:
    return F.regexp_replace(keyword, r"(\p{Punct})", r"\\$1")


def keyword_dictionary(catalog: DataFrame) -> Column:
    """The catalog's keywords as one value: ``symbol``, ``keywords`` and a whole-word ``pattern`` of each tagged symbol.

    Spark computes it once per query, so plans stay the same however long the catalog is.
    """
    words = catalog.select("symbol", F.explode("keywords").alias("keyword")).where("keyword <> ''").groupBy("symbol").agg(
        F.sort_array(F.collect_set("keyword")).alias("keywords"))
    pattern = F.concat(F.lit("(?<![A-Za-z0-9])(?:"), F.array_join(F.transform("keywords", _escaped), "|"), F.lit(")(?![A-Za-z0-9])"))
    return words.agg(F.sort_array(F.collect_list(F.struct("symbol", "keywords", pattern.alias("pattern"))))).scalar()


def tag_symbols(text: Column, dictionary: Column, whole_word: bool = False) -> Column:
    """Sorted array of symbols whose keywords occur in ``text``.

    Substring mode tags "method" as containing "eth"; whole-word mode needs
    both neighbours of the keyword to be non-alphanumeric ASCII (or the text
    edge), so "$btc" and "btc's" match and "method" does not.
    """
    def tags(text: Column) -> Column:
        def occurs(entry: Column) -> Column:
            seen = F.exists(entry["keywords"], lambda k: F.contains(text, k))
            # the regex only runs on texts that contain a keyword at all
            return seen & F.call_function("rlike", text, entry["pattern"]) if whole_word else seen

        return F.transform(F.filter(dictionary, occurs), lambda entry: entry["symbol"])

    # The text is bound to a name first, so that it is put together once and not for every keyword.
    return F.transform(F.array(text), tags)[0]


def phrases(text: Column, catalog: DataFrame) -> Column:
    """The words of ``text``, each with as many words after it as the keyword with the most spaces needs.

    Every place of a keyword in the text lies within one of them.
    """
    word = catalog.select(F.explode("keywords").alias("_word"))
    more = word.agg(F.max(F.length("_word") - F.length(F.replace("_word", F.lit(" "))))).first()[0]
    words = F.split(text, " ")
    if not more:
        return words
    # The words are bound to a name first, so that the text is split once and not for every word.
    return F.transform(F.array(words), lambda w: F.transform(w, lambda _, i: F.array_join(F.slice(w, i + 1, more + 1), " ")))[0]


def keyword_matches(rows: DataFrame, text: Column, catalog: DataFrame, whole_word: bool = False) -> DataFrame:
    """Each row with the ``symbol`` of a keyword found in its ``text``, once for every place where it occurs.

    Whole words are those of :func:`tag_symbols`.  The text is cut into one piece
    per position, as long as the longest keyword.  A piece that begins like some
    keyword is cut to the lengths of such keywords and looked up among them.
    """
    words = catalog.select("symbol", F.explode("keywords").alias("_word")).where("_word <> ''")
    shortest, longest = words.agg(F.min(F.length("_word"))).scalar(), words.agg(F.max(F.length("_word"))).scalar()
    starts = words.groupBy(F.left("_word", shortest).alias("_start")).agg(F.collect_set(F.length("_word")).alias("_lengths"))
    # A whole word's piece holds the character after it as well.
    edge, reach = ("(?<![A-Za-z0-9])", longest + 1) if whole_word else ("", longest)
    pieces = F.regexp_extract_all(text, F.concat(F.lit(f"(?s){edge}(?=(.{{"), shortest, F.lit(","), reach, F.lit("}))")), F.lit(1))
    # Texts without pieces find no partner; the outer form keeps Spark from cutting every text twice to leave them out earlier.
    found = (rows.withColumn("_piece", F.explode_outer(pieces))
             .join(F.broadcast(starts), F.left("_piece", shortest) == F.col("_start"))
             .withColumn("_length", F.explode("_lengths")).withColumn("_word", F.left("_piece", F.col("_length")))
             .join(F.broadcast(words), "_word"))
    if whole_word:
        found = found.where(~F.substring("_piece", F.length("_word") + 1, F.lit(1)).rlike("[A-Za-z0-9]"))
    return found.select(*rows.columns, "symbol")
