"""Market-data API responses -> snapshot records, latest-market panels and
price divergence against the trade feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.decode import ends_with
from tickwise.functions.timecols import floor_ms, ts_from_ms
from tickwise.sinks.tables import materialize
from tickwise.schemas import MARKET_ELEMENT_SCHEMA, MARKET_REQUIRED_KEYS, SNAPSHOT_COLUMNS


# Quoted "NaN" and "Infinity" are text, not numbers.
_NUMBERS = {"allowNonNumericNumbers": "false"}


def _elements(responses: DataFrame) -> DataFrame:
    """One row per array element of usable responses, with its 0-based index,
    its key list and its typed fields."""
    arr = F.when((F.col("http_status") == 200) & ends_with(F.col("body"), "]"),
                 F.from_json(F.col("body"), "array<string>"))
    rows = responses.withColumn("_arr", arr)
    el = rows.where(F.col("_arr").isNotNull()).select(
        "poll_id", "polled_at", F.posexplode("_arr").alias("element_index", "_el"))
    return el.select(
        "poll_id", "polled_at", F.col("element_index").cast("int").alias("element_index"),
        F.json_object_keys("_el").alias("_keys"),
        F.from_json("_el", MARKET_ELEMENT_SCHEMA, _NUMBERS).alias("_v"))


def _complete() -> Column:
    # The keys are named once: a filter would read them from the text again for each mention.
    return F.coalesce(F.size(F.array_except(F.array(*[F.lit(k) for k in MARKET_REQUIRED_KEYS]), "_keys")) == 0, F.lit(False))


def response_rejects(responses: DataFrame) -> DataFrame:
    """poll_id, polled_at, element_index, reason: 'http_error' for non-200
    rows, 'unparsable' for 200 rows whose body is not a complete JSON array,
    'missing_key' per element lacking a required key."""
    arr = F.when(ends_with(F.col("body"), "]"), F.from_json(F.col("body"), "array<string>"))
    row_level = responses.select(
        "poll_id", "polled_at", F.lit(None).cast("int").alias("element_index"),
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(arr.isNull(), F.lit("unparsable")).alias("reason")).where(F.col("reason").isNotNull())
    el = _elements(responses).where(~_complete()).select(
        "poll_id", "polled_at", "element_index", F.lit("missing_key").alias("reason"))
    return row_level.unionByName(el)


def unusable_response() -> Column:
    """Whether a response row has anything that :func:`response_rejects` lists."""
    texts = F.when(ends_with(F.col("body"), "]"), F.from_json(F.col("body"), "array<string>"))
    required = F.array(*[F.lit(k) for k in MARKET_REQUIRED_KEYS])
    incomplete = F.exists(texts, lambda e: F.coalesce(F.size(F.array_except(required, F.json_object_keys(e))) > 0, F.lit(True)))
    return (F.col("http_status") != 200) | texts.isNull() | F.coalesce(incomplete, F.lit(False))


def snapshots(responses: DataFrame, catalog: DataFrame, top_n: int = 10) -> DataFrame:
    """Snapshot records of requested coins, the top ``top_n`` by market cap per response row.

    Requested coins are those whose id equals a catalog coin_id.  Elements
    missing a required key are dropped (see response_rejects).  Elements are
    looked up in the catalog by coin id, and each response's coins are ordered by
    market cap (NULL last, ties by id) and cut to ``top_n``; re-delivered rows and
    repeated elements stay repeated.
    A coin that several catalog symbols share gives a record for each.
    """
    # Every delivery gets a number of its own, so that equal ones stay apart.
    elements = _elements(responses.withColumn("poll_id", F.monotonically_increasing_id())).where(_complete()).withColumn("coin_id", F.col("_v.id"))
    coins = catalog.where("coin_id IS NOT NULL AND symbol IS NOT NULL").groupBy("coin_id").agg(F.collect_set("symbol").alias("symbols"))
    by_cap = Window.partitionBy("poll_id").orderBy(F.desc_nulls_last("_v.market_cap"), "coin_id", "element_index")
    best = elements.join(F.broadcast(coins), "coin_id").withColumn("_place", F.row_number().over(by_cap)).where(F.col("_place") <= top_n)
    kept = best.select("polled_at", "_v", F.explode("symbols").alias("symbol"))
    v = "_v."
    return kept.select(
        "symbol", F.col(v + "id").alias("coin_id"), F.col(v + "name").alias("name"),
        F.col(v + "current_price").alias("current_price"), F.col(v + "market_cap").alias("market_cap"),
        F.col(v + "market_cap_rank").alias("market_cap_rank"),
        F.col(v + "total_volume").alias("total_volume_24h"),
        F.col(v + "high_24h").alias("high_24h"), F.col(v + "low_24h").alias("low_24h"),
        F.col(v + "price_change_percentage_1h_in_currency").alias("price_change_percentage_1h_in_currency"),
        F.col(v + "price_change_percentage_24h_in_currency").alias("price_change_percentage_24h_in_currency"),
        F.col(v + "price_change_percentage_7d_in_currency").alias("price_change_percentage_7d_in_currency"),
        F.col(v + "circulating_supply").alias("circulating_supply"), "polled_at",
    ).select(*SNAPSHOT_COLUMNS)


def change_band(change: Column) -> Column:
    """'red' below 0, 'green' from 2, 'yellow' in between, NULL for NULL."""
    return F.when(change < 0, "red").when(change >= 2, "green").when(change.isNotNull(), "yellow")


def latest_market(snaps: DataFrame, symbol: str | None = None) -> DataFrame:
    """Newest snapshot per symbol (ties: smallest rank, then greatest 24h change)
    with its market-cap rank, 24-hour change and colour band."""
    if symbol is not None:
        snaps = snaps.where(F.col("symbol") == symbol)
    chg = "price_change_percentage_24h_in_currency"
    order = F.struct(F.col("polled_at"), (-F.col("market_cap_rank")).alias("nr"), F.col(chg))
    best = snaps.groupBy("symbol").agg(F.max_by(F.struct("market_cap_rank", chg), order).alias("s"))
    return best.select("symbol", F.col("s.market_cap_rank").alias("market_cap_rank"),
                       F.col(f"s.{chg}").alias("price_change_pct_24h"),
                       change_band(F.col(f"s.{chg}")).alias("band"))


def price_divergence(snaps: DataFrame, trades: DataFrame) -> DataFrame:
    """Each snapshot's price against the last trade of its symbol at poll time.

    That is the valid trade with the greatest trade_time <= polled_at (ties:
    greatest trade_id, then price).  Trades are read once and reduced to the
    last one of each (symbol, minute, slot), where the poll times of a minute
    bound its slots.  All symbols share the poll times, so the trades meet a
    table of one row per polled minute, which Spark broadcasts while it is
    small; they are then reduced before they are shuffled.  A running maximum
    over the slots, split by (symbol, day), gives every poll its trade; the
    last trades of earlier days come from a table with one row per (symbol, day).
    """
    def minute(ms: str) -> Column:
        return floor_ms(ms, 60_000).alias("_min")

    def slot(ms: str) -> Column:
        """How many poll times of the minute come before ``ms``."""
        return F.when(F.col("_times").isNull(), 0).otherwise(F.size(F.filter("_times", lambda t: t < F.col(ms)))).alias("_slot")

    snaps = materialize(snaps, "divergence_snapshots")
    times = materialize(snaps.groupBy(minute("polled_at")).agg(F.collect_set("polled_at").alias("_times")), "poll_times")
    last = F.max(F.struct("trade_time", "trade_id", "price")).alias("_last")
    slots = materialize(trades.select("symbol", "trade_time", "trade_id", "price", minute("trade_time"))
                        .join(times, "_min", "left").groupBy("symbol", "_min", slot("trade_time")).agg(last), "divergence_slots")

    probes = (snaps.select("symbol", "polled_at", minute("polled_at")).distinct().join(times, "_min")
              .select("symbol", "_min", slot("polled_at"), "polled_at"))
    day = F.floor(F.col("_min") / F.lit(86_400_000)).cast("long")
    timeline = slots.unionByName(probes, allowMissingColumns=True).withColumn("_day", day)
    # A poll sorts after the trades of its own slot, which are those up to it.
    so_far = Window.partitionBy("symbol", "_day").orderBy("_min", "_slot", F.col("polled_at").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("symbol").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (timeline.groupBy("symbol", "_day").agg(F.max("_last").alias("_last"))
            .select("symbol", "_day", F.max("_last").over(earlier).alias("_before")))
    seen = (timeline.withColumn("_in_day", F.max("_last").over(so_far)).where(F.col("polled_at").isNotNull())
            .join(days, ["symbol", "_day"]).select("symbol", "polled_at", F.coalesce("_in_day", "_before").alias("_trade")))
    price = F.col("_trade.price")
    div = F.when(price != 0, (F.col("current_price") / price - 1) * 100)
    return snaps.join(seen, ["symbol", "polled_at"], "left").select(
        "symbol", "polled_at", "current_price", F.col("_trade.trade_time").alias("trade_time"), price.alias("trade_price"),
        div.alias("divergence_pct"))


def market_dominance(candles: DataFrame, snaps: DataFrame, catalog: DataFrame, quote: str = "USDT") -> DataFrame:
    """Each asset's share of the total market value, for every minute that has a candle of any symbol.

    An asset's value is its newest close up to the minute times its newest
    polled supply from before the minute's end; both carry forward.  Minutes
    in which an asset lacks one of them have no row for it.  Prices, supplies and minutes
    are merged in one timeline, which is scanned by (symbol, day); values from
    earlier days come from a table with one row per (symbol, day).
    """
    assets = catalog.where(F.col("quote_asset") == quote).agg(F.collect_set("symbol")).scalar()
    minute = F.unix_micros("window_start").alias("_at")
    of_asset = F.array_contains(assets, F.col("symbol"))
    # At the same instant a price counts for the minute, and a supply polled at its end does not.
    prices = (candles.where(F.col("close_price").isNotNull() & of_asset).groupBy("symbol", minute)
              .agg(F.max("close_price").alias("price")).withColumn("_turn", F.lit(0)))
    grid = candles.select(minute).distinct().select("_at", F.explode(assets).alias("symbol"), F.lit(1).alias("_turn"))
    polled = (F.unix_micros(ts_from_ms("polled_at")) - 60_000_000).alias("_at")
    supplies = (snaps.where(F.col("circulating_supply").isNotNull() & of_asset).groupBy("symbol", polled)
                .agg(F.max("circulating_supply").alias("supply")).dropna(subset="_at").withColumn("_turn", F.lit(2)))
    timeline = prices.unionByName(grid, allowMissingColumns=True).unionByName(supplies, allowMissingColumns=True)
    timeline = materialize(timeline.withColumn("_day", F.floor(F.col("_at") / F.lit(86_400_000_000)).cast("long")), "dominance_timeline")

    so_far = Window.partitionBy("symbol", "_day").orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("symbol").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    values = ["price", "supply"]
    days = (timeline.groupBy("symbol", "_day").agg(*[F.max(F.when(F.col(v).isNotNull(), F.struct("_at", v))).alias(v) for v in values])
            .select("symbol", "_day", *[F.max(v).over(earlier)[v].alias(f"_{v}_before") for v in values]))
    carried = (timeline.select("symbol", "_day", "_at", "_turn", *[F.last(v, ignorenulls=True).over(so_far).alias(v) for v in values])
               .where(F.col("_turn") == 1).join(days, ["symbol", "_day"])
               .select(F.timestamp_micros("_at").alias("minute"), "symbol", *[F.coalesce(v, f"_{v}_before").alias(v) for v in values]))
    valued = carried.dropna(subset=values).withColumn("market_value", F.col("price") * F.col("supply"))
    total = F.sum("market_value").over(Window.partitionBy("minute"))
    return valued.withColumn("share", F.try_divide("market_value", total))
