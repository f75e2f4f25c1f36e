"""Small exact cases for the operators, on rows built by the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tickwise.functions.decode import decode_trades, encode_json, reject_reason
from tickwise.functions.text import keyword_dictionary, keyword_matches, post_text, tag_symbols
from tickwise.operators import candles as C
from tickwise.operators import indicators as I
from tickwise.operators import market as M
from tickwise.operators import snapshot as S
from tickwise.operators import trades as T
from tickwise.operators.market import snapshots
from tickwise.operators.posts import mentions_hourly, post_records, record_messages, tagged_posts
from tickwise.plans.candles import refresh_range
from tickwise.schemas import CANDLE_SCHEMA, MESSAGE_SCHEMA
from tickwise.sinks import tables as TB

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T0_MS = 1704067200000


def msg(i, second, price, qty, symbol="BTCUSDT", offset=None, arrival=0):
    trade = {"symbol": symbol, "trade_id": i, "price": price, "quantity": qty, "buyer_market_maker": True,
             "trade_time": T0_MS + int(second * 1000), "event_time": T0_MS, "ingestion_time": T0_MS}
    return (symbol.encode(), json.dumps(trade).encode(), "raw_trades", 0, i if offset is None else offset,
            T0 + dt.timedelta(seconds=arrival), 0)


def candle(minute, symbol="BTCUSDT", volume=1.0, vwap=None, close=None, open_=None):
    start = T0 + dt.timedelta(minutes=minute)
    return (start, start + dt.timedelta(minutes=1), symbol, open_, None, None, close, volume, 1, vwap)


def test_candle_example(spark):
    rows = [msg(2, 30, 11.0, 2.0), msg(1, 5, 10.0, 1.0), msg(3, 30, 8.0, 1.0), msg(4, 60, 12.0, 0.0)]
    trades = decode_trades(spark.createDataFrame(rows, MESSAGE_SCHEMA)).where("valid")
    got = {r.window_start.minute: r for r in C.candles_from_trades(trades).collect()}
    first = got[0]
    assert (first.open_price, first.high_price, first.low_price, first.close_price) == (10.0, 11.0, 8.0, 8.0)
    assert (first.volume, first.trade_count, first.vwap) == (4.0, 3, 10.0)
    assert got[1].volume == 0.0 and got[1].vwap is None


def test_candles_ignore_input_order_and_keep_laws(spark):
    rows = [msg(i, (i * 7) % 170, 100.0 + (i * 13) % 17, 1.0 + i % 3) for i in range(60)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    a = C.candles_from_trades(decode_trades(df).where("valid"))
    b = C.candles_from_trades(decode_trades(df.orderBy(F.rand(7)).repartition(5)).where("valid"))
    assert sorted(a.collect()) == sorted(b.collect())
    for r in a.collect():
        assert r.low_price <= min(r.open_price, r.close_price) <= max(r.open_price, r.close_price) <= r.high_price
        assert r.low_price - 1e-9 <= r.vwap <= r.high_price + 1e-9


def test_rollup_vwap_example(spark):
    rows = [candle(0, vwap=10.0, volume=1.0, close=1.0, open_=5.0), candle(1, vwap=20.0, volume=3.0, close=2.0)]
    r = C.rollup_candles(spark.createDataFrame(rows, CANDLE_SCHEMA), "5min").collect()[0]
    assert (r.avg_vwap, r.vwap, r.open, r.close, r.volume) == (15.0, 17.5, 5.0, 2.0, 4.0)


def test_multi_interval_equals_direct_rollup(spark):
    rows = [candle(m, volume=float(m % 7), vwap=100.0 + m % 5, close=float(m), open_=float(m)) for m in range(0, 600, 3)]
    df = spark.createDataFrame(rows, CANDLE_SCHEMA)
    multi = C.multi_interval_candles(df).where(F.col("interval") == "1h").drop("interval")
    direct = C.rollup_candles(df, "1h")
    def norm(rs):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rs)
    assert norm(multi.collect()) == norm(direct.collect())


def test_refresh_range_example():
    now = T0 + dt.timedelta(hours=2, minutes=2)
    lo, hi = refresh_range(now)
    assert lo == T0 + dt.timedelta(hours=1, minutes=5) and hi == T0 + dt.timedelta(hours=2)


def test_upsert_twice_keeps_the_latest(spark):
    path = tempfile.mkdtemp(prefix="upsert-") + "/t"
    first = spark.createDataFrame([candle(0, volume=4.0)], CANDLE_SCHEMA)
    second = spark.createDataFrame([candle(0, volume=6.0)], CANDLE_SCHEMA)
    for batch in (first, second, second):
        TB.upsert(spark, path, batch, ["window_start", "symbol"], "window_start")
    rows = TB.read_table(spark, path).collect()
    assert len(rows) == 1 and rows[0].volume == 6.0


def test_snapshot_keeps_newest_window(spark):
    newer = S.snapshot_rows(S.latest_per_symbol(spark.createDataFrame([candle(1)], CANDLE_SCHEMA)), T0)
    older = S.snapshot_rows(S.latest_per_symbol(spark.createDataFrame([candle(0, volume=9.0)], CANDLE_SCHEMA)), T0)
    merged = S.apply_batch(newer, older).collect()
    assert len(merged) == 1 and merged[0].window_start.minute == 1
    assert merged[0].indicator["vwap"] is None and merged[0].indicator["volume"] == "1.0"


def test_ttl_boundary_and_symbol_rules(spark):
    catalog = spark.createDataFrame([("BTCUSDT", True), ("SOLUSDT", False)], "symbol string, served boolean")
    snap = spark.createDataFrame([("BTCUSDT", T0)], "symbol string, updated_at timestamp")
    assert S.indicator_lookup(snap, catalog, "btcusdt", T0 + dt.timedelta(seconds=119)).count() == 1
    assert S.indicator_lookup(snap, catalog, "btcusdt", T0 + dt.timedelta(seconds=120)).count() == 0
    assert S.active_symbols(snap, catalog, T0 + dt.timedelta(seconds=119)).count() == 1
    with pytest.raises(ValueError):
        S.indicator_lookup(snap, catalog, "SOLUSDT", T0)


def test_reject_reasons(spark):
    # deliberately corrupted messages, made up for the test
    bad = [(b"X", b'{x', "raw_trades", 0, 1, T0, 0),
           (b"X", b'{"symbol": "A", "trade_id": 1, "price": "zz", "quantity": 1, "trade_time": 5}',
            "raw_trades", 0, 2, T0, 0),
           (b"X", b'{"symbol": "A", "trade_id": 1, "price": "61.5", "quantity": 1, "trade_time": 5}',
            "raw_trades", 0, 3, T0, 0),
           (b"X", None, "raw_trades", 0, 4, T0, 0),
           (b"X", b'{"trade_id": 1, "price": 1, "quantity": 1, "trade_time": 5}', "raw_trades", 0, 5, T0, 0),
           (b"X", b'{"symbol": "A", "trade_id": 1, "price": 1, "quantity": 1, "trade_time": 5} x', "raw_trades", 0, 6,
            T0, 0),
           (b"X", b'{"symbol": "A", "trade_id": 1, "price": 1, "quantity": 1, "trade_time": 5} \n', "raw_trades", 0,
            7, T0, 0)]
    d = decode_trades(spark.createDataFrame(bad, MESSAGE_SCHEMA))
    got = {r.offset: r.reason for r in d.select("offset", reject_reason().alias("reason")).collect()}
    assert got == {1: "malformed", 2: "null_price", 3: "null_price", 4: "malformed", 5: "null_symbol",
                   6: "malformed", 7: None}


def test_keyword_tagging_modes(spark):
    catalog = spark.createDataFrame([("ETHUSDT", ["ethereum", "eth"]), ("BTCUSDT", ["bitcoin", "btc", "xbt"]), ("BNBUSDT", None), ("DOTUSDT", ["d.t", ""])],
                                    "symbol string, keywords array<string>")
    posts = spark.createDataFrame([("Bitcoin vs ETH", None), ("A new method", ""), ("Hello", None),
                                   ("$btc and #eth, bitcoin's", ""), ("d.t dot", "")], "title string, selftext string")
    posts = posts.withColumn("keywords", keyword_dictionary(catalog))
    sub = [r[0] for r in posts.select(tag_symbols(post_text(), F.col("keywords"))).collect()]
    word = [r[0] for r in posts.select(tag_symbols(post_text(), F.col("keywords"), whole_word=True)).collect()]
    assert sub == [["BTCUSDT", "ETHUSDT"], ["ETHUSDT"], [], ["BTCUSDT", "ETHUSDT"], ["DOTUSDT"]]
    assert word == [["BTCUSDT", "ETHUSDT"], [], [], ["BTCUSDT", "ETHUSDT"], ["DOTUSDT"]]


@pytest.mark.parametrize("whole_word", [False, True])
def test_posts_are_tagged_like_texts_searched_for_every_keyword(spark, whole_word):
    # Invented symbols and posts: overlapping, short, shared and punctuated keywords at all places of a text, equal rows, characters outside the basic plane.
    catalog = spark.createDataFrame([("A", ["kaka", "kakalo"]), ("B", ["kakalo", "x"]), ("C", ["a.b", "two words"]), ("D", None), ("E", ["", "\U0001f680up"]), ("F", ["x"])],
                                    "symbol string, keywords array<string>")
    texts = ["kakalo", "a kakakalo kaka", "x", "axb a.b", "a.bx", "two  words", "Two Words!", "\U0001f680up \U0001f680", "\U0001f680x\U0001f680upx", "x kakalo\nx", "", "kakal", "kakal", "x", "a" * 50 + "x", *["-" * n + "kakalo" + "." * 130 + "x" for n in range(120, 130)]]
    posts = spark.createDataFrame([("Bitcoin", t, b) for t in texts for b in (None, "kaka", "end of a.b")], "subreddit string, title string, selftext string")
    expected = posts.withColumn("d", keyword_dictionary(catalog)).select("title", "selftext", tag_symbols(post_text(), F.col("d"), whole_word).alias("s")).where("size(s) > 0")
    got = tagged_posts(posts, catalog, whole_word=whole_word).select("title", "selftext", "symbols")
    assert sorted(map(str, got.collect())) == sorted(str(r).replace(" s=[", " symbols=[") for r in expected.collect())


def _seconds(rows) -> float:
    start = time.monotonic()
    rows.write.format("noop").mode("overwrite").save()
    return time.monotonic() - start


@pytest.mark.parametrize("job", ["substring", "whole_word", "mentions", "snapshots"])
def test_time_does_not_grow_with_the_catalog(spark, job):
    # Invented posts and polls of coins 0 to 49.
    n = F.col("id")
    title = F.concat_ws(" ", F.lit("Some words before"), F.concat(F.lit("coin"), n % 50, F.lit("z")), F.lit("and words after it"))
    posts = spark.range(0, 4_000, numPartitions=4).select(
        n.cast("string").alias("id"), F.lit("Bitcoin").alias("subreddit"), title.alias("title"), F.repeat(title, 5).alias("selftext"), n.alias("score"), F.lit(0.5).alias("upvote_ratio"),
        n.alias("num_comments"), F.lit("u").alias("url"), n.cast("double").alias("created_utc"), F.timestamp_seconds(n).alias("fetched_at"))
    keys = {k: 1 for k in ("name", "current_price", "market_cap", "market_cap_rank", "total_volume", "high_24h", "low_24h", "circulating_supply")}
    element = F.concat(F.lit('{"id": "coin'), n % 50, F.lit("z\", "), F.lit(json.dumps(keys)[1:]))
    polls = spark.range(0, 4_000, numPartitions=4).select(n.alias("poll_id"), n.alias("polled_at"), F.lit(200).alias("http_status"), F.concat(F.lit("["), F.array_join(F.array_repeat(element, 20), ","), F.lit("]")).alias("body"))

    def result(size):
        word = F.concat(F.lit("coin"), n, F.lit("z"))
        catalog = spark.range(size).select(F.concat(F.lit("S"), n).alias("symbol"), F.array(word).alias("keywords"), word.alias("coin_id"))
        return {"substring": lambda: tagged_posts(posts, catalog), "whole_word": lambda: tagged_posts(posts, catalog, whole_word=True),
                "mentions": lambda: mentions_hourly(posts, catalog), "snapshots": lambda: snapshots(polls, catalog)}[job]()

    _seconds(result(50))
    assert _seconds(result(20_000)) < 3 * _seconds(result(50)) + 3
    assert result(20_000).count() == {"mentions": 100, "snapshots": 40_000}.get(job, 4_000)


def test_plans_do_not_grow_with_the_catalog(spark):
    posts = spark.createDataFrame([("Bitcoin", "word7 and more", "Bitcoin", 1.0)], "title string, selftext string, subreddit string, created_utc double")
    plans = []
    for size in (2, 2_000):
        catalog = spark.range(size).select(F.concat(F.lit("S"), "id").alias("symbol"), F.array(F.concat(F.lit("word"), "id")).alias("keywords"))
        tagged = tagged_posts(posts, catalog)
        plans.append(len(tagged._jdf.queryExecution().optimizedPlan().toString()))
    assert plans[1] < plans[0] + 100 and tagged.first()["symbols"] == ["S7"]


def test_symbols_that_share_a_coin_all_get_its_snapshot(spark):
    coin = {"id": "bitcoin", "name": "B", "current_price": 1.0, "market_cap": 5.0, "market_cap_rank": 1, "total_volume": 1.0, "high_24h": 1.0, "low_24h": 1.0,
            "circulating_supply": 1.0}
    responses = spark.createDataFrame([(1, 5, 200, json.dumps([coin]))], "poll_id long, polled_at long, http_status int, body string")
    catalog = spark.createDataFrame([("BTCUSDT", "bitcoin"), ("BTCEUR", "bitcoin"), ("X", None)], "symbol string, coin_id string")
    assert sorted(r["symbol"] for r in snapshots(responses, catalog).collect()) == ["BTCEUR", "BTCUSDT"]
    assert snapshots(responses, catalog.limit(0)).count() == 0


def test_change_bands(spark):
    df = spark.createDataFrame([(-6.0,), (-0.1,), (0.0,), (2.0,), (None,)], "c double")
    assert [r[0] for r in df.select(M.change_band(F.col("c"))).collect()] == ["red", "red", "yellow", "green", None]


def test_zscore_example(spark):
    vols = [9.0, 11.0] * 5
    for last, score, flagged in [(14.0, 3.7947, True), (13.0, 2.8460, False)]:
        rows = [candle(m, volume=v) for m, v in enumerate(vols + [last])]
        z = I.volume_zscores(spark.createDataFrame(rows, CANDLE_SCHEMA)).orderBy("window_start").collect()[-1]
        assert round(z.z, 4) == score
        flags = I.volume_anomalies(spark.createDataFrame(rows, CANDLE_SCHEMA)).count()
        assert (flags == 1) == flagged


def test_zscore_baseline_crosses_midnight(spark):
    start = 1440 - 20
    rows = [candle(start + m, volume=10.0 + (m % 2)) for m in range(40)]
    got = I.volume_zscores(spark.createDataFrame(rows, CANDLE_SCHEMA)).orderBy("window_start").collect()
    assert [r.baseline_count for r in got] == [min(m, 30) for m in range(40)]


def test_rsi_example(spark):
    closes = [100.0]
    for k in range(14):
        closes.append(closes[-1] + (2.0 if k % 2 == 0 else -1.0))
    closes.append(closes[-1] + 1.0)
    rows = [candle(m, close=c) for m, c in enumerate(closes)]
    got = I.rsi(spark.createDataFrame(rows, CANDLE_SCHEMA)).orderBy("window_start").collect()
    assert all(r.rsi is None for r in got[:14])
    assert round(got[14].rsi, 4) == 66.6667 and round(got[15].rsi, 4) == 68.2927


def test_rsi_blocks_match_direct_recurrence_across_days(spark):
    closes = [100 + 10 * math.sin(m / 7.0) + (m % 5) for m in range(3000)]
    rows = [candle(m * 3, close=c) for m, c in enumerate(closes)]  # about six days
    got = [r.rsi for r in I.rsi(spark.createDataFrame(rows, CANDLE_SCHEMA)).orderBy("window_start").collect()]
    g = l_ = 0.0
    expected = [None] * 14
    xs = [b - a for a, b in zip(closes, closes[1:])]
    g = sum(max(x, 0) for x in xs[:14]) / 14
    l_ = sum(max(-x, 0) for x in xs[:14]) / 14
    expected.append(100 * g / (g + l_))
    for x in xs[14:]:
        g = (13 * g + max(x, 0)) / 14
        l_ = (13 * l_ + max(-x, 0)) / 14
        expected.append(100 * g / (g + l_))
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert (a is None and b is None) or abs(a - b) < 1e-7


def test_rsi_state_carry_matches_full_run(spark):
    closes = [50 + (m * 37 % 11) - (m % 3) for m in range(200)]
    df = spark.createDataFrame([candle(m, close=float(c)) for m, c in enumerate(closes)]
                               + [candle(m, symbol="ETHUSDT", close=float(m % 4)) for m in range(150, 200)],
                               CANDLE_SCHEMA)
    full = {(r.symbol, r.window_start): r.rsi for r in I.rsi(df).collect()}
    for cut in [5, 14, 15, 120]:
        t = T0 + dt.timedelta(minutes=cut)
        _, state = I.rsi_scan(df.where(F.col("window_start") < F.lit(t)))
        rows, _ = I.rsi_scan(df.where(F.col("window_start") >= F.lit(t)), state)
        for r in rows.collect():
            want = full[(r.symbol, r.window_start)]
            assert (r.rsi is None and want is None) or abs(r.rsi - want) < 1e-9, (cut, r)


def test_late_trade_example(spark):
    seconds = [30, 5, 65, 2, 140, 141, 1]
    rows = [msg(i, s, 1.0, 1.0, arrival=i) for i, s in enumerate(seconds)]
    trades = decode_trades(spark.createDataFrame(rows, MESSAGE_SCHEMA),
                           keep=["topic", "partition", "offset", "timestamp"]).where("valid")
    late = T.late_trades(trades, blocks=3).collect()
    assert [(r.offset, r.watermark) for r in late] == [(6, T0_MS + 131_000)]


def test_nearest_rank_percentiles_brute_force(spark):
    import random
    rnd = random.Random(3)
    data = [("a" if i % 3 else "b", rnd.randint(0, 40)) for i in range(500)]
    df = spark.createDataFrame(data, "g string, v long")
    got = {r.g: r for r in T.nearest_rank_percentiles(df, ["g"], "v", {"p50": 50, "p99": 99}).collect()}
    for g in ("a", "b"):
        vs = sorted(v for k, v in data if k == g)
        n = len(vs)
        assert got[g].p50 == vs[math.ceil(n * 0.5) - 1] and got[g].p99 == vs[math.ceil(n * 0.99) - 1]


def test_duplicate_conflicts(spark):
    rows = [msg(1, 5, 10.0, 1.0, offset=1), msg(1, 5, 10.0, 1.0, offset=2),
            msg(2, 6, 10.0, 1.0, offset=3), msg(2, 6, 10.5, 1.0, offset=4), msg(3, 7, 1.0, 1.0, offset=5)]
    t = decode_trades(spark.createDataFrame(rows, MESSAGE_SCHEMA), keep=["timestamp"]).where("valid")
    got = {r.trade_id: (r.copies, r.conflicting) for r in T.duplicate_deliveries(t).collect()}
    assert got == {1: (2, False), 2: (2, True)}


def test_late_trades_with_a_burst_of_equal_arrival_times(spark):
    import random
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        arrival = 50 if i % 3 == 0 else i  # a third of all messages arrive in the same instant
        rows.append(msg(i, rnd.randint(0, 400), 1.0, 1.0, offset=i, arrival=arrival))
    trades = decode_trades(spark.createDataFrame(rows, MESSAGE_SCHEMA),
                           keep=["topic", "partition", "offset", "timestamp"]).where("valid")
    got = sorted((r.offset, r.watermark) for r in T.late_trades(trades, blocks=7).collect())
    order = sorted(rows, key=lambda r: (r[5], r[3], r[4]))
    want, best = [], None
    for r in order:
        tt = json.loads(r[1])["trade_time"]
        if best is not None and tt - tt % 60000 + 60000 <= best - 10000:
            want.append((r[4], best - 10000))
        best = tt if best is None else max(best, tt)
    assert got == sorted(want) and want


def test_divergence_finds_last_trade_across_days(spark):
    day = 86_400_000
    trades = spark.createDataFrame(
        [("BTCUSDT", T0_MS + 100, 1, 10.0), ("BTCUSDT", T0_MS + 100, 2, 11.0),       # day 0, greatest id wins
         ("BTCUSDT", T0_MS + day + 30_000, 3, 20.0),                                 # day 1, after the first poll
         ("BTCUSDT", T0_MS + day + 61_000, 4, 30.0)],
        "symbol string, trade_time long, trade_id long, price double")
    snaps = spark.createDataFrame(
        [("BTCUSDT", T0_MS + day + 20_000, 22.0),    # same minute as trade 3 but earlier: sees day 0
         ("BTCUSDT", T0_MS + day + 61_000, 33.0),    # equal to trade 4's time
         ("BTCUSDT", T0_MS - 5, 1.0),                # before every trade
         ("BTCUSDT", T0_MS + 4 * day, 60.0),         # on a day without trades
         ("ETHUSDT", T0_MS + day, 2.0)],
        "symbol string, polled_at long, current_price double")
    got = {(r.symbol, r.polled_at): (r.trade_price, r.divergence_pct)
           for r in M.price_divergence(snaps, trades).collect()}
    assert got[("BTCUSDT", T0_MS + day + 20_000)] == (11.0, (22.0 / 11.0 - 1) * 100)
    assert got[("BTCUSDT", T0_MS + day + 61_000)] == (30.0, (33.0 / 30.0 - 1) * 100)
    assert got[("BTCUSDT", T0_MS + 4 * day)] == (30.0, 100.0)
    assert got[("BTCUSDT", T0_MS - 5)] == (None, None) and got[("ETHUSDT", T0_MS + day)] == (None, None)


def test_open_close_exact_for_any_trade_id(spark):
    import random
    from collections import defaultdict
    rnd = random.Random(1)
    rows, trades = [], []
    for n in range(600):
        # ids that fit the fast key, ids around its limit, negative and very large ids
        tid = rnd.choice([rnd.randint(0, 50), rnd.randint(2**47 - 3, 2**47 + 3), -rnd.randint(1, 5),
                          2**62 + rnd.randint(0, 9)])
        ms = rnd.choice([0, 1, 59_999, 30_000]) + 60_000 * rnd.randint(0, 9)
        price = float(rnd.randint(1, 99))
        trades.append((T0_MS + ms, tid, price))
        body = {"symbol": "X", "trade_id": tid, "price": price, "quantity": 1, "trade_time": T0_MS + ms}
        rows.append((b"X", json.dumps(body).encode(), "t", 0, n, T0, 0))
    got = {r.window_start: (r.open_price, r.close_price)
           for r in C.candles_from_trades(decode_trades(spark.createDataFrame(rows, MESSAGE_SCHEMA))
                                          .where("valid")).collect()}
    groups = defaultdict(list)
    for t, i, p in trades:
        groups[t - t % 60_000].append((t, i, p))
    assert len(got) == len(groups) == 10
    for w, rs in groups.items():
        rs.sort(key=lambda r: (r[0], r[1]))
        first = {p for t, i, p in rs if (t, i) == rs[0][:2]}
        last = {p for t, i, p in rs if (t, i) == rs[-1][:2]}
        o, c = got[dt.datetime.fromtimestamp(w / 1000, dt.timezone.utc).replace(tzinfo=None)]
        assert o in first and c in last


def test_replay_from_offsets(spark):
    from tickwise.sources.topic import _kafka_offsets, from_offsets, stream_path
    rows = [msg(i, i, 1.0, 1.0, offset=i)[:3] + (i % 3, i) + (T0, 0) for i in range(30)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = from_offsets(df, {0: 12, 1: 0, 2: 100}).select("partition", "offset").collect()
    assert sorted((r.partition, r.offset) for r in got) == sorted(
        [(0, o) for o in range(12, 30) if o % 3 == 0] + [(1, o) for o in range(30) if o % 3 == 1])
    assert from_offsets(df, "latest").count() == 0 and from_offsets(df, "earliest").count() == 30
    assert json.loads(_kafka_offsets("raw_trades", {0: 5, 1: 7})) == {"raw_trades": {"0": 5, "1": 7}}
    assert stream_path("/data/x/trade_messages.parquet") == "/data/x/trade_messages.parque[t]"


def test_gaps_across_days_match_brute_force(spark):
    from tickwise.operators.quality import candle_gaps
    minutes = sorted({1430, 1435, 1436, 1439, 1440, 1441, 2880 + 10, 2880 + 11, 4000, 4001, 4003})
    rows = [candle(m) for m in minutes] + [candle(5, symbol="ETHUSDT"), candle(6, symbol="ETHUSDT")]
    got = sorted((r.symbol, r.gap_start, r.gap_end, r.missing_minutes)
                 for r in candle_gaps(spark.createDataFrame(rows, CANDLE_SCHEMA)).collect())
    want = []
    for a, b in zip(minutes, minutes[1:]):
        if b - a > 1:
            want.append(("BTCUSDT", (T0 + dt.timedelta(minutes=a + 1)).replace(tzinfo=None),
                         (T0 + dt.timedelta(minutes=b)).replace(tzinfo=None), b - a - 1))
    assert got == sorted(want)


def test_text_fields_of_another_json_type_are_null(spark):
    # made-up malformed values for the test
    bad = [(b"X", b'{"symbol": 5, "trade_id": 1, "price": 1.5, "quantity": 1, "trade_time": 5}', "t", 0, 1, T0, 0),
           (b"X", b'{"symbol": {"a": 1}, "trade_id": 2, "price": 1.5, "quantity": 1, "trade_time": 5}', "t", 0, 2,
            T0, 0),
           (b"X", b'{"symbol": "BTCUSDT", "trade_id": 3, "price": 1.5, "quantity": 1, "trade_time": 5}', "t", 0, 3,
            T0, 0)]
    d = decode_trades(spark.createDataFrame(bad, MESSAGE_SCHEMA))
    got = {r.offset: (r.symbol, r.valid) for r in d.collect()}
    assert got == {1: (None, False), 2: (None, False), 3: ("BTCUSDT", True)}


def test_market_dominance_example(spark):
    """Values of 60, 30 and 10 give 0.6, 0.3 and 0.1; prices and supplies carry over days without candles."""
    catalog = spark.createDataFrame([(s, q) for s, q in [("A", "USDT"), ("B", "USDT"), ("C", "USDT"), ("D", "BTC"), ("E", "USDT")]], "symbol string, quote_asset string")
    later = 3 * 1440
    candles = spark.createDataFrame([candle(0, "A", close=6.0), candle(0, "B", close=3.0), candle(0, "C", close=1.0), candle(0, "D", close=9.0), candle(0, "E", close=2.0),
                                     candle(1, "A", close=None), candle(later, "D", close=1.0)], CANDLE_SCHEMA)
    polls = [("A", 10.0, 59_999), ("B", 10.0, 0), ("C", 10.0, -5), ("C", 4.0, -5), ("C", None, 70_000), ("D", 5.0, 0), ("A", 70.0, later * 60_000 + 60_000), ("E", 0.0, 60_000),
             ("B", 1.0, 2**63 - 1 - T0_MS), ("B", 1.0, -2**63 + T0_MS)]
    snaps = spark.createDataFrame([(s, supply, T0_MS + ms if abs(ms) < 2**50 else ms) for s, supply, ms in polls], "symbol string, circulating_supply double, polled_at long")
    got = {((r["minute"].timestamp() - T0.timestamp()) // 60, r["symbol"]): round(r["share"], 9) for r in M.market_dominance(candles, snaps, catalog).collect()}
    first = {(0, "A"): 0.6, (0, "B"): 0.3, (0, "C"): 0.1}
    worthless = {(minute, "E"): 0.0 for minute in (1, later)}
    assert got == first | worthless | {(minute, s): share for (_, s), share in first.items() for minute in (1, later)}


def test_words_that_posts_share_are_searched_once(spark, monkeypatch):
    # Invented posts of the same 40 words, in another order each.
    searched = []
    monkeypatch.setattr("tickwise.operators.posts.keyword_matches", lambda rows, *rest: searched.append(rows.count()) or keyword_matches(rows, *rest))
    words = F.array_join(F.shuffle(F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.concat(F.lit("word"), i, F.lit("z"))), seed=1), " ")
    posts = spark.range(300).select("id", F.lit("Bitcoin").alias("subreddit"), words.alias("title"), F.lit(None).cast("string").alias("selftext"))
    catalog = spark.createDataFrame([("A", ["word7z"]), ("B", ["rd7", "d40z"])], "symbol string, keywords array<string>")
    assert {(r["id"], *r["symbols"]) for r in tagged_posts(posts, catalog).collect()} == {(i, "A", "B") for i in range(300)}
    assert searched and max(searched) <= 41


def test_record_messages_hold_the_post_records(spark):
    posts = spark.createDataFrame([("p1", 'A "quoted" title', 3, None, ["A", "B\"C"], 5.9), ("p2", "t", None, 0.5, [None, "D"], 7.0)],
                                  "id string, title string, score long, upvote_ratio double, symbols array<string>, created_utc double")
    posts = posts.withColumns({"subreddit": F.lit("Bitcoin"), "num_comments": F.lit(1).cast("long"), "url": F.lit("u")})
    records = post_records(posts, 9)
    expected = encode_json(records, records.columns)
    assert sorted(map(str, record_messages(posts, 9).collect())) == sorted(map(str, expected.collect()))
