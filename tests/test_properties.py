"""Property-based checks of the candle and rollup operators against
brute-force Python over generated trades (including odd rows: zero
quantities, repeated messages, equal trade times)."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwise.functions.decode import decode_trades
from tickwise.operators.candles import candles_from_trades, multi_interval_candles, rollup_candles
from tickwise.schemas import CANDLE_SCHEMA, MESSAGE_SCHEMA

T0_MS = 1704067200000
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

trade = st.tuples(
    st.sampled_from(["BTCUSDT", "ETHUSDT", "btcusdt"]),
    st.integers(0, 50),                       # trade id
    st.integers(0, 400_000),                  # ms after T0
    st.integers(1, 5000).map(lambda p: p / 10),
    st.sampled_from([0.0, 0.5, 1.0, 2.0, 3.25]),
)


def _messages(trades):
    rows = []
    for n, (sym, tid, ms, price, qty) in enumerate(trades):
        value = {"symbol": sym, "trade_id": tid, "price": price, "quantity": qty, "buyer_market_maker": False,
                 "trade_time": T0_MS + ms, "event_time": T0_MS + ms, "ingestion_time": T0_MS + ms}
        rows.append((sym.encode(), json.dumps(value).encode(), "raw_trades", 0, n, T0, 0))
    return rows


def _brute_candles(trades):
    groups = defaultdict(list)
    for sym, tid, ms, price, qty in trades:
        groups[(sym, (T0_MS + ms) // 60000)].append((T0_MS + ms, tid, price, qty))
    out = {}
    for key, rows in groups.items():
        rows.sort(key=lambda r: (r[0], r[1]))
        vol = sum(r[3] for r in rows)
        out[key] = (rows[0][2], max(r[2] for r in rows), min(r[2] for r in rows), rows[-1][2], vol, len(rows),
                    None if vol == 0 else sum(r[2] * r[3] for r in rows) / vol)
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trade, min_size=1, max_size=60))
def test_candles_match_brute_force(spark, trades):
    # ties on (trade_time, trade_id) carry one price so the first/last trade is well defined
    seen = {}
    trades = [(s, i, ms, seen.setdefault((s, ms, i), p), q) for s, i, ms, p, q in trades]
    df = decode_trades(spark.createDataFrame(_messages(trades), MESSAGE_SCHEMA)).where("valid")
    got = {(r.symbol, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) // 60000):
           (r.open_price, r.high_price, r.low_price, r.close_price, r.volume, r.trade_count, r.vwap)
           for r in candles_from_trades(df).collect()}
    want = _brute_candles(trades)
    assert got.keys() == want.keys()
    for k in want:
        assert all(_close(a, b) for a, b in zip(got[k], want[k])), (k, got[k], want[k])


candle = st.tuples(
    st.sampled_from(["BTCUSDT", "ETHUSDT"]),
    st.integers(0, 3000),                                # minute after T0
    st.one_of(st.none(), st.integers(1, 100).map(float)),  # open / close
    st.one_of(st.none(), st.integers(0, 50).map(float)),   # volume
    st.one_of(st.none(), st.integers(1, 100).map(float)),  # vwap
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(candle, min_size=1, max_size=80, unique_by=lambda c: (c[0], c[1])))
def test_coarser_candles_equal_direct_rollup(spark, candles):
    rows = [(T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m + 1), s, p, p, p, p, v, 1, w)
            for s, m, p, v, w in candles]
    df = spark.createDataFrame(rows, CANDLE_SCHEMA)
    multi = multi_interval_candles(df)
    for name in ("15min", "1h", "4h", "1d"):
        a = sorted(tuple(r)[1:] for r in multi.where(multi.interval == name).collect())
        b = sorted(tuple(r) for r in rollup_candles(df, name).collect())
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert all(_close(p, q) if isinstance(p, float) or isinstance(q, float) else p == q for p, q in zip(x, y))
