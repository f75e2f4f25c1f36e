"""Packed ordering keys.

``min_by``/``max_by`` with a struct key plan as a sort-based aggregate.  A
single DECIMAL(38,0) key that orders exactly like the tuple keeps the
aggregate hash-based with map-side partial results, which matters when one
symbol holds a large share of all trades.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_D = "decimal(38,0)"


def _shift() -> Column:
    return F.lit(Decimal(10) ** 20).cast(_D)


def _bias() -> Column:
    return F.lit(Decimal(2) ** 63).cast(_D)


def time_id_key(time_ms, trade_id) -> Column:
    """Key ordering like (time_ms, trade_id) for 64-bit integers.

    trade_id is biased into [0, 2^64) < 10^20 and time_ms (|t| < 10^17) is
    shifted past it, so the tuple order is kept exactly within 38 digits.
    """
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    i = F.col(trade_id) if isinstance(trade_id, str) else trade_id
    # a time beyond the packable range gives a NULL key instead of failing the job
    return F.try_add(F.try_multiply(t.cast(_D), _shift()), i.cast(_D) + _bias())


def micros_hash_key(ts, *tiebreak) -> Column:
    """Key ordering by timestamp, with ties broken by a hash of ``tiebreak``.

    Used for "latest row wins" aggregates so that every column picked with
    ``max_by`` comes from the same input row even when times repeat.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    h = F.xxhash64(*tiebreak) if tiebreak else F.lit(0)
    return F.unix_micros(t).cast(_D) * _shift() + (h.cast(_D) + _bias())



def _id_bits(width_ms: int) -> int:
    """Bits left for trade_id in a LONG key after the time offset inside a window."""
    return 63 - max(1, (width_ms - 1).bit_length())


def window_order_keys(time_ms, trade_id, width_ms: int) -> tuple[Column, Column]:
    """Two keys ordering the rows of one epoch-aligned window of ``width_ms``
    by (time_ms, trade_id).

    The fast key is a LONG: the time offset inside the window in the high
    bits and trade_id below, set when trade_id fits the remaining bits (up
    to about 2^47 for 1-minute windows).  Rows whose id does not fit get the
    exact DECIMAL key instead, computed for them only.  Every row has one
    non-NULL key; ``pick`` combines the per-group winners of both.
    """
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    i = F.col(trade_id) if isinstance(trade_id, str) else trade_id
    bits = _id_bits(width_ms)
    fits = (i >= 0) & (i < F.lit(1 << bits))
    fast = F.when(fits, F.shiftleft(F.pmod(t, F.lit(width_ms)), bits) + i)
    slow = F.when(~fits, time_id_key(t, i))
    return fast, slow


def pick(fast_value: Column, fast_key: Column, slow_value: Column, slow_key: Column,
         window_start_ms: Column, width_ms: int, latest: bool = False) -> Column:
    """The value of the first (or, with ``latest``, last) row of a window,
    given the winners and winning keys of the fast and the exact key."""
    bits = _id_bits(width_ms)
    fast_time = window_start_ms + F.shiftright(fast_key, bits)
    fast_id = fast_key.bitwiseAND(F.lit((1 << bits) - 1))
    slow_time = F.floor(slow_key / _shift()).cast("long")
    slow_id = (slow_key - slow_time.cast(_D) * _shift() - _bias()).cast("long")
    fast_first = (fast_time < slow_time) | ((fast_time == slow_time) & (fast_id < slow_id))
    fast_wins = ~fast_first if latest else fast_first
    return (F.when(slow_key.isNull(), fast_value).when(fast_key.isNull(), slow_value)
            .when(fast_wins, fast_value).otherwise(slow_value))
