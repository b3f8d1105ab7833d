"""The backtest against a plain-Python strategy that screens the ticks before every full hour anew."""

from collections import defaultdict
from datetime import timedelta, timezone
from statistics import fmean, pvariance

import pytest

from builders import address, frame, tick_rows
from pairwatch.operators import backtest as O
from pairwatch.operators.series import index_series
from pairwatch.plans import backtest, universe
from pairwatch.sources.tables import read_table

HOUR = timedelta(hours=1)


def passes(series):
    """Whether a series of (ts, price) passes all gates of the screen."""
    n, prices = len(series), [p for _, p in series]
    base, half, quarter, tenth = prices[n // 10 :], prices[n // 2 :], prices[3 * n // 4 :], prices[9 * n // 10 :]
    hours = (series[-1][0] - series[0][0]) // HOUR
    if fmean(base) <= fmean(tenth) or min(base) == max(base) or hours == 0 or n / hours < 10 or min(half) == max(half):
        return False
    return 100 * pvariance(half) >= fmean(half) > 0 and 100 * fmean(quarter) >= 10 * max(prices)


def strategy(series):
    """(bought_at, sold_at, buy_price, sell_price) of every trade in one series."""
    found, held = [], None
    at = series[0][0].replace(minute=0, second=0, microsecond=0)
    end, k = series[-1][0] + HOUR, 0
    while at <= end:
        before = k
        while k < len(series) and series[k][0] < at:
            k += 1
        if k > before:
            good = passes(series[:k])
            if good and held is None:
                held = (at, series[k - 1][1])
            elif not good and held is not None:
                found.append((held[0], at, held[1], series[k - 1][1]))
                held = None
        at += HOUR
    return found + ([(held[0], None, held[1], series[-1][1])] if held else [])


def instant(ts):
    return ts and ts.astimezone(timezone.utc)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_trades_equal_a_plain_strategy(spark, data_dir, name):
    root = f"{data_dir}/{name}"
    series = defaultdict(list)
    for r in read_table(spark, root, "ticks").collect():
        series[r.pair.lower()].append((instant(r.ts), r.price_quote))
    active = {r.pair: (r.token0, r.token1) for r in universe.active_pairs(spark, root).collect()}
    assets = {r.token.lower() for r in read_table(spark, root, "quote_assets").collect()}
    expected = {}
    for pair, (token0, token1) in active.items():
        for bought_at, sold_at, buy, sell in strategy(sorted(series[pair])) if series[pair] else []:
            over, under = (buy, sell) if token0 in assets else (sell, buy)
            growth = over / under if under and {token0, token1} & assets else None
            expected[pair, bought_at] = (sold_at, buy, sell, growth)
    got = backtest.strategy_backtest(spark, root).collect()
    assert {(r.pair, instant(r.bought_at)): (instant(r.sold_at), *tuple(r)[3:]) for r in got} == expected
    assert len(got) == len(expected) > 0

    summary = backtest.backtest_summary(spark, root).first()
    grown = [e[3] for e in expected.values() if e[3] is not None]
    assert (summary.trades, summary.still_open) == (len(expected), sum(e[0] is None for e in expected.values()))
    assert summary.with_growth == len(grown) and summary.mean_growth == pytest.approx(fmean(grown) if grown else None)

    last = {}
    for pair in {pair for pair, _ in expected}:
        for ts, price in sorted(series[pair]):
            last[pair, ts.date()] = price
    closes = backtest.traded_closes(spark, root).collect()
    assert {(r.instrument, instant(r.ts).date()): r.close for r in closes} == last and len(closes) == len(last)
    for r in closes:
        night = instant(r.ts) + timedelta(days=1)
        held = [b for (p, b), e in expected.items() if p == r.instrument and b <= night and (e[0] is None or e[0] > night)]
        assert [instant(r.bought_at)] == (held or [None])


def test_slices_of_every_length(spark):
    """Made-up prices that fall from 1e14 to 1e-18: every slice has the statistics of its own ticks."""
    prices = [10.0 ** (14 - i / 2) * (1 + i % 3) for i in range(65)]
    ticks = frame(spark, "ticks", tick_rows(address("b", 1), prices, HOUR))
    rows = O.features_over_time(index_series(ticks)).collect()
    assert sorted(r.n for r in rows) == list(range(1, 66))
    for r in rows:
        assert r.ath == max(prices[: r.n]) and r.price == prices[r.n - 1]
        for name, (a, b) in O.SLICES.items():
            own = prices[r.n * a // b : r.n]
            assert (r[f"{name}_min"], r[f"{name}_max"]) == (min(own), max(own))
            assert r[f"{name}_mean"] == pytest.approx(fmean(own), rel=1e-12)
        assert r.half_var == pytest.approx(pvariance(prices[r.n // 2 : r.n]), rel=1e-9)
