"""Random inputs checked against plain-Python versions of the same rules.

All series, prices and amounts here are generated for the test.
"""

import math
import random
from datetime import timedelta

import pytest

from builders import T0, address
from pairwatch.operators import pricing as Q
from pairwatch.operators import screening as S
from pairwatch.operators import series as X


def random_series(seed: int, pairs: int = 120):
    rng = random.Random(seed)
    rows = []
    for k in range(pairs):
        n = rng.choice([0, 1, 2, 3, 5, 9, 10, 11, 19, 20, 21, 40, 77])
        start = T0 + timedelta(minutes=rng.randrange(0, 3000))
        step = rng.choice([1, 7, 30, 61, 200])
        level = rng.choice([1e-9, 0.5, 3.0, 1e6])
        t = start
        for _ in range(n):
            t = t + timedelta(minutes=rng.choice([0, step, 2 * step]))
            p = rng.choice([level, level * 2, level * rng.random(), 0.0, level * 0.1])
            rows.append((t, address("b", k), float(p)))
    return rows


def mean(xs):
    return sum(xs) / len(xs) if xs else None


def brute_features(rows):
    by_pair = {}
    for ts, pair, p in rows:
        by_pair.setdefault(pair, []).append((ts, p))
    out = {}
    for pair, pts in by_pair.items():
        pts.sort()
        n = len(pts)
        ps = [p for _, p in pts]
        base, half, quarter, tenth = ps[n // 10 :], ps[n // 2 :], ps[(3 * n) // 4 :], ps[(9 * n) // 10 :]
        ath = max(ps)
        ath_ts = min(ts for ts, p in pts if p == ath)
        life = (pts[-1][0] - pts[0][0]).total_seconds()
        hours = math.floor(life / 3600)
        hm = mean(half)
        hv = sum((x - hm) ** 2 for x in half) / len(half)
        qm = mean(quarter)
        out[pair] = dict(
            n=n,
            base_mean=mean(base),
            tenth_mean=mean(tenth),
            base_flat=min(base) == max(base),
            half_flat=min(half) == max(half),
            whole_hours=hours,
            tick_rate=None if hours == 0 else n / hours,
            dispersion=None if hm == 0 else 100 * hv / hm,
            pct_of_ath=None if ath == 0 else 100 * qm / ath,
            seconds_to_ath=(ath_ts - pts[0][0]).total_seconds(),
        )
    return out


def brute_verdict(f, min_rate, min_disp, min_pct):
    if f is None:
        return "no_ticks"
    if f["base_mean"] <= f["tenth_mean"] or f["base_flat"]:
        return "trend"
    if f["whole_hours"] == 0 or f["tick_rate"] < min_rate:
        return "low_activity"
    if f["half_flat"]:
        return "flat"
    if f["dispersion"] is None or f["dispersion"] < min_disp:
        return "low_dispersion"
    if f["pct_of_ath"] is None or f["pct_of_ath"] < min_pct:
        return "collapsed"
    return "pass"


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_screen_matches_plain_python(spark, seed):
    rows = random_series(seed)
    ticks = spark.createDataFrame(
        [(ts, pair, p, p, address("a", 1), address("c", 0), ts.date()) for ts, pair, p in rows],
        "ts timestamp, pair string, price_quote double, price_usdt double, target_token string, "
        "quote_token string, tick_date date",
    )
    active = spark.createDataFrame([(address("b", k),) for k in range(125)], "pair string")
    params = dict(min_rate=0.5, min_dispersion=1.0, min_pct_of_ath=10.0)
    got = {r["pair"]: r for r in S.screen_pairs(active, X.series_features(X.index_series(ticks)), **params).collect()}
    want = brute_features(rows)
    assert len(got) == 125
    for pair, row in got.items():
        f = want.get(pair)
        if f is None:
            assert row["verdict"] == "no_ticks" and row["n"] == 0
            continue
        assert row["n"] == f["n"]
        for key in ("base_mean", "tenth_mean", "tick_rate", "dispersion", "pct_of_ath", "seconds_to_ath"):
            assert close(row[key], f[key]), (pair, key, row[key], f[key])
        assert row["verdict"] == brute_verdict(f, params["min_rate"], params["min_dispersion"], params["min_pct_of_ath"])


def random_amounts(seed: int, pairs: int = 60):
    rng = random.Random(seed)
    rows = []
    for k in range(pairs):
        t = T0 + timedelta(hours=rng.randrange(0, 48))
        for _ in range(rng.randrange(0, 40)):
            t = t + timedelta(minutes=rng.choice([1, 30, 400, 1500]))
            rows.append((t, address("b", k), rng.choice(["0", "0", "5", "5", "6", "70", "000"])))
    return rows


def brute_changes(rows):
    by_pair = {}
    for ts, pair, a in rows:
        by_pair.setdefault(pair, []).append((ts, a))
    first, previous = set(), set()
    for pair, seq in by_pair.items():
        seq.sort()
        base = None
        for i, (ts, a) in enumerate(seq):
            if base is None or a != base:
                first.add((ts, pair))
            if base is None and a.strip("0") != "":
                base = a
            if i == 0 or a != seq[i - 1][1]:
                previous.add((ts, pair))
    return first, previous


def naive(keys):
    return {(ts.replace(tzinfo=None), p) for ts, p in keys}


@pytest.mark.parametrize("seed", [4, 5])
def test_change_filters_match_plain_python(spark, seed):
    rows = random_amounts(seed)
    raw = spark.createDataFrame(
        [(ts, pair, a, 0.0) for ts, pair, a in rows], "ts timestamp, pair string, amount_raw string, price_quote double"
    )
    first, previous = brute_changes(rows)
    got_first = {(r["ts"], r["pair"]) for r in Q.suppress_unchanged_first(raw.repartition(5)).collect()}
    got_prev = {(r["ts"], r["pair"]) for r in Q.suppress_unchanged_previous(raw.repartition(3)).collect()}
    assert naive(got_first) == naive(first)
    assert naive(got_prev) == naive(previous)
