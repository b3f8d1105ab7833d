from datetime import timedelta

import pytest

from builders import address, frame, tick_rows
from pairwatch.operators import screening as S
from pairwatch.operators import series as X

DESC = list(range(20, 0, -1))

CASES = [
    ("rising", list(range(1, 21)), 4, "trend"),
    ("level", [0.1] * 20, 4, "trend"),
    ("hourly", DESC, 60, "low_activity"),
    ("minute", DESC, 1, "low_activity"),
    ("flat_tail", [100] * 10 + [50] * 10, 4, "flat"),
    ("cheap", [p * 1e-6 for p in DESC], 4, "low_dispersion"),
    ("collapsed", [1000] + list(range(19, 0, -1)), 4, "collapsed"),
    ("falling", DESC, 4, "pass"),
    ("boundaries", [30] + list(range(19, 0, -1)), 7, "pass"),
]


@pytest.fixture(scope="module")
def screened(spark):
    rows, pairs = [], []
    for k, (_, prices, minutes, _) in enumerate(CASES):
        pair = address("b", k)
        pairs.append({"pair": pair})
        rows += tick_rows(pair.upper().replace("0X", "0x"), prices, timedelta(minutes=minutes))
    pairs.append({"pair": address("b", 99)})
    ticks = frame(spark, "ticks", rows)
    active = spark.createDataFrame(pairs)
    out = S.screen_pairs(active, X.series_features(X.index_series(ticks)))
    return {r["pair"]: r for r in out.collect()}


@pytest.mark.parametrize("k,case", list(enumerate(CASES)), ids=[c[0] for c in CASES])
def test_golden_verdicts(screened, k, case):
    assert screened[address("b", k)]["verdict"] == case[3]


def test_pair_without_ticks_is_kept(screened):
    row = screened[address("b", 99)]
    assert row["verdict"] == "no_ticks" and row["n"] == 0 and row["base_mean"] is None


def test_boundary_values(screened):
    row = screened[address("b", 8)]
    assert row["tick_rate"] == 10.0
    assert row["pct_of_ath"] == pytest.approx(10.0)
    falling = screened[address("b", 7)]
    assert falling["dispersion"] == pytest.approx(150.0)
    assert falling["pct_of_ath"] == pytest.approx(15.0)


def test_options(spark):
    ticks = frame(spark, "ticks", tick_rows(address("b", 1), list(range(1, 21)), timedelta(minutes=4)))
    active = spark.createDataFrame([{"pair": address("b", 1)}])
    feats = X.series_features(X.index_series(ticks))
    declining = S.screen_pairs(active, feats, trend="declining").collect()[0]
    assert declining["verdict"] != "trend"
    cv = S.screen_pairs(active, feats, dispersion="cv").collect()[0]
    assert cv["dispersion"] == pytest.approx(100 * (8.25**0.5) / 15.5)
    with pytest.raises(ValueError):
        S.screen_pairs(active, feats, trend="sideways")


def test_positions_are_independent_of_partitioning(spark):
    rows = []
    for k in range(5):
        rows += tick_rows(address("b", k), [float(i % 7) for i in range(300)], timedelta(minutes=17))
    ticks = frame(spark, "ticks", rows)
    a = sorted(map(tuple, X.index_series(ticks.repartition(1)).select("pair", "ts", "i", "n").collect()))
    b = sorted(map(tuple, X.index_series(ticks.repartition(7)).select("pair", "ts", "i", "n").collect()))
    assert a == b
    by_pair = {}
    for pair, _, i, n in a:
        by_pair.setdefault(pair, []).append(i)
        assert n == 300
    assert all(sorted(v) == list(range(300)) for v in by_pair.values())
