"""The collapse alarm against a plain-Python scan of every pair's levels."""

import random
from collections import defaultdict
from datetime import timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from builders import T0
from pairwatch.functions.times import utc_date
from pairwatch.operators import collapse as C
from pairwatch.plans import pricing
from pairwatch.streaming import collapse as S
from test_streaming import land


def first_collapse(levels):
    """(minute, level, peak, first minute of the peak) of the first level under a tenth of the highest earlier one."""
    peak = None
    for minute, level in sorted(levels.items()):
        if peak and 100 * level < 10 * peak[0]:
            return minute, level, *peak
        if peak is None or level > peak[0]:
            peak = (level, minute)
    return None


def as_dict(rows):
    found = {r.pair: (r.collapsed_at, r.level, r.peak, r.peak_at) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("late_first", [False, True])
def test_alerts_do_not_depend_on_arrival(spark, data_dir, scratch, late_first):
    root, landing, out = f"{data_dir}/odd", f"{scratch}/landing", f"{scratch}/out"
    prices = defaultdict(lambda: defaultdict(list))
    for r in pricing.raw_prices_target(spark, root).collect():
        prices[r.pair][r.ts.replace(second=0, microsecond=0)].append(r.price_quote)
    expected = {pair: first_collapse({ts: median(own) for ts, own in minutes.items()}) for pair, minutes in prices.items()}
    expected = {pair: found for pair, found in expected.items() if found}

    second = land(spark, root, "quotes", landing, "ts", late_first)
    S.run_collapse_stream(spark, root, landing, out, files_per_batch=1)
    early = as_dict(S.current_alerts(spark, out).collect())
    second()
    S.run_collapse_stream(spark, root, landing, out, files_per_batch=1)
    assert as_dict(S.current_alerts(spark, out).collect()) == expected and expected

    issued = defaultdict(list)
    for r in S.alert_log(spark, out).orderBy("batch").collect():
        issued[r.pair].append(tuple(r)[1:-1])
    assert set(early) <= set(issued)
    assert all(one != other for log in issued.values() for one, other in zip(log, log[1:]))


def test_first_collapse_over_many_days(spark):
    """Made-up levels that jump about within and between days."""
    pick = random.Random(5)
    pairs = {f"pair{k}": {T0 + timedelta(hours=5 * i): 10 ** pick.uniform(0, 1.05) for i in range(40)} for k in range(60)}
    pairs["equal peaks"] = {T0: 8.0, T0 + timedelta(days=1): 8.0, T0 + timedelta(days=1, hours=1): 0.5}
    pairs["exactly a tenth"] = {T0: 10.0, T0 + timedelta(days=1): 1.0}
    pairs["zero"] = {T0: 0.0, T0 + timedelta(hours=1): 0.0}
    rows = [(pair, ts, level) for pair, levels in pairs.items() for ts, level in levels.items()]
    levels = spark.createDataFrame(rows, "pair string, ts timestamp, level double").withColumn("tick_date", utc_date(F.col("ts")))
    # Times are compared as numbers, whatever the time zone of the session.
    columns = [F.unix_micros(name) if name.endswith("at") else F.col(name) for name in S.ALERT]
    got = C.first_collapses(levels, C.suspect_days(C.day_ranges(levels))).select("pair", *columns).collect()
    expected = {}
    for pair, own in pairs.items():
        if found := first_collapse(own):
            at, level, peak, peak_at = found
            expected[pair] = (int(at.timestamp() * 1e6), level, peak, int(peak_at.timestamp() * 1e6))
    assert {r.pair: tuple(r)[1:] for r in got} == expected and 5 < len(got) < 60
