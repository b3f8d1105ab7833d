from datetime import timedelta, timezone

import pytest
from pyspark.sql import functions as F

from builders import QUOTE_ASSETS, T0, address, frame
from pairwatch.operators import pricing as Q
from pairwatch.operators import universe as U
from pairwatch.plans import history

BNB = QUOTE_ASSETS[0][1]
USDT = QUOTE_ASSETS[1][1]


def raw_frame(spark, amounts, pair=None):
    pair = pair or address("b", 1)
    rows = [(T0 + timedelta(minutes=i), pair, a, float(a)) for i, a in enumerate(amounts)]
    return spark.createDataFrame(rows, "ts timestamp, pair string, amount_raw string, price_quote double")


def kept(df):
    return sorted(r["ts"].replace(tzinfo=timezone.utc) for r in df.collect())


def test_first_baseline_golden(spark):
    raw = raw_frame(spark, ["0", "0", "5", "5", "6", "6", "5", "0"])
    got = kept(Q.suppress_unchanged_first(raw))
    assert got == [T0 + timedelta(minutes=i) for i in (0, 1, 2, 4, 5, 7)]


def test_previous_baseline_golden(spark):
    raw = raw_frame(spark, ["0", "0", "5", "5", "6", "6", "5", "0"])
    got = kept(Q.suppress_unchanged_previous(raw))
    assert got == [T0 + timedelta(minutes=i) for i in (0, 2, 4, 6, 7)]


def test_previous_baseline_crosses_days(spark):
    rows = [(T0 + timedelta(hours=10 * i), address("b", 1), a, 0.0) for i, a in enumerate(["7", "7", "8", "8", "7"])]
    raw = spark.createDataFrame(rows, "ts timestamp, pair string, amount_raw string, price_quote double")
    got = kept(Q.suppress_unchanged_previous(raw))
    assert got == [T0 + timedelta(hours=10 * i) for i in (0, 2, 4)]


def test_collapse_prefers_ok_then_greatest_output(spark):
    pair = address("b", 1)
    rows = [
        {"ts": T0, "pair": pair.upper().replace("0X", "0x"), "amounts": None, "error": "boom"},
        {"ts": T0, "pair": pair, "amounts": ["1", "25"], "error": None},
        {"ts": T0, "pair": pair, "amounts": ["1", "3"], "error": None},
        {"ts": T0 + timedelta(seconds=1), "pair": pair, "amounts": None, "error": "x INSUFFICIENT_LIQUIDITY"},
        {"ts": T0 + timedelta(seconds=2), "pair": pair, "amounts": ["1"], "error": None},
        {"ts": T0 + timedelta(seconds=3), "pair": pair, "amounts": None, "error": ""},
    ]
    q = frame(spark, "quotes", rows)
    status = {r["ts"].replace(tzinfo=timezone.utc): r for r in Q.quote_status(Q.collapse_quotes(q)).collect()}
    assert status[T0]["status"] == "ok"
    assert Q.collapse_quotes(q).filter(F.col("ts") == T0).collect()[0]["amount_raw"] == "3"
    assert status[T0 + timedelta(seconds=1)]["status"] == "no_liquidity"
    assert status[T0 + timedelta(seconds=2)]["status"] == "malformed"
    assert status[T0 + timedelta(seconds=3)]["status"] == "failed"


def test_scaling_is_exact_for_long_amounts(spark):
    digits = "123456789012345678901234567890123456789012345"
    raw = spark.createDataFrame([(digits,)], "a string")
    from pairwatch.functions.amounts import scaled_double

    got = raw.select(scaled_double(F.col("a"), -18).alias("v")).collect()[0]["v"]
    assert got == float(int(digits) / 10**18) or got == float(digits + "e-18")
    assert got == float(digits + "e-18")


def test_rate_fill_and_usdt(spark):
    sweeps = spark.createDataFrame(
        [(T0 + timedelta(days=d, minutes=m),) for d in range(3) for m in (0, 30)], "ts timestamp"
    )
    rates = frame(
        spark,
        "rate_quotes",
        [
            {"ts": T0, "quote_token": BNB, "amount_raw": "600000000000000000000"},
            {"ts": T0 + timedelta(minutes=10), "quote_token": BNB, "amount_raw": None},
            {"ts": T0 + timedelta(days=1, minutes=40), "quote_token": BNB, "amount_raw": "650000000000000000000"},
            {"ts": T0, "quote_token": USDT, "amount_raw": "990000000000000000"},
        ],
    )
    from builders import quote_assets

    tl = Q.rate_timeline(sweeps, rates, quote_assets(spark))
    got = {(r["ts"].replace(tzinfo=timezone.utc), r["quote_symbol"]): r["rate"] for r in tl.collect()}
    assert len(got) == 6 * 5
    assert got[(T0, "BNB")] == 600.0
    assert got[(T0 + timedelta(minutes=30), "BNB")] == 600.0
    assert got[(T0 + timedelta(days=1, minutes=30), "BNB")] == 600.0
    assert got[(T0 + timedelta(days=2), "BNB")] == 650.0
    assert got[(T0, "USDT")] == 1.0
    assert got[(T0, "BTCB")] is None
    assert got[(T0 + timedelta(days=2, minutes=30), "BNB")] == 650.0
    raw = spark.createDataFrame(
        [(T0, address("b", 1), BNB, "2500000000000000000", 2.5), (T0, address("b", 2), QUOTE_ASSETS[4][1], "1", 1e-18)],
        "ts timestamp, pair string, quote_token string, amount_raw string, price_quote double",
    )
    priced = Q.usdt_prices(Q.with_rates(raw, rates, quote_assets(spark))).collect()
    assert len(priced) == 1 and priced[0]["price_usdt"] == 1500.0


def test_target_orientation(spark):
    rows = [
        (T0, address("b", 1), address("a", 1), BNB, address("a", 1), "2000000000000000000"),
        (T0, address("b", 2), address("a", 2), BNB, BNB, "4000000"),
        (T0, address("b", 3), address("a", 2), BNB, BNB, "0"),
    ]
    raw = spark.createDataFrame(
        rows, "ts timestamp, pair string, target_token string, quote_token string, token0 string, amount_raw string"
    )
    tokens = frame(spark, "tokens", [{"token": address("a", 1), "decimals": 18}, {"token": address("a", 2), "decimals": 6}])
    got = {r["pair"]: r["price_quote"] for r in Q.raw_prices_target(raw, tokens).collect()}
    assert got[address("b", 1)] == 2.0
    assert got[address("b", 2)] == pytest.approx(10 ** (12 - 18) / 4000000)
    assert address("b", 3) not in got


def test_pricing_legs_rule(spark):
    from builders import pair_row, quote_assets

    pairs = frame(
        spark,
        "pairs",
        [
            pair_row(1, BNB, address("a", 1)),
            pair_row(2, address("a", 2), USDT),
            pair_row(3, BNB, USDT),
            pair_row(4, address("a", 3), address("a", 4)),
        ],
    )
    legs = {r["pair"]: r for r in U.pricing_legs(pairs, quote_assets(spark)).collect()}
    assert legs[address("b", 1)]["target_token"] == address("a", 1)
    assert legs[address("b", 2)]["quote_symbol"] == "USDT"
    assert legs[address("b", 3)]["quote_token"] == BNB
    assert address("b", 4) not in legs
    targets = {r["pair"] for r in U.risk_targets(pairs, quote_assets(spark)).collect()}
    assert targets == {address("b", 1), address("b", 2)}


def test_second_pricing_run_appends_nothing(spark, scratch, data_dir):
    from pairwatch.plans import pricing as P
    from pairwatch.plans.common import Tables
    from pairwatch.sources.tables import read_snapshot

    t = Tables(spark, f"{data_dir}/odd")
    ticks_path = f"{scratch}/ticks"
    P.record(spark, t, t.ticks, ticks_path, f"{scratch}/one")
    first = read_snapshot(spark, ticks_path, "ticks").count()
    assert first > 0
    stored = t.ticks.unionByName(read_snapshot(spark, ticks_path, "ticks"))
    P.record(spark, t, stored, ticks_path, f"{scratch}/two")
    assert read_snapshot(spark, ticks_path, "ticks").count() == first
    report = spark.read.parquet(f"{scratch}/one/failed_quotes").collect()
    assert all("INSUFFICIENT_LIQUIDITY" not in (r["error"] or "") for r in report)


def test_rates_refreshed_every_few_seconds(spark):
    from builders import quote_assets

    times = [T0 + timedelta(seconds=7 * i) for i in range(60)]
    rates = spark.createDataFrame(
        [(ts, BNB.upper().replace("0X", "0x"), str((i + 1) * 10**18)) for i, ts in enumerate(times)],
        "ts timestamp, quote_token string, amount_raw string",
    )
    asked = [T0 + timedelta(seconds=s) for s in range(-3, 440, 5)]
    rows = spark.createDataFrame([(ts, BNB) for ts in asked], "ts timestamp, quote_token string")
    got = {r["ts"].replace(tzinfo=timezone.utc): r["rate"] for r in Q.with_rates(rows, rates, quote_assets(spark)).collect()}
    assert got == {ts: (float(sum(t <= ts for t in times)) or None) for ts in asked}


def test_failed_quotes_equal_the_triage_of_all_quotes(spark, data_dir):
    from pairwatch.plans.common import Tables

    quotes = Tables(spark, f"{data_dir}/odd").quotes
    everything = Q.quote_status(Q.collapse_quotes(quotes)).filter("status = 'failed'")
    assert sorted(map(tuple, Q.failed_quotes(quotes).collect())) == sorted(map(tuple, everything.collect()))


def test_only_stored_ticks_of_the_quoted_time_are_scanned(spark, data_dir):
    from pairwatch.plans import pricing as P
    from pairwatch.plans.common import Tables

    t = Tables(spark, f"{data_dir}/odd")
    plan = P.priced_ticks(t, t.ticks)._jdf.queryExecution().sparkPlan().toString()
    assert "GreaterThanOrEqual(ts" in plan and "LessThanOrEqual(ts" in plan


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_are_ranked_after_the_shuffle_only(spark):
    quotes = frame(spark, "quotes", [{"ts": T0, "pair": address("b", 1), "amounts": ["1", "2"]}])
    plan = plan_of(Q.collapse_quotes(quotes))
    assert plan.rindex("Sort ") < plan.rindex("Exchange ")


@pytest.fixture
def large_tables(spark):
    """Plans joins as for tables too large to broadcast, with every shuffle partition kept."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def busy_pair(spark):
    """Quotes of one pair, made up for the test, and its legs."""
    ok = raw_frame(spark, [str(i) for i in range(1, 401)]).drop("price_quote")
    legs = spark.createDataFrame(
        [(address("b", 1), address("a", 1), BNB, address("a", 1))], "pair string, target_token string, quote_token string, token0 string"
    )
    return ok, legs


def largest_share(df):
    sizes = [row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_a_busy_pair_is_ranked_by_many_tasks(spark, large_tables):
    assert largest_share(Q.price_ok_quotes(*busy_pair(spark))) < 0.5


def test_a_busy_pair_is_not_sorted_to_find_its_remembered_price(spark, large_tables):
    raw = Q.price_ok_quotes(*busy_pair(spark))
    kept_rows = Q.suppress_unchanged_first(raw)
    assert "SortMergeJoin" not in plan_of(kept_rows)
    assert kept_rows.count() == 400


def test_new_ticks_of_a_busy_pair_are_stored_by_many_tasks(spark, large_tables):
    ok, legs = busy_pair(spark)
    priced = Q.price_ok_quotes(ok, legs).withColumn("price_usdt", F.lit(1.0)).repartition("pair")
    stored = F.broadcast(frame(spark, "ticks", []))
    assert largest_share(Q.new_ticks(priced, stored)) < 0.5


def test_a_busy_pair_is_not_sorted_to_tell_which_quotes_count(spark, large_tables):
    ok, legs = busy_pair(spark)
    times = legs.withColumns({"known_from": F.lit(T0 + timedelta(minutes=100)), "blocked_from": F.lit(T0 + timedelta(minutes=150))})
    counted = history.quotes_that_count(ok, times)
    assert "SortMergeJoin" not in plan_of(counted)
    assert counted.count() == 50


def test_a_busy_pair_is_not_sorted_to_find_quotes_after_its_history(spark, large_tables):
    raw = Q.price_ok_quotes(*busy_pair(spark))
    ticks = frame(spark, "ticks", [{"ts": T0 + timedelta(minutes=299), "pair": address("b", 1)}])
    later = history.after_history(raw, ticks)
    assert "SortMergeJoin" not in plan_of(later)
    assert later.count() == 100
