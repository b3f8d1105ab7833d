from datetime import datetime, timedelta, timezone

from builders import QUOTE_ASSETS, T0, address, frame, pair_row, quote_assets
from pairwatch.operators import universe as U
from pairwatch.operators import worklists as W

BNB = QUOTE_ASSETS[0][1]


def flags(spark, name, rows):
    return frame(spark, name, [{"token": t, "to_filter": f, "reason": r} for t, f, r in rows])


def test_blocked_leg_in_either_table_hides_pair(spark):
    pairs = frame(
        spark,
        "pairs",
        [pair_row(1, BNB, address("a", 1)), pair_row(2, BNB, address("a", 2)), pair_row(3, address("a", 3), BNB)],
    )
    risk = flags(spark, "risk_flags", [(address("a", 1).upper().replace("0X", "0x"), False, 504), (address("a", 3), True, 502)])
    activity = flags(spark, "activity_flags", [(address("a", 1), True, 1), (address("a", 9), True, 1)])
    active = {r["pair"] for r in U.active_pairs(pairs, risk, activity).collect()}
    assert active == {address("b", 2)}
    assert {r["token"] for r in U.blocked_tokens(risk, activity).collect()} == {address("a", 1), address("a", 3), address("a", 9)}


def test_active_pairs_plan_uses_equi_joins(spark):
    pairs = frame(spark, "pairs", [pair_row(1, BNB, address("a", 1))])
    risk = flags(spark, "risk_flags", [])
    plan = U.active_pairs(pairs, risk, flags(spark, "activity_flags", []))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_age_cutoff_is_strict(spark):
    as_of = datetime(2026, 11, 24, 12, tzinfo=timezone.utc)
    rows = [
        pair_row(1, BNB, address("a", 1), start=as_of - timedelta(hours=6)),
        pair_row(2, BNB, address("a", 2), start=as_of - timedelta(hours=6, microseconds=1)),
        pair_row(3, BNB, address("a", 3), start=None),
    ]
    aged = {r["pair"] for r in W.aged_pairs(frame(spark, "pairs", rows), as_of).collect()}
    assert aged == {address("b", 2)}


def test_quote_amount_in_base_units(spark):
    df = spark.createDataFrame([(9,), (2,), (0,)], "dt int")
    from pyspark.sql import functions as F

    got = [r[0] for r in df.select(W.base_units("1", F.col("dt"))).collect()]
    assert got == ["1000000000", "100", "1"]
    assert df.select(W.base_units("1.234", F.col("dt"))).collect()[1][0] == "1234"


def test_probe_requests_and_candidates(spark):
    pairs = frame(
        spark,
        "pairs",
        [pair_row(1, BNB, address("a", 1)), pair_row(2, QUOTE_ASSETS[1][1], address("a", 2)), pair_row(3, BNB, QUOTE_ASSETS[1][1])],
    )
    cands = W.probe_candidates(U.risk_targets(pairs, quote_assets(spark)))
    req = W.probe_requests(cands).collect()
    assert [r["pair"] for r in req] == [address("b", 1)]
    assert req[0]["call_data"] == "0xd66383cb" + "0" * 24 + address("a", 1)[2:]
    assert (req[0]["value"], req[0]["gas"]) == ("100000000000000000", 45_000_000)


def test_flag_shares_add_up(spark):
    risk = flags(spark, "risk_flags", [(address("a", k), k % 2 == 0, 500 + k % 3) for k in range(30)])
    rows = U.flag_stats(risk).collect()
    assert abs(sum(r["pct_of_total"] for r in rows) - 100.0) < 1e-9
    assert [r["pct_of_total"] for r in rows] == sorted((r["pct_of_total"] for r in rows), reverse=True)
    assert T0 is not None


def test_token_risk_profile_matches_brute_force(spark, data_dir):
    from pairwatch.plans import risk as RK
    from pairwatch.plans import universe as UV

    root = f"{data_dir}/odd"
    profile = {r["token"]: r for r in RK.token_risk_profile(spark, root).collect()}
    blocked = {r["token"] for r in UV.blocked_tokens(spark, root).collect()}
    counts = {}
    for r in UV.active_pairs(spark, root).collect():
        for tok in {r["token0"], r["token1"]}:
            counts[tok] = counts.get(tok, 0) + 1
    registered = {r["token"].lower() for r in spark.read.parquet(f"{root}/tokens.parquet").collect()}
    assert set(profile) == registered
    for tok, row in profile.items():
        assert row["blocked"] == (tok in blocked)
        assert row["active_pairs"] == counts.get(tok, 0)
    taxes = {r["token"]: r for r in RK.record_taxes(spark, root).collect()}
    for tok, row in profile.items():
        if tok in taxes:
            assert (row["buy_tax"], row["sell_tax"]) == (taxes[tok]["buy_tax"], taxes[tok]["sell_tax"])
        else:
            assert row["buy_tax"] is None
