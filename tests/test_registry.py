from datetime import timedelta

from pyspark.sql import functions as F

from builders import QUOTE_ASSETS, T0, address, frame, tx_hash
from pairwatch.operators import registry as R
from pairwatch.plans import discovery

FACTORY = R.PAIR_FACTORY
TOPIC = R.PAIR_CREATED_TOPIC
BNB = QUOTE_ASSETS[0][1]


def padded(a: str) -> str:
    return "0x" + "0" * 24 + a[2:]


def creation_log(i, token0, token1, pair, address_=FACTORY, topic=TOPIC, data=None):
    """A made-up creation log in the public event layout."""
    return {
        "log_index": i,
        "address": address_,
        "topics": [topic, padded(token0), padded(token1)],
        "data": data if data is not None else "0x" + "0" * 24 + pair[2:] + format(1, "064x"),
    }


def receipt(k, logs, block, observed_minutes=0, tx_index=0):
    return {
        "tx_hash": tx_hash(k),
        "tx_index": tx_index,
        "block_number": block,
        "block_hash": tx_hash(10_000 + block),
        "observed_at": T0 + timedelta(minutes=observed_minutes),
        "logs": logs,
    }


def receipts(spark, rows):
    return frame(spark, "receipts", rows)


def test_decode_keeps_only_factory_creations(spark):
    a1, a2, p1 = address("a", 1), address("a", 2), address("b", 1)
    logs = [
        creation_log(0, BNB, a1, p1, address_=FACTORY.upper().replace("0X", "0x")),
        creation_log(1, BNB, a2, address("b", 2), address_=address("d", 9)),
        creation_log(2, BNB, a2, address("b", 3), data="0x1234"),
        {"log_index": 3, "address": FACTORY, "topics": [TOPIC], "data": "0x" + "0" * 64},
        creation_log(4, a1, a2, address("b", 4)),
    ]
    rows = [receipt(1, logs, 50, 5), receipt(1, logs, 50, 1)]
    ev = {r["pair"]: r for r in R.decode_pair_events(receipts(spark, rows)).collect()}
    assert set(ev) == {p1, address("b", 4)}
    assert ev[p1]["token0"] == BNB.lower() and ev[p1]["token1"] == a1
    assert ev[p1]["observed_at"].minute == 1


def test_same_event_twice_and_shared_token(spark):
    a1, a2 = address("a", 1), address("a", 2)
    r = [
        receipt(1, [creation_log(0, BNB, a1, address("b", 1))], 50, 0),
        receipt(1, [creation_log(0, BNB, a1, address("b", 1))], 50, 90),
        receipt(2, [creation_log(0, a1, a2, address("b", 2))], 40, 120),
    ]
    ev = R.decode_pair_events(receipts(spark, r))
    rows = R.pair_rows_from_events(ev)
    assert rows.count() == 2
    empty_pairs = frame(spark, "pairs", [])
    empty_tokens = frame(spark, "tokens", [])
    meta = frame(spark, "token_metadata", [{"token": a1, "name": "One", "symbol": None, "total_supply": "5", "decimals": 9}])
    new = R.new_pairs(rows, empty_pairs)
    tokens = {t["token"]: t for t in R.new_tokens(new, ev, empty_tokens, meta).collect()}
    assert set(tokens) == {BNB.lower(), a1, a2}
    assert tokens[a1]["block_number"] == 40
    assert (tokens[a1]["name"], tokens[a1]["symbol"], tokens[a1]["decimals"]) == ("One", "", 9)
    assert (tokens[a2]["name"], tokens[a2]["total_supply"]) == ("", "0")


def test_validation_reports_without_dropping(spark):
    long_name = "名" * 129
    legs = spark.createDataFrame(
        [("p", 0, address("a", 1), long_name, "S"), ("p", 1, "0xabc", "n", "s"), ("q", 0, address("a", 2), "n", "x" * 65)],
        "pair string, leg int, token string, name string, symbol string",
    )
    got = {(r["pair"], r["leg"]): r["violation"] for r in R.validate_token_records(legs).collect()}
    assert got == {("p", 0): "name_too_long", ("p", 1): "bad_address", ("q", 0): "symbol_too_long"}


def test_discovery_job_is_idempotent(spark, scratch, data_dir):
    from pairwatch.plans.common import Tables

    t = Tables(spark, f"{data_dir}/odd")
    first = discovery.discover(spark, t.receipts, t.pairs, t.tokens, t.token_metadata, f"{scratch}/one")
    appended = spark.read.parquet(first["new_pairs"]).count()
    assert appended > 0
    pairs = spark.read.parquet(first["pairs"])
    tokens = spark.read.parquet(first["tokens"])
    assert pairs.count() == t.pairs.count() + appended
    second = discovery.discover(spark, t.receipts, pairs, tokens, t.token_metadata, f"{scratch}/two")
    assert spark.read.parquet(second["new_pairs"]).count() == 0
    assert spark.read.parquet(second["new_tokens"]).count() == 0
    legs = pairs.select(F.explode(F.array(F.lower("token0"), F.lower("token1"))).alias("token"))
    missing = legs.join(tokens.select(F.lower("token").alias("token")), "token", "left_anti")
    new_legs = spark.read.parquet(first["new_pairs"]).select(F.explode(F.array("token0", "token1")).alias("token"))
    assert missing.join(new_legs, "token", "left_semi").count() == 0


def test_resolve_abis(spark):
    # Made-up explorer answers: good, rate-limited, an HTML error page, truncated JSON, a non-string result.
    rows = [
        {"address": address("a", 1), "fetched_at": T0, "body": '{"status":"1","message":"OK","result":"[1]"}'},
        {"address": address("a", 1), "fetched_at": T0 + timedelta(hours=1), "body": '{"status":"1","result":"[2]"}'},
        {"address": address("a", 2), "fetched_at": T0, "body": '{"status":"0","result":"Max rate limit reached"}'},
        {"address": address("a", 3), "fetched_at": T0, "body": "<html>502</html>"},
        {"address": address("a", 4), "fetched_at": T0, "body": '{"status":"1","result":"[tr'},
        {"address": address("a", 5), "fetched_at": T0, "body": '{"status":"1","result":[1,2]}'},
        {"address": address("a", 6), "fetched_at": T0, "body": '{"status":0,"result":"[3]"}'},
    ]
    got = {r["address"]: r for r in R.resolve_abis(frame(spark, "abi_responses", rows)).collect()}
    assert got[address("a", 1)]["abi"] == "[2]" and got[address("a", 1)]["from_explorer"]
    assert got[address("a", 6)]["abi"] == "[3]"
    for k in (2, 3, 4, 5):
        assert got[address("a", k)]["abi"] is None and not got[address("a", k)]["from_explorer"]


def test_missing_values_break_a_rule(spark):
    """Made-up rows with one value missing each."""
    whole = {"pair": address("b", 1), "token0": address("a", 1), "token1": address("a", 2), "tx_hash": tx_hash(1), "block_hash": tx_hash(2)}
    rows = [tuple(None if name == gap else value for name, value in whole.items()) for gap in (None, *whole)]
    pairs = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in whole))
    got = pairs.select(R.pair_violation(pairs).alias("violation")).collect()
    assert [r.violation for r in got] == [None, "bad_address", "bad_address", "bad_address", "bad_hash", "bad_hash"]
    legs = spark.createDataFrame([("p", 0, None, "name", "symbol")], "pair string, leg int, token string, name string, symbol string")
    assert [r.violation for r in R.validate_token_records(legs).collect()] == ["bad_address"]
