"""Jobs that share one store, and the audit of the stored tables."""

from datetime import datetime, timedelta, timezone

from pairwatch.__main__ import setting
from pairwatch.plans import audit, discovery, risk
from pairwatch.plans.store import Store, market_refresh


def rows(df):
    return sorted(df.collect(), key=str)


def test_a_second_run_on_the_same_captures_changes_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    first = market_refresh(spark, root, scratch).collect()
    after_first = Store(spark, root, scratch)
    names = ["pairs", "tokens", "ticks", "risk_flags"]
    stored = {name: rows(getattr(after_first, name)) for name in names}
    recorded = {name: rows(after_first.added(name)) for name in ("token_taxes", "token_gas")}

    found = {r.pair for r in discovery.discover_pairs(spark, root).collect()}
    assert found and {r.pair for r in after_first.added("pairs").collect()} == found
    assert {r.pair for r in first if r.newly_found} <= found
    flags = {r.token: tuple(r) for r in risk.update_risk_flags(spark, root).collect()}
    wanted = after_first.risk_flags.select("token", "to_filter", "reason", "reason_details", "failed_attempts")
    assert {r.token: tuple(r) for r in wanted.collect()} == flags
    assert sum(r.new_ticks for r in first) == after_first.added("ticks").count() > 0

    second = market_refresh(spark, root, scratch).collect()
    assert all(r.new_ticks == 0 and not r.newly_found for r in second)
    assert {(r.pair, r.n, r.verdict) for r in second} == {(r.pair, r.n, r.verdict) for r in first}
    after_second = Store(spark, root, scratch)
    assert {name: rows(getattr(after_second, name)) for name in names} == stored
    assert {name: rows(after_second.added(name)) for name in recorded} == recorded


def test_audit_counts_match_plain_python(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = {(r.table_name, r.rule): (r.checked, r.broken) for r in audit.store_audit(spark, root).collect()}
    assert len(found) == 17
    read = {name: spark.read.parquet(f"{root}/{name}.parquet").collect() for name in audit.ADDRESSES}
    tokens = {r.token.lower() for r in read["tokens"]}
    pairs = {r.pair.lower() for r in read["pairs"]}
    assert {table: n for (table, _), (n, _) in found.items()} == {table: len(own) for table, own in read.items()}
    assert found["ticks", "unknown_pair"][1] == sum(r.pair.lower() not in pairs for r in read["ticks"])
    assert found["pairs", "unknown_token"][1] == sum(not {r.token0.lower(), r.token1.lower()} <= tokens for r in read["pairs"])
    for table in ("risk_flags", "activity_flags"):
        blocks = (lambda reason: reason >= 500) if table == "risk_flags" else (lambda reason: reason in (1, 2))
        assert found[table, "unknown_token"][1] == sum(r.token.lower() not in tokens for r in read[table])
        assert found[table, "wrong_block"][1] == sum(r.to_filter != blocks(r.reason) for r in read[table])
    listed = audit.broken_rows(spark, root).groupBy("table_name", "rule").count().collect()
    assert {(r.table_name, r.rule): r["count"] for r in listed} == {k: broken for k, (_, broken) in found.items() if broken}


def test_settings_from_the_command_line():
    assert setting("limit=20") == ("limit", 20)
    assert setting("max_tax=40.5") == ("max_tax", 40.5)
    assert setting("min_age=6h") == ("min_age", timedelta(hours=6))
    assert setting("as_of=2026-12-01T12:00:00+00:00") == ("as_of", datetime(2026, 12, 1, 12, tzinfo=timezone.utc))
    assert setting("store=/data/store") == ("store", "/data/store")
