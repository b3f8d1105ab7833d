"""Each stream equals its batch job over several micro-batches, a restart, and late input."""

from datetime import date, datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

import oracle
from pairwatch.operators import pricing as Q
from pairwatch.plans import discovery as D
from pairwatch.plans import pricing as P
from pairwatch.plans import risk as K
from pairwatch.sources import days
from pairwatch.sources.schemas import SCHEMAS
from pairwatch.sources.tables import read_table
from pairwatch.streaming import discovery as SD
from pairwatch.streaming import quotes as SQ
from pairwatch.streaming import risk as SR


def same_rows(a, b):
    key = oracle._key
    return sorted(oracle.rows_of_spark(a), key=key) == sorted(oracle.rows_of_spark(b), key=key)


def land(spark, root, name, landing, time_col, late_first):
    """Splits a table into two arrivals of several files each; returns a callable landing the second."""
    df = read_table(spark, root, name)
    median = df.select(F.percentile_approx(F.unix_micros(time_col), 0.5)).first()[0]
    early = df.filter(F.unix_micros(time_col) <= median)
    late = df.filter(F.unix_micros(time_col) > median)
    first, second = (late, early) if late_first else (early, late)
    first.repartition(3).write.mode("append").parquet(f"{landing}/{name}")

    def second_arrival():
        second.repartition(2).write.mode("append").parquet(f"{landing}/{name}")
        df.limit(5).write.mode("append").parquet(f"{landing}/{name}")

    return second_arrival


@pytest.fixture(params=["odd", "sf0.001"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("late_first", [False, True])
def test_status_stream_equals_batch(spark, root, scratch, late_first):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    second = land(spark, root, "quotes", landing, "ts", late_first)
    SQ.run_status_stream(spark, landing, out, files_per_batch=2)
    second()
    SQ.run_status_stream(spark, landing, out, files_per_batch=2)
    assert same_rows(SQ.current_status(spark, out), P.quote_status(spark, root))
    assert same_rows(SQ.current_failures(spark, out), P.failed_quotes(spark, root).select("error", "quotes"))


def test_better_copies_lower_the_count_of_failures(spark, scratch):
    """Made-up quotes: each fails, then the first comes again as ok and the second with a greater error text."""
    at = datetime(2026, 11, 20, 12, tzinfo=timezone.utc)

    def quotes(*rows):
        return spark.createDataFrame(
            [(at, pair, amounts, error) for pair, amounts, error in rows], "ts timestamp, pair string, amounts array<string>, error string"
        )

    handle = SQ.status_handler(spark, scratch)
    counts = []
    for i, batch in enumerate(
        [quotes(("A", None, "late"), ("B", None, "late")), quotes(("a", ["1", "2"], None)), quotes(("b", None, "timeout"), ("c", None, "late")), quotes(("c", ["1", "0"], None), ("b", ["1", "1"], None))]
    ):
        handle(batch, i)
        handle(batch, i)
        counts.append({r.error: r.quotes for r in SQ.current_failures(spark, scratch).collect()})
    assert counts == [{"late": 2}, {"late": 1}, {"timeout": 1, "late": 1}, {}]


def test_only_days_that_lose_rows_are_written_anew(spark, scratch):
    """Made-up rows over two days; a step that is repeated changes nothing."""
    schema = SCHEMAS["ticks"]

    def ticks(*rows):
        full = [(datetime(2026, 11, day, hour, tzinfo=timezone.utc), pair, price, price, "t", "q", str(price), date(2026, 11, day)) for day, hour, pair, price in rows]
        columns = ["ts", "pair", "price_quote", "price_usdt", "target_token", "quote_token", "amount_raw", "tick_date"]
        return spark.createDataFrame(full, ", ".join(f"{c} {schema[c].dataType.simpleString()}" for c in columns))

    def standing():
        return sorted((r.tick_date.day, r.ts.hour, r.pair, r.price_quote) for r in days.read_days(spark, path, schema).collect())

    path, same = f"{scratch}/ticks", ["tick_date", "ts", "pair", "amount_raw"]
    first = ticks((1, 0, "a", 1.0), (1, 1, "a", 2.0), (2, 0, "a", 3.0))
    for version in "12":
        days.settle(spark, path, schema, version, first, first, same)
    assert days.versions(spark, path) == {"2026-11-01": "1", "2026-11-02": "1"} and len(standing()) == 3
    judged, wanted = ticks((1, 1, "a", 2.0), (2, 1, "b", 4.0)), ticks((2, 1, "b", 4.0))
    for version in "34":
        days.settle(spark, path, schema, version, judged, wanted, same)
    assert days.versions(spark, path) == {"2026-11-01": "3", "2026-11-02": "1"}
    assert standing() == [(1, 0, "a", 1.0), (2, 0, "a", 3.0), (2, 1, "b", 4.0)]
    judged = ticks((1, 0, "a", 1.0))
    days.settle(spark, path, schema, "5", judged, judged.limit(0), same)
    assert standing() == [(2, 0, "a", 3.0), (2, 1, "b", 4.0)]


@pytest.mark.parametrize("late_first", [False, True])
def test_pair_streams_equal_batch(spark, root, scratch, late_first):
    landing = f"{scratch}/landing"
    second = land(spark, root, "receipts", landing, "observed_at", late_first)
    SD.run_pair_stream(spark, landing, f"{scratch}/events", files_per_batch=1)
    SD.run_registry_stream(spark, root, landing, f"{scratch}/registry", files_per_batch=1)
    second()
    SD.run_pair_stream(spark, landing, f"{scratch}/events", files_per_batch=1)
    SD.run_registry_stream(spark, root, landing, f"{scratch}/registry", files_per_batch=1)
    assert same_rows(SD.emitted_events(spark, f"{scratch}/events"), D.decode_pair_events(spark, root))
    pairs = SD.appended(spark, root, f"{scratch}/registry", "pairs")
    assert same_rows(pairs, D.discover_pairs(spark, root))
    tokens = SD.appended(spark, root, f"{scratch}/registry", "tokens")
    assert same_rows(tokens, D.discover_tokens(spark, root).select(*tokens.columns))
    registry = SD.current_registry(spark, root, f"{scratch}/registry", "pairs")
    assert registry.count() == read_table(spark, root, "pairs").count() + pairs.count()


@pytest.mark.parametrize("late_first", [False, True])
def test_risk_runs_equal_batch(spark, root, scratch, late_first):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    second = land(spark, root, "probe_responses", landing, "observed_at", late_first)
    SR.run_risk_stream(spark, root, landing, out, files_per_batch=2)
    second()
    SR.run_risk_stream(spark, root, landing, out, files_per_batch=2)
    flags = SR.current_table(spark, root, out, "risk_flags").select(*K.K.FLAG_COLUMNS)
    assert same_rows(flags, K.update_risk_flags(spark, root))
    assert same_rows(SR.current_table(spark, root, out, "token_taxes").select("token", "buy_tax", "sell_tax"),
                     K.record_taxes(spark, root))
    assert same_rows(SR.current_table(spark, root, out, "token_gas").select("token", "buy_gas", "sell_gas"),
                     K.record_gas(spark, root))


def test_polling_stream_picks_up_new_files(spark, scratch, data_dir):
    root = f"{data_dir}/sf0.001"
    landing = f"{scratch}/landing"
    second = land(spark, root, "receipts", landing, "observed_at", False)
    query = SD.run_pair_stream(spark, landing, f"{scratch}/events", every="1 second")
    try:
        query.processAllAvailable()
        second()
        query.processAllAvailable()
    finally:
        query.stop()
    assert same_rows(SD.emitted_events(spark, f"{scratch}/events"), D.decode_pair_events(spark, root))


def test_quotes_of_new_days_are_ranked_once(spark, data_dir, scratch, monkeypatch):
    ranked, rank = [], Q.best_copies
    monkeypatch.setattr(Q, "best_copies", lambda rows: ranked.append(1) or rank(rows))
    quotes = read_table(spark, f"{data_dir}/odd", "quotes")
    SQ.status_handler(spark, scratch)(quotes, 0)
    assert len(ranked) == 1
    assert same_rows(SQ.current_status(spark, scratch), P.quote_status(spark, f"{data_dir}/odd"))
