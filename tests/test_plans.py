"""Plan shape checks: the properties the jobs rely on to scale."""

import pytest

from pairwatch.plans import screening, universe


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_active_pairs_has_no_nested_loop_join(spark, data_dir):
    plan = physical(universe.active_pairs(spark, f"{data_dir}/sf0.001"))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_screen_stays_in_the_jvm(spark, data_dir):
    plan = physical(screening.screen_pairs(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SortAggregate" not in plan


def test_time_range_reaches_the_scan(spark, data_dir):
    plan = physical(screening.pair_price_window(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.split("\n") if "ticks" in line and "FileScan" in line]
    assert scans and all("PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in line for line in scans)


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = physical(screening.tick_counts(spark, f"{data_dir}/sf0.001"))
    scan = next(line for line in plan.split("\n") if "FileScan" in line)
    assert "ReadSchema: struct<pair:string>" in scan


def test_views_answer_sql(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert set(universe.register_views(spark, root)) == {"active_pair", "active_token", "risk_flag_stats"}
    n = spark.sql("SELECT count(*) AS n FROM active_pair").first()["n"]
    assert n == universe.active_pairs(spark, root).count()
    shares = spark.sql("SELECT sum(pct_of_total) AS s FROM risk_flag_stats").first()["s"]
    assert abs(shares - 100.0) < 1e-9


def test_day_keys_change_nothing_on_a_consistent_store(spark, data_dir):
    from datetime import datetime, timezone

    from pairwatch.operators import pricing as Q
    from pairwatch.operators import series as X
    from pairwatch.plans.common import Tables
    from pairwatch.plans.pricing import raw_rows, to_usdt

    t = Tables(spark, f"{data_dir}/sf0.001")
    start, until = datetime(2026, 11, 5, tzinfo=timezone.utc), datetime(2026, 11, 7, tzinfo=timezone.utc)
    plain = X.price_window(t.ticks, start, until)
    pruned = X.price_window(t.ticks, start, until, day_partitioned=True)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, pruned.collect()))
    priced = to_usdt(t, Q.suppress_unchanged_first(raw_rows(t)))
    assert Q.new_ticks(priced, t.ticks).count() == Q.new_ticks(priced, t.ticks, day_partitioned=True).count()


def test_command_line_runner_writes_a_result(spark, data_dir, scratch):
    from pairwatch.__main__ import main

    out = f"{scratch}/funnel"
    main(["plans.screening.screen_funnel", f"{data_dir}/sf0.001", "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["verdict", "pair_count"]
    assert written.groupBy().sum("pair_count").first()[0] == universe.active_pairs(spark, f"{data_dir}/sf0.001").count()


def test_shared_dir_comes_from_the_session(spark):
    import os
    import types

    from pairwatch import session

    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert session.shared_dir(spark) == configured.rstrip("/")

    def fake(master):
        sc = types.SimpleNamespace(
            master=master, applicationId=f"app-{master}", getCheckpointDir=lambda: "set", setCheckpointDir=print
        )
        return types.SimpleNamespace(conf=types.SimpleNamespace(get=lambda key, default=None: None), sparkContext=sc)

    local = session.shared_dir(fake("local[2]"))
    assert os.path.isdir(local) and session.shared_dir(fake("local[2]")) == local
    with pytest.raises(RuntimeError):
        session.shared_dir(fake("spark://cluster:7077"))


def test_results_do_not_depend_on_session_time_zone_or_ansi(spark, data_dir):
    import oracle

    root = f"{data_dir}/odd"
    jobs = [screening.daily_price_bars, screening.hourly_price_bars, screening.series_span, screening.bar_feed]
    base = [sorted(oracle.rows_of_spark(job(spark, root)), key=oracle._key) for job in jobs]
    zone, ansi = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        other = [sorted(oracle.rows_of_spark(job(spark, root)), key=oracle._key) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    assert other == base
