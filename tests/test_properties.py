"""Properties that must hold whatever the data: totals add up, splits are exact, partitioning does not matter."""

import pytest
from pyspark.sql import functions as F

from pairwatch.plans import screening, universe
from pairwatch.plans.common import Tables
from pairwatch.plans.universe import active_pair_rows


def test_funnel_adds_up_to_active_pairs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    total = universe.active_pairs(spark, root).count()
    funnel = screening.screen_funnel(spark, root).agg(F.sum("pair_count")).first()[0]
    hits = screening.screen_hit_rate(spark, root).first()
    assert funnel == total == hits["active_pairs"]
    passed = screening.screen_funnel(spark, root).filter("verdict = 'pass'").select("pair_count").collect()
    assert hits["passed"] == (passed[0][0] if passed else 0)


def test_active_pairs_split_into_quotable_and_unquotable(spark, data_dir):
    root = f"{data_dir}/odd"
    active = {r[0] for r in universe.active_pairs(spark, root).select("pair").collect()}
    quotable = {r[0] for r in universe.quotable_pairs(spark, root).select("pair").collect()}
    unquotable = {r[0] for r in universe.unquotable_pairs(spark, root).select("pair").collect()}
    assert quotable | unquotable == active and not quotable & unquotable


def test_screen_does_not_depend_on_partitioning(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    active = active_pair_rows(t)
    cols = ["pair", "verdict", "n", "base_mean"]
    a = sorted(map(tuple, screening.screen_over(active, t.ticks.repartition(1)).select(*cols).collect()))
    b = sorted(map(tuple, screening.screen_over(active, t.ticks.repartition(11, "ts")).select(*cols).collect()))
    assert [r[:3] for r in a] == [r[:3] for r in b]
    for x, y in zip(a, b):
        assert (x[3] is None and y[3] is None) or x[3] == pytest.approx(y[3], rel=1e-12)
