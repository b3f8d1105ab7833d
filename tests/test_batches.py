"""Replays and half-written micro-batches never change a stream's result."""

from pairwatch.plans import risk as K
from pairwatch.sources.tables import read_table
from pairwatch.streaming import batches as B
from pairwatch.streaming import risk as SR


def test_replayed_batch_is_skipped_and_partial_attempt_ignored(spark, scratch, data_dir):
    root = f"{data_dir}/odd"
    out = f"{scratch}/batches"
    handle = SR.risk_handler(spark, out)
    probes = read_table(spark, root, "probe_responses")
    first, second = probes.filter("probe_seq % 2 = 0"), probes.filter("probe_seq % 2 = 1")
    handle(first, 0)
    handle(first, 0)
    assert list(B.committed_attempts(spark, out)) == [0]
    # An attempt that died before its commit marker: output written, never committed.
    dead = B.new_attempt(out, 1)
    first.limit(3).write.parquet(f"{dead}/summary")
    assert list(B.committed_attempts(spark, out)) == [0]
    handle(second, 1)
    handle(probes.limit(50), 2)
    assert sorted(B.committed_attempts(spark, out)) == [0, 1, 2]
    flags = SR.current_table(spark, root, f"{scratch}", "risk_flags")
    expected = K.update_risk_flags(spark, root)
    assert sorted(map(tuple, flags.select(*K.K.FLAG_COLUMNS).collect()), key=str) == sorted(
        map(tuple, expected.collect()), key=str
    )
