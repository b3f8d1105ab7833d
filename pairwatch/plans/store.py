"""One store that the jobs share, and a run of all of them on it.

The store is a table root plus what earlier runs added.  Each run writes its
rows to folders of its own, ``<store>/<table>/run=<id>``, and only rows that the
store lacks, so nothing is rewritten and a run that failed half-way is finished
by the next one.  Risk flags are not stored as such: they are the root's flags
with all stored verdicts folded in, so a replayed probe never counts twice.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwatch.operators import registry as R
from pairwatch.operators import risk as K
from pairwatch.operators import worklists as W
from pairwatch.plans.common import Tables, run_dir
from pairwatch.plans.discovery import conform
from pairwatch.plans.pricing import priced_ticks
from pairwatch.plans.screening import screen_rows
from pairwatch.plans.worklists import AS_OF, PROBE_LIMIT, aged, candidates
from pairwatch.sources.schemas import SCHEMAS
from pairwatch.sources.tables import new_run_id, write_snapshot

VERDICTS = (
    "probe_seq long, observed_at timestamp, token string, rule_rank int, reason int, to_filter boolean, "
    "reason_details string"
)
ADDED = {name: SCHEMAS[name] for name in ("pairs", "tokens", "ticks", "token_taxes", "token_gas")} | {
    "verdicts": VERDICTS
}
PARTITIONS = {"ticks": ["tick_date"]}


class Store(Tables):
    """The tables under ``root`` together with what earlier runs added in ``folder``."""

    def __init__(self, spark: SparkSession, root: str, folder: str):
        super().__init__(spark, root)
        self.folder = folder.rstrip("/")
        self.run = new_run_id()
        for name, schema in ADDED.items():
            empty = spark.createDataFrame([], schema)
            empty.write.mode("ignore").partitionBy(*PARTITIONS.get(name, [])).parquet(f"{self.folder}/{name}/run=start")

    def __getattr__(self, name: str) -> DataFrame:
        rows = super().__getattr__(name)
        if name == "risk_flags":
            return K.update_risk_flags(rows, self.added("verdicts"))
        return rows.unionByName(self.added(name)) if name in ADDED else rows

    def added(self, name: str, run: str | None = None) -> DataFrame:
        """The rows that all runs, or one of them, added to a table."""
        path = f"{self.folder}/{name}" + (f"/run={run}" if run else "")
        return self.spark.read.schema(ADDED[name]).parquet(path).drop("run")

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as this run's part of a table and return them as stored."""
        by = PARTITIONS.get(name, [])
        write_snapshot(rows.sortWithinPartitions(*by) if by else rows, f"{self.folder}/{name}/run={self.run}", by)
        return self.added(name, self.run)


def register(store: Store) -> DataFrame:
    """Adds newly created pairs, after the tokens they refer to; returns the new pairs."""
    events = R.decode_pair_events(store.receipts)
    found = R.new_pairs(R.pair_rows_from_events(events), store.pairs)
    found = store.spark.read.parquet(write_snapshot(found, f"{run_dir(store.spark, 'refresh')}/found_pairs"))
    store.add("tokens", conform(R.new_tokens(found, events, store.tokens, store.token_metadata), "tokens"))
    return store.add("pairs", conform(found, "pairs"))


def judge(store: Store, max_tax: float, max_gas: int) -> None:
    """Adds the verdicts of probes not judged before, and the first taxes and gas of tokens that have none."""
    probes = K.decode_probes(store.probe_responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        firsts = K.first_successful(K.probe_taxes(probes))
        for name, record in (("token_taxes", K.record_taxes), ("token_gas", K.record_gas)):
            store.add(name, record(None, firsts).join(store.added(name).select("token"), "token", "left_anti"))
        verdicts = K.risk_verdicts(probes, max_tax, max_gas).select(*store.added("verdicts").columns)
        store.add("verdicts", verdicts.join(store.added("verdicts").select("probe_seq"), "probe_seq", "left_anti"))
    finally:
        probes.unpersist()


def market_refresh(
    spark: SparkSession,
    root: str,
    store: str | None = None,
    as_of: datetime = AS_OF,
    min_age: timedelta = W.MIN_AGE,
    max_tax: float = K.MAX_TAX,
    max_gas: int = K.MAX_SELL_GAS,
    limit: int = PROBE_LIMIT,
) -> DataFrame:
    """Runs discovery, risk, pricing and the screen in turn on one store; one row per pair active at the end.

    Without ``store`` the run starts a new one.  The next probe worklist, the
    oldest ``limit`` pairs created more than ``min_age`` before ``as_of``, goes
    to ``<store>/probe_worklist``.
    """
    tables = Store(spark, root, store or run_dir(spark, "store"))
    new_pairs = register(tables)
    judge(tables, max_tax, max_gas)
    new_ticks = tables.add("ticks", priced_ticks(tables, tables.ticks))
    oldest = W.oldest_first(aged(tables, as_of, min_age), limit)
    write_snapshot(W.probe_requests(candidates(tables, oldest)), f"{tables.folder}/probe_worklist/run={tables.run}")
    return (
        screen_rows(tables)
        .select("pair", "n", "verdict")
        .join(new_pairs.select("pair", F.lit(True).alias("found")), "pair", "left")
        .join(new_ticks.groupBy("pair").agg(F.count("*").alias("added")), "pair", "left")
        .select(
            "pair",
            F.coalesce("found", F.lit(False)).alias("newly_found"),
            F.coalesce("added", F.lit(0)).cast("long").alias("new_ticks"),
            F.col("n").cast("long").alias("n"),
            "verdict",
        )
    )
