"""Risk job and its stages over a table root.

The job decodes captured probes, fires verdicts, folds them into the risk flag
table (first verdict stays, by default) and records each token's first taxes
and gas figures.  It writes new snapshots of all three tables; the next pricing
sweep sees the new flags through the active-pair view.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwatch.operators import registry as R
from pairwatch.operators import risk as K
from pairwatch.operators import universe as U
from pairwatch.plans.common import Tables, run_dir
from pairwatch.sources.tables import write_snapshot


def decoded(t: Tables) -> DataFrame:
    """The root's captured probes, one per probe_seq, with their payload words decoded."""
    return K.decode_probes(t.probe_responses)


def decode_probes(spark: SparkSession, root: str) -> DataFrame:
    """Every probe with its six payload words: four exact amounts and two gas figures."""
    return decoded(Tables(spark, root)).select(
        "probe_seq", "observed_at", "token", "decoded", *K.WORDS, "error"
    )


def probe_taxes(spark: SparkSession, root: str) -> DataFrame:
    """Buy and sell tax percentages of every successful probe, rounded to a tenth half to even."""
    return K.probe_taxes(decoded(Tables(spark, root))).select(
        "probe_seq", "token", "buy_tax", "sell_tax", "buy_gas", "sell_gas"
    )


def classify_probe_errors(spark: SparkSession, root: str) -> DataFrame:
    """Failed probes classified by the first matching error text; other errors give no row."""
    return K.classify_probe_errors(decoded(Tables(spark, root))).select("probe_seq", "token", "reason", "to_filter")


def risk_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every verdict each probe fires (error codes, high tax, high sell gas, zero tax) with its rule rank."""
    return K.risk_verdicts(decoded(Tables(spark, root))).select(
        "probe_seq", "token", "rule_rank", "reason", "to_filter", "reason_details"
    )


def fold(existing_flags: DataFrame, d: DataFrame, policy: str = "first") -> dict[str, DataFrame]:
    """The risk, tax and gas tables after folding decoded probes ``d`` in."""
    verdicts = K.risk_verdicts(d)
    if policy == "first":
        flags = K.update_risk_flags(existing_flags, verdicts)
    elif policy == "latest":
        flags = K.update_risk_flags_latest(existing_flags, verdicts)
    else:
        raise ValueError(f"unknown policy {policy!r}")
    firsts = K.first_successful(K.probe_taxes(d))
    return {
        "risk_flags": flags,
        "token_taxes": K.record_taxes(None, firsts),
        "token_gas": K.record_gas(None, firsts),
    }


def run_risk(spark: SparkSession, root: str, policy: str = "first") -> dict[str, str]:
    """Runs the risk job; writes new flag, tax and gas snapshots and returns their folders."""
    t = Tables(spark, root)
    out = run_dir(spark, f"risk-{policy}")
    d = K.decode_probes(t.probe_responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = fold(t.risk_flags, d, policy)
        return {name: write_snapshot(df, f"{out}/{name}") for name, df in tables.items()}
    finally:
        d.unpersist()


def update_risk_flags(spark: SparkSession, root: str) -> DataFrame:
    """Runs the risk job and returns the whole new risk flag table."""
    return spark.read.parquet(run_risk(spark, root)["risk_flags"]).select(*K.FLAG_COLUMNS)


def update_risk_flags_latest(spark: SparkSession, root: str) -> DataFrame:
    """Runs the risk job with the 'latest' policy and returns the whole new risk flag table."""
    return spark.read.parquet(run_risk(spark, root, "latest")["risk_flags"]).select(*K.FLAG_COLUMNS)


def record_taxes(spark: SparkSession, root: str) -> DataFrame:
    """Writes and returns the tax table: each token's taxes from its first successful probe."""
    t = Tables(spark, root)
    firsts = K.first_successful(K.probe_taxes(decoded(t)))
    out = write_snapshot(K.record_taxes(None, firsts), f"{run_dir(spark, 'taxes')}/token_taxes")
    return spark.read.parquet(out).select("token", "buy_tax", "sell_tax")


def record_gas(spark: SparkSession, root: str) -> DataFrame:
    """Writes and returns the gas table: each token's buy and sell gas from its first successful probe."""
    t = Tables(spark, root)
    firsts = K.first_successful(K.probe_taxes(decoded(t)))
    out = write_snapshot(K.record_gas(None, firsts), f"{run_dir(spark, 'gas')}/token_gas")
    return spark.read.parquet(out).select("token", "buy_gas", "sell_gas")


def unquotable_flags(t: Tables) -> DataFrame:
    """Activity flags for both legs of every unquotable active pair (reason 2, blocking)."""
    active = U.active_pairs(t.pairs, t.risk_flags, t.activity_flags)
    unq = U.unquotable_pairs(active, t.quote_assets)
    return unq.select(
        F.explode(
            F.array(
                F.struct(F.col("token0").alias("token"), F.lit(0).alias("leg")),
                F.struct(F.col("token1").alias("token"), F.lit(1).alias("leg")),
            )
        ).alias("f"),
        "start_time",
        "pair",
    ).select(
        F.col("f.token").alias("token"),
        F.struct(
            F.col("start_time").isNull().alias("no_start"), "start_time", "pair", F.col("f.leg").alias("leg")
        ).alias("seq"),
        F.lit(U.UNQUOTABLE_REASON).alias("reason"),
        F.lit(True).alias("to_filter"),
    )


def merge_activity_flags(spark: SparkSession, root: str) -> DataFrame:
    """Merges the unquotable-pair flags into the activity table; writes and returns the new table."""
    t = Tables(spark, root)
    merged = K.merge_activity_flags(t.activity_flags, unquotable_flags(t))
    out = write_snapshot(merged, f"{run_dir(spark, 'activity')}/activity_flags")
    return spark.read.parquet(out).select("token", "to_filter", "reason", "failed_attempts")


def active_pairs_after_risk(spark: SparkSession, root: str) -> DataFrame:
    """Active pairs as the next pricing sweep sees them, once the risk job's flags apply."""
    t = Tables(spark, root)
    flags = spark.read.parquet(run_risk(spark, root)["risk_flags"])
    return U.active_pairs(t.pairs, flags, t.activity_flags).select("pair", "token0", "token1", "start_time")


# The same results stated in SQL for DuckDB (tables registered as views under
# their names); the tests compare the DataFrame plans above with them.

CLASSIFY_PROBE_ERRORS_SQL = """
WITH p AS (SELECT DISTINCT ON (probe_seq) probe_seq, lower(token) AS token, error FROM probe_responses),
c AS (
    SELECT probe_seq, token,
           CASE WHEN contains(error, 'TRANSFER_FROM_FAILED') THEN 503
                WHEN contains(error, 'INSUFFICIENT_LIQUIDITY') THEN 502
                WHEN contains(error, 'TRANSFER_FAILED') THEN 102
                WHEN contains(error, 'execution reverted') THEN 104 END AS reason
    FROM p WHERE error IS NOT NULL
)
SELECT probe_seq, token, reason, reason >= 500 AS to_filter FROM c WHERE reason IS NOT NULL
"""


def interface_risk(spark: SparkSession, root: str) -> DataFrame:
    """Which contract functions, or the lack of a published interface, go with blocked tokens, among those probed."""
    t = Tables(spark, root)
    probed = t.probe_responses.select(F.lower("token").alias("address"))
    interfaces = R.resolve_abis(t.abi_responses).join(probed, "address", "left_semi")
    flags = K.update_risk_flags(t.risk_flags, K.risk_verdicts(decoded(t)))
    return K.trait_risk(K.interface_traits(interfaces), flags.where("to_filter"))


def token_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per registered token: blocked or not, its risk reason, first taxes and gas, active pairs.

    Every input is reduced to one row per token before the joins (flags,
    first successful probe, count of active pairs the token is a leg of), so
    the joins are one-to-one on token.
    """
    t = Tables(spark, root)
    tokens = (
        U.normalize_tokens(t.tokens)
        .groupBy("token")
        .agg(F.min(F.struct("name", "symbol")).alias("t"))
        .select("token", "t.name", "t.symbol")
    )
    blocked = U.blocked_tokens(t.risk_flags, t.activity_flags).withColumn("blocked", F.lit(True))
    reasons = (
        t.risk_flags.select(F.lower("token").alias("token"), "reason")
        .groupBy("token")
        .agg(F.min("reason").alias("risk_reason"))
    )
    firsts = K.first_successful(K.probe_taxes(K.decode_probes(t.probe_responses))).select(
        "token",
        F.col("f.buy_tax").alias("buy_tax"),
        F.col("f.sell_tax").alias("sell_tax"),
        F.col("f.buy_gas").alias("buy_gas"),
        F.col("f.sell_gas").alias("sell_gas"),
    )
    active = U.active_pairs(t.pairs, t.risk_flags, t.activity_flags)
    legs = (
        active.select("pair", F.explode(F.array_distinct(F.array("token0", "token1"))).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("active_pairs"))
    )
    return (
        tokens.join(blocked, "token", "left")
        .join(reasons, "token", "left")
        .join(firsts, "token", "left")
        .join(legs, "token", "left")
        .select(
            "token",
            "name",
            "symbol",
            F.coalesce("blocked", F.lit(False)).alias("blocked"),
            "risk_reason",
            "buy_tax",
            "sell_tax",
            "buy_gas",
            "sell_gas",
            F.coalesce("active_pairs", F.lit(0)).cast("bigint").alias("active_pairs"),
        )
    )
