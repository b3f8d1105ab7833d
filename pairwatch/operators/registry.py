"""Discovery: pair-creation events become pair and token registry rows.

Captured transaction receipts are decoded into creation events, flattened into
pair rows and token legs, enriched from captured token reads, checked against
the registry's width rules and registered first-write-wins.  All steps are
DataFrame operations; the only shuffles are on transaction, pair and token keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwatch.functions.addresses import addr, is_address, is_hash, topic_address
from pairwatch.functions.amounts import numeric_order_key

# Public constants of the exchange the captures come from.
PAIR_FACTORY = "0x5226e69052f9878ffdcd2c0c93a4ced6d16e59fe"
PAIR_CREATED_TOPIC = "0x5fed756801dbb80f9399702b74d7960d367f0ec8374448026280dc9a15597c8b"

EVENT_COLUMNS = [
    "tx_hash",
    "log_index",
    "block_number",
    "block_hash",
    "tx_index",
    "token0",
    "token1",
    "pair",
    "observed_at",
]
PAIR_COLUMNS = [
    "pair",
    "token0",
    "token1",
    "start_time",
    "end_time",
    "block_number",
    "block_hash",
    "tx_index",
    "tx_hash",
]
CHAIN_ORDER = ["block_number", "tx_index", "log_index"]

NAME_MAX = 128
SYMBOL_MAX = 64


def _is_creation_log(log: Column, factory: str, topic: str) -> Column:
    return (
        (F.lower(log["address"]) == factory.lower())
        & (F.size(log["topics"]) >= 3)
        & (F.lower(F.get(log["topics"], 0)) == topic.lower())
        & log["data"].rlike(r"^0x[0-9a-fA-F]{64}")
    )


def decode_pair_events(
    receipts: DataFrame, factory: str = PAIR_FACTORY, topic: str = PAIR_CREATED_TOPIC
) -> DataFrame:
    """Creation events of ``factory`` in captured receipts, one per (tx_hash, log_index).

    Logs are filtered inside the array before exploding, so only creation logs
    leave the scan.  A receipt captured several times yields one event whose
    ``observed_at`` is the earliest capture.
    """
    logs = receipts.select(
        F.lower("tx_hash").alias("tx_hash"),
        "block_number",
        F.lower("block_hash").alias("block_hash"),
        "tx_index",
        "observed_at",
        F.explode(F.filter("logs", lambda log: _is_creation_log(log, factory, topic))).alias("log"),
    )
    events = logs.select(
        "tx_hash",
        F.col("log.log_index").alias("log_index"),
        "block_number",
        "block_hash",
        "tx_index",
        topic_address(F.get(F.col("log.topics"), 1)).alias("token0"),
        topic_address(F.get(F.col("log.topics"), 2)).alias("token1"),
        F.concat(F.lit("0x"), F.lower(F.substring("log.data", 3 + 24, 40))).alias("pair"),
        "observed_at",
    )
    return events.groupBy("tx_hash", "log_index").agg(
        F.min("block_number").alias("block_number"),
        F.min("block_hash").alias("block_hash"),
        F.min("tx_index").alias("tx_index"),
        F.min("token0").alias("token0"),
        F.min("token1").alias("token1"),
        F.min("pair").alias("pair"),
        F.min("observed_at").alias("observed_at"),
    ).select(*EVENT_COLUMNS)


def first_event_per_pair(events: DataFrame) -> DataFrame:
    """Each pair's first creation event in chain order (block, transaction, log)."""
    first = events.groupBy("pair").agg(
        F.min(F.struct(*CHAIN_ORDER, "tx_hash", "token0", "token1", "block_hash", "observed_at")).alias("e")
    )
    return first.select("pair", "e.*")


def pair_rows_from_events(events: DataFrame) -> DataFrame:
    """Pair-registry rows: one per pair, from its first event; start time is when it was seen."""
    first = first_event_per_pair(events)
    return first.select(
        "pair",
        "token0",
        "token1",
        F.col("observed_at").alias("start_time"),
        F.lit(None).cast("timestamp").alias("end_time"),
        "block_number",
        "block_hash",
        "tx_index",
        "tx_hash",
    )


def token_legs(pair_rows: DataFrame) -> DataFrame:
    """Both legs of every pair row; leg 0 is token0, leg 1 is token1."""
    return pair_rows.select(
        "pair",
        F.posexplode(F.array("token0", "token1")).alias("leg", "token"),
        "start_time",
        "block_number",
        "block_hash",
        "tx_index",
        "tx_hash",
    ).select(
        "pair",
        F.col("leg").cast("int").alias("leg"),
        "token",
        "start_time",
        "block_number",
        "block_hash",
        "tx_index",
        "tx_hash",
    )


def token_reads(metadata: DataFrame) -> DataFrame:
    """One row per token from captured reads; each field takes its greatest non-null read."""
    return metadata.groupBy(addr("token").alias("token")).agg(
        F.max("name").alias("name"),
        F.max("symbol").alias("symbol"),
        F.max_by("total_supply", F.when(F.col("total_supply").isNotNull(), numeric_order_key(F.col("total_supply")))).alias(
            "total_supply"
        ),
        F.max("decimals").alias("decimals"),
    )


def enrich_token_legs(legs: DataFrame, metadata: DataFrame) -> DataFrame:
    """Adds name, symbol, total supply and decimals; each falls back alone to '', '', '0', 0."""
    reads = token_reads(metadata)
    joined = legs.join(reads, "token", "left")
    return joined.select(
        "pair",
        "leg",
        "token",
        F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("symbol", F.lit("")).alias("symbol"),
        F.coalesce("total_supply", F.lit("0")).alias("total_supply"),
        F.coalesce("decimals", F.lit(0)).alias("decimals"),
        *[c for c in legs.columns if c not in ("pair", "leg", "token")],
    )


def _all_hold(*rules: Column) -> Column:
    """Whether every rule holds; one on a missing value does not."""
    return reduce(Column.__and__, (F.coalesce(rule, F.lit(False)) for rule in rules))


def token_violation(token: Column, name: Column, symbol: Column) -> Column:
    """The first registry rule a token row breaks, or null.  A missing token is a bad address."""
    return (
        F.when(~_all_hold(is_address(F.lower(token))), F.lit("bad_address"))
        .when(F.char_length(name) > NAME_MAX, F.lit("name_too_long"))
        .when(F.char_length(symbol) > SYMBOL_MAX, F.lit("symbol_too_long"))
    )


def validate_token_records(enriched: DataFrame) -> DataFrame:
    """Each leg with the first width rule it breaks, or null."""
    return enriched.select(
        "pair", "leg", "token", token_violation(F.col("token"), F.col("name"), F.col("symbol")).alias("violation")
    )


def pair_violation(df: DataFrame) -> Column:
    """The first address or hash rule a pair row breaks, or null.  Missing addresses and hashes are bad ones."""
    return (
        F.when(~_all_hold(*(is_address(F.col(name)) for name in ("pair", "token0", "token1"))), F.lit("bad_address"))
        .when(~_all_hold(is_hash(F.col("tx_hash")), is_hash(F.col("block_hash"))), F.lit("bad_hash"))
        .when(F.col("token0") == F.col("token1"), F.lit("same_legs"))
    )


def validate_pair_records(pair_rows: DataFrame) -> DataFrame:
    """Each pair row with the first address or hash rule it breaks, or null."""
    return pair_rows.select("pair", pair_violation(pair_rows).alias("violation"))


def mark_known(events: DataFrame, pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """For every decoded pair and leg token, whether the registries already hold it."""
    known_pairs = pairs.select(addr("pair").alias("address")).distinct().withColumn("known", F.lit(True))
    known_tokens = tokens.select(addr("token").alias("address")).distinct().withColumn("known", F.lit(True))
    pair_rows = events.select(F.col("pair").alias("address")).distinct()
    token_rows = events.select(F.explode(F.array("token0", "token1")).alias("address")).distinct()
    marked_pairs = pair_rows.join(known_pairs, "address", "left").select(
        F.lit("pair").alias("kind"), "address", F.coalesce("known", F.lit(False)).alias("known")
    )
    marked_tokens = token_rows.join(known_tokens, "address", "left").select(
        F.lit("token").alias("kind"), "address", F.coalesce("known", F.lit(False)).alias("known")
    )
    return marked_pairs.unionByName(marked_tokens)


def new_pairs(pair_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pair rows whose pair the registry lacks (first write wins)."""
    return pair_rows.join(pairs.select(addr("pair").alias("pair")), "pair", "left_anti")


def new_tokens(new_pair_rows: DataFrame, events: DataFrame, tokens: DataFrame, metadata: DataFrame) -> DataFrame:
    """Token rows for unknown legs of newly registered pairs.

    A token that is a leg of several new pairs takes the block, transaction and
    start time of the first of them in chain order.
    """
    first = first_event_per_pair(events).join(new_pair_rows.select("pair"), "pair", "left_semi")
    legs = first.select(
        F.posexplode(F.array("token0", "token1")).alias("leg", "token"),
        "block_number",
        "tx_index",
        "log_index",
        "observed_at",
        "block_hash",
        "tx_hash",
    )
    unknown = legs.join(tokens.select(addr("token").alias("token")), "token", "left_anti")
    chosen = unknown.groupBy("token").agg(
        F.min(F.struct("block_number", "tx_index", "log_index", "leg", "observed_at", "block_hash", "tx_hash")).alias("f")
    )
    reads = token_reads(metadata)
    return chosen.join(reads, "token", "left").select(
        "token",
        F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("symbol", F.lit("")).alias("symbol"),
        F.coalesce("decimals", F.lit(0)).alias("decimals"),
        F.coalesce("total_supply", F.lit("0")).alias("total_supply"),
        F.col("f.observed_at").alias("start_time"),
        F.lit(None).cast("timestamp").alias("end_time"),
        F.col("f.block_number").alias("block_number"),
        F.col("f.block_hash").alias("block_hash"),
        F.col("f.tx_index").alias("tx_index"),
        F.col("f.tx_hash").alias("tx_hash"),
    )


def resolve_abis(responses: DataFrame) -> DataFrame:
    """Contract interface per address from captured explorer answers.

    A usable answer is a JSON object whose ``status`` is present and not the string '0' and
    whose ``result`` is a string.  The latest usable answer wins; with none, the
    standard token interface applies (``abi`` null, ``from_explorer`` false).
    """
    parsed = F.try_parse_json("body")
    status = F.try_variant_get(parsed, "$.status", "variant")
    refused = (F.schema_of_variant(status) == "STRING") & (F.try_variant_get(parsed, "$.status", "string") == "0")
    result_v = F.try_variant_get(parsed, "$.result", "variant")
    usable = (
        F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
        & status.isNotNull()
        & ~refused
        & F.coalesce(F.schema_of_variant(result_v) == "STRING", F.lit(False))
    )
    answers = responses.select(
        addr("address").alias("address"),
        "fetched_at",
        F.when(usable, F.try_variant_get(parsed, "$.result", "string")).alias("abi"),
    )
    resolved = answers.groupBy("address").agg(
        F.max(F.when(F.col("abi").isNotNull(), F.struct("fetched_at", "abi"))).alias("best")
    )
    return resolved.select(
        "address", F.col("best.abi").alias("abi"), F.col("best").isNotNull().alias("from_explorer")
    )
