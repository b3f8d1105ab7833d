"""Declared schemas of the stored tables and the captured inputs.

Every reader passes one of these to ``spark.read.schema(...)`` so that nothing
is inferred, columns are pruned at the scan and timestamps are read as UTC
instants whatever the session time zone.
"""

from pyspark.sql import types as T

_LOG = T.StructType(
    [
        T.StructField("log_index", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("data", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "quote_assets": T.StructType(
        [T.StructField("symbol", T.StringType()), T.StructField("token", T.StringType())]
    ),
    "pairs": T.StructType(
        [
            T.StructField("pair", T.StringType()),
            T.StructField("token0", T.StringType()),
            T.StructField("token1", T.StringType()),
            T.StructField("start_time", T.TimestampType()),
            T.StructField("end_time", T.TimestampType()),
            T.StructField("block_number", T.LongType()),
            T.StructField("block_hash", T.StringType()),
            T.StructField("tx_index", T.LongType()),
            T.StructField("tx_hash", T.StringType()),
            T.StructField("last_updated", T.TimestampType()),
        ]
    ),
    "tokens": T.StructType(
        [
            T.StructField("token", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("symbol", T.StringType()),
            T.StructField("decimals", T.IntegerType()),
            T.StructField("start_time", T.TimestampType()),
            T.StructField("end_time", T.TimestampType()),
            T.StructField("block_number", T.LongType()),
            T.StructField("block_hash", T.StringType()),
            T.StructField("tx_index", T.LongType()),
            T.StructField("tx_hash", T.StringType()),
            T.StructField("total_supply", T.StringType()),
            T.StructField("last_updated", T.TimestampType()),
        ]
    ),
    "ticks": T.StructType(
        [
            T.StructField("ts", T.TimestampType()),
            T.StructField("pair", T.StringType()),
            T.StructField("price_quote", T.DoubleType()),
            T.StructField("price_usdt", T.DoubleType()),
            T.StructField("target_token", T.StringType()),
            T.StructField("quote_token", T.StringType()),
            T.StructField("amount_raw", T.StringType()),
            T.StructField("tick_date", T.DateType()),
        ]
    ),
    "risk_flags": T.StructType(
        [
            T.StructField("token", T.StringType()),
            T.StructField("to_filter", T.BooleanType()),
            T.StructField("failed_attempts", T.IntegerType()),
            T.StructField("reason", T.IntegerType()),
            T.StructField("reason_details", T.StringType()),
            T.StructField("last_updated", T.TimestampType()),
        ]
    ),
    "activity_flags": T.StructType(
        [
            T.StructField("token", T.StringType()),
            T.StructField("to_filter", T.BooleanType()),
            T.StructField("failed_attempts", T.IntegerType()),
            T.StructField("reason", T.IntegerType()),
            T.StructField("last_updated", T.TimestampType()),
        ]
    ),
    "token_taxes": T.StructType(
        [
            T.StructField("token", T.StringType()),
            T.StructField("buy_tax", T.DoubleType()),
            T.StructField("sell_tax", T.DoubleType()),
            T.StructField("last_updated", T.TimestampType()),
        ]
    ),
    "token_gas": T.StructType(
        [
            T.StructField("token", T.StringType()),
            T.StructField("buy_gas", T.LongType()),
            T.StructField("sell_gas", T.LongType()),
            T.StructField("last_updated", T.TimestampType()),
        ]
    ),
    "receipts": T.StructType(
        [
            T.StructField("tx_hash", T.StringType()),
            T.StructField("tx_index", T.LongType()),
            T.StructField("block_number", T.LongType()),
            T.StructField("block_hash", T.StringType()),
            T.StructField("observed_at", T.TimestampType()),
            T.StructField("logs", T.ArrayType(_LOG)),
        ]
    ),
    "token_metadata": T.StructType(
        [
            T.StructField("token", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("symbol", T.StringType()),
            T.StructField("total_supply", T.StringType()),
            T.StructField("decimals", T.IntegerType()),
        ]
    ),
    "abi_responses": T.StructType(
        [
            T.StructField("address", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "quotes": T.StructType(
        [
            T.StructField("ts", T.TimestampType()),
            T.StructField("pair", T.StringType()),
            T.StructField("amounts", T.ArrayType(T.StringType())),
            T.StructField("error", T.StringType()),
        ]
    ),
    "rate_quotes": T.StructType(
        [
            T.StructField("ts", T.TimestampType()),
            T.StructField("quote_token", T.StringType()),
            T.StructField("amount_raw", T.StringType()),
        ]
    ),
    "probe_responses": T.StructType(
        [
            T.StructField("probe_seq", T.LongType()),
            T.StructField("observed_at", T.TimestampType()),
            T.StructField("token", T.StringType()),
            T.StructField("payload", T.StringType()),
            T.StructField("error", T.StringType()),
        ]
    ),
}
