"""Discovery job: captured receipts become new pair and token registry rows.

The job never changes an existing registry row.  It writes, under a new run
folder: the appended pairs and tokens, the new token registry snapshot, then
the new pair registry snapshot (tokens first, so a pair never refers to an
unregistered token), and the width-rule violations of the new legs.  Running
it again on its own output appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwatch.operators import registry as R
from pairwatch.plans.common import Tables, run_dir
from pairwatch.sources.schemas import SCHEMAS
from pairwatch.sources.tables import write_snapshot


def events(t: Tables) -> DataFrame:
    """Creation events decoded from the root's captured receipts."""
    return R.decode_pair_events(t.receipts)


def decode_pair_events(spark: SparkSession, root: str) -> DataFrame:
    """Creation events of the pair factory in the captured receipts, once each."""
    return events(Tables(spark, root))


def pair_rows_from_events(spark: SparkSession, root: str) -> DataFrame:
    """Pair-registry rows from creation events: one per pair, from its first event in chain order."""
    return R.pair_rows_from_events(events(Tables(spark, root)))


def token_legs(spark: SparkSession, root: str) -> DataFrame:
    """Both token legs of every pair row, leg 0 being token0, each with its pair's time, block and transaction."""
    return R.token_legs(R.pair_rows_from_events(events(Tables(spark, root))))


def enriched_legs(t: Tables) -> DataFrame:
    """Token legs with name, symbol, total supply and decimals from the captured token reads."""
    return R.enrich_token_legs(R.token_legs(R.pair_rows_from_events(events(t))), t.token_metadata)


def enrich_token_legs(spark: SparkSession, root: str) -> DataFrame:
    """Every leg with its captured name, symbol, total supply and decimals, each field falling back alone."""
    return enriched_legs(Tables(spark, root)).select(
        "pair", "leg", "token", "name", "symbol", "total_supply", "decimals"
    )


def validate_token_records(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched leg with the first registry width rule it breaks (or null); nothing is dropped."""
    return R.validate_token_records(enriched_legs(Tables(spark, root)))


def validate_pair_records(spark: SparkSession, root: str) -> DataFrame:
    """Every pair row with the first address or hash rule it breaks (or null); nothing is dropped."""
    return R.validate_pair_records(R.pair_rows_from_events(events(Tables(spark, root))))


def resolve_abis(spark: SparkSession, root: str) -> DataFrame:
    """Each contract's interface from the captured explorer answers, or the standard token interface."""
    return R.resolve_abis(Tables(spark, root).abi_responses)


def mark_known(spark: SparkSession, root: str) -> DataFrame:
    """For every decoded pair and leg token, whether the registries already hold it."""
    t = Tables(spark, root)
    return R.mark_known(events(t), t.pairs, t.tokens)


def conform(df: DataFrame, name: str) -> DataFrame:
    """``df`` with exactly the columns and types of registry table ``name`` (missing columns null)."""
    cols = []
    for field in SCHEMAS[name].fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name == "last_updated":
            cols.append(F.col("start_time").cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def discover(
    spark: SparkSession,
    receipts: DataFrame,
    pairs: DataFrame,
    tokens: DataFrame,
    token_metadata: DataFrame,
    out: str,
) -> dict[str, str]:
    """Registers new pairs and their unknown tokens; returns the folders written under ``out``."""
    ev = R.decode_pair_events(receipts)
    appended_pairs = R.new_pairs(R.pair_rows_from_events(ev), pairs)
    paths = {"new_pairs": write_snapshot(appended_pairs.select(*R.PAIR_COLUMNS), f"{out}/new_pairs")}
    written_pairs = spark.read.parquet(paths["new_pairs"])
    appended_tokens = R.new_tokens(written_pairs, ev, tokens, token_metadata)
    paths["new_tokens"] = write_snapshot(appended_tokens, f"{out}/new_tokens")
    written_tokens = spark.read.parquet(paths["new_tokens"])
    paths["tokens"] = write_snapshot(
        conform(tokens, "tokens").unionByName(conform(written_tokens, "tokens")), f"{out}/tokens"
    )
    paths["pairs"] = write_snapshot(
        conform(pairs, "pairs").unionByName(conform(written_pairs, "pairs")), f"{out}/pairs"
    )
    legs = R.enrich_token_legs(R.token_legs(written_pairs), token_metadata)
    violations = R.validate_token_records(legs).filter(F.col("violation").isNotNull())
    paths["violations"] = write_snapshot(violations, f"{out}/violations")
    return paths


def run_discovery(spark: SparkSession, root: str) -> dict[str, str]:
    """Runs the discovery job over the root into a new run folder; returns the folders written."""
    t = Tables(spark, root)
    return discover(spark, t.receipts, t.pairs, t.tokens, t.token_metadata, run_dir(spark, "discovery"))


def discover_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Runs the discovery job and returns the pair rows it appended."""
    return spark.read.parquet(run_discovery(spark, root)["new_pairs"]).select(*R.PAIR_COLUMNS)


def discover_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Runs the discovery job and returns the token rows it appended."""
    return spark.read.parquet(run_discovery(spark, root)["new_tokens"])


# The same results stated in SQL for DuckDB (tables registered as views under
# their names); the tests compare the DataFrame plans above with them.

EVENTS_CTE = f"""
logs AS (
    SELECT lower(tx_hash) AS tx_hash, block_number, lower(block_hash) AS block_hash, tx_index, observed_at,
           unnest(logs) AS log
    FROM receipts
),
creations AS (
    SELECT tx_hash, log['log_index'] AS log_index, block_number, block_hash, tx_index,
           '0x' || lower(right(log['topics'][2], 40)) AS token0,
           '0x' || lower(right(log['topics'][3], 40)) AS token1,
           '0x' || lower(substring(log['data'], 27, 40)) AS pair,
           observed_at
    FROM logs
    WHERE lower(log['address']) = '{R.PAIR_FACTORY}'
      AND len(log['topics']) >= 3
      AND lower(log['topics'][1]) = '{R.PAIR_CREATED_TOPIC}'
      AND regexp_matches(log['data'], '^0x[0-9a-fA-F]{{64}}')
),
events AS (
    SELECT tx_hash, log_index, min(block_number) AS block_number, min(block_hash) AS block_hash,
           min(tx_index) AS tx_index, min(token0) AS token0, min(token1) AS token1, min(pair) AS pair,
           min(observed_at) AS observed_at
    FROM creations GROUP BY tx_hash, log_index
),
pair_rows AS (
    SELECT pair, e.token0, e.token1, e.observed_at AS start_time, CAST(NULL AS TIMESTAMP) AS end_time,
           e.block_number, e.block_hash, e.tx_index, e.tx_hash
    FROM (
        SELECT pair, arg_min(struct_pack(token0, token1, observed_at, block_number, block_hash, tx_index, tx_hash),
                             (block_number, tx_index, log_index, tx_hash)) AS e
        FROM events GROUP BY pair
    )
)"""

DECODE_PAIR_EVENTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT tx_hash, log_index, block_number, block_hash, tx_index, token0, token1, pair, observed_at FROM events
"""

PAIR_ROWS_FROM_EVENTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT * FROM pair_rows
"""

TOKEN_LEGS_SQL = f"""
WITH {EVENTS_CTE}
SELECT pair, 0 AS leg, token0 AS token, start_time, block_number, block_hash, tx_index, tx_hash FROM pair_rows
UNION ALL
SELECT pair, 1 AS leg, token1 AS token, start_time, block_number, block_hash, tx_index, tx_hash FROM pair_rows
"""

ENRICH_CTE = f"""
{EVENTS_CTE},
legs AS (
    SELECT pair, 0 AS leg, token0 AS token FROM pair_rows
    UNION ALL
    SELECT pair, 1 AS leg, token1 AS token FROM pair_rows
),
reads AS (
    SELECT lower(token) AS token, max(name) AS name, max(symbol) AS symbol,
           arg_max(total_supply, (length(total_supply), total_supply)) AS total_supply,
           max(decimals) AS decimals
    FROM token_metadata GROUP BY lower(token)
),
enriched AS (
    SELECT l.pair, l.leg, l.token, coalesce(r.name, '') AS name, coalesce(r.symbol, '') AS symbol,
           coalesce(r.total_supply, '0') AS total_supply, coalesce(r.decimals, 0) AS decimals
    FROM legs l LEFT JOIN reads r ON l.token = r.token
)"""

ENRICH_TOKEN_LEGS_SQL = f"""
WITH {ENRICH_CTE}
SELECT pair, leg, token, name, symbol, total_supply, decimals FROM enriched
"""

VALIDATE_TOKEN_RECORDS_SQL = f"""
WITH {ENRICH_CTE}
SELECT pair, leg, token,
       CASE WHEN NOT regexp_matches(lower(token), '^0x[0-9a-f]{{40}}$') THEN 'bad_address'
            WHEN length(name) > 128 THEN 'name_too_long'
            WHEN length(symbol) > 64 THEN 'symbol_too_long' END AS violation
FROM enriched
"""

VALIDATE_PAIR_RECORDS_SQL = f"""
WITH {EVENTS_CTE}
SELECT pair,
       CASE WHEN NOT (regexp_matches(pair, '^0x[0-9a-f]{{40}}$') AND regexp_matches(token0, '^0x[0-9a-f]{{40}}$')
                      AND regexp_matches(token1, '^0x[0-9a-f]{{40}}$')) THEN 'bad_address'
            WHEN NOT (regexp_matches(tx_hash, '^0x[0-9a-f]{{64}}$') AND regexp_matches(block_hash, '^0x[0-9a-f]{{64}}$'))
                 THEN 'bad_hash'
            WHEN token0 = token1 THEN 'same_legs' END AS violation
FROM pair_rows
"""

MARK_KNOWN_SQL = f"""
WITH {EVENTS_CTE}
SELECT 'pair' AS kind, pair AS address, pair IN (SELECT lower(pair) FROM pairs) AS known
FROM (SELECT DISTINCT pair FROM events)
UNION ALL
SELECT 'token' AS kind, token AS address, token IN (SELECT lower(token) FROM tokens) AS known
FROM (SELECT token0 AS token FROM events UNION SELECT token1 FROM events)
"""

DISCOVER_PAIRS_SQL = f"""
WITH {EVENTS_CTE}
SELECT * FROM pair_rows WHERE pair NOT IN (SELECT lower(pair) FROM pairs)
"""

RESOLVE_ABIS_SQL = """
WITH parsed AS (
    SELECT lower(address) AS address, fetched_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_extract_string(body, '$.status') IS NOT NULL
                     AND json_extract_string(body, '$.status') <> '0'
                     AND json_type(body, '$.result') = 'VARCHAR'
                THEN json_extract_string(body, '$.result') END AS abi
    FROM abi_responses
)
SELECT address, max_by(abi, (fetched_at, abi)) FILTER (WHERE abi IS NOT NULL) AS abi,
       count(abi) > 0 AS from_explorer
FROM parsed GROUP BY address
"""


def discovery_violations(spark: SparkSession, root: str) -> DataFrame:
    """Width-rule violations of the legs of the pairs discovery would append (kept, reported)."""
    t = Tables(spark, root)
    fresh = R.new_pairs(R.pair_rows_from_events(events(t)), t.pairs)
    legs = R.enrich_token_legs(R.token_legs(fresh), t.token_metadata)
    return R.validate_token_records(legs).filter(F.col("violation").isNotNull())

DISCOVER_TOKENS_SQL = f"""
WITH {ENRICH_CTE},
new_pairs AS (SELECT pair FROM pair_rows WHERE pair NOT IN (SELECT lower(pair) FROM pairs)),
first_keys AS (
    SELECT pair, arg_min(struct_pack(tx_hash, log_index), (block_number, tx_index, log_index, tx_hash)) AS k
    FROM events GROUP BY pair
),
first_events AS (
    SELECT e.* FROM events e JOIN first_keys f
      ON e.pair = f.pair AND e.tx_hash = f.k.tx_hash AND e.log_index = f.k.log_index
    WHERE e.pair IN (SELECT pair FROM new_pairs)
),
new_legs AS (
    SELECT token0 AS token, 0 AS leg, block_number, tx_index, log_index, observed_at, block_hash, tx_hash FROM first_events
    UNION ALL
    SELECT token1 AS token, 1 AS leg, block_number, tx_index, log_index, observed_at, block_hash, tx_hash FROM first_events
),
chosen AS (
    SELECT token,
           arg_min(struct_pack(block_number, tx_index, observed_at, block_hash, tx_hash),
                   (block_number, tx_index, log_index, leg, observed_at, block_hash, tx_hash)) AS c
    FROM new_legs WHERE token NOT IN (SELECT lower(token) FROM tokens) GROUP BY token
)
SELECT ch.token, coalesce(r.name, '') AS name, coalesce(r.symbol, '') AS symbol,
       coalesce(r.decimals, 0) AS decimals, coalesce(r.total_supply, '0') AS total_supply,
       ch.c.observed_at AS start_time, CAST(NULL AS TIMESTAMP) AS end_time, ch.c.block_number AS block_number,
       ch.c.block_hash AS block_hash, ch.c.tx_index AS tx_index, ch.c.tx_hash AS tx_hash
FROM chosen ch LEFT JOIN reads r ON ch.token = r.token
"""
