"""Worklists for the outside collectors: quote requests and trial-trade (probe) requests.

The collectors themselves talk to the chain; these jobs decide what to ask
them, from the registries and the active universe.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwatch.functions.addresses import addr

# Probe request constants: the probe contract's entry selector, the value sent
# with each trial buy (0.1 of the native coin, in wei) and the gas allowance.
PROBE_SELECTOR = "0xd66383cb"
PROBE_VALUE = "100000000000000000"
PROBE_GAS = 45_000_000
PROBE_VIA = "BNB"
MIN_AGE = timedelta(hours=6)


def base_units(amount: str, decimals):
    """``amount`` (a decimal text such as '1' or '1.234') in base units of a token with ``decimals``.

    The fraction is right-padded with zeros to ``decimals`` digits, never cut.
    """
    whole, _, frac = amount.partition(".")
    frac_col = F.lit(frac)
    width = F.greatest(F.length(frac_col), decimals)
    return F.concat(F.lit(whole), F.rpad(frac_col, width, "0"))


def quote_worklist(legs: DataFrame, tokens: DataFrame, amount: str = "1") -> DataFrame:
    """One quote request per quotable pair (``legs``): route token0 → token1, one whole target token."""
    decimals = (
        tokens.filter(F.col("decimals").isNotNull())
        .groupBy(addr("token").alias("target_token"))
        .agg(F.min("decimals").alias("dt"))
    )
    j = legs.join(decimals, "target_token")
    return j.select(
        "pair", "target_token", F.array("token0", "token1").alias("route"), base_units(amount, F.col("dt")).alias("amount_in")
    )


def aged_pairs(active: DataFrame, as_of: datetime, min_age: timedelta = MIN_AGE) -> DataFrame:
    """Active pairs created strictly more than ``min_age`` before ``as_of``; null start is not aged."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    cutoff = as_of - min_age
    return active.filter(F.col("start_time") < F.lit(cutoff))


def oldest_first(aged: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` oldest aged pairs by (start_time, pair); a distributed top-k."""
    return aged.orderBy("start_time", "pair").limit(limit)


def probe_candidates(targets: DataFrame, via: str = PROBE_VIA) -> DataFrame:
    """Pairs with exactly one quote-asset leg (``targets`` from the risk rule), that leg being ``via``."""
    return targets.filter(F.col("quote_symbol") == via)


def probe_requests(candidates: DataFrame) -> DataFrame:
    """One trial-trade request per candidate: selector plus the target padded to 32 bytes."""
    call = F.concat(F.lit(PROBE_SELECTOR), F.lpad(F.substring("target_token", 3, 40), 64, "0"))
    return candidates.select(
        "pair",
        "target_token",
        call.alias("call_data"),
        F.lit(PROBE_VALUE).alias("value"),
        F.lit(PROBE_GAS).cast("bigint").alias("gas"),
    )
