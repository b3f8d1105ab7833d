"""The screen: six ordered gates over each active pair's price series.

A pair stops at the first gate that rejects it:

``no_ticks``       the pair has no ticks;
``trend``          its series does not fall (see ``trend`` below);
``low_activity``   under one whole hour of history, or fewer than ``min_rate`` ticks per whole hour;
``flat``           the last half of the series is constant;
``low_dispersion`` last-half dispersion under ``min_dispersion`` (or undefined);
``collapsed``      the last-quarter mean is under ``min_pct_of_ath`` percent of the high (or undefined);
``pass``           none of the above.

``trend='literal'`` rejects when the mean from position n//10 on is at most the
mean of the last tenth, or that slice is constant; ``trend='declining'``
rejects when the first max(1, n//10) ticks average more than the last tenth.
``dispersion='index'`` is 100 * variance / mean; ``dispersion='cv'`` is
100 * standard deviation / mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_RATE = 10.0
MIN_DISPERSION = 1.0
MIN_PCT_OF_ATH = 10.0
PASS = "pass"


def screen_pairs(
    active: DataFrame,
    features: DataFrame,
    min_rate: float = MIN_RATE,
    min_dispersion: float = MIN_DISPERSION,
    min_pct_of_ath: float = MIN_PCT_OF_ATH,
    trend: str = "literal",
    dispersion: str = "index",
) -> DataFrame:
    """One row per active pair, pairs without ticks included, with features and verdict."""
    if trend not in ("literal", "declining"):
        raise ValueError(f"unknown trend option {trend!r}")
    if dispersion not in ("index", "cv"):
        raise ValueError(f"unknown dispersion option {dispersion!r}")
    j = active.select("pair").join(features, "pair", "left")
    if dispersion == "cv":
        j = j.withColumn("dispersion", F.col("dispersion_cv"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    if trend == "literal":
        trending = (F.col("base_mean") <= F.col("tenth_mean")) | (F.col("base_min") == F.col("base_max"))
    else:
        trending = F.col("head_mean") > F.col("tenth_mean")
    disp = F.col("dispersion")
    pct = F.col("pct_of_ath")
    verdict = (
        F.when(n == 0, F.lit("no_ticks"))
        .when(trending, F.lit("trend"))
        .when((F.col("whole_hours") == 0) | (F.col("tick_rate") < F.lit(min_rate)), F.lit("low_activity"))
        .when(F.col("half_min") == F.col("half_max"), F.lit("flat"))
        .when(disp.isNull() | (disp < F.lit(min_dispersion)), F.lit("low_dispersion"))
        .when(pct.isNull() | (pct < F.lit(min_pct_of_ath)), F.lit("collapsed"))
        .otherwise(F.lit(PASS))
    )
    return j.withColumn("n", n).withColumn("verdict", verdict)


SCREEN_COLUMNS = [
    "pair",
    "n",
    "verdict",
    "base_mean",
    "tenth_mean",
    "tick_rate",
    "dispersion",
    "pct_of_ath",
    "seconds_to_ath",
    "lifespan_seconds",
]


def screen_funnel(screen: DataFrame) -> DataFrame:
    """Pairs per verdict."""
    return screen.groupBy("verdict").agg(F.count(F.lit(1)).alias("pair_count"))


def hit_rate(screen: DataFrame) -> DataFrame:
    """Active pairs, passing pairs and their percentage (null with no active pairs)."""
    agg = screen.agg(
        F.count(F.lit(1)).alias("active_pairs"),
        F.count_if(F.col("verdict") == PASS).alias("passed"),
    )
    return agg.select(
        "active_pairs",
        "passed",
        F.try_divide(F.col("passed") * F.lit(100.0), F.col("active_pairs").cast("double")).alias("pct_passed"),
    )


def _stats_if(cond, value, prefix: str):
    count = F.count_if(cond)
    mean = F.avg(F.when(cond, value))
    std = F.stddev_samp(F.when(cond, value))
    return [
        count.alias(f"{prefix}_pairs"),
        F.when(count >= 2, mean).alias(f"{prefix}_mean_h"),
        F.when(count >= 2, std).alias(f"{prefix}_std_h"),
    ]


def ath_timing_stats(screen: DataFrame) -> DataFrame:
    """Mean and sample deviation of hours to the high: all pairs with ticks, and trend rejects."""
    h = F.col("seconds_to_ath") / F.lit(3600.0)
    return screen.agg(
        *_stats_if(F.col("n") > 0, h, "all"),
        *_stats_if(F.col("verdict") == "trend", h, "trend"),
    )


def mean_lifespan(screen: DataFrame) -> DataFrame:
    """Pairs with ticks and their mean hours of history."""
    with_ticks = F.col("n") > 0
    return screen.agg(
        F.count_if(with_ticks).alias("pairs"),
        F.avg(F.when(with_ticks, F.col("lifespan_seconds") / F.lit(3600.0))).alias("mean_lifespan_h"),
    )


def hits(screen: DataFrame) -> DataFrame:
    """The pairs that pass the screen."""
    return screen.filter(F.col("verdict") == PASS).select("pair")


def label_hits(targets: DataFrame, tokens: DataFrame, url_prefix: str) -> DataFrame:
    """Pairs and their target tokens with the token's registered name and an explorer link."""
    names = tokens.groupBy(F.lower("token").alias("target_token")).agg(F.min("name").alias("target_name"))
    return targets.join(names, "target_token", "left").select(
        "pair", "target_token", "target_name", F.concat(F.lit(url_prefix), F.col("pair")).alias("link")
    )


def nth_hit(screen: DataFrame, n: int = 3) -> DataFrame:
    """The n-th passing pair by address (an empty frame when fewer pass); a distributed top-n."""
    top = screen.filter(F.col("verdict") == PASS).select("pair").orderBy("pair").limit(n)
    return top.agg(F.max("pair").alias("pair"), F.count(F.lit(1)).alias("k")).filter(F.col("k") == n).select("pair")
