"""Series features, the screen and its reports, and price bars over a table root."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwatch.functions.addresses import addr
from pairwatch.operators import bars as B
from pairwatch.operators import screening as S
from pairwatch.operators import series as X
from pairwatch.plans.common import Tables
from pairwatch.plans.pricing import priced_ticks
from pairwatch.plans.universe import ACTIVE_CTE, active_pair_rows

EXPLORER_PAIR_URL = "https://explorer.invalid/pair/"
WINDOW_FROM = datetime(2026, 11, 5, tzinfo=timezone.utc)
WINDOW_UNTIL = datetime(2026, 11, 6, tzinfo=timezone.utc)


def screen_over(active: DataFrame, ticks: DataFrame, **options) -> DataFrame:
    """The screen of ``active`` pairs over the series in ``ticks`` (``options`` as in the operator)."""
    own = ticks.join(active.select(F.col("pair").alias("own")), addr("pair") == F.col("own"), "left_semi")
    return S.screen_pairs(active, X.series_features(X.index_series(own)), **options)


def screen_rows(t: Tables, **options) -> DataFrame:
    """The screen of the root's active pairs over its stored ticks, with every feature column."""
    return screen_over(active_pair_rows(t), t.ticks, **options)


def screen_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every active pair through the six gates, with its features and verdict."""
    return screen_rows(Tables(spark, root)).select(*S.SCREEN_COLUMNS)


def screen_pairs_declining(spark: SparkSession, root: str) -> DataFrame:
    """The screen with the 'declining' trend gate: first tenth's mean above the last tenth's."""
    return screen_rows(Tables(spark, root), trend="declining").select("pair", "n", "verdict")


def screen_pairs_cv(spark: SparkSession, root: str) -> DataFrame:
    """The screen with last-half dispersion as a coefficient of variation in percent."""
    return screen_rows(Tables(spark, root), dispersion="cv").select("pair", "n", "verdict", "dispersion")


def screen_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Number of active pairs stopped at each gate, and passing."""
    return S.screen_funnel(screen_rows(Tables(spark, root)))


def screen_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Active pairs, those passing the screen, and their percentage."""
    return S.hit_rate(screen_rows(Tables(spark, root)))


def ath_timing_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample deviation of hours to the all-time high: all pairs with ticks, and trend rejects."""
    return S.ath_timing_stats(screen_rows(Tables(spark, root)))


def mean_lifespan(spark: SparkSession, root: str) -> DataFrame:
    """Mean hours of price history over the active pairs that have ticks."""
    t = Tables(spark, root)
    return S.mean_lifespan(X.spans(t.ticks).join(active_pair_rows(t), "pair", "left_semi"))


def screen_hits_labeled(spark: SparkSession, root: str) -> DataFrame:
    """Passing pairs with their first tick's target token, its name and an explorer link."""
    t = Tables(spark, root)
    return S.label_hits(X.first_targets(t.ticks, S.hits(screen_rows(t))), t.tokens, EXPLORER_PAIR_URL)


def nth_hit_series(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """All ticks of the n-th passing pair (by address), for plotting one hit."""
    t = Tables(spark, root)
    hit = S.nth_hit(screen_rows(t), n)
    return X.price_history(t.ticks, hit).select("pair", "ts", "price_quote", "price_usdt")


def tick_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored ticks per pair."""
    return X.tick_counts(Tables(spark, root).ticks)


def busiest_pairs(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` pairs with the most stored ticks, ranked 1..k, ties by pair."""
    return X.busiest_pairs(X.tick_counts(Tables(spark, root).ticks), k)


def active_history(t: Tables) -> DataFrame:
    """Stored ticks of the active pairs."""
    return X.price_history(t.ticks, active_pair_rows(t))


def pair_price_history(spark: SparkSession, root: str) -> DataFrame:
    """The full stored history of every active pair."""
    return active_history(Tables(spark, root)).select(
        "ts", "pair", "price_quote", "price_usdt", "target_token", "quote_token"
    )


def pair_price_window(
    spark: SparkSession, root: str, start: datetime = WINDOW_FROM, until: datetime = WINDOW_UNTIL
) -> DataFrame:
    """Ticks of active pairs with ``start <= ts < until``; the time filter reaches the scan."""
    t = Tables(spark, root)
    ticks = X.price_window(t.ticks, start, until)
    return X.price_history(ticks, active_pair_rows(t)).select("ts", "pair", "price_quote", "price_usdt")


def indexed_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every stored tick with its zero-based position in its pair's series and the series length."""
    return X.index_series(Tables(spark, root).ticks).select("pair", "i", "ts", F.col("p").alias("price_quote"), "n")


def series_features(spark: SparkSession, root: str) -> DataFrame:
    """Every per-pair series feature the screen uses, for pairs with ticks."""
    return X.series_features(X.index_series(Tables(spark, root).ticks))


def all_time_highs(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's all-time high, its first time, and seconds from the first tick to it."""
    return X.highs(Tables(spark, root).ticks).select("pair", "ath", "ath_ts", "first_ts", "seconds_to_ath")


def series_span(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's first and last tick, lifespan, whole elapsed hours and ticks per whole hour."""
    return X.spans(Tables(spark, root).ticks).select(
        "pair", "n", "first_ts", "last_ts", "lifespan_seconds", "whole_hours", "tick_rate"
    )


def tail_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's tail means, last-half variance and dispersion, and last quarter against the high."""
    return series_features(spark, root).select(
        "pair",
        "n",
        "base_mean",
        "half_mean",
        "quarter_mean",
        "tenth_mean",
        "half_var",
        "dispersion",
        "pct_of_ath",
        "ath_change",
    )


def daily_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily open-high-low-close bars per pair with a tick count."""
    return B.price_bars(Tables(spark, root).ticks, "day").select(
        "pair", "day", "open", "high", "low", "close", "tick_count"
    )


def hourly_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """Hourly open-high-low-close bars per pair with a tick count."""
    return B.price_bars(Tables(spark, root).ticks, "hour").select(
        "pair", "bar_start", "open", "high", "low", "close", "tick_count"
    )


def bar_feed(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars shaped as typed instrument bars with an extras map, as a strategy reads them."""
    return B.bar_feed(B.price_bars(Tables(spark, root).ticks, "day"))


def screen_latest(spark: SparkSession, root: str) -> DataFrame:
    """The screen over stored ticks plus the ticks a pricing run would append from the captured quotes."""
    t = Tables(spark, root)
    stored = t.ticks
    fresh = priced_ticks(t, stored).select(*stored.columns)
    return screen_over(active_pair_rows(t), stored.unionByName(fresh)).select(
        "pair", "n", "verdict", "tick_rate", "pct_of_ath"
    )


# The same results stated in SQL for DuckDB (tables registered as views under
# their names); the tests compare the DataFrame plans above with them.

SERIES_CTE = """
s AS (
    SELECT lower(pair) AS pair, ts, price_quote AS p, price_usdt, lower(target_token) AS target_token,
           row_number() OVER (PARTITION BY lower(pair) ORDER BY ts, price_quote) - 1 AS i,
           count(*) OVER (PARTITION BY lower(pair)) AS n
    FROM ticks
),
f0 AS (
    SELECT pair, max(n) AS n, max(p) AS ath, min(ts) AS first_ts, max(ts) AS last_ts,
           avg(p) FILTER (WHERE i >= n // 10) AS base_mean,
           min(p) FILTER (WHERE i >= n // 10) AS base_min,
           max(p) FILTER (WHERE i >= n // 10) AS base_max,
           avg(p) FILTER (WHERE i >= n // 2) AS half_mean,
           var_pop(p) FILTER (WHERE i >= n // 2) AS half_var,
           min(p) FILTER (WHERE i >= n // 2) AS half_min,
           max(p) FILTER (WHERE i >= n // 2) AS half_max,
           avg(p) FILTER (WHERE i >= (3 * n) // 4) AS quarter_mean,
           avg(p) FILTER (WHERE i >= (9 * n) // 10) AS tenth_mean,
           avg(p) FILTER (WHERE i < greatest(1, n // 10)) AS head_mean
    FROM s GROUP BY pair
),
f AS (
    SELECT f0.*,
           (SELECT min(s.ts) FROM s WHERE s.pair = f0.pair AND s.p = f0.ath) AS ath_ts,
           (epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS lifespan_seconds,
           floor((epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 / 3600.0)::BIGINT AS whole_hours,
           100.0 * half_var / nullif(half_mean, 0) AS dispersion,
           100.0 * sqrt(half_var) / nullif(half_mean, 0) AS dispersion_cv,
           100.0 * quarter_mean / nullif(ath, 0) AS pct_of_ath,
           (quarter_mean - ath) / nullif(ath, 0) AS ath_change
    FROM f0
),
feat AS (
    SELECT f.*, n / nullif(whole_hours, 0) AS tick_rate,
           (epoch_us(ath_ts) - epoch_us(first_ts)) / 1e6 AS seconds_to_ath
    FROM f
)"""

INDEXED_TICKS_SQL = f"""
WITH {SERIES_CTE}
SELECT pair, i, ts, p AS price_quote, n FROM s
"""

ALL_TIME_HIGHS_SQL = f"""
WITH {SERIES_CTE}
SELECT pair, ath, ath_ts, first_ts, seconds_to_ath FROM feat
"""

SERIES_SPAN_SQL = f"""
WITH {SERIES_CTE}
SELECT pair, n, first_ts, last_ts, lifespan_seconds, whole_hours, tick_rate FROM feat
"""

TAIL_STATS_SQL = f"""
WITH {SERIES_CTE}
SELECT pair, n, base_mean, half_mean, quarter_mean, tenth_mean, half_var, dispersion, pct_of_ath, ath_change FROM feat
"""


def _screen_sql(trend: str = "literal", dispersion: str = "dispersion", cols: str = "*") -> str:
    trending = (
        "base_mean <= tenth_mean OR base_min = base_max" if trend == "literal" else "head_mean > tenth_mean"
    )
    return f"""
WITH {SERIES_CTE}, {ACTIVE_CTE},
scr AS (
    SELECT a.pair, coalesce(feat.n, 0)::BIGINT AS n,
           CASE
             WHEN coalesce(feat.n, 0) = 0 THEN 'no_ticks'
             WHEN {trending} THEN 'trend'
             WHEN whole_hours = 0 OR tick_rate < {MIN_RATE_SQL} THEN 'low_activity'
             WHEN half_min = half_max THEN 'flat'
             WHEN {dispersion} IS NULL OR {dispersion} < {MIN_DISPERSION_SQL} THEN 'low_dispersion'
             WHEN pct_of_ath IS NULL OR pct_of_ath < {MIN_PCT_SQL} THEN 'collapsed'
             ELSE 'pass'
           END AS verdict,
           base_mean, tenth_mean, tick_rate, {dispersion} AS dispersion, pct_of_ath, seconds_to_ath, lifespan_seconds
    FROM active a LEFT JOIN feat ON a.pair = feat.pair
)
SELECT {cols} FROM scr
"""


MIN_RATE_SQL = "10.0"
MIN_DISPERSION_SQL = "1.0"
MIN_PCT_SQL = "10.0"

SCREEN_PAIRS_SQL = _screen_sql()
SCREEN_PAIRS_DECLINING_SQL = _screen_sql(trend="declining", cols="pair, n, verdict")
SCREEN_PAIRS_CV_SQL = _screen_sql(dispersion="dispersion_cv", cols="pair, n, verdict, dispersion")
SCREEN_FUNNEL_SQL = SCREEN_PAIRS_SQL.replace(
    "SELECT * FROM scr", "SELECT verdict, count(*)::BIGINT AS pair_count FROM scr GROUP BY verdict"
)
SCREEN_HIT_RATE_SQL = SCREEN_PAIRS_SQL.replace(
    "SELECT * FROM scr",
    "SELECT count(*)::BIGINT AS active_pairs, count_if(verdict = 'pass')::BIGINT AS passed, "
    "100.0 * count_if(verdict = 'pass') / nullif(count(*), 0) AS pct_passed FROM scr",
)
MEAN_LIFESPAN_SQL = SCREEN_PAIRS_SQL.replace(
    "SELECT * FROM scr",
    "SELECT count_if(n > 0)::BIGINT AS pairs, avg(lifespan_seconds / 3600.0) FILTER (WHERE n > 0) AS mean_lifespan_h FROM scr",
)
ATH_TIMING_STATS_SQL = SCREEN_PAIRS_SQL.replace(
    "SELECT * FROM scr",
    """SELECT count_if(n > 0)::BIGINT AS all_pairs,
       CASE WHEN count_if(n > 0) >= 2 THEN avg(seconds_to_ath / 3600.0) FILTER (WHERE n > 0) END AS all_mean_h,
       CASE WHEN count_if(n > 0) >= 2 THEN stddev_samp(seconds_to_ath / 3600.0) FILTER (WHERE n > 0) END AS all_std_h,
       count_if(verdict = 'trend')::BIGINT AS trend_pairs,
       CASE WHEN count_if(verdict = 'trend') >= 2 THEN avg(seconds_to_ath / 3600.0) FILTER (WHERE verdict = 'trend') END AS trend_mean_h,
       CASE WHEN count_if(verdict = 'trend') >= 2 THEN stddev_samp(seconds_to_ath / 3600.0) FILTER (WHERE verdict = 'trend') END AS trend_std_h
FROM scr""",
)

TICK_COUNTS_SQL = """
SELECT lower(pair) AS pair, count(*)::BIGINT AS tick_count FROM ticks GROUP BY lower(pair)
"""

BUSIEST_PAIRS_SQL = """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, lower(pair))::INTEGER AS rank,
           lower(pair) AS pair, count(*)::BIGINT AS tick_count
    FROM ticks GROUP BY lower(pair)
) WHERE rank <= 100
"""

PAIR_PRICE_HISTORY_SQL = f"""
WITH {ACTIVE_CTE}
SELECT ts, lower(pair) AS pair, price_quote, price_usdt, lower(target_token) AS target_token,
       lower(quote_token) AS quote_token
FROM ticks WHERE lower(pair) IN (SELECT pair FROM active)
"""

PAIR_PRICE_WINDOW_SQL = f"""
WITH {ACTIVE_CTE}
SELECT ts, lower(pair) AS pair, price_quote, price_usdt
FROM ticks WHERE lower(pair) IN (SELECT pair FROM active)
  AND ts >= TIMESTAMP '2026-11-05 00:00:00' AND ts < TIMESTAMP '2026-11-06 00:00:00'
"""

BARS_CTE = """
b AS (
    SELECT lower(pair) AS pair, ts, price_quote AS p,
           CAST(ts AS DATE) AS day, date_trunc('hour', ts) AS bar_start
    FROM ticks
)"""

DAILY_PRICE_BARS_SQL = f"""
WITH {BARS_CTE}
SELECT pair, day, arg_min(p, (ts, p)) AS open, max(p) AS high, min(p) AS low,
       arg_max(p, (ts, p)) AS close, count(*)::BIGINT AS tick_count
FROM b GROUP BY pair, day
"""

HOURLY_PRICE_BARS_SQL = f"""
WITH {BARS_CTE}
SELECT pair, bar_start, arg_min(p, (ts, p)) AS open, max(p) AS high, min(p) AS low,
       arg_max(p, (ts, p)) AS close, count(*)::BIGINT AS tick_count
FROM b GROUP BY pair, bar_start
"""

NTH_HIT_SERIES_SQL = SCREEN_PAIRS_SQL.replace(
    "SELECT * FROM scr",
    """, hit AS (SELECT pair FROM scr WHERE verdict = 'pass' ORDER BY pair LIMIT 1 OFFSET 2)
SELECT lower(t.pair) AS pair, t.ts, t.price_quote, t.price_usdt FROM ticks t WHERE lower(t.pair) IN (SELECT pair FROM hit)""",
)
