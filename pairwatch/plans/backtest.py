"""Backtest of the screen as a trading strategy, over a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairwatch.operators import backtest as O
from pairwatch.operators.bars import bar_feed, close_series, price_bars
from pairwatch.operators.screening import screen_pairs
from pairwatch.operators.series import index_series
from pairwatch.plans.common import Tables
from pairwatch.plans.screening import active_history
from pairwatch.plans.universe import active_pair_rows, quotable_legs


def strategy_trades(t: Tables) -> DataFrame:
    """Every trade of the strategy over the stored ticks of the active pairs."""
    known = O.features_over_time(index_series(active_history(t)))
    # Pairs without ticks get one row without a time; they are never held.
    judged = screen_pairs(active_pair_rows(t), known).where("at is not null")
    return O.trades(judged, quotable_legs(t))


def strategy_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Buys each active pair at the full hour when it starts to pass the screen, sells it when it stops, and reports each trade."""
    return strategy_trades(Tables(spark, root))


def traded_closes(spark: SparkSession, root: str) -> DataFrame:
    """The daily closes of every traded pair, with the start of the trade that was open at the end of the day."""
    t = Tables(spark, root)
    traded = strategy_trades(t)
    closes = close_series(bar_feed(price_bars(active_history(t))), traded.withColumnRenamed("pair", "instrument"))
    return O.beside_trades(closes, traded)


def backtest_summary(spark: SparkSession, root: str) -> DataFrame:
    """How the strategy's trades did: their number, those still open, and the growth of their target tokens."""
    return O.trade_summary(strategy_trades(Tables(spark, root)))
