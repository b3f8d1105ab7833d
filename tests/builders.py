"""Small hand-built tables for the tests.

Every address, hash, amount and payload here is made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pairwatch.sources.schemas import SCHEMAS

T0 = datetime(2026, 11, 1, tzinfo=timezone.utc)


def address(kind: str, k: int) -> str:
    """A made-up address: 0x, a kind letter and the key as 39 hex digits."""
    return "0x" + kind + format(k, "039x")


def tx_hash(k: int) -> str:
    return "0x" + format(k, "064x")


QUOTE_ASSETS = [
    ("BNB", address("c", 0)),
    ("USDT", address("c", 1)),
    ("BUSD", address("c", 2)),
    ("CAKE", address("c", 3)),
    ("BTCB", address("c", 4)),
]


def frame(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def quote_assets(spark):
    return frame(spark, "quote_assets", [{"symbol": s, "token": t.upper().replace("0X", "0x")} for s, t in QUOTE_ASSETS])


def pair_row(k: int, token0: str, token1: str, start: datetime | None = T0, **extra) -> dict:
    row = {
        "pair": address("b", k),
        "token0": token0,
        "token1": token1,
        "start_time": start,
        "block_number": 100 + k,
        "block_hash": tx_hash(1000 + k),
        "tx_index": 0,
        "tx_hash": tx_hash(k),
    }
    row.update(extra)
    return row


def tick_rows(pair: str, prices: list[float], every: timedelta, start: datetime = T0) -> list[dict]:
    return [
        {
            "ts": start + every * i,
            "pair": pair,
            "price_quote": float(p),
            "price_usdt": float(p),
            "target_token": address("a", 1),
            "quote_token": QUOTE_ASSETS[0][1],
            "tick_date": (start + every * i).date(),
        }
        for i, p in enumerate(prices)
    ]
