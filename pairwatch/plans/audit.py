"""Audit of the stored tables: which rows break the schema's rules or refer to unknown rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairwatch.functions.addresses import addr
from pairwatch.operators.registry import NAME_MAX, SYMBOL_MAX
from pairwatch.plans.common import Tables

ADDRESS = "^0x[0-9a-fA-F]{40}$"
#: Per table: its address columns, the first of which is the key (with ``ts`` in ticks).
ADDRESSES = {
    "pairs": ["pair", "token0", "token1"],
    "tokens": ["token"],
    "ticks": ["pair", "target_token", "quote_token"],
    "risk_flags": ["token"],
    "activity_flags": ["token"],
}
#: Per table: the columns that must name a row of another table, and that table.
REFERENCES = {
    "pairs": (["token0", "token1"], "tokens"),
    "ticks": (["pair"], "pairs"),
    "risk_flags": (["token"], "tokens"),
    "activity_flags": (["token"], "tokens"),
}


def _any(conditions: list[Column]) -> Column:
    return reduce(Column.__or__, conditions)


def checked_rows(t: Tables, table: str) -> DataFrame:
    """Every row of ``table`` by its key, with one boolean column per rule: true where the row breaks it.

    Keys and references match whatever the case of their addresses.  A missing
    address counts as a bad one and as unknown.
    """
    rows = getattr(t, table)
    addresses = ADDRESSES[table]
    key = [F.col("ts")] if table == "ticks" else []
    key.append(addr(addresses[0]))
    rules = {
        "bad_address": _any([~F.coalesce(F.col(name).rlike(ADDRESS), F.lit(False)) for name in addresses]),
        "repeated_key": F.count("*").over(Window.partitionBy(*key)) > 1,
    }
    if table == "tokens":
        too_long = (F.length("name") > NAME_MAX, F.length("symbol") > SYMBOL_MAX)
        rules["too_long"] = _any([F.coalesce(one, F.lit(False)) for one in too_long])
    if table == "risk_flags":
        rules["wrong_block"] = ~F.col("to_filter").eqNullSafe(F.col("reason") >= 500)
    if table == "activity_flags":
        rules["wrong_block"] = ~F.col("to_filter").eqNullSafe(F.col("reason").isin(1, 2))
    if table in REFERENCES:
        columns, other = REFERENCES[table]
        known = getattr(t, other).select(addr(ADDRESSES[other][0]).alias("known")).where("known is not null").distinct()
        for name in columns:
            rows = rows.join(known.withColumnRenamed("known", f"known_{name}"), addr(name) == F.col(f"known_{name}"), "left")
        rules[f"unknown_{ADDRESSES[other][0]}"] = _any([F.col(f"known_{name}").isNull() for name in columns])
    return rows.select(
        F.concat_ws(" ", *(part.cast("string") for part in key)).alias("key"),
        *(broken.alias(rule) for rule, broken in rules.items()),
    )


def store_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per table and rule, the rows checked and the rows that break it."""
    t = Tables(spark, root)

    def counts(table: str) -> DataFrame:
        rows = checked_rows(t, table)
        rules = rows.columns[1:]
        totals = rows.agg(F.count("*").alias("checked"), *(F.count_if(F.col(rule)).alias(rule) for rule in rules))
        each = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("broken")) for rule in rules)))
        return totals.select(F.lit(table).alias("table_name"), "checked", each.alias("of")).select(
            "table_name", "of.rule", "checked", "of.broken"
        )

    return reduce(DataFrame.unionByName, map(counts, ADDRESSES))


def broken_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows that break a rule, by table and key, once for each rule."""
    t = Tables(spark, root)

    def listed(table: str) -> DataFrame:
        rows = checked_rows(t, table)
        broken = F.array_compact(F.array(*(F.when(F.col(rule), F.lit(rule)) for rule in rows.columns[1:])))
        return rows.select(F.lit(table).alias("table_name"), "key", F.explode(broken).alias("rule"))

    return reduce(DataFrame.unionByName, map(listed, ADDRESSES))
