"""Connected components of a link table, and the working tables the jobs share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwatch.plans.common import run_dir


#: Spark's setting to delete the shuffle files of a query when it ends.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then survive lost executors without repeating the work, and
    Spark plans their joins by the table's real size.  The shuffle files behind
    the table go once it is written, so disks hold those of one step at a time.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): component is the smallest node reachable.

    Each round points all larger neighbours of a node at its smallest one,
    then does the same with the smaller neighbours.  Both keep the components
    and shorten paths, so rounds grow with the logarithm of the longest path.
    The rounds run as joins and sums per node; no list of neighbours is built,
    and only two numbers per round reach the driver.
    """
    edges = keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )

    def state(edges: DataFrame) -> tuple:
        return edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    before = state(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest)
        edges = keep(small.where("u <> v").distinct(), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def connect(
    traits: DataFrame,
    keys: Callable[[Column], Column],
    maybe: Callable[[Column, Column], Column],
    confirm: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """(node, component) for the nodes that links connect, when a link needs a shared key.

    ``traits`` is (node, traits), ``keys`` lists the keys of a node from its
    traits, ``maybe`` tells from two traits whether a pair is worth confirming,
    and ``confirm`` keeps the true links of a table (a, b).

    Comparing all nodes of a key would cost the square of their number.  So
    each node is first compared with one hub per key, the node that meets most
    others: in a group of near copies that is the text they derive from.  After
    that only pairs in different components can still matter, and those of them
    that ``maybe`` lets through are confirmed too.  No link between components
    is left out.
    """
    spark = traits.sparkSession
    keyed = traits.select("node", F.explode(keys(F.col("traits"))).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    met = keep(keyed.join(shared, "key"), "candidates")
    reach = met.groupBy("node").agg(F.sum("size").alias("reach"))
    hubs = met.join(reach, "node").groupBy("key").agg(F.max(F.struct("reach", "node"))["node"].alias("hub"))
    with_hub = met.join(hubs, "key").where("node <> hub")
    pairs = with_hub.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    first = keep(
        pairs.join(traits.toDF("a", "traits_a"), "a")
        .join(traits.toDF("b", "traits_b"), "b")
        .where(maybe(F.col("traits_a"), F.col("traits_b")))
        .select("a", "b"),
        "hub-pairs",
    )
    links = keep(confirm(first), "hub-links")
    found = components(spark, links)

    named = met.join(found, "node", "left").select("node", "key", F.coalesce("component", "node").alias("component"))
    split = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    still = named.join(split.select("key"), "key").join(traits, "node").select("key", "node", "component", "traits")
    # A pair that shares several keys is met under the smallest of them only.
    once = F.array_min(F.array_intersect(keys(F.col("traits_a")), keys(F.col("traits_b")))) == F.col("key")
    rest = keep(
        still.toDF("key", "a", "component_a", "traits_a")
        .join(still.toDF("key", "b", "component_b", "traits_b"), "key")
        .where("a < b and component_a <> component_b")
        .where(maybe(F.col("traits_a"), F.col("traits_b")) & once)
        .select("a", "b")
        .join(first, ["a", "b"], "left_anti"),
        "other-pairs",
    )
    return found if rest.isEmpty() else components(spark, links.union(keep(confirm(rest), "other-links")))
