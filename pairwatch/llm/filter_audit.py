"""How document filters interact: what each one removes in every order they can run in.

Every document fails some set of the five filters.  One pass over the texts
counts the documents of each set, so that at most 32 cells per part of the
corpus are left.  A recursive query then builds all orders of the filters from
the cells alone: it extends each prefix by a filter that is not in it yet and
carries the filters applied so far as bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairwatch.llm.components import keep

FEWEST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3

#: Spark's limit on the rows of a recursive query; -1 for none.  Each part of the corpus takes 326.
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: ``steps`` has a row for every prefix of every order; its metrics are those of the prefix's last filter.
FILTER_ORDERS_SQL = """
WITH RECURSIVE
filters (letter, bit) AS (VALUES ('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16)),
steps (part, prefix, letter, applied, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
  SELECT part, '', '', 0, 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {cells}
  UNION ALL
  SELECT
    s.part, concat(s.prefix, f.letter), f.letter, s.applied | f.bit, s.step + 1,
    aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & (s.applied | f.bit) = 0, x.documents, 0L)),
    aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & (s.applied | f.bit) = f.bit, x.documents, 0L)),
    aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & f.bit > 0 AND x.mask & s.applied > 0, x.documents, 0L)),
    aggregate(c.cells, 0L, (n, x) -> n + if(x.mask = f.bit, x.documents, 0L)),
    aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & (s.applied | f.bit) = f.bit, x.good, 0L)),
    aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & (s.applied | f.bit) = f.bit, x.toxic, 0L))
  FROM steps s
  JOIN filters f ON s.applied & f.bit = 0
  JOIN {cells} c ON c.part = s.part
)
SELECT * FROM steps WHERE step > 0
"""


def failed_filters(text: Column) -> Column:
    """Bits 1, 2, 4 and 8 for a text that is short, repeats its words, shouts, or holds symbols."""
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    rules = [
        F.size(words) < FEWEST_WORDS,
        100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
        100 * capitals > MOST_CAPITALS_PERCENT * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum(F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules))


def failure_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, cells) with the number of documents, good and toxic ones, for each set of failed filters.

    Copies of a text fail the first four filters alike.  So they are counted
    together before it is known which of them is the first, and a text with
    millions of copies is a few rows by then.
    """
    text = F.coalesce("text", F.lit(""))
    judged = documents.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        failed_filters(text).alias("mask"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marked = judged.join(marks, "doc_id", "left").withColumns(
        {name: F.coalesce(F.col(name) == 1, F.lit(False)) for name in ("quality", "toxic")}
    )
    copies = marked.groupBy("digest", "part", "mask", "quality", "toxic").agg(
        F.count("*").alias("documents"), F.min("doc_id").alias("first_id")
    )
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first_id").asc_nulls_last())) == 1
    split = copies.withColumn("spared", first.cast("long")).select(
        "part",
        "quality",
        "toxic",
        F.inline(
            F.array(
                F.struct("mask", F.col("spared").alias("documents")),
                F.struct(F.col("mask").bitwiseOR(16).alias("mask"), (F.col("documents") - F.col("spared")).alias("documents")),
            )
        ),
    )
    cells = split.groupBy("part", "mask").agg(
        F.sum("documents").alias("documents"),
        F.sum(F.when(F.col("quality"), F.col("documents")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("documents")).otherwise(0)).alias("toxic"),
    )
    return cells.groupBy("part").agg(F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("cells"))


def _prefixes(spark: SparkSession, cells: DataFrame) -> DataFrame:
    before = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        return keep(spark.sql(FILTER_ORDERS_SQL, cells=cells), "filter-orders")
    finally:
        spark.conf.set(_ROW_LIMIT, before)


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of all 120 orders, per part of the corpus.

    The filters: A has under 200 words; B has fewer distinct words than half
    its words; C has more than 3 capitals in 100 characters; D holds one of
    ``#$%&*|``; E repeats the text of a document with a smaller doc_id.

    One row for each ``part`` (a ``lang`` value, null being an empty string),
    ``filter_order`` and ``step`` from 1, with numbers of documents: ``kept``
    after the step; ``removed`` by it; ``redundant``, which fail it but went
    earlier; ``unique_fails``, which fail no other filter; ``good_lost`` and
    ``toxic_lost``, removed here and labelled so; and ``shapley``, what the
    filter removes summed over all orders.

    A null text is empty.  Of rows that share text and smallest doc_id one
    counts as the first; a null doc_id comes last and has no labels.  Of
    repeated labels the largest counts.  An empty table gives no rows.  Other
    columns are ignored.
    """
    spark = documents.sparkSession
    prefixes = _prefixes(spark, keep(failure_cells(documents, labels), "filter-cells"))
    orders = prefixes.where("step = 5").select("part", F.col("prefix").alias("filter_order"))
    steps = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(5)))).withColumn(
        "prefix", F.expr("substr(filter_order, 1, step)")
    )
    return (
        steps.join(prefixes, ["part", "step", "prefix"])
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter")))
        .select(
            "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
        )
    )
