"""Mixing sources by temperature.

A source with a share p of the tokens gets the weight p ** exponent, divided by
the sum over all sources.  At exponent 1 sources keep their shares; towards 0
they become equal.  The exponent is found by bisection, as the smallest that
meets a limit on repetition or the one that meets a target entropy.

The mix takes each source in blocks.  Every pass over a block is a new
permutation of its documents, and the last pass stops when the block's part of
the token budget is used up.  The budget is the smallest that has every document
at least once, unless a smaller or larger one is given.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairwatch.llm.components import keep

BLOCK_DOCUMENTS = 10_000


def weigh(tokens: dict[int, tuple[float, float]], exponent: float) -> float:
    """Entropy of the weights, in bits.

    ``tokens`` has, for each size class, the number of sources and their mean tokens.
    """
    most = max(mean for _, mean in tokens.values())
    weights = [(n, (mean / most) ** exponent) for n, mean in tokens.values()]
    total = sum(n * w for n, w in weights)
    return -sum(n * w / total * math.log2(w / total) for n, w in weights)


def find_exponent(
    tokens: dict[int, tuple[float, float]], spread: float, max_passes: float | None = None, entropy: float | None = None
) -> float:
    """The smallest exponent from 0 to 1 within both limits: no source taken over ``max_passes`` times, and no more entropy than asked for.

    ``spread`` is the tokens of the largest source over those of the smallest.
    """
    low, high = 0.0, 1.0

    def fits(exponent: float) -> bool:
        # When the largest source is taken once, this is how often the smallest is.
        passes = spread ** (1 - exponent)
        return (max_passes is None or passes <= max_passes) and (entropy is None or weigh(tokens, exponent) <= entropy)

    if fits(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def mix_sources(
    documents: DataFrame,
    max_passes: float | None = 2.0,
    entropy: float | None = None,
    budget: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """The columns of ``documents`` with ``mix_weight``, ``mix_pass`` and ``mix_order``; one row per use of a document.

    ``mix_weight`` is the weight of the row's source, ``mix_pass`` counts the
    uses of a document from 0, and sorting by ``mix_order`` gives a random
    order of all rows.  ``budget`` is in tokens, counted as words; a document
    without words counts as one.  Without a budget no document is used more than
    ``max_passes`` times, rounded up.  A null source is a source of its own.
    Columns of ``documents`` may have any name, but ones called like the three
    new columns are left out.
    """
    size = F.greatest(F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^ \t-\r]+")), F.lit(1)).cast("long")
    given = documents.drop("mix_weight", "mix_pass", "mix_order")
    sized = given.select(
        F.struct("*").alias("row"), "doc_id", size.alias("words"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("origin")
    )
    sources = keep(sized.groupBy("origin").agg(F.sum("words").alias("total"), F.count("*").alias("documents")), "source-sizes")
    classes = sources.groupBy(F.floor(F.log2("total") * 64).alias("k")).agg(
        F.count("*"), F.avg("total"), F.min("total"), F.max("total")
    )
    classes = classes.collect()
    if not classes:
        return sized.selectExpr("row.*", "0D mix_weight", "0 mix_pass", "0L mix_order")
    tokens = {r[0]: (r[1], r[2]) for r in classes}
    largest = max(r[4] for r in classes)
    exponent = find_exponent(tokens, largest / min(r[3] for r in classes), max_passes, entropy)
    powers = sum(n * mean**exponent for n, mean in tokens.values())
    passes = F.pow(largest / F.col("total"), F.lit(1 - exponent))
    if budget is not None:
        passes *= budget / (largest ** (1 - exponent) * powers)
    elif max_passes is not None:
        passes = F.least(passes, F.lit(float(max(max_passes, 1))))
    wanted = sources.withColumn("mix_weight", F.pow("total", F.lit(exponent)) / powers).withColumn("passes", passes)
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("documents") / BLOCK_DOCUMENTS))
    placed = sized.join(wanted, "origin").withColumn("block", block)
    per_block = Window.partitionBy("origin", "block")
    last_pass = per_block.orderBy(F.xxhash64("doc_id", F.floor("passes"), F.lit(seed)), "doc_id")
    whole = F.floor("passes")
    before = F.sum("words").over(last_pass.rowsBetween(Window.unboundedPreceding, -1))
    room = (F.col("passes") - whole) * F.sum("words").over(per_block)
    uses = whole + (F.coalesce(before, F.lit(0)) + F.col("words") / 2 <= room).cast("long")
    return (
        placed.withColumn("uses", uses)
        .where("uses > 0")
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), (F.col("uses") - 1).cast("int"))))
        .withColumn("mix_order", F.xxhash64("doc_id", "mix_pass", F.lit(seed)))
        .select("row.*", "mix_weight", "mix_pass", "mix_order")
    )
