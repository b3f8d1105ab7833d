"""Near-duplicate lines, with Spark SQL functions alone.

A line counts as its lower-cased words, which are runs of letters and digits.
Lines with equal words are one class.  Two classes are near copies when a tenth
of the longer one's words, or fewer, need editing.

An edit destroys at most three of a line's runs of three words, and only runs that
overlap.  So put the runs of every line in one fixed order, and take the first of them
until more are clear of each other than there may be edits: two near copies then share
one of those taken, and no pair of near copies is missed.  Runs that a sample shows to
be common come last in that order, so lines that merely share a popular passage rarely meet.

The runs travel in ``PASSES`` passes, each with its share of them.  What is left are the
runs that several classes have, and only their lines are read again to be compared.

An edit also flips at most two bits of a sketch in which every word flips one.
Candidates within that limit are confirmed by the edit distance of their words,
and of every connected group the first line stays.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairwatch.llm.components import components, keep

RUN = 3
MAX_EDIT_SHARE = 0.1
#: A line of fewer words has no near copy but itself: nine words may be ten with one missing.
FEWEST_WORDS = 9

#: One document in so many shows which runs are common, and so many of them are told apart.
SAMPLED = 64
COMMON_RUNS = 5000
_LATE = 1 << 62
#: Lines that allow more edits than this keep all 3 * edits + 1 runs; looking for fewer would take too long.
MOST_PLACED = 100
#: So many bits hold the place of a run in such a line.
PLACE = 10

PASSES = 4
#: With so many lines each line of a run is compared at a time before what is left meets in pairs.
MORE_HUBS = 16
#: More hubs are tried while a larger share of the lines compared with them are near copies.
WORTH_HUBS = 0.1


def words_of(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), "")


def as_letters(codes: Column) -> Column:
    """One letter per word, out of 16,384, so that an edit distance counts words; ``codes`` are the hashes of the words."""
    letters = F.transform(codes, lambda code: F.hex(code.bitwiseAND(F.lit(0x3FFF)) + F.lit(0x4E00)))
    return F.decode(F.unhex(F.array_join(letters, "")), "UTF-16BE")


def runs_of(words: Column) -> Column:
    """A number below 2**62 for each run of three words, in their order."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (RUN - 1), F.lit(0)))
    return F.transform(
        starts, lambda word, i: F.xxhash64(word, *(words[i + j] for j in range(1, RUN))).bitwiseAND(F.lit(_LATE - 1))
    )


def common_runs(lines: DataFrame) -> list[int]:
    """Runs that several lines of a sample have, the most frequent first."""
    sample = lines.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select(words_of(F.col("raw")).alias("words"))
    counts = sample.select(F.explode(F.array_distinct(runs_of(F.col("words")))).alias("run")).groupBy("run").count().where("count > 2")
    return [row.run for row in counts.orderBy(F.desc("count"), "run").limit(COMMON_RUNS).collect()]


def in_order(words: Column, common: list[int]) -> Column:
    """The runs of a line in the order that all lines share, each with its place in the last ``PLACE`` bits."""
    late = lambda run: F.when(run.isin(common), run.bitwiseOR(F.lit(_LATE))).otherwise(run)
    place = lambda i: i.cast("long").bitwiseAND(F.lit((1 << PLACE) - 1))
    placed = F.transform(runs_of(words), lambda run, i: F.shiftleft(F.shiftright(late(run), PLACE), PLACE).bitwiseOR(place(i)))
    return F.slice(F.sort_array(placed), 1, edits_of(F.size(words)) * RUN + 1)


def edits_of(n_words: Column) -> Column:
    """How many edits a near copy of a line may have; it may be the longer line, and a tenth of that is up to a ninth."""
    return F.floor(n_words / 9).cast("int")


def first_runs(ordered: Column, edits: Column) -> Column:
    """The runs of a line of which every near copy shares one: as many as no ``edits`` edits can all destroy."""

    def take(taken: Column, run: Column) -> Column:
        at = run.bitwiseAND(F.lit((1 << PLACE) - 1)).cast("int")
        clear = ~F.exists(taken["apart"], lambda other: F.abs(other - at) < RUN)
        apart = F.when(clear, F.array_append(taken["apart"], at)).otherwise(taken["apart"])
        more = F.struct(apart.alias("apart"), (taken["n"] + 1).alias("n"))
        return F.when(F.size(taken["apart"]) > edits, taken).otherwise(more)

    none = F.struct(F.array().cast("array<int>").alias("apart"), F.lit(0).alias("n"))
    needed = F.when(edits <= MOST_PLACED, F.aggregate(ordered, none, take, lambda taken: taken["n"])).otherwise(F.size(ordered))
    return F.array_distinct(F.transform(F.slice(ordered, 1, needed), lambda run: F.shiftright(run, PLACE)))


def sketch_of(codes: Column) -> Column:
    """256 bits in four numbers; every word flips one bit."""

    def part(which: int) -> Column:
        own = F.filter(codes, lambda code: code.bitwiseAND(F.lit(192)) == 64 * which)
        bit = lambda code: F.call_function("shiftleft", F.lit(1).cast("long"), code.bitwiseAND(F.lit(63)))
        return F.aggregate(own, F.lit(0).cast("long"), lambda bits, code: bits.bitwiseXOR(bit(code)))

    return F.struct(*(part(which).alias(f"part{which}") for which in range(4)))


def most_edits(one: Column, other: Column) -> Column:
    """How many words may need editing between near copies of so many words."""
    return (F.greatest(one, other) * MAX_EDIT_SHARE).cast("int")


def maybe_near(one: Column, other: Column) -> Column:
    """False for lines whose lengths or sketches rule out that they are near copies."""
    most = most_edits(one["n_words"], other["n_words"])
    flipped = sum(F.bit_count(one["sketch"][part].bitwiseXOR(other["sketch"][part])) for part in (f"part{i}" for i in range(4)))
    return (F.abs(one["n_words"] - other["n_words"]) <= most) & (flipped <= 2 * most)


def shared_runs(lines: DataFrame) -> DataFrame:
    """(key, node, size) for the runs that ``size`` > 1 of the classes have; ``lines`` (node, runs) may repeat a class."""
    keyed = lines.select("node", F.explode("runs").alias("key"))

    def shared(own_pass: int) -> DataFrame:
        own = keyed.where(F.pmod("key", F.lit(PASSES)) == own_pass).distinct()
        return keep(own.withColumn("size", F.count("*").over(Window.partitionBy("key"))).where("size > 1"), "line-shared-runs")

    return reduce(DataFrame.union, map(shared, range(PASSES)))


def confirm(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The near copies among pairs (a, b) of the classes (node, letters)."""
    letters = classes.select("node", "letters")
    sides = pairs.join(letters.toDF("a", "one"), "a").join(letters.toDF("b", "other"), "b")
    most = most_edits(F.length("one"), F.length("other"))
    # With a limit the distance is -1 beyond it, and far fewer cells are worked out.
    return sides.where(F.call_function("levenshtein", F.col("one"), F.col("other"), most) >= 0).drop("one", "other")


def with_hubs(rows: DataFrame, hubs: int, order: Column) -> DataFrame:
    """(one, other) for every line and each of the ``hubs`` lines that come first in ``order`` under its run."""
    of_run = Window.partitionBy("key").orderBy(order, "line.node")
    whole = of_run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.array(*(F.nth_value("line", i + 1).over(whole) for i in range(hubs)))
    ahead = rows.select(F.col("line").alias("one"), first.alias("hubs"))
    apart = lambda hub: (hub["component"] != F.col("one.component")) & maybe_near(F.col("one"), hub)
    return ahead.select("one", F.explode(F.filter("hubs", apart)).alias("other"))


def all_pairs(rows: DataFrame) -> DataFrame:
    """(one, other) for all lines of each run that may be near copies."""
    pairs = rows.toDF("key", "one").join(rows.toDF("key", "other"), "key")
    return pairs.where("one.node < other.node and one.component <> other.component").where(maybe_near(F.col("one"), F.col("other"))).drop("key")


def near_groups(met: DataFrame, classes: DataFrame) -> DataFrame:
    """(node, component) for the classes (node, letters, sketch) that share a run in ``met``; near copies connect them.

    Comparing all lines of a run would cost the square of their number.  So each is
    first compared with one hub, the line that meets most others.  After that only
    lines in different components can still matter.  They are compared with more
    hubs, drawn anew each time, as long as many of these turn out to be near copies:
    then the components of a large group soon grow together.  What is left meets in pairs.
    """
    reach = met.groupBy("node").agg(F.sum("size").alias("reach"))
    traits = classes.select("node", F.length("letters").alias("n_words"), "sketch").join(reach, "node")
    lines = keep(traits.withColumn("component", F.col("node")), "line-components")
    of_run = Window.partitionBy("key")
    apart = F.min("line.component").over(of_run) < F.max("line.component").over(of_run)
    for turn in count():
        rows = met.join(lines.select("node", F.struct(*lines.columns).alias("line")), "node").select("key", "line")
        rows = rows.withColumn("apart", apart).where("apart").drop("apart")
        in_pairs = turn > 1 and near <= compared * WORTH_HUBS
        if in_pairs:
            met_lines = all_pairs(rows)
        elif turn:
            met_lines = with_hubs(rows, MORE_HUBS, F.xxhash64("line.node", F.lit(turn)))
        else:
            met_lines = with_hubs(rows, 1, F.desc("line.reach"))
        a, b = F.least("one.node", "other.node").alias("a"), F.greatest("one.node", "other.node").alias("b")
        pairs = met_lines.select(a, b, F.col("one.component").alias("from"), F.col("other.component").alias("to"))
        pairs = keep(pairs.dropDuplicates(["a", "b"]), "line-pairs")
        links = keep(confirm(pairs, classes).select(F.col("from").alias("a"), F.col("to").alias("b")), "line-links")
        compared, near = pairs.count(), links.count()
        if near:
            merged = components(classes.sparkSession, links).toDF("component", "whole")
            whole = F.coalesce("whole", "component").alias("component")
            lines = keep(lines.join(merged, "component", "left").select("node", "n_words", "sketch", "reach", whole), "line-components")
        if in_pairs:
            break
    return lines.select("node", "component")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, n_lines, removed) for every document; ``removed`` has the numbers, from 0, of lines to drop.

    Of lines that are near copies of each other, directly or through others,
    the one with the smallest (doc_id, number) stays.  Lines without words always
    stay.  Two lines are near copies when a tenth of the longer one's words, or
    fewer, need editing.  A null text is one empty line.  ``doc_id`` must be unique and not
    null; other columns are ignored.
    """
    lines = documents.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("line", "raw"))
    words = lines.select("doc_id", "line", words_of(F.col("raw")).alias("words"))
    ordered = words.select(
        "doc_id",
        "line",
        F.xxhash64("words").alias("node"),
        F.size("words").alias("n_words"),
        edits_of(F.size("words")).alias("edits"),
        F.when(F.size("words") >= FEWEST_WORDS, in_order(F.col("words"), common_runs(lines))).alias("ordered"),
    )
    runs = first_runs(F.col("ordered"), F.col("edits")).alias("runs")
    hashed = keep(ordered.select("doc_id", "line", "node", "n_words", runs), "line-runs")
    classes = keep(
        hashed.where("n_words > 0").groupBy("node").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("copies")),
        "line-classes",
    )
    met = shared_runs(hashed)
    firsts = classes.join(met, "node", "left_semi").select("node", "first.doc_id", "first.line")
    compared = lines.join(firsts, ["doc_id", "line"]).dropDuplicates(["node"]).select("node", words_of(F.col("raw")).alias("words"))
    codes = compared.select("node", F.transform("words", lambda word: F.hash(word)).alias("codes"))
    traits = codes.select("node", as_letters(F.col("codes")).alias("letters"), sketch_of(F.col("codes")).alias("sketch"))
    found = near_groups(met, keep(traits, "line-letters"))
    grouped = classes.join(found, "node", "left").where("copies > 1 or component is not null")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    stays = grouped.groupBy("component").agg(F.min("first").alias("stays"))
    verdicts = grouped.join(stays, "component").select("node", "stays")
    gone = F.col("stays") != F.struct("doc_id", "line")
    return (
        hashed.join(verdicts, "node", "left")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_lines"), F.array_sort(F.collect_list(F.when(gone, F.col("line")))).alias("removed"))
    )
