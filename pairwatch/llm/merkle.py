"""Document fingerprints as Merkle trees.

A text splits into sections at line breaks and each section into paragraphs,
which end at a full stop or after 60 characters.  A paragraph's digest is a hash
of its characters, a section's is a hash of its paragraphs' digests, and the
root is a hash of the sections' digests.  Equal roots mean equal texts.  Where
roots differ, the sections and paragraphs whose digests differ are the edits.

Everything here is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARAGRAPHS = r"(?s)[^.]{1,60}\.*|\.+"


def merkle_tree(text: Column) -> Column:
    """The digests of a text's paragraphs, as one list per section; a null text is empty."""
    sections = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    return F.transform(
        sections,
        lambda section: F.transform(F.regexp_extract_all(section, F.lit(PARAGRAPHS), F.lit(0)), lambda p: F.xxhash64(p)),
    )


def fingerprint(tree: Column) -> Column:
    """A tree as text: the root in 64 hex digits, then for each section ``/`` and six digits per paragraph."""
    sections = F.array_join(F.transform(tree, lambda section: F.hex(F.xxhash64(section))), "")
    short = F.transform(
        tree,
        lambda section: F.array_join(
            F.transform(section, lambda digest: F.lower(F.lpad(F.hex(digest.bitwiseAND(F.lit(0xFFFFFF))), 6, "0"))), ""
        ),
    )
    return F.concat(F.sha2(sections, 256), F.lit("/"), F.array_join(short, "/"))


def likeness(one: Column, other: Column) -> Column:
    """The share of paragraphs that two trees have in common, from 0 to 1; two empty texts are alike."""
    a, b = F.array_distinct(F.flatten(one)), F.array_distinct(F.flatten(other))
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(2 * F.size(F.array_intersect(a, b)) / both)


def edited_sections(one: Column, other: Column) -> Column:
    """Numbers, from 0, of the sections of the first tree that the second lacks."""
    return F.filter(
        F.sequence(F.lit(0), F.size(one) - 1), lambda i: ~F.array_contains(other, F.element_at(one, (i + 1).cast("int")))
    )


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``documents`` with ``next_<column>`` from the row with the next larger doc_id; the last row gets the first one's.

    Rows are dealt by ranges of doc_id, as many as there are shuffle
    partitions, and each range also holds the first row of the range after it.
    ``doc_id`` must be unique and not null.
    """
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)]
    cuts = documents.agg(F.percentile_approx("doc_id", steps or [0.5], 100 * ranges)).first()[0] or []
    part = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda cut: cut <= F.col("doc_id")))
    dealt = documents.withColumns({"_part": part, "_guest": F.lit(False)})
    firsts = sorted(tuple(r) for r in dealt.groupBy("_part").agg(F.min("doc_id")).collect())
    if not firsts:
        return documents.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    host = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    hosts = F.create_map(*(F.lit(x) for pair in host.items() for x in pair))
    guests = documents.where(F.col("doc_id").isin(list(host))).withColumns(
        {"_part": hosts[F.col("doc_id")], "_guest": F.lit(True)}
    )
    order = Window.partitionBy("_part").orderBy("_guest", "doc_id")
    return (
        dealt.union(guests)
        .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
        .where("not _guest")
        .drop("_part", "_guest")
    )


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with the likeness of both and of the next document.

    The copy has the last half of the document's characters replaced by as
    many from the start of the next document.  Columns: ``doc_id``,
    ``n_chars``, ``edited`` (the copy), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next`` and ``changed``, the
    numbers of the edited sections.  A null text is empty.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts.withColumn("tree", merkle_tree(F.col("text"))), ["text", "tree"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "tree", "next_tree", edited.alias("edited"))
    rows = rows.withColumn("edited_tree", merkle_tree(F.col("edited")))
    return rows.select(
        "doc_id",
        "n_chars",
        "edited",
        fingerprint(F.col("tree")).alias("fingerprint"),
        fingerprint(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("tree"), F.col("edited_tree")).alias("near_edited"),
        likeness(F.col("tree"), F.col("next_tree")).alias("near_next"),
        edited_sections(F.col("tree"), F.col("edited_tree")).alias("changed"),
    )
