"""Near-duplicate documents by SimHash, joined through the Golay code.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's three-word shingles.  Documents are linked when their fingerprints differ
in two bits or fewer.  The steps:

1. Documents with one fingerprint become one class, so copies cost one row each.
2. A fingerprint is cut into three segments.  Two errors leave one segment
   intact, and the segments can be put in a ring so that a segment with one
   error at most follows it.
3. The Golay code has a codeword within three bits of every 23-bit word.  For a
   word one bit away that codeword is within four bits, and no word has more
   than six that near.  So one side of the join has the intact segment with the
   nearest codeword of the next one, the other side has it with all near
   codewords, and no link is missed.
4. Candidates are confirmed by counting the bits that differ.

A large group of near copies can put thousands of fingerprints under one key.
Comparing them all would cost the square of their number.  They are linked
through their neighbours instead: two fingerprints that differ in two bits both
have the one between them, one bit from each, as a neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwatch.llm.components import components, keep
from pairwatch.llm.wordarrays import LOWER

SHINGLE = 3
SEED = 42
MAX_DIFFERING_BITS = 2
#: First bit and number of bits of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: A key with more fingerprints is not joined; their neighbours are counted instead.
JOINED_PER_KEY = 64

#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b110001110101
LENGTH = 23
CHECK_BITS = 11


def _remainders(words: np.ndarray) -> np.ndarray:
    """What is left of each word after division by the generator: 0 for codewords."""
    left = words.copy()
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        left ^= (left >> bit & 1) * (GENERATOR << (bit - CHECK_BITS))
    return left


def _errors(weight: int) -> np.ndarray:
    return np.array([sum(1 << bit for bit in bits) for bits in combinations(range(LENGTH), weight)], np.int64)


def _near_errors() -> np.ndarray:
    """For each remainder, the patterns of up to four errors that leave it: the lightest first, six columns.

    The lightest has three errors or fewer.  Where it has three, five patterns
    of four errors leave the same remainder; otherwise the row repeats its first.
    """
    lightest = np.concatenate([_errors(weight) for weight in range(4)])
    table = np.empty((1 << CHECK_BITS, 6), np.int64)
    table[_remainders(lightest)] = lightest[:, None]
    fours = _errors(4)
    fours = fours[np.argsort(_remainders(fours), kind="stable")]
    table[_remainders(fours[::5]), 1:] = fours.reshape(-1, 5)
    return table


NEAR_ERRORS = _near_errors()


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Numbers of the codewords within four bits of each 23-bit word, the nearest first, six columns with repeats."""
    return (words[:, None] ^ NEAR_ERRORS[_remainders(words)]) >> CHECK_BITS


def fingerprint(text: str | None) -> int:
    """64 majority bits over the hashes of all three-word shingles, repeats included; 0 without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    size = min(SHINGLE, len(words))
    starts = np.concatenate([[0], ends])[: len(words) - size + 1].tolist()
    hashed = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())]
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashed), 1 << 16):
        part = np.array(hashed[first : first + (1 << 16)], "<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashed), bitorder="little").tobytes(), "little", signed=True)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])


def _keys(near: bool):
    """Rows (fingerprint) to (key, fingerprint), with the nearest codewords alone or with all near ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            parts = [(prints.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << n) - 1) for at, n in SEGMENTS]
            for i, intact in enumerate(parts):
                codes = near_codewords(parts[(i + 1) % len(parts)])
                # Where one codeword alone is near, the row repeats it.
                stays = np.ones(codes.shape, bool)
                stays[:, 1:] = codes[:, 1:] != codes[:, :1]
                codes, stays = (codes, stays) if near else (codes[:, :1], stays[:, :1])
                keys = (i << 60) + (intact[:, None] << 12) + codes
                owner = np.repeat(prints, codes.shape[1]).reshape(codes.shape)
                yield pa.RecordBatch.from_arrays([pa.array(keys[stays]), pa.array(owner[stays])], ["key", "fingerprint"])

    return run


def _neighbour_links(crowded: DataFrame) -> DataFrame:
    """Links (a, b) that connect all pairs of ``crowded`` fingerprints with two differing bits or fewer."""
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.expr("fingerprint").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))
    around = crowded.select("fingerprint", F.explode(F.concat(F.array("fingerprint"), flips)).alias("between"))
    # At most 65 fingerprints are within one bit of another.
    groups = around.groupBy("between").agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1")
    return groups.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b")


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between different ``fingerprint`` values that connect all pairs within two bits of each other."""
    kind = "key long, fingerprint long"
    nearest = keep(prints.mapInArrow(_keys(False), kind), "fingerprint-keys")
    crowded_keys = nearest.groupBy("key").count().where(F.col("count") > JOINED_PER_KEY).select("key")
    near = prints.mapInArrow(_keys(True), kind)
    crowded = near.join(crowded_keys, "key", "left_semi").select("fingerprint").distinct()
    sparse = nearest.join(crowded_keys, "key", "left_anti")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Each link is found from both of its ends; one is enough.
    joined = (
        sparse.toDF("key", "a").join(near.toDF("key", "b"), "key").where((F.col("a") < F.col("b")) & (differing <= MAX_DIFFERING_BITS))
    )
    return joined.select("a", "b").union(_neighbour_links(crowded)).distinct()


def simhash_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Words are lower-cased (A-Z) runs of non-blank characters.  A text of fewer
    than three words has its whole word sequence as its only shingle.  Texts
    without words, and null, have fingerprint 0 and are linked like others.
    ``component_id`` is the smallest doc_id reachable over links.  ``doc_id``
    must be unique and not null; other columns are ignored.
    """
    signed = keep(documents.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    classes = keep(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    links = fingerprint_links(classes.select("fingerprint"))
    by_document = links.join(classes.toDF("a", "first_a"), "a").join(classes.toDF("b", "first_b"), "b")
    found = components(documents.sparkSession, by_document.select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    named = classes.join(found.toDF("first_id", "component"), "first_id", "left")
    named = named.select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return signed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
