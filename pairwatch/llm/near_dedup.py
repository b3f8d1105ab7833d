"""Near-duplicate documents by MinHash bands and odd sketches.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more.  The steps:

1. One pass over the texts gives each document the size and digest of its set,
   ``BANDS`` keys of ``ROWS`` MinHash values each, and an odd sketch: a bitmap
   in which every MinHash value flips one bit.
2. Documents with equal sets become one class, so copies cost one row each.
3. Classes that share a band key are candidates.  A pair at similarity 0.75
   shares none of the 40 keys once in four million times.
4. Each class is first compared with one hub per key, then only pairs that this
   left in different components are, so a large group of near copies costs
   about one comparison per member.
5. The number of bits in which two odd sketches differ estimates the
   similarity; pairs far below the threshold go.
6. The rest are confirmed on the full shingle sets of their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwatch.llm.components import connect, keep
from pairwatch.llm.wordarrays import NOT_BLANK, find_words, gram_hashes, mix, pieces, whole_grams, word_hashes

SHINGLE = 5
PERCENT = 75
BANDS = 40
ROWS = 4
SAMPLES = 2048
#: Two bits per sample: flips then rarely cancel out, and fewer pairs below the threshold reach the exact check.
SKETCH_LONGS = 64
#: Pairs at similarity 0.75 differ in 806 of the 4096 bits on average, with a deviation of 29.  This is six deviations away.
MAX_DIFFERING_BITS = 978
#: The first longs of two sketches already rule most pairs out, with a limit as many deviations away.
FIRST_LONGS = 16
MAX_FIRST_BITS = 290

_SEEDS = (mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
_SIGNATURE = "doc_id long, n_shingles long, set_id string, bands array<long>, sketch array<long>"


def shingle_sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(distinct shingle hashes, bounds per text) for runs of texts.

    Words are lower-cased (A-Z) runs of non-blank characters.  A text of fewer
    than five words has its whole word sequence as its only shingle; a text
    without words, or null, has none.
    """
    for _, _, data, offsets in pieces(column):
        words = find_words(data, offsets, NOT_BLANK, lower=True)
        hashes = word_hashes(words)
        grams = gram_hashes(hashes, SHINGLE)[whole_grams(words, SHINGLE)]
        counts = np.diff(words.bounds)
        ends = np.cumsum(np.maximum(counts - SHINGLE + 1, 0))
        sets = []
        for first, n, end in zip(words.bounds, counts, ends):
            if n >= SHINGLE:
                sets.append(np.unique(grams[end - (n - SHINGLE + 1) : end]))
            else:
                sets.append(gram_hashes(hashes[first : first + n], n) + np.uint64(n) if n else hashes[:0])
        yield np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _samples(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``SAMPLES`` hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for first in range(0, len(values), 32):
        np.minimum(least, (values[first : first + 32, None] * _SEEDS).min(axis=0), out=least)
    return least


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for shingles, bounds in shingle_sets(batch.column(1)):
            sets = [shingles[i:j] for i, j in zip(bounds, bounds[1:])]
            least = np.array([_samples(s) for s in sets if len(s)], np.uint64).reshape(-1, SAMPLES)
            flips = mix(least ^ (_SEEDS.astype(np.uint64) << np.uint64(32)))
            parity = np.zeros((len(least), 64 * SKETCH_LONGS), np.uint8)
            for bits, own in zip(parity, flips % np.uint64(64 * SKETCH_LONGS)):
                bits[:] = np.bincount(own.astype(np.int64), minlength=len(bits)) & 1
            bands = _row_hashes(flips[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS))
            full = np.array([len(s) > 0 for s in sets])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(sets)),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).hexdigest() for s in sets]),
                    _lists(bands, full),
                    _lists(np.packbits(parity, axis=1).view(np.uint64), full),
                ],
                ["doc_id", "n_shingles", "set_id", "bands", "sketch"],
            )
            row += len(sets)


def _row_hashes(values: np.ndarray) -> np.ndarray:
    """One hash for each run of values on the last axis."""
    out = values[..., 0]
    for i in range(1, values.shape[-1]):
        out = mix(out ^ values[..., i] * np.uint64(0x9E3779B97F4A7C15))
    return out


def _lists(rows: np.ndarray, full: np.ndarray) -> pa.ListArray:
    """One list per text; texts without shingles get an empty one."""
    ends = np.cumsum(full * rows.shape[1])
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(np.ascontiguousarray(rows).ravel().view(np.int64))
    )


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = [
            [s[b[i] : b[i + 1]] for s, b in shingle_sets(batch.column(name)) for i in range(len(b) - 1)]
            for name in ("text_a", "text_b")
        ]
        linked = []
        for a, b in zip(*sides):
            common = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * common >= PERCENT * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def alike(one: Column, other: Column) -> Column:
    """Whether two sketches differ in so few bits that their texts may be linked.

    A term for each of the 64 longs would make a method that Java only interprets,
    many times slower.  So 16 of them are written out, and the pairs that these
    let through are compared in a loop.
    """
    first = sum(F.bit_count(one[i].bitwiseXOR(other[i])) for i in range(FIRST_LONGS))
    bits = F.zip_with(one, other, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return (first <= MAX_FIRST_BITS) & (F.aggregate(bits, F.lit(0), lambda total, n: total + n) <= MAX_DIFFERING_BITS)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    ``component_id`` is the smallest doc_id reachable over links and ``kept``
    marks that document.  A null or blank text has no shingles and stands
    alone.  ``doc_id`` must be unique and not null; other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    signed = keep(texts.mapInArrow(_signatures, _SIGNATURE), "near-signatures")
    classes = keep(
        signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "near-classes"
    )
    firsts = signed.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    def confirm(pairs: DataFrame) -> DataFrame:
        return pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").mapInArrow(
            _confirm, "a long, b long"
        )

    found = connect(
        firsts.select(F.col("doc_id").alias("node"), F.struct("bands", "sketch").alias("traits")),
        lambda traits: traits["bands"],
        lambda one, other: alike(one["sketch"], other["sketch"]),
        confirm,
    )
    component = F.coalesce("component", "first_id", "doc_id")
    return (
        signed.select("doc_id", "n_shingles", "set_id")
        .join(classes, "set_id", "left")
        .join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )
