"""Benchmark passages in training documents, found by winnowing.

Words are lower-cased runs of letters, digits and characters outside ASCII.  A
window is ten consecutive words of a benchmark item; a shorter item is one
window.  Winnowing keeps the smallest hash of five words among each six
neighbouring ones.  Any ten words shared by an item and a document then share a
kept hash, so a join of the kept hashes misses no window.  The words around
each match are compared as text afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwatch.llm.components import keep
from pairwatch.llm.wordarrays import LETTER_OR_DIGIT, LOWER, find_words, gram_hashes, pieces, word_hashes

WINDOW = 10
GRAM = 5

_TO_WORDS = bytes(b if inside else 32 for b, inside in zip(LOWER, (LETTER_OR_DIGIT[b] for b in LOWER)))


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of one text, in order."""
    return (text or "").encode().translate(_TO_WORDS).split()


def _winnowed(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest of each ``width`` neighbours; the last of equal ones."""
    if len(grams) < width:
        return np.empty(0, np.int64)
    near = np.lib.stride_tricks.sliding_window_view(grams[::-1], width)
    return len(grams) - 1 - np.unique(near.argmin(axis=1) + np.arange(len(near)))


def _fingerprints(short_lengths: tuple[int, ...]):
    """Rows (id, text) to (id, size, hash): kept hashes of texts, and hashes of all runs as long as a short item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in pieces(batch.column(1)):
                words = find_words(data, offsets, LETTER_OR_DIGIT, lower=True)
                hashes = word_hashes(words)
                text = words.text_of_word()
                for size in (WINDOW, *short_lengths):
                    gram = GRAM if size == WINDOW else size
                    grams = gram_hashes(hashes, gram)
                    at = _winnowed(grams, WINDOW - GRAM + 1) if size == WINDOW else np.arange(len(grams))
                    at = at[text[at] == text[at + gram - 1]]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(row + text[at])),
                            pa.array(np.full(len(at), size, np.int32)),
                            pa.array(grams[at].view(np.int64)),
                        ],
                        ["id", "size", "hash"],
                    )

    return run


def _windows(words: list[bytes]) -> list[bytes]:
    size = min(WINDOW, len(words))
    return [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] if words else []


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the items it may hold."""
    for batch in batches:
        counts, hit_counts, found, spans = [], [], [], []
        for text, items in zip(batch["text"], batch["items"]):
            items = items.as_py()
            words = words_of(text.as_py())
            hit = np.zeros(len(words), bool)
            own = set()
            wanted: dict[bytes, set] = {}
            for item in items or ():
                for window in _windows(words_of(item["text"])):
                    wanted.setdefault(window, set()).add(item["item_id"])
            for size in {window.count(b" ") + 1 for window in wanted}:
                for i in range(len(words) - size + 1):
                    ids = wanted.get(b" ".join(words[i : i + size]))
                    if ids:
                        hit[i : i + size] = True
                        own |= ids
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
            counts.append(len(words))
            hit_counts.append(int(hit.sum()))
            found.append(sorted(own))
            spans.append([{"first": int(a), "last": int(b)} for a, b in edges.reshape(-1, 2)])
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(counts, pa.int64()),
                pa.array(hit_counts, pa.int64()),
                pa.array(found, pa.list_(pa.string())),
                pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
            ],
            ["doc_id", "n_words", "n_hit", "items", "spans"],
        )


def _short_lengths(benchmark: DataFrame) -> tuple[int, ...]:
    """Word counts below a window that items have; at most nine numbers."""
    lower = F.lower("text")
    words: Column = F.regexp_count(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    return tuple(sorted(r[0] for r in benchmark.select(words).distinct().where(words.between(1, WINDOW - 1)).collect()))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items, spans) for every document.

    ``items`` lists the ids, as sorted strings, of benchmark items with a
    window in the document; ``spans`` are the hit words as ranges (first
    included, last not) and ``n_hit`` counts them.  Null texts have no words,
    and items without words hit nothing.  Copies of items, repeated ids and
    other columns are allowed in ``benchmark``, and a null id counts as an
    empty string; ``doc_id`` must be unique and not null.
    """
    texts = documents.select("doc_id", "text")
    name = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(name, "text").where("text is not null")
    items = items.withColumn("item", F.xxhash64("item_id", "text"))
    lengths = _short_lengths(items)
    kind = "id long, size int, hash long"
    wanted = keep(items.select("item", "text").mapInArrow(_fingerprints(lengths), kind).distinct(), "benchmark-hashes")
    hashes = texts.mapInArrow(_fingerprints(lengths), kind).toDF("doc_id", "size", "hash")
    matches = hashes.join(wanted.withColumnRenamed("id", "item"), ["size", "hash"]).select("doc_id", "item").distinct()
    candidates = (
        matches.join(items, "item").groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "text")).alias("items"))
    )
    return texts.join(candidates, "doc_id", "left").mapInArrow(
        _extend,
        "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<first:int,last:int>>",
    )
