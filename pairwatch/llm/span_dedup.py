"""Removal of word sequences that an earlier document already has.

A window is a run of 13 words of one document.  A word goes when a window that
covers it also starts in a document with a smaller doc_id.

Shipping every window would multiply the text by 13.  Instead, each window has
a minimiser, the smallest hash among its word pairs.  Consecutive windows with
the same minimiser travel as one packed string to the bucket of that minimiser.
Equal windows have equal minimisers, so they meet in one bucket, where sorting
finds them and their words confirm it.

Even so the packed strings are about three times the text.  They travel in
``PASSES`` passes, each with its share of the buckets, so disks hold only that
share at a time.

Windows of a popular passage are combined before they travel: of the documents
that one task reads together, only the smallest doc_id sends them.  A bucket
that is still too large for memory is dealt again by whole windows, so that
only equal windows stay together.  Where even those are too many for memory,
Spark aggregates them, window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwatch.llm.components import keep
from pairwatch.llm.wordarrays import NOT_BLANK, find_words, gram_hashes, pieces, whole_grams, word_hashes

WINDOW = 13
MINIMISER_WORDS = 2
BUCKETS = 1 << 24
PASSES = 2
CHUNK_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20
SPELLED_ROWS = 1 << 14

#: ``words`` holds a packed run of windows, or null where the words from ``first`` up to ``last`` are known to go.
_ROW = "bucket int, doc_id long, first int, last int, words string"
_NAMES = ["bucket", "doc_id", "first", "last", "words"]


def _known(doc_ids: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    """Rows for the windows of ``doc_ids`` that start at words ``first``; neighbours merge."""
    new = np.ones(len(first), bool)
    new[1:] = (np.diff(first) != 1) | (np.diff(doc_ids) != 0)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(first))[: len(begin)] - 1
    ids = doc_ids[begin]
    return pa.RecordBatch.from_arrays(
        [
            pa.array((ids % BUCKETS).astype(np.int32)),
            pa.array(ids),
            pa.array(first[begin].astype(np.int32)),
            pa.array((first[end] + WINDOW).astype(np.int32)),
            pa.nulls(len(ids), pa.string()),
        ],
        _NAMES,
    )


def _least_in_each(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _pack(minimiser_words: int, own_pass: int):
    """Rows (doc_id, first, text) to packed runs of windows with one minimiser, for the buckets of one pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            offset = batch.column(1).to_numpy(zero_copy_only=False)
            for row, _, data, offsets in pieces(batch.column(2)):
                words = find_words(data, offsets, NOT_BLANK, lower=False)
                hashes = word_hashes(words)
                windows = gram_hashes(hashes, WINDOW)
                text = words.text_of_word()[: len(windows)]
                owner = ids[row + text]
                _, same = np.unique(windows, return_inverse=True)
                smallest = np.full(same.max() + 1 if len(same) else 0, np.iinfo(np.int64).max)
                inside = whole_grams(words, WINDOW)
                np.minimum.at(smallest, same[inside], owner[inside])
                local = inside & (owner > smallest[same])
                place = np.arange(len(windows)) - words.bounds[text] + offset[row + text]
                if own_pass == 0:
                    yield _known(owner[local], place[local])

                at = np.flatnonzero(inside & ~local)
                if not len(at):
                    continue
                least = _least_in_each(gram_hashes(hashes, minimiser_words), WINDOW - minimiser_words + 1)[at]
                new = np.ones(len(at), bool)
                new[1:] = (np.diff(at) != 1) | (least[1:] != least[:-1]) | (text[at[1:]] != text[at[:-1]])
                begin = at[new]
                end = at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)] + WINDOW
                bucket = least[new] % np.uint64(BUCKETS)
                now = bucket % np.uint64(PASSES) == own_pass
                begin, end, bucket = begin[now], end[now], bucket[now]
                tokens = [w for i, j in zip(offsets, offsets[1:]) for w in data[i:j].split()]
                packed = [b" ".join(tokens[i:j]) for i, j in zip(begin.tolist(), end.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(bucket.astype(np.int32)),
                        pa.array(owner[begin]),
                        pa.array(place[begin].astype(np.int32)),
                        pa.nulls(len(begin), pa.int32()),
                        pa.array(packed, pa.binary()).cast(pa.string()),
                    ],
                    _NAMES,
                )

    return run


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find repeated windows in rows that arrive ordered by bucket.

    Whole buckets are judged together.  Rows of a bucket larger than
    ``BUCKET_BYTES`` pass on as they are.
    """
    held, size, too_large = [], 0, None
    for batch in batches:
        known = pc.is_null(batch["words"])
        yield batch.filter(known)
        batch = batch.filter(pc.invert(known))
        if too_large is not None:
            same = pc.equal(batch["bucket"], too_large)
            yield batch.filter(same)
            batch = batch.filter(pc.invert(same))
        if not len(batch):
            continue
        held.append(batch)
        size += batch["words"].nbytes
        if size < CHUNK_BYTES:
            continue
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        last = pc.index(rows["bucket"], rows["bucket"][-1]).as_py()
        if last:
            yield _repeats(rows.slice(0, last))
            rows = rows.slice(last)
        held, size = [rows], rows["words"].nbytes
        if size > BUCKET_BYTES:
            too_large, held, size = rows["bucket"][0], [], 0
            yield rows
    if held:
        yield _repeats(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def _repeats(rows: pa.RecordBatch) -> pa.RecordBatch:
    """The windows of packed rows that a smaller doc_id has too."""
    _, _, data, offsets = next(pieces(rows["words"], 1 << 62))
    words = find_words(data, offsets, NOT_BLANK, lower=False)
    windows = gram_hashes(word_hashes(words), WINDOW)
    text = words.text_of_word()[: len(windows)]
    owner = rows["doc_id"].to_numpy()[text]
    at = np.flatnonzero(whole_grams(words, WINDOW))
    at = at[np.argsort(windows[at], kind="stable")]
    equal = windows[at[1:]] == windows[at[:-1]]
    at = np.sort(at[np.append(equal, False) | np.append([False], equal)]) if len(at) else at
    smallest: dict[bytes, int] = {}
    spelled = [data[i:j] for i, j in zip(words.starts[at].tolist(), words.ends[at + WINDOW - 1].tolist())]
    for window, doc_id in zip(spelled, owner[at].tolist()):
        if smallest.setdefault(window, doc_id) > doc_id:
            smallest[window] = doc_id
    gone = at[owner[at] > np.fromiter(map(smallest.__getitem__, spelled), np.int64, len(spelled))]
    return _known(owner[gone], gone - words.bounds[text[gone]] + rows["first"].to_numpy()[text[gone]])


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, first, words) to one row per window, with its words."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        offset = batch.column(1).to_numpy()
        for row, _, data, offsets in pieces(batch.column(2)):
            words = find_words(data, offsets, NOT_BLANK, lower=False)
            text = words.text_of_word()
            windows = np.flatnonzero(whole_grams(words, WINDOW))
            for i in range(0, len(windows), SPELLED_ROWS):
                at = windows[i : i + SPELLED_ROWS]
                ends = words.ends[at + WINDOW - 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[row + text[at]]),
                        pa.array((at - words.bounds[text[at]] + offset[row + text[at]]).astype(np.int32)),
                        pa.array([data[a:b] for a, b in zip(words.starts[at].tolist(), ends.tolist())], pa.binary()),
                    ],
                    ["doc_id", "first", "spelled"],
                )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _known(batch["doc_id"].to_numpy(), batch["first"].to_numpy())


def _aggregate(rows: DataFrame) -> DataFrame:
    """The windows of packed rows that a smaller doc_id has too, however often one window occurs."""
    windows = rows.mapInArrow(_spell, "doc_id long, first int, spelled binary")
    owners = windows.groupBy("spelled").agg(F.min("doc_id").alias("smallest"), F.max("doc_id").alias("largest"))
    gone = windows.join(owners.where("smallest < largest"), "spelled").where("doc_id > smallest")
    # In order, so that neighbours merge.
    gone = gone.select("doc_id", "first").repartition("doc_id").sortWithinPartitions("doc_id", "first")
    return keep(gone.mapInArrow(_merge, _ROW), "repeated-spans")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            words = (text.as_py() or "").encode().split()
            stay = np.ones(len(words), bool)
            for span in spans.as_py() or ():
                stay[span["first"] : span["last"]] = False
            counts.append(len(words))
            removed.append(len(words) - int(stay.sum()))
            kept.append(b" ".join(words if stay.all() else [words[i] for i in np.flatnonzero(stay)]).decode())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def _sweep(rows: DataFrame, minimiser_words: int) -> DataFrame:
    def judged(own_pass: int) -> DataFrame:
        packed = rows.mapInArrow(_pack(minimiser_words, own_pass), _ROW)
        return keep(packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_judge, _ROW), "repeated-spans")

    return reduce(DataFrame.union, map(judged, range(PASSES)))


def remove_repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every document; ``text`` has the words that stay, one space apart.

    Words are runs of non-blank characters, unchanged.  Windows are judged on
    the input, so removing one never brings back or saves another.  A null
    text has no words.  ``doc_id`` must be unique and not null; other columns
    are ignored.
    """
    texts = documents.select("doc_id", "text")
    found = _sweep(texts.select("doc_id", F.lit(0).alias("first"), "text"), MINIMISER_WORDS)
    known = found.where("words is null")
    for judge in (lambda rows: _sweep(rows, WINDOW), _aggregate):
        open_rows = found.where("words is not null").select("doc_id", "first", "words")
        if open_rows.isEmpty():
            break
        found = judge(open_rows)
        known = known.union(found.where("words is null"))
    spans = known.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, text string"
    )
