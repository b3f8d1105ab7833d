"""Document quality by supervised subword embeddings.

Words, neighbouring word pairs and byte trigrams hash to rows of a learned
table.  A document is the mean of its rows, and a softmax over that mean gives
the odds of a good document.  numpy trains table and output layer together by
stochastic gradient descent on a bounded sample of labelled documents.

The mean comes before the output layer, so scoring needs one number per table
row: how far it moves the odds.  A text is scored by one look-up per feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwatch.llm.wordarrays import NOT_BLANK, find_words, gram_hashes, pieces, word_hashes

BUCKETS = 1 << 14
DIMENSIONS = 16
SAMPLE = 4000


def _features(column: pa.Array) -> Iterator[tuple[list[np.ndarray], list[np.ndarray]]]:
    """Two kinds of feature for runs of texts: buckets of each kind and their bounds per text.

    Kinds are words with the word pairs that start there, and byte trigrams.
    All pairs of a word with itself are one feature, as they tell of repetition.
    """
    for _, _, data, offsets in pieces(column):
        words = find_words(data, offsets, NOT_BLANK, lower=False)
        hashes = word_hashes(words)
        pairs = np.append(gram_hashes(hashes, 2), hashes[-1:])
        pairs[:-1][hashes[1:] == hashes[:-1]] = 0
        spelled = np.empty(2 * len(hashes), np.int64)
        spelled[::2] = hashes >> np.uint64(50)
        spelled[1::2] = pairs >> np.uint64(50)
        raw = np.frombuffer(data, np.uint8).astype(np.uint32)
        codes = raw.copy()
        codes[1:] |= raw[:-1] << np.uint32(8)
        codes[2:] |= raw[:-2] << np.uint32(16)
        codes *= np.uint32(2654435761)
        yield [spelled, (codes >> np.uint32(18)).astype(np.int64)], [2 * words.bounds, offsets]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum per text; zero for texts without values."""
    out = np.zeros(len(bounds) - 1)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full])
    return out


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, buckets, counts) of each text."""
    for batch in batches:
        buckets, counts = [], []
        for kinds, bounds in _features(batch.column(1)):
            for d in range(len(bounds[0]) - 1):
                own = [codes[b[d] : b[d + 1]] for codes, b in zip(kinds, bounds)]
                bag = np.bincount(np.concatenate(own), minlength=BUCKETS)
                buckets.append(np.flatnonzero(bag).astype(np.int16))
                counts.append(bag[buckets[-1]].astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(buckets, pa.list_(pa.int16())), pa.array(counts, pa.list_(pa.float32()))],
            ["label", "buckets", "counts"],
        )


def train(bags: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = 12, rate: float = 40.0) -> np.ndarray:
    """How far each bucket moves the log-odds of label 1; the last number is the bias."""
    rng = np.random.default_rng(0)
    table = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    steps = epochs * -(-len(bags) // 64)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for first in range(0, len(bags), 64):
            chosen = [bags[i] for i in order[first : first + 64]]
            seen = np.zeros((len(chosen), BUCKETS), np.float32)
            for row, (_, buckets, counts) in zip(seen, chosen):
                row[buckets] = counts / max(counts.sum(), 1)
            hidden = seen @ table
            odds = hidden @ output + bias
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), [label for label, _, _ in chosen]] -= 1
            error /= len(chosen)
            now = 1 - step / steps
            table -= rate * now * (seen.T @ (error @ output.T))
            output -= 0.5 * now * (hidden.T @ error)
            bias -= 0.5 * now * error.sum(axis=0)
            step += 1
    return np.append(table @ (output[:, 1] - output[:, 0]), bias[1] - bias[0])


def learn_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Train on up to ``sample`` documents, drawn by a hash of their ids among ``labels`` (doc_id, label 0 or 1).

    Without labels every document scores one half.
    """
    drawn = labels.where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(drawn), "doc_id")
        .select(F.col("label").cast("int"), "text")
        .mapInArrow(_bags, "label int, buckets array<short>, counts array<float>")
        .toArrow()
    )
    label, buckets, counts = rows.columns
    bags = [(y.as_py(), b.values.to_numpy(), n.values.to_numpy()) for y, b, n in zip(label, buckets, counts)]
    return train(bags) if bags else np.zeros(BUCKETS + 1)


def score_quality(documents: DataFrame, moves: np.ndarray) -> DataFrame:
    """(doc_id, score) for every document: the odds of label 1 from its whole ``text``; null counts as empty."""
    bias = float(moves[-1])
    per_bucket = moves[:-1].astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = []
            for kinds, bounds in _features(batch.column(1)):
                total = sum(_sums(per_bucket[codes], b) for codes, b in zip(kinds, bounds))
                odds.append(bias + total / np.maximum(sum(np.diff(b) for b in bounds), 1))
            scores = 1 / (1 + np.exp(-np.concatenate(odds))) if odds else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
