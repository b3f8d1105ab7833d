"""Language identification by error-correcting output codes.

Every language has a codeword of bits.  For each bit, a classifier over byte
trigrams tells the languages with a 1 from those with a 0.  A text gets the
language whose codeword its bits are nearest to, each bit weighted by how sure
it is.  A second codeword about as near marks the text as ambiguous.

The classifiers are log-ratios of trigram frequencies, so learning is one
counting pass over all labelled texts.  Only the counts, languages times
``BUCKETS``, reach the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairwatch.llm.wordarrays import pieces

BUCKETS = 1 << 14
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.6
SHARPNESS = 4.0

#: ASCII other than letters separates words and tells nothing about a language.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _trigrams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, trigram buckets, start per text) for runs of texts; each text gets a blank before and after it."""
    for row, _, data, offsets in pieces(pc.binary_join_element_wise("", pc.utf8_lower(column), " ", " ")):
        raw = np.frombuffer(data.translate(_LETTERS), np.uint8).astype(np.uint32)
        codes = raw.copy()
        codes[1:] |= raw[:-1] << np.uint32(8)
        codes[2:] |= raw[:-2] << np.uint32(16)
        codes *= np.uint32(2654435761)
        codes >>= np.uint32(18)
        yield row, codes.astype(np.int64), offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language over one partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for row, codes, offsets in _trigrams(batch.column(1)):
            own = langs[row : row + len(offsets) - 1]
            for lang in set(own):
                chosen = np.repeat(own == lang, np.diff(offsets))
                totals[lang] = totals.get(lang, 0) + np.bincount(codes[chosen], minlength=BUCKETS)
    for lang, counts in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * BUCKETS), pa.array(np.arange(BUCKETS)), pa.array(counts)], ["lang", "bucket", "n"]
        )


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 for each of n languages; any two rows differ in many places.

    Up to six languages get every way to split them in two.  More get random
    codes of 10 log2(n) bits, the best of 200 drawn.
    """
    if n <= 6:
        columns = [c for c in itertools.product((-1, 1), repeat=n) if c[0] == 1 and -1 in c]
        return np.array(columns, np.float32).reshape(-1, n).T
    rng = np.random.default_rng(0)
    drawn = [rng.choice(np.float32([-1, 1]), (n, int(np.ceil(10 * np.log2(n))))) for _ in range(200)]
    return max(drawn, key=lambda code: -(code @ code.T - 1e9 * np.eye(n)).max())


class LanguageModel:
    """Codewords and one trigram classifier per bit."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.langs = sorted(counts)
        self.codes = codewords(len(self.langs))
        shares = np.array([(counts[lang] + 1) / (counts[lang].sum() + BUCKETS) for lang in self.langs])
        ones = self.codes > 0
        self.weights = np.array(
            [np.log(shares[bit].mean(axis=0) / shares[~bit].mean(axis=0)) for bit in ones.T], np.float32
        )

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language and its score for each text; the scores of all languages add up to 1."""
        names, scores = [], []
        for _, codes, offsets in _trigrams(column):
            sizes = np.diff(offsets)
            margins = np.zeros((len(sizes), len(self.weights)))
            for bit, weights in enumerate(self.weights):
                margins[:, bit] = np.add.reduceat(weights[codes], offsets[:-1])
            margins *= SHARPNESS / (sizes[:, None] + 20)
            loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None]).sum(axis=2)
            odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
            best = loss.argmin(axis=1)
            names += [self.langs[i] for i in best]
            scores.append(1 / odds.sum(axis=1))
        return names, np.concatenate(scores) if scores else np.empty(0)


def learn_languages(documents: DataFrame) -> LanguageModel | None:
    """Learn from the ``text`` and ``lang`` of all rows that have both; None if there are none."""
    rows = (
        documents.where("lang is not null and text is not null")
        .select("lang", "text")
        .mapInArrow(_count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .to_pandas()
    )
    counts = {}
    for lang, own in rows.groupby("lang"):
        counts[lang] = np.zeros(BUCKETS)
        counts[lang][own["bucket"]] = own["n"]
    return LanguageModel(counts) if counts else None


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``documents`` with ``lang_pred``, ``lang_score`` and ``ambiguous``, from ``text`` alone.

    A text that is null or has no letter is ``und`` with score 1, as is every
    text when nothing was learned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch["text"].fill_null("")
            letters = pc.match_substring_regex(text, r"\p{L}")
            names, scores = model.predict(text) if model else ([UNKNOWN] * len(text), np.ones(len(text)))
            names = pc.if_else(letters, pa.array(names, pa.string()), UNKNOWN)
            scores = pc.if_else(letters, pa.array(scores, pa.float64()), 1.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, names, scores, pc.less(scores, AMBIGUOUS_BELOW)],
                [*batch.schema.names, "lang_pred", "lang_score", "ambiguous"],
            )

    documents = documents.drop("lang_pred", "lang_score", "ambiguous")
    schema = StructType([*documents.schema]).add("lang_pred", "string").add("lang_score", "double").add("ambiguous", "boolean")
    return documents.mapInArrow(run, schema)
