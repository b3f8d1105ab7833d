"""The best documents for each query text, by exact search in trees of balls.

A document's score for a query is the inner product of two sparse vectors: how
much weight the document gives each term, and how rare the query's terms are.

1. The queries are taken in blocks of bounded size, and each block is searched
   for in all documents.  Only the terms that a block asks for are kept of a
   document, so a text shrinks to a few numbers.
2. Every task builds trees over the documents it reads.  A node is a ball around
   the mean of its documents, with a radius in all terms together and one in
   each term.  Both bound the score of every document in the ball.
3. The node with the highest bound is opened first.  When that bound is below
   the worst of the best scores so far, the rest of the tree is left out.
4. At the leaves scores are worked out exactly, in whole numbers.  The centres
   and the radii of single terms are whole numbers too, and what needs a square
   root is rounded up, so no bound is ever too low.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from pairwatch.llm.components import keep
from pairwatch.llm.wordarrays import LETTER_OR_DIGIT, find_words, pieces, word_hashes

#: A block of queries ends with the query that brings it to so many words.
BLOCK_WORDS = 1 << 20
#: Documents and values per tree.  A tree has a value for each node and each term its documents hold.
TREE_DOCUMENTS = 1 << 14
TREE_VALUES = 1 << 22
LEAF_DOCUMENTS = 64
#: Documents are told apart by so many random sums of their vectors when a ball is cut in two.
DIRECTIONS = 12

SCALE = 1_000_000_000
_VECTOR = "doc_id long, n_terms long, terms array<int>, counts array<int>"
_FOUND = "query int, doc_id long, score long"


def _term_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, terms per text, then text, hash and count of each different term of each text) for runs of rows."""
    for row, _, data, offsets in pieces(column):
        words = find_words(data, offsets, LETTER_OR_DIGIT, lower=True)
        hashes, text = word_hashes(words), words.text_of_word()
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        at = np.flatnonzero(new)
        yield row, np.diff(words.bounds), text[at], hashes[at], np.diff(np.append(at, len(hashes)))


def _vectors(asked: np.ndarray):
    """Rows (doc_id, text) to the counts of the terms whose hashes are in ``asked``, which is sorted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, n_terms, text, hashes, counts in _term_counts(batch.column(1)):
                term = np.minimum(np.searchsorted(asked, hashes), len(asked) - 1)
                held = asked[term] == hashes
                ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(text[held], minlength=len(n_terms)))]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(n_terms)),
                        pa.array(n_terms, pa.int64()),
                        pa.ListArray.from_arrays(ends, pa.array(term[held], pa.int32())),
                        pa.ListArray.from_arrays(ends, pa.array(counts[held], pa.int32())),
                    ],
                    ["doc_id", "n_terms", "terms", "counts"],
                )

    return run


class BallTree:
    """Documents as sparse vectors of whole numbers, under a balanced tree of balls.

    Node 1 is the root and node i has the children 2 * i and 2 * i + 1.  The
    documents are ordered so that each node holds neighbouring ones.
    """

    def __init__(self, doc_ids: np.ndarray, ends: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.terms, local = np.unique(terms, return_inverse=True)
        self.width = max(1, len(self.terms))
        n = len(doc_ids)
        depth = max(0, min(math.ceil(math.log2(n / LEAF_DOCUMENTS)), int(math.log2(max(1, TREE_VALUES // self.width))) - 1))
        sizes = np.diff(ends)
        owner = np.repeat(np.arange(n), sizes)

        directions = np.random.default_rng(0).standard_normal((self.width, DIRECTIONS)).astype(np.float32)
        sums = np.stack([np.bincount(owner, values * directions[local, i], minlength=n) for i in range(DIRECTIONS)], axis=1)
        order, self.starts = self._cut(sums, depth)
        place = np.empty(n, np.int64)
        place[order] = np.arange(n)
        moved = np.argsort(place[owner], kind="stable")
        self.doc_ids, self.local, self.values = doc_ids[order], local[moved], values[moved]
        self.owner = place[owner][moved]
        self.ends = np.concatenate([[0], np.cumsum(sizes[order])])
        self.leaves = 1 << depth
        self._measure(depth)

    @staticmethod
    def _cut(sums: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """An order of the documents and where each leaf starts: halves along the sum that differs most, again and again."""
        groups = [np.arange(len(sums))]
        for _ in range(depth):
            halves = []
            for group in groups:
                widest = sums[group].var(axis=0).argmax()
                by = np.argsort(sums[group, widest], kind="stable")
                halves += [group[by[: len(group) // 2]], group[by[len(group) // 2 :]]]
            groups = halves
        return np.concatenate(groups), np.concatenate([[0], np.cumsum([len(g) for g in groups])])

    def _measure(self, depth: int) -> None:
        """The centre of each node, its radius in each term, and its radius."""
        shape = (2 * self.leaves, self.width)
        self.centres, self.spreads = np.zeros(shape, np.int32), np.zeros(shape, np.int32)
        self.radii = np.zeros(2 * self.leaves, np.int64)
        documents = np.arange(len(self.doc_ids))
        leaf = np.searchsorted(self.starts, documents, side="right") - 1
        squares = np.bincount(self.owner, self.values.astype(float) ** 2, minlength=len(documents))
        cells = leaf[self.owner] * self.width + self.local
        size = self.leaves * self.width
        total = np.bincount(cells, self.values, minlength=size).reshape(-1, self.width)
        holders = np.bincount(cells, minlength=size).reshape(-1, self.width)
        most, least = np.zeros(size, np.int32), np.full(size, np.iinfo(np.int32).max, np.int32)
        np.maximum.at(most, cells, self.values)
        np.minimum.at(least, cells, self.values)
        most, least = most.reshape(-1, self.width), least.reshape(-1, self.width)
        members = np.diff(self.starts)
        for level in range(depth, -1, -1):
            first = 1 << level
            centre = np.rint(total / np.maximum(members, 1)[:, None]).astype(np.int32)
            lowest = np.where(holders == members[:, None], least, 0)
            self.centres[first : 2 * first] = centre
            self.spreads[first : 2 * first] = np.maximum(most - centre, centre - lowest)
            node = leaf >> (depth - level)
            across = np.bincount(self.owner, self.values.astype(float) * centre[node[self.owner], self.local], minlength=len(documents))
            far = squares - 2 * across + (centre.astype(float) ** 2).sum(axis=1)[node]
            # Sums of squares may be off by some units in the fifteenth digit of the largest.
            slack = 1e-12 * (squares + (centre.astype(float) ** 2).sum(axis=1)[node]) + 1
            widest = np.zeros(first)
            np.maximum.at(widest, node, far + slack)
            self.radii[first : 2 * first] = np.ceil(np.sqrt(np.maximum(widest, 0))) + 1
            if level:
                total, holders, members = (x[::2] + x[1::2] for x in (total, holders, members))
                most, least = np.maximum(most[::2], most[1::2]), np.minimum(least[::2], least[1::2])

    def bounds(self, nodes: slice, terms: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
        """No document of these nodes scores higher; ``length`` is that of the query, rounded up."""
        middle = self.centres[nodes, terms] @ weights
        return middle + np.minimum(self.spreads[nodes, terms] @ weights, length * self.radii[nodes])

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], top: int) -> None:
        """Put the documents that belong there into ``best``, a heap of (score, -doc_id) with ``top`` entries at most."""
        at = np.minimum(np.searchsorted(self.terms, terms), self.width - 1)
        held = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        at, weights = at[held], weights[held]
        if not len(at):
            return
        length = math.isqrt(int((weights.astype(object) ** 2).sum())) + 1
        dense = np.zeros(self.width, np.int64)
        dense[at] = weights
        open_nodes = [(-int(self.bounds(slice(1, 2), at, weights, length)[0]), 1)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            # An equal score can still win by its smaller doc_id.
            if -bound < (best[0][0] if len(best) == top else 1):
                return
            if node < self.leaves:
                for child, high in enumerate(self.bounds(slice(2 * node, 2 * node + 2), at, weights, length).tolist(), 2 * node):
                    heapq.heappush(open_nodes, (-high, child))
                continue
            a, b = self.starts[node - self.leaves], self.starts[node - self.leaves + 1]
            i, j = self.ends[a], self.ends[b]
            sums = np.concatenate([[0], np.cumsum(self.values[i:j] * dense[self.local[i:j]])])
            scores = np.diff(sums[self.ends[a : b + 1] - i])
            good = np.flatnonzero(scores >= (best[0][0] if len(best) == top else 1))
            for score, doc_id in zip(scores[good].tolist(), self.doc_ids[a:b][good].tolist()):
                if len(best) < top:
                    heapq.heappush(best, (score, -doc_id))
                elif (score, -doc_id) > best[0]:
                    heapq.heapreplace(best, (score, -doc_id))


def _search(queries: list[tuple[np.ndarray, np.ndarray]], documents: int, total: int, top: int):
    """Rows of term counts to the best ``top`` documents of the task for each query."""

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[BallTree]:
        for batch in batches:
            for first in range(0, len(batch), TREE_DOCUMENTS):
                part = batch.slice(first, TREE_DOCUMENTS)
                terms, counts = part.column(2), part.column(3)
                ends = terms.offsets.to_numpy().astype(np.int64)
                counts = counts.flatten().to_numpy().astype(np.int64)
                length = 100 - 25 + 25 * part.column(1).to_numpy() * documents // total
                values = SCALE * counts // (1000 * counts + 12 * np.repeat(length, np.diff(ends)))
                yield BallTree(part.column(0).to_numpy(), ends - ends[0], terms.flatten().to_numpy(), values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for tree in trees(batches):
            for (terms, weights), found in zip(queries, best):
                tree.search(terms, weights, found, top)
        rows = [(i, -doc_id, score) for i, found in enumerate(best) for score, doc_id in found]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, (pa.int32(), pa.int64(), pa.int64()))], ["query", "doc_id", "score"]
        )

    return run


def _blocks(queries: DataFrame) -> Iterator[tuple[list[Row], list[tuple[np.ndarray, np.ndarray]]]]:
    """Blocks of queries with the hashes and counts of their terms; the driver holds one block at a time."""
    held, terms, size = [], [], 0
    for row in queries.toLocalIterator():
        ((_, n_terms, _, hashes, counts),) = _term_counts(pa.array([row.text], pa.string()))
        held.append(row)
        terms.append((hashes, counts))
        size += int(n_terms[0])
        if size >= BLOCK_WORDS:
            yield held, terms
            held, terms, size = [], [], 0
    if held:
        yield held, terms


def rank_documents(documents: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score) with the ``top`` best documents for each row of ``queries`` (item_id, text).

    Terms are runs of letters, digits and characters outside ASCII, with A-Z
    lower-cased.  A term that df of N documents hold weighs
    floor(1000 * ln((2 * N + 2) / (2 * df + 1))); N counts the documents with
    terms.  A document that holds it tf times adds the weight times
    10**9 * tf // (1000 * tf + 12 * m), where m is 75 plus 25 times the length of
    the document over the mean length.  Repeated terms of a query count again.

    Only scores above 0 are ranked, from 1, and equal ones by doc_id; a query
    can have fewer rows than ``top``, or none.  A null text has no terms.  Rows
    of ``documents`` without doc_id are left out, and repeated rows are ranked
    each.  Equal rows of ``queries`` count once.  Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    asked = queries.select("item_id", "text").where("text is not null").distinct()
    kind = asked.schema["item_id"].dataType.simpleString()
    results = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    for rows, terms in _blocks(asked):
        vocabulary = np.unique(np.concatenate([hashes for hashes, _ in terms]))
        if not len(vocabulary):
            continue
        vectors = keep(texts.mapInArrow(_vectors(vocabulary), _VECTOR), "term-vectors")
        size, total = vectors.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        if not size:
            continue
        holders = np.zeros(len(vocabulary), np.int64)
        for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[row.term] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * size + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
        wanted = []
        for hashes, counts in terms:
            at = np.searchsorted(vocabulary, hashes)
            wanted.append((at, weights[at] * counts))
        found = vectors.mapInArrow(_search(wanted, size, total, top), _FOUND)
        ranks = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"query int, item_id {kind}")
        ranked = found.withColumn("rank", ranks).where(F.col("rank") <= top).join(names, "query")
        results.append(keep(ranked.select("item_id", "rank", "doc_id", "score"), "ranked-documents"))
    out = results[0]
    for block in results[1:]:
        out = out.union(block)
    return out
