"""Token counts by a longest-match automaton.

A word is cut greedily: the longest vocabulary piece at its start, then the
longest at the start of the rest.  The automaton is a trie of the pieces with a
failure link per node.  When no child fits the next byte, the link leads to the
node for what remains after the pieces that are then certain, and a number on
the node says how many those are.  So every byte is read once, and the count
comes without building a piece.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

CACHED_WORDS = 1_000_000


class LongestMatch(dict):
    """Counts pieces per word; counts are kept by word while there is room.

    A word with a part that no piece matches counts as one unknown token.
    """

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        children: list[dict[int, int]] = [{}]
        whole = {0: False}
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            whole[node] = True
        link: list[int | None] = [None] * len(children)
        popped = [0] * len(children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if whole.get(node):
                    link[node], popped[node] = 0, 1
                    continue
                at, count = link[parent], popped[parent]
                while at is not None and byte not in children[at]:
                    count += popped[at]
                    at = link[at]
                if at is not None:
                    link[node], popped[node] = children[at][byte], count
        self.children, self.link, self.popped = children, link, popped

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        count = self[word] = self._count(word)
        return count

    def _count(self, word: bytes) -> int:
        children, link, popped = self.children, self.link, self.popped
        node, count = 0, 0
        for byte in b" " + word:
            while byte not in children[node]:
                if link[node] is None:
                    return 1
                count += popped[node]
                node = link[node]
            node = children[node][byte]
        while node:
            if link[node] is None:
                return 1
            count += popped[node]
            node = link[node]
        return count


def count_tokens(documents: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every document.

    Words are runs of non-blank characters, each matched with one space before
    it, so pieces that start with a space begin words and others continue them.
    A null text has no words.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(list(pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = LongestMatch(shared.value)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1).cast(pa.binary()):
                own = (text.as_py() or b"").split()
                words.append(len(own))
                tokens.append(sum(map(counts.__getitem__, own)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")
