"""Fixed-length token sequences for training, packed best-fit decreasing.

Each text becomes byte-pair token ids and one end-of-text id.  A text longer
than a sequence fills whole sequences first; its rest is packed with the other
short pieces.  The longest piece goes first, each to the open sequence with the
least room that still holds it.  A segment tree over the amounts of free room
finds that sequence in a logarithmic number of steps.

Every task packs the texts it reads, in blocks of bounded size, so nothing is
shuffled and a lost executor costs only its own tasks.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

BLOCK_TOKENS = 1 << 22
CACHED_WORDS = 500_000

#: How this vocabulary splits text before pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The tokenizer's splitter fails on very long runs of blanks, so these are cut out before it.
LONG_BLANKS = re.compile("[\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

SCHEMA = (
    "tokens binary, n_tokens int, doc_ids array<long>, doc_offsets array<long>, cu_seqlens array<int>, resets array<int>"
)


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of lines with a base64 token and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder(dict):
    """Token ids of whole texts; the ids of each word are computed once and kept while there is room.

    No token crosses the space before a word, so words with that space encode
    alone.  That is not so for longer runs of blanks; texts with a blank between
    two spaces are encoded in one go.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.end = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end < 1 << 16 else "<u4")
        self.split = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def merge(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in LONG_BLANKS.finditer(text):
            # The last blank before a word goes with what follows it.
            end = run.end() - (run.end() < len(text))
            ids += self.split(text[at : run.start()]) + self.blanks(text[run.start() : end])
            at = end
        return ids + self.split(text[at:])

    def __missing__(self, word: str) -> bytes:
        if not word or word.isspace():
            raise BlankWord
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = np.array(self.merge(" " + word), self.dtype).tobytes()
        return ids

    def encode(self, text: str) -> np.ndarray:
        first, *rest = text.split(" ")
        try:
            later = b"".join(map(self.__getitem__, rest))
        except BlankWord:
            return np.array(self.merge(text), self.dtype)
        return np.append(np.array(self.merge(first), self.dtype), np.frombuffer(later, self.dtype))


class BlankWord(Exception):
    """Two spaces have nothing but blanks between them."""


class FreeRoom:
    """Open sequences by free room: a segment tree that counts them, and the sequences of each room."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: dict[int, list[int]] = {}

    def add(self, room: int, sequence: int) -> None:
        self.open.setdefault(room, []).append(sequence)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of ``size`` or more."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: everything above ``size`` below this parent is seen
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.open[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Sequences as lists of piece numbers; no sequence holds more than ``length``."""
    sequences: list[list[int]] = []
    free = FreeRoom(length)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, sequence = free.take(sizes[piece]) or (length, len(sequences))
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(piece)
        free.add(room - sizes[piece], sequence)
    return sequences


def _rows(texts: list[tuple[int, np.ndarray]], length: int, end: int) -> pa.RecordBatch:
    pieces = [
        (doc_id, first, ids[first : first + length]) for doc_id, ids in texts for first in range(0, len(ids), length)
    ]
    columns: list[list] = [[], [], [], [], [], []]
    for sequence in best_fit([len(ids) for _, _, ids in pieces], length):
        own = [pieces[i] for i in sequence]
        bounds = np.cumsum([0, *(len(ids) for _, _, ids in own)], dtype=np.int32)
        padded = np.full(length, end, own[0][2].dtype)
        padded[: bounds[-1]] = np.concatenate([ids for _, _, ids in own])
        for column, value in zip(
            columns,
            (padded.tobytes(), int(bounds[-1]), [d for d, _, _ in own], [f for _, f, _ in own], bounds, bounds[:-1]),
        ):
            column.append(value)
    kinds = [pa.binary(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, kinds)],
        ["tokens", "n_tokens", "doc_ids", "doc_offsets", "cu_seqlens", "resets"],
    )


def pack_tokens(documents: DataFrame, vocabulary: str, length: int = 2048) -> DataFrame:
    """One row per training sequence of ``length`` token ids.

    ``tokens`` is a row of the id matrix: little-endian, two bytes an id (four
    for vocabularies of 65,535 tokens or more), filled up with the end-of-text
    id.  Its segments lie between neighbours in ``cu_seqlens``; position ids
    start again at the places in ``resets``.  ``doc_ids`` and ``doc_offsets``
    say which document each segment is from and where in its ids it starts, so
    joining the segments of a document gives back all of it.

    ``vocabulary`` is a rank file that the driver reads.  A null text is
    empty: its only token is the end of text.  Repeated rows are packed as
    often as they occur; columns other than ``doc_id`` and ``text`` are ignored.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        held: list[tuple[int, np.ndarray]] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), encoder.dtype.type(encoder.end))
                held.append((doc_id, ids))
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    yield _rows(held, length, encoder.end)
                    held, size = [], 0
        if held:
            yield _rows(held, length, encoder.end)

    return documents.select("doc_id", "text").mapInArrow(run, SCHEMA)
