"""Words of a text column as numpy arrays.

A batch of texts arrives from Spark as one Arrow buffer.  These helpers find
every word in it, hash the words and hash runs of k words, all without a
Python step per word.  Work goes in pieces of a few megabytes of whole texts,
so memory follows the longest single text and not the batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21
LONG_WORD = 512  # bytes; longer words are hashed one by one

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: 1 for bytes of a word: all but space and the controls from tab to carriage return.
NOT_BLANK = bytes(int(not (b == 32 or 9 <= b <= 13)) for b in range(256))
#: 1 for digits, lower-case letters and every byte outside ASCII.
LETTER_OR_DIGIT = bytes(int(48 <= b <= 57 or 97 <= b <= 122 or b >= 128) for b in range(256))

_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_GRAM_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of consecutive texts.

    ``data`` is the folded UTF-8 of the texts; word i is
    ``data[starts[i]:ends[i]]``; the words of text d are ``bounds[d]`` up to
    ``bounds[d + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """(first row, row after the last, UTF-8 bytes, text offsets) for runs of rows of up to ``size`` bytes, or one longer row; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, raw_offsets, raw = column.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        lo, hi = int(offsets[first]), int(offsets[last])
        yield first, last, raw[lo:hi].to_pybytes() if hi > lo else b"", offsets[first : last + 1] - lo
        first = last


def find_words(data: bytes, offsets: np.ndarray, word_bytes: bytes, lower: bool) -> Words:
    """Maximal runs of ``word_bytes`` within each text, after lower-casing A-Z if asked."""
    if lower:
        data = data.translate(LOWER)
    inside = np.frombuffer(data.translate(word_bytes), np.uint8)
    before = np.zeros(len(inside) + 1, np.uint8)
    after = before.copy()
    before[1:], after[: len(inside)] = inside, inside
    before[offsets] = 0
    after[offsets] = 0
    starts = np.flatnonzero(inside > before[:-1])
    ends = np.flatnonzero(inside > after[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word; words of up to eight bytes of one length never collide."""
    padded = np.frombuffer(words.data + bytes(8), np.uint8)
    eight = np.ndarray((len(padded) - 7,), "<u8", buffer=padded, strides=(1,))
    left = words.ends - words.starts
    out = mix((eight[words.starts] & _FIRST_BYTES[np.minimum(left, 8)]) ^ (left.astype(np.uint64) << np.uint64(56)))
    more = np.flatnonzero((left > 8) & (left <= LONG_WORD))
    at = 8
    while len(more):
        part = eight[words.starts[more] + at] & _FIRST_BYTES[np.minimum(left[more] - at, 8)]
        out[more] = mix(out[more] * _GRAM_BASE + part)
        at += 8
        more = more[left[more] > at]
    for i in np.flatnonzero(left > LONG_WORD):
        digest = hashlib.blake2b(words.data[words.starts[i] : words.ends[i]], digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of k consecutive words, whatever text they belong to."""
    if len(hashes) < k:
        return np.empty(0, np.uint64)
    n = len(hashes) - k + 1
    out = hashes[:n].copy()
    for j in range(1, k):
        out *= _GRAM_BASE
        out += hashes[j : j + n]
    return mix(out)


def whole_grams(words: Words, k: int) -> np.ndarray:
    """Which runs of k words (by first word) lie within one text."""
    n = max(0, len(words.starts) - k + 1)
    text = words.text_of_word()
    return text[:n] == text[k - 1 : k - 1 + n]
