"""Words and hashes of whole texts, computed over the bytes of an Arrow batch at once.

Texts arrive in Arrow batches as one buffer of UTF-8 bytes with offsets. The functions here cut
that buffer into blocks of whole texts and find words, hashes and counts with a few array passes
per block, so no Python code runs per word and memory stays near a fixed multiple of the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def byte_table(*members: int) -> np.ndarray:
    """A table of 256 booleans, true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_WHITE_SPACE = ~byte_table(*WHITE_SPACE)


def lower_table() -> np.ndarray:
    """Byte values with A-Z mapped to a-z and all others unchanged."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values + _STEP
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of one block: byte spans, and for each text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.per_text)


@dataclass
class TextBlock:
    """Whole texts ``first`` to ``last`` of a batch: their bytes and where each text begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value given for each byte."""
        total = np.concatenate(([0], np.cumsum(per_byte, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def words(self, is_word: np.ndarray = NOT_WHITE_SPACE) -> Words:
        """Maximal runs of word bytes; a run never crosses from one text into the next."""
        inside = is_word[self.data]
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside.copy()
        heads = self.offsets[:-1]
        before[heads[heads < len(inside)]] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside.copy()
        tails = self.offsets[1:]
        after[tails[tails > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        return Words(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, words: Words) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(words.starts):
            return np.empty(0, np.uint64)
        lengths = words.ends - words.starts
        # Sum of byte times a random weight of its place in the word.
        weights = mix(np.arange(int(lengths.max()), dtype=np.uint64))
        begins = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
        values = self.data[place + np.repeat(words.starts, lengths)].astype(np.uint64) + np.uint64(1)
        return mix(np.add.reduceat(values * weights[place], begins) + lengths.astype(np.uint64))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts of an Arrow column in blocks of about ``block_bytes``; null counts as empty.

    A text longer than that makes a block of its own: texts are never cut.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, places, values = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(first + 1, last), len(column))
        begin, end = offsets[first], offsets[last]
        yield TextBlock(first, last, data[begin:end], offsets[first : last + 1] - begin)
        first = last


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes (also runs across two texts)."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    out, done = hashes[: len(hashes) - size + 1].copy(), 1
    while done < size:
        out = mix(out) + hashes[done : done + len(out)]
        done += 1
    return mix(out)


def least_over(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` consecutive values."""
    reach = 1
    while reach < size:
        shift = min(reach, size - reach)
        values = np.minimum(values[:-shift], values[shift:])
        reach += shift
    return values


def inside_one_text(words: Words, size: int) -> np.ndarray:
    """For each run of ``size`` consecutive words of the block, whether it lies in one text."""
    n = len(words.starts) - size + 1
    if n <= 0:
        return np.empty(0, bool)
    text = words.text_of
    return text[:n] == text[size - 1 :]


def per_text_count(words: Words, flags: np.ndarray) -> np.ndarray:
    """Per text, the sum of a value given for each word."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[words.bounds[1:]] - total[words.bounds[:-1]]
