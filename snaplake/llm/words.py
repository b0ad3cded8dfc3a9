"""Word and shingle hashes of whole text columns, computed with numpy inside Spark tasks.

A word is a run of bytes other than ASCII white space, with A-Z in lower case. Every function works on
blocks of neighbouring documents, so memory follows the block size and not the partition; a document
longer than a block is a block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# Which bytes separate words: ASCII white space, or every ASCII character that is not a letter.
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
NOT_LETTERS = np.array([byte < 128 and not chr(byte).isalpha() for byte in range(256)])


@dataclass
class Block:
    """Neighbouring documents: their bytes (A-Z lower-cased) and where each document begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a block: a 64-bit hash of each, its bytes' range, and each document's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts (null counts as empty) into blocks of at most `max_bytes`, whole documents each."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, len(texts))
        part = data[offsets[row] : offsets[end]]
        upper = (part >= 65) & (part <= 90)
        yield Block(row, part + upper.astype(np.uint8) * np.uint8(32), offsets[row : end + 1] - offsets[row])
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit of the input moves every bit of the output."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def powers(base: int, count: int, prime: int) -> np.ndarray:
    """The first `count` powers of `base`, modulo `prime` (below 2^31)."""
    found = np.ones(1, np.uint64)
    while len(found) < count:
        found = np.concatenate((found, found * np.uint64(pow(base, len(found), prime)) % np.uint64(prime)))
    return found[:count]


# A word's hash holds its bytes' polynomial modulo two primes. Words are summed up in pieces, so that the powers
# of a piece are all that long words need.
PIECE = 1 << 16
BASES = {(1 << 31) - 1: 1_580_030_173, (1 << 31) - 19: 817_504_253}
POWERS = {prime: powers(base, PIECE, prime) for prime, base in BASES.items()}


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are ascending, not empty and don't overlap.

    Besides the result, memory follows the number of ranges and the block size, not the ranges' lengths.
    """
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    pieces = -(-lengths // PIECE)
    first = np.cumsum(pieces) - pieces
    number = np.arange(int(pieces.sum())) - np.repeat(first, pieces)
    begin = np.repeat(starts, pieces) + number * PIECE
    size = np.minimum(np.repeat(ends, pieces) - begin, PIECE)
    upto = np.cumsum(size)
    sums = {prime: np.empty(len(begin), np.uint64) for prime in BASES}
    done = 0
    while done < len(begin):
        stop = int(np.searchsorted(upto, upto[done] + BLOCK_BYTES, "right"))
        part, inner = slice(done, stop), np.cumsum(size[done:stop]) - size[done:stop]
        place = np.arange(int(size[part].sum())) - np.repeat(inner, size[part])
        inside = data[place + np.repeat(begin[part], size[part])].astype(np.uint64) + np.uint64(1)
        for prime in BASES:
            sums[prime][part] = np.add.reduceat(inside * POWERS[prime][place], inner) % np.uint64(prime)
        done = stop
    if len(begin) > len(starts):
        for prime, base in BASES.items():
            shifts = powers(pow(base, PIECE, prime), int(pieces.max()), prime)
            sums[prime] = np.add.reduceat(sums[prime] * shifts[number] % np.uint64(prime), first) % np.uint64(prime)
    one, other = sums.values()
    return mix((one << np.uint64(32) | other) + lengths.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def words_of(block: Block, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Find and hash the words of a block: runs of other bytes than `separators`. No word spans two documents."""
    data, edge = block.data, np.zeros(len(block.data) + 1, bool)
    edge[block.offsets] = True
    solid = ~separators[data]
    before = np.concatenate(([False], solid))[:-1]
    after = np.concatenate((solid, [False]))[1:]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return Words(hash_ranges(data, starts, ends), starts, ends, np.searchsorted(starts, block.offsets))


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each document's sorted distinct shingle hashes.

    A shingle is `size` neighbouring words. A document with fewer words has one shingle, its whole
    sequence; a document without words has none.
    """
    hashes, count = words.hashes, len(words.hashes)
    full = np.zeros(max(0, count - size + 1), np.uint64)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(size):
        full += hashes[k : count - size + 1 + k] * weights[k] if len(full) else full
    full = mix(full)
    sets = []
    for begin, end in zip(words.offsets[:-1], words.offsets[1:]):
        if end - begin >= size:
            sets.append(np.unique(full[begin : end - size + 1]))
        elif end > begin:
            whole = (hashes[begin:end] * weights[: end - begin]).sum(dtype=np.uint64) + np.uint64(end - begin)
            sets.append(mix(np.array([whole], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
