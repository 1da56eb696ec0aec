"""Words of text columns as 64-bit hashes, computed on whole Arrow buffers with numpy.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z lower-cased.
UTF-8 continuation bytes never fall in those ranges, so bytes can be scanned
without decoding. Two words get equal hashes if their bytes are equal; different
words collide with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes scanned at a time; the working arrays then stay in the processor's cache.
BLOCK = 1 << 18
SHINGLE_WORDS = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix64(np.arange(1, 257, dtype=np.uint64) * _ODD)
for _upper in range(65, 91):
    _BYTE_VALUE[_upper] = _BYTE_VALUE[_upper + 32]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base = int(_ODD)
    inverse = pow(base, -1, 1 << 64)
    up = np.full(n, base, dtype=np.uint64)
    down = np.full(n, inverse, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_UP, _DOWN = _powers(BLOCK)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and its n + 1 offsets; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def _block_words(raw: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words of one block; no word crosses `breaks`."""
    solid = ~_IS_SPACE[raw]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    inner = breaks[(breaks > 0) & (breaks < len(raw))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    up, down = (_UP, _DOWN) if len(raw) <= BLOCK else _powers(len(raw))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[raw] * up[: len(raw)], out=sums[1:])
    return starts, mix64((sums[ends + 1] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's n + 1 offsets into them."""
    starts, hashes, at = [], [], 0
    while at < len(raw):
        end = min(at + BLOCK, len(raw))
        while end < len(raw):  # end the block after white space, so that no word is cut
            spaces = np.flatnonzero(_IS_SPACE[raw[max(at, end - 4096) : end]])
            if len(spaces):
                end = max(at, end - 4096) + int(spaces[-1]) + 1
                break
            end = min(end + BLOCK, len(raw))
        inside = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end, "right")]
        found, values = _block_words(raw[at:end], inside - at)
        starts.append(found + at)
        hashes.append(values)
        at = end
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct hashes of all runs of `size` words, sorted; fewer words make one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        runs *= _ODD
        runs += words[k : k + len(runs)]
    return np.unique(mix64(runs))


def texts_in_groups(batches: Iterator[pa.RecordBatch], most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of at most about `most` bytes each (one row at least), to bound the memory in use."""
    for batch in batches:
        each = max(1, batch.num_rows * most // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, each):
            yield batch.slice(at, each)


def joined_bytes(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """A binary column's bytes end to end."""
    column = table.column(name)
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.frombuffer(b"".join(b for c in chunks for b in c.to_pylist()), dtype=np.uint8)
