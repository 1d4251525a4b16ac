"""Text columns as flat byte arrays, for operators that work with NumPy
inside Spark tasks.

A batch of texts is one array of UTF-8 bytes with the offset of each text,
so words, sentences and shingles of all texts in a batch are found and
hashed in a few array operations.  Batches are cut to a bounded number of
bytes; only a single text longer than that is held by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)  # ASCII capitals to small letters
LOWER[65:91] += 32
LETTER = np.zeros(256, bool)  # ASCII letters and all bytes of other characters
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


class Texts:
    """The texts of an Arrow column: ``data`` holds their bytes end to end and
    text ``i`` lies in ``data[offsets[i]:offsets[i + 1]]``.  A null is empty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        self.data = np.frombuffer(raw, np.uint8)[ends[0] : ends[-1]] if raw else np.zeros(0, np.uint8)
        self.offsets = ends - ends[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def owners(self) -> np.ndarray:
        """The text number of every byte."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def spans(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and text numbers of the longest runs of bytes that are
        not marked in ``separator``; no run crosses two texts."""
        inside = ~separator
        first = np.zeros(len(self.data) + 1, bool)
        first[self.offsets] = True
        before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
        starts = np.flatnonzero(inside & (~before | first[:-1]))
        after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
        ends = np.flatnonzero(inside & (~after | first[1:])) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and text numbers of the words between ASCII spaces."""
        return self.spans(SPACE[self.data])


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take up to ``limit`` bytes."""
    for batch in batches:
        sizes = np.diff(Texts(batch.column(column)).offsets)
        start, held = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return table[:n]


class SpanHasher:
    """Hashes of any spans of one byte array, each in constant time: running
    sums of a polynomial over the bytes, shifted back to the span's start."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        terms = values[data] * _power_table(_BASE, len(data))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self.shifts = _power_table(_BASE_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = (ends - starts).astype(np.uint64)
        return mix((self.sums[ends] - self.sums[starts]) * self.shifts[starts] + lengths)

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` bytes, by their start."""
        sums = self.sums[width:] - self.sums[:-width]
        return mix(sums * self.shifts[: len(sums)] + np.uint64(width))


def shingles(hashes: np.ndarray, texts: np.ndarray, width: int, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words and their text numbers.  A text
    with fewer words, but at least one, gives one shingle of all its words."""
    counts = np.bincount(texts, minlength=n_texts)
    last = np.cumsum(counts)
    at = np.arange(len(hashes))
    keep = at + np.minimum(width, counts[texts]) <= last[texts]
    keep &= (counts[texts] >= width) | (at == (last - counts)[texts])
    at, out = at[keep], np.zeros(keep.sum(), np.uint64)
    owner = texts[at]
    for k in range(width):
        there = at + k < last[owner]
        nth = hashes[np.minimum(at + k, max(len(hashes) - 1, 0))]
        out = np.where(there, mix(out ^ nth) + np.uint64(k + 1), out)
    return out, owner
