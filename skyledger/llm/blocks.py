"""Array views of whole batches of text.

A batch of documents is one byte array with offsets. Words, rolling hashes and
anchors are computed for all documents of a block at once, so Python's own
loops run over blocks instead of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
GAPS = np.zeros(256, dtype=bool)
GAPS[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, np.ndarray] = {}


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields first row, end row, the bytes and the rows' offsets into them; null
    counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + limit, "right")) - 1)
        yield lo, hi, data[ends[lo] : ends[hi]], ends[lo : hi + 1] - ends[lo]
        lo = hi


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and each text's offsets into the words."""
    n = len(data)
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~GAPS[data]
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _power(base: np.uint64, n: int) -> np.ndarray:
    kept = _powers.get(int(base))
    if kept is None or len(kept) < n:
        kept = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        kept[0] = 1
        _powers[int(base)] = kept = np.cumprod(kept, dtype=np.uint64)
    return kept[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RangeHashes:
    """Hashes of ``values[start:end]`` for any ranges, from one running sum."""

    def __init__(self, values: np.ndarray):
        self.total = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _power(BASE, len(values)), out=self.total[1:])
        self.inverse = _power(INVERSE, len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.total[ends] - self.total[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return RangeHashes(values)(starts, ends)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return range_hashes(BYTE_CODES[data], starts, ends)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring values."""
    n = max(0, len(values) - size + 1)
    total = RangeHashes(values).total
    return mixed((total[size : size + n] - total[:n]) * _power(INVERSE, n) + np.uint64(size))


def text_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, row and number within its text (from 0) of each line that
    line feeds part, without these."""
    feeds = np.flatnonzero(data == 10)
    row = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, feeds, "right") - 1])
    starts = np.concatenate([offsets[:-1], feeds + 1])
    order = np.lexsort((starts, row))
    starts, row = starts[order], row[order]
    first = np.searchsorted(row, np.arange(len(offsets) - 1))
    last = np.append(row[1:] != row[:-1], True) if len(row) else np.zeros(0, dtype=bool)
    ends = np.where(last, offsets[row + 1], np.append(starts[1:], 0) - 1)
    return starts, ends, row, np.arange(len(row)) - first[row]


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """The row that each element belongs to, for rows given by offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def whole_windows(offsets: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows of ``size`` elements that lie within one row."""
    row = rows_of(offsets)
    n = len(row) - size + 1
    return np.flatnonzero(row[:n] == row[size - 1 :]) if n > 0 else np.zeros(0, np.int64)


def covered(n: int, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Which of ``n`` elements lie in any of the given runs."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + sizes, -1)
    return np.cumsum(change[:n]) > 0


def anchored_runs(grams: np.ndarray, width: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Give each window an anchor: of its ``width`` grams, the one of least hash,
    the first of equal ones. Equal windows so have the same anchor at the same
    place, and neighbouring windows mostly share one.

    ``starts`` are the windows asked for, in order. Returns, for each run of
    neighbouring windows with one anchor, the anchor, the first window and the
    number of windows.
    """
    low = np.uint64(0xFFFFFFFF)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[: len(grams) - width + 1], least[width - size :])
    anchors = (least[starts] & low).astype(np.int64)
    new = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (np.diff(starts) != 1))) if len(starts) else starts
    return anchors[new], starts[new], np.diff(np.append(new, len(starts)))
