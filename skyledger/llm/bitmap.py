"""A bitmap of fixed size over hashes, built by tasks and small enough to broadcast."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLOT_BITS = 28
SLOTS_AT_ONCE = 1 << 20


def slots_of(grams: np.ndarray) -> np.ndarray:
    """The bit of a bitmap that stands for each hash: its low bits, as anchors and
    prefixes are chosen by their high ones."""
    return (grams & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def _by_part(slots: np.ndarray) -> pa.RecordBatch:
    """Slots as one row per part of 65,536, in order, each once."""
    slots = np.unique(slots)
    parts, first = np.unique(slots >> 16, return_index=True)
    offsets = np.append(first, len(slots)).astype(np.int32) * np.int32(2)
    places = pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(offsets), pa.py_buffer(slots.astype(np.uint16))])
    return pa.RecordBatch.from_pydict({"part": pa.array(parts, pa.int32()), "places": places})


def hash_bitmap(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """A bitmap with the slots of all hashes that occur. Tasks pack their slots, so
    few rows are shuffled."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            for found in hashes(batch):
                waiting.append(slots_of(found).astype(np.uint32))
                if sum(map(len, waiting)) >= SLOTS_AT_ONCE:
                    yield _by_part(np.concatenate(waiting))
                    waiting = []
        if any(map(len, waiting)):
            yield _by_part(np.concatenate(waiting))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bits() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"part": pa.array([last], pa.int32()), "places": pa.array([np.packbits(once, bitorder="little").tobytes()], pa.binary())})

        last = None
        for batch in batches:
            for part, places in zip(*(column.to_pylist() for column in batch.columns)):
                if part != last:
                    if last is not None:
                        yield bits()
                    last, once = part, np.zeros(1 << 16, dtype=bool)
                once[np.frombuffer(places, np.uint16)] = True
        if last is not None:
            yield bits()

    kind = "part int, places binary"
    parts = rows.mapInArrow(pack, kind).repartition("part").sortWithinPartitions("part").mapInArrow(merge, kind)
    bitmap = np.zeros((1 << SLOT_BITS) // 8, dtype=np.uint8)
    for part, places in parts.toLocalIterator():
        bitmap[part * 8192 : (part + 1) * 8192] = np.frombuffer(places, np.uint8)
    return bitmap


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set."""
    slots = slots_of(hashes)
    return (bitmap[slots >> 3] >> (slots & 7) & 1).astype(bool)
