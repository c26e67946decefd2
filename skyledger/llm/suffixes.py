"""Substring dedup of bytes by refining buckets of suffixes.

Suffixes are first put into buckets by their leading eight bytes; those alone in
their bucket are settled. Each round sorts the others, within their bucket, by
the bucket of a later offset, and so parts them by twice as many bytes. Buckets
are updated in place, so later rounds build on all earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.blocks import text_blocks
from skyledger.llm.groups import sorted_groups
from skyledger.llm.repeats import Windows, keyed, removed_elements, repeated_places, with_places
from skyledger.sources.tables import table_path


def first_of_run(values: np.ndarray) -> np.ndarray:
    """For each value, where the run of equal neighbours that it is in begins."""
    new = np.append(True, values[1:] != values[:-1])[: len(values)]
    return np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))


def refined_buckets(data: np.ndarray, size: int) -> np.ndarray:
    """Bucket of every suffix by its first ``size`` bytes: where the bucket begins
    in the order of all suffixes. Only suffixes that have as many bytes count."""
    n, length = len(data), min(8, size)
    padded = np.append(data, np.zeros(length, np.uint8)).astype(np.uint64)
    leading = np.zeros(n, np.uint64)
    for k in range(length):
        leading = leading << np.uint64(8) | padded[k : n + k]
    open_suffixes = np.argsort(leading)
    buckets = np.arange(n + size)
    buckets[open_suffixes] = first_of_run(leading[open_suffixes])
    while length < size:
        members = np.bincount(buckets[:n], minlength=n)
        open_suffixes = open_suffixes[members[buckets[open_suffixes]] > 1]
        step = min(length, size - length)
        keys = buckets[open_suffixes] * (n + size) + buckets[open_suffixes + step]
        order = np.argsort(keys)
        open_suffixes, keys = open_suffixes[order], keys[order]
        own = buckets[open_suffixes]
        buckets[open_suffixes] = own + first_of_run(keys) - first_of_run(own)
        length += step
    return buckets[:n]


def remove_repeated_bytes(documents: DataFrame, size: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and ``kept`` of each document.

    Every byte in a run of ``size`` bytes that also starts earlier (in a smaller
    doc_id, or before in the same text) goes; runs are judged on the input and
    never cross documents. ``kept`` holds the other bytes, which may cut
    characters. Null texts are empty. Rows of equal doc_id and text are one document,
    and each of them gets its result. Texts with one doc_id are told apart by a hash,
    which also orders them; rows without doc_id come last. Other columns are left out.
    """
    windows = Windows(size, max(1, size // 3), words=False, keep_first=True, most_in_task=8192)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_groups(batches, "gram"):
            texts = rows["text"]
            sizes = np.array([len(t) for t in texts])
            buckets = refined_buckets(np.frombuffer(b"".join(texts), np.uint8), size)
            counts = sizes - size + 1
            row = np.repeat(np.arange(len(texts)), counts)
            step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            own = buckets[(np.cumsum(sizes) - sizes)[row] + step]
            later = np.ones(len(own), dtype=bool)
            later[np.unique(own, return_index=True)[1]] = False
            begins = later & ~np.append(False, later[:-1] & (row[1:] == row[:-1]))
            new = np.flatnonzero(begins)
            n = np.bincount(np.cumsum(begins)[later] - 1, minlength=len(new))
            row = row[new]
            yield pa.RecordBatch.from_pydict({"doc": pa.array(rows["doc"][row]), "version": pa.array(rows["version"][row]), "at": pa.array(rows["at"][row] + step[new], pa.int32()), "n": pa.array(n, pa.int32())})

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column("text")):
                _, _, at, codes = windows.elements(data, offsets)
                gone = removed_elements(windows, codes, at, batch.column("places").slice(lo, hi - lo))
                total = np.concatenate([[0], np.cumsum(gone)])
                edge = np.zeros(len(data) + 1, dtype=bool)
                edge[offsets] = True
                begins = np.concatenate([[0], np.cumsum(gone & (~np.append(False, gone[:-1]) | edge[:-1]))])
                left = data[~gone].tobytes()
                cuts = (offsets - total[offsets]).tolist()
                kept = [left[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(lo, hi - lo), "n_bytes": pa.array(np.diff(offsets), pa.int64()), "n_removed": pa.array(np.diff(total[offsets]), pa.int64()),
                    "n_spans": pa.array(np.diff(begins[offsets]), pa.int64()), "kept_sha256": pa.array([sha256(x).hexdigest() for x in kept]), "kept": pa.array(kept, pa.binary()),
                })

    documents = keyed(documents)
    places = repeated_places(documents, windows, compare)
    return with_places(documents, places, ["at", "n"]).mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without runs of 100 repeated bytes."""
    return remove_repeated_bytes(spark.read.parquet(table_path(data_dir, "documents"))).drop("kept")
