"""Benchmark decontamination by greedy string tiling.

Documents that share a seed of a few words with a benchmark item are compared
with it: the longest run of words that both still have unmarked, found with
Karp-Rabin hashes, is marked in both, again and again. The share of the item
that ends up covered shows leaks even where passages were reordered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from skyledger.llm.blocks import BYTE_CODES, covered, range_hashes, text_blocks, whole_windows, window_hashes
from skyledger.sources.tables import table_path

#: Letters in lower case; ASCII characters other than letters and digits part words.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[[i for i in range(128) if not chr(i).isalnum()]] = 32


def folded_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, regardless of case and punctuation, and the texts'
    offsets into the words."""
    data = FOLD[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = data != 32
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return range_hashes(BYTE_CODES[data], starts, ends), np.searchsorted(starts, offsets)


def longest_common_run(a: np.ndarray, b: np.ndarray, least: int) -> tuple[int, int, int]:
    """Start in both and length of the longest common run of at least ``least``
    elements; length 0 if there is none. Found by halving, as any shorter run
    exists wherever a longer one does."""
    best = (0, 0, 0)
    low, high = least, min(len(a), len(b))
    size = low
    while low <= high:
        _, at_a, at_b = np.intersect1d(window_hashes(a, size), window_hashes(b, size), return_indices=True)
        if len(at_a):
            best, low = (int(at_a[0]), int(at_b[0]), size), size + 1
        else:
            high = size - 1
        size = (low + high + 1) // 2
    return best


def tiled_share(document: np.ndarray, item: np.ndarray, least: int) -> float:
    """Share of the item's words in greedily marked common runs."""
    document, item = document.copy(), item.copy()
    marked = 0
    while True:
        at, at_item, size = longest_common_run(document, item, least)
        if not size:
            return marked / len(item)
        document[at : at + size] = np.arange(size, dtype=np.uint64) * np.uint64(2) + np.uint64(2 * marked)
        item[at_item : at_item + size] = np.arange(size, dtype=np.uint64) * np.uint64(2) + np.uint64(2 * marked + 1)
        marked += size


class Items:
    """Benchmark items as word hashes, with every run of ``least`` words sorted."""

    def __init__(self, ids: list, texts: list, least: int):
        self.ids, self.least = ids, least
        texts = pa.array(texts, pa.string())
        parts = [folded_words(data, offsets) for _, _, data, offsets in text_blocks(texts, 1 << 40)]
        self.words, self.at = parts[0] if parts else (np.zeros(0, np.uint64), np.zeros(1, np.int64))
        whole = whole_windows(self.at, least)
        seeds = window_hashes(self.words, least)[whole]
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner = seeds[order], (np.searchsorted(self.at, whole, "right") - 1)[order]
        self.place = whole[order]

    def shares(self, words: np.ndarray, at: np.ndarray, threshold: float) -> list[list[tuple]]:
        """For each text: (item id, share) of items covered by the threshold."""
        found: list[list[tuple]] = [[] for _ in range(len(at) - 1)]
        whole = whole_windows(at, self.least)
        seeds = window_hashes(words, self.least)[whole]
        first, last = (np.searchsorted(self.seeds, seeds, side) for side in ("left", "right")) if len(self.seeds) else (np.zeros(len(seeds), np.int64),) * 2
        hits = np.flatnonzero(last > first)
        times = (last - first)[hits]
        match = np.repeat(first[hits], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        start = np.repeat(whole[hits], times)
        pair = (np.searchsorted(at, start, "right") - 1) * len(self.ids) + self.owner[match]
        order = np.argsort(pair, kind="stable")
        cuts = np.flatnonzero(np.diff(pair[order])) + 1
        for group in np.split(order, cuts) if len(order) else []:
            row, item = divmod(int(pair[group[0]]), len(self.ids))
            lo, hi = self.at[item], self.at[item + 1]
            if covered(hi - lo, np.unique(self.place[match[group]]) - lo, self.least).sum() < threshold * (hi - lo):
                continue  # even overlapping seeds cover too little
            kept = covered(at[row + 1] - at[row], np.unique(start[group]) - at[row], self.least)
            own = np.where(kept, words[at[row] : at[row + 1]], np.uint64(0))[kept | np.append(False, kept[:-1])]
            share = tiled_share(own, self.words[lo:hi], self.least)
            if share >= threshold:
                found[row].append((self.ids[item], share))
        return found


def benchmark_blocks(benchmark: DataFrame, least: int, block_bytes: int) -> Iterator[Items]:
    """The benchmark (item_id, text) in blocks of about ``block_bytes``."""
    rows = benchmark.select("item_id", "text").where("text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        yield Items(part["item_id"].to_pylist(), part["text"].to_pylist(), least)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, least: int = 5, threshold: float = 0.8, block_bytes: int = 32 << 20) -> DataFrame:
    """``documents`` with ``leaks``: the benchmark items that a text contains, as
    an array of item_id and share, in order of item_id.

    An item counts from ``threshold`` of its words on, in runs of ``least``
    words or more. Shorter items are never found; null texts contain nothing.
    Blocks of the benchmark are broadcast one after another.
    """
    leak = StructType([StructField("item_id", benchmark.schema["item_id"].dataType), StructField("share", DoubleType())])
    schema = StructType([*documents.drop("leaks").schema, StructField("leaks", ArrayType(leak))])
    out = documents.drop("leaks").withColumn("leaks", F.array().cast(ArrayType(leak)))
    for items in benchmark_blocks(benchmark, least, block_bytes):
        shared = documents.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found: list[list[tuple]] = []
                for _, _, data, offsets in text_blocks(batch.column(batch.schema.get_field_index("text"))):
                    found += shared.value.shares(*folded_words(data, offsets), threshold)
                before = batch.columns[-1]
                if any(found):
                    leaks = [sorted([*old, *({"item_id": i, "share": s} for i, s in new)], key=lambda x: (x["item_id"] is None, x["item_id"])) for old, new in zip(before.to_pylist(), found)]
                    before = pa.array(leaks, before.type)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], before], schema=batch.schema)

        out = out.mapInArrow(run, schema)
    return out


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the benchmark items it leaks, and whether there is any."""
    documents, benchmark = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    leaks = benchmark_leaks(documents.select("doc_id", "text"), benchmark)
    return leaks.select("doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks")
