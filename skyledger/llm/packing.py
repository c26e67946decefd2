"""Packing of tokenized documents into sequences of a fixed length.

Bulk-synchronous best fit. Documents and gaps (what is left of opened sequences)
are sorted by size into ranges. Each task sweeps its range: every gap, the
tightest first, takes the largest documents that fit. Gaps that find nothing in
their range are dealt to documents left over in lower ranges, by their ranks.
Then the gaps have shrunk, and the next round begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.byte_pairs import read_tokenizer, token_pieces
from skyledger.sources.stages import StageStore
from skyledger.sources.tables import table_path

SWEPT = "key long, size int, gap boolean, sequence long, offset int, part int, place int"
MEETINGS = "part int, low int, high int, gap_part int, gap_low int, each int"
ROWS_IN_TASK = 500_000
DRAWS = 1 << 14


def fill_gaps(sizes: np.ndarray, spaces: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Let each gap, the tightest first, take the largest documents that fit.

    Returns the gap that each document went to (-1: none), its offset in the
    sequence, and the space left in each gap.
    """
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i, size in enumerate(sizes.tolist()):
        waiting[size].append(i)
    present = sum(1 << size for size, rows in enumerate(waiting) if rows)
    gap, offset, left = np.full(len(sizes), -1), np.zeros(len(sizes), np.int32), spaces.copy()
    for g in np.argsort(spaces, kind="stable").tolist():
        space = int(spaces[g])
        while fitting := present & ((2 << space) - 1):
            size = fitting.bit_length() - 1
            i = waiting[size].pop()
            if not waiting[size]:
                present ^= 1 << size
            gap[i], offset[i] = g, capacity - space
            space -= size
        left[g] = space
    return gap, offset, left


def sweep(capacity: int):
    """Task that fills the gaps of one range. Documents left over, from the
    largest, and untouched gaps, from the tightest, get their ``place``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        key, size, is_gap = (pa.chunked_array([b.column(k) for b in rows]).to_numpy() for k in range(3))
        docs, gaps = np.flatnonzero(~is_gap), np.flatnonzero(is_gap)
        into, offset, left = fill_gaps(size[docs], size[gaps], capacity)
        found = into >= 0
        sequence, at, place = np.full(len(key), -1), np.zeros(len(key), np.int32), np.full(len(key), -1, np.int32)
        sequence[docs[found]], at[docs[found]] = key[gaps[into[found]]], offset[found]
        rest = docs[~found]
        place[rest[np.argsort(-size[rest], kind="stable")]] = np.arange(len(rest))
        same = gaps[left == size[gaps]]
        place[same[np.argsort(size[same], kind="stable")]] = np.arange(len(same))
        size = size.copy()
        size[gaps] = left
        yield pa.RecordBatch.from_arrays([
            pa.array(key), pa.array(size, pa.int32()), pa.array(is_gap), pa.array(sequence, mask=sequence < 0), pa.array(at),
            pa.array(np.full(len(key), TaskContext.get().partitionId()), pa.int32()), pa.array(place, mask=place < 0),
        ], names=["key", "size", "gap", "sequence", "offset", "part", "place"])

    return run


def meetings(ranges: list[Row]) -> list[tuple[int, int, int, int, int, int]]:
    """Deal untouched gaps to documents left over in lower ranges, the nearest
    range first: places low to high of ``part`` go to the gaps of ``gap_part``
    from ``gap_low`` on, ``each`` to a gap."""
    found, waiting = [], []
    for part in sorted({r.part for r in ranges}):
        for r in (r for r in ranges if r.part == part and r.gap):
            at = 0
            while at < r.n and waiting:
                lower = waiting[-1]
                each = r.least // lower["most"]
                docs = min(lower["n"] - lower["at"], (r.n - at) * each)
                found.append((lower["part"], lower["at"], lower["at"] + docs, part, at, each))
                at += ceil(docs / each)
                lower["at"] += docs
                if lower["at"] == lower["n"]:
                    waiting.pop()
        waiting += [{"part": part, "at": 0, "n": r.n, "most": r.most} for r in ranges if r.part == part and not r.gap]
    return found


def opening(docs: DataFrame, sizes: dict[int, int], capacity: int) -> Column:
    """Which documents open a sequence when no gap fits any: those of more than
    half a sequence, and the largest of the others up to the fewest sequences
    that could hold all. Of the last size, some are drawn by a hash."""
    wanted = max(sum(n for size, n in sizes.items() if 2 * size > capacity), ceil(sum(size * n for size, n in sizes.items()) / capacity))
    for size in sorted(sizes, reverse=True):
        if wanted <= sizes[size]:
            break
        wanted -= sizes[size]
    draw = F.pmod(F.xxhash64("key"), F.lit(DRAWS))
    drawn = sorted(docs.where(F.col("size") == size).groupBy(draw.alias("draw")).count().collect())
    below = drawn[0].draw + 1
    for draws, n in drawn:
        if n > wanted:
            break
        below, wanted = draws + 1, wanted - n
    return (F.col("size") > size) | ((F.col("size") == size) & (draw < below))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and the ``offset`` at which each lies.

    Pieces have a ``length`` of 1 to ``capacity``. Those of one sequence follow
    each other without a gap from offset 0. Repeated rows are packed one by one;
    input columns named like the two new ones are replaced.
    """
    spark = pieces.sparkSession
    stages = StageStore(spark)
    keyed = stages.write(pieces.select(F.monotonically_increasing_id().alias("key"), F.struct(*pieces.columns).alias("piece")), "pieces")
    state = keyed.select("key", F.col("piece.length").cast("int").alias("size"), F.lit(False).alias("gap"))
    placed, turn, width = [], 0, int(spark.conf.get("spark.sql.shuffle.partitions"))
    while True:
        counts = state.groupBy("gap", "size").count().collect()
        sizes = {r["size"]: r["count"] for r in counts if not r.gap}
        if not sizes:
            break
        if min(sizes) < 1 or max(sizes) > capacity:
            raise ValueError(f"lengths must be from 1 to {capacity}")
        if max((r["size"] for r in counts if r.gap), default=0) < min(sizes):
            docs = state.where("not gap")
            opens = opening(docs, sizes, capacity)
            state = docs.select("key", F.when(opens, capacity - F.col("size")).otherwise(F.col("size")).alias("size"), opens.alias("gap"))
        state = state.where(~F.col("gap") | (F.col("size") >= min(sizes)))
        rows = sum(r["count"] for r in counts)
        parts = min(ceil(rows / 4096), max(width, rows // ROWS_IN_TASK))
        ranges = state.repartitionByRange(parts, "size", "gap", F.xxhash64("key"))
        swept = stages.write(ranges.mapInArrow(sweep(capacity), SWEPT), f"swept-{turn}")
        placed.append(swept.where("sequence is not null"))
        left = swept.where("sequence is null")
        found = meetings(left.where("place is not null").groupBy("part", "gap").agg(F.count("*").cast("int").alias("n"), F.min("size").alias("least"), F.max("size").alias("most")).collect())
        if found:
            left = stages.write(settle(left, spark.createDataFrame(found, MEETINGS), capacity), f"settled-{turn}")
            placed.append(left.where("sequence is not null"))
            left = left.where("sequence is null")
        state = left.select("key", "size", "gap")
        turn += 1
    # A piece without a place has opened the sequence that bears its key.
    places = spark.createDataFrame([], "key long, sequence long, offset int")
    for found in placed:
        places = places.union(found.select("key", "sequence", "offset"))
    packed = keyed.join(places, "key", "left").select(
        *(F.col(f"piece.{c}") for c in pieces.columns if c not in ("sequence_id", "offset")),
        F.coalesce("sequence", "key").alias("sequence_id"), F.coalesce(F.col("offset").cast("long"), F.lit(0)).alias("offset"),
    )
    packed = stages.write(packed, "packed")
    stages.drop(*(name for name in list(stages.written) if name != "packed"))
    return packed


def settle(left: DataFrame, met: DataFrame, capacity: int) -> DataFrame:
    """Put documents into the gaps that they meet, one after the other."""
    docs = left.where("not gap").alias("d").join(F.broadcast(met).alias("m"), F.expr("d.part = m.part and d.place >= m.low and d.place < m.high"), "left")
    nth = F.expr("d.place - m.low")
    docs = docs.select("d.key", "d.size", "d.gap", F.col("m.gap_part").alias("part"), (F.col("m.gap_low") + F.floor(nth / F.col("m.each"))).cast("int").alias("place"), (nth % F.col("m.each")).alias("nth"))
    gaps = left.where("gap").select("key", "size", "gap", "part", "place", F.lit(-1).alias("nth"))
    alone = docs.union(gaps).where("place is null").select("key", "size", "gap", F.lit(None).cast("long").alias("sequence"), F.lit(None).cast("int").alias("offset"))
    group = Window.partitionBy("part", "place").orderBy("nth")
    taken = F.sum(F.when(~F.col("gap"), F.col("size")).otherwise(0))
    both = docs.union(gaps).where("place is not null").select(
        "*", F.first("key").over(group).alias("sequence"), F.first("size").over(group).alias("space"), taken.over(group).alias("upto"),
        taken.over(Window.partitionBy("part", "place")).alias("all"),
    )
    return alone.union(both.select(
        "key", F.when(F.col("gap"), F.col("size") - F.col("all")).otherwise(F.col("size")).cast("int"), "gap", F.when(~F.col("gap"), F.col("sequence")),
        F.when(~F.col("gap"), capacity - F.col("space") + F.col("upto") - F.col("size")).cast("int"),
    ))


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text), end each with ``end_id``, cut those
    longer than ``capacity`` and pack the pieces into sequences.

    ``tokenizer`` is the content of a tokenizer file. Null counts as an empty
    text, which is packed as its end token. ``with_ids`` adds the tokens.
    """
    return pack(token_pieces(documents, tokenizer, capacity, end_id, with_ids), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens, a row per piece."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")), read_tokenizer())
