"""SimHash near-duplicates by the generalised pigeonhole principle.

Fingerprints link at a few differing bits. The 64 bits are dealt to parts,
correlated bits together, and each part gets a threshold of its own: if the
thresholds plus one sum up to the distance plus one, linked fingerprints agree
to within the threshold in at least one part. Parts and thresholds are chosen
by dynamic programming on candidate counts taken from all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm.blocks import text_blocks, word_spans
from skyledger.llm.components import connected_components
from skyledger.llm.groups import pair_cells, sorted_groups
from skyledger.session import checkpoint_root
from skyledger.sources.tables import table_path

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BITS = 64


def block_fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    """Fingerprint of each text; 0 without words."""
    starts, ends, at = word_spans(data, offsets)
    sizes = ends - starts
    new = np.cumsum(sizes + 1) - sizes - 1
    text = np.full(int((sizes + 1).sum()), 32, dtype=np.uint8)
    step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    text[np.repeat(new, sizes) + step] = LOWER[data[np.repeat(starts, sizes) + step]]
    words = np.diff(at)
    grams = np.where(words > 0, np.maximum(1, words - shingle + 1), 0)
    first = np.cumsum(grams) - grams
    begin = np.repeat(at[:-1], grams) + np.arange(grams.sum()) - np.repeat(first, grams)
    last = np.minimum(begin + shingle, np.repeat(at[1:], grams)) - 1
    joined = text.tobytes()
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(new[begin].tolist(), (new + sizes)[last].tolist())], dtype=np.uint64)
    out = np.zeros(len(words), dtype=np.uint64)
    some = grams > 0
    if some.any():
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, first[some], axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * ones > grams[some, None], axis=1).view(np.uint64).ravel()
    return out


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the 64 fingerprint bits (``bits``, as a long) of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [block_fingerprints(data, offsets, shingle) for _, _, data, offsets in text_blocks(batch.column("text"))]
            if found:
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "bits": pa.array(np.concatenate(found).view(np.int64))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, bits long")


def bit_correlations(distinct: DataFrame) -> np.ndarray:
    """Absolute correlation of each pair of bits over all fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            bits = np.hstack([bits, np.ones((len(bits), 1), np.float32)])
            total += bits.T @ bits
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(total.size), pa.int32()), "n": pa.array(total.ravel())})

    rows = distinct.select("bits").mapInArrow(run, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    both = np.zeros((BITS + 1) ** 2)
    both[rows["cell"]] = rows["n"]
    both = both.reshape(BITS + 1, -1) / max(1, both[-1])
    mean = both[-1, :-1]
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    return np.abs(both[:-1, :-1] - np.outer(mean, mean)) / np.outer(spread, spread)


def group_bits(correlation: np.ndarray, parts: int) -> list[int]:
    """Bit masks of nearly equal width; each part gathers the bits that go most
    with those it has."""
    left, masks = list(range(BITS)), []
    for part in range(parts):
        group = [left.pop(0)]
        while len(group) < (BITS + part) // parts and left:
            group.append(left.pop(int(np.argmax(correlation[np.ix_(left, group)].sum(axis=1)))))
        masks.append(sum(1 << b for b in group))
    masks[-1] |= sum(1 << b for b in left)
    return masks


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds of least total cost. ``costs[i][t + 1]`` is that of threshold t
    in part i, where -1 leaves the part out; t + 1 must sum up to distance + 1."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, more in enumerate(part[: distance + 2 - spent]):
                if spent + t not in step or cost + more < step[spent + t][0]:
                    step[spent + t] = (cost + more, [*chosen, t - 1])
        best = step
    return best[distance + 1]


def choose_parts(distinct: DataFrame, distance: int) -> list[tuple[int, int]]:
    """(bit mask, threshold) of each part used.

    A part's cost is the rows that it emits and the pairs that it makes meet,
    estimated from how often fingerprints agree in it.
    """
    correlation = bit_correlations(distinct)
    plans = {n: group_bits(correlation, n) for n in range(2, distance + 2)} if distance else {1: [-1]}
    masks = [(n, i, m) for n, plan in plans.items() for i, m in enumerate(plan)]
    keys = F.explode(F.array(*[F.struct(F.lit(n).alias("n"), F.lit(i).alias("i"), F.col("bits").bitwiseAND(_signed(m)).alias("key")) for n, i, m in masks])).alias("x")
    met = {(r["n"], r["i"]): (r["rows"], r["pairs"]) for r in distinct.select(keys).groupBy("x").count().groupBy("x.n", "x.i").agg(F.sum("count").alias("rows"), F.sum(F.col("count") * F.col("count").cast("double")).alias("pairs")).collect()}
    best = None
    for n, plan in plans.items():
        costs = []
        for i, mask in enumerate(plan):
            rows, pairs = met.get((n, i), (0, 0.0))
            near = [sum(comb(mask.bit_count(), k) for k in range(t + 1)) for t in range(distance + 1)]
            costs.append([0.0, *(x * (20 * rows + pairs) for x in near)])
        cost, thresholds = allocate(costs, distance)
        if best is None or cost < best[0]:
            best = (cost, [(m, t) for m, t in zip(plan, thresholds) if t >= 0])
    return best[1]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def part_keys(number: int, mask: int, threshold: int) -> Column:
    """The part's bits, and as probes all values within the threshold of them."""
    places = [b for b in range(BITS) if mask >> b & 1]
    flips = [sum(1 << b for b in c) for t in range(threshold + 1) for c in combinations(places, t)]
    own = F.col("bits").bitwiseAND(_signed(mask))
    key = lambda flip: F.struct(F.lit(number).alias("part"), own.bitwiseXOR(flip).alias("value"), (flip != 0).alias("probe"))
    return F.transform(F.array(*[F.lit(_signed(x)).cast("long") for x in flips]), key)


def linked_pairs(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all rows of ``distinct`` (bits, id) whose bits
    differ in at most ``distance`` places.

    Members of a large group are linked to one of them instead of pairwise.
    """
    probes = [part_keys(i, *part) for i, part in enumerate(choose_parts(distinct, distance))]
    rows = distinct.select("id", "bits", F.explode(F.concat(*probes)).alias("x")).select("id", "bits", F.xxhash64("x.part", "x.value").alias("key"), "x.probe")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "cell"):
            pairs = close_pairs(*(group[c] for c in ("starts", "id", "bits", "probe")), distance)
            yield pa.RecordBatch.from_pydict({"a": pa.array(pairs[0], pa.int64()), "b": pa.array(pairs[1], pa.int64())})

    return pair_cells(rows, "key", ["id", "bits", "probe"]).mapInArrow(link, "a long, b long").distinct()


def close_pairs(starts: np.ndarray, ids: np.ndarray, bits: np.ndarray, probe: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within groups of neighbouring rows that begin at ``starts``."""
    sizes = np.diff(np.append(starts, len(ids)))
    small = np.repeat(sizes <= 24, sizes)
    later = np.where(small, np.repeat(starts + sizes, sizes) - np.arange(len(ids)) - 1, 0)
    left = np.repeat(np.arange(len(ids)), later)
    right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(later) - later, later)
    near = (np.bitwise_count(bits[left] ^ bits[right]) <= distance) & ~(probe[left] & probe[right]) & (ids[left] != ids[right])
    a, b = [ids[left[near]]], [ids[right[near]]]
    for start, size in zip(starts[sizes > 24].tolist(), sizes[sizes > 24].tolist()):
        own, own_bits = ids[start : start + size], bits[start : start + size]
        close = np.bitwise_count(own_bits[:, None] ^ own_bits[None, :]) <= distance
        label = own.copy()
        while True:  # the smallest id that links reach within the group
            least = np.where(close, label[None, :], np.iinfo(np.int64).max).min(axis=1)
            if (least == label).all():
                break
            label = least
        a.append(own[label != own])
        b.append(label[label != own])
    a, b = np.concatenate(a), np.concatenate(b)
    return np.minimum(a, b), np.maximum(a, b)


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    A component is what links of at most ``distance`` differing bits connect;
    it is named by its smallest doc_id. Texts without words share fingerprint
    zero. A row without doc_id belongs to its fingerprint's component, but names
    none.
    """
    checkpoint_root(documents.sparkSession)
    marks = fingerprints(documents, shingle).checkpoint()
    distinct = marks.groupBy("bits").agg(F.min("doc_id").alias("id"))
    found = connected_components(linked_pairs(distinct.where("id is not null"), distance))
    named = distinct.join(found, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return marks.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
