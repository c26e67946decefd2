"""Line dedup by an exact set-similarity join.

A line's tokens are its distinct words. All lines order their tokens alike, the
rarest first. Lines of a given Jaccard similarity then share a token within a
short prefix; candidates must also be of similar size, have enough tokens around
the shared one, and agree in a small signature of their sets, before the sets
are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.bitmap import hash_bitmap, in_bitmap
from skyledger.llm.blocks import mixed, text_blocks, text_lines, word_hashes, word_spans
from skyledger.llm.groups import sorted_groups
from skyledger.sources.stages import StageStore
from skyledger.sources.tables import table_path

RARITY_BITS = 20
PART = 4096
TOKEN_BITS = 40
LINES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 18
WORDS_PER_BUCKET = 1 << 21
#: Sizes and places from LONG on are kept as LONG, and then rule nothing out.
LONG = 65535
POSTING = np.dtype([("key", "u4"), ("line", "u8"), ("low", "u8"), ("high", "u8"), ("size", "u2"), ("place", "u2")])


def to_steps(counts: np.ndarray) -> np.ndarray:
    """Counts as one byte each, in steps of an eighth."""
    return np.minimum(255, np.rint(6 * np.log2(1 + counts))).astype(np.uint8)


def from_steps(steps: np.ndarray) -> np.ndarray:
    return np.exp2(steps / 6) - 1


def word_rarity(documents: DataFrame) -> np.ndarray:
    """How often words occur, in steps, by a few bits of their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                starts, ends, _ = word_spans(data, offsets)
                total += np.bincount((word_hashes(data, starts, ends) >> np.uint64(64 - RARITY_BITS)).astype(np.int64), minlength=len(total))
        parts = to_steps(total).reshape(-1, PART)
        some = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_pydict({"part": pa.array(some, pa.int32()), "steps": pa.array([parts[i].tobytes() for i in some], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, steps in zip(*(c.to_pylist() for c in batch.columns)):
                sums[part] = sums.get(part, 0) + from_steps(np.frombuffer(steps, np.uint8))
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(sums), pa.int32()), "steps": pa.array([to_steps(x).tobytes() for x in sums.values()], pa.binary())})

    kind = "part int, steps binary"
    rarity = np.zeros(1 << RARITY_BITS, dtype=np.uint8)
    for part, steps in documents.select("text").mapInArrow(count, kind).repartition("part").mapInArrow(add, kind).toLocalIterator():
        rarity[part * PART : (part + 1) * PART] = np.frombuffer(steps, np.uint8)
    return rarity


def line_tokens(data: np.ndarray, offsets: np.ndarray, rarity: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """Lines that have a word: text ``row``, number ``no``, a hash of the token set
    (``line``), and the distinct ``tokens`` from ``first`` on, ``size`` of them.

    A token is a word's rarity followed by 40 bits of its hash, so tokens in
    order of size are in order of rarity.
    """
    starts, ends, _ = word_spans(data, offsets)
    codes = word_hashes(data, starts, ends)
    codes = rarity[(codes >> np.uint64(64 - RARITY_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(TOKEN_BITS) | codes & np.uint64((1 << TOKEN_BITS) - 1)
    begin, end, row, no = text_lines(data, offsets)
    begin, end = np.searchsorted(starts, begin), np.searchsorted(starts, end)
    some = end > begin
    begin, end, row, no = begin[some], end[some], row[some], no[some]
    for lo in range(0, len(begin), LINES_AT_ONCE):
        hi = min(lo + LINES_AT_ONCE, len(begin))
        line = np.repeat(np.arange(hi - lo, dtype=np.uint64), end[lo:hi] - begin[lo:hi])
        both = np.sort(line << np.uint64(48) | codes[begin[lo] : end[hi - 1]])
        both = both[np.append(True, both[1:] != both[:-1])]
        tokens = both & np.uint64((1 << 48) - 1)
        size = np.bincount((both >> np.uint64(48)).astype(np.int64), minlength=hi - lo)
        first = np.cumsum(size) - size
        yield {"row": row[lo:hi], "no": no[lo:hi], "line": mixed(np.add.reduceat(mixed(tokens), first) + size.astype(np.uint64)), "tokens": tokens, "first": first, "size": size}


def steps_within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each of ``counts``, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def signatures(found: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """128 bits for each line: whether an odd number of its tokens falls on each.
    Two sets differ in at least as many tokens as their bits do."""
    bit = np.uint64(1) << (found["tokens"] & np.uint64(63))
    upper = (found["tokens"] & np.uint64(64)).astype(bool)
    return np.bitwise_xor.reduceat(np.where(upper, np.uint64(0), bit), found["first"]), np.bitwise_xor.reduceat(np.where(upper, bit, np.uint64(0)), found["first"])


def postings(found: dict[str, np.ndarray], similarity: float, hot: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which each different line meets all lines that resemble it,
    and what is known of the line there.

    These are the tokens of its prefix. A token that occurs over ``hot`` times
    is joined with each later one of a prefix that is one token longer: lines
    that meet at a common word share a second one there.
    """
    least = np.ceil(similarity * found["size"] - 1e-9).astype(np.int64)
    _, lines = np.unique(found["line"], return_index=True)
    # Smaller sets resemble only their equals, which need no key.
    lines = lines[(least[lines] > 1) & (found["size"][lines] >= similarity * (found["size"][lines] + 1) - 1e-9)]
    prefix = found["size"][lines] - least[lines] + 1
    line, place = np.repeat(lines, prefix), steps_within(prefix)
    at = found["first"][line] + place
    common = found["tokens"][at] >> np.uint64(TOKEN_BITS) > to_steps(np.array(hot))
    others = np.where(common, np.repeat(prefix, prefix) - place, 1)
    second = np.repeat(at, others) + 1 + steps_within(others)
    line, place, at, common = (np.repeat(x, others) for x in (line, place, at, common))
    rows = np.zeros(len(line), dtype=POSTING)
    key = mixed(found["tokens"][at])
    key[common] = mixed(key[common] + found["tokens"][second[common]])
    low, high = signatures(found)
    rows["key"], rows["line"], rows["low"], rows["high"] = key >> np.uint64(32), found["line"][line], low[line], high[line]
    rows["size"], rows["place"] = np.minimum(found["size"][line], LONG), np.minimum(place, LONG)
    return key, rows


def packed(keys: np.ndarray, rows: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Postings as one row per bucket of keys."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    which, first = np.unique(bucket[order], return_index=True)
    ends = np.append(first, len(rows)).astype(np.int32) * np.int32(POSTING.itemsize)
    return pa.RecordBatch.from_pydict({"bucket": pa.array(which, pa.int64()), "rows": pa.Array.from_buffers(pa.binary(), len(which), [None, pa.py_buffer(ends), pa.py_buffer(rows[order].tobytes())])})


def possible_partners(rows: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Lines that can reach the similarity with another one of the same key, and
    for each a hash of all such lines of the key."""
    rows = rows[np.lexsort((rows["line"], rows["size"], rows["key"]))]
    rows = rows[np.append(True, (rows["key"][1:] != rows["key"][:-1]) | (rows["line"][1:] != rows["line"][:-1]))]
    same = rows["key"][1:] == rows["key"][:-1]
    rows = rows[np.append(False, same) | np.append(same, False)]
    if not len(rows):
        return rows["line"], rows["line"]
    group = np.cumsum(np.append(False, rows["key"][1:] != rows["key"][:-1]))
    size, place, low, high = rows["size"].astype(np.int64), rows["place"].astype(np.int64), rows["low"], rows["high"]
    upto = np.searchsorted(group << 32 | size, group << 32 | np.floor(size / similarity + 1e-9).astype(np.int64), "right")
    partners = upto - np.arange(len(rows)) - 1
    total = np.cumsum(partners)
    possible, lo = np.zeros(len(rows), dtype=bool), 0
    while lo < len(rows):
        hi = max(lo + 1, int(np.searchsorted(total, total[lo] - partners[lo] + PAIRS_AT_ONCE, "right")))
        a = np.repeat(np.arange(lo, hi), partners[lo:hi])
        b = a + 1 + steps_within(partners[lo:hi])
        both = size[a] + size[b]
        around = np.minimum(place[a], place[b]) + np.minimum(size[a] - place[a], size[b] - place[b])
        differ = np.bitwise_count(low[a] ^ low[b]).astype(np.int64) + np.bitwise_count(high[a] ^ high[b])
        fits = np.minimum(around, (both - differ) // 2) >= np.ceil(similarity / (1 + similarity) * both - 1e-9)
        fits |= size[b] == LONG
        possible[a[fits]] = possible[b[fits]] = True
        lo = hi
    group, line = group[possible], rows["line"][possible]
    if not len(line):
        return line, line
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    members = np.add.reduceat(mixed(line), starts)
    return line, np.repeat(members, np.diff(np.append(starts, len(line))))


def similar(a: frozenset, b: frozenset, similarity: float) -> bool:
    """Whether two token sets reach the Jaccard similarity."""
    if min(len(a), len(b)) < similarity * max(len(a), len(b)) - 1e-9:
        return False
    return len(a & b) >= ceil(similarity / (1 + similarity) * (len(a) + len(b)) - 1e-9)


def repeated_lines(documents: DataFrame, similarity: float, hot: int) -> DataFrame:
    """doc_id, ``mark`` and number ``no`` of each line that an earlier one resembles."""
    context, stages = documents.sparkSession.sparkContext, StageStore(documents.sparkSession)
    steps = word_rarity(documents)
    rarity, buckets = context.broadcast(steps), 64 + int(from_steps(steps).sum() / WORDS_PER_BUCKET)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                for found in line_tokens(data, offsets, rarity.value):
                    yield packed(*postings(found, similarity, hot), buckets)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in sorted_groups(batches, "bucket"):
            for rows in np.split(some["rows"], some["starts"][1:]):
                line, members = possible_partners(np.frombuffer(b"".join(rows), POSTING), similarity)
                yield pa.RecordBatch.from_pydict({"members": pa.array(members.view(np.int64)), "line": pa.array(line.view(np.int64))})

    met = documents.select("text").mapInArrow(post, "bucket long, rows binary").repartition("bucket").sortWithinPartitions("bucket")
    # Tokens that the same lines share give equal groups, which are compared once.
    groups = stages.write(met.mapInArrow(meet, "members long, line long").distinct(), "groups")
    wanted = context.broadcast(hash_bitmap(groups.select("line"), lambda batch: iter([batch.column("line").to_numpy().view(np.uint64)])))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = batch.column("doc_id"), batch.column("mark")
            for lo, _, data, offsets in text_blocks(batch.column("text")):
                for found in line_tokens(data, offsets, rarity.value):
                    asked = np.zeros(len(found["line"]), dtype=bool)
                    asked[np.unique(found["line"], return_index=True)[1]] = True
                    asked &= in_bitmap(wanted.value, found["line"])
                    sets = [found["tokens"][a : a + n].tobytes() if x else None for x, a, n in zip(asked.tolist(), found["first"].tolist(), found["size"].tolist())]
                    row = pa.array(lo + found["row"])
                    yield pa.RecordBatch.from_pydict({"line": pa.array(found["line"].view(np.int64)), "doc_id": ids.take(row), "mark": marks.take(row), "no": pa.array(found["no"], pa.int32()), "tokens": pa.array(sets, pa.binary())})

    lines = stages.write(documents.mapInArrow(whole, "line long, doc_id long, mark long, no int, tokens binary"), "lines")
    wanted.destroy()
    rarity.destroy()
    place = F.struct("doc_id", "mark", "no")
    firsts = stages.write(lines.groupBy("line").agg(F.min(place).alias("at")), "firsts")
    tokens = lines.where("tokens is not null").groupBy("line").agg(F.first("tokens").alias("tokens"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_groups(batches, "members"):
            later, starts = [], rows["starts"].tolist()
            for lo, hi in zip(starts, [*starts[1:], len(rows["line"])]):
                seen: list[frozenset] = []
                for i in range(lo, hi):
                    own = frozenset(np.frombuffer(rows["tokens"][i], np.int64).tolist())
                    if any(similar(other, own, similarity) for other in seen):
                        later.append(rows["line"][i])
                    seen.append(own)
            yield pa.RecordBatch.from_pydict({"line": pa.array(later, pa.int64())})

    ordered = groups.join(tokens, "line").join(firsts, "line").repartition("members").sortWithinPartitions("members", "at")
    later = ordered.select("members", "line", "tokens").mapInArrow(compare, "line long").distinct().withColumn("resembles", F.lit(True))
    judged = firsts.join(later, "line", "left")
    gone = lines.select("line", "doc_id", "mark", "no").join(judged, "line").where(F.col("resembles") | (place != F.col("at")))
    gone = stages.write(gone.select("doc_id", "mark", "no"), "gone")
    stages.drop("groups", "lines", "firsts")
    return gone


def remove_repeated_lines(documents: DataFrame, similarity: float = 0.8, hot: int = 20_000) -> DataFrame:
    """``documents`` without lines that resemble an earlier one, and with the
    number of ``lines_removed``.

    Lines resemble each other if their sets of words have at least this Jaccard
    ``similarity``. Earlier is by doc_id and place. Lines are judged on the
    input, so that a removed line still counts. Lines without a word stay, as do
    null texts and all lines of rows without doc_id. Rows with equal doc_id and
    text count as one document and get equal results; rows with equal doc_id and
    different texts are different documents, in a fixed order. Words that occur
    over ``hot`` times lead lines together in pairs only.
    """
    documents = documents.drop("lines_removed")
    marked = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("mark"))
    gone = repeated_lines(marked.where("doc_id is not null").select("doc_id", "mark", "row.text"), similarity, hot)
    places = gone.groupBy("doc_id", "mark").agg(F.collect_set("no").alias("places"))
    lines = F.split("row.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("places"))
    kept = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    text = F.when(F.col("places").isNull(), F.col("row.text")).otherwise(kept)
    removed = F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).alias("lines_removed")
    return marked.join(places, ["doc_id", "mark"], "left").select(F.col("row").withField("text", text).alias("row"), removed).select("row.*", "lines_removed")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that resemble earlier ones."""
    return remove_repeated_lines(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
