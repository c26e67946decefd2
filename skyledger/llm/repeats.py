"""Runs of a fixed size (bytes or words) that occur more than once in a corpus.

Every window of ``size`` elements has an anchor, the ``gram`` of least hash in
it, so equal windows share an anchor and neighbouring windows form segments.
A count of all anchors settles the windows of those that occur once. Segments
that occur as a whole more than once settle theirs by a count. What is left are
the edges of repeated passages: segments that share an anchor but not all of
their windows.
Those are compared window by window, by the caller's method, and by counts
where too many of them share one anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.blocks import (
    BYTE_CODES,
    anchored_runs,
    covered,
    mixed,
    range_hashes,
    text_blocks,
    whole_windows,
    window_hashes,
    word_hashes,
    word_spans,
)
from skyledger.sources.stages import StageStore


@dataclass(frozen=True)
class Windows:
    """What is compared: runs of ``size`` words or bytes with anchors of ``gram``.

    With ``keep_first``, the occurrence that comes first by document and place
    is not a repeat; else all occurrences are. Up to ``most_in_task`` edge
    segments with one anchor are compared in one task.
    """

    size: int
    gram: int
    words: bool
    keep_first: bool
    most_in_task: int

    def elements(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each element, the texts' offsets into the
        elements, and the elements' codes."""
        if self.words:
            starts, ends, at = word_spans(data, offsets)
            return starts, ends, at, word_hashes(data, starts, ends)
        starts = np.arange(len(data))
        return starts, starts + 1, offsets, BYTE_CODES[data]

    def segments(self, codes: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
        """Segments of a block: row, anchor, hash, first window within the text,
        number of windows, and whether its text has the same segment before
        (``again``) or anywhere else (``twice``)."""
        grams = window_hashes(codes, self.gram)
        anchors, starts, sizes = anchored_runs(grams, self.size - self.gram + 1, whole_windows(at, self.size))
        row = np.searchsorted(at, starts, "right") - 1
        hashes = range_hashes(codes, starts, starts + sizes - 1 + self.size)
        _, first, which, times = np.unique(hashes ^ mixed(row.astype(np.uint64) + np.uint64(1)), return_index=True, return_inverse=True, return_counts=True)
        again = np.ones(len(row), dtype=bool)
        again[first] = False
        return {"row": row, "gram": grams[anchors], "segment": hashes, "at": starts - at[row], "n": sizes, "again": again, "twice": times[which] > 1}


def keyed(documents: DataFrame) -> DataFrame:
    """Documents with a key for their rows: ``doc``, which puts rows without doc_id
    last, and ``version``, a hash of the text. Rows equal in both are one document."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    return documents.select(doc.alias("doc"), F.xxhash64("text").alias("version"), "doc_id", "text")


def anchors(documents: DataFrame, windows: Windows) -> DataFrame:
    """The anchor (gram) of every segment, once for each segment of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                _, _, at, codes = windows.elements(data, offsets)
                found = windows.segments(codes, at)
                yield pa.RecordBatch.from_pydict({"gram": pa.array(found["gram"][~found["again"]].view(np.int64))})

    return documents.select("text").mapInArrow(run, "gram long")


def segments(documents: DataFrame, windows: Windows) -> DataFrame:
    """Every segment, once for each text: gram, segment, doc, version, at, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, version = batch.column("doc").to_numpy(), batch.column("version").to_numpy()
            for lo, _, data, offsets in text_blocks(batch.column("text")):
                _, _, at, codes = windows.elements(data, offsets)
                found = windows.segments(codes, at)
                found = {name: values[~found["again"]] for name, values in found.items()}
                row = lo + found["row"]
                yield pa.RecordBatch.from_pydict({
                    "gram": pa.array(found["gram"].view(np.int64)), "segment": pa.array(found["segment"].view(np.int64)), "doc": pa.array(doc[row]), "version": pa.array(version[row]),
                    "at": pa.array(found["at"], pa.int32()), "n": pa.array(found["n"], pa.int32()),
                })

    return documents.select("doc", "version", "text").mapInArrow(run, "gram long, segment long, doc long, version long, at int, n int")


def with_places(documents: DataFrame, places: DataFrame, columns: list[str]) -> DataFrame:
    """``documents`` with ``places``: each document's rows of ``places`` as one
    array, null without any."""
    lists = places.groupBy("doc", "version").agg(F.collect_set(F.struct(*columns)).alias("places"))
    return documents.join(lists, ["doc", "version"], "left")


def edge_texts(documents: DataFrame, edges: DataFrame, windows: Windows) -> DataFrame:
    """The text of each edge segment (gram, doc, version, at, text), or, where too
    many share an anchor (``hot``), the hash of each of its windows, without text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("places")
            doc, version = batch.column("doc").to_numpy(), batch.column("version").to_numpy()
            for lo, hi, data, offsets in text_blocks(batch.column("text")):
                places = lists.slice(lo, hi - lo)
                flat = places.flatten()
                at, n, gram, hot = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(4))
                row = np.repeat(np.arange(hi - lo), places.value_lengths().to_numpy())
                starts, ends, first, codes = windows.elements(data, offsets)
                begin = first[row] + at
                cold, hot = np.flatnonzero(~hot), np.flatnonzero(hot)
                whole = data.tobytes()
                texts = [whole[a:b] for a, b in zip(starts[begin[cold]].tolist(), ends[begin[cold] + n[cold] + windows.size - 2].tolist())]
                own = lo + row[cold]
                yield pa.RecordBatch.from_pydict({"gram": pa.array(gram[cold]), "doc": pa.array(doc[own]), "version": pa.array(version[own]), "at": pa.array(at[cold], pa.int32()), "text": pa.array(texts, pa.binary())})
                if len(hot):
                    step = np.arange(n[hot].sum()) - np.repeat(np.cumsum(n[hot]) - n[hot], n[hot])
                    hashes = window_hashes(codes, windows.size)[np.repeat(begin[hot], n[hot]) + step]
                    own = np.repeat(lo + row[hot], n[hot])
                    yield pa.RecordBatch.from_pydict({"gram": pa.array(hashes.view(np.int64)), "doc": pa.array(doc[own]), "version": pa.array(version[own]), "at": pa.array(np.repeat(at[hot], n[hot]) + step, pa.int32()), "text": pa.nulls(len(step), pa.binary())})

    placed = with_places(documents.select("doc", "version", "text"), edges, ["at", "n", "gram", "hot"]).where("places is not null")
    return placed.mapInArrow(run, "gram long, doc long, version long, at int, text binary")


def repeated_places(documents: DataFrame, windows: Windows, compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """doc, version, first window ``at`` and number ``n`` of repeated windows of
    ``keyed`` documents, apart from segments that one document holds more than once.

    ``compare`` gets edge segments (gram, doc, version, at, text) in this order and
    returns the windows among them that are repeats (doc, version, at, n).
    """
    stages = StageStore(documents.sparkSession)
    place = ["doc", "version", "at"]
    later = "not (doc = first.doc and version = first.version and at = first.at)" if windows.keep_first else "true"
    crowded = anchors(documents, windows).groupBy("gram").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    found = stages.write(segments(documents, windows).join(crowded, "gram", "left_semi"), "segments")
    distinct = stages.write(found.groupBy("gram", "segment").agg(F.min(F.struct(*place)).alias("first"), F.max(F.struct(*place)).alias("last"), F.first("n").alias("n")), "distinct")
    whole = found.join(distinct.where("first <> last").select("gram", "segment", "first"), ["gram", "segment"]).where(later)
    whole = stages.write(whole.select(*place, "n"), "whole")
    shared = distinct.groupBy("gram").agg(F.count(F.lit(1)).alias("segments")).where("segments > 1")
    edges = distinct.join(shared, "gram").select("gram", "first.*", "n", (F.col("segments") > windows.most_in_task).alias("hot"))
    texts = stages.write(edge_texts(documents, stages.write(edges, "edges"), windows), "texts")
    cold = texts.where("text is not null").repartition("gram").dropDuplicates(["gram", *place]).sortWithinPartitions("gram", *place)
    cold = cold.select("gram", *place, "text").mapInArrow(compare, "doc long, version long, at int, n int")
    hot = texts.where("text is null").select("gram", *place)
    times = hot.groupBy("gram").agg(F.min(F.struct(*place)).alias("first"), F.max(F.struct(*place)).alias("last")).where("first <> last")
    hot = hot.join(times, "gram").where(later)
    places = stages.write(whole.union(cold).union(hot.select(*place, F.lit(1).alias("n"))), "places")
    stages.drop("segments", "distinct", "whole", "edges", "texts")
    return places


def removed_elements(windows: Windows, codes: np.ndarray, at: np.ndarray, places: pa.Array) -> np.ndarray:
    """Which elements of a block are covered by repeated windows."""
    own = windows.segments(codes, at)
    own_kept = own["again"] if windows.keep_first else own["twice"]
    flat = places.flatten()
    row = np.repeat(np.arange(len(places)), places.value_lengths().fill_null(0).to_numpy())
    begin = np.concatenate([at[row] + flat.field(0).to_numpy(), at[own["row"]][own_kept] + own["at"][own_kept]])
    sizes = np.concatenate([flat.field(1).to_numpy(), own["n"][own_kept]])
    return covered(len(codes), begin, sizes + windows.size - 1)
