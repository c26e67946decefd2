"""How the sources of a language differ in their words.

Each group of documents (one language and source) is a segment tree whose leaves
are its counts of the language's terms. Equal subtrees of all groups are one
node. Two groups are compared by walking both trees at once, and each pair of
nodes is priced once, however often it occurs. The most common terms come first,
so that the long tails of rare ones share most of their subtrees.

The trees are cut into blocks of terms, which tasks compare on their own; the
prices of a pair's blocks add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.blocks import text_blocks
from skyledger.sources.stages import StageStore
from skyledger.sources.tables import table_path

SCALE = 1_000_000_000
TERMS_IN_BLOCK = 3500
GROUPS_IN_PART = 64

#: Letters, and all bytes of characters beyond ASCII, make up terms.
IN_TERM = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])
LOWER = np.array([byte + 32 if 65 <= byte <= 90 else byte for byte in range(256)], dtype=np.uint8)


def term_counts(documents: DataFrame) -> DataFrame:
    """lang, source, term, the ``docs`` that have it and its ``times``; each group
    also has a row of its documents with a null term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, names = pd.factorize(pd.MultiIndex.from_arrays([batch.column(name).fill_null("").to_pandas() for name in columns[:2]]))
            names = [pa.array(names.get_level_values(k), pa.string()) for k in range(2)]
            docs = np.bincount(group)
            yield pa.RecordBatch.from_arrays([*names, pa.nulls(len(docs), pa.string()), pa.array(docs), pa.array(docs)], names=columns)
            for lo, _, data, offsets in text_blocks(batch.column("text")):
                inside = np.append(IN_TERM[data], False)
                before = np.append(False, inside[:-1])
                before[offsets] = False
                starts = np.flatnonzero(inside & ~before)
                upto = np.append(0, np.cumsum(inside))[np.append(starts, len(data))]
                terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(upto), pa.py_buffer(LOWER[data[inside[:-1]]])]).dictionary_encode()
                row = np.searchsorted(offsets, starts, "right") - 1
                many = max(1, len(terms.dictionary))
                pairs, times = np.unique(row * many + terms.indices.to_numpy(), return_counts=True)
                keys, which = np.unique(group[lo + pairs // many] * many + pairs % many, return_inverse=True)
                yield pa.RecordBatch.from_arrays([
                    *(name.take(pa.array(keys // many)) for name in names), terms.dictionary.take(pa.array(keys % many)).cast(pa.string()),
                    pa.array(np.bincount(which, minlength=len(keys))), pa.array(np.bincount(which, times, minlength=len(keys)).astype(np.int64)),
                ], names=columns)

    columns = ["lang", "source", "term", "docs", "times"]
    found = documents.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, docs long, times long")
    return found.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("times").alias("times"))


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed share of each count in parts per ``SCALE``, plus one; exact for
    counts of any size. Leaves without a term (-1) are alike in all groups."""
    return np.array([1 if count < 0 else 1 + SCALE * (count + 2) // (total + 2 * terms) for count in counts.tolist()], dtype=np.int64)


def shared_trees(leaves: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Segment trees over the rows of ``leaves``, whose length is a power of two.

    Returns the distinct counts, for each level above them the two children of
    every distinct node, and each row's root.
    """
    counts, nodes = np.unique(leaves, return_inverse=True)
    nodes, levels = nodes.reshape(leaves.shape), []
    while nodes.shape[1] > 1:
        pairs = nodes[:, ::2].astype(np.int64) << 32 | nodes[:, 1::2]
        distinct, nodes = np.unique(pairs, return_inverse=True)
        nodes = nodes.reshape(pairs.shape)
        levels.append(np.stack([distinct >> 32, distinct & 0xFFFFFFFF], axis=1))
    return counts, levels, nodes[:, 0]


def price(levels: list[np.ndarray], a: int, b: int, p: np.ndarray, q: np.ndarray) -> int:
    """Divergence of trees ``a`` and ``b``, whose counts have shares ``p`` and ``q``.
    Going down, equal pairs of nodes merge; coming back, each has its price."""
    pairs, ways = np.array([[a, b]]), []
    for children in reversed(levels):
        below = np.stack([children[pairs[:, 0]], children[pairs[:, 1]]], axis=2).reshape(-1, 2)
        distinct, way = np.unique(below[:, 0] << 32 | below[:, 1], return_inverse=True)
        pairs = np.stack([distinct >> 32, distinct & 0xFFFFFFFF], axis=1)
        ways.append(way.reshape(-1, 2))
    p, q = p[pairs[:, 0]], q[pairs[:, 1]]
    prices = (p - q) ** 2 // (p + q)
    for way in reversed(ways):
        prices = prices[way].sum(axis=1)
    return int(prices[0])


def compare_groups(rows: pd.DataFrame) -> pd.DataFrame:
    """Price the pairs of groups of part ``low`` with those of part ``high`` on one
    block of ``width`` terms, of which ``places`` have the counts ``times``.
    Sources are taken in order, so that all blocks name a pair the same way round."""
    rows = rows.sort_values("source", ignore_index=True)
    lang, low, high, width = rows.loc[rows.index[0], ["lang", "low", "high", "width"]]
    leaves = np.full((len(rows), 1 << max(int(width) - 1, 0).bit_length()), -1)
    leaves[:, :width] = 0
    for row, places, times in zip(leaves, rows["places"], rows["times"]):
        if places is not None:
            row[places] = times
    counts, levels, roots = shared_trees(leaves)
    own = [shares(counts, total, terms) for total, terms in zip(rows["total"].tolist(), rows["terms"].tolist())]
    part, source = rows["part"].to_numpy(), rows["source"].tolist()
    pairs = [(i, j) for i in np.flatnonzero(part == low).tolist() for j in np.flatnonzero(part == high).tolist() if low != high or i < j]
    return pd.DataFrame([(lang, source[i], source[j], price(levels, roots[i], roots[j], own[i], own[j])) for i, j in pairs], columns=["lang", "a", "b", "value"])


def pair_divergences(counts: DataFrame, groups: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """lang, source, item and value of each two groups of a language, both ways."""
    blocks = vocabulary.groupBy("lang", "block").agg((F.max("place") + 1).alias("width"))
    blocks = blocks.union(groups.where("terms = 0").select("lang", F.lit(0), F.lit(0)).distinct())
    trees = counts.join(vocabulary, ["lang", "term"]).groupBy("lang", "source", "block").agg(F.collect_list(F.struct("place", "times")).alias("leaves"))
    trees = groups.join(blocks, "lang").join(trees, ["lang", "source", "block"], "left")
    parts = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / GROUPS_IN_PART).alias("parts"))
    trees = trees.join(parts, "lang").withColumn("part", F.pmod(F.xxhash64("source"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = trees.select(
        "lang", "source", "block", "width", "total", "terms", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        F.col("leaves.place").alias("places"), F.col("leaves.times").alias("times"),
    )
    values = cells.groupBy("lang", "block", "low", "high").applyInPandas(compare_groups, "lang string, a string, b string, value long")
    both = values.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    return both.select("lang", F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))), "value")


def marked_terms(counts: DataFrame, groups: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """lang, source, item and value of each term that a group uses more than its
    language does."""
    share = lambda times, total: F.expr(f"1 + cast({SCALE} as decimal(10, 0)) * ({times} + 2) div ({total} + 2 * terms)")
    found = counts.join(vocabulary, ["lang", "term"]).join(groups, ["lang", "source"]).withColumn("p", share("times", "total")).withColumn("q", share("lang_times", "lang_total"))
    return found.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))


def source_divergence(documents: DataFrame, least_docs: int = 10, most_terms: int = 10) -> DataFrame:
    """Compare the sources of each language in ``documents`` (lang, source, text).

    Only terms in at least ``least_docs`` documents of the language count. Part
    ``pair`` has the divergence from every other source of the language, part
    ``term`` the ``most_terms`` terms that mark the source most. Ranks go by value,
    then item. Nulls count as empty; repeated rows count each.
    """
    stages = StageStore(documents.sparkSession)
    found = stages.write(term_counts(documents), "counts")
    counts = found.where("term is not null").select("lang", "source", "term", "docs", "times")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("times").alias("lang_times")).where(F.col("docs") >= least_docs).drop("docs")
    kept = stages.write(kept, "kept")
    langs = stages.write(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_times").alias("lang_total")), "langs")
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / TERMS_IN_BLOCK)).cast("int")
    place = F.row_number().over(Window.partitionBy("lang", "block").orderBy(F.desc("lang_times"), "term")) - 1
    vocabulary = stages.write(kept.join(langs, "lang").withColumn("block", block).select("lang", "term", "lang_times", "block", place.alias("place")), "vocabulary")
    counts = counts.drop("docs")
    totals = counts.join(kept, ["lang", "term"], "left_semi").groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = found.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = stages.write(groups, "groups")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    pairs, terms = ranked(pair_divergences(counts, groups, vocabulary)), ranked(marked_terms(counts, groups, vocabulary)).where(F.col("rank") <= most_terms)
    row = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return row(pairs, "pair").union(row(terms, "term"))


def audit_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ within each language."""
    return source_divergence(spark.read.parquet(table_path(data_dir, "documents")))
