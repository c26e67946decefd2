"""SentencePiece encoding with sampled segmentations, and lossless decoding.

Forward filtering sums the weights of all segmentations of each distinct
chunk of text once. Backward sampling then draws, for every chunk of every
text at the same time, one piece after another from the end. The draws depend
on the row's key, the chunk's place and the step alone, so a row is always cut
the same way, whatever its neighbours and partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from skyledger.llm.blocks import BASE, mixed, text_blocks
from skyledger.llm.pieces import CHUNK_BYTES, PieceTrie, Vocabulary, distinct_chunks, load_vocabulary, piece_trie
from skyledger.sources.tables import table_path


TOKEN_IDS = StructField("token_ids", ArrayType(IntegerType()))


def edge_shares(trie: PieceTrie) -> np.ndarray:
    """Forward filtering: for node n, its edges' values rise from n to n + 1 by
    the share of all segmentations that end with the edge's piece."""
    weight, upto = np.full(trie.nodes, -np.inf), np.zeros(len(trie.into))
    weight[0] = 0
    for edges, first, nodes in trie.steps():
        sizes = np.diff(np.append(first, edges.stop - edges.start))
        weights = weight[trie.back[edges]] + trie.scores[edges]
        top = np.maximum(np.maximum.reduceat(weights, first), -1e300)
        weights = np.exp(weights - np.repeat(top, sizes))
        sums = np.add.reduceat(weights, first)
        with np.errstate(divide="ignore"):
            weight[nodes] = top + np.log(sums)
        run = np.cumsum(weights / np.repeat(np.maximum(sums, 1e-300), sizes))
        run -= np.repeat(run[first] - weights[first] / np.maximum(sums, 1e-300), sizes)
        run[np.append(first[1:], len(run)) - 1] = 1
        upto[edges] = np.repeat(nodes, sizes) + np.minimum(run, 1)
    return upto


def draw_pieces(trie: PieceTrie, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Backward sampling from each node to the root, all at once: the piece ids
    in reading order, and their number for each node."""
    upto = edge_shares(trie)
    active, node = np.arange(len(nodes)), nodes
    drawn: list[tuple[np.ndarray, np.ndarray]] = []
    seeds = seeds.copy()
    while len(active):
        seeds = mixed(seeds + BASE)
        chance = (seeds >> np.uint64(11)).astype(np.float64) * 2.0**-53
        edge = np.searchsorted(upto, np.minimum(node + chance, np.nextafter(node + 1.0, 0)), "right")
        drawn.append((active, trie.ids[edge]))
        node = trie.back[edge]
        more = node > 0
        active, node, seeds = active[more], node[more], seeds[more]
    counts = np.zeros(len(nodes), dtype=np.int64)
    for which, _ in drawn:
        counts[which] += 1
    last = np.cumsum(counts) - 1
    out = np.empty(counts.sum(), dtype=np.int32)
    for step, (which, ids) in enumerate(drawn):
        out[last[which] - step] = ids
    return out, counts


def encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the rows' seeds, by ``token_ids``."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("text"))
        row_seeds = batch.column(batch.num_columns - 1).to_numpy().view(np.uint64)
        found, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for lo, hi, data, offsets in text_blocks(texts, CHUNK_BYTES):
            starts, ends, which, at = distinct_chunks(data, offsets)
            trie = piece_trie(data, starts, ends, vocabulary)
            place = np.arange(len(which)) - np.repeat(at[:-1], np.diff(at))
            seeds = mixed(np.repeat(row_seeds[lo:hi], np.diff(at)) + mixed(place.astype(np.uint64)))
            ids, counts = draw_pieces(trie, trie.terminal[which], seeds)
            found.append(ids)
            sizes.append(np.diff(np.concatenate([[0], np.cumsum(counts)])[at]))
        offsets = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32(), mask=np.append(texts.is_null().to_numpy(zero_copy_only=False), False))
        lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found), pa.int32()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=[*batch.schema.names[:-1], "token_ids"])


def decoded(lists: pa.Array, spellings: list[bytes]) -> pa.Array:
    """The texts that lists of token ids spell; null for null."""
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    rows = zip(lists.is_null().to_pylist(), ends[:-1].tolist(), ends[1:].tolist())
    return pa.array([None if null else b"".join([spellings[i] for i in flat[a:b].tolist()]).decode() for null, a, b in rows], pa.string())


def _seeded(documents: DataFrame, key: str, seed: int) -> DataFrame:
    """``documents`` with the rows' seeds last, under a name longer than any other."""
    return documents.withColumn(" ".join(["seed", *documents.columns]), F.xxhash64(F.lit(seed), F.col(key)))


def encode(documents: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``documents`` with ``token_ids``: a sampled segmentation of each whole text.

    Empty texts give an empty list, null texts null. Equal keys, texts and
    seeds give equal segmentations.
    """
    documents = documents.drop("token_ids")
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    schema = StructType([*documents.schema, TOKEN_IDS])
    return _seeded(documents, key, seed).mapInArrow(lambda batches: encoded(batches, shared.value), schema)


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``tokens`` with ``decoded``, the text that its ``token_ids`` spell."""
    tokens = tokens.drop("decoded")
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary.spellings)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = decoded(batch.column(batch.schema.get_field_index("token_ids")), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    return tokens.mapInArrow(run, StructType([*tokens.schema, StructField("decoded", StringType())]))


def tokenize(documents: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``documents`` without text, but with ``token_ids`` as from :func:`encode`,
    their number ``n_tokens``, and whether decoding gave the text back
    (``lossless``)."""
    documents = documents.drop("token_ids", "n_tokens", "lossless")
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encoded(batches, shared.value):
            at, lists = batch.schema.get_field_index("text"), batch.column(batch.num_columns - 1)
            text = batch.column(at)
            same = pc.fill_null(pc.equal(text, decoded(lists, shared.value.spellings)), True)
            sizes = lists.value_lengths().fill_null(0)
            batch = batch.remove_column(at)
            yield pa.RecordBatch.from_arrays([*batch.columns, sizes, same], names=[*batch.schema.names, "n_tokens", "lossless"])

    schema = StructType([*documents.drop("text").schema, TOKEN_IDS, StructField("n_tokens", IntegerType()), StructField("lossless", BooleanType())])
    return _seeded(documents, key, seed).mapInArrow(run, schema)


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return tokenize(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"), load_vocabulary())
