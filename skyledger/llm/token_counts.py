"""Token counts by dynamic programming over a trie of pre-tokens.

The best segmentation of a pre-token's beginning does not depend on how it goes
on. Distinct pre-tokens are put into a trie, and the best score and token count
of each prefix are computed once for all pre-tokens that share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.blocks import text_blocks
from skyledger.llm.pieces import CHUNK_BYTES, PieceTrie, Vocabulary, distinct_chunks, load_vocabulary, piece_trie
from skyledger.sources.tables import table_path


def fewest_tokens(trie: PieceTrie) -> np.ndarray:
    """Tokens in the most probable segmentation of every node's prefix; of equal
    ones, the shortest."""
    score, tokens = np.full(trie.nodes, -np.inf), np.zeros(trie.nodes, dtype=np.int64)
    score[0] = 0
    for edges, first, nodes in trie.steps():
        back = trie.back[edges]
        scores = score[back] + trie.scores[edges]
        score[nodes] = np.maximum.reduceat(scores, first)
        best = scores >= np.repeat(score[nodes], np.diff(np.append(first, len(back))))
        tokens[nodes] = np.minimum.reduceat(np.where(best, tokens[back] + 1, np.iinfo(np.int64).max), first)
    return tokens


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, n_pretokens and n_tokens of each whole text; 0 for null and empty."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pretokens, tokens = [], []
            for _, _, data, offsets in text_blocks(batch.column("text"), CHUNK_BYTES):
                starts, ends, which, at = distinct_chunks(data, offsets)
                trie = piece_trie(data, starts, ends, shared.value)
                total = np.concatenate([[0], np.cumsum(fewest_tokens(trie)[trie.terminal][which])])
                pretokens.append(np.diff(at))
                tokens.append(np.diff(total[at]))
            if tokens:
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_pretokens": pa.array(np.concatenate(pretokens), pa.int64()), "n_tokens": pa.array(np.concatenate(tokens), pa.int64())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_pretokens long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document."""
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")), load_vocabulary())
