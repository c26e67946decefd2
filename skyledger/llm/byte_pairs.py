"""Byte-level BPE tokens of whole texts, cut into pieces of bounded length."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_AT_ONCE = 10_000
#: How byte-level BPE parts texts before it merges.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file; without a path, of the byte-level one in the
    folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def merge_ranks(tokenizer: str) -> dict[bytes, int]:
    """Token ids by spelling. The file spells bytes that do not print as letters
    from code point 256 on, in order."""
    content = json.loads(tokenizer)
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(256 + i): byte for i, byte in enumerate(sorted(set(range(256)) - set(printed)))} | {chr(byte): byte for byte in printed}
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(map(letters.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}


@lru_cache(maxsize=1)
def encoding_of(tokenizer: str):
    """The encoding, built once for all tasks of a worker."""
    from tiktoken import Encoding

    return Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=merge_ranks(tokenizer), special_tokens={})


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Tokens of each document, closed by ``end_id``, in pieces of ``capacity``, of
    which the first may be shorter.

    Returns doc_id, ``piece`` from 0, its ``start`` among the document's tokens,
    ``length``, ``ids_crc32`` of the little-endian 32-bit ids and, if asked for,
    the ``ids``. Null counts as empty; spellings of special tokens are ordinary text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    kind = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding_of(shared.value).encode_ordinary

        def packed(found: list[tuple]) -> pa.RecordBatch:
            rows, piece, start, length, sums, ids = zip(*found)
            columns = [batch.column("doc_id").take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums)]
            return pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int32()))] * with_ids, [*names, "ids"][: len(columns) + with_ids])

        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    found.append((row, piece, a, b - a, zlib.crc32(ids[a:b]), ids[a:b].astype(np.int32) if with_ids else None))
                if len(found) >= PIECES_AT_ONCE:
                    yield packed(found)
                    found = []
            if found:
                yield packed(found)

    return documents.select("doc_id", "text").mapInArrow(run, kind)
