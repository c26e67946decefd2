"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts per language are gathered by Spark tasks and summed; the matrix of
log-probabilities (languages x buckets) is broadcast, and tasks score whole
batches with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.blocks import text_blocks
from skyledger.sources.tables import table_path

BUCKETS = 1 << 15
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """Each code point's lower-case letter; 0 for anything but letters."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], dtype=np.uint32)


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all letter n-grams (one to three letters, ends of words
    included) of a block, each text's offsets into them, and its letters."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    firsts = np.flatnonzero((data & 0xC0) != 0x80)
    at = np.searchsorted(firsts, offsets)
    codes = np.zeros(len(points) + 2, dtype=np.uint32)
    codes[2:] = letter_codes()[points]
    one, two, three = codes[2:], codes[1:-1].copy(), codes[:-2].copy()
    begins = at[:-1][at[:-1] < len(points)]
    two[begins] = three[begins] = 0
    seconds = (at[:-1] + 1)[at[:-1] + 1 < at[1:]]
    three[seconds] = 0
    pair = two * np.uint32(0x9E3779B1) + one * np.uint32(0x85EBCA6B)
    triple = (pair ^ (pair >> np.uint32(15))) + three * np.uint32(0xC2B2AE35)
    grams = np.stack([one * np.uint32(0x27D4EB2F), pair, triple], axis=1)
    grams = ((grams ^ (grams >> np.uint32(16))) * np.uint32(0x7FEB352D)) >> np.uint32(32 - 15)
    useful = (one | two) > 0
    total = np.concatenate([[0], np.cumsum(useful)])
    letters = np.concatenate([[0], np.cumsum(one > 0)])
    return grams[useful].ravel(), 3 * total[at], letters[at[1:]] - letters[at[:-1]]


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities (buckets x languages) from every
    row of ``labelled`` (text, lang); rows with a null in either are left out.

    The matrix grows with the number of languages alone.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lo, hi, data, offsets in text_blocks(batch.column("text")):
                grams, at, _ = gram_buckets(data, offsets)
                names, which = np.unique(langs[lo:hi].astype(str), return_inverse=True)
                key = np.repeat(which * BUCKETS, np.diff(at)) + grams
                for name, n in zip(names, np.bincount(key, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)):
                    sums[name] = sums.get(name, 0) + n
        for name, n in sums.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(at), pa.string()), "bucket": pa.array(at, pa.int32()), "n": pa.array(n[at], pa.int64())})

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    sums = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(sums["lang"].unique())
    counts = np.ones((BUCKETS, len(names)))
    counts[sums["bucket"], np.searchsorted(names, sums["lang"])] += sums["n"]
    return names, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def identify(documents: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``documents`` (doc_id, text) as doc_id, lang_pred and score.

    The score is the predicted language's posterior probability with equal
    priors. Null texts and texts without a letter give ``und`` and 0, as all
    texts do where no language was learned.
    """
    names, matrix = model
    shared = documents.sparkSession.sparkContext.broadcast(matrix)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sure = [], []
            for lo, hi, data, offsets in text_blocks(batch.column("text")):
                grams, at, letters = gram_buckets(data, offsets)
                known = (letters > 0) & bool(names)
                best, share = np.full(hi - lo, -1), np.zeros(hi - lo)
                if known.any():
                    sums = np.add.reduceat(shared.value[grams], at[:-1][known], axis=0, dtype=np.float64)
                    best[known] = sums.argmax(axis=1)
                    share[known] = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                found += [names[i] if i >= 0 else UNKNOWN for i in best]
                sure += share.tolist()
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(found, pa.string()), "score": pa.array(sure, pa.float64())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A lasting quarter of the documents that training leaves out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are
    not held out."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    model = train(documents.where(~held_out(F.col("doc_id"))))
    return identify(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
