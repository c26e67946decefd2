"""From raw documents to tokens: quality rules, line dedup, near-duplicates,
benchmark decontamination and SentencePiece encoding, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.fingerprints import near_duplicates
from skyledger.llm.lines import remove_repeated_lines
from skyledger.llm.pieces import load_vocabulary
from skyledger.llm.rules import judge_quality
from skyledger.llm.sampling import tokenize
from skyledger.llm.tiling import benchmark_leaks
from skyledger.sources.stages import StageStore
from skyledger.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the learned quality rules reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return judge_quality(docs, labels).where("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that resemble earlier ones, and count the characters anew."""
    cleaned = remove_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each near-duplicate component."""
    copies = near_duplicates(docs, shingle=3, distance=3).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return benchmark_leaks(docs, benchmark).where(F.size("leaks") == 0).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by sampled token ids."""
    return tokenize(docs, load_vocabulary())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written before the next reads it."""
    stages = StageStore(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        before = list(stages.written)
        docs = stages.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        stages.drop(*before)
    return docs
