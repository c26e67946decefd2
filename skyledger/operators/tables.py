"""Generic table operators: lenient casts, ids, updates, merges, lineage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.dimensions import estimated_bytes

# File bytes that are worth a task of their own, and the most that one task should get.
LEAST_TASK_BYTES, MOST_TASK_BYTES = 256 * 1024, 16 * 1024 * 1024


def spread(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` of a stored table dealt evenly over tasks by the column ``key``.

    A file may hold all its rows in one block, which a single task reads. Where each
    row takes much work, that task, and those of later steps, would do it alone. Small
    tables stay as they are, and so do those with a file for every core.
    """
    size, cores = estimated_bytes(rows) or 0, rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(min(3 * cores, size // LEAST_TASK_BYTES), size // MOST_TASK_BYTES)
    return rows.repartition(tasks, key) if tasks > 1 and len(rows.inputFiles()) < cores else rows


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Lenient casts: a value that does not convert becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def assign_ids(df: DataFrame, key: list[str], name: str = "Id") -> DataFrame:
    """Deterministic id per row from its source key columns.

    The key must identify a row; NULL parts are kept distinct from empty
    text, so rows never share an id by accident.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in key]
    return df.withColumn(name, F.md5(F.concat_ws("\u0001", *parts)))


def apply_updates(df: DataFrame, updates: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """``UPDATE df SET cols FROM updates WHERE key matches``: matched rows take
    the new values, other rows keep theirs. ``updates`` must hold at most one
    row per key."""
    marked = updates.select(*key, *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_matched"))
    out = df.join(marked, key, "left")
    return out.select(*[F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                        if c in cols else F.col(c) for c in df.columns])


def merge_sources(frames: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Union frames by column name (absent columns NULL), tagging each row
    with ``_SourceFile`` and ``_SourceSheet``."""
    tagged = [f.withColumn("_SourceFile", F.lit(file)).withColumn("_SourceSheet", F.lit(sheet))
              for f, file, sheet in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def replace_parents(df: DataFrame, children: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """Remove rows that have children and add the children."""
    parents = children.select(F.col(parent_col).alias(id_col)).distinct()
    return df.join(parents, id_col, "left_anti").unionByName(children, allowMissingColumns=True)


def find_orphans(children: DataFrame, known_ids: DataFrame, id_col: str = "id",
                 parent_col: str = "parent_id") -> DataFrame:
    """Rows whose parent id names no known row."""
    known = known_ids.select(F.col(id_col).alias(parent_col)).distinct()
    return children.filter(F.col(parent_col).isNotNull()).join(known, parent_col, "left_anti")
