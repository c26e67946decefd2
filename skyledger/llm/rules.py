"""Quality rules: an ordered decision list learned from labelled documents.

Sequential covering grows one conjunction of thresholds after another on part
of the labelled statistics, prunes each on the rest, and removes what it
covers. The list is returned as one Spark conditional expression, so applying
it needs no Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skyledger.llm.blocks import (
    BYTE_CODES,
    covered,
    mixed,
    range_hashes,
    rows_of,
    text_blocks,
    text_lines,
    whole_windows,
    window_hashes,
    word_hashes,
    word_spans,
)
from skyledger.sources.tables import table_path

SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: What rules may test, as SQL over the statistics; null where there is no word.
FEATURES = {
    "symbols_per_word": "n_symbols / nullif(n_words, 0)",
    "repeated_share": "n_repeat_words / nullif(n_words, 0)",
    "chars_per_word": "word_chars / nullif(n_words, 0)",
    "dup_lines": "cast(n_dup_lines as double)",
    "words": "cast(n_words as double)",
}


def block_stats(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The five statistics of each text of a block, in the order of ``STATS``."""
    n = len(offsets) - 1
    starts, ends, at = word_spans(data, offsets)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_chars = np.concatenate([[0], np.cumsum(chars[ends] - chars[starts])])
    symbols = np.concatenate([[0], np.cumsum(SYMBOL[data])])

    line, line_end, line_row, _ = text_lines(data, offsets)
    with_word = np.searchsorted(starts, line) < np.searchsorted(starts, line_end)
    line, line_end, line_row = line[with_word], line_end[with_word], line_row[with_word]
    keys = range_hashes(BYTE_CODES[data], line, line_end) ^ mixed(line_row.astype(np.uint64) + np.uint64(1))
    firsts = np.unique(keys, return_index=True)[1]
    dup_lines = np.bincount(line_row, minlength=n) - np.bincount(line_row[firsts], minlength=n)

    whole = whole_windows(at, 5)
    row = rows_of(at)
    keys = window_hashes(word_hashes(data, starts, ends), 5)[whole] ^ mixed(row[whole].astype(np.uint64) + np.uint64(1))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = np.concatenate([[0], np.cumsum(covered(len(starts), whole[times[which] > 1], 5))])
    return [np.diff(at), np.diff(word_chars[at]), np.diff(symbols[offsets]), dup_lines, np.diff(repeated[at])]


def text_stats(documents: DataFrame) -> DataFrame:
    """``documents`` with the word, symbol and repetition counts of each whole text.

    Words are runs without ASCII white space; a null text has none. Columns
    that already have such a name are replaced.
    """
    documents = documents.drop(*STATS)

    def stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            blocks = [block_stats(data, offsets) for _, _, data, offsets in text_blocks(texts)]
            if blocks:
                yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(np.concatenate(v), pa.int64()) for v in zip(*blocks))], names=[*batch.schema.names, *STATS])

    return documents.mapInArrow(stats, StructType([*documents.schema, *(StructField(k, LongType()) for k in STATS)]))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    return np.logical_and.reduce([np.ones(n, dtype=bool), *(c.holds(table) for c in rule)])


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, cuts: int) -> Rule:
    """Add the condition of highest information gain until no good row is covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), dtype=bool)
    while (inside & ~bad).any() and len(rule) < 2 * len(table):
        before = np.log2(bad[inside].mean())
        best, gain = None, 0.0
        for feature, values in table.items():
            known = values[inside & ~np.isnan(values)]
            for threshold in np.unique(np.quantile(known, np.linspace(0, 1, cuts))) if len(known) else ():
                for above in (True, False):
                    condition = Condition(feature, above, float(threshold))
                    now = inside & condition.holds(table)
                    hits = (now & bad).sum()
                    if hits and (g := hits * (np.log2(hits / now.sum()) - before)) > gain + 1e-9:
                        best, gain = condition, g
        if best is None:
            break
        rule, inside = (*rule, best), inside & best.holds(table)
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, least_precision: float = 0.8, cuts: int = 64) -> list[Rule]:
    """Conjunctions that pick out bad rows, in the order they were found.

    Every third row is kept for pruning: a rule loses its last conditions as
    long as that does not lower its worth there. The list ends with the first
    rule that is not right often enough on those rows.
    """
    pruning = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), dtype=bool), []
    while (left & bad & ~pruning).any():
        part = left & ~pruning
        rule = _grow({k: v[part] for k, v in table.items()}, bad[part], cuts)
        rest = left & pruning
        held, bad_held = {k: v[rest] for k, v in table.items()}, bad[rest]

        def worth(r: Rule) -> float:
            now = _covers(r, held, len(bad_held))
            return (2 * (now & bad_held).sum() - now.sum()) / max(1, now.sum())

        rule = max((rule[:i] for i in range(len(rule), 0, -1)), key=worth, default=())
        now = _covers(rule, held, len(bad_held))
        if not rule or (now & bad_held).sum() < least_precision * max(1, now.sum()):
            break
        rules.append(rule)
        left &= ~_covers(rule, table, len(bad))
    return rules


def keep_expression(rules: list[Rule]) -> Column:
    """False where the first fitting rule rejects, else true."""
    verdict = None
    for rule in rules:
        test = F.coalesce(reduce(and_, (c.column() for c in rule)), F.lit(False))
        verdict = F.when(test, False) if verdict is None else verdict.when(test, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def train_rules(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> list[Rule]:
    """Learn from the ``sample_rows`` labelled documents whose hashed ids come
    first; ``labels`` has doc_id and quality (0 is bad). Without labels of both
    kinds there are no rules."""
    sample = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    stats = text_stats(documents.select("doc_id", "text").join(F.broadcast(sample.select("doc_id").distinct()), "doc_id", "left_semi"))
    rows = stats.join(F.broadcast(sample), "doc_id").select("doc_id", "quality", *(F.expr(v).alias(k) for k, v in FEATURES.items())).toPandas()
    rows = rows.sort_values(["doc_id", *FEATURES, "quality"], kind="stable")
    return learn_rules({k: rows[k].to_numpy(dtype=float) for k in FEATURES}, rows["quality"].to_numpy() == 0)


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with their statistics, ``base_failed`` and ``kept``.

    Texts under ten words, and those with over a fifth of their words in
    repeated five-word windows, fail outright; the learned list judges the rest.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return text_stats(documents.drop("base_failed", "kept")).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & keep_expression(train_rules(documents, labels)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict for every document, learned from the ``labels`` table."""
    documents, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    return judge_quality(documents.select("doc_id", "text"), labels).drop("text")
