"""How filters interact: what each removes, alone, in any order and on average.

All effects follow from how many documents each coalition (set of filters)
removes together. These counts are tabulated per part of the corpus. A filter's
step in an order removes the difference of two coalitions; its Shapley value
comes from constrained least squares on the coalition counts.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.stages import StageStore
from skyledger.sources.tables import table_path


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solve linear equations for several right sides by exact elimination."""
    rows = [a + b for a, b in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(k for k in range(i, len(rows)) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        rows = [row if k == i else [x - row[i] * y for x, y in zip(row, rows[i])] for k, row in enumerate(rows)]
    return [row[len(rows) :] for row in rows]


def shapley_weights(n: int) -> list[list[int]]:
    """For each of ``n`` filters, the weight of every coalition's removals in the
    filter's removals summed over all orders.

    Shapley values are the additive effects that fit the removals of all
    coalitions best under the Shapley kernel and sum to those of all filters
    together. The normal equations, with a multiplier for that constraint, are
    linear in the removals, so they are solved once for a unit of each coalition.
    """
    everything = (1 << n) - 1
    kernel = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, everything)}
    has = lambda s, i: s >> i & 1
    matrix = [[sum((w for s, w in kernel.items() if has(s, i) and has(s, j)), Fraction(0)) for j in range(n)] + [Fraction(1)] for i in range(n)]
    matrix.append([Fraction(1)] * n + [Fraction(0)])
    right = [[kernel.get(s, Fraction(0)) * has(s, i) for s in range(everything + 1)] for i in range(n)]
    right.append([Fraction(s == everything) for s in range(everything + 1)])
    return [[int(x * factorial(n)) for x in row] for row in solve(matrix, right)[:n]]


def filter_interactions(documents: DataFrame, part: Column, failures: dict[str, Column], lost: dict[str, Column]) -> DataFrame:
    """Effects of every filter in every order, one row per ``part``,
    ``filter_order`` and ``step``.

    ``failures`` names filters by one letter and says which documents fail; null
    means passed. ``lost`` names further counts of removed documents that meet a
    condition. Documents count once per row. Returns the counts ``kept`` after the
    step, ``removed`` in it, ``redundant`` (failing, but removed before),
    ``unique_fails`` (failing this filter only), those of ``lost``, and
    ``shapley``, the filter's removals summed over all orders.
    """
    names, n = list(failures), len(failures)
    coalitions, everything = range(1 << n), (1 << n) - 1
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    counts = {"all": F.count(F.lit(1)), **{name: F.count(F.when(holds, 1)) for name, holds in lost.items()}}
    kinds = documents.groupBy(part.alias("part"), failed.alias("failed")).agg(*(x.alias(f"n {name}") for name, x in counts.items()))
    removed = lambda name, s: F.sum(F.when(F.col("failed").bitwiseAND(s) != 0, F.col(f"n {name}")).otherwise(0))
    table = kinds.groupBy("part").agg(F.sum("n all").alias("documents"), *(F.array(*(removed(name, s) for s in coalitions)).alias(f"by {name}") for name in counts))

    weights = F.array(*(F.array(*map(F.lit, row)) for row in shapley_weights(n)))
    shapley = F.transform(weights, lambda row: F.aggregate(F.zip_with(row, "by all", lambda w, r: w * r), F.lit(0).cast("long"), lambda a, x: a + x))
    place = lambda letter: F.instr(F.lit("".join(names)), letter) - 1
    earlier = F.aggregate(F.slice(F.split("filter_order", ""), 1, F.col("step") - 1), F.lit(0), lambda a, letter: a + F.pow(F.lit(2), place(letter)).cast("int"))
    orders = F.explode(F.array(*(F.lit("".join(order)) for order in permutations(names))))
    steps = table.withColumn("shapley", shapley).select("*", orders.alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    steps = steps.withColumn("filter", place(F.substring("filter_order", F.col("step"), F.lit(1)))).withColumn("alone", F.pow(F.lit(2), F.col("filter")).cast("int")).withColumn("before", earlier)
    by = lambda coalition, name="all": F.get(F.col(f"by {name}"), coalition)
    alone, before = F.col("alone"), F.col("before")
    here = lambda name: by(before + alone, name) - by(before, name)
    return steps.select(
        "part", "filter_order", "step", (F.col("documents") - by(before + alone)).alias("kept"), here("all").alias("removed"), (by(alone) - here("all")).alias("redundant"),
        (by(F.lit(everything)) - by(everything - alone)).alias("unique_fails"), *(here(name).alias(name) for name in lost), F.get("shapley", F.col("filter")).alias("shapley"),
    )


def with_copy_flag(documents: DataFrame, digest: str, flag: str) -> DataFrame:
    """Flag rows whose ``digest`` a row of smaller doc_id has too.

    The first row of each text is found by a grouped minimum and met again by its
    own id, so that copies of one text never gather. Rows without doc_id are in no
    order: they are no copies, nor are others copies of them.
    """
    first = documents.where("doc_id is not null").groupBy(digest).agg(F.min("doc_id").alias("doc_id")).withColumn(flag, F.lit(False))
    return documents.join(first, ["doc_id", digest], "left").withColumn(flag, F.coalesce(flag, F.col("doc_id").isNotNull()))


def audit_quality_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Interactions of five filters, per source, on ``documents`` (doc_id, text,
    source) and ``labels`` (doc_id, quality, toxic).

    A: under 200 words. B: less than half of the words distinct. C: over 2 % of
    the characters are capitals. D: holds one of ``#$%&*|``. E: the text of a
    document of smaller doc_id. Null texts and sources count as empty. A repeated
    label counts once, as good or toxic if any of its rows is.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    judged = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), text.alias("text")).select(
        "doc_id", "source", F.unhex(F.md5("text")).alias("digest"), (F.size(words) < 200).alias("A"), (2 * F.size(F.array_distinct(words)) < F.size(words)).alias("B"),
        (50 * F.regexp_count("text", F.lit("[A-Z]")) > F.length("text")).alias("C"), F.col("text").rlike("[#$%&*|]").alias("D"),
    )
    judged = StageStore(documents.sparkSession).write(judged, "judged")
    known = labels.groupBy("doc_id").agg(F.max(F.expr("quality = 1")).alias("good"), F.max(F.expr("toxic = 1")).alias("toxic"))
    found = with_copy_flag(judged, "digest", "E").join(known, "doc_id", "left")
    return filter_interactions(found, F.col("source"), {name: F.col(name) for name in "ABCDE"}, {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every step of all orders of the five filters on ``documents``."""
    return audit_quality_filters(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "labels")))
