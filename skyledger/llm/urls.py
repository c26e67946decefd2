"""URL filter: ordered host and path rules, then a ratio of two character models.

Urls that a rule decides are the examples. One smoothed variable-order Markov
model is counted over allowed urls and one over blocked urls; a url that no
rule fits is judged by the length-normalised difference of its
log-likelihoods under both, against a threshold calibrated on the examples.
Everything is DataFrame expressions: a url is scored in one pass over its
characters, against a model of fixed size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.sources.tables import table_path

#: Characters that the models tell apart; all others count as one symbol.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789./-_%~"
K = len(SYMBOLS) + 2  # one for other characters, one for a url's start
START = K - 1
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Host, path and verdict. A rule covers its host's subdomains and all longer paths.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null or without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of size, rule and verdict; else null."""
    fits = [
        F.when(
            F.concat(F.lit("."), host).endswith("." + h) & path.startswith(p),
            F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for h, p, verdict in rules
    ]
    return F.greatest(*fits) if len(fits) > 1 else fits[0]


def symbol_codes(text: Column) -> Column:
    """One small number per character."""
    known = F.create_map(*[F.lit(x) for i, c in enumerate(SYMBOLS, 1) for x in (c, i)])
    chars = F.filter(F.split(F.translate(text, UPPER, LOWER), ""), lambda c: c != "")
    return F.transform(chars, lambda c: F.coalesce(F.try_element_at(known, c), F.lit(0)))


def log_ratios(examples: DataFrame, weight: float = 4.0) -> DataFrame:
    """One row holding ``log p(c | two before) `` under the allowed model minus
    that under the blocked model, for every possible run of three symbols.

    examples: ``codes`` and ``verdict``. Longer contexts fall back on shorter
    ones in proportion to how seldom they were seen (``weight`` unseen counts).
    """
    before = lambda i, n: F.when(i >= n, F.get("codes", i - n)).otherwise(START)
    grams = F.transform("codes", lambda c, i: before(i, 2) * K * K + before(i, 1) * K + c)
    counts = examples.select("verdict", F.explode(grams).alias("gram")).groupBy("verdict", "gram").count()
    grid = examples.sparkSession.range(K**3).select(F.col("id").cast("int").alias("gram"), F.explode(F.array(F.lit("allow"), F.lit("block"))).alias("verdict"))
    c, y = F.col("gram") % K, F.floor(F.col("gram") / K) % K
    over = lambda *keys: F.sum("n").over(Window.partitionBy("verdict", *keys))
    seen = (
        grid.join(counts, ["verdict", "gram"], "left")
        .select("verdict", "gram", F.coalesce("count", F.lit(0)).alias("n"), c.alias("c"), y.alias("y"), F.floor(F.col("gram") / K).alias("xy"))
        .select("*", over().alias("all"), over("c").alias("n_c"), over("y").alias("n_y"), over("y", "c").alias("n_yc"), over("xy").alias("n_xy"))
    )
    p1 = (F.col("n_c") + 1) / (F.col("all") + K)
    p2 = (F.col("n_yc") + weight * p1) / (F.col("n_y") + weight)
    p3 = (F.col("n") + weight * p2) / (F.col("n_xy") + weight)
    ratio = F.sum(F.when(F.col("verdict") == "allow", F.log(p3)).otherwise(-F.log(p3)))
    pairs = seen.groupBy("gram").agg(ratio.alias("ratio"))
    return pairs.agg(F.transform(F.sort_array(F.collect_list(F.struct("gram", "ratio"))), lambda x: x["ratio"]).alias("ratios"))


def url_score(codes: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio per character; null for an empty url."""
    step = lambda s, c: F.struct(
        (s["before"] % K * K + c).cast("int").alias("before"),
        (s["total"] + F.get(ratios, s["before"] * K + c)).alias("total"),
    )
    start = F.struct(F.lit(START * K + START).alias("before"), F.lit(0.0).alias("total"))
    return F.aggregate(codes, start, step, lambda s: s["total"]) / F.nullif(F.size(codes), F.lit(0))


def calibrated_threshold(scored: DataFrame, bins: int = 400, widest: float = 4.0) -> DataFrame:
    """One row with the score that parts allowed from blocked examples with the
    least sum of both error rates; null without examples of both kinds."""
    at = F.floor(F.least(F.greatest(F.col("score"), F.lit(-widest)), F.lit(widest)) * bins / widest)
    blocked = F.col("verdict") == "block"
    hist = scored.where("score is not null").groupBy(at.alias("bin")).agg(F.count_if(blocked).alias("bad"), F.count_if(~blocked).alias("good"))
    whole, below = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    lost = F.coalesce(F.sum("good").over(below), F.lit(0)) / F.nullif(F.sum("good").over(whole), F.lit(0))
    caught = F.coalesce(F.sum("bad").over(below), F.lit(0)) / F.nullif(F.sum("bad").over(whole), F.lit(0))
    return hist.select("bin", (lost - caught).alias("errors")).where("errors is not null").agg((F.min_by("bin", F.struct("errors", "bin")) * widest / bins).alias("threshold"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Verdict for each row of ``pages`` (page_id, url): page_id, host, path,
    rule, verdict and score.

    The longest fitting rule decides. Urls without one are blocked if their
    score lies below the calibrated threshold. Without examples of both kinds,
    and for urls without host and path, they are allowed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.select("*", fitting_rule(F.col("host"), F.col("path"), rules).alias("fit")).select("*", "fit.rule", "fit.verdict", symbol_codes(F.concat("host", "path")).alias("codes"))
    ratios = log_ratios(ruled.where("verdict is not null").select("codes", "verdict"))
    scored = ruled.select("*", ratios.scalar().alias("ratios")).select("page_id", "host", "path", "rule", "verdict", url_score(F.col("codes"), F.col("ratios")).alias("score"))
    threshold = calibrated_threshold(scored.where("verdict is not null"))
    by_model = F.when(F.col("score") < threshold.scalar(), "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for every row of ``pages``."""
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")))
