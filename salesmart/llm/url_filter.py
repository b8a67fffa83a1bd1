"""URLs allowed or blocked by host rules, and by a character model where no rule fits.

URLs that a rule decides train two character models, one of accepted and one
of rejected URLs. A character's probability depends on the longest context, of
up to ORDER characters, that the training URLs have with it; counts are
smoothed. A URL's score is the mean log-likelihood difference per character.
One URL in HELD_OUT stays out of the training, and the threshold is the one
that divides those URLs best.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import fresh_folder

ORDER = 4
# Added to every count, for an alphabet of this size.
SMOOTHING, ALPHABET = 0.5, 64
# Least occurrences of a context and its character for the model to use them.
LEAST_SEEN = 2
# Scores are calibrated in steps of 1 / STEPS, up to RANGE either way.
STEPS, RANGE = 100, 6
# One in so many of the URLs that a rule decides sets the threshold instead of training the models.
HELD_OUT = 5


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with all its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path; both empty without a ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    host = part(r"(?s)^.*?://([^/?#]*)")
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, part(r"(?s)^.*?://[^/?#]*([^?#]*)")


def whole_url(url: Column) -> Column:
    """The URL with its host in lower case."""
    part = lambda pattern: F.regexp_extract(url, pattern, 1)
    parts = F.concat(part(r"(?s)^(.*?://)"), host_and_path(url)[0], part(r"(?s)^.*?://[^/?#]*(.*)\z"))
    return F.when(url.contains("://"), parts).otherwise(F.coalesce(url, F.lit("")))


def first_fit(rules: list[Rule], value) -> Column:
    """``value`` of the longest rule that fits; null if none does."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        out = F.when(rule.fits(), value(rule)).otherwise(out)
    return out


def character_model(sites: DataFrame) -> DataFrame:
    """(gram, difference): log-likelihood difference of a gram's last character after the ones before it.

    ``sites`` has site and verdict; positive differences speak for allow.
    """
    ends = sites.where("verdict is not null").select(
        "verdict", F.concat(F.lit(" " * ORDER), "site").alias("s"), F.explode(F.sequence(F.lit(1), F.char_length("site"))).alias("i")
    )
    windows = ends.select("verdict", F.expr(f"substring(s, i, {ORDER + 1})").alias("w")).groupBy("w").agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")
    )
    grams = (
        windows.select(F.explode(F.transform(F.sequence(F.lit(1), F.lit(ORDER + 1)), lambda n: F.right("w", n))).alias("gram"), "allow", "block")
        .groupBy("gram")
        .agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    )
    context = Window.partitionBy(F.char_length("gram"), F.expr("left(gram, char_length(gram) - 1)"))
    chance = lambda c: (F.col(c) + SMOOTHING) / (F.sum(c).over(context) + SMOOTHING * ALPHABET)
    return grams.select("gram", (F.ln(chance("allow")) - F.ln(chance("block"))).alias("difference"), (F.col("allow") + F.col("block")).alias("seen")).where(
        F.col("seen") >= LEAST_SEEN
    ).drop("seen")


def score_sites(sites: DataFrame, model: DataFrame) -> DataFrame:
    """(site, score): the mean difference over the site's characters; 0 for characters never seen."""
    windows = sites.select(
        "site",
        F.explode(
            F.expr(f"transform(sequence(1, char_length(site)), i -> substring(concat(repeat(' ', {ORDER}), site), i, {ORDER + 1}))")
        ).alias("w"),
    )
    distinct = windows.select("w").distinct()
    tried = distinct.select("w", F.explode(F.sequence(F.lit(1), F.lit(ORDER + 1))).alias("n")).withColumn("g", F.right("w", "n"))
    longest = (
        tried.join(model, F.col("g") == F.col("gram"))
        .groupBy(F.col("w").alias("window"))
        .agg(F.max(F.struct("n", "difference")).alias("d"))
        .select("window", "d.difference")
    )
    return (
        windows.join(longest, F.col("w") == F.col("window"), "left")
        .groupBy(F.col("site").alias("scored"))
        .agg((F.sum(F.coalesce("difference", F.lit(0.0))) / F.count(F.lit(1))).alias("score"))
    )


def best_threshold(scored: DataFrame) -> float:
    """The score that divides allowed from blocked rows with the least balanced error; 0 without rows of both."""
    step = F.greatest(F.lit(-RANGE * STEPS), F.least(F.lit(RANGE * STEPS), F.floor(F.col("score") * STEPS))).cast("int")
    bins = (
        scored.where("verdict is not null")
        .groupBy(step.alias("step"))
        .agg(F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block"))
        .orderBy("step")
        .collect()
    )
    allow, block = (sum(b[c] for b in bins) for c in ("allow", "block"))
    if not allow or not block:
        return 0.0
    best, wrong = (1.0, -float(RANGE)), 1.0
    for i, b in enumerate(bins):
        # Everything up to this step is blocked; the threshold lies midway to the next one.
        wrong += b["allow"] / allow - b["block"] / block
        following = bins[i + 1]["step"] if i + 1 < len(bins) else b["step"] + 1
        best = min(best, (wrong, (b["step"] + 1 + following) / 2 / STEPS))
    return best[1]


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, score.

    The longest fitting rule decides. Elsewhere the character models do, from the whole URL, query
    and fragment included; an empty one is allowed. Repeated rows each get theirs. Other columns are
    ignored.
    """
    spark = pages.sparkSession
    folder = fresh_folder(spark, "url-verdicts")
    host, path = host_and_path(F.col("url").cast("string"))
    site = whole_url(F.col("url").cast("string"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), site.alias("site"))
    parsed.select(
        "*",
        first_fit(rules, lambda r: F.lit(r.host + r.path)).alias("rule"),
        first_fit(rules, lambda r: F.lit(r.verdict)).alias("verdict"),
    ).write.parquet(folder)
    rows = spark.read.parquet(folder)
    sites = rows.where("site <> ''").groupBy("site").agg(F.min("verdict").alias("verdict"))
    scores = fresh_folder(spark, "url-scores")
    held_out = lambda url: F.crc32(url) % HELD_OUT == 0
    scored = score_sites(sites.select("site"), character_model(sites.where(~held_out("site"))))
    sites.join(scored, F.col("site") == F.col("scored")).select("scored", "score", "verdict").write.parquet(scores)
    scored = spark.read.parquet(scores)
    threshold = best_threshold(scored.where(held_out("scored")))
    judged = rows.join(scored.select("scored", "score"), F.col("site") == F.col("scored"), "left")
    return judged.select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("score") < threshold, "block").otherwise("allow")).alias("verdict"),
        "score",
    )
