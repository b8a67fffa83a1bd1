"""A learned decision list that rejects low-quality documents.

Rules are found one after the other on labelled statistics. A rule grows by
the threshold that gains most, is pruned on documents it did not grow on, and
takes the documents it covers out of the count for the next. All counting is
done by Spark over binned statistics, and the list is one conditional column.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text_statistics import (
    FEATURES,
    features,
    labelled_sample,
    repeated_words,
    with_counts,
)
from salesmart.session import fresh_folder

# Labelled documents that the list is learned from at most.
LEARN_ROWS = 20_000
BINS, MOST_RULES, MOST_CONDITIONS = 24, 8, 3
# Share of low quality that a rule must reach where it did not grow.
LEAST_PRECISION = 0.75
LEAST_COVER = 15

# (feature number, "<=" or ">", bin number)
Condition = tuple[int, str, int]


def _met(conditions: list[Condition]) -> Column:
    met = F.lit(True)
    for f, sign, b in conditions:
        met = met & (F.col("bins")[f] <= b if sign == "<=" else F.col("bins")[f] > b)
    return met


def _counts(rows: DataFrame) -> dict[int, list[tuple[int, int]]]:
    """For each feature, (bad, good) documents in each bin: at most FEATURES x BINS rows."""
    table = {f: [(0, 0)] * (BINS + 1) for f in range(len(FEATURES))}
    by_bin = rows.select("label", F.posexplode("bins").alias("f", "b")).groupBy("f", "b")
    for f, b, good, n in by_bin.agg(F.sum("label"), F.count("label")).collect():
        table[f][b] = (n - good, good)
    return table


def _grow(rows: DataFrame) -> list[Condition]:
    """Conditions added one by one, each with the largest information gain for bad documents."""
    chosen: list[Condition] = []
    while len(chosen) < MOST_CONDITIONS:
        table = _counts(rows.where(_met(chosen)))
        bad, good = (sum(x[i] for x in table[0]) for i in (0, 1))
        if not bad or not good:
            break
        base, best = math.log2(bad / (bad + good)), (0.0, None)
        for f, bins in table.items():
            below = list(accumulate(bins, lambda a, x: (a[0] + x[0], a[1] + x[1])))
            for b, (p, n) in enumerate(below[:-1]):
                for sign, p1, n1 in (("<=", p, n), (">", bad - p, good - n)):
                    if p1 + n1 >= LEAST_COVER and p1:
                        gain = p1 * (math.log2(p1 / (p1 + n1)) - base)
                        best = max(best, (gain, (f, sign, b)), key=lambda x: x[0])
        if best[1] is None or best[0] < 1:
            break
        chosen.append(best[1])
    return chosen


def learn_list(sample: DataFrame) -> list[list[tuple[str, str, float]]]:
    """Ordered rules of (feature, sign, threshold) that each mark low quality (label 0).

    ``sample`` has FEATURES and label. Without both labels there are no rules.
    """
    cuts_at = [(i + 1) / BINS for i in range(BINS - 1)]
    cuts = sample.agg(*[F.percentile(f, cuts_at).alias(f) for f in FEATURES]).first()
    if cuts[0] is None:
        return []
    edges = [sorted(set(cuts[f])) for f in FEATURES]
    bin_of = lambda f, edge: F.size(F.filter(F.array(*[F.lit(x) for x in edge]), lambda x: x < F.col(f)))
    binned = [bin_of(f, edge) for f, edge in zip(FEATURES, edges, strict=True)]
    rows = sample.select("label", F.array(*binned).alias("bins"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grows")).persist()
    rules: list[list[Condition]] = []
    left = rows
    while len(rules) < MOST_RULES:
        rule = _grow(left.where("grows"))
        if not rule:
            break
        # Every shortened form of the rule, judged on the documents kept for pruning.
        forms = [rule[:k] for k in range(1, len(rule) + 1)]
        judged = left.where("not grows").agg(
            *[x for r in forms for x in (F.sum(F.when(_met(r), 1 - F.col("label"))), F.sum(F.when(_met(r), 1)))]
        ).first()
        worth = [((judged[2 * i] or 0) + 0.5) / ((judged[2 * i + 1] or 0) + 1) for i in range(len(forms))]
        best = max(range(len(forms)), key=lambda i: (round(worth[i], 2), -i))
        if worth[best] < LEAST_PRECISION:
            break
        rules.append(forms[best])
        left = left.where(~_met(forms[best]))
    rows.unpersist()
    return [[(FEATURES[f], sign, edges[f][b]) for f, sign, b in rule if b < len(edges[f])] for rule in rules]


def rule_number(rules: list[list[tuple[str, str, float]]]) -> Column:
    """The number from 1 of the first rule that a row meets, else null."""
    number = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for name, sign, threshold in rule:
            met = met & (F.col(name) <= threshold if sign == "<=" else F.col(name) > threshold)
        number = F.when(met, i).otherwise(number)
    return number


def judge_quality(docs: DataFrame, labels: DataFrame, min_words: int = 20, max_repeat: int = 30) -> DataFrame:
    """One row per document with its counts, base_failed, kept and the rule that rejected it.

    A document fails the base if it has fewer than ``min_words`` words, or more
    than ``max_repeat`` percent of them inside 8-word runs that it repeats.
    Others are kept unless a learned rule marks them. A null text has no words.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "quality-counts")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counted = repeated_words(with_counts(docs))
    counted.select("doc_id", *counts, *features(counted)).write.parquet(folder)
    rows = spark.read.parquet(folder).withColumn(
        "base_failed", F.expr(f"n_words < {min_words} or 100 * n_repeat_words > {max_repeat} * n_words")
    )
    rules = learn_list(labelled_sample(rows.where("not base_failed"), labels, "quality", LEARN_ROWS))
    return rows.select(
        "doc_id",
        *counts,
        "base_failed",
        (~F.col("base_failed") & rule_number(rules).isNull()).alias("kept"),
        F.when(~F.col("base_failed"), rule_number(rules)).alias("rule"),
    )
