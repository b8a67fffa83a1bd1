"""A quality score from a sparse ensemble of rules over text statistics.

Shallow random trees on labelled statistics propose conjunctions of
thresholds: every path from a root to a node is a rule. A logistic regression
with a lasso penalty keeps the few rules that carry weight, and these become
one Spark column expression that scores any text.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text_statistics import FEATURES, features, labelled_sample, with_counts
from salesmart.session import fresh_folder

# Labelled documents that the model is fitted on at most.
FIT_ROWS = 20_000
TREES, DEPTH, PENALTY = 12, 3, 0.002

# A condition is (feature number, "<=" or ">", threshold); a rule is a set of them.
Rule = frozenset[tuple[int, str, float]]


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; without any, the score is the labels' mean."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The probability of label 1, from columns named like FEATURES."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def holds(rule: Rule) -> Column:
    """Whether a row meets all conditions of the rule."""
    met = F.lit(True)
    for number, sign, threshold in sorted(rule):
        column = F.col(FEATURES[number])
        met = met & (column <= threshold if sign == "<=" else column > threshold)
    return met


def tree_rules(printed: str) -> set[Rule]:
    """The rule of every inner path and leaf in a printed tree, where deeper conditions are indented."""
    found, path = set(), []
    for line in printed.splitlines():
        m = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line)
        if m:
            while path and path[-1][0] >= len(m[1]):
                path.pop()
            path.append((len(m[1]), (int(m[2]), m[3], float(m[4]))))
            found.add(frozenset(c for _, c in path))
    return found


def fit_rules(sample: DataFrame) -> RuleModel:
    """Fit on rows with FEATURES and label. One class alone gives a model without rules."""
    rows = sample.select(F.col("label").cast("double").alias("label"), F.array(*FEATURES).alias("x")).persist()
    n, ones = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    # The log odds of the labels, with half a document added to either class.
    model = RuleModel(math.log((ones + 0.5) / (n - ones + 0.5)), {})
    if 0 < ones < n:
        forest = RandomForestClassifier(featuresCol="v", numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=20, seed=5)
        trees = forest.fit(rows.select("label", array_to_vector("x").alias("v"))).trees
        rules = sorted(set().union(*(tree_rules(t.toDebugString) for t in trees)), key=sorted)
        if rules:
            named = rows.select("label", *[F.col("x")[i].alias(f) for i, f in enumerate(FEATURES)])
            marks = F.array(*[holds(r).cast("double") for r in rules])
            lasso = LogisticRegression(featuresCol="v", elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60)
            fitted = lasso.fit(named.select("label", array_to_vector(marks).alias("v")))
            kept = {r: float(w) for r, w in zip(rules, fitted.coefficients, strict=True) if w}
            model = RuleModel(float(fitted.intercept), kept)
    rows.unpersist()
    return model


def _statistics(docs: DataFrame, *more: Column) -> DataFrame:
    """FEATURES of all documents, with doc_id and ``more``, as a table in the shared folder."""
    folder = fresh_folder(docs.sparkSession, "quality-statistics")
    counted = with_counts(docs)
    counted.select("doc_id", *more, *features(counted)).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    ``held_out`` marks documents whose labels are never learned from. The score
    is the probability of quality 1 and depends on the text alone; null and
    empty texts are scored by their zero statistics. Other columns are ignored.
    """
    rows = _statistics(docs, held_out.alias("held_out"))
    model = fit_rules(labelled_sample(rows.where("not held_out or held_out is null"), labels, "quality", FIT_ROWS))
    scored = rows.select("doc_id", "held_out", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, whose score is 0.5 or more; all labels are learned from."""
    labelled = docs.join(labels.select(F.col("doc_id").alias("_id")).distinct(), F.col("doc_id") == F.col("_id"), "left_semi")
    model = fit_rules(labelled_sample(_statistics(labelled), labels, "quality", FIT_ROWS))
    counted = with_counts(docs, F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    # As a generated row the statistics stand for themselves; as plain columns
    # they would be pushed into the filter and computed anew for every rule.
    scored = counted.select("row", F.inline(F.array(F.struct(*features(counted)))))
    return scored.where(model.score() >= 0.5).select("row.*")
