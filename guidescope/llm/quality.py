"""Text quality by a sparse ensemble of rules.

Simple statistics describe a text.  Shallow decision trees are grown on labelled
texts; every path from a root is a rule, a conjunction of limits on statistics.
A logistic regression with lasso penalty weighs the rules and drops most of
them.  What is left is one column expression, so scoring needs no model at hand
and runs inside Spark's generated code.

Null texts count as empty and get a score like any other.  With labels of one
kind only, or none, every text gets their share (0.5 without any).
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guidescope.session import materialize

# The rules are fitted on about this many labelled texts, chosen by a hash of their key.
TRAINING_ROWS = 10_000
TREES, DEPTH, PENALTY = 12, 3, 0.001

STATISTICS = ["chars", "word_length", "upper", "digits", "symbols", "new_words", "new_lines"]


def statistics(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with an array column ``stats``: log length, mean word length, and shares.

    The shares are capitals, digits and symbols among all characters, and
    different ones among all words and all lines.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    words, lines = F.split(F.lower(content), r"\s+"), F.split(content, "\n")
    chars = F.greatest(F.length(content), F.lit(1))

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(content, pattern, "")) / chars

    return docs.withColumns({"__words": words, "__lines": lines}).withColumn("stats", F.array(
        F.log(chars.cast("double")), chars / F.size("__words"),
        share(r"\p{Lu}+"), share("[0-9]+"), share(r"[^\p{L}\p{M}0-9\s]+"),
        F.size(F.array_distinct("__words")) / F.size("__words"), F.size(F.array_distinct("__lines")) / F.size("__lines"),
    )).drop("__words", "__lines")


def tree_paths(description: str) -> set[frozenset[tuple[int, str, float]]]:
    """Every path from a root of the described trees, as a set of (statistic, comparison, limit)."""
    paths, open_ = set(), []
    for line in description.splitlines():
        test = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)", line)
        if test:
            depth = len(test[1])
            open_ = [(d, t) for d, t in open_ if d < depth] + [(depth, (int(test[2]), test[3], float(test[4])))]
            paths.add(frozenset(t for _, t in open_))
        elif line.lstrip().startswith("Tree"):
            open_ = []
    return paths


def holds(path: frozenset[tuple[int, str, float]], stats: str = "stats") -> Column:
    """1 where all limits of a path are kept, else 0."""
    tests = [F.col(stats)[k] <= limit if sign == "<=" else F.col(stats)[k] > limit for k, sign, limit in sorted(path)]
    return F.when(reduce(Column.__and__, tests), 1.0).otherwise(0.0)


def fit_rules(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", rows: int = TRAINING_ROWS) -> Column:
    """The score of label 1 as an expression over ``stats``, fitted on about ``rows`` labelled texts."""
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("__key"), F.col(label).cast("double").alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("__key"), F.lit(1_000_000)) < int(share * 1_000_000)))
    sample = docs.select(key, text).join(chosen, F.col(key) == F.col("__key"))
    sample = materialize(statistics(sample, text).select("label", "stats"))
    kinds = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(kinds) < 2:
        return F.lit(float(next(iter(kinds), 0.5)))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="all", subsamplingRate=0.7)
    trees = forest.fit(sample.select("label", array_to_vector("stats").alias("features")))
    rules = sorted(tree_paths(trees.toDebugString), key=sorted)
    if not rules:
        return F.lit(kinds.get(1.0, 0) / sum(kinds.values()))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=50)
    fitted = lasso.fit(sample.select("label", array_to_vector(F.array(*map(holds, rules))).alias("features")))
    terms = [float(w) * holds(rule) for w, rule in zip(fitted.coefficients, rules) if w != 0]
    return 1 / (1 + F.exp(-sum(terms, F.lit(float(fitted.intercept)))))


def score_quality(docs: DataFrame, rules: Column, text: str = "text") -> DataFrame:
    """``docs`` with their ``score`` by the fitted rules."""
    return statistics(docs, text).withColumn("score", rules).drop("stats")
