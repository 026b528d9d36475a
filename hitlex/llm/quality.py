"""Text quality by a sparse ensemble of rules over text statistics.

Small decision trees are grown on bootstrap samples of labelled documents.  Every path from
a root to a node is a rule, a conjunction of bounds on statistics.  A lasso-penalised
logistic regression weighs the rules and leaves most of them out; what remains is compiled
into one Spark column expression, so that scoring a corpus is a single pass without joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlex.llm.common import table
from hitlex.llm.learn import SAMPLE_ROWS, labelled_sample, logistic

KEEP_SCORE = 0.7
Rule = tuple[tuple[int, bool, float], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text, each a number for any text, the empty one and null included."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    lines = F.split(text, "\n")
    chars, count = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size(words), F.lit(1))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / chars
    return {
        "log_words": F.log1p(F.size(words)),
        "word_length": chars / count,
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "words_per_line": F.log1p(count / F.size(lines)),
        "symbols": share(r"[^\p{L}\p{N}\s.,;:'\"()-]"),
        "upper_case": share(r"\p{Lu}"),
        "digits": share(r"\p{N}"),
        "sentence_ends": F.regexp_count(text, F.lit(r"[.!?](\s|$)")) / count,
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; each rule is a tuple of (statistic, whether above, bound)."""

    rules: tuple[Rule, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability, 0 to 1, that a text is good."""
        def weigh(stats: Column) -> Column:
            total = F.lit(self.intercept)
            names = list(text_statistics(text))
            for rule, weight in zip(self.rules, self.weights, strict=True):
                parts = [stats[names[k]] > bound if above else stats[names[k]] <= bound for k, above, bound in rule]
                total = total + F.when(reduce(and_, parts), weight).otherwise(0.0)
            return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))

        stats = F.struct(*(c.cast("double").alias(n) for n, c in text_statistics(text).items()))
        return F.transform(F.array(stats), weigh)[0]  # the statistics are worked out once for all rules


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 24, depth: int = 3, lasso: float = 0.002,
              seed: int = 7) -> RuleModel:
    """Rules from tree paths over the statistics ``x`` with lasso logistic weights for the labels ``y``."""
    if not len(x):
        return RuleModel((), (), 0.0)
    rng, rules = np.random.default_rng(seed), {}

    def grow(rows: np.ndarray, path: Rule) -> None:
        if path:
            rules[path] = None
        good = y[rows].mean()
        if len(path) == depth or len(rows) < 10 or good in (0.0, 1.0):
            return
        best = (1e-9, 0, 0.0)
        for k in rng.choice(x.shape[1], max(2, x.shape[1] // 2), replace=False):
            for bound in np.unique(np.quantile(x[rows, k], np.linspace(0.02, 0.98, 33), method="lower")):
                low = x[rows, k] <= bound
                n = low.sum()
                if 0 < n < len(rows):
                    a, b = y[rows][low].mean(), y[rows][~low].mean()
                    gain = good * (1 - good) - (n * a * (1 - a) + (len(rows) - n) * b * (1 - b)) / len(rows)
                    best = max(best, (gain, int(k), float(bound)))
        gain, k, bound = best
        if gain > 1e-9:
            low = x[rows, k] <= bound
            grow(rows[low], (*path, (k, False, bound)))
            grow(rows[~low], (*path, (k, True, bound)))

    for _ in range(trees):
        grow(rng.integers(0, len(x), min(len(x), 4000)), ())
    paths = list(rules)
    held = np.column_stack([np.logical_and.reduce([(x[:, k] > b) == above for k, above, b in p]) for p in paths]
                           or [np.zeros(len(x))])
    weights, intercept = logistic(held, y, lasso=lasso)
    kept = [(p, float(w)) for p, w in zip(paths, weights, strict=False) if abs(w) > 1e-6]
    return RuleModel(tuple(p for p, _ in kept), tuple(w for _, w in kept), intercept)


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> RuleModel:
    """A model from at most ``rows`` of the labelled documents; ``labels`` has ``doc_id, label``.

    Without labelled rows the model scores every text 0.5.
    """
    sample = labelled_sample(docs, labels, rows)
    found = sample.select("label", *(c.cast("double").alias(n) for n, c in text_statistics(F.col("text")).items())).toPandas()
    return fit_rules(found.drop(columns="label").to_numpy(float), found["label"].to_numpy(float))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from three quarters of the labels: ``(doc_id, held_out, score, predicted)``."""
    docs, held_out = table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         learn_quality(docs, labels).score(docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` whose text scores as good; all their columns stay."""
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return docs.where(learn_quality(docs, labels).score(docs["text"]) >= KEEP_SCORE)
