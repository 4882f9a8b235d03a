"""Score text quality with a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts. Every path from a root becomes a
rule: a conjunction of comparisons. A logistic regression with an absolute-value penalty
keeps the few rules that matter, and these become one Spark column expression, so that
scoring a corpus needs no model and no Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import cut_lineage

SAMPLE_ROWS = 20_000
TREES, DEPTH, PENALTY = 16, 3, 0.002
THRESHOLD = 0.3
# Repetition is measured within pieces of so many words, since long texts repeat words anyway.
PIECE_WORDS = 50


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text, all 0 for an empty or null one."""
    text = F.coalesce(text, F.lit(""))
    chars = F.length(text)
    words = F.filter(F.split(text, r"[ \n\t\r]+"), lambda w: w != "")
    n = F.size(words)

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0)).cast("double")

    def distinct_nearby(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(PIECE_WORDS))
        return F.aggregate(starts, F.lit(0), lambda total, i: total + F.size(F.array_distinct(F.slice(words, i, PIECE_WORDS))))

    return {
        "log_words": F.log1p(n.cast("double")),
        "mean_word": share(F.length(F.regexp_replace(text, r"[ \n\t\r]+", "")), n),
        "capitals": share(F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")), chars),
        "symbols": share(F.length(F.regexp_replace(text, r"[\p{L}\s.,]+", "")), chars),
        "distinct_words": share(F.size(F.array_distinct(words)), n),
        # The mean over all pieces, by their lengths. As a lambda's variable the words are split once, not per piece.
        "distinct_nearby": share(F.transform(F.array(words), distinct_nearby)[0], n),
    }


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted conjunctions of ``(statistic, is_above, bound)`` and a constant."""

    constant: float
    rules: tuple[tuple[float, tuple[tuple[str, bool, float], ...]], ...]

    def score(self, statistics: dict[str, Column]) -> Column:
        """Probability of label 1 as a column expression over the statistics."""
        total = F.lit(self.constant)
        for weight, conditions in self.rules:
            total = total + F.when(_holds(conditions, statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _holds(conditions: tuple, statistics: dict[str, Column]) -> Column:
    holds = F.lit(True)
    for name, above, bound in conditions:
        holds = holds & ((statistics[name] > bound) if above else (statistics[name] <= bound))
    return holds


def tree_rules(description: str, names: list[str]) -> set[tuple[tuple[str, bool, float], ...]]:
    """The conjunctions of all paths in a forest's text description, inner nodes included."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)", line)
        if found:
            depth = len(found[1])
            path = [(d, c) for d, c in path if d < depth]
            path.append((depth, (names[int(found[3])], found[4] == ">", float(found[5]))))
            rules.add(tuple(sorted(c for _, c in path)))
        elif line.lstrip().startswith("Tree"):
            path = []
    return rules


def fit_rules(labelled: DataFrame, text_col: str, label_col: str) -> RuleEnsemble:
    """Fit an ensemble to ``labelled`` texts with labels 0 and 1; rows without a label are left out.

    Every row is used, and training passes over them many times: give it a sample. With one
    kind of label only, the ensemble is a constant: 1, 0, or one half without any labels.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1))
    statistics = text_statistics(F.col(text_col))
    names = list(statistics)
    sample = cut_lineage(rows.select(F.col(label_col).cast("double").alias("label"), *[c.alias(n) for n, c in statistics.items()]))
    kinds = [r["label"] for r in sample.select("label").distinct().collect()]
    if len(kinds) < 2:
        return RuleEnsemble({(): 0.0, (0.0,): -math.inf, (1.0,): math.inf}[tuple(kinds)], ())
    vectors = sample.select("label", array_to_vector(F.array(*names)).alias("features")).coalesce(2).cache()
    forest = RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, featureSubsetStrategy="onethird", seed=7
    ).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString, names))
    vectors.unpersist()
    columns = {n: F.col(n) for n in names}
    held = F.array(*[_holds(r, columns).cast("double") for r in rules], F.lit(0.0))
    fired = sample.select("label", array_to_vector(held).alias("features")).coalesce(2).cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(fired)
    fired.unpersist()
    weights = lasso.coefficients.toArray()
    return RuleEnsemble(float(lasso.intercept), tuple((float(w), r) for w, r in zip(weights, rules, strict=False) if w))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of ids that is kept from training; false for null ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from :data:`THRESHOLD` on).

    Only labels of rows that are not held out are learned from, at most ``max_rows`` of them,
    chosen by a hash of their id. Columns of those names are
    replaced. An empty or null text is scored by its statistics, all 0.
    """
    # A bounded sample of labels is joined, so the documents are not shuffled for it.
    chosen = (
        labels.where(~held_out(id_col) & F.col(label_col).isin(0, 1))
        .select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"))
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled_id")).select("text", "label")
    model = fit_rules(known, "text", "label")
    statistics = {f"__{n}": c for n, c in text_statistics(F.col(text_col)).items()}
    # Columns of their own, so that each is computed once for all rules.
    measured = docs.withColumns(statistics)
    scored = measured.withColumn("score", model.score({n[2:]: F.col(n) for n in statistics})).drop(*statistics)
    return scored.withColumns({"held_out": held_out(id_col), "predicted": (F.col("score") >= THRESHOLD).cast("int")})
