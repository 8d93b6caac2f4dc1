"""RuleFit quality classifier: a sparse set of weighted rules over text statistics.

Every root-to-node path in a forest of shallow trees is a candidate rule. Lasso logistic regression
selects a small subset, which compiles to one column expression: scoring runs in the JVM with no
shuffle, and the model is interpretable. See Friedman and Popescu, "Predictive Learning via Rule
Ensembles" (2008).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    when,
    xxhash64,
)

from tickmart.llm.arrays import let, total
from tickmart.llm.batches import text_or_empty, with_struct_fields
from tickmart.llm.ragged import as_matrix
from tickmart.llm.text_statistics import text_statistics
from tickmart.operators.selection import earliest_per_key
from tickmart.session import checkpoint

MAX_EXAMPLES = 20_000

# Fixed for reproducibility, because the forest's random sampling depends on the partitioning.
_TRAINING_PARTITIONS = 4
_GRADIENT_TOLERANCE = 1e-7
_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions, each a statistic name, ``<=`` or ``>``, and a threshold."""

    conditions: tuple[tuple[str, str, float], ...]

    def __str__(self) -> str:
        return " AND ".join(
            f"{name} {op} {threshold!r}D" for name, op, threshold in self.conditions
        )

    def holds(self, statistics: Column) -> Column:
        """Evaluate the rule against a struct of statistics."""
        result = lit(True)
        for name, op, threshold in self.conditions:
            result &= (
                statistics[name] > threshold
                if op == ">"
                else statistics[name] <= threshold
            )
        return result


@dataclass(frozen=True)
class RuleEnsemble:
    """Logistic model whose log odds of label 1 are ``intercept`` plus matching rules' weights."""

    intercept: float
    weights: Mapping[Rule, float]

    def __str__(self) -> str:
        lines = [f"{weight:+.3f} if {rule}" for rule, weight in self.weights.items()]
        return "\n".join([f"{self.intercept:+.3f}", *lines])

    def probability(self, text: Column) -> Column:
        """Return the probability of label 1 for a non-null text."""

        def compute_log_odds(statistics: Column) -> Column:
            terms = [
                when(rule.holds(statistics), weight).otherwise(0.0)
                for rule, weight in self.weights.items()
            ]
            return total(array(lit(self.intercept), *terms))

        return 1 / (1 + exp(-let(text_statistics(text), compute_log_odds)))


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    most_examples: int = MAX_EXAMPLES,
    n_trees: int = 16,
    max_depth: int = 4,
    lasso: float = 0.002,
) -> RuleEnsemble:
    """Fit a model predicting the 0/1 ``label_col`` of ``labels`` from ``text``, by ``doc_id``.

    At most ``most_examples`` labels are sampled, by lowest id hash. Non-binary labels and null ids
    are ignored, and examples are deduplicated by id and label. If either class is missing, the
    model has no rules and predicts the smoothed positive rate.
    """
    targets = labels.select("doc_id", col(label_col).cast("double").alias("label"))
    targets = targets.where(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    ).distinct()
    sample = targets.orderBy(xxhash64("doc_id"), "doc_id", "label").limit(most_examples)
    texts = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    features = with_struct_fields(texts, text_statistics(text_or_empty("text"))).drop(
        "text"
    )
    features = earliest_per_key(features, targets.columns, [])
    partitioned = features.repartition(_TRAINING_PARTITIONS, "doc_id").coalesce(
        _TRAINING_PARTITIONS
    )
    examples = checkpoint(partitioned.sortWithinPartitions(*features.columns))
    feature_names = [name for name in examples.columns if name not in targets.columns]

    n_examples, n_positive = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    rules = (
        _generate_candidate_rules(examples, feature_names, n_trees, max_depth)
        if 0 < n_positive < n_examples
        else []
    )
    if not rules:
        return RuleEnsemble(
            math.log((n_positive + 1) / (n_examples - n_positive + 1)), {}
        )
    rule_matches = (
        expr(f"array({', '.join(map(str, rules))})")
        .cast("array<tinyint>")
        .alias("held")
    )
    # Group examples that match the same rules, so the collected rows never exceed the sample size.
    patterns = examples.groupBy(rule_matches).agg(
        count("*").alias("rows"), F.sum("label").alias("ones")
    )
    patterns = patterns.orderBy("held").toArrow()
    # Deduplicate rules that match exactly the same examples, keeping the shortest.
    matrix, rule_indices = np.unique(
        as_matrix(patterns["held"].combine_chunks()), True, axis=1
    )
    counts = patterns["rows"].to_numpy(), patterns["ones"].to_numpy()
    intercept, weights = lasso_logistic(matrix, *counts, lasso)
    indexed_weights = sorted(zip(rule_indices, weights.tolist()))
    return RuleEnsemble(
        intercept, {rules[index]: weight for index, weight in indexed_weights if weight}
    )


def lasso_logistic(
    features: np.ndarray,
    counts: np.ndarray,
    positive_counts: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Fit an intercept and weights minimizing mean log loss plus an L1 ``penalty`` on the weights.

    Each feature row represents ``counts`` examples, of which ``positive_counts`` have label 1. Uses
    accelerated proximal gradient descent, restarting the momentum whenever it overshoots.
    """
    sample_weights = counts / counts.sum()
    means = sample_weights @ features
    design = np.column_stack([np.ones(len(counts)), features - means])
    step_size = 4 / np.linalg.eigvalsh((design.T * sample_weights) @ design)[-1]
    shrinkage = step_size * penalty * (np.arange(design.shape[1]) > 0)
    weights = lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    while True:
        errors = (1 + np.tanh(design @ lookahead / 2)) / 2 - positive_counts / counts
        unpenalized = lookahead - step_size * (sample_weights * errors) @ design
        new_weights = np.sign(unpenalized) * np.maximum(
            np.abs(unpenalized) - shrinkage, 0
        )
        if np.abs(new_weights - lookahead).max() < _GRADIENT_TOLERANCE * step_size:
            return float(new_weights[0] - means @ new_weights[1:]), new_weights[1:]
        momentum_steps = (
            0
            if (lookahead - new_weights) @ (new_weights - weights) > 0
            else momentum_steps + 1
        )
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)


def score_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` for the full ``text``, and ``predicted``: 1 at or above ``threshold``, else 0.

    Null text is scored as an empty string, whose statistics are all 0. No other column is read.
    """
    scored = documents.withColumn("score", model.probability(text_or_empty("text")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _generate_candidate_rules(
    examples: DataFrame, names: list[str], n_trees: int, max_depth: int
) -> list[Rule]:
    features = examples.select(
        "label", array_to_vector(array(*names)).alias("features")
    )
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=256,
        featureSubsetStrategy="0.5",
        seed=0,
    ).fit(features)
    rules = set(_parse_tree_rules(forest.toDebugString, names))
    return sorted(rules, key=lambda rule: (len(rule.conditions), rule))


def _parse_tree_rules(debug_string: str, names: list[str]) -> Iterator[Rule]:
    """Yield the rule for each root-to-node path in a Spark forest's ``toDebugString``."""
    path: list[tuple[int, tuple[str, str, float]]] = []
    for indent, feature, op, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = [step for step in path if step[0] < len(indent)]
        path.append((len(indent), (names[int(feature)], op, float(threshold))))
        # For conditions with the same statistic and operator, the deeper one is stricter.
        strictest = {condition[:2]: condition for _, condition in path}
        yield Rule(tuple(sorted(strictest.values())))
