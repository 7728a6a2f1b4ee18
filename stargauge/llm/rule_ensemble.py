"""An interpretable rule-based quality classifier.

Based on Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Each decision path
in a forest of shallow trees trained on text statistics is a candidate rule. Lasso logistic
regression selects a sparse subset, which is compiled into a single Spark column expression.
"""

import math
from collections.abc import Iterator
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import logistic
from stargauge.llm.documents import temp_column_name
from stargauge.llm.labelled import labelled_sample
from stargauge.llm.text_statistics import text_statistics
from stargauge.scratch import materialize

# Maps each feature to its (numerator, optional denominator) counts from ``text_statistics``.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}
# Fixed partitioning keeps the forest's random sampling reproducible across clusters.
_SAMPLE_PARTITIONS = 4
_LASSO_STEPS = 3000


class Condition(NamedTuple):
    """A split predicate: ``feature > threshold`` if ``is_above``, else ``feature <= threshold``."""

    feature: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


class RuleEnsemble(NamedTuple):
    """Models the log odds of label 1 as ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return P(label = 1) as a native Spark expression over a struct of ``FEATURES``."""
        terms = (
            F.when(_build_rule_predicate(r, features), w).otherwise(0.0)
            for r, w in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        lines = [
            f"{w:+.3f} if {' and '.join(map(str, r))}" for r, w in self.weights.items()
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def _build_rule_predicate(rule: Rule, features: Column) -> Column:
    predicates = (
        features[name] > threshold if is_above else features[name] <= threshold
        for name, is_above, threshold in rule
    )
    return reduce(and_, predicates)


def _with_features(docs: DataFrame, name: str) -> DataFrame:
    counts = F.col(name)
    features = (
        (
            counts[numerator]
            / (F.greatest(counts[denominator], F.lit(1)) if denominator else 1)
        ).alias(feature)
        for feature, (numerator, denominator) in FEATURES.items()
    )
    return docs.withColumn(name, text_statistics()).withColumn(
        name, F.struct(*features)
    )


def train_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    n_trees: int = 24,
    depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit a model to at most ``max_rows`` documents that have a ``label`` of 0 or 1 in ``labels``.

    ``penalty`` is the L1 regularisation strength. See ``labelled_sample`` for how invalid labels
    are handled. If either class is missing or all features are constant, the model is
    intercept-only and predicts the smoothed positive rate, which is 0.5 when there are no labels.
    """
    sample = _with_features(labelled_sample(docs, labels, max_rows), "features")
    sample = materialize(sample.drop("text"), "sample")
    class_counts = sample.groupBy("label", "n_labelled").count().collect()
    total_counts = {label: total for label, total, _ in class_counts}
    baseline_model = RuleEnsemble(
        math.log((total_counts.get(1, 0) + 1) / (total_counts.get(0, 0) + 1)), {}
    )
    if len(class_counts) < 2:
        return baseline_model

    sample_counts = {label: count for label, _, count in class_counts}
    weight = F.col("n_labelled") / F.when(
        F.col("label") == 1, sample_counts[1]
    ).otherwise(sample_counts[0])
    sample = (
        sample.withColumn("weight", weight)
        .repartitionById(
            _SAMPLE_PARTITIONS, F.pmod(F.hash("doc_id"), F.lit(_SAMPLE_PARTITIONS))
        )
        .sortWithinPartitions("doc_id")
    )
    rules = _candidate_rules(sample, n_trees, depth)
    if not rules:
        return baseline_model

    # Aggregate documents that match the same rules into one example to keep the result small.
    rule_matches = F.array(
        *(_build_rule_predicate(rule, F.col("features")) for rule in rules)
    ).alias("holds")
    examples = (
        sample.groupBy(rule_matches, "label", "weight")
        .count()
        .sort("holds", "label")
        .toArrow()
    )
    rule_matrix = pc.list_flatten(examples["holds"]).to_numpy().reshape(-1, len(rules))
    # Deduplicate rules that match the same examples, keeping the shortest.
    unique_indices = np.sort(np.unique(rule_matrix, axis=1, return_index=True)[1])
    sample_weights = (
        examples["weight"].to_numpy()
        * examples["count"].to_numpy()
        / sum(total_counts.values())
    )
    intercept, *weights = _fit_lasso(
        rule_matrix[:, unique_indices],
        examples["label"].to_numpy(),
        sample_weights,
        penalty,
    )
    rule_weights = {
        rules[i]: weight
        for i, weight in zip(unique_indices, weights, strict=True)
        if weight
    }
    return RuleEnsemble(intercept, rule_weights)


def _candidate_rules(sample: DataFrame, n_trees: int, depth: int) -> list[Rule]:
    """Train a random forest and return its distinct decision paths, shortest first."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=depth, weightCol="weight", seed=1
    )
    trees = forest.fit(
        assembler.transform(sample.select("label", "weight", "features.*"))
    ).trees
    rules = {rule for tree in trees for rule in _paths(tree._java_obj.rootNode())}
    return sorted(rules, key=lambda rule: (len(rule), rule))


def _fit_lasso(
    rule_matrix: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> list:
    """Fit a lasso logistic regression with FISTA and return ``[intercept, *weights]``."""
    means = sample_weights @ rule_matrix
    inputs = np.column_stack([np.ones(len(rule_matrix)), rule_matrix - means])
    step_size = 4 / np.linalg.eigvalsh(inputs.T * sample_weights @ inputs)[-1]
    shrinkage = step_size * penalty * (np.arange(inputs.shape[1]) > 0)
    coefs = lookahead = np.zeros(inputs.shape[1])
    for iteration in range(_LASSO_STEPS):
        updated = (
            lookahead
            - step_size
            * (sample_weights * (logistic(inputs @ lookahead) - labels))
            @ inputs
        )
        prev_coefs = coefs
        coefs = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        lookahead = coefs + iteration / (iteration + 3) * (coefs - prev_coefs)
    return [float(coefs[0] - means @ coefs[1:]), *coefs[1:].tolist()]


def _paths(node, parent_rule: Rule = ()) -> Iterator[Rule]:
    """Yield the decision path to each descendant of ``node``, dropping redundant conditions."""
    if not node.numDescendants():
        return
    feature = list(FEATURES)[node.split().featureIndex()]
    threshold = node.split().threshold()
    for child, is_above in ((node.leftChild(), False), (node.rightChild(), True)):
        inherited = (
            condition
            for condition in parent_rule
            if condition[:2] != (feature, is_above)
        )
        rule = tuple(sorted([*inherited, Condition(feature, is_above, threshold)]))
        yield rule
        yield from _paths(child, rule)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a ``score`` column with the model's prediction, from 0 to 1, for each row's full text.

    All features of a null or empty text are 0, and a value equal to a threshold takes the ``<=``
    branch. Only ``text`` is read, so duplicate rows and null ids need no special handling and
    there is no shuffle. Overwrites any existing ``score`` column. Empty input returns no rows.
    """
    features_col = temp_column_name()
    scored = _with_features(docs, features_col).withColumn(
        "score", model.probability(F.col(features_col))
    )
    return scored.drop(features_col)
