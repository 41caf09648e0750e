"""Extract human-readable decision rules from a saved random forest, one per leaf of each tree."""

import json
import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from wardlens.functions.labels import RISK_LEVELS, label_text
from wardlens.models.features import Features
from wardlens.models.forest import MODEL
from wardlens.sources.versions import Version

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RULE_SCHEMA = "tree_no int, rule_no int, rule string, yes_probability double, training_share double"
_RULE_COLUMNS = _RULE_SCHEMA.split()[::2]


@dataclass(frozen=True)
class _CategoricalFeature:
    """A string-indexed feature. The last code represents all values not in ``labels``."""

    name: str
    labels: Sequence[str]

    @property
    def codes(self) -> frozenset[int]:
        return frozenset(range(len(self.labels) + 1))

    def describe(self, codes: frozenset[int]) -> str:
        operator, label_codes = (
            ("not in", self.codes - codes)
            if len(self.labels) in codes
            else ("in", codes)
        )
        labels = [self.labels[code] for code in sorted(label_codes)]
        return f"{self.name} {operator} {json.dumps(labels, ensure_ascii=False)}"


@dataclass(frozen=True)
class _OrdinalFeature:
    """An ordinal feature. ``starts`` maps each code to its inclusive lower bound."""

    name: str
    starts: Mapping[int, float]

    @property
    def codes(self) -> frozenset[int]:
        return frozenset(self.starts)

    def describe(self, codes: frozenset[int]) -> str:
        bounds = []
        if min(codes) - 1 in self.starts:
            bounds.append(f"{self.name} >= {self.starts[min(codes)]:.15g}")
        if max(codes) + 1 in self.starts:
            bounds.append(f"{self.name} < {self.starts[max(codes) + 1]:.15g}")
        return " and ".join(bounds)


def extract_forest_rules(
    version: Version, model: PipelineModel, features: Features
) -> DataFrame:
    """Extract decision rules from the MLlib node table of the model saved in ``version``.

    Each row matches exactly one rule per tree, and the forest's probability for that row is the
    mean ``yes_probability`` of the matching rules. ``training_share`` is the fraction of the
    tree's training examples that the rule covers.
    """
    indexer, *bucketizers = model.stages[:-2]
    score_bounds = {score: score for score in range(1, len(RISK_LEVELS) + 2)}
    feature_specs = [
        *map(_CategoricalFeature, features.categories, map(list, indexer.labelsArray)),
        *(_OrdinalFeature(name, score_bounds) for name in features.scores),
        *(
            _OrdinalFeature(b.getInputCol(), dict(enumerate(b.getSplits()[:-1])))
            for b in bucketizers
        ),
    ]
    forest_stage = f"{len(model.stages) - 1}_{model.stages[-1].uid}"
    forest_df = version.read(f"{MODEL}/stages/{forest_stage}/data")
    nodes_df = forest_df.selectExpr("treeID", "nodeData.*").selectExpr(
        "* EXCEPT (split)", "split.*"
    )
    rules_df = nodes_df.groupBy("treeID").applyInPandas(
        lambda pdf: _extract_tree_rules(pdf, feature_specs), _RULE_SCHEMA
    )
    return rules_df.withColumn(
        "predicted_aid", label_text("int(yes_probability > 0.5)")
    )


def _extract_tree_rules(
    tree_pdf: pd.DataFrame,
    feature_specs: Sequence[_CategoricalFeature | _OrdinalFeature],
) -> pd.DataFrame:
    nodes = {node.id: node for node in tree_pdf.itertuples()}
    domains = [feature.codes for feature in feature_specs]
    total_count = math.fsum(nodes[0].impurityStats)
    rules = []
    # A tree with an empty bootstrap sample does not contribute to predictions.
    for rule_no, (leaf, allowed_codes) in enumerate(
        _iter_leaves(nodes, 0, domains) if total_count else (), 1
    ):
        conditions = [
            feature.describe(codes)
            for feature, codes, domain in zip(feature_specs, allowed_codes, domains)
            if codes != domain
        ]
        negatives, positives = leaf.impurityStats
        rule = " and ".join(conditions) or "always"
        rules.append(
            (
                leaf.treeID + 1,
                rule_no,
                rule,
                positives / (negatives + positives),
                (negatives + positives) / total_count,
            )
        )
    return pd.DataFrame(rules, columns=_RULE_COLUMNS)


def _iter_leaves(
    nodes: Mapping[int, Any], node_id: int, allowed_codes: list[frozenset[int]]
) -> Iterator[tuple[Any, list[frozenset[int]]]]:
    """Yield each leaf under a node, along with the codes of each feature that reach it."""
    node = nodes[node_id]
    if node.leftChild < 0:
        yield node, allowed_codes
        return
    index = node.featureIndex
    split_values = node.leftCategoriesOrThreshold
    if node.numCategories < 0:
        left_codes = frozenset(
            code for code in allowed_codes[index] if code <= split_values[0]
        )
    else:
        left_codes = allowed_codes[index] & frozenset(map(int, split_values))
    for child_id, codes in (
        (node.leftChild, left_codes),
        (node.rightChild, allowed_codes[index] - left_codes),
    ):
        yield from _iter_leaves(
            nodes,
            child_id,
            [*allowed_codes[:index], codes, *allowed_codes[index + 1 :]],
        )
