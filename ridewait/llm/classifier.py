"""A classifier that scores documents for each defect type using only their text."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewait.llm.documents import text_or_empty
from ridewait.llm.kernels.arrays import list_array, sequence_indices
from ridewait.llm.kernels.features import (
    SHAPE_FEATURES,
    Features,
    extract_text_features,
)
from ridewait.llm.tasks import map_texts, build_result_batch
from ridewait.sources.scratch import scratch_tables

MAX_TRAINING_ROWS = 20_000
MAX_MARKERS = 1_024

# G-test threshold for markers: about one in a million unrelated terms reaches it by chance.
_MIN_MARKER_SCORE = 24.0
_L2_PENALTY = 0.02
_NEWTON_STEPS = 40


@dataclass(frozen=True)
class MarkerTerms:
    """The sorted ``terms`` that indicate a defect, each weighted by its log-likelihood ratio."""

    terms: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def measure(
        self, terms: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return two square-root-scaled features per text: total and per-term marker weight."""
        indices = pd.Index(self.terms).get_indexer(terms)
        matches = np.flatnonzero(indices >= 0)
        totals = np.bincount(
            sequence_indices(offsets)[matches],
            self.weights[indices[matches]],
            len(sizes),
        )
        return np.column_stack([np.sqrt(totals) / 10, np.sqrt(totals / (sizes + 1))])


@dataclass(frozen=True)
class DefectModel:
    """A logistic regression over a text's ``SHAPE_FEATURES``, followed by its marker features."""

    base_rate: float
    bias: float = 0.0
    weights: np.ndarray = field(
        default_factory=lambda: np.zeros(len(SHAPE_FEATURES) + 2)
    )
    markers: MarkerTerms = field(default_factory=MarkerTerms)

    def evidence(self, features: Features) -> np.ndarray:
        """Return each text's log-likelihood ratio of having the defect versus not having it."""
        marker_features = self.markers.measure(
            features.terms, features.offsets, np.diff(features.offsets)
        )
        return self.bias + (
            np.column_stack([features.shapes, marker_features]) * self.weights
        ).sum(axis=1)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, Column],
    max_rows: int = MAX_TRAINING_ROWS,
    max_markers: int = MAX_MARKERS,
) -> dict[str, DefectModel]:
    """Fit one model for each of the ``defects``, which are predicates on the rows of ``labels``.

    Trains on the documents of at most ``max_rows`` labelled ids, sampled by a hash of the id.
    Texts with the same terms are deduplicated. Spark selects the ``max_markers`` most predictive
    terms per defect, and only their presence and the shape features are collected to the driver.

    A null predicate is treated as unlabelled. An id with several labels is positive if any of them
    is. Labels without an id or a matching document are ignored. Without both positive and negative
    examples, a model returns zero evidence for every text.
    """
    label_cols = {name: f"is_{index}" for index, name in enumerate(defects)}
    sample = (
        labels.where(F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(
            *(
                F.bool_or(defects[name]).alias(label_col)
                for name, label_col in label_cols.items()
            )
        )
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled = docs.select("doc_id", text_or_empty()).join(
        F.broadcast(sample), "doc_id"
    )
    texts = labelled.drop("doc_id")
    schema = [f"{label_col} boolean" for label_col in label_cols.values()]
    features = map_texts(
        texts,
        _extract_features,
        ", ".join([*schema, "shapes array<double>", "terms array<bigint>"]),
    )
    with scratch_tables(docs.sparkSession) as materialize:
        deduplicated = features.groupBy(F.xxhash64("terms")).agg(
            F.max(F.struct("*")).alias("row")
        )
        examples = materialize(deduplicated.select("row.*"))
        counts = materialize(_count_terms(examples, list(label_cols.values())))
        return {
            name: _fit_defect_model(
                examples, counts, label_cols[name], max_rows, max_markers
            )
            for name in label_cols
        }


def _extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
    shapes, terms, offsets = extract_text_features(batch["text"])
    shape_vectors = list_array(
        shapes.ravel(), np.arange(len(batch) + 1) * len(SHAPE_FEATURES)
    )
    return build_result_batch(
        batch, shapes=shape_vectors, terms=list_array(terms, offsets)
    )


def _count_terms(examples: DataFrame, label_cols: list[str]) -> DataFrame:
    """Count the positive and negative examples that contain each term, for each defect."""
    occurrences = examples.select(F.explode("terms").alias("term"), *label_cols)
    return occurrences.groupBy("term").agg(
        *(F.count_if(label_col).alias(f"{label_col}_with") for label_col in label_cols),
        *(
            F.count_if(~F.col(label_col)).alias(f"{label_col}_without")
            for label_col in label_cols
        ),
    )


def _fit_defect_model(
    examples: DataFrame,
    counts: DataFrame,
    label_col: str,
    max_rows: int,
    max_markers: int,
) -> DefectModel:
    labelled = examples.where(F.col(label_col).isNotNull())
    num_positive, num_negative = labelled.agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    ).first()
    base_rate = (num_positive + 0.5) / (num_positive + num_negative + 2)
    if not num_positive or not num_negative:
        return DefectModel(base_rate)

    markers = _select_markers(
        counts, label_col, num_positive, num_negative, max_markers
    )
    marker_terms = F.from_json(
        F.lit(json.dumps(markers.terms.tolist())), "array<bigint>"
    )
    matched_terms = F.array_intersect(marker_terms, "terms")
    training_df = labelled.select(
        label_col, "shapes", F.size("terms"), matched_terms.alias("used")
    )
    # One id can map to many texts, so apply the row limit again.
    table = training_df.orderBy(F.xxhash64("shapes")).limit(max_rows).toArrow()
    labels, shapes, sizes, matches = (
        column.combine_chunks() for column in table.columns
    )
    marker_features = markers.measure(
        *map(np.asarray, (matches.values, matches.offsets, sizes))
    )
    design = np.column_stack(
        [shapes.values.to_numpy().reshape(len(table), -1), marker_features]
    )
    bias, weights = _fit_logistic_regression(
        design, labels.to_numpy(zero_copy_only=False)
    )
    return DefectModel(
        base_rate, bias - np.log(base_rate / (1 - base_rate)), weights, markers
    )


def _select_markers(
    counts: DataFrame,
    label_col: str,
    num_positive: int,
    num_negative: int,
    max_markers: int,
) -> MarkerTerms:
    """Select the terms most strongly associated with the defect, ranked by G statistic."""
    rate = num_positive / (num_positive + num_negative)
    positives = F.col(f"{label_col}_with")
    negatives = F.col(f"{label_col}_without")

    def deviance(observed: Column, prior: float) -> Column:
        return F.when(
            observed > 0,
            2 * observed * F.log(observed / ((positives + negatives) * prior)),
        ).otherwise(0)

    g_statistic = deviance(positives, rate) + deviance(negatives, 1 - rate)
    is_predictive = (positives > (positives + negatives) * (1 + rate) / 2) & (
        g_statistic >= _MIN_MARKER_SCORE
    )
    top_terms = (
        counts.where(is_predictive)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_markers)
    )
    weight = F.log((positives + rate) / rate) - F.log(
        (negatives + 1 - rate) / (1 - rate)
    )
    markers = top_terms.select("term", weight.alias("weight")).toArrow().sort_by("term")
    return MarkerTerms(markers["term"].to_numpy(), markers["weight"].to_numpy())


def _fit_logistic_regression(
    design: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the bias and weights with a weak L2 penalty, using Newton's method with step halving."""
    means = design.mean(axis=0)
    design = np.column_stack([np.ones(len(design)), design - means])
    weights = np.zeros(design.shape[1])

    def loss(candidate: np.ndarray) -> float:
        margins = np.where(labels, -1, 1) * (design @ candidate)
        return np.logaddexp(0, margins).sum() + _L2_PENALTY * candidate @ candidate / 2

    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probs - labels) + _L2_PENALTY * weights
        hessian = (design.T * (probs * (1 - probs))) @ design + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights[0] - means @ weights[1:], weights[1:]
