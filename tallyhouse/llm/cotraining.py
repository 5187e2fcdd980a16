"""A semi-supervised quality classifier based on co-training (Blum and Mitchell, 1998).

One classifier uses only a document's content and the other only its metadata. In each round both score all
unlabelled documents, and each is retrained with the other's confident predictions as pseudo-labels. Their scores are
calibrated and blended on a holdout set.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.quality_views import BUCKETS, VIEWS, extract_features
from tallyhouse.operators.skew import join_lookup
from tallyhouse.sources.scratch import materialize

_HOLDOUT_INTERVAL = 4
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Attributes:
        rounds: Number of pseudo-labelling rounds.
        confidence: Minimum calibrated probability for a prediction to become a pseudo-label.
        max_labelled: Maximum number of labelled rows collected for fitting and calibration.
        max_pseudo_labelled: Maximum number of pseudo-labelled rows. The limit ramps up to this in the last round.
        pseudo_weight: Maximum total weight of a view's pseudo-labels, as a multiple of the weight of its true labels.
    """

    rounds: int = 3
    confidence: float = 0.95
    max_labelled: int = 40_000
    max_pseudo_labelled: int = 20_000
    pseudo_weight: float = 1.0


@dataclass(frozen=True)
class ViewModel:
    """Logistic regression with a weight for each value of each feature."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray
    ) -> ViewModel:
        """Minimise the weighted log loss with a unit L2 penalty, using damped Newton steps on one feature at a time."""
        bias = float(
            np.log((sample_weight @ labels + 1) / (sample_weight @ (1 - labels) + 1))
        )
        weights = np.zeros((features.shape[1], BUCKETS))
        logits = np.full(len(labels), bias)
        columns = np.ascontiguousarray(features.T, np.intp)
        for _ in range(_NEWTON_STEPS):
            for feature_weights, values in zip(weights, columns):
                probs = _sigmoid(logits)
                gradient = (
                    np.bincount(values, sample_weight * (labels - probs), BUCKETS)
                    - feature_weights
                )
                hessian_diag = (
                    np.bincount(values, sample_weight * probs * (1 - probs), BUCKETS)
                    + 1
                )
                step = np.clip(gradient / hessian_diag, -1, 1) / 2
                feature_weights += step
                logits += step[values]
        return cls(weights, bias)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (
            self.weights[np.arange(len(self.weights)), features].sum(axis=1) + self.bias
        )

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> ViewModel:
        """Return a copy of this model calibrated by Platt scaling on holdout rows."""
        slope, intercept = _fit_logistic_blend(self.logits(features)[:, None], labels)
        return ViewModel(slope * self.weights, slope * self.bias + intercept)

    def logit_of(self, features_col: str) -> Column:
        def predict_batch(batch: pa.Array) -> pa.Array:
            return pa.array(self.logits(_to_matrix(batch, len(self.weights))))

        return F.arrow_udf(predict_batch, "double").asNondeterministic()(features_col)


def score_quality(
    documents: DataFrame,
    pages: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``content_score``, ``metadata_score``, ``score`` and ``keep`` for each row of ``documents``.

    Scores are probabilities of good quality, and ``keep`` is true if the combined score is at least ``min_score``.

    Null or blank text scores 0, and features are computed on the full text. Null metadata is treated as a regular
    value. Null labels are ignored and conflicting labels are averaged; with no labels, all non-blank texts score 0.5.
    Duplicate rows are each scored, extra columns are ignored, and empty input gives an empty result.

    Args:
        pages: The published ``url`` and ``html`` for a subset of ``doc_id`` values.
        labels: The ``quality`` label (0 or 1) for a subset of ``doc_id`` values.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    rows = materialize(
        join_lookup(extract_features(documents, pages), doc_labels, ["doc_id"], "left")
    )
    scores = [
        F.when(F.col("has_words"), 1 / (1 + F.exp(-F.col(f"{prefix}logit"))))
        .otherwise(0.0)
        .alias(f"{prefix}score")
        for prefix in ("content_", "metadata_", "")
    ]
    return (
        _with_logits(rows, config)
        .select("doc_id", *scores)
        .withColumn("keep", F.col("score") >= min_score)
    )


def _with_logits(rows: DataFrame, config: CoTrainingConfig) -> DataFrame:
    non_blank = rows.filter("has_words")
    sample = _bounded_sample(
        non_blank.filter(F.col("label").isNotNull()), config.max_labelled
    )
    if not sample.num_rows:
        return rows.withColumns(
            {name: F.lit(0.0) for name in ("content_logit", "metadata_logit", "logit")}
        )

    labels = sample["label"].to_numpy()
    is_holdout = np.arange(1, sample.num_rows + 1) % _HOLDOUT_INTERVAL == 0
    num_features = {view: len(sample[view][0]) for view in VIEWS}
    features = {
        view: _to_matrix(sample[view].combine_chunks(), num_features[view])
        for view in VIEWS
    }

    def train_view(
        view: str, pseudo_features: np.ndarray, pseudo_labels: np.ndarray
    ) -> ViewModel:
        num_labelled = int((~is_holdout).sum())
        pseudo_row_weight = min(
            config.pseudo_weight * num_labelled / max(len(pseudo_features), 1), 1
        )
        model = ViewModel.fit(
            np.concatenate((features[view][~is_holdout], pseudo_features)),
            np.concatenate((labels[~is_holdout], pseudo_labels)),
            np.repeat([1, pseudo_row_weight], [num_labelled, len(pseudo_features)]),
        )
        return model.calibrated(features[view][is_holdout], labels[is_holdout])

    def with_view_logits(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {f"{view}_logit": models[view].logit_of(view) for view in VIEWS}
        )

    models = {view: train_view(view, features[view][:0], labels[:0]) for view in VIEWS}
    threshold = float(np.log(config.confidence / (1 - config.confidence)))
    for round_no in range(1, config.rounds + 1):
        unlabelled = with_view_logits(non_blank.filter(F.col("label").isNull()))
        confident = unlabelled.filter(
            F.greatest(*(F.abs(f"{view}_logit") for view in VIEWS)) >= threshold
        )
        pseudo_sample = _bounded_sample(
            confident, config.max_pseudo_labelled * round_no // config.rounds
        )
        for student, teacher in (VIEWS, reversed(VIEWS)):
            logits = pseudo_sample[f"{teacher}_logit"].to_numpy()
            inputs = _to_matrix(
                pseudo_sample[student].combine_chunks(), num_features[student]
            )
            models[student] = train_view(
                student,
                inputs[abs(logits) >= threshold],
                logits[abs(logits) >= threshold] > 0,
            )

    holdout_logits = np.column_stack(
        [models[view].logits(features[view][is_holdout]) for view in VIEWS]
    )
    *slopes, intercept = _fit_logistic_blend(
        holdout_logits, labels[is_holdout]
    ).tolist()
    blended = (
        sum(slope * F.col(f"{view}_logit") for slope, view in zip(slopes, VIEWS))
        + intercept
    )
    return with_view_logits(rows).withColumn("logit", blended)


def _bounded_sample(rows: DataFrame, max_rows: int) -> pa.Table:
    """Sample up to ``max_rows`` rows by hash, downsampling before the sort so that no task receives many more."""
    row_hash = F.xxhash64("doc_id", *VIEWS)
    downsampled = rows.filter(
        F.pmod(row_hash, F.lit(max(rows.count() // max(2 * max_rows, 1), 1))) == 0
    )
    return downsampled.orderBy(row_hash).limit(max_rows).toArrow()


def _fit_logistic_blend(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a slope per column and an intercept, with a prior that favours the unweighted sum when labels are scarce."""
    inputs = np.column_stack((logits, np.ones(len(logits))))
    prior = np.append(np.ones(logits.shape[1]), 0)
    coefs = np.zeros(len(prior))
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(inputs @ coefs)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.eye(len(coefs))
        step = np.linalg.solve(hessian, inputs.T @ (labels - probs) - (coefs - prior))
        coefs += step / max(abs(step).max(), 1)
    return coefs


def _to_matrix(rows: pa.Array, width: int) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), width)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
