"""Logistic regression trained with Spark ML and applied as a plain column expression."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, exp, lit

from shelfsync.operators.frames import constant_rows
from shelfsync.sinks.dataset import Dataset, Table

log = logging.getLogger(__name__)

MODEL_QUALITY = Table(
    "model_quality",
    "model string, positives bigint, negatives bigint, area_under_roc double",
)

_REG_PARAM = 0.003
_MAX_ITERATIONS = 30


@dataclass(frozen=True)
class ModelQuality:
    """Evaluation metrics on held-out examples. `area_under_roc` is None unless both classes are present."""

    positives: int
    negatives: int
    area_under_roc: float | None


@dataclass(frozen=True)
class Prediction:
    """A model's scores and its evaluation metrics on held-out examples."""

    scores: DataFrame
    quality: ModelQuality


def _count_labels(examples: DataFrame) -> tuple[int, int]:
    return tuple(examples.agg(count_if("label"), count_if(~col("label"))).first())


def fit_probability(examples: DataFrame, features: Sequence[str]) -> Column:
    """Fit a logistic regression and return a column expression for the probability that `label` is true.

    `features` must be non-null numeric columns. With fewer than two classes, returns the smoothed positive rate.
    """
    positives, negatives = _count_labels(examples)
    if not positives or not negatives:
        return lit((positives + 1) / (positives + negatives + 2))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    estimator = LogisticRegression(
        regParam=_REG_PARAM + 1 / (positives + negatives),
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(vectors.select("features", col("label").cast("double")))
    terms = (
        col(name) * float(weight)
        for name, weight in zip(features, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def evaluate_model(scored: DataFrame) -> ModelQuality:
    """Compute class counts and ROC AUC from the `score` and boolean `label` columns."""
    positives, negatives = _count_labels(scored)
    if not positives or not negatives:
        return ModelQuality(positives, negatives, None)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return ModelQuality(
        positives,
        negatives,
        evaluator.evaluate(scored.select("score", col("label").cast("double"))),
    )


def report_quality(dataset: Dataset, model_name: str, quality: ModelQuality) -> None:
    """Log a model's evaluation metrics and append them to the dataset's `model_quality` table."""
    log.info("Held-out quality of %s: %s", model_name, quality)
    metrics = {name: lit(value) for name, value in asdict(quality).items()}
    with dataset.commit() as commit:
        report = constant_rows(dataset.spark, "model", [model_name]).withColumns(
            metrics
        )
        commit.append(MODEL_QUALITY, report.to(commit.read(MODEL_QUALITY).schema))
