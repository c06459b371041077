"""Train a binary classifier, score all rows and evaluate it on a holdout set."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null
from starloom.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Ids divisible by this value are held out of training.
HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class ScoringResult:
    """The scored rows and the holdout ROC AUC, which is None if the training or holdout set lacks a class."""

    rows: DataFrame
    held_out_auc: float | None


def held_out(id_column: str) -> Column:
    """Flag rows in the holdout set. The split is based on the id, so it is deterministic across runs."""
    return (F.col(id_column) % HOLDOUT_MODULUS == 0).alias("held_out")


def build_feature_array(features: Sequence[Column]) -> Column:
    """Assemble numeric and boolean columns into a ``features`` array, replacing nulls with 0."""
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    ).alias("features")


def fit_and_score(
    examples: DataFrame, label_column: str, score_column: str
) -> ScoringResult:
    """Fit a logistic regression to the labelled rows that are not ``held_out``, and score every row from 0 to 1.

    If the training set does not contain both classes, no model is fitted and every row scores 0.5.
    """
    examples = materialize(examples)
    split_labels = set(
        map(tuple, examples.select("held_out", label_column).distinct().collect())
    )
    if not {(False, True), (False, False)} <= split_labels:
        logger.warning("The training rows do not show both values of %s", label_column)
        return ScoringResult(
            examples.drop("features").withColumn(score_column, F.lit(0.5)), None
        )

    labelled = examples.filter(all_not_null(label_column)).withColumn(
        "label", F.col(label_column).cast("double")
    )
    training = labelled.filter(~F.col("held_out")).withColumn(
        "features", array_to_vector("features")
    )
    probability = _build_probability_column(
        LogisticRegression(regParam=0.003, maxIter=30, tol=1e-4).fit(training)
    )
    auc = None
    if {(True, True), (True, False)} <= split_labels:
        holdout = labelled.filter("held_out").withColumn(score_column, probability)
        auc = BinaryClassificationEvaluator(rawPredictionCol=score_column).evaluate(
            holdout
        )
    logger.info("Held-out area under the ROC curve for %s: %s", label_column, auc)
    return ScoringResult(
        examples.withColumn(score_column, probability).drop("features"), auc
    )


def _build_probability_column(model: LogisticRegressionModel) -> Column:
    """Build a native column expression for the model's predicted probability.

    ``model.transform`` would serialize the model's training summary and with it the session, which Spark 4.1 cannot
    serialize once an ``Observation`` has been used.
    """
    weights = model.coefficients.toArray().tolist()
    terms = (F.col("features")[index] * weight for index, weight in enumerate(weights))
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
