"""Cluster actors by their distribution of event types."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null
from starloom.functions.events import COMMENT, PULL_REQUEST, PUSH, STAR, is_type
from starloom.session import run_in_parallel
from starloom.sources.scratch import materialize, materialize_with_count

logger = logging.getLogger(__name__)

MIN_ACTOR_ROWS = 5
SHARE_EVENT_TYPES = {
    "push_share": PUSH,
    "star_share": STAR,
    "pr_share": PULL_REQUEST,
    "comment_share": COMMENT,
}

# k-means can converge to a poor local optimum, so fit it with this many seeds and keep the lowest-cost model.
_NUM_INITIALIZATIONS = 3


def compute_activity_shares(staged: DataFrame) -> DataFrame:
    """Compute the share of each main event type, and of all others, per actor with at least ``MIN_ACTOR_ROWS`` rows."""
    row_count = F.count("*")
    actors = (
        staged.filter(all_not_null("actor_id"))
        .groupBy("actor_id")
        .agg(
            *(
                (F.count_if(is_type(event_type)) / row_count).alias(name)
                for name, event_type in SHARE_EVENT_TYPES.items()
            ),
            (
                (
                    row_count
                    - F.count_if(F.col("event_type").isin(*SHARE_EVENT_TYPES.values()))
                )
                / row_count
            ).alias("other_share"),
            row_count.alias("rows"),
        )
    )
    return actors.filter(F.col("rows") >= MIN_ACTOR_ROWS).drop("rows")


def segment_actors(staged: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each actor's activity shares and k-means ``segment``. Identical share vectors form one weighted point."""
    actors = materialize(compute_activity_shares(staged))
    share_columns = actors.drop("actor_id").columns
    distinct_shares, distinct_count = materialize_with_count(
        actors.groupBy(share_columns).count()
    )
    if distinct_count < 2:
        return actors.withColumn("segment", F.lit(0))
    features = array_to_vector(F.array(*share_columns))
    estimators = [
        KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            tol=1e-3,
            seed=seed,
        )
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    points = distinct_shares.withColumn("features", features)
    models = run_in_parallel(
        staged.sparkSession,
        (partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    logger.info(
        "Segment centres over %s: %s",
        share_columns,
        [centre.round(2).tolist() for centre in best_model.clusterCenters()],
    )
    return best_model.transform(actors.withColumn("features", features)).drop(
        "features"
    )
