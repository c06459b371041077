"""Classify bots by behaviour to detect automated accounts that are not marked as such in their login."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null
from starloom.functions.events import (
    COMMENT,
    FORK,
    PULL_REQUEST,
    PUSH,
    STAR,
    is_bot,
    is_type,
)
from starloom.functions.times import to_date
from starloom.plans.learning.classifier import (
    ScoringResult,
    build_feature_array,
    fit_and_score,
    held_out,
)

MIN_EVENTS = 5

_FEATURE_EVENT_TYPES = (PUSH, PULL_REQUEST, STAR, FORK, COMMENT)


def build_actor_features(staged: DataFrame) -> DataFrame:
    """Build one feature row per actor with at least ``MIN_EVENTS`` events. The login is used only for the label.

    Unlike bots, humans tend to be active at regular hours, less active at weekends, focused on a few repositories
    and likely to give stars.
    """
    events = staged.filter(all_not_null("actor_id"))
    hour_angle = F.hour("created_at") * (2 * math.pi / 24)
    activity_stats = events.groupBy("actor_id").agg(
        F.bool_or(is_bot("actor_login").eqNullSafe(True)).alias("is_bot"),
        F.hypot(F.avg(F.sin(hour_angle)), F.avg(F.cos(hour_angle))).alias(
            "clock_focus"
        ),
        F.bit_count(F.bit_or(F.pow(2, F.hour("created_at")).cast("long"))).alias(
            "clock_hours"
        ),
        F.avg((F.weekday(to_date("created_at")) >= 5).cast("int")).alias(
            "weekend_share"
        ),
        *(
            (F.count_if(is_type(name)) / F.count("*")).alias(name)
            for name in _FEATURE_EVENT_TYPES
        ),
    )
    distinct_counts = events.groupBy("actor_id").agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("repo_id").alias("repos"),
    )
    features = [
        F.log("events"),
        F.log1p("repos"),
        F.col("repos") / F.col("events"),
        F.col("clock_focus"),
        F.col("clock_focus") * F.log("events"),
        F.col("clock_hours") / F.least("events", F.lit(24)),
        F.col("weekend_share"),
        *map(F.sqrt, _FEATURE_EVENT_TYPES),
    ]
    actors = activity_stats.join(
        distinct_counts.filter(F.col("events") >= MIN_EVENTS), "actor_id"
    )
    return actors.select(
        "actor_id", "is_bot", held_out("actor_id"), build_feature_array(features)
    )


def score_actors(staged: DataFrame) -> ScoringResult:
    """Compute each actor's ``bot_score``. A high score with ``is_bot`` false suggests an undeclared bot."""
    return fit_and_score(build_actor_features(staged), "is_bot", "bot_score")
