"""Queries that train and apply the models on a snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.events import STAR
from starloom.plans.analytics.networks import actor_repo_edges
from starloom.plans.learning import (
    bots,
    forecast,
    lockstep,
    pull_requests,
    recommendations,
    segments,
)
from starloom.sources.snapshot import read_table, read_tables


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's behavioural bot score and the label derived from its login."""
    return bots.score_actors(read_table(spark, data_dir, "staged_events")).rows


def pr_merge_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull request's predicted merge probability when opened, and its actual outcome."""
    return pull_requests.score_pull_requests(
        read_table(spark, data_dir, "staged_events")
    ).rows


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 25)
) -> DataFrame:
    """Return one week of forecast and actual hourly volume, fitted on the hours before ``start``."""
    return forecast.forecast_volume(
        read_table(spark, data_dir, "prior_fact_events"), start
    )


def actor_activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's event type shares and assign it to one of four segments."""
    return segments.segment_actors(read_table(spark, data_dir, "staged_events"))


def star_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten repositories per stargazer in the fact table. ``starred_later`` flags those starred in staging."""
    tables = read_tables(
        spark, data_dir, "prior_fact_events", "prior_dim_actor", "prior_dim_repo"
    )
    recommended = recommendations.recommend(
        recommendations.get_star_interactions(*tables)
    )
    later_stars = actor_repo_edges(read_table(spark, data_dir, "staged_events"), STAR)
    labelled = recommended.join(
        later_stars.withColumn("starred_later", F.lit(True)),
        ["actor_id", "repo_id"],
        "left",
    )
    return labelled.fillna(False).select(*recommended.columns, "starred_later")


def coordinated_star_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of accounts that star in lockstep, each classified as coordinated or inconclusive."""
    return lockstep.detect_lockstep_groups(read_table(spark, data_dir, "staged_events"))


def star_inflation_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stars per day from accounts that star in lockstep."""
    return lockstep.compute_star_inflation(read_table(spark, data_dir, "staged_events"))
