"""Entry points for running the analytics reports against a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.analytics import (
    actors,
    estimates,
    networks,
    pull_requests,
    repositories,
    volume,
)
from starloom.sources.snapshot import read_table, read_tables, create_sandbox


def pr_outcomes_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pull request as merged, closed or open, tracking it across repository renames."""
    return pull_requests.outcomes(read_table(spark, data_dir, "staged_events"))


def open_pr_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open pull requests at the end of each day."""
    return pull_requests.open_backlog(
        *read_tables(spark, data_dir, "prior_fact_events", "prior_dim_repo")
    )


def rolling_active_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repositories active in the trailing 1, 7 and 28 days. Renamed repositories are counted once."""
    return repositories.rolling_active(
        *read_tables(spark, data_dir, "prior_fact_events", "prior_dim_repo")
    )


def weekly_top_starred_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most starred repositories for each week."""
    return repositories.top_starred(
        *read_tables(spark, data_dir, "prior_fact_events", "prior_dim_repo")
    )


def owner_push_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly pushes and commits by repository owner as of the push."""
    return repositories.owner_pushes(
        *read_tables(spark, data_dir, "prior_fact_events", "prior_dim_repo")
    )


def push_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten push payloads into one row per repository and commit."""
    return repositories.commits(read_table(spark, data_dir, "staged_events"))


def actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's activity sessions."""
    return actors.sessions(read_table(spark, data_dir, "staged_events"))


def actor_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, with actors cohorted by their first active week."""
    table_names = ("prior_fact_events", "prior_dim_actor", "staged_events")
    return actors.retention_cohorts(*read_tables(spark, data_dir, *table_names))


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, actors and commits by week, event type and bot status, including all subtotals."""
    return volume.build_activity_cube(
        *read_tables(spark, data_dir, "prior_fact_events", "prior_dim_actor")
    )


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly event volume with its baseline and flag quarantined hours, which may explain a drop."""
    return volume.detect_volume_anomalies(
        *read_tables(spark, data_dir, "prior_fact_events", "quarantine_log")
    )


def fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each fork to its root repository."""
    return networks.fork_lineage(read_table(spark, data_dir, "staged_events"))


def contributor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of repositories linked by shared non-bot pushers."""
    return networks.contributor_components(read_table(spark, data_dir, "staged_events"))


def repo_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repository PageRank on the actor-repository graph built from star events."""
    return networks.repo_influence(read_table(spark, data_dir, "staged_events"))


def similar_repos_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar repository pairs by the Jaccard similarity of their stargazers."""
    return networks.similar_repos(read_table(spark, data_dir, "staged_events"))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate active repositories and actors per day, week and month."""
    warehouse = create_sandbox(spark, data_dir)
    estimates.store_daily_sketches(
        warehouse, read_table(spark, data_dir, "prior_fact_events")
    )
    return estimates.active_counts(warehouse.read("daily_sketches"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail pull request latency per week."""
    return estimates.latency_quantiles(read_table(spark, data_dir, "prior_fact_events"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: actors and repositories with a large estimated share of all events."""
    return estimates.heavy_hitters(read_table(spark, data_dir, "staged_events"))
