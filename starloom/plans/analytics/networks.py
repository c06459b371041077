"""Graph analytics on event data: forks, shared contributors and stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null, total
from starloom.functions.events import FORK, PUSH, STAR, is_bot, is_type, parse_payload
from starloom.operators.duplicates import first_per_key
from starloom.operators.graphs import (
    bipartite_page_rank,
    connected_components,
    find_roots,
)
from starloom.operators.joins import lookup_join
from starloom.operators.similarity import find_similar_sets
from starloom.sources.scratch import materialize


def actor_repo_edges(staged_events: DataFrame, event_type: str) -> DataFrame:
    """Return the distinct ``(actor_id, repo_id)`` edges for the given event type."""
    return (
        staged_events.filter(is_type(event_type) & all_not_null("actor_id", "repo_id"))
        .select("actor_id", "repo_id")
        .distinct()
    )


def fork_lineage(staged_events: DataFrame) -> DataFrame:
    """Return each fork's parent and root repository. If a fork has multiple parent edges, the earliest is used."""
    fork_id = parse_payload("forkee struct<id: string>")["forkee"]["id"].try_cast(
        "long"
    )
    forks = staged_events.filter(is_type(FORK) & all_not_null("repo_id"))
    edges = forks.select(
        F.col("repo_id").alias("parent"),
        "created_at",
        F.explode(F.array(fork_id)).alias("child"),
    )
    edges = edges.filter(F.col("child") != F.col("parent"))
    return find_roots(
        first_per_key(
            edges, ["child"], [F.asc_nulls_last("created_at"), F.asc("parent")]
        )
    ).select(
        F.col("child").alias("fork_id"),
        F.col("parent").alias("parent_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        F.isnull("root").alias("in_cycle"),
    )


def contributor_components(staged_events: DataFrame) -> DataFrame:
    """Return each repository's connected component and its size, linking repositories by shared non-bot pushers.

    Linking an actor's repositories to the one with the lowest ID connects them with one edge per repository.
    """
    bots = staged_events.filter(is_bot("actor_login")).select("actor_id").distinct()
    pushes = materialize(
        lookup_join(
            actor_repo_edges(staged_events, PUSH), bots, "actor_id", "left_anti"
        )
    )
    min_repo_per_actor = pushes.groupBy("actor_id").agg(
        F.min("repo_id").alias("neighbour")
    )
    edges = lookup_join(pushes, min_repo_per_actor, "actor_id").withColumnRenamed(
        "repo_id", "node"
    )
    repos = edges.groupBy("node").agg(
        F.count_if(F.col("node") == F.col("neighbour")).alias("anchored_actors")
    )
    labelled_repos = repos.join(connected_components(edges), "node", "left")
    labelled_repos = materialize(
        labelled_repos.withColumn("component", F.coalesce("component", "node"))
    )
    sizes = labelled_repos.groupBy("component").agg(
        F.min("node").alias("component_id"),
        F.count("*").alias("component_repos"),
        total("anchored_actors").alias("component_actors"),
    )
    return lookup_join(
        labelled_repos.select(F.col("node").alias("repo_id"), "component"),
        sizes,
        "component",
    ).drop("component")


def repo_influence(staged_events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each starred repository's PageRank in the bipartite graph of actors and the repositories they starred."""
    ranks = bipartite_page_rank(
        actor_repo_edges(staged_events, STAR), "repo_id", "actor_id", iterations
    )
    return ranks.select(
        "repo_id",
        F.col("value").alias("influence"),
        F.col("degree").alias("stargazers"),
    )


def similar_repos(
    staged_events: DataFrame, threshold: float = 0.2, min_stargazers: int = 5
) -> DataFrame:
    """Return all repository pairs whose stargazer sets have a Jaccard similarity of at least ``threshold``."""
    stargazers = actor_repo_edges(staged_events, STAR).toDF("item", "set")
    return find_similar_sets(stargazers, threshold, min_stargazers).toDF(
        "repo_a", "repo_b", "shared_stargazers", "jaccard"
    )
