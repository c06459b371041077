"""Recommend repositories based on the communities of an actor's starred repositories.

Label propagation on the star graph assigns each repository to a community (the ``circle`` column). An actor's next
star is modelled as a mixture of global popularity and popularity within the actor's own communities. The ranking
within a community is the same for every actor, so an actor's exact top recommendations come from the top of a few
ranked lists. This avoids both an actor-repository cross join and a self-join of each actor's stars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import zero_if_null
from starloom.functions.events import STAR, is_type
from starloom.operators.duplicates import top_per_key
from starloom.operators.joins import lookup_join
from starloom.operators.ordered import number_rows
from starloom.plans.model.keys import with_actor, with_repo
from starloom.sources.scratch import materialize, materialize_with_count

PROPAGATION_PASSES = 2

# Weight of global popularity relative to an actor's community affinity.
POPULARITY_WEIGHT = 3.0

# Smoothing count added to every community's star total, to down-weight communities with only a star or two.
COMMUNITY_PRIOR = 5

# Number of repositories per page when joining to the ranked lists.
_PAGE_SIZE = 16


def get_star_interactions(
    facts: DataFrame, dim_actor: DataFrame, dim_repo: DataFrame
) -> DataFrame:
    """Return the distinct (``actor_id``, ``repo_id``) pairs of star events in the fact table."""
    stars = with_repo(with_actor(facts.filter(is_type(STAR)), dim_actor), dim_repo)
    return stars.select("actor_id", "repo_id").distinct()


def detect_communities(stars: DataFrame) -> DataFrame:
    """Return each repository's community (``circle``) and star count (``degree``) using label propagation.

    Actors and repositories alternately adopt the label with the highest weighted vote among their neighbours.
    Degree-1 neighbours only return the node's own label, so they get almost no weight. Very popular repositories
    carry little signal and are down-weighted.
    """
    degree = F.col("degree")
    weight = (degree - 0.99) / degree
    repos = stars.groupBy("repo_id").agg(
        F.col("repo_id").alias("circle"), F.count("*").alias("degree")
    )
    for _ in range(PROPAGATION_PASSES):
        actors = _propagate_labels(
            lookup_join(stars, repos, "repo_id"), "actor_id", weight / degree**0.3
        )
        repos = materialize(
            _propagate_labels(lookup_join(stars, actors, "actor_id"), "repo_id", weight)
        )
    return repos


def _propagate_labels(edges: DataFrame, node_column: str, weight: Column) -> DataFrame:
    # Integer sums are order-independent, so tie-breaking is deterministic across task retries.
    votes = F.sum((weight * 1_000_000).cast("long")).alias("votes")
    label_votes = edges.groupBy(node_column, "circle").agg(
        votes, F.count("*").alias("links")
    )
    top_label = F.max_by("circle", F.struct("votes", F.xxhash64("circle")))
    return label_votes.groupBy(node_column).agg(
        top_label.alias("circle"), F.sum("links").alias("degree")
    )


def recommend(stars: DataFrame, limit: int = 10) -> DataFrame:
    """Return each stargazer's top ``limit`` repositories among those starred only by other actors."""
    stars, star_count = materialize_with_count(stars)
    rankings = _build_ranked_lists(detect_communities(stars))
    actor_lists = materialize(_get_actor_lists(stars, rankings))
    candidates = _select_top_candidates(actor_lists, rankings, limit).join(
        stars, ["actor_id", "repo_id"], "left_anti"
    )

    score = F.col("degree") * (
        zero_if_null("pull") + POPULARITY_WEIGHT / max(star_count, 1)
    )
    scored = lookup_join(
        candidates, _compute_community_affinity(actor_lists), ["actor_id", "circle"]
    )
    scored = scored.select("actor_id", "repo_id", score.alias("score"))
    top_repos = top_per_key(
        scored, ["actor_id"], [F.desc("score"), F.asc("repo_id")], limit, "rec_rank"
    )
    return top_repos.select("actor_id", "rec_rank", "repo_id")


def _build_ranked_lists(repos: DataFrame) -> DataFrame:
    """Rank each repository in its community's ``list`` and in the global list, whose ``circle`` is null.

    ``place`` is a single row number across all lists, ordered by descending star count within each list.
    """
    list_keys = F.array(
        F.struct("circle"), F.struct(F.lit(None).cast("long").alias("circle"))
    )
    entries = repos.select(
        "*", F.explode(list_keys).alias("list"), (-F.col("degree")).alias("fewer_stars")
    )
    return number_rows(entries, ["list", "fewer_stars", "repo_id"], "place")


def _get_actor_lists(stars: DataFrame, rankings: DataFrame) -> DataFrame:
    """Count each actor's stars per list (``own_stars``) and add the list's row number range and star total."""
    list_stats = rankings.groupBy("list").agg(
        F.min("place").alias("first"),
        F.max("place").alias("end"),
        F.sum("degree").alias("list_stars"),
    )
    star_counts = (
        lookup_join(stars, rankings, "repo_id")
        .groupBy("actor_id", "list")
        .agg(F.count("*").alias("own_stars"))
    )
    return lookup_join(star_counts, list_stats, "list")


def _select_top_candidates(
    actor_lists: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    """Select the top ``limit + own_stars`` entries of each actor's lists, to allow for already starred repositories."""
    first, last = F.col("first"), F.col("last")
    ranges = actor_lists.select(
        "actor_id",
        first,
        F.least("end", first + F.col("own_stars") + limit - 1).alias("last"),
    )
    pages = ranges.withColumn(
        "page",
        F.explode(F.sequence(F.floor(first / _PAGE_SIZE), F.floor(last / _PAGE_SIZE))),
    )
    entries = lookup_join(
        pages.hint("rebalance"),
        rankings.withColumn("page", F.floor(F.col("place") / _PAGE_SIZE)),
        "page",
        "inner",
    )
    return (
        entries.filter(F.col("place").between(first, last))
        .select("actor_id", "repo_id", "circle", "degree")
        .distinct()
    )


def _compute_community_affinity(actor_lists: DataFrame) -> DataFrame:
    """Compute affinity (``pull``): the share of an actor's stars in a community over the community's smoothed total."""
    is_global = F.col("list.circle").isNull()
    totals = actor_lists.filter(is_global).select(
        "actor_id", F.col("own_stars").alias("all_stars")
    )
    affinity = (
        F.col("own_stars")
        / F.col("all_stars")
        / (F.col("list_stars") + COMMUNITY_PRIOR)
    )
    return lookup_join(actor_lists.filter(~is_global), totals, "actor_id").select(
        "actor_id", "list.circle", affinity.alias("pull")
    )
