"""Evaluate models on holdout data and check for data leakage."""

import json
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starloom.plans.analytics.sql import STAR_LINKS
from starloom.plans.learning import (
    bots,
    forecast,
    lockstep,
    pull_requests,
    queries,
    recommendations,
    segments,
    sql,
)
from starloom.session import create_local_dataframe
from starloom.sources.snapshot import read_table, read_tables
from tests.support import (
    assert_matches_sql,
    at,
    as_multiset,
    facts,
    rows,
    run_sql,
    make_staged_events,
    values,
)


def compute_auc(scored_df, label_col, score_col):
    """Return the holdout ROC AUC: the probability that a positive outscores a negative, with ties counted as half."""
    holdout_pdf = scored_df.where(
        F.col("held_out") & F.col(label_col).isNotNull()
    ).toPandas()
    positives, negatives = (
        holdout_pdf[score_col][holdout_pdf[label_col] == label].to_numpy()
        for label in (True, False)
    )
    return (
        (positives[:, None] > negatives).mean()
        + (positives[:, None] >= negatives).mean()
    ) / 2


def get_known_stars(spark, snapshot):
    prior_tables = read_tables(
        spark, snapshot, "prior_fact_events", "prior_dim_actor", "prior_dim_repo"
    )
    stars_by_actor = defaultdict(set)
    for actor, repo in recommendations.get_star_interactions(*prior_tables).collect():
        stars_by_actor[actor].add(repo)
    return stars_by_actor


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.bot_classifier, sql.BOT_LABELS, id="bots"),
        pytest.param(queries.pr_merge_prediction, sql.MERGE_LABELS, id="merges"),
        pytest.param(
            queries.actor_activity_segments, sql.ACTIVITY_SHARES, id="segments"
        ),
        pytest.param(
            queries.hourly_volume_forecast, sql.VOLUMES_OF_FORECAST_WEEK, id="forecast"
        ),
        pytest.param(
            queries.star_inflation_per_day, sql.STAGED_STARS_PER_DAY, id="inflation"
        ),
    ],
)
def test_deterministic_columns_match_sql_and_predictions_are_populated_for_edge_cases(
    spark, odd_snapshot, query, statement
):
    actual_df = query(spark, odd_snapshot)
    deterministic_cols = run_sql(odd_snapshot, statement).columns
    assert_matches_sql(actual_df.select(deterministic_cols), odd_snapshot, statement)
    assert all(
        value >= 0
        for row in actual_df.drop(*deterministic_cols).collect()
        for value in row
    )


def test_bot_without_login_suffix_scores_higher_than_all_humans(spark):
    rng, unlabelled_bot = random.Random(11), 100

    def make_event(actor):
        if actor % 3 == 0 or actor == unlabelled_bot:
            return {
                "event_type": "PushEvent",
                "repo_id": rng.randrange(500),
                "created_at": at(rng.randrange(168)),
            }
        event_type = rng.choice(["PushEvent", "WatchEvent", None])
        created_at = rng.choice([None, at(9), at(10), at(34)])
        return {
            "event_type": event_type,
            "repo_id": rng.choice([actor, None]),
            "created_at": created_at,
        }

    logins = {
        actor: None if actor % 3 else "ci[bot]"
        for actor in [*range(60), unlabelled_bot]
    }
    events = [
        {"actor_id": actor, "actor_login": logins[actor], **make_event(actor)}
        for actor in list(logins) * 12
    ]
    negatives_df = bots.score_actors(make_staged_events(spark, events)).rows.where(
        "NOT is_bot"
    )
    scores = dict(negatives_df.select("actor_id", "bot_score").collect())
    assert scores.pop(unlabelled_bot) > 0.5 > max(scores.values())


def test_bot_classifier_meets_auc_threshold_on_holdout_actors(spark, large_snapshot):
    result = bots.score_actors(read_table(spark, large_snapshot, "staged_events"))
    auc = compute_auc(result.rows, "is_bot", "bot_score")
    assert auc >= 0.85 and result.held_out_auc == pytest.approx(auc, abs=0.005)


def test_holdout_logins_do_not_affect_bot_scores(spark, odd_snapshot):
    events_df = read_table(spark, odd_snapshot, "staged_events")

    def compute_scores(holdout_login):
        login = F.when(F.col("actor_id") % 5 == 0, holdout_login).when(
            F.col("actor_id") % 2 == 0, "ci[bot]"
        )
        scored_df = bots.score_actors(events_df.withColumn("actor_login", login)).rows
        return dict(scored_df.select("actor_id", "bot_score").collect())

    baseline_scores = compute_scores("kit")
    assert baseline_scores == pytest.approx(compute_scores("ci[bot]"), abs=1e-6)
    assert len(set(baseline_scores.values())) > 1 and all(
        0 <= score <= 1 for score in baseline_scores.values()
    )


def test_merge_prediction_meets_auc_threshold_on_holdout_repos(spark, large_snapshot):
    assert (
        compute_auc(
            queries.pr_merge_prediction(spark, large_snapshot), "merged", "merge_score"
        )
        >= 0.7
    )


def test_merge_prediction_learns_synthetic_signal(spark):
    rng, records = random.Random(12), []
    for repo in range(200):
        additions = rng.choice([1, 10, 1000, 5000])
        open_payload = {"additions": rng.choice([additions, str(additions)])}
        close_payload = {"merged": additions < 100}
        for action, payload in (("opened", open_payload), ("closed", close_payload)):
            records.append(
                {
                    "repo_id": repo,
                    "pr_action": action,
                    "payload_json": json.dumps({"pull_request": payload}),
                }
            )
    result = pull_requests.score_pull_requests(
        make_staged_events(
            spark, [*records, *records[:9], {}], pr_number=1, created_at=at(0)
        )
    )
    assert result.held_out_auc == pytest.approx(1)


def test_features_use_only_first_open_event_and_all_pull_requests_are_scored(spark):
    open_event = {
        "pr_action": "opened",
        "created_at": at(1),
        "payload_json": '{"pull_request":{"additions":-5}}',
    }
    later_event = {
        "pr_number": 1,
        "created_at": at(2),
        "payload_json": '{"pull_request":{"merged":true,"additions":900}}',
    }
    records = [
        *({**open_event, "pr_number": n} for n in (1, 2)),
        *({**later_event, "pr_action": a} for a in ("opened", "closed")),
    ]
    events_df = make_staged_events(spark, records, repo_id=1)
    merged_pr, open_pr = (
        pull_requests.build_pull_request_features(events_df)
        .orderBy("pr_number")
        .collect()
    )
    assert (merged_pr.merged, open_pr.merged, merged_pr.features) == (
        True,
        None,
        open_pr.features,
    )
    assert values(pull_requests.score_pull_requests(events_df).rows, "merge_score") == [
        0.5,
        0.5,
    ]


def test_forecast_outperforms_historical_mean_baseline(spark, large_snapshot):
    [(mean,)] = run_sql(large_snapshot, sql.MEAN_PAST_VOLUME).fetchall()
    forecast_pdf = queries.hourly_volume_forecast(spark, large_snapshot).toPandas()
    assert (
        forecast_pdf.actual_events - forecast_pdf.forecast_events
    ).abs().mean() <= 0.7 * (forecast_pdf.actual_events - mean).abs().mean()


def test_forecast_covers_every_hour_without_leakage_from_forecast_week(spark):
    training_events = [
        {"event_timestamp": at(-24 * day + 3)} for day in range(1, 15)
    ] * 2
    spike_events = [{"event_timestamp": at(3)}] * 50
    forecast_rows = forecast.forecast_volume(
        facts(spark, [*training_events, *spike_events, {}]), date(2025, 1, 1)
    ).collect()
    expected = {at(hour): 2 if hour % 24 == 3 else 0 for hour in range(168)}
    assert {
        row.partition_hour: row.forecast_events for row in forecast_rows
    } == pytest.approx(expected)
    assert Counter(row.actual_events for row in forecast_rows) == {50: 1, None: 167}


def test_segments_explain_most_of_the_variance(spark, large_snapshot):
    actors_pdf = queries.actor_activity_segments(spark, large_snapshot).toPandas()
    shares = actors_pdf.drop(columns=["actor_id", "segment"])
    residuals = shares - shares.groupby(actors_pdf.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.4 * (
        (shares - shares.mean()) ** 2
    ).sum().sum()
    assert set(actors_pdf.segment) == {0, 1, 2, 3}
    assert actors_pdf.groupby(list(shares)).segment.nunique().max() == 1


def test_activity_shares_include_duplicates_and_null_types_and_require_five_events(
    spark,
):
    types_by_actor = {
        1: ["PushEvent", "PushEvent", "WatchEvent", "watchevent", None],
        2: ["PushEvent"] * 4,
        None: [None] * 5,
    }
    events = [
        {"event_id": "a", "actor_id": actor, "event_type": event_type}
        for actor in types_by_actor
        for event_type in types_by_actor[actor]
    ]
    assert rows(
        segments.segment_actors(make_staged_events(spark, events))
    ) == as_multiset((1, 0.4, 0.2, 0.0, 0.0, 0.4, 0))


def test_recommendations_outperform_popularity_baseline(spark, large_snapshot):
    stars_by_actor = get_known_stars(spark, large_snapshot)
    popularity = Counter(repo for repos in stars_by_actor.values() for repo in repos)
    ranking = sorted(popularity, key=lambda repo: (-popularity[repo], repo))
    baseline_recs = {
        (actor, repo)
        for actor, starred_repos in stars_by_actor.items()
        for repo in [
            repo
            for repo in ranking[: 10 + len(starred_repos)]
            if repo not in starred_repos
        ][:10]
    }
    hits = (
        queries.star_recommendations(spark, large_snapshot)
        .where("starred_later")
        .count()
    )
    assert hits > len(
        baseline_recs & set(run_sql(large_snapshot, STAR_LINKS).fetchall())
    )


def test_holdout_star_in_actor_community_is_top_recommendation(spark):
    community_repos = {
        actor: range(actor // 5 * 5, actor // 5 * 5 + 5) for actor in range(30)
    }
    stars = [
        (actor, repo)
        for actor, repos in community_repos.items()
        for repo in repos
        if repo != actor
    ]
    top_recs_df = recommendations.recommend(
        create_local_dataframe(spark, stars, "actor_id bigint, repo_id bigint"), limit=1
    )
    assert rows(top_recs_df, "actor_id", "repo_id") == as_multiset(
        *((actor, actor) for actor in community_repos)
    )


def test_recommends_ten_unstarred_repos_per_stargazer_or_all_eligible(
    spark, odd_snapshot
):
    stars_by_actor = get_known_stars(spark, odd_snapshot)
    recs = queries.star_recommendations(spark, odd_snapshot).collect()
    for actor, starred_repos in stars_by_actor.items():
        eligible_repos = set().union(*stars_by_actor.values()) - starred_repos
        ranks = {row.repo_id: row.rec_rank for row in recs if row.actor_id == actor}
        assert set(ranks) <= eligible_repos and sorted(ranks.values()) == list(
            range(1, min(10, len(eligible_repos)) + 1)
        )


def test_detects_injected_lockstep_groups_and_ignores_trending_activity(spark):
    rng = random.Random(10)
    groups = {range(900, 908): range(500, 505), range(950, 956): range(3)}
    organic_stars = [
        (rng.randrange(300), rng.randrange(150), rng.uniform(0, 168))
        for _ in range(600)
    ]
    trending_stars = [(actor, 777, rng.uniform(40, 44)) for actor in range(200)]
    camouflage_stars = [
        (actor, rng.randrange(3, 150), rng.uniform(0, 168))
        for group in groups
        for actor in group
    ]
    coordinated_stars = [
        (actor, repo, 11 + 25 * (repo % 5) + rng.uniform(0, 2))
        for group, target_repos in groups.items()
        for actor in group
        for repo in target_repos
    ]
    stars = [
        *organic_stars,
        *trending_stars,
        *camouflage_stars,
        *coordinated_stars,
        (None, 500, 11),
        (900, None, 11),
    ]
    records = [
        {"actor_id": actor, "repo_id": repo, "created_at": at(hours)}
        for actor, repo, hours in stars
    ]
    events_df = make_staged_events(spark, records, event_type="WatchEvent")
    members_df = lockstep.detect_lockstep_groups(events_df).where(
        F.col("verdict") == lockstep.COORDINATED
    )
    assert rows(members_df, "group_id", "actor_id") == as_multiset(
        *((group[0], actor) for group in groups for actor in group)
    )
    totals_df = lockstep.compute_star_inflation(events_df).agg(
        F.sum("star_count"), F.sum("coordinated_stars")
    )
    assert rows(totals_df) == as_multiset((len(stars), len(coordinated_stars)))


def test_detects_lockstep_groups_with_camouflage_stars_between_targets(spark):
    rng = random.Random(11)
    groups = {
        num_camouflage: range(1000 + 100 * num_camouflage, 1020 + 100 * num_camouflage)
        for num_camouflage in (0, 1, 5)
    }
    stars = [
        (rng.randrange(900), rng.randrange(150), rng.uniform(0, 180))
        for _ in range(2500)
    ]
    stars += [(actor, 777, rng.uniform(40, 42)) for actor in range(600)]
    for num_camouflage, group in groups.items():
        for actor in group:
            for target in range(6):
                stars.append((actor, 500 + 10 * num_camouflage + target, 30 * target))
                stars += [
                    (actor, rng.randrange(150), 30 * target + rng.uniform(1, 29))
                    for _ in range(num_camouflage)
                ]
    records = [
        {"actor_id": actor, "repo_id": repo, "created_at": at(hours)}
        for actor, repo, hours in stars
    ]
    events_df = make_staged_events(spark, records, event_type="WatchEvent")
    members_df = lockstep.detect_lockstep_groups(events_df).where(
        F.col("verdict") == lockstep.COORDINATED
    )
    injected_members = [
        (group[0], actor) for group in groups.values() for actor in group
    ]
    assert rows(members_df, "group_id", "actor_id") == as_multiset(*injected_members)
    assert rows(
        lockstep.compute_star_inflation(events_df).agg(F.sum("coordinated_stars"))
    ) == as_multiset((6 * len(injected_members),))


def test_detects_lockstep_groups_with_hundreds_of_camouflage_stars_per_actor(spark):
    rng = random.Random(12)
    injected_members = [
        (group_id, actor)
        for group_id in (1000, 1100, 1200)
        for actor in range(group_id, group_id + 8)
    ]
    stars = [
        (actor, group_id + target, 30 * target)
        for group_id, actor in injected_members
        for target in range(6)
    ]
    for _, actor in injected_members:
        for repo in range(1000 * actor, 1000 * actor + 300):
            hours, organic_actor = rng.uniform(0, 180), repo
            stars += [(actor, repo, hours), (organic_actor, repo, hours)]
    records = [
        {"actor_id": actor, "repo_id": repo, "created_at": at(hours)}
        for actor, repo, hours in stars
    ]
    events_df = make_staged_events(spark, records, event_type="WatchEvent")
    actual = rows(
        lockstep.detect_lockstep_groups(events_df),
        "group_id",
        "actor_id",
        "lockstep_stars",
        "verdict",
    )
    assert actual == as_multiset(
        *(
            (group_id, actor, 6, lockstep.COORDINATED)
            for group_id, actor in injected_members
        )
    )
    assert rows(
        lockstep.compute_star_inflation(events_df).agg(F.sum("coordinated_stars"))
    ) == as_multiset((6 * len(injected_members),))


def test_significant_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lockstep, "_PLACES_PER_TILE", 7)
    rng = random.Random(13)
    bucket_actors = {
        bucket: set(rng.sample(range(40), rng.randint(2, 14)))
        for bucket in range(-60, 60)
    }
    for bot, fraction in ((98, 0.5), (99, 0.8)):
        for bucket in rng.sample(
            sorted(bucket_actors), int(fraction * len(bucket_actors))
        ):
            bucket_actors[bucket].add(bot)
    records = [
        (actor, bucket, bucket // 2, len(actors))
        for bucket, actors in bucket_actors.items()
        for actor in actors
    ]
    stars_df = create_local_dataframe(
        spark, records, "actor_id long, place long, repo_id long, crowd long"
    )
    expected = [
        (left, right, shared_count)
        for left, right in combinations(bucket_actors, 2)
        if left // 2 != right // 2
        and (shared_count := len(bucket_actors[left] & bucket_actors[right]))
        >= max(2, len(bucket_actors[left]) / 4, len(bucket_actors[right]) / 4)
    ]
    actual_df = lockstep._find_significant_pairs(stars_df, lockstep.DEFAULT_RULES)
    assert rows(
        actual_df.select(
            F.least("place", "other"), F.greatest("place", "other"), "takers"
        )
    ) == as_multiset(*expected)
