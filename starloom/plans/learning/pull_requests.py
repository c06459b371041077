"""Predict whether a pull request will be merged, using the data available when it is opened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null
from starloom.functions.events import (
    CLOSED,
    OPENED,
    is_action,
    is_bot,
    is_merged,
    parse_payload,
)
from starloom.operators.duplicates import first_per_key
from starloom.plans.analytics.pull_requests import PULL_REQUEST_KEY
from starloom.plans.learning.classifier import (
    ScoringResult,
    build_feature_array,
    fit_and_score,
    held_out,
)

# The author_association values (the author's relationship to the repository) to one-hot encode.
ASSOCIATIONS = ("OWNER", "MEMBER", "COLLABORATOR", "CONTRIBUTOR", "NONE")

_OPENED_PAYLOAD_SCHEMA = """pull_request struct<
    title: string, body: string, draft: boolean, author_association: string,
    additions: string, deletions: string, changed_files: string, labels: array<string>
>"""


def build_pull_request_features(staged: DataFrame) -> DataFrame:
    """Build one feature row per pull request from its first opened event. Closed events supply only the label."""
    pull_requests = staged.filter(all_not_null(*PULL_REQUEST_KEY))
    pr = F.col("pr")
    features = [
        pr["draft"],
        *(pr["author_association"] == association for association in ASSOCIATIONS),
        *(
            F.log1p(pr[field].try_cast("long"))
            for field in ("additions", "deletions", "changed_files")
        ),
        *(F.log1p(F.length(pr[field])) for field in ("title", "body")),
        F.log1p(F.array_size(pr["labels"])),
        pr.isNull(),
        is_bot("actor_login"),
    ]
    opened = pull_requests.filter(is_action(OPENED) & all_not_null("created_at"))
    opened = opened.withColumn(
        "pr", parse_payload(_OPENED_PAYLOAD_SCHEMA)["pull_request"]
    )
    opened = opened.select(
        *PULL_REQUEST_KEY, "created_at", build_feature_array(features)
    )
    first_opened = first_per_key(
        opened, PULL_REQUEST_KEY, [F.col("created_at"), F.col("features")]
    )
    closed_by_pr = pull_requests.filter(is_action(CLOSED)).groupBy(PULL_REQUEST_KEY)
    labelled = first_opened.join(
        closed_by_pr.agg(F.bool_or(is_merged()).alias("merged")),
        PULL_REQUEST_KEY,
        "left",
    )
    return labelled.select(*PULL_REQUEST_KEY, "merged", held_out("repo_id"), "features")


def score_pull_requests(staged: DataFrame) -> ScoringResult:
    """Compute each pull request's ``merge_score`` and evaluate the model on holdout repositories."""
    return fit_and_score(build_pull_request_features(staged), "merged", "merge_score")
