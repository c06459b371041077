"""Event feed constants and column expressions for logins, repository names and payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types referenced by jobs. The feed reports a star as a WatchEvent.
PUSH = "PushEvent"
PULL_REQUEST = "PullRequestEvent"
STAR = "WatchEvent"
FORK = "ForkEvent"
COMMENT = "IssueCommentEvent"
UNKNOWN_TYPE = "UNKNOWN"

# Pull-request actions.
OPENED = "opened"
REOPENED = "reopened"
CLOSED = "closed"

# Login suffix that identifies a bot account.
BOT_SUFFIX = "[bot]"


def is_type(event_type: str) -> Column:
    """Return whether the ``event_type`` column exactly matches the given type."""
    return F.col("event_type") == event_type


def is_action(action: str) -> Column:
    """Return whether the ``pr_action`` column exactly matches the given action."""
    return F.col("pr_action") == action


def type_or_unknown(event_type: Column | str) -> Column:
    """Return the event type, or ``UNKNOWN_TYPE`` if it is null."""
    return F.coalesce(event_type, F.lit(UNKNOWN_TYPE))


def is_bot(login: Column | str) -> Column:
    """Return whether the login has the bot suffix, or null for a null login."""
    return F.endswith(login, F.lit(BOT_SUFFIX))


def extract_repo_owner(repo_name: Column | str) -> Column:
    """Return the text before the first slash of ``owner/name``, or null if there is no slash."""
    return F.when(
        F.contains(repo_name, F.lit("/")), F.substring_index(repo_name, "/", 1)
    )


def extract_repo_short_name(repo_name: Column | str) -> Column:
    """Return the text after the first slash of ``owner/name``, or the whole name if there is no slash."""
    return F.substr(repo_name, F.instr(repo_name, "/") + 1)


def parse_payload(schema: str) -> Column:
    """Parse ``payload_json`` into a struct with the given DDL schema. Fields with mismatched types are null."""
    return F.from_json("payload_json", schema)


def is_merged() -> Column:
    """Return whether the payload marks its pull request as merged."""
    return parse_payload("pull_request struct<merged: boolean>")["pull_request"][
        "merged"
    ].eqNullSafe(True)
