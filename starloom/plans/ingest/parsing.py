"""Parse raw JSON lines into typed events. Batch and streaming jobs share these expressions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null
from starloom.functions.events import PULL_REQUEST, PUSH, is_type, parse_payload
from starloom.functions.times import parse_utc
from starloom.sources.landing import WHITE_SPACE, file_date, file_hour, has_content

# Logins and repository names are truncated to this many characters.
MAX_NAME_LENGTH = 255

# Leaf fields are read as strings and cast later, so a bad value nulls only its own field. The payload stays
# a JSON string: its schema varies by event type and over time, and no fields may be lost.
EVENT_SCHEMA = """
    id: string, type: string, created_at: string, payload: string,
    actor: struct<id: string, login: string>, repo: struct<id: string, name: string>
"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_PADDING_PATTERN = f"^[{WHITE_SPACE}]+|(?<=[}}])[{WHITE_SPACE}]+$"
_STRING_PAYLOAD_PATTERN = r'"payload"\s*:\s*"'

# Randomized so that input data cannot spoof the sentinels inserted during parsing.
_SENTINEL = f"m{uuid.uuid4().hex[:16]}"
_FLOAT_PATTERN = r'[:,\[](?:-?\d++\.\d|"-?Infinity")'
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'


def parse_lines(lines: DataFrame, schema: str = EVENT_SCHEMA) -> DataFrame:
    """Add an ``event`` struct column, which is null unless the line is exactly one complete JSON object.

    Fields not in ``schema`` are skipped, so jobs should declare only the fields they need.
    """
    # The generator stops predicate pushdown from duplicating the parse expression in downstream filters.
    parsed = lines.select("*", F.inline_outer(F.array(_parse_with_sentinel(schema))))
    is_single_value = (F.size("enclosed") == 2) & F.get("enclosed", 1)[_SENTINEL]
    # A corrupt record may be just a type mismatch, which is tolerated. Reparse without conversions to check.
    is_well_formed = (
        F.col("fault").isNull() | _parse_with_sentinel("id: string")["fault"].isNull()
    )
    return parsed.select(
        *lines.columns,
        F.when(is_single_value & is_well_formed, F.get("enclosed", 0)).alias("event"),
    )


def flatten(parsed: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Flatten each parsed event that has an id into a staging row. Missing values and failed casts become null."""
    event = F.col("event")
    events = parsed.filter(all_not_null("event.id"))
    events = events.withColumns(
        {
            "event_type": _scalar_or_null("event.type", "type"),
            "payload_json": _payload_json(),
        }
    )
    push = F.when(is_type(PUSH), parse_payload("commits array<string>"))
    pull_request = F.when(
        is_type(PULL_REQUEST),
        parse_payload("action string, pull_request struct<number: string>"),
    )
    return events.withColumn("pr", pull_request).select(
        event["id"].alias("event_id"),
        "event_type",
        F.substring(
            _scalar_or_null("event.actor.login", "actor.login"), 1, MAX_NAME_LENGTH
        ).alias("actor_login"),
        event["actor"]["id"].try_cast("long").alias("actor_id"),
        F.substring(
            _scalar_or_null("event.repo.name", "repo.name"), 1, MAX_NAME_LENGTH
        ).alias("repo_name"),
        event["repo"]["id"].try_cast("long").alias("repo_id"),
        parse_utc(event["created_at"]).alias("created_at"),
        F.array_size(push["commits"]).alias("push_commit_count"),
        _scalar_or_null("pr.action", "payload.action").alias("pr_action"),
        F.col("pr.pull_request.number").try_cast("long").alias("pr_number"),
        "payload_json",
        file_date().alias("file_date"),
        file_hour().alias("file_hour"),
        *passthrough_columns,
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that :func:`flatten` drops, each with a rejection ``reason``."""
    parsed = parse_lines(lines.filter(has_content()), "id: string")
    reason = F.when(F.col("event").isNull(), "malformed").otherwise("missing_id")
    return parsed.filter(F.col("event.id").isNull()).select(
        "line_id",
        "file_name",
        reason.alias("reason"),
        "line_text",
        file_date().alias("file_date"),
    )


def _parse_with_sentinel(schema: str) -> Column:
    """Parse the line wrapped in a JSON array with a trailing sentinel.

    Spark's JSON functions stop after the first value and ignore the rest, so two concatenated events would
    parse as one. The sentinel is the array's second element only if the line was exactly one value.
    """
    line = F.col("line_text")
    trimmed = F.when(line.startswith("{") & line.endswith("}"), line).otherwise(
        F.regexp_replace(line, _PADDING_PATTERN, "")
    )
    envelope = F.concat(
        F.lit('{"enclosed":['), trimmed, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    return F.from_json(
        envelope,
        f"enclosed array<struct<{schema}, {_SENTINEL}: boolean>>, fault string",
        _STRICT_JSON_OPTIONS,
    )


def _extract_field_json(path: str) -> Column:
    """Extract a field as JSON, so strings can be identified by their quotes. This reparses the line."""
    return F.to_json(
        F.try_variant_get(F.try_parse_json("line_text"), f"$.{path}", "variant")
    )


def _scalar_or_null(column: str, path: str) -> Column:
    """Return a field that was read as a string, or null if its JSON value is an object or array."""
    text = F.col(column)
    is_nested = (text.startswith("{") | text.startswith("[")) & ~_extract_field_json(
        path
    ).startswith('"')
    return F.when(is_nested, None).otherwise(text)


def _payload_json() -> Column:
    """Return the payload as JSON, preserving string quotes and numeric precision.

    Reading it as a string unquotes a JSON string payload and rounds floats, so those payloads are reparsed.
    For floats, the line's numbers are first escaped as sentinel-prefixed strings.
    """
    payload_text = F.col("event.payload")
    escaped_payload = F.from_json(
        F.regexp_replace("line_text", _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"'),
        "payload string",
    )["payload"]
    return F.coalesce(
        F.when(
            payload_text.isNotNull()
            & F.col("line_text").rlike(_STRING_PAYLOAD_PATTERN),
            _extract_field_json("payload"),
        ),
        F.when(
            payload_text.rlike(_FLOAT_PATTERN),
            F.regexp_replace(escaped_payload, f'"{_SENTINEL}([^"]*)"', "$1"),
        ),
        payload_text,
    )
