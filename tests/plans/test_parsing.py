"""Tests for parsing raw lines into staged events. All input lines, including malformed ones, are synthetic."""

import json

from starloom import schemas
from starloom.plans.ingest.parsing import flatten, parse_lines, get_rejected_lines
from starloom.session import create_local_dataframe
from tests.support import at, as_multiset, january_date, rows, values


def make_raw_lines(spark, *lines):
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    return create_local_dataframe(
        spark,
        [(line_id, "2025-01-02-7.json.gz", text) for line_id, text in enumerate(texts)],
        schemas.RAW_LINES,
    )


def parse_and_flatten(spark, *lines):
    return flatten(parse_lines(make_raw_lines(spark, *lines)))


def test_flattens_event_and_preserves_payload(spark):
    payload = {
        "action": "opened",
        "pull_request": {"number": 5},
        "unheard_of": [1, {"é": None}],
    }
    event = {
        "id": 12345678901234567890123,
        "type": "PullRequestEvent",
        "actor": {"id": "7", "login": "\U0001f600" * 300},
        "repo": {"id": 2**40, "name": " a/b "},
        "payload": payload,
        "created_at": "2025-01-01T06:00:00+01:00",
    }
    row = parse_and_flatten(spark, event).first().asDict()
    assert json.loads(row.pop("payload_json")) == payload
    assert row == {
        "event_id": "12345678901234567890123",
        "event_type": "PullRequestEvent",
        "actor_login": "\U0001f600" * 255,
        "actor_id": 7,
        "repo_name": " a/b ",
        "repo_id": 2**40,
        "created_at": at(5),
        "push_commit_count": None,
        "pr_action": "opened",
        "pr_number": 5,
        "file_date": january_date(2),
        "file_hour": at(31),
    }


def test_counts_commits_only_for_push_events_with_commit_array(spark):
    commits_by_case = {
        "two": [{}, {}],
        "mixed": [1, None, "a", [], {}],
        "empty": [],
        "null": None,
        "object": {},
        "text": "[1]",
    }
    push_events = [
        {"id": name, "type": "PushEvent", "payload": {"commits": commits}}
        for name, commits in commits_by_case.items()
    ]
    other_events = [
        {"id": "absent", "type": "PushEvent"},
        {"id": "near", "type": "pushevent", "payload": {"commits": [{}]}},
    ]
    counts = dict(
        parse_and_flatten(spark, *push_events, *other_events)
        .select("event_id", "push_commit_count")
        .collect()
    )
    assert counts == {"two": 2, "mixed": 5, "empty": 0} | dict.fromkeys(
        ["null", "object", "text", "absent", "near"]
    )


def test_invalid_field_becomes_null_without_affecting_other_fields(spark):
    parsed = parse_and_flatten(
        spark,
        {
            "actor": {"id": "n/a", "login": "kit"},
            "repo": {"id": 2},
            "created_at": "soon",
            "id": "1",
        },
        {
            "actor": "kit",
            "repo": {"id": 2},
            "created_at": "2025-01-01T00:00:00Z",
            "id": "2",
        },
        {"actor": [{"id": 1}], "repo": {"id": 2**70}, "created_at": 5, "id": "3"},
        {"actor": {"id": 1.5, "login": "kit"}, "repo": None, "id": "4"},
    )
    assert rows(
        parsed, "event_id", "actor_id", "actor_login", "repo_id", "created_at"
    ) == as_multiset(
        ("1", None, "kit", 2, None),
        ("2", None, None, 2, at(0)),
        ("3", None, None, None, None),
        ("4", None, "kit", None, None),
    )


def test_preserves_any_payload_as_json_and_extracts_fields_only_from_objects(spark):
    payloads = ["text", '{"action": "opened"}', 7, [{"action": "opened"}], {}]
    events = [
        {"id": event_id, "type": "PullRequestEvent", "payload": payload}
        for event_id, payload in enumerate(payloads)
    ]
    parsed_rows = parse_and_flatten(spark, *events).orderBy("event_id").collect()
    assert [(json.loads(row.payload_json), row.pr_action) for row in parsed_rows] == [
        (payload, None) for payload in payloads
    ]


def test_non_scalar_name_or_action_becomes_null(spark):
    def make_event(value):
        name_fields = {"actor": {"login": value}, "repo": {"name": value}}
        return {
            "id": "1",
            "type": "PullRequestEvent",
            "payload": {"action": value},
            **name_fields,
        }

    parsed = parse_and_flatten(
        spark, make_event({"a": 1}), make_event(["x"]), make_event('["x"]')
    )
    assert rows(parsed, "actor_login", "repo_name", "pr_action") == as_multiset(
        *[(None,) * 3] * 2, ('["x"]',) * 3
    )


def test_preserves_numeric_precision_in_payload(spark):
    payloads = [
        '{"a":0.12345678901234567890123456789012345678901,"b":"1.5 \\" 2","c":[7,-1e-400]}',
        '{"a":1e400}',
    ]
    parsed = parse_and_flatten(
        spark, *(f'{{"id":1,"payload":{payload}}}' for payload in payloads)
    )
    assert values(parsed, "payload_json") == payloads


def test_parses_iso_8601_basic_format_and_decimal_comma(spark):
    timestamps = ["20250101T101010Z", "20250101T111010+0100", "2025-01-01T10:10:10,5Z"]
    parsed = parse_and_flatten(
        spark, *({"id": "1", "created_at": timestamp} for timestamp in timestamps)
    )
    assert values(parsed, "created_at") == [
        at(10, 10, 10),
        at(10, 10, 10),
        at(10, 10, 10.5),
    ]


def test_every_non_blank_line_is_staged_or_rejected(spark):
    valid = ['{"id":"1"}', ' \t{"id":"2"} ', '{"id":""}']
    missing_id = ["{}", '{"id":null}', '{"ID":"1"}']
    malformed = [
        *[
            '{"id":"1","type":"Pu',
            '{"id":"1"',
            '{"id":"1"}{"id":"2"}',
            '{"id":"1"},{"id":"2"}',
            '{"id":"1"} and more',
        ],
        *[
            '[{"id":"1"}]',
            "{'id':'1'}",
            '{"id":"1",}',
            '{"id":"1","size":NaN}',
            "null",
            "12",
            '"text"',
            "<html>",
        ],
        *[
            '{"id":"1"}],"complete":true}',
            '{"id":"1"}],"more":[{}',
            '{"id":"1","actor":"kit"}}',
        ],
        '{"id":"6"},{"end_of_line":true}]} junk',
    ]
    lines = make_raw_lines(spark, *valid, *missing_id, *malformed, "", " \t")
    assert values(flatten(parse_lines(lines)), "event_id") == ["", "1", "2"]
    reasons = dict(get_rejected_lines(lines).select("line_text", "reason").collect())
    assert reasons == dict.fromkeys(missing_id, "missing_id") | dict.fromkeys(
        malformed, "malformed"
    )
