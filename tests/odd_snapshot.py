"""Generate a small edge-case snapshot: nulls, duplicates, ties, near matches and hot keys holding a third of the rows.

All events, names and malformed lines are synthetic.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starloom import schemas
from starloom.functions.times import END_OF_TIME
from starloom.schemas import INT, LONG, TEXT, TIME
from starloom.sources.landing import file_name_of
from starloom.sources.snapshot import SCHEMAS
from tests.support import at, january_date

ORDER_SCHEMAS = {
    "orders": schemas.struct(
        o_orderkey=LONG, o_custkey=LONG, o_orderdate=TIME, o_orderpriority=TEXT
    ),
    "lineitem": schemas.struct(l_orderkey=LONG, l_linenumber=INT, l_shipdate=TIME),
    "events": schemas.struct(event_id=LONG),
}

HOT_ID = 7
IDS = [*range(-1, 20), 2**40, None]
TYPES = [
    *["PushEvent", "WatchEvent", "PullRequestEvent"] * 3,
    "ForkEvent",
    "watchevent",
    "UNKNOWN",
    None,
]
ACTIONS = ["opened", "opened", "closed", "closed", "reopened", "Closed", None]
# The last two values in each list sort differently by code point than by UTF-16 code unit.
LOGINS = [
    None,
    "",
    "kit",
    "Kit",
    "ci[bot]",
    "ci[BOT]",
    "ci[bot] ",
    "\uffee",
    "\U0001f600",
]
NAMES = [
    None,
    "",
    "a/x",
    "A/x",
    "b/x",
    "b/y",
    "x",
    "/x",
    "a/x/y",
    "\uffee/z",
    "\U0001f600/z",
]
# The last timestamp falls in a daylight-saving gap in the test session's time zone.
INVALID_TIMESTAMPS = [
    None,
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2025, 3, 9, 2, 30),
]
LOGGED_HOURS = [None, None, at(-30), at(5), at(5), at(80)]


def write_edge_case_snapshot(snapshot_dir, seed=1):
    """Write every snapshot table to the given directory as Parquet."""
    rng = random.Random(seed)
    tables = {
        "raw_lines": _make_raw_lines(rng),
        "staged_events": _make_staged_events(rng),
        "prior_fact_events": _with_duplicates(
            rng, [_make_fact_row(rng) for _ in range(600)]
        ),
        "prior_dim_actor": _with_duplicates(
            rng, [_make_actor_row(rng, key) for key in rng.sample(range(-1, 40), 32)]
        ),
        "prior_dim_repo": _with_duplicates(
            rng, [_make_repo_version(rng, key) for key in rng.sample(range(130), 120)]
        ),
        "load_log": [
            (
                at(hour),
                at(hour + 2),
                rng.randrange(9),
                rng.choice(["success", "failed", "Success"]),
            )
            for hour in rng.sample(range(-50, 220), 150)
        ],
        "quarantine_log": [
            (hour, "duplicate_event_id", 1, at()) for hour in LOGGED_HOURS
        ],
        "reconciliation_log": [
            (
                at(rng.randrange(25)),
                rng.choice("ab"),
                None,
                None,
                rng.choice([None, -9, 0, 4]),
                status,
            )
            for status in rng.choices(["PASS", "FAIL", "fail"], k=60)
        ],
        "orders": [
            (
                key,
                _random_id(rng),
                _random_day(rng),
                rng.choice([None, "high", "High", "low"]),
            )
            for key in range(400)
        ],
        "lineitem": [
            (rng.randrange(420), rng.choice([None, 1, 2]), _random_day(rng))
            for _ in range(600)
        ],
        "events": [(rng.randrange(50),) for _ in range(40)],
    }
    for name, records in tables.items():
        schema = to_arrow_schema((SCHEMAS | ORDER_SCHEMAS)[name])
        row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, schema), snapshot_dir / f"{name}.parquet"
        )


def _with_duplicates(rng, records):
    return records + rng.choices(records, k=len(records) // 8)


def _random_id(rng):
    return HOT_ID if rng.random() < 1 / 3 else rng.choice(IDS)


def _random_day(rng):
    return None if rng.random() < 0.05 else at(24 * rng.randrange(150))


def _random_timestamp(rng, first_hour, hours):
    """Return a random timestamp, sampling hours in steps of five and favouring boundary minutes and seconds."""
    return at(
        first_hour + rng.randrange(0, hours, 5),
        rng.choice([0, 0, 1, 30, 31, 59]),
        rng.choice([0, 0, 59.5]),
    )


def _random_payload(rng, event_type):
    sha = rng.choice([None, "a1", "A1", "b2"])
    commit = {"sha": sha, "author": {"name": rng.choice(LOGINS)}, "message": 'a\n"b"'}
    pull_request = {
        "number": rng.choice([None, 1, 2, 3]),
        "merged": rng.choice([None, True, False]),
    }
    payload = {
        "PushEvent": {
            "commits": rng.choice(
                [None, [], [commit], [commit, commit, {"sha": "c3"}]]
            ),
            "size": "2",
        },
        "ForkEvent": {"forkee": {"id": rng.choice([*IDS, *range(20, 40)])}},
    }.get(
        event_type,
        {
            "action": rng.choice(ACTIONS),
            "pull_request": pull_request,
            "size": 1.5,
            "a.b": True,
        },
    )
    return rng.choice([None, {}, *[payload] * 10])


def _make_staged_events(rng):
    def make_event(event_id, created_at):
        event_type = rng.choice(TYPES)
        payload = _random_payload(rng, event_type)
        pr_fields = (
            (rng.choice(ACTIONS), rng.choice([None, 1, 2, 3]))
            if event_type == "PullRequestEvent"
            else (None, None)
        )
        common_fields = (
            rng.choice(LOGINS),
            _random_id(rng),
            rng.choice(NAMES),
            _random_id(rng),
            created_at,
        )
        payload_fields = (
            rng.choice([None, 0, 3]),
            *pr_fields,
            None if payload is None else json.dumps(payload),
        )
        return (
            event_id,
            event_type,
            *common_fields,
            *payload_fields,
            january_date(rng.randint(1, 8)),
        )

    regular_events = [
        make_event(str(rng.randrange(3000)), _random_timestamp(rng, 0, 200))
        for _ in range(900)
    ]
    invalid_events = [
        make_event(rng.choice(["1", "01", "2", "3"]), rng.choice(INVALID_TIMESTAMPS))
        for _ in range(20)
    ]
    late_events = [
        make_event(str(3000 + i), _random_timestamp(rng, -900, 900)) for i in range(20)
    ]
    return [
        *regular_events,
        *invalid_events,
        *late_events,
        *[regular_events[0]] * 400,
        regular_events[1],
    ]


def _make_raw_lines(rng):
    def make_line(hour):
        event_type = rng.choice(TYPES)
        created_at = _random_timestamp(rng, hour - 10, 20).isoformat()
        event = {
            "id": rng.choice([str, str, int])(rng.randrange(2000, 8000)),
            "type": event_type,
            "actor": {
                "id": rng.choice([_random_id(rng), "33", "n/a"]),
                "login": rng.choice([*LOGINS, "\U0001f600" * 300]),
            },
            "repo": {
                "id": rng.choice([_random_id(rng), _random_id(rng), "44"]),
                "name": rng.choice(NAMES),
            },
            "payload": _random_payload(rng, event_type),
            "created_at": rng.choice(
                [
                    *[f"{created_at}Z"] * 8,
                    f"{created_at}-05:30",
                    created_at,
                    "",
                    "2025-02-30T00:00:00Z",
                ]
            ),
        }
        included_fields = [
            name for name in rng.sample(list(event), len(event)) if rng.random() > 0.03
        ]
        text = json.dumps(
            {name: event[name] for name in included_fields},
            ensure_ascii=rng.random() < 0.5,
        )
        malformed_lines = [
            "",
            " \t",
            text[:-1],
            text + text,
            f"[{text}]",
            f"{text},",
            "null",
            "12",
            "<html>",
            '{"id":null}',
        ]
        return (
            rng.choice(malformed_lines)
            if rng.random() < 0.15
            else rng.choice([text, text, f"  {text}\t"])
        )

    hours = (
        rng.choices([169, 170, 178, 191, 192, 203, 251, 252, 253, 335, 336], k=400)
        + [178] * 200
    )
    hourly_lines = [*((hour, make_line(hour)) for hour in hours), (300, " ")]
    return [
        (3 * i, file_name_of(at(hour)), text)
        for i, (hour, text) in enumerate(hourly_lines)
    ]


def _make_fact_row(rng):
    created_at = None if rng.random() < 0.05 else _random_timestamp(rng, -1000, 1000)
    date_key = (
        int(f"{created_at:%Y%m%d}") if created_at and rng.random() < 0.9 else None
    )
    payload_fields = (
        rng.choice([None, 0, 3]),
        rng.choice([None, *ACTIONS]),
        rng.choice([None, 1, 2, 3]),
    )
    return (
        str(rng.randrange(500)),
        rng.choice(TYPES),
        created_at,
        _random_id(rng),
        _random_id(rng),
        date_key,
        *payload_fields,
    )


def _make_actor_row(rng, key):
    login = rng.choice(LOGINS)
    return (
        key,
        rng.choice([HOT_ID, *range(14)]),
        login,
        None if login is None else login.endswith("[bot]"),
    )


def _make_repo_version(rng, key):
    """Build a repository version whose validity interval may be open, empty, reversed, undated or overlapping.

    One hot repository gets more versions than the linear scan limit.
    """
    start = _random_timestamp(rng, -1000, 1100)
    end = rng.choice(
        [
            END_OF_TIME,
            start,
            *(start + timedelta(hours=hours) for hours in (-20, 5, 100, 400)),
        ]
    )
    repo_id = HOT_ID if key > 25 else rng.randrange(12)
    return (
        key,
        repo_id,
        rng.choice(NAMES),
        None if rng.random() < 0.05 else start,
        end,
        end == END_OF_TIME,
    )
