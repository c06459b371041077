"""Schemas for all tables. Timestamps are in UTC and stored without a time zone."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def struct(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from existing fields followed by named, nullable columns."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


RAW_LINES = struct(line_id=LONG, file_name=TEXT, line_text=TEXT)
REJECTED_LINES = struct(
    line_id=LONG, file_name=TEXT, reason=TEXT, line_text=TEXT, file_date=DATE
)
TYPE_PROFILE = struct(file_date=DATE, event_type=TEXT, event_count=LONG, type_rank=INT)
TYPE_SAMPLES = struct(file_date=DATE, event_type=TEXT, file_name=TEXT, line_text=TEXT)

STAGED_EVENTS = struct(
    event_id=TEXT,
    event_type=TEXT,
    actor_login=TEXT,
    actor_id=LONG,
    repo_name=TEXT,
    repo_id=LONG,
    created_at=TIME,
    push_commit_count=INT,
    pr_action=TEXT,
    pr_number=LONG,
    payload_json=TEXT,
    file_date=DATE,
)
# The stored staging table also records each row's hourly source file so that an hour can be reloaded.
STAGING_TABLE = struct(*STAGED_EVENTS, file_hour=TIME)

DIM_DATE = struct(
    date_key=INT,
    full_date=DATE,
    day_of_week=TEXT,
    day_of_week_num=INT,
    week_number=INT,
    month_name=TEXT,
    month_number=INT,
    year=INT,
    is_weekend=BOOLEAN,
)
DIM_ACTOR = struct(actor_key=LONG, actor_id=LONG, actor_login=TEXT, is_bot=BOOLEAN)
DIM_REPO = struct(
    repo_key=LONG,
    repo_id=LONG,
    repo_name=TEXT,
    valid_from=TIME,
    valid_to=TIME,
    is_current=BOOLEAN,
)
FACT_EVENTS = struct(
    event_id=TEXT,
    event_type=TEXT,
    event_timestamp=TIME,
    actor_key=LONG,
    repo_key=LONG,
    date_key=INT,
    push_commit_count=INT,
    pr_action=TEXT,
    pr_number=LONG,
)

LOAD_LOG = struct(partition_hour=TIME, loaded_at=TIME, row_count=LONG, status=TEXT)
QUARANTINE_LOG = struct(
    partition_hour=TIME, reason=TEXT, detail_count=LONG, quarantined_at=TIME
)
DEDUPLICATED_HOURS = struct(partition_hour=TIME)
CHECK_RESULTS = struct(
    check_name=TEXT, source_count=LONG, target_count=LONG, row_diff=LONG, status=TEXT
)
RECONCILIATION_LOG = struct(*struct(run_ts=TIME), *CHECK_RESULTS)

UNSERVED_DATES = struct(table_name=TEXT, event_date=DATE)
WEEKLY_ACTIVE_REPOS = struct(week_start=TIME, active_repo_count=LONG)
PR_MERGE_LATENCY = struct(
    repo_key=LONG, pr_number=LONG, opened_at=TIME, closed_at=TIME, latency_hours=LONG
)
TOP_EVENT_TYPES = struct(event_type=TEXT, event_count=LONG, type_rank=INT)
DAILY_TYPE_COUNTS = struct(
    date_key=INT, folders_digest=TEXT, event_type=TEXT, event_count=LONG
)
STARS_PER_DAY = struct(event_date=DATE, star_count=LONG)
DAILY_SKETCHES = struct(
    event_date=DATE, fact_rows=LONG, repo_sketch=BINARY, actor_sketch=BINARY
)

DEDUP_COUNTS = struct(batches=LONG, rows_read=LONG, rows_kept=LONG)
REPEATED_IDS = struct(partition_hour=TIME, event_id=TEXT, copies=LONG)
LIVE_QUARANTINE_LOG = struct(
    partition_hour=TIME, reason=TEXT, detail_count=LONG, extra_rows=LONG
)
LIVE_ACTORS = struct(
    actor_id=LONG, actor_key=LONG, actor_login=TEXT, is_bot=BOOLEAN, last_seen_at=TIME
)
REPO_OBSERVATIONS = struct(repo_id=LONG, created_at=TIME, repo_name=TEXT, shelf=LONG)
LIVE_REPO_VERSIONS = struct(
    repo_id=LONG,
    version_number=LONG,
    repo_name=TEXT,
    valid_from=TIME,
    valid_to=TIME,
    is_current=BOOLEAN,
)
HOURLY_TYPE_COUNTS = struct(
    partition_hour=TIME, event_type=TEXT, event_count=LONG, commit_count=LONG
)
LIVE_PR_LATENCY = struct(
    repo_id=LONG, pr_number=LONG, opened_at=TIME, closed_at=TIME, latency_hours=LONG
)
HOURLY_STAR_COUNTS = struct(partition_hour=TIME, stars=LONG, has_repeats=BOOLEAN)
