"""Source data profiling: event type distribution, late arrivals, payload fields and column statistics."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.conditions import all_not_null, total
from starloom.functions.events import PULL_REQUEST, PUSH, type_or_unknown
from starloom.functions.times import hours_between, parse_utc
from starloom.operators.duplicates import count_per_key, first_per_key
from starloom.plans.ingest.parsing import parse_lines
from starloom.sources.landing import LandingZone, file_date, file_hour
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SAMPLED_TYPES = (PUSH, PULL_REQUEST)
REPORTED_TYPES = 5

# Maps Spark type names to JSON type names; any unlisted type is a number.
_JSON_TYPE_NAMES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def _with_event_type(lines: DataFrame) -> DataFrame:
    parsed = parse_lines(lines, "type: string").filter(all_not_null("event"))
    return parsed.select(
        type_or_unknown("event.type").alias("event_type"),
        "file_name",
        "line_id",
        "line_text",
    )


def compute_type_distribution(lines: DataFrame) -> DataFrame:
    """Count and rank event types per file date, with each type's earliest file hour as ``first_hour``."""
    per_file = count_per_key(_with_event_type(lines), "file_name", "event_type")
    counts = per_file.groupBy(file_date().alias("file_date"), "event_type").agg(
        F.sum("copies").alias("event_count"), F.min(file_hour()).alias("first_hour")
    )
    rank_window = Window.partitionBy("file_date").orderBy(
        F.desc("event_count"), "event_type"
    )
    return counts.withColumn("type_rank", F.row_number().over(rank_window))


def get_first_line_per_type(lines: DataFrame, per_date: bool = False) -> DataFrame:
    """Return the first line of each event type by file hour and line id, overall or per file date."""
    keys = ["event_type", file_date()] if per_date else ["event_type"]
    return first_per_key(_with_event_type(lines), keys, [file_hour(), F.col("line_id")])


@scratch_scope()
def profile_dates(
    warehouse: Warehouse, landing: LandingZone, dates: Sequence[date]
) -> dict[date, dict[str, int]]:
    """Write each date's type distribution and sample events as JSON. Return the most frequent types per date."""
    counts = materialize(
        compute_type_distribution(landing.read_lines(landing.hours(dates)))
    )
    ranked = (
        counts.drop("first_hour")
        .repartition("file_date")
        .sortWithinPartitions("file_date", "type_rank")
    )
    warehouse.table("type_profile").replace_partitions(ranked, dates)

    is_sampled_type = F.col("event_type").isin(*SAMPLED_TYPES)
    summary_rows = counts.filter(
        is_sampled_type | (F.col("type_rank") <= REPORTED_TYPES)
    ).collect()
    candidate_lines = landing.read_lines(
        {row.first_hour for row in summary_rows if row.event_type in SAMPLED_TYPES}
    )
    samples = (
        get_first_line_per_type(candidate_lines, per_date=True)
        .filter(is_sampled_type)
        .drop("line_id")
    )
    warehouse.table("type_samples").replace_partitions(
        samples.withColumn("file_date", file_date()), dates
    )

    top_types_by_date: dict[date, dict[str, int]] = {day: {} for day in dates}
    for row in sorted(summary_rows, key=lambda row: row.type_rank):
        if row.type_rank <= REPORTED_TYPES:
            top_types_by_date[row.file_date][row.event_type] = row.event_count
    for day, type_counts in top_types_by_date.items():
        logger.info("Commonest types on %s: %s", day, type_counts)
    return top_types_by_date


def count_late_arrivals(lines: DataFrame) -> DataFrame:
    """Count the events in each hourly file that are on time, late, future-dated or missing a valid timestamp."""
    parsed = parse_lines(lines, "id: string, created_at: string")
    delay = F.when(
        all_not_null("event.id"),
        hours_between(parse_utc("event.created_at"), file_hour()),
    )
    delays = parsed.select(
        "file_name", all_not_null("event.id").alias("is_event"), delay.alias("delay")
    )
    delay = F.col("delay")
    per_file = delays.groupBy("file_name").agg(
        F.count_if(delay == 0).alias("on_time_events"),
        F.count_if(delay > 0).alias("late_events"),
        F.count_if(delay < 0).alias("future_events"),
        F.count_if(F.col("is_event") & delay.isNull()).alias("untimed_events"),
        F.max(F.when(delay > 0, delay)).alias("max_late_hours"),
    )
    return per_file.withColumn("file_name", file_hour()).withColumnRenamed(
        "file_name", "partition_hour"
    )


def profile_payload_fields(staged: DataFrame) -> DataFrame:
    """Compute the frequency and first/last seen dates of each top-level payload field, by event type and JSON type."""
    with_payload = staged.filter(all_not_null("payload_json"))
    fields = with_payload.select(
        "event_type",
        "file_date",
        F.explode_outer(F.from_json("payload_json", "map<string, variant>")).alias(
            "field_name", "value"
        ),
    )
    spark_type = F.substring_index(F.schema_of_variant("value"), "<", 1)
    json_type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPE_NAMES.items() for name in pair)
    )
    json_type = F.coalesce(
        F.try_element_at(json_type_map, F.coalesce(spark_type, F.lit("VOID"))),
        F.lit("number"),
    )
    field_stats = (
        fields.filter(all_not_null("field_name"))
        .groupBy("event_type", "field_name", json_type.alias("json_kind"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("file_date").alias("first_date"),
            F.max("file_date").alias("last_date"),
        )
    )
    payload_counts = count_per_key(
        with_payload, F.col("event_type").alias("counted_type")
    )
    return field_stats.join(
        payload_counts, F.col("event_type").eqNullSafe(F.col("counted_type"))
    ).select(
        "event_type",
        "field_name",
        "json_kind",
        "row_count",
        (F.col("row_count") / F.col("copies")).alias("share"),
        "first_date",
        "last_date",
    )


def profile_columns(
    df: DataFrame, group_column: str, columns: Sequence[str]
) -> DataFrame:
    """Compute row, null and exact distinct counts and max string length per group and column, in a single scan."""
    string_columns = [
        name for name in columns if df.schema[name].dataType == schemas.TEXT
    ]
    as_strings = df.select(
        group_column, *(F.col(name).cast("string") for name in columns)
    )
    value_counts = count_per_key(
        as_strings.unpivot(group_column, list(columns), "column_name", "value"),
        group_column,
        "column_name",
        "value",
    )
    return value_counts.groupBy(group_column, "column_name").agg(
        total("copies").alias("row_count"),
        total(F.when(F.col("value").isNull(), F.col("copies"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(
            F.when(F.col("column_name").isin(string_columns), F.length("value"))
        ).alias("max_length"),
    )
