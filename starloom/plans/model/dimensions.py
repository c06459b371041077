"""Full builds of the date, actor and repository dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.conditions import all_not_null
from starloom.functions.events import is_bot
from starloom.functions.times import date_key
from starloom.operators.calendar import days_between
from starloom.operators.duplicates import latest_value_per_key
from starloom.operators.history import mark_current, build_versions_across_nulls
from starloom.operators.ordered import number_rows

_SATURDAY = 6


def add_calendar_attributes(dates: DataFrame) -> DataFrame:
    """Derive calendar attributes from ``full_date``. ``week_number`` is the ISO week but ``year`` is the calendar year."""
    day = F.col("full_date")
    iso_weekday = F.weekday(day) + 1
    return dates.select(
        date_key(day).alias("date_key"),
        day,
        F.date_format(day, "EEEE").alias("day_of_week"),
        iso_weekday.alias("day_of_week_num"),
        F.weekofyear(day).alias("week_number"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.month(day).alias("month_number"),
        F.year(day).alias("year"),
        (iso_weekday >= _SATURDAY).alias("is_weekend"),
    )


def dim_date(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build the date dimension with one row per day from ``start`` through ``end``."""
    return add_calendar_attributes(days_between(spark, start, end, "full_date"))


def dim_actor(staged: DataFrame) -> DataFrame:
    """Build the actor dimension with each actor's latest login. Surrogate keys start at 1, in ascending id order."""
    latest_logins = latest_value_per_key(
        staged.filter(all_not_null("actor_id")), "actor_id", "created_at", "actor_login"
    )
    actors = number_rows(latest_logins.drop("created_at"), ["actor_id"], "actor_key")
    return actors.withColumn("is_bot", is_bot("actor_login")).select(
        schemas.DIM_ACTOR.names
    )


def dim_repo(staged: DataFrame) -> DataFrame:
    """Build the SCD Type 2 repository dimension, versioned by name. Surrogate keys start at 1, in id and time order."""
    history = build_versions_across_nulls(
        staged.filter(all_not_null("repo_id")), "repo_id", "created_at", "repo_name"
    )
    versions = number_rows(history, ["repo_id", "valid_from", "repo_name"], "repo_key")
    return mark_current(versions).select(schemas.DIM_REPO.names)
