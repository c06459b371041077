"""Forecast hourly event volume as an hour-of-day baseline multiplied by a day-of-week factor."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.times import to_date, instant
from starloom.operators.calendar import hours_of_dates
from starloom.plans.analytics.volume import count_events_per_hour
from starloom.sources.scratch import materialize

# Half-life of the exponential decay applied to past days, so that the forecast tracks the feed's growth.
HALF_LIFE_DAYS = 21

# Hours below or above the recent median by more than this factor are outages or spikes and are excluded from the fit.
OUTLIER_FACTOR = 4


def forecast_volume(facts: DataFrame, start: date, days: int = 7) -> DataFrame:
    """Return forecast and actual hourly volume for ``days`` days from ``start``, fitted on earlier hours only.

    Hours without events are treated as missing, not as 0. After the first aggregation, every DataFrame has at most
    one row per hour.
    """
    volumes = materialize(count_events_per_hour(facts))
    volume = F.col("event_count")
    time_columns = {
        "clock_hour": F.hour("partition_hour"),
        "weekday": F.weekday(to_date("partition_hour")),
    }
    history = volumes.filter(F.col("partition_hour") < instant(start)).withColumns(
        time_columns
    )

    hour_of_day_window = Window.partitionBy("clock_hour")
    age = F.row_number().over(hour_of_day_window.orderBy(F.desc("partition_hour")))
    history = history.withColumn("age", age)
    median = F.median(F.when(F.col("age") <= HALF_LIFE_DAYS, volume)).over(
        hour_of_day_window
    )
    history = history.withColumn(
        "is_usual", volume.between(median / OUTLIER_FACTOR, median * OUTLIER_FACTOR)
    )
    history = history.filter("is_usual").withColumn(
        "weight", F.pow(0.5, F.col("age") / HALF_LIFE_DAYS)
    )

    weighted_volume = F.sum(volume * F.col("weight"))
    levels = history.groupBy("clock_hour").agg(
        F.try_divide(weighted_volume, F.sum("weight")).alias("level")
    )
    factor = F.try_divide(weighted_volume, F.sum(F.col("level") * F.col("weight")))
    factors = (
        history.join(levels, "clock_hour")
        .groupBy("weekday")
        .agg(factor.alias("factor"))
    )

    hours = hours_of_dates(
        facts.sparkSession, start, start + timedelta(days=days - 1), "partition_hour"
    )
    hours = (
        hours.withColumns(time_columns)
        .join(levels, "clock_hour", "left")
        .join(factors, "weekday", "left")
    )
    return (
        hours.fillna({"level": 0.0, "factor": 1.0})
        .join(volumes, "partition_hour", "left")
        .select(
            "partition_hour",
            volume.alias("actual_events"),
            (F.col("level") * F.col("factor")).alias("forecast_events"),
        )
    )
