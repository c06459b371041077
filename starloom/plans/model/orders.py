"""Order and shipment models built on the shared SCD Type 2, as-of join and event pairing operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null
from starloom.operators.as_of import as_of_join, build_timelines
from starloom.operators.history import build_versions
from starloom.operators.joins import lookup_join
from starloom.operators.pairing import compute_latencies
from starloom.sources.scratch import materialize


def build_priority_history(orders: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's order priority. The latest version has a null ``valid_to``."""
    observation_columns = ("o_custkey", "o_orderdate", "o_orderpriority")
    history = build_versions(
        orders.filter(all_not_null(*observation_columns)), *observation_columns
    )
    return history.select("o_custkey", "o_orderpriority", "valid_from", "valid_to")


def get_priority_at_shipment(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Return each line item with its customer's order priority as of the ship date."""
    history = materialize(build_priority_history(orders)).withColumn(
        "since", F.col("valid_from")
    )
    customers = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey")
    shipments = lookup_join(
        line_items.select("l_orderkey", "l_linenumber", "l_shipdate"),
        customers,
        "l_orderkey",
    )
    joined = as_of_join(shipments, build_timelines(history, "o_custkey"), "l_shipdate")
    return joined.withColumnsRenamed(
        {"o_orderpriority": "priority_at_shipment", "since": "valid_from"}
    )


def compute_hours_to_first_shipment(
    orders: DataFrame, line_items: DataFrame
) -> DataFrame:
    """Compute the hours from each order to its first shipment, excluding orders shipped before their order date."""
    order_events = orders.select(
        "o_orderkey",
        F.col("o_orderdate").alias("moment"),
        F.lit(True).alias("is_order"),
    )
    events = order_events.union(
        line_items.select("l_orderkey", "l_shipdate", F.lit(False))
    )
    latencies = compute_latencies(
        events,
        ["o_orderkey"],
        "moment",
        opens=F.col("is_order"),
        closes=~F.col("is_order"),
    )
    return latencies.withColumnsRenamed(
        {"opened_at": "ordered_at", "closed_at": "first_shipped_at"}
    )
