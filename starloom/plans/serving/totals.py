"""Control totals: a row count and one measure per stored table, for reconciling runs or warehouses."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null, total
from starloom.plans.serving.refresh import SERVING_TABLES
from starloom.session import create_local_dataframe
from starloom.sources.warehouse import Warehouse


def get_model_measures() -> dict[str, Column]:
    """Return one validation aggregate per table, up to and including the fact table, to complement its row count."""
    return {
        "load_log": total("row_count"),
        "staged_events": F.count_distinct("event_id"),
        "quarantine_log": total("detail_count"),
        "dim_date": F.count_if("is_weekend"),
        "dim_actor": F.count_if("is_bot"),
        "dim_repo": F.count_distinct("repo_id"),
        "fact_events": F.count_if(all_not_null("actor_key", "repo_key", "date_key")),
    }


def get_live_serving_measures(warehouse: Warehouse) -> dict[str, Column]:
    """Return an expression that sums the measure column for each live serving table."""
    return {
        name: total(SERVING_TABLES[name].measure)
        for name in warehouse.table_names()
        if name in SERVING_TABLES
    }


def compute_control_totals(
    warehouse: Warehouse, measures: Mapping[str, Column]
) -> DataFrame:
    """Return one row per table with its ``row_count`` and ``measure_total``, computed from the stored data."""
    totals = (
        warehouse.read(name).agg(F.lit(name), F.count("*"), measure)
        for name, measure in measures.items()
    )
    empty_df = create_local_dataframe(
        warehouse.spark, [], "table_name string, row_count bigint, measure_total bigint"
    )
    return reduce(DataFrame.union, totals, empty_df)
