"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.session import is_cluster_session
from starloom.sources.storage import OwnedFolder

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scratch_folders", default=None
)
_folder_by_dataframe: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if is_cluster_session(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a new, uniquely named folder in the shared scratch space."""
    folder = OwnedFolder(
        spark, f"{get_scratch_root(spark).rstrip('/')}/starloom", f"{prefix}-"
    )
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the scratch folders created in this scope and delete them on exit.

    To keep a result that has not been saved by then, pass it to the yielded function, which materializes it in the
    enclosing scope.
    """
    outer_context = copy_context()
    created_folders: list[OwnedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield lambda rows: outer_context.copy().run(materialize, rows)
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    The result is written as Parquet, so downstream steps benefit from column pruning and Spark chooses join
    strategies based on its actual size.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    rows.write.parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _folder_by_dataframe[materialized_df] = folder
    return materialized_df


def release_materialized(materialized_df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by :func:`materialize`. It must not be read again."""
    _folder_by_dataframe.pop(materialized_df).remove()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and evaluate the named aggregates over them in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize and count the rows in one pass. If ``where`` is given, only matching rows are counted."""
    materialized_df, metrics = materialize_with_metrics(
        rows, count=F.count("*") if where is None else F.count_if(where)
    )
    return materialized_df, metrics["count"]
