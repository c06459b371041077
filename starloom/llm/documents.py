"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import total
from starloom.operators.joins import broadcast_if_small, row_bytes
from starloom.sources.scratch import materialize_with_metrics


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` as non-null valid UTF-8, and ``extra_cols``, dropping rows with a null ID."""
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def document_struct() -> Column:
    """Pack all columns into a ``document`` struct to avoid name collisions with an operator's internal columns."""
    return F.struct("*").alias("document")


def with_text(text: Column) -> Column:
    """Replace the text in the ``document`` struct, keeping the original where ``text`` is null."""
    return (
        F.col("document")
        .withField("text", F.coalesce(text, "document.text"))
        .alias("document")
    )


def join_to_documents(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results``, one row of numeric and array columns per ``doc_id``, to the documents.

    The results are materialized first to estimate their size. Small results are broadcast to avoid shuffling the text.
    """
    row_size = row_bytes(results)
    for name, dtype in results.dtypes:
        if dtype.startswith("array"):
            row_size += 16 + 8 * F.size(name).cast("long")
        if dtype == "array<string>":
            row_size += F.octet_length(F.array_join(name, " " * 8))
    materialized, metrics = materialize_with_metrics(results, size=total(row_size))
    return docs.join(broadcast_if_small(materialized, metrics["size"]), "doc_id", how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def remove_spans(text: Column, starts: Column, ends: Column) -> Column:
    """Remove sorted, disjoint byte ranges from ``text`` and return UTF-8 bytes. A null ``starts`` removes nothing."""

    def concat_remaining_segments(data: Column) -> Column:
        keep_starts = F.array_prepend(ends, 0)
        keep_ends = F.array_append(starts, F.length(data))
        segments = F.zip_with(
            keep_starts,
            keep_ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, "")

    return (
        F.when(F.size(starts) > 0, let(text.cast("binary"), concat_remaining_segments))
        .otherwise(text)
        .cast("binary")
    )
