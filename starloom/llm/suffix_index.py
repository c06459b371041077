"""An incremental index of sparse suffix arrays, for finding long repeats in a corpus that arrives in batches.

Only suffixes that start at an *anchor* (a minimizer) are indexed. Each substring of ``min_length`` bytes selects the
position with the smallest content hash among those that leave room for a ``MAX_SEED_BYTES`` prefix. Equal substrings
select the same offset, so every long repeat produces two anchors with equal prefixes and none is missed.

Each level stores its suffixes sorted by prefix and bucketed by prefix hash. A new batch becomes its own level and is
sort-merge joined with each older level. Levels with equal batch counts are compacted as in an LSM tree, so after
n batches there are about log n levels and each suffix has been rewritten about log n times.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import zero_if_null
from starloom.llm.arrays import (
    GOLDEN,
    rows_to_binary,
    blocks,
    to_byte_buffer,
    sliding_uint64,
    concat_ranges,
    find_run_starts,
)
from starloom.llm.documents import select_texts
from starloom.llm.workspace import BucketedTable
from starloom.operators.joins import materialize_key_set, lookup_join
from starloom.sources.scratch import materialize, release_materialized, scratch_scope

MAX_SEED_BYTES = 32


@dataclass(frozen=True)
class Anchors:
    """Anchors in a buffer of concatenated texts. The substrings that select each anchor span ``starts`` to ``ends``."""

    rows: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class IndexLevel:
    """An index level with one row per ``prefix``. If ``occurrences`` is 1, ``doc_id`` and ``position`` give its location.

    Duplicate prefixes were reported when first matched. Omitting their locations keeps even a very common passage to one row.
    """

    batches: int
    table: BucketedTable


class SuffixIndex:
    """An index of all batches added so far. Levels are ordered largest first and stored in shared scratch space until closed."""

    def __init__(self, min_length: int):
        if min_length < MAX_SEED_BYTES:
            raise ValueError(
                f"Repeats shorter than {MAX_SEED_BYTES} bytes cannot be indexed"
            )
        self.min_length = min_length
        self.levels: list[IndexLevel] = []

    def add(self, batch: DataFrame) -> DataFrame:
        """Index a batch of documents and return the ``doc_id`` and ``position`` of each newly matched anchor.

        The result includes matched anchors in this batch and older anchors that it matches for the first time.
        """
        while (
            len(self.levels) > 1 and self.levels[-1].batches == self.levels[-2].batches
        ):
            self.levels[-2:] = [_merge_levels(*self.levels[-2:])]
        suffixes = materialize(_extract_suffixes(batch, self.min_length))
        location_aggs = (F.min(name).alias(name) for name in ("doc_id", "position"))
        prefix_counts = suffixes.groupBy("prefix").agg(
            F.sum("occurrences").alias("occurrences"), *location_aggs
        )
        self.levels.append(IndexLevel(1, BucketedTable(prefix_counts, "prefix")))
        *older_levels, newest_level = (level.table.read() for level in self.levels)
        with scratch_scope() as persist_result:
            older_matches = (
                level.join(newest_level.hint("merge"), "prefix", "semi")
                for level in older_levels
            )
            matched_prefixes = materialize(
                reduce(
                    DataFrame.unionByName,
                    older_matches,
                    newest_level.filter("occurrences > 1"),
                )
            )
            batch_matches = lookup_join(
                suffixes,
                materialize_key_set(matched_prefixes.select("prefix")),
                "prefix",
                "semi",
            )
            matches = persist_result(
                batch_matches.unionByName(
                    matched_prefixes.filter("occurrences = 1")
                ).select("doc_id", "position")
            )
        release_materialized(suffixes)
        return matches

    def close(self) -> None:
        """Remove all levels."""
        while self.levels:
            self.levels.pop().table.close()


def find_anchors(data: np.ndarray, offsets: np.ndarray, min_length: int) -> Anchors:
    """Find the anchor of every ``min_length``-byte substring within each text, taking the leftmost position on a tie."""
    window_size = min_length - MAX_SEED_BYTES + 1
    window_min = sliding_uint64(data) * GOLDEN >> 32 << 32 | np.arange(
        len(data), dtype=np.uint64
    )
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        current_size = current_size + step
    substring_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - min_length + 1, 0)
    )
    anchor_positions = window_min[substring_starts].astype(np.uint32)
    run_starts = find_run_starts(anchor_positions)
    starts = substring_starts[run_starts]
    counts = np.diff(run_starts, append=len(substring_starts))
    rows = np.searchsorted(offsets, starts, "right") - 1
    return Anchors(
        rows,
        anchor_positions[run_starts].astype(np.int64),
        starts,
        starts + counts - 1 + min_length,
    )


def _extract_suffixes(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the first ``position`` and the number of ``occurrences`` of each anchor prefix in each document."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 1 << 17):
            data, offsets = to_byte_buffer(block["text"])
            anchors = find_anchors(data, offsets, min_length)
            if len(anchors.rows):
                prefixes = rows_to_binary(
                    sliding_window_view(data, MAX_SEED_BYTES)[anchors.positions]
                )
                row_prefix_keys = (
                    anchors.rows << 32 | prefixes.dictionary_encode().indices.to_numpy()
                )
                _, first_indices, counts = np.unique(
                    row_prefix_keys, return_index=True, return_counts=True
                )
                rows = anchors.rows[first_indices]
                yield pa.record_batch(
                    {
                        "prefix": prefixes.take(first_indices),
                        "occurrences": counts,
                        "doc_id": block["doc_id"].take(rows),
                        "position": (
                            anchors.positions[first_indices] - offsets[rows]
                        ).astype(np.int32),
                    }
                )

    return select_texts(docs).mapInArrow(
        extract_partition, "prefix binary, occurrences long, doc_id long, position int"
    )


def _merge_levels(older: IndexLevel, newer: IndexLevel) -> IndexLevel:
    """Merge two levels bucket by bucket, without a shuffle, and drop the input tables."""
    joined = (
        older.table.read()
        .alias("older")
        .join(newer.table.read().hint("merge").alias("newer"), "prefix", "full")
    )
    merged = joined.select(
        "prefix",
        (zero_if_null("older.occurrences") + zero_if_null("newer.occurrences")).alias(
            "occurrences"
        ),
        *(
            F.coalesce(f"older.{name}", f"newer.{name}").alias(name)
            for name in ("doc_id", "position")
        ),
    )
    level = IndexLevel(older.batches + newer.batches, BucketedTable(merged, "prefix"))
    older.table.close()
    newer.table.close()
    return level
