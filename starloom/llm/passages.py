"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

The suffix index finds anchors with duplicate prefixes, and only the context around those anchors is shuffled. Sorting
the contexts forwards and backwards from the anchor then identifies exactly which full-length substrings are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_binary_array,
    blocks,
    to_byte_buffer,
    combine,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from starloom.llm.documents import join_to_documents, select_texts, remove_spans
from starloom.llm.suffix_index import MAX_SEED_BYTES, Anchors, SuffixIndex, find_anchors
from starloom.llm.workspace import workspace
from starloom.operators.joins import lookup_join, materialize_key_set_with_metric
from starloom.sources.scratch import materialize

_CONTEXT_BATCH_SIZE = 1 << 14
_CONTEXTS_SCHEMA = "seed long, context binary, lead int, places array<struct<doc_id: long, start: int>>"
_REPEATS_SCHEMA = "places array<struct<doc_id: long, start: int>>, first int, last int"


def remove_repeated_passages(
    docs: DataFrame, min_length: int = 200, batches: int = 4, max_group_size: int = 2000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once.

    All occurrences are removed, including repeats within a document. Matches never cross document boundaries. Returns
    each document's ``n_bytes``, the ``starts`` and ``ends`` of the removed spans, and the ``kept`` bytes, which may be
    cut mid-character. Null text is treated as empty. Duplicate rows match each other, and each produces an output row.

    The corpus is indexed in ``batches`` batches. An anchor prefix with more than ``max_group_size`` contexts is treated
    as skewed: its substrings are counted by SHA-256 across the cluster instead of being sorted in a single task.
    """
    texts = select_texts(docs)
    batch_id = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    with workspace(docs.sparkSession) as persist_result:
        with closing(SuffixIndex(min_length)) as index:
            matches = reduce(
                DataFrame.union,
                [index.add(texts.filter(batch_id == i)) for i in range(batches)],
            )
        matched_docs = join_to_documents(
            texts,
            matches.groupBy("doc_id").agg(
                F.collect_list("position").alias("positions")
            ),
            "inner",
        )
        contexts = materialize(_extract_contexts(matched_docs, min_length))
        skewed_seeds = (
            contexts.groupBy("seed")
            .count()
            .filter(F.col("count") > max_group_size)
            .select("seed")
        )
        skewed_seeds, skewed_count = materialize_key_set_with_metric(
            skewed_seeds, F.count("*")
        )
        repeats = _find_repeats_by_sorting(
            lookup_join(contexts, skewed_seeds, "seed", "anti"), min_length
        )
        if skewed_count:
            repeats = repeats.union(
                _find_repeats_by_counting(
                    lookup_join(contexts, skewed_seeds, "seed", "semi"), min_length
                )
            )
        removal_spans = persist_result(_merge_removal_spans(repeats, min_length))
    return join_to_documents(texts, removal_spans).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("starts", F.array()).alias("starts"),
        F.coalesce("ends", F.array()).alias("ends"),
        remove_spans(F.col("text"), F.col("starts"), F.col("ends")).alias("kept"),
    )


def _extract_contexts(matched_docs: DataFrame, min_length: int) -> DataFrame:
    """Extract each matched anchor's context: the bytes covered by the substrings that select that anchor.

    ``lead`` is the anchor's offset in the context and ``seed`` is the hash of its prefix. Identical contexts within
    an output batch are deduplicated into one row, with their locations in ``places``.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = to_byte_buffer(block["text"])
            anchors = find_anchors(data, offsets, min_length)
            uint64_windows = sliding_uint64(data)
            seeds = reduce(
                combine,
                (
                    uint64_windows[anchors.positions + offset]
                    for offset in range(0, MAX_SEED_BYTES, 8)
                ),
            )
            position_lists = block["positions"]
            matched_positions = position_lists.flatten().to_numpy() + np.repeat(
                offsets[:-1], position_lists.value_lengths().to_numpy()
            )
            anchor_indices = np.flatnonzero(
                np.isin(
                    seeds,
                    np.unique(seeds[np.isin(anchors.positions, matched_positions)]),
                )
            )
            # Limit the batch size: in highly repetitive text, every byte is an anchor.
            for start in range(0, len(anchor_indices), _CONTEXT_BATCH_SIZE):
                yield _build_context_batch(
                    block,
                    anchors,
                    seeds,
                    anchor_indices[start : start + _CONTEXT_BATCH_SIZE],
                )

    return matched_docs.mapInArrow(extract_partition, _CONTEXTS_SCHEMA)


def _build_context_batch(
    block: pa.RecordBatch,
    anchors: Anchors,
    seeds: np.ndarray,
    anchor_indices: np.ndarray,
) -> pa.RecordBatch:
    data, offsets = to_byte_buffer(block["text"])
    lengths = anchors.ends[anchor_indices] - anchors.starts[anchor_indices]
    contexts = to_binary_array(
        data[concat_ranges(anchors.starts[anchor_indices], lengths)],
        lengths_to_offsets(lengths),
    ).dictionary_encode()
    order = np.argsort(contexts.indices.to_numpy(), kind="stable")
    group_starts = find_run_starts(contexts.indices.to_numpy()[order])
    anchor_indices = anchor_indices[order]
    rows = anchors.rows[anchor_indices]
    representatives = anchor_indices[group_starts]
    starts = (anchors.starts[anchor_indices] - offsets[rows]).astype(np.int32)
    locations = pa.StructArray.from_arrays(
        [block["doc_id"].take(rows), starts], ["doc_id", "start"]
    )
    return pa.record_batch(
        {
            "seed": seeds[representatives].view(np.int64),
            "context": contexts.dictionary,
            "lead": (
                anchors.positions[representatives] - anchors.starts[representatives]
            ).astype(np.int32),
            "places": pa.ListArray.from_arrays(
                np.r_[group_starts, len(order)].astype(np.int32), locations
            ),
        }
    )


def _find_repeats_by_sorting(contexts: DataFrame, min_length: int) -> DataFrame:
    """Return the ``first`` and ``last`` start offsets of repeated substrings in each context that has any."""

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_seed(batches):
            encoded = batch["context"].dictionary_encode()
            context_ids = encoded.indices.to_numpy()
            anchor_offsets = np.zeros(len(encoded.dictionary), np.int64)
            anchor_offsets[context_ids] = batch["lead"].to_numpy()
            is_duplicate = (
                np.bincount(context_ids, batch["places"].value_lengths().to_numpy()) > 1
            )
            first, last = _find_repeat_starts(
                *to_byte_buffer(encoded.dictionary),
                anchor_offsets,
                is_duplicate,
                min_length,
            )
            repeats = pa.record_batch(
                {
                    "places": batch["places"],
                    "first": first[context_ids],
                    "last": last[context_ids],
                }
            )
            yield repeats.filter(last[context_ids] >= 0)

    return (
        contexts.repartition("seed")
        .sortWithinPartitions("seed")
        .mapInArrow(find_partition_repeats, _REPEATS_SCHEMA)
    )


def _rebatch_by_seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``seed`` so that no seed is split across batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_run_starts(combined["seed"].to_numpy())[-1]
        pending = [combined.slice(last_group_start)]
        if last_group_start:
            yield combined.slice(0, last_group_start)
    yield from pending


def _find_repeat_starts(
    data: np.ndarray,
    offsets: np.ndarray,
    anchor_offsets: np.ndarray,
    is_duplicate: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last start of a repeated substring per distinct context; last is -1 if there is none.

    Two substrings that start ``left_length`` bytes before their anchors are equal if their contexts match for that many
    bytes backwards and for the remaining bytes forwards, i.e. if they share a prefix group in both sort orders.
    """
    padded = np.pad(data, min_length)
    windows = sliding_window_view(padded, min_length)
    anchors = offsets[:-1] + anchor_offsets
    backwards = _ranks_and_lcp(windows[anchors, ::-1])
    forwards = _ranks_and_lcp(windows[anchors + min_length])
    max_starts = np.diff(offsets) - min_length
    first = np.where(is_duplicate, 0, min_length)
    last = np.where(is_duplicate, max_starts, -1)
    for left_length in range(min_length - MAX_SEED_BYTES + 1):
        candidates = np.flatnonzero(
            (anchor_offsets - max_starts <= left_length)
            & (left_length <= anchor_offsets)
        )
        group_ids = (
            _prefix_group_ids(*backwards, left_length)[candidates]
            * (len(anchor_offsets) + 1)
            + _prefix_group_ids(*forwards, min_length - left_length)[candidates]
        )
        _, inverse, counts = np.unique(
            group_ids, return_inverse=True, return_counts=True
        )
        matched = candidates[counts[inverse] > 1]
        first[matched], last[matched] = np.minimum(
            first[matched], anchor_offsets[matched] - left_length
        ), np.maximum(last[matched], anchor_offsets[matched] - left_length)
    return first.astype(np.int32), last.astype(np.int32)


def _ranks_and_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and, by rank, its longest common prefix (LCP) length with the previous row."""
    strings = np.ascontiguousarray(strings)
    order = np.argsort(strings.view(f"S{strings.shape[1]}").ravel())
    mismatches = np.pad(
        strings[order[1:]] != strings[order[:-1]],
        ((1, 0), (0, 1)),
        constant_values=True,
    )
    return np.argsort(order), mismatches.argmax(axis=1)


def _prefix_group_ids(
    ranks: np.ndarray, lcp: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Assign the same group id to rows that share their first ``prefix_length`` bytes."""
    return np.cumsum(lcp < prefix_length)[ranks]


def _find_repeats_by_counting(contexts: DataFrame, min_length: int) -> DataFrame:
    """Compute the result of :func:`_find_repeats_by_sorting` for any group size, at the cost of a row per substring."""
    context_hash = F.unhex(F.sha2("context", 256)).alias("name")
    context_counts = (
        contexts.groupBy("context")
        .agg(F.sum(F.size("places")).alias("copies"))
        .select("*", context_hash)
    )
    substrings = context_counts.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.length("context") - min_length)).alias(
            "start"
        ),
    )
    substring_hash = F.unhex(
        F.sha2(F.col("context").substr(F.col("start") + 1, F.lit(min_length)), 256)
    )
    # A substring that occurs once has a single row, so the aggregate recovers its location without a join.
    substring_counts = substrings.groupBy(substring_hash).agg(
        F.sum("copies").alias("copies"), F.min(F.struct("name", "start")).alias("one")
    )
    singletons = (
        substring_counts.filter("copies = 1")
        .groupBy("one.name")
        .agg(F.collect_list("one.start").alias("single"))
    )
    all_starts = F.sequence(F.lit(0), F.col("length") - min_length)
    repeated_starts = F.coalesce(F.array_except(all_starts, "single"), all_starts)
    joined = lookup_join(
        contexts.select(context_hash, "places", F.length("context").alias("length")),
        singletons,
        "name",
    )
    return joined.select(
        "places",
        F.array_min(repeated_starts).alias("first"),
        F.array_max(repeated_starts).alias("last"),
    ).dropna()


def _merge_removal_spans(repeats: DataFrame, min_length: int) -> DataFrame:
    """Merge overlapping or adjacent removal spans and return their ``starts`` and ``ends`` per document.

    All substrings of a context overlap, so its repeated substrings form a single span. Sorting spans by start also
    sorts them by end, because no substring belongs to two contexts.
    """
    spans = repeats.select(F.inline("places"), "first", "last").select(
        "doc_id",
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("last") + min_length).alias("end"),
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    is_merged_start = F.coalesce(
        F.lag("end").over(doc_window) < F.col("start"), F.lit(True)
    )
    is_merged_end = F.coalesce(
        F.lead("start").over(doc_window) > F.col("end"), F.lit(True)
    )
    boundaries = spans.withColumns(
        {
            "start": F.when(is_merged_start, F.col("start")),
            "end": F.when(is_merged_end, F.col("end")),
        }
    )
    agg_exprs = (
        F.sort_array(F.collect_list(column)).alias(f"{column}s")
        for column in ("start", "end")
    )
    return (
        boundaries.dropna("all", subset=["start", "end"])
        .groupBy("doc_id")
        .agg(*agg_exprs)
    )
