"""Cross-document line deduplication, which removes boilerplate such as menus, footers and licence notices.

Two Bloom filters track the line hashes seen at least once and at least twice. Each task builds its own pair, and
the pairs are merged segment by segment. Only lines that match the twice-seen filter are shuffled. These candidates
are compared by their text, so false positives affect the cost but never the result.

For a very large corpus, a single pair of filters would be too large to broadcast, or so saturated that every line
matches. In that case the hashes are partitioned across as many pairs as needed and shuffled to the filters instead.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import zero_if_null, total
from starloom.llm.arrays import (
    WHITESPACE,
    rows_to_binary,
    blocks,
    to_byte_buffer,
    hash_spans,
)
from starloom.llm.documents import (
    join_to_documents,
    select_texts,
    document_struct,
    with_text,
)
from starloom.llm.workspace import workspace
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import materialize

BITS_PER_LINE = 16

# At this size the false positive rate is about one in six. Filters are never loaded beyond it.
MIN_BITS_PER_LINE = 2

_PROBES = 4
_SEGMENT_WORDS = 1 << 13
_SEGMENT_BYTES = 8 * _SEGMENT_WORDS
_KEYED_LINE_SCHEMA = "doc_id long, line int, key string"


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 10, max_filter_bytes: int = 64 << 20
) -> DataFrame:
    """Deduplicate lines across documents.

    Returns ``doc_id``, the original line count ``n_lines``, ``n_dropped``, and ``document``, which is the input row
    with the duplicate lines removed from its text.

    A line's key is the line trimmed of ASCII whitespace, with A-Z lower-cased. If a key of at least ``min_length``
    code points appears in several documents, only its occurrences in the smallest ``doc_id`` are kept. A null or
    empty text counts as one empty line and is left unchanged. A text that loses every line becomes empty.
    Duplicate rows are treated as one document, and each receives its result.

    ``max_filter_bytes`` limits the size of each Bloom filter, and therefore the broadcast size and per-task memory.
    A corpus that would saturate one filter is partitioned across several, with the same result.
    """
    texts = select_texts(docs)
    with workspace(docs.sparkSession) as persist_result:
        candidates = materialize(
            find_candidate_lines(texts, min_length, max_filter_bytes)
        )
        id_ranges = candidates.groupBy("key").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        duplicates = lookup_join(
            candidates, id_ranges.filter("first < last"), "key", "inner"
        ).filter("doc_id > first")
        dropped_lines = persist_result(
            duplicates.groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))
        )

    joined = join_to_documents(
        select_texts(docs, document_struct()), dropped_lines
    ).withColumn("lines", F.split("text", "\n"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    return joined.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        zero_if_null(F.array_size("dropped")).cast("long").alias("n_dropped"),
        with_text(deduplicated_text),
    )


def find_candidate_lines(
    texts: DataFrame, min_length: int, max_filter_bytes: int
) -> DataFrame:
    """Return the ``doc_id``, ``line`` number and ``key`` of every line with a duplicate key, plus false positives."""
    num_lines = texts.agg(
        total(
            F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1
        )
    ).first()[0]
    target_segments = max(1, math.ceil(num_lines * BITS_PER_LINE / 8 / _SEGMENT_BYTES))
    num_segments = min(target_segments, max(1, max_filter_bytes // _SEGMENT_BYTES))
    if 8 * num_segments * _SEGMENT_BYTES >= MIN_BITS_PER_LINE * num_lines:
        return _find_candidates_broadcast(texts, min_length, num_segments)
    return _find_candidates_partitioned(
        texts, min_length, num_segments, math.ceil(target_segments / num_segments)
    )


def _find_candidates_broadcast(
    texts: DataFrame, min_length: int, num_segments: int
) -> DataFrame:
    """Find candidate lines by broadcasting the twice-seen Bloom filter."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        _build_twice_seen_filter(texts, min_length, num_segments)
    )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            keyed_lines, hashes = _extract_keyed_lines(block, min_length)
            word_indices, masks = _bloom_positions(hashes, len(broadcast_filter.value))
            yield keyed_lines.filter(
                broadcast_filter.value[word_indices] & masks == masks
            )

    return texts.mapInArrow(filter_candidates, _KEYED_LINE_SCHEMA)


def _find_candidates_partitioned(
    texts: DataFrame, min_length: int, num_segments: int, num_partitions: int
) -> DataFrame:
    """Find candidate lines using one pair of Bloom filters per hash partition.

    Hashes seen twice are joined back to their documents. Each batch emits a hash at most twice, so a very common
    line does not skew its partition.
    """

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            keyed_lines, hashes = _extract_keyed_lines(block, min_length)
            yield pa.record_batch(
                {"doc_id": keyed_lines["doc_id"], "hash": hashes.view(np.int64)}
            )

    def cap_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = np.unique(batch["hash"].to_numpy(), return_counts=True)
            yield pa.record_batch({"hash": np.repeat(hashes, np.minimum(counts, 2))})

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = np.zeros((2, num_segments * _SEGMENT_WORDS), np.uint64)
        for batch in batches:
            yield pa.record_batch(
                {
                    "hash": _add_to_bloom_filters(
                        filters, batch["hash"].to_numpy().view(np.uint64)
                    ).view(np.int64)
                }
            )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            keyed_lines, hashes = _extract_keyed_lines(block, min_length)
            yield keyed_lines.filter(
                np.isin(hashes.view(np.int64), block["suspected"].flatten().to_numpy())
            )

    line_hashes = materialize(texts.mapInArrow(hash_lines, "doc_id long, hash long"))
    partitioned = (
        line_hashes.select("hash")
        .mapInArrow(cap_duplicates, "hash long")
        .repartition(num_partitions, "hash")
    )
    matched = lookup_join(
        line_hashes,
        partitioned.mapInArrow(find_duplicates, "hash long").distinct(),
        "hash",
        "semi",
    )
    candidate_hashes = matched.groupBy("doc_id").agg(
        F.collect_set("hash").alias("suspected")
    )
    return join_to_documents(texts, candidate_hashes, "inner").mapInArrow(
        filter_candidates, _KEYED_LINE_SCHEMA
    )


def _add_to_bloom_filters(filters: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Update the once-seen and twice-seen filters in place, and return the hashes added to the latter."""
    seen_once, seen_twice = filters
    hashes, counts = np.unique(hashes, return_counts=True)
    word_indices, masks = _bloom_positions(hashes, len(seen_once))
    is_candidate = (counts > 1) | (seen_once[word_indices] & masks == masks)
    np.bitwise_or.at(seen_twice, word_indices[is_candidate], masks[is_candidate])
    np.bitwise_or.at(seen_once, word_indices, masks)
    return hashes[is_candidate]


def _build_twice_seen_filter(
    texts: DataFrame, min_length: int, num_segments: int
) -> np.ndarray:
    """Build the twice-seen Bloom filter for the whole corpus."""

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = np.zeros((2, num_segments * _SEGMENT_WORDS), np.uint64)
        for block in blocks(batches):
            _add_to_bloom_filters(filters, _extract_keyed_lines(block, min_length)[1])
        for segment_id, pair in enumerate(np.split(filters, num_segments, axis=1)):
            if pair.any():
                yield pa.record_batch(
                    {
                        "segment": [segment_id],
                        "filters": rows_to_binary(pair.reshape(1, -1)),
                    }
                )

    def merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = defaultdict(lambda: np.zeros((2, _SEGMENT_WORDS), np.uint64))
        for batch in batches:
            for segment_id, pair in zip(batch["segment"].to_pylist(), batch["filters"]):
                seen_once, seen_twice = merged[segment_id]
                partial_once, partial_twice = np.frombuffer(
                    pair.as_py(), np.uint64
                ).reshape(2, -1)
                seen_twice |= partial_twice | (seen_once & partial_once)
                seen_once |= partial_once
        for segment_id, pair in merged.items():
            yield pa.record_batch(
                {"segment": [segment_id], "filters": rows_to_binary(pair[1:])}
            )

    schema = "segment long, filters binary"
    bloom_filter = np.zeros((num_segments, _SEGMENT_WORDS), np.uint64)
    for segment_id, words in (
        texts.mapInArrow(build_filters, schema)
        .repartition("segment")
        .mapInArrow(merge_filters, schema)
        .collect()
    ):
        bloom_filter[segment_id] = np.frombuffer(words, np.uint64)
    return bloom_filter.ravel()


def _extract_keyed_lines(
    block: pa.RecordBatch, min_length: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the lines long enough to be deduplicated, and the hashes of their keys."""
    lines = pc.split_pattern(block["text"], "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITESPACE.decode()))
    eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= max(min_length, 1))
    rows = lines.value_parent_indices().to_numpy()[eligible]
    line_numbers = (eligible - lines.offsets.to_numpy()[rows]).astype(np.int32)
    keyed_lines = pa.record_batch(
        {
            "doc_id": block["doc_id"].take(rows),
            "line": line_numbers,
            "key": keys.take(eligible),
        }
    )
    data, offsets = to_byte_buffer(keyed_lines["key"])
    return keyed_lines, hash_spans(data, offsets[:-1], offsets[1:])


def _bloom_positions(
    hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and bit mask. All its bits lie in one word, so a lookup is one memory access."""
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> 6 * probe & 63) for probe in range(_PROBES)]
    )
    return ((hashes >> 6 * _PROBES) % num_words).astype(np.intp), masks
