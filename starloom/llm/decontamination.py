"""Detect and remove benchmark contamination in a training corpus.

The benchmark's word windows (n-grams) are hashed and broadcast. Each task computes rolling hashes over its documents,
probes the index and verifies each candidate's words, which avoids shuffling documents and rules out hash collisions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.arrays import (
    GOLDEN,
    Words,
    blocks,
    to_byte_buffer,
    concat_ranges,
    split_words,
)
from starloom.llm.documents import (
    join_to_documents,
    select_texts,
    document_struct,
    with_text,
    remove_spans,
)

MAX_PART_BYTES = 8 << 20

# Words are runs of digits, lowercase ASCII letters and non-ASCII bytes.
_WORD_BYTES = bytes(
    byte > 127 or chr(byte).isdigit() or chr(byte).islower() for byte in range(256)
)
_NON_WORD_TO_SPACE = bytes(
    byte if _WORD_BYTES[byte] else ord(" ") for byte in range(256)
)

_MATCH_SCHEMA = "doc_id long, n_words long, n_hit long, item_ids array<string>, starts array<int>, ends array<int>"

# (row index, index of the first matched word, word count, matching benchmark item IDs)
_Hit = tuple[int, int, int, frozenset]


@dataclass(frozen=True)
class _WindowIndex:
    """Benchmark windows sorted by hash, each stored as an item index and a byte range in ``text``."""

    item_ids: list[str | None]
    text: bytes
    lengths: frozenset[int]
    hashes: np.ndarray
    places: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, items: Sequence[tuple[str | None, str]], window: int) -> _WindowIndex:
        normalised = [
            b" ".join(text.encode().lower().translate(_NON_WORD_TO_SPACE).split())
            for _, text in items
        ]
        data, offsets = to_byte_buffer(pa.array(normalised, pa.binary()))
        words = split_words(data, offsets)
        window_sizes = np.minimum(words.counts, window)
        lengths = frozenset(window_sizes[window_sizes > 0].tolist())
        hashes = [np.empty(0, np.uint64)]
        locations = [np.empty((0, 3), np.int32)]
        for length, window_hashes in _rolling_hashes(words, lengths):
            item_indices = np.flatnonzero(window_sizes == length)
            counts = words.counts[item_indices] - length + 1
            starts = concat_ranges(words.bounds[item_indices], counts)
            hashes.append(window_hashes[starts])
            locations.append(
                np.c_[
                    np.repeat(item_indices, counts),
                    words.starts[starts],
                    words.ends[starts + length - 1],
                ]
            )
        hashes = np.concatenate(hashes)
        locations = np.concatenate(locations, dtype=np.int32)
        occupied = np.zeros(8 << len(hashes).bit_length(), bool)
        occupied[hashes & (len(occupied) - 1)] = True
        order = np.argsort(hashes)
        return cls(
            [item_id for item_id, _ in items],
            data.tobytes(),
            lengths,
            hashes[order],
            locations[order],
            occupied,
        )

    def occurrences(self, data: np.ndarray, words: Words) -> Iterator[_Hit]:
        """Yield every occurrence of an indexed window in the texts."""
        spaced_text = data.tobytes().translate(_NON_WORD_TO_SPACE)
        item_ids_by_ngram = {}
        for length, window_hashes in _rolling_hashes(words, self.lengths):
            starts = np.flatnonzero(
                self.occupied[(window_hashes & (len(self.occupied) - 1)).view(np.int64)]
            )
            low, high = (
                np.searchsorted(self.hashes, window_hashes[starts], side)
                for side in ("left", "right")
            )
            rows = np.searchsorted(words.bounds, starts, "right") - 1
            is_candidate = (low < high) & (starts + length <= words.bounds[rows + 1])
            for row, first_word, start, stop in np.c_[rows, starts, low, high][
                is_candidate
            ].tolist():
                ngram = b" ".join(
                    spaced_text[
                        words.starts[first_word] : words.ends[first_word + length - 1]
                    ].split()
                )
                if ngram not in item_ids_by_ngram:
                    locations = self.places[start:stop].tolist()
                    matching_items = (
                        item
                        for item, left, right in locations
                        if self.text[left:right] == ngram
                    )
                    item_ids_by_ngram[ngram] = frozenset(
                        self.item_ids[item] for item in matching_items
                    )
                if item_ids_by_ngram[ngram]:
                    yield row, first_word, length, item_ids_by_ngram[ngram]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Report each document's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Matching ignores ASCII
    case and punctuation. ``n_words`` is the document's word count and ``n_hit`` counts the words covered by a
    matching window. ``starts`` and ``ends`` hold the UTF-8 byte offsets of each run of matched words, and
    ``item_ids`` lists the distinct matching items as sorted strings. A document is ``contaminated`` if it has a
    match and at least ``min_percent`` percent of its words are matched.

    Null or empty text has no words in either input. Items with a null ID still match but are not listed. Duplicate
    documents each produce a row. Each broadcast covers at most ``max_part_bytes`` of benchmark text, or a single
    oversized item; a larger benchmark is split into chunks, with one pass over the documents per chunk.
    """
    return _scan_for_matches(docs, benchmark, window, max_part_bytes).withColumn(
        "contaminated", _is_contaminated(min_percent)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest, preserving all columns.

    A ``min_percent`` of 0 drops every document with a match; a value over 100 only removes spans. Unmatched documents
    are unchanged, even if their text is null or invalid UTF-8. Input rows are passed through the scan, so a
    single-chunk benchmark needs one pass and no join, regardless of how many documents match.
    """
    # Valid UTF-8 text is identical to the scanned text, so blank it in the struct to avoid carrying two copies.
    document = document_struct().withField(
        "text", F.when(F.is_valid_utf8("text"), "").otherwise(F.col("text"))
    )
    matches = _scan_for_matches(
        docs, benchmark, window, max_part_bytes, document.alias("document")
    )
    cleaned_text = remove_spans(F.col("text"), F.col("starts"), F.col("ends")).cast(
        "string"
    )
    text = F.when((F.col("n_hit") > 0) | (F.col("document.text") == ""), cleaned_text)
    return (
        matches.filter(~_is_contaminated(min_percent))
        .select(with_text(text))
        .select("document.*")
    )


def _scan_for_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    max_part_bytes: int,
    *extra_cols: Column,
) -> DataFrame:
    """Scan the documents once per benchmark chunk. If ``extra_cols`` are given, also return them and the text."""
    texts = select_texts(docs)
    texts_with_extras = select_texts(docs, *extra_cols)
    matches = None
    for chunk, next_chunk in pairwise(
        chain(_chunk_benchmark(benchmark, max_part_bytes), [None])
    ):
        df, passthrough_cols = (
            (texts_with_extras, texts_with_extras.columns[1:])
            if extra_cols and next_chunk is None
            else (texts, [])
        )
        scan_input = (
            df
            if matches is None
            else join_to_documents(df, _aggregate_document_hits(matches))
        )
        matches = _scan(scan_input, _WindowIndex.of(chunk, window), passthrough_cols)
    return matches


def _is_contaminated(min_percent: int) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )


def _aggregate_document_hits(matches: DataFrame) -> DataFrame:
    hit = F.max(F.struct("item_ids", "starts", "ends")).alias("hit")
    return (
        matches.filter("n_hit > 0").groupBy("doc_id").agg(hit).select("doc_id", "hit.*")
    )


def _chunk_benchmark(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield benchmark items in size-limited chunks, or a single empty chunk if there are no items."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    chunk, chunk_bytes = [], 0
    for item_id, text in items.filter(F.col("text") != "").toLocalIterator():
        item_bytes = len(f"{item_id}{text}".encode())
        if chunk and chunk_bytes + item_bytes > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, text))
        chunk_bytes += item_bytes
    yield chunk


def _rolling_hashes(
    words: Words, lengths: frozenset[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length with the hashes of the windows starting at each word position."""
    window_hashes = words.hashes
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, window_hashes
        window_hashes = window_hashes[:-1] * GOLDEN + words.hashes[length:]


def _scan(
    texts: DataFrame, index: _WindowIndex, passthrough_cols: list[str]
) -> DataFrame:
    """Match texts against the index, merge in hits from earlier chunks, and preserve ``passthrough_cols``."""
    broadcast_index = texts.sparkSession.sparkContext.broadcast(vars(index))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = to_byte_buffer(pc.ascii_lower(block["text"]))
            words = split_words(data, offsets, _WORD_BYTES)
            hit_mask = np.zeros(len(words.starts), bool)
            item_sets_by_row = defaultdict(set)
            new_hits = _WindowIndex(**broadcast_index.value).occurrences(data, words)
            for row, first_word, length, item_ids in chain(
                _iter_previous_hits(block, offsets, words), new_hits
            ):
                hit_mask[first_word : first_word + length] = True
                item_sets_by_row[row].add(item_ids)
            matches = _build_match_batch(
                block, offsets, words, hit_mask, item_sets_by_row
            )
            yield pa.record_batch(
                matches.columns + block.select(passthrough_cols).columns,
                matches.schema.names + passthrough_cols,
            )

    return texts.mapInArrow(
        scan_partition,
        StructType(
            [
                *StructType.fromDDL(_MATCH_SCHEMA),
                *(texts.schema[name] for name in passthrough_cols),
            ]
        ),
    )


def _iter_previous_hits(
    block: pa.RecordBatch, offsets: np.ndarray, words: Words
) -> Iterator[_Hit]:
    if "starts" in block.schema.names:
        for row, previous_hits in enumerate(
            block.select(["item_ids", "starts", "ends"]).to_pylist()
        ):
            for span in zip(previous_hits["starts"] or [], previous_hits["ends"] or []):
                start, stop = np.searchsorted(
                    words.starts, np.minimum(offsets[row] + span, offsets[row + 1])
                )
                yield row, start, stop - start, frozenset(previous_hits["item_ids"])


def _build_match_batch(
    block: pa.RecordBatch,
    offsets: np.ndarray,
    words: Words,
    hit_mask: np.ndarray,
    item_sets_by_row: dict,
) -> pa.RecordBatch:
    hit_counts = np.zeros(len(block), np.int64)
    item_ids, starts, ends = ([[]] * len(block) for _ in range(3))
    for row, item_sets in item_sets_by_row.items():
        row_hits = hit_mask[words.bounds[row] : words.bounds[row + 1]]
        run_bounds = words.bounds[row] + np.flatnonzero(
            np.diff(row_hits, prepend=False, append=False)
        )
        hit_counts[row] = row_hits.sum()
        item_ids[row] = sorted(frozenset().union(*item_sets) - {None})
        starts[row] = (words.starts[run_bounds[::2]] - offsets[row]).tolist()
        ends[row] = (words.ends[run_bounds[1::2] - 1] - offsets[row]).tolist()
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "n_hit": hit_counts,
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
            "starts": pa.array(starts, pa.list_(pa.int32())),
            "ends": pa.array(ends, pa.list_(pa.int32())),
        }
    )
