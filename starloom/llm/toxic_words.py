"""The second likelihood ratio used in quality selection: toxic versus non-toxic text.

Fluent text with a few insults is as likely under the target model as clean text, so importance weighting cannot
filter it out. The two hashed unigram models here differ only in the *markers*, the words that predict the toxic label.
A marker raises a text's odds of being toxic and any other word lowers them slightly, so the marker rate decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import blocks, to_byte_buffer, split_words, segment_sums
from starloom.llm.documents import join_to_documents, select_texts
from starloom.llm.near_duplicates import near_duplicate_groups
from starloom.sources.scratch import materialize, scratch_scope

BUCKET_BITS = 20

# A marker must occur in at least MIN_DOC_FREQUENCY toxic documents after deduplication, and be at least MIN_RATIO
# times as frequent in toxic text as in clean text.
MIN_DOC_FREQUENCY = 5
MIN_RATIO = 10

_BUCKETS = 1 << BUCKET_BITS
_WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class ToxicWordModel:
    """A log-likelihood ratio per word bucket, plus the prior log odds (the score of a text with no words)."""

    log_ratios: np.ndarray
    log_prior: float = 0.0

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log odds of being toxic. Texts without a marker never score above 0."""
        buckets, offsets = _word_buckets(texts)
        return self.log_prior + segment_sums(self.log_ratios.take(buckets), offsets)


def fit_toxic_words(docs: DataFrame, labels: DataFrame) -> ToxicWordModel:
    """Fit the model on all documents whose ``toxic`` label is 0 or 1. ``labels`` must have one row per ``doc_id``.

    If either class has no words, the model has no markers and classifies nothing as toxic.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1)).select(
        "doc_id", (F.col("toxic") == 1).alias("flagged")
    )
    labelled = join_to_documents(select_texts(docs), labels, "inner")
    toxic_counts, clean_counts, doc_freq = _count_words(labelled)
    if not (toxic_counts.any() and clean_counts.any()):
        return ToxicWordModel(np.zeros(_BUCKETS))
    log_ratios = np.log(
        (toxic_counts + 0.5)
        / toxic_counts.sum()
        * clean_counts.sum()
        / (clean_counts + 0.5)
    )
    candidates = np.flatnonzero(
        (doc_freq >= MIN_DOC_FREQUENCY) & (log_ratios >= math.log(MIN_RATIO))
    )
    markers = _filter_by_doc_frequency(labelled.filter("flagged"), candidates)

    toxic_rest, clean_rest = (
        1 - counts[markers].sum() / (counts.sum() + 1)
        for counts in (toxic_counts, clean_counts)
    )
    weights = np.full(_BUCKETS, min(math.log(toxic_rest / clean_rest), 0.0))
    weights[markers] = log_ratios[markers]
    toxic_rate = labelled.agg(F.avg(F.col("flagged").cast("int"))).first()[0]
    return ToxicWordModel(weights, min(math.log(toxic_rate / (1 - toxic_rate)), 0.0))


def _count_words(labelled: DataFrame) -> np.ndarray:
    """Return each bucket's toxic word count, clean word count and document frequency in toxic texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic_counts, clean_counts, doc_freq = counts = np.zeros(
            (3, _BUCKETS), np.int64
        )
        for block in blocks(batches):
            buckets, offsets = _word_buckets(block["text"])
            row_ids = np.repeat(np.arange(len(block)), np.diff(offsets))
            is_toxic = block["flagged"].to_numpy(zero_copy_only=False)[row_ids]
            np.add.at(toxic_counts, buckets[is_toxic], 1)
            np.add.at(clean_counts, buckets[~is_toxic], 1)
            np.add.at(
                doc_freq,
                pc.unique((row_ids * _BUCKETS + buckets)[is_toxic]).to_numpy()
                % _BUCKETS,
                1,
            )
        for bucket_ids in np.array_split(np.flatnonzero(counts.any(axis=0)), 16):
            yield pa.record_batch(
                [bucket_ids, *counts[:, bucket_ids]],
                ["bucket", "flagged", "other", "holders"],
            )

    partial_counts = labelled.mapInArrow(
        count_partition, "bucket long, flagged long, other long, holders long"
    )
    buckets, *sums = (
        partial_counts.groupBy("bucket")
        .sum("flagged", "other", "holders")
        .toArrow()
        .columns
    )
    totals = np.zeros((3, _BUCKETS), np.int64)
    totals[:, buckets.to_numpy()] = [column.to_numpy() for column in sums]
    return totals


def _filter_by_doc_frequency(texts: DataFrame, candidates: np.ndarray) -> np.ndarray:
    """Return the candidates that still meet ``MIN_DOC_FREQUENCY`` when exact and near duplicates count once.

    A heavily duplicated toxic text turns all its rare words into candidates, but is only one piece of evidence.
    """

    def match_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_candidate = np.zeros(_BUCKETS, bool)
        is_candidate[candidates_bc.value] = True
        for block in blocks(batches):
            buckets, offsets = _word_buckets(block["text"])
            row_ids = np.repeat(np.arange(len(block)), np.diff(offsets))
            row_ids, buckets = np.divmod(
                np.unique((row_ids * _BUCKETS + buckets)[is_candidate[buckets]]),
                _BUCKETS,
            )
            yield pa.record_batch(
                {"bucket": buckets, "component_id": block["component_id"].take(row_ids)}
            )

    if not len(candidates):
        return candidates
    candidates_bc = texts.sparkSession.sparkContext.broadcast(candidates)
    with scratch_scope():
        texts = materialize(texts)
        duplicate_groups = (
            near_duplicate_groups(texts)
            .groupBy("doc_id")
            .agg(F.min("component_id").alias("component_id"))
        )
        matches = (
            join_to_documents(texts, duplicate_groups, "inner")
            .mapInArrow(match_candidates, "bucket long, component_id long")
            .distinct()
        )
        markers = (
            matches.groupBy("bucket")
            .count()
            .filter(F.col("count") >= MIN_DOC_FREQUENCY)
        )
        return markers.toArrow()["bucket"].to_numpy()


def _word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each ASCII-lowercased alphanumeric token, and the token offsets of the texts."""
    words = split_words(*to_byte_buffer(pc.ascii_lower(texts)), _WORD_BYTES)
    return (words.hashes >> (64 - BUCKET_BITS)).view(np.int64), words.bounds
