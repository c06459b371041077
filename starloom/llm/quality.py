"""Quality selection by importance resampling.

Two bag-of-n-grams models over hashed unigrams and bigrams are fitted, one to the target documents and one to
the raw corpus. A document's importance weight is its likelihood ratio under the two. Taking the top k after
adding Gumbel noise to the log weights samples k documents without replacement, in proportion to their weights.
A second likelihood ratio, in ``toxic_words``, then filters out sampled documents that are well written but toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    WHITESPACE,
    blocks,
    to_byte_buffer,
    combine,
    split_words,
    segment_sums,
)
from starloom.llm.documents import join_to_documents, select_texts
from starloom.llm.toxic_words import ToxicWordModel, fit_toxic_words
from starloom.llm.workspace import workspace
from starloom.operators.ordered import number_rows
from starloom.sources.scratch import materialize, materialize_with_count

BUCKET_BITS = 16

# Smoothing count added to every bucket of both models, at the target's scale, to limit the effect of rare n-grams.
PRIOR_COUNT = 50

_BUCKETS = 1 << BUCKET_BITS

# Tokens are runs of letters and digits (class 1) or of punctuation (class 2). Case is preserved.
_TOKEN_CLASSES = bytes(
    0 if byte in WHITESPACE else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)
_START, _DITTO = np.uint64(1), np.uint64(2)


def fit_log_ratios(docs: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """Compute the log ratio of each n-gram bucket's probability in the target documents to that in all documents.

    Counts for both models are collected in a single pass. If there is no target text, all log ratios are 0.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, _BUCKETS), np.int64)
        for block in blocks(batches, 1 << 20):
            buckets, bounds = _ngram_buckets(block["text"])
            is_target = np.repeat(
                block["wanted"].is_valid().to_numpy(zero_copy_only=False),
                np.diff(bounds),
            )
            raw_counts += np.bincount(buckets, minlength=_BUCKETS)
            target_counts += np.bincount(buckets[is_target], minlength=_BUCKETS)
        seen = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {"bucket": seen, "raw": raw_counts[seen], "target": target_counts[seen]}
        )

    flagged_docs = join_to_documents(
        select_texts(docs),
        target_ids.select("doc_id", F.lit(True).alias("wanted")).distinct(),
    )
    bucket_counts = (
        flagged_docs.mapInArrow(count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .sum("raw", "target")
    )
    buckets, raw_counts, target_counts = (
        column.to_numpy() for column in bucket_counts.toArrow().columns
    )
    log_ratios = np.zeros(_BUCKETS)
    log_ratios[buckets] = np.log(
        (target_counts + PRIOR_COUNT)
        / (raw_counts / raw_counts.sum() * target_counts.sum() + PRIOR_COUNT)
    )
    return log_ratios


def importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, toxicity_model: ToxicWordModel
) -> DataFrame:
    """Compute each row's ``log_weight`` (the sum of its n-gram log ratios) and ``toxic`` flag."""
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        (log_ratios, vars(toxicity_model))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = broadcast_models.value[0]
        model = ToxicWordModel(**broadcast_models.value[1])
        for block in blocks(batches):
            buckets, bounds = _ngram_buckets(block["text"])
            weights = segment_sums(ratios.take(buckets), bounds)
            is_toxic = model.log_odds(block["text"]) > 0
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "log_weight": weights, "toxic": is_toxic}
            )

    return select_texts(docs).mapInArrow(
        score_partition, "doc_id long, log_weight double, toxic boolean"
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Sample by ``log_weight`` without replacement, adding each ``doc_id``'s ``rank`` and marking the top ``k`` as ``kept``.

    The noise is a hash of the id and the seed, so the sample is deterministic under repartitioning and task retries.
    Ties are broken by ascending id.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5) / (
        1 << 52
    )
    sort_key = F.log(-F.log(uniform)) - F.col("log_weight")
    ranked = number_rows(
        weights.withColumn("arrival", sort_key), ["arrival", "doc_id"], "rank"
    )
    return ranked.drop("arrival").withColumn("kept", F.col("rank") <= k)


def select_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    fraction: float | None = None,
    seed: int = 0,
    reject_toxic: bool = True,
) -> DataFrame:
    """Sample a ``fraction`` of the documents, favouring high-quality text. Returns ``log_weight``, ``rank`` and ``kept``.

    ``labels`` holds 0/1 ``quality`` and ``toxic`` flags for some documents. The target set has quality 1 and is not
    flagged toxic. Conflicting labels resolve to the worst value, and nulls are ignored. ``fraction`` defaults to the
    proportion of this corpus's labelled documents with quality 1, or to 1 if there are no labels. A document is
    ``toxic`` if its words are closer to those of the flagged documents, and with ``reject_toxic`` it is never kept.
    Labels are used only for training: labelled documents are scored on their text like any other.

    Returns one row per ``doc_id``. Duplicate rows all count in training but are sampled once. Null or blank text
    is not toxic and has log weight 0, which ranks it below text that resembles the target and above text that
    does not.
    """
    with workspace(docs.sparkSession) as persist_result:
        worst_label_aggs = F.min(F.col("quality").cast("int")).alias("quality"), F.max(
            F.col("toxic").cast("int")
        ).alias("toxic")
        resolved_labels = materialize(labels.groupBy("doc_id").agg(*worst_label_aggs))
        log_ratios = fit_log_ratios(
            docs,
            resolved_labels.filter(
                (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
            ),
        )
        weights = importance_weights(
            docs, log_ratios, fit_toxic_words(docs, resolved_labels)
        ).groupBy("doc_id")
        weights = weights.agg(
            F.min("log_weight").alias("log_weight"), F.bool_or("toxic").alias("toxic")
        )
        weights, doc_count = materialize_with_count(weights)
        if fraction is None:
            fraction = (
                resolved_labels.join(weights, "doc_id", "semi")
                .agg(F.coalesce(F.avg("quality"), F.lit(1.0)))
                .first()[0]
            )
        ranked = gumbel_top_k(weights, round(fraction * doc_count), seed)
        return persist_result(
            ranked.withColumn("kept", F.col("kept") & ~F.col("toxic"))
            if reject_toxic
            else ranked
        )


def _ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each token and the bigram ending at it, and the offsets that delimit each text.

    A word that repeats the previous word is replaced by the ``_DITTO`` token, so all such repeats share one feature.
    """
    data, offsets = to_byte_buffer(texts)
    words = split_words(data, offsets, _TOKEN_CLASSES)
    tokens = words.hashes.copy()
    text_ids = np.repeat(np.arange(len(texts)), words.counts)
    alnum_indices = np.flatnonzero(
        np.frombuffer(_TOKEN_CLASSES, np.uint8)[data[words.starts]] == 1
    )
    curr_indices = alnum_indices[1:]
    prev_indices = alnum_indices[:-1]
    tokens[
        curr_indices[
            (tokens[curr_indices] == tokens[prev_indices])
            & (text_ids[curr_indices] == text_ids[prev_indices])
        ]
    ] = _DITTO
    prev_tokens = np.roll(tokens, 1)
    prev_tokens[words.bounds[:-1][words.counts > 0]] = _START
    hashes = np.stack([tokens, combine(prev_tokens, tokens)], axis=1).ravel()
    return (hashes >> (64 - BUCKET_BITS)).view(np.int64), 2 * words.bounds
