"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a binary codeword. For each bit, a naive Bayes classifier over hashed byte n-grams separates
the languages that set it from those that do not. Codewords differ in many bits, so a few bit errors are tolerated.
Decoding is loss-weighted: each bit's contribution is weighted by its accuracy on the candidate language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import blocks, to_byte_buffer, sliding_uint64, segment_sums
from starloom.llm.documents import select_texts

UNDETERMINED = "und"
ORDERS = (2, 3, 4)
BUCKET_BITS = 16

# Caps the model at 64 MB: it has fewer bit classifiers than this, each with 2 ** BUCKET_BITS weights.
MAX_LANGUAGES = 256

_BUCKETS = 1 << BUCKET_BITS
_SMOOTHING = 0.02
_PRIOR_NGRAMS = 12
_SHARPNESS = 4.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language identifier. ``codewords`` (+1/-1) and ``reliability`` have one row per language."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each bit classifier's margin per text: near +1 or -1 for long monolingual text, nearer 0 if short."""
        ngrams, offsets = _ngram_buckets(texts)
        sums = np.zeros((len(texts), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            sums[:, bit] = segment_sums(
                sum(weights.take(buckets) for buckets in ngrams), offsets
            )
        return sums / (len(ORDERS) * np.diff(offsets) + _PRIOR_NGRAMS)[:, None]

    def shares(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to language scores via a softmax over negative weighted exponential losses. Rows sum to 1."""
        positive_weights, negative_weights = (
            self.reliability * (self.codewords == sign) for sign in (1, -1)
        )
        margins = margins.clip(-2, 2)
        losses = (
            np.exp(-margins) @ positive_weights.T + np.exp(margins) @ negative_weights.T
        )
        scores = np.exp(_SHARPNESS * (losses.min(axis=1, keepdims=True) - losses))
        return scores / scores.sum(axis=1, keepdims=True)


def codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix in which any two rows differ in at least half of their bits.

    Up to five languages use an exhaustive code, with one bit per binary split. Larger sets use Hadamard matrix rows.
    """
    rows = np.arange(n_languages)[:, None]
    if n_languages <= 5:
        return 1 - 2 * (np.arange(1, 1 << max(n_languages - 1, 0)) >> rows & 1)
    return 1 - 2 * (
        np.bitwise_count(
            np.arange(1, 1 << (n_languages - 1).bit_length()) & rows
        ).astype(int)
        & 1
    )


def train_identifier(
    docs: DataFrame, calibration_rows: int = 2000
) -> LanguageIdentifier:
    """Train a language identifier on documents with a non-null ``lang`` and at least one letter in ``text``.

    N-grams are counted over all such documents, including duplicates. Bit reliability is estimated on a sample
    of about ``calibration_rows`` documents per language.
    """
    examples = select_texts(docs, F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    doc_counts = dict(examples.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The documents have more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(doc_counts))
    code_matrix = codewords(len(languages))
    weights = np.zeros((code_matrix.shape[1], _BUCKETS + 1), np.float32)
    if len(languages) < 2:
        return LanguageIdentifier(
            languages, code_matrix, weights, np.ones(code_matrix.shape)
        )
    frequencies = _ngram_frequencies(examples, languages)
    weights[:, :_BUCKETS] = [
        _bit_weights(frequencies, column > 0) for column in code_matrix.T
    ]
    model = LanguageIdentifier(
        languages, code_matrix, weights, np.ones(code_matrix.shape)
    )
    doc_count = F.map_from_arrays(
        F.lit(list(doc_counts)), F.lit(list(doc_counts.values()))
    )[F.col("lang")]
    sample = examples.filter(F.pmod(F.xxhash64("doc_id"), doc_count) < calibration_rows)
    return replace(model, reliability=_estimate_bit_reliability(model, sample))


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, min_score_gap: float = 0.5
) -> DataFrame:
    """Return each document's ``lang_pred``, its ``score`` from 0 to 1, the ``runner_up`` and an ``ambiguous`` flag.

    Predictions use the full text and no other features. A prediction is ambiguous if the top two scores differ by
    less than ``min_score_gap``; ties are broken alphabetically. If the text is null or has no letters, or the model
    has no languages, the result is ``und`` with score 0 and is flagged ambiguous. Duplicate rows are each classified.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        identifier = LanguageIdentifier(**broadcast_model.value)
        labels = pa.array([*identifier.languages, None, None], pa.string())
        for block in blocks(batches):
            # Two sentinel columns represent "no language" and "no runner-up".
            scores = np.zeros((len(block), len(labels)))
            if identifier.languages:
                has_letter = block["lettered"].to_numpy(zero_copy_only=False)[:, None]
                scores[:, :-2] = np.where(
                    has_letter,
                    identifier.shares(identifier.margins(block["text"])).round(9),
                    -1,
                )
            ranking = np.argsort(-scores, axis=1, kind="stable")[:, :2]
            top_score, runner_up_score = np.take_along_axis(scores, ranking, axis=1).T
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "lang_pred": labels.take(ranking[:, 0]).fill_null(UNDETERMINED),
                    "score": top_score,
                    "runner_up": labels.take(ranking[:, 1]),
                    "ambiguous": top_score - runner_up_score < min_score_gap,
                }
            )

    schema = "doc_id long, lang_pred string, score double, runner_up string, ambiguous boolean"
    return (
        select_texts(docs)
        .withColumn("lettered", _has_letter())
        .mapInArrow(predict_partition, schema)
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _ngram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the n-gram at each byte to a bucket, per order. N-grams that cross a text boundary get a sentinel bucket."""
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    byte_windows = sliding_uint64(data).astype(np.uint32)
    ngrams = []
    for order in ORDERS:
        hashes = (byte_windows & np.uint32((1 << 8 * order) - 1)) * np.uint32(
            0x9E3779B1
        )
        buckets = (hashes >> (32 - BUCKET_BITS)).astype(np.intp)
        for bytes_from_end in range(1, order):
            buckets[np.maximum(offsets[1:] - bytes_from_end, offsets[:-1])] = _BUCKETS
        ngrams.append(buckets)
    return ngrams, offsets


def _ngram_frequencies(examples: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Compute each language's distribution over hash buckets, pre-aggregating per partition to avoid language skew."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _BUCKETS), np.int64)
        for block in blocks(batches, 1 << 21):
            for language in block["lang"].unique():
                ngrams, _ = _ngram_buckets(
                    block["text"].filter(pc.equal(block["lang"], language))
                )
                for buckets in ngrams:
                    counts[languages.index(language.as_py())] += np.bincount(
                        buckets, minlength=_BUCKETS + 1
                    )[:-1]
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "count": counts.flat[nonzero_cells]}
        )

    partial_counts = examples.select("lang", "text").mapInArrow(
        count_partition, "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), _BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts / counts.sum(axis=1, keepdims=True)


def _bit_weights(frequencies: np.ndarray, is_set: np.ndarray) -> np.ndarray:
    """Compute one bit's log odds, shifted and scaled so the two classes' closest languages average +1 and -1."""
    positive_freqs, negative_freqs = (
        frequencies[mask].mean(axis=0) + _SMOOTHING / _BUCKETS
        for mask in (is_set, ~is_set)
    )
    log_odds = np.log(positive_freqs / negative_freqs)
    means = frequencies @ log_odds
    min_positive = means[is_set].min()
    max_negative = means[~is_set].max()
    return (log_odds - (min_positive + max_negative) / 2) / max(
        (min_positive - max_negative) / 2, 0.01
    )


def _estimate_bit_reliability(
    model: LanguageIdentifier, sample: DataFrame
) -> np.ndarray:
    """Estimate each bit classifier's accuracy per language, normalised so each language's weights sum to 1."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(vars(model))

    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = LanguageIdentifier(**broadcast_model.value)
        correct_counts = np.zeros(identifier.codewords.shape, np.int64)
        for block in blocks(batches):
            label_indices = pc.index_in(
                block["lang"], pa.array(identifier.languages)
            ).to_numpy()
            np.add.at(
                correct_counts,
                label_indices,
                identifier.margins(block["text"]) * identifier.codewords[label_indices]
                > 0,
            )
        yield pa.record_batch(
            {"cell": np.arange(correct_counts.size), "count": correct_counts.ravel()}
        )

    totals = (
        sample.mapInArrow(count_correct, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    correct_counts = np.ones(model.codewords.shape)
    correct_counts.flat[totals[0].to_numpy()] += totals[1].to_numpy()
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)
