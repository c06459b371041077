"""An n-gram language model with Katz backoff, trained on a full corpus and stored in sharded tables.

    P(word | context) = discounted count(context, word) / count(context)     if that n-gram was seen,
                      = backoff(context) * P(word | shorter context)         otherwise.

Low counts use Good-Turing discounting. Backoff weights redistribute exactly the discounted probability mass over
words unseen in each context, so every context's probabilities sum to 1. The discounted mass of the empty context is
the out-of-vocabulary probability. The model is not pruned, and no table is broadcast or collected.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Each n-gram is keyed by a
64-bit hash combining the hashes of its *context* (all but its last token) and its *suffix* (all but its first).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import total
from starloom.llm.arrays import (
    GOLDEN,
    blocks,
    to_byte_buffer,
    combine,
    lengths_to_offsets,
    split_words,
    segment_sums,
)
from starloom.llm.documents import select_texts
from starloom.llm.parcels import (
    ColumnArrays,
    pack_by_shard,
    look_up,
    pack,
    assign_shards,
    sum_by_key,
    unpack,
)
from starloom.llm.workspace import BucketedTable, workspace
from starloom.session import create_local_dataframe

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# Bytes of text a task counts or scores at once. Using one shard per this many bytes keeps shards similarly small.
BLOCK_BYTES = 4 << 20

_END_TOKEN = ~GOLDEN
_TABLE_SCHEMA = "shard long, key binary, value binary, name string, order long"
_COUNTS_SCHEMA = "context binary, suffix binary, count binary"
_CONTEXT_SUMS = ("total", "freed", "covered")

# Hashes of frequent words repeat too far apart for the default codec to compress them.
_SPARK_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz model whose ``tables`` are partitioned by ``name`` and ``order`` and bucketed by ``shard``.

    The tables hold each n-gram's ``count`` and each context's ``backoff`` weight and ``total`` count. An n-gram's
    ``probability`` is its count, scaled by the ``discounts`` for its order, divided by that total. Probabilities are
    also stored for all but the highest order, to compute backoff weights. ``tokens`` is the number of training
    tokens and ``vocabulary`` is the number of distinct ones.
    """

    order: int
    shards: int
    tokens: int
    vocabulary: int
    discounts: Mapping[int, np.ndarray]
    tables: BucketedTable

    def close(self) -> None:
        """Remove the tables from the shared scratch space."""
        self.tables.close()


def good_turing_discounts(frequencies: Mapping[int, int]) -> np.ndarray:
    """Compute discount ratios for counts up to ``MAX_DISCOUNTED_COUNT + 1`` from the n-gram counts of counts.

    A count is left undiscounted if the frequencies are too irregular to give a ratio between 0 and 1.
    """
    count_of_counts = np.array(
        [frequencies.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)], float
    )
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (
            (MAX_DISCOUNTED_COUNT + 1) * count_of_counts[-1] / count_of_counts[1]
        )
        ratios = (
            (counts + 1)
            * count_of_counts[counts + 1]
            / (counts * count_of_counts[counts])
            - correction
        ) / (1 - correction)
    return np.r_[1, np.where((ratios > 0) & (ratios < 1), ratios, 1), 1]


def train_model(
    docs: DataFrame, order: int = 2, passes: int = 2, block_bytes: int = BLOCK_BYTES
) -> KatzModel:
    """Train a Katz backoff model on all n-grams of up to ``order`` tokens.

    Duplicate rows are each counted, and null or blank text is a single end token. Each of the ``passes`` over the
    corpus counts a fraction of the n-grams and needs proportionally less disk space.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    n_shards = max(
        1, math.ceil(texts.agg(total(F.octet_length("text"))).first()[0] / block_bytes)
    )
    tables = BucketedTable(
        create_local_dataframe(spark, [], _TABLE_SCHEMA), "shard", ["name", "order"]
    )
    first_pass, *remaining_passes = _count_ngrams(
        texts, order, n_shards, passes, block_bytes
    )
    with workspace(spark, _SPARK_CONF), closing(
        BucketedTable(first_pass, "block", ["order"])
    ) as counts:
        for pass_counts in remaining_passes:
            counts.append(pass_counts)
        agg_exprs = [
            F.sum("tokens"),
            F.sum("ngrams"),
            *(F.sum(F.get("frequencies", r)) for r in range(MAX_DISCOUNTED_COUNT + 2)),
        ]
        stats_by_order = {
            length: stats
            for length, *stats in counts.read()
            .groupBy("order")
            .agg(*agg_exprs)
            .collect()
        }
        discounts = dict.fromkeys(range(1, order + 1), good_turing_discounts({}))
        for length, (_, _, *frequencies) in sorted(stats_by_order.items()):
            ngrams = (
                counts.read()
                .where(F.col("order") == length)
                .select("block", "context", "suffix", "count")
            )
            discounts[length] = good_turing_discounts(dict(enumerate(frequencies)))
            tables.append(
                _build_context_tables(
                    ngrams, tables.read(), length, discounts[length], n_shards
                )
            )
            if length < order:
                tables.append(
                    _build_ngram_tables(
                        ngrams, tables.read(), length, discounts[length], n_shards
                    )
                )
            else:
                tables.append(_build_count_table(ngrams, length))
    return KatzModel(
        order, n_shards, *stats_by_order.get(1, [0, 0])[:2], discounts, tables
    )


def score_texts(
    docs: DataFrame, model: KatzModel, passes: int = 5, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each document's ``n_tokens``, in-vocabulary token count (``n_known``) and log10 probability (``score``).

    ``base_score`` is a baseline from a unigram model with add-0.5 smoothing. Null or blank text is a single end
    token. Duplicate rows are each scored. A model trained on an empty corpus has no known tokens and scores 0.

    Lookups need several times the text's size on disk, so the corpus is scored in multiple ``passes``. The input is
    read only once: each pass reads one partition of the materialized tokens, which are bucketed to avoid a shuffle.
    """
    spark = docs.sparkSession
    tokenized = _tokenize_blocks(select_texts(docs), block_bytes).withColumn(
        "share", F.pmod(F.xxhash64("block"), F.lit(passes))
    )
    with workspace(spark, _SPARK_CONF) as materialize, closing(
        BucketedTable(tokenized, "block", ["share"])
    ) as token_table:
        scored = [
            materialize(
                _score_blocks(
                    token_table.read().where(F.col("share") == pass_index), model
                )
            )
            for pass_index in range(passes)
        ]
    return reduce(DataFrame.union, scored)


def _hash_tokens(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and the token count of each text."""
    tokens, lengths = [], []
    for sub_block in blocks([block]):
        words = split_words(*to_byte_buffer(pc.ascii_lower(sub_block["text"])))
        tokens.append(np.insert(words.hashes, words.bounds[1:], _END_TOKEN))
        lengths.append(words.counts + 1)
    return np.concatenate(tokens), np.concatenate(lengths)


def _iter_ngrams(
    tokens: np.ndarray, lengths: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the context and suffix hashes of the n-gram ending at each token.

    The context of a text's first token is n start markers and has key n, so the empty context has key 0.
    """
    context, suffix = np.zeros_like(tokens), tokens
    yield context, suffix
    for context_length in range(1, order):
        suffix = combine(context, suffix)
        context = np.roll(suffix, 1)
        context[lengths_to_offsets(lengths)[:-1]] = context_length
        yield context, suffix


def _unpack_counts(rows: pa.Table, kind: type = np.int64) -> ColumnArrays:
    counts = unpack(rows["count"], kind).astype(np.int64, copy=False)
    return {name: unpack(rows[name]) for name in ("context", "suffix")} | {
        "count": counts
    }


def _count_ngrams(
    texts: DataFrame, order: int, n_shards: int, passes: int, block_bytes: int
) -> list[DataFrame]:
    """Return one DataFrame per pass with n-gram counts and low-count frequencies by shard (``block``) and order."""

    def count_partition(
        pass_index: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        in_pass = np.arange(n_shards) % passes == pass_index
        for block in blocks(batches, block_bytes):
            for length, (context, suffix) in enumerate(
                _iter_ngrams(*_hash_tokens(block), order), 1
            ):
                keys = combine(context, suffix)
                indices = np.flatnonzero(in_pass[assign_shards(keys, n_shards)])
                entries = {
                    "context": context[indices],
                    "suffix": suffix[indices],
                    "count": np.ones(len(indices), np.int32),
                }
                yield from pack_by_shard(
                    *sum_by_key(entries, keys[indices], ["count"]),
                    n_shards,
                    order=length,
                ).to_batches()

    def merge_counts(rows: pa.Table) -> pa.Table:
        entries = _unpack_counts(rows, np.int32)
        entries, keys = sum_by_key(
            entries, combine(entries["context"], entries["suffix"]), ["count"]
        )
        count_of_counts = np.bincount(
            np.minimum(entries["count"], MAX_DISCOUNTED_COUNT + 2),
            minlength=MAX_DISCOUNTED_COUNT + 2,
        )
        packed_cols = {name: pack(column) for name, column in entries.items()}
        stats = {
            "tokens": [entries["count"].sum()],
            "ngrams": [len(keys)],
            "frequencies": [count_of_counts],
        }
        return pa.table(
            {
                "block": rows["shard"][:1],
                **packed_cols,
                **stats,
                "order": rows["order"][:1],
            }
        )

    partial_schema = f"order long, shard long, {_COUNTS_SCHEMA}"
    schema = f"block long, {_COUNTS_SCHEMA}, tokens long, ngrams long, frequencies array<long>, order long"
    partial_counts = (
        texts.mapInArrow(partial(count_partition, pass_index), partial_schema)
        for pass_index in range(min(passes, n_shards))
    )
    return [
        df.repartition("shard")
        .groupBy("shard", "order")
        .applyInArrow(merge_counts, schema)
        for df in partial_counts
    ]


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts.take(counts, mode="clip")


def _build_table_rows(
    shard: pa.Scalar, length: int, keys: np.ndarray, **tables: np.ndarray
) -> pa.Table:
    return pa.concat_tables(
        pa.table(
            {
                "shard": [shard],
                "key": pack(keys),
                "value": pack(values),
                "name": [name],
                "order": [length],
            }
        )
        for name, values in tables.items()
    )


def _build_context_tables(
    ngrams: DataFrame,
    tables: DataFrame,
    length: int,
    discounts: np.ndarray,
    n_shards: int,
) -> DataFrame:
    """Compute the total count and backoff weight of each context in ``ngrams``."""

    def compute_partial_sums(block: pa.Table, lookup_values: ColumnArrays) -> pa.Table:
        contexts = unpack(block["context"])
        counts = unpack(block["count"], np.int64)
        terms = {
            "key": contexts,
            "total": counts.astype(float),
            "freed": counts * (1 - discounts.take(counts, mode="clip")),
            "covered": np.nan_to_num(lookup_values["probability"]),
        }
        return pack_by_shard(*sum_by_key(terms, contexts, _CONTEXT_SUMS), n_shards)

    def compute_backoff_weights(rows: pa.Table) -> pa.Table:
        terms = {name: unpack(rows[name], float) for name in _CONTEXT_SUMS}
        sums, keys = sum_by_key(terms, unpack(rows["key"]), _CONTEXT_SUMS)
        # Add a pseudocount to contexts with no discounted mass; otherwise unseen words would have zero probability.
        pseudocount = sums["freed"] == 0
        totals = sums["total"] + pseudocount
        backoffs = (
            (sums["freed"] + pseudocount)
            / totals
            / np.maximum(1 - sums["covered"], np.finfo(float).eps)
        )
        return _build_table_rows(
            rows["shard"][0], length - 1, keys, total=totals, backoff=backoffs
        )

    lookup_names = {length - 1: ["probability"]}
    schema = "shard long, key binary, total binary, freed binary, covered binary"
    partial_sums = look_up(
        ngrams,
        lambda row: [unpack(row["suffix"])],
        tables,
        lookup_names,
        n_shards,
        compute_partial_sums,
        schema,
    )
    return partial_sums.groupBy("shard").applyInArrow(
        compute_backoff_weights, _TABLE_SCHEMA
    )


def _build_ngram_tables(
    ngrams: DataFrame,
    tables: DataFrame,
    length: int,
    discounts: np.ndarray,
    n_shards: int,
) -> DataFrame:
    """Build the probability and count tables for ``ngrams``."""

    def compute_probabilities(block: pa.Table, lookup_values: ColumnArrays) -> pa.Table:
        contexts, suffixes, counts = _unpack_counts(block).values()
        values = {
            "probability": _apply_discounts(counts, discounts) / lookup_values["total"],
            "count": counts.astype(float),
        }
        return _build_table_rows(
            block["block"][0], length, combine(contexts, suffixes), **values
        )

    lookup_names = {length - 1: ["total"]}
    return look_up(
        ngrams,
        lambda row: [unpack(row["context"])],
        tables,
        lookup_names,
        n_shards,
        compute_probabilities,
        _TABLE_SCHEMA,
    )


def _build_count_table(ngrams: DataFrame, length: int) -> DataFrame:
    """Build the count table for ``ngrams``. They are already bucketed by shard, so no shuffle is needed."""

    def build_count_rows(block: pa.Table) -> pa.Table:
        contexts, suffixes, counts = _unpack_counts(block).values()
        return _build_table_rows(
            block["block"][0],
            length,
            combine(contexts, suffixes),
            count=counts.astype(float),
        )

    return ngrams.groupBy("block").applyInArrow(build_count_rows, _TABLE_SCHEMA)


def _tokenize_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per ``block`` of texts, with tokens dictionary-encoded as ``codes`` into its distinct ``words``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_bytes):
            tokens, lengths = _hash_tokens(block)
            codes, words = pd.factorize(tokens)
            columns = block["doc_id"].to_numpy(), lengths, codes.astype(np.int32), words
            yield pa.record_batch(
                list(map(pack, columns)), ["doc_ids", "lengths", "codes", "words"]
            )

    tokenized = texts.mapInArrow(
        tokenize, "doc_ids binary, lengths binary, codes binary, words binary"
    )
    return tokenized.withColumn("block", F.monotonically_increasing_id())


def _score_blocks(tokenized: DataFrame, model: KatzModel) -> DataFrame:
    order = model.order
    discounts = model.discounts
    base_total = model.tokens + 0.5 * (model.vocabulary + 1)
    # Fetch counts and derive probabilities here: whole numbers compress much better than fractions in a shuffle.
    lookup_names = {
        0: ["total", "backoff"],
        **{n: ["count", "total", "backoff"] for n in range(1, order)},
        order: ["count"],
    }

    def get_lookup_keys(block: pa.Table) -> list[np.ndarray]:
        """For each order from 0, return every token's n-gram key, then the start context. Unigrams are deduplicated."""
        words = unpack(block["words"])
        _, *higher_orders = _iter_ngrams(
            words[unpack(block["codes"], np.int32)],
            unpack(block["lengths"], np.int64),
            order,
        )
        ngrams = [
            words[:0],
            combine(np.zeros_like(words), words),
            *(combine(*parts) for parts in higher_orders),
        ]
        return [
            np.append(keys, np.uint64(context_length))
            for context_length, keys in enumerate(ngrams)
        ]

    def estimate_probabilities(
        length: int,
        counts: np.ndarray,
        contexts: ColumnArrays,
        lower_order_probs: np.ndarray | float,
    ) -> np.ndarray:
        """Compute n-gram probabilities, backing off to the suffixes' ``lower_order_probs`` for unseen n-grams."""
        unseen = np.isnan(counts)
        discounted_probs = (
            _apply_discounts(
                np.where(unseen, 0, counts).astype(np.int64), discounts[length]
            )
            / contexts["total"]
        )
        return np.where(
            unseen,
            np.where(np.isnan(contexts["backoff"]), 1, contexts["backoff"])
            * lower_order_probs,
            discounted_probs,
        )

    def score_block(
        block: pa.Table,
        empty_context: ColumnArrays,
        unigrams: ColumnArrays,
        *higher_orders: ColumnArrays,
    ) -> pa.Table:
        offsets = lengths_to_offsets(unpack(block["lengths"], np.int64))
        codes = unpack(block["codes"], np.int32)
        counts = np.nan_to_num(unigrams["count"])
        probabilities = estimate_probabilities(
            1, unigrams["count"], empty_context, 1.0
        )[codes]
        for length, (lower_order, ngrams) in enumerate(
            pairwise([unigrams, *higher_orders]), 2
        ):
            # The context is the (n-1)-gram ending at the previous token, or the start context for a text's first token.
            context_indices = np.roll(
                codes if length == 2 else np.arange(len(codes)), 1
            )
            context_indices[offsets[:-1]] = -1
            contexts = {
                name: lower_order[name][context_indices]
                for name in ("total", "backoff")
            }
            probabilities = estimate_probabilities(
                length, ngrams["count"][:-1], contexts, probabilities
            )
        return pa.table(
            {
                "doc_id": unpack(block["doc_ids"], np.int64),
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums((counts > 0).astype(np.int64)[codes], offsets),
                "base_score": segment_sums(
                    np.log10((counts + 0.5) / base_total)[codes], offsets
                ),
                "score": segment_sums(np.log10(probabilities), offsets),
            }
        )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return look_up(
        tokenized,
        get_lookup_keys,
        model.tables.read(),
        lookup_names,
        model.shards,
        score_block,
        schema,
    )
