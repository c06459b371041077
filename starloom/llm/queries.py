"""Queries that run each operator with its production parameters on the full tables of a snapshot.

Where an operator returns texts or token ids, its query reports their SHA-256, so that two runs are cheap to compare.
"""

from __future__ import annotations

import logging
import os
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bpe import encode_texts
from starloom.llm.decontamination import find_contamination
from starloom.llm.katz import score_texts, train_model
from starloom.llm.language import identify_languages, train_identifier
from starloom.llm.lines import drop_repeated_lines
from starloom.llm.near_duplicates import near_duplicate_groups
from starloom.llm.neighbours import build_index, search_index
from starloom.llm.passages import remove_repeated_passages
from starloom.llm.pseudonyms import pseudonymise
from starloom.llm.quality import select_by_quality
from starloom.sources.scratch import materialize
from starloom.sources.snapshot import read_table, read_tables

log = logging.getLogger(__name__)

PSEUDONYM_KEY_SETTING = "spark.starloom.pseudonym.secret"
PUBLIC_PSEUDONYM_KEY = "public example key"


def word_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, of=4)
    predictions = identify_languages(docs, train_identifier(docs.filter(~is_holdout)))
    return predictions.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's importance weight, its toxicity flag and whether quality resampling selects it."""
    return select_by_quality(*read_tables(spark, data_dir, "documents", "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and report removal statistics per document."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_length=200
    )
    span_lengths = F.zip_with("starts", "ends", lambda start, end: end - start)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        F.aggregate(
            span_lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
        ).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document using the key in ``spark.starloom.pseudonym.secret``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, PUBLIC_PSEUDONYM_KEY)
    if key == PUBLIC_PSEUDONYM_KEY:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_KEY_SETTING,
        )
    pseudonymised = pseudonymise(read_table(spark, data_dir, "documents"), key)
    return pseudonymised.select(
        "doc_id",
        "text",
        F.size("pseudonyms").cast("long").alias("n_replaced"),
        "pseudonyms",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 85% Jaccard similarity on three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, min_percent=85
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and flag documents with at least 5% overlap."""
    contamination = find_contamination(
        *read_tables(spark, data_dir, "documents", "benchmark"),
        window=13,
        min_percent=5,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and then decode each document with the production tokenizer."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(
        docs, word_tokenizer_file(), round_trip=True, packed=True
    ).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, excluding self-matches, of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        materialize(build_index(embeddings)),
        embeddings.filter(F.col("vec_id") % 20 == 0),
        k=20,
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping each only in the first document that contains it, and report per-document statistics."""
    cleaned = drop_repeated_lines(
        read_table(spark, data_dir, "documents"), min_length=10
    )
    cleaned_text = F.coalesce("document.text", F.lit(""))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(cleaned_text, 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a Katz bigram model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(1, of=5)
    with closing(train_model(docs.filter(~is_holdout), order=2)) as model:
        scores = score_texts(docs, model)
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


QUERIES = (
    document_languages,
    quality_selection,
    repeated_passages,
    pseudonymised_documents,
    near_duplicates,
    benchmark_contamination,
    token_round_trip,
    nearest_embeddings,
    repeated_lines,
    language_model_scores,
)


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
