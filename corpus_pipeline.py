"""Prepare training tokens from raw documents: quality filtering, deduplication, decontamination and tokenization.

Each stage consumes the previous stage's output. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bpe import encode_texts
from starloom.llm.decontamination import decontaminate
from starloom.llm.documents import join_to_documents
from starloom.llm.lines import drop_repeated_lines
from starloom.llm.near_duplicates import near_duplicate_groups
from starloom.llm.quality import select_by_quality
from starloom.llm.queries import word_tokenizer_file
from starloom.sources.scratch import release_materialized, scratch_scope
from starloom.sources.snapshot import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or toxic documents by resampling towards those labelled good. Keep all if there are no labels."""
    return _filter_kept_documents(
        docs, select_by_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicate line only in the first document that contains it. Documents left empty are retained."""
    return _recompute_char_counts(drop_repeated_lines(docs).select("document.*"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (80% five-word shingle similarity) and all blank documents."""
    return _filter_kept_documents(
        docs, near_duplicate_groups(docs, shingle_words=5, min_percent=80)
    )


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are at least 5% benchmark text, and remove the contaminated spans from the rest."""
    return _recompute_char_counts(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids`` and token count. Null or blank text produces no tokens."""
    return encode_texts(docs, word_tokenizer_file()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", remove_benchmark_text),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a snapshot's documents, materializing each result in the shared scratch space.

    The first stage drops rows with a null ``doc_id``. Duplicate rows are either all kept or all dropped.
    """
    source_docs = docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as materialize_result:
            previous_docs, docs = docs, materialize_result(stage(spark, docs, sf_dir))
        if previous_docs is not source_docs:
            release_materialized(previous_docs)
    return docs


def _filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    rejected_ids = decisions.filter(~F.col("kept")).select("doc_id")
    return join_to_documents(
        docs.filter(F.col("doc_id").isNotNull()), rejected_ids, "anti"
    ).select(docs["*"])


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
