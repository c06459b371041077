"""Validate the queries on the sample snapshot against SQL, the tokenizers library, brute force and holdout data."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom import catalog
from starloom.llm import queries, sql
from starloom.llm.quality import select_by_quality
from starloom.sources.snapshot import read_table, read_tables
from tests.llm.support import by_id
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def docs(spark, sample_snapshot):
    return by_id(read_table(spark, sample_snapshot, "documents"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
        (queries.near_duplicates, sql.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_contamination, sql.BENCHMARK_HITS),
        (queries.repeated_lines, sql.REPEATED_LINES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_snapshot, query, statement):
    assert_matches_sql(query(spark, sample_snapshot), sample_snapshot, statement)


def test_language_identification_is_accurate_on_holdout(spark, sample_snapshot, docs):
    holdout_rows = (
        queries.document_languages(spark, sample_snapshot).filter("held_out").collect()
    )
    assert (
        np.mean([row.lang_pred == docs[row.doc_id].lang for row in holdout_rows])
        >= 0.99
    )


def test_selection_matches_labels_of_non_target_documents(spark, sample_snapshot):
    texts, labels = read_tables(spark, sample_snapshot, "documents", "labels")
    non_target_labels = labels.filter("quality = 0 OR toxic = 1")
    scored = select_by_quality(texts, labels, reject_toxic=False).join(
        non_target_labels, "doc_id"
    )
    retention_rates = dict(
        scored.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.95 and retention_rates[0] <= 0.1


def test_selection_rejects_low_quality_and_toxic_but_keeps_clean_holdout_text(
    spark, large_snapshot
):
    texts, labels = read_tables(spark, large_snapshot, "documents", "labels")
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    scored = (
        select_by_quality(texts, labels.filter(~is_holdout))
        .drop("toxic")
        .join(labels.filter(is_holdout), "doc_id")
    )
    retention_rates = {
        row[:2]: row[2]
        for row in scored.groupBy("quality", "toxic")
        .agg(F.expr("avg(int(kept))"))
        .collect()
    }
    assert (
        retention_rates[1, 0] >= 0.98
        and retention_rates[1, 1] <= 0.1
        and retention_rates[0, 0] <= 0.1
    )


def test_selection_query_rejects_all_documents_flagged_as_toxic(spark, sample_snapshot):
    toxic_rows = (
        queries.quality_selection(spark, sample_snapshot).filter("toxic").collect()
    )
    assert toxic_rows and not any(row.kept for row in toxic_rows)


def test_pseudonymises_all_emails_ips_phone_and_card_numbers(spark, sample_snapshot):
    def extract_pii(df):
        pattern = r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d{1,3}(?:\.\d{1,3}){3}\b"
        return [
            value
            for (value,) in df.select(
                F.explode(F.regexp_extract_all("text", F.lit(pattern), 0))
            ).collect()
        ]

    before = extract_pii(read_table(spark, sample_snapshot, "documents"))
    after = extract_pii(queries.pseudonymised_documents(spark, sample_snapshot))
    assert len(before) == len(after) > 20 and not set(before) & set(after)


def test_token_digests_match_tokenizers_library(spark, sample_snapshot, docs):
    tokenizer = Tokenizer.from_file(queries.word_tokenizer_file())
    actual = by_id(queries.token_round_trip(spark, sample_snapshot))
    for doc_id, row in docs.items():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        assert actual[doc_id] == (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, large_snapshot):
    ids, vectors = map(
        np.array,
        zip(
            *read_table(spark, large_snapshot, "embeddings")[
                "vec_id", "embedding"
            ].collect()
        ),
    )
    expected = set()
    for i in np.flatnonzero(ids % 20 == 0):
        scores = np.where(ids == ids[i], -np.inf, vectors @ vectors[i])
        expected |= {
            (ids[i], neighbour_id) for neighbour_id in ids[np.argsort(-scores)[:20]]
        }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, large_snapshot).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_language_model_outperforms_unigram_baseline_on_holdout(spark, sample_snapshot):
    holdout_df = queries.language_model_scores(spark, sample_snapshot).filter(
        "held_out"
    )
    score, baseline_score = holdout_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert baseline_score < score < 0


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        catalog.main(["--help"], queries=queries.QUERIES)
    assert {query.__name__ for query in queries.QUERIES} <= set(
        capsys.readouterr().out.split()
    )
