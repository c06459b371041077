import random

import pytest
from pyspark.sql import functions as F

from starloom.llm.documents import select_texts
from starloom.llm.lines import drop_repeated_lines, find_candidate_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    make_empty_documents,
    random_text,
    with_duplicate_row,
)

SHARED_LINES = [
    "All rights reserved.",
    " ALL RIGHTS RESERVED.\r",
    "nine char",
    "ten chars!",
    "",
]
SHARED_LINES += ["é" * 9, "É" * 10, "é" * 10]


def brute_force_dedup_lines(texts):
    first_doc_ids = {}
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        yield len(lines), len(lines) - len(retained_lines), text and "\n".join(
            retained_lines
        )


@pytest.mark.parametrize(
    ("max_filter_bytes", "long_lines"),
    [(64 << 20, 100_000), (1, 100_000), (1, 300_000)],
)
def test_matches_brute_force_with_sparse_saturated_and_multiple_filters(
    spark, max_filter_bytes, long_lines
):
    rng = random.Random(0)
    line_pool = SHARED_LINES * 10 + [random_text(seed, 5) for seed in range(300)]
    long_text = "\n".join(f"long text, line {i}" for i in range(long_lines))
    texts = [
        "only here, but twice\nonly here, but twice",
        *EDGE_CASE_TEXTS,
        long_text,
        f"own line here\n{long_text[-500_000:]}",
    ]
    texts += [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 6))) for _ in range(200)
    ]
    docs = with_duplicate_row(make_documents(spark, texts), 0)
    result = drop_repeated_lines(docs, max_filter_bytes=max_filter_bytes)
    actual = {
        doc_id: (row.n_lines, row.n_dropped, row.document.text)
        for doc_id, row in by_id(result).items()
    }
    assert actual == dict(enumerate(brute_force_dedup_lines(texts)))
    assert result.select("document.*").dtypes == docs.dtypes


def test_candidate_lines_have_low_false_positive_rate(spark):
    texts = [
        "\n".join(
            [f"pair number {n // 2}", *(f"line {k} of text {n}" for k in range(200))]
        )
        for n in range(200)
    ]
    candidates = find_candidate_lines(
        select_texts(make_documents(spark, texts, partitions=5)), 10, 64 << 20
    ).collect()
    assert (
        sum(row.line == 0 for row in candidates) == 200
        and len(candidates) < 200 + 0.01 * 200 * 200
    )


def test_false_positive_rate_stays_low_when_corpus_exceeds_filter_capacity(spark):
    unique_lines = F.transform(
        F.sequence(F.lit(1), F.lit(500)),
        lambda line: F.format_string("line %d of text %d", line, "id"),
    )
    text = F.concat_ws(
        "\n",
        F.lit("the top of all texts"),
        F.format_string("pair number %d", F.expr("id div 2")),
        unique_lines,
    )
    texts = spark.range(2000, numPartitions=5).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    candidates = find_candidate_lines(texts, 10, 64 << 10)
    true_positives, false_positives = candidates.selectExpr(
        "count_if(line < 2)", "count_if(line > 1)"
    ).first()
    assert true_positives == 2 * 2000 and false_positives < 0.01 * 500 * 2000


def test_handles_empty_input(spark):
    assert drop_repeated_lines(make_empty_documents(spark)).count() == 0
