import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.decontamination import decontaminate, find_contamination
from starloom.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    lowered_words,
    make_empty_documents,
    random_text,
    with_duplicate_row,
    random_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION_WORDS = random_words(1, 30)
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION_WORDS)),
    (10, ", ".join(QUESTION_WORDS[5:20]).upper()),
    (3, "Quel été?"),
    (3, "Quel été?"),
    (None, "an item without an id"),
    *[(4, None), (5, ""), (6, "?!")],
]
TEXTS = [
    f"{random_text(2, 20)} {'--'.join(QUESTION_WORDS[3:21]).title()}. {random_text(3, 20)}",
    " ".join(QUESTION_WORDS[:12]),
    " ".join(QUESTION_WORDS[12:24]),
    f"{random_text(4, 247)} {' '.join(QUESTION_WORDS[:13])}",
    f"{random_text(4, 248)} {' '.join(QUESTION_WORDS[:13])}",
    f"{random_text(5, 100_000)}: QUEL été, quel été! Quel ÉTÉ, quel été",
    "Just an item without an ID.",
    *EDGE_CASE_TEXTS,
]


def make_benchmark(spark, items=tuple(BENCHMARK_ITEMS)):
    return create_local_dataframe(spark, items, "item_id long, text string")


def brute_force(text):
    doc_words = lowered_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = lowered_words(item_text, WORD_PATTERN)
        ngram_size = min(len(item_words), 13)
        item_ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(doc_words) - ngram_size + 1 if ngram_size else 0):
            if tuple(doc_words[start : start + ngram_size]) in item_ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


def summary(df):
    return {
        doc_id: (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for doc_id, row in by_id(df).items()
    }


@pytest.mark.parametrize("max_part_bytes", [1 << 20, 200])
def test_matches_brute_force_with_single_or_multiple_parts(spark, max_part_bytes):
    result = find_contamination(
        with_duplicate_row(make_documents(spark, TEXTS), 0),
        make_benchmark(spark),
        max_part_bytes=max_part_bytes,
    )
    assert summary(result) == dict(enumerate(map(brute_force, TEXTS)))
    assert result.count() == len(TEXTS) + 1


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(arrays, "_LOW_BYTES", np.zeros(9, np.uint64))
    texts = [*TEXTS[:5], "abcd vwxyz"]
    result = find_contamination(make_documents(spark, texts), make_benchmark(spark))
    assert summary(result) == dict(enumerate(map(brute_force, texts)))


@pytest.mark.parametrize("max_part_bytes", [1 << 20, 200])
def test_drops_contaminated_documents_and_removes_remaining_matches(
    spark, max_part_bytes
):
    docs = make_documents(spark, TEXTS)
    cleaned = decontaminate(docs, make_benchmark(spark), max_part_bytes=max_part_bytes)
    expected = {
        doc_id: text for doc_id, text in enumerate(TEXTS) if doc_id not in (0, 3, 6)
    }
    expected |= {
        4: f"{random_text(4, 248)} ",
        5: f"{random_text(5, 100_000)}: ! Quel ÉTÉ, ",
    }
    assert {doc_id: row.text for doc_id, row in by_id(cleaned).items()} == expected
    assert cleaned.dtypes == docs.dtypes


def test_preserves_columns_of_any_type_without_join_or_shuffle(spark):
    columns = {
        "doc_id": "int(id)",
        "text": "array('plain words', '', NULL, string(X'61FF20C3'))[id]",
        "seen": "timestamp_micros(id)",
        "local": "timestamp_ntz'2025-03-09 02:30:00'",
        "price": "decimal(nullif(id, 1))",
        "tags": "map('a', array(named_struct('n', id)))",
        "extra": "parse_json(string(nullif(id, 2)))",
        "nothing": "NULL",
        "dotted.name": "binary(string(id))",
    }
    docs = spark.range(4, numPartitions=2).select(
        *(F.expr(expr).alias(name) for name, expr in columns.items())
    )
    cleaned = decontaminate(docs, make_benchmark(spark))
    serialized_columns = F.struct("*").cast("string"), F.hex("text")
    assert cleaned.dtypes == docs.dtypes
    assert (
        cleaned.select(*serialized_columns).collect()
        == docs.select(*serialized_columns).collect()
    )
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_empty_tables(spark):
    assert (
        find_contamination(make_documents(spark, TEXTS[:5]), make_benchmark(spark, []))
        .filter("n_hit = 0")
        .count()
        == 5
    )
    assert (
        decontaminate(make_empty_documents(spark), make_benchmark(spark)).count() == 0
    )
