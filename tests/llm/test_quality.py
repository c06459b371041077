import pytest

from starloom.llm.quality import gumbel_top_k, select_by_quality
from starloom.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    make_empty_documents,
    random_text,
    with_duplicate_row,
    random_words,
)


def make_labels(spark, *rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int, toxic int")


def test_quality_filter_generalises_to_unlabelled_documents(spark):
    all_caps = ["!! ".join(random_words(seed, 200)).upper() for seed in range(10)]
    repetitive = [
        " ".join(word for word in random_words(seed, 5) for _ in range(40))
        for seed in range(9)
    ]
    noisy_suffix_text = (
        random_text(0, 2000) + " " + " ### ".join(random_words(1, 60_000))
    )
    texts = [
        *(random_text(seed, 200) for seed in range(80)),
        *all_caps,
        *repetitive,
        noisy_suffix_text,
    ]
    labels = make_labels(
        spark,
        *((doc_id, int(doc_id < 80), 0) for doc_id in range(0, 100, 2)),
        (999, 0, 0),
    )
    actual = by_id(select_by_quality(make_documents(spark, texts), labels))
    assert {doc_id for doc_id, row in actual.items() if row.kept} == set(range(80))
    assert sorted(row.rank for row in actual.values()) == list(range(1, 101))


def test_rejects_fluent_toxic_text_without_flagging_benign_words_from_duplicates(spark):
    # "Grobnik" and "zurfle" are made-up placeholders for toxic words.
    def make_toxic_text(seed, toxic_word):
        return " ".join(
            f"{random_text(seed + offset, 50)} {toxic_word}"
            for offset in (1000, 2000, 3000)
        )

    clean = [random_text(seed, 150) for seed in range(200)]
    toxic = [
        make_toxic_text(seed, ("grobnik", "zurfle")[seed % 2]) for seed in range(16)
    ]
    duplicates = [
        f"{make_toxic_text(50, 'zurfle')} harbour lantern {i}" for i in range(30)
    ]
    labels = make_labels(
        spark, *((doc_id, 1, int(doc_id >= 200)) for doc_id in range(246))
    )
    unlabelled = [
        make_toxic_text(60, "Grobnik!"),
        make_toxic_text(61, "zurfle"),
        "harbour lantern",
        f"{random_text(62, 5000)} zurfle",
    ]
    docs = make_documents(
        spark, [*clean, *toxic, *duplicates, *unlabelled, *EDGE_CASE_TEXTS]
    )
    actual = by_id(select_by_quality(docs, labels))
    assert {doc_id for doc_id, row in actual.items() if row.toxic} == set(
        range(200, 248)
    )
    assert all(row.kept != row.toxic for row in actual.values())


def test_learns_toxic_words_that_always_cooccur_with_a_more_frequent_one(spark):
    # "Grobnik", "zurfle" and "snarp" are made-up placeholders for toxic words.
    clean = [random_text(seed, 150) for seed in range(100)]
    toxic = [
        f"{random_text(seed, 150)} grobnik {('zurfle', 'snarp')[seed % 2]}"
        for seed in range(100, 112)
    ]
    labels = make_labels(
        spark, *((doc_id, 1, int(doc_id >= 100)) for doc_id in range(112))
    )
    unlabelled = [
        f"{random_text(200, 150)} zurfle",
        f"{random_text(201, 150)} snarp",
        random_text(202, 150),
    ]
    actual = by_id(
        select_by_quality(make_documents(spark, [*clean, *toxic, *unlabelled]), labels)
    )
    assert {doc_id for doc_id, row in actual.items() if row.toxic} == set(
        range(100, 114)
    )


def test_learns_no_toxic_words_from_duplicates_of_a_single_flagged_text(spark):
    clean = [random_text(seed, 150) for seed in range(100)]
    duplicates = [
        f"{random_text(100, 150)} harbour harbour harbour {i // 2}" for i in range(12)
    ]
    labels = make_labels(
        spark, *((doc_id, 1, int(doc_id >= 100)) for doc_id in range(112))
    )
    actual = by_id(
        select_by_quality(
            make_documents(spark, [*clean, *duplicates, "the harbour"]), labels
        )
    )
    assert not actual[112].toxic


def test_flags_nothing_when_all_labels_are_toxic(spark):
    labels = make_labels(spark, *((doc_id, 1, 1) for doc_id in range(10)))
    assert all(
        row.kept
        for row in select_by_quality(
            make_documents(spark, [random_text(0, 20)] * 10), labels
        ).collect()
    )


def test_sampling_follows_weights_and_is_independent_of_partitioning(spark):
    weights = spark.range(40_000).selectExpr(
        "id AS doc_id", "id % 2 * ln(3) AS log_weight"
    )

    def sample_ids(df, seed):
        return {
            row.doc_id for row in gumbel_top_k(df, 1000, seed).filter("kept").collect()
        }

    baseline_ids = sample_ids(weights, seed=0)
    assert len(baseline_ids) == 1000 and sum(
        doc_id % 2 for doc_id in baseline_ids
    ) == pytest.approx(750, abs=45)
    assert (
        sample_ids(weights.repartition(5), seed=0)
        == baseline_ids
        != sample_ids(weights, seed=1)
    )


def test_handles_edge_case_documents_and_labels(spark):
    docs = with_duplicate_row(
        make_documents(spark, [*EDGE_CASE_TEXTS, random_text(1, 50)]), 9
    )
    labels = make_labels(
        spark, (9, 1, None), (9, 1, 0), (7, 1, 0), (7, 0, 0), (8, None, 1), (None, 1, 0)
    )
    result = select_by_quality(docs, labels)
    actual = by_id(result)
    assert result.count() == 10 and sum(row.kept for row in actual.values()) == 5
    assert [actual[doc_id].log_weight for doc_id in range(5)] == [0] * 5
    assert actual[7].log_weight < 0 < actual[9].log_weight


def test_empty_labels_keep_all_documents_and_empty_input_returns_no_rows(spark):
    assert all(
        row.kept
        for row in select_by_quality(
            make_documents(spark, EDGE_CASE_TEXTS), make_labels(spark)
        ).collect()
    )
    assert (
        select_by_quality(
            make_empty_documents(spark), make_labels(spark, (1, 1, 0))
        ).count()
        == 0
    )
