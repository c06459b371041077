import math
import random
import re
from collections import Counter, defaultdict
from contextlib import closing
from functools import cache

import pytest

from starloom.llm import katz
from starloom.llm.katz import good_turing_discounts, score_texts, train_model
from starloom.llm.parcels import look_up
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    lowered_words,
    make_empty_documents,
    with_duplicate_row,
)
from tests.support import get_physical_plan

START, END, UNKNOWN = 0, 1, 2


def ngrams(text, order):
    tokens = [START] * (order - 1) + lowered_words(text) + [END]
    return [
        (tuple(tokens[end - order + 1 : end]), tokens[end])
        for end in range(order - 1, len(tokens))
    ]


def build_reference_model(texts, order):
    """Build a Katz backoff model from the definition. Return a P(word | context) function and the unigram counts."""
    counts_by_context = defaultdict(Counter)
    frequencies = defaultdict(Counter)
    for length in range(1, order + 1):
        for context, word in (
            ngram for text in texts for ngram in ngrams(text, length)
        ):
            counts_by_context[context][word] += 1
    for context, counts in counts_by_context.items():
        frequencies[len(context)].update(counts.values())

    @cache
    def distribution(context):
        discounts = good_turing_discounts(frequencies[len(context)])
        counts = counts_by_context[context]
        discounted = {
            word: count * discounts[min(count, 6)] for word, count in counts.items()
        }
        seen_probs = {
            word: count / (counts.total() + (discounted == counts))
            for word, count in discounted.items()
        }
        return seen_probs, (1 - sum(seen_probs.values())) / (
            1 - sum(lower_order_probability(context, word) for word in seen_probs)
        )

    def lower_order_probability(context, word):
        return (
            probability(context[1:], word)
            if context
            else word not in counts_by_context[()]
        )

    def probability(context, word):
        seen_probs, backoff_weight = distribution(context)
        return (
            seen_probs[word]
            if word in seen_probs
            else backoff_weight * lower_order_probability(context, word)
        )

    return probability, counts_by_context[()]


def make_corpus(seed, count, length=60):
    rng = random.Random(seed)
    vocabulary = [f"W{rank}" for rank in range(2000)]
    weights = [1 / (rank + 1) ** 1.2 for rank in range(2000)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(length // 9, length)))
        for _ in range(count)
    ]


@pytest.fixture
def lookups(monkeypatch):
    """Record each model lookup's requested tables by n-gram order and the shuffle keys in its physical plan."""
    calls = []

    def spy_look_up(blocks, keys_of, tables, names, *args):
        result = look_up(blocks, keys_of, tables, names, *args)
        calls.append(
            (
                names,
                re.findall(
                    r"Arguments: hashpartitioning\((\w+)", get_physical_plan(result)
                ),
            )
        )
        return result

    monkeypatch.setattr(katz, "look_up", spy_look_up)
    return calls


def test_discounted_mass_equals_singleton_count():
    frequencies = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 44}
    discounts = good_turing_discounts(frequencies)
    assert sum(
        count * frequency * (1 - discounts[count])
        for count, frequency in frequencies.items()
    ) == pytest.approx(1000)
    assert (
        good_turing_discounts({2: 7}).tolist()
        == good_turing_discounts({}).tolist()
        == [1] * 7
    )


@pytest.mark.parametrize(("order", "block_bytes"), [(2, 1 << 20), (3, 6000)])
def test_scores_match_normalized_reference_model(spark, order, block_bytes):
    training_texts = [*make_corpus(1, 200), *EDGE_CASE_TEXTS, *["always together"] * 9]
    texts = [
        *training_texts,
        *make_corpus(2, 30),
        *make_corpus(3, 1, length=60_000),
        "always apart",
        "unheard of </s>",
    ]
    probability, counts = build_reference_model(
        [*training_texts, training_texts[0]], order
    )
    for context, _ in ngrams("w0 w1 w500 always unheard", order):
        assert sum(
            probability(context, word) for word in [*counts, UNKNOWN]
        ) == pytest.approx(1, abs=1e-12)

    with closing(
        train_model(
            with_duplicate_row(make_documents(spark, training_texts), 0),
            order,
            block_bytes=block_bytes,
        )
    ) as model:
        scored = score_texts(
            with_duplicate_row(make_documents(spark, texts), 1),
            model,
            passes=2,
            block_bytes=block_bytes,
        )
    actual = by_id(scored)
    assert (model.tokens, model.vocabulary, scored.count()) == (
        counts.total(),
        len(counts),
        len(texts) + 1,
    )
    smoothed_total = model.tokens + 0.5 * (model.vocabulary + 1)
    for doc_id, doc_ngrams in enumerate(ngrams(text, order) for text in texts):
        unigram_score = sum(
            math.log10((counts[word] + 0.5) / smoothed_total) for _, word in doc_ngrams
        )
        score = sum(math.log10(probability(*ngram)) for ngram in doc_ngrams)
        assert actual[doc_id] == pytest.approx(
            (
                doc_id,
                len(doc_ngrams),
                sum(word in counts for _, word in doc_ngrams),
                unigram_score,
                score,
            )
        )


def test_multi_pass_scoring_reads_each_text_once(spark):
    texts = make_corpus(4, 40)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs, (probability, _) = make_documents(spark, texts), build_reference_model(
        texts, 1
    )
    with closing(train_model(docs, order=1, block_bytes=500)) as model:
        actual = by_id(
            score_texts(
                docs.mapInArrow(count_rows, docs.schema),
                model,
                passes=3,
                block_bytes=500,
            )
        )
    assert (rows_read.value, len(actual)) == (docs.count(), len(texts))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].score == pytest.approx(
            sum(math.log10(probability(*ngram)) for ngram in ngrams(text, 1))
        )


def test_shuffles_only_requests_and_responses_and_drops_model_tables(spark, lookups):
    docs = make_documents(spark, make_corpus(5, 20))
    tables_before = spark.catalog.listTables()
    with closing(train_model(docs, order=1)) as model:
        scored = score_texts(docs, model, passes=1)
    assert {tuple(shuffle_keys) for _, shuffle_keys in lookups} == {("shard", "block")}
    assert (scored.count(), spark.catalog.listTables()) == (20, tables_before)


def test_scores_edge_case_texts_from_counts_without_highest_order_totals_lookup(
    spark, lookups
):
    texts = [*EDGE_CASE_TEXTS, *make_corpus(6, 20)]
    docs, (probability, _) = with_duplicate_row(
        make_documents(spark, texts), 0
    ), build_reference_model([*texts, texts[0]], 2)
    with closing(train_model(docs)) as model:
        scored = score_texts(docs, model, passes=1).collect()
    *training_lookups, scoring_lookup = (names for names, _ in lookups)
    assert {1: ["total"]} not in training_lookups and scoring_lookup[2] == ["count"]
    assert sorted(row.doc_id for row in scored) == [0, *range(len(texts))]
    for row in scored:
        assert row.score == pytest.approx(
            sum(
                math.log10(probability(*ngram))
                for ngram in ngrams(texts[row.doc_id], 2)
            )
        )


def test_empty_tables(spark):
    with closing(train_model(make_empty_documents(spark))) as model:
        assert score_texts(
            make_documents(spark, ["two words"]), model, passes=1
        ).collect() == [(0, 3, 0, 0.0, 0.0)]
        assert score_texts(make_empty_documents(spark), model, passes=1).count() == 0
