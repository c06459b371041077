from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from starloom.llm.language import codewords, identify_languages, train_identifier
from starloom.session import create_local_dataframe
from tests.llm.support import (
    by_id,
    make_documents,
    make_empty_documents,
    random_text,
    with_duplicate_row,
)

# Seven synthetic languages. Adjacent languages share two of their five syllables.
SYLLABLES = (
    "ka lo mi ren su tha vo wen ix ul bré sch ña qui zu þo gy ão pf ök dà je ны".split()
)
LANGUAGES = {f"l{i}": tuple(SYLLABLES[3 * i : 3 * i + 5]) for i in range(7)}


def sample(lang, seed, count=40):
    return random_text(seed, count, syllables=LANGUAGES[lang])


def make_labelled_documents(spark, examples):
    return create_local_dataframe(
        spark,
        [(i, *example) for i, example in enumerate(examples)],
        "doc_id long, text string, lang string",
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (sample(lang, seed), lang)
        for lang in LANGUAGES
        for seed in range(200 if lang == "l0" else 10)
    ]
    return train_identifier(
        make_labelled_documents(
            spark, [*examples, (None, "none"), ("123", "digits"), ("unlabelled", None)]
        )
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 9, 40])
def test_codewords_differ_in_at_least_half_their_bits_and_no_bit_is_constant(languages):
    codebook = codewords(languages)
    assert all(
        2 * (left != right).sum() >= codebook.shape[1]
        for left, right in combinations(codebook, 2)
    )
    assert (np.abs(codebook.sum(axis=0)) < languages).all()


def test_identifies_unseen_texts_case_insensitively(spark, model):
    expected = [lang for lang in LANGUAGES for _ in range(10)]
    actual = by_id(
        identify_languages(
            make_documents(
                spark, [sample(lang, -i).upper() for i, lang in enumerate(expected)]
            ),
            model,
        )
    )
    assert model.languages == tuple(LANGUAGES)
    assert [actual[doc_id].lang_pred for doc_id in range(len(expected))] == expected
    assert all(0.5 < row.score <= 1 and not row.ambiguous for row in actual.values())


def test_corrects_single_bit_errors(model):
    for bit in range(model.codewords.shape[1]):
        margins = model.codewords.astype(float)
        margins[:, bit] *= -1
        assert model.shares(margins).argmax(axis=1).tolist() == list(
            range(len(LANGUAGES))
        )


def test_bits_are_weighted_by_per_language_reliability(model):
    first, second = model.codewords[:2]
    margins = np.where(first == second, first, 0.2 * second)[None]
    reliability = model.reliability.copy()
    reliability[0] = (first == second) / (first == second).sum()
    assert (
        model.shares(margins).argmax(),
        replace(model, reliability=reliability).shares(margins).argmax(),
    ) == (1, 0)


def test_handles_edge_case_mixed_language_and_long_texts(spark, model):
    mixed_text = f"{sample('l1', 1, 200)} {sample('l5', 2, 200)}"
    long_text = f"{sample('l1', 3, 5000)} {sample('l4', 4, 90_000)}"
    result = identify_languages(
        with_duplicate_row(
            make_documents(spark, [None, "", "12 + 3!", mixed_text, long_text, "漢字"]),
            3,
        ),
        model,
    )
    actual = by_id(result)
    assert [actual[doc_id][1:] for doc_id in range(3)] == [("und", 0.0, None, True)] * 3
    assert actual[3].ambiguous and {actual[3].lang_pred, actual[3].runner_up} == {
        "l1",
        "l5",
    }
    assert actual[4].lang_pred == "l4"
    assert actual[5].lang_pred in LANGUAGES and actual[5].ambiguous
    assert result.count() == 7


def test_handles_single_language_and_empty_input(spark, model):
    docs = make_documents(spark, ["word", None])
    actual = by_id(
        identify_languages(
            docs, train_identifier(make_labelled_documents(spark, [("text", "en")]))
        )
    )
    assert [(actual[i].lang_pred, actual[i].score) for i in range(2)] == [
        ("en", 1.0),
        ("und", 0.0),
    ]
    assert (
        by_id(identify_languages(docs, train_identifier(make_empty_documents(spark))))[
            0
        ].lang_pred
        == "und"
    )
    assert identify_languages(make_empty_documents(spark), model).count() == 0
