"""Tests for PII pseudonymisation. All numbers, addresses and keys are synthetic."""

import ipaddress
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starloom.llm.pseudonyms import feistel, pseudonymise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    make_empty_documents,
    random_text,
    with_duplicate_row,
)
from tests.support import get_physical_plan

PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "4111111111111112": "account",
    "GB82WEST12345698765432": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "+1 (017) 555-0113": "phone",
    "017-555-0113": "phone",
    "+44 20 7946 0958": "phone",
    "+4930901820": "phone",
    "667-01-0001": "ssn",
    "203.0.113.7": "ip",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "Zoé.Doe+42@mail.example.org": "email",
    f"{'a1' * 32}@example.org": "email",
}
NON_PII_TEXT = "1985-02-29 1850-01-01 666-12-3456 123-00-4567 256.1.1.1 1.2.3.4.5 v4.0. 41111111111112 x4111111111111111 "
NON_PII_TEXT += "3.1415926535897932 GB83WEST12345698765432 +12 34 a@b 12345"
LONG_TEXT = (
    f"{random_text(1, 50_000)} 4111111111111111,4111111111111111 at 1984-02-29T10:00"
)
TEXTS = [
    *(f"See {value}, please." for value in PII_SAMPLES),
    NON_PII_TEXT,
    *EDGE_CASE_TEXTS,
    LONG_TEXT,
]


def luhn_checksum(number):
    digits = map(int, reversed(re.findall(r"\d", number)))
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits)
        )
        % 10
    )


def shape(value):
    return [
        (
            "9"
            if char.isdigit()
            else "a" if char.islower() else "A" if char.isupper() else char
        )
        for char in value
    ]


@pytest.fixture(scope="module")
def found(spark):
    return by_id(
        pseudonymise(with_duplicate_row(make_documents(spark, TEXTS), 0), "key")
    )


@pytest.fixture(scope="module")
def new(found):
    return {
        value: found[doc_id].pseudonyms[0].value
        for doc_id, value in enumerate(PII_SAMPLES)
    }


def test_feistel_network_permutes_its_entire_domain(spark):
    numbers = F.expr("array(id % 3, id div 3 % 10, id div 30)")
    bounds = F.lit([3, 10, 7])
    pairs = (
        spark.range(210)
        .select(numbers, feistel(numbers, bounds, F.lit("key")))
        .collect()
    )
    assert sorted(after for _, after in pairs) == sorted(before for before, _ in pairs)
    assert sum(before == after for before, after in pairs) < 6


def test_pseudonyms_preserve_format(found, new):
    for doc_id, (value, kind) in enumerate(PII_SAMPLES.items()):
        assert found[doc_id][1:] == (f"See {new[value]}, please.", [(kind, new[value])])
        assert new[value] != value and (
            kind == "ip" or shape(new[value]) == shape(value)
        )
        if kind in ("card", "account"):
            assert luhn_checksum(new[value]) == luhn_checksum(value)
        if kind == "iban":
            rotated = (new[value][4:] + new[value][:4]).replace(" ", "")
            assert int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1
    assert ipaddress.ip_address(new["203.0.113.7"])
    assert new["+44 20 7946 0958"].startswith("+44 ") and new[
        "Zoé.Doe+42@mail.example.org"
    ].endswith("example.org")


def test_pseudonyms_are_consistent_across_documents_and_formats(found, new):
    card = new["4111111111111111"]
    day = date.fromisoformat(new["1984-02-29"])
    assert new["4111 1111 1111 1111"].replace(" ", "") == card
    assert re.findall(r"\d", new["+1 (017) 555-0113"])[1:] == re.findall(
        r"\d", new["017-555-0113"]
    )
    assert (
        datetime.strptime(new["29.02.1984"], "%d.%m.%Y").date() == day
        and new["02/29/1984"] == f"{day:%m/%d/%Y}"
    )
    assert found[len(TEXTS) - 1].text.endswith(f" {card},{card} at {day}T10:00")


def test_invalid_values_and_edge_case_texts_are_unchanged(found):
    for doc_id in range(len(PII_SAMPLES), len(TEXTS) - 1):
        assert found[doc_id][1:] == (TEXTS[doc_id], [])


def test_reversal_requires_the_original_key(spark, found):
    pseudonymised = make_documents(
        spark, [found[doc_id].text for doc_id in range(len(TEXTS))]
    )
    correct_key_rows, wrong_key_rows = (
        by_id(pseudonymise(pseudonymised, key, reverse=True))
        for key in ("key", "other key")
    )
    assert [correct_key_rows[doc_id].text for doc_id in range(len(TEXTS))] == TEXTS
    assert all(
        wrong_key_rows[doc_id].text != TEXTS[doc_id]
        for doc_id in range(len(PII_SAMPLES))
    )


def test_pseudonymises_selected_kinds_without_python_udfs_or_a_shuffle(spark):
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit("4111111111111112 1984-02-29").alias("text")
    )
    result = pseudonymise(docs, "key", kinds=["date", "card"])
    assert [entry.kind for entry in result.first().pseudonyms] == ["date"]
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result))
    assert pseudonymise(make_empty_documents(spark), "key", kinds=["ip"]).count() == 0
