"""Format-preserving pseudonymisation of PII, using only Spark SQL expressions.

Each value is matched by a regex, validated and parsed into bounded integers. A keyed Feistel network encrypts the
integers within their bounds, and the result is written in the original format with recomputed check digits. The
pseudonym depends only on the key and the value, so equal values map consistently across documents and runs, without
a lookup table or a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.documents import let

ROUNDS = 10

# Takes an array of numbers and an array of their exclusive upper bounds; returns the encrypted numbers.
Cipher = Callable[[Column, Column], Column]

# Each character is replaced by one from the same alphabet. All other characters are left unchanged.
_ALPHABETS = [
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
]

# Dates are permuted among the 17 × 4297 days of the years 1900 to 2099.
_FIRST_DAY, _DAY_RANGES = "1900-01-01", [17, 4297]


@dataclass(frozen=True)
class PiiFormat:
    """The regex and rewrite function for one PII type. ``rewrite`` returns null if the match is invalid."""

    pattern: str
    rewrite: Callable[[Column, Cipher], Column]


def feistel(
    numbers: Column, bounds: Column, key: Column, reverse: bool = False
) -> Column:
    """Encrypt an array of up to 64 numbers, each in ``[0, bound)``, or decrypt it if ``reverse`` is set.

    The Feistel halves are the even and odd indices. Each round adds offsets to one half, modulo the bounds, derived
    from the SHA-512 of the key, the round and the other half. Results are always in bounds, so no cycle walking is needed.
    """

    def run_rounds(moduli: Column) -> Column:
        hex_width = F.least(
            F.lit(12), F.floor(128 / F.greatest(F.ceil(F.size(moduli) / 2), F.lit(1)))
        ).cast("int")

        def apply_round(state: Column, round_index: Column) -> Column:
            def shift_element(digest: Column, number: Column, index: Column) -> Column:
                offset = F.conv(
                    digest.substr(F.shiftright(index, 1) * hex_width + 1, hex_width),
                    16,
                    10,
                ).cast("long")
                shifted = F.pmod(
                    number - offset if reverse else number + offset, moduli[index]
                )
                return F.when(index % 2 == round_index % 2, shifted).otherwise(number)

            other_half = F.filter(state, lambda _, index: index % 2 != round_index % 2)
            message = F.concat_ws(
                "|",
                key,
                round_index,
                moduli.cast("array<string>"),
                other_half.cast("array<string>"),
            )
            return let(
                F.sha2(message, 512),
                lambda digest: F.transform(
                    state, lambda x, i: shift_element(digest, x, i)
                ),
            )

        round_indices = list(range(ROUNDS))
        return F.aggregate(
            F.lit(round_indices[::-1] if reverse else round_indices),
            numbers.cast("array<long>"),
            apply_round,
        )

    return let(bounds, run_rounds)


def _encrypt_characters(value: Column, cipher: Cipher) -> Column:
    """Encrypt the letters and digits as one block, keeping each within its alphabet."""
    char_pattern = f"[{''.join(_ALPHABETS)}]"

    def encode_character(character: Column) -> Column:
        alphabet = F.filter(F.lit(_ALPHABETS), lambda chars: chars.contains(character))[
            0
        ]
        return let(
            alphabet,
            lambda chars: F.struct(
                chars.alias("alphabet"), (F.position(character, chars) - 1).alias("at")
            ),
        )

    def encrypt(encoded: Column) -> Column:
        numbers = cipher(
            encoded["at"],
            F.transform(encoded["alphabet"], lambda alphabet: F.length(alphabet)),
        )
        return F.zip_with(
            encoded["alphabet"],
            numbers,
            lambda alphabet, index: alphabet.substr(index.cast("int") + 1, F.lit(1)),
        )

    return _interleave(
        F.split(value, char_pattern),
        let(
            F.transform(_extract_matches(value, char_pattern), encode_character),
            encrypt,
        ),
    )


def _pseudonymise_email(value: Column, cipher: Cipher) -> Column:
    local_part, domain = (F.substring_index(value, "@", side) for side in (1, -1))
    return F.concat(_encrypt_characters(local_part, cipher), F.lit("@"), domain)


def _pseudonymise_phone(value: Column, cipher: Cipher) -> Column:
    country_pattern = r"^\+(?:\d{1,3}(?=\D)|\d)"
    encrypted = F.concat(
        F.regexp_extract(value, country_pattern, 0),
        _encrypt_characters(F.regexp_replace(value, country_pattern, ""), cipher),
    )
    return F.when(F.size(_extract_matches(value, r"\d")).between(8, 15), encrypted)


def _luhn_sum(value: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    digits = F.reverse(_extract_matches(value, r"\d").cast("array<int>"))
    terms = F.transform(
        digits,
        lambda digit, index: F.when(index % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def _encrypt_preserving_luhn_sum(value: Column, cipher: Cipher) -> Column:
    def append_check_digit(payload: Column) -> Column:
        return F.concat(
            payload,
            F.pmod(
                _luhn_sum(value) - _luhn_sum(F.concat(payload, F.lit("0"))), 10
            ).cast("string"),
        )

    return let(
        _encrypt_characters(F.left(value, F.length(value) - 1), cipher),
        append_check_digit,
    )


def _pseudonymise_card(value: Column, cipher: Cipher) -> Column:
    return F.when(_luhn_sum(value) == 0, _encrypt_preserving_luhn_sum(value, cipher))


def _pseudonymise_account(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise 16 digits that fail the Luhn check: an account or mistyped card number is still identifying."""
    return F.when(_luhn_sum(value) != 0, _encrypt_preserving_luhn_sum(value, cipher))


def _pseudonymise_iban(value: Column, cipher: Cipher) -> Column:
    country = value.substr(1, 2)
    account = value.substr(5, 64)

    def build_iban(bban: Column) -> Column:
        def update_mod97(acc: Column, character: Column) -> Column:
            return (
                F.concat(acc.cast("string"), F.conv(character, 36, 10)).cast("int") % 97
            )

        remainder = F.aggregate(
            _extract_matches(F.concat(bban, country, F.lit("00")), r"\w"),
            F.lit(0),
            update_mod97,
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, bban)

    return F.when(
        build_iban(account) == value,
        let(_encrypt_characters(account, cipher), build_iban),
    )


def _pseudonymise_ssn(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise a valid SSN: area 001 to 899 excluding 666, with a non-zero group and serial."""
    area, group, serial = (F.split(value, "-")[index].cast("int") for index in range(3))

    def format_ssn(encrypted: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            encrypted[0] + 1 + (encrypted[0] >= 665).cast("int"),
            encrypted[1] + 1,
            encrypted[2] + 1,
        )

    numbers = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(is_valid, let(cipher(numbers, F.lit([898, 99, 9999])), format_ssn))


def _pseudonymise_ip_address(value: Column, cipher: Cipher) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    return F.when(
        F.array_max(octets) < 256,
        F.array_join(cipher(octets, F.lit([256] * 4)).cast("array<string>"), "."),
    )


def _pseudonymise_date(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise a yyyy-MM-dd, dd.MM.yyyy or MM/dd/yyyy date, using the same date mapping for all three formats."""
    iso_date = F.regexp_replace(
        F.regexp_replace(value, r"(..)\.(..)\.(.+)", "$3-$2-$1"),
        "(..)/(..)/(.+)",
        "$3-$1-$2",
    )
    base_date, (rows, columns) = F.lit(_FIRST_DAY).cast("date"), _DAY_RANGES
    output_format = (
        F.when(value.contains("."), "$3.$2.$1")
        .when(value.contains("/"), "$2/$3/$1")
        .otherwise("$1-$2-$3")
    )

    def format_date(encrypted: Column) -> Column:
        new_date = F.date_add(
            base_date, (encrypted[0] * columns + encrypted[1]).cast("int")
        ).cast("string")
        return F.regexp_replace(new_date, F.lit("(.+)-(.+)-(.+)"), output_format)

    def encrypt_date(day_offset: Column) -> Column:
        numbers = F.array(F.floor(day_offset / columns), day_offset % columns)
        return F.when(
            day_offset.between(0, rows * columns - 1),
            let(cipher(numbers, F.lit(_DAY_RANGES)), format_date),
        )

    return let(F.datediff(iso_date.try_cast("date"), base_date), encrypt_date)


PII_FORMATS = {
    "email": PiiFormat(
        r"[\p{L}\d_.%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        _pseudonymise_email,
    ),
    "iban": PiiFormat(
        r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){1,6} \d{4}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    "card": PiiFormat(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}", _pseudonymise_card
    ),
    "account": PiiFormat(r"\d{16}|\d{4}(?:-\d{4}){3}", _pseudonymise_account),
    "phone": PiiFormat(
        r"\+[1-9]\d{7,14}|(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+[1-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]\d{1,4}){0,4}[ .-]\d{2,8}",
        _pseudonymise_phone,
    ),
    "ssn": PiiFormat(r"\d{3}-\d{2}-\d{4}", _pseudonymise_ssn),
    "ip": PiiFormat(
        r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})", _pseudonymise_ip_address
    ),
    "date": PiiFormat(
        r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}", _pseudonymise_date
    ),
}


def pseudonymise(
    docs: DataFrame,
    key: str,
    kinds: Collection[str] = tuple(PII_FORMATS),
    reverse: bool = False,
) -> DataFrame:
    """Replace the PII in each document's ``text`` and list each replacement's ``kind`` and ``value`` in ``pseudonyms``.

    ``kinds`` are keys of ``PII_FORMATS``. Matches that fail validation or are part of a longer word or number are left
    unchanged. Email domains and phone country codes are preserved. With ``reverse``, the same key restores the
    original values. The key appears in the query plan, so the job's logs are as sensitive as the key itself.

    Null text stays null. Null and empty texts have no pseudonyms. Duplicate rows are processed independently.
    """
    if not key or not kinds:
        raise ValueError("Pseudonyms need a key and at least one kind")
    formats = {
        kind: PII_FORMATS[kind] for kind in sorted(kinds, key=list(PII_FORMATS).index)
    }
    alternatives = "|".join(pii_format.pattern for pii_format in formats.values())
    pattern = rf"(?<![\wÀ-ɏ])(?<!\d\.)(?:{alternatives})(?:(?=T\d\d:)|(?![\wÀ-ɏ]|\.\d))"

    def replace_match(value: Column) -> Column:
        def try_format(kind: str, pii_format: PiiFormat) -> Column:
            cipher = partial(
                feistel, key=F.sha2(F.lit(f"{kind}|{key}"), 256), reverse=reverse
            )
            pseudonym = F.when(
                value.rlike(f"^(?:{pii_format.pattern})$"),
                pii_format.rewrite(value, cipher),
            )
            return let(
                pseudonym,
                lambda result: F.when(
                    result.isNotNull(), _pseudonym_struct(kind, result)
                ),
            )

        return F.coalesce(
            *(try_format(kind, pii_format) for kind, pii_format in formats.items()),
            _pseudonym_struct(None, value),
        )

    text = F.col("text").cast("string")
    replacements = F.transform(
        _extract_matches(F.coalesce(text, F.lit("")), pattern), replace_match
    ).alias("found")
    rewritten = F.when(
        F.size("found") > 0, _interleave(F.split(text, pattern), F.col("found.value"))
    ).otherwise(text)
    pseudonyms = F.filter("found", lambda entry: entry["kind"].isNotNull())
    scanned = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text", replacements
    )
    return scanned.select(
        "doc_id", rewritten.alias("text"), pseudonyms.alias("pseudonyms")
    )


def _pseudonym_struct(kind: str | None, value: Column) -> Column:
    return F.struct(F.lit(kind).cast("string").alias("kind"), value.alias("value"))


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _interleave(gaps: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, values, lambda gap, value: F.concat_ws("", gap, value)), ""
    )
