"""Test that pseudonyms are valid, consistent, one-to-one and reversible. All PII and secrets here are synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, floor, lit

from martloom.llm.feistel import permute
from martloom.llm.pseudonyms import pseudonymise, depseudonymise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    with_conflicting_columns,
)

VALID_PII = {
    "4111111111111111": "card",
    "5500 0000 0000 0004": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "bank_account",
    "GB82WEST12345698765432": "bank_account",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "+442079460958": "phone",
    "078-05-1120": "social_security",
    "192.0.2.17": "ip_address",
    "2024-02-29": "date",
    "1900/01/01": "date",
    "12/31/2099": "date",
    "31.01.1987": "date",
    "Ann.Lee+77@mail.example.com": "email",
    "rené.42@example.org": "email",
}
INVALID_PII = [
    "4111111111111112",
    "41111111111111111111111",
    "id4111111111111111",
    "0.4111111111111111",
    "GB83WEST12345698765432",
    "666-05-1120",
    "078-00-1120",
    "192.0.2.256",
    "192.0.02.1",
    "1.2.3.4.5",
    "2023-02-29",
    "1899-12-31",
    "31/12/2020",
    "+1 2 3",
    "version 3.0 costs 1,234.50 @ 5%",
    "commit 0123456789abcdef0123456789abcdef01234567",
]


def mask_texts(spark, texts, key="key", **options):
    rows_by_id = collect_by_id(
        pseudonymise(
            with_conflicting_columns(corpus(spark, enumerate(texts))), key, **options
        )
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


def test_replaces_valid_pii_and_preserves_format(spark):
    secret = "0123456789abcdefABCDEF0123456789"
    cases = [("See (", value, ").", kind) for value, kind in VALID_PII.items()]
    cases += [
        (affix, value, affix[::-1], kind)
        for value, kind in VALID_PII.items()
        for affix in ("", "12,")
    ]
    cases += [
        ('TOKEN = "', secret, '"', "secret"),
        ("", "2020-05-06", "T10:30", "date"),
    ]
    for row, (prefix, value, suffix, kind) in zip(
        mask_texts(spark, ["".join(case[:3]) for case in cases]), cases
    ):
        pseudonym = row["text"].removeprefix(prefix).removesuffix(suffix)
        assert pseudonym != value and shape(pseudonym) == shape(value)
        assert row["replaced"] == [kind]


def test_round_trip_detects_and_restores_each_pii_kind(spark):
    text = "; ".join(VALID_PII)
    restored = depseudonymise(
        corpus(spark, [(1, mask_texts(spark, [text])[0]["text"])]), "key"
    ).first()
    assert (restored.text, restored.replaced) == (text, list(VALID_PII.values()))


def test_text_without_valid_pii_is_unchanged(spark):
    texts = [*INVALID_PII, *EDGE_CASE_TEXTS, "1 " * 300_000, "a.b" * 100_000 + "@"]
    assert [(row["text"], row["replaced"]) for row in mask_texts(spark, texts)] == [
        (text, []) for text in texts
    ]
    assert pseudonymise(corpus(spark, []), "key").count() == 0


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    texts = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "+1 (202) 555-0143",
        "202-555-0143",
        "2024-02-29",
        "29.02.2024",
    ]
    texts += [
        "ann@example.com",
        "ANN@EXAMPLE.COM",
        "filler " * 200_000 + "4111111111111111",
    ]
    (
        card,
        dashed_card,
        phone,
        national_phone,
        iso_date,
        dotted_date,
        email,
        upper_email,
        long_text,
    ) = (row["text"] for row in mask_texts(spark, texts))
    assert card == extract_digits(dashed_card) == extract_digits(long_text)
    assert extract_digits(phone) == "1" + extract_digits(national_phone)
    assert datetime.fromisoformat(iso_date) == datetime.strptime(
        dotted_date, "%d.%m.%Y"
    )
    assert email.upper() == upper_email
    assert mask_texts(spark, texts[:1], "another key")[0]["text"] != card
    assert mask_texts(spark, texts[:1], kinds=["date"])[0]["text"] == texts[0]


def test_pseudonyms_are_valid_distinct_and_reversible(spark):
    cards = list(filter(passes_luhn, map(str, range(4 * 10**15, 4 * 10**15 + 3000))))
    dates = [str(date(1900, 1, 1) + timedelta(243 * i)) for i in range(300)]
    ip_addresses = [f"{i % 256}.{i // 3}.255.0" for i in range(300)]
    ssns = [f"{area:03d}-01-0001" for area in range(599, 900) if area != 666]
    rows = [
        (None, " | ".join(values))
        for values in zip(cards, dates, ip_addresses, ssns, strict=True)
    ]
    masked = (
        pseudonymise(corpus(spark, rows + rows[:1]), "key")
        .select("doc_id", "text")
        .collect()
    )

    cards, dates, ip_addresses, ssns = (
        set(values) for values in zip(*(row.text.split(" | ") for row in masked))
    )
    assert (
        len(cards)
        == len(dates)
        == len(ip_addresses)
        == len(ssns)
        == len(rows)
        == len(masked) - 1
    )
    assert all(map(passes_luhn, cards)) and all(map(ipaddress.ip_address, ip_addresses))
    assert all(1900 <= date.fromisoformat(iso_date).year <= 2099 for iso_date in dates)
    assert all(
        re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", ssn)
        for ssn in ssns
    )
    assert {
        row.text for row in depseudonymise(corpus(spark, masked), "key").collect()
    } == {text for _, text in rows}


def test_feistel_network_permutes_entire_domain(spark):
    symbols = array(col("id") % 3, floor(col("id") / 3) % 10, floor(col("id") / 30))
    pairs = (
        spark.range(210)
        .select(symbols, permute(symbols, lit([3, 10, 7]), lit("key")))
        .collect()
    )
    assert sorted(permuted for _, permuted in pairs) == sorted(
        original for original, _ in pairs
    )
    assert sum(original == permuted for original, permuted in pairs) < 10


@pytest.mark.parametrize(
    ("key", "kinds"), [("", ["card"]), ("key", []), ("key", ["name"])]
)
def test_rejects_empty_key_or_invalid_kinds(spark, key, kinds):
    with pytest.raises(ValueError):
        pseudonymise(corpus(spark, []), key, kinds)
