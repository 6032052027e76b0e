"""Test that pseudonyms are valid, format-preserving, consistent, one-to-one and reversible."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from cartlift.llm import jobs
from cartlift.llm.corpus import read_table
from cartlift.llm.pseudonyms import pseudonymize
from tests.llm.support import EDGE_CASE_TEXTS, by_id, documents, prose
from tests.support import get_executed_plan

# The key and all PII in this file are synthetic test data.
KEY = "test key"
PII_SAMPLES = {
    "Jo.Doe+7@mail.example.com": "email",
    "192.0.2.45": "ipv4",
    "1999-12-31": "date",
    "29.02.2004": "date",
    "07/04/1976": "date",
    "123-45-6789": "ssn",
    "+1 (013) 555-0100": "phone",
    "(202) 555-0143": "phone",
    "(303) 555 0143": "phone",
    "202.555.0143": "phone",
    "1-800-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban",
}
NON_PII_SAMPLES = [
    "4111111111111112",
    "41111111111111111111111",
    "256.1.1.1 and 1.2.3.4.5",
    "2023-02-30, 13/13/2001 and 1850-01-01",
    "666-45-6789 000-45-6789 123-00-6789",
    "version 2.0, page 12345, 3.14159, x4111111111111111",
    "name@ and @example.com",
    "DE88370400440532013000 and XX89370400440532013000",
]


def replace(spark, texts, key=KEY, reverse=False):
    rows = by_id(pseudonymize(documents(spark, texts), key, reverse))
    return [rows[n].text for n in range(len(rows))], [
        rows[n].pii_kinds for n in range(len(rows))
    ]


def format_mask(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    doubled = [
        int(digit) * (1 + n % 2) for n, digit in enumerate(reversed(digits(number)))
    ]
    return sum(value // 10 + value % 10 for value in doubled) % 10 == 0


def test_pseudonyms_preserve_format_and_are_reversible(spark):
    texts = [f"See ({value})." for value in PII_SAMPLES]
    replaced, kinds = replace(spark, texts)
    assert kinds == [[kind] for kind in PII_SAMPLES.values()]
    assert all(
        new != old and format_mask(new) == format_mask(old)
        for new, old in zip(replaced, texts)
    )
    assert replace(spark, replaced, reverse=True) == (texts, kinds)
    assert not set(replaced) & set(replace(spark, texts, "another key")[0])


def test_pseudonyms_are_consistent_across_formats(spark):
    texts = [
        "4111111111111111; 4111-1111-1111-1111; 4111 1111 1111 1111",
        "+1 (202) 555-0143; 202-555-0143; 1-202-555-0143; +12025550143",
        "2004-02-29; 29.02.2004; 02/29/2004; 2004-02-29T08:15",
        "jo.doe@example.com; Jo.Doe@Example.com",
        "+1 (202) 555-0143 4111111111111111",
    ]
    cards, phones, dates, emails, (phone_and_card,) = (
        text.split("; ") for text in replace(spark, texts)[0]
    )
    assert len({digits(card) for card in cards}) == 1 and passes_luhn(cards[0])
    assert len({digits(phone)[-10:] for phone in phones}) == 1 and phones[0].startswith(
        "+1 ("
    )
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%Y-%m-%dT08:15"]
    assert len(set(map(datetime.strptime, dates, date_formats))) == 1
    assert emails[0] == emails[1].lower()
    assert phone_and_card == f"{phones[0]} {cards[0]}"


def test_iban_pseudonyms_are_valid_and_consistent_despite_trailing_text(spark):
    (spaced, compact), _ = replace(
        spark, ["BE68 5390 0754 7034 EUR 50", "BE68539007547034"]
    )
    assert (
        spaced.replace(" ", "") == f"{compact}EUR50" and compact != "BE68539007547034"
    )
    assert int("".join(str(int(x, 36)) for x in compact[4:] + compact[:4])) % 97 == 1


def test_detects_card_number_adjacent_to_year(spark):
    cards = [x for n in range(400) if passes_luhn(x := f"2221 0000 0000 {n:04}")]
    texts = [f"in 2019 {card}" for card in cards] + [f"{card} 2019" for card in cards]
    replaced, kinds = replace(spark, texts)
    assert kinds == [["card"]] * len(texts)
    assert all(
        "2019" in text and card not in text for card, text in zip(cards * 2, replaced)
    )
    assert replace(spark, replaced, reverse=True)[0] == texts


def test_mapping_is_bijective_and_dates_remain_valid(spark):
    addresses = [".".join(f"{number:04}") for number in range(10_000)]
    dates = [
        str(date(1900, 1, 1) + timedelta(days))
        for days in [*range(0, 73_049, 73), 73_048]
    ]
    texts = [" ".join(values) for values in (addresses[:5000], addresses[5000:], dates)]
    *new_addresses, new_dates = replace(spark, texts)[0]
    new_addresses = " ".join(new_addresses).split()
    assert (
        sorted(new_addresses) == addresses
        and sum(map(str.__eq__, new_addresses, addresses)) < 9
    )
    parsed = {date.fromisoformat(value) for value in new_dates.split()}
    assert (
        len(parsed) == len(dates)
        and 1900 <= min(parsed).year
        and max(parsed).year <= 2099
    )


def test_edge_case_and_non_pii_texts_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *NON_PII_SAMPLES,
        "a" * 300_000 + "@",
        "1" * 300_000,
        "+2" + " 1x" * 100_000,
    ]
    assert replace(spark, texts) == (texts, [[]] * len(texts))


def test_replaces_pii_at_end_of_long_duplicate_texts_and_preserves_other_columns(spark):
    prefix = prose(0, 200_000)
    docs = documents(spark, [f"{prefix} 192.0.2.45"]).withColumn("fields", lit(1))
    first, second = pseudonymize(
        docs.union(docs).withColumn("pii_kinds", lit(0)), KEY
    ).collect()
    assert first == second and (first.fields, first.pii_kinds) == (1, ["ipv4"])
    assert first.text.startswith(prefix) and not first.text.endswith("192.0.2.45")


def test_handles_empty_input_and_rejects_empty_key(spark):
    assert replace(spark, []) == ([], [])
    with pytest.raises(ValueError):
        pseudonymize(documents(spark, []), "")


def test_job_replaces_all_pii_without_python_udfs_or_shuffle(spark, small_shop):
    result = jobs.pseudonymized_documents(spark, small_shop)
    rows = by_id(result)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))
    pii_pattern = r"\S+@\S+|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    for doc in read_table(spark, small_shop, "documents").collect():
        values = [
            x
            for x in re.findall(pii_pattern, doc.text)
            if not x.isdigit() or passes_luhn(x)
        ]
        row = rows[doc.doc_id]
        assert row.n_pseudonyms == len(values) and not any(
            value in row.text for value in values
        )
        assert values or row.text == doc.text
