"""All numbers, addresses and secrets in this file are synthetic test data."""

import re
from datetime import date
from ipaddress import IPv4Address, IPv6Address

import pytest

from starledger.llm import queries
from starledger.llm.feistel import FeistelCipher
from starledger.llm.pii import pseudonymize, depseudonymize
from tests.llm.support import documents, table_rows, with_conflicting_columns
from tests.support import settings

SECRET = b"made-up secret"
VALUES = {
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "GB82WEST12345698765432": "iban",
    "219-09-9999": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+1 (013) 555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.77": "ip_address",
    "Jo.Doe7@mail.example.org": "email",
    "jo.doe7@mail.example.org": "email",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
    "February 29, 1984": "date",
}
INVALID_PII_TEXT = (
    "4111111111111112, GB83WEST12345698765432, 666-09-9999, 102-555-0143, 192.0.2.256, 1.2.3.4.5, "
    "1985-02-29, x4111111111111111, version 4.0, 3.4111111111111111, @handle"
)


@pytest.fixture(scope="module")
def pseudonyms(spark):
    rows = [(doc_id, f"é {value}, {value}.") for doc_id, value in enumerate(VALUES)]
    pseudonym_by_value = {}
    for value, row in zip(
        VALUES, pseudonymize(documents(spark, rows), SECRET).orderBy("doc_id").collect()
    ):
        first, second = (row.text[span.start : span.end] for span in row.pii)
        assert [span.kind for span in row.pii] == [VALUES[value]] * 2
        assert row.text == f"é {first}, {second}." and first == second != value
        pseudonym_by_value[value] = first
    return pseudonym_by_value


def extract_digits(text):
    return re.sub(r"\D", "", text)


def is_valid_card_number(number):
    digits = [int(digit) for digit in reversed(number)]
    return (
        number[0] in "23456"
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


@pytest.mark.parametrize("size", [1, 2, 10, 37, 1000])
def test_cipher_is_an_invertible_permutation(size):
    encrypted = [
        FeistelCipher(SECRET).permute(value, size, "tweak") for value in range(size)
    ]
    assert sorted(encrypted) == list(range(size))
    assert [
        FeistelCipher(SECRET, inverse=True).permute(x, size, "tweak") for x in encrypted
    ] == list(range(size))


def test_secret_and_tweak_both_change_the_permutation():
    assert (
        len(
            {
                FeistelCipher(secret).permute(5, 10**12, tweak)
                for secret in (b"a", b"b")
                for tweak in "xy"
            }
        )
        == 4
    )


def test_pseudonyms_preserve_format(pseudonyms):
    def get_format_mask(text):
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))

    for value, pseudonym in pseudonyms.items():
        assert get_format_mask(value) == get_format_mask(pseudonym) or value.startswith(
            "February"
        )


def test_pseudonyms_are_valid(pseudonyms):
    assert is_valid_card_number(pseudonyms["4111111111111111"])
    iban = pseudonyms["GB82WEST12345698765432"]
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert IPv4Address(pseudonyms["192.0.2.77"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert (
        pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
        == pseudonyms["GB82WEST12345698765432"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202.555.0143"]
    )
    assert (
        pseudonyms["Jo.Doe7@mail.example.org"].lower()
        == pseudonyms["jo.doe7@mail.example.org"]
    )
    pseudonym_date = date.fromisoformat(pseudonyms["1984-02-29"])
    assert [
        pseudonyms[value] for value in ("29.02.1984", "02/29/1984", "February 29, 1984")
    ] == [
        f"{pseudonym_date:%d.%m.%Y}",
        f"{pseudonym_date:%m/%d/%Y}",
        f"{pseudonym_date:%B} {pseudonym_date.day}, {pseudonym_date.year}",
    ]


def test_replaces_full_values_regardless_of_surrounding_text(spark):
    cases = [
        ("pay ", "BE68 5390 0754 7034", " 100 EUR", "iban"),
        ("", "ES91 2100 0418 4502 0005 1332", " BANK", "iban"),
        ("", "NO93 8601 1117 947", "", "iban"),
        ("", "MT84 MALT 0110 0001 2345 MTLC AST0 01S", ".", "iban"),
        ("<", "josé@example.org", ">", "email"),
        ("写信给", "Müller@bücher.example", "", "email"),
        ("", "İpek.groß@example.org", "", "email"),
        ("", "+49 (30) 901820", " (12 lines)", "phone"),
        ("[", "2001:db8::8a2e:370:7334", "]:80, 2024:12:30", "ip_address"),
    ]
    docs = documents(
        spark, [(doc_id, "".join(case[:3])) for doc_id, case in enumerate(cases)]
    )
    pseudonymized_df = pseudonymize(docs, SECRET)
    for (prefix, value, suffix, kind), row in zip(
        cases, pseudonymized_df.orderBy("doc_id").collect(), strict=True
    ):
        assert [tuple(span) for span in row.pii] == [
            (kind, len(prefix), len(prefix + value))
        ]
        assert (
            row.text.startswith(prefix)
            and row.text.endswith(suffix)
            and value not in row.text
        )
    assert table_rows(
        depseudonymize(pseudonymized_df, SECRET), "doc_id", "text"
    ) == table_rows(docs)


def test_phone_number_span_excludes_adjacent_value(spark):
    rows = enumerate(
        f"+44 20 7946 0958 {suffix}"
        for suffix in ("219-09-9999", "12 March 1984", "or not")
    )
    result = pseudonymize(documents(spark, rows), SECRET).orderBy("doc_id").collect()
    assert [[span.kind for span in row.pii] for row in result] == [
        ["phone", "ssn"],
        ["phone", "date"],
        ["phone"],
    ]
    assert len({row.text[: row.pii[0].end] for row in result}) == 1


def test_compressed_and_expanded_ipv6_map_to_same_address(spark):
    addresses = ["2001:db8::8a2e:370:7334", "2001:0DB8:0000:0000:0000:8A2E:0370:7334"]
    compressed, expanded = (
        row.text
        for row in pseudonymize(
            documents(spark, enumerate(addresses)), SECRET
        ).collect()
    )
    assert IPv6Address(compressed) == IPv6Address(expanded) != IPv6Address(addresses[0])
    assert [len(compressed), len(expanded)] == list(map(len, addresses))


def test_edge_case_rows_round_trip(spark):
    pii_text = " ".join(value for value in VALUES if not value.startswith("+44"))
    rows = [(1, INVALID_PII_TEXT), (2, None), (3, ""), (4, pii_text), (4, pii_text)]
    rows.append(
        (None, "word " * 100_000 + "a" * 100_000 + " 219-09-9999\n" + "7" * 100_000)
    )
    docs = with_conflicting_columns(documents(spark, rows))
    pseudonymized_df = pseudonymize(docs, SECRET)
    result = pseudonymized_df.orderBy("doc_id").collect()
    assert [len(row.pii) for row in result] == [
        1,
        0,
        0,
        0,
        len(VALUES) - 1,
        len(VALUES) - 1,
    ]
    assert [row.text for row in result[1:4]] == [INVALID_PII_TEXT, None, ""]
    columns = [name for name in docs.columns if name != "pii"]
    assert table_rows(depseudonymize(pseudonymized_df, SECRET), *columns) == table_rows(
        docs, *columns
    )
    assert table_rows(
        depseudonymize(pseudonymized_df, b"another secret"), *columns
    ) != table_rows(docs, *columns)


def test_empty_table(spark):
    assert pseudonymize(documents(spark, []), SECRET).isEmpty()


def test_query_replaces_all_pii_and_preserves_other_text(spark, folder):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\b\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b(?:\d+\.){3}\d+"
    )
    before = table_rows(
        queries.read_table(spark, folder, "documents"), "doc_id", "text"
    )
    with settings(spark, {queries.PII_SECRET_SETTING: SECRET.decode()}):
        after = table_rows(
            queries.pii_pseudonyms(spark, folder), "doc_id", "text", "n_pii"
        )
    assert sum(pii_count for *_, pii_count in after) > 20
    for (_, input_text), (_, output_text, pii_count) in zip(before, after, strict=True):
        matches = pii_pattern.findall(input_text)
        invalid_cards = [
            value
            for value in matches
            if value.isdigit() and not is_valid_card_number(value)
        ]
        assert [value for value in matches if value in output_text] == invalid_cards
        assert pii_count == len(matches) - len(invalid_cards)
        assert pii_pattern.sub("", input_text) == pii_pattern.sub("", output_text)
