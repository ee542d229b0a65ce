"""All numbers, addresses and keys here are made up for the tests."""

import hashlib
import re
from datetime import date, datetime, timedelta
from ipaddress import IPv6Address
from itertools import product

import pytest
import xxhash
from pyspark.sql.functions import array, col, expr, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_documents_df,
    create_df,
    generate_text,
)
from tuneloom.llm import jobs, pseudonyms

KEY = "test key"
PII_EXAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "3056 930902 5904": "card",
    "5555 5555 5555 4444": "card",
    "4111-1111-1111-1111": "card",
    "6205500000000000004": "card",
    "6205 5000 0000 0000 004": "card",
    "BE68 5390 0754 7034": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "de89370400440532013000": "iban",
    "gb82 west 1234 5698 7654 32": "iban",
    "123-45-6789": "ssn",
    "192.0.2.17": "ipv4",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+1 202 555 0143": "phone",
    "(202) 555 0143": "phone",
    "+44 20 7946 0958": "phone",
    "Jo.Doe7@example.org": "email",
    "jo.doe7@EXAMPLE.ORG": "email",
    "1984-02-29": "date",
    "1984/02/29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
    "February 29, 1984": "date",
    "29 February 1984": "date",
    "15-03-1984": "date",
    "202 555 0143": "phone",
    "+49 30 901820": "phone",
    "+44 (0)20 7946 5958": "phone",
    "123 45 6789": "ssn",
    "4111\xa01111\xa01111\xa01111": "card",
    "2024@example.org": "email",
}
NON_PII_EXAMPLES = [
    "4111111111111112",
    "x4111111111111111",
    "0.4111111111111111",
    "GB83 WEST 1234 5698 7654 32",
    "2024 4111 1111 1111 1112",
    "6205 5000 0000 0000 005",
    "gb83 west 1234 5698 7654 32",
    "2001:db8:1:2:3::5:6:7",
    "2001:db8:1:2:3:4:5:6:7",
    "20:01:0d:b8:00:01 at 20:15:30",
    "years[2000::2] and face::add",
    "666-45-6789",
    "123-00-6789",
    "192.0.2.256",
    "1.2.3.4.5",
    "1983-02-29",
    "1899-12-31",
    "13/13/2000",
    "+12 345",
    "version 4.0, page 3 @ home",
]


def pseudonymize_texts(spark, texts, key=KEY, **options):
    result_col = pseudonyms.pseudonymize_text(col("text"), key, **options)
    return [
        row[1]
        for row in sorted(
            create_df(spark, enumerate(texts)).select("doc_id", result_col).collect()
        )
    ]


@pytest.fixture(scope="module")
def pseudonym(spark):
    results = pseudonymize_texts(
        spark, [f"({value}). Or {value}!!" for value in PII_EXAMPLES]
    )
    for result, kind in zip(results, PII_EXAMPLES.values()):
        first, second = result.pseudonyms
        assert first == second and first.kind == kind
        assert result.text == f"({first.value}). Or {first.value}!!"
    return {
        value: result.pseudonyms[0].value
        for value, result in zip(PII_EXAMPLES, results)
    }


def extract_digits(value):
    return re.sub(r"\D", "", value)


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def passes_luhn(value):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


def test_replaces_values_and_preserves_format(pseudonym):
    assert all(new != old for old, new in pseudonym.items())
    assert all(
        shape(new) == shape(old)
        for old, new in pseudonym.items()
        if "February" not in old
    )


def test_pseudonyms_are_valid_for_their_pii_kind(spark, pseudonym):
    second_pass = pseudonymize_texts(spark, pseudonym.values())
    assert [result.pseudonyms[0].kind for result in second_pass] == list(
        PII_EXAMPLES.values()
    )
    assert passes_luhn(pseudonym["4111111111111111"]) and passes_luhn(
        pseudonym["3782-822463-10005"]
    )
    iban = pseudonym["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert (
        iban.startswith("GB")
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )
    assert pseudonym["+44 20 7946 0958"].startswith("+44 ")


def test_pseudonyms_are_consistent_across_formats(pseudonym):
    assert (
        extract_digits(pseudonym["4111 1111 1111 1111"])
        == pseudonym["4111111111111111"]
    )
    assert (
        extract_digits(pseudonym["6205 5000 0000 0000 004"])
        == pseudonym["6205500000000000004"]
    )
    assert (
        pseudonym["gb82 west 1234 5698 7654 32"]
        == pseudonym["GB82 WEST 1234 5698 7654 32"].lower()
    )
    assert extract_digits(pseudonym["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonym["202-555-0143"]
    )
    assert (
        pseudonym["Jo.Doe7@example.org"].lower()
        == pseudonym["jo.doe7@EXAMPLE.ORG"].lower()
    )
    formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y", "%B %d, %Y", "%d %B %Y"]
    assert (
        len(
            {
                datetime.strptime(pseudonym[date(1984, 2, 29).strftime(fmt)], fmt)
                for fmt in formats
            }
        )
        == 1
    )


def test_different_key_produces_different_pseudonyms(spark, pseudonym):
    assert not {
        result.text for result in pseudonymize_texts(spark, PII_EXAMPLES, "other key")
    } & set(pseudonym.values())


def test_cipher_is_a_bijection_on_its_domain(spark):
    plaintext = array(col("id") % 7, expr("id DIV 7 % 10"), expr("id DIV 70"))
    ciphertext = pseudonyms.Cipher(KEY).permute(
        plaintext, lit([7, 10, 26]), lit("tweak")
    )
    pairs = spark.range(7 * 10 * 26).select(plaintext, ciphertext).collect()
    assert sorted(new for _, new in pairs) == sorted(old for old, _ in pairs)
    assert sum(old == new for old, new in pairs) < 8


def test_date_pseudonyms_are_distinct_and_in_range(spark):
    assert (date(2100, 1, 1) - date(1900, 1, 1)).days == pseudonyms.DAY_RADICES[
        0
    ] * pseudonyms.DAY_RADICES[1]
    days = [
        date(1900, 1, 1) + timedelta(offset)
        for offset in [*range(0, 73_049, 37), 73_048]
    ]
    [result] = pseudonymize_texts(spark, [" ".join(f"{day}T10:00" for day in days)])
    new_days = {date.fromisoformat(timestamp[:10]) for timestamp in result.text.split()}
    assert len(new_days) == len(days) == len(result.pseudonyms)
    assert all(1900 <= day.year <= 2099 for day in new_days)


def test_cipher_matches_reference_feistel_network(spark):
    def spark_hash(digest, position):
        return xxhash.xxh64_intdigest(
            position.to_bytes(4, "little"), xxhash.xxh64_intdigest(digest.encode(), 42)
        )

    state = [3, 1, 4, 1, 5]
    radices = [10, 26, 7, 2, 9999]
    ciphertext = pseudonyms.Cipher(KEY).permute(lit(state), lit(radices), lit("tweak"))
    for round_num in range(1, 11):
        fields = [
            hashlib.sha256(KEY.encode()).hexdigest(),
            "tweak",
            len(state),
            round_num,
            *state[1 - round_num % 2 :: 2],
        ]
        digest = hashlib.sha256("|".join(map(str, fields)).encode()).hexdigest()
        for position in range(round_num % 2, len(state), 2):
            state[position] = (
                state[position] + (spark_hash(digest, position) >> 2)
            ) % radices[position]
    assert spark.range(1).select(ciphertext).first()[0] == state


def test_date_mapping_is_bijective_even_with_ambiguous_day_and_month(spark):
    dates_df = spark.range(73_049).select(
        expr("date_format(DATE '1900-01-01' + int(id), 'dd/MM/yyyy') AS text")
    )
    permuted_df = pseudonyms.pseudonymize(dates_df, KEY, kinds=["date"])
    old, new = (df.toArrow()["text"].to_pylist() for df in [dates_df, permuted_df])
    assert sorted(new) == sorted(old) and sum(map(str.__eq__, old, new)) < 12


def test_adjacent_values_are_pseudonymized_independently(spark):
    values = [*PII_EXAMPLES, "2001:db8::1"]
    standalone = dict(
        zip(values, (result.text for result in pseudonymize_texts(spark, values)))
    )
    pairs = list(product(values, repeat=2))
    pair_results = zip(pairs, pseudonymize_texts(spark, map(" ".join, pairs)))
    assert [
        pair
        for pair, result in pair_results
        if result.text != " ".join(map(standalone.get, pair))
    ] == []


def test_non_ascii_email_pseudonyms_preserve_script_and_are_consistent_across_case(
    spark,
):
    local_parts = ["иван.петров", "Иван.ПЕТРОВ", "山田太郎", "Łukasz.żółć7"]
    results = pseudonymize_texts(
        spark, [f"{local_part}@example.org" for local_part in local_parts]
    )
    lowercase, mixed_case, han, polish = (
        result.text.removesuffix("@example.org") for result in results
    )
    assert (
        re.fullmatch("[а-я]{4}[.][а-я]{6}", lowercase)
        and mixed_case == lowercase[:5].title() + lowercase[5:].upper()
    )
    assert (
        re.fullmatch("[一-龥]{4}", han)
        and polish[:6].istitle()
        and polish[7:11] != "żółć"
    )
    assert not {lowercase, han} & set(local_parts)


def test_non_pii_and_edge_case_texts_are_unchanged(spark):
    texts = (
        NON_PII_EXAMPLES
        + EDGE_CASE_TEXTS
        + ["7" * 300_000, "a" * 300_000 + "@", "1." * 100_000]
    )
    assert pseudonymize_texts(spark, texts) == [(text, []) for text in texts]


def test_replaces_adjacent_values_at_end_of_long_text(spark, pseudonym):
    values = ["+1 (202) 555-0143", "192.0.2.17", "4111111111111111", "4111111111111111"]
    long_text = generate_text(1, 300_000)
    [result] = pseudonymize_texts(spark, [" ".join([long_text, *values])])
    assert result.text == " ".join([long_text, *map(pseudonym.get, values)])


def test_detects_pii_adjacent_to_words_and_numbers(spark, pseudonym):
    card = "4111 1111 1111 1111"
    iban = "BE68 5390 0754 7034"
    cases = [
        ("in 2024 {} paid", [card]),
        ("FY24 {}", [card]),
        ("2024-{}-0007", ["4111-1111-1111-1111"]),
        ("2024 {} {} 0007 {} 12345", [card, "5555 5555 5555 4444", card]),
        ("2024 {} {}", [card, "1984-02-29"]),
        ("{} {}", [card, "4111-1111-1111-1111"]),
        ("{} 003 is its code", [card]),
        ("{} {}", [card, "202-555-0143"]),
        ("{} {}", [card, "192.0.2.17"]),
        ("{} {}", [card, "123-45-6789"]),
        ("{} from then", ["gb82 west 1234 5698 7654 32"]),
        ("{} BIC GKCCBEBB", [iban]),
        ("{} EUR 20", [iban]),
        ("{} {}", [iban, card]),
        ("{} {}", ["+1 202 555 0143", "1984-02-29"]),
        ("{} 24 hours", ["+44 20 7946 0958"]),
        ("0007 " * 50_000 + "{}", [card]),
    ]
    results = pseudonymize_texts(
        spark, [template.format(*values) for template, values in cases]
    )
    for result, (template, values) in zip(results, cases):
        expected = [pseudonym[value] for value in values]
        assert [replacement.value for replacement in result.pseudonyms] == expected
        assert result.text == template.format(*expected)


def test_date_pseudonyms_are_consistent_for_unpadded_and_abbreviated_formats(
    spark, pseudonym
):
    formats = [
        "{0.day}.{0.month}.{0.year}",
        "{0.month}/{0.day}/{0.year}",
        "{0.day}/{0.month}/{0.year}",
        "{0:%b} {0.day}, {0.year}",
        "{0.day} {0:%b} {0.year}",
    ]
    old = date(1984, 2, 29)
    new = date.fromisoformat(pseudonym["1984-02-29"])
    results = pseudonymize_texts(spark, [fmt.format(old) for fmt in formats])
    assert [result.text for result in results] == [fmt.format(new) for fmt in formats]


def test_ipv6_pseudonyms_are_valid_distinct_and_consistent_across_formats(spark):
    hosts = [
        "2001:db8:85a3:8d3:1319:8a2e:370:7348",
        "fe80::1ff:fe23:4567:890a",
        "fd12:3456:0:1::10",
    ]
    old_addresses = [
        IPv6Address(host)
        for host in hosts + [f"2001:db8::{suffix:x}" for suffix in range(1, 300)]
    ]
    texts = [
        f"[{address}]:443, {address.exploded} or {str(address).upper()}."
        for address in old_addresses
    ]
    new_addresses = []
    for text, result in zip(texts, pseudonymize_texts(spark, texts)):
        [address] = {
            IPv6Address(replacement.value) for replacement in result.pseudonyms
        }
        assert [replacement.kind for replacement in result.pseudonyms] == [
            "ipv6"
        ] * 3 and len(result.text) == len(text)
        assert (
            result.text
            == f"[{address}]:443, {address.exploded} or {str(address).upper()}."
        )
        new_addresses.append(address)
    assert len(set(new_addresses)) == len(old_addresses) and all(
        old != new for old, new in zip(old_addresses, new_addresses)
    )
    assert new_addresses[1].is_link_local


def test_replaces_only_selected_kinds_and_preserves_other_columns(spark, pseudonym):
    documents_df = create_documents_df(spark, ["192.0.2.17 on 1984-02-29"])
    rows = pseudonyms.pseudonymize(
        documents_df.union(documents_df), KEY, kinds=["date"]
    ).collect()
    assert (
        rows
        == documents_df.withColumn(
            "text", lit(f"192.0.2.17 on {pseudonym['1984-02-29']}")
        ).collect()
        * 2
    )
    assert (
        pseudonyms.pseudonymize(create_df(spark, []), KEY, kinds=["ssn"]).count() == 0
    )
    with pytest.raises(ValueError):
        pseudonyms.pseudonymize(documents_df, KEY, kinds=["name"])


def test_replaces_only_pii_in_sample_documents(spark, sample_dir, sample_documents):
    result_df = jobs.pseudonymized_documents(spark, sample_dir)
    assert_no_python_udfs(result_df)
    texts = dict(result_df.select("doc_id", "text").collect())
    match_count = 0
    pii_pattern = r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+|\b[2-6]\d{15}\b"
    for document in sample_documents:
        old_text = document["text"]
        new_text = texts[document["doc_id"]]
        assert re.sub(pii_pattern, "", old_text) == re.sub(pii_pattern, "", new_text)
        for value in re.findall(pii_pattern, old_text):
            assert (value in new_text) == (value.isdigit() and not passes_luhn(value))
            match_count += 1
    assert match_count
