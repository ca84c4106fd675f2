"""Tests for PII pseudonymisation. All names, addresses and numbers are fictitious."""

import ipaddress
import re

import pytest

from riskframe.llm import jobs
from riskframe.llm.personal_names import GIVEN_NAMES
from riskframe.llm.surrogates import replace_personal_data
from tests.llm.support import DOCS_SCHEMA, generate_prose, with_clashing_columns
from tests.support import get_physical_plan, collect_sorted_rows

SECRET = "made up for the test"
PII_MENTIONS = [
    "Jo.Doe@Mail.example.org",
    "jo.doe@mail.example.org",
    "+1 (415) 555-0123",
    "415.555.0123",
    "4111 1111 1111 1111",
    "4111111111111111",
    "192.0.2.33",
    "078-05-1120",
    "DE89 3704 0044 0532 0130 00",
    "Maria Beispiel",
    "Frau Beispiel",
    "Beispiel",
    "Иван Примеров",
    "Ольга Примерова",
    "почта@пример.рф",
    "+49 30 1234567",
    "030 1234567",
    "2001:db8::8a2e:370:7334",
    "2001:0DB8:0000:0000:0000:8A2E:0370:7334",
    "2001:db8:8a2e:370::7334",
]


@pytest.fixture(scope="module")
def replaced(table) -> dict[str, str]:
    (row,) = replace_personal_data(
        table(DOCS_SCHEMA, [(1, "; ".join(PII_MENTIONS))]), SECRET
    ).collect()
    return dict(zip(PII_MENTIONS, row.text.split("; "), strict=True))


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def test_replaces_only_pii_in_sample_corpus(spark, corpus_dir, corpus_texts):
    with pytest.warns(UserWarning, match=jobs.SECRET_CONFIG_KEY):
        result = jobs.pseudonymised_documents(spark, corpus_dir)
    assert not re.search("Python|Arrow", get_physical_plan(result))
    pii_regex = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    pairs, rows = set(), result.collect()
    for row in rows:
        before = corpus_texts[row.doc_id]
        after = row.text or ""
        assert pii_regex.split(before) == pii_regex.split(
            after
        ) and row.n_replaced == len(pii_regex.findall(before))
        pairs |= set(zip(pii_regex.findall(before), pii_regex.findall(after)))
    originals, surrogates = map(set, zip(*pairs))
    assert (
        len(rows) == len(corpus_texts)
        and len(originals) == len(surrogates) == len(pairs) > 40
        and not originals & surrogates
    )


def test_surrogates_preserve_format_and_have_valid_checksums(replaced):
    assert all(before != after for before, after in replaced.items())
    assert all(
        shape(replaced[mention]) == shape(mention)
        for mention in PII_MENTIONS
        if re.search(r"[\d@]", mention)
    )
    card = [int(digit) for digit in replaced["4111111111111111"]]
    assert (
        card[0] == 4
        and (sum(card[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in card[::2]))
        % 10
        == 0
    )
    iban = replaced["DE89 3704 0044 0532 0130 00"].replace(" ", "")
    assert (
        iban[:2] == "DE"
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )
    assert ipaddress.ip_address(replaced["192.0.2.33"])


def test_entity_variants_map_to_same_surrogate(replaced):
    assert (
        replaced["Jo.Doe@Mail.example.org"].lower()
        == replaced["jo.doe@mail.example.org"]
    )
    assert extract_digits(replaced["+1 (415) 555-0123"]) == "1" + extract_digits(
        replaced["415.555.0123"]
    )
    assert replaced["+49 30 1234567"] == "+49 " + replaced["030 1234567"][1:]
    assert (
        extract_digits(replaced["4111 1111 1111 1111"]) == replaced["4111111111111111"]
    )
    family_name = replaced["Beispiel"]
    assert replaced["Frau Beispiel"] == f"Frau {family_name}" and replaced[
        "Maria Beispiel"
    ].endswith(f" {family_name}")


def test_compressed_and_expanded_ipv6_map_to_same_surrogate(replaced):
    compressed, expanded, other = (
        ipaddress.IPv6Address(replaced[mention])
        for mention in PII_MENTIONS
        if ":" in mention
    )
    assert compressed == expanded != other


def test_name_surrogates_preserve_gender_and_script(replaced):
    assert replaced["Maria Beispiel"].split()[0] in GIVEN_NAMES["Latin", "female"]
    for name, gender, suffix in [
        ("Иван Примеров", "male", "ов"),
        ("Ольга Примерова", "female", "ова"),
    ]:
        given_name, family_name = replaced[name].split()
        assert given_name in GIVEN_NAMES["Cyrillic", gender] and re.fullmatch(
            f"[А-Я][а-я]+{suffix}", family_name
        )
    assert re.fullmatch(r"[а-я]{5}@[а-я]{6}\.рф", replaced["почта@пример.рф"])


def test_surrogates_do_not_collide_across_documents_in_small_value_space(
    table, many_tasks, no_broadcast
):
    # These use 20 of the 25 possible addresses in this format. The first is a hot key, in a third of the documents.
    emails = [f"{user}@{host}.io" for user in "aeio" for host in "aeiou"]
    texts = emails * 15 + emails[:1] * 150
    actual = dict(
        replace_personal_data(table(DOCS_SCHEMA, enumerate(texts)), SECRET)
        .select("doc_id", "text")
        .collect()
    )
    pairs = {(text, actual[doc_id]) for doc_id, text in enumerate(texts)}
    assert len(pairs) == len(set(actual.values()) - set(emails)) == len(emails)


def test_handles_nulls_duplicates_long_text_and_different_secret(table, replaced):
    non_pii_text = "In 2021, version 1.2.3.4.5 cost 3.14159265358979323 at 999.1.1.1, on 2021:03:04 at 12:30:45 in a::b."
    long_text = f"{generate_prose(0, 30)} 192.0.2.33 " * 3000
    rows = [
        (None, None),
        (1, ""),
        (2, non_pii_text),
        (3, "192.0.2.33"),
        (3, "192.0.2.33"),
        (4, long_text),
    ]
    docs = with_clashing_columns(
        table(DOCS_SCHEMA, rows).selectExpr("*", "'old' AS n_replaced")
    )
    result = replace_personal_data(docs, "another one")
    assert sorted(result.columns) == sorted(docs.columns)
    actual = collect_sorted_rows(result.select("doc_id", "text", "n_replaced"))
    surrogate_ip = actual[3][1]
    assert surrogate_ip not in ("192.0.2.33", replaced["192.0.2.33"])
    assert actual[:3] == [(*row, 0) for row in rows[:3]]
    assert actual[3:] == [
        *[(3, surrogate_ip, 1)] * 2,
        (4, long_text.replace("192.0.2.33", surrogate_ip), 3000),
    ]


def test_handles_empty_input(table):
    assert replace_personal_data(table(DOCS_SCHEMA, []), SECRET).isEmpty()
