"""Test that surrogates preserve format, coreference and uniqueness. All PII is fictitious."""

import re
from ipaddress import IPv6Address

import pytest

from doselake import session
from doselake.llm.entities import GIVEN_NAMES
from doselake.llm.queries import pseudonymized_documents
from doselake.llm.surrogates import replace_personal_data
from tests.comparing import assert_rows_equal, collect_sorted_rows, get_sample_dir
from tests.llm.corpus import NO_BROADCAST_SETTINGS, make_documents_df, sample

TEXTS = {
    "email": "Write to José.23@mail3.test|JOSÉ.23@MAIL3.TEST|ana@mail3.test.",
    "phone": "+1 (974) 555-3436|974.555.3436|+19745553436|+49 30 1234567",
    "card": "4952935900253052|4952 9359 0025 3052",
    "iban": "DE89 3704 0044 0532 0130 00",
    "ipv6": "2001:db8:85a3::8a2e:7334",
    "others": '078-05-1120|96.153.118.1.|token = "cb1a9fee807a05366fcb"',
    "names": "Anna Schmidt met Dr. Peter McDonald. Later Ms. Schmidt and Anna left Schmidtville.",
    "scripts": "Мария Иванова|Γεώργιος Παπαδόπουλος",
    "unlisted": "Mrs. Zelda Quimby|Herr Giacomo Brandt|Меня зовут Светлана Петровна Орлова",
    "long_names": "John Fitzroy Kendall|Anna van der Berg|Marie-Claire DUPONT|Dr. J. R. Tolland",
    "shouted": "Dr. Quimby Mr. Mu\u0308ller: QUIMBY, Quimby, quimby.",
    "street": "221b Old Baker Street|Tel. 030 1234567|phone: (020) 7946 0958",
    "unspaced": "请联系kim@mail.test或拨打974-555-3436谢谢 用户@例子.测试",
    "no_digits": "password=correcthorsebattery",
    "elsewhere": "Call Anna Schmidt on 974-555-3436",
    "clean": "Version 2.0 of 1.2.3.4.5 came 2024-04-02 12:30:45, at 3.1415926535897932. Anna won.",
}


def shape(text: str) -> str:
    return re.sub("[0-9]", "9", text)


def unchanged_words(pseudonymized: dict[str, str], case: str) -> set[str]:
    return set(re.findall(r"\w+", TEXTS[case])) & set(
        re.findall(r"\w+", pseudonymized[case])
    )


def apply_surrogates(spark, texts: list[str], key: str = "first key") -> list[str]:
    result_df = replace_personal_data(make_documents_df(spark, enumerate(texts)), key)
    return [text for _, text in collect_sorted_rows(result_df.select("doc_id", "text"))]


@pytest.fixture(scope="module")
def new(spark) -> dict[str, str]:
    return dict(zip(TEXTS, apply_surrogates(spark, TEXTS.values())))


def test_email_surrogates_preserve_format_and_case(new):
    mixed_case, uppercase, other_email = (
        new["email"].removeprefix("Write to ").split("|")
    )
    assert re.fullmatch(r"[A-Z][a-z]{3}\.\d\d@[a-z]{4}\d\.example\.org", mixed_case)
    assert uppercase == mixed_case.upper() and "José" not in mixed_case
    assert re.fullmatch(r"[aeiou][a-z][aeiou]@[a-z]{4}\d\.example\.org\.", other_email)


def test_phone_surrogate_is_consistent_across_formats(new):
    assert shape(new["phone"]) == shape(TEXTS["phone"]) and "3436" not in new["phone"]
    *us_variants, german_number = (
        re.sub(r"\D", "", number) for number in new["phone"].split("|")
    )
    assert us_variants[0] == "1" + us_variants[1] == us_variants[
        2
    ] and german_number.startswith("49")
    assert re.sub(r"\D", "", new["elsewhere"]) == us_variants[1]


def test_check_digits_are_valid(new):
    card, spaced_card = new["card"].split("|")
    assert (
        card == spaced_card.replace(" ", "")
        and card[0] == "4"
        and card not in TEXTS["card"]
    )
    assert (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(card[::-1]))
        % 10
        == 0
    )
    assert shape(new["iban"]) == shape(TEXTS["iban"]) and new["iban"] != TEXTS["iban"]
    iban = new["iban"].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_replaces_ssns_ip_addresses_and_secrets(new):
    ssn, ipv4, token = new["others"].split("|")
    assert not {ssn, ipv4, token} & set(TEXTS["others"].split("|"))
    assert shape(f"{ssn}|{ipv4}") == "999-99-9999|99.999.999.9."
    assert max(map(int, ipv4.split(".")[:4])) <= 255
    assert re.fullmatch('token = "[0-9a-f]{20}"', token)
    assert IPv6Address(new["ipv6"]) != IPv6Address(TEXTS["ipv6"])
    assert unchanged_words(new, "no_digits") == {"password"}


def test_name_surrogates_preserve_gender_script_and_coreference(new):
    pattern = (
        r"(\w+) (\w+) met Dr\. (\w+) (\w+)\. Later Ms\. \2 and \1 left Schmidtville\."
    )
    female_name, female_surname, male_name, male_surname = re.fullmatch(
        pattern, new["names"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["latin", "female"]
        and male_name in GIVEN_NAMES["latin", "male"]
    )
    assert not {female_name, female_surname, male_name, male_surname} & {
        "Anna",
        "Schmidt",
        "Peter",
        "McDonald",
    }
    assert re.fullmatch("[A-Z][a-z][A-Z][a-z]{5}", male_surname)
    assert new["elsewhere"].startswith(f"Call {female_name} {female_surname} on")
    female_name, female_surname, male_name, male_surname = re.split(
        "[ |]", new["scripts"]
    )
    assert female_name in GIVEN_NAMES["cyrillic", "female"] and re.fullmatch(
        "[А-Я][а-я]{3}ова", female_surname
    )
    assert male_name in GIVEN_NAMES["greek", "male"] and re.fullmatch(
        "[Α-Ω][α-ω]{9}ος", male_surname
    )
    assert not any(
        name in TEXTS["scripts"]
        for name in (female_name, female_surname, male_name, male_surname)
    )


def test_unlisted_names_are_fully_replaced_and_preserve_gendered_suffixes(new):
    pattern = (
        r"Mrs\. [A-Z][a-z]{3}a [A-Z][a-z]{5}\|Herr [A-Z][a-z]{5}o [A-Z][a-z]{5}"
        r"\|Меня зовут [А-Я][а-я]{6}а [А-Я][а-я]{3}овна [А-Я][а-я]{2}ова"
    )
    assert re.fullmatch(pattern, new["unlisted"])
    assert unchanged_words(new, "unlisted") == {"Mrs", "Herr", "Меня", "зовут"}


def test_multipart_names_preserve_only_titles_particles_and_initials(new):
    assert unchanged_words(new, "long_names") == {"van", "der", "Dr", "J", "R"}
    assert re.search(r"\|\w+-\w+ [A-Z]{6}\|", new["long_names"])


def test_name_surrogate_is_consistent_in_uppercase_and_across_documents(new):
    surname = new["unlisted"].split("|")[0].split()[-1]
    pattern = rf"Dr\. {surname} Mr\. \S+: {surname.upper()}, {surname}, quimby\."
    assert re.fullmatch(pattern, new["shouted"]) and "ller" not in new["shouted"]


def test_replaces_street_addresses_and_national_phone_numbers(new):
    pattern = r"[1-9]\d\d[a-z] [A-Z]\w\w [A-Z]\w{4} Street\|Tel\. 0(.+)\|phone: \(0\d\d\) [\d ]{9}"
    assert new["phone"].endswith("+49 " + re.fullmatch(pattern, new["street"])[1])
    assert unchanged_words(new, "street") == {"Street", "Tel", "phone"}


def test_detects_mentions_in_text_without_spaces(new):
    phone = new["elsewhere"].split()[-1]
    pattern = rf"请联系[a-z]{{3}}@[a-z]{{4}}\.example\.org或拨打{phone}谢谢 ..@..\.example\.org"
    assert re.fullmatch(pattern, new["unspaced"])
    assert "kim" not in new["unspaced"] and "用户" not in new["unspaced"]


def test_text_without_pii_is_unchanged(new):
    assert new["clean"] == TEXTS["clean"]


def test_surrogates_are_deterministic_per_key(spark, new):
    with session.defaults(spark, NO_BROADCAST_SETTINGS):
        assert apply_surrogates(spark, [TEXTS["card"], TEXTS["names"]]) == [
            new["card"],
            new["names"],
        ]
    assert apply_surrogates(spark, [TEXTS["card"]], "second key") != [new["card"]]


def test_resolves_collisions_when_surrogate_space_is_exhausted(spark):
    # The input contains every surname that can be generated in this format.
    names = [consonant + vowel for consonant in "BCDFGHKLMNPRSTVZ" for vowel in "aeiou"]
    surrogates = {
        text[4:] for text in apply_surrogates(spark, [f"Mr. {name}" for name in names])
    }
    assert len(surrogates) == len(names) and not surrogates & set(names)


def test_handles_edge_case_rows_and_preserves_columns(spark, new):
    padding = "a.b " * 250_000
    rows = [
        (1, None),
        (2, ""),
        (None, padding + TEXTS["card"]),
        *[(3, TEXTS["card"])] * 50,
    ]
    docs_df = make_documents_df(spark, rows + [(4, "much copied")] * 1000)
    result_df = replace_personal_data(docs_df, "first key")
    assert result_df.columns == [*docs_df.columns, "n_replaced"]
    card = new["card"]
    expected = [
        (1, None, 0),
        (2, "", 0),
        (None, padding + card, 2),
        *[(3, card, 2)] * 50,
    ]
    expected += [(4, "much copied", 0)] * 1000
    projected_df = result_df.select("doc_id", "text", "n_replaced", "names")
    assert_rows_equal(projected_df, [(*row, "extra") for row in expected])


def test_empty_table(spark):
    assert replace_personal_data(make_documents_df(spark, []), "key").isEmpty()


def test_query_replaces_all_pii_and_preserves_other_text(spark):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|[0-9a-fA-F]{16,}"
    )
    source_texts = dict(sample("documents", "doc_id", "text"))
    actual = collect_sorted_rows(
        pseudonymized_documents(spark, get_sample_dir("sf0.01"))
    )
    assert len(actual) == len(source_texts) and any(
        n_replaced for *_, n_replaced in actual
    )
    for doc_id, text, n_replaced in actual:
        pii_values = pii_pattern.findall(source_texts[doc_id])
        assert n_replaced == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert pii_pattern.sub("", text) == pii_pattern.sub("", source_texts[doc_id])
