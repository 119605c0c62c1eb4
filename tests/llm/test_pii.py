"""All people, addresses, numbers and credentials here are synthetic test data."""

import ipaddress
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from skyledger.llm.name_tables import GIVEN_NAMES, SURNAMES, NameTables
from skyledger.llm.pii import assign_surrogates, replace_personal_data
from skyledger.llm.queries import pseudonymised_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    get_executed_plan,
    generate_prose,
    read_parquet_rows,
    table,
)

SECRET_KEY = "made-up key"
MENTIONS = {
    "Ann.Lee+x@Mail.example.com": "email",
    "ann.lee+x@mail.example.com": "email",
    "почта@пример.рф": "email",
    "192.0.2.17": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "123-45-6789": "ssn",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "202 555 0143": "phone",
    "020 7946 0958": "phone",
    "+٤٤ ٢٠ ٧٩٤٦ ٠٩٥٨": "phone",
    "pk_test_madeUp4TestsOnly0": "secret",
    "221 Nowhere Hill Road": "street",
}
TEXTS_WITH_NAMES = [
    "Mrs. Maria Quillon met John Quillon. Later QUILLON and Maria left.",
    "Dr Quillon wrote. Анна Выдумова и Иван Выдумов. Ελένη Φανταστικού.",
    'token = "0123456789abcdef0123", and PASSWORD: madeup4test',
    "Mrs. Zelda Fenwisk, John F. Harbolt, Hans van der Molk, Laura Ortemo Vasko-Lind. Molk left.",
    "Ring 202-555-0143x12 about db://reader:made!Up4Test@localhost/notes.",
    "Kevin Brown met Rachel Green and Nguyễn Văn An. An hour went by.",
    "Mr. SMITH and Dr. DeLuca, Mr. 王伟",
    "Mrs. Rachel Green and Mr. Kevin Brown",
    "John Smith <John.Smith7@acme.example>",
    "Sra. Ixa Lupe Teresa Ortemo de Vasko Quirel Zandu Obregal Tezu came.",
]
PII_FREE_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Version 1.2.3.4.5 of 2024-03-05 at 12:30:45 cost 1,234,567.89 or 3.1415926535897932.",
    "The Quillon Bridge, std::vector, 999.1.1.1, a@b, password: required, +5 degrees, Dr.",
    "Rows 17 250 300 1200, or 250 300 1200 45, at 1920x1080 on http://host:8080/a@b",
    "All 12 Roadside Streets and 3 long roads lead to Nowhere Lane.",
    "Mulholland Dr. The road is long. The end.",
    "George Washington University is old. The University has an Apache License.",
    "Please Click Here, or click for the weekly news. Content-Type is Ha Ha Ha.\nWeekly Roundup\n",
    "Aa " * 50_000,
    "x" * 200_000 + " " + "a." * 50_000 + " " + "1 " * 50_000,
]
LONG_TEXT = generate_prose(1, 100_000) + " 192.0.2.17" * 3_000


@pytest.fixture(scope="module")
def results(spark):
    texts = [
        *(f"见{mention}, 😀 ({mention})." for mention in MENTIONS),
        *TEXTS_WITH_NAMES,
        *PII_FREE_TEXTS,
        LONG_TEXT,
    ]
    pseudonymised_df = replace_personal_data(
        documents(spark, texts).repartition(3), SECRET_KEY
    )
    assert "Python" not in get_executed_plan(pseudonymised_df)
    return dict(
        zip(
            [*MENTIONS, *texts[len(MENTIONS) :]],
            collect_sorted(pseudonymised_df),
            strict=True,
        )
    )


def written(row):
    return [row["text"][span["start"] : span["end"]] for span in row["surrogates"]]


def shape(text):
    for alphabet in ("A-Z", "a-z", "0-9", "а-яё", "٠-٩"):
        text = re.sub(f"[{alphabet}]", alphabet[0], text)
    return text


def test_replaces_all_injected_pii_and_preserves_other_text(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b(?:\d+\.){3}\d+"
        r"|\b\d{16}\b|\b[0-9a-fA-F]{40}\b"
    )
    rows = collect_sorted(pseudonymised_texts(spark, sample_dir))
    for row, doc in zip(rows, read_parquet_rows(sample_dir, "documents"), strict=True):
        originals = pii_pattern.findall(doc["text"])
        assert row["n_replaced"] == len(originals)
        assert not any(original in row["text"] for original in originals)
        assert pii_pattern.split(row["text"]) == pii_pattern.split(doc["text"])
    assert sum(row["n_replaced"] for row in rows) > 0


@pytest.mark.parametrize("mention", MENTIONS)
def test_surrogate_preserves_kind_script_and_format(results, mention):
    first, second = written(results[mention])
    assert results[mention]["text"] == f"见{first}, 😀 ({first})."
    assert {span["kind"] for span in results[mention]["surrogates"]} == {
        MENTIONS[mention]
    }
    assert first == second != mention
    assert shape(first) == shape(mention)


def test_surrogates_are_valid_and_consistent_across_formats(results):
    surrogates = {mention: written(results[mention])[0] for mention in MENTIONS}
    assert (
        surrogates["Ann.Lee+x@Mail.example.com"].lower()
        == surrogates["ann.lee+x@mail.example.com"]
    )
    assert re.sub(r"\D", "", surrogates["+1 (202) 555-0143"]) == "1" + surrogates[
        "202-555-0143"
    ].replace("-", "")
    assert surrogates["202 555 0143"] == surrogates["202-555-0143"].replace("-", " ")
    assert surrogates["020 7946 0958"].startswith("02")
    card = surrogates["4111111111111111"]
    assert card == surrogates["4111 1111 1111 1111"].replace(" ", "")
    assert (
        sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(card[::-1]))
        % 10
        == 0
    )
    iban = surrogates["DE89 3704 0044 0532 0130 00"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.IPv4Address(surrogates["192.0.2.17"])
    assert ipaddress.IPv6Address(surrogates["2001:db8::8a2e:370:7334"])


def get_given_names(script, gender):
    return GIVEN_NAMES[script, gender].split()


def test_name_surrogates_preserve_gender_script_and_coreference(results):
    maria, surname, john, *later_mentions = written(results[TEXTS_WITH_NAMES[0]])
    assert later_mentions == [surname, surname.upper(), maria]
    assert "Maria" != maria in get_given_names(
        "Latin", "female"
    ) and "John" != john in get_given_names("Latin", "male")
    assert surname != "Quillon" and shape(surname) == shape("Quillon")

    doctor_surname, anna, anna_surname, ivan, ivan_surname, eleni, eleni_surname = (
        written(results[TEXTS_WITH_NAMES[1]])
    )
    assert doctor_surname == surname
    assert anna in get_given_names("Cyrillic", "female") and re.fullmatch(
        "[А-ЯЁ][а-яё]{4}ова", anna_surname
    )
    assert ivan in get_given_names("Cyrillic", "male") and re.fullmatch(
        "[А-ЯЁ][а-яё]{4}ов", ivan_surname
    )
    assert eleni in get_given_names("Greek", "female") and re.fullmatch(
        "[Α-Ω][ά-ώ]+", eleni_surname
    )


def test_replaces_each_part_of_multi_word_names(results):
    row = results[TEXTS_WITH_NAMES[3]]
    assert re.fullmatch(
        r"Mrs\. \w+ \w+, \w+ F\. \w+, \w+ van der (\w+), \w+ \w+ \w+-\w+\. \1 left\.",
        row["text"],
    )
    assert len(set(written(row))) == 10
    assert not re.search("Zelda|Fenwisk|Harbolt|Molk|Ortemo|Vasko|Lind\\b", row["text"])


def test_unlisted_names_map_to_listed_names_of_same_gender(results):
    kevin, brown, rachel, green, *vietnamese = written(results[TEXTS_WITH_NAMES[5]])
    assert kevin in get_given_names("Latin", "male") and rachel in get_given_names(
        "Latin", "female"
    )
    assert brown != green and {brown, green} < set(SURNAMES.split())
    assert len(vietnamese) == 3 and results[TEXTS_WITH_NAMES[5]]["text"].endswith(
        ". An hour went by."
    )
    assert written(results[TEXTS_WITH_NAMES[7]]) == [rachel, green, kevin, brown]

    smith, de_luca, wang = written(results[TEXTS_WITH_NAMES[6]])
    assert (
        smith.isupper()
        and de_luca in SURNAMES.split()
        and re.fullmatch("[一-鿿]{2}", wang)
    )
    john, surname, email = written(results[TEXTS_WITH_NAMES[8]])
    assert surname.upper() == smith != "SMITH" and wang != "王伟"
    assert re.fullmatch(
        rf"{re.sub('[^ -~]', '[a-z]', john)}\.{surname}\d@\w{{4}}\.example", email
    )
    assert (
        len(
            set(written(results[TEXTS_WITH_NAMES[9]]))
            - set(TEXTS_WITH_NAMES[9].split())
        )
        == 9
    )


def test_name_recall_is_at_least_90_percent_with_no_false_positives(spark):
    rng = random.Random(3)
    syllables = "ka ri mo sel dor lu zan fe ol bri".split()
    templates = [
        "{} wrote it.",
        "We met {} there.",
        "Ask Mr. {}.",
        "By {}",
        "Then {}, again.",
        "({})",
    ]
    templates = [*templates * 3, "{}"]

    def generate_name():
        return "".join(rng.choices(syllables, k=rng.randint(3, 4))).title()

    cases = [
        (
            f"{generate_name()} {generate_name()}",
            f"{generate_prose(n, 80)}\n{rng.choice(templates)}",
        )
        for n in range(400)
    ]
    docs = documents(spark, [template.format(name) for name, template in cases])
    n_detected = 0
    for row, (name, template) in zip(
        collect_sorted(replace_personal_data(docs, SECRET_KEY)), cases, strict=True
    ):
        assert row["text"] == template.format(" ".join(written(row)) or name)
        n_detected += len(written(row)) == 2
    assert n_detected >= 360


def test_uses_custom_name_tables(spark):
    tables = NameTables({("Latin", "female"): ["Xena", "Yrsa"]}, ["Zorn"])
    docs = documents(spark, ["Xena Quil"])
    assert (
        replace_personal_data(docs, SECRET_KEY, tables=tables).first().text
        == "Yrsa Zorn"
    )


def test_replaces_secret_values_and_preserves_their_labels(results):
    text = results[TEXTS_WITH_NAMES[2]]["text"]
    assert re.fullmatch(
        r'token = "\d{10}[a-f]{6}\d{4}", and PASSWORD: [a-z]{6}\d[a-z]{4}', text
    )
    assert "0123456789" not in text and "madeup" not in text


def test_replaces_phone_with_extension_and_password_in_url(results):
    number, password = written(results[TEXTS_WITH_NAMES[4]])
    expected = f"Ring {number}x12 about db://reader:{password}@localhost/notes."
    assert results[TEXTS_WITH_NAMES[4]]["text"] == expected
    assert number == written(results["202-555-0143"])[0]
    assert password != "made!Up4Test" and shape(password) == shape("made!Up4Test")


def test_thousands_of_names_in_one_text_get_distinct_surrogates(spark):
    names = ["Zq" + "".join(letters) for letters in product("bcdfg", repeat=5)]
    text = " ".join(f"Dr. {name} spoke, and {name.upper()} left." for name in names)
    [row] = collect_sorted(replace_personal_data(documents(spark, [text]), SECRET_KEY))
    first_mentions = written(row)[::2]
    second_mentions = written(row)[1::2]
    assert len(set(first_mentions) - set(names)) == len(names)
    assert second_mentions == [name.upper() for name in first_mentions]


def test_pii_free_texts_are_unchanged_and_long_texts_are_fully_scanned(results):
    assert [
        (results[text]["text"], results[text]["surrogates"]) for text in PII_FREE_TEXTS
    ] == [(text, []) for text in PII_FREE_TEXTS]
    assert written(results[LONG_TEXT]) == written(results["192.0.2.17"])[:1] * 3_000


def test_exhausted_value_space_is_permuted_to_preserve_format(spark):
    addresses = [".".join(octets) for octets in product("123456789", repeat=4)]
    surnames = [first + second for first in "aeiou" for second in "aeiou"]
    entities = [("ipv4", value) for value in addresses] + [
        ("surname", value) for value in surnames
    ]
    surrogates_df = assign_surrogates(
        table(spark, entities * 2, "kind string, identity string"), SECRET_KEY
    )
    rows = surrogates_df.collect()
    assert sorted((row.kind, row.identity) for row in rows) == sorted(entities)
    assert sorted((row.kind, row.surrogate) for row in rows) == sorted(entities)
    assert all(row.surrogate != row.identity for row in rows)


def test_surrogates_depend_on_secret_key_and_do_not_require_doc_id(spark, results):
    rows = [(None, "at 192.0.2.17", 1, "old")] * 2 + [(1, "nothing", None, "old")]
    docs = table(spark, rows, "doc_id int, text string, row_id int, surrogates string")
    pseudonymised_df = replace_personal_data(
        docs.withColumn("a.b", F.lit(5)), "another made-up key"
    )
    assert pseudonymised_df.columns == ["doc_id", "text", "row_id", "a.b", "surrogates"]
    _, first, second = collect_sorted(pseudonymised_df)
    assert first == second and (first["row_id"], first["a.b"]) == (1, 5)
    assert written(first)[0] not in ("192.0.2.17", written(results["192.0.2.17"])[0])


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(documents(spark, []), SECRET_KEY).count() == 0
