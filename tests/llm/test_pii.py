import ipaddress
import random
import re
import unicodedata

import pyarrow as pa
import pytest

from ledgerloom.llm import names
from ledgerloom.llm.entities import find_entities, add_name_mentions
from ledgerloom.llm.pii import assign_surrogates, replace_personal_data
from ledgerloom.llm.surrogates import (
    SYNTHETIC_ATTEMPTS,
    generate_surrogate,
    match_formatting,
)
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_texts,
)

# The key, and all people, numbers and credentials below, are made up for these tests.
KEY = b"test key"
SAMPLES = [
    ("email", "write to {}.", "j.doe42@mail.example.com"),
    ("email", "{}!!", "OFFICE@EXAMPLE.ORG"),
    ("phone", "call +1 {} now", "(202) 555-0143"),
    ("phone", "call {}", "202-555-0143"),
    ("phone", "or +44 {}", "20 7946 0958"),
    ("card", "pay with {}###", "4111 1111 1111 1111"),
    ("card", "{}", "5555555555554444"),
    ("iban", "to {} today", "DE89 3704 0044 0532 0130 00"),
    ("national_id", "number {}", "000-12-3456"),
    ("ip", "from {}.", "192.0.2.17"),
    ("ip", "from {}", "2001:db8::8a2e:7334"),
    ("secret", 'token = "{}"', "0123456789abcdef0123456789abcdef01234567"),
    ("secret", "id AKIA{}", "MADEUPFORTEST123"),
    ("secret", "eyJtYWRlIjoidXAifQ.{}", "bWFkZSB1cA12.bm90IHNpZ25lZA34"),
    ("secret", "Authorization: Bearer {}", "madeUpForThisTest0123456789"),
    ("secret", "postgres://app:{}@db/main", "madeup42"),
    (
        "secret",
        "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----",
        "bWFkZSB1\ncA==",
    ),
    ("secret", "password: {}.", "Tr0ub4dor&3xyz"),
    ("ip", "from {}", "2001:0DB8:0000:0000:0000:0000:8A2E:0034"),
    ("phone", "or +44{}", "2079460958"),
    ("mac", "device {}: lost", "00:00:5E:00:53:AF"),
    ("name", "ask Dr. {} first", "Okonkwo"),
    ("name", "ask Mr. J. van der {} first", "Quell"),
]


def find_mentions(text):
    (mentions,), (detected_names,), _ = find_entities(pa.array([text]))
    return add_name_mentions(mentions, text, dict(detected_names))


def extract_mention_texts(text):
    return [
        (mention.kind, text[mention.start : mention.end])
        for mention in find_mentions(text)
    ]


def collect_replacements(spark, texts, key=KEY):
    replaced_df = replace_personal_data(documents(spark, list(enumerate(texts))), key)
    return [
        [row.text[span.start : span.end] for span in row.replaced]
        for row in replaced_df.orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize(("kind", "context", "value"), SAMPLES)
def test_surrogate_preserves_entity_kind_and_format(kind, context, value):
    assert extract_mention_texts(context.format(value)) == [(kind, value)]
    (mention,), role = find_mentions(context.format(value)), kind.replace(
        "name", "surname"
    )
    for attempt in range(SYNTHETIC_ATTEMPTS + 20):
        surrogate = match_formatting(
            generate_surrogate(KEY, role, mention.value, attempt), kind, value
        )
        assert (
            extract_mention_texts(context.format(surrogate))
            == [(kind, surrogate)]
            != [(kind, value)]
        )
        assert kind == "name" or re.sub(r"\w", "x", surrogate) == re.sub(
            r"\w", "x", value
        )


@pytest.mark.parametrize(
    "text",
    [
        "order 4111111111111112 of 2025-01-31",
        "version 1.2.3.4.5, CC BY-NC 4.0. and 300.1.1.1",
        "the key: understanding, 3.4111111111111111",
        "General Public License @ noon",
        "a" * 100_000 + "@",
    ],
    ids=range(5),
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert extract_mention_texts(text) == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Hello, my name is Zanele Dube. DUBE, Z.", ["Zanele", "Dube", "DUBE"]),
        ("Je m'appelle Maëlle et voilà", ["Maëlle"]),
        ("My name is Dr. Dube", ["Dube"]),
        (
            "Ask Ifeoma Obi at obi.ifeoma7@example.com",
            ["Ifeoma", "Obi", "obi.ifeoma7@example.com"],
        ),
        ("Ask Main Office at front.desk@example.com", ["front.desk@example.com"]),
        ("my name is not important", []),
        ("Jessica Williams met Kevin Brown", ["Jessica", "Williams", "Kevin", "Brown"]),
        ("Mr. O'Brien and Mr. McDonald", ["O'Brien", "McDonald"]),
        ("Kind regards,\nIfeoma Obi", ["Ifeoma", "Obi"]),
    ],
)
def test_detects_unlisted_names_from_context(text, expected):
    assert [mention_text for _, mention_text in extract_mention_texts(text)] == expected


def test_uppercase_name_gets_uppercase_surrogate():
    assert match_formatting("weber", "surname", "DUBE") == "WEBER"


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    first, second, third = collect_replacements(
        spark,
        [
            "Maria Keller met Peter Keller. Maria left, and Mr. Keller stayed.",
            "Ольга Иванова и Иван Петров; Ελένη Παππά",
            "Ms. Zanele Keller",
        ],
    )
    maria, keller, peter, *later_mentions = first
    assert later_mentions == [keller, maria, keller] and third[1] == keller != "Keller"
    given_names = [maria, peter, *second[::2], third[0]]
    genders = [names.infer_given_name_gender(name) for name in given_names]
    assert genders == ["female", "male", "female", "male", "female", "female"]
    scripts = [names.SCRIPTS[name] for name in ["CYRILLIC"] * 4 + ["GREEK"] * 2]
    assert [names.detect_script(name) for name in second] == scripts
    assert second[1].endswith("ова") and second[3].endswith("ов")


def test_entity_variants_share_surrogate_determined_by_key(spark):
    texts = ["(202) 555-0143, ann@example.com", "+1 202.555.0143, ANN@EXAMPLE.COM"]
    first, second = replacements = collect_replacements(spark, texts)
    assert re.findall(r"\d", first[0]) == re.findall(r"\d", second[0])
    assert first[1].upper() == second[1]
    assert (
        collect_replacements(spark, texts)
        == replacements
        != collect_replacements(spark, texts, b"another key")
    )


def test_surrogates_are_consistent_across_documents_even_without_context_cues(spark):
    texts = [
        "Ms. Zanele Dube sang.",
        "My name is Zanele Dube.",
        "Then Zanele Dube left.",
    ]
    phones = "+44 20 7946 0958 or +442079460958"
    addresses = "2001:db8::7 or 2001:0DB8:0:0:0:0:0:7"
    other_texts = [phones, addresses, "王伟@example.com", "Dr. Սարգսյան", "Dube Street"]
    *people, phones, addresses, (email,), (surname,), street = collect_replacements(
        spark, texts + other_texts
    )
    assert (
        people == [people[0]] * 3
        and names.infer_given_name_gender(people[0][0]) == "female"
    )
    assert phones[0].replace(" ", "") == phones[1]
    assert len(set(map(ipaddress.ip_address, addresses))) == 1 and street == []
    assert [
        unicodedata.name(surrogate[0]).split()[0] for surrogate in (email, surname)
    ] == ["CJK", "ARMENIAN"]


def test_injected_entities_are_replaced_one_to_one(spark):
    rng = random.Random(8)

    def generate_name():
        return "".join(
            rng.choice("wxyq") + rng.choice("aeiou") for _ in range(4)
        ).title()

    people = [f"{generate_name()} {generate_name()}" for _ in range(40)]
    cues = ["Dr. {}", "my name is {}", "Dear {}", "{} was born", "written by {}"]
    texts = [f"and {rng.choice(cues).format(person)} here" for person in people]
    identifiers = [f"u{n}@example.org" for n in range(30)] + [
        f"10.0.{n}.1" for n in range(30)
    ]
    texts += [" and ".join(rng.sample(people + identifiers, 4)) for _ in range(100)]
    replaced_df = replace_personal_data(documents(spark, list(enumerate(texts))), KEY)

    pairs = {
        pair
        for doc_id, text in collect_sorted_rows(replaced_df, "doc_id", "text")
        for pair in zip(texts[doc_id].split(), text.split(), strict=True)
    }
    pii_tokens = set(" ".join(people + identifiers).split())
    assert all(
        (old != new) == (old in pii_tokens) and new not in pii_tokens
        for old, new in pairs
    )
    assert (
        len({old for old, _ in pairs}) == len({new for _, new in pairs}) == len(pairs)
    )


def test_surrogates_are_unique_and_well_formed_in_small_value_spaces(
    spark, as_if_large
):
    known_names = names.SCRIPTS["GREEK"].given_names["female"]
    entities = [("name", name, "female_name") for name in known_names]
    entities += [("ip", ".".join(f"{number:03}1"), "ip") for number in range(729)]
    entities += [("phone", str(digit), "phone") for digit in range(10)]
    entities_df = spark.createDataFrame(
        entities, "kind STRING, value STRING, role STRING"
    )
    surrogates = {"name": {}, "ip": {}, "phone": {}}
    for kind, value, surrogate in collect_sorted_rows(
        assign_surrogates(entities_df, KEY)
    ):
        surrogates[kind][value] = surrogate
    assert sum(len(set(mapping.values())) for mapping in surrogates.values()) == len(
        entities
    )
    assert all(
        name.endswith("ία") and name not in known_names
        for name in surrogates["name"].values()
    )
    assert all(
        re.fullmatch(r"(\d\.){3}\d", address) for address in surrogates["ip"].values()
    )
    assert surrogates["ip"].keys().isdisjoint(surrogates["ip"].values())
    assert set(surrogates["phone"].values()) == surrogates["phone"].keys()


def test_returns_all_edge_case_rows_and_leaves_clean_rows_unchanged(spark):
    clean_rows = make_edge_case_texts()
    pii_rows = [(None, "😀 ann@example.com")] * 2
    replaced_df = replace_personal_data(
        documents(spark, clean_rows + pii_rows, clashing=True), KEY
    )
    assert_same_rows(
        collect_sorted_rows(replaced_df.where("size(replaced) = 0"), "doc_id", "text"),
        clean_rows,
    )
    expected_spans = [([{"start": 2, "end": 17, "kind": "email"}],)] * 2
    assert (
        collect_sorted_rows(replaced_df.where("size(replaced) > 0"), "replaced")
        == expected_spans
    )
    assert_extra_columns_preserved(replaced_df)


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(documents(spark, []), KEY).collect() == []
