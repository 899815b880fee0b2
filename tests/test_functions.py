"""Validate column functions against Python's exact arithmetic and JSON parser."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions import (
    addresses,
    amounts,
    content_ids,
    numbers,
    strict_json,
    text,
)
from tests.brute_force import basics as b
from tests.odd_tables import (
    MALFORMED_JSON,
    NON_OBJECT_JSON,
    EDGE_CASE_NUMBERS,
    ROUNDING_EDGE_CASES,
)

# Each example is an entire column of values, so a few examples provide enough coverage.
few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
NUMERIC_LIKE_PATTERN = r" ?[+-]?[0-9]{1,30}(\.[0-9]{0,9})?([eE][+-]?[0-9]{1,3})?"
AMOUNTS = st.one_of(
    st.integers(-(2**256), 2**256),
    st.builds(
        lambda mantissa, exponent, offset: mantissa * 10**exponent + offset,
        st.integers(-1000, 1000),
        st.integers(0, 190),
        st.integers(-1, 1),
    ),
)
JSON_TEXTS = st.text('ab|"\\{}[]:,1 \né😀', max_size=5)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | JSON_TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_TEXTS, children, max_size=3),
    max_leaves=5,
)


def column_strategy(strategy):
    return st.lists(strategy, min_size=40, max_size=80)


def apply(spark, column_fn, values):
    df = spark.createDataFrame([(value,) for value in values], "value STRING")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def str_or_none(number):
    return None if number is None else str(number)


def test_parses_numeric_edge_cases(spark):
    assert apply(spark, numbers.whole_number, EDGE_CASE_NUMBERS) == [
        str_or_none(b.number(value)) for value in EDGE_CASE_NUMBERS
    ]
    assert apply(spark, numbers.lenient_long, EDGE_CASE_NUMBERS) == [
        *map(b.long_or_zero, EDGE_CASE_NUMBERS)
    ]


@few_examples
@given(column_strategy(st.from_regex(NUMERIC_LIKE_PATTERN, fullmatch=True)))
def test_numeric_strings_truncate_toward_zero_exactly(spark, values):
    assert apply(spark, numbers.whole_number, values) == [
        str_or_none(b.number(v)) for v in values
    ]


@few_examples
@given(column_strategy(st.from_regex("0x0{0,40}[0-9a-fA-Fz]{0,32}", fullmatch=True)))
def test_parses_hex_quantities(spark, values):
    values = [
        *values,
        *(hex(2**bits + offset) for bits in (63, 64, 120) for offset in (-1, 0)),
    ]
    assert apply(spark, numbers.hex_to_long, values) == [
        b.parse_hex_quantity(v) for v in values
    ]
    assert apply(spark, numbers.hex_to_digits, values) == [
        str_or_none(b.parse_hex_quantity(v, 120)) for v in values
    ]


@few_examples
@given(column_strategy(AMOUNTS), st.integers(1, 17))
def test_formats_wei_as_ether(spark, values, decimal_places):
    values = [*values, *map(int, ROUNDING_EDGE_CASES)]
    wei_strings = [*map(str, values)]
    assert apply(spark, amounts.cut_ether_text, wei_strings) == [
        b.fixed(v, 18) for v in values
    ]
    formatted = apply(
        spark, lambda wei: amounts.format_ether(wei, decimal_places), wei_strings
    )
    assert formatted == [b.ether_label(v, decimal_places) for v in values]


def test_format_ether_rounds_half_to_even(spark):
    ties = ["2500000000000", "3500000000000", "-500000000000", "999999500000000000"]
    formatted = apply(spark, lambda wei: amounts.format_ether(wei, 6), ties)
    assert formatted == ["0.000002", "0.000004", "0.000000", "1.000000"]


@few_examples
@given(column_strategy(AMOUNTS))
def test_sort_key_preserves_numeric_order(spark, values):
    keys = apply(spark, amounts.sort_key, [*map(str, values)])
    assert [value for _, value in sorted(zip(keys, values, strict=True))] == sorted(
        values
    )


@few_examples
@given(column_strategy(st.tuples(st.integers(0, 15), AMOUNTS)))
def test_arbitrary_precision_sums_are_exact(spark, pairs):
    pairs = [*pairs, (-1, 10**60), (-1, -(10**60)), (-2, 10**25 - 1), (-2, 1)]
    df = spark.createDataFrame([(k, str(abs(v)), -1 if v < 0 else 1) for k, v in pairs])
    sums_df = df.groupBy("_1").agg(
        amounts.sum_limbs(F.col("_2"), F.col("_3")).alias("limbs")
    )
    totals = dict(
        sums_df.select("_1", amounts.limbs_to_digits(F.col("limbs"))).collect()
    )
    assert totals == {
        key: str(sum(v for k, v in pairs if k == key)) for key, _ in pairs
    }


@pytest.mark.parametrize("signs", [(1, 1, 1), (-1, -1, -1), (1, -1, 1), (-1, 1, -1)])
def test_limbs_to_digits_is_exact_at_max_decimal_precision(spark, signs):
    limbs = [sign * int("12345678901234567890123456789012345678") for sign in signs]
    sums_df = spark.createDataFrame([([*map(str, limbs)],)], "limbs ARRAY<STRING>")
    total = amounts.limbs_to_digits(F.col("limbs").cast("array<decimal(38,0)>"))
    expected = sum(limb * 10 ** (25 * index) for index, limb in enumerate(limbs))
    assert sums_df.select(total).first()[0] == str(expected)


@few_examples
@given(
    column_strategy(
        st.tuples(JSON_VALUES, st.integers(0, 30), st.text('"\\,]}1 e\t', max_size=2))
    )
)
def test_json_validation_matches_python_on_corrupted_input(spark, cases):
    # Synthetic documents, each with one character replaced by up to two others.
    mutations = [
        (json.dumps({"a": value}), index, replacement)
        for value, index, replacement in cases
    ]
    documents = [
        doc[:index] + replacement + doc[index + 1 :]
        for doc, index, replacement in mutations
    ]
    documents += [*MALFORMED_JSON, *NON_OBJECT_JSON, '{"a":1}],"end":[]}}', None, ""]
    parsed = [*map(b.parse, documents)]
    assert apply(spark, strict_json.is_json, documents) == [
        value is not b.INVALID_JSON for value in parsed
    ]
    assert apply(spark, strict_json.is_json_object, documents) == [
        isinstance(v, dict) for v in parsed
    ]


@few_examples
@given(column_strategy(JSON_VALUES))
def test_nested_json_values_round_trip(spark, values):
    def extract_nested_json(document):
        return strict_json.as_json(
            strict_json.parse_object(document, {"inner": "a"})["inner"]
        )

    documents = [json.dumps({"a": [value]}) for value in values]
    assert [
        json.loads(extracted)[0]
        for extracted in apply(spark, extract_nested_json, documents)
    ] == values


def test_as_text_returns_only_strings_and_verbatim_numbers(spark):
    def extract_field(document):
        return strict_json.as_text(
            strict_json.parse_object(document, {"x": "a", "y": "A"})["x"]
        )

    cases = {
        "1.50e+18": "1.50e+18",
        "-0": "-0",
        "9" * 1200: "9" * 1200,
        '"true"': "true",
    }
    cases |= {
        '"1|"': "1|",
        '""': "",
        "true": None,
        "null": None,
        '{"a":"b"}': None,
        "[1]": None,
    }
    documents = [f'{{"A":0,"a":{value}}}' for value in cases]
    assert apply(spark, extract_field, documents) == list(cases.values())


def test_long_escaped_strings_validate_without_overflow_or_slowdown(spark):
    document = json.dumps({"a": '"\\' * 200_000})
    assert apply(spark, strict_json.is_json_object, [document, document[:-2]]) == [
        True,
        False,
    ]


def test_content_id_matches_known_cids(spark):
    assert apply(spark, content_ids.content_id, ["", "hello world"]) == [
        "bafkreihdwdcefgh4dqkjv67uzcmw7ojee6xedzdetojuzjevtenxquvyku",
        "bafkreifzjut3te2nhyekklss27nh3k72ysco7y32koao5eei66wof36n5e",
    ]


def test_address_validation_reports_first_failed_check(spark):
    valid = "0x" + "aB" * 20
    cases = {
        valid: None,
        "": "missing",
        "0X" + valid[2:]: "prefix",
        valid + "\n": "length",
    }
    cases |= {valid[:-1] + char: "not_hex" for char in "_\n٣😀"}
    assert apply(spark, addresses.address_failure, list(cases)) == list(cases.values())


@pytest.mark.parametrize(
    ("count", "expected"),
    [
        (text.line_count, [0, 1, 1, 3]),
        (text.newline_count, [0, 1, 0, 2]),
        (text.nonblank_line_count, [0, 0, 1, 2]),
    ],
)
def test_line_counts(spark, count, expected):
    assert apply(spark, count, ["", "\n", "a\rb", "a\r\n \t\r\n\x0c"]) == expected
