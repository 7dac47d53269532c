"""Unit tests for field cleaning and JSON decoding. The malformed inputs are synthetic."""

import json
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length
from pyspark.sql.types import ArrayType

from caselake.domain import SERIOUSNESS_LABELS
from caselake.functions.cleaning import (
    compact_date,
    label,
    product_name,
    whole_number,
    words,
)
from caselake.functions.expressions import round_half_even
from caselake.functions.json_text import decode, split_json_array, is_json
from caselake.schemas import TEXT, record
from tests.builders import make_df

ITEMS_TYPE = ArrayType(record(name=TEXT))


@pytest.fixture
def results_of(spark):
    def evaluate(column_fn, inputs, data_type="string"):
        df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
        return dict(df.select("value", column_fn(F.col("value"))).collect())

    return evaluate


def test_product_name(results_of):
    expected = {
        "xyrem. 500MG": "XYREM",
        "..Sunosi..": "SUNOSI",
        "A.B": "A.B",
        " XYREM": "",
        "XYREM,": "XYREM,",
        "xywav\t5": "XYWAV\t5",
        "écran": "ÉCRAN",
        None: None,
    }
    assert results_of(product_name, expected) == expected


def test_words_extracts_ascii_alphanumeric_tokens(results_of):
    expected = {
        "A (xyrem)2": ["A", "XYREM", "2"],
        "wakıx": ["WAK", "X"],
        "-": [],
        None: None,
    }
    assert results_of(words, expected) == expected


def test_compact_date(results_of):
    valid = {"20200229": date(2020, 2, 29), " 19000101 ": date(1900, 1, 1)}
    invalid = ["20210229", "2020115", "2020-01-15", "20200115\n", "00000101", "", None]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert results_of(compact_date, expected) == expected


def test_whole_number(results_of):
    valid = {"34": 34, " 7 ": 7, "44.5": 45, "-2.5": -3, "1e2": 100, "+.5": 1, "5.": 5}
    boundary_cases = {
        "0.4" + "9" * 30: 0,
        "1e-999999999": 0,
        "0e99": 0,
        "2147483647.4": 2**31 - 1,
    }
    invalid = [
        "2147483647.5",
        "1e999999999",
        "32,5",
        "42 years",
        "0x10",
        "5d",
        "\t5",
        "NaN",
        "",
        None,
    ]
    expected = {**valid, **boundary_cases, **dict.fromkeys(invalid)}
    assert results_of(whole_number, expected) == expected


def test_whole_number_matches_decimal_arithmetic_on_random_text(results_of):
    def parse_with_decimal(text):
        try:
            number = Decimal(text)
        except InvalidOperation:
            return None
        rounded = number.to_integral_value(ROUND_HALF_UP)
        return int(rounded) if -(2**31) <= rounded < 2**31 else None

    rng = random.Random(1)
    texts = {
        "".join(rng.choices("00145599..e-+ ", k=rng.randint(1, 8)))
        for _ in range(20_000)
    }
    assert results_of(whole_number, texts) == {
        text: parse_with_decimal(text) for text in texts
    }


def test_label_requires_exact_code_match(results_of):
    expected = {
        "1": "Serious",
        "2": "Non-serious",
        **dict.fromkeys(["01", " 1", None], "Unknown"),
    }
    assert (
        results_of(lambda code: label(code, SERIOUSNESS_LABELS), expected) == expected
    )


def test_round_half_even(results_of):
    expected = {6.25: 6.2, 6.75: 6.8, 66.6666: 66.7}
    assert (
        results_of(lambda value: round_half_even(value, 1), expected, "double")
        == expected
    )


def test_decode_nulls_only_elements_with_mismatched_type(results_of):
    expected = {
        '[{"name": "a"}, {"name": 7}]': ["a", "7"],
        '[{"name": "a"}, "stray", null, [1], {"name": 7}]': [
            "a",
            None,
            None,
            None,
            "7",
        ],
        '{"name": "a"}': None,
        '"[]"': None,
    }
    assert (
        results_of(lambda text: decode(text, ITEMS_TYPE)["name"], expected) == expected
    )


def test_valid_json_requires_exactly_one_standard_value(results_of):
    invalid = [
        "",
        " ",
        "[{}",
        "[{}][{}]",
        "[{}] x",
        "[{}]}",
        "[{},]",
        "[{'a':1}]",
        "[NaN]",
        None,
    ]
    invalid += [
        '[{}], "x": 1',
        "[{}]}}",
        '[{}]},"members":{"x":[{}]',
        '[{}, 1], "x": 1',
    ]
    assert not any(results_of(is_json, invalid).values())
    assert results_of(lambda text: decode(text, ITEMS_TYPE), invalid) == dict.fromkeys(
        invalid
    )
    assert all(results_of(is_json, ["null", "3", ' {"a": []}\n']).values())


def test_split_json_array_returns_equivalent_single_line_json(results_of):
    arrays = [
        [{"name": 'é\n"😀"', "extra": [1.5, None]}],
        [{"name": "a"}, "{text", None, 3],
        [],
    ]
    texts = [json.dumps(array, indent=2) for array in arrays]
    actual = results_of(
        lambda text: split_json_array(text, decode(text, ITEMS_TYPE)), texts
    )
    assert [[json.loads(line) for line in actual[text]] for text in texts] == arrays
    assert not any("\n" in line for lines in actual.values() for line in lines)


def test_decoded_value_is_unaffected_by_sibling_with_mismatched_type(results_of):
    expected = {
        '{"name": 1.0}': "1.0",
        '{"name": true}': "true",
        '{"name": "a", "name": "b"}': "b",
        '{"name" : "q\\": \\\\"}': 'q": \\',
        '{"name": {"x": ["y"]}}': '{"x":["y"]}',
        '"{\\"name\\": \\"quoted\\"}"': None,
    }
    for suffix in ("", ", 5"):
        cases = {f"[{element}{suffix}]": name for element, name in expected.items()}
        assert (
            results_of(lambda text: decode(text, ITEMS_TYPE)[0]["name"], cases) == cases
        )


def test_split_json_array_preserves_numeric_precision(results_of):
    expected = {
        '[{"a": 0.12345678901234567890123, "b": "1e9"}]': [
            '{"a":0.12345678901234567890123,"b":"1e9"}'
        ],
        '[{"a": [1e400, -2, true]}]': ['{"a":[1e400,-2,true]}'],
        '[1e400, "true", true, "[1]", null]': [
            "1e400",
            '"true"',
            "true",
            '"[1]"',
            "null",
        ],
    }
    assert (
        results_of(
            lambda text: split_json_array(text, decode(text, ITEMS_TYPE)), expected
        )
        == expected
    )


def test_decode_handles_very_large_mixed_type_array(results_of):
    text = json.dumps([{"name": '"\\' * 200_000}, 1, *[{"x": [0]}] * 50_000])
    assert results_of(
        lambda col: length(decode(col, ITEMS_TYPE)[0]["name"]), [text]
    ) == {text: 400_000}
