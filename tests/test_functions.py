"""Edge-case tests for scalar SQL expressions. All input strings, including malformed ones, are synthetic."""

import math
import random
import re
import time

import pytest

from staycast.functions import json_values, numeric, parsing, text
from staycast.functions.sql import literal, quote
from staycast.listings import rules
from staycast.runtime import create_local_df


def evaluate_rule(spark, rule, values, data_type="string"):
    df = create_local_df(spark, [{"x": value} for value in values], f"x {data_type}")
    return [row[0] for row in df.selectExpr(rule("x")).collect()]


def make_json_rule(rule):
    return lambda value: rule(json_values.parse_document(value))


CASES = {
    "money": (
        parsing.parse_money,
        {
            "$1,234.50": 1234.5,
            "$0.00": 0.0,
            "7": 7.0,
            "$": None,
            "$1.2.3": None,
            "$5\n": None,
            "-5": None,
            "٣": None,
        },
    ),
    "percent": (
        parsing.parse_percent,
        {"97%": 0.97, "12.5": 0.125, "%": None, " 5%": None, None: None},
    ),
    "first digits": (
        parsing.first_digits,
        {"1.5 baths": 1.0, "10 shared": 10.0, "Half-bath": None, "": None},
    ),
    "flag": (parsing.parse_flag, {"t": 1, "f": 0, "T": None, "": None, None: None}),
    "long": (
        parsing.parse_long,
        {
            "9007199254740993": 2**53 + 1,
            "-2.00": -2,
            "2.5": None,
            "4+": None,
            "9" * 20: None,
        },
    ),
    "double": (
        parsing.parse_double,
        {"-1.5e2": -150.0, "Infinity": None, "NaN": None, "1d": None, " 1": None},
    ),
    "id": (
        parsing.parse_id,
        {
            " 007 ": 7,
            "0" * 30 + "1": 1,
            str(2**63): None,
            "-1": None,
            "1.0": None,
            "\t1": None,
        },
    ),
    "marker": (
        text.null_if_missing,
        {"": None, ".": None, "N/A": None, "n/a": "n/a", " - ": " - ", "..": ".."},
    ),
    "markup": (
        text.strip_markup,
        {
            "a<br/>b": "a b",
            "a <b\nc> d": "a <b c> d",
            "a <b\rc> d": "a d",
            "I <3 it": "I <3 it",
            "★": "",
            None: None,
        },
    ),
    "list": (
        text.list_tokens,
        {"[ 'email' , \"id card\", '']": ["email", "id card"], "[]": [], None: []},
    ),
    "words": (
        text.word_tokens,
        {
            '["Wifi", "43\\" TV, cable", "Wifi"]': ["Wifi", "TV", "cable", "Wifi"],
            None: [],
        },
    ),
    "slug": (
        text.slug,
        {
            value: text.slug_of(value)
            for value in ("Entire home/apt", "Bahía  Lurena", " A ")
        },
    ),
    "json number": (
        make_json_rule(json_values.as_number),
        {
            "2": 2.0,
            "1e2": 100.0,
            '"-0.5"': -0.5,
            '"many"': None,
            '""': None,
            "true": None,
            "[1]": None,
            "null": None,
        },
    ),
    "json integer": (
        make_json_rule(json_values.as_integer),
        {"9007199254740993": 2**53 + 1, "2.0": None, '"2"': None},
    ),
    "json text": (
        make_json_rule(json_values.as_text),
        {'"a"': "a", "1": None, '"a" x': None, '"a","b"': None, '"a': None},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_rule(spark, name):
    rule, expected = CASES[name]
    assert (
        dict(zip(expected, evaluate_rule(spark, rule, expected), strict=True))
        == expected
    )


def test_strip_markup_matches_python_regex_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("<<>> ab\n\r\t\x0b\x1cé\u00a0\u2028😀", k=30))
        for _ in range(2000)
    ]
    texts.append("word <b>é</b> " * 20_000 + "end")

    def strip_markup_reference(value):
        return " ".join(
            re.findall(r"[^\t-\r \x80-\U0010ffff]+", re.sub("<.*?>", " ", value))
        )

    assert evaluate_rule(spark, text.strip_markup, texts) == [
        strip_markup_reference(value) for value in texts
    ]


def test_high_occupancy_threshold_includes_twelve_available_nights(spark):
    availability_df = create_local_df(
        spark,
        [{"availability_60": n} for n in (0, 12, 13, 60, None)],
        "availability_60 bigint",
    )
    assert [
        row[0] for row in availability_df.selectExpr(rules.HIGH_OCCUPANCY).collect()
    ] == [1, 1, 0, 0, 0]


def test_threshold_index_is_exact_at_boundaries(spark):
    def get_threshold_indices(scores):
        return evaluate_rule(
            spark, lambda score: numeric.threshold_index(score, 100), scores, "double"
        )

    assert get_threshold_indices([k / 100 for k in range(101)]) == list(range(101))
    assert get_threshold_indices(
        [math.nextafter(k / 100, 0) for k in range(1, 101)]
    ) == list(range(100))


def test_report_rounding_is_half_even_despite_floating_point_error(spark):
    values = [0.0125, 0.0135, 0.0125000000001, 0.01251, None]
    assert evaluate_rule(spark, numeric.rounded_for_report, values, "double") == [
        0.012,
        0.014,
        0.012,
        0.013,
        None,
    ]


def test_digamma_matches_harmonic_number_formula(spark):
    counts = [1, 2, 3, 50, 5000]
    expected = [sum(1 / k for k in range(1, n)) - 0.5772156649015329 for n in counts]
    assert evaluate_rule(spark, numeric.digamma, counts, "bigint") == pytest.approx(
        expected, abs=1e-8
    )


def test_sql_literals_and_quoted_identifiers_round_trip(spark):
    texts = ["it's", "back\\slash", "${spark.app.name}", "line\nbreak", ""]
    values = [*texts, 0.1 + 0.2, -1e-300, math.inf, -(2**63), None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).toDF("a.b `c`").selectExpr(quote("a.b `c`")).first()[0] == 0


def test_strip_markup_handles_unclosed_tags_in_linear_time(spark):
    evaluate_rule(spark, text.strip_markup, ["<b>warm</b>"])
    start_time = time.monotonic()
    assert evaluate_rule(spark, text.strip_markup, ["< " * 40_000 + "\n<b>end"]) == [
        "< " * 40_000 + "end"
    ]
    assert time.monotonic() - start_time < 5


def test_json_parsing_rejects_input_that_escapes_wrapper_array(spark):
    injection_payloads = [
        '{"ids":[1]},0] junk',
        '{"ids":[1]},"x"] junk',
        '{"ids":[1]}]',
        "1,2",
    ]
    assert evaluate_rule(
        spark,
        make_json_rule(lambda value: f"{value} IS NULL"),
        [*injection_payloads, "{}"],
    ) == [True] * 4 + [False]


def test_raw_array_items_preserves_number_formatting(spark):
    body = r'{"other": -1, "ids": [1e2, 1.50, -0, 7, "a\"1.0\\", null, true, [1.5]]}'
    items = evaluate_rule(
        spark, lambda value: json_values.raw_array_items(value, "ids"), [body]
    )
    assert items == [["1e2", "1.50", "-0", "7", 'a"1.0\\', None, "true", "[1.5]"]]
