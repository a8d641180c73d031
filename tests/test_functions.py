"""Tests for column expressions on synthetic values, including deliberately malformed ones."""

import csv
import json
import math
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from splitmart import DEFAULTS
from splitmart.functions import casts, times
from splitmart.functions.csv_text import split_fields, unescape
from splitmart.functions.json_text import (
    event_property,
    int_property,
    is_json,
    string_property,
)
from splitmart.functions.normal import two_sided_p_value, z_critical
from splitmart.functions.text import WHITE_SPACE, normalize_event_name, strip


def evaluate(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_function_cases(spark, function, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def test_to_id_parses_only_exact_integers(spark):
    equivalent = dict.fromkeys(
        ["17", "+17", "0017", "17.0", "17.000", "\xa017\t", "0" * 40 + "17"], 17
    )
    invalid = dict.fromkeys(
        ["41.5", "17.", ".0", "1e3", "guest", "1 7", "١٧", str(2**63), "", None]
    )
    large_ids = {str(number): number for number in (2**53 + 1, 2**63 - 1, -(2**63))}
    assert_function_cases(spark, casts.to_id, equivalent | invalid | large_ids)


def test_to_money_rounds_half_away_from_zero(spark):
    amounts = {
        "3.995": "4",
        "-3.995": "-4",
        "3.994" + "9" * 50: "3.99",
        " +12.4 ": "12.4",
    }
    invalid = dict.fromkeys(
        ["$12.40", "12,40", "1e2", ".5", "NaN", "99999999.995", "9" * 60]
    )
    assert_function_cases(
        spark,
        casts.to_money,
        {text: Decimal(value) for text, value in amounts.items()} | invalid,
    )


def test_to_quantity_truncates_toward_zero(spark):
    cases = {"2.0": 2, "2.7": 2, "-2.7": -2, "-0.5": 0, "2147483647.9": 2**31 - 1}
    assert_function_cases(
        spark, casts.to_quantity, cases | dict.fromkeys(["two", "2147483648"])
    )


def test_to_ts_parses_only_valid_iso_timestamps(large):
    cases = {
        "2023-06-01": datetime(2023, 6, 1),
        " 2024-02-29T01:02:03.5 ": datetime(2024, 2, 29, 1, 2, 3, 500000),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    invalid = [
        "2023-02-29",
        "2023-6-1",
        "0000-01-01",
        "06/01/2023",
        "2023-06-01 10:00",
        "today",
    ]
    invalid += [f"2023-06-01 {time}" for time in ("24:00:00", "10:00:60", "10:00:00Z")]
    assert_function_cases(
        large,
        casts.to_ts,
        cases | dict.fromkeys([*invalid, "2023-06-01 10:00:00.1234567"]),
    )


def test_to_ts_accepts_additional_formats(large):
    cases = {
        "03/12/2023 02:30": datetime(2023, 3, 12, 2, 30),
        "2023-06-01": datetime(2023, 6, 1),
    }
    invalid = dict.fromkeys(["13/45/2023 00:00", "03/12/2023 02:30 and more", "soon"])
    assert_function_cases(
        large, lambda text: casts.to_ts(text, ["MM/dd/yyyy HH:mm"]), cases | invalid
    )


def test_to_boolean(spark):
    cases = {"True": True, " FALSE ": False, "1": True, "0": False}
    assert_function_cases(
        spark, casts.to_boolean, cases | dict.fromkeys(["yes", "t", "maybe", "10"])
    )


def test_strip_removes_all_unicode_whitespace(spark):
    spaces = {chr(code) for code in range(0x4000) if chr(code).isspace()} - set(
        "\x1c\x1d\x1e\x1f"
    )
    assert set(WHITE_SPACE) == spaces
    assert_function_cases(
        spark,
        strip,
        {f"{WHITE_SPACE}A b{WHITE_SPACE}": "A b", WHITE_SPACE: "", None: None},
    )


def test_normalize_event_name(spark):
    cases = {
        "\t View Product\xa0": "view_product",
        "view  product": "view__product",
        "AddToCart": "add_to_cart",
        "Checkout Begin": "begin_checkout",
        "PDP": "pdp_view",
        "ÉVALUER": "évaluer",
        None: "",
    }
    assert_function_cases(
        spark, lambda text: normalize_event_name(text, DEFAULTS.events.aliases), cases
    )


def test_aliases_do_not_chain_and_can_remap_standard_names(spark):
    aliases = {"logout": "search", "search": "find"}
    assert_function_cases(
        spark, lambda text: normalize_event_name(text, aliases), aliases
    )


def test_is_json_matches_strict_parser(spark):
    def is_valid_json(text: str) -> bool:
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    rng = random.Random(3)
    valid_json = (
        '{"a": [1, -0.5e+3, {"b": null, "b": "x\\n\\"y"}], "c": {"d": true}, "": []}'
    )
    mutations = ["", " ", "\n", "\x0b", "0", "s", "v", "NaN", "'", *'",:[]{}\\.-e']
    texts = [
        "".join(parts)
        for n in range(5)
        for parts in product([*"[]{},:1 ", '"k"'], repeat=n)
    ]
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        texts.append(
            valid_json[:pos]
            + rng.choice(mutations)
            + valid_json[pos + rng.randrange(3) :]
        )
    assert_function_cases(
        spark,
        is_json,
        {text: is_valid_json(text) for text in [*texts, "s", "v", "{s:v}"]},
    )


def test_is_json_handles_long_and_deeply_nested_input(spark):
    texts = [
        '"' + "\\n" * 50_000 + '"',
        "[" * 100_000 + "]" * 100_000,
        json.dumps([1] * 50_000),
    ]
    assert evaluate(spark, is_json, [*texts, *(text[:-1] for text in texts), None]) == (
        [True] * 3 + [False] * 3 + [None]
    )


def test_int_property_extracts_only_unquoted_top_level_integers(spark):
    cases = {'{"n": 7}': 7, '{"n": "x", "n": -8}': -8, '{"a": "\\"n\\": 1", "n": 2}': 2}
    invalid = [
        '"7"',
        "7.0",
        "1e2",
        "null",
        "true",
        "[7]",
        "2147483648",
        '7, "n": "7"',
        "7,",
    ]
    absent = ['{"N": 7}', '{"a": {"n": 7}}', '[{"n": 7}]', '{"n": 7} x', "7", None]
    null_cases = dict.fromkeys([*(f'{{"n": {value}}}' for value in invalid), *absent])
    assert_function_cases(
        spark, lambda text: int_property(text, "n"), cases | null_cases
    )
    assert_function_cases(
        spark,
        lambda text: event_property(text, "n"),
        {'{"n": "é"}': "é", '{"n": "a"}}': None},
    )


def test_int_property_skips_deeply_nested_and_long_sibling_fields(spark):
    nested_value = '[{"n": "]",  "m": ' * 2500 + "1" + "}]" * 2500
    long_value = "9" * 5000
    texts = [f'{{"a": {sibling}, "n": 5}}' for sibling in (nested_value, long_value)]
    texts.append(f' {{"n": 5, "b": [], "c": {nested_value} }} ')
    assert evaluate(spark, lambda text: int_property(text, "n"), texts) == [5] * 3


def test_string_property_decodes_strings_and_returns_null_otherwise(spark):
    cases = {r'{"n": "a\"é\n"}': 'a"é\n', '{"n": ""}': "", '{"n": 1, "n": " b"}': " b"}
    invalid = [
        '{"n": 7}',
        '{"n": "a", "n": null}',
        '{"n": ["a"]}',
        '["n", "a"]',
        '"n"',
        "{}",
        "",
    ]
    assert_function_cases(
        spark, lambda text: string_property(text, "n"), cases | dict.fromkeys(invalid)
    )


def test_split_fields_matches_stdlib_csv_reader(spark):
    def reference_split(line: str) -> list[str] | None:
        fields = next(csv.reader([line])) or [""]
        quoting_variants = [
            ['"' + f.replace('"', '""') + '"', f.replace('"', "?")] for f in fields
        ]
        return fields if line in map(",".join, product(*quoting_variants)) else None

    lines = ["".join(parts) for n in range(8) for parts in product('a,"', repeat=n)]
    cases = {
        line: reference_split(line) for line in [*lines, '"' + 'a""' * 20_000 + '",b']
    }
    assert_function_cases(
        spark, lambda line: F.transform(split_fields(line), unescape), cases
    )


def test_two_sided_p_value_is_accurate_to_twelve_digits(spark):
    z_scores = [step / 20 for step in range(-140, 141)]
    actual = evaluate(
        spark,
        lambda _: two_sided_p_value("value"),
        [*z_scores, 7.2, 1e300, None],
        "double",
    )
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    assert actual[:-3] == pytest.approx(expected, rel=1e-12, abs=0)
    assert actual[-3:] == [0.0, 0.0, None]
    assert z_critical(0.05) == 1.959963985


def test_time_arithmetic_ignores_daylight_saving(large):
    dst_gap_ts = datetime(2023, 3, 12, 2, 30, 0, 250000)
    previous_day = times.timestamp_literal(date(2023, 3, 11))

    def derive_time_fields(ts):
        return F.struct(
            times.hour_start(ts),
            times.add_days(ts, 1),
            times.duration_seconds(ts, previous_day),
            times.week_start(times.event_date(ts)),
        )

    expected = (
        datetime(2023, 3, 12, 2),
        dst_gap_ts.replace(day=13),
        -95400.25,
        date(2023, 3, 6),
    )
    assert_function_cases(
        large, derive_time_fields, {dst_gap_ts: expected}, "timestamp_ntz"
    )
