"""Compare the parser with Python's built-in JSON parser. The malformed bodies are synthetic."""

import json
from decimal import Decimal

import pytest

from chaintrail.analytics.feeds import profile_payload_keys
from chaintrail.analytics.market import quotes
from chaintrail.operators.parsing import parse_snapshots, project_records
from chaintrail.operators.validation import find_payload_errors
from chaintrail.plans.payloads import explode_payloads
from chaintrail.tables import METRIC_COLUMNS, PAYLOADS
from tests import sequential
from tests.support import (
    time_at,
    make_coin_record,
    make_df,
    payload,
    collect_rows,
    collect_sorted_values,
)

NUMBER_LITERALS = [
    *(
        "0",
        "-0",
        "007",
        "12",
        "12.0",
        "1.5",
        "1e3",
        "1E+2",
        "25e-1",
        "-3",
        "+3",
        ".5",
        "5.",
        "1e",
    ),
    *("9223372036854775807", "9223372036854775808", "-9223372036854775808"),
    *("177518649511980001", "18446744073709551617", "18446744073709551617.0"),
    *(
        "123456789012345678.1234",
        "1.234567890123456789012e10",
        "9" * 38,
        "1" + "0" * 38,
    ),
    *(
        "0.0000000000000000005",
        "-0.0000000000000000005",
        "0.000000005",
        "0." + "3" * 50,
    ),
    *("9" * 20 + "." + "9" * 18, "9" * 20 + "." + "9" * 19),
    *("0" * 45 + "1", "1" + "0" * 45 + "e-44"),
    *(
        "1e400",
        "1e-400",
        "0e400",
        "1e-999999999",
        "1e999999999",
        "NaN",
        "Infinity",
        "0x10",
        "1_0",
    ),
    *(
        "",
        " 1",
        "1 ",
        "1\\n",
        "1,5",
        "n/a",
        "٣",
        "1d",
        "true",
        "null",
        "[]",
        "[1]",
        "{}",
    ),
]
TEXT_FIELD_LITERALS = [
    '""',
    '"a "',
    '"\\u0041\\/\\n"',
    '"\\ud83d\\ude00"',
    "null",
    "5",
    "1e3",
    "true",
    '["A"]',
]


def make_body_with_raw_value(key: str, raw_value: str) -> str:
    return json.dumps([make_coin_record(**{key: "?"})]).replace('"?"', raw_value)


VALID_BODY = json.dumps([make_coin_record()])
BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "12",
        '"[]"',
        "{}",
        "[]",
        " [ ]\r\n",
        "[",
        "[1,]",
        "['a']",
        "<html>",
    ),
    *(
        VALID_BODY + suffix
        for suffix in ("", "\n", "x", "]", ",1", VALID_BODY, ',"end"]')
    ),
    "﻿" + VALID_BODY,
    VALID_BODY[:-9],
    '[0.1, 1234567890123.4, -0.0000000000001, 123456789012345678901234567890123456789012, "{}"]',
    '[null, 1, -2.5e3, "a", true, [], [{"a": 1}], {}]',
    VALID_BODY.replace("{", '{"reward": "bad", "symbol": 4, "x": {"k": 1, "k": 2}, '),
    VALID_BODY.replace("}", ', "reward": "bad"}'),
    VALID_BODY.replace('"reward": "50"', '"rew\\u0061rd" :\n1.000000000000000001e1'),
    VALID_BODY.replace("reward", "Reward"),
    json.dumps(
        [
            make_coin_record(
                name='say "1e5", \\', difficulty=1e-9, extra={"symbol": [1e30]}
            )
        ],
        indent=2,
    ),
    json.dumps([make_coin_record(**{f"key{n}": n for n in range(40)})]),
    json.dumps(
        [make_coin_record(symbol) for symbol in ("A", "a", "A ", "A", None, None, "A")]
    ),
    json.dumps([make_coin_record("\U0001f600" * 10, name="é" * 255)]),
    json.dumps(
        [make_coin_record("s" * 11, algo="a" * 256), make_coin_record("s" * 11)]
    ),
    *(
        make_body_with_raw_value(key, raw_value)
        for key in sequential.MAX_LENGTHS
        for raw_value in TEXT_FIELD_LITERALS
    ),
    *(
        make_body_with_raw_value(key, raw_value)
        for key, _ in sequential.METRICS.values()
        for literal in NUMBER_LITERALS
        for raw_value in (literal, f'"{literal}"')
    ),
]
EXPECTED_ERRORS = [sequential.find_validation_errors(body) for body in BODIES]


@pytest.fixture(scope="module")
def payloads(spark):
    rows = [payload(payload_id, 1, body) for payload_id, body in enumerate(BODIES)]
    return make_df(spark, PAYLOADS, rows).repartition(4)


def test_validation_errors_match_reference(payloads):
    actual = collect_sorted_values(
        find_payload_errors(payloads), "payload_id", "pos", "field", "problem", "stops"
    )
    assert actual == sorted(
        (payload_id, *error)
        for payload_id, errors in enumerate(EXPECTED_ERRORS)
        for error in errors
    )


def test_missing_scrape_time_is_reported_once_alongside_other_errors(spark):
    rows = [
        payload(1, None, [make_coin_record("A"), make_coin_record("B")]),
        payload(2, None, "{"),
        payload(3, None, []),
    ]
    actual = collect_sorted_values(
        find_payload_errors(make_df(spark, PAYLOADS, rows)), "payload_id", "problem"
    )
    assert actual == [(1, "no_time"), (2, "malformed"), (2, "no_time"), (3, "no_time")]


def test_validity_flags_match_reference(payloads):
    validity_flags = collect_sorted_values(
        parse_snapshots(payloads), "payload_id", "currency_ok", "status_ok"
    )
    assert validity_flags == [
        (payload_id, all(error[3] != "both" for error in errors), not errors)
        for payload_id, errors in enumerate(EXPECTED_ERRORS)
    ]


def test_typed_metrics_match_reference(payloads):
    ignored_error_codes = ("null_value", "too_long", "repeated")
    expected = [
        (payload_id, pos, element["symbol"])
        + tuple(
            sequential.number(m, element[key])
            for m, (key, _) in sequential.METRICS.items()
        )
        for payload_id, errors in enumerate(EXPECTED_ERRORS)
        if all(
            field in ("name", "algo") or code in ignored_error_codes
            for _, field, code, _ in errors
        )
        for pos, element in enumerate(sequential.decode(BODIES[payload_id]))
    ]
    columns = ["symbol", *METRIC_COLUMNS]
    assert (
        collect_sorted_values(
            project_records(payloads, columns), "payload_id", "pos", *columns
        )
        == expected
    )


def test_explode_payloads_preserves_all_values(payloads):
    def parse_json_lossless(text):
        return json.loads(text, parse_float=Decimal, parse_int=Decimal)

    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        Decimal: "number",
        bool: "boolean",
    }
    expected = [
        (
            payload_id,
            pos,
            json_types.get(type(value), "null"),
            len(value) if type(value) is dict else None,
            value,
        )
        for payload_id, errors in enumerate(EXPECTED_ERRORS)
        if all(field != "body" for _, field, _, _ in errors)
        for pos, value in enumerate(parse_json_lossless(BODIES[payload_id]))
    ]
    columns = ["payload_id", "pos", "json_type", "key_count", "record"]
    actual = collect_sorted_values(explode_payloads(payloads), *columns)
    assert [(*row[:-1], parse_json_lossless(row[-1])) for row in actual] == expected


def test_key_profile_counts_empty_objects_and_keeps_last_duplicate_key(spark):
    rows = [
        payload(1, 1, '[{"a": "1", "a": 1, "A": null}, {}, 5]'),
        payload(2, 2, '[{"a": 2e0, "b": {"a": []}}, {"a": [], "": false}]', feed_id=2),
    ]
    profile_df = profile_payload_keys(make_df(spark, PAYLOADS, rows))
    assert collect_sorted_values(
        profile_df, "json_key", "json_type", "record_count", "feed_count", "share"
    ) == [
        ("", "boolean", 1, 1, 0.25),
        ("A", "null", 1, 1, 0.25),
        ("a", "array", 1, 1, 0.25),
        ("a", "number", 2, 2, 0.5),
        ("b", "object", 1, 1, 0.25),
    ]


def test_quotes_are_finite_decimal_numbers_or_null(spark):
    expected_prices = {'"1.5e2"': 150.0, "1e-7": 1e-7, "-3": -3.0}
    expected_prices |= dict.fromkeys(
        ["1e999", '"1e999"', '"NaN"', '"1d"', '" 1"', "true", "[1]", "null"]
    )
    rows = [
        payload(n, n, make_body_with_raw_value("price", raw_value))
        for n, raw_value in enumerate(expected_prices)
    ]
    actual = collect_rows(quotes(make_df(spark, PAYLOADS, rows)).orderBy("scrape_time"))
    assert [row["price"] for row in actual] == list(expected_prices.values())


def test_unquoted_numbers_over_1000_digits_follow_standard_parsing_rules(spark):
    integer = "7" * 1_200
    fraction = "0." + "6" * 1_200
    cases = [
        ("price", integer),
        ("price", fraction),
        ("difficulty", fraction),
        ("difficulty", integer),
    ]
    cases += [
        ("symbol", integer),
        ("price", f"0{integer}"),
        ("price", f"[{integer},-{fraction}e5]"),
    ]
    payloads_df = make_df(
        spark,
        PAYLOADS,
        [
            payload(n, n, make_body_with_raw_value(*case))
            for n, case in enumerate(cases)
        ],
    )
    default_difficulties = [Decimal("1.5")]
    assert collect_sorted_values(
        parse_snapshots(payloads_df), "payload_id", "reason", "records.difficulty"
    ) == [
        (0, None, default_difficulties),
        (1, None, default_difficulties),
        (2, None, [Decimal("0.666666666666666667")]),
        (3, "difficulty: bad_number", [None]),
        (4, "symbol: not_text", None),
        (5, "body: malformed", None),
        (6, None, default_difficulties),
    ]
    priced_df = quotes(payloads_df).dropna(subset="price")
    assert collect_sorted_values(priced_df, "scrape_time", "price") == [
        (time_at(1), 2 / 3)
    ]
    assert (
        integer in explode_payloads(payloads_df.filter("payload_id = 0")).first().record
    )
