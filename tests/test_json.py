"""Test strict JSON parsing and canonicalization. All malformed payloads are synthetic."""

import json
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest

from dishledger.functions.canonical import canonical_payload, with_row_json
from dishledger.functions.json_values import IS_READABLE, PAYLOAD, with_payload
from dishledger.operators.conform import Field, conform_columns, conform_payloads
from dishledger.quality.payloads import profile_fields
from dishledger.sources.courier_service import courier_records
from dishledger.sources.payments import parse_payment_lines
from tests.compare import collect_sorted_rows
from tests.samples import at, make_feeds, make_df


def evaluate(spark, payloads, expression):
    parsed_df = with_payload(
        make_df(spark, "text string", [(payload,) for payload in payloads]), "text"
    )
    return dict(parsed_df.selectExpr("text", expression).collect())


def test_payload_must_be_single_valid_json_object(spark):
    valid = ["{}", ' \n{"a": 1}\t', '{"a": 1, "a": 2}', '{"a": "}] x"}']
    invalid = [
        None,
        "",
        "null",
        "[]",
        '[{"a": 1}]',
        '"{}"',
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": 1} x',
        "{}{}",
        "{}}",
        "{}]",
        "{}, 5",
        "{} /* c */",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(spark, expected, IS_READABLE) == expected


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "string",
            {
                '" a "': " a ",
                '"\\u00e9"': "é",
                "12": "12",
                "true": "true",
                "[1, 2]": "[1,2]",
            },
            ["null"],
        ),
        (
            "smallint",
            {"3": 3, '"3"': 3, "-32768": -32768},
            ["3.0", '"3.0"', "3e0", "32768", '" 3"', '"+3"', '"03"', '"3\\n"', "true"],
        ),
        ("bigint", {"9223372036854775807": 2**63 - 1}, ["9223372036854775808"]),
        (
            "decimal(14,2)",
            {
                "1.005": Decimal("1.01"),
                '"-1.005"': Decimal("-1.01"),
                "0.00499999999999999999": Decimal(0),
                "1.5E2": Decimal(150),
                "4.9999999999999999999e-3": Decimal(0),
                '"4.9999999999999999999e-3"': Decimal(0),
                "0.004" + "9" * 40: Decimal(0),
                "999999999999.994": Decimal("999999999999.99"),
            },
            ["999999999999.995", "1e400", '"1,5"', '".5"', '"5."', '"NaN"', "[1]"],
        ),
        (
            "timestamp_ntz",
            {
                '"2024-03-10 02:30:00"': at("2024-03-10 02:30"),
                '"2024-02-29T23:59:59.5"': at("2024-02-29 23:59:59.5"),
            },
            [
                '"2023-02-29 00:00:00"',
                '"2024-01-01"',
                '"2024-01-01 24:00:00"',
                '"2024-01-01 00:00:00Z"',
                '"2024-01-01 00:00:00.1234567"',
            ],
        ),
    ],
)
def test_values_are_parsed_strictly(spark, data_type, readable, unreadable):
    expected = {
        f'{{"v": {literal}}}': value
        for literal, value in (readable | dict.fromkeys(unreadable)).items()
    }
    assert evaluate(spark, expected, PAYLOAD["v"].read(data_type)) == expected


def test_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    expected = {
        '{"A": 1}': None,
        '{"a": 1, "a": 2}': "2",
        '{"a": 1, "a": null}': None,
        '{"\\u0061": 3}': "3",
    }
    assert evaluate(spark, expected, PAYLOAD["a"].text()) == expected


def test_number_read_as_string_preserves_literal_and_stays_numeric_in_content(spark):
    literals = ["1.50", "1e2", "-0", "1" * 43, "1" * 42 + "2"]
    name = '": 1e5, "_id": 1.50'
    payloads = [
        f'{{"name": {json.dumps(name)}, "_id" : {literal}}}'
        for literal in [*literals, "01", "1e"]
    ]
    feeds = make_feeds(
        spark,
        courier_feed=[
            (record_id, at("2024-01-01"), payload)
            for record_id, payload in enumerate(payloads)
        ],
    )
    records_df = courier_records(feeds["courier_feed"], with_content=True).filter(
        "is_readable"
    )
    rows = collect_sorted_rows(
        records_df, "record_id", "courier_id", "courier_name", "content"
    )
    assert [row[1:3] for row in rows] == [(literal, name) for literal in literals]
    assert [json.loads(row[3], parse_float=Decimal)["_id"] for row in rows] == list(
        map(Decimal, literals)
    )


def test_numbers_in_large_payload_are_parsed_without_precision_loss(spark):
    lines = ", ".join(
        [
            '{"product_id": 1.0, "note": "\\"", "price": 4.9999999999999999999e-3, "quantity": 2}'
        ]
        * 5000
    )
    feeds = make_feeds(
        spark,
        bonus_outbox=[
            (1, at("2024-01-01"), "any", f'{{"product_payments": [{lines}]}}')
        ],
    )
    assert (
        collect_sorted_rows(
            parse_payment_lines(feeds["bonus_outbox"]),
            "product_id",
            "price",
            "quantity",
        )
        == [("1.0", 0, 2)] * 5000
    )


def test_invalid_array_element_does_not_affect_other_elements(spark):
    payload = '{"order_id": "o", "product_payments": [7, null, "{\\"quantity\\": 1}", {"quantity": "x", "price": 2}]}'
    events_df = make_feeds(spark, bonus_outbox=[(1, at("2024-01-01"), "any", payload)])[
        "bonus_outbox"
    ]
    null_rows = [(line_no, None, None) for line_no in (1, 2, 3)]
    assert collect_sorted_rows(
        parse_payment_lines(events_df), "line_no", "quantity", "price"
    ) == [*null_rows, (4, None, 2)]


def test_duplicate_key_is_profiled_once_using_last_value(spark):
    feeds = make_feeds(
        spark, courier_feed=[(1, at("2024-01-01"), '{"a": 1, "a": "1", "A": 1e3}')]
    )
    assert collect_sorted_rows(
        profile_fields(feeds), "field_path", "json_type", "occurrences"
    ) == [
        ("A", "number", 1),
        ("a", "string", 1),
    ]


def test_defaults_fill_omitted_fields_but_not_nulls(spark):
    records_df = make_df(
        spark,
        "id int, text string",
        enumerate(["{}", '{"rate": null}', '{"rate": "x"}', '{"rate": 6}', "{"]),
    )
    conformed_df = conform_payloads(
        records_df, "text", [Field("rate", "smallint", default=0)]
    )
    assert collect_sorted_rows(conformed_df) == [
        (0, 0, 0, 1),
        (1, None, 0, 0),
        (2, None, 1, 0),
        (3, 6, 0, 0),
    ]


def test_missing_column_requires_default(spark):
    df = make_df(spark, "b string, extra int", [("7", 1), (None, 2)])
    assert collect_sorted_rows(
        conform_columns(df, {"a": "int", "b": "int"}, {"a": 0, "b": 0})
    ) == [(0, None), (0, 7)]
    with pytest.raises(ValueError, match="no default: a"):
        conform_columns(df, {"a": "int"})


def test_canonical_json_is_equal_iff_content_is_equal(spark):
    large_number = "1" + "0" * 44
    groups = [
        [
            '{"a": 100, "b": "é"}',
            '{ "b":"\\u00e9","a":100.00 }',
            '{"a": 1E+2, "b": "é"}',
            '{"a": 5, "b": "é", "a": 100}',
        ],
        ['{"a": "100", "b": "é"}'],
        ['{"a": 100, "b": "e\\u0301"}'],
        ['{"a": 0}', '{"a": -0.0}', '{"a": 0e9}'],
        ['{"a": -0.00000025}', '{"a": -2.5e-7}', '{"a": -0.00000025' + "0" * 40 + "}"],
        [f'{{"a": {large_number}}}', '{"a": 1e44}'],
        [f'{{"a": {large_number[:-1]}1}}'],
        ['{"a": 1e400}', '{"a": 10e399}'],
        ['{"a": null}'],
        ["{}"],
        ['{"a": [1, 2]}'],
        ['{"a": [2, 1]}'],
    ]
    canonical = evaluate(
        spark,
        [payload for group in groups for payload in group],
        canonical_payload("text"),
    )
    assert [len({canonical[payload] for payload in group}) for group in groups] == [
        1
    ] * len(groups)
    assert len(set(canonical.values())) == len(groups)


def test_canonicalization_preserves_content_sorts_keys_by_code_point_and_is_idempotent(
    spark,
):
    rng = Random(1)
    fragments = ["a", "B", "é", "😀", "Ａ", "퟿", '", 1e5', "\\", "\n\x01", "$1", ""]
    numbers = [
        "0",
        "-12.50",
        "1e2",
        "3.25E-9",
        "1e-60",
        "0." + "123456789" * 5,
        "7" * 37,
        "7" * 38,
        "7" * 41,
    ]

    def generate_value(depth):
        kind = rng.choice("ona" if depth else "nst")
        if kind == "a":
            return (
                "["
                + ", ".join(generate_value(depth - 1) for _ in range(rng.randrange(3)))
                + "]"
            )
        if kind == "o":
            return generate_object(depth - 1)
        return (
            generate_string()
            if kind == "s"
            else rng.choice(numbers) if kind == "n" else "true"
        )

    def generate_string():
        return json.dumps(
            "".join(rng.sample(fragments, 2)), ensure_ascii=rng.random() < 0.5
        )

    def generate_object(depth):
        return (
            "{"
            + ", ".join(
                f"{generate_string()}: {generate_value(depth)}"
                for _ in range(rng.randrange(4))
            )
            + "}"
        )

    def validate_key_order(pairs):
        assert [key for key, _ in pairs] == sorted(dict(pairs))
        return dict(pairs)

    canonical = evaluate(
        spark, [generate_object(2) for _ in range(500)], canonical_payload("text")
    )
    for payload, canonical_json in canonical.items():
        content = json.loads(
            canonical_json, parse_float=Decimal, object_pairs_hook=validate_key_order
        )
        assert content == json.loads(payload, parse_float=Decimal)
    assert all(
        first_pass == second_pass
        for first_pass, second_pass in evaluate(
            spark, canonical.values(), canonical_payload("text")
        ).items()
    )


def test_row_json_sorts_keys_keeps_nulls_and_truncates_to_seconds(spark):
    row = (datetime(2024, 3, 10, 2, 30, 0, 999999), [{"y": "ё", "x": None}, None], None)
    df = make_df(
        spark,
        "t timestamp_ntz, items array<struct<y: string, x: int>>, owner struct<id: string>",
        [row],
    )
    expected = (
        '{"items":[{"x":null,"y":"ё"},null],"owner":null,"t":"2024-03-10 02:30:00"}'
    )
    assert collect_sorted_rows(with_row_json(df, "text"), "text") == [(expected,)]
