"""Test strict JSON parsing and the timestamp, text and column name helpers."""

import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brookmill.functions import times
from brookmill.functions.names import field
from brookmill.functions.text import parse_strict_integer, parse_strict_double
from brookmill.jobs.telemetry import signals
from brookmill.jobs.users.records import USER_CONTRACT
from brookmill.jobs.viewing.events import impression
from brookmill.operators.contracts import Contract, check_contract
from brookmill.operators.evolution import conform_to_schema
from brookmill.operators.payloads import parse_json, to_messages, with_json
from brookmill.operators.reshape import (
    fill_with_mean,
    flatten_struct,
    project,
    promote_entries,
    sanitize_names,
    with_processing_time,
)
from tests.odd_tables import MALFORMED_PAYLOADS
from tests.support import NOON, assert_rows, create_df, messages


def test_malformed_payloads_yield_nulls_or_are_dropped(spark):
    malformed_df = messages(spark, MALFORMED_PAYLOADS)
    assert_rows(
        parse_json(malformed_df, "msg_value", "userid string, id int"),
        [(None, None)] * len(MALFORMED_PAYLOADS),
    )
    assert_rows(
        parse_json(malformed_df, "msg_value", "id int", drop_unreadable=True), []
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    values = ['"1"', "1.5", "1.0", "1e2", "2147483648", "true", "[1]", '{"a": 1}', '""']
    df = messages(spark, [f'{{"a": {value}, "b": 2}}' for value in values])
    assert_rows(parse_json(df, "msg_value", "a int, b int"), [(None, 2)] * len(values))


def test_payload_cannot_escape_json_wrapper(spark):
    # The payloads are synthetic and deliberately malformed.
    suffixes = [
        '],"ended":true} junk',
        '],"x":[',
        "}} junk",
        ',"x":{}',
        ',"record":{}',
        '},"x":{"y":1',
        ",{}",
    ]
    validated_df = check_contract(
        messages(spark, ['{"id":1}' + suffix for suffix in suffixes]),
        "msg_value",
        USER_CONTRACT,
    )
    assert_rows(validated_df.select("reason"), [("not_object",)] * len(suffixes))


def test_contract_type_checks_values_with_duplicate_keys(spark):
    expected_reasons = {
        '{"id":1,"name":{"k":1,"k":2}}': "name_type",
        '{"name":[{"k":1,"k":2},{"id":"x"}],"id":1}': "name_type",
        '{"id":{"k":1,"k":2}}': "id_type",
    }
    validated_df = check_contract(
        messages(spark, expected_reasons), "msg_value", USER_CONTRACT
    )
    assert_rows(
        validated_df.selectExpr("string(msg_value)", "reason"), expected_reasons.items()
    )


@pytest.mark.parametrize("more", ["", ", m map<string, string>"])
def test_string_field_preserves_number_formatting(spark, more):
    numbers = [
        "1.50",
        "1e3",
        "12345678.9",
        "0.0001",
        "-0",
        "-1.0E+2",
        "123456789012345678901234",
    ]
    strings = [":1.50,", 'x"s":1.50,', "a :1.50}"]
    literals = [*numbers, *map(json.dumps, strings), "01.5", "1.", "1e"]
    df = messages(
        spark,
        [f'{{"s" : {value}, "d":1.50, "m": {{"k":{value}}}}}' for value in literals],
    )
    parsed_df = parse_json(
        df, "msg_value", f"s string, d double{more}", drop_unreadable=True
    )
    assert_rows(
        parsed_df.select("s", "m.k" if more else "s", "d").toDF(*"abc"),
        [(v, v, 1.5) for v in numbers + strings],
    )


def test_malformed_signal_does_not_affect_other_signals(spark):
    speed_samples = [{"value": 0.0001, "time": 5}]
    bad_signals = [
        "oops",
        [5],
        {"value": "1"},
        [[1], {"value": "kept", "time": "late"}],
    ]
    payloads = [
        {"signals": {"A": signal, "Vehicle.Speed": speed_samples}, "vehicleName": "v"}
        for signal in bad_signals
    ]
    df = messages(spark, payloads)
    expected = [(offset, "v", 0.0001) for offset in range(len(bad_signals))]
    long_df = signals.to_long_format(df)
    assert_rows(
        long_df.filter("signal_name != 'A'").select(
            "msg_offset", "vehicle_name", "value_number"
        ),
        expected,
    )
    assert_rows(
        signals.to_wide_format(df, ["Vehicle.Speed"]).drop(
            "msg_partition", "tenant_id"
        ),
        expected,
    )
    assert_rows(
        long_df.filter("signal_name = 'A'").select("msg_offset", "value_text"),
        [(1, None), (3, None), (3, "kept")],
    )


def test_decimals_accept_only_numbers_and_round_half_away_from_zero(spark):
    df = messages(
        spark,
        [
            f'{{"a": {value}}}'
            for value in ["17.96", "-0.0000005", '"1.5"', "10000", "true", "1e2"]
        ],
    )
    expected = [Decimal("17.96"), Decimal("-0.000001"), None, None, None, Decimal(100)]
    assert_rows(
        parse_json(df, "msg_value", "a decimal(10,6)", keep=["msg_offset"]),
        enumerate(expected),
    )


def test_json_validity_matches_strict_parser_on_fuzzed_payloads(spark):
    # The payloads are synthetic and deliberately corrupted.
    original = '{"a": 1, "s": "x\\n\\u00e9", "m": {"k": [{"t": 5}, null], "l": []}, "u": [true, {"v": -1.5e3}]}'
    rng = random.Random(7)
    payloads = []
    for _ in range(20_000):
        text = original
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "", *"{}[]\",:\\ 0a'\t"])
                + text[pos + rng.choice([0, 1, 1, 4]) :]
            )
        payloads.append(text)

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    schema = "a int, s string, m map<string, array<struct<t: bigint>>>"
    parsed_df = with_json(messages(spark, payloads), "msg_value", schema)
    assert_rows(
        parsed_df.selectExpr("string(msg_value)", "record IS NOT NULL"),
        [(p, is_json_object(p)) for p in payloads],
    )


def test_rows_round_trip_through_json_messages(spark):
    schema = "id int, text string, at timestamp, amount decimal(12,2)"
    timestamp = datetime(2024, 1, 1, 13, 0, 0, 123456)
    rows = [
        (1, 'a"\\\n\x01é\U0001f600/', timestamp, Decimal("-0.10")),
        (None, None, None, None),
    ]
    messages_df = to_messages(create_df(spark, rows, schema), key="id")
    assert_rows(parse_json(messages_df, "msg_value", schema), rows)
    assert_rows(messages_df.select("msg_key"), [(b"1",), (None,)])


def test_defaults_fill_missing_fields_but_not_explicit_nulls(spark):
    df = messages(spark, [{}, {"a": None}, {"a": 1, "b": "x", "c": 0}, {"A": 1}, "[]"])
    conformed_df = conform_to_schema(
        df, "msg_value", "a int, b string", {"a": 9}, keep=["msg_offset"]
    )
    assert_rows(
        conformed_df,
        [(0, 9, None, 2), (1, None, None, 1), (2, 1, "x", 0), (3, 9, None, 2)],
    )


def test_builds_contract_from_json_schema(spark):
    properties = {"id": {"type": "integer"}, "mail": {"type": ["string", "null"]}}
    contract = Contract.from_json_schema(
        {"properties": properties, "required": ["id", "tag"]}
    )
    expected_reasons = {
        '{"id": 1e2, "tag": null, "mail": null}': None,
        '{"id": 123456789012345678901234, "tag": 1}': None,
        '{"id": 1e-2, "tag": 1}': "id_type",
        '{"id": 1, "mail": 5}': "mail_type",
        '{"id": 1}': "tag_missing",
        "5": "not_object",
    }
    validated_df = check_contract(
        messages(spark, expected_reasons), "msg_value", contract
    )
    assert_rows(
        validated_df.selectExpr("string(msg_value)", "reason"), expected_reasons.items()
    )
    with pytest.raises(ValueError, match="int"):
        Contract({"id": ["int"]})


def test_epoch_millis_preserve_precision_and_use_24_hour_clock(spark):
    timestamp_col = times.from_epoch_millis(F.col("millis"))
    df = create_df(spark, [(1704114000123,), (-1,), (2**62,), (None,)], "millis bigint")
    assert_rows(
        df.select(
            timestamp_col,
            times.utc_hour(timestamp_col),
            *times.time_parts(timestamp_col).values(),
        ),
        [
            (
                datetime(2024, 1, 1, 13, 0, 0, 123000),
                datetime(2024, 1, 1, 13),
                2024,
                1,
                1,
                13,
            ),
            (
                datetime(1969, 12, 31, 23, 59, 59, 999000),
                datetime(1969, 12, 31, 23),
                1969,
                12,
                31,
                23,
            ),
            (None,) * 6,
            (None,) * 6,
        ],
    )


def test_timestamp_parsing_is_strict(spark):
    invalid_values = [
        "2023-02-29 00:00:00",
        "2024-2-29 23:59:59",
        "2024-02-29 23:59:60",
        "2024-02-29",
        "now",
        "",
        None,
    ]
    df = create_df(
        spark,
        [(text,) for text in ["2024-02-29 23:59:59", *invalid_values]],
        "text string",
    )
    dates_df = df.select(times.utc_day(times.parse_plain_time(F.col("text"))))
    assert_rows(dates_df, [(date(2024, 2, 29),)] + [(None,)] * len(invalid_values))


def test_number_parsing_requires_plain_decimal_notation(spark):
    expected = [
        ("-1.50", -1.5, None),
        ("007", 7.0, 7),
        ("+3", None, 3),
        ("2147483648", 2147483648.0, None),
    ]
    expected += [
        (text, None, None) for text in ["NaN", "1e3", ".5", "5.", " 5", "5\n", "٣", ""]
    ]
    df = create_df(spark, [row[:1] for row in expected], "text string")
    assert_rows(
        df.select(
            "text",
            parse_strict_double(F.col("text")),
            parse_strict_integer(F.col("text")),
        ),
        expected,
    )


def test_impression_thresholds_and_null_label(spark):
    expected = [
        (2, "neutral", "neutral"),
        (3, "like", "like"),
        (10, "like", "like"),
        (11, "favorite", "favorite"),
    ]
    df = create_df(spark, [(2,), (3,), (10,), (11,), (None,)], "n int")
    labels_df = df.select(
        "n", impression(F.col("n")), impression(F.col("n"), unknown=None)
    )
    assert_rows(labels_df, [*expected, (None, "favorite", None)])


def test_reshapes_using_column_names_and_sql_expressions(spark):
    schema = "id int, place struct<city: string>, tags map<string, string>"
    df = create_df(spark, [(1, {"city": "c"}, [("a.b", "x")]), (2, None, [])], schema)
    flat_df = promote_entries(flatten_struct(df, "place"), "tags", {"tag": "a.b"})
    projected_df = sanitize_names(
        project(flat_df, "greatest(id, 2) AS most, `place.city`, tag")
    )
    assert projected_df.columns == ["most", "place_city", "tag"]
    assert_rows(projected_df, [(2, "c", "x"), (2, None, None)])
    assert_rows(flat_df.select(field("place.city")), [("c",), (None,)])
    assert_rows(
        with_processing_time(df, "at", NOON).select("at"),
        [(NOON.astimezone(UTC).replace(tzinfo=None),)] * 2,
    )


@pytest.mark.parametrize("twin", ["a_b", "A_B"])
def test_sanitize_names_rejects_collisions(spark, twin):
    with pytest.raises(ValueError, match="collide"):
        sanitize_names(create_df(spark, [], f"`a.b` int, {twin} int"))


def test_mean_imputation_skips_all_null_columns(spark):
    df = create_df(spark, [(1, None), (2, None), (None, None)], "a int, b int")
    assert_rows(
        fill_with_mean(df, ["a", "b"]), [(1.0, None, 0), (2.0, None, 0), (1.5, None, 1)]
    )
