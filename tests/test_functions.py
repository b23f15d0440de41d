"""Tests for column functions. The malformed ids, timestamps and payloads are synthetic."""

import json
import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmill.functions import text, times, vectors
from reelmill.functions.ids import parse_id, seeded_uniform
from reelmill.functions.payloads import decode_payload
from reelmill.schemas import REVIEWS
from reelmill.sources.tables import create_literal_df

ID_CASES = {
    **dict.fromkeys(
        ["7", " 7 ", "07", "+7", "7.", "7.9", "\t7\r\n", "0" * 30 + "7"], 7
    ),
    "-3.9": -3,
    "2147483647": 2**31 - 1,
    "-2147483648": -(2**31),
    **dict.fromkeys(
        [None, "", "guest", "7e2", ".5", "+", "1 2", "1_0", "1.0.0", "１２", "\x0b7"]
    ),
    **dict.fromkeys(["2147483648", "9" * 30]),
}
TIMESTAMP_CASES = {
    "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
    "1500-01-01 00:00:00": datetime(1500, 1, 1, tzinfo=UTC),
    **dict.fromkeys(
        ["2023-02-29 10:00:00", "2024-01-01 24:00:00", "2024-01-01 23:59:60"]
    ),
    **dict.fromkeys(
        ["2024-01-01T10:00:00", "2024-01-01 10:00:00Z", "2024-01-01 10:00:00\n"]
    ),
    **dict.fromkeys(
        [None, "", "2024-1-1 10:00:00", "2024-01-01", "0000-01-01 00:00:00"]
    ),
}
PAYLOAD_CASES = {
    '{"a": "1", "b": ""}': ["1", ""],
    '{"a":"é, {","b":": }"}': ["é, {", ": }"],
    ' {\n"b": "2", "c": {"a": "0"}, "a": "1"} ': ["1", "2"],
    r'{"a": "say \"b\": 5", "b": "é\\"}': ['say "b": 5', "é\\"],
    '{"a": 12345678.0, "b": -7e2}': ["12345678.0", "-7e2"],
    '{"a": true, "b": [1,2]}': ["true", "[1,2]"],
    '{"a": "1", "b": "2", "a": "3", "b": null}': ["3", None],
    '{"A": "1"}': [None, None],
    '{"a": {"b": 5}, "b": [{"a": 1}]}': ['{"b":5}', '[{"a":1}]'],
    r'{"\u0061": 12345678.0, "b": "\\", "c": 1}': ["12345678.0", "\\"],
    '{"b": "' + r"\n7" * 20_000 + '", "a": 1e999}': ["1e999", "\n7" * 20_000],
    '{"a": "1"},{"a":"end of payload"}] junk': None,
    **dict.fromkeys(
        [None, "", " ", "null", "5", '"a"', "[]", '[{"a": "1"}]', "{'a': '1'}"]
    ),
    **dict.fromkeys(['{"a": "1", "b": "2"', '{"a": "1"} x', '{"a": "1"},{"a": "2"}']),
    **dict.fromkeys(['{"a": "1"}]', '{"a": "1"}{"a": "2"}']),
    **dict.fromkeys(
        ['{"a": 07}', '{"a": NaN}', '{"a": "1",}', '{"a": "1", "b": "\n"}']
    ),
}


def evaluate_expression(spark, expression, values, value_type="string"):
    df = create_literal_df(spark, f"value {value_type}", [(value,) for value in values])
    return df.select(expression).toArrow().column(0).to_pylist()


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_id_handles_valid_and_invalid_formats(spark, any_ansi_mode):
    assert (
        dict(zip(ID_CASES, evaluate_expression(spark, parse_id("value"), ID_CASES)))
        == ID_CASES
    )


@settings(max_examples=15, deadline=None, derandomize=True)
@given(st.lists(st.text("0129+-. \n\te", max_size=12), min_size=30, max_size=60))
def test_parse_id_matches_reference_parser(spark, texts):
    def reference_parse_id(id_text):
        match = re.fullmatch(r"([+-]?\d+)(\.\d*)?", id_text.strip())
        return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None

    assert evaluate_expression(spark, parse_id("value"), texts) == list(
        map(reference_parse_id, texts)
    )


def test_parse_time_accepts_only_supported_formats(spark, any_ansi_mode):
    assert (
        dict(
            zip(
                TIMESTAMP_CASES,
                evaluate_expression(spark, times.parse_time("value"), TIMESTAMP_CASES),
            )
        )
        == TIMESTAMP_CASES
    )


def test_time_formatting_and_truncation_use_utc(spark):
    timestamps = [
        datetime(2024, 3, 11, 0, 0, 0, 999_999, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
    ]

    def evaluate(function):
        return evaluate_expression(spark, function("value"), timestamps, "timestamp")

    assert evaluate(times.format_time) == [
        "2024-03-11T00:00:00Z",
        "1969-12-31T23:59:59Z",
    ]
    assert evaluate(times.utc_day) == [date(2024, 3, 11), date(1969, 12, 31)]
    assert evaluate(times.week_start) == [date(2024, 3, 11), date(1969, 12, 29)]


def test_decodes_only_well_formed_json_objects(spark, any_ansi_mode):
    decoded = evaluate_expression(
        spark, decode_payload("value", ("a", "b")), PAYLOAD_CASES
    )
    assert dict(zip(PAYLOAD_CASES, decoded)) == PAYLOAD_CASES


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.text(), min_size=4, max_size=4), min_size=10), st.booleans()
)
def test_payload_round_trips_arbitrary_text(spark, events, ensure_ascii):
    bodies = [dict(zip(REVIEWS.fields, event)) for event in events]
    payloads = [json.dumps(body, ensure_ascii=ensure_ascii) for body in bodies]
    assert (
        evaluate_expression(spark, decode_payload("value", REVIEWS.fields), payloads)
        == events
    )


def test_titles_split_into_name_and_year(spark):
    titles = [" Kiln, The (1998) ", "Kiln, the (1998)", "Two (1990) (2001)"]
    expected_names = ["The Kiln", "Kiln, the", "Two (1990)"]
    assert (
        evaluate_expression(spark, text.extract_title_name("value"), titles)
        == expected_names
    )
    years = evaluate_expression(
        spark,
        text.extract_title_year("value"),
        [*titles, "Kiln(1998)", "Kiln (98)", None],
    )
    assert years == ["1998", "1998", "2001", None, None, None]


def test_format_two_decimals_rounds_half_even_without_negative_zero(spark):
    formatted = evaluate_expression(
        spark,
        text.format_two_decimals(F.col("value")),
        [0.125, 0.375, -0.001, -2],
        "double",
    )
    assert formatted == ["0.12", "0.38", "0.00", "-2.00"]


def test_distinct_words_does_not_truncate_long_text(spark):
    long_word = "a𐐨" * 10_000
    review = f"Très TRÈS bon, can't4stop {long_word} Ending"
    words = evaluate_expression(spark, text.distinct_words("value", 4), [review])
    assert words == [["très", "stop", long_word, "ending"]]


def test_dot_product_uses_double_precision(spark):
    squared_norms = evaluate_expression(
        spark, vectors.dot("value", "value", 2), [[4097, 1], None], "array<float>"
    )
    assert squared_norms == [4097**2 + 1, None]


def test_seeded_uniform_is_uniform_and_uncorrelated_across_seeds(spark):
    rand_a = seeded_uniform(1, "id")
    rand_b = seeded_uniform(2, "id")
    stats = spark.range(20_000).agg(
        F.min(rand_a), F.max(rand_a), F.avg(rand_a), F.corr(rand_a, rand_b)
    )
    assert tuple(stats.first()) == pytest.approx((0, 1, 0.5, 0), abs=0.02)
