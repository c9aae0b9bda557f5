"""Tests for feed parsing and daily aggregation. All bodies are synthetic, many deliberately malformed."""

import json
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from rigbooks.operators import feeds
from rigbooks.sources import responses
from tests.support import parse_date, epoch_ms, make_input_df, collect_tuples

NOON_MS = epoch_ms("2023-05-01T12:00")
SAMPLE_DATE = parse_date("2023-05-01")
CHART = {"prices": [[NOON_MS, 10]], "total_volumes": [[NOON_MS, 20]]}


def make_response(feed, body, request_id=1, page=0, status=200):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "request_id": request_id,
        "feed": feed,
        "page": page,
        "status": status,
        "body": text,
    }


def make_candle(close, volume, close_time_ms=NOON_MS):
    return [0, "1", "1", "1", close, "1", close_time_ms, volume, 1, "1", "1", "0"]


def parse_rows(spark, *rows):
    responses_df = responses.deduplicate_responses(
        make_input_df(spark, "feed_responses", rows)
    )
    return responses.parse_responses(responses_df)


def make_runs_df(spark, count=1, **date_bounds):
    rows = [
        {"request_id": request_id, "fleet_id": 1, **date_bounds}
        for request_id in range(1, count + 1)
    ]
    return make_input_df(spark, "collection_runs", rows)


def test_invalid_responses_get_rejection_reason(spark):
    cases = [
        ("candles", " [] ", 200, None),
        ("hashrate", "{}", 200, None),
        ("candles", "[]", 503, "http_503"),
        ("candles", None, 200, "no_body"),
        ("candles", "[[1, 2]", 200, "invalid_json"),
        ("candles", "[[1, 2]]]", 200, "invalid_json"),
        ("candles", "[] []", 200, "invalid_json"),
        ("candles", "['a']", 200, "invalid_json"),
        ("hashrate", "{}}", 200, "invalid_json"),
        ("candles", "{}", 200, "wrong_shape"),
        ("hashrate", "[]", 200, "wrong_shape"),
        ("hashrate", "null", 200, "wrong_shape"),
        ("market_chart", '{"prices": [], "total_volumes": "[]"}', 200, "wrong_shape"),
        ("Candles", "[]", 200, "unknown_feed"),
    ]
    rows = (
        make_response(feed, body, i, 0, status)
        for i, (feed, body, status, _) in enumerate(cases)
    )
    reasons = collect_tuples(parse_rows(spark, *rows), "request_id", "reason")
    assert reasons == [(i, case[-1]) for i, case in enumerate(cases)]


VALID_BODIES = {
    "market_chart": json.dumps(CHART),
    "candles": json.dumps([make_candle("1", "2")]),
    "hashrate": '{"values": [{"x": 1, "y": 2}]}',
    "difficulty": '{"name": "a", "values": [[1, 2]]}',
}
INSERTIONS = [
    *("", " ", ",", "]", "}", '"', "'", "\\", "\t", "0", "NaN", "/**/", "<html>"),
    *(',"z":1', "}]] <html>", ",{}", ',{"seal":""}]}', '],"sealed":[{},[]', '],"z":[0'),
    *('"a":1,"a":2,', '"meta":{"a":1,"a":2},', '"prices":1,', ',"prices":1', '"x":0,'),
]


def get_stdlib_rejection_reason(feed, body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "invalid_json"
    has_valid_shape = isinstance(value, list if feed == "candles" else dict)
    if has_valid_shape and feed == "market_chart":
        has_valid_shape = all(isinstance(value.get(name), list) for name in CHART)
    return None if has_valid_shape else "wrong_shape"


def assert_validation_matches_stdlib(spark, bodies):
    parsed_df = parse_rows(
        spark, *(make_response(feed, body, i) for i, (feed, body) in enumerate(bodies))
    )
    reasons = {
        bodies[i]: reason
        for i, reason in collect_tuples(parsed_df, "request_id", "reason")
    }
    assert reasons == {case: get_stdlib_rejection_reason(*case) for case in bodies}


def test_validation_matches_strict_parser_for_all_truncations_and_insertions(spark):
    bodies = {
        (feed, body[:pos] + insertion + suffix)
        for feed, body in VALID_BODIES.items()
        for pos in range(len(body) + 1)
        for insertion in INSERTIONS
        for suffix in (body[pos:], "")
    }
    assert_validation_matches_stdlib(spark, sorted(bodies))


@st.composite
def edited_bodies(draw):
    body = draw(st.sampled_from(list(VALID_BODIES.values())))
    for insertion in draw(st.lists(st.sampled_from(INSERTIONS), max_size=3)):
        pos = draw(
            st.sampled_from([1, len(body) - 1, len(body)]) | st.integers(0, len(body))
        )
        body = body[:pos] + insertion + body[pos + draw(st.integers(0, 1)) :]
    return draw(st.sampled_from(list(VALID_BODIES))), body


@settings(max_examples=5)
@given(st.lists(edited_bodies(), min_size=80, max_size=120))
def test_validation_matches_strict_parser_for_multiple_edits(spark, bodies):
    assert_validation_matches_stdlib(spark, bodies)


def test_duplicate_json_key_uses_last_value(spark):
    chart_body = f'{{"prices": [[{NOON_MS}, 1]], {json.dumps(CHART)[1:]}'
    metric_body = '{"values": 1, "values": [{"x": 0, "y": 5, "y": 6}]}'
    parsed_df = parse_rows(
        spark,
        make_response("market_chart", chart_body),
        make_response("hashrate", metric_body),
    )
    assert collect_tuples(
        responses.explode_feed_points(parsed_df).dropna(subset="value"), "value"
    ) == [(6,), (10,)]


def test_typical_primary_body_skips_fallback_parser(spark):
    error_expr = raise_error("parsed again").cast("variant")
    with mock.patch.object(F, "try_parse_json", return_value=error_expr):
        responses_df = make_input_df(
            spark, "feed_responses", [make_response("market_chart", CHART)]
        ).repartition(1)
        prices_df = feeds.primary_prices(responses.parse_responses(responses_df))
    assert collect_tuples(prices_df) == [(1, SAMPLE_DATE, 10, 20)]


def test_valid_body_exceeding_variant_limit_is_reported_as_too_large(spark):
    with mock.patch.object(F, "try_parse_json", return_value=lit(None).cast("variant")):
        parsed_df = parse_rows(
            spark,
            make_response("candles", "[[1]]", 1),
            make_response("candles", "[[1]", 2),
        )
    assert collect_tuples(parsed_df, "request_id", "reason") == [
        (1, "too_large"),
        (2, "invalid_json"),
    ]


def test_keeps_first_point_in_payload_order_even_if_price_is_null(spark):
    body = {
        "prices": [[NOON_MS + 7, 1], [NOON_MS, None], [NOON_MS - 5, 3]],
        "total_volumes": [[NOON_MS - 5, 30], [NOON_MS, 20.5], [NOON_MS, 99]],
    }
    prices_df = feeds.primary_prices(
        parse_rows(spark, make_response("market_chart", body))
    )
    assert collect_tuples(prices_df) == [(1, SAMPLE_DATE, None, 20)]


def test_malformed_points_do_not_affect_valid_points(spark):
    body = {
        "prices": [7, {}, None, ["soon", 1], [NOON_MS, "1.5"]],
        "total_volumes": [[str(NOON_MS), True]],
    }
    prices_df = feeds.primary_prices(
        parse_rows(spark, make_response("market_chart", body))
    )
    assert collect_tuples(prices_df) == [(1, SAMPLE_DATE, 1.5, None)]


@pytest.mark.parametrize(
    "odd_point", ['["0", 1]', "[true, 1]", '["", 1]', "7", "{}", "[[0], 1]"]
)
def test_numbers_parse_identically_with_or_without_malformed_point(spark, odd_point):
    values = ["0.1", "-0", "1E+3", "1e999", "12345678901234567890123", "null", '"NaN"']
    points = [f"[{NOON_MS + i}, {value}]" for i, value in enumerate(values)] + [
        f"[{NOON_MS}]",
        "null",
    ]
    point_lists = (",".join(points), ",".join([*points[:2], odd_point, *points[2:]]))
    bodies = (
        f'{{"prices": [{items}], "total_volumes": [{items}]}}' for items in point_lists
    )
    parsed_df = parse_rows(
        spark,
        *(make_response("market_chart", body, i) for i, body in enumerate(bodies)),
    )
    points_df = responses.explode_feed_points(parsed_df).filter("date > '2000-01-01'")
    rows = collect_tuples(
        points_df, "request_id", "volume_only", "time_ms", "value", "volume"
    )
    baseline_rows, mixed_rows = (
        [row[1:] for row in rows if row[0] == request_id] for request_id in (0, 1)
    )
    assert baseline_rows == mixed_rows and len(baseline_rows) == 16


def test_unparseable_last_candle_falls_back_to_previous_close(spark):
    first_page = make_response(
        "candles", [make_candle("9", "1e3"), make_candle("10.125", 1)]
    )
    second_page = make_response(
        "candles", [make_candle("11.5", "0.5"), make_candle("n/a", "")], page=1
    )
    prices_df = feeds.candle_prices(
        make_runs_df(spark), parse_rows(spark, second_page, first_page, first_page)
    )
    assert collect_tuples(prices_df) == [(1, SAMPLE_DATE, 11.5, 1002)]


def test_falls_back_to_candles_only_on_auth_errors(spark):
    statuses = {1: 200, 2: 401, 3: 403, 4: 429}
    primary_rows = [
        make_response("market_chart", CHART, run_id, status=code)
        for run_id, code in statuses.items()
    ]
    parsed_df = parse_rows(
        spark,
        *primary_rows,
        *(make_response("candles", [make_candle(1, 2)], run_id) for run_id in statuses),
    )
    prices_df = feeds.prices_by_source(
        feeds.run_status(make_runs_df(spark, 4), parsed_df), parsed_df
    )
    assert collect_tuples(prices_df, "request_id", "btc_price_usd", "source") == [
        (1, 10, "market_chart"),
        (2, 1, "candles"),
        (3, 1, "candles"),
    ]


def test_run_status_reports_first_failure(spark):
    parsed_df = parse_rows(
        spark,
        make_response("market_chart", "<html>", 2),
        make_response("market_chart", None, 3, status=403),
        make_response("candles", [], 3),
        *(make_response("market_chart", CHART, run_id) for run_id in (4, 5, 6)),
        *(make_response("hashrate", {}, run_id) for run_id in (4, 5, 6)),
        make_response("difficulty", {}, 5, status=500),
        make_response("difficulty", {}, 6),
    )
    status_df = feeds.run_status(make_runs_df(spark, 6), parsed_df)
    assert collect_tuples(status_df, "request_id", "outcome", "responses") == [
        (1, "price_missing", 0),
        (2, "price_failed", 1),
        (3, "no_candles", 2),
        (4, "network_missing", 2),
        (5, "network_failed", 3),
        (6, "ok", 3),
    ]


def test_network_join_fans_out_duplicates_and_drops_unmatched_days_in_inclusive_range(
    spark,
):
    before_ts, start_ts, middle_ts, end_ts = (
        NOON_MS // 1000 + 86_400 * days for days in range(-1, 3)
    )
    hashrate = [
        [before_ts, 9],
        [start_ts, 1],
        {"x": start_ts, "y": "2"},
        [middle_ts, 3],
        [end_ts, 0],
        {"y": 5},
    ]
    difficulty = [
        [before_ts, 9],
        [start_ts, 10],
        [start_ts + 1, 20],
        [middle_ts, "NaN"],
        [end_ts, 30.5],
    ]
    points_by_feed = {"hashrate": hashrate, "difficulty": difficulty}
    parsed_df = parse_rows(
        spark,
        *(
            make_response(feed, {"values": points})
            for feed, points in points_by_feed.items()
        ),
    )
    runs_df = make_runs_df(spark, start_date="2023-05-01", end_date="2023-05-03")
    assert collect_tuples(feeds.network_readings(runs_df, parsed_df)) == [
        *(
            (1, SAMPLE_DATE, ths, difficulty_value)
            for ths in (1, 2)
            for difficulty_value in (10, 20)
        ),
        (1, parse_date("2023-05-03"), 0, 30),
    ]
    assert collect_tuples(feeds.network_gaps(runs_df, parsed_df)) == [
        (1, SAMPLE_DATE, 2, 2, "repeated"),
        (1, parse_date("2023-05-02"), 1, 0, "no_difficulty"),
    ]
