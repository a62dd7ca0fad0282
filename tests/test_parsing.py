"""Tests for classifying lines as messages, headers or rejects. Malformed lines are synthetic."""

from datetime import datetime
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from ridewait.operators import parsing
from ridewait.operators.repair import repair_lines
from ridewait.schemas import LOG_FIELDS, MESSAGES_SCHEMA
from ridewait.sources.files import LOG_HEADER, with_log_line
from tests.compare import to_sorted_tuples
from tests.samples import parse_ts, table

VALID_LINE = "95,7,2013-01-07 00:43:30,-73.89,40.885,189,PKP"
EXPECTED_REJECT_REASONS = {
    VALID_LINE: None,
    VALID_LINE + "\r\n": None,
    VALID_LINE.replace("189", "1.89e2"): None,
    VALID_LINE.replace("189", "86400"): None,
    LOG_HEADER: "header",
    "x,ride_id\r\n": "header",
    None: "fields",
    "": "fields",
    "0,1": "fields",
    VALID_LINE + ",retry": "fields",
    VALID_LINE.replace(",7,", ", 7,"): "id",
    VALID_LINE.replace("95", "9" * 19): "id",
    VALID_LINE.replace("95", "٩٥"): "id",
    "x,x,x,x,x,x,x": "id",
    VALID_LINE.replace("00:43", "24:10"): "time",
    VALID_LINE.replace("01-07", "02-30"): "time",
    VALID_LINE.replace(":30,", ":30\n,"): "time",
    VALID_LINE.replace("40.885", ""): "point",
    VALID_LINE.replace("40.885", "NaN"): "point",
    VALID_LINE.replace("189", "-1"): "wait",
    VALID_LINE.replace("189", "86400.5"): "wait",
    VALID_LINE.lower(): "type",
    VALID_LINE + " ": "type",
}


def make_lines_df(spark, lines):
    return table(spark, "line string", [(line,) for line in lines])


def collect_reject_reasons(parsed_df):
    return dict(parsed_df.select("line", "reason").collect())


def test_reject_reason_is_first_failed_validation(spark):
    assert (
        collect_reject_reasons(
            parsing.parse_log_lines(make_lines_df(spark, EXPECTED_REJECT_REASONS))
        )
        == EXPECTED_REJECT_REASONS
    )


def test_quarantine_excludes_valid_messages_and_headers(spark):
    expected = {
        line: reason
        for line, reason in EXPECTED_REJECT_REASONS.items()
        if reason not in (None, "header")
    }
    assert (
        collect_reject_reasons(
            parsing.get_rejected_log_lines(
                make_lines_df(spark, EXPECTED_REJECT_REASONS)
            )
        )
        == expected
    )


def test_accepts_only_valid_timestamps(spark):
    def is_valid_timestamp(text):
        try:
            return bool(datetime.strptime(text, "%Y-%m-%d %H:%M:%S"))
        except ValueError:
            return False

    dates = product((0, 1900, 2012, 2013), range(14), range(33))
    timestamps = [
        f"{year:04}-{month:02}-{day:02} 12:00:00" for year, month, day in dates
    ]
    times = product((0, 19, 23, 24, 30), (0, 59, 60), (0, 59, 60))
    timestamps += [
        f"2013-01-07 {hour:02}:{minute:02}:{second:02}"
        for hour, minute, second in times
    ]
    lines = {f"1,2,{ts},0,0,5,ETA": is_valid_timestamp(ts) for ts in timestamps}

    rejects = collect_reject_reasons(
        parsing.get_rejected_log_lines(make_lines_df(spark, lines))
    )
    messages_df = parsing.filter_accepted(
        parsing.parse_log_lines(make_lines_df(spark, lines))
    )
    assert rejects == {line: "time" for line, is_valid in lines.items() if not is_valid}
    assert {row.line for row in messages_df.collect()} == lines.keys() - rejects.keys()


def test_drops_header_rows_at_any_position(spark):
    lines_df = make_lines_df(
        spark, [LOG_HEADER, VALID_LINE, "", LOG_HEADER + "\r", None]
    )
    assert to_sorted_tuples(parsing.drop_header_rows(lines_df).select("line")) == [
        (None,),
        ("",),
        (VALID_LINE,),
    ]


def test_archived_pickup_must_be_single_json_object(spark):
    valid_json = '{"timestamp":"2013-01-09:07:15:53","longitude":"1","latitude":"2","wait_time":"657"}'
    expected_reasons = {
        valid_json: None,
        valid_json.replace("{", '{"trace": {"wait_time": -1}, '): None,
        '{"wait_time":657, "timestamp":"2013-01-09:07:15:53", "longitude":1, "latitude":2.0}': None,
        valid_json + valid_json: "json",
        valid_json[:-1]: "json",
        f"{valid_json},null] junk": "json",
        f"{valid_json},{valid_json}]": "json",
        f"[{valid_json}]": "json",
        valid_json.replace('"', "'"): "json",
        "null": "json",
        None: "json",
        valid_json.replace("09:07", "09 07"): "time",
        valid_json.replace('"1"', "true"): "point",
        valid_json.replace('"657"', "null"): "wait",
        valid_json.replace("657", "90000"): "wait",
    }
    parsed_df = parsing.parse_json_lines(make_lines_df(spark, expected_reasons))
    assert collect_reject_reasons(parsed_df) == expected_reasons
    rejects = collect_reject_reasons(
        parsing.get_rejected_json_lines(make_lines_df(spark, expected_reasons))
    )
    assert rejects == {
        line: reason for line, reason in expected_reasons.items() if reason
    }
    accepted_df = parsing.filter_accepted(parsed_df).drop("line").distinct()
    assert to_sorted_tuples(accepted_df) == [
        (parse_ts("2013-01-09 07:15:53"), 1.0, 2.0, 657.0)
    ]


IDS = st.integers(0, 10**18 - 1)
COORDINATES = st.floats(allow_nan=False, allow_infinity=False)
ANY_MESSAGE = st.tuples(
    IDS,
    IDS,
    st.datetimes(parse_ts("1900-01-01")).map(lambda ts: ts.replace(microsecond=0)),
    COORDINATES,
    COORDINATES,
    st.floats(0, 86_400),
    st.sampled_from(["REQ", "ETA", "PKP"]),
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(messages=st.lists(ANY_MESSAGE, min_size=20, max_size=40))
def test_message_serialization_round_trip(spark, messages):
    lines_df = with_log_line(table(spark, MESSAGES_SCHEMA, messages)).select("line")
    parsed_df = parsing.filter_accepted(parsing.parse_log_lines(lines_df)).select(
        *LOG_FIELDS
    )
    assert to_sorted_tuples(parsed_df) == sorted(messages)


def test_repairs_only_unambiguous_formatting_errors(spark):
    expected_counts = {
        VALID_LINE.replace(",7,", ", 7 ,").lower(): 1,
        VALID_LINE.replace("PKP", '"PKP" \n'): 1,
        VALID_LINE.replace(" ", "T").replace(",-", ",\N{MINUS SIGN}"): 1,
        VALID_LINE * 2 + VALID_LINE[:20]: 2,
        VALID_LINE.replace("189", ""): 0,
        VALID_LINE.replace("01-07", "02-30"): 0,
        None: 0,
    }
    repaired_df = repair_lines(
        table(spark, "row_id int, raw_line string", enumerate(expected_counts))
    )
    message = (95, 7, parse_ts("2013-01-07 00:43:30"), -73.89, 40.885, 189, "PKP")
    assert to_sorted_tuples(repaired_df) == [
        (row_id, message_index, *message)
        for row_id, count in enumerate(expected_counts.values())
        for message_index in range(count)
    ]
