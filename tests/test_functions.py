"""Test scalar functions on boundary values and invalid input."""

import csv
import io
from datetime import date, datetime
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeloom.functions import clock, numbers, text
from gradeloom.policy import DEFAULT_POLICY, Policy

NAN, INF = float("nan"), float("inf")


def evaluate(spark, *columns: Column) -> list:
    aliased_columns = (column.alias(f"value_{n}") for n, column in enumerate(columns))
    return list(spark.range(1, numPartitions=1).select(*aliased_columns).first())


def string_literal(value: str | None) -> Column:
    return F.lit(value).cast("string")


def double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")


def score(parse_mode: str):
    return lambda value: numbers.percent_to_fraction(
        numbers.parse_percent(value, parse_mode)
    )


def normalize_time_of_day(value: Column) -> Column:
    return clock.format_time_of_day(clock.parse_time_of_day(value))


def question(title: Column) -> Column:
    return text.question_name(
        text.question_number(title, DEFAULT_POLICY), DEFAULT_POLICY
    )


# Each case is (parser, valid inputs mapped to expected values, invalid inputs that return null).
PARSER_CASES = {
    "decimal percent": (
        score("decimal"),
        {
            "100%": 1.0,
            "0%": 0.0,
            "87.5%": 0.875,
            "-5%": -0.05,
            " 50 % ": 0.5,
            "120": 1.2,
        },
        [
            "n/a",
            "%",
            "",
            "5%%",
            "+5%",
            ".5%",
            "5.%",
            "1e2%",
            "5%\n",
            "\t5%",
            "1234567890%",
            "٥%",
        ],
    ),
    "digits percent": (
        score("digits"),
        {"100%": 1.0, "87.5%": 8.75, "-5%": 0.05, "9" * 18: 1e16},
        ["n/a", "", "9" * 19],
    ),
    "points": (
        numbers.parse_points,
        {"7": 7.0, " -2.50 ": -2.5},
        ["EX", "7,5", "", "1d", "NaN"],
    ),
    "decimal": (
        numbers.parse_decimal,
        {"4100000009": 4100000009.0, "4.1E+09": 4.1e9, "-0.5": -0.5},
        ["1d", "NaN", "Infinity", "1e999", "0x10", "."],
    ),
    "whole number": (
        numbers.parse_whole_number,
        {"007": 7},
        ["-1", "1.0", " 1", "1" * 19],
    ),
    "submitted time": (
        clock.parse_submitted_time,
        {
            "2022-10-11 10:20:00 EDT": datetime(2022, 10, 11, 10, 20),
            "2022-03-13 02:30:00\n😀ab": datetime(2022, 3, 13, 2, 30),
        },
        [
            "2022-10-11 10:20:00",
            "2022-10-32 10:20:00 EDT",
            "2022-10-11 24:00:00 EDT",
            "2022-10-11 10:20:60 EDT",
            "2022-10-11T10:20:00 EDT",
            "0000-10-11 10:20:00 EDT",
            "2022-10-11 10:20:00 CEST",
        ],
    ),
    "time of day": (
        normalize_time_of_day,
        {"9:40": "09:40:00", "00:00:00": "00:00:00", "23:59:59": "23:59:59"},
        ["24:00", "9:60", "9:4", "10.30", " 9:40", "9:40 AM", "9:40\n"],
    ),
    "hour": (
        clock.parse_hour,
        {"12:00 AM": 0, "9:00 AM": 9, "12:00 PM": 12, "02:10 pm": 14},
        ["14:00", "TBA", "0:30 AM", "13:00 PM", "9:00AM"],
    ),
    "quiz version": (
        text.quiz_version,
        {
            "quiz_exports/2.10.1.xlsx": "1",
            "2.10.3.retake.xlsx": "3",
            "2.10.xlsx": "xlsx",
        },
        ["quiz.xlsx", "2_10_1.xlsx", "123.10.1.xlsx", "2.10.1/quiz.xlsx", "2.10"],
    ),
    "practical": (
        partial(text.practical_code, policy=DEFAULT_POLICY),
        {"X-F-LEC0101-20229 and X-F-PRA0107-20229 and X-F-PRA0101-20229": "PRA0107"},
        ["X-F-LEC0101-20229", "X-S-PRA0107-20231", "x-f-pra0107-20229"],
    ),
    "assignment id": (
        text.assignment_id,
        {"Quiz (123456)": "123456", "Quiz (12345) (654321) (123456) copy": "654321"},
        ["Quiz (12345)", "Quiz (1234567)", "Quiz 123456"],
    ),
    "question": (
        question,
        {"Loops inside functions": "Functions", "CONDITIONALS": "Conditional"},
        ["Recursion", "Loop"],
    ),
}


@pytest.mark.parametrize("name", PARSER_CASES)
def test_parser_handles_valid_and_invalid_input(spark, name):
    parser, valid_cases, invalid_inputs = PARSER_CASES[name]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    values = evaluate(spark, *(parser(string_literal(case)) for case in [None, *cases]))
    assert dict(zip([None, *cases], values)) == {None: None} | cases


def test_is_present_parses_attendance_marks(spark):
    present = ["1", "1.00", "TRUE", "true", "Y", "yes", "Yes (late)"]
    absent = ["0", "10", "1.", "1d", "no", "present", " y", "true\n", ""]
    marks = map(string_literal, [*present, *absent, None])
    assert evaluate(spark, *map(text.is_present, marks)) == [True] * 7 + [False] * 10


def test_ratio_is_clipped_and_handles_zero_maximum(spark):
    cases = {
        (30, 40): 0.75,
        (45, 40): 1.0,
        (-4, 40): 0.0,
        (5, 0): 1.0,
        (-5, 0): 0.0,
        (0, 0): None,
        (None, 40): None,
        (NAN, 40): None,
        (5, INF): None,
    }
    ratios = (
        numbers.clipped_ratio(double_literal(score), double_literal(maximum))
        for score, maximum in cases
    )
    assert evaluate(spark, *ratios) == list(cases.values())


def test_student_numbers_are_formatted_as_digits(spark):
    cases = {1000000001: "1000000001", 2.5: "2", 3.5: "4", -0.4: "0"}
    cases |= dict.fromkeys([NAN, INF, -INF, 2.0**63, -1e19, None])
    formatted = (numbers.format_student_number(double_literal(case)) for case in cases)
    assert evaluate(spark, *formatted) == list(cases.values())


def test_slot_start_uses_policy_calendar(spark):
    spring_policy = Policy(week_start=date(2023, 3, 5), moved_days={})
    assert evaluate(
        spark,
        clock.slot_start(F.lit(2), F.lit(10), DEFAULT_POLICY),
        clock.slot_start(F.lit(1), F.lit(9), DEFAULT_POLICY),
        clock.slot_start(F.lit(28), F.lit(25), DEFAULT_POLICY),
        clock.slot_start(F.lit(1), F.lit(9), spring_policy),
    ) == [
        datetime(2022, 10, 11, 10),
        datetime(2022, 10, 17, 9),
        datetime(2022, 11, 7, 1),
        datetime(2023, 3, 6, 9),
    ]


def test_lateness_ignores_daylight_saving_time(spark):
    before = clock.timestamp_ntz_literal(datetime(2022, 11, 6, 0, 30, 0, 500_000))
    after = clock.timestamp_ntz_literal(datetime(2022, 11, 6, 3, 30))
    pairs = [(after, before), (after, after), (before, after)]
    assert evaluate(spark, *(clock.seconds_past(*pair) for pair in pairs)) == [
        10_799.5,
        None,
        None,
    ]


def test_safe_file_path_prevents_traversal_and_splits_long_names(spark):
    names = ["../a\\b:c\n", "x" * 251, "x" * 252, "é" * 130]
    assert evaluate(
        spark, *(text.safe_file_path(string_literal(name), ".csv") for name in names)
    ) == [
        ".._a_b_c_.csv",
        "x" * 251 + ".csv",
        f"{'x' * 60}/" * 4 + "x" * 12 + ".csv",
        f"{'é' * 60}/" * 2 + "é" * 10 + ".csv",
    ]


def test_plain_decimal_format_is_lossless_without_exponent(spark):
    cases = {
        5e-4: "0.0005",
        -1.25e-5: "-0.0000125",
        1e7: "10000000.0",
        7.5: "7.5",
        None: None,
    }
    cases |= {12345678.25: "12345678.25", -1.5e9: "-1500000000.0", 0.0: "0.0"}
    extremes = [5e-324, 1.7976931348623157e308, 1 / 3e5, 1e7 / 0.3]
    formatted = evaluate(
        spark,
        *(numbers.format_plain_decimal(double_literal(x)) for x in [*cases, *extremes]),
    )
    assert formatted[: len(cases)] == list(cases.values())
    assert [
        float(value) for value in formatted[len(cases) :] if "E" not in value
    ] == extremes


@settings(max_examples=25, deadline=None, database=None)
@given(st.lists(st.text(alphabet="a ,\"'\\\r\n%é😀"), min_size=2, max_size=6))
def test_csv_line_round_trip(spark, fields):
    (line,) = evaluate(spark, text.format_csv_line(*map(string_literal, fields)))
    assert list(csv.reader(io.StringIO(line, newline=""))) == [fields]


def test_policy_json_round_trip():
    policy = Policy(
        version_digits={"A": (0, 2), "B": (1,)}, moved_days={5: 12}, slot_minutes=90
    )
    assert Policy.from_json(policy.to_json()) == policy
    assert Policy.from_json("{}") == DEFAULT_POLICY


@pytest.mark.parametrize(
    "settings",
    [
        {"version_digits": {"1": (0, 1), "2": (1,)}},
        {"questions": ()},
        {"percent_reading": "roman"},
    ],
)
def test_policy_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Policy(**settings)
