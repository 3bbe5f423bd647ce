from datetime import date, datetime

from quilltally.functions.clients import PLATFORM
from quilltally.functions.expressions import literal
from quilltally.functions.page_ranges import parse_disjoint_ranges
from quilltally.functions.times import format_duration, period_label, to_time_slot
from quilltally.periods import time_slot


def evaluate(spark, expression, inputs, column="x"):
    """Evaluate a SQL expression for each input and return the results keyed by input."""
    literals = ", ".join(
        "NULL" if value is None else literal(value) for value in inputs
    )
    df = spark.sql(f"SELECT explode(array({literals})) AS {column}")
    return dict(df.selectExpr(column, expression).collect())


def test_durations_truncate_toward_zero_and_hours_do_not_wrap(spark):
    expected = {
        0: "00:00:00",
        59_999: "00:00:59",
        3_661_999: "01:01:01",
        2_163_600_000: "601:00:00",
        -65_000: "00:-1:-5",
        None: None,
    }
    assert evaluate(spark, format_duration("x"), expected) == expected


def test_parses_page_selections_into_disjoint_ranges(spark):
    # The malformed selections are synthetic test data.
    expected = {
        "1-3,5": [(1, 3), (5, 5)],
        "2,2,x,9-7, 1-3": [(1, 3)],
        "3-6, 2-4": [(2, 4), (5, 6)],
        " 007 ,0000000000000000000008": [(7, 7), (8, 8)],
        "1-100000": [(1, 100_000)],
        "2147483647,2147483647": [(2_147_483_647, 2_147_483_647)],
        "1-100001,0,0-2,2147483648,4-,-2,1-2-3,3 - 5,+4,2.5,5\n,\t7,\uff13,": [],
    }
    assert evaluate(spark, parse_disjoint_ranges("x"), expected) == expected


def test_spark_time_slots_match_python_regardless_of_time_zone(cluster_like_spark):
    timestamps = [
        datetime(2023, 10, 1),
        datetime(2023, 10, 1, 0, 0, 0, 1),
        datetime(2023, 9, 30, 23, 59, 59, 999_999),
        datetime(1923, 5, 5, 12),
    ]
    expected = {timestamp: time_slot(timestamp) for timestamp in timestamps}
    assert evaluate(cluster_like_spark, to_time_slot("x"), timestamps) == expected


def test_only_scheduled_period_lengths_have_a_label(spark):
    expected = {1: "Daily", 7: "Weekly", 30: "Monthly", 14: ""}
    assert evaluate(spark, period_label("x"), expected) == expected


def test_first_user_agent_match_determines_platform(spark):
    expected = {
        "Linux; Android 9": "android",
        "iPad; like Macintosh": "ios",
        "android (linux)": "other",
        "": "other",
        None: "unknown",
    }
    assert evaluate(spark, PLATFORM, expected, column="useragent") == expected


def test_constants_round_trip_through_sql_literals(spark):
    constants = [
        'it\'s a \\ "test"',
        -7,
        date(1, 1, 1),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    ]
    assert (
        list(spark.range(1).selectExpr(*map(literal, constants)).first()) == constants
    )
