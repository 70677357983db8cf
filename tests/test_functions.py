"""Edge case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col

from cardwatch.functions import clock, money, text
from cardwatch.session import create_small_df


def assert_expression_results(
    spark, expression, expected: dict, dtype: str = "string"
) -> None:
    input_df = create_small_df(
        spark, [(value,) for value in expected], f"value {dtype}"
    )
    assert (
        dict(input_df.select("value", expression(col("value"))).collect()) == expected
    )


def test_amounts_round_half_away_from_zero_and_overflow_to_null(spark):
    expected = {
        "12,345": Decimal("12.35"),
        "-12.345": Decimal("-12.35"),
        " 7,5 ": Decimal("7.50"),
        "0," + "0" * 50 + "9": Decimal(0),
        "99999999,994": Decimal("99999999.99"),
        "99999999,995": None,
        None: None,
    }
    assert_expression_results(spark, money.parse_amount, expected)


def test_looks_like_amount_accepts_only_plain_decimals(spark):
    invalid = dict.fromkeys(
        ["1e3", "+5", "5,", ",5", "1 000", "٣", "5\n", "\t5", " "], False
    )
    assert_expression_results(
        spark, money.looks_like_amount, {"-007.50 ": True, **invalid}
    )


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    invalid = [
        "2023-02-29 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
        "2024-03-01T10:00:00",
        "2024-3-1 10:00:00",
        "2024-03-01 10:00:00.5",
        "0000-01-01 00:00:00",
    ]
    # This time falls in the session time zone's DST gap but is still a valid wall-clock time.
    valid = {" 2024-03-10 02:30:00 ": datetime(2024, 3, 10, 2, 30)}
    assert_expression_results(spark, clock.parse_time, valid | dict.fromkeys(invalid))


def test_epoch_micros_round_trip(spark):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2024, 3, 10, 2, 30),
    ]

    def round_trip(column):
        return clock.from_epoch_micros(clock.epoch_micros(column))

    expected = {ts: ts for ts in [*timestamps, datetime.max]}
    assert_expression_results(spark, round_trip, expected, "timestamp_ntz")


def test_weeks_start_on_monday(spark):
    expected = {
        datetime(2024, 3, 10, 23, 59, 59): date(2024, 3, 4),
        datetime(2024, 3, 11): date(2024, 3, 11),
    }
    assert_expression_results(spark, clock.week_of, expected, "timestamp_ntz")


def test_file_date_is_parsed_between_last_underscore_and_last_dot(spark):
    undated = [
        "a_31042024.xlsx",
        "a_01032024",
        "01032024.txt",
        "a_01032024.tar.gz",
        "a_0103202.x",
    ]
    dated = {"a_b_29022024.xlsx": date(2024, 2, 29), "a.b_01032024.": date(2024, 3, 1)}
    assert_expression_results(spark, text.file_date, dated | dict.fromkeys(undated))


def test_normalizes_passport_and_phone_numbers(spark):
    # These numbers are synthetic test data.
    passport = "0012 345678"
    phone = "+7 000 123-45-67"
    passports = dict.fromkeys([passport, "00 12-345678"], passport) | {
        "0012 34567": None
    }
    phones = dict.fromkeys([phone, "8 (000) 1234567", "0001234567"], phone) | {
        "90001234567": None
    }
    assert_expression_results(spark, text.format_passport, passports)
    assert_expression_results(spark, text.format_phone, phones)
