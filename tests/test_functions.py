"""Edge-case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from cartlift.functions import numbers, times
from cartlift.session import changed_settings
from tests.support import assert_rows, millis, utc


def test_parse_digits_accepts_only_ascii_digits_within_range(spark):
    texts = [
        "007",
        "2147483647",
        "2147483648",
        "",
        " 1",
        "1\n",
        "+1",
        "-1",
        "1.0",
        "١",
        None,
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed_df = df.select(
        "text", numbers.parse_digits(df.text, "int").alias("n")
    ).dropna()
    assert_rows(parsed_df, [("007", 7), ("2147483647", 2147483647)])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_cast_to_int_raises_on_overflow(spark, ansi):
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            spark.range(5, 6).select(numbers.checked_cast_to_int(col("id"))).first()[0]
            == 5
        )
        with pytest.raises(PySparkException, match="does not fit"):
            spark.range(2**31, 2**31 + 1).select(
                numbers.checked_cast_to_int(col("id"))
            ).collect()


def test_minutes_are_floored_and_date_and_hour_use_utc(spark):
    df = spark.createDataFrame(
        [(millis("2015-08-31 23:59:59.999"),), (-1,)], "millis long"
    )
    minute = times.epoch_millis_to_minute(df.millis)
    assert_rows(
        df.select(minute, times.utc_date(minute), times.utc_hour(minute)),
        [
            (datetime(2015, 8, 31, 23, 59), date(2015, 8, 31), 23),
            (datetime(1969, 12, 31, 23, 59), date(1969, 12, 31), 23),
        ],
    )


def test_whole_days_between_uses_24_hour_days_across_dst(spark):
    end = lit(utc("2015-11-03 12:00"))
    starts = [lit(utc(time)) for time in ("2015-10-27 12:00", "2015-10-27 12:01")]
    day_counts = [times.whole_days_between(start, end) for start in starts]
    assert_rows(spark.range(1).select(day_counts), [(7, 6)])
