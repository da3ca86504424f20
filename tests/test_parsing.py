"""Tests for parsing numbers, dates and lines from text. The malformed inputs are synthetic."""

import datetime

from pyspark.sql import functions as F
from meancross.functions.times import (
    ceil_to,
    floor_div,
    parse_archive_date,
    parse_iso_date,
)
from tests.compare import assert_rows_equal
from tests.made_up import make_dataframe


def check_parser(spark, parser, valid_cases: dict, invalid_inputs: list) -> None:
    cases = {**valid_cases, **dict.fromkeys([None, "", " ", *invalid_inputs])}
    input_df = make_dataframe(spark, [(text,) for text in cases], "text string")
    assert_rows_equal(
        input_df.withColumn("value", parser(F.col("text"))), cases.items()
    )


def test_date_parsing(spark):
    leap_day = datetime.date(2012, 2, 29)
    strict = {"2012-02-29": leap_day, "1900-01-01": datetime.date(1900, 1, 1)}
    lenient = {" 2012-02-29 ": leap_day, "2/29/2012": leap_day, "02/29/2012": leap_day}
    invalid = [
        "2011-02-29",
        "2012-2-29",
        "20120229",
        "2012-02-29 00:00",
        "1899-12-31",
        "2100-01-01",
        "29/2/2012",
    ]
    invalid += ["2/29/12", "2012-02-29\n", "0000-00-00"]
    check_parser(spark, parse_iso_date, strict, [*lenient, *invalid])
    check_parser(spark, parse_archive_date, strict | lenient, invalid)


def test_time_arithmetic_is_exact_for_negative_and_large_values(spark):
    times = [-61, -60, -1, 0, 1, 60, 2**62 + 1]
    result = make_dataframe(spark, [(time,) for time in times], "time long").select(
        floor_div("time", 60), ceil_to("time", 60)
    )
    assert_rows_equal(result, [(time // 60, -(-time // 60) * 60) for time in times])
