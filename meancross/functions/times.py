"""Column expressions for integer times and UTC dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meancross.functions.prices import as_column

DAY_SECONDS = 86_400
# The last second of 2099. Later values are almost always milliseconds sent by mistake.
LAST_EPOCH_S = 4_102_444_799
FIRST_YEAR, LAST_YEAR = 1900, 2099
TIME_BUCKETS = 1_024

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_FIRST_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def floor_to(time: Column | str, step: int) -> Column:
    """Round `time` down to a multiple of `step`, toward negative infinity."""
    return as_column(time) - F.pmod(time, F.lit(step))


def ceil_to(time: Column | str, step: int) -> Column:
    """Round `time` up to a multiple of `step`."""
    return floor_to(as_column(time) + (step - 1), step)


def floor_div(time: Column | str, step: int) -> Column:
    """Floor-divide `time` by `step` with full 64-bit precision."""
    return F.call_function("div", floor_to(time, step), F.lit(step))


def time_bucket(time: Column | str, bucket_width: int) -> Column:
    """Return the bucket index of `time`, modulo `TIME_BUCKETS` so that outliers cannot inflate the bucket count."""
    return F.pmod(floor_div(time, bucket_width), F.lit(TIME_BUCKETS))


def is_epoch_seconds(time: Column | str) -> Column:
    """Return whether `time`, interpreted as epoch seconds, falls in the years 1970 to 2099."""
    return as_column(time).between(0, LAST_EPOCH_S)


def event_time(epoch_s: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1970 to 2099."""
    return F.when(is_epoch_seconds(epoch_s), F.timestamp_seconds(epoch_s))


def utc_day(epoch_s: Column | str) -> Column:
    """Convert epoch seconds to whole UTC days since 1970-01-01."""
    return floor_div(epoch_s, DAY_SECONDS)


def epoch_day_to_date(epoch_day: Column | str) -> Column:
    """Convert days since 1970-01-01 to a date."""
    return F.date_from_unix_date(as_column(epoch_day).cast("int"))


def utc_date(epoch_s: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return epoch_day_to_date(utc_day(epoch_s))


def midnight_epoch(date: Column | str) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return F.unix_date(date).cast("long") * DAY_SECONDS


def quarter_index(date: Column | str) -> Column:
    """Return the date's calendar quarter as an index that is consecutive across years."""
    return F.year(date) * 4 + F.quarter(date) - 1


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict `yyyy-MM-dd` date, returning null if it is invalid or outside the years 1900 to 2099."""
    text = as_column(text)
    return _parse_valid_date(F.when(text.rlike(ISO_DATE), text))


def parse_archive_date(text: Column | str) -> Column:
    """Parse a date like `parse_iso_date`, but also accept `M/d/yyyy` and ignore surrounding spaces."""
    text = F.trim(text)
    ymd_text = F.regexp_replace(text, MONTH_FIRST_DATE, "$3-$1-$2")
    return _parse_valid_date(
        F.when(text.rlike(ISO_DATE), text).when(text.rlike(MONTH_FIRST_DATE), ymd_text)
    )


def _parse_valid_date(ymd_text: Column) -> Column:
    date = ymd_text.try_cast("date")
    return F.when(F.year(date).between(FIRST_YEAR, LAST_YEAR), date)
