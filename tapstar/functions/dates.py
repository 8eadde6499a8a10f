"""Date and period helpers. Conversions between dates and timestamps use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported date formats: dd/MM/yyyy, dd/MM/yy and yyyy-MM-dd. Year 0000 is rejected.
_DMY_LONG_PATTERN = r"^\d\d/\d\d/(?!0000)\d\d\d\d\z"
_DMY_SHORT_PATTERN = r"^\d\d/\d\d/\d\d\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d\z"
# A year followed by a half-year or a quarter.
_PERIOD_PATTERN = r"^\d{4}(?:S[12]|T[1-4])\z"
_SECONDS_PER_DAY = 86_400

# Values of Spark's dayofweek.
SUNDAY = 1
SATURDAY = 7


def parse_day(text: Column) -> Column:
    """Parse a date formatted exactly as ``dd/MM/yyyy``, ``dd/MM/yy`` (20yy) or ``yyyy-MM-dd``; null if invalid.

    The text is rearranged into ISO order and cast once; trying each format in turn takes three times as long.
    """
    iso_parts = [
        F.substring(text, 7, 4),
        F.lit("-"),
        F.substring(text, 4, 2),
        F.lit("-"),
        F.substring(text, 1, 2),
    ]
    return (
        F.when(text.rlike(_DMY_LONG_PATTERN), F.concat(*iso_parts))
        .when(text.rlike(_DMY_SHORT_PATTERN), F.concat(F.lit("20"), *iso_parts))
        .when(text.rlike(_ISO_DATE_PATTERN), text)
        .try_cast("date")
    )


def is_weekend(day: Column | str) -> Column:
    """Return true for Saturday and Sunday."""
    return F.dayofweek(day).isin(SATURDAY, SUNDAY)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def ceil_to_utc_date(timestamp: Column | str) -> Column:
    """Return the first UTC date that starts at or after a timestamp."""
    return F.date_add(to_utc_date(F.timestamp_micros(F.unix_micros(timestamp) - 1)), 1)


def period_bounds(label: Column) -> tuple[Column, Column]:
    """Return the first and last date of a half-year (``2019S2``) or quarter (``2024T3``); null for other labels."""
    valid_label = F.when(label.rlike(_PERIOD_PATTERN), label)
    period_months = F.when(F.substring(valid_label, 5, 1) == "S", 6).otherwise(3)
    period_number = F.substring(valid_label, 6, 1).cast("int")
    start_date = F.make_date(
        F.substring(valid_label, 1, 4).cast("int"),
        (period_number - 1) * period_months + 1,
        F.lit(1),
    )
    return start_date, F.date_sub(F.add_months(start_date, period_months), 1)


def half_year(day: Column | str) -> Column:
    """Return the half-year label of a date, such as ``2019S2``."""
    return F.concat(
        F.year(day).cast("string"), F.when(F.month(day) <= 6, "S1").otherwise("S2")
    )


def quarter(day: Column | str) -> Column:
    """Return the quarter label of a date, such as ``2024T3``."""
    return F.concat(
        F.year(day).cast("string"), F.lit("T"), F.quarter(day).cast("string")
    )
