"""Parsing for all complete ISO-8601 date and time formats, of which Spark's cast supports only a few."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    date_add,
    lit,
    make_date,
    regexp_replace,
    split,
    timestamp_micros,
    transform,
    unix_date,
    weekday,
    weekofyear,
    when,
    year,
    zeroifnull,
)

from tachoflow.functions.time import DAY, HOUR, MINUTE, SECOND, to_micros

DAY_OF_YEAR_PATTERN = r"(?<month>\d\d)\k<dash>(?<day>\d\d)|W(?<week>\d\d)\k<dash>(?<weekday>[1-7])|(?<nth>\d{3})"
DATE_PATTERN = rf"(?<year>\d{{4}})(?<dash>-?)(?:{DAY_OF_YEAR_PATTERN})"
TIME_PATTERN = r"(?<hour>\d\d)(?::?(?<minute>[0-5]\d)(?::?(?<second>[0-5]\d))?)?(?:[.,](?<fraction>\d{1,12})\d*)?"
OFFSET_PATTERN = (
    r"(?:Z|(?<sign>[+-])(?<hoursAhead>[01]\d)(?::?(?<minutesAhead>[0-5]\d))?)"
)
ISO_TIME_PATTERN = rf"\A{DATE_PATTERN}(?:[T ]{TIME_PATTERN}{OFFSET_PATTERN}?)?\z"

GROUP_NAMES = "year month day week weekday nth hour minute second fraction sign hoursAhead minutesAhead".split()


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 string into a timestamp, or null if invalid. Strings without an offset are treated as UTC.

    Supports calendar, week and ordinal dates, with or without separators. The time is optional and may end at any
    unit, with an optional fraction after a period or comma. The result is truncated to microseconds.
    """
    parts = split(
        regexp_replace(
            text, ISO_TIME_PATTERN, " ".join(f"${{{name}}}" for name in GROUP_NAMES)
        ),
        " ",
    )
    return when(
        text.rlike(ISO_TIME_PATTERN), transform(array(parts), _build_timestamp)[0]
    )


def _build_timestamp(parts: Column) -> Column:
    groups = {name: parts[index] for index, name in enumerate(GROUP_NAMES)}
    int_groups = {name: value.try_cast("int") for name, value in groups.items()}

    def sum_micros(**units: int) -> Column:
        return sum(
            zeroifnull(int_groups[name]).cast("long") * unit
            for name, unit in units.items()
        )

    units = {
        "second": to_micros(SECOND),
        "minute": to_micros(MINUTE),
        "hour": to_micros(HOUR),
    }
    smallest_unit = coalesce(
        *[when(groups[name] != "", unit) for name, unit in units.items()], lit(0)
    )
    fraction = concat(lit("0."), groups["fraction"]).cast("decimal(13, 12)")
    time_of_day = sum_micros(**units) + (fraction * smallest_unit).cast("long")
    utc_offset = sum_micros(
        hoursAhead=to_micros(HOUR), minutesAhead=to_micros(MINUTE)
    ) * when(groups["sign"] == "-", -1).otherwise(1)
    midnight = unix_date(_build_date(groups, int_groups)) * to_micros(DAY)
    return when(
        time_of_day <= to_micros(DAY),
        timestamp_micros(midnight + time_of_day - utc_offset),
    )


def _build_date(groups: dict[str, Column], int_groups: dict[str, Column]) -> Column:
    # ISO week 1 is the week containing January 4.
    jan_4 = make_date(int_groups["year"], lit(1), lit(4))
    week_date = date_add(
        jan_4, 7 * (int_groups["week"] - 1) + int_groups["weekday"] - 1 - weekday(jan_4)
    )
    ordinal_date = date_add(jan_4, int_groups["nth"] - 4)
    return (
        when(
            groups["month"] != "",
            concat_ws("-", groups["year"], groups["month"], groups["day"]).try_cast(
                "date"
            ),
        )
        .when(weekofyear(week_date) == int_groups["week"], week_date)
        .when(year(ordinal_date) == int_groups["year"], ordinal_date)
    )
