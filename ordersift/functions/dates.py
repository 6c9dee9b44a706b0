"""Parse dates in mixed formats.

Each value's format is detected by regex before its parts are passed to Spark's date cast. Trying each parser in
turn would incur an exception per failed attempt and would accept malformed values such as ``2025-004-11``.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersift.functions.text import is_full_match

# English month names, in calendar order.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
MONTH_ABBREVIATIONS = tuple(name[:3] for name in MONTH_NAMES)

_YEAR = r"(?!0000)\d{4}"
_ONE_OR_TWO_DIGITS = r"\d{1,2}"


@dataclass(frozen=True)
class DateFormat:
    """A named date format defined by a regex template.

    ``layout`` is a regular expression without capturing groups that contains the placeholders ``{year}``, ``{month}``
    and ``{day}``. The month is numeric unless ``month_names`` lists the twelve names in lowercase. Leading and
    trailing whitespace in a value is ignored.
    """

    name: str
    layout: str
    month_names: tuple[str, ...] = ()

    @property
    def parts(self) -> list[str]:
        """The placeholder names (``year``, ``month`` and ``day``) in layout order."""
        return re.findall(r"{(year|month|day)}", self.layout)

    @property
    def pattern(self) -> str:
        """The regex for this format, with one capturing group per date part."""
        month = (
            f"(?iu:{'|'.join(self.month_names)})"
            if self.month_names
            else _ONE_OR_TWO_DIGITS
        )
        return self.layout.format(
            year=f"({_YEAR})", month=f"({month})", day=f"({_ONE_OR_TWO_DIGITS})"
        )


DAY_FIRST = DateFormat("d/m/y", "{day}/{month}/{year}")
MONTH_FIRST = DateFormat("m/d/y", "{month}/{day}/{year}")

# Accepted order date formats, in priority order. Numeric dates are never parsed as month-first.
ORDER_DATE_FORMATS = (
    DateFormat("y-m-d", "{year}-{month}-{day}"),
    DAY_FIRST,
    DateFormat("y/m/d", "{year}/{month}/{day}"),
    DateFormat("mon d y", r"{month}\s+{day}\s+{year}", MONTH_ABBREVIATIONS),
    DateFormat("month d y", r"{month}\s+{day}\s+{year}", MONTH_NAMES),
    DateFormat("d-m-y", "{day}-{month}-{year}"),
)


def _to_year_month_day(text: Column, formats: Sequence[DateFormat]) -> Column:
    """Reorder the date parts as ``year-month-day`` in one regex match. All three are empty if no format matches."""
    groups = list(enumerate((part for fmt in formats for part in fmt.parts), start=1))
    # Groups from non-matching formats are empty, so each part can concatenate its backreferences from all formats.
    replacement = "-".join(
        "".join(f"${index}" for index, part in groups if part == output_part)
        for output_part in ("year", "month", "day")
    )
    combined_pattern = "|".join(fmt.pattern for fmt in formats)
    return F.regexp_replace(
        text, rf"(?s)\A(?:\s*+(?:{combined_pattern})\s*+|.*+)\z", replacement
    )


def parse_date(
    text: Column, formats: Sequence[DateFormat] = ORDER_DATE_FORMATS
) -> Column:
    """Parse a date using the first matching format. Return null if none matches or the date is invalid."""
    ymd = _to_year_month_day(text, formats)
    month_numbers = {
        name: number
        for fmt in formats
        for number, name in enumerate(fmt.month_names, start=1)
    }
    if month_numbers:
        month = F.split_part(ymd, F.lit("-"), F.lit(2))
        month_lookup = F.str_to_map(
            F.lit(
                ",".join(f"{name}:{number}" for name, number in month_numbers.items())
            )
        )
        numeric_ymd = F.replace(
            ymd, month, F.try_element_at(month_lookup, F.lower(month))
        )
        has_month_name = F.substring(ymd, len("yyyy-") + 1, 1) > "9"
        ymd = F.when(has_month_name, numeric_ymd).otherwise(ymd)
    return ymd.try_cast("date")


def detect_date_format(
    text: Column, formats: Sequence[DateFormat] = ORDER_DATE_FORMATS
) -> Column:
    """Return the name of the first matching format, or null if none matches. The date itself is not validated."""
    return F.coalesce(
        *(
            F.when(is_full_match(text, rf"\s*+{fmt.pattern}\s*+"), fmt.name)
            for fmt in formats
        )
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. Return null for other formats and invalid dates."""
    return F.when(is_full_match(text, _YEAR + r"-\d\d-\d\d"), text).try_cast("date")


def format_year_month(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM`` without converting through the session time zone."""
    return F.substring(date_col.cast("string"), 1, 7)


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal comparable with the feed's UTC timestamps in any session time zone."""
    return F.lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing the timestamp, regardless of the session time zone."""
    return F.window(timestamp, f"{duration // timedelta(microseconds=1)} microseconds")[
        "start"
    ]
