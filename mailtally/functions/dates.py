"""Date, timestamp and date range expressions, all independent of the session time zone."""

import calendar
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    date_add,
    inline,
    lit,
    struct,
    substring,
    trim,
    trunc,
    when,
)

# Default date formats (ISO or day-first), used unless a source specifies its own.
DATE_LAYOUTS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-ddTHH:mm:ss",
    "dd/MM/yyyy",
    "dd/MM/yyyy HH:mm",
)

# Regex for each date format field. All other characters are matched literally.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "(0[1-9]|1[0-2])",
    "dd": "[0-3][0-9]",
    "HH": "([01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "S": "[0-9]",
}
_DAY_FIELDS = ("yyyy", "MM", "dd")

# A valid time following a date. Seconds, fractional seconds and the UTC offset are optional.
_HOUR_MINUTE_PATTERN = f"{_FIELD_PATTERNS['HH']}:{_FIELD_PATTERNS['mm']}"
_OPTIONAL_TIME_PATTERN = rf"([ T]{_HOUR_MINUTE_PATTERN}(:{_FIELD_PATTERNS['ss']}(\.[0-9]++)?)?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_day(text: Column, formats: Sequence[str] = DATE_LAYOUTS) -> Column:
    """Trim and parse a date string, returning null unless it exactly matches one of the formats.

    The first matching format is used, and invalid dates are not rolled over. Spark's built-in
    parsers are avoided because a cast accepts ``2025-07`` and ``try_to_timestamp`` raises on
    strings that only the legacy parser accepts.
    """
    trimmed = trim(text)
    return coalesce(*[_as_iso_day(trimmed, fmt) for fmt in formats]).try_cast("date")


def parse_day_leniently(text: Column) -> Column:
    """Parse an ISO or day-first date, ignoring any valid trailing time and UTC offset."""
    day = parse_day(substring(trim(text), 1, 10), ("yyyy-MM-dd", "dd/MM/yyyy"))
    return when(trim(text).rlike(rf"\A.{{10}}{_OPTIONAL_TIME_PATTERN}\z"), day)


def _as_iso_day(text: Column, fmt: str) -> Column:
    if not all(field in fmt for field in _DAY_FIELDS):
        raise ValueError(f"Date layout {fmt!r} must contain yyyy, MM and dd")
    pattern = re.sub(
        "|".join(_FIELD_PATTERNS),
        lambda match: _FIELD_PATTERNS[match[0]],
        re.escape(fmt),
    )
    parts = [substring(text, fmt.index(field) + 1, len(field)) for field in _DAY_FIELDS]
    return when(text.rlike(rf"\A{pattern}\z"), concat_ws("-", *parts))


def explode_periods(day: Column, period_types: Sequence[str]) -> Column:
    """Explode a date into one (``period_type``, ``period_start``) row per period containing it.

    Supported types are ``day``, ``week`` (starting Monday), ``month``, ``quarter``, ``year`` and
    ``all``, whose start is null.
    """
    start_overrides = {"day": day, "all": lit(None).cast("date")}
    periods = [
        struct(
            lit(period_type).alias("period_type"),
            start_overrides.get(period_type, trunc(day, period_type)).alias(
                "period_start"
            ),
        )
        for period_type in period_types
    ]
    return inline(array(*periods))


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime in whole seconds, for audit timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def date_literal(day: date | None) -> Column:
    """Build a nullable date literal. ``F.lit`` fails on years before 1000."""
    return lit(day and day.isoformat()).cast("date")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def timestamp_ntz_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, unaffected by daylight saving."""
    seconds = (timestamp - timestamp_ntz_literal(datetime(1970, 1, 1))).cast(
        "decimal(18,6)"
    )
    return (seconds * MICROS_PER_SECOND).cast("long")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range, optionally unbounded at either end.

    A ``date`` bound covers the whole day; a ``datetime`` bound is an exact timestamp.
    """

    start: date | None = None
    end: date | None = None

    @classmethod
    def month_of(cls, day: date) -> "DateRange":
        """Return the calendar month containing ``day``."""
        days_in_month = calendar.monthrange(day.year, day.month)[1]
        return cls(
            date(day.year, day.month, 1), date(day.year, day.month, days_in_month)
        )

    def whole_days(self) -> "DateRange":
        """Return the range expanded to cover its first and last days in full."""
        bounds = (self.start, self.end)
        return DateRange(*(b.date() if isinstance(b, datetime) else b for b in bounds))

    def is_reversed(self) -> bool:
        """Return whether the end date precedes the start date, ignoring the time of day."""
        days = self.whole_days()
        return bool(days.start and days.end and days.end < days.start)

    def touches_month(self, year: int, month: int) -> bool:
        """Return whether the range overlaps the given month."""
        is_before = self.start and (year, month) < (self.start.year, self.start.month)
        is_after = self.end and (year, month) > (self.end.year, self.end.month)
        return not (is_before or is_after)

    def covers(self, column: Column) -> Column:
        """Build a range predicate for a date or timestamp. Null passes only if no bound is set.

        The column is compared as stored to allow predicate pushdown to the file or database scan.
        """
        predicates = []
        if isinstance(self.start, datetime):
            predicates.append(column >= timestamp_ntz_literal(self.start))
        elif self.start is not None:
            predicates.append(column >= date_literal(self.start))
        if isinstance(self.end, datetime):
            predicates.append(column <= timestamp_ntz_literal(self.end))
        elif self.end is not None:
            predicates.append(column < date_add(date_literal(self.end), 1))
        return reduce(and_, predicates) if predicates else lit(True)


ALL_DAYS = DateRange()


def covering_ranges(days: Iterable[date], max_ranges: int = 64) -> list[DateRange]:
    """Cover all ``days`` with at most ``max_ranges`` ranges, splitting at the largest gaps."""
    days = sorted(set(days))
    gaps = [(end - start, start, end) for start, end in zip(days, days[1:])]
    largest_gaps = sorted(
        gap[1:]
        for gap in sorted(gaps, reverse=True)[: max_ranges - 1]
        if gap[0].days > 1
    )
    bounds = [*days[:1], *(day for gap in largest_gaps for day in gap), *days[-1:]]
    return list(map(DateRange, bounds[::2], bounds[1::2]))
