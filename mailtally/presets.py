"""Preset dates and filters shared by the named queries and passed to jobs as parameters."""

from datetime import date, datetime

from mailtally.functions.dates import DateRange
from mailtally.operators.slices import SliceFilter

REFRESH_DAYS = DateRange(date(2025, 9, 1), date(2025, 9, 30))
REFRESH_TIME = datetime(2025, 10, 1, 3)

REPORT_SLICE = SliceFilter(
    DateRange(date(2023, 12, 15), date(2024, 9, 30)),
    destination="bahía|isla",
    activation="^(booking|check)",
)
