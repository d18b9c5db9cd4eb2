"""Report filtering by date range and per-dimension patterns."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit

from mailtally.functions.dates import ALL_DAYS, DateRange
from mailtally.functions.patterns import contains_pattern, is_malformed
from mailtally.schemas import DIMENSIONS


@dataclass(frozen=True)
class SliceFilter:
    """Filter for a report's detail rows. All criteria are optional and are combined with AND.

    Patterns are unanchored, case-insensitive regular expressions, or plain text if ``literal`` is
    set. Empty patterns are ignored, and null values never match a pattern.
    """

    days: DateRange = ALL_DAYS
    agency: str | None = None
    destination: str | None = None
    activation: str | None = None
    locator: str | None = None
    literal: bool = False

    def condition(self) -> Column:
        """Build the predicate, with the cheap date check first so most rows skip the patterns."""
        predicates = [
            contains_pattern(dimension, pattern, self.literal)
            for dimension in DIMENSIONS
            if (pattern := getattr(self, dimension))
        ]
        return reduce(and_, predicates, self.days.covers(col("created_at")))

    def require_well_formed(self, spark: SparkSession) -> None:
        """Raise a descriptive ``ValueError`` for a malformed pattern before scanning any data."""
        if self.literal:
            return
        checks = [
            is_malformed(lit(getattr(self, name))).alias(name) for name in DIMENSIONS
        ]
        for name, malformed in spark.range(1).select(checks).first().asDict().items():
            if malformed:
                raise ValueError(
                    f"The {name} pattern {getattr(self, name)!r} is malformed"
                )
