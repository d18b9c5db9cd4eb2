"""Row-level transformations: map a source to the standard schema, parse dates and classify rows.

The standard contact schema has the columns ``email``, ``created_at``, the four dimensions,
``opens`` and ``clicks``.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    to_date,
    when,
)
from pyspark.sql.types import StringType

from mailtally.functions import emails
from mailtally.functions.dates import (
    DATE_LAYOUTS,
    DateRange,
    parse_day,
    parse_day_leniently,
)
from mailtally.functions.numbers import or_zero
from mailtally.operators.joins import skew_left_join
from mailtally.schemas import DIMENSIONS, quoted

CONTACT_COLUMNS = ("email", "created_at", *DIMENSIONS, "opens", "clicks")

# Composite key for a booking: agencies issue their own codes, so the locator alone is not unique.
BOOKING = ("locator", "agency")

# An address on more booking codes than this is a front-desk default or an agency's own mailbox.
MAX_PERSONAL_BOOKINGS = 10

_log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """Raised when a source is missing a column required to compute metrics."""


@dataclass(frozen=True)
class ColumnMapping:
    """The source column name for each standard column, or ``None`` if the source has none.

    ``date_layouts`` apply when ``created_at`` is a string. With ``lenient_dates``, values that
    match none of them are also tried as ISO or day-first dates with any time format.
    """

    email: str = "email"
    created_at: str = "created_at"
    agency: str | None = "agency"
    destination: str | None = "destination"
    activation: str | None = "activation"
    locator: str | None = "locator"
    opens: str | None = "opens"
    clicks: str | None = "clicks"
    date_layouts: tuple[str, ...] = DATE_LAYOUTS
    lenient_dates: bool = False


STANDARD_MAPPING = ColumnMapping()
REFERRAL_MAPPING = ColumnMapping(
    email="mail",
    created_at="referred_on",
    agency="referrer",
    destination="resort",
    activation="stage",
    locator="booking_code",
    opens=None,
    clicks=None,
)


def require_columns(source: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the source, or raise before any Spark job starts if a required column is missing."""
    missing = [name for name in columns if not _has_column(source, name)]
    if missing:
        raise MissingColumnsError(
            f"The source lacks {missing}; columns found: {source.columns}"
        )
    return source


def map_columns(
    source: DataFrame,
    mapping: ColumnMapping = STANDARD_MAPPING,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Map a source to the standard contact schema, passing through the columns in ``carry``.

    Missing optional columns are filled with nulls.
    """
    require_columns(source, [mapping.email, mapping.created_at, *carry])
    mapped_cols = [
        _source_column(source, getattr(mapping, name)) for name in CONTACT_COLUMNS
    ]
    contacts = source.select(*carry, *mapped_cols).toDF(*carry, *CONTACT_COLUMNS)
    typed_cols = {name: col(name).cast("string") for name in ("email", *DIMENSIONS)}
    if isinstance(contacts.schema["created_at"].dataType, StringType):
        parsed_dates = [parse_day(col("created_at"), mapping.date_layouts)]
        if mapping.lenient_dates:
            parsed_dates.append(parse_day_leniently(col("created_at")))
        typed_cols["created_at"] = coalesce(*parsed_dates)
    return contacts.withColumns(typed_cols)


def _has_column(source: DataFrame, name: str) -> bool:
    return name.lower() in (column.lower() for column in source.columns)


def _source_column(source: DataFrame, name: str | None) -> Column:
    if name and _has_column(source, name):
        return col(quoted(name))
    if name:
        _log.warning("The source has no column %r, so it is read as null", name)
    return lit(None).cast("string")


def project_detail(contacts: DataFrame) -> DataFrame:
    """Select the columns that reports filter and aggregate: email, the dimensions and the date."""
    return contacts.select("email", *DIMENSIONS, "created_at")


def drop_undated(contacts: DataFrame) -> DataFrame:
    """Drop rows with a null ``created_at``."""
    return contacts.filter(col("created_at").isNotNull())


def filter_created_within(contacts: DataFrame, date_range: DateRange) -> DataFrame:
    """Keep the rows created in a date range."""
    return contacts.filter(date_range.covers(col("created_at")))


def with_metric_date(contacts: DataFrame) -> DataFrame:
    """Drop undated rows and add the date of ``created_at`` as ``metric_date``."""
    return drop_undated(contacts).withColumn("metric_date", to_date("created_at"))


def classify(contacts: DataFrame, null_is_empty: bool = False) -> DataFrame:
    """Add ``has_email`` and ``address``, which is null unless the email is valid."""
    email = col("email")
    return contacts.withColumns(
        {
            "has_email": emails.has_email(email, null_is_empty),
            "address": emails.address(email),
        }
    )


def valid_rows(contacts: DataFrame) -> DataFrame:
    """Keep the rows with a valid email and add its ``address`` and ``domain``."""
    valid_contacts = contacts.withColumn(
        "address", explode(emails.valid_email_list(col("email")))
    )
    # Spark cannot infer that the column is non-nullable. Without the coalesce it adds null filters
    # for some joins, and query branches with different filters cannot reuse a scan and its shuffle.
    address = coalesce(lower("address"), lit(""))
    return valid_contacts.withColumns(
        {"address": address, "domain": emails.domain(address)}
    )


def filter_with_booking(contacts: DataFrame) -> DataFrame:
    """Keep the rows whose booking code is neither null nor empty."""
    return contacts.filter(col("locator") != "")


def deduplicate_messages(feed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per message of a stored feed, assuming redeliveries are exact duplicates."""
    return feed.select("message_id", *columns).distinct()


def flag_duplicates(contacts: DataFrame) -> DataFrame:
    """Add ``address_rows``, the number of valid rows with the same address, and ``is_duplicate``.

    Every occurrence of a duplicate address is flagged, including the first. Rows without an
    address are never flagged.
    """
    duplicate_counts = (
        valid_rows(contacts)
        .groupBy("address")
        .agg(count("*").alias("address_rows"))
        .filter(col("address_rows") > 1)
    )
    with_address = contacts.withColumn("address", emails.address(col("email")))
    address_rows = when(col("address").isNotNull(), coalesce("address_rows", lit(1)))
    return (
        skew_left_join(
            with_address, duplicate_counts, key="address", weight="address_rows"
        )
        .withColumn("address_rows", or_zero(address_rows))
        .withColumn("is_duplicate", col("address_rows") > 1)
        .drop("address")
    )
