"""Named analytics queries over the contacts table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from mailtally.analytics import addresses, agencies, periods
from mailtally.operators.contacts import filter_created_within
from mailtally.presets import REFRESH_DAYS
from mailtally.sources.tables import empty_store, read_table


def repeated_emails_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank September 2025's duplicate addresses, with their cumulative percentage of extra rows."""
    contacts = read_table(spark, data_dir, "contacts")
    return addresses.rank_duplicate_addresses(
        filter_created_within(contacts, REFRESH_DAYS)
    )


def sendable_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mailing list, with the latest record for each address."""
    mailing_list = addresses.sendable_list(read_table(spark, data_dir, "contacts"))
    return empty_store(spark).replace("sendable_list", mailing_list)


def repeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize capture gaps per address to separate double submissions from returning contacts."""
    return addresses.repeat_gaps(read_table(spark, data_dir, "contacts"))


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses used on more than ten bookings, such as default or agency mailboxes."""
    return addresses.shared_addresses(read_table(spark, data_dir, "contacts"))


def agency_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agency's monthly email quality with its previous month and the overall rate."""
    return agencies.monthly_scorecard(read_table(spark, data_dir, "contacts"))


def valid_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly change in the valid rate into rate and mix effects per agency."""
    return agencies.valid_share_shift(read_table(spark, data_dir, "contacts"))


def quality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by agency, destination and activation, with all subtotals."""
    return agencies.quality_cube(read_table(spark, data_dir, "contacts"))


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when an agency's unusable-email rate exceeded twice its baseline."""
    return agencies.quality_alerts(read_table(spark, data_dir, "contacts"))


def agency_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the addresses shared by each pair of agencies."""
    return agencies.address_overlap(read_table(spark, data_dir, "contacts"))


def booking_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agency's bookings with a valid address, and those that only gained one later."""
    return agencies.booking_reachability(read_table(spark, data_dir, "contacts"))


def quality_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct addresses per week, month and year, and sum the daily distinct counts."""
    return periods.quality_by_period(read_table(spark, data_dir, "contacts"))


def sendable_without_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sendable emails, excluding role mailboxes such as info@."""
    return periods.sendable_without_roles(read_table(spark, data_dir, "contacts"))


def new_and_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning and cumulative distinct addresses per day."""
    return periods.new_and_returning(read_table(spark, data_dir, "contacts"))


def rolling_unique_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct address counts over trailing 1-, 7- and 30-day windows."""
    return periods.rolling_uniques(read_table(spark, data_dir, "contacts"))


def address_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each month's cohort of new addresses."""
    return periods.cohorts(read_table(spark, data_dir, "contacts"))
