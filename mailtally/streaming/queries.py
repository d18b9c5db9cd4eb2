"""Named queries that replay an input table through a streaming job and return its result.

Each replay runs in several micro-batches, restarting from the checkpoint between them.
"""

from pyspark.sql import DataFrame, SparkSession

from mailtally.sources.tables import read_table
from mailtally.streaming import aggregates
from mailtally.streaming.corrections import Corrections
from mailtally.streaming.daily import DailyMetrics
from mailtally.streaming.ingest import DetailIngest
from mailtally.streaming.runner import replay
from mailtally.workspace import new_folder


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily quality metrics incrementally from the contacts stream."""
    job = DailyMetrics(spark, new_folder(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "contacts"))


def stream_ingest_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append dated feed messages exactly once to a table partitioned by year and month."""
    job = DetailIngest(spark, new_folder(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "contact_feed"))


def stream_email_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored address history, updated incrementally from the feed."""
    history_df = read_table(spark, data_dir, "stored_history")
    job = aggregates.AddressHistory(spark, new_folder(spark, "stream"), history_df)
    return replay(job, read_table(spark, data_dir, "contact_feed"))


def stream_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's top ten domains per day, updated for late-arriving contacts."""
    job = aggregates.TopDomains(spark, new_folder(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "contact_feed"))


def stream_agency_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capture quality per agency over one-hour windows sliding every 15 minutes."""
    job = aggregates.AgencyWindows(spark, new_folder(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "contact_feed"))


def stream_new_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first capture of each feed address that is not in the stored history."""
    history_df = read_table(spark, data_dir, "stored_history")
    job = aggregates.NewAddresses(spark, new_folder(spark, "stream"), history_df)
    return replay(job, read_table(spark, data_dir, "contact_feed"))


def stream_repeat_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of repeat submissions of an address, with gaps of up to 30 minutes."""
    job = aggregates.RepeatBursts(spark, new_folder(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "contact_feed"))


def stream_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unusable email in the feed to a valid one from the same booking within a day."""
    job = Corrections(spark, new_folder(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "contact_feed"))
