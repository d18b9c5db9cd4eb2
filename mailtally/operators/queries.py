"""Named queries that each apply a single transformation to a table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, lower

from mailtally.functions import emails, numbers
from mailtally.functions.dates import ALL_DAYS, DateRange, parse_day
from mailtally.operators import contacts, merge, metrics
from mailtally.operators.joins import union_all
from mailtally.operators.slices import SliceFilter
from mailtally.presets import REFRESH_DAYS, REFRESH_TIME
from mailtally.schemas import DAILY, DOMAINS, HISTORY
from mailtally.sources.tables import read_source, read_stored, read_table

DIMENSION_FILTER = SliceFilter(
    agency="^web_", destination="BAHÍA", activation="check", locator="^[a-m]"
)


def classify_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate each contact's email, and extract its address and domain."""
    return contacts.classify(_contacts(spark, data_dir)).select(
        "row_id",
        emails.strip(col("email")).alias("cleaned"),
        "has_email",
        isnotnull("address").alias("is_valid"),
        "address",
        emails.domain(col("address")).alias("domain"),
    )


def flag_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contacts whose address occurs more than once in the table."""
    return contacts.flag_duplicates(
        _contacts(spark, data_dir).select("row_id", "email")
    )


def coerce_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each contact's opens and clicks to numbers, treating unparseable values as zero."""
    value_cols = [
        numbers.coerce_number(col(c)).alias(f"{c}_value") for c in ("opens", "clicks")
    ]
    return _contacts(spark, data_dir).select("row_id", *value_cols)


def clean_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing Unicode whitespace from each contact's email."""
    return _select_derived_columns(spark, data_dir, cleaned=emails.strip(col("email")))


def email_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's normalized address, used as the deduplication key."""
    return _select_derived_columns(
        spark, data_dir, address=emails.address(col("email"))
    )


def extract_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each contact's email domain in both its original case and lowercase."""
    domain = emails.domain(emails.valid_email(col("email")))
    return _select_derived_columns(
        spark, data_dir, typed_domain=domain, domain=lower(domain)
    )


def flag_has_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contacts with a non-empty email."""
    return _select_derived_columns(
        spark, data_dir, has_email=emails.has_email(col("email"))
    )


def flag_valid_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contacts with a syntactically valid email."""
    return _select_derived_columns(
        spark, data_dir, is_valid=emails.is_valid(col("email"))
    )


def coerce_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct ``opens`` string with its row count and coerced numeric value."""
    counts_df = (
        _contacts(spark, data_dir).groupBy("opens").agg(count("*").alias("row_count"))
    )
    return counts_df.withColumn("value", numbers.coerce_number(col("opens")))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct referral date string with its parsed date."""
    raw_dates_df = (
        read_table(spark, data_dir, "referrals").select("referred_on").distinct()
    )
    return raw_dates_df.withColumn("parsed_day", parse_day(col("referred_on")))


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map referrals to the standard contact schema."""
    referrals = read_source(spark, data_dir, "referrals")
    return contacts.map_columns(referrals, contacts.REFERRAL_MAPPING)


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two columns a refresh requires, or raise an error listing the available ones."""
    cols = ["email", "created_at"]
    return contacts.require_columns(
        read_source(spark, data_dir, "contacts"), cols
    ).select(cols)


def project_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each contact's email, dimensions and creation timestamp."""
    return contacts.project_detail(_contacts(spark, data_dir))


def drop_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop contacts without a creation timestamp, as a refresh does."""
    return contacts.drop_undated(_contacts(spark, data_dir))


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time span for date filters with both bounds, one bound or none."""
    date_ranges = {
        "both": REFRESH_DAYS,
        "start": DateRange(start=REFRESH_DAYS.start),
        "end": DateRange(end=REFRESH_DAYS.end),
        "none": ALL_DAYS,
    }
    return union_all(
        contacts.filter_created_within(_contacts(spark, data_dir), date_range).agg(
            lit(range_name).alias("range_form"),
            count("*").alias("row_count"),
            F.min("created_at").alias("earliest"),
            F.max("created_at").alias("latest"),
        )
        for range_name, date_range in date_ranges.items()
    )


def filter_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts that match ``DIMENSION_FILTER`` on all four dimensions."""
    return _contacts(spark, data_dir).filter(DIMENSION_FILTER.condition())


def filter_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate addresses with their occurrence counts."""
    return metrics.only_repeated(metrics.email_counts(_contacts(spark, data_dir)))


def metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine daily quality metrics without publishing them."""
    return metrics.daily_metrics(metrics.daily_grain(_contacts(spark, data_dir)))


def sort_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily metrics sorted by date."""
    return metrics_daily(spark, data_dir).orderBy("metric_date")


def daily_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day."""
    return _daily_totals(spark, data_dir, "total_rows")


def daily_with_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a non-empty email per day."""
    return _daily_totals(spark, data_dir, "with_email")


def daily_valid_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid rows per day. Empty emails are excluded from both counts."""
    return _daily_totals(spark, data_dir, "valid_emails", "invalid_emails")


def daily_sendable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sendable rows per day. Every valid row is considered sendable."""
    return _daily_totals(spark, data_dir, "sendable_emails")


def daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum opens and clicks per day, regardless of email validity."""
    return _daily_totals(spark, data_dir, "total_opens", "total_clicks")


def daily_unique_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct valid addresses per day."""
    return metrics_daily(spark, data_dir).select("metric_date", "unique_valid_emails")


def daily_duplicates_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate valid rows per day, excluding the first occurrence of each address."""
    return metrics_daily(spark, data_dir).select("metric_date", "duplicates_extra_rows")


def safe_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily percentage of non-empty emails that are valid, or 0 if all are empty."""
    valid_pct = numbers.percent("valid_emails", "with_email").alias("valid_pct")
    return _daily_totals(spark, data_dir, valid_pct)


def daily_email_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each address per day."""
    return metrics.email_counts(
        contacts.with_metric_date(_contacts(spark, data_dir)), "metric_date"
    )


def domains_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full domain table: valid row counts per day and domain."""
    return metrics.domain_counts(metrics.address_days(_contacts(spark, data_dir)))


def email_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full address history table: occurrences and first/last seen dates."""
    return metrics.address_history(metrics.address_days(_contacts(spark, data_dir)))


def occurrences_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full occurrence table: row counts per raw email, dimensions and day."""
    return metrics.raw_occurrences(_contacts(spark, data_dir))


def upsert_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the daily table after a full rebuild, with the merge outcome for each day."""
    return _merged_daily(spark, data_dir).drop(*DAILY.stamps)


def stamp_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each day's insert and update timestamps after a full rebuild."""
    return _merged_daily(spark, data_dir).select(
        "metric_date", "outcome", *DAILY.stamps
    )


def upsert_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the domain table after a full rebuild."""
    existing_df = read_stored(spark, data_dir, DOMAINS)
    return merge.merge_domains(existing_df, domains_daily(spark, data_dir))


def upsert_email_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the address history after a full rebuild, with audit columns and merge outcomes."""
    existing_df = read_stored(spark, data_dir, HISTORY)
    return merge.merge_history(
        existing_df, email_history(spark, data_dir), REFRESH_TIME
    )


def widen_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's first/last seen dates across the stored history and the contacts."""
    return upsert_email_history(spark, data_dir).select(
        "email", *merge.DATE_RANGE_COMBINERS
    )


def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contacts")


def _select_derived_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return _contacts(spark, data_dir).withColumns(columns).select("row_id", *columns)


def _daily_totals(
    spark: SparkSession, data_dir: str, *metric_cols: Column | str
) -> DataFrame:
    return metrics.daily_totals(_contacts(spark, data_dir)).select(
        "metric_date", *metric_cols
    )


def _merged_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    existing_df = read_stored(spark, data_dir, DAILY)
    return merge.merge_daily(existing_df, metrics_daily(spark, data_dir), REFRESH_TIME)
