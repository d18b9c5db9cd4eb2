"""Schemas and keys of the five tables that a refresh derives from the contacts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()

DIMENSIONS = ("agency", "destination", "activation", "locator")
DAILY_COUNTS = (
    "total_rows",
    "with_email",
    "valid_emails",
    "invalid_emails",
    "duplicates_extra_rows",
    "unique_valid_emails",
    "sendable_emails",
)
DAILY_SUMS = ("total_opens", "total_clicks")
DAILY_MEASURES = DAILY_COUNTS + DAILY_SUMS


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Table:
    """Definition of a stored table.

    ``keys`` are the upsert keys, and ``stamps`` are the audit timestamp columns: ``created_at`` is
    set on insert, ``updated_at`` on insert and whenever a value changes. ``monthly_by`` names the
    date column used to partition rows by month, so each month can be overwritten independently.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...] = ()
    stamps: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    monthly_by: str | None = None

    @property
    def values(self) -> list[str]:
        """The column names, excluding keys and audit timestamps."""
        return [
            name for name in self.schema.names if name not in self.keys + self.stamps
        ]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast columns to match the table schema."""
        return df.select([quoted(name) for name in self.schema.names]).to(self.schema)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty table that the optimizer can eliminate from joins and unions."""
        null_exprs = [f"CAST(NULL AS {f.dataType.simpleString()})" for f in self.schema]
        return spark.range(0).selectExpr(*null_exprs).toDF(*self.schema.names).limit(0)


DIMENSION_TYPES = dict.fromkeys(DIMENSIONS, TEXT)

DAILY = Table(
    "daily",
    schema_of(
        metric_date=DATE,
        **dict.fromkeys(DAILY_COUNTS, LONG),
        **dict.fromkeys(DAILY_SUMS, DOUBLE),
        created_at=TIME,
        updated_at=TIME,
    ),
    keys=("metric_date",),
    stamps=("created_at", "updated_at"),
)
DOMAINS = Table(
    "domains",
    schema_of(metric_date=DATE, domain=TEXT, cnt=LONG),
    keys=("metric_date", "domain"),
    monthly_by="metric_date",
)
HISTORY = Table(
    "history",
    schema_of(
        email=TEXT, occurrences=LONG, first_seen=DATE, last_seen=DATE, updated_at=TIME
    ),
    keys=("email",),
    stamps=("updated_at",),
)
OCCURRENCES = Table(
    "occurrences",
    schema_of(email=TEXT, **DIMENSION_TYPES, metric_date=DATE, occurrences=LONG),
    keys=("email", *DIMENSIONS, "metric_date"),
)
DETAIL = Table(
    "detail",
    schema_of(email=TEXT, **DIMENSION_TYPES, created_at=DATE, year=INT, month=INT),
    partition_by=("year", "month"),
)

METRIC_TABLES = (DAILY, DOMAINS, HISTORY)
DERIVED_TABLES = (*METRIC_TABLES, OCCURRENCES, DETAIL)

# Table names used in a database or the Spark catalog.
SQL_NAMES = {
    DAILY: "metrics_daily",
    DOMAINS: "metrics_top_domains_daily",
    HISTORY: "metrics_repeated_emails",
    OCCURRENCES: "metrics_repeated_emails_daily",
    DETAIL: "data_full",
}

# The column summed for each metric table's control total.
PRIMARY_MEASURES = {DAILY: "total_rows", DOMAINS: "cnt", HISTORY: "occurrences"}
