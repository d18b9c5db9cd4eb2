"""Schemas and readers for the input tables, each stored in a data directory as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from mailtally.schemas import (
    BOOLEAN,
    DAILY_MEASURES,
    DATE,
    DIMENSION_TYPES,
    DOMAINS,
    HISTORY,
    LONG,
    METRIC_TABLES,
    TEXT,
    TIME,
    Table,
    schema_of,
)
from mailtally.sources.store import SnapshotStore
from mailtally.workspace import new_folder

_CONTACT_TYPES = dict(
    email=TEXT, created_at=TIME, **DIMENSION_TYPES, opens=TEXT, clicks=TEXT
)

INPUT_SCHEMAS = {
    "contacts": schema_of(row_id=LONG, **_CONTACT_TYPES),
    "contact_feed": schema_of(message_id=LONG, received_at=TIME, **_CONTACT_TYPES),
    "referrals": schema_of(
        referral_no=LONG,
        mail=TEXT,
        referred_on=TEXT,
        referrer=TEXT,
        resort=TEXT,
        stage=TEXT,
        booking_code=TEXT,
    ),
    "detail_archive": schema_of(email=TEXT, **DIMENSION_TYPES, created_at=DATE),
    "stored_daily": schema_of(
        metric_date=DATE,
        **dict.fromkeys(DAILY_MEASURES, LONG),
        created_at=TIME,
        updated_at=TIME,
    ),
    "stored_domains": DOMAINS.schema,
    "stored_history": HISTORY.schema,
    "report_requests": schema_of(
        request_id=LONG,
        **{f"{dimension}_pattern": TEXT for dimension in DIMENSION_TYPES},
        start_date=DATE,
        end_date=DATE,
    ),
    "address_reviews": schema_of(
        review_id=LONG, email=TEXT, reviewed_on=DATE, guest_no=LONG, is_noise=BOOLEAN
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an inferred schema so that missing columns can be detected."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stored(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a metric table written by previous refreshes."""
    return table.conform(read_table(spark, data_dir, f"stored_{table.name}"))


def empty_store(spark: SparkSession, namespace: str | None = None) -> SnapshotStore:
    """Create an empty store in the workspace."""
    return SnapshotStore(spark, new_folder(spark, "store"), namespace)


def seeded_store(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[Table, ...] = METRIC_TABLES,
    namespace: str | None = None,
) -> SnapshotStore:
    """Create a store whose first snapshot contains the data directory's stored metric tables.

    A store never modifies files, so tables that match the declared schema are linked, not copied.
    """
    store = empty_store(spark, namespace)
    draft = store.draft()
    for table in tables:
        name = f"stored_{table.name}"
        if INPUT_SCHEMAS[name] == table.schema:
            draft.link(table, [table_path(data_dir, name)])
        else:
            draft.write(table, read_table(spark, data_dir, name))
    draft.publish()
    return store
