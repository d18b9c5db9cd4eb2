"""Audits of the stored metric tables: missing dates, source drift and invariant violations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    isnull,
    lit,
    row_number,
    try_add,
    unix_date,
    when,
)

from mailtally.functions.numbers import total
from mailtally.operators.contacts import with_metric_date
from mailtally.operators.joins import union_all
from mailtally.operators.metrics import address_days, domain_counts
from mailtally.schemas import DATE, TEXT, Table, schema_of
from mailtally.sources.store import SnapshotStore

FINDINGS = Table("findings", schema_of(rule_name=TEXT, metric_date=DATE, email=TEXT))


def backfill_ranges(contacts: DataFrame, daily: DataFrame) -> DataFrame:
    """Return maximal contiguous date ranges that have contacts but no rows in the daily table."""
    missing_dates = (
        with_metric_date(contacts)
        .groupBy("metric_date")
        .count()
        .join(daily, "metric_date", "left_anti")
    )
    # Gaps and islands: date minus row number is constant across consecutive dates.
    # The unpartitioned window is safe because there is at most one row per day.
    island_id = unix_date("metric_date") - row_number().over(
        Window.orderBy("metric_date")
    )
    return (
        missing_dates.withColumn("run", island_id)
        .groupBy("run")
        .agg(
            F.min("metric_date").alias("start_date"),
            F.max("metric_date").alias("end_date"),
            count("*").alias("day_count"),
            F.sum("count").alias("total_rows"),
        )
        .drop("run")
    )


def reconcile_domains(contacts: DataFrame, domains: DataFrame) -> DataFrame:
    """Return daily domain counts that differ between store and source, for dates in the source.

    Each mismatch is labeled ``missing`` (source only), ``stale`` (store only) or ``changed``.
    """
    source_counts = domain_counts(address_days(contacts)).withColumnRenamed(
        "cnt", "source_cnt"
    )
    source_dates = with_metric_date(contacts).select("metric_date").distinct()
    # With one row per day, the date list is small enough to broadcast.
    stored_counts = domains.join(broadcast(source_dates), "metric_date", "left_semi")
    mismatch_type = (
        when(isnull("stored_cnt"), "missing")
        .when(isnull("source_cnt"), "stale")
        .otherwise("changed")
    )
    return (
        stored_counts.withColumnRenamed("cnt", "stored_cnt")
        .join(source_counts, ["metric_date", "domain"], "full")
        .filter(~equal_null("stored_cnt", "source_cnt"))
        .withColumn("finding", mismatch_type)
    )


def check_consistency(
    daily: DataFrame, domains: DataFrame, history: DataFrame, store: SnapshotStore
) -> DataFrame:
    """Validate the refresh invariants and count checked records and violations per rule.

    Each violation is published to ``FINDINGS`` with its date or email.
    """
    daily_rules = {
        "email_split": _equals_sum("with_email", "valid_emails", "invalid_emails"),
        "valid_split": _equals_sum(
            "valid_emails", "unique_valid_emails", "duplicates_extra_rows"
        ),
        "sendable": col("sendable_emails") == col("valid_emails"),
        "total": col("total_rows") >= col("with_email"),
    }
    domain_sum_check = (
        union_all([daily.select("metric_date", "valid_emails"), domains])
        .groupBy("metric_date")
        .agg((total("valid_emails") == total("cnt")).alias("holds"))
    )
    dates_in_order = coalesce(col("first_seen") <= col("last_seen"), lit(False))
    rule_results = {
        **{
            rule: daily.select("metric_date", expr.alias("holds"))
            for rule, expr in daily_rules.items()
        },
        "domain_sum": domain_sum_check,
        "history_dates": history.select("email", dates_in_order.alias("holds")),
    }
    checks = union_all(
        df.withColumn("rule_name", lit(rule)) for rule, df in rule_results.items()
    )
    store.publish({FINDINGS: checks.filter(~col("holds"))})

    rule_names_df = store.spark.range(1).select(
        explode(lit(list(rule_results))).alias("rule_name")
    )
    return (
        union_all([checks, rule_names_df])
        .groupBy("rule_name")
        .agg(
            count("holds").alias("checked"), count_if(~col("holds")).alias("violations")
        )
    )


def _equals_sum(total_col: str, left_col: str, right_col: str) -> Column:
    return equal_null(total_col, try_add(left_col, right_col))
