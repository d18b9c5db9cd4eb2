"""Source data profiling: column statistics, address overlap and late-arriving data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collate,
    count,
    datediff,
    desc,
    explode,
    first,
    length,
    lit,
    struct,
    to_date,
    when,
)

from mailtally.functions import emails
from mailtally.functions.numbers import or_zero, total
from mailtally.operators.contacts import deduplicate_messages, valid_rows
from mailtally.operators.joins import union_all

LATENESS_PERCENTILE = 95


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile text columns for nulls, blanks, padding, exact distinct count, max length and mode.

    All columns are counted in one scan, and each distinct value is then inspected only once.
    """
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    column_names_df = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    value = col("value")
    stripped = col("stripped")
    sort_key = when(value.isNotNull(), struct(-col("count"), value))
    return (
        union_all([value_counts, column_names_df])
        .withColumn("stripped", emails.strip(value))
        .groupBy("column_name")
        .agg(
            total("count", value.isNull()).alias("null_rows"),
            total("count", stripped == "").alias("blank_rows"),
            total("count", (stripped != "") & (stripped != value)).alias("padded_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            F.min(sort_key)["value"].alias("top_value"),
            or_zero(F.max(when(value.isNotNull(), col("count")))).alias("top_rows"),
        )
    )


def spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ from a more frequent one only in case, accents or whitespace padding.

    Reports group by raw value and filters are accent-sensitive, so these variants split groups or
    get filtered out. Each is returned with its row count and canonical spelling, ``usual_value``.
    """
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
        .withColumn("folded", collate(emails.strip(col("value")), "UNICODE_CI_AI"))
    )
    window = Window.partitionBy("column_name", "folded").orderBy(
        desc("row_count"), "value"
    )
    return (
        value_counts.withColumn("usual_value", first("value").over(window))
        .filter(col("value") != col("usual_value"))
        .drop("folded")
    )


def address_overlap(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count addresses and valid rows, grouped by the set of sources each address appears in.

    Each source must have an ``email`` column and adds an ``in_<name>`` flag to the output.
    """
    combined = union_all(
        source.select("email", lit(name).alias("source"))
        for name, source in sources.items()
    )
    source_flags = [
        bool_or(col("source") == name).alias(f"in_{name}") for name in sources
    ]
    return (
        valid_rows(combined)
        .groupBy("address")
        .agg(count("*").alias("row_count"), *source_flags)
        .groupBy([f"in_{name}" for name in sources])
        .agg(count("*").alias("addresses"), F.sum("row_count").alias("valid_rows"))
    )


def arrival_lateness(feed: DataFrame) -> DataFrame:
    """Summarize each agency's arrival delay in calendar days and the earliest date to reprocess.

    The exact percentile is computed from a histogram with one row per agency and delay, which
    avoids sorting all of a large agency's messages in a single task.
    """
    created_date = to_date("created_at")
    delay_histogram = (
        deduplicate_messages(feed, "agency", "created_at", "received_at")
        .groupBy(
            "agency", datediff(to_date("received_at"), created_date).alias("delay")
        )
        .agg(count("*").alias("messages"), F.min(created_date).alias("earliest"))
    )
    delay = col("delay")
    dated_count = F.sum(when(delay.isNotNull(), col("messages")))
    window = Window.partitionBy("agency")
    meets_percentile = (
        dated_count.over(window.orderBy(delay)) * 100
        >= dated_count.over(window) * LATENESS_PERCENTILE
    )
    return (
        delay_histogram.withColumn("reached", meets_percentile)
        .groupBy("agency")
        .agg(
            F.sum("messages").alias("messages"),
            total("messages", delay.isNull()).alias("undated"),
            total("messages", delay > 0).alias("late"),
            F.min(when(col("reached"), delay)).alias(
                f"p{LATENESS_PERCENTILE}_delay_days"
            ),
            F.max(delay).alias("max_delay_days"),
            F.min(when(delay > 0, col("earliest"))).alias("rerun_from"),
        )
    )
