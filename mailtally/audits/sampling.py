"""Deterministic stratified sampling of contacts for manual review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    ln,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from mailtally.functions import emails
from mailtally.operators.joins import join_null_safe
from mailtally.operators.ranking import top_per_group

_STRATUM = ["agency", "status"]
_SAMPLE_COLUMNS = ["row_id", "email", "created_at"]


def audit_sample(contacts: DataFrame, sample_size: int = 5, seed: int = 0) -> DataFrame:
    """Sample ``sample_size`` rows per agency and email status, uniformly and without replacement.

    Each row gets a pseudorandom sort key, and the smallest keys in each stratum are selected. Keys
    are derived from a content hash, so the sample is independent of input order and partitioning.
    ``weight`` is the number of input rows that each sampled row represents.
    """
    distinct_rows = (
        contacts.withColumn("status", emails.email_status(col("email")))
        .groupBy(*_STRATUM, *_SAMPLE_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    stratum_sizes = distinct_rows.groupBy(_STRATUM).agg(
        F.sum("copies").alias("stratum_rows")
    )
    candidates = (
        distinct_rows.withColumn(
            "content", xxhash64("agency", *_SAMPLE_COLUMNS, lit(seed))
        )
        .withColumn(
            "copy", explode(sequence(lit(1), least("copies", lit(sample_size))))
        )
        .withColumn("ticket", _duplicate_sampling_key(sample_size))
    )
    sampled = top_per_group(
        candidates, sample_size, _STRATUM, ["ticket", *_SAMPLE_COLUMNS]
    )
    return join_null_safe(sampled, stratum_sizes, _STRATUM).select(
        *_STRATUM,
        col("place").alias("pick"),
        *_SAMPLE_COLUMNS,
        "stratum_rows",
        (col("stratum_rows") / least("stratum_rows", lit(sample_size))).alias("weight"),
    )


def _duplicate_sampling_key(sample_size: int) -> Column:
    """Return the ``copy``-th smallest of ``copies`` independent exponential sampling keys.

    Exact duplicates share a hash, but each needs an independent key. The order statistics are
    generated directly as sums of exponential spacings (Renyi, 1953), so a row with a billion
    duplicates costs no more than one with ``sample_size`` duplicates.
    """

    def spacing(i: int) -> Column:
        uniform = (shiftrightunsigned(xxhash64("content", lit(i)), 11) + 1) / 2**53
        return when(col("copy") > i, -ln(uniform) / (col("copies") - i)).otherwise(0)

    return sum(map(spacing, range(sample_size)))
