"""Recover addresses for rows with a missing or invalid email."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count_if,
    explode,
    isnotnull,
    lower,
    split,
    struct,
    transform,
    when,
)

from mailtally.functions import emails
from mailtally.functions.dates import timestamp_ntz_micros
from mailtally.operators.contacts import (
    BOOKING,
    filter_with_booking,
    classify,
    drop_undated,
)
from mailtally.operators.timeline import forward_fill

# Delimiters between addresses in a list, or around an address in a display name or note.
_SEPARATORS = rf'[{emails.WHITE_SPACE_CLASS},;:/<>()"]+'


def salvage_addresses(contacts: DataFrame) -> DataFrame:
    """Extract valid addresses from invalid fields, flagging those already present in a valid row.

    Valid and salvaged addresses share one aggregation, which avoids a second scan and a join.
    """
    valid_tokens = F.filter(
        split("email", _SEPARATORS), lambda token: emails.is_valid(token)
    )
    salvaged = array_distinct(transform(valid_tokens, lambda token: lower(token)))
    is_valid = col("address").isNotNull()
    return (
        contacts.withColumn("address", emails.address(col("email")))
        .withColumn(
            "email", explode(when(is_valid, array("address")).otherwise(salvaged))
        )
        .groupBy("email")
        .agg(
            count_if(~is_valid).alias("source_rows"),
            bool_or(is_valid).alias("already_known"),
        )
        .filter(col("source_rows") > 0)
    )


def propose_missing_emails(contacts: DataFrame) -> DataFrame:
    """Propose an address for each row that has a date and a booking but no valid email.

    ``proposed_email`` is forward-filled from the booking's latest valid row at or before this row's
    timestamp, and ``proposed_from`` is that source row's timestamp. Both are null if there is none.
    """
    proposal = when(isnotnull("address"), struct("address", "created_at"))
    classified = classify(filter_with_booking(drop_undated(contacts))).withColumns(
        {"instant": timestamp_ntz_micros(col("created_at")), "proposal": proposal}
    )
    return forward_fill(classified, BOOKING, "proposal").select(
        *contacts.columns,
        col("proposal.address").alias("proposed_email"),
        col("proposal.created_at").alias("proposed_from"),
    )
