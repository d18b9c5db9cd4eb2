"""Predict invalid email captures and email opens with models trained on rows before a cutoff."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    product,
)

from mailtally.functions import emails
from mailtally.functions.numbers import is_positive
from mailtally.models.rates import Feature, RateModel, fit_rate_model
from mailtally.operators.contacts import drop_undated, valid_rows
from mailtally.sources.store import SnapshotStore
from mailtally.workspace import materialize

CAPTURE_FEATURES = (
    Feature("seller", 15),
    Feature("stage", 100),
    Feature("seller_stage", 400),
)
OPEN_FEATURES = (
    Feature("stage", 30),
    Feature("domain", 8),
    Feature("seller", 40),
    Feature("address", 7),
)


def predict_bad_capture(
    contacts: DataFrame, cutoff: date, store: SnapshotStore
) -> DataFrame:
    """Predict the risk of an unusable email per agency and activation, on or after the cutoff.

    The model is trained on earlier rows only, saved to the store, and reloaded for scoring.
    """
    is_invalid = ~emails.is_valid(col("email"))
    counts = materialize(
        _with_training_flag(contacts, cutoff)
        .groupBy("agency", "activation", "is_training")
        .agg(count("*").alias("cases"), count_if(is_invalid).alias("hits"))
    )
    counts = _with_capture_features(counts)
    fit_rate_model(counts.filter("is_training"), CAPTURE_FEATURES, store)
    scored = RateModel.load(store).predict(counts.filter(~col("is_training")))
    return scored.select(
        "agency",
        "activation",
        col("cases").alias("scored_rows"),
        col("hits").alias("bad_rows"),
        col("rate").alias("risk"),
    )


def predict_opens(contacts: DataFrame, cutoff: date, store: SnapshotStore) -> DataFrame:
    """Predict each address's probability of at least one open in its rows on or after the cutoff.

    The model is trained on earlier rows only, saved to the store, and reloaded for scoring.
    ``opened`` is the observed label and is not used in the prediction.
    """
    counts = materialize(
        valid_rows(_with_training_flag(contacts, cutoff))
        .groupBy("address", "agency", "activation", "is_training")
        .agg(
            count("*").alias("cases"),
            count_if(is_positive(col("opens"))).alias("hits"),
        )
    )
    counts = _with_capture_features(counts).withColumn(
        "domain", emails.domain(col("address"))
    )
    fit_rate_model(counts.filter("is_training"), OPEN_FEATURES, store)
    scored = RateModel.load(store).predict(counts.filter(~col("is_training")))
    no_open_probability = product(F.pow(1 - col("rate"), "cases"))
    return scored.groupBy(col("address").alias("email")).agg(
        (F.sum("hits") > 0).alias("opened"),
        (1 - no_open_probability).alias("probability"),
    )


def _with_training_flag(contacts: DataFrame, cutoff: date) -> DataFrame:
    return drop_undated(contacts).withColumn(
        "is_training", col("created_at") < lit(cutoff)
    )


def _with_capture_features(df: DataFrame) -> DataFrame:
    """Add trimmed, lowercased agency and activation features, and their interaction."""
    seller, stage = (
        coalesce(lower(emails.strip(col(name))), lit(""))
        for name in ("agency", "activation")
    )
    interaction = concat_ws("\n", seller, stage)
    return df.withColumns(
        {"seller": seller, "stage": stage, "seller_stage": interaction}
    )
