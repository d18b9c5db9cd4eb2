"""Named queries that train a model on a data directory and return its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mailtally.models import forecast, guests, noise, predictions, reviews, segments
from mailtally.sources.tables import empty_store, read_table

TRAINING_CUTOFF = date(2025, 9, 1)
FORECAST_START = date(2025, 10, 1)


def predict_bad_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict unusable email risk per agency and stage, training on data before September 2025."""
    contacts = read_table(spark, data_dir, "contacts")
    return predictions.predict_bad_capture(
        contacts, TRAINING_CUTOFF, empty_store(spark)
    )


def predict_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict open probability per address from September 2025 on, training on earlier data."""
    contacts = read_table(spark, data_dir, "contacts")
    return predictions.predict_opens(contacts, TRAINING_CUTOFF, empty_store(spark))


def forecast_valid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual valid emails per agency for the first 4 weeks of October 2025."""
    return forecast.forecast_valid_emails(
        read_table(spark, data_dir, "contacts"), FORECAST_START
    )


def agency_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agencies into four segments by their empty, invalid and duplicate email rates."""
    return segments.cluster_agencies(read_table(spark, data_dir, "contacts"))


def guest_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each address to a guest with a model trained on names, domains, bookings and dates."""
    return guests.match_guests(
        read_table(spark, data_dir, "contacts"), empty_store(spark)
    )


def made_up_address_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each address's local part is keyboard noise."""
    return noise.score_addresses(read_table(spark, data_dir, "contacts"))


def guest_match_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise precision and recall of the guest model against manual reviews."""
    address_reviews = read_table(spark, data_dir, "address_reviews")
    return reviews.evaluate_guest_matches(
        guest_match_model(spark, data_dir), address_reviews
    )


def made_up_score_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each noise score threshold against manual reviews."""
    address_reviews = read_table(spark, data_dir, "address_reviews")
    return reviews.evaluate_noise_scores(
        made_up_address_score(spark, data_dir), address_reviews
    )
