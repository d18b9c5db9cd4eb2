"""Evaluate the guest and noise models against clerks' manual address reviews.

Neither model is trained on these reviews. The labels contain errors, so even a perfect model would
not score 1.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    try_divide,
)

from mailtally.functions.numbers import total

SCORE_BANDS = 10


def get_latest_answers(reviews: DataFrame, label_col: str) -> DataFrame:
    """Return the latest ``label_col`` value per ``email``, ignoring undecided (null) reviews."""
    latest = max_by(label_col, struct("reviewed_on", "review_id")).alias(label_col)
    return reviews.filter(isnotnull(label_col)).groupBy("email").agg(latest)


def evaluate_guest_matches(guests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row of pairwise match counts, precision and recall over the reviewed addresses.

    Pairs are counted from group sizes, never enumerated. A ratio with a zero denominator is null.
    """

    def count_pairs(grouping_filter: Column) -> Column:
        return total(expr("count * (count - 1) DIV 2"), grouping_filter)

    reviewed = guests.join(get_latest_answers(reviews, "guest_no"), "email")
    by_label = isnotnull("guest_no")
    by_prediction = isnotnull("guest_id")
    return (
        reviewed.cube("guest_no", "guest_id")
        .count()
        .agg(
            total("count", ~by_label & ~by_prediction).alias("addresses"),
            count_pairs(by_label & ~by_prediction).alias("clerk_pairs"),
            count_pairs(by_prediction & ~by_label).alias("model_pairs"),
            count_pairs(by_label & by_prediction).alias("agreed_pairs"),
        )
        .withColumn("precision", try_divide("agreed_pairs", "model_pairs"))
        .withColumn("recall", try_divide("agreed_pairs", "clerk_pairs"))
    )


def evaluate_noise_scores(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count reviewed and noise addresses per ``made_up_score`` bucket of width 0.1.

    Precision and recall use each bucket's lower bound as the threshold.
    """
    bucket = least(floor(col("made_up_score") * SCORE_BANDS), lit(SCORE_BANDS - 1))
    cumulative_window = Window.orderBy(desc("min_score"))
    true_positives = F.sum("noise").over(cumulative_window)
    return (
        scores.join(get_latest_answers(reviews, "is_noise"), "email")
        .groupBy((bucket / SCORE_BANDS).alias("min_score"))
        .agg(count("*").alias("addresses"), count_if("is_noise").alias("noise"))
        .withColumn(
            "precision", true_positives / F.sum("addresses").over(cumulative_window)
        )
        .withColumn(
            "recall",
            try_divide(true_positives, F.sum("noise").over(Window.partitionBy())),
        )
    )
