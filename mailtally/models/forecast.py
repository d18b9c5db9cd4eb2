"""Forecasts of each agency's daily number of valid emails.

The baseline is the agency's recent daily mean, with two learned adjustments. If the latest days
show a significant level shift, e.g. after growth, inactivity or a bulk import, the level moves
partway towards them. Day-of-week seasonality is then applied, estimated from the agency's full
history and shrunk towards the pooled pattern of all agencies. No rows are clipped or dropped.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    sort_array,
    when,
)

from mailtally.functions import emails
from mailtally.functions.numbers import or_zero, total
from mailtally.operators.contacts import with_metric_date
from mailtally.operators.joins import join_null_safe
from mailtally.workspace import materialize

LEVEL_DAYS = 56

# The threshold for a level shift, in standard errors, and the maximum fraction of it to apply.
SHIFT_STANDARD_ERRORS = 3
SHIFT_WEIGHT = 0.7

# Approximate day-to-day variation as a fraction of the level, in excess of Poisson noise.
DAY_VARIATION = 0.3

# Prior weight of the pooled weekday pattern, equivalent to this many of an agency's own rows.
WEEKDAY_PRIOR_ROWS = 300

_WEEKDAYS = range(7)


def forecast_valid_emails(
    contacts: DataFrame, start: date, horizon: int = 28, level_days: int = LEVEL_DAYS
) -> DataFrame:
    """Return the daily ``forecast`` and ``actual`` valid email counts per agency from ``start``.

    Only rows before ``start`` are used for fitting. Agencies with no such rows get no forecast.
    """
    daily_counts = materialize(
        with_metric_date(contacts.filter(emails.is_valid(col("email"))))
        .groupBy("agency", "metric_date")
        .agg(count("*").alias("actual"))
    )
    past = daily_counts.withColumn("age", datediff(lit(start), "metric_date")).filter(
        "age > 0"
    )
    forecasts = (
        _with_weekday_factors(_agency_baselines(past, level_days))
        .withColumn("ahead", explode(lit(list(range(horizon)))))
        .select(
            "agency",
            date_add(lit(start), col("ahead")).alias("metric_date"),
            (_estimate_level() * col("factors")[col("ahead") % 7]).alias("forecast"),
        )
    )
    return join_null_safe(
        forecasts, daily_counts, ["agency", "metric_date"], "left"
    ).select("agency", "metric_date", or_zero("actual").alias("actual"), "forecast")


def _agency_baselines(df: DataFrame, level_days: int) -> DataFrame:
    """Compute each agency's daily ``mean``, ``latest`` week's median and ``weekdays`` counts.

    Daily counts are overdispersed, so each extra row in a week adds less information about
    seasonality. Rows are downweighted to their effective sample size so no single week dominates.
    """
    age = col("age")
    week_rows = F.sum("actual").over(Window.partitionBy("agency", floor((age - 1) / 7)))
    weighted = df.withColumn(
        "evidence", col("actual") / (1 + week_rows * DAY_VARIATION**2 / 7)
    )
    last_week = array(*(total("actual", age == day + 1) for day in _WEEKDAYS))
    weekdays = array(
        *(total("evidence", pmod(-age, lit(7)) == day) for day in _WEEKDAYS)
    )
    return weighted.groupBy("agency").agg(
        (total("actual", age <= level_days) / level_days).alias("mean"),
        sort_array(last_week)[3].alias("latest"),
        weekdays.alias("weekdays"),
    )


def _with_weekday_factors(baselines: DataFrame) -> DataFrame:
    counts = [col("weekdays")[day] for day in _WEEKDAYS]
    pooled = [
        n + WEEKDAY_PRIOR_ROWS / 7 for n in baselines.agg(*map(total, counts)).first()
    ]
    smoothed = [
        counts[day] + WEEKDAY_PRIOR_ROWS * pooled[day] / sum(pooled)
        for day in _WEEKDAYS
    ]
    mean_count = (sum(counts) + WEEKDAY_PRIOR_ROWS) / 7
    return baselines.withColumn("factors", array(*(n / mean_count for n in smoothed)))


def _estimate_level() -> Column:
    """Shift the mean towards the latest median, discounting the part of the gap due to noise."""
    mean = col("mean")
    gap = col("latest") - mean
    # The variance of a seven-day median is just over a fifth of that of a single day.
    threshold = (
        SHIFT_STANDARD_ERRORS**2 * 0.21 * (mean + (DAY_VARIATION * mean) ** 2 / 2 + 0.5)
    )
    return mean + when(
        gap**2 > threshold, SHIFT_WEIGHT * (gap - threshold / gap)
    ).otherwise(0)
