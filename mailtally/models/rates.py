"""An event rate model for categorical features of any cardinality.

The log-odds are an intercept plus one effect per feature. Features are fitted sequentially, each to
the residual of the earlier ones, and every effect is shrunk towards zero using pseudocounts at the
expected rate. Effects are stored in tables and applied with joins, so a feature such as the address
itself can have billions of levels, more than a coefficient vector could hold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, ln

from mailtally.functions.numbers import or_zero, total
from mailtally.schemas import DOUBLE, TEXT, Table, schema_of
from mailtally.sources.store import Snapshot, SnapshotStore

_MAX_PROBABILITY = 1 - 1e-9


@dataclass(frozen=True)
class Feature:
    """A categorical feature: a non-null string column and its smoothing strength.

    ``prior_cases`` is the number of cases at which a level's observed rate gets half the weight.
    """

    column: str
    prior_cases: float


@dataclass(frozen=True)
class RateModel:
    """A fitted rate model backed by a snapshot."""

    snapshot: Snapshot

    @classmethod
    def load(cls, store: SnapshotStore) -> "RateModel":
        """Load the most recently saved model from a store."""
        return cls(store.current())

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``rate`` predicted from the feature columns. Unseen levels have no effect."""
        metadata = self.snapshot.notes
        df = df.withColumn("log_odds", log_odds(lit(metadata["base_rate"])))
        for column in metadata["features"]:
            df = _add_effects(df, self.snapshot.read(_effect_table(column)), column)
        return df.withColumn("rate", sigmoid(col("log_odds"))).drop("log_odds")


def fit_rate_model(
    counts: DataFrame, features: Sequence[Feature], store: SnapshotStore
) -> None:
    """Fit and save a model from feature columns, ``cases`` (trials) and ``hits`` (successes).

    The input is scanned once per feature, so it should be aggregated and materialized.
    """
    base_rate = counts.agg((total("hits") + 0.5) / (total("cases") + 1)).first()[0]
    counts = counts.withColumn("log_odds", log_odds(lit(base_rate)))
    draft = store.draft()
    for feature in features:
        table = _effect_table(feature.column)
        draft.write(table, _fit_effects(counts, feature))
        counts = _add_effects(counts, draft.read(table), feature.column)
    draft.publish(
        base_rate=base_rate, features=[feature.column for feature in features]
    )


def log_odds(probability: Column) -> Column:
    """Return the logit, clipping the probability so that 0 and 1 give finite values."""
    clipped = least(
        greatest(probability, lit(1 - _MAX_PROBABILITY)), lit(_MAX_PROBABILITY)
    )
    return -ln(1 / clipped - 1)


def sigmoid(logit: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-logit))


def _effect_table(column: str) -> Table:
    return Table(f"effects_{column}", schema_of(**{column: TEXT}, effect=DOUBLE))


def _fit_effects(counts: DataFrame, feature: Feature) -> DataFrame:
    cases = F.sum("cases")
    prior_cases = feature.prior_cases
    expected_rate = F.sum(col("cases") * sigmoid(col("log_odds"))) / cases
    smoothed_rate = (F.sum("hits") + expected_rate * prior_cases) / (
        cases + prior_cases
    )
    effect = log_odds(smoothed_rate) - log_odds(expected_rate)
    return counts.groupBy(feature.column).agg(effect.alias("effect"))


def _add_effects(df: DataFrame, effects: DataFrame, column: str) -> DataFrame:
    # The effects table is materialized, so its size is known: Spark broadcasts it if it is small,
    # and otherwise splits the skewed partitions of the join.
    return (
        df.join(effects, column, "left")
        .withColumn("log_odds", col("log_odds") + or_zero("effect"))
        .drop("effect")
    )
