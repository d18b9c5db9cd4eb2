"""Detect email local parts that are keyboard noise typed to get past a form.

Each local part is scored under two models. The *name* model is a character trigram model trained on
the distinct addresses. The *noise* model assumes either nearby keys or uniformly random keys. The
model with the lower negative log-likelihood, in bits, is favoured. A typo in a real name raises the
cost at only one position, so it is still classified as a name.
"""

import json
import math
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    from_json,
    least,
    lit,
    log2,
    position,
    regexp_replace,
    sequence,
    substring,
    trim,
    when,
)

from mailtally.functions import emails
from mailtally.models.rates import sigmoid, log_odds
from mailtally.operators.metrics import email_counts
from mailtally.workspace import materialize, ensure_parallelism

# The letter keys of a QWERTY keyboard, row by row.
KEYBOARD_ROWS = ("qwertyuiop", "asdfghjkl", "zxcvbnm")

# Prior probability that an address is noise.
PRIOR_NOISE_SHARE = 0.01

# A space represents the start or end of a local part, or any run of non-letter characters.
_ALPHABET = " " + ascii_lowercase
_RANDOM_KEY_BITS = math.log2(len(_ALPHABET))
_HAND_WIDTH = 4
_BREAK_PROBABILITY = 0.1
_SLIP_PROBABILITY = 0.05
_BACKOFF_PSEUDOCOUNT = 10


def score_addresses(contacts: DataFrame) -> DataFrame:
    """Return each address with ``made_up_score``, the probability that its local part is noise.

    ``bits_per_letter`` is its cross-entropy under the trigram model (higher is more unusual), and
    ``is_suspect`` flags scores above 0.5.
    """
    local_part = trim(
        regexp_replace(emails.untagged_local_part(col("email")), "[^a-z]+", " ")
    )
    # Exclude names typed on a single keyboard row from training so the model does not learn noise.
    single_row_pattern = "|".join(rf"\A[{row} ]*\z" for row in KEYBOARD_ROWS)
    names = email_counts(contacts).withColumn("name", local_part)
    names = materialize(
        names.withColumn("teaches", ~col("name").rlike(single_row_pattern))
    )
    trigrams = _extract_trigrams(ensure_parallelism(names))

    model = _fit_trigrams(trigrams).withColumn(
        "nearby_bits", _keyboard_adjacency_bits(col("gram"))
    )
    name_bits = when(col("teaches"), col("bits_if_own")).otherwise(col("bits"))
    noise_bits = least(F.sum("nearby_bits"), count("*") * _RANDOM_KEY_BITS)
    logit = (F.sum(name_bits) - noise_bits) * math.log(2) + log_odds(
        lit(PRIOR_NOISE_SHARE)
    )
    # Safe to broadcast: the alphabet limits the model to 27^3 rows.
    return (
        trigrams.join(broadcast(model), "gram")
        .groupBy("email", "occurrences")
        .agg(
            avg(name_bits).alias("bits_per_letter"),
            sigmoid(logit).alias("made_up_score"),
        )
        .withColumn("is_suspect", col("made_up_score") > 0.5)
    )


def _extract_trigrams(names: DataFrame) -> DataFrame:
    """Explode each padded name into trigrams: one per character and one for the end marker."""
    return (
        names.withColumn("padded", concat(lit("  "), "name", lit(" ")).cast("binary"))
        .withColumn("start", explode(sequence(lit(1), F.length("name") + 1)))
        .withColumn("gram", substring("padded", col("start"), 3).cast("string"))
    )


def _keyboard_adjacency_bits(trigram: Column) -> Column:
    """Return the cost in bits of a trigram's last character under the keyboard adjacency model."""
    key_positions = {
        key: (y, x) for y, row in enumerate(KEYBOARD_ROWS) for x, key in enumerate(row)
    }

    def transition_weight(previous: str, key: str) -> float:
        if previous == " ":
            return 1.0
        row_dist, col_dist = (
            abs(a - b) for a, b in zip(key_positions[previous], key_positions[key])
        )
        return 0.02 + 0.1**row_dist * (col_dist <= _HAND_WIDTH)

    cost_matrix = []
    for previous in _ALPHABET:
        weights = [transition_weight(previous, key) for key in ascii_lowercase]
        probs = [
            _BREAK_PROBABILITY,
            *((1 - _BREAK_PROBABILITY) * w / sum(weights) for w in weights),
        ]
        cost_matrix.append([-math.log2(p) for p in probs])

    costs = from_json(lit(json.dumps(cost_matrix)), "array<array<double>>")
    prev_index, last_index = (
        position(substring(trigram, pos, 1), lit(_ALPHABET)) for pos in (2, 3)
    )
    return element_at(element_at(costs, prev_index), last_index)


def _fit_trigrams(trigrams: DataFrame) -> DataFrame:
    """Estimate the cost in ``bits`` of each trigram's last character, with backoff to bigrams.

    ``bits_if_own`` is the leave-one-out estimate, so a training name does not bias its own score.
    """

    def ngram_count(start: int, length: int) -> Column:
        return F.sum("count").over(Window.partitionBy(substring("gram", start, length)))

    def estimate_bits(held_out: int) -> Column:
        estimate = lit(1 / len(_ALPHABET))
        for count_col, context_col in (("pair", "letter"), ("count", "lead_in")):
            denominator = col(context_col) + (_BACKOFF_PSEUDOCOUNT - held_out)
            estimate = (
                col(count_col) - held_out + estimate * _BACKOFF_PSEUDOCOUNT
            ) / denominator
        return -log2(
            estimate * (1 - _SLIP_PROBABILITY) + _SLIP_PROBABILITY / len(_ALPHABET)
        )

    return (
        trigrams.groupBy("gram")
        .agg(count_if("teaches").alias("count"))
        .withColumns(
            {
                "lead_in": ngram_count(1, 2),
                "pair": ngram_count(2, 2),
                "letter": ngram_count(2, 1),
            }
        )
        .select(
            "gram",
            estimate_bits(held_out=0).alias("bits"),
            estimate_bits(held_out=1).alias("bits_if_own"),
        )
    )
