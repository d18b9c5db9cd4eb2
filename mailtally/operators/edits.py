"""Find all pairs of strings at Damerau-Levenshtein distance 1 without a cross join.

An edit is an insertion, deletion, substitution or transposition of adjacent characters. The search
is exact and generates candidates in two steps:

1. Split each string into short pieces. An edit falls within one piece, so matching strings share
   its context: the prefix and suffix, hashed as ``surroundings``. Pieces whose context is unique,
   usually the majority, are dropped.
2. The edited pieces are equal after deleting at most one character from each. Every remaining piece
   therefore emits one hash per deletion, and only strings that share a hash are compared. Unless a
   context is very common, its pieces are co-located in one partition first, so unshared hashes are
   filtered out without being shuffled.

Deletion hashes cannot become hot keys. All strings that share one derive from the same string by a
single insertion, so their number depends on the alphabet rather than the table size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    reverse,
    sequence,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from mailtally.operators import joins
from mailtally.workspace import materialize, ensure_parallelism

PIECE_LENGTH = 8

# The length of the suffix after a piece is a multiple of this.
_TAIL_STEP = 4


def with_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique numeric ID, ``node``, so that shuffles can carry IDs instead of strings.

    The result is materialized to keep the IDs stable across later reads.
    """
    return materialize(df.withColumn("node", monotonically_increasing_id()))


def find_one_edit_pairs(nodes: DataFrame, text_col: str) -> DataFrame:
    """Return all pairs of rows one edit apart in ``text_col``, as structs ``a`` and ``b``.

    ``nodes`` must come from ``with_node_ids`` and be unique on ``text_col``. The strings must be
    ASCII, as addresses and domains are. ``a`` holds the string that sorts first.
    """
    pieces = materialize(
        _find_candidate_pieces(ensure_parallelism(nodes), col(text_col).cast("binary"))
    )
    keys = _candidate_deletion_keys(pieces)
    candidates = (
        keys.toDF("first", "key", "first_at")
        .join(keys.toDF("second", "key", "second_at").hint("shuffle_merge"), "key")
        .filter(col("first") < col("second"))
        .select(
            "first", "second", greatest("first_at", "second_at").alias("deleted_at")
        )
    )
    row = struct(*nodes.columns)
    left = col(f"one.{text_col}")
    right = col(f"other.{text_col}")
    is_one_edit = (levenshtein(left, right, 1) == 1) | (
        _transpose_adjacent(left, col("deleted_at")) == right
    )
    return (
        candidates.join(
            nodes.select(col("node").alias("first"), row.alias("one")), "first"
        )
        .join(nodes.select(col("node").alias("second"), row.alias("other")), "second")
        .filter(is_one_edit)
        .select(
            when(left < right, col("one")).otherwise(col("other")).alias("a"),
            when(left < right, col("other")).otherwise(col("one")).alias("b"),
        )
        .distinct()
    )


def _find_candidate_pieces(nodes: DataFrame, text: Column) -> DataFrame:
    """Return the pieces whose context occurs in multiple strings, with that count as ``texts``.

    Pieces overlap by at least one character to cover transpositions across a boundary. Each piece
    is extracted twice: for the string's own length, to have a character deleted, and for a string
    one character longer, to stay intact. The suffix length is rounded down, so the two usually
    coincide.
    """
    start = col("start")
    tail = col("tail")
    length = F.length(text)

    def tail_length(longer_length: Column) -> Column:
        remaining = greatest(longer_length - start - (PIECE_LENGTH + 1), lit(0))
        return remaining - remaining % _TAIL_STEP

    tail_lengths = sequence(
        tail_length(length), tail_length(length + 1), lit(_TAIL_STEP)
    )
    context_hash = xxhash64(substring(text, 1, start), substr(text, length - tail + 1))
    pieces = (
        nodes.withColumn("start", explode(sequence(lit(0), length, lit(PIECE_LENGTH))))
        .withColumn("tail", explode(tail_lengths))
        .select(
            "node",
            "start",
            substring(text, start + 1, length - start - tail).alias("piece"),
            context_hash.alias("surroundings"),
            (tail == tail_length(length)).alias("loses_one"),
        )
    )
    counts = pieces.groupBy("surroundings").agg(count("*").alias("texts"))
    # Materialize so the table's size is known: Spark broadcasts it if it is small, and otherwise
    # splits the skewed partitions of the join.
    shared = materialize(counts.filter(col("texts") > 1))
    candidates, _ = joins.split_by_bloom_filter(
        pieces, col("surroundings"), shared.select("surroundings")
    )
    return candidates.join(shared, "surroundings")


def _candidate_deletion_keys(pieces: DataFrame) -> DataFrame:
    """Return the deletion keys shared by multiple strings, plus all keys from hot contexts."""
    is_hot = col("texts") > joins.MAX_LOCAL_GROUP
    regular_pieces = pieces.filter(~is_hot)
    key_window = Window.partitionBy("key", "surroundings")
    shared_keys = (
        _deletion_keys(joins.repartition_by_key(regular_pieces, "surroundings"))
        .withColumn(
            "is_shared", F.min("node").over(key_window) < F.max("node").over(key_window)
        )
        .filter("is_shared")
    )
    hot_context_keys = _deletion_keys(pieces.filter(is_hot))
    return shared_keys.drop("is_shared").union(hot_context_keys).drop("surroundings")


def _deletion_keys(pieces: DataFrame) -> DataFrame:
    """Emit the ``node``, hash and position of each one-character deletion. Index 0 deletes nothing."""
    piece, index = col("piece"), col("index")
    max_index = when(col("loses_one"), least(F.length(piece), lit(PIECE_LENGTH + 1)))
    variant = concat(substring(piece, 1, index - 1), substr(piece, index + 1))
    return pieces.withColumn(
        "index", explode(sequence(lit(0), max_index.otherwise(0)))
    ).select(
        "surroundings",
        "node",
        xxhash64("surroundings", variant).alias("key"),
        (col("start") + index).alias("position"),
    )


def _transpose_adjacent(text: Column, position: Column) -> Column:
    """Swap the character at the 1-based ``position`` with the preceding one."""
    swapped = overlay(text, reverse(substring(text, position - 1, 2)), position - 1)
    return when(position > 1, swapped)
