"""Entity resolution for email addresses, so that guests can be counted instead of addresses.

There are no labelled pairs, so bookings act as weak labels: two addresses with similar names on the
same booking are one guest. Only some true matches share a booking, and different people with the
same name almost never do. The match rate of a stratum is therefore its shared-booking rate relative
to that of high-confidence pairs (positive-unlabelled learning; Elkan and Noto, KDD 2008).
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    datediff,
    exp,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    ln,
    log2,
    min_by,
    regexp_replace,
    struct,
    to_date,
    transform,
    unix_date,
    when,
    xxhash64,
)

from mailtally.cleanup.parties import high_degree_keys, filter_linkable_pairs
from mailtally.functions import emails
from mailtally.models.rates import sigmoid, log_odds
from mailtally.operators import joins
from mailtally.operators.contacts import valid_rows
from mailtally.operators.edits import find_one_edit_pairs, with_node_ids
from mailtally.operators.graph import connected_components
from mailtally.sources.store import SnapshotStore
from mailtally.workspace import materialize

# Low-cardinality features that compare the text of two addresses.
_STRATUM_COLUMNS = ["name", "digits", "domain", "name_length", "namesakes"]
_EVIDENCE_COLUMNS = [*_STRATUM_COLUMNS, "weeks_apart", "shares_booking"]

# Profile columns needed to compare a pair. Name, digits and domain are recomputed from the email.
_COMPARISON_COLUMNS = ["node", "email", "first_day", "bookings", "namesakes"]

# First-seen dates up to half this period apart are guaranteed to share a block.
_PERIOD_DAYS = 42

_PRIOR_PAIRS = 5
_MAX_PROBABILITY = 0.99


def match_guests(
    contacts: DataFrame, store: SnapshotStore, threshold: float = 0.5
) -> DataFrame:
    """Assign each address a ``guest_id``, which is the guest's smallest address.

    ``guest_addresses`` is the guest's address count. Role mailboxes and addresses on many bookings
    are flagged ``is_shared`` and excluded from matching. The fitted match probability for each
    feature combination is saved in the store as ``guest_model``.
    """
    profiles = _build_profiles(contacts)
    pairs = materialize(
        _compare_pairs(_candidate_pairs(profiles.filter(~col("is_shared")))).distinct()
    )
    model = store.replace("guest_model", _fit_match_probabilities(pairs))
    # Safe to broadcast: the model has one row per feature combination, regardless of pair count.
    match_patterns = broadcast(model.filter(col("probability") > threshold))
    edges = pairs.join(match_patterns, _EVIDENCE_COLUMNS, "left_semi")
    guests = joins.with_group_totals(
        profiles.select("node", "email").join(connected_components(edges), "node"),
        "component",
        size="guest_addresses",
        guest_id=F.min("email"),
    )
    return profiles.join(guests.drop("email"), "node", "left").select(
        "email",
        coalesce("guest_id", "email").alias("guest_id"),
        coalesce("guest_addresses", lit(1)).alias("guest_addresses"),
        "is_shared",
    )


def _build_profiles(contacts: DataFrame) -> DataFrame:
    """Build one row per address with its name, first-seen date and linkable bookings."""
    address_bookings = materialize(
        valid_rows(contacts)
        .groupBy("address", "locator")
        .agg(F.min(to_date("created_at")).alias("first_day"))
    )
    hot_keys = high_degree_keys(address_bookings)
    email = col("email")
    # Addresses with many bookings have no linkable pairs, so the collected lists stay small.
    bookings = (
        filter_linkable_pairs(address_bookings, hot_keys)
        .groupBy("address")
        .agg(collect_list("locator").alias("bookings"))
    )
    addresses = (
        address_bookings.groupBy("address")
        .agg(F.min("first_day").alias("first_day"))
        .join(bookings, "address", "left")
        .join(
            hot_keys.select("address", lit(True).alias("is_shared")), "address", "left"
        )
        .withColumnRenamed("address", "email")
        .withColumns(
            {
                "bookings": coalesce("bookings", array()),
                "is_shared": isnotnull("is_shared") | emails.is_role(email),
                "name": _name(email),
            }
        )
    )
    return with_node_ids(joins.with_group_totals(addresses, "name", size="namesakes"))


def _name(email: Column) -> Column:
    letters = regexp_replace(emails.untagged_local_part(email), "[^a-z]", "")
    return when(letters != "", letters).otherwise(emails.local_part(email))


def _digits(email: Column) -> Column:
    return regexp_replace(emails.untagged_local_part(email), "[^0-9]", "")


def _with_text_parts(profile: Column) -> Column:
    return (
        profile.withField("name", _name(profile.email))
        .withField("digits", _digits(profile.email))
        .withField("domain", emails.domain(profile.email))
    )


def _candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Generate pairs of profiles ``a`` and ``b`` that have the same name or are one edit apart.

    Blocking avoids pairing all profiles with the same name: they are blocked on every other
    attribute they can share, and each is compared with the first in its block. Exact keys miss near
    matches, which are found by overlapping date blocks and one-edit pairs, including domain edits.

    No block spans multiple names, so blocks are built locally after partitioning by name. Only very
    common names need their blocks shuffled. A pair is returned once for each way it is found.
    """
    column_sets = [[], ["digits"], ["domain"], ["digits", "domain"]]
    day = unix_date("first_day")
    periods = [[lit(shift), floor(day / _PERIOD_DAYS + shift)] for shift in (0.0, 0.5)]
    keys = [
        xxhash64("name", *cols, *period)
        for cols in column_sets
        for period in [[], *periods]
    ]
    blocking_keys = concat(
        array(*keys),
        transform("bookings", lambda booking: xxhash64("name", booking)),
    )

    def explode_blocks(df: DataFrame) -> DataFrame:
        parts = {"digits": _digits(col("email")), "domain": emails.domain(col("email"))}
        return df.withColumns(parts).select(
            "name",
            struct(*_COMPARISON_COLUMNS).alias("b"),
            explode(blocking_keys).alias("block"),
        )

    rare = profiles.filter(col("namesakes").between(2, joins.MAX_LOCAL_GROUP))
    common = profiles.filter(col("namesakes") > joins.MAX_LOCAL_GROUP)
    anchor = min_by("b", "b.email")
    partitioned = explode_blocks(joins.repartition_by_key(rare, "name"))
    local_pairs = partitioned.withColumn(
        "a", anchor.over(Window.partitionBy("block", "name"))
    )
    shuffled_pairs = joins.with_group_totals(
        explode_blocks(common), "block", size="size", a=anchor
    )
    same_name = (
        joins.union_all([local_pairs, shuffled_pairs])
        .filter(col("a.email") != col("b.email"))
        .select("a", "b")
    )
    return same_name.union(
        find_one_edit_pairs(profiles.select(_COMPARISON_COLUMNS), "email")
    )


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    a, b = col("a"), col("b")
    # Relatives often differ only by their initial, so that edit gets its own category.
    name = (
        when(a["name"] == b["name"], "same")
        .when(F.ascii(a["name"]) == F.ascii(b["name"]), "slip")
        .otherwise("initial")
    )
    digits = (
        when(a.digits != b.digits, "differ")
        .when(a.digits == "", "none")
        .otherwise("same")
    )
    domain = (
        when(a.domain == b.domain, "same")
        .when(levenshtein(a.domain, b.domain, 2) > 0, "near")
        .otherwise("other")
    )
    weeks_apart = F.abs(datediff(a.first_day, b.first_day)) / 7
    return pairs.withColumns(
        {"a": _with_text_parts(a), "b": _with_text_parts(b)}
    ).select(
        a.node.alias("a"),
        b.node.alias("b"),
        name.alias("name"),
        digits.alias("digits"),
        domain.alias("domain"),
        least(floor(length(a["name"]) / 4), lit(3)).alias("name_length"),
        _log_bucket(greatest(a.namesakes, b.namesakes)).alias("namesakes"),
        _log_bucket(weeks_apart).alias("weeks_apart"),
        arrays_overlap(a.bookings, b.bookings).alias("shares_booking"),
    )


def _log_bucket(value: Column) -> Column:
    """Bucket a value on a base-4 log scale: 0 below 3, 1 below 15 and so on; -1 for null."""
    return coalesce(floor(log2(value + 1) / 2), lit(-1))


def _fit_match_probabilities(pairs: DataFrame) -> DataFrame:
    """Estimate the match ``probability`` for each feature combination.

    After the first aggregation there is one row per combination, so all windows are tiny.
    """
    count = col("count")
    shares_booking = col("shares_booking")
    all_rows = Window.partitionBy()
    stratum = Window.partitionBy(_STRATUM_COLUMNS)

    def shared_booking_rate(
        condition: Column, window: WindowSpec, prior: Column
    ) -> Column:
        num_shared = F.sum(when(condition & shares_booking, count).otherwise(0)).over(
            window
        )
        num_pairs = F.sum(when(condition, count).otherwise(0)).over(window)
        return (num_shared + prior * _PRIOR_PAIRS) / (num_pairs + _PRIOR_PAIRS)

    def date_gap_likelihood(weight: Column) -> Column:
        weighted_count = F.sum(when(shares_booking, 0).otherwise(count * weight))
        gap_count = weighted_count.over(Window.partitionBy("weeks_apart"))
        return (gap_count + 1) / (weighted_count.over(all_rows) + _PRIOR_PAIRS)

    is_confident = expr("name = 'same' AND digits != 'differ' AND domain != 'other'")
    # Estimated fraction of true matches among a stratum's pairs that share no booking.
    match_rate = least(
        exp(log_odds(col("kind_rate")) - log_odds(col("true_rate"))),
        lit(_MAX_PROBABILITY),
    )
    match_prior = col("true_share")
    date_log_ratio = ln(
        date_gap_likelihood(match_prior) / date_gap_likelihood(1 - match_prior)
    )
    posterior = sigmoid(log_odds(match_prior) + date_log_ratio)
    probability = when(shares_booking, _MAX_PROBABILITY).otherwise(posterior)
    return (
        pairs.groupBy(_EVIDENCE_COLUMNS)
        .count()
        .withColumn("true_rate", shared_booking_rate(is_confident, all_rows, lit(0.5)))
        .withColumn(
            "kind_rate", shared_booking_rate(lit(True), stratum, col("true_rate") / 2)
        )
        .withColumn(
            "true_share", when(is_confident, _MAX_PROBABILITY).otherwise(match_rate)
        )
        .select(
            *_EVIDENCE_COLUMNS, count.alias("pairs"), probability.alias("probability")
        )
    )
