"""Cluster addresses into travel parties: connected components over shared bookings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    max_by,
    size,
    struct,
    when,
)

from mailtally.operators.contacts import (
    MAX_PERSONAL_BOOKINGS,
    filter_with_booking,
    valid_rows,
)
from mailtally.operators.edits import with_node_ids
from mailtally.operators.graph import connected_components
from mailtally.operators.joins import with_group_totals, skew_anti_join
from mailtally.workspace import materialize

# A booking code with more addresses than this is a placeholder or a large group.
MAX_PARTY_ADDRESSES = 10


def guest_clusters(
    contacts: DataFrame,
    max_bookings: int = MAX_PERSONAL_BOOKINGS,
    max_addresses: int = MAX_PARTY_ADDRESSES,
) -> DataFrame:
    """Return each address with its cluster ID (the cluster's smallest address) and cluster size.

    Addresses with too many booking codes and codes with too many addresses produce no edges, since
    they would link unrelated guests. Such addresses form singleton clusters.
    """
    pairs = materialize(valid_rows(contacts).select("address", "locator").distinct())
    linkable = filter_linkable_pairs(
        pairs, high_degree_keys(pairs, max_bookings, max_addresses)
    )
    # High-degree keys are removed, so the collected lists and window partitions stay small.
    codes = collect_list("locator").alias("codes")
    guests = with_node_ids(linkable.groupBy(col("address").alias("email")).agg(codes))
    # Linking each address to one hub per booking yields the same components as linking all pairs.
    hub = max_by("node", struct("stays", "node")).over(Window.partitionBy("locator"))
    edges = (
        guests.select(
            "node", size("codes").alias("stays"), explode("codes").alias("locator")
        )
        .select(hub.alias("a"), col("node").alias("b"))
        .filter("a != b")
    )
    clusters = with_group_totals(
        guests.select("node", "email").join(connected_components(edges), "node"),
        "component",
        size="cluster_size",
        cluster_id=F.min("email"),
    )
    addresses = pairs.select(col("address").alias("email")).distinct()
    return addresses.join(clusters, "email", "left").select(
        "email",
        coalesce("cluster_id", "email").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def high_degree_keys(
    pairs: DataFrame,
    max_bookings: int = MAX_PERSONAL_BOOKINGS,
    max_addresses: int = MAX_PARTY_ADDRESSES,
) -> DataFrame:
    """Find addresses with too many booking codes and codes with too many addresses.

    ``pairs`` must be deduplicated. Each output row has either an ``address`` or a ``locator``, and
    the ``count`` of its pairs.
    """
    max_degree = when(isnull("locator"), max_bookings).otherwise(max_addresses)
    grouped = filter_with_booking(pairs).groupingSets(
        [["address"], ["locator"]], "address", "locator"
    )
    return materialize(grouped.count().filter(col("count") > max_degree))


def filter_linkable_pairs(pairs: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Keep pairs that have a booking code and whose address and code are not in ``hot_keys``."""
    pairs = filter_with_booking(pairs)
    for key in ("address", "locator"):
        pairs = skew_anti_join(
            pairs, hot_keys.select(key, "count").dropna(), key, weight="count"
        )
    return pairs
