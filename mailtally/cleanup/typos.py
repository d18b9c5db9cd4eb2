"""Detect typos in domains and addresses by edit distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    levenshtein,
    struct,
    when,
)

from mailtally.functions import emails
from mailtally.functions.numbers import or_zero
from mailtally.operators.contacts import valid_rows
from mailtally.operators.edits import find_one_edit_pairs, with_node_ids
from mailtally.operators.graph import connected_components, resolve_roots
from mailtally.operators.joins import with_group_totals
from mailtally.operators.metrics import email_counts
from mailtally.operators.ranking import top_rows


def domain_typos(
    contacts: DataFrame, top_n: int = 10, max_distance: int = 2
) -> DataFrame:
    """Find domains within ``max_distance`` edits of a top domain and suggest the closest match."""
    domains = (
        email_counts(contacts)
        .groupBy(emails.domain(col("email")).alias("domain"))
        .agg(F.sum("occurrences").alias("valid_rows"), count("*").alias("addresses"))
    )
    sort_key = struct(-col("valid_rows"), "domain")
    top_domains = top_rows(domains, top_n, "valid_rows", "domain").agg(
        collect_list(sort_key)
    )
    # levenshtein returns -1 above the threshold. Top domains match themselves at distance 0 and
    # are removed by the final filter.
    return (
        domains.withColumn("leaders", top_domains.scalar())
        .withColumn("leader", explode_outer("leaders"))
        .withColumn("distance", levenshtein("domain", "leader.domain", max_distance))
        .filter(col("distance") >= 0)
        .groupBy("domain", "valid_rows", "addresses")
        .agg(F.min(struct("distance", "leader")).alias("nearest"))
        .withColumn("suggested_domain", col("nearest.leader.domain"))
        .withColumn("distance", col("nearest.distance"))
        .filter(col("distance") > 0)
        .drop("nearest")
    )


def mistyped_pairs(contacts: DataFrame) -> DataFrame:
    """Return all address pairs at edit distance 1, with each address's valid row count."""
    return find_one_edit_pairs(with_node_ids(email_counts(contacts)), "email").select(
        col("a.email").alias("email_a"),
        col("b.email").alias("email_b"),
        col("a.occurrences").alias("rows_a"),
        col("b.occurrences").alias("rows_b"),
    )


def spelling_clusters(contacts: DataFrame) -> DataFrame:
    """Cluster addresses connected by single edits; the most frequent spelling is canonical."""
    addresses = with_node_ids(email_counts(contacts))
    edges = find_one_edit_pairs(addresses, "email").select(
        col("a.node").alias("a"), col("b.node").alias("b")
    )
    clusters = with_group_totals(
        addresses.join(connected_components(edges), "node"),
        "component",
        size="cluster_size",
        canonical_email=F.min(struct(-col("occurrences"), "email"))["email"],
        cluster_rows=F.sum("occurrences"),
    )
    return clusters.select("email", "canonical_email", "cluster_size", "cluster_rows")


def domain_correction_chains(contacts: DataFrame) -> DataFrame:
    """Resolve each domain to a root via more frequent one-edit neighbours and sum rows by root."""
    counts = valid_rows(contacts).groupBy("domain").agg(count("*").alias("valid_rows"))
    domains = with_node_ids(counts)
    a_is_rarer = col("a.valid_rows") < col("b.valid_rows")
    parents = (
        find_one_edit_pairs(domains, "domain")
        .filter(col("a.valid_rows") != col("b.valid_rows"))
        .select(
            when(a_is_rarer, col("a.domain")).otherwise(col("b.domain")).alias("node"),
            when(a_is_rarer, col("b")).otherwise(col("a")).alias("commoner"),
        )
        .groupBy("node")
        .agg(
            F.min(struct(-col("commoner.valid_rows"), "commoner.domain")).alias("best")
        )
        .select("node", col("best.domain").alias("parent"))
    )
    chains = resolve_roots(parents).withColumnRenamed("node", "domain")
    resolved = domains.join(chains, "domain", "left").select(
        "domain",
        "valid_rows",
        col("parent").alias("parent_domain"),
        coalesce("root", "domain").alias("root_domain"),
        or_zero("hops").alias("hops"),
    )
    totals = with_group_totals(
        resolved, "root_domain", size="size", root_rows=F.sum("valid_rows")
    )
    return totals.drop("size")
