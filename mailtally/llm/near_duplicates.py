"""Near-duplicate document detection using MinHash LSH and connected components.

1. Documents with identical shingle sets are linked to the one with the smallest id, and only that
   one is processed further.
2. Signatures are split into bands, and documents with a matching band share a bucket.
3. Each bucket member is compared with the bucket's most central one. This resolves a group of near
   duplicates in about one comparison per document. The resulting components are called stars.
4. Bucket members in different stars may still be similar. Small buckets generate these pairs with
   a self-join. Large buckets go through an exact filter (``crowds``), and groups that remain large
   are compared in bounded ``blocks``, without materializing their pairs.
5. Every candidate pair is filtered on signatures and then verified on its full shingle sets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from mailtally.llm.batches import select_id_and_text
from mailtally.llm.components import connected_components
from mailtally.llm.crowds import candidate_pairs
from mailtally.llm.groups import prepare_join_keys, with_group_aggregates
from mailtally.llm.minhash import MinHashSettings, verify_pairs, compute_sketches
from mailtally.workspace import materialize, materialize_and_clean_up

# Maximum bucket size for generating candidate pairs with a self-join.
SMALL_BUCKET = 16


def duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace, and A to Z are lowercased. ``component_id`` is the smallest
    id in a connected component of similar documents, and ``kept`` flags that document.

    Text that is null or has no words has no shingles and no edges. Rows sharing an id are treated
    as one document, with the edges of all its texts. A row with a null id cannot be linked: it has
    a null component and is kept. Other columns are ignored, and empty input returns no rows.
    """
    return materialize_and_clean_up(
        lambda: _assign_groups(select_id_and_text(docs), settings)
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one document per near-duplicate group, preserving all columns.

    If several rows share a kept id, the one whose text sorts last is retained. Rows with a null id
    are always retained.
    """
    duplicate_ids = materialize_and_clean_up(
        lambda: _assign_groups(select_id_and_text(docs), settings)
        .groupBy("doc_id", "kept")
        .count()
        .filter("doc_id IS NOT NULL AND (count > 1 OR NOT kept)")
    )
    unique_docs = docs.join(
        prepare_join_keys(duplicate_ids.select("doc_id")), "doc_id", "anti"
    )
    repeated_id_docs = docs.join(
        prepare_join_keys(duplicate_ids.filter("kept").select("doc_id")),
        "doc_id",
        "semi",
    )
    max_text_row = max_by(struct("*"), struct("text")).alias("row")
    deduplicated = repeated_id_docs.groupBy("doc_id").agg(max_text_row).select("row.*")
    return docs.limit(0).unionByName(unique_docs).unionByName(deduplicated)


def _assign_groups(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    sketches = materialize(compute_sketches(docs, settings))
    valid_sketches = sketches.filter("size > 0 AND doc_id IS NOT NULL")
    exact_edges = materialize(_exact_duplicate_edges(valid_sketches))
    duplicate_keys = prepare_join_keys(
        exact_edges.select(col("a").alias("doc_id"), xxhash64("digest").alias("set"))
    )
    distinct = valid_sketches.withColumn("set", xxhash64("digest")).join(
        duplicate_keys, duplicate_keys.columns, "anti"
    )
    edges = exact_edges.select("a", "b").union(
        _near_duplicate_edges(docs, distinct, settings)
    )
    component = coalesce("root", "doc_id")
    return sketches.join(
        connected_components(edges).toDF("doc_id", "root"), "doc_id", "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    """Return an edge from each duplicate ``a`` to the smallest id ``b`` with the same ``digest``."""
    digests = sketches.select("digest", col("doc_id").alias("a"))
    grouped = with_group_aggregates(
        digests, "digest", "a", col("size") > 1, size=count("*"), b=F.min("a")
    )
    return grouped.filter("a != b").drop("size")


def _near_duplicate_edges(
    docs: DataFrame, sketches: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect all similar documents that share a bucket."""
    members = materialize(_bucket_members(sketches, settings))
    candidate_ids = prepare_join_keys(members.select("doc_id"))
    signatures = materialize(
        sketches.select("doc_id", "size", "signature").join(
            candidate_ids, "doc_id", "semi"
        )
    )
    texts = materialize(docs.dropna().join(candidate_ids, "doc_id", "semi").distinct())

    def verify_candidates(pairs: DataFrame) -> DataFrame:
        likely_pairs = _join_pair_columns(pairs.distinct(), signatures).filter(
            _signatures_agree(settings)
        )
        return verify_pairs(
            _join_pair_columns(likely_pairs.select("a", "b"), texts), settings
        )

    centre = max_by("doc_id", struct("weight", "doc_id"))
    centre_pairs = with_group_aggregates(members, "bucket", "doc_id", b=centre).filter(
        "doc_id != b"
    )
    centre_pairs = materialize(centre_pairs.withColumnRenamed("doc_id", "a"))
    stars = connected_components(verify_candidates(centre_pairs.select("a", "b"))).toDF(
        "a", "star"
    )

    unresolved = materialize(_unresolved_members(centre_pairs, stars))
    small_buckets = unresolved.filter(col("members") <= SMALL_BUCKET).select(
        "bucket", "a", "star"
    )
    small_bucket_pairs = small_buckets.join(
        small_buckets.toDF("bucket", "b", "other"), "bucket"
    ).filter("star < other")
    large_bucket_docs = unresolved.filter(col("members") > SMALL_BUCKET)
    large_bucket_docs = large_bucket_docs.select(
        col("a").alias("doc_id"), "star"
    ).distinct()
    large_bucket_docs = with_group_aggregates(
        large_bucket_docs, "star", "doc_id", weight=count("*")
    ).join(texts, "doc_id")
    large_bucket_pairs = candidate_pairs(materialize(large_bucket_docs), settings)
    return verify_candidates(
        small_bucket_pairs.select("a", "b").union(large_bucket_pairs)
    ).union(stars)


def _bucket_members(sketches: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the members of shared LSH buckets. ``weight`` sums a document's bucket sizes."""
    band_rows = settings.band_rows
    buckets = transform(
        sequence(lit(0), lit(settings.bands - 1)),
        lambda band: xxhash64(
            band, *(col("signature")[band * band_rows + i] for i in range(band_rows))
        ),
    )
    banded = sketches.select("doc_id", explode(buckets).alias("bucket"))
    shared = with_group_aggregates(
        banded, "bucket", "doc_id", col("members") > 1, members=count("*")
    )
    weight = F.sum("members").over(Window.partitionBy("doc_id"))
    return shared.distinct().withColumn("weight", weight)


def _unresolved_members(centre_pairs: DataFrame, stars: DataFrame) -> DataFrame:
    """Return each bucket's non-centre members if they span more than one star."""
    labelled = (
        centre_pairs.filter("members > 2")
        .join(stars, "a", "left")
        .select("bucket", "members", "a", coalesce("star", "a").alias("star"))
    )
    is_mixed = F.min("star") != F.max("star")
    return with_group_aggregates(
        labelled, "bucket", "a", col("is_mixed"), is_mixed=is_mixed
    )


def _join_pair_columns(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Join ``table`` to both sides of each pair. Adaptive query execution handles skew on ``b``."""
    for side in ("a", "b"):
        renamed = table.toDF(side, *(f"{name}_{side}" for name in table.columns[1:]))
        pairs = pairs.join(renamed, side)
    return pairs


def _signatures_agree(settings: MinHashSettings) -> Column:
    sizes = col("size_a"), col("size_b")
    matching_hashes = F.filter(
        "signature_a", lambda value, i: value == col("signature_b")[i]
    )
    return settings.reached(least(*sizes), *sizes) & (
        size(matching_hashes) >= settings.least_agreement
    )
