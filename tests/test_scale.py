"""Scalability tests for query plans, pushdown and data skew."""

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from mailtally import catalog
from mailtally.analytics import agencies
from mailtally.cleanup.parties import high_degree_keys, filter_linkable_pairs
from mailtally.models.rates import Feature, RateModel, fit_rate_model
from mailtally.operators import edits, graph, joins
from mailtally.operators.contacts import flag_duplicates
from mailtally.operators.ranking import number_rows
from mailtally.operators.timeline import forward_fill
from mailtally.session import session_settings
from mailtally.workspace import materialize
from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan

QUERIES = catalog.all_queries()


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable auto-broadcast and partition coalescing so small inputs are planned as at scale."""
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        yield


def get_largest_partition_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.select("*", spark_partition_id().alias("task")).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.mark.parametrize(
    "name",
    [
        "metrics_daily",
        "flag_duplicate_rows",
        "range_report",
        "request_kpis",
        "request_top_lists",
        "default_range_kpis",
        "quality_cube",
        "agency_overlap",
        "shared_addresses",
        "rolling_unique_addresses",
        "domain_typos",
        "fill_missing_emails",
        "mistyped_address_pairs",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, odd_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
        "InPandas",
        "InArrow",
    ):
        assert operator not in plan


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("domains_daily", "ReadSchema: struct<email:string,created_at:timestamp_ntz>"),
        ("daily_total_rows", "ReadSchema: struct<created_at:timestamp_ntz>"),
        ("detail_slice", "GreaterThanOrEqual(created_at,2023-03-10)"),
        ("detail_slice", "LessThan(created_at,2024-11-21)"),
        ("email_history_page", "TakeOrderedAndProject"),
        ("audit_sample", "row_number(), 5, Partial"),
        ("request_top_lists", "row_number(), 20, Partial"),
    ],
)
def test_projections_filters_and_limits_are_pushed_down(spark, odd_dir, name, expected):
    assert expected in get_physical_plan(QUERIES[name](spark, odd_dir))


@pytest.mark.parametrize(
    "name",
    [
        "domain_typos",
        "agency_overlap",
        "repeat_gaps",
        "audit_sample",
        "request_top_lists",
    ],
)
def test_branches_share_one_scan(spark, odd_dir, name):
    result = QUERIES[name](spark, odd_dir)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert get_physical_plan(result).count("ReadSchema") == 1


@pytest.mark.parametrize(
    "hot", ["desk@a.ex", "d" * 3_000 + "@a.ex"], ids=["short", "long"]
)
def test_hot_address_and_null_keys_do_not_skew_partitions(spark, as_on_a_cluster, hot):
    email = f"CASE id % 3 WHEN 0 THEN '{hot}' WHEN 1 THEN concat('g', id DIV 6, '@a.ex') END"
    flagged = flag_duplicates(
        spark.range(0, 60_000, 1, 64).selectExpr(f"{email} AS email")
    )
    counts = flagged.groupBy("address_rows").count()
    assert_same_rows(counts, [(0, 20_000), (2, 20_000), (20_000, 20_000)])
    assert get_largest_partition_share(flagged) < 0.15


def test_high_degree_keys_are_dropped_by_broadcast_anti_join(spark, as_on_a_cluster):
    pairs = spark.range(0, 60_000, 1, 16).selectExpr(
        "IF(id % 4 = 0, 'desk@a.ex', concat('g', id, '@a.ex')) AS address",
        "CASE id % 4 WHEN 1 THEN 'WALKIN' WHEN 2 THEN '' ELSE string(id) END AS locator",
    )
    linkable = filter_linkable_pairs(pairs, high_degree_keys(pairs))
    assert_same_rows(
        linkable.select("locator"), [(str(n),) for n in range(3, 60_000, 4)]
    )
    assert get_largest_partition_share(linkable) < 0.1
    assert get_physical_plan(linkable).count("BroadcastHashJoin LeftAnti") == 2


def test_duplicate_rows_do_not_skew_as_of_join(spark, as_on_a_cluster):
    df = spark.range(0, 30_000, 1, 64).selectExpr(
        "'WALKIN' AS key",
        "IF(id = 0, 0, 1e10::BIGINT) AS instant",
        "IF(id = 0, 'found', NULL) AS value",
    )
    filled = forward_fill(df, ["key"], "value")
    assert_same_rows(filled.groupBy("value").count(), [("found", 29_999)])
    assert get_largest_partition_share(filled) < 0.3


@pytest.mark.parametrize(
    "name",
    [
        "fill_missing_emails",
        "stream_corrections",
        "flag_duplicate_rows",
        "agency_overlap",
    ],
)
def test_results_are_independent_of_hot_key_thresholds(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 2)
    monkeypatch.setattr(joins, "HOT_KEYS", 8)
    monkeypatch.setattr(agencies, "_TILE_SIDE", 3)
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), catalog.sql_definitions()[name], odd_dir
    )


def test_rows_are_numbered_across_many_partitions(spark, as_on_a_cluster):
    numbered = number_rows(spark.range(20_000).repartition(5), [desc("id")])
    assert_same_rows(numbered, [(20_000 - rank, rank) for rank in range(1, 20_001)])
    assert get_largest_partition_share(numbered) < 0.3


@pytest.fixture
def split_joins(spark, as_on_a_cluster):
    """Lower the AQE skew thresholds and yield a function that runs a query and counts skew joins."""

    def count_skew_joins(df):
        df.toArrow()
        return (
            get_physical_plan(df).partition("== Initial Plan ==")[0].count("skew=true")
        )

    with session_settings(
        spark,
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        },
    ):
        yield count_skew_joins


def test_connected_components_uses_skew_joins_for_hub_node(
    spark, split_joins, monkeypatch
):
    skew_join_counts = []

    def materialize_spy(df):
        skew_join_counts.append(split_joins(df))
        return materialize(df)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    edges = spark.range(1, 60_000, 1, 16).selectExpr(
        "IF(id % 2 = 0, 0, id - 2) AS a", "id AS b"
    )
    sizes = (
        graph.connected_components(edges.where("b % 40 != 1"))
        .groupBy("component")
        .count()
    )
    assert_same_rows(sizes.select("count").distinct(), [(20,), (30_000,)])
    assert skew_join_counts[:3] == [0, 2, 1]


def test_typo_search_uses_skew_join_for_dominant_domain(spark, split_joins):
    email = "concat(left(md5(string(id)), 8), IF(id % 4 = 0, concat('@', id, '.ex'), '@a.ex'))"
    nodes = edits.with_node_ids(
        spark.range(0, 40_000, 1, 16).selectExpr(f"{email} AS email")
    )
    assert (
        split_joins(edits._find_candidate_pieces(nodes, col("email").cast("binary")))
        == 1
    )


def test_model_scoring_uses_skew_join_for_hot_feature_level(spark, store, split_joins):
    level = "string(IF(id % 3 = 0, 0, id)) AS level"
    cells = spark.range(0, 60_000, 1, 16).selectExpr(
        level, "id + 1 AS cases", "id DIV 7 AS hits"
    )
    fit_rate_model(cells, [Feature("level", 5)], store)
    assert split_joins(RateModel.load(store).predict(cells)) == 1
