"""Agency-level email quality metrics and cross-agency comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    explode,
    get,
    grouping_id,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    trunc,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from mailtally.functions import emails
from mailtally.functions.numbers import or_zero, percent, total
from mailtally.operators.contacts import (
    BOOKING,
    filter_with_booking,
    classify,
    with_metric_date,
    valid_rows,
)
from mailtally.operators.joins import union_all
from mailtally.operators.metrics import class_counts, kpi_aggregates

CUBE_DIMENSIONS = ("agency", "destination", "activation")

# Maximum number of agencies per chunk when generating an address's agency pairs.
_TILE_SIDE = 64


def monthly_scorecard(contacts: DataFrame) -> DataFrame:
    """Compute monthly KPIs per agency, with the previous month's and the overall valid rate."""
    with_month = with_metric_date(contacts).withColumn(
        "month_start", trunc("metric_date", "month")
    )
    monthly_kpis = (
        class_counts(with_month, "agency", "month_start")
        .groupBy("agency", "month_start")
        .agg(*kpi_aggregates())
        .withColumn("valid_pct", percent("valid", "with_email"))
        .withColumn("unique_pct", percent("unique_valid", "total"))
    )
    agency_window = Window.partitionBy("agency").orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(agency_window), 1) == col(
        "month_start"
    )
    month_window = Window.partitionBy("month_start")
    return monthly_kpis.withColumns(
        {
            "previous_valid_pct": when(
                is_consecutive, lag("valid_pct").over(agency_window)
            ),
            "overall_valid_pct": percent(
                F.sum("valid").over(month_window),
                F.sum("with_email").over(month_window),
            ),
        }
    )


def valid_share_shift(contacts: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in the overall valid rate by agency.

    ``quality_points`` is the rate effect, caused by a change in the agency's own valid rate.
    ``mix_points`` is the mix effect: the change in its share of rows, scaled by how far its rate is
    from the overall rate. Summed over agencies, the two equal the month's change in percentage
    points. Months with no data for the preceding month are excluded.
    """
    monthly_counts = (
        with_metric_date(contacts)
        .groupBy("agency", trunc("metric_date", "month").alias("month"))
        .agg(
            count("*").alias("size"),
            count_if(emails.is_valid(col("email"))).alias("valid"),
        )
    )
    # Emit each month twice: as the current period and as the next month's baseline.
    count_exprs = {
        f"{name}_{period}": total(name, col("ahead") == offset)
        for name in ("size", "valid")
        for offset, period in enumerate(["now", "before"])
    }
    month_window = Window.partitionBy("month_start")
    month_pairs = (
        monthly_counts.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(add_months("month", col("ahead")).alias("month_start"), "agency")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .withColumns(
            {f"all_{name}": F.sum(name).over(month_window) for name in count_exprs}
        )
        .filter((col("all_size_now") > 0) & (col("all_size_before") > 0))
    )
    rate, prev_rate = (
        try_divide(f"valid_{t}", f"size_{t}") * 100 for t in ("now", "before")
    )
    weight, prev_weight = (
        try_divide(f"size_{t}", f"all_size_{t}") for t in ("now", "before")
    )
    rate_vs_overall = coalesce(prev_rate, rate) - percent(
        "all_valid_before", "all_size_before"
    )
    return month_pairs.select(
        "month_start",
        "agency",
        or_zero(weight * (rate - prev_rate)).alias("quality_points"),
        ((weight - prev_weight) * rate_vs_overall).alias("mix_points"),
    )


def quality_alerts(
    contacts: DataFrame, baseline_days: int = 28, factor: int = 2, min_bad_rows: int = 3
) -> DataFrame:
    """Return the days when an agency's unusable-email rate exceeded ``factor`` times its baseline.

    The baseline is the rate over the preceding ``baseline_days`` calendar days. Rates are compared
    by cross-multiplying decimals to avoid precision loss and overflow.
    """
    daily_counts = (
        with_metric_date(contacts)
        .groupBy("agency", "metric_date")
        .agg(
            count("*").alias("total_rows"),
            count_if(~emails.is_valid(col("email"))).alias("bad_rows"),
        )
    )
    agency_window = Window.partitionBy("agency").orderBy(unix_date("metric_date"))
    baseline_window = agency_window.rangeBetween(-baseline_days, -1)
    with_baseline = daily_counts.withColumns(
        {
            "base_rows": F.sum("total_rows").over(baseline_window),
            "base_bad_rows": F.sum("bad_rows").over(baseline_window),
        }
    )
    is_spike = (
        _decimal_product("bad_rows", "base_rows")
        > _decimal_product("base_bad_rows", "total_rows") * factor
    )
    return with_baseline.filter((col("bad_rows") >= min_bad_rows) & is_spike)


def _decimal_product(left: str, right: str) -> Column:
    return col(left).cast("decimal(18,0)") * col(right).cast("decimal(18,0)")


def quality_cube(contacts: DataFrame) -> DataFrame:
    """Compute KPIs with exact distinct counts for every grouping set of ``CUBE_DIMENSIONS``.

    ``rolled_up`` is the grouping ID: one bit is set per rolled-up dimension, with the first
    dimension as the most significant bit. It distinguishes subtotal nulls from nulls in the data.
    The grand total row is returned even for empty input.

    A distinct count inside a cube would shuffle every address eight times. Instead, each address is
    counted in only its first cell within each coarser group. This makes distinct counts additive,
    so only the pre-aggregated cells are cubed. The windows process one row per address and cell.
    """
    first_flags = _first_occurrence_flags()
    cells = (
        class_counts(contacts, *CUBE_DIMENSIONS)
        .withColumn("address_hash", xxhash64("address"))
        .withColumns(
            {f"first_{gid}": is_first for gid, is_first in first_flags.items()}
        )
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            *kpi_aggregates(),
            *[count_if(f"first_{gid}").alias(f"unique_{gid}") for gid in first_flags],
        )
    )
    additive_cols = ("total", "with_email", "valid")
    distinct_counts = array(*[F.sum(f"unique_{gid}") for gid in sorted(first_flags)])
    gid = grouping_id().cast("int")
    cubed = cells.cube(*CUBE_DIMENSIONS).agg(
        gid.alias("rolled_up"),
        *[F.sum(name).alias(name) for name in additive_cols],
        get(distinct_counts, gid).alias("unique_valid"),
    )
    grand_total = contacts.sparkSession.range(1).select(
        lit(max(first_flags)).alias("rolled_up")
    )
    return (
        union_all([cubed, grand_total])
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(*[total(name).alias(name) for name in (*additive_cols, "unique_valid")])
    )


def _first_occurrence_flags() -> dict[int, Column]:
    """Map each grouping ID to a flag marking an address's first cell within its group.

    Every subset of three dimensions is a prefix of one of their rotations, so three sorts suffice.
    """
    flags = {0: isnotnull("address")}
    for rotation in range(len(CUBE_DIMENSIONS)):
        sort_cols = CUBE_DIMENSIONS[rotation:] + CUBE_DIMENSIONS[:rotation]
        # Put the hash first because sorting numbers is much faster than sorting strings.
        address_window = Window.partitionBy("address_hash", "address").orderBy(
            *sort_cols
        )
        is_first = row_number().over(address_window) == 1
        for prefix_len, name in enumerate(sort_cols):
            gid = sum(
                2 ** CUBE_DIMENSIONS[::-1].index(dim) for dim in sort_cols[prefix_len:]
            )
            flags.setdefault(gid, isnotnull("address") & is_first)
            is_first |= ~equal_null(name, lag(name).over(address_window))
    return flags


def booking_reachability(contacts: DataFrame) -> DataFrame:
    """Count each agency's bookings with a valid address, one added only later, or multiple."""
    is_valid = col("address").isNotNull()
    bookings = (
        classify(filter_with_booking(with_metric_date(contacts)))
        .groupBy(*BOOKING)
        .agg(
            F.min("created_at").alias("first_row"),
            F.min(when(is_valid, col("created_at"))).alias("first_valid"),
            (F.min("address") < F.max("address")).alias("has_several"),
        )
    )
    return (
        bookings.groupBy("agency")
        .agg(
            count("*").alias("bookings"),
            count("first_valid").alias("reachable"),
            count_if(col("first_valid") > col("first_row")).alias("recovered"),
            count_if("has_several").alias("multi_address"),
        )
        .withColumn("reachable_pct", percent("reachable", "bookings"))
    )


def address_overlap(contacts: DataFrame) -> DataFrame:
    """Compute the exact shared address count and Jaccard index for each pair of agencies.

    To avoid exploding agency pairs per address, each address's agencies are split into chunks and
    the chunks are paired. Identical chunk pairs are aggregated with a count, so addresses used by
    the same agencies are exploded only once. Chunking also mitigates skew: the pairs of an address
    used by every agency are exploded across many tasks.
    """
    address_agencies = (
        valid_rows(contacts.filter(col("agency") != ""))
        .select("address", "agency")
        .distinct()
    )
    address_counts = address_agencies.groupBy("agency").count()
    shared_counts = (
        _agency_chunk_pairs(address_agencies)
        .withColumn("agency_a", explode("low"))
        .withColumn("agency_b", explode("high"))
        .filter(col("agency_a") < col("agency_b"))
        .groupBy("agency_a", "agency_b")
        .agg(F.sum("count").alias("shared_addresses"))
    )
    union_size = col("addresses_a") + col("addresses_b") - col("shared_addresses")
    return (
        shared_counts.join(address_counts.toDF("agency_a", "addresses_a"), "agency_a")
        .join(address_counts.toDF("agency_b", "addresses_b"), "agency_b")
        .select(
            "agency_a", "agency_b", "addresses_a", "addresses_b", "shared_addresses"
        )
        .withColumn("jaccard", col("shared_addresses") / union_size)
    )


def _agency_chunk_pairs(address_agencies: DataFrame) -> DataFrame:
    """Return distinct agency chunk pairs (``low``, ``high``) with their address ``count``."""
    address_window = Window.partitionBy("address").orderBy("agency")
    row_num = row_number().over(address_window)
    is_only_agency = (row_num == 1) & lead("agency").over(address_window).isNull()
    chunks = (
        address_agencies.withColumns(
            {"part": ceil(row_num / _TILE_SIDE), "is_alone": is_only_agency}
        )
        .filter(~col("is_alone"))
        .groupBy("address", "part")
        .agg(sort_array(collect_list("agency")))
    )
    return (
        chunks.toDF("address", "low_part", "low")
        .join(
            chunks.toDF("address", "high_part", "high").hint("shuffle_merge"), "address"
        )
        .filter(col("low_part") <= col("high_part"))
        .groupBy("low", "high")
        .count()
    )
