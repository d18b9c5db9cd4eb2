"""Evaluate a table of submitted dashboard filters in a single job.

Requests are inlined into the query plan as literals, one page at a time. Each page is evaluated in
a single scan that reads only the date range its requests cover, with each pattern compiled once
per task. Matching detail rows to requests requires no shuffle.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    lower,
    split,
    when,
)

from mailtally.functions import emails
from mailtally.functions.dates import DateRange
from mailtally.functions.numbers import or_zero
from mailtally.functions.patterns import is_malformed
from mailtally.operators.contacts import classify
from mailtally.operators.joins import union_all
from mailtally.operators.ranking import top_per_group
from mailtally.operators.slices import SliceFilter
from mailtally.reports.filtered import (
    KPI_COLUMNS,
    TOP_DOMAINS,
    TOP_DUPLICATES,
    summarise,
)
from mailtally.schemas import DIMENSIONS

PAGE_REQUESTS = 100


def is_rejected() -> Column:
    """Return a predicate that is true for requests with a malformed pattern."""
    return reduce(or_, [is_malformed(col(f"{name}_pattern")) for name in DIMENSIONS])


def with_matches(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Return rows matching any well-formed request, with the matching request IDs in ``matches``.

    A row may appear several times, but each (row, request) pair occurs only once. Use
    ``explode_requests`` to get one row per pair.
    """
    page_dfs = [
        _match_page(rows, page)
        for page in _paginate_requests(requests.filter(~is_rejected()))
    ]
    return union_all(page_dfs or [rows.withColumn("matches", lit("")).limit(0)])


def _paginate_requests(requests: DataFrame) -> Iterator[list[Row]]:
    """Yield pages of requests with similar dates, so each page scans a narrow date range."""
    sorted_requests = requests.sortWithinPartitions(
        "start_date", "end_date"
    ).toLocalIterator()
    while page := list(islice(sorted_requests, PAGE_REQUESTS)):
        yield page


def _match_page(rows: DataFrame, page: list[Row]) -> DataFrame:
    starts, ends = (
        [request[bound] for request in page] for bound in ("start_date", "end_date")
    )
    date_range = DateRange(
        min(starts) if all(starts) else None, max(ends) if all(ends) else None
    )
    rows = rows.filter(date_range.covers(col("created_at")))
    # Concatenate the IDs into a string, since removing nulls from an array would disable codegen.
    tagged_df = rows.withColumn("matches", concat_ws(" ", *map(_id_if_matched, page)))
    # Unlike a filter, explode drops unmatched rows without re-evaluating every request predicate.
    non_empty_matches = explode(when(col("matches") != "", array("matches")))
    return tagged_df.withColumn("matches", non_empty_matches)


def explode_requests(rows: DataFrame) -> DataFrame:
    """Explode ``matches`` into one row per ``request_id``."""
    request_ids = split("matches", " ").cast("array<bigint>")
    return rows.withColumn("request_id", explode(request_ids)).drop("matches")


def _id_if_matched(request: Row) -> Column:
    patterns = {name: request[f"{name}_pattern"] for name in DIMENSIONS}
    slice_filter = SliceFilter(
        DateRange(request.start_date, request.end_date), **patterns
    )
    return when(slice_filter.condition(), str(request.request_id))


def _counts_per_request(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``row_count`` per request, address and ``group_cols``, partitioned by address.

    Request IDs are exploded only after the shuffles, so shuffle volume is not multiplied by the
    number of requests. Downstream aggregations whose grouping keys include the address need no
    further shuffle.
    """
    counts = rows.groupBy("address", *group_cols, "matches").agg(
        count("*").alias("row_count")
    )
    return explode_requests(counts.repartition("address"))


def request_kpis(detail: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute KPIs per request. A malformed pattern sets ``rejected`` and yields null KPIs."""
    counts = (
        _counts_per_request(classify(with_matches(detail, requests)), "has_email")
        .groupBy("request_id", "address", "has_email")
        .agg(F.sum("row_count").alias("row_count"))
    )
    kpi_cols = [
        when(~col("rejected"), or_zero(name)).alias(name) for name in KPI_COLUMNS
    ]
    return (
        requests.select("request_id", is_rejected().alias("rejected"))
        .join(summarise(counts, by=["request_id"]), "request_id", "left")
        .select("request_id", "rejected", *kpi_cols)
    )


def request_top_lists(detail: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the top domains (case-sensitive) and top duplicates for each well-formed request."""
    valid_df = detail.withColumn(
        "email", explode(emails.valid_email_list(col("email")))
    )
    matched_df = with_matches(valid_df, requests).withColumns(
        {"address": lower("email"), "domain": emails.domain(col("email"))}
    )
    counts = _counts_per_request(matched_df, "domain")

    def build_top_list(name: str, label_col: str, k: int, min_count: int) -> DataFrame:
        totals = (
            counts.groupBy("request_id", col(label_col).alias("label"))
            .agg(F.sum("row_count").alias("cnt"))
            .filter(col("cnt") >= min_count)
        )
        ranked_df = top_per_group(totals, k, ["request_id"], [desc("cnt"), "label"])
        return ranked_df.select(
            "request_id", lit(name).alias("list_name"), "place", "label", "cnt"
        )

    return build_top_list("domain", "domain", TOP_DOMAINS, min_count=1).unionByName(
        build_top_list("repeated", "address", TOP_DUPLICATES, min_count=2)
    )
