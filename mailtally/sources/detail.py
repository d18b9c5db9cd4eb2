"""Read and write the detail table, partitioned by ``year=/month=`` for the filtered reports."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    to_date,
)

from mailtally.functions.dates import ALL_DAYS, DateRange
from mailtally.operators.contacts import drop_undated, project_detail
from mailtally.schemas import DETAIL
from mailtally.sources.store import Snapshot, SnapshotStore

TARGET_FILE_BYTES = 128 << 20

Month = tuple[int, int]


def with_month_folders(df: DataFrame) -> DataFrame:
    """Drop undated rows, cast ``created_at`` to a date and add year and month partition columns."""
    created_date = to_date("created_at")
    return drop_undated(df).withColumns(
        {
            "created_at": created_date,
            "year": F.year(created_date),
            "month": F.month(created_date),
        }
    )


def detail_rows(contacts: DataFrame) -> DataFrame:
    """Build the detail table rows: raw email, the four dimensions and the creation date.

    There is no shuffle, so even a large month is written by all the tasks that read it. The local
    sort, which a partitioned write needs anyway, also lets date filters skip row groups.
    """
    detail_df = with_month_folders(project_detail(contacts))
    return detail_df.sortWithinPartitions("year", "month", "created_at")


def export_detail(contacts: DataFrame, store: SnapshotStore) -> Snapshot:
    """Publish the dated contacts as the detail table, replacing any previous export."""
    return store.publish({DETAIL: detail_rows(contacts)})


def replace_months(
    contacts: DataFrame, store: SnapshotStore, months: Iterable[date]
) -> Snapshot:
    """Replace the given month partitions of the detail table, leaving other files untouched.

    Any date within a month identifies it. A month with no contacts becomes empty.
    """
    months = list(months)
    month_filters = [
        DateRange.month_of(month).covers(col("created_at")) for month in months
    ]
    suffixes = tuple(f"/year={month.year}/month={month.month}" for month in months)
    draft = store.draft()
    draft.write(
        DETAIL,
        detail_rows(contacts.filter(reduce(or_, month_filters, lit(False)))),
        keep=[
            path
            for path in draft.base.folders_of(DETAIL)
            if not path.endswith(suffixes)
        ],
    )
    return draft.publish()


def month_folders(snapshot: Snapshot) -> dict[Month, list[str]]:
    """Map each (year, month) of the detail table to its partition directories, one per load."""
    paths_by_month = defaultdict(list)
    for path in snapshot.folders_of(DETAIL):
        year, month = (
            int(segment.partition("=")[2]) for segment in path.split("/")[-2:]
        )
        paths_by_month[year, month].append(path)
    return dict(paths_by_month)


def month_file_sizes(
    store: SnapshotStore, snapshot: Snapshot
) -> dict[Month, list[int]]:
    """Map each (year, month) of the detail table to its data file sizes in bytes."""
    return {
        month: [size for path in paths for size in store.files.data_file_sizes(path)]
        for month, paths in month_folders(snapshot).items()
    }


def append_detail(contacts: DataFrame, store: SnapshotStore) -> Snapshot:
    """Append the dated contacts to the detail table as a new load with its own files."""
    draft = store.draft()
    draft.write(DETAIL, detail_rows(contacts), keep=draft.base.folders_of(DETAIL))
    return draft.publish()


def compact_months(
    store: SnapshotStore, target_bytes: int = TARGET_FILE_BYTES
) -> Snapshot:
    """Compact each month partition that has more files than the target file size requires.

    Row contents and the files of other months are unchanged. Rows are distributed round-robin, so
    the new files are balanced even when one date or duplicated row dominates a month.
    """
    if target_bytes < 1:
        raise ValueError("The target size of a file must be positive")
    draft = store.draft()
    target_file_counts = {
        month: num_files
        for month, sizes in month_file_sizes(store, draft.base).items()
        if (num_files := -(-sum(sizes) // target_bytes)) < len(sizes)
    }
    if not target_file_counts:
        return draft.base
    detail_df, other_paths = split_by_month(draft.base, target_file_counts)
    counts = [(*month, num_files) for month, num_files in target_file_counts.items()]
    # Safe to broadcast: at most one row per calendar month.
    plan_df = broadcast(
        store.spark.createDataFrame(counts, "year int, month int, files long")
    )
    balanced_df = (
        detail_df.join(plan_df, list(DETAIL.partition_by))
        .withColumn("file", monotonically_increasing_id() % col("files"))
        .repartitionByRange(sum(target_file_counts.values()), "year", "month", "file")
    )
    draft.write(
        DETAIL,
        balanced_df.sortWithinPartitions("year", "month", "created_at"),
        other_paths,
    )
    return draft.publish()


def summarise_compaction(
    store: SnapshotStore, before: Snapshot, after: Snapshot
) -> DataFrame:
    """Count each month's loads, total and distinct rows read back, and files before and after."""
    sizes_before = month_file_sizes(store, before)
    sizes_after = month_file_sizes(store, after)
    file_stats = [
        (*month, len(load_paths), len(sizes_before[month]), len(sizes_after[month]))
        for month, load_paths in month_folders(before).items()
    ]
    stats_schema = (
        "year int, month int, loads long, files_before long, files_after long"
    )
    return (
        after.read(DETAIL)
        .groupBy(*DETAIL.schema.names)
        .count()
        .groupBy("year", "month")
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
        .join(store.spark.createDataFrame(file_stats, stats_schema), ["year", "month"])
        .select(
            "year",
            "month",
            "loads",
            "row_count",
            "distinct_rows",
            "files_before",
            "files_after",
        )
    )


def split_by_month(
    snapshot: Snapshot, months: Iterable[Month]
) -> tuple[DataFrame, list[str]]:
    """Return the detail rows for the given months and the partition paths of all other months."""
    by_month = month_folders(snapshot)
    selected = [path for month in months for path in by_month.pop(month, [])]
    return snapshot.read(DETAIL, selected), [
        path for paths in by_month.values() for path in paths
    ]


def scan_date_range(df: DataFrame, date_range: DateRange = ALL_DAYS) -> DataFrame:
    """Filter detail rows to a date range, pruning month partitions outside it.

    Filtering on ``created_at`` alone would scan every partition, so year and month are bounded too.
    """
    year_month = col("year") * 100 + col("month")
    if date_range.start is not None:
        df = df.filter(
            year_month >= date_range.start.year * 100 + date_range.start.month
        )
    if date_range.end is not None:
        df = df.filter(year_month <= date_range.end.year * 100 + date_range.end.month)
    return df.filter(date_range.covers(col("created_at"))).drop("year", "month")
