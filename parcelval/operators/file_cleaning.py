"""Clean each delivered file and split it into train and test sets as an independent dataset.

Normal-sized files are shuffled once, as text, then parsed, trimmed and split within one task. A
source with many files is distributed across all tasks like any other. Records from larger files
are repartitioned right after extraction and are never collected into a single partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, floor, when

from parcelval.operators import cleaning
from parcelval.operators.groups import Groups, LargeGroups, SmallGroups
from parcelval.operators.partitions import estimate_partition_count
from parcelval.operators.sampling import shuffle_key
from parcelval.schema import NUMBERS, UNIT_PRICE
from parcelval.settings import DEFAULTS, Settings
from parcelval.sources import delivered_files
from parcelval.sources.location import Location

_BYTES_PER_TASK = 32 * 2**20
_FILE_STAT_COLUMNS = ("in_range_rows", "p05", "p95", "clean_rows")
_OUTCOME_DDL = """
    file_id long, status string, in_range_rows long, p05 double, p95 double, clean_rows long"""
_PLOT_DDL = f"""
    file_id long, row_no long, is_test boolean, district string,
    {", ".join(f"{name} double" for name in NUMBERS)}, clean_rows long"""


@dataclass(frozen=True)
class CleanedFiles:
    """The persisted output of cleaning a table of files."""

    folder: Location

    @classmethod
    def write(
        cls, files: DataFrame, folder: Location, settings: Settings = DEFAULTS
    ) -> CleanedFiles:
        """Clean ``files`` into a new folder, parsing each once for both its outcome and plots."""
        cleaners = (
            partial(clean_fn, settings=settings)
            for clean_fn in (clean_in_tasks, _clean_distributed)
        )
        delivered_files.write_by_kind(files, folder, *cleaners)
        return cls(folder)

    def outcomes(self) -> DataFrame:
        """Return one row per file with its trim bounds and row counts.

        The status is ``usable``, ``too_few_rows``, or the file's reject reason, in which case the
        statistics are null.
        """
        return self._read("outcome", _OUTCOME_DDL)

    def usable(self) -> DataFrame:
        """Return the ``file_id`` of every file that is usable for training."""
        return self.outcomes().where("status = 'usable'").select("file_id")

    def plots(self) -> DataFrame:
        """Return the clean rows of usable files, trimmed and split per file."""
        return self._read("plot", _PLOT_DDL)

    def _read(self, kind: str, ddl: str) -> DataFrame:
        df = self.folder.spark.read.schema(f"{ddl}, kind string").parquet(
            self.folder.path
        )
        return df.where(col("kind") == kind).drop("kind")


def clean_in_tasks(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean normal-sized files, returning outcome and plot rows distinguished by ``kind``."""
    by_file = files.repartition(
        estimate_partition_count(files, _BYTES_PER_TASK), "file_id"
    )
    return _clean_records(
        delivered_files.extract_records(by_file), SmallGroups("file_id"), settings
    )


def _clean_distributed(files: DataFrame, settings: Settings) -> DataFrame:
    return _clean_records(
        delivered_files.extract_and_repartition_records(files),
        LargeGroups("file_id"),
        settings,
    )


def _clean_records(
    records: DataFrame, file_groups: Groups, settings: Settings
) -> DataFrame:
    raw = delivered_files.parse_records(records)
    is_header = col("row_no") == delivered_files.HEADER_ROW
    in_range = (
        cleaning.is_land(raw) & cleaning.is_complete() & cleaning.is_in_range(settings)
    )
    df = cleaning.parse(raw).where(is_header | in_range)
    df = _assign_holdout(
        _flag_price_outliers(df, file_groups, settings), file_groups, settings
    )

    parse_status = col("status")
    has_min_rows = col("clean_rows") >= settings.min_rows
    status = (
        when(parse_status != "ok", parse_status)
        .when(has_min_rows, "usable")
        .otherwise("too_few_rows")
    )
    return df.where(is_header | (has_min_rows & ~col("dropped"))).select(
        when(is_header, "outcome").otherwise("plot").alias("kind"),
        "file_id",
        status.alias("status"),
        *[
            when(parse_status == "ok", col(name)).alias(name)
            for name in _FILE_STAT_COLUMNS
        ],
        col("row_no").cast("long"),
        "is_test",
        "district",
        *NUMBERS,
    )


def _flag_price_outliers(
    df: DataFrame, file_groups: Groups, settings: Settings
) -> DataFrame:
    """Add per-file interpolated price quantiles and flag rows outside them as ``dropped``."""
    price = col(UNIT_PRICE)
    df = file_groups.with_rank(df, [UNIT_PRICE, "row_no"])
    df = file_groups.with_totals(df, in_range_rows=count(price))
    order_stats, bounds = {}, {}
    for name, quantile in zip(("p05", "p95"), settings.trim_quantiles, strict=True):
        position = (col("in_range_rows") - 1) * quantile
        for side, index in (("lower", floor(position)), ("upper", ceil(position))):
            # Offset by one because the header row has a null price and takes rank 0.
            order_stats[f"{name}_{side}"] = F.max(when(col("rank") == index + 1, price))
        lower = col(f"{name}_lower")
        upper = col(f"{name}_upper")
        bounds[name] = lower + (upper - lower) * (position % 1)
    in_bounds = price.isNotNull() & price.between(col("p05"), col("p95"))
    return (
        file_groups.with_totals(df, **order_stats)
        .withColumns(bounds)
        .withColumn("dropped", ~in_bounds)
    )


def _assign_holdout(
    df: DataFrame, file_groups: Groups, settings: Settings
) -> DataFrame:
    """Add each file's ``clean_rows`` count and flag its first rows in split order ``is_test``."""
    df = df.withColumn("split_key", shuffle_key("split", settings.seed, "row_no"))
    df = file_groups.with_rank(df, ["dropped", "split_key", "row_no"])
    df = file_groups.with_totals(df, clean_rows=count_if(~col("dropped")))
    test_count = floor(col("clean_rows") * settings.test_share)
    return df.withColumn("is_test", col("rank") < test_count)
