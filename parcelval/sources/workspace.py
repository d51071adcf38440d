"""Shared directories for intermediate tables and saved models."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from parcelval.sources.location import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
STORE_SETTING = "spark.parcelval.store"

# Limit row group size: readers load an entire row group at once when it has few rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}

_scoped_scratch_dirs: ContextVar[list[Location]] = ContextVar("short_lived_scratch")


def get_workspace(spark: SparkSession) -> Location:
    """This application's part of the folder that the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return (
        Location(spark, shared_dir or _get_local_temp_dir())
        / "parcelval"
        / sc.applicationId
    )


def store(spark: SparkSession) -> Location:
    """Return the directory where cleaned tables and models are saved for reuse by other jobs.

    Applications with the same ``spark.parcelval.store`` share its contents. If that is unset, they
    are shared only between the jobs of one application.
    """
    store_dir = spark.conf.get(STORE_SETTING, None)
    return Location(spark, store_dir) if store_dir else get_workspace(spark) / "store"


@cache
def _get_local_temp_dir() -> str:
    """Return a fallback temp directory, deleted on process exit. Works on a single machine only."""
    folder = tempfile.mkdtemp(prefix="parcelval-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{folder}"


def new_scratch_dir(spark: SparkSession) -> Location:
    """Return a unique scratch directory path in the workspace."""
    folder = get_workspace(spark) / "scratch" / uuid.uuid4().hex
    _scoped_scratch_dirs.get([]).append(folder)
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete scratch directories created in the block, invalidating their DataFrames."""
    scratch_dirs: list[Location] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for folder in scratch_dirs:
            folder.remove()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> Location:
    """Return the given output directory, defaulting to a new scratch directory."""
    return Location(spark, output_dir) if output_dir else new_scratch_dir(spark)


def write_rows(
    rows: DataFrame, target: Location, large_rows: bool = False
) -> DataFrame:
    """Write a new Parquet table and read it back. Set ``large_rows`` for megabyte-sized rows."""
    rows.write.options(**(_SMALL_ROW_GROUP_OPTIONS if large_rows else {})).parquet(
        target.path
    )
    return target.spark.read.schema(rows.schema).parquet(target.path)


def materialize(rows: DataFrame, large_rows: bool = False) -> DataFrame:
    """Compute ``rows`` once and write them to the workspace so that they survive executor loss.

    The table is deleted on process exit, or when the enclosing ``short_lived_scratch`` block ends.
    """
    folder = new_scratch_dir(rows.sparkSession)
    materialized_df = write_rows(rows, folder, large_rows)
    # The existence check also opens a file system connection, which outlives the session.
    if _scoped_scratch_dirs.get(None) is None and folder.exists():
        atexit.register(_remove_if_reachable, folder)
    return materialized_df


def _remove_if_reachable(folder: Location) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.remove()
