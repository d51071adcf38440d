"""Calendar period expressions for timestamps without a time zone (``TIMESTAMP_NTZ``)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    day,
    expr,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    trunc,
    year,
)

# Options for CSV and JSON, which would otherwise truncate timestamps to milliseconds.
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def hour_start(col_name: str) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return make_timestamp_ntz(
        year(col_name), month(col_name), day(col_name), hour(col_name), lit(0), lit(0)
    )


def month_start(col_name: str) -> Column:
    """Return the first day of the calendar month."""
    return trunc(col(col_name).cast("date"), "month")


def epoch_microseconds(col_name: str) -> Column:
    """Return Unix epoch microseconds. Avoids ``unix_micros``, which uses the session time zone."""
    since_epoch = f"`{col_name}` - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return expr(f"({since_epoch}) div INTERVAL '0.000001' SECOND")
