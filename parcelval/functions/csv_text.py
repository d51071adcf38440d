"""Parse CSV text stored in a column, where Spark's file reader cannot be used.

Quoted fields may contain commas, line breaks and doubled quotes; lines end in LF or CRLF. A quote
that does not open a field, or is never closed, is treated as a literal, so parsing never fails.
All regex quantifiers are possessive, which keeps matching linear and avoids stack overflows.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
# A quoted segment starts a field, or directly follows another segment at a doubled quote.
_QUOTED_SEGMENT = r'(?<![^,\n"\ufeff])"[^"]*+"'
_RECORD = rf'(?!\A\ufeff)(?:[^"\r\n]++|{_QUOTED_SEGMENT}|"|\r(?!\n))++'


def split_csv_records(content: Column) -> Column:
    """Split CSV text into records, skipping empty lines and a leading byte order mark."""
    return regexp_extract_all(content, lit(_RECORD), 0)


def split_csv_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD})"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    stripped = regexp_replace(field, rf'\A"({_QUOTED_CONTENT})"', "$1")
    unescaped = replace(stripped, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
