"""Parse form parameters from URL query strings, as leniently as a web server does."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    try_element_at,
    url_decode,
    when,
)


def form_decode(text: Column) -> Column:
    """Decode form-encoded text. Malformed escapes are preserved and invalid bytes become U+FFFD."""
    sanitized = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # Java replaces an encoded surrogate as a whole, whereas browsers replace each of its bytes.
    return url_decode(regexp_replace(sanitized, "(?i)%ED(?=%[AB])", "%FF"))


def get_query_parameter(query: Column, name: str) -> Column:
    """Return the last value of the parameter ``name``, which must be an ASCII word.

    The result is an empty string if the parameter has no ``=``, and null if it is absent.
    """
    padded_query = concat(lit("&"), query, lit("&"))
    when_escaped = when(query.contains("%"), _extract_escaped_value(padded_query, name))
    return when_escaped.otherwise(_extract_plain_value(padded_query, name))


def _extract_plain_value(padded_query: Column, name: str) -> Column:
    """Extract a value from a query with no escapes. Substring search is several times faster."""
    prefix = f"&{name}="
    padded_query = replace(padded_query, lit(f"&{name}&"), lit(f"{prefix}&"))
    value = substring_index(substring_index(padded_query, prefix, -1), "&", 1)
    return when(padded_query.contains(prefix), replace(value, lit("+"), lit(" ")))


def _extract_escaped_value(padded_query: Column, name: str) -> Column:
    """Extract a value, matching any percent-encoding of its name to avoid decoding the rest."""
    name_pattern = "".join(
        f"(?:{re.escape(char)}|(?i:%{ord(char):02x}))" for char in name
    )
    pattern = f"&{name_pattern}(?:=([^&]*+))?+(?=&)"
    values = regexp_extract_all(padded_query, lit(pattern), 1)
    return form_decode(try_element_at(values, lit(-1)))


def has_no_parameters(query: Column) -> Column:
    """Return whether the query string is null, empty or contains only separators."""
    return query.isNull() | ~query.rlike("[^&]")
