"""Parse values from the text of cells and form fields."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, substring, when

# Strings that spreadsheets and DataFrame libraries use to represent missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A cast alone would also accept "12d", "0x1p3", "NaN" and "inf".
_DECIMAL = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def parse_number(text: Column) -> Column:
    """Parse a decimal string such as ``" +1.2e2"`` as a finite double, or return null."""
    # Fast path: the cast is strict for strings that start with 1-9 and end in a digit,
    # so most values skip the regex.
    is_safe_to_cast = (
        (text >= "1") & (text < ":") & substring(text, -1, 1).between("0", "9")
    )
    number = when(is_safe_to_cast | text.rlike(_DECIMAL), text).try_cast("double")
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def null_if_missing(text: Column) -> Column:
    """Replace strings that exactly match a missing-value marker with null."""
    return when(~text.isin(*MISSING_MARKERS), text)
