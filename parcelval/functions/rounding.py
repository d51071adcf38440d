"""Rounding for reports.

Spark's ``round`` and ``bround`` use a double's shortest decimal representation, so they treat
2.675 as a tie although the stored value is slightly smaller. These functions use binary
arithmetic instead. Both add zero to the result so that reports never show negative zero.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, rint

_VELTKAMP_SPLITTER = 2**27 + 1
_EXACT_INTEGER_LIMIT = 2**53


def round_exact(col_name: str, digits: int) -> Column:
    """Round a column half to even using its exact binary value, like Python's ``round``.

    Scaling by a power of ten can create a false tie. Dekker's error-free product recovers the
    rounding error from scaling, and the sign of that error determines the rounding direction.
    """
    value, scale = f"`{col_name}`", f"{10**digits}D"
    scaled = f"({value} * {scale})"
    split_product = f"({value} * {_VELTKAMP_SPLITTER}D)"
    high_part = f"({split_product} - ({split_product} - {value}))"
    rounding_error = (
        f"({high_part} * {scale} - {scaled}) + ({value} - {high_part}) * {scale}"
    )
    return expr(f"""
        CASE WHEN abs({scaled}) >= {_EXACT_INTEGER_LIMIT}D THEN {value}
             WHEN abs({scaled} - rint({scaled})) != 0.5D THEN rint({scaled}) / {scale}
             ELSE rint({scaled} + signum({rounding_error}) / 2) / {scale}
        END + 0D""").alias(col_name)


def round_mean(mean: Column, digits: int) -> Column:
    """Round a mean half to even.

    The mean is first rounded to nine decimal places, so that nondeterministic summation order
    cannot make a tie such as 133.565 round differently between runs.
    """
    return rint(rint(mean * 1e9) / 10.0 ** (9 - digits)) / 10.0**digits + 0.0
