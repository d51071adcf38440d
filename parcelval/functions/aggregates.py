"""Statistical aggregate expressions over named columns, for use with any grouping.

A column is treated as constant when its minimum equals its maximum. Checking for zero variance
is unreliable because merging partial aggregates can introduce floating-point error.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import count, expr


def _is_non_constant_sql(col_name: str) -> str:
    return f"min({col_name}) < max({col_name})"


def error_metrics(actual: str, predicted: str, prefix: str = "") -> list[Column]:
    """Return ``mae``, ``mse``, ``rmse`` and ``r2`` for two SQL expressions; null on empty input.

    R-squared may be negative, and is 0 when the actual values are constant.
    """
    error = f"(({actual}) - ({predicted}))"
    mse = f"avg({error} * {error})"
    metrics = {
        "mae": f"avg(abs({error}))",
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "r2": f"""CASE WHEN {_is_non_constant_sql(actual)} THEN 1 - try_divide({mse}, var_pop({actual}))
                       WHEN count({actual}) > 0 THEN 0D END""",
    }
    return [expr(sql).alias(prefix + name) for name, sql in metrics.items()]


def correlation(col1: str, col2: str) -> Column:
    """Return the Pearson correlation, or 0 if either column is constant (``corr`` would raise)."""
    col1, col2 = sorted((col1, col2))
    corr_sql = f"try_divide(covar_pop({col1}, {col2}), stddev_pop({col1}) * stddev_pop({col2}))"
    return expr(
        f"coalesce(IF({_is_non_constant_sql(col1)} AND {_is_non_constant_sql(col2)}, {corr_sql}, NULL), 0D)"
    )


def linear_fit(y: str, x: str) -> list[Column]:
    """Return the least-squares ``slope`` and ``intercept``; both are null unless ``x`` varies."""
    return [
        expr(
            f"IF({_is_non_constant_sql(x)}, regr_{coefficient}({y}, {x}), NULL)"
        ).alias(coefficient)
        for coefficient in ("slope", "intercept")
    ]


def moments(columns: Sequence[str]) -> list[Column]:
    """Return the row ``count`` and arrays of each column's ``mean``, ``low`` and ``high``.

    ``covariance`` holds the population covariance matrix, flattened in row-major order.
    """
    pairs = [sorted((col1, col2)) for col1 in columns for col2 in columns]
    exprs_by_stat = {
        "mean": [f"avg({name})" for name in columns],
        "covariance": [f"covar_pop({col1}, {col2})" for col1, col2 in pairs],
        "low": [f"min({name})" for name in columns],
        "high": [f"max({name})" for name in columns],
    }
    return [
        count("*").alias("count"),
        *[
            expr(f"array({', '.join(exprs)})").alias(name)
            for name, exprs in exprs_by_stat.items()
        ],
    ]
