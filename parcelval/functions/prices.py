"""Derive quote prices from a predicted unit price."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from parcelval.schema import FOREST, LINEAR, MODEL_NAMES, QUOTE_PRICES

MILLIONS_PER_BILLION = 1000


def floor_at_zero(value: Column) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value <= 0, 0.0).otherwise(value)


def quote_prices(predicted: Column, area: Column) -> dict[str, Column]:
    """Return the unit price floored at 0, and the total for ``area`` in millions and billions."""
    unit_price = floor_at_zero(predicted)
    total = unit_price * area
    return dict(
        zip(
            QUOTE_PRICES, (unit_price, total, total / MILLIONS_PER_BILLION), strict=True
        )
    )


def model_display_name(model: Column) -> Column:
    """Return the display name for a model key, or null if the key is unknown."""
    return when(model == LINEAR, MODEL_NAMES[LINEAR]).when(
        model == FOREST, MODEL_NAMES[FOREST]
    )
