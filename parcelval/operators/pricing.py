"""Price validated requests, in batch or streaming, without shuffles or Python UDFs."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from parcelval.functions.prices import model_display_name, quote_prices
from parcelval.schema import QUOTE_PRICES


class PriceModel(Protocol):
    """A model that adds a predicted unit price to a DataFrame with the feature columns."""

    def transform(self, plots: DataFrame, name: str = "predicted") -> DataFrame: ...


def score(plots: DataFrame, models: Mapping[str, PriceModel]) -> DataFrame:
    """Add one prediction column per model, named after the model's key."""
    for key, model in models.items():
        plots = model.transform(plots, key)
    return plots


def with_quote_prices(
    validated: DataFrame, models: Mapping[str, PriceModel]
) -> DataFrame:
    """Add the requested model's three price columns, and its display name as ``algorithm``.

    All four are null for a request with an ``error``.
    """
    model_key = when(isnull("error"), col("model"))
    predicted = coalesce(*[when(model_key == key, col(key)) for key in models])
    return (
        score(validated, models)
        .withColumns(
            {"algorithm": model_display_name(model_key), "predicted": predicted}
        )
        .withColumns(quote_prices(col("predicted"), col("area_m2")))
        .drop("predicted", *models)
    )


def quotes_and_rejections(
    validated: DataFrame, models: Mapping[str, PriceModel]
) -> DataFrame:
    """Return the response to each request: either its ``error`` or the model name and prices."""
    return with_quote_prices(validated, models).select(
        "request_id", "error", "algorithm", *QUOTE_PRICES
    )
