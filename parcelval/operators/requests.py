"""Parse and validate raw form input for pricing.

Invalid requests are flagged with an ``error`` and never fail the job. All functions also support
streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from parcelval.functions.cells import parse_number
from parcelval.operators.joins import lookup_join
from parcelval.schema import FOREST, LINEAR, SIZES

# Initial values of the form fields.
FORM_DEFAULTS = {
    "area_m2": 100.0,
    "frontage_m": 5.0,
    "road_width_m": 7.5,
    "district": "Cam Le",
}


def apply_form_defaults(forms: DataFrame) -> DataFrame:
    """Fill missing fields with defaults and parse the sizes; unparseable sizes become null.

    Empty strings are not replaced with defaults.
    """
    filled = forms.fillna(
        {name: str(default) for name, default in FORM_DEFAULTS.items()}
    )
    return filled.withColumns({name: parse_number(col(name)) for name in SIZES})


def resolve_model_key(requests: DataFrame) -> DataFrame:
    """Replace ``algorithm`` with a ``model`` key, which is null for an unknown algorithm.

    Both null and ``best`` resolve to the primary (linear) model, even when the forest is more
    accurate.
    """
    algorithm = coalesce("algorithm", lit(LINEAR))
    model = when(algorithm.isin(LINEAR, "best"), LINEAR).when(
        algorithm == FOREST, FOREST
    )
    return requests.withColumn("model", model).drop("algorithm")


def encode_district(forms: DataFrame, districts: DataFrame) -> DataFrame:
    """Add ``district_code`` and ``district_label``; the label falls back to the raw name."""
    encoded = lookup_join(forms, districts, "district")
    return encoded.withColumn("district_label", coalesce("label", "district")).drop(
        "label"
    )


def validate_forms(forms: DataFrame, districts: DataFrame) -> DataFrame:
    """Encode each filled form's district and set ``error`` to the first failed validation rule."""
    area, frontage, road_width = map(col, SIZES)
    error = (
        when(area.isNull() | frontage.isNull() | road_width.isNull(), "not_numeric")
        .when(isnull("district_code"), "unknown_district")
        .when(isnull("model"), "unknown_algorithm")
        .when(area <= 0, "area_not_positive")
        .when((frontage < 0) | (road_width < 0), "negative_dimension")
    )
    return encode_district(forms, districts).withColumn("error", error)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, assuming rows with the same key are identical."""
    if df.isStreaming:
        return df.dropDuplicates([key])
    # Adding the string columns gives the same result but allows hash instead of sort aggregation.
    return df.dropDuplicates(
        [key, *(name for name, dtype in df.dtypes if dtype == "string")]
    )


def validate(requests: DataFrame, districts: DataFrame, once: bool = True) -> DataFrame:
    """Apply defaults to raw requests, then deduplicate, encode and validate them.

    Callers that tolerate duplicates can pass ``once=False`` to skip the deduplication shuffle.
    """
    forms = resolve_model_key(apply_form_defaults(requests))
    return validate_forms(
        deduplicate_by_key(forms, "request_id") if once else forms, districts
    )


def filter_accepted(validated: DataFrame, model: str | None = None) -> DataFrame:
    """Return the requests that passed validation, optionally filtered to one ``model``."""
    accepted = validated.where("error IS NULL")
    return accepted.where(col("model") == model) if model else accepted
