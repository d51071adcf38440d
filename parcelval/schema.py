"""Shared column names and input table schemas. Monetary amounts are in million VND."""

from collections.abc import Collection

from parcelval.errors import MissingColumnsError

SIZES = ("area_m2", "frontage_m", "road_width_m")
UNIT_PRICE = "price_per_m2_million"
TOTAL_PRICE = "price_million_vnd"

# Both models predict the unit price from these features; the district code is treated as numeric.
FEATURES = (*SIZES, "district_code")
MEASURES = (*FEATURES, UNIT_PRICE)
NUMBERS = (*FEATURES, TOTAL_PRICE, UNIT_PRICE)

# Columns that every listing source must provide, in error reporting order.
REQUIRED_COLUMNS = (*SIZES, "district", "district_code", TOTAL_PRICE, UNIT_PRICE)

# Input fields of the quote form, and the three prices returned in a quote.
FORM_FIELDS = (*SIZES, "district")
QUOTE_PRICES = (UNIT_PRICE, TOTAL_PRICE, "price_billion_vnd")

# Model keys and display names. The linear model is the primary one.
LINEAR = "linear"
FOREST = "random_forest"
MODEL_NAMES = {LINEAR: "Linear Regression", FOREST: "Random Forest"}

_PLOT_DDL = "area_m2 double, frontage_m double, road_width_m double, district string"
_LAST_QUOTE_DDL = (
    f"struct<{_PLOT_DDL}, price_per_m2_million double, price_million_vnd double>"
)

TABLE_SCHEMAS = {
    "listings": """
        listing_id bigint, property_type string, area_m2 string, frontage_m string,
        road_width_m string, district string, district_code string, price_million_vnd string,
        price_per_m2_million string, ward string, seller_id bigint, posted_at timestamp_ntz,
        description string""",
    "listing_files": "file_id bigint, source_id bigint, file_path string, content string",
    "source_checks": """
        check_id bigint, source_id bigint, checked_at timestamp_ntz, file_id bigint,
        modified_at timestamp_ntz""",
    "quote_requests": """
        request_id bigint, session_id bigint, source_id bigint, ts timestamp_ntz, area_m2 string,
        frontage_m string, road_width_m string, district string, algorithm string""",
    "page_hits": """
        hit_id bigint, session_id bigint, ts timestamp_ntz, http_method string, url_path string,
        url_query string""",
    "saved_sessions": f"""
        session_id bigint, saved_at timestamp_ntz,
        recent array<struct<{_PLOT_DDL}, algorithm string, price_billion_vnd double>>,
        last_linear {_LAST_QUOTE_DDL}, last_forest {_LAST_QUOTE_DDL}""",
    "districts": "district string, district_code int, label string",
    "descent_trials": """
        trial_id bigint, learning_rate double, epochs int, w_intercept double, w_area double,
        w_frontage double, w_road double, w_district double""",
}


def require_columns(columns: Collection[str], source: str = "the listings") -> None:
    """Raise ``MissingColumnsError`` listing all missing required columns, if there are any."""
    if missing := [name for name in REQUIRED_COLUMNS if name not in columns]:
        raise MissingColumnsError(missing, source)
